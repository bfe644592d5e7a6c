"""Run one named job or query over a source directory.

    python -m parcelmark index_comparison /data/raw            # print the result
    python -m parcelmark nightly_refresh /data/raw --out /data/out/nightly

With ``--out`` the result is written as Parquet (replacing that folder);
otherwise up to ``--show`` rows are printed. ``--list`` prints the names. With
``--store``, runs build up one quality history, or one store of the sales feed, which
``--since`` and ``--full`` reload from a date or whole. The exit code of a quality run is 1
when a check fails, after everything is saved.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from parcelmark import catalog
from parcelmark.session import get_session


def _names() -> list[str]:
    return sorted(n for n, f in vars(catalog).items()
                  if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == catalog.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="parcelmark", description=__doc__.splitlines()[0])
    parser.add_argument("name", nargs="?", help="job or query name")
    parser.add_argument("source_dir", nargs="?", help="folder holding the raw tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=50, help="rows to print without --out")
    parser.add_argument("--store", help="lasting folder for snapshots and the quality history")
    parser.add_argument("--since", help="take feed rows from this date on (yyyy-MM-dd)")
    parser.add_argument("--full", action="store_true", default=None, help="replace the stored feed")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list job and query names")
    args = parser.parse_args(argv)
    if args.list or not args.name:
        print("\n".join(_names()))
        return 0
    if args.name not in _names() or not args.source_dir:
        parser.error("give a known name and a source directory (see --list)")
    spark = get_session(args.master)
    job = getattr(catalog, args.name)
    given = {k: v for k, v in {"store_dir": args.store, "since": args.since, "full": args.full}.items() if v is not None}
    unknown = given.keys() - inspect.signature(job).parameters.keys()
    if unknown:
        parser.error(f"{args.name} doesn't take {', '.join(sorted(unknown))}")
    df = job(spark, args.source_dir, **given)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return int(args.name in catalog.GATED and not df.where("status = 'FAIL'").isEmpty())


if __name__ == "__main__":
    sys.exit(main())
