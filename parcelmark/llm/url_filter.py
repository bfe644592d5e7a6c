"""Accept or reject URLs by rules and, where no rule fits, by how their characters run.

URLs that a rule decides teach two variable-order Markov models, one of accepted and one
of rejected URLs. Each gives the chance of a character after the ``ORDER`` before it,
interpolated with shorter contexts (Witten and Bell, 1991). A URL's score is the
difference of both log-likelihoods, in bits for each character. A fifth of the decided
URLs is held out of the counts, and the limit is the score that divides them best.

Counts are of all URLs and stay on Spark, one table for each length of context. A run of
characters meets its context and its shorter form there, which no more runs share than
there are characters, so no key is hot.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelmark.llm.blocks import answered, keys_of, numbered_blocks
from parcelmark.llm.ordering import pinned

ORDER = 4
HELD_OUT = 5           # one decided URL in so many sets the limit
CHARACTERS = 256       # each has a like chance before anything is counted
BLOCK_BYTES = 4 << 20  # URLs that are looked up together
STEPS = 100            # limits are in hundredths of a bit
MOST_BITS = 64         # scores count as this far from 0 at most when the limit is set
START = "\x02"         # stands before each URL
RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, in lower case) and path of a URL; both empty without ``://``."""
    whole = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, whole, i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none does.

    A rule names a host, with all its subdomains, and the start of a path. ``rules`` is a
    short list: it becomes part of the plan.
    """
    ordered = sorted(rules, key=lambda r: (-len(r[0]), r[0]))

    def fits(rule: str) -> Column:
        name, slash, start = rule.partition("/")
        return ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(slash + start))

    choose = lambda results: F.coalesce(*[F.when(fits(r), F.lit(x)) for (r, _), x in zip(ordered, results, strict=True)], F.lit(None).cast("string"))
    return choose([r for r, _ in ordered]), choose([v for _, v in ordered])


def _runs(texts: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``length`` characters that ends in a text, and the text it belongs to."""
    padded = "".join(START * (length - 1) + t for t in texts)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    text = np.repeat(np.arange(len(texts)), sizes)
    skipped = np.arange(1, len(texts) + 1) * (length - 1)
    ends = np.arange(len(text)) + skipped[text]
    points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    runs = np.stack([points[ends - back] for back in range(length - 1, -1, -1)], axis=1) if len(text) else np.zeros((0, length), np.uint32)
    return np.ascontiguousarray(runs).view(f"<U{length}").ravel(), text


BLOCK = pa.schema([("block", pa.int64()), ("row", pa.list_(pa.int64())), ("size", pa.list_(pa.int64())), ("runs", pa.list_(pa.string())),
                   ("accepted", pa.list_(pa.int64())), ("rejected", pa.list_(pa.int64())), ("place", pa.list_(pa.int32()))])
BLOCK_DDL = "block long, row array<long>, size array<long>, runs array<string>, accepted array<long>, rejected array<long>, place array<int>"


def url_blocks(urls: DataFrame) -> DataFrame:
    """One row for each block of ``row, text, taught`` rows: its distinct runs, and their counts by model.

    ``taught`` names the model that learns from the row, ``allow`` or ``block``, or is null.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, part in numbered_blocks(batches, 1, BLOCK_BYTES):
            rows, texts, taught = (c.to_pylist() for c in part.columns)
            runs, text = _runs(texts, ORDER + 1)
            distinct, place = np.unique(runs, return_inverse=True)
            count = lambda v: np.bincount(place[np.array([t == v for t in taught])[text]], minlength=len(distinct))
            yield pa.RecordBatch.from_pylist([{"block": number, "row": rows, "size": list(map(len, texts)), "runs": distinct.tolist(),
                                               "accepted": count("allow"), "rejected": count("block"), "place": place}], BLOCK)

    return pinned(urls.select("row", "text", "taught").mapInArrow(work, BLOCK_DDL))


def run_scores(counts: DataFrame) -> DataFrame:
    """``run, bits``: how much likelier each run's last character is among accepted URLs.

    ``counts`` has ``run, accepted, rejected`` for distinct runs of ``ORDER + 1`` characters,
    those without counts too.
    """
    models = ("accepted", "rejected")
    lengths = [counts]
    for _ in range(ORDER):
        shorter = lengths[-1].groupBy(F.expr("substr(run, 2)").alias("run")).agg(*[F.sum(m).alias(m) for m in models])
        lengths.append(pinned(shorter))
    chances = None
    for table in reversed(lengths):
        context = Window.partitionBy(F.expr("left(run, length(run) - 1)"))  # as many rows as there are characters
        known = table.select("run", *models, *[f(m).over(context).alias(f"{n}_{m}") for m in models
                                               for n, f in (("all", F.sum), ("kinds", lambda c: F.count_if(F.col(c) > 0)))])
        if chances is None:
            known = known.withColumns({f"lower_{m}": F.lit(1 / CHARACTERS) for m in models})
        else:
            lower = chances.select(F.col("run").alias("shorter"), *[F.col(f"p_{m}").alias(f"lower_{m}") for m in models])
            known = known.join(lower, F.expr("substr(run, 2)") == F.col("shorter"))
        total = lambda m: F.col(f"all_{m}") + F.col(f"kinds_{m}")
        chance = lambda m: F.when(total(m) == 0, F.col(f"lower_{m}")).otherwise((F.col(m) + F.col(f"kinds_{m}") * F.col(f"lower_{m}")) / total(m))
        chances = pinned(known.select("run", *[chance(m).alias(f"p_{m}") for m in models]))
    return chances.select("run", (F.log2("p_accepted") - F.log2("p_rejected")).alias("bits"))


def _row_scores(block: pa.Table, found: pa.Table) -> pa.Table:
    size, place = (block[c][0].values.to_numpy() for c in ("size", "place"))
    upto = np.r_[0, np.cumsum(found["bits"].to_numpy()[place])]
    ends = np.cumsum(size)
    return pa.table({"row": block["row"][0].values, "score": (upto[ends] - upto[ends - size]) / np.maximum(size, 1)})


def best_limit(scores: DataFrame) -> DataFrame:
    """One row, ``limit``: the score from which on URLs are accepted, so that both kinds suffer least.

    ``scores`` has ``score`` and ``verdict``. The limit lies in the middle between the scores
    that it divides, and is 0 if one kind has no rows. Counts are by steps of the score, of
    which there are a fixed number.
    """
    step = F.floor(F.greatest(F.least("score", F.lit(MOST_BITS)), F.lit(-MOST_BITS)) * STEPS)
    is_good = F.col("verdict") == "allow"
    counts = scores.where("score is not null").groupBy(step.alias("step")).agg(F.count_if(is_good).alias("good"), F.count_if(~is_good).alias("bad"))
    order, every = Window.orderBy("step"), Window.partitionBy()
    share_below = lambda kind: F.try_divide(F.sum(kind).over(order) - F.col(kind), F.sum(kind).over(every))
    rated = counts.select((F.col("step") + F.lag("step", 1).over(order)) / 2 / STEPS, share_below("bad") - share_below("good")).toDF("limit", "gain")
    return rated.where("gain is not null and limit is not null").agg(F.coalesce(F.max_by("limit", F.struct("gain", "limit")), F.lit(0.0)).alias("limit"))


def judged_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge the URL of each row: ``page_id, host, path, rule, verdict, score``.

    The verdict is ``allow`` or ``block``: that of the longest rule that fits, else ``allow``
    from a limit of the score on. ``score`` is null where host and path are empty, as for null
    URLs and those without ``://``; it then counts as 0. Rows with equal or null ids are judged
    one by one. Without rules that decide both ways, the limit is 0. Other columns play no
    part. An empty table gives no rows.
    """
    host, path = url_parts(F.col(url_col).cast("string"))
    parts = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    rows = pinned(parts.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("decided"), F.monotonically_increasing_id().alias("row")))
    text = F.concat("host", "path")
    held_out = F.pmod(F.xxhash64(text), F.lit(HELD_OUT)) == 0
    blocks = url_blocks(rows.select("row", text.alias("text"), F.when(~held_out, F.col("decided")).alias("taught")))
    counts = keys_of(blocks, run="runs", accepted="accepted", rejected="rejected").groupBy("run").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
    found = keys_of(blocks, run="runs").join(run_scores(pinned(counts)), "run").select("block", "place", "bits")
    scores = answered(blocks.select("block", "row", "size", "place"), found, _row_scores, "row long, score double").withColumnRenamed("row", "_row")
    scored = pinned(rows.join(scores, F.col("row") == F.col("_row")).withColumn("score", F.when(text != "", F.col("score"))))
    limit = best_limit(scored.where(held_out & F.col("decided").isNotNull()).select("score", F.col("decided").alias("verdict")))
    by_score = F.when(F.coalesce("score", F.lit(0.0)) >= limit.scalar(), "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("decided", by_score).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URLs of all ``pages``."""
    return judged_urls(spark.read.parquet(f"{folder}/pages.parquet"))
