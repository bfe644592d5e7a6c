"""Per-group quantiles that never hold a whole group in one task.

``exact_group_quantiles`` interpolates linearly between order statistics, as
pandas and Spark's ``percentile`` do, but finds the order statistics through a
global range sort instead of a per-group buffer: a peer group holding a third
of all rows is spread over many range partitions. Each row's rank inside its
group is its position in its partition's chunk plus the sizes of the group's
chunks in earlier partitions; only the chunk table (partitions plus groups
rows) and the few rows at the target ranks are joined back.

``approx_group_quantiles`` is the cheaper sketch-based form (mergeable
partial aggregates, bounded memory), with a rank error of ``n / accuracy``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelmark.session import shared_root


def _qname(p: float) -> str:
    return "q" + f"{p:g}".replace(".", "_")


def exact_group_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                          probs: Sequence[float], partitions: int | None = None,
                          ties: Sequence[str] = ()) -> DataFrame:
    """One row per group: the keys, ``n`` and one column per probability.

    Rows with a NULL key or value are ignored. Column names are ``q0_25`` for
    0.25 and so on. The range-sorted data is checkpointed to the session's
    checkpoint directory, so the partition ids that ranks are built on stay
    fixed whatever is recomputed later. Columns named in ``ties`` spread rows of
    one value over partitions.
    """
    spark = df.sparkSession
    ks = list(keys)
    data = df.select(*ks, value, *ties).where(
        F.col(value).isNotNull() & F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in ks) or "true"))
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (data.repartitionByRange(n_parts, *ks, value, *ties)
               .sortWithinPartitions(*ks, value)
               .select(*ks, value, F.spark_partition_id().alias("_pid"),
                       F.monotonically_increasing_id().alias("_pos")))
    shared_root(spark)
    ordered = ordered.checkpoint(eager=True)

    chunks = ordered.groupBy("_pid", *ks).agg(F.count(F.lit(1)).alias("_c"),
                                               F.min("_pos").alias("_p0"))
    before = Window.partitionBy(*ks).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0)))

    sizes = chunks.groupBy(*ks).agg(F.sum("_c").alias("n"))
    targets = sizes.select(*ks, "n", F.explode(F.array(*[
        F.struct(F.lit(i).alias("_i"), (F.lit(p) * (F.col("n") - 1)).alias("_h"))
        for i, p in enumerate(probs)])).alias("_t")).select(*ks, "n", "_t.*")
    targets = targets.select(*ks, "n", "_i", "_h", F.floor("_h").alias("_lo"),
                             F.ceil("_h").alias("_hi"))
    wanted = targets.select(*ks, F.explode(F.array_distinct(F.array("_lo", "_hi"))).alias("_rank"))

    ranked = (ordered.join(F.broadcast(chunks.select("_pid", *ks, "_p0", "_off")), ["_pid", *ks])
              .select(*ks, value, (F.col("_off") + F.col("_pos") - F.col("_p0")).alias("_rank")))
    picked = ranked.join(F.broadcast(wanted), [*ks, "_rank"]).dropDuplicates([*ks, "_rank"])

    lo = picked.select(*ks, F.col("_rank").alias("_lo"), F.col(value).alias("_vlo"))
    hi = picked.select(*ks, F.col("_rank").alias("_hi"), F.col(value).alias("_vhi"))
    interp = (targets.join(lo, [*ks, "_lo"]).join(hi, [*ks, "_hi"])
              .select(*ks, "n", "_i",
                      (F.col("_vlo") + (F.col("_h") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo")))
                      .alias("_q")))
    out = interp.groupBy(*ks, "n").agg(*[
        F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(_qname(p)) for i, p in enumerate(probs)])
    return out


def approx_group_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                           probs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Like :func:`exact_group_quantiles` from a mergeable sketch per group."""
    ks = list(keys)
    data = df.where(F.col(value).isNotNull())
    for k in ks:
        data = data.where(F.col(k).isNotNull())
    agg = data.groupBy(*ks).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, list(probs), accuracy).alias("_qs"))
    return agg.select(*ks, "n", *[F.col("_qs")[i].alias(_qname(p)) for i, p in enumerate(probs)])
