"""Mix sources to target weights with exact quotas, in DataFrame operations only.

Every document gets a random key from its id, which permutes its source and
deals it to one of ``BLOCKS`` blocks. A source's quota is a number of whole
passes over its documents and a part of one more pass: the blocks, and then
the keys inside one block, up to the point where the quota is met.

Blocks go to output shards by a splitting tree. Each node deals its blocks to
two halves in random order, so that the number of a source's blocks on either
side is a multivariate hypergeometric draw and all quotas stay exact. Each
shard is then shuffled by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelmark.llm.ordering import pinned, stored, with_row_key

SPACES = r"[\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_PASSES = 3
DIGIT_BITS = 10          # keys are cut in digits of this many bits
DIGITS = 3
STEPS = 2                # a second one passes a document that is far larger than the others
BLOCKS = 1 << DIGIT_BITS  # a block is a value of the first digit


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; 0 for null."""
    plain = F.trim(F.regexp_replace(text, SPACES, " "))
    gaps = F.octet_length(plain) - F.octet_length(F.replace(plain, F.lit(" "), F.lit("")))
    return F.when(F.coalesce(F.length(plain), F.lit(0)) == 0, 0).otherwise(gaps + 1).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_PASSES) -> DataFrame:
    """Share the sum of all sizes among sources by weight, none above ``most`` times its size.

    ``sizes`` has one row ``source, source_size`` for each source. Weights are
    dealt in turn in the order of the names' code points, null last. What a
    capped source can't take is shared anew by weight. Sources reach their cap
    in the order of cap over weight. In that order, the share of a unit of
    weight with all sources before at their cap rises while that is so and
    falls after, so its largest value is the final one.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    known = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * most)
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    before, onwards = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
             / F.sum("weight").over(onwards))
    share = F.max("level").over(every) * F.col("weight")
    return known.withColumn("level", level).select(
        "source", "source_size", F.least(F.col("cap").cast("double"), share).alias("target"))


def _digit(k: int) -> Column:
    """The k-th digit of the key, from the top."""
    return F.shiftright("key", DIGIT_BITS * (DIGITS - 1 - k)).bitwiseAND(F.lit(BLOCKS - 1))


def _cut(rows: DataFrame, quota: DataFrame) -> DataFrame:
    """Set ``cut``, the key up to which a source's ``rows`` fit ``left``, and take their sizes from it.

    Digit by digit, sizes are summed by the next digit of the keys; the digit at which the
    sum passes what is left is looked into next. No more than ``BLOCKS`` sums of a source
    ever meet.
    """
    running = Window.partitionBy("source").orderBy("digit")
    quota = quota.withColumn("cut", F.lit(0).cast("long"))
    for k in range(DIGITS):
        width = DIGIT_BITS * (DIGITS - k)
        open_ = quota.select(F.col("source").alias("s"), F.shiftright("cut", width).alias("prefix"), "left")
        here = (rows.join(open_, rows["source"].eqNullSafe(open_["s"]) & (F.shiftright("key", width) == F.col("prefix")))
                .groupBy("source", _digit(k).alias("digit"), "left").agg(F.sum("size").alias("words"))
                .withColumn("upto", F.sum("words").over(running)))
        fits = F.col("upto") <= F.col("left")
        step = here.groupBy(F.col("source").alias("s")).agg(
            F.coalesce(F.min(F.when(~fits, F.col("digit"))), F.lit(BLOCKS)).alias("digit"),
            F.coalesce(F.max(F.when(fits, F.col("upto"))), F.lit(0)).alias("used"))
        unit = 1 << (width - DIGIT_BITS)
        quota = stored(quota.join(step, quota["source"].eqNullSafe(step["s"]), "left")
                       .withColumn("cut", F.col("cut") + F.coalesce("digit", F.lit(0)) * unit)
                       .withColumn("left", F.col("left") - F.coalesce("used", F.lit(0)))
                       .drop("s", "digit", "used"))
    return quota


def _in_last_pass() -> Column:
    """Whether the last, partial pass takes a document, by its source's ``steps`` and ``extra``."""
    in_step = lambda t: (F.col("key") >= t["low"]) & (F.col("key") < t["cut"]) & (F.col("size") <= t["most"])
    return F.exists("steps", in_step) | F.array_contains("extra", F.col("id"))


def _of_source(rows: DataFrame, quota: DataFrame) -> DataFrame:
    """Rows with the quota of their source."""
    mine = quota.withColumnRenamed("source", "s")
    return rows.join(mine, rows["source"].eqNullSafe(mine["s"])).drop("s")


def source_quotas(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Turn targets into whole ``passes`` and what a last, partial pass takes.

    The last pass takes documents in the order of their keys until one doesn't fit what is
    left of the target, and once more behind it those that fit: each of its ``steps`` takes
    the keys from ``low`` to below ``cut`` with at most ``most`` words. What is left is then
    smaller than a common document, and is filled with ``extra`` ones: the largest that fits,
    until none does, then one more if that brings the sum nearer. ``blocks`` are those with
    documents in the last pass.
    """
    passes = F.when(F.col("source_size") > 0, F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(MOST_PASSES))).otherwise(0)
    quota = stored(targets.withColumn("passes", passes.cast("long"))
                   .withColumn("left", F.greatest(F.lit(0.0), F.col("target") - F.col("passes") * F.col("source_size")))
                   .withColumn("low", F.lit(0).cast("long"))
                   .withColumn("steps", F.array().cast("array<struct<low:bigint,cut:bigint,most:double>>")))
    some = rows.where("size > 0")
    for _ in range(STEPS):
        fitting = stored(_of_source(some, quota.select("source", "low", "left")).where("key >= low and size <= left").select("source", "size", "key"))
        # the key at the cut has more words than fit, so the next step starts behind it
        quota = (_cut(fitting, quota.withColumn("most", F.col("left"))).withColumn("steps", F.array_append("steps", F.struct("low", "cut", "most")))
                 .withColumn("low", F.col("cut") + 1).drop("cut", "most"))
    quota = quota.drop("low").withColumn("extra", F.array().cast("array<bigint>"))
    fits = F.col("size") <= F.col("left")
    nearer = ~fits & (F.col("size") < 2 * F.col("left"))
    for chosen, best in ((fits, F.max_by), (nearer, F.min_by)):
        more = True
        while more:
            untaken = _of_source(some, quota).where(chosen & ~_in_last_pass())
            found = stored(untaken.groupBy(F.col("source").alias("s")).agg(best(F.struct("size", "id"), F.struct("size", "id")).alias("one")))
            more = chosen is fits and not found.isEmpty()
            quota = stored(quota.join(found, quota["source"].eqNullSafe(found["s"]), "left")
                           .withColumn("extra", F.when(F.col("one").isNull(), F.col("extra")).otherwise(F.array_append("extra", F.col("one.id"))))
                           .withColumn("left", F.col("left") - F.coalesce("one.size", F.lit(0))).drop("s", "one"))
    block = F.shiftright("key", DIGIT_BITS * (DIGITS - 1)).cast("int")
    # at most BLOCKS blocks of a source
    blocks = _of_source(rows, quota).where(_in_last_pass()).groupBy(F.col("source").alias("s")).agg(F.collect_set(block).alias("blocks"))
    return quota.join(blocks, quota["source"].eqNullSafe(blocks["s"]), "left").drop("s", "left")


def block_shards(quotas: DataFrame, depth: int, seed: int) -> DataFrame:
    """Deal every source's taken blocks to ``2**depth`` shards by the splitting tree.

    Returns ``source, pass, block, shard``: at most ``BLOCKS`` blocks of each
    pass and source, whatever the number of documents.
    """
    taken = (F.col("pass") < F.col("passes")) | F.coalesce(F.array_contains("blocks", F.col("block")), F.lit(False))
    slots = (quotas.withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), F.col("passes"))))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))))
             .where(taken).select("source", "pass", "block", F.lit(0).alias("shard")))
    for level in range(depth):
        node = Window.partitionBy("shard")
        draw = F.xxhash64("source", F.col("source").isNull(), "pass", "block", F.lit(level), F.lit(seed))
        place = F.row_number().over(node.orderBy(draw, "source", "pass", "block"))
        right = (place * 2 > F.count("*").over(node) + 1).cast("int")
        slots = slots.withColumn("right", right).select(
            "source", "pass", "block", (F.col("shard") * 2 + F.col("right")).alias("shard"))
    return slots


def plan_mix(rows: DataFrame, seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """Quotas of all sources, and how often the mix takes each document.

    ``rows`` has ``id, source, size``; ids are unique and not null, and null is
    a source like any other. The second table adds ``source_size, target, key``
    and ``takes``, 0 to ``MOST_PASSES``.
    """
    key = F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 64 - DIGIT_BITS * DIGITS)
    rows = pinned(rows.select("id", "source", "size", key.alias("key")))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    quotas = pinned(source_quotas(rows, pinned(source_targets(sizes))))
    takes = F.least(F.col("passes") + _in_last_pass().cast("long"), F.lit(MOST_PASSES))
    planned = _of_source(rows, quotas).select(
        "id", "source", "size", "key", "source_size", "target", takes.alias("takes"))
    return quotas, planned


def draw_mix(quotas: DataFrame, planned: DataFrame, depth: int = 3, seed: int = 11) -> DataFrame:
    """One row for every time a document is taken: ``id, size, pass, shard, place``.

    ``place`` is a random order inside the shard. The same rows and seed give
    the same mix.
    """
    shards = block_shards(quotas, depth, seed).select(F.col("source").alias("s"), "pass", "block", "shard")
    taken = (planned.where("takes > 0")
             .withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), F.col("takes") - 1)))
             .withColumn("block", F.shiftright("key", DIGIT_BITS * (DIGITS - 1)).cast("int")))
    shards = shards.withColumnRenamed("pass", "p").withColumnRenamed("block", "b")
    here = taken["source"].eqNullSafe(shards["s"]) & (taken["pass"] == shards["p"]) & (taken["block"] == shards["b"])
    return taken.join(shards, here).select("id", "size", "pass", "shard", F.xxhash64("id", "pass", F.lit(seed + 1)).alias("place"))


def mix_sources(docs: DataFrame, depth: int = 3, seed: int = 11) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as it is taken, shard after shard.

    ``docs`` has ``doc_id, source, text`` and any other columns, which are
    returned alone. Sizes are words; a null text has none and isn't taken. Rows are
    drawn by their place in ``docs``, as ids may be null or repeated.
    """
    rows = with_row_key(docs)
    quotas, planned = plan_mix(rows.select(F.col("_row").alias("id"), "source", word_count(F.col("text")).alias("size")), seed)
    drawn = draw_mix(quotas, planned, depth, seed).select(F.col("id").alias("_id"), F.col("shard").alias("_shard"), F.col("place").alias("_place"))
    return (rows.join(drawn, rows["_row"] == drawn["_id"])
            .repartitionByRange("_shard", "_place").sortWithinPartitions("_shard", "_place").select(*docs.columns))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix of all ``documents`` takes from each document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    quotas, planned = plan_mix(docs.select(F.col("doc_id").alias("id"), "source", word_count(F.col("text")).alias("size")))
    taken = draw_mix(quotas, planned).groupBy("id").agg(F.sum("size").alias("taken"))
    return planned.join(taken, "id", "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"))
