"""Panel time-series operators over one row per (key, date).

Windows are partitioned by the series key, so each task holds whole series
of some keys and the data is shuffled once per distinct partitioning; frames
that share a partitioning and order share one exchange and one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelmark.functions import pearson, ratio, round_half_away

BASKET = ("QXR", "ZVT", "JQP")


def _w(key: str | Sequence[str], order: str) -> Window:
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys).orderBy(order)


def daily_returns(prices: DataFrame, key: str = "ticker", order: str = "date",
                  value: str = "close") -> DataFrame:
    """Adds ``daily_return = value / previous value - 1``.

    NULL on a series' first row, when either value is NULL, or when the
    previous value is 0.
    """
    prev = F.lag(value).over(_w(key, order))
    return prices.withColumn("daily_return", ratio(F.col(value), prev) - F.lit(1.0))


def moving_averages(prices: DataFrame, sizes: Sequence[int] = (7, 30), key: str = "ticker",
                    order: str = "date", value: str = "close", partial: bool = False) -> DataFrame:
    """Adds ``ma_<n>``: the mean of ``value`` over the row and the ``n - 1`` rows before it.

    Windows count rows, not days. By default a mean stays NULL until ``n``
    rows exist; with ``partial`` the shorter windows at the start count.
    """
    out = prices
    base = _w(key, order)
    for n in sizes:
        frame = base.rowsBetween(1 - n, 0)
        avg = F.avg(value).over(frame)
        if not partial:
            avg = F.when(F.count(F.lit(1)).over(frame) == n, avg)
        out = out.withColumn(f"ma_{n}", avg)
    return out


def relative_volume(prices: DataFrame, n: int = 20, key: str = "ticker", order: str = "date",
                    value: str = "volume") -> DataFrame:
    """``volume_x``: volume over the mean of the non-null volumes of up to ``n`` previous rows."""
    baseline = F.avg(value).over(_w(key, order).rowsBetween(-n, -1))
    return prices.select(key, order, ratio(F.col(value), baseline).alias("volume_x"))


def leave_one_out_mean(returns: DataFrame, key: str = "ticker", order: str = "date",
                       value: str = "daily_return") -> DataFrame:
    """Mean return of the other series on the same date, and own return minus it.

    Uses ``(sum - own) / (count - 1)`` from one per-date aggregate joined back,
    not a self-join. Rows with a NULL return are left out.
    """
    present = returns.where(F.col(value).isNotNull()).select(key, order, value)
    # one row per trading date: bounded by the calendar, not by the number of series
    per_day = F.broadcast(present.groupBy(order).agg(F.sum(value).alias("_s"),
                                                     F.count(value).alias("_c")))
    others = ratio(F.col("_s") - F.col(value), F.col("_c") - F.lit(1))
    return (present.join(per_day, order)
            .select(key, order, value, others.alias("others"))
            .withColumn("specific", F.col(value) - F.col("others")))


def rebase_index(df: DataFrame, key: str | None, order: str, value: str,
                 places: int | None = 2, name: str = "index") -> DataFrame:
    """Each series as ``100 * value / value at its earliest order``.

    NULL when that first value is 0 or NULL. When the earliest order repeats,
    the smallest of its values is the base, so the result never depends on
    row order. ``key=None`` treats the frame as one series (use only after
    reducing it to a few rows, such as months).
    """
    w = (Window.partitionBy(key) if key else Window.partitionBy()).orderBy(
        F.col(order).asc(), F.col(value).asc_nulls_last())
    first = F.first(value).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    idx = ratio(F.col(value) * 100.0, first)
    if places is not None:
        idx = round_half_away(idx, places)
    cols = ([key] if key else []) + [order]
    return df.select(*cols, idx.alias(name))


def basket_correlation(returns: DataFrame, basket: Sequence[str] = BASKET, key: str = "ticker",
                       order: str = "date", value: str = "daily_return") -> DataFrame:
    """Pearson correlation of each basket series with every other series.

    The basket's values are pivoted to one row per date (one column per
    member, bounded by the basket size), joined to every row on the date, and
    all pairs of a ``y`` series are reduced in one aggregate. No row is
    repeated per basket member; correlations are over dates where both values
    are present, NULL when a deviation is 0. A series has one value per date:
    repeated (key, date) rows are first reduced to their mean, which needs no
    shuffle of its own after a window partitioned by the key.
    """
    members = list(dict.fromkeys(basket))
    slot = {m: f"_b{i}" for i, m in enumerate(members)}
    returns = (returns.where(F.col(value).isNotNull()).groupBy(key, order)
               .agg(F.avg(value).alias(value)))
    wide = (returns.where(F.col(key).isin(members))
            .groupBy(order)
            .agg(*[F.first(F.when(F.col(key) == m, F.col(value)), ignorenulls=True).alias(slot[m])
                   for m in members]))
    joined = returns.join(wide, order)
    aggs = []
    for m in members:
        both = F.col(slot[m]).isNotNull()
        aggs.append(pearson(slot[m], value).alias(f"{slot[m]}_corr"))
        aggs.append(F.count_if(both).alias(f"{slot[m]}_n"))
    per_y = joined.groupBy(key).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(m).alias("x_ticker"), F.col(f"{slot[m]}_corr").alias("corr"),
                              F.col(f"{slot[m]}_n").alias("_n")) for m in members])
    return (per_y.select(F.col(key).alias("y_ticker"), F.inline(rows))
            .where((F.col("_n") > 0) & (F.col("x_ticker") != F.col("y_ticker")))
            .select("x_ticker", "y_ticker", "corr"))


def robust_scale(df: DataFrame, keys: str | Sequence[str], value: str) -> DataFrame:
    """Rows with a value, and their group's ``median`` and ``mad`` (median absolute deviation).

    Medians are exact (``percentile`` interpolates between the middle values). Both run as
    window aggregates over the same partitioning, so the data is shuffled once
    and each group (one series, bounded by its length) is buffered in one task.
    """
    w = Window.partitionBy(*([keys] if isinstance(keys, str) else keys))
    med = df.where(F.col(value).isNotNull()).withColumn("median", F.percentile(value, 0.5).over(w))
    return med.withColumn("mad", F.percentile(F.abs(F.col(value) - F.col("median")), 0.5).over(w))


def robust_score(value: str) -> Column:
    """``(x - median) / (1.4826 * MAD)`` by the columns of :func:`robust_scale`, 0 when the MAD is 0."""
    return F.when(F.col("mad") == 0, F.lit(0.0)).otherwise((F.col(value) - F.col("median")) / (F.lit(1.4826) * F.col("mad")))


def robust_z(df: DataFrame, keys: str | Sequence[str], value: str,
             name: str = "robust_z") -> DataFrame:
    """The robust score of each non-null value within its own group."""
    return robust_scale(df, keys, value).withColumn(name, robust_score(value)).drop("median", "mad")


def trailing_mean(value: str, n: int, key: str = "ticker", order: str = "date") -> Column:
    """Mean over the row and up to ``n - 1`` rows before it (partial windows count)."""
    return F.avg(value).over(_w(key, order).rowsBetween(1 - n, 0))
