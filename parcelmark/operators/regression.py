"""Least squares over any number of rows, from sums that Spark adds up."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_least_squares(df: DataFrame, target: str, numbers: Sequence[str], labels: Sequence[str], name: str) -> DataFrame:
    """Add ``name``, the least-squares fit of ``target`` on numbers and labels.

    Terms are a constant, each column of ``numbers``, and an indicator for each value of each
    column of ``labels``, null being a value like any other. All that the fit needs are means
    and covariances of each combination of labels; their number is bounded by the labels'
    value lists, and only they reach the driver. Terms may depend on each other: the shortest
    of all solutions is taken, and all fit alike. Rows that lack the target or a number don't
    count, and the fit is null where a number is.
    """
    terms = [*numbers, target]
    known = reduce(lambda x, y: x & y, [F.col(c).isNotNull() for c in terms])
    pairs = [(a, b) for i, a in enumerate(terms) for b in terms[i:]]
    groups = df.where(known).groupBy(*labels).agg(
        F.count("*").alias("_n"), *[F.avg(c).alias(f"_mean_{i}") for i, c in enumerate(terms)],
        *[F.covar_pop(a, b).alias(f"_cov_{i}") for i, (a, b) in enumerate(pairs)]).collect()
    if not groups:
        return df.withColumn(name, F.lit(None).cast("double"))
    n = np.array([g["_n"] for g in groups], float)
    means = np.array([[g[f"_mean_{i}"] for i in range(len(terms))] for g in groups], float)
    centre = n @ means / n.sum()
    means -= centre
    inner = np.zeros((len(terms), len(terms)))  # sums of products within and between groups
    for i, (a, b) in enumerate(pairs):
        x, y = terms.index(a), terms.index(b)
        inner[x, y] = inner[y, x] = n @ np.array([g[f"_cov_{i}"] for g in groups], float) + n @ (means[:, x] * means[:, y])
    values = [list(dict.fromkeys(g[c] for g in groups)) for c in labels]
    marks = np.concatenate([np.ones((len(groups), 1)), *[[[float(g[c] == v) for v in vs] for g in groups] for c, vs in zip(labels, values, strict=True)]], axis=1)
    k = len(numbers)
    across = marks.T @ (n[:, None] * means)
    left = np.block([[inner[:k, :k], across[:, :k].T], [across[:, :k], marks.T @ (n[:, None] * marks)]])
    right = np.r_[inner[:k, k], across[:, k]]
    scale = 1 / np.sqrt(np.where(np.diag(left) > 0, np.diag(left), 1))
    weights = scale * np.linalg.lstsq(left * np.outer(scale, scale), right * scale, rcond=1e-12)[0]
    base = marks @ weights[k:] + centre[k] - centre[:k] @ weights[:k]
    kinds = {f.name: f.dataType.simpleString() for f in df.schema}
    offsets = df.sparkSession.createDataFrame([(*[g[c] for c in labels], float(b)) for g, b in zip(groups, base, strict=True)],
                                              ", ".join([*[f"_label_{i} {kinds[c]}" for i, c in enumerate(labels)], "_base double"]))
    same = reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col(f"_label_{i}")) for i, c in enumerate(labels)])
    fit = sum((F.col(c) * float(w) for c, w in zip(numbers, weights, strict=False)), F.col("_base"))
    return df.join(F.broadcast(offsets), same, "left").withColumn(name, fit).select(*df.columns, name)
