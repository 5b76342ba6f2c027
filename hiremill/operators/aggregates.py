"""Aggregations behind the reports and the key checks.

All of them aggregate partially before the shuffle (map-side combine), so a
hot key such as department 7 costs one partial row per task, not a third of
the data in one task.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiremill.functions.datetime import hire_quarter

QUARTERS = ["q1", "q2", "q3", "q4"]


def quarter_counts(df: DataFrame, keys: list[str | Column], ts: str = "datetime") -> DataFrame:
    """Per group, four filtered counts of rows by quarter of ``ts`` (zero when none).

    One pass with ``count_if``: a pivot would leave NULL in empty cells.
    """
    q = hire_quarter(ts)
    return df.groupBy(*keys).agg(*[F.count_if(q == F.lit(i + 1)).alias(name) for i, name in enumerate(QUARTERS)])


def first_per_key(df: DataFrame, key: list[str], order: str, flag: str = "is_first") -> DataFrame:
    """Add ``flag``: true on the row with the smallest ``order`` among rows sharing ``key``.

    The smallest order per key is found by a partial aggregation and joined
    back, so a key that holds a large share of the rows is never sorted in one
    task. Rows whose key has a NULL part are each their own first.
    """
    has_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    firsts = (df.where(has_key)
              .groupBy(*key).agg(F.min(order).alias("__first")))
    joined = df.join(firsts, on=key, how="left")
    return joined.withColumn(flag, F.col("__first").isNull() | (F.col(order) == F.col("__first"))).drop("__first")


def running_total(df: DataFrame, order: str, value: str, into: str, block: int = 10_000) -> DataFrame:
    """``df`` with the sum of ``value`` over all rows of lower ``order`` (a unique whole number) in ``into``.

    Rows are summed within blocks of ``block`` consecutive numbers. Only the blocks' totals, one
    row each, go through one task.
    """
    blocked = df.withColumn("__block", F.floor(F.col(order) / block))
    totals = blocked.groupBy("__block").agg(F.sum(value).alias("__total"))
    earlier = totals.select("__block", (F.sum("__total").over(Window.orderBy("__block")) - F.col("__total")).alias("__earlier"))
    within = F.sum(value).over(Window.partitionBy("__block").orderBy(order)) - F.col(value)
    return (blocked.withColumn(into, within).join(earlier, "__block")
            .withColumn(into, F.col(into) + F.col("__earlier")).drop("__block", "__earlier"))


def bootstrap_interval(values: DataFrame, groups: list[str], value: str, order: list[str],
                       resamples: int = 1000, seed: int = 0, low: float = 0.025,
                       high: float = 0.975) -> DataFrame:
    """Percentile bootstrap interval of each group's mean.

    Spark gathers each group's values in a fixed order (by ``order``); a
    group's size is bounded by the jobs dimension, not by the data. A
    vectorised pandas UDF then resamples many groups per Arrow batch:
    ``resamples`` draws of ``n`` values with replacement, the mean of each
    draw, and the ``low`` and ``high`` percentiles of those means (linear
    interpolation). Each group's random stream is seeded from a hash of (seed,
    group), so reruns and recomputed tasks give the same numbers.

    Output: groups..., mean_<value> (exact mean), lower, upper.
    """
    @F.pandas_udf("struct<lower: double, upper: double>")
    def interval(vals: pd.Series, seeds: pd.Series) -> pd.DataFrame:
        lows, highs = [], []
        for v, s in zip(vals, seeds):
            v = np.asarray(v, dtype="float64")
            rng = np.random.default_rng(int(s) & 0xFFFFFFFFFFFFFFFF)
            means = v[rng.integers(0, len(v), size=(resamples, len(v)))].mean(axis=1)
            lo, hi = np.percentile(means, [low * 100, high * 100])
            lows.append(float(lo))
            highs.append(float(hi))
        return pd.DataFrame({"lower": lows, "upper": highs})

    gathered = (values.groupBy(*groups)
                .agg(F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in order],
                                                          F.col(value).cast("double").alias("__v"))))
                     .alias("__rows"),
                     F.avg(value).cast("double").alias("mean_" + value)))
    seeds = F.xxhash64(F.lit(seed), *[F.col(g) for g in groups])
    with_interval = gathered.select(*groups, "mean_" + value,
                                    interval(F.transform("__rows", lambda r: r["__v"]), seeds).alias("__iv"))
    return with_interval.select(*groups, "mean_" + value, "__iv.lower", "__iv.upper")
