"""Joins of the fact table to its dimensions.

The dimensions are Parquet tables whose size Spark knows, so it broadcasts them
while they are small and otherwise plans a shuffle join, whose hot keys adaptive
execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_dimension(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str = "id",
                   how: str = "inner") -> DataFrame:
    """Equi-join ``fact.fact_key = dim.dim_key``; the dimension's key column is dropped.

    Inner joins drop facts whose key is NULL or unknown, as the reports require.
    """
    d = dim.withColumnRenamed(dim_key, f"__{fact_key}")
    joined = fact.join(d, fact[fact_key] == d[f"__{fact_key}"], how)
    return joined.drop(f"__{fact_key}")


def star_join(fact: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Hires with both dimension names; a hire needs a matching department and job."""
    with_dept = join_dimension(fact, departments.select("id", "department"), "department_id")
    return join_dimension(with_dept, jobs.select("id", "job"), "job_id")


# Up to so many keys, far apart, are looked up one by one (an insert request holds at most as many records).
FEW_KEYS = 1000


def within_key_range(big: DataFrame, probe: DataFrame, key: str = "id", probe_key: str | None = None) -> DataFrame:
    """The rows of ``big`` that may have one of ``probe``'s keys: those in the range of the keys, or fewer.

    Looking up a set of keys in a large stored table only needs the stored
    rows between the smallest and largest probe key. The bounds are computed
    first (one small aggregation) and applied as literals, so they reach the
    Parquet reader as pushed filters and row groups outside the range are
    skipped by their statistics -- for new ids above every stored one, almost
    the whole table. No row of ``big`` outside the range can match a probe key.

    A few keys that lie far apart would still span most of the table. They are
    pushed down as well, and row groups whose Bloom filter has none of them are skipped.
    """
    probed = F.col(probe_key or key)
    lo, hi, n = probe.agg(F.min(probed), F.max(probed), F.count(probed)).first()
    near = in_key_range(big, lo, hi, key)
    if are_scattered(lo, hi, n):
        return with_keys(near, [row[0] for row in probe.where(probed.isNotNull()).select(probed).distinct().collect()], key)
    return near


def are_scattered(lo: int | None, hi: int | None, n: int) -> bool:
    """Whether ``n`` keys between ``lo`` and ``hi`` are few and leave most of that range out."""
    return lo is not None and n <= FEW_KEYS and hi - lo >= 10 * n


def with_keys(big: DataFrame, keys: list[int], key: str = "id") -> DataFrame:
    """``big`` restricted to rows with one of ``keys``.

    The keys reach the Parquet reader if the session's ``spark.sql.parquet.pushdown.inFilterThreshold``
    allows so many; otherwise only their range does.
    """
    return big.where(F.col(key).isin(keys))


def in_key_range(big: DataFrame, lo, hi, key: str = "id") -> DataFrame:
    """``big`` restricted to ``lo <= key <= hi`` (no rows when the range is empty)."""
    if lo is None:
        return big.where(F.lit(False))
    return big.where(F.col(key).between(F.lit(lo), F.lit(hi)))
