"""Lookups of a few ids in a large table whose files all span the same ids."""

import pytest
from pyspark.sql import functions as F

from hiremill.operators.joins import FEW_KEYS, within_key_range
from hiremill.plans import ingest
from hiremill.sources.store import TableStore


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Made-up jobs 0 to 79,999; each of eight files holds every eighth of them."""
    found = TableStore(spark, str(tmp_path_factory.mktemp("store")))
    jobs = spark.range(80_000).select("id", F.concat(F.lit("Job "), "id").alias("job"))
    found.append("jobs", jobs.repartitionByRange(8, F.col("id") % 8))
    return found


def rows_read(df):
    """The rows that the scan of a plan without a shuffle hands on."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().collectLeaves().apply(0).metrics().apply("numOutputRows").value()


def keys(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "id long")


def test_files_without_the_ids_are_passed_over(spark, store):
    scattered = [None, *range(3, 80_000, 8000), 90_003]
    found = within_key_range(store.read("jobs").select("id"), keys(spark, scattered))
    assert sorted(r.id for r in found.collect()) == scattered[1:-1]
    assert rows_read(found) == 10_000


def test_many_or_neighbouring_ids_are_looked_up_by_range(spark, store):
    for ids in (range(500, 600), range(0, 80_000, 40)):
        found = {r.id for r in within_key_range(store.read("jobs").select("id"), keys(spark, ids)).collect()}
        assert set(ids) <= found and len(found) == max(ids) - min(ids) + 1
    assert len(range(0, 80_000, 40)) > FEW_KEYS
    assert within_key_range(store.read("jobs"), keys(spark, [None])).count() == 0


@pytest.mark.parametrize("few", [FEW_KEYS, 0])
def test_verdicts_do_not_depend_on_the_kind_of_lookup(spark, store, monkeypatch, few):
    monkeypatch.setattr("hiremill.operators.joins.FEW_KEYS", few)
    clean = spark.createDataFrame(
        [("jobs", 5), ("jobs", 70_005), ("jobs", 100_000), ("departments", 5), ("departments", 9000)], "table_name string, id long")
    marked = ingest.mark_stored(clean, {name: store.read(name) for name in ("departments", "jobs", "hired_employees")})
    assert {(r.table_name, r.id) for r in marked.collect() if r.stored} == {("jobs", 5), ("jobs", 70_005)}
    assert marked.count() == 5
