import pytest
from pyspark.sql import functions as F

from hiremill.sources.store import TableStore, with_range

JOBS = "id long, job string"


def test_append_and_replace(spark, tmp_path):
    base = str(tmp_path / "base")
    spark.createDataFrame([(1, "Analyst")], JOBS).write.parquet(base)
    store = TableStore(spark, str(tmp_path / "store"), {"jobs": base})
    store.append("jobs", spark.createDataFrame([(2, "Manager")], JOBS))
    store.append("jobs", spark.createDataFrame([(3, "Clerk")], JOBS))
    assert sorted(r.id for r in store.read("jobs").collect()) == [1, 2, 3]
    store.replace("jobs", spark.createDataFrame([(9, "Pilot")], JOBS))
    store.append("jobs", spark.createDataFrame([(10, "Cook")], JOBS))
    assert sorted(r.id for r in store.read("jobs").collect()) == [9, 10]
    assert [r.id for r in spark.read.parquet(base).collect()] == [1]


def test_a_failed_write_changes_no_table(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.append("jobs", spark.createDataFrame([(1, "Analyst")], JOBS))
    broken = spark.createDataFrame([(2, "x")], "id long, department string").withColumn("id", F.raise_error("made-up failure"))
    with pytest.raises(Exception, match="made-up failure"):
        store.change(replaced={"jobs": spark.createDataFrame([(2, "Manager")], JOBS), "departments": broken})
    assert [r.id for r in store.read("jobs").collect()] == [1] and store.read("departments").count() == 0


def test_ranges_are_overwritten_whole(spark, tmp_path):
    """Made-up rows of batches 7, 105 and 230, of which the last two are judged again and 105 then adds none."""
    rows = lambda *r: with_range(spark.createDataFrame(r, JOBS + ", batch_id long"))
    store = TableStore(spark, str(tmp_path / "store"))
    first = rows((1, "Analyst", 7), (2, "Clerk", 105), (3, "Cook", 230))
    store.write_ranges("jobs", first, first.select("first_batch"))
    assert [r.id for r in store.read("jobs", before=150).collect()] == [1]
    store.write_ranges("jobs", rows((4, "Pilot", 230)), spark.createDataFrame([(100,), (200,)], "first_batch long"))
    for s in (store, TableStore(spark, store.root).recover()):
        assert sorted(map(tuple, s.read("jobs", traced=True).collect())) == [(1, "Analyst", 7), (4, "Pilot", 230)]


def test_empty_table_reads_with_its_schema(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "s"))
    store.create_empty("error_logs")
    df = store.read("error_logs")
    assert df.count() == 0
    assert df.columns == ["id", "timestamp", "endpoint", "error_message", "batch_id", "row_index"]


def test_tables_as_sql_views(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "v"))
    store.create_empty("jobs")
    store.append("jobs", spark.createDataFrame([(5, "Welder")], JOBS))
    store.register_views()
    assert spark.sql("SELECT job FROM jobs WHERE id = 5").first().job == "Welder"
