import contextlib
import io
import re

import pytest

from hiremill.operators.validation import validate_records
from hiremill.plans import audits, imports, ingest, reports as R
from hiremill.sources.json_batches import explode_records


def plan_text(df, mode="formatted"):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_year_range_reaches_the_scan(spark, small):
    text = plan_text(R.run_hires_by_quarter(spark, small))
    assert "GreaterThanOrEqual(datetime,2021-01-01T00:00)" in text
    assert "LessThan(datetime,2022-01-01T00:00)" in text
    assert "ReadSchema: struct<datetime:timestamp_ntz,department_id:bigint,job_id:bigint>" in text


def test_dimensions_broadcast_and_aggregate_partially(spark, small):
    text = plan_text(R.run_hires_by_quarter(spark, small))
    assert len(re.findall(r"^\(\d+\) BroadcastHashJoin", text, re.M)) == 2
    assert "SortMergeJoin" not in text
    assert "partial_count" in text


def test_mean_is_a_scalar_subquery_not_a_join(spark, small):
    text = plan_text(R.run_departments_above_mean(spark, small))
    assert "Subquery" in text
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


@pytest.mark.parametrize("run", [R.run_hires_by_quarter, R.run_departments_above_mean, R.run_hires_with_names,
                                 audits.run_orphan_hires, audits.run_reject_log_by_column,
                                 imports.run_csv_scan, imports.run_import_quarantine_lines,
                                 ingest.run_record_validation, ingest.run_batch_gate_check])
def test_no_python_in_the_plan(spark, small, run):
    text = plan_text(run(spark, small))
    assert "EvalPython" not in text and "PythonUDF" not in text


@pytest.mark.parametrize("run", [imports.run_import_quarantine_lines, ingest.run_key_violations,
                                 R.run_departments_above_mean_by_year])
def test_no_window_over_one_partition(spark, small, run):
    text = plan_text(run(spark, small))
    assert "SinglePartition" not in text
    for line in text.splitlines():
        if line.strip().startswith("Arguments:") and "specifiedwindowframe" in line.lower():
            assert "partitionBy" not in line or "[]" not in line.split("partitionBy")[0]


def test_key_probe_range_reaches_the_scan(spark, small):
    from hiremill.operators.joins import within_key_range
    hires = spark.read.parquet(f"{small}/hired_employees.parquet").select("id")
    probe = spark.createDataFrame([(500,), (900,)], "id long")
    text = plan_text(within_key_range(hires, probe))
    assert "GreaterThanOrEqual(id,500)" in text and "LessThanOrEqual(id,900)" in text
    empty = spark.createDataFrame([], "id long")
    assert within_key_range(hires, empty).count() == 0


def test_column_rules_are_not_judged_again_by_the_filter(spark, small):
    text = plan_text(ingest.run_column_constraint_violations(spark, small))
    assert "variant" not in text.lower() and "PushedFilters: [IsNotNull(constraint)]" in text


def test_validation_is_short_enough_for_the_jvm_to_compile(spark, small):
    gated, _ = ingest.validated_records(spark.read.parquet(f"{small}/insert_batches.parquet"), stage=True)
    text = plan_text(validate_records(explode_records(gated)), "codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", text)]
    assert sizes and max(sizes) < 8000
