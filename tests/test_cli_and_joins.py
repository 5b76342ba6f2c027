import contextlib
import io

from hiremill.__main__ import jobs, main
from hiremill.operators.joins import join_dimension
from hiremill.plans import reports as R


def test_cli_lists_every_job_with_a_description():
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        assert main(["list"]) == 0
    listed = buf.getvalue().splitlines()
    assert len(listed) == len(jobs()) and all(len(line.split(None, 1)) == 2 for line in listed)


def test_cli_runs_a_job_and_writes_its_result(spark, small, tmp_path):
    out = str(tmp_path / "report")
    assert main(["run", "hires_by_quarter", "--tables", small, "--year", "2021", "--out", out]) == 0
    written = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert written == sorted(tuple(r) for r in R.run_hires_by_quarter(spark, small, 2021).collect())


def test_dimension_join_without_broadcast_gives_the_same_rows(spark, small):
    hires = spark.read.parquet(f"{small}/hired_employees.parquet").select("id", "department_id")
    depts = spark.read.parquet(f"{small}/departments.parquet").select("id", "department")
    shuffled = join_dimension(hires, depts.hint("merge"), "department_id")
    assert sorted(shuffled.collect()) == sorted(join_dimension(hires, depts, "department_id").collect())


def test_cli_passes_the_collation(spark, small, tmp_path):
    out = str(tmp_path / "collated")
    assert main(["run", "hires_by_quarter", "--tables", small, "--collation", "UNICODE_CI", "--out", out]) == 0
    assert spark.read.parquet(out).count() == R.run_hires_by_quarter(spark, small).count()
