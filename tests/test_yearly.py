import pytest
from pyspark.sql import functions as F

from hiremill.plans import reports, yearly


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request, spark, tmp_path_factory):
    """Each table folder's hires, and a copy laid out by year whose even ids came later."""
    folder = request.getfixturevalue(request.param)
    hires = spark.read.parquet(f"{folder}/hired_employees.parquet")
    path = str(tmp_path_factory.mktemp("hires") / "by-year")
    late = F.coalesce(F.col("id") % 2 == 0, F.lit(False))
    yearly.write_by_year(hires.where(~late), path)
    yearly.write_by_year(hires.where(late), path, add=True)
    return folder, hires, spark.read.parquet(path)


def rows(df):
    return sorted(map(str, df.collect()))


def test_reports_over_the_copy_equal_those_over_the_table(spark, tables):
    folder, hires, copy = tables
    departments, jobs = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("departments", "jobs"))
    assert rows(copy.select(hires.columns)) == rows(hires)
    for year in (2019, 2021, 1900):
        for report, dims in ((reports.quarterly_report, (departments, jobs)), (reports.departments_above_mean, (departments,))):
            assert rows(report(copy, *dims, year)) == rows(report(hires, *dims, year))
        assert rows(reports.hires_in_year(copy, year)) == rows(reports.hires_in_year(hires, year))


def test_only_the_years_files_are_read(tables):
    _, hires, copy = tables
    wanted = reports.hires_in_year(copy, 2021)
    found = wanted.collect()
    scan = wanted._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    read = scan.metrics().apply("numOutputRows").value()
    assert len(found) == read < hires.count()
    assert "PartitionFilters: [isnotnull(hire_year" in scan.toString()
