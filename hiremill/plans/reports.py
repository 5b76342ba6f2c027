"""Hiring reports and the numbers behind their charts.

Two reports answer the stakeholders' questions for one calendar year:

* ``quarterly_report``: hires per department name and job name in each
  quarter, ordered by department then job. Groups are the stored names, so
  department ids that share a name merge into one row.
* ``departments_above_mean``: departments (by id) whose hires exceed the mean
  over departments that hired that year, by hires descending.

The plans are the ones Catalyst should run at any scale: the year is a range
on the hire time that reaches the Parquet scan as pushed filters, dimensions
are small enough to be broadcast, counts aggregate partially before the
shuffle, and the mean is a scalar subquery rather than a join. The helpers
that take ``(spark, folder)`` read ``<folder>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiremill.functions.datetime import hire_quarter, hire_year, year_window
from hiremill.operators.aggregates import QUARTERS, bootstrap_interval, quarter_counts
from hiremill.operators.joins import join_dimension, star_join
from hiremill.sources.store import read_table

DEFAULT_YEAR = 2021
HIRE_COLUMNS = ["id", "name", "datetime", "department_id", "job_id"]
# Tables laid out by year (see ``plans.yearly``) are partitioned by this column.
YEAR_COLUMN = "hire_year"


# --- building blocks -------------------------------------------------------

def of_year(hires: DataFrame, year: int) -> DataFrame:
    """The rows of one calendar year. Of a table laid out by year, only that year's files are read."""
    if YEAR_COLUMN in hires.columns:
        hires = hires.where(F.col(YEAR_COLUMN) == year)
    return hires.where(year_window("datetime", year))


def hires_in_year(hires: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Hires whose wall-clock time lies in ``year``; NULL times drop out."""
    return of_year(hires, year).select(*HIRE_COLUMNS)


def hire_year_quarter(hires: DataFrame) -> DataFrame:
    """Calendar year and quarter of each hire with a time (no zone applied)."""
    return (hires.where(F.col("datetime").isNotNull())
            .select("id", hire_year("datetime").alias("year"), hire_quarter("datetime").alias("quarter")))


def hires_with_department(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """Hires with their stored department name; NULL or unknown departments drop out."""
    return (join_dimension(hires.select("id", "name", "datetime", "department_id"),
                           departments.select("id", "department"), "department_id")
            .select("id", "name", "datetime", "department_id", "department"))


def hires_with_names(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Hires with both names; a hire missing either match drops out."""
    return (star_join(hires.select("id", "datetime", "department_id", "job_id"), departments, jobs)
            .select("id", "datetime", "department_id", "department", "job_id", "job"))


def quarterly_report(hires: DataFrame, departments: DataFrame, jobs: DataFrame,
                     year: int = DEFAULT_YEAR, ordered: bool = True, collation: str | None = None) -> DataFrame:
    """department, job, q1..q4 for ``year``, ordered by department then job.

    The order is by code point unless ``collation`` names a Spark collation
    (for example ``"UNICODE_CI"`` or ``"en_USA"``), which then decides it.
    ``ordered=False`` skips the final sort (and its range-partitioning pass)
    for consumers that reshape or aggregate the report further.
    """
    in_year = of_year(hires, year).select("datetime", "department_id", "job_id")
    named = star_join(in_year, departments, jobs)
    report = quarter_counts(named, ["department", "job"])
    if not ordered:
        return report
    if collation:
        return report.orderBy(F.collate("department", collation), F.collate("job", collation))
    return report.orderBy("department", "job")


def quarterly_report_collated(hires: DataFrame, departments: DataFrame, jobs: DataFrame, year: int = DEFAULT_YEAR,
                              collation: str = "UNICODE_CI") -> DataFrame:
    """position, department, job, q1..q4: the quarterly report numbered in the order of a collation.

    Names that the collation holds equal follow each other by code point, departments
    before jobs. The numbering sees one row per pair of names, not the hires.
    """
    report = quarterly_report(hires, departments, jobs, year, ordered=False)
    order = Window.orderBy(F.collate("department", collation), "department", F.collate("job", collation), "job")
    return report.select(F.row_number().over(order).cast("long").alias("position"), *report.columns).orderBy("position")


def quarterly_report_all_years(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """year, department, job, q1..q4 for every year present; one year's rows equal its report."""
    dated = (hires.where(F.col("datetime").isNotNull())
             .select("datetime", "department_id", "job_id"))
    named = star_join(dated, departments, jobs)
    return quarter_counts(named, [hire_year("datetime").alias("year"), "department", "job"])


def hires_per_department(hires: DataFrame, departments: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """department_id, department, hires in ``year``; jobs play no part; shared names stay apart."""
    in_year = of_year(hires, year).select("department_id")
    named = join_dimension(in_year, departments.select("id", "department"), "department_id")
    return named.groupBy("department_id", "department").agg(F.count(F.lit(1)).alias("hires"))


def mean_department_hires(hires: DataFrame, departments: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """One row: departments (that hired in ``year``) and avg_hires (their mean; NULL if none)."""
    counts = hires_per_department(hires, departments, year)
    return counts.agg(F.count(F.lit(1)).alias("departments"), F.avg("hires").cast("double").alias("avg_hires"))


def departments_above_mean(hires: DataFrame, departments: DataFrame, year: int = DEFAULT_YEAR,
                           include_empty: bool = False) -> DataFrame:
    """department_id, department, hires above the mean, by hires descending.

    The mean is over departments that hired in ``year``; with
    ``include_empty`` it is over every stored department, those without a hire
    counting zero. The mean is a scalar subquery: one value, no join.
    """
    counts = hires_per_department(hires, departments, year)
    if include_empty:
        mean = (counts.agg(F.sum("hires").cast("double")).scalar()
                / departments.agg(F.count(F.lit(1)).cast("double")).scalar())
    else:
        mean = counts.agg(F.avg("hires")).scalar()
    return counts.where(F.col("hires") > mean).orderBy(F.desc("hires"), "department_id")


def departments_above_mean_by_year(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """year, department_id, department, hires: each year's above-mean departments.

    Each year's mean is a window over that year's department counts; a window
    partition holds at most one row per department.
    """
    dated = hires.where(F.col("datetime").isNotNull()).select(hire_year("datetime").alias("year"), "department_id")
    named = join_dimension(dated, departments.select("id", "department"), "department_id")
    counts = named.groupBy("year", "department_id", "department").agg(F.count(F.lit(1)).alias("hires"))
    with_mean = counts.withColumn("__mean", F.avg("hires").over(Window.partitionBy("year")))
    return with_mean.where(F.col("hires") > F.col("__mean")).drop("__mean")


def quarter_report_long(report: DataFrame) -> DataFrame:
    """The quarterly report as one row per department, job and quarter, zeros kept."""
    return report.unpivot(["department", "job"], QUARTERS, "quarter", "hires")


def quarter_chart_series(long: DataFrame) -> DataFrame:
    """Per quarter and department name: mean hires over its job rows, their sum and count."""
    return (long.groupBy("quarter", "department")
            .agg(F.avg("hires").cast("double").alias("mean_hires"),
                 F.sum("hires").cast("long").alias("total_hires"),
                 F.count(F.lit(1)).alias("jobs")))


def department_chart_series(above: DataFrame) -> DataFrame:
    """Per department name of the above-mean rows: mean hires (shared names averaged) and rows."""
    return (above.groupBy("department")
            .agg(F.avg("hires").cast("double").alias("mean_hires"), F.count(F.lit(1)).alias("rows")))


def quarter_bootstrap_interval(long: DataFrame, resamples: int = 1000, seed: int = 0) -> DataFrame:
    """95% bootstrap interval of each quarter chart bar's mean (the chart's error bars)."""
    return bootstrap_interval(long, ["quarter", "department"], "hires", ["job"],
                              resamples=resamples, seed=seed)


# --- jobs over a folder of tables -----------------------------------------

def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def run_hires_by_quarter(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR,
                         collation: str | None = None) -> DataFrame:
    """Hires per department and job name in each quarter of ``year``, ordered by department, job."""
    return quarterly_report(*_tables(spark, folder, "hired_employees", "departments", "jobs"), year=year,
                            collation=collation)


def run_hires_by_quarter_collated(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR,
                                  collation: str = "UNICODE_CI") -> DataFrame:
    """The quarterly report in the alphabetical order readers expect, with each row's position."""
    return quarterly_report_collated(*_tables(spark, folder, "hired_employees", "departments", "jobs"), year, collation)


def run_hires_by_quarter_all_years(spark: SparkSession, folder: str) -> DataFrame:
    """The quarterly report for every year present, one row per year, department and job."""
    return quarterly_report_all_years(*_tables(spark, folder, "hired_employees", "departments", "jobs"))


def run_departments_above_mean(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Departments whose hires in ``year`` exceed the mean over departments that hired."""
    return departments_above_mean(*_tables(spark, folder, "hired_employees", "departments"), year=year)


def run_departments_above_mean_all(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Above-mean departments where every stored department, hiring or not, enters the mean."""
    return departments_above_mean(*_tables(spark, folder, "hired_employees", "departments"), year=year,
                                  include_empty=True)


def run_departments_above_mean_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Above-mean departments for every year, each year against its own mean."""
    return departments_above_mean_by_year(*_tables(spark, folder, "hired_employees", "departments"))


def run_hires_in_year(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Stored hires whose wall-clock time lies in ``year``."""
    return hires_in_year(read_table(spark, folder, "hired_employees"), year)


def run_hire_year_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar year and quarter of every hire with a time."""
    return hire_year_quarter(read_table(spark, folder, "hired_employees"))


def run_hires_with_department(spark: SparkSession, folder: str) -> DataFrame:
    """Hires joined to their department name; NULL or unknown departments drop out."""
    return hires_with_department(*_tables(spark, folder, "hired_employees", "departments"))


def run_hires_with_names(spark: SparkSession, folder: str) -> DataFrame:
    """Hires joined to department and job names; a hire missing either drops out."""
    return hires_with_names(*_tables(spark, folder, "hired_employees", "departments", "jobs"))


def run_hires_per_department(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Hires per department id in ``year``, for departments with a hire."""
    return hires_per_department(*_tables(spark, folder, "hired_employees", "departments"), year=year)


def run_mean_department_hires(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Number of hiring departments in ``year`` and their mean hires."""
    return mean_department_hires(*_tables(spark, folder, "hired_employees", "departments"), year=year)


def run_quarter_report_long(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The quarterly report as one row per department, job and quarter, zeros kept."""
    tables = _tables(spark, folder, "hired_employees", "departments", "jobs")
    return quarter_report_long(quarterly_report(*tables, year=year, ordered=False))


def run_quarter_chart_series(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per quarter and department name: mean hires over its jobs, their sum and count."""
    return quarter_chart_series(run_quarter_report_long(spark, folder, year))


def run_department_chart_series(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per department name of the above-mean report: mean hires and rows."""
    return department_chart_series(run_departments_above_mean(spark, folder, year))


def run_bootstrap_interval(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR,
                           resamples: int = 1000, seed: int = 0) -> DataFrame:
    """95% bootstrap interval of each quarter chart bar's mean (1000 seeded resamples)."""
    return quarter_bootstrap_interval(run_quarter_report_long(spark, folder, year), resamples, seed)


# --- the same results stated in SQL ---------------------------------------
# Building blocks stated in plain SQL over tables named as stored, with the
# year as ``{year}``. Tests run them on a second engine and compare rows.

HIRES_IN_YEAR_SQL = """
SELECT id, name, datetime, department_id, job_id FROM hired_employees
WHERE datetime >= TIMESTAMP '{year}-01-01 00:00:00' AND datetime < TIMESTAMP '{next_year}-01-01 00:00:00'
"""

HIRE_YEAR_QUARTER_SQL = """
SELECT id, CAST(year(datetime) AS INTEGER) AS year, CAST(quarter(datetime) AS INTEGER) AS quarter
FROM hired_employees WHERE datetime IS NOT NULL
"""

HIRES_WITH_DEPARTMENT_SQL = """
SELECT h.id, h.name, h.datetime, h.department_id, d.department
FROM hired_employees h JOIN departments d ON h.department_id = d.id
"""

HIRES_WITH_NAMES_SQL = """
SELECT h.id, h.datetime, h.department_id, d.department, h.job_id, j.job
FROM hired_employees h JOIN departments d ON h.department_id = d.id JOIN jobs j ON h.job_id = j.id
"""

def report_sql(template: str, year: int = DEFAULT_YEAR) -> str:
    """An SQL statement of a report with its year filled in."""
    return template.replace("{year}", f"{year:04d}").replace("{next_year}", f"{year + 1:04d}")
