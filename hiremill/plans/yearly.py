"""A copy of the hires laid out by year, for reports that read one year of many.

The stored table is in the order in which hires arrived, so hires of one year lie in files of all
ages. This copy has a folder per year (``hire_year``), and the reports in ``plans.reports`` read
only the folders of the years they ask for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremill.functions.datetime import hire_year
from hiremill.plans.reports import DEFAULT_YEAR, YEAR_COLUMN, quarterly_report
from hiremill.session import fresh_folder
from hiremill.sources.store import read_table


def by_year(hires: DataFrame) -> DataFrame:
    """``hires`` with their year, a year's rows side by side in as many tasks as their size asks for.

    Adaptive execution splits large years and puts small ones together, so a year with
    most of the hires takes no longer than the others. Hires without a time have no year.
    """
    return hires.withColumn(YEAR_COLUMN, hire_year("datetime")).hint("rebalance", YEAR_COLUMN)


def write_by_year(hires: DataFrame, path: str, add: bool = False) -> None:
    """Write a new copy of the table, partitioned by year, or with ``add`` put new hires into one."""
    by_year(hires).write.mode("append" if add else "errorifexists").partitionBy(YEAR_COLUMN).parquet(path)


def run_hires_by_quarter_partitioned(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Lay the hires out by year, then report ``year`` by quarter from that year's files alone."""
    path = fresh_folder(spark, "hires-by-year")
    write_by_year(read_table(spark, folder, "hired_employees"), path)
    return quarterly_report(spark.read.parquet(path), read_table(spark, folder, "departments"),
                            read_table(spark, folder, "jobs"), year)
