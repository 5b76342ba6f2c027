"""Forecast of each department's hires per quarter of the coming year.

Two plain forecasts are mixed: the hires of the same quarter a year before, which follow the
season and recent change, and the mean per quarter of the last three years, which evens out chance. How much of
each is decided by the past: the mix that would have foretold the last known year best, summed over all departments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremill.functions.datetime import hire_quarter, hire_year, ntz_literal
from hiremill.plans.reports import DEFAULT_YEAR
from hiremill.session import materialize
from hiremill.sources.store import read_table

WINDOW = 3  # years in the mean
MIXES = [0.0, 0.25, 0.5, 0.75, 1.0]  # shares of the same quarter a year before
COVERED = 0.1  # a year with fewer hires than this share of the busiest one lies before the records begin


def _year(year: int) -> str:
    return f"in_{year}"


def department_history(hires: DataFrame, departments: DataFrame, year: int) -> DataFrame:
    """Per department id with a hire up to the end of ``year``: its hires in each quarter of the years around it.

    ``in_<y>`` holds four counts for the year after ``year``, for ``year`` itself and for the ``WINDOW`` years before.
    """
    counted = (hires.where(F.col("datetime") < ntz_literal(f"{year + 2:04d}-01-01 00:00:00"))
               .select("department_id", hire_year("datetime").alias("year"), hire_quarter("datetime").alias("quarter"))
               .join(departments.select(F.col("id").alias("department_id")), "department_id", "left_semi"))
    quarters = [F.array(*(F.count_if((F.col("year") == y) & (F.col("quarter") == q)) for q in range(1, 5))).alias(_year(y))
                for y in range(year - WINDOW, year + 2)]
    return counted.groupBy("department_id").agg(F.min("year").alias("first"), *quarters).where(F.col("first") <= year).drop("first")


def hires_of(*years: int) -> Column:
    """All hires of a department in these years."""
    return F.aggregate(F.concat(*(F.col(_year(y)) for y in years)), F.lit(0).cast("long"), lambda a, b: a + b)


def forecasts(after: int, since: Column, mix: Column) -> Column:
    """Four forecasts for the year that follows ``after``; years before ``since`` hold no data and do not count."""
    mean = hires_of(*range(after - WINDOW + 1, after + 1)) / (4 * F.greatest(F.lit(1), F.least(F.lit(WINDOW), F.lit(after + 1) - since)))
    return F.transform(_year(after), lambda n: mix * n + (1 - mix) * mean)


def forecast_hires(hires: DataFrame, departments: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """department_id, quarter, forecast and actual hires for the year after ``year``.

    Hires count if they have a time and a stored department. Only ``actual`` looks beyond ``year``.
    """
    history = materialize(department_history(hires, departments, year), "department-history")
    totals = history.agg(F.array(*(F.struct(F.lit(y).alias("year"), F.sum(hires_of(y)).alias("hires"))
                                   for y in range(year - WINDOW, year + 1))).alias("years"))
    busiest = F.array_max(F.col("years.hires"))
    dated = history.withColumn("since", totals.select(
        F.array_min(F.filter("years", lambda y: y["hires"] >= COVERED * busiest))["year"]).scalar())

    def missed(mix: float) -> Column:
        """How far the forecasts for ``year`` itself would have been off."""
        pairs = F.zip_with(forecasts(year - 1, F.col("since"), F.lit(mix)), _year(year), lambda f, n: F.abs(f - n))
        return F.sum(F.aggregate(pairs, F.lit(0.0), lambda a, b: a + b))

    errors = dated.agg(F.array(*(F.struct(missed(m).alias("off"), F.lit(m).alias("mix")) for m in MIXES)).alias("errors"))
    best = errors.select(F.array_min("errors")["mix"]).scalar()
    ahead = dated.withColumn("mix", best).withColumn("forecasts", forecasts(year, F.col("since"), F.col("mix")))
    return ahead.select("department_id", F.posexplode(F.arrays_zip("forecasts", F.col(_year(year + 1)).alias("actual"))).alias("at", "q")).select(
        "department_id", (F.col("at") + 1).alias("quarter"), F.col("q.forecasts").alias("forecast"), F.col("q.actual").alias("actual"))


def run_forecast_hires(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Each department's forecast and real hires in the quarters of the year after ``year``."""
    return forecast_hires(read_table(spark, folder, "hired_employees"), read_table(spark, folder, "departments"), year)
