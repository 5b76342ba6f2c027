"""Headerless CSV exports of the data tables, in the form that the historic import reads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremill.contracts import CSV_FILES, Column as TableColumn
from hiremill.functions.datetime import format_hire_datetime
from hiremill.session import fresh_folder, materialize
from hiremill.sources.store import read_table


def csv_field(column: TableColumn) -> Column:
    """A stored value as a field: NULL is empty, and text is quoted only if it has to be."""
    value = F.col(column.name)
    if column.kind == "datetime":
        value = F.concat(F.translate(format_hire_datetime(column.name), " ", "T"), F.lit("Z"))
    elif column.kind == "string":
        quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
        value = F.when(value.rlike('[,"\\r\\n]'), quoted).otherwise(value)
    return F.coalesce(value.cast("string"), F.lit(""))


def export_lines(tables: dict[str, DataFrame]) -> DataFrame:
    """file_name, id, line: the record of every stored row."""
    return reduce(DataFrame.union, (tables[c.name].select(
        F.lit(file).alias("file_name"), F.col("id").cast("long").alias("id"),
        F.concat_ws(",", *map(csv_field, c.columns)).alias("line")) for file, c in CSV_FILES.items()))


def write_exports(lines: DataFrame, root: str) -> None:
    """Write each file's records as UTF-8 text to the new folder ``<root>/<file_name>``, in parts."""
    for file in CSV_FILES:
        lines.where(F.col("file_name") == file).select("line").write.option("encoding", "UTF-8").text(f"{root}/{file}")


def run_export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three data tables as headerless CSV files; the records written."""
    lines = materialize(export_lines({c.name: read_table(spark, folder, c.name) for c in CSV_FILES.values()}), "export-lines")
    write_exports(lines, fresh_folder(spark, "export"))
    return lines


EXPORT_CSV_SQL = """
WITH quoted AS (
  SELECT 'departments.csv' AS file_name, id, department AS name, '' AS rest FROM departments
  UNION ALL SELECT 'jobs.csv', id, job, '' FROM jobs
  UNION ALL SELECT 'hired_employees.csv', id, name, ',' || coalesce(strftime(datetime, '%Y-%m-%dT%H:%M:%S')
      || CASE WHEN microsecond(datetime) % 1000000 = 0 THEN '' ELSE strftime(datetime, '.%f') END || 'Z', '')
      || ',' || coalesce(department_id::VARCHAR, '') || ',' || coalesce(job_id::VARCHAR, '') FROM hired_employees)
SELECT file_name, id, id || ',' || CASE WHEN regexp_matches(name, '[,"\\r\\n]') THEN '"' || replace(name, '"', '""') || '"'
                                        ELSE coalesce(name, '') END || rest AS line
FROM quoted
"""
