"""Headerless CSV files read line by line.

Historic files arrive as one row per physical line (``file_name``,
``line_no``, ``line``). Each line is one record: fields split on commas outside
double quotes, a quoted section loses its quotes, a doubled quote inside it
stands for one quote, and a quote left open runs to the end of the line. A
carriage return is an ordinary character. Splitting is a per-row regular
expression, so files of any size parse in parallel with no shuffle.

Field rules follow the historic loader: a field is NULL when empty or a null
token, text keeps its blanks, and integer fields accept blanks and an integral
decimal such as ``12.0``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremill.functions.datetime import parse_hire_datetime
from hiremill.functions.text import int_field_ok, null_if_token, parse_int_field

# One field preceded by its comma: characters other than comma and quote, or
# quoted sections in which a doubled quote stands for one quote (an unclosed
# section runs to the end). The line is read with a comma put in front.
FIELD_PATTERN = r',((?:[^,"]|"(?:[^"]|"")*+"?)*+)'
# A quoted section inside one field, with its inner text as group 1.
QUOTED_SECTION = r'"((?:[^"]|"")*+)"?'

HIRE_FIELDS = ["id", "name", "datetime", "department_id", "job_id"]


def read_csv_lines(spark: SparkSession, path: str, file_name: str | None = None) -> DataFrame:
    """Read a text file as (file_name, line_no, line) rows, one per physical line.

    Line numbers increase with position in the file (gaps allowed): each file
    split keeps its own order and ``monotonically_increasing_id`` orders the
    splits, so no shuffle or single-task numbering is needed.
    """
    df = spark.read.option("lineSep", "\n").text(path)
    name = F.lit(file_name) if file_name else F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1)
    # A carriage return right before the line feed belongs to a CRLF line
    # break; any other carriage return is an ordinary character of the line.
    line = F.regexp_replace("value", r"\r\z", "")
    return df.select(name.alias("file_name"),
                     (F.monotonically_increasing_id() + 1).alias("line_no"),
                     line.alias("line"))


def is_blank(line: Column | str) -> Column:
    line = F.col(line) if isinstance(line, str) else line
    return F.trim(line) == ""


def split_fields(line: Column | str) -> Column:
    """The fields of one CSV line, unquoted, as ``array<string>``."""
    line = F.col(line) if isinstance(line, str) else line
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    unquoted = F.transform(raw, lambda t: F.regexp_replace(F.regexp_replace(t, QUOTED_SECTION, "$1"), '""', '"'))
    return F.when(F.contains(line, F.lit('"')), unquoted).otherwise(F.split(line, ","))


def scan_hire_lines(lines: DataFrame, keep_text: bool = False) -> DataFrame:
    """Parse non-blank hires lines into five positional columns, without validation.

    Output: line_no, id, name, datetime, department_id, job_id, int_ok,
    too_many_fields (plus line, field texts and field_count when ``keep_text``).
    """
    fields = split_fields("line")
    df = (lines.where(~is_blank("line"))
          .select("line_no", "line", fields.alias("f"))
          .select("line_no", "line", F.size("f").alias("field_count"),
                  *[null_if_token(F.get("f", i)).alias(f"{name}_text") for i, name in enumerate(HIRE_FIELDS)]))
    df = (df.withColumn("id", parse_int_field("id_text"))
          .withColumn("department_id", parse_int_field("department_id_text"))
          .withColumn("job_id", parse_int_field("job_id_text"))
          .withColumn("datetime", parse_hire_datetime("datetime_text"))
          .withColumn("int_ok", int_field_ok("id_text", "id") & int_field_ok("department_id_text", "department_id")
                      & int_field_ok("job_id_text", "job_id"))
          .withColumn("too_many_fields", F.col("field_count") > F.lit(len(HIRE_FIELDS)))
          .withColumnRenamed("name_text", "name"))
    cols = ["line_no", "id", "name", "datetime", "department_id", "job_id", "int_ok", "too_many_fields"]
    if keep_text:
        cols += ["line", "field_count", "id_text", "datetime_text", "department_id_text", "job_id_text"]
    return df.select(*cols)


def scan_dimension_lines(lines: DataFrame) -> DataFrame:
    """Parse non-blank ``id,name`` lines; the name keeps the blank after the comma.

    Output: file_name, line_no, id, name, field_count (plus id_text).
    """
    fields = split_fields("line")
    return (lines.where(~is_blank("line"))
            .select("file_name", "line_no", fields.alias("f"))
            .select("file_name", "line_no",
                    null_if_token(F.get("f", 0)).alias("id_text"),
                    null_if_token(F.get("f", 1)).alias("name"),
                    F.size("f").alias("field_count"))
            .withColumn("id", parse_int_field("id_text"))
            .select("file_name", "line_no", "id", "name", "field_count", "id_text"))
