"""Data-quality audits over the stored tables and the reject log.

They explain what the reports silently drop or merge (orphan hires, shared
and near-duplicate department names), which dimension rows carry no hire
(dimension usage), what the historic load let through
(hires missing a required field), what the insert service rejected (the reject
log per day, and per column and problem), and which insert requests were
delivered twice. Each is a scan plus at most one or two partial aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremill.contracts import HIRED_EMPLOYEES
from hiremill.functions.datetime import format_hire_datetime
from hiremill.functions.text import missing_fields_message, name_normal_form
from hiremill.sources.store import read_table

# The fields every hire must carry, in message order.
REQUIRED_HIRE_FIELDS = [c.name for c in HIRED_EMPLOYEES.columns if c.name != "id"]

MISSING_PART = r"(?s)^Missing value in column: (.*)$"
TYPE_PART = r"(?s)^Invalid type for column (.*): Expected (.*), got (.*)$"


def orphan_hires(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """id, department_issue, job_issue for hires whose department or job is NULL or unknown."""
    d = departments.select(F.col("id").alias("__d"), F.lit(True).alias("__dm"))
    j = jobs.select(F.col("id").alias("__j"), F.lit(True).alias("__jm"))
    h = hires.select("id", "department_id", "job_id")
    x = (h.join(d, h["department_id"] == d["__d"], "left")
         .join(j, h["job_id"] == j["__j"], "left"))
    dept = (F.when(F.col("department_id").isNull(), F.lit("null"))
            .when(F.col("__dm").isNull(), F.lit("unknown")))
    job = F.when(F.col("job_id").isNull(), F.lit("null")).when(F.col("__jm").isNull(), F.lit("unknown"))
    return (x.select("id", dept.alias("department_issue"), job.alias("job_issue"))
            .where(F.col("department_issue").isNotNull() | F.col("job_issue").isNotNull()))


def shared_department_names(departments: DataFrame) -> DataFrame:
    """department, ids (ascending), id_count for names held by two or more ids (exact text)."""
    return (departments.groupBy("department")
            .agg(F.sort_array(F.collect_list("id")).alias("ids"), F.count(F.lit(1)).alias("id_count"))
            .where(F.col("id_count") >= 2))


def department_name_variants(departments: DataFrame) -> DataFrame:
    """normal_form, spellings, ids for names that differ only by case or blanks."""
    return (departments.withColumn("normal_form", name_normal_form("department"))
            .groupBy("normal_form")
            .agg(F.array_sort(F.collect_set("department")).alias("spellings"),
                 F.sort_array(F.collect_list("id")).alias("ids"))
            .where(F.size("spellings") >= 2))


def reject_log_daily(logs: DataFrame) -> DataFrame:
    """day, endpoint, rejects, messages per calendar day of the wall-clock log time."""
    return (logs.groupBy(F.to_date("timestamp").alias("day"), "endpoint")
            .agg(F.count(F.lit(1)).alias("rejects"), F.count("error_message").alias("messages")))


def reject_log_by_column(logs: DataFrame) -> DataFrame:
    """endpoint, column_name, problem, occurrences, log_rows from the joined reject messages."""
    parts = (logs.where(F.col("error_message").isNotNull())
             .select("id", "endpoint", F.explode(F.split("error_message", "; ")).alias("part")))
    column_name = (F.when(F.col("part").rlike(MISSING_PART), F.regexp_extract("part", MISSING_PART, 1))
                   .when(F.col("part").rlike(TYPE_PART), F.regexp_extract("part", TYPE_PART, 1)))
    problem = (F.when(F.col("part").rlike(MISSING_PART), F.lit("missing"))
               .when(F.col("part").rlike(TYPE_PART),
                     F.concat(F.lit("expected "), F.regexp_extract("part", TYPE_PART, 2),
                              F.lit(", got "), F.regexp_extract("part", TYPE_PART, 3)))
               .otherwise(F.lit("other")))
    keys = ["endpoint", "column_name", "problem"]
    per_log = (parts.select("id", "endpoint", column_name.alias("column_name"), problem.alias("problem"))
               .groupBy(*keys, "id").agg(F.count(F.lit(1)).alias("n")))
    return per_log.groupBy(*keys).agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("log_rows"))


def dimension_usage(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """table_name, id, name, hires, share: how many hires each department and job carries.

    Every dimension row appears, with 0 hires when unused; share is its hires
    over all hires whose id for that dimension is not NULL (NULL when there
    are none). Hires are counted per id with a partial aggregation, so the hot
    department costs one row per task; the counts (one row per used id) are
    then joined to the dimension.
    """
    parts = []
    for table, dim, key, name in (("departments", departments, "department_id", "department"),
                                  ("jobs", jobs, "job_id", "job")):
        counts = (hires.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("hires")))
        total = counts.agg(F.sum("hires").cast("double")).scalar()
        used = dim.select("id", F.col(name).alias("name")).join(
            counts.withColumnRenamed(key, "id"), "id", "left")
        parts.append(used.select(F.lit(table).alias("table_name"), "id", "name",
                                 F.coalesce("hires", F.lit(0)).cast("long").alias("hires"))
                     .withColumn("share", F.col("hires") / total))
    return parts[0].unionByName(parts[1])


def redelivered_batches(batches: DataFrame) -> DataFrame:
    """batch_id, copies, first_received for insert requests delivered more than once."""
    return (batches.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("received_at").alias("first_received"))
            .where(F.col("copies") >= 2))


def stored_hire_violations(hires: DataFrame) -> DataFrame:
    """id, error_message for stored hires missing a required field (blank names are present)."""
    msg = missing_fields_message(REQUIRED_HIRE_FIELDS)
    return hires.select("id", msg.alias("error_message")).where(F.col("error_message").isNotNull())


def formatted_hire_times(hires: DataFrame) -> DataFrame:
    """id, text: each hire time as the backup record layout writes it."""
    return hires.where(F.col("datetime").isNotNull()).select("id", format_hire_datetime("datetime").alias("text"))


# --- jobs over a folder of tables -----------------------------------------

def run_orphan_hires(spark: SparkSession, folder: str) -> DataFrame:
    """Hires whose department or job is NULL or unknown, with the issue of each."""
    return orphan_hires(*[read_table(spark, folder, t) for t in ("hired_employees", "departments", "jobs")])


def run_shared_department_names(spark: SparkSession, folder: str) -> DataFrame:
    """Department names held by two or more ids."""
    return shared_department_names(read_table(spark, folder, "departments"))


def run_department_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Department names that differ only by case or blanks."""
    return department_name_variants(read_table(spark, folder, "departments"))


def run_reject_log_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Reject-log rows per calendar day and endpoint."""
    return reject_log_daily(read_table(spark, folder, "error_logs"))


def run_reject_log_by_column(spark: SparkSession, folder: str) -> DataFrame:
    """Reject-log messages split into single problems, counted per endpoint, column and problem."""
    return reject_log_by_column(read_table(spark, folder, "error_logs"))


def run_dimension_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Every department and job with its number and share of hires."""
    return dimension_usage(*[read_table(spark, folder, t) for t in ("hired_employees", "departments", "jobs")])


def run_redelivered_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Insert requests delivered more than once."""
    return redelivered_batches(read_table(spark, folder, "insert_batches"))


def run_stored_hire_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Stored hires missing a required field, with the message the validator would log."""
    return stored_hire_violations(read_table(spark, folder, "hired_employees"))


def run_format_hire_datetime(spark: SparkSession, folder: str) -> DataFrame:
    """Each hire time as the text the original backup layout stores."""
    return formatted_hire_times(read_table(spark, folder, "hired_employees"))


# --- the same results stated in SQL ---------------------------------------

ORPHAN_HIRES_SQL = """
SELECT h.id,
       CASE WHEN h.department_id IS NULL THEN 'null' WHEN d.id IS NULL THEN 'unknown' END AS department_issue,
       CASE WHEN h.job_id IS NULL THEN 'null' WHEN j.id IS NULL THEN 'unknown' END AS job_issue
FROM hired_employees h
LEFT JOIN departments d ON h.department_id = d.id
LEFT JOIN jobs j ON h.job_id = j.id
WHERE d.id IS NULL OR j.id IS NULL
"""

SHARED_DEPARTMENT_NAMES_SQL = """
SELECT department, list_sort(list(id)) AS ids, CAST(count(*) AS BIGINT) AS id_count
FROM departments GROUP BY department HAVING count(*) >= 2
"""

REJECT_LOG_DAILY_SQL = """
SELECT CAST(timestamp AS DATE) AS day, endpoint, CAST(count(*) AS BIGINT) AS rejects,
       CAST(count(error_message) AS BIGINT) AS messages
FROM error_logs GROUP BY 1, 2
"""

REDELIVERED_BATCHES_SQL = """
SELECT batch_id, CAST(count(*) AS BIGINT) AS copies, min(received_at) AS first_received
FROM insert_batches GROUP BY batch_id HAVING count(*) >= 2
"""

STORED_HIRE_VIOLATIONS_SQL = """
SELECT id, concat_ws('; ',
         CASE WHEN name IS NULL THEN 'Missing value in column: name' END,
         CASE WHEN datetime IS NULL THEN 'Missing value in column: datetime' END,
         CASE WHEN department_id IS NULL THEN 'Missing value in column: department_id' END,
         CASE WHEN job_id IS NULL THEN 'Missing value in column: job_id' END) AS error_message
FROM hired_employees
WHERE name IS NULL OR datetime IS NULL OR department_id IS NULL OR job_id IS NULL
"""

FORMAT_HIRE_DATETIME_SQL = """
SELECT id, strftime(datetime, '%Y-%m-%d %H:%M:%S')
           || CASE WHEN microsecond(datetime) % 1000000 <> 0
                   THEN '.' || lpad(CAST(microsecond(datetime) % 1000000 AS VARCHAR), 6, '0') ELSE '' END AS text
FROM hired_employees WHERE datetime IS NOT NULL
"""

DEPARTMENT_NAME_VARIANTS_SQL = """
WITH n AS (
  SELECT id, department, lower(regexp_replace(trim(department, ' '), ' +', ' ', 'g')) AS normal_form
  FROM departments)
SELECT normal_form, list_sort(list(DISTINCT department)) AS spellings, list_sort(list(id)) AS ids
FROM n GROUP BY normal_form HAVING count(DISTINCT department) >= 2
"""

REJECT_LOG_BY_COLUMN_SQL = """
WITH parts AS (
  SELECT id, endpoint, unnest(string_split(error_message, '; ')) AS part
  FROM error_logs WHERE error_message IS NOT NULL
), kinds AS (
  SELECT id, endpoint, part,
         regexp_full_match(part, 'Missing value in column: (.*)', 's') AS is_missing,
         regexp_full_match(part, 'Invalid type for column (.*): Expected (.*), got (.*)', 's') AS is_type
  FROM parts
), classified AS (
  SELECT id, endpoint,
         CASE WHEN is_missing THEN regexp_extract(part, '^Missing value in column: (.*)$', 1, 's')
              WHEN is_type THEN regexp_extract(part, '^Invalid type for column (.*): Expected (.*), got (.*)$', 1, 's')
         END AS column_name,
         CASE WHEN is_missing THEN 'missing'
              WHEN is_type THEN 'expected ' || regexp_extract(part, '^Invalid type for column (.*): Expected (.*), got (.*)$', 2, 's')
                                || ', got ' || regexp_extract(part, '^Invalid type for column (.*): Expected (.*), got (.*)$', 3, 's')
              ELSE 'other' END AS problem
  FROM kinds)
SELECT endpoint, column_name, problem, CAST(count(*) AS BIGINT) AS occurrences,
       CAST(count(DISTINCT id) AS BIGINT) AS log_rows
FROM classified GROUP BY endpoint, column_name, problem
"""

DIMENSION_USAGE_SQL = """
WITH d AS (
  SELECT department_id AS id, count(*) AS hires FROM hired_employees WHERE department_id IS NOT NULL GROUP BY 1),
j AS (
  SELECT job_id AS id, count(*) AS hires FROM hired_employees WHERE job_id IS NOT NULL GROUP BY 1)
SELECT 'departments' AS table_name, x.id, x.department AS name, CAST(coalesce(d.hires, 0) AS BIGINT) AS hires,
       coalesce(d.hires, 0) / (SELECT CAST(sum(hires) AS DOUBLE) FROM d) AS share
FROM departments x LEFT JOIN d ON x.id = d.id
UNION ALL
SELECT 'jobs', x.id, x.job, CAST(coalesce(j.hires, 0) AS BIGINT),
       coalesce(j.hires, 0) / (SELECT CAST(sum(hires) AS DOUBLE) FROM j)
FROM jobs x LEFT JOIN j ON x.id = j.id
"""
