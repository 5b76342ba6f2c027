"""Historic CSV imports.

The historic files (``departments.csv``, ``jobs.csv``, ``hired_employees.csv``)
arrive as lines; ``sources.csv_lines`` parses them by position. Ways to
load them:

* ``import_files``: the migration. Files load in order, each all or nothing,
  and the run stops at the first refused file. A file is refused when a line
  has too many fields, a bad or repeated id, a non-integral or out-of-range
  foreign id, text over 100 characters, an unparsable time, or (dimensions) a
  missing name. Missing hire fields and unknown foreign ids are stored, as the
  original loader did. With ``append=True`` files go onto the live tables and
  an id that is already stored also refuses the file.
* ``quarantine_hires``: line by line; acceptable lines load, offending lines
  go to a quarantine with the first rule they break.
* ``validate_hires``: the quarantine import plus the data rule that every
  field is required; rejected rows go to the reject log.
* ``load_multiline``: as before, for files whose quoted names hold line breaks.
* ``dimension_line_reasons``: the quarantine verdict for every line of the
  dimension files, so a refused dimension file can be repaired line by line.

Every check finishes before anything is written, so a refused file changes no
table. Repeated ids are found by a partial aggregation joined back to the
lines, never by sorting a key's lines in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hiremill.contracts import CSV_FILES, HIRED_EMPLOYEES
from hiremill.functions.text import missing_fields_message, over_length
from hiremill.operators.aggregates import first_per_key
from hiremill.operators.joins import within_key_range
from hiremill.session import fresh_folder, materialize
from hiremill.sources.csv_lines import scan_dimension_lines, scan_hire_lines
from hiremill.sources.csv_records import join_records
from hiremill.sources.store import TableStore, read_table

HIRES_FILE = "hired_employees.csv"
IMPORT_STATUS_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("lines", T.LongType()), T.StructField("rows_loaded", T.LongType())])
# Where the validated import logs its rejects.
IMPORT_ENDPOINT = "/import/hired_employees"


def lines_of(lines: DataFrame, file_name: str) -> DataFrame:
    return lines.where(F.col("file_name") == F.lit(file_name))


def hire_line_reasons(lines: DataFrame) -> DataFrame:
    """Each non-blank hires line with its rows and ``reason``, the first rule it breaks (NULL if none).

    Rules in order: too_many_fields, bad_id, bad_integer, too_long,
    bad_datetime, then repeated_id (an id already on an earlier line that
    passed the other rules).
    """
    parsed = scan_hire_lines(lines_of(lines, HIRES_FILE), keep_text=True)
    bad_fk = ((F.col("department_id_text").isNotNull() & F.col("department_id").isNull())
              | (F.col("job_id_text").isNotNull() & F.col("job_id").isNull()))
    reason = (F.when(F.col("too_many_fields"), F.lit("too_many_fields"))
              .when(F.col("id").isNull(), F.lit("bad_id"))
              .when(bad_fk, F.lit("bad_integer"))
              .when(over_length("name"), F.lit("too_long"))
              .when(F.col("datetime_text").isNotNull() & F.col("datetime").isNull(), F.lit("bad_datetime")))
    # Parsed once into a written table: the repeated-id check and all users of the
    # result read it, instead of splitting every line again.
    checked = materialize(parsed.withColumn("reason", reason), "import-checked-lines")
    passing = checked.where(F.col("reason").isNull())
    flagged = first_per_key(passing.select("line_no", "id"), ["id"], "line_no")
    # Written too: Spark then knows how few these lines are and need not shuffle all others to join them.
    repeated = materialize(flagged.where(~F.col("is_first")).select("line_no", F.lit("repeated_id").alias("repeated")),
                           "import-repeated-ids")
    return (checked.join(repeated, "line_no", "left")
            .withColumn("reason", F.coalesce("reason", "repeated")).drop("repeated"))


def quarantine_hires(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined) hires lines.

    accepted: line_no, id, name, datetime, department_id, job_id (32-bit ints).
    quarantined: line_no, line, reason.
    """
    reasons = hire_line_reasons(lines)
    accepted = reasons.where(F.col("reason").isNull()).select(
        "line_no", "id", "name", "datetime", "department_id", "job_id")
    quarantined = reasons.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")
    return accepted, quarantined


def dimension_line_reasons(lines: DataFrame) -> DataFrame:
    """Each non-blank line of the dimension files with ``reason``, the first rule it breaks.

    file_name, line_no, id, name, reason. Rules in order: too_many_fields,
    bad_id (null, non-integral or outside 32 bits), missing_name, too_long
    (over 100 characters, trailing blanks ignored), then repeated_id (an id
    already on an earlier line of the same file that passed the other rules).
    NULL reason: the line is accepted.
    """
    dims = lines.where(F.col("file_name").isin(*[f for f in CSV_FILES if f != HIRES_FILE]))
    parsed = scan_dimension_lines(dims)
    reason = (F.when(F.col("field_count") > 2, F.lit("too_many_fields"))
              .when(F.col("id").isNull(), F.lit("bad_id"))
              .when(F.col("name").isNull(), F.lit("missing_name"))
              .when(over_length("name"), F.lit("too_long")))
    checked = materialize(parsed.withColumn("reason", reason), "import-dimension-lines")
    passing = checked.where(F.col("reason").isNull()).select("file_name", "line_no", "id")
    flagged = first_per_key(passing, ["file_name", "id"], "line_no")
    return (checked.join(flagged.select("file_name", "line_no", "is_first"), ["file_name", "line_no"], "left")
            .select("file_name", "line_no", "id", "name",
                    F.coalesce(F.col("reason"), F.when(~F.col("is_first"), F.lit("repeated_id"))).alias("reason")))


def validate_hires(accepted: DataFrame) -> DataFrame:
    """line_no, id, valid, error_message: the rule that every hire field is required."""
    msg = missing_fields_message([c.name for c in HIRED_EMPLOYEES.columns if c.name != "id"])
    return accepted.select("line_no", "id", msg.isNull().alias("valid"), msg.alias("error_message"))


def _file_rows(lines: DataFrame, file_name: str) -> DataFrame:
    """The non-blank lines of a file in its table's layout, with a ``bad`` flag for lines that break a rule alone."""
    contract = CSV_FILES[file_name]
    if file_name == HIRES_FILE:
        parsed = scan_hire_lines(lines_of(lines, file_name), keep_text=True)
        bad = (F.col("too_many_fields") | F.col("id").isNull() | ~F.col("int_ok") | over_length("name")
               | (F.col("datetime_text").isNotNull() & F.col("datetime").isNull()))
        return parsed.select("id", "name", "datetime", "department_id", "job_id", bad.alias("bad"))
    parsed = scan_dimension_lines(lines_of(lines, file_name))
    bad = (F.col("field_count") > 2) | F.col("id").isNull() | F.col("name").isNull() | over_length("name")
    return parsed.select("id", F.col("name").alias(contract.text_column), bad.alias("bad"))


def import_files(spark: SparkSession, lines: DataFrame, store: TableStore, append: bool = False) -> DataFrame:
    """Load the historic files in order; one status row per file.

    status is 'loaded', 'refused' or 'skipped'; lines counts non-blank lines
    (0 when skipped); rows_loaded counts rows written. A file's rows are staged while
    its lines are counted and checked, and the table takes over the staged folder once
    the file is accepted. With ``append``, ids that are already stored refuse it too.
    """
    statuses = []
    stopped = False
    for file_name, contract in CSV_FILES.items():
        if stopped:
            statuses.append((file_name, "skipped", 0, 0))
            continue
        seen = Observation()
        rows = _file_rows(lines, file_name).observe(
            seen, F.count(F.lit(1)).alias("lines"), F.count_if(F.coalesce("bad", F.lit(False))).alias("bad"))
        staged = store.stage(contract.name, rows)
        n_lines, refused = seen.get["lines"], seen.get["bad"] > 0
        ids = spark.read.parquet(staged).select("id")
        if not refused:
            refused = bool(ids.groupBy("id").count().where("count > 1").limit(1).count())
        if append and not refused:
            stored = within_key_range(store.read(contract.name).select("id"), ids)
            refused = bool(stored.join(ids, "id", "left_semi").limit(1).count())
        stopped = refused
        if refused:
            statuses.append((file_name, "refused", n_lines, 0))
            continue
        store.adopt(contract.name, staged)
        statuses.append((file_name, "loaded", n_lines, n_lines))
    return spark.createDataFrame(statuses, IMPORT_STATUS_SCHEMA)


def _accepted_and_quarantined(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted and quarantined lines; both read the lines as parsed once."""
    reasons = hire_line_reasons(lines)
    accepted = reasons.where(F.col("reason").isNull()).select(
        "line_no", "id", "name", "datetime", "department_id", "job_id")
    quarantined = reasons.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")
    return accepted, quarantined


def load_quarantine(spark: SparkSession, lines: DataFrame, store: TableStore) -> tuple[DataFrame, str]:
    """Write accepted hires to the store and offending lines to a quarantine folder.

    Returns the accepted rows and the quarantine path.
    """
    accepted, quarantined = _accepted_and_quarantined(lines)
    quarantine_path = f"{store.root}/quarantine/{HIRES_FILE}"
    quarantined.write.mode("errorifexists").parquet(quarantine_path)
    store.append("hired_employees", accepted.drop("line_no"))
    return accepted, quarantine_path


def load_multiline(spark: SparkSession, lines: DataFrame, store: TableStore) -> tuple[DataFrame, str]:
    """``load_quarantine`` for records that may run over several lines; a refused record is quarantined whole."""
    return load_quarantine(spark, join_records(lines_of(lines, HIRES_FILE)), store)


def stored_hires(store: TableStore) -> DataFrame:
    """The hires table with the 32-bit integers of the file."""
    return store.read("hired_employees").select(
        *[F.col(c).cast("int").alias(c) if c in ("id", "department_id", "job_id") else F.col(c)
          for c in ["id", "name", "datetime", "department_id", "job_id"]])


def load_validated(spark: SparkSession, lines: DataFrame, store: TableStore) -> DataFrame:
    """Quarantine import plus the required-field rule: valid rows load, rejects are logged.

    The log is written before the data. Log ids continue after the stored
    maximum: stored maximum + line number, unique because line numbers are.
    """
    accepted, _ = _accepted_and_quarantined(lines)
    verdicts = validate_hires(accepted)
    stored_max = store.read("error_logs").agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    rejects = verdicts.where(~F.col("valid")).select(
        (F.lit(0).cast("long") + stored_max + F.col("line_no")).alias("id"),
        F.localtimestamp().alias("timestamp"),
        F.lit(IMPORT_ENDPOINT).alias("endpoint"),
        "error_message")
    store.append("error_logs", rejects)
    valid_rows = accepted.join(verdicts.where("valid").select("line_no"), "line_no", "left_semi")
    store.append("hired_employees", valid_rows.drop("line_no"))
    return verdicts


# --- jobs over a folder of tables -----------------------------------------

def run_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The historic hires lines parsed into positional columns, without validation."""
    return scan_hire_lines(lines_of(read_table(spark, folder, "import_lines"), HIRES_FILE))


def run_csv_dimension_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The historic department and job lines parsed into (id, name)."""
    lines = read_table(spark, folder, "import_lines")
    dims = lines.where(F.col("file_name").isin("departments.csv", "jobs.csv"))
    return scan_dimension_lines(dims).drop("id_text")


def run_parse_hire_datetime(spark: SparkSession, folder: str) -> DataFrame:
    """The hire time text of each historic line, parsed, with an ok flag."""
    parsed = scan_hire_lines(lines_of(read_table(spark, folder, "import_lines"), HIRES_FILE),
                             keep_text=True)
    return (parsed.where(F.col("datetime_text").isNotNull())
            .select("line_no", F.col("datetime_text").alias("text"), F.col("datetime").alias("parsed"),
                    F.col("datetime").isNotNull().alias("ok")))


def run_import_quarantine_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Historic hires lines the line-by-line import refuses, with the first rule broken."""
    return quarantine_hires(read_table(spark, folder, "import_lines"))[1]


def run_import_dimension_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for every line of the dimension files: accepted or the first rule broken."""
    return dimension_line_reasons(read_table(spark, folder, "import_lines"))


def run_import_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the historic files into empty tables in order, each all or nothing; status per file."""
    store = TableStore(spark, fresh_folder(spark, "import"))
    for t in CSV_FILES.values():
        store.create_empty(t.name)
    return import_files(spark, read_table(spark, folder, "import_lines"), store)


def run_import_csv_append(spark: SparkSession, folder: str) -> DataFrame:
    """Load the historic files onto the stored tables, refusing files with stored ids."""
    store = TableStore.over_folder(spark, folder, fresh_folder(spark, "import-append"))
    return import_files(spark, read_table(spark, folder, "import_lines"), store, append=True)


def run_import_csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load the historic hires line by line, keeping acceptable lines; the loaded rows."""
    store = TableStore(spark, fresh_folder(spark, "import-quarantine"))
    store.create_empty("hired_employees")
    load_quarantine(spark, read_table(spark, folder, "import_lines"), store)
    return stored_hires(store)


def run_import_csv_validated(spark: SparkSession, folder: str) -> DataFrame:
    """Line-by-line hires import plus the required-field rule; the verdict per row."""
    store = TableStore.over_folder(spark, folder, fresh_folder(spark, "import-validated"),
                                   tables=("error_logs",))
    store.create_empty("hired_employees")
    return load_validated(spark, read_table(spark, folder, "import_lines"), store)
