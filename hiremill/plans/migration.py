"""Jobs around the migration as a whole: run it, check it, clean up after it, recover from a loss.

* ``migrate``: the historic files, line by line, and then all insert batches, into empty tables;
* ``sync_files``: a newer export of the historic files into the live tables;
* ``reconcile``: historic rows that are not stored, or not unchanged;
* ``merge_duplicates``: one department, and one job, for all names that differ only in case and blanks;
* ``recover_hires``: a lost hires table from its backup and the batches since.

Jobs that change several tables write all new rows before the first table changes, so a
failed write leaves the tables as they were.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremill.contracts import CSV_FILES, DATA_TABLES, HIRED_EMPLOYEES
from hiremill.functions.text import name_normal_form
from hiremill.operators.joins import within_key_range
from hiremill.plans.backup import backup_rows, check_restore
from hiremill.plans.imports import HIRES_FILE, dimension_line_reasons, hire_line_reasons, load_quarantine
from hiremill.plans.ingest import apply_ingest, new_rows, plan_ingest
from hiremill.session import fresh_folder, materialize
from hiremill.sources.store import SqlTableStore, TableStore, read_table

DIMENSION_FILES = {file: c for file, c in CSV_FILES.items() if file != HIRES_FILE}


def migrate(store: TableStore, lines: DataFrame, batches: DataFrame) -> str:
    """Load the acceptable lines of the historic files, then apply the insert batches.

    Refused lines go to ``<store root>/quarantine`` with their reason, rejected records to
    the reject log. Returns the quarantine folder of the dimension files.
    """
    judged = materialize(dimension_line_reasons(lines), "migration-dimensions")
    quarantine = f"{store.root}/quarantine/dimensions"
    judged.where(F.col("reason").isNotNull()).write.parquet(quarantine)
    for file, c in DIMENSION_FILES.items():
        accepted = judged.where(F.col("reason").isNull() & (F.col("file_name") == file))
        store.append(c.name, accepted.withColumnRenamed("name", c.text_column))
    load_quarantine(store.spark, lines, store)
    apply_ingest(store, batches)
    return quarantine


def all_rows(store: TableStore) -> DataFrame:
    """The three data tables as one: table_name, id, name, datetime, department_id, job_id."""
    return reduce(DataFrame.unionByName, (store.read(name).select(
        F.lit(name).alias("table_name"), F.col("id").cast("int").alias("id"), F.col(c.text_column).alias("name"),
        *((F.col(n) if n in c.names else F.lit(None)).cast(kind).alias(n) for n, kind in (
            ("datetime", "timestamp_ntz"), ("department_id", "int"), ("job_id", "int"))))
        for name, c in DATA_TABLES.items()))


def file_rows(lines: DataFrame) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """The acceptable rows of the historic files by table, with their ``line_no``, and the refused lines by file."""
    judged = materialize(dimension_line_reasons(lines), "file-dimensions")
    hires = materialize(hire_line_reasons(lines), "file-hires")
    good, refused = F.col("reason").isNull(), F.col("reason").isNotNull()
    rows = {c.name: judged.where(good & (F.col("file_name") == file)).withColumnRenamed("name", c.text_column)
            for file, c in DIMENSION_FILES.items()}
    return (rows | {HIRED_EMPLOYEES.name: hires.where(good)},
            {"dimensions": judged.where(refused), HIRES_FILE: hires.where(refused).select("line_no", "line", "reason")})


def reconcile(lines: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Acceptable file rows that are not stored unchanged: table_name, id, line_no, status, differing.

    status is 'missing' or 'different'; ``differing`` lists the columns whose values differ, NULL
    for a missing row. Values compare null-safely and text exactly.
    """
    return compare_rows(file_rows(lines)[0], tables).drop("given")


def compare_rows(rows: dict[str, DataFrame], tables: dict[str, DataFrame]) -> DataFrame:
    """``reconcile`` for acceptable file rows, with their values in ``given``: name, datetime, department_id, job_id."""
    found = []
    for name, c in DATA_TABLES.items():
        values = [n for n in c.names if n != "id"]
        wanted = rows[name].select(F.col("id").cast("long").alias("id"), "line_no", F.struct(*values).alias("given"))
        stored = within_key_range(tables[name], wanted).select("id", F.struct(*values).alias("stored"))
        differing = F.array_compact(F.array(*(
            F.when(~F.col(f"given.{n}").eqNullSafe(F.col(f"stored.{n}")), F.lit(n)) for n in values)))
        missing = F.col("stored").isNull()
        found.append(wanted.join(stored, "id", "left").where(missing | (F.size(differing) > 0)).select(
            F.lit(name).alias("table_name"), "id", "line_no",
            F.when(missing, F.lit("missing")).otherwise("different").alias("status"),
            F.when(~missing, differing).alias("differing"), F.struct(F.col(f"given.{c.text_column}").alias("name"), *(
                (F.col(f"given.{n}") if n in values else F.lit(None)).cast(kind).alias(n) for n, kind in (
                    ("datetime", "timestamp_ntz"), ("department_id", "long"), ("job_id", "long")))).alias("given")))
    return reduce(DataFrame.union, found)


def sync_files(store: TableStore, lines: DataFrame) -> DataFrame:
    """Bring the tables in line with newer historic files: add their new rows, update those that differ, keep all others.

    Refused lines go to ``<store root>/quarantine`` with their reason. Returns the rows added or updated:
    table_name, id, action and the new values.
    """
    rows, refused = file_rows(lines)
    found = compare_rows(rows, {name: store.read(name) for name in DATA_TABLES})
    action = F.when(F.col("status") == "missing", F.lit("added")).otherwise("updated")
    changed = materialize(found.select("table_name", "id", action.alias("action"), "given.*"), "synced-rows")
    for file, bad in refused.items():
        bad.write.parquet(f"{store.root}/quarantine/{file}")
    touched = {r.table_name: r.updated for r in changed.groupBy("table_name").agg(
        F.count_if(F.col("action") == "updated").alias("updated")).collect()}
    appended, replaced = {}, {}
    for name, updated in touched.items():
        new = changed.where(F.col("table_name") == name).withColumnRenamed("name", DATA_TABLES[name].text_column)
        if updated:  # stored files are never edited, so updates give the table a new content
            new = store.read(name, traced=True).join(new.select("id"), "id", "left_anti").unionByName(
                new.select(*DATA_TABLES[name].names), allowMissingColumns=True)
        (replaced if updated else appended)[name] = new
    store.change(appended, replaced)
    return changed


def duplicate_ids(dimension: DataFrame, name: str) -> DataFrame:
    """(id, kept_id) for every dimension row that an equal name with a lower id replaces."""
    named = dimension.where(F.col(name).isNotNull()).select("id", name_normal_form(name).alias("same"))
    kept = named.groupBy("same").agg(F.min("id").alias("kept_id"))
    return named.join(kept, "same").groupBy("id").agg(F.min("kept_id").alias("kept_id")).where("id <> kept_id")


def merge_duplicates(store: TableStore) -> DataFrame:
    """Merge departments, and jobs, with equal names and point all hires to the ids that stay.

    Names are equal if they differ only in case and blanks; the lowest id stays, with its
    name. Returns what was merged (table_name, id, kept_id), as written to the shared folder.
    """
    dimensions = [c for c in DATA_TABLES.values() if c is not HIRED_EMPLOYEES]
    merged = materialize(reduce(DataFrame.union, (duplicate_ids(store.read(c.name), c.text_column).select(
        F.lit(c.name).alias("table_name"), "id", "kept_id") for c in dimensions)), "merged-ids")
    hires, changed = store.read(HIRED_EMPLOYEES.name, traced=True), {}
    for c, column in zip(dimensions, ("department_id", "job_id")):
        gone = merged.where(F.col("table_name") == c.name)
        changed[c.name] = store.read(c.name, traced=True).join(gone, "id", "left_anti")
        hires = (hires.join(gone.select(F.col("id").alias(column), "kept_id"), column, "left")
                 .withColumn(column, F.coalesce("kept_id", column)).drop("kept_id"))
    store.change(replaced={**changed, HIRED_EMPLOYEES.name: hires})
    return merged


def recover_hires(store: TableStore, backup: DataFrame, batches: DataFrame) -> bool:
    """Replace the hires table by its backup and what the insert batches since have added.

    The lost table plays no part. False, with nothing changed, if the backup cannot be
    restored.
    """
    name = HIRED_EMPLOYEES.name
    if not check_restore(backup, name, None).ok:
        return False
    restored = backup_rows(backup, name)
    others = {n: store.read(n) for n in DATA_TABLES if n != name}
    plan = plan_ingest(batches.where(F.col("table_name") == name), {**others, name: restored})
    added = new_rows(plan, store.read("error_logs"))
    if name in added:
        restored = restored.unionByName(added.pop(name).select(*restored.columns, "batch_id"), allowMissingColumns=True)
    store.change(appended=added, replaced={name: restored})
    return True


# --- jobs over a folder of tables -----------------------------------------

def run_migrate_to_sql_tables(spark: SparkSession, folder: str, database: str | None = None) -> DataFrame:
    """Migrate into SQL tables created empty; the rows of the three data tables, read by name."""
    root = fresh_folder(spark, "migration")
    store = SqlTableStore(spark, root, database or root.rsplit("/", 1)[1].replace("-", "_"))
    migrate(store, read_table(spark, folder, "import_lines"), read_table(spark, folder, "insert_batches"))
    return all_rows(store)


def run_reconcile_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Acceptable rows of the historic files that are not stored, or not unchanged."""
    return reconcile(read_table(spark, folder, "import_lines"), {n: read_table(spark, folder, n) for n in DATA_TABLES})


def run_sync_new_export(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the live tables in line with the historic files; the rows added or updated."""
    return sync_files(TableStore.over_folder(spark, folder, fresh_folder(spark, "sync")), read_table(spark, folder, "import_lines"))


def run_merge_duplicate_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Merge departments and jobs that share a name; the hires with their new ids."""
    store = TableStore.over_folder(spark, folder, fresh_folder(spark, "merge"))
    merge_duplicates(store)
    return store.read(HIRED_EMPLOYEES.name)


def run_recover_hires(spark: SparkSession, folder: str) -> DataFrame:
    """Recover the hires from their backup and the insert batches; each row with the batch that added it."""
    store = TableStore(spark, fresh_folder(spark, "recover"))
    recover_hires(store, read_table(spark, folder, "hire_backup"), read_table(spark, folder, "insert_batches"))
    return store.read(HIRED_EMPLOYEES.name, traced=True)


# --- the same results stated in SQL ---------------------------------------

MERGE_DUPLICATE_DIMENSIONS_SQL = """
WITH d AS (SELECT id, min(id) OVER (PARTITION BY lower(regexp_replace(trim(department, ' '), ' +', ' ', 'g'))) AS kept
           FROM departments),
     j AS (SELECT id, min(id) OVER (PARTITION BY lower(regexp_replace(trim(job, ' '), ' +', ' ', 'g'))) AS kept FROM jobs)
SELECT h.id, h.name, h.datetime, coalesce(d.kept, h.department_id) AS department_id, coalesce(j.kept, h.job_id) AS job_id
FROM hired_employees h LEFT JOIN d ON h.department_id = d.id LEFT JOIN j ON h.job_id = j.id
"""
