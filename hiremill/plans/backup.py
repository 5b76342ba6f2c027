"""Avro backups of the data tables, and restores from them.

Backups (``departments``, ``jobs``, ``hired_employees``; the reject log has
none) are written to ``<root>/<table>.avro`` and replace the previous backup
only once complete (``sources.avro``). Two record layouts:

* ``native`` (default): the table's columns, nullable, the hire time kept as a
  wall-clock timestamp, so a restore gives back exactly the table;
* ``compatible``: the original records ``Departments``, ``Jobs`` and
  ``HiredEmployees``: no field nullable, 32-bit ints, the hire time as text
  'YYYY-MM-DD HH:MM:SS[.ffffff]'. A table holding a NULL or an id outside 32
  bits cannot be written this way and is refused before anything is written.

Restores read either layout ('NaT' text means no time). A restore is checked
completely before it writes: no rows, a repeated id, an id that is already
stored (append mode), text over 100 characters or an unreadable time refuse it
as a whole. ``mode="replace"`` stages the new content and swaps it in, so a
failed restore leaves the old table. ``restore_missing`` appends only rows
whose id is no longer stored, for recovering deleted hires.

Every check is a distributed aggregate whose count reaches the driver; rows
never do.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hiremill.contracts import DATA_TABLES, HIRED_EMPLOYEES, TableContract, contract
from hiremill.functions.datetime import backup_datetime_ok, format_hire_datetime, parse_backup_datetime
from hiremill.functions.text import in_int32, over_length
from hiremill.operators.joins import within_key_range
from hiremill.session import fresh_folder, materialize
from hiremill.sources.avro import current_backup, read_avro, write_avro_replacing
from hiremill.sources.store import TableStore, read_table

STATUS_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                              T.StructField("status", T.StringType()),
                              T.StructField("rows", T.LongType())])


class Refused(Exception):
    """A backup or restore that its checks refused; nothing was written."""


def backup_path(root: str, table_name: str) -> str:
    return f"{root.rstrip('/')}/{table_name}.avro"


def _compatible_blockers(table: DataFrame, c: TableContract) -> int:
    """Rows holding a NULL or an integer outside 32 bits (the original layout cannot hold them)."""
    bad = None
    for col in c.columns:
        cond = F.col(col.name).isNull()
        if col.kind == "int":
            cond = cond | ~in_int32(col.name)
        bad = cond if bad is None else bad | cond
    return table.agg(F.count_if(bad)).first()[0]


def backup_table(table: DataFrame, table_name: str, root: str, layout: str = "native",
                 observation: Observation | None = None) -> str:
    """Write ``table`` as the backup of ``table_name``; returns the backup path.

    Raises ``Refused`` for an unknown table, an empty table, or (compatible
    layout) a table with a NULL or an id outside 32 bits. An ``observation``
    receives ``rows``, the number of rows written, counted during the write.
    """
    if table_name not in DATA_TABLES:
        raise Refused(f"no backup layout for table {table_name!r}")
    c = contract(table_name)
    table = table.select(*c.names)
    if table.isEmpty():
        raise Refused(f"table {table_name} is empty")
    path = backup_path(root, table_name)
    if layout == "native":
        if observation is not None:
            table = table.observe(observation, F.count(F.lit(1)).alias("rows"))
        return write_avro_replacing(table, path, record_name=c.avro_record)
    if layout != "compatible":
        raise ValueError("layout must be 'native' or 'compatible'")
    if _compatible_blockers(table, c) > 0:
        raise Refused(f"table {table_name} holds values the original layout cannot store")
    if observation is not None:
        table = table.observe(observation, F.count(F.lit(1)).alias("rows"))
    rows = table.select(*[
        format_hire_datetime(col.name).alias(col.name) if col.kind == "datetime"
        else F.col(col.name).cast("int").alias(col.name) if col.kind == "int"
        else F.col(col.name) for col in c.columns])
    return write_avro_replacing(rows, path, avro_schema=c.compatible_avro_schema())


def backup_tables(store: TableStore, root: str, layout: str = "native",
                  tables: tuple[str, ...] = tuple(DATA_TABLES)) -> DataFrame:
    """Back up each table; one row per table: table_name, status ('written'/'refused'), rows."""
    out = []
    for name in tables:
        written = Observation(f"backup-{name}")
        try:
            backup_table(store.read(name), name, root, layout, observation=written)
        except Refused:
            out.append((name, "refused", 0))
            continue
        out.append((name, "written", written.get["rows"]))
    return store.spark.createDataFrame(out, STATUS_SCHEMA)


def backup_rows(backup: DataFrame, table_name: str, *more: str) -> DataFrame:
    """Backup records in the stored layout: either Avro layout, 'NaT' read as NULL; with the columns ``more``."""
    c = contract(table_name)
    cols = []
    for col in c.columns:
        if col.kind == "datetime" and isinstance(backup.schema[col.name].dataType, T.StringType):
            cols.append(parse_backup_datetime(col.name).alias(col.name))
        elif col.kind == "int":
            cols.append(F.col(col.name).cast("long").alias(col.name))
        else:
            cols.append(F.col(col.name))
    return backup.select(*cols, *more)


def _row_problems(backup: DataFrame, c: TableContract) -> "F.Column":
    """True for a backup row with over-long text or an unreadable time."""
    bad = over_length(c.text_column)
    for col in c.columns:
        if col.kind == "datetime" and isinstance(backup.schema[col.name].dataType, T.StringType):
            bad = bad | ~backup_datetime_ok(col.name)
    return F.coalesce(bad, F.lit(False))


@dataclass
class RestoreCheck:
    rows: int
    bad_rows: int
    repeated_ids: int  # 0 or 1: whether any id repeats
    stored_ids: int    # 0 or 1: whether any id is already stored

    @property
    def ok(self) -> bool:
        return self.rows > 0 and self.bad_rows == 0 and self.repeated_ids == 0 and self.stored_ids == 0


def check_restore(backup: DataFrame, table_name: str, live: DataFrame | None) -> RestoreCheck:
    """Counts that decide a restore, computed before anything is written.

    Row problems are counted in one pass. Repeated and already stored ids only
    need to exist, so those checks stop at the first hit; the stored-id probe
    reads the live table only in the range of the backup's ids.
    """
    c = contract(table_name)
    totals = backup.agg(F.count(F.lit(1)), F.count_if(_row_problems(backup, c))).first()
    repeated = (backup.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
                .where((F.col("n") > 1) | F.col("id").isNull()).limit(1).count())
    stored = 0
    if live is not None:
        backup_ids = backup.select(F.col("id").cast("long").alias("id"))
        live_ids = within_key_range(live.select(F.col("id").cast("long").alias("id")), backup_ids)
        stored = live_ids.join(backup_ids.distinct(), "id", "left_semi").limit(1).count()
    return RestoreCheck(totals[0], totals[1], repeated, stored)


def restore_table(store: TableStore, table_name: str, backup: DataFrame, mode: str = "append") -> DataFrame:
    """Restore ``backup`` into the store's table; one status row (table_name, status, rows).

    ``append`` adds the rows to the live table and is refused if any id is
    already stored; ``replace`` stages the rows and swaps them in as the
    table's whole content. A refused restore changes nothing.
    """
    if table_name not in DATA_TABLES:
        raise Refused(f"no backup layout for table {table_name!r}")
    if mode not in ("append", "replace"):
        raise ValueError("mode must be 'append' or 'replace'")
    live = store.read(table_name) if mode == "append" else None
    check = check_restore(backup, table_name, live)
    if not check.ok:
        return store.spark.createDataFrame([(table_name, "refused", 0)], STATUS_SCHEMA)
    rows = backup_rows(backup, table_name)
    if mode == "append":
        store.append(table_name, rows)
    else:
        store.replace(table_name, rows)
    return store.spark.createDataFrame([(table_name, "restored", check.rows)], STATUS_SCHEMA)


def restore_tables(store: TableStore, backup_root: str, mode: str = "append",
                   tables: tuple[str, ...] = tuple(DATA_TABLES)) -> DataFrame:
    """Restore each table from ``<backup_root>/<table>.avro``; one status row per table.

    Each table is restored all or nothing under ``restore_table``'s checks; a
    table without a backup gets the status 'missing'.
    """
    out = []
    for name in tables:
        path = current_backup(store.spark, backup_path(backup_root, name))
        if path is None:
            out.append((name, "missing", 0))
            continue
        status = restore_table(store, name, read_avro(store.spark, path), mode).first()
        out.append((name, status.status, status.rows))
    return store.spark.createDataFrame(out, STATUS_SCHEMA)


def restore_missing(store: TableStore, table_name: str, backup: DataFrame) -> DataFrame:
    """Append backup rows whose id is no longer stored and whose values are readable.

    Rows of the live table are never changed. Returns the appended rows.
    """
    c = contract(table_name)
    live_ids = within_key_range(store.read(table_name).select("id"), backup)
    missing = (backup.join(live_ids, "id", "left_anti")
               .where(~_row_problems(backup, c)))
    rows = materialize(backup_rows(missing, table_name), "restore-missing")
    store.append(table_name, rows)
    return rows


def key_conflicts(backup: DataFrame, live: DataFrame, table_name: str = HIRED_EMPLOYEES.name) -> DataFrame:
    """id, changed: ids both in the backup and the live table, and whether any value differs.

    Values compare null-safely and text exactly.
    """
    c = contract(table_name)
    b = backup_rows(backup, table_name).alias("b")
    lv = within_key_range(live.select(*c.names), backup).alias("l")
    same = None
    for name in c.names:
        if name == "id":
            continue
        eq = F.col(f"b.{name}").eqNullSafe(F.col(f"l.{name}"))
        same = eq if same is None else same & eq
    return b.join(lv, F.col("b.id") == F.col("l.id")).select(F.col("b.id").alias("id"), (~same).alias("changed"))


def changes_since(last: DataFrame, live: DataFrame, table_name: str = HIRED_EMPLOYEES.name) -> DataFrame:
    """What turns the backup ``last`` into the table ``live``: id, change, and the live values.

    One row per id that is not the same in both: 'added', 'deleted' (values NULL) or 'changed'. NULL
    equals only NULL, and backup text that is no time equals nothing.
    """
    c = contract(table_name)
    values = [n for n in c.names if n != "id"]
    readable = ~_row_problems(last.withColumn(c.text_column, F.lit("")), c)
    old = backup_rows(last.withColumn("readable", readable), table_name, "readable").select(
        "id", F.struct(*values).alias("old"), "readable")
    new = live.select(F.col("id").cast("long").alias("id"), F.struct(*values).alias("new"))
    same = F.lit(True)
    for n in values:
        same = same & F.col(f"old.{n}").eqNullSafe(F.col(f"new.{n}"))
    change = (F.when(F.col("new").isNull(), F.lit("deleted")).when(F.col("old").isNull(), F.lit("added"))
              .when(~(same & F.col("readable")), F.lit("changed")))
    return old.join(new, "id", "full").withColumn("change", change).where(F.col("change").isNotNull()).select(
        "id", "change", *(F.col(f"new.{n}").alias(n) for n in values))


def backup_changes(last: DataFrame, live: DataFrame, path: str, table_name: str = HIRED_EMPLOYEES.name) -> str:
    """Write ``changes_since`` as an Avro backup of its own at ``path``; ``last`` stays the earlier backup.

    Raises ``Refused`` if the live table is empty, before anything is written.
    """
    if live.isEmpty():
        raise Refused(f"table {table_name} is empty")
    return write_avro_replacing(changes_since(last, live, table_name), path, record_name="Change")


def with_changes(last: DataFrame, *changes: DataFrame, table_name: str = HIRED_EMPLOYEES.name) -> DataFrame:
    """The table as it stood when the last of ``changes`` was backed up; without any, as in ``last``."""
    rows = backup_rows(last, table_name)
    for step in changes:
        rows = rows.join(step.select("id"), "id", "left_anti").unionByName(
            step.where("change <> 'deleted'").select(*rows.columns))
    return rows


def in_present_layout(backup: DataFrame, table_name: str, former: dict[str, str] | None = None,
                      missing: dict[str, object] | None = None) -> DataFrame:
    """A backup of an older record layout with the table's present columns.

    Fields go by name: the present one or, from ``former``, the one a column had before. Columns that the
    backup lacks get their value in ``missing``, or NULL; fields that the table has dropped are left
    out. Raises ``Refused`` if there is no id field.
    """
    former, missing = former or {}, missing or {}
    names = {n: next((x for x in (n, former.get(n)) if x in backup.columns), None) for n in contract(table_name).names}
    if names["id"] is None:
        raise Refused("the backup has no id field")
    schema = contract(table_name).stored_schema()
    return backup.select(*(F.col(found).alias(n) if found else F.lit(missing.get(n)).cast(schema[n].dataType).alias(n)
                           for n, found in names.items()))


# --- jobs over a folder of tables -----------------------------------------

def _store(spark: SparkSession, folder: str, label: str) -> TableStore:
    return TableStore.over_folder(spark, folder, fresh_folder(spark, label))


def run_backup_table(spark: SparkSession, folder: str, table_name: str = HIRED_EMPLOYEES.name) -> DataFrame:
    """Back up hired_employees as Avro and read the backup back."""
    store = _store(spark, folder, "backup")
    path = backup_table(store.read(table_name), table_name, f"{store.root}/backups")
    return backup_rows(read_avro(spark, path), table_name)


def run_backup_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Back up the three data tables as Avro; status per table."""
    store = _store(spark, folder, "backup-all")
    return backup_tables(store, f"{store.root}/backups")


def run_backup_table_compatible(spark: SparkSession, folder: str) -> DataFrame:
    """Back up the three data tables in the original record layout; status per table."""
    store = _store(spark, folder, "backup-compatible")
    return backup_tables(store, f"{store.root}/backups", layout="compatible")


def run_backup_restore_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Back up hired_employees and restore it into an empty table; the restored rows."""
    store = _store(spark, folder, "roundtrip")
    path = backup_table(store.read("hired_employees"), "hired_employees", f"{store.root}/backups")
    target = TableStore(spark, f"{store.root}/restored")
    target.create_empty("hired_employees")
    restore_table(target, "hired_employees", read_avro(spark, path))
    return target.read("hired_employees")


def run_restore_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Back up the three data tables, then restore all of them into empty tables; status per table."""
    store = _store(spark, folder, "restore-all")
    backup_tables(store, f"{store.root}/backups")
    target = TableStore(spark, f"{store.root}/restored")
    for name in DATA_TABLES:
        target.create_empty(name)
    return restore_tables(target, f"{store.root}/backups")


def run_restore_table(spark: SparkSession, folder: str) -> DataFrame:
    """Append the backup to the live hires table, refused as a whole on any conflict."""
    store = _store(spark, folder, "restore")
    return restore_table(store, "hired_employees", read_table(spark, folder, "hire_backup"))


def run_restore_table_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the hires table with the backup; the new content."""
    store = _store(spark, folder, "restore-replace")
    restore_table(store, "hired_employees", read_table(spark, folder, "hire_backup"), mode="replace")
    return store.read("hired_employees")


def run_restore_missing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Append only the backup rows whose id is no longer stored; the appended rows."""
    store = _store(spark, folder, "restore-missing")
    return restore_missing(store, "hired_employees", read_table(spark, folder, "hire_backup"))


def run_restore_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Backup ids that are also live, and whether their values changed."""
    return key_conflicts(read_table(spark, folder, "hire_backup"), read_table(spark, folder, "hired_employees"))


def run_incremental_backup(spark: SparkSession, folder: str) -> DataFrame:
    """Back up what changed in the hires table since its last backup; the changes."""
    store = _store(spark, folder, "incremental")
    last = read_table(spark, folder, "hire_backup")
    try:
        path = backup_changes(last, store.read(HIRED_EMPLOYEES.name), f"{store.root}/backups/{HIRED_EMPLOYEES.name}.changes.avro")
    except Refused:
        return changes_since(last, last).limit(0)
    return read_avro(spark, path)


# --- the same results stated in SQL ---------------------------------------

RESTORE_KEY_CONFLICTS_SQL = """
SELECT b.id,
       NOT (b.name IS NOT DISTINCT FROM l.name
            AND (CASE WHEN b.datetime = 'NaT' THEN NULL ELSE TRY_CAST(b.datetime AS TIMESTAMP) END)
                IS NOT DISTINCT FROM l.datetime
            AND b.department_id IS NOT DISTINCT FROM l.department_id
            AND b.job_id IS NOT DISTINCT FROM l.job_id) AS changed
FROM hire_backup b JOIN hired_employees l ON b.id = l.id
"""

RESTORE_MISSING_ROWS_SQL = """
SELECT b.id, b.name, CASE WHEN b.datetime = 'NaT' THEN NULL ELSE TRY_CAST(b.datetime AS TIMESTAMP) END AS datetime,
       b.department_id, b.job_id
FROM hire_backup b
WHERE b.id NOT IN (SELECT id FROM hired_employees)
  AND length(rtrim(b.name, ' ')) <= 100
  AND (b.datetime = 'NaT' OR (regexp_full_match(b.datetime, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{6})?')
                              AND TRY_CAST(b.datetime AS TIMESTAMP) IS NOT NULL))
"""

BACKUP_ROUNDTRIP_SQL = "SELECT id, name, datetime, department_id, job_id FROM hired_employees"

INCREMENTAL_BACKUP_SQL = """
WITH b AS (SELECT *, CASE WHEN datetime = 'NaT' THEN NULL ELSE TRY_CAST(datetime AS TIMESTAMP) END AS time FROM hire_backup)
SELECT coalesce(l.id, b.id) AS id, CASE WHEN l.id IS NULL THEN 'deleted' WHEN b.id IS NULL THEN 'added' ELSE 'changed' END AS change,
       l.name, l.datetime, l.department_id, l.job_id
FROM b FULL JOIN hired_employees l ON b.id = l.id
WHERE l.id IS NULL OR b.id IS NULL OR b.name IS DISTINCT FROM l.name OR b.time IS DISTINCT FROM l.datetime
   OR (b.time IS NULL AND b.datetime <> 'NaT')
   OR b.department_id IS DISTINCT FROM l.department_id OR b.job_id IS DISTINCT FROM l.job_id
"""
