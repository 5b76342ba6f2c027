"""Validated ingest of JSON insert batches into the data tables.

One entry point serves all three tables. For a DataFrame of insert batches
(``batch_id``, ``table_name``, ``received_at``, ``payload``):

1. repeated deliveries (identical rows) count once;
2. gates: envelope, size (1 to 1000 records), table name
   (``sources.json_batches``);
3. every record of a batch past the gates is validated alone
   (``operators.validation``): the invalid ones are rejected and logged;
4. valid records must also satisfy the stored table's column rules and keys:
   an id must not be stored already, nor inserted by an earlier accepted
   batch, nor repeated inside its batch;
5. batches apply in batch_id order. Status, the first that applies:
   ``bad_envelope``, ``bad_size``, ``unknown_table``, ``all_rejected`` (no
   valid record), ``constraint_failed`` (a valid record breaks a column rule or
   a key), else ``ok``. Only ok batches change a data table; a
   constraint_failed batch logs its invalid and offending records.

``apply_ingest`` takes any number of batches; ``ingest_request`` applies a
single request the way an insert service receives it, under the same rules.

``on_violation="quarantine"`` refuses only the offending records instead of the
whole batch: each valid record is inserted unless it breaks a column rule or
its id is already stored, inserted by an earlier batch or by an earlier record
of its own batch.

Writes follow the verdicts, which are first written to the shared folder so that nothing is
re-decided after the tables change. Log ids run on from the stored maximum without a gap.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiremill.contracts import DATA_TABLES
from hiremill.operators.aggregates import first_per_key, running_total
from hiremill.operators.joins import are_scattered, in_key_range, with_keys
from hiremill.operators.keys import resolve_batch_order
from hiremill.operators.validation import validate_records
from hiremill.session import fresh_folder, materialize
from hiremill.sources.json_batches import describe_records, distinct_batches, explode_records, gate_batches
from hiremill.sources.store import TableStore, read_table, table_schema

STATUS_COLUMNS = ["batch_id", "table_name", "status", "received", "inserted", "rejected"]
ROW_COLUMNS = ["table_name", "batch_id", "row_index", "id", "name", "datetime", "department_id", "job_id"]


@dataclass
class IngestPlan:
    """The DataFrames of one ingest run (all lazy until written or collected)."""
    gated: DataFrame           # batch_id, table_name, received_at, received, gate, data
    records: DataFrame         # validated records of batches past the gates
    key_violations: DataFrame  # batch_id, row_index, id, reason
    statuses: DataFrame        # STATUS_COLUMNS
    rows: DataFrame            # ROW_COLUMNS: records to append
    log: DataFrame             # batch_id, row_index, endpoint, error_message: records to log


def gate_check(batches: DataFrame) -> DataFrame:
    """batch_id, gate, received: the first gate each distinct batch fails, else 'passed'."""
    return gate_batches(distinct_batches(batches)).select("batch_id", "gate", "received")


def scan_records(batches: DataFrame) -> DataFrame:
    """One row per record of every well-formed batch: position, JSON kind, sorted keys, integer id."""
    gated = gate_batches(distinct_batches(batches)).where(F.col("gate") != "bad_envelope")
    return describe_records(explode_records(gated))


def validated_records(batches: DataFrame, stage: bool = False, columns: tuple[str, ...] = ("*",)) -> tuple[DataFrame, DataFrame]:
    """(gated batches with their parsed payload, validated records of batches past the gates).

    With ``stage`` the gated batches, parsed payload included, and the validated
    records are written to the shared folder, so each payload is parsed once
    and later steps read the verdicts instead of recomputing them. Any filter on
    a verdict needs this: Spark would move it before the steps that give the verdict, and
    work these out anew wherever the filter looks at one. ``columns`` are those of the records that are wanted.
    """
    gated = gate_batches(distinct_batches(batches))
    if stage:
        gated = materialize(gated, "ingest-gates")
    records = validate_records(explode_records(gated.where(F.col("gate") == "passed"))).select(*columns)
    if stage:
        records = materialize(records, "ingest-records")
    return gated, records


def mark_stored(clean: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Add ``stored``: whether the record's (table, id) is already in the data tables.

    Only the distinct ids being inserted are looked up, and each stored table
    is read only within the range of ids sent to it, and only where it may have one of them
    if they are few and far apart (pushed to the Parquet reader). The ids are a written table, so Spark knows whether they are small enough
    to broadcast.
    """
    wanted = materialize(clean.select("table_name", "id").distinct(), "ingest-wanted-ids")
    # One small aggregation gives every table's id range (at most one row per table).
    ranges = {r.table_name: (r.lo, r.hi, r.n) for r in wanted.groupBy("table_name").agg(
        F.min("id").alias("lo"), F.max("id").alias("hi"), F.count("id").alias("n")).collect()}
    scattered = {name: [] for name, found in ranges.items() if are_scattered(*found)}
    if scattered:
        for r in wanted.where(F.col("table_name").isin(list(scattered))).collect():
            scattered[r.table_name].append(r.id)
    parts = []
    for name in DATA_TABLES:
        lo, hi, _ = ranges.get(name, (None, None, 0))
        ids = in_key_range(tables[name].select(F.col("id").cast("long").alias("id")), lo, hi)
        if name in scattered:
            ids = with_keys(ids, scattered[name])
        parts.append(ids.select(F.lit(name).alias("table_name"), "id"))
    stored = reduce(DataFrame.unionByName, parts)
    # An inner join, as Spark would do a semi-join for each table on its own and read the ids each time.
    hits = (stored.join(wanted, ["table_name", "id"])
            .distinct().withColumn("stored", F.lit(True)))
    return clean.join(hits, ["table_name", "id"], "left").withColumn("stored", F.coalesce("stored", F.lit(False)))


def plan_ingest(batches: DataFrame, tables: dict[str, DataFrame], on_violation: str = "refuse_batch") -> IngestPlan:
    """Decide every batch and record; see the module docstring for the rules."""
    if on_violation not in ("refuse_batch", "quarantine"):
        raise ValueError("on_violation must be 'refuse_batch' or 'quarantine'")
    gated, records = validated_records(batches, stage=True)

    clean = records.where(F.col("valid") & F.col("constraint").isNull()).select(
        "batch_id", "table_name", "row_index", "id")
    clean = mark_stored(clean, tables)
    clean = materialize(first_per_key(clean, ["batch_id", "id"], "row_index", "first_in_batch"), "ingest-clean")
    # One row per batch, written as the choice of batches and the statuses both need it.
    judged = materialize(records.groupBy("batch_id").agg(
        F.count_if("valid").alias("valid"), F.count_if(~F.col("valid")).alias("invalid"),
        F.count_if(F.col("valid") & F.col("constraint").isNotNull()).alias("col_bad")), "ingest-judged")

    if on_violation == "quarantine":
        # The first clean occurrence of an id is inserted unless the id is
        # stored; every later occurrence is refused.
        firsts = clean.groupBy("table_name", "id").agg(
            F.min(F.struct("batch_id", "row_index")).alias("__first"))
        flagged = clean.join(firsts, ["table_name", "id"])
        reason = (F.when(F.col("stored") | (F.col("__first.batch_id") < F.col("batch_id")),
                         F.lit("already_stored"))
                  .when(F.col("__first.row_index") < F.col("row_index"), F.lit("repeated_in_batch")))
        key_violations = flagged.select("batch_id", "row_index", "id", reason.alias("reason"))
    else:
        per_batch = clean.groupBy("batch_id").agg(
            F.max(F.col("stored") | ~F.col("first_in_batch")).alias("__key_bad"))
        candidates = (judged.join(per_batch, "batch_id", "left")
                      .where((F.col("valid") > 0) & (F.col("col_bad") == 0)
                             & ~F.coalesce("__key_bad", F.lit(False)))
                      .select("batch_id"))
        members = clean.join(candidates, "batch_id", "left_semi").select("table_name", "id", "batch_id")
        accepted = resolve_batch_order(members).where("accepted").select("batch_id")
        first_ok = (clean.join(accepted, "batch_id", "left_semi")
                    .groupBy("table_name", "id").agg(F.min("batch_id").alias("__first_ok")))
        flagged = clean.join(first_ok, ["table_name", "id"], "left")
        reason = (F.when(F.col("stored") | (F.col("__first_ok") < F.col("batch_id")), F.lit("already_stored"))
                  .when(~F.col("first_in_batch"), F.lit("repeated_in_batch")))
        key_violations = flagged.select("batch_id", "row_index", "id", reason.alias("reason"))
    key_violations = materialize(key_violations.where(F.col("reason").isNotNull()), "ingest-keys")

    checked = (records.join(key_violations.select("batch_id", "row_index", F.col("reason").alias("key_reason")),
                           ["batch_id", "row_index"], "left")
              .withColumn("offending", F.col("valid") & (F.col("constraint").isNotNull()
                                                         | F.col("key_reason").isNotNull())))
    # Statuses, rows and log read the written records and the few written key violations, not a third copy of both.
    # A record breaks a column rule or a key rule, never both: only those that keep the column rules are looked up.
    key_bad = key_violations.groupBy("batch_id").agg(F.count("*").alias("key_bad"))
    counts = judged.join(key_bad, "batch_id", "left").select(
        "batch_id", "valid", "invalid", (F.col("col_bad") + F.coalesce("key_bad", F.lit(0))).alias("offending"))
    st = gated.join(counts, "batch_id", "left")
    if on_violation == "quarantine":
        inserted = F.col("valid") - F.col("offending")
        status = (F.when(F.col("gate") != "passed", F.col("gate"))
                  .when(inserted == 0, F.lit("all_rejected")).otherwise(F.lit("ok")))
        st = st.withColumn("status", status).withColumn(
            "inserted", F.when(F.col("gate") == "passed", inserted).otherwise(0)).withColumn(
            "rejected", F.when(F.col("gate") == "passed", F.col("invalid") + F.col("offending")).otherwise(0))
    else:
        status = (F.when(F.col("gate") != "passed", F.col("gate"))
                  .when(F.col("valid") == 0, F.lit("all_rejected"))
                  .when(F.col("offending") > 0, F.lit("constraint_failed")).otherwise(F.lit("ok")))
        st = (st.withColumn("status", status)
              .withColumn("inserted", F.when(F.col("status") == "ok", F.col("valid")).otherwise(0))
              .withColumn("rejected", F.when(F.col("gate") != "passed", 0)
                          .when(F.col("status") == "constraint_failed", F.col("invalid") + F.col("offending"))
                          .otherwise(F.col("invalid"))))
    statuses = st.select("batch_id", "table_name", "status", F.col("received").cast("int"),
                         F.col("inserted").cast("int"), F.col("rejected").cast("int"))
    statuses = materialize(statuses, "ingest-statuses")

    verdict = checked.join(statuses.select("batch_id", "status"), "batch_id")
    if on_violation == "quarantine":
        insert = F.col("valid") & ~F.col("offending")
        log_offending = F.col("offending")
    else:
        insert = F.col("valid") & (F.col("status") == "ok")
        log_offending = F.col("offending") & (F.col("status") == "constraint_failed")
    rows = verdict.where(insert).select(
        "table_name", "batch_id", "row_index", F.col("id").cast("int").alias("id"), "name", "datetime",
        F.col("department_id").cast("int").alias("department_id"), F.col("job_id").cast("int").alias("job_id"))
    message = (F.when(~F.col("valid"), F.col("error_message"))
               .otherwise(F.concat(F.lit("Constraint violation: "), F.coalesce("constraint", "key_reason"))))
    log = verdict.where(~F.col("valid") | log_offending).select(
        "batch_id", "row_index", F.concat(F.lit("/insert/"), F.col("table_name")).alias("endpoint"),
        message.alias("error_message"))
    return IngestPlan(gated, records, key_violations, statuses, rows, log)


def log_entries(log: DataFrame, stored_max: int) -> DataFrame:
    """Reject-log rows with new ids after ``stored_max`` and the time of logging.

    Ids run on without a gap in (batch_id, row_index) order: a batch starts after the
    entries of all batches before it. They depend on the data alone, so a recomputed task gives the same ones.
    """
    before = running_total(log.groupBy("batch_id").agg(F.count("*").alias("n")), "batch_id", "n", "before")
    place = F.row_number().over(Window.partitionBy("batch_id").orderBy("row_index"))  # a batch has at most 1000 records
    return log.join(before.select("batch_id", "before"), "batch_id").select(
        (F.lit(stored_max).cast("long") + F.col("before") + place).alias("id"), F.localtimestamp().alias("timestamp"),
        "endpoint", "error_message", "batch_id", F.col("row_index").cast("int"))


def stored_maximum(log: DataFrame) -> int:
    """The largest id of the reject log, 0 if it is empty."""
    return log.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]


def new_rows(plan: IngestPlan, log: DataFrame) -> dict[str, DataFrame]:
    """What the plan appends to each table: first the log entries, numbered after those of ``log``, then the new rows.

    Tables that get no rows are left out.
    """
    totals = plan.statuses.groupBy("table_name").agg(
        F.sum("inserted").alias("inserted"), F.sum("rejected").alias("rejected")).where("inserted + rejected > 0").collect()
    rows = {}
    if any(t.rejected for t in totals):
        rows["error_logs"] = log_entries(plan.log, stored_maximum(log))
    filled = {t.table_name for t in totals if t.inserted}
    for name, contract in DATA_TABLES.items():
        if name in filled:
            rows[name] = plan.rows.where(F.col("table_name") == name).withColumnRenamed("name", contract.text_column)
    return rows


def apply_ingest(store: TableStore, batches: DataFrame, on_violation: str = "refuse_batch") -> IngestPlan:
    """Decide, then write the reject log and each table's new rows; all of them count from the same moment.

    Returns the plan with ``log`` replaced by the written log entries.
    """
    tables = {name: store.read(name) for name in DATA_TABLES}
    plan = plan_ingest(batches, tables, on_violation)
    logged = store.change(appended=new_rows(plan, store.read("error_logs"))).get("error_logs")
    schema = table_schema("error_logs")
    # The appended log folder is itself the written record of the entries.
    plan.log = store.spark.read.schema(schema).parquet(logged) if logged else store.spark.createDataFrame([], schema)
    return plan


def ingest_request(store: TableStore, table_name: str, payload: str, batch_id: int) -> dict:
    """Apply one insert request, as an insert service receives it; returns its status row.

    The request is a one-row batch table run through ``apply_ingest``, so it
    follows exactly the same rules as a bulk run. ``batch_id`` orders it after
    earlier requests.
    """
    spark = store.spark
    batch = spark.createDataFrame(
        [(batch_id, table_name, payload)], "batch_id long, table_name string, payload string"
    ).withColumn("received_at", F.localtimestamp())
    return apply_ingest(store, batch).statuses.first().asDict()


def ingest_timeline(plan: IngestPlan) -> DataFrame:
    """Per target table name and day of arrival: batches, records received, inserted and rejected.

    A monitoring view of the insert service: how much arrived each day and how
    much of it the rules kept out.
    """
    arrived = plan.gated.select("batch_id", F.to_date("received_at").alias("day"))
    return (plan.statuses.join(arrived, "batch_id")
            .groupBy("table_name", "day")
            .agg(F.count(F.lit(1)).alias("batches"), F.sum("received").cast("long").alias("received"),
                 F.sum("inserted").cast("long").alias("inserted"), F.sum("rejected").cast("long").alias("rejected")))


def load_summary(statuses: DataFrame) -> DataFrame:
    """Per table name and status: batches, records received, inserted and rejected."""
    return (statuses.groupBy("table_name", "status")
            .agg(F.count(F.lit(1)).alias("batches"), F.sum("received").cast("long").alias("received"),
                 F.sum("inserted").cast("long").alias("inserted"), F.sum("rejected").cast("long").alias("rejected")))


# --- jobs over a folder of tables -----------------------------------------

def _stored(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in DATA_TABLES}


def run_batch_gate_check(spark: SparkSession, folder: str) -> DataFrame:
    """The first gate each insert batch fails: envelope, size or table name."""
    return gate_check(read_table(spark, folder, "insert_batches"))


def run_json_batch_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of every well-formed batch: position, JSON kind, keys and id."""
    return scan_records(read_table(spark, folder, "insert_batches"))


def run_record_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Each record of the batches past the gates, checked against its table's contract."""
    _, records = validated_records(read_table(spark, folder, "insert_batches"))
    return records.select("batch_id", "row_index", "valid", "error_message")


def run_column_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records the stored table would still refuse, with the rule broken."""
    _, records = validated_records(read_table(spark, folder, "insert_batches"), stage=True,
                                   columns=("batch_id", "row_index", "constraint"))
    return records.where(F.col("constraint").isNotNull()).withColumnRenamed("constraint", "reason")


def run_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records whose id is stored, inserted by an earlier batch or repeated in its batch."""
    plan = plan_ingest(read_table(spark, folder, "insert_batches"), _stored(spark, folder))
    return plan.key_violations


def _applied(spark: SparkSession, folder: str, on_violation: str = "refuse_batch") -> IngestPlan:
    store = TableStore.over_folder(spark, folder, fresh_folder(spark, "ingest"))
    return apply_ingest(store, read_table(spark, folder, "insert_batches"), on_violation)


def run_ingest_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every insert batch in order; one status row per batch."""
    return _applied(spark, folder).statuses


def run_ingest_batches_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every insert batch, refusing only offending records; status per batch."""
    return _applied(spark, folder, "quarantine").statuses


def run_ingest_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The records the ingest appends, with their batch and position."""
    return _applied(spark, folder).rows


def run_ingest_reject_log(spark: SparkSession, folder: str) -> DataFrame:
    """The reject-log entries the ingest appends."""
    return _applied(spark, folder).log


def run_batch_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest totals per table name and status."""
    return load_summary(_applied(spark, folder).statuses)


def run_ingest_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest totals per table name and day of arrival."""
    return ingest_timeline(_applied(spark, folder))
