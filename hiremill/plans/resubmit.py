"""Second chance for the records that the batch ingest refused.

Many refused records are sound but for one thing: an integer sent as text (``"12"``) or with a
fraction (``12.0``), or a fault in another record of the same batch. ``resubmit_refused`` mends such
integers and then judges every record by itself, under the same rules as the ingest. Of records that share
an id, the first in (batch_id, row_index) order is loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremill.contracts import DATA_TABLES
from hiremill.functions.json import as_object, value_type
from hiremill.functions.text import parse_int_field
from hiremill.operators.validation import validate_records
from hiremill.plans.ingest import ROW_COLUMNS, IngestPlan, apply_ingest, mark_stored
from hiremill.session import fresh_folder, materialize
from hiremill.sources.store import TableStore, read_table

# No table has a column of one of these names that holds anything else.
INT_COLUMNS = sorted({name for contract in DATA_TABLES.values() for name in contract.int_columns})


def whole_number(v: Column) -> Column:
    """The 32-bit integer that a JSON text or a number with a fraction or exponent stands for, else NULL.

    Text follows the rule of the CSV files: blanks around the number and a fraction of zeros are allowed.
    """
    kind, number = value_type(v), F.try_variant_get(v, "$", "double")
    return (F.when((kind == "STRING") | kind.startswith("DECIMAL"), parse_int_field(F.try_variant_get(v, "$", "string")))
            .when((kind == "DOUBLE") & (F.floor(number) == number), number.try_cast("int")))


def mended_records(records: DataFrame) -> DataFrame:
    """Exploded records, validated after mending their integers; ``mended`` tells whether a value was altered."""
    whole = F.transform_values(F.map_filter("fields", lambda name, _: name.isin(INT_COLUMNS)), lambda _, v: whole_number(v))
    found = (records.withColumn("fields", as_object(F.col("record"))).withColumn("whole", whole)
             .withColumn("mended", F.exists(F.map_values("whole"), lambda number: number.isNotNull())))
    fields = F.transform_values("fields", lambda name, v: F.coalesce(
        F.try_parse_json(F.try_element_at(F.col("whole"), name).cast("string")), v))
    return validate_records(found, fields, keep=("mended",))


def invalid_records(plan: IngestPlan, batches: DataFrame) -> DataFrame:
    """The records of ``batches`` that ``plan`` found invalid, as they were sent."""
    found = plan.records.where(~F.col("valid")).join(batches, "batch_id", "left_semi")
    positions = found.groupBy("batch_id").agg(F.collect_list("row_index").alias("positions"))  # a batch has at most 1000 records
    sent = F.transform("positions", lambda i: F.struct(i.alias("row_index"), F.get("data", i).alias("record")))
    return (plan.gated.select("batch_id", "table_name", "data").join(positions, "batch_id")
            .select("batch_id", "table_name", F.inline(sent)))


def resubmit_refused(store: TableStore, batches: DataFrame, plan: IngestPlan) -> DataFrame:
    """Load what can be saved of the records that ``plan``, already applied to ``store``, left out of ``batches``.

    Returns the loaded rows with their batch and position, and ``mended``. A second run loads nothing.
    """
    batches = batches.select("batch_id")
    # A valid record has nothing to mend, so its verdict stands. It was left out, though neither inserted nor
    # rejected itself, where others in its batch broke a rule.
    left_out = plan.statuses.where(F.col("inserted") + F.col("rejected") < F.col("received")).join(batches, "batch_id", "left_semi")
    sound = plan.records.join(left_out, "batch_id", "left_semi").withColumn("mended", F.lit(False))
    # Written before they are filtered: a filter on the verdicts would work all of them out a second time.
    mended = materialize(mended_records(invalid_records(plan, batches)), "resubmit-records")
    sound = sound.unionByName(mended).where(F.col("valid") & F.col("constraint").isNull())
    fresh = mark_stored(sound, {name: store.read(name) for name in DATA_TABLES}).where(~F.col("stored"))
    values = [c for c in (*ROW_COLUMNS, "mended") if c not in ("table_name", "id")]  # starts with the position
    first = fresh.groupBy("table_name", "id").agg(F.min(F.struct(*values)).alias("first")).select("table_name", "id", "first.*")
    loaded = materialize(first.select(*(F.col(c).cast("int") if c in INT_COLUMNS else c for c in ROW_COLUMNS), "mended"),
                         "resubmit-loaded")
    filled = {r.table_name for r in loaded.select("table_name").distinct().collect()}
    store.change(appended={name: loaded.where(F.col("table_name") == name).withColumnRenamed("name", contract.text_column)
                           for name, contract in DATA_TABLES.items() if name in filled})
    return loaded


def run_resubmit_refused_records(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every insert batch, then load the refused records that fit on their own."""
    store = TableStore.over_folder(spark, folder, fresh_folder(spark, "resubmit"))
    batches = read_table(spark, folder, "insert_batches")
    return resubmit_refused(store, batches, apply_ingest(store, batches))
