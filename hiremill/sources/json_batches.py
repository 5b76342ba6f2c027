"""Insert batches: the gates every batch passes and the records inside it.

A batch is one row ``(batch_id, table_name, received_at, payload)`` whose
payload is JSON text ``{"data": [record, ...]}``. Repeated deliveries of a
batch are identical rows, so batches are made distinct on ``batch_id`` first.

The payload is parsed into a ``VARIANT`` column. Invalid JSON, text after the document and
objects with a repeated key parse to NULL. The gates, in order:

* ``bad_envelope``: no payload, unparsable JSON, a repeated key, or no
  top-level ``data`` list;
* ``bad_size``: not 1 to 1000 records;
* ``unknown_table``: table name not exactly one of the data tables;
* otherwise ``passed``.

All of this is per-row work; only the distinct step shuffles (on batch_id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremill.contracts import DATA_TABLES, MAX_BATCH, MIN_BATCH
from hiremill.functions.json import as_object, int_value, json_kind, with_short_numbers


def distinct_batches(batches: DataFrame) -> DataFrame:
    """One row per batch_id; repeated deliveries are identical copies.

    The batches are dealt out by id before copies are dropped, so one shuffle also spreads
    the parsing that follows over all cores.
    """
    return batches.repartition("batch_id").dropDuplicates(["batch_id"])


def whole_document(payload: Column) -> Column:
    """``payload`` as a variant; NULL unless it is one JSON document and nothing else.

    The parser stops after the first value it reads, and text could also close the brackets put
    around it. So the payload is read as the only element of a list, followed by a member whose name is the
    payload's own hash and so cannot stand in it.
    """
    mark = F.md5(payload)

    def alone(parsed: Column) -> Column:
        members, only = as_object(parsed), F.try_variant_get(parsed, "$.p", "array<variant>")
        return F.when((F.size(members) == 2) & F.map_contains_key(members, mark) & (F.size(only) == 1), F.get(only, 0))

    # As the element of a list, the parsed text is computed once however often it is looked at.
    parsed = F.try_parse_json(F.concat(F.lit('{"p":['), payload, F.lit('],"'), mark, F.lit('":0}')))
    return F.get(F.transform(F.array(parsed), alone), 0)


def gate_batches(batches: DataFrame) -> DataFrame:
    """Add ``data`` (array<variant>), ``received`` and ``gate`` to distinct batches."""
    # A column of its own, as the text is looked at several times.
    batches = batches.withColumn("payload", with_short_numbers(F.col("payload")))
    data = F.try_variant_get(whole_document(F.col("payload")), "$.data", "array<variant>")
    df = batches.select("batch_id", "table_name", "received_at", data.alias("data"))
    received = F.size("data")
    gate = (F.when(F.col("data").isNull(), F.lit("bad_envelope"))
            .when(~received.between(MIN_BATCH, MAX_BATCH), F.lit("bad_size"))
            .when(~F.col("table_name").isin(list(DATA_TABLES)) | F.col("table_name").isNull(),
                  F.lit("unknown_table"))
            .otherwise(F.lit("passed")))
    return df.select("batch_id", "table_name", "received_at", "data",
                     F.when(F.col("data").isNotNull(), received).cast("int").alias("received"),
                     gate.alias("gate"))


def explode_records(gated: DataFrame) -> DataFrame:
    """One row per element of each batch's data list: batch_id, table_name, row_index, record."""
    return gated.select("batch_id", "table_name", "gate",
                        F.posexplode("data").alias("row_index", "record"))


def describe_records(records: DataFrame) -> DataFrame:
    """Kind, sorted keys and integer id of each exploded record."""
    obj = as_object(F.col("record"))
    return records.select(
        "batch_id", "table_name", F.col("row_index").cast("int").alias("row_index"),
        json_kind(F.col("record")).alias("kind"),
        F.array_sort(F.map_keys(obj)).alias("keys"),
        int_value(F.try_element_at(obj, F.lit("id"))).alias("id"))
