"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of the hashes of the document's word
shingles. Two documents are linked if their fingerprints differ in few bits.

Links are found by a ring of eight 8-bit segments. If two fingerprints differ in at
most 3 bits, then from some segment on the differences of every chain of l segments
are at most 3 * l / 8: none in the first two segments and at most one in the first
five. One half of segments three to five is then equal too, which gives keys of 28
bits to join on. Pairs whose chain leaves its budget are dropped before the whole
fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hiremill.llm.batches import unused
from hiremill.llm.components import connected_components
from hiremill.session import materialize

SEGMENTS, SEGMENT_BITS, DISTANCE = 8, 8, 3


def fingerprint(text: str | None, width: int) -> int:
    """The unsigned 64-bit SimHash of ``text``: 0 if it has no words."""
    from xxhash import xxh64_intdigest
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    stops = np.cumsum(lengths) - 1
    starts = stops - lengths + 1
    last = min(width, len(words)) - 1
    hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts.tolist(), stops[last:].tolist())], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(texts: DataFrame, width: int = 3, text: str = "text", into: str = "simhash",
                     keep_text: bool = False) -> DataFrame:
    """``texts`` with its SimHash (a long with the same 64 bits) in ``into``, instead of ``text`` or beside it.

    Words are what ASCII white space separates, with A-Z in lower case; a shingle is
    ``width`` words, or all of a shorter text. A text without words, or NULL, has 0.
    """
    kept = [f for f in texts.schema if f.name != into and (keep_text or f.name != text)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), width) for t in batch.column(text)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(prints.view(np.int64))],
                                             [*(f.name for f in kept), into])

    return texts.select(*dict.fromkeys([*(f.name for f in kept), text])).mapInArrow(
        add, T.StructType([*kept, T.StructField(into, T.LongType())]))


def turned(bits: Column, chain: Column) -> Column:
    """``bits`` turned left so that segment ``chain`` comes first."""
    by = (chain * SEGMENT_BITS).cast("int")
    return F.call_function("shiftleft", bits, by).bitwiseOR(F.call_function("shiftrightunsigned", bits, 64 - by))


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """All pairs (a, b) of different fingerprints in column ``simhash`` that differ in at most 3 bits.

    Repeated fingerprints count once; a pair may be listed more than once.
    """
    high = lambda x, n: F.call_function("shiftrightunsigned", x, F.lit(64 - n))
    keyed = prints.select("simhash").distinct().select(
        "simhash", F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1))).alias("chain"))
    bits = turned(F.col("simhash"), F.col("chain"))
    halves = F.array(high(bits, 28), high(bits, 16) * 4096 + high(bits, 40).bitwiseAND(F.lit(4095)))
    keyed = keyed.select("simhash", "chain", F.posexplode(halves).alias("half", "key"))
    left, right = (keyed.select(F.col("simhash").alias(side), "chain", "half", "key") for side in "ab")
    pairs = left.join(right, ["chain", "half", "key"]).where("a < b")
    apart = turned(F.col("a").bitwiseXOR(F.col("b")), F.col("chain"))
    for length in range(3, SEGMENTS + 1):
        pairs = pairs.where(F.bit_count(high(apart, length * SEGMENT_BITS)) <= DISTANCE * length // SEGMENTS)
    return pairs.select("a", "b")


def add_components(groups: DataFrame) -> DataFrame:
    """(simhash, first, component) for distinct fingerprints; the component is the smallest fingerprint in it."""
    found = connected_components(near_fingerprints(groups))
    merged = groups.join(found.withColumnRenamed("node", "simhash"), "simhash", "left")
    return merged.select("simhash", "first", F.coalesce("component", "simhash").alias("component"))


def near_duplicates(texts: DataFrame, width: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, ``simhash``, ``component_id``) per row: documents reachable over links share a component.

    The component is the smallest key in it. Rows with equal fingerprints are linked;
    texts without words share the fingerprint 0. A row whose key is NULL gets the
    component of the others like it, NULL if there are none.
    """
    prints = materialize(add_fingerprints(texts.select(key, text), width, text), "simhash")
    merged = add_components(prints.groupBy("simhash").agg(F.min(key).alias("first")))
    lowest = merged.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = merged.join(lowest, "component").select("simhash", "component_id")
    return prints.join(labels, "simhash").select(key, "simhash", "component_id")


def keep_one_of_each(texts: DataFrame, width: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near copies, its columns unchanged: the one with the lowest ``key``, NULL last.

    Repeated rows and rows without a key are copies like any others. The rows are numbered and
    written once, so exactly one of several equal ones stays.
    """
    number, bits = unused("__row", texts.columns), unused("__simhash", texts.columns)
    rows = add_fingerprints(texts.withColumn(number, F.monotonically_increasing_id()), width, text, bits, keep_text=True)
    rows = materialize(rows, "numbered-texts")
    place = F.struct(F.col(key).isNull().alias("absent"), F.col(key).alias("key"), F.col(number).alias("row"))
    merged = add_components(rows.groupBy(F.col(bits).alias("simhash")).agg(F.min(place).alias("first")))
    kept = merged.groupBy("component").agg(F.min("first").alias("first")).select(F.col("first.row").alias(number))
    return rows.join(kept, number, "left_semi").select(*texts.columns)


def run_simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
