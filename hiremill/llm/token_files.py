"""Compressed files of token ids, in document order, and the way back.

The folder holds Parquet files of blocks. A block lists whole documents (their keys
and numbers of ids) and their ids as coded by ``range_coder``; any block can be read
alone, and damage to one is noticed by its checksum. Blocks are numbered within
their part and parts follow the documents' order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiremill.llm.batches import default_tokenizer, slices
from hiremill.llm.range_coder import decode_block, encode_block
from hiremill.llm.word_tokens import BLOCK_BYTES, word_tokenizer
from hiremill.session import fresh_folder

# Ids after which a block is closed; a longer document has a block of its own.
BLOCK_IDS = 1 << 21


def write_token_files(texts: DataFrame, path: str, tokenizer: str, end: int, key: str = "doc_id",
                      text: str = "text") -> None:
    """Encode ``text`` of every row and write the ids to the new folder ``path``, in ascending ``key`` order.

    ``end`` is appended to each document. A NULL or empty text has only that id; a
    NULL key sorts first, and rows that share a key follow each other by a hash of their texts. Other
    columns are not stored. A table without rows gives a folder without blocks.
    """
    ordered = (texts.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
               .withColumn("digest", F.xxhash64("text"))  # ranges are planned on the driver, which should see no texts
               .repartitionByRange("key", "digest").sortWithinPartitions("key", "digest", "text").drop("digest"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block = TaskContext.get().partitionId(), 0
        keys, ids, counts, held = [], [], [], 0

        def close() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([held], pa.int64()),
                pa.array([sum(keys, [])], pa.list_(pa.int64())), pa.array([np.concatenate(counts)], pa.list_(pa.int64())),
                pa.array([encode_block(np.concatenate(ids))], pa.binary())],
                ["part", "block", "n_ids", "keys", "counts", "ids"])

        for batch in slices(batches, "text", BLOCK_BYTES):
            new, lengths = word_tokenizer(tokenizer).encode(batch.column("text"), end)
            names, ends, first = batch.column("key").to_pylist(), np.concatenate([[0], np.cumsum(lengths)]), 0
            while first < len(names):
                last = int(np.searchsorted(ends, ends[first] + BLOCK_IDS - held, "right")) - 1
                if last <= first and held:
                    yield close()
                    keys, ids, counts, held, block = [], [], [], 0, block + 1
                    continue
                last = max(last, first + 1)
                keys.append(names[first:last])
                ids.append(new[ends[first]:ends[last]])
                counts.append(lengths[first:last])
                held, first = held + int(ends[last] - ends[first]), last
        if held:
            yield close()

    schema = "part int, block int, n_ids long, keys array<long>, counts array<long>, ids binary"
    ordered.mapInArrow(encode, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a folder of token files.

    Columns: ``key``, ``start`` (ids of all documents before it) and ``ids`` (binary,
    little-endian unsigned 32-bit integers).
    """
    blocks = spark.read.parquet(path)
    # One row per block, without its ids: a running total per part, then over the parts.
    sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before_part"))
    order = Window.partitionBy("part").orderBy("block")
    places = (blocks.select("part", "block", (F.sum("n_ids").over(order) - F.col("n_ids")).alias("in_part"))
              .join(sizes, "part").select("part", "block", (F.col("before_part") + F.col("in_part")).alias("before")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                raw, counts = decode_block(row["ids"]).tobytes(), np.array(row["counts"])
                ends = np.cumsum(counts)
                ids = pa.Array.from_buffers(pa.large_binary(), len(counts), [
                    None, pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int64)), pa.py_buffer(raw)])
                yield pa.RecordBatch.from_arrays([pa.array(row["keys"], pa.int64()), pa.array(row["before"] + ends - counts),
                                                  ids.cast(pa.binary())], ["key", "start", "ids"])

    return blocks.join(places, ["part", "block"]).select("keys", "counts", "ids", "before").mapInArrow(
        decode, "key long, start long, ids binary")


def run_token_files(spark: SparkSession, folder: str, tokenizer: str | None = None, end: int = 2) -> DataFrame:
    """Write the ids of all documents to token files and describe each document as read back from them."""
    path = fresh_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path,
                      tokenizer or default_tokenizer("word_bpe_49k.json"), end)
    return read_token_files(spark, path).select(
        F.col("key").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
