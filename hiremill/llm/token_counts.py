"""Token counts of texts without building their token ids.

Each distinct pre-token of a block of texts is split into pieces once; the piece
counts are joined to the texts' pre-token frequencies and summed. The join runs
inside each task over blocks of a few megabytes: per-document word frequencies are
larger than the texts themselves once written out, so a join across tasks would
shuffle more than the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hiremill.llm.batches import default_tokenizer, slices
from hiremill.llm.word_tokens import BLOCK_BYTES, word_tokenizer


def block_counts(column: pa.Array, tokenizer: str) -> np.ndarray:
    """Tokens of each text of one block."""
    words = word_tokenizer(tokenizer)
    pretokens, places, starts = words.cut(column)
    pieces = words.counts(pretokens)
    text = np.repeat(np.arange(len(column)), np.diff(starts))
    pairs, frequency = np.unique(text * len(pretokens) + places, return_counts=True)
    counts = frequency * pieces[pairs % max(len(pretokens), 1)]
    return np.bincount(pairs // max(len(pretokens), 1), counts, len(column)).astype(np.int64)


def count_tokens(texts: DataFrame, tokenizer: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """``texts`` with its number of tokens in column ``into``, replacing ``text``.

    ``tokenizer`` is the path of a tokenizer file that reads text as lower-case words
    (see ``word_tokens``), readable on every executor. Special strings inside a text count as the tokenizer's
    special tokens; none are added. A NULL or empty text has 0 tokens; every row is
    kept, repeated rows included, and all other columns pass through. A column
    already named ``into`` is replaced.
    """
    kept = texts.drop(*([into] if into != text else []))
    schema = T.StructType([f for f in kept.schema if f.name != text] + [T.StructField(into, T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, BLOCK_BYTES):
            names = [n for n in batch.schema.names if n != text]
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in names]
                                             + [pa.array(block_counts(batch.column(text), tokenizer))], [*names, into])

    return kept.mapInArrow(count, schema)


def run_token_counts(spark: SparkSession, folder: str, limit: int = 2048, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    sized = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    counted = count_tokens(sized, tokenizer or default_tokenizer("word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
