"""Language identification by averaged subword embeddings.

Every letter trigram of a text (with the blanks around words) is hashed to an
embedding; their average goes through a linear softmax. Embeddings and weights are
trained together by stochastic gradient descent in numpy on a bounded sample of
labelled texts. Part of the sample is set aside to calibrate the probabilities, so that
a text can be rejected when its most likely language is more likely wrong than right.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hiremill.llm.batches import slices

BUCKETS, WIDTH = 1 << 14, 16
# Labelled texts a model learns from, at most.
SAMPLE = 6000
UNKNOWN = "und"


class Model(NamedTuple):
    """The languages and, per trigram bucket, what it adds to each language's score."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray


def trigrams(text: str) -> np.ndarray:
    """The buckets of all letter trigrams of ``text``; any run of other characters is one blank."""
    chars = np.frombuffer(text.lower().encode("utf-32-le"), "<u4")
    if not len(chars):
        return np.zeros(0, np.int64)
    letters = chars > 127
    letters |= (chars >= 97) & (chars <= 122)
    if not text.isascii():
        rare = np.unique(chars[chars > 127])
        letters &= ~np.isin(chars, [c for c in rare.tolist() if not chr(c).isalpha()])
    if not letters.any():
        return np.zeros(0, np.int64)
    padded = np.concatenate([[0], np.where(letters, chars, 0), [0]]).astype(np.uint32)
    padded = padded[(padded > 0) | np.concatenate([[True], padded[:-1] > 0])]
    padded = np.concatenate([padded, np.zeros(max(0, 3 - len(padded)), np.uint32)])
    mixed = (padded[:-2] * np.uint32(0x9E3779B1) ^ padded[1:-1]) * np.uint32(0x85EBCA6B) ^ padded[2:]
    mixed = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0xC2B2AE35)
    return (mixed >> np.uint32(32 - 14)).astype(np.int64)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


def train(bags: list[tuple[np.ndarray, np.ndarray]], labels: list[str], epochs: int = 8, rate: float = 2.0,
          seed: int = 7) -> Model:
    """Fit a model to texts given as trigram buckets with their counts; every fifth calibrates it."""
    languages = sorted(set(labels))
    draw = np.random.default_rng(seed)
    embeddings = draw.normal(0, 0.1, (BUCKETS, WIDTH))
    weights, bias = draw.normal(0, 0.1, (WIDTH, len(languages))), np.zeros(len(languages))
    target = np.eye(len(languages))[[languages.index(x) for x in labels]]
    aside = np.arange(len(bags)) % 5 == 4
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in draw.permutation(np.flatnonzero(~aside)):
            buckets, counts = bags[i]
            share = counts / counts.sum()
            average = share @ embeddings[buckets]
            error = softmax(average @ weights + bias) - target[i]
            back = weights @ error
            weights -= step * np.outer(average, error)
            bias -= step * 0.1 * error
            embeddings[buckets] -= step * np.outer(share, back)
    scores = embeddings @ weights
    held = np.flatnonzero(aside)
    if len(held):  # the sharpness under which the held texts' languages are the most likely
        logits = np.array([bags[i][1] / bags[i][1].sum() @ scores[bags[i][0]] + bias for i in held])
        loss = lambda t: -np.log(np.maximum((softmax(logits * t) * target[held]).sum(1), 1e-9)).mean()
        best = min(np.geomspace(0.1, 10, 41), key=loss)
        scores, bias = scores * best, bias * best
    return Model(languages, scores, bias)


def learn_languages(texts: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang",
                    sample: int = SAMPLE) -> Model | None:
    """Train on at most ``sample`` rows that have a label and letters, chosen by a hash of ``key``.

    The driver receives their keys and trigram counts. None if there are no such rows.
    """
    order = F.xxhash64(key)
    chosen = texts.where(F.col(label).isNotNull()).select(key, order.alias("order")).orderBy("order").limit(sample)
    last = chosen.agg(F.max("order")).first()[0]
    if last is None:
        return None
    rows = texts.where(F.col(label).isNotNull() & (order <= last)).select(key, text, F.col(label).alias("label"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [np.unique(trigrams(t or ""), return_counts=True) for t in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("label"), batch.column(key)] + [pa.array(
                [b[i].astype(np.int32) for b in bags], pa.list_(pa.int32())) for i in (0, 1)], ["label", key, "buckets", "counts"])

    schema = T.StructType([T.StructField("label", T.StringType()), texts.schema[key],
                           *T.StructType.fromDDL("buckets array<int>, counts array<int>")])
    bags = rows.mapInArrow(count, schema).where(F.size("buckets") > 0).limit(sample).toPandas()
    if not len(bags):
        return None
    bags = bags.sort_values([key, "label"], kind="stable")
    return train([*zip(map(np.asarray, bags["buckets"]), map(np.asarray, bags["counts"]))], bags["label"].tolist())


def predict(column: pa.Array, model: Model | None) -> tuple[list[str], np.ndarray]:
    """The language of every text and how likely it is; ``und`` and 0 for a text without letters, or without a model."""
    found, sure = [UNKNOWN] * len(column), np.zeros(len(column))
    for i, text in enumerate(column if model else ()):
        buckets = trigrams(text.as_py() or "")
        if len(buckets):
            chances = softmax(model.scores.take(buckets, 0).mean(0) + model.bias)
            best = int(chances.argmax())
            found[i], sure[i] = model.languages[best], chances[best]
    return found, sure


def identify_languages(texts: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """``texts`` with ``lang_pred`` and its calibrated probability ``score`` instead of ``text``.

    A text without letters, NULL or empty, gets ``und`` with score 0, as all do without a
    model. Columns that already have these names are replaced.
    """
    kept = [f for f in texts.schema if f.name not in (text, "lang_pred", "score")]

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            found, sure = predict(batch.column(text), model)
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(found), pa.array(sure)],
                                             [*(f.name for f in kept), "lang_pred", "score"])

    schema = T.StructType([*kept, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return texts.select(*(f.name for f in kept), text).mapInArrow(identify, schema)


def held_out(key: Column) -> Column:
    """Whether a row is kept from training: a quarter of all keys."""
    return F.crc32(key.cast("string").cast("binary")) % 4 == 2


def keep_identified(texts: DataFrame, model: Model | None, least: float = 0.5, text: str = "text") -> DataFrame:
    """The rows whose language is known with probability ``least`` or more, with their columns unchanged."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            found, sure = predict(batch.column(text), model)
            yield batch.filter(pa.array((sure >= least) & (np.array(found) != UNKNOWN)))

    return texts.mapInArrow(keep, texts.schema)


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, as learned from the documents that are not held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn_languages(documents.where(~held_out(F.col("doc_id"))))
    apart = held_out(F.col("doc_id")).alias("held_out")
    return identify_languages(documents.select("doc_id", apart, "text"), model)
