"""Ranked lexical search: the best documents for every item of a query set.

The score is a sum over the item's terms, each weighed by its rarity and damped by how often
it stands in the document and how long that is. All of it is whole numbers, so results do not
depend on how the documents are dealt out.

A task indexes its documents in blocks. For an item, every document of a block is a vector
of the item's terms, rarest first. Sorted vectors are the paths of an FP-tree: documents that
start with the same terms share them. The search goes down the tree depth first, best bound first. A
subtree's bound takes the highest count of every term and the lowest length damping in
it, so no document below scores higher, and subtrees that cannot reach the item's best
documents so far are left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from hiremill.llm.batches import slices
from hiremill.llm.words import cut_words, places_in

# Documents whose index a task holds at once, and items that a pass over the documents answers.
BLOCK = 1 << 14
ITEMS = 2000
# A subtree of so few documents is scored document by document.
LEAF = 64
# Counts (terms of an item times documents) that one tree is made of, at most.
CELLS = 1 << 20
# The first selection of an item's best documents is split into so many parts.
PARTS = 64


class Corpus(NamedTuple):
    """Documents with a term, their terms in all, and how many documents have each query term."""

    documents: int
    terms: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        """The rarity weight of every query term."""
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * int(df) + 1))) for df in self.holding], np.int64)

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """How much documents of these lengths are damped: 50 and more, 100 at the mean length."""
        return 100 - 50 + 50 * lengths * self.documents // max(self.terms, 1)


class Postings(NamedTuple):
    """The query terms of some documents: document ``doc`` has ``term`` ``count`` times; sorted by term."""

    term: np.ndarray
    doc: np.ndarray
    count: np.ndarray
    lengths: np.ndarray


def restrict(column: pa.Array, vocabulary: pa.Array) -> Postings:
    """The query terms of every text, and how many terms each text has in all."""
    cut = cut_words(column)
    known = places_in(cut.distinct, vocabulary)[cut.codes]
    lengths = np.diff(cut.starts)
    docs = np.repeat(np.arange(len(lengths)), lengths)
    pairs, counts = np.unique(known[known >= 0].astype(np.int64) * max(len(lengths), 1) + docs[known >= 0], return_counts=True)
    return Postings(*np.divmod(pairs, max(len(lengths), 1)), counts, lengths)


def corpus_statistics(texts: DataFrame, vocabulary: pa.Array, text: str = "text") -> Corpus:
    """Count over all texts; only one number per query term reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary) + 2, np.int64)
        for batch in slices(batches, text):
            found = restrict(batch.column(text), vocabulary)
            total[:-2] += np.bincount(found.term, minlength=len(vocabulary))
            total[-2:] += [np.count_nonzero(found.lengths), found.lengths.sum()]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["term", "n"])

    summed = texts.select(text).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(len(vocabulary) + 2, np.int64)
    for row in summed:
        total[row.term] = row.n
    return Corpus(int(total[-2]), int(total[-1]), total[:-2])


class Best:
    """The highest scores of some documents; equal scores go by the lower row number."""

    def __init__(self, most: int, least: int):
        self.most, self.scores, self.rows, self.least = most, np.zeros(0, np.int64), np.zeros(0, np.int64), least

    def add(self, scores: np.ndarray, rows: np.ndarray) -> None:
        good = scores >= self.least
        if not good.any():
            return
        scores, rows = np.append(self.scores, scores[good]), np.append(self.rows, rows[good])
        order = np.lexsort((rows, -scores))[:self.most]
        self.scores, self.rows = scores[order], rows[order]
        if len(order) == self.most:
            self.least = int(self.scores[-1])


def score(counts: np.ndarray, damping: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The scores of documents (columns) from their counts of each term (rows)."""
    return (weights[:, None] * (1_000_000_000 * counts // (1000 * counts + 20 * damping))).sum(0)


def search_tree(counts: np.ndarray, damping: np.ndarray, weights: np.ndarray, rows: np.ndarray, best: Best) -> None:
    """Add the best documents to ``best``: columns of ``counts``, whose rows are terms, rarest first."""
    held = counts > 0
    paths = np.packbits(held, axis=0)
    order = np.lexsort(paths[::-1])[::-1]  # documents with the rarest terms first
    held, counts, damping, rows = held[:, order], counts[:, order], damping[order], rows[order]
    stack = [(np.iinfo(np.int64).max, 0, 0, len(rows))]
    while stack:
        bound, depth, low, high = stack.pop()
        if bound < best.least:
            continue
        if high - low <= LEAF or depth == len(weights):
            best.add(score(counts[:, low:high], damping[low:high], weights), rows[low:high])
            continue
        below = held[depth:, low:high]
        step = np.where(below.any(0), below.argmax(0), len(below))  # terms skipped on the way to the next one
        starts = np.flatnonzero(np.append(True, step[1:] != step[:-1]))
        bounds = score(np.maximum.reduceat(counts[:, low:high], starts, axis=1),
                       np.minimum.reduceat(damping[low:high], starts), weights)
        ends = np.append(starts[1:], high - low)
        depths = np.minimum(depth + step[starts] + 1, len(weights))
        for i in np.argsort(bounds, kind="stable"):
            if bounds[i] >= best.least:
                stack.append((int(bounds[i]), int(depths[i]), low + int(starts[i]), low + int(ends[i])))


def search_block(block: list[Postings], keys: pa.Array, corpus: Corpus, weights: np.ndarray, items: list[np.ndarray],
                 most: int, best: list[list[tuple]]) -> None:
    """Search every item in a block of documents; ``best`` holds (-score, whether there is a key, key), best first."""
    before = np.cumsum([0, *(len(p.lengths) for p in block)])
    by_key = pc.sort_indices(keys, null_placement="at_start").to_numpy()
    row = np.empty(len(by_key), np.int64)
    row[by_key] = np.arange(len(by_key))
    term = np.concatenate([p.term for p in block])
    doc = row[np.concatenate([p.doc + b for p, b in zip(block, before)])]
    order = np.lexsort((doc, term))
    term, doc, count = term[order], doc[order], np.concatenate([p.count for p in block])[order]
    edges = np.searchsorted(term, np.arange(len(weights) + 1))
    damping = corpus.damping(np.concatenate([p.lengths for p in block]))[by_key]
    for i, terms in enumerate(items):
        found = Best(most, -best[i][-1][0] if len(best[i]) == most else 1)
        width = max(CELLS // max(len(terms), 1), 1)
        for low in range(0, len(row) if len(terms) else 0, width):
            counts = np.zeros((len(terms), min(width, len(row) - low)), np.int64)
            for line, t in zip(counts, terms):
                a, b = edges[t] + np.searchsorted(doc[edges[t]:edges[t + 1]], [low, low + width])
                line[doc[a:b] - low] = count[a:b]
            some = np.flatnonzero(counts.any(0))
            if len(some):
                search_tree(counts[:, some], damping[low + some], weights[terms], low + some, found)
        if len(found.rows):
            new = keys.take(pa.array(by_key[found.rows])).to_pylist()
            best[i] = sorted(best[i] + [(-s, k is not None, k) for s, k in zip(found.scores.tolist(), new)],
                             key=lambda x: x if x[1] else x[:2])[:most]


def search(texts: DataFrame, items: DataFrame, most: int = 50, key: str = "doc_id", text: str = "text", item: str = "item_id",
           query: str = "text", block: int = BLOCK) -> DataFrame:
    """The ``most`` best texts for every item: ``item``, ``rank`` (from 1), ``key``, ``score``.

    Only scores above 0 count; equal scores go by ascending ``key``, a NULL one first. Items
    without terms, NULL ones included, find nothing. Repeated rows are texts, or items, of their
    own. The items are a query set: each pass over the texts answers up to ``ITEMS`` of them.
    """
    kinds = [texts.schema[key].dataType, items.schema[item].dataType]
    schema = T.StructType([T.StructField("item", T.LongType()), T.StructField("score", T.LongType()), T.StructField("key", kinds[0])])
    found, rows = [], items.select(item, query).toLocalIterator()
    while asked := [r for _, r in zip(range(ITEMS), rows)]:
        cut = cut_words(pa.array([r[1] for r in asked], pa.string()))
        corpus = corpus_statistics(texts, cut.distinct, text)
        weights = corpus.weights()
        terms = [np.unique(cut.codes[a:b]) for a, b in zip(cut.starts, cut.starts[1:])]
        terms = [t[np.lexsort((t, corpus.holding[t]))] for t in terms]

        def look(batches: Iterator[pa.RecordBatch], vocabulary: pa.Array = cut.distinct, corpus: Corpus = corpus,
                 weights: np.ndarray = weights, terms: list[np.ndarray] = terms) -> Iterator[pa.RecordBatch]:
            best: list[list[tuple]] = [[] for _ in terms]
            held, keys = [], []
            for batch in chain(slices(batches, text), [None]):
                if batch is not None:
                    held.append(restrict(batch.column(text), vocabulary))
                    keys.append(batch.column(key))
                if held and (batch is None or sum(map(len, keys)) >= block):
                    search_block(held, pa.concat_arrays(keys), corpus, weights, terms, most, best)
                    held, keys = [], []
            rows = [(i, -score, k) for i, found in enumerate(best) for score, _, k in found]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(
                (pa.int64(), pa.int64(), to_arrow_type(kinds[0])))], schema.names)

        answers = texts.select(key, text).mapInArrow(look, schema)
        names = texts.sparkSession.createDataFrame([(i, r[0]) for i, r in enumerate(asked)], T.StructType(
            [T.StructField("item", T.LongType()), T.StructField(item, kinds[1])]))
        order = [F.desc("score"), F.asc("key")]
        part = Window.partitionBy("item", F.pmod(F.xxhash64("key"), F.lit(PARTS))).orderBy(*order)
        whole = Window.partitionBy("item").orderBy(*order)
        answers = answers.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= most)
        answers = answers.withColumn("rank", F.row_number().over(whole)).where(F.col("rank") <= most)
        found.append(answers.join(F.broadcast(names), "item").select(item, "rank", F.col("key").alias(key), "score"))
    if not found:
        return texts.sparkSession.createDataFrame([], T.StructType(
            [T.StructField(item, kinds[1]), T.StructField("rank", T.IntegerType()), T.StructField(key, kinds[0]), schema["score"]]))
    result = found[0]
    for other in found[1:]:
        result = result.union(other)
    return result


def run_lexical_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for every benchmark item."""
    return search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
