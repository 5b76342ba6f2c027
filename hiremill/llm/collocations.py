"""Phrase collocations: words that stand together far more often than apart.

All phrases of two to five words are counted from the suffixes of the texts' pieces, cut off
after five words. Memory is kept in bounds by vertical partitioning:

1. Words are counted, then pairs of frequent words. A phrase is no more frequent than any pair
   in it, so a suffix matters only as far as its pairs are frequent.
2. The frequent pairs are the prefixes by which suffixes are told apart. Their counts are known, so
   they are put into groups of at most ``GROUP`` suffixes. A pair with more than that is
   dealt over several groups.
3. Each group's suffixes are sorted on their own. Sorted suffixes are the leaves of a
   subtree of depth five, and a phrase's count is the total over the leaves below its node.
   Totals of a pair that was dealt out are added up.

Everything after that works on the frequent phrases alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiremill.llm.batches import slices
from hiremill.llm.words import Words, cut_words, places_in
from hiremill.session import materialize

DEPTH = 5
# Suffixes that are sorted together, at most.
GROUP = 1 << 18
# Parts of a language's phrases that are ranked side by side first.
PARTS = 64
BLANKS, BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"


def by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words]]:
    """The words of all texts of one language, slice by slice."""
    for batch in slices(batches, "text"):
        langs = batch.column("lang").dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            yield lang, cut_words(batch.column("text").filter(pc.equal(langs.indices, code)), BLANKS, BREAKS)


def count_words(texts: DataFrame) -> DataFrame:
    """lang, word, n: all words of ``texts`` (lang, text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, cut in by_language(batches):
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(cut.distinct), pa.string()), cut.distinct.cast(pa.string()), pa.array(
                np.bincount(cut.codes, minlength=len(cut.distinct)))], ["lang", "word", "n"])

    return texts.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


class Vocabulary:
    """Numbers (from 1) for the frequent words of every language; no two languages share one."""

    def __init__(self, words: pa.Table):
        langs = words["lang"].combine_chunks().dictionary_encode()
        order = np.argsort(langs.indices.to_numpy(), kind="stable")
        self.words = words["word"].combine_chunks().cast(pa.large_binary()).take(pa.array(order))
        counts = np.bincount(langs.indices.to_numpy(), minlength=len(langs.dictionary))
        self.first = dict(zip(langs.dictionary.to_pylist(), zip(np.cumsum(counts) - counts, counts)))
        self.langs = pa.array(np.repeat(langs.dictionary.to_pylist(), counts).tolist(), pa.string())

    def numbers(self, lang: str, cut: Words) -> np.ndarray:
        """The number of every word; 0 for one that is not frequent."""
        first, count = self.first.get(lang, (0, 0))
        known = places_in(cut.distinct, self.words.slice(first, count))
        return np.where(known >= 0, known + first + 1, 0)[cut.codes]


def pairs_of(numbers: np.ndarray, cut: Words) -> np.ndarray:
    """For every word the pair that it starts, or 0 if a word of it is not frequent or a break comes between."""
    joined = (numbers[:-1] > 0) & (numbers[1:] > 0) & (cut.pieces[:-1] == cut.pieces[1:])
    return np.append(np.where(joined, numbers[:-1] << 32 | numbers[1:], 0), 0) if len(numbers) else numbers


def count_pairs(texts: DataFrame, vocabulary) -> DataFrame:
    """pair, n: all pairs of frequent words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, cut in by_language(batches):
            pairs = pairs_of(vocabulary.value.numbers(lang, cut), cut)
            found, n = np.unique(pairs[pairs > 0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["pair", "n"])

    return texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def partition_prefixes(counts: np.ndarray, most: int = GROUP) -> tuple[np.ndarray, np.ndarray]:
    """For every prefix its first group and the number of groups that its suffixes are dealt over in turn."""
    first, parts, group, filled = np.zeros(len(counts), np.int32), np.ones(len(counts), np.int32), 0, 0
    for i, n in enumerate(counts.tolist()):
        if n > most:
            parts[i] = -(-n // most)
        if filled and filled + n > most:
            group, filled = group + 1, 0
        first[i], filled = group, filled + n
        if n > most:
            group, filled = group + int(parts[i]), 0
    return first, parts


def suffixes(texts: DataFrame, vocabulary, prefixes) -> DataFrame:
    """grp, dealt, a, b, c, n: the suffixes that start with a frequent pair; a to c hold their words' numbers."""
    def cut_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, first, parts = prefixes.value
        for lang, cut in by_language(batches):
            numbers = vocabulary.value.numbers(lang, cut)
            found = pairs_of(numbers, cut)
            at = np.minimum(np.searchsorted(pairs, found), len(pairs) - 1)
            frequent = np.append((pairs[at] == found) & (found > 0), np.zeros(DEPTH, bool))
            starts = np.flatnonzero(frequent)
            going, tail = np.ones(len(starts), bool), []
            padded = np.append(numbers, np.zeros(DEPTH, np.int64))
            for k in range(2, DEPTH):  # a further word belongs to it as long as its pair is frequent
                going = going & frequent[starts + k - 1]
                tail.append(np.where(going, padded[starts + k], 0))
            b, c = tail[0] << 32 | tail[1], tail[2]
            prefix = at[starts]
            group = first[prefix] + np.arange(len(prefix)) % parts[prefix]
            yield pa.RecordBatch.from_arrays([pa.array(group.astype(np.int32)), pa.array(parts[prefix] > 1), pa.array(found[starts]),
                                              pa.array(b), pa.array(c)], ["grp", "dealt", "a", "b", "c"])

    return texts.mapInArrow(cut_suffixes, "grp int, dealt boolean, a long, b long, c long")


def count_phrases(found: DataFrame, vocabulary, least: int) -> DataFrame:
    """lang, words, n: the phrases of two to five words, from the subtree of every group.

    Only phrases found ``least`` times are kept, except those of a pair dealt over several groups,
    whose totals are still to be added up.
    """
    def build(group: pa.Table) -> pa.Table:
        a, b, c = (group[x].to_numpy() for x in "abc")
        order = np.lexsort((c, b, a))
        dealt = group["dealt"].to_numpy()[order]
        words = np.stack([a >> 32, a & 0xFFFFFFFF, b >> 32, b & 0xFFFFFFFF, c])[:, order]
        changed = np.append(True, (words[0, 1:] != words[0, :-1]))
        nodes, counts = [], []
        for depth in range(2, DEPTH + 1):
            changed = changed | np.append(True, words[depth - 1, 1:] != words[depth - 1, :-1])
            starts = np.flatnonzero(changed)
            totals = np.diff(np.append(starts, len(order)))
            kept = (words[depth - 1, starts] > 0) & ((totals >= least) | dealt[starts])
            nodes += [[w for w in row if w] for row in words[:depth, starts[kept]].T.tolist()]
            counts.append(totals[kept])
        flat = np.array([w for row in nodes for w in row], np.int64) - 1
        ends = np.cumsum([0, *map(len, nodes)])
        known = vocabulary.value
        phrases = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), known.words.take(pa.array(flat)).cast(pa.string()))
        langs = known.langs.take(pa.array(flat[ends[:-1]]))
        return pa.table([langs, phrases, pa.array(np.concatenate(counts))], ["lang", "words", "n"])

    counted = found.groupBy("grp").applyInArrow(build, "lang string, words array<string>, n long")
    return counted.groupBy("lang", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def exact(count: str) -> Column:
    return F.col(count).cast("decimal(38,0)")


def mine_collocations(texts: DataFrame, least: int = 100, most: int = 2000, absorbed: int = 100, text: str = "text",
                      lang: str = "lang", group: int = GROUP) -> DataFrame:
    """Each language's ``most`` strongest phrases: lang, rank, phrase, a, l, r, n, score.

    A phrase of two to five words found ``a`` >= ``least`` times is cut after each word; the cut with the lowest
    score ``1000 * a * n / (l * r)`` counts (the earliest, if equal), where ``l`` and ``r`` count
    its two parts and ``n`` all words of the language. Phrases that lie inside a longer
    one with at least ``absorbed`` percent of their count are left out. A NULL text has no words, a
    NULL language is ``und``, repeated rows count each.

    The frequent words and pairs are sent to all tasks. There are at most as many as the texts have words,
    divided by ``least``: raise that with the size of the corpus.
    """
    texts = texts.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    context = texts.sparkSession.sparkContext
    words = materialize(count_words(texts), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = words.where(F.col("n") >= least)
    vocabulary = context.broadcast(Vocabulary(frequent.toArrow()))
    pairs = count_pairs(texts, vocabulary).where(F.col("n") >= least).toArrow().sort_by("pair")
    counts = pairs["n"].to_numpy()
    prefixes = context.broadcast((pairs["pair"].to_numpy(), *partition_prefixes(counts, group)))
    if len(counts):
        phrases = count_phrases(suffixes(texts, vocabulary, prefixes), vocabulary, least)
    else:
        phrases = texts.sparkSession.createDataFrame([], "lang string, words array<string>, n long")
    phrases = materialize(phrases, "phrases")
    counted = phrases.unionByName(frequent.select("lang", F.array("word").alias("words"), "n"))

    candidates = phrases.select("lang", "words", F.col("n").alias("a"))
    size = F.size("words")
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "*", F.slice("words", F.lit(1), F.col("k")).alias("left"), F.slice("words", F.col("k") + 1, size).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counted.select("lang", F.col("words").alias(side), F.col("n").alias(name)), ["lang", side])
    cuts = cuts.join(totals, "lang").withColumns({"gain": exact("a") * exact("n") * 1000, "parts": exact("l") * exact("r")})
    cuts = cuts.withColumn("score", F.expr("gain div parts"))
    scored = cuts.groupBy("lang", "words", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = candidates.where(size > 2).select("lang", F.col("a").alias("longer"), "words", F.explode(
        F.sequence(F.lit(2), size - 1)).alias("width")).select("lang", "longer", "words", "width", F.explode(
            F.sequence(F.lit(1), size - F.col("width") + 1)).alias("at")).select(
                "lang", "longer", F.slice("words", F.col("at"), F.col("width")).alias("words"))
    inside = inner.groupBy("lang", "words").agg(F.max("longer").alias("longer"))
    scored = scored.join(inside, ["lang", "words"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("a")))
    rows = scored.select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # First the best of each part of a language, so that its last sort sees few rows.
    for keys in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))], ["lang"]):
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= most)
    return rows.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of every language of the documents."""
    return mine_collocations(spark.read.parquet(f"{folder}/documents.parquet"))
