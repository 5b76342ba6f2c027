"""License scan: text blocks that contain the words of a license notice.

An exact set-similarity join of the blocks of all texts with the notices. A block of
``BLOCK`` words starts every half block, so a notice of up to half a block lies whole in
one of them, however its lines are broken. The words of all notices are ordered by how
often the texts have them, rarest first. To hold enough of a notice's words, a block must have one
of the first few in that order (prefix filter), enough words at all (length filter), and
enough of them from the first shared one on (positional filter). Only blocks that pass
all three are counted out.

Beside the notices, short phrases are looked up word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hiremill.llm.batches import slices
from hiremill.llm.words import Words, cut_words, places_in

BLOCK = 64
# The part of a notice's distinct words that a block must hold.
CONTAINED = 0.9
# Customary wordings of license notices, each with the label it stands for.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
]
PHRASES = [("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved")]


class Notices(NamedTuple):
    """The notices' words in one order, and what each notice needs.

    ``place[i, w]`` is the place of word w in notice i, or -1.
    """

    words: pa.Array
    place: np.ndarray
    sizes: np.ndarray
    needed: np.ndarray


def words_of(text: str) -> list[bytes]:
    cut = cut_words(pa.array([text]))
    return cut.distinct.take(pa.array(cut.codes)).to_pylist()


def order_notices(texts: list[str], counts: dict[bytes, int], contained: float = CONTAINED) -> Notices:
    """Order the words of all notices by ``counts``, rarest first; ties by the word itself."""
    sets = [set(words_of(t)) for t in texts]
    words = sorted(set().union(*sets), key=lambda w: (counts.get(w, 0), w))
    place = np.full((len(sets), len(words)), -1)
    for i, chosen in enumerate(sets):
        held = [w in chosen for w in words]
        place[i, held] = np.arange(len(chosen))
    sizes = np.array([len(s) for s in sets], np.int64)
    return Notices(pa.array(words, pa.large_binary()), place, sizes, np.ceil(sizes * contained - 1e-9).astype(np.int64))


def count_words(texts: DataFrame, words: list[bytes], text: str = "text") -> dict[bytes, int]:
    """How often all texts have each of ``words``."""
    known = pa.array(words, pa.large_binary())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words), np.int64)
        for batch in slices(batches, text):
            cut = cut_words(batch.column(text))
            at = places_in(cut.distinct, known)
            total[at[at >= 0]] += np.bincount(cut.codes, minlength=len(at))[at >= 0]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(words), dtype=np.int32)), pa.array(total)], ["word", "n"])

    counted = texts.select(text).mapInArrow(count, "word int, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {words[r.word]: r.n for r in counted.collect()}


def find_notices(cut: Words, notices: Notices, block: int = BLOCK) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per notice found: its number, and the texts, first words and shares of the blocks that hold enough of it."""
    step = block // 2
    known = places_in(cut.distinct, notices.words)[cut.codes]
    at = np.flatnonzero(known >= 0)
    text = np.searchsorted(cut.starts, at, "right") - 1
    within = (at - cut.starts[text]) // step
    # A word lies in the block that starts in its own half block and in the one before.
    text, number, word = (np.concatenate(x) for x in ((text, text), (within, within - 1), (known[at], known[at])))
    order = np.lexsort((word, number, text))
    text, number, word = text[order], number[order], word[order]
    new = np.ones(len(word), bool)
    new[1:] = (text[1:] != text[:-1]) | (number[1:] != number[:-1]) | (word[1:] != word[:-1])
    new &= number >= 0
    text, number, word = text[new], number[new], word[new]
    starts = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (number[1:] != number[:-1]))) if len(word) else np.zeros(0, int)
    sizes = np.diff(np.append(starts, len(word)))
    blocks = np.repeat(np.arange(len(starts)), sizes)
    for i, (place, size, needed) in enumerate(zip(notices.place, notices.sizes, notices.needed)):
        there = place[word]
        hits = np.flatnonzero((there >= 0) & (there <= size - needed))
        found, first = np.unique(blocks[hits], return_index=True)
        hits = hits[first]
        after = sizes[found] - (hits - starts[found])  # the first shared word and those after it
        found = found[(sizes[found] >= needed) & (np.minimum(size - there[hits], after) >= needed)]
        shared = np.bincount(blocks[there >= 0], minlength=len(starts))[found]
        found, shared = found[shared >= needed], shared[shared >= needed]
        if len(found):
            yield i, text[starts[found]], number[starts[found]] * step, shared / size


def find_phrase(cut: Words, phrase: list[bytes]) -> np.ndarray:
    """Where the words of ``phrase`` stand one after the other in the same text."""
    codes = places_in(pa.array(phrase, pa.large_binary()), cut.distinct)
    if (codes < 0).any() or len(cut.codes) < len(phrase):
        return np.zeros(0, np.int64)
    n = len(cut.codes) - len(phrase) + 1
    same = cut.pieces[:n] == cut.pieces[len(phrase) - 1:]
    for k, code in enumerate(codes):
        same &= cut.codes[k:n + k] == code
    return np.flatnonzero(same)


FOUND = "array<struct<label: string, first_word: long, share: double>>"


def scan_licenses(texts: DataFrame, notices: list[tuple[str, str]] = NOTICES, phrases: list[tuple[str, str]] = PHRASES,
                  text: str = "text", contained: float = CONTAINED) -> DataFrame:
    """``texts`` with ``n_words``, ``notices`` and ``phrases`` instead of ``text``.

    ``notices`` lists every block that holds at least ``contained`` of a notice's distinct
    words, and ``phrases`` every place of a phrase: the label, the first word (from 0) and
    the share of the notice's words. A NULL or empty text has none. Repeated rows are
    scanned alike; columns that already have these names are replaced.
    """
    every = sorted({w for _, t in notices for w in words_of(t)})
    ordered = order_notices([t for _, t in notices], count_words(texts, every, text), contained)
    spelled = [(label, words_of(p)) for label, p in phrases]
    kept = [f for f in texts.schema if f.name not in (text, "n_words", "notices", "phrases")]

    def lists(rows: list[tuple[int, str, int, float]], n: int) -> pa.Array:
        found: list[list] = [[] for _ in range(n)]
        for at, *row in sorted(rows):
            found[at].append(dict(zip(("label", "first_word", "share"), row)))
        return pa.array(found, pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("share", pa.float64())])))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            cut = cut_words(batch.column(text))
            blocks = [(int(d), notices[i][0], int(w), float(s)) for i, *found in find_notices(cut, ordered)
                      for d, w, s in zip(*found)]
            places = []
            for label, phrase in spelled:
                at = find_phrase(cut, phrase)
                docs = np.searchsorted(cut.starts, at, "right") - 1
                places += [(int(d), label, int(w), 1.0) for d, w in zip(docs, at - cut.starts[docs])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array(np.diff(cut.starts)),
                 lists(blocks, batch.num_rows), lists(places, batch.num_rows)],
                [*(f.name for f in kept), "n_words", "notices", "phrases"])

    added = T.StructType.fromDDL(f"n_words long, notices {FOUND}, phrases {FOUND}")
    return texts.select(*(f.name for f in kept), text).mapInArrow(scan, T.StructType([*kept, *added]))


def run_license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: places of license phrases, and the labels of all phrases and notices found."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return scan_licenses(documents).select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"), F.array_max("phrases.first_word").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.coalesce(F.array_max(F.concat("phrases.share", "notices.share")), F.lit(0.0)).alias("score"), "notices")
