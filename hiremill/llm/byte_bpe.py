"""Byte-level BPE: encode texts to ids with their offsets, and decode them back.

Pre-token boundaries are found without a regular expression. Every code point
gets a class that already knows what follows it (the last blank before a word, an
apostrophe that starts a contraction), and a small automaton over these classes
says where a pre-token starts. A run of characters acts on the automaton's state
as a function, and such functions compose associatively, so blocks of characters
are summarised side by side, their functions combined in a doubling scan, and the
boundaries then read off with every block's first state known. Each distinct
pre-token is merged into ids once.

The pre-tokens are those of the split pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
"""

from __future__ import annotations

import base64
import hashlib
import json
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hiremill.llm.batches import PieceCache, byte_letters, default_tokenizer, expand, flat_text, slices

# Classes of code points. The first three come from the character alone; the rest
# also depend on what follows it.
LETTER, NUMBER, OTHER, BLANK, LAST_WHITE, INNER_WHITE, SHORT_SUFFIX, LONG_SUFFIX = range(8)
# What the automaton is in the middle of after a character.
IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_BLANK, IN_WHITE, ONE_LEFT, TWO_LEFT, CLOSED = range(8)
# Added to the class of a text's first character: whatever came before is over.
FIRST = 8
# Code points with the White_Space property.
WHITE = [9, 10, 11, 12, 13, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]
BLOCK = 128


def automaton() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a pre-token starts, for every ``class * 8 + state``."""
    after, starts = np.zeros((16, 8), np.uint8), np.ones((16, 8), bool)
    runs = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, INNER_WHITE: IN_WHITE}
    for kind, run in runs.items():
        after[kind] = run
        starts[kind, run] = False
    after[BLANK], after[LAST_WHITE], after[SHORT_SUFFIX], after[LONG_SUFFIX] = AFTER_BLANK, CLOSED, ONE_LEFT, TWO_LEFT
    for kind in (SHORT_SUFFIX, LONG_SUFFIX):  # an apostrophe inside a run of signs is one of them
        after[kind, [IN_OTHERS, AFTER_BLANK]] = IN_OTHERS
        starts[kind, [IN_OTHERS, AFTER_BLANK]] = False
    starts[[LETTER, NUMBER, OTHER], AFTER_BLANK] = False
    after[LETTER, ONE_LEFT], after[LETTER, TWO_LEFT] = CLOSED, ONE_LEFT
    starts[LETTER, [ONE_LEFT, TWO_LEFT]] = False
    after[FIRST:], starts[FIRST:] = after[:FIRST, [CLOSED]], True
    return after.ravel(), starts.ravel()


AFTER, STARTS = automaton()


@lru_cache(maxsize=1)
def code_point_classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or INNER_WHITE of every code point."""
    initials = "".join(unicodedata.category(chr(c))[0] for c in range(sys.maxunicode + 1))
    kinds = np.frombuffer(initials.encode("ascii"), np.uint8)
    classes = np.full(len(kinds), OTHER, np.uint8)
    classes[kinds == ord("L")], classes[kinds == ord("N")], classes[WHITE] = LETTER, NUMBER, INNER_WHITE
    return classes


def classify(chars: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The class of every character; ``first`` marks where texts start."""
    kinds = code_point_classes()[chars]
    last = np.concatenate([first[1:], [True]])
    white = kinds == INNER_WHITE
    before_word = white & ~np.concatenate([white[1:], [True]]) & ~last
    kinds[before_word] = np.where(chars[before_word] == 32, BLANK, LAST_WHITE)
    marks = np.flatnonzero(chars == ord("'"))
    if len(marks):
        ends = np.append(np.flatnonzero(first), len(chars))
        room = ends[np.searchsorted(ends, marks, "right")] - marks - 1
        padded = np.concatenate([chars, [0, 0]])
        one, two = np.where(room > 0, padded[marks + 1], 0), np.where(room > 1, padded[marks + 2], 0)
        kinds[marks[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_SUFFIX
        long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        kinds[marks[long]] = LONG_SUFFIX
    return kinds + FIRST * first.astype(np.uint8)


def pretoken_starts(chars: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether a pre-token starts at each character."""
    n = len(chars)
    rows = -(-n // BLOCK)
    padded = np.zeros(rows * BLOCK, np.uint8)
    padded[:n] = classify(chars, first)
    steps = (padded.reshape(rows, BLOCK).T.astype(np.uint8) << 3).copy()
    block = np.tile(np.arange(8, dtype=np.uint8), (rows, 1))  # what each block does to every state
    for step in steps:
        block = AFTER[step[:, None] | block]
    reach = 1
    while reach < rows:  # compose every block with all blocks before it
        block[reach:] = np.take_along_axis(block[reach:], block[:-reach].astype(np.intp), 1)
        reach *= 2
    state = np.concatenate([[CLOSED], block[:-1, CLOSED]]).astype(np.uint8)
    found = np.empty((BLOCK, rows), bool)
    for i, step in enumerate(steps):
        at = step | state
        found[i], state = STARTS[at], AFTER[at]
    return found.T.ravel()[:n]


class Vocabulary(NamedTuple):
    """The cache of merged pre-tokens, every id's bytes, and special strings with their ids."""

    cache: PieceCache
    tokens: list[bytes]
    special: dict[str, int]


@lru_cache(maxsize=4)
def vocabulary(path: str) -> Vocabulary:
    """Load ranks from a ``.tiktoken`` file, or from a byte-level BPE ``.json`` file with its special tokens."""
    import tiktoken
    special: dict[str, int] = {}
    with open(path, encoding="utf-8") as file:
        if path.endswith(".json"):
            model, letters = json.load(file), byte_letters()
            special = {t["content"]: t["id"] for t in model["added_tokens"]}
            ranks = {bytes(letters[c] for c in word): rank for word, rank in model["model"]["vocab"].items()
                     if word not in special}
        else:
            ranks = {base64.b64decode(word): int(rank) for word, rank in map(str.split, file)}
    merges = tiktoken.Encoding("merges", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (max([*ranks.values(), *special.values()]) + 1)
    for word, rank in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
        tokens[rank] = word

    def encode(pieces: list[str]) -> list[list[int]]:
        return [[special[p]] if p in special else merges.encode_ordinary(p) for p in pieces]

    return Vocabulary(PieceCache(encode), tokens, special)


class Encoded(NamedTuple):
    """Ids of several texts in a row: text i has ``ids[starts[i]:starts[i + 1]]``.

    ``offsets`` holds the byte at which each pre-token starts, counted over all texts in a row,
    and ``firsts`` the place of its first id.
    """

    ids: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray
    firsts: np.ndarray


def encode_texts(column: pa.Array, path: str) -> Encoded:
    """Encode every text of an Arrow column; a NULL text has no ids.

    With a ``.json`` vocabulary, its special strings inside a text become their ids;
    a rank file has none, so all text is ordinary there.
    """
    words = vocabulary(path)
    data, starts = flat_text(column)
    if not len(data):
        empty = np.zeros(0, np.int64)
        return Encoded(np.zeros(0, "<u4"), np.zeros(len(column) + 1, np.int64), empty, empty)
    raw = data.tobytes()
    cuts = [starts[:-1]]
    for text in map(str.encode, words.special):  # a special string stands apart from the text around it
        at = raw.find(text)
        while at >= 0:
            if starts[np.searchsorted(starts, at, "right")] >= at + len(text):
                cuts.append(np.array([at, at + len(text)]))
                at = raw.find(text, at + len(text))
            else:
                at = raw.find(text, at + 1)
    cuts = np.unique(np.concatenate(cuts))
    chars = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), "<u4")
    byte_of = np.flatnonzero((data & 0xC0) != 0x80)
    first = np.zeros(len(data) + 1, bool)
    first[cuts] = True
    found = pretoken_starts(chars, first[byte_of])
    offsets = byte_of[found]
    for text in map(str.encode, words.special):  # the pattern would split a special string further
        for at in cuts[[raw.startswith(text, c) for c in cuts]]:
            offsets = offsets[(offsets <= at) | (offsets >= at + len(text))]
    bounds = np.append(offsets, len(data)).astype(np.int64)
    pieces = pa.Array.from_buffers(pa.large_string(), len(offsets), [None, pa.py_buffer(bounds), pa.py_buffer(raw)])
    coded = pieces.dictionary_encode()
    places = coded.indices.to_numpy()
    table, begin, length = words.cache.table(coded.dictionary.to_pylist())
    lengths = length[places]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    ids = table[expand(begin[places], lengths)]
    return Encoded(ids, ends[np.searchsorted(offsets, starts)], offsets, ends[:-1])


def decode_ids(ids: np.ndarray, path: str) -> bytes:
    """The bytes that ``ids`` stand for."""
    return b"".join(map(vocabulary(path).tokens.__getitem__, ids.tolist()))


def encode_documents(texts: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``texts`` with ``ids`` (array of int), ``piece_offsets`` and ``piece_firsts`` (arrays of long) added.

    ``piece_offsets`` are the bytes of the text at which pre-tokens start, ``piece_firsts``
    the places of their first ids. A NULL or empty text has empty arrays. Every row is
    kept, repeated rows included; columns that already have these names are replaced.
    """
    new = {"ids": T.IntegerType(), "piece_offsets": T.LongType(), "piece_firsts": T.LongType()}
    kept = texts.drop(*new)
    schema = T.StructType([*kept.schema, *(T.StructField(n, T.ArrayType(t)) for n, t in new.items())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            done = encode_texts(batch.column(text), path)
            _, starts = flat_text(batch.column(text))
            pieces = np.searchsorted(done.offsets, starts)
            counts = np.diff(pieces)
            lists = [pa.ListArray.from_arrays(pa.array(s.astype(np.int32)), pa.array(v)) for s, v in (
                (done.starts, done.ids.astype(np.int32)),
                (pieces, done.offsets - np.repeat(starts[:-1], counts)),
                (pieces, done.firsts - np.repeat(done.starts[:-1], counts)))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *lists], [*batch.schema.names, *new])

    return kept.mapInArrow(encode, schema)


def run_byte_bpe_roundtrip(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Encode and decode every document: its number of ids and digests of the ids and of the decoded bytes."""
    path = ranks or default_tokenizer("byte_bpe_50k.tiktoken")
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            done = encode_texts(batch.column("text"), path)
            parts = [done.ids[a:b] for a, b in zip(done.starts, done.starts[1:])]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.diff(done.starts)),
                pa.array([hashlib.sha256(" ".join(map(str, p.tolist())).encode()).hexdigest() for p in parts]),
                pa.array([hashlib.sha256(decode_ids(p, path)).hexdigest() for p in parts])],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
