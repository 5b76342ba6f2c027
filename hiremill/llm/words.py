"""Words of whole columns of text at once, as codes into the distinct words."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hiremill.llm.batches import flat_text

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
# Words of letters and digits: every other ASCII character stands between words.
BETWEEN_TERMS = bytes(c for c in range(128) if not chr(c).isalnum())


class Words(NamedTuple):
    """Text i has the words ``distinct[codes[starts[i]:starts[i + 1]]]``, in UTF-8 with A-Z in lower case.

    Words with the same number in ``pieces`` stand in the same text with no break between them.
    """

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    pieces: np.ndarray


def cut_words(column: pa.Array, between: bytes = BETWEEN_TERMS, breaks: bytes = b"") -> Words:
    """The words of every text: the longest runs without the ASCII characters of ``between`` and ``breaks``.

    A NULL text has none.
    """
    data, starts = flat_text(column)
    inner = np.ones(256, bool)
    inner[[*between, *breaks]] = False
    inside = inner[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = starts[:-1][starts[:-1] < starts[1:]]
    first[edges] = inside[edges]
    letters = LOWER[data[inside]]
    offsets = np.append(np.flatnonzero(first[inside]), len(letters)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    coded = words.dictionary_encode()
    at = np.flatnonzero(first)
    texts = np.searchsorted(at, starts)
    pieces = np.repeat(np.arange(len(column)), np.diff(texts))
    if breaks:
        stops = np.zeros(256, bool)
        stops[list(breaks)] = True
        pieces = pieces + np.searchsorted(np.flatnonzero(stops[data]), at)
    return Words(coded.dictionary, coded.indices.to_numpy(), texts, pieces)


def places_in(distinct: pa.Array, known: pa.Array) -> np.ndarray:
    """The place of every distinct word in ``known`` (binary), or -1."""
    return pc.fill_null(pc.index_in(distinct, value_set=known.cast(distinct.type)), -1).to_numpy()
