"""Arrow text batches: flat views, bounded slices and expansion of cached values."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once inside a task; longer single texts are handled whole.
SLICE_BYTES = 2_000_000


def default_tokenizer(name: str) -> str:
    """The path of tokenizer file ``name`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and the start of each text (NULL reads as empty).

    The second array has one entry more than there are texts.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(starts):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        group = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
        cuts = np.flatnonzero(np.diff(group)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(start, end - start)


def expand(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``starts[i] .. starts[i] + lengths[i] - 1`` of every i, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def byte_letters() -> dict[str, int]:
    """The printable stand-in of every byte in vocabulary files: itself, or the next free code point from 256."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def unused(name: str, columns: list[str]) -> str:
    """``name``, or a longer form of it that no column has."""
    while name.lower() in map(str.lower, columns):
        name += "_"
    return name


class PieceCache:
    """Token ids of text pieces, encoded once and remembered in up to about ``limit`` bytes.

    ``encode`` maps a list of strings to a list of id lists. The cache only saves time: a
    piece that is not in it is encoded again. Tasks empty it when they end, since workers
    live on. Pieces over 64 characters are never kept.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], limit: int = 24_000_000):
        self.encode, self.limit = encode, limit
        self.clear()

    def clear(self) -> None:
        """Forget all pieces."""
        self.known, self.size = {}, 0

    def packed(self, pieces: list[str]) -> list[bytes]:
        """Per piece its ids as little-endian unsigned 32-bit integers."""
        found = list(map(self.known.get, pieces))
        missing = [i for i, ids in enumerate(found) if ids is None]
        if missing:
            if self.size > self.limit:
                self.clear()
            for i, ids in zip(missing, self.encode([pieces[i] for i in missing])):
                found[i] = array("I", ids).tobytes()
                if len(pieces[i]) <= 64:
                    self.known[pieces[i]] = found[i]
                    self.size += 200 + len(pieces[i]) + len(found[i])  # with what Python needs for each entry
        return found

    def table(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids of the pieces in a row, and where each piece's ids start and how many they are."""
        packed = self.packed(pieces)
        lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        return np.frombuffer(b"".join(packed), "<u4"), np.cumsum(lengths) - lengths, lengths
