"""Encoding with tokenizers that read text as lower-case words without white space.

Such a tokenizer brings text into Unicode form NFC and lower case and cuts it by the
pattern ``'s|'t|'re|'ve|'m|'ll|'d|\\p{L}+|\\p{N}|[^\\s\\p{L}\\p{N}]+``. Here the cuts are
found for a whole block of texts at once, from the classes of neighbouring
characters, and each distinct pre-token of the block is merged into ids once.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain
from typing import NamedTuple
from unicodedata import normalize

import numpy as np
import pyarrow as pa

from hiremill.llm.batches import byte_letters, expand
from hiremill.llm.byte_bpe import INNER_WHITE, NUMBER, code_point_classes

# Bytes of text whose pre-tokens are encoded together.
BLOCK_BYTES = 8_000_000
# Special strings are held as lone surrogates, which no text contains, and are a class of their own.
FIRST_SPECIAL, SPECIAL = 0xD800, 8


class Pretokens(NamedTuple):
    """Distinct pre-tokens of several texts, as the vocabulary spells them.

    Text i is made of the pre-tokens ``pieces[places[starts[i]:starts[i + 1]]]``.
    """

    pieces: list[str]
    places: np.ndarray
    starts: np.ndarray


class WordTokenizer:
    """The merges of a tokenizer file, applied to pre-tokens that are cut here."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.merge = tokenizer.model.tokenize
        self.spelling = np.zeros(256, "<u2")
        for letter, byte in byte_letters().items():
            self.spelling[byte] = ord(letter)
        self.stand_ins, self.special = {}, {}
        for i, (token, added) in enumerate(tokenizer.get_added_tokens_decoder().items()):
            self.stand_ins[added.content] = chr(FIRST_SPECIAL + i)
            self.special[self.spell(chr(FIRST_SPECIAL + i))[0]] = token
        self.classes = code_point_classes().copy()
        self.classes[FIRST_SPECIAL:FIRST_SPECIAL + len(self.special)] = SPECIAL
        probe = "It's 'RE''ve  12 a_b!?'s\n\tÉtÉ é 'x ΑΣ" + "'s".join(["", *self.stand_ins, ""])
        if self.encode(pa.array([probe]))[0].tolist() != tokenizer.encode(probe, add_special_tokens=False).ids:
            raise ValueError(f"{path} does not read text as lower-case words without white space")

    def spell(self, chars: str) -> tuple[str, np.ndarray]:
        """``chars`` with each UTF-8 byte as the vocabulary shows it, and where each character starts in that."""
        data = np.frombuffer(chars.encode("utf-8", "surrogatepass"), np.uint8)
        return self.spelling[data].tobytes().decode("utf-16-le"), np.flatnonzero((data & 0xC0) != 0x80)

    def plain(self, text: str | None) -> str:
        """``text`` in NFC and lower case, letter by letter, with stand-ins for special strings."""
        text = text or ""
        for content, letter in self.stand_ins.items():
            text = text.replace(content, letter)
        return normalize("NFC", text).replace("Σ", "σ").lower()

    def cut(self, column: pa.Array) -> Pretokens:
        """The pre-tokens of every text of an Arrow column; a NULL text has none."""
        texts = list(map(self.plain, column.to_pylist()))
        chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
        ends = np.cumsum([0, *map(len, texts)])
        kinds = self.classes[chars]
        start = np.ones(len(chars) + 4, bool)
        start[1:len(chars)] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == NUMBER) | (kinds[1:] == SPECIAL)
        start[ends] = True
        marks = np.flatnonzero((chars == ord("'")) & start[:len(chars)])
        if len(marks):  # an apostrophe that starts a pre-token takes a suffix with it
            room = ends[np.searchsorted(ends, marks, "right")] - marks - 1
            padded = np.append(chars, [0, 0])
            one, two = np.where(room > 0, padded[marks + 1], 0), np.where(room > 1, padded[marks + 2], 0)
            short = np.isin(one, [ord(c) for c in "stmd"])
            long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
            start[marks[short | long] + 1] = False
            start[marks[short] + 2] = start[marks[long] + 3] = True
        shown = kinds != INNER_WHITE
        begins = np.flatnonzero(start[:len(chars)][shown])
        chars = chars[shown]
        before = np.concatenate([[0], np.cumsum(shown)])[ends]  # characters that are left before each text
        bounds = np.append(begins, len(chars)) * 4
        coded = pa.Array.from_buffers(pa.large_binary(), len(begins), [
            None, pa.py_buffer(bounds), pa.py_buffer(chars)]).dictionary_encode()
        _, offsets, data = coded.dictionary.buffers()
        offsets = np.frombuffer(offsets, np.int64)[:len(coded.dictionary) + 1] // 4
        spelled, at = self.spell((data.to_pybytes() if data else b"").decode("utf-32-le", "surrogatepass"))
        edges = np.append(at, len(spelled))[offsets].tolist()
        pieces = [spelled[a:b] for a, b in zip(edges, edges[1:])]
        return Pretokens(pieces, coded.indices.to_numpy(), np.searchsorted(begins, before))

    def ids(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``pieces`` in a row, and how many each has."""
        merge, special = self.merge, self.special
        merged = [[special[p]] if p in special else [t.id for t in merge(p)] for p in pieces]
        return np.fromiter(chain.from_iterable(merged), "<u4"), np.fromiter(map(len, merged), np.int64, len(merged))

    def counts(self, pieces: list[str]) -> np.ndarray:
        """How many ids each of ``pieces`` has."""
        return np.fromiter((1 if p in self.special else len(self.merge(p)) for p in pieces), np.int64, len(pieces))

    def encode(self, column: pa.Array, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each closed by ``end`` if given, and how many each text has."""
        pieces, places, starts = self.cut(column)
        table, length = self.ids(pieces)
        begin = np.cumsum(length) - length
        if end is not None:
            begin, length, table = np.append(begin, len(table)), np.append(length, 1), np.append(table, np.uint32(end))
            places = np.insert(places, starts[1:], len(pieces))
            starts = starts + np.arange(len(starts))
        lengths = length[places]
        return table[expand(begin[places], lengths)], np.diff(np.concatenate([[0], np.cumsum(lengths)])[starts])


@lru_cache(maxsize=4)
def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for the file at ``path``."""
    return WordTokenizer(path)
