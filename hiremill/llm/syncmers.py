"""Document fingerprints from closed syncmers.

A k-mer is an anchor if its smallest s-mer lies at one of its two ends. That depends
on the k-mer alone, so the same passage gives the same anchors wherever it stands, and
two documents are compared by the anchors they share in the same order.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bytes of a k-mer and of an s-mer: one anchor in about eight bytes.
K, S = 24, 8
# Anchors in a fingerprint: those with the lowest hashes, an even sample of the text.
ANCHORS = 48
FIRST_KEY = -(1 << 63)


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def whole_text(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """``text`` as a single anchor."""
    return np.frombuffer(sha256(text).digest()[:8] if text else b"", "<u8"), np.zeros(min(len(text), 1), np.int64)


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and byte positions of the closed syncmers of ``text``.

    A text without any, as short ones may be, is one anchor as a whole; an empty one has none.
    """
    if len(text) < K:
        return whole_text(text)
    data = np.frombuffer(text, np.uint8)
    small = mixed(np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, S)).view("<u8").ravel())
    window, lowest = K - S + 1, small
    reach = 1
    while reach < window:  # the smallest s-mer of ever longer windows
        step = min(reach, window - reach)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        reach += step
    n = len(lowest)
    at = np.flatnonzero((small[:n] == lowest) | (small[window - 1:] == lowest))
    if not len(at):
        return whole_text(text)
    whole = mixed(small[at] + mixed(small[at + S] + mixed(small[at + 2 * S])))
    return whole, at


def fingerprint(text: bytes) -> str:
    """The lowest anchor hashes with their first positions: 12 and 8 hexadecimal digits each."""
    hashes, at = anchors(text)
    hashes, first = np.unique(hashes >> np.uint64(16), return_index=True)
    return "".join(f"{h:012x}{p:08x}" for h, p in zip(hashes[:ANCHORS].tolist(), at[first[:ANCHORS]].tolist()))


def likeness(a: str, b: str) -> float:
    """The estimated share of anchors that two texts have in common, in the same order in both.

    Counted are those on the longest such chain, so words put in or left out elsewhere do not matter.
    1 for equal fingerprints, two empty ones included; 0 if nothing is shared.
    """
    if a == b:
        return 1.0
    left, right = ({x[i:i + 12]: int(x[i + 12:i + 20], 16) for i in range(0, len(x), 20)} for x in (a, b))
    sample = sorted(left.keys() | right.keys())[:ANCHORS]
    lasts: list[int] = []  # the lowest place in ``b`` at which a chain of each length can end
    for _, place in sorted((left[h], right[h]) for h in sample if h in left and h in right):
        at = bisect_left(lasts, place)
        lasts[at:at + 1] = [place]
    shared = len(lasts)
    return 2 * shared / (len(sample) + shared) if sample else 0.0


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as much of the start of ``following``."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def in_descending_order(texts: DataFrame, key: str, text: str) -> DataFrame:
    """(key, text, part, guest), one part per partition, sorted by descending key.

    Each part ends with a guest: a copy of the row that comes after it, which is the
    first row of the next part, or of all after the last. Parts are cut at quantiles of
    the keys; a NULL key counts as the lowest.
    """
    spark = texts.sparkSession
    keyed = texts.select(F.coalesce(F.col(key).cast("long"), F.lit(FIRST_KEY)).alias("key"), F.col(text).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts + 1)]
    tops = np.unique(keyed.agg(F.percentile_approx("key", shares, 10 * parts)).first()[0] or [0])
    highest = keyed.agg(F.max("key")).first()[0]
    tops[-1] = tops[-1] if highest is None else highest

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            part = np.searchsorted(tops, keys)
            first = np.flatnonzero(tops[part] == keys)  # these also close the part above theirs
            for rows, to, guest in ((np.arange(len(keys)), part, False), (first, (part[first] + 1) % len(tops), True)):
                yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(rows)), batch.column("text").take(
                    pa.array(rows)), pa.array(to.astype(np.int32)), pa.array(np.full(len(rows), guest))],
                    ["key", "text", "part", "guest"])

    dealt = keyed.mapInArrow(deal, "key long, text string, part int, guest boolean")
    return dealt.repartitionById(len(tops), "part").sortWithinPartitions("guest", F.desc("key"), "text")


def compare_with_next(texts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and an edited version of it whose last third comes from the next text.

    The next text is that of the next lower ``key``, and of the highest after the
    lowest; rows with equal keys follow each other by text. A NULL text counts as
    empty. Columns: ``key``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``. Other columns are left out.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, done = None, []
        for batch in batches:
            for at, now, guest in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "guest"))):
                now = now or ""
                mark = fingerprint(now.encode())
                if held:
                    was, whole, own = held
                    other = edited(whole, now)
                    new = fingerprint(other.encode())
                    done.append((None if was == FIRST_KEY else was, len(whole), sha256(other.encode()).hexdigest(), own, new,
                                 likeness(own, new), likeness(own, mark)))
                held = None if guest else (at, now, mark)
                if guest:
                    break
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], arrow)
            done = []

    schema = T.StructType.fromDDL("key long, n_chars long, edited_sha256 string, fingerprint string, "
                                  "edited_fingerprint string, near_edited double, near_next double")
    arrow = pa.schema([(n, pa.int64() if n in ("key", "n_chars") else pa.float64() if n.startswith("near") else pa.string())
                       for n in schema.names])
    return in_descending_order(texts, key, text).mapInArrow(compare, schema).withColumnRenamed("key", key)


def run_syncmer_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited version, and how alike they are."""
    return compare_with_next(spark.read.parquet(f"{folder}/documents.parquet"))
