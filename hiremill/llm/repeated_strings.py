"""Removal of every byte that lies in a long string occurring more than once.

A full suffix array of a corpus is many times larger than its text. Strings of a fixed
length only need the suffixes that start near a shared sample of positions, so the
sorting is done blockwise, over a cover of the text:

1. The cover holds, for every string of ``length`` bytes, the position in it whose next
   ``GRAM`` bytes hash lowest. Like a difference cover it guarantees that two equal
   strings have a covered position at the same distance from their starts, and it is
   sparser: about one position in eighty. The strings that share a covered position form
   one stretch of text.
2. Stretches that are equal as a whole are found by their digests. What they cover goes.
3. Where equal grams stand in different surroundings, their suffixes are sorted one bucket
   at a time. Equal strings also agree on half the bytes around the gram, before or after
   it, so these are part of the bucket's name and a gram in a very common line is
   split. A string reaches from some bytes before the gram to some bytes after it; how
   far two surroundings agree on either side is read off the ranks of the covered
   positions, computed once per bucket, so long ties need no second comparison.
4. A gram with more surroundings than a task should hold is not sorted: the strings
   around it are counted by their digests, which needs no group in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiremill.llm.batches import expand, flat_text, slices
from hiremill.session import materialize

GRAM, PLACE_BITS = 32, 31
NO_KEY = -(1 << 63)
# Bytes of text and surroundings compared at once.
BLOCK_BYTES, BLOCK_ROWS = 1_500_000, 20_000
# Surroundings of one gram that are sorted together, at most.
BUCKET_ROWS = 100_000
# Tasks that share the rows of one gram in a join.
PARTS = 8
ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * ODD
    return x ^ (x >> np.uint64(29))


def cover(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The covered positions of several texts in a row.

    Per position: where the first and the last string that it stands for start, the
    position itself, the hash of its gram, and a digest of the whole stretch.
    """
    ends, sizes = starts[1:], np.diff(starts)
    whole = np.ones(len(data), bool)  # does a string of full length start here?
    short = np.minimum(sizes, length - 1)
    whole[expand(ends - short, short)] = False
    at = np.flatnonzero(whole)
    if not len(at):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    words = mixed(np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, 8)).view("<u8").ravel())
    n = len(data) - GRAM + 1
    grams = words[:n].copy()
    for i in range(8, GRAM, 8):
        grams = mixed(grams + words[i:n + i])
    mask = np.uint64((1 << PLACE_BITS) - 1)
    lowest, reach = (grams & ~mask) | np.arange(n, dtype=np.uint64), 1
    while reach < length - GRAM + 1:  # the lowest gram within ever longer strings, the first of equals
        step = min(reach, length - GRAM + 1 - reach)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        reach += step
    chosen = (lowest[at] & mask).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    first, last, place = at[new], at[np.append(new[1:], len(at)) - 1], chosen[new]
    powers = np.cumprod(np.full(len(words), ODD, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers)])
    # Digests of equal stretches agree once both are moved to the same power.
    digest = (sums[last + length - 7] - sums[first]) * powers[len(words) - 1 - first]
    digest *= np.uint64(pow(int(ODD), -len(words), 1 << 64))
    return first, last, place, grams[place].view(np.int64), mixed(
        digest + mixed((place - first).astype(np.uint64) * np.uint64(1 << 20) + (last - first).astype(np.uint64))).view(np.int64)


def stretches(texts: DataFrame, length: int) -> DataFrame:
    """(gram, digest, key, version, first, last, place) for every covered position; places count from the text's start."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BLOCK_BYTES):
            data, starts = flat_text(batch.column("text"))
            first, last, place, gram, digest = cover(data, starts, length)
            doc = np.searchsorted(starts, first, "right") - 1
            rows, begin = pa.array(doc), starts[doc]
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram), pa.array(digest), batch.column("key").take(rows), batch.column("version").take(rows),
                 *(pa.array((x - begin).astype(np.int32)) for x in (first, last, place))],
                ["gram", "digest", "key", "version", "first", "last", "place"])

    return texts.mapInArrow(find, "gram long, digest long, key long, version int, first int, last int, place int")


def agreement(buckets: np.ndarray, sides: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the rows by bucket and then side, and how many bytes each agrees on with the row before it.

    Rows of different buckets agree on -1 bytes.
    """
    rows = b"".join(g.to_bytes(8, "big", signed=True) + s[:width].ljust(width, b"\0") for g, s in zip(buckets.tolist(), sides))
    table = np.frombuffer(rows, np.uint8).reshape(len(sides), width + 8)
    order = np.argsort(table.view(f"S{width + 8}").ravel(), kind="stable")
    differs = table[order[1:]] != table[order[:-1]]
    shared = np.where(differs.any(1), differs.argmax(1), width + 8) - 8
    return order, np.concatenate([[-1], np.maximum(shared, -1)])


def repeated_in_bucket(buckets: np.ndarray, around: list[bytes], before: np.ndarray, least: np.ndarray,
                       most: np.ndarray, length: int) -> np.ndarray:
    """Whether the string that starts d bytes before the gram occurs in another row of the bucket, for every row and d.

    ``around`` is a row's stretch of text, with its gram ``before`` bytes in. Only strings
    that start ``least`` to ``most`` bytes before the gram are looked at.
    """
    n, reach = len(around), length - GRAM + 1
    right, agree_right = agreement(buckets, [a[b:] for a, b in zip(around, before)], length)
    left, agree_left = agreement(buckets, [a[:b][::-1] for a, b in zip(around, before)], reach)
    found, ranks = np.zeros((n, reach), bool), np.zeros((2, n), np.int64)
    for d in range(reach):
        ranks[0, right], ranks[1, left] = np.cumsum(agree_right < length - d), np.cumsum(agree_left < d)
        rows = np.flatnonzero((least <= d) & (d <= most))
        _, same, count = np.unique(ranks[0, rows] * (n + 1) + ranks[1, rows], return_inverse=True, return_counts=True)
        found[rows, d] = count[same] > 1
    return found


def shared_parts(surroundings: DataFrame, length: int) -> DataFrame:
    """(key, version, start, stop) of the repeated strings among equal grams with different surroundings."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def flush(table: pa.Table) -> pa.RecordBatch:
            get = lambda c: table.column(c).to_numpy()
            first, place, least, most = (get(c).astype(np.int64) for c in ("first", "place", "least", "most"))
            found = repeated_in_bucket(get("bucket"), table.column("around").to_pylist(), place - first, least, most, length)
            edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            (row, near), (_, far) = np.nonzero(edges == 1), np.nonzero(edges == -1)
            rows = pa.array(row)
            return pa.RecordBatch.from_arrays(
                [table.column(c).take(rows).combine_chunks() for c in ("key", "version")]
                + [pa.array(place[row] - far + 1), pa.array(place[row] - near + length)], ["key", "version", "start", "stop"])

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < BLOCK_ROWS:
                continue
            table = pa.Table.from_batches(held)
            buckets = table.column("bucket").to_numpy()
            cut = int(np.searchsorted(buckets, buckets[-1]))  # the last bucket may go on
            if cut:
                yield flush(table.slice(0, cut))
                held = table.slice(cut).combine_chunks().to_batches()
        if held and sum(b.num_rows for b in held):
            yield flush(pa.Table.from_batches(held))

    half, before = length // 2, F.col("place") - F.col("first")
    after = F.struct(F.xxhash64("gram", F.substring("around", before + 1, F.lit(half))).alias("bucket"),
                     (F.col("place") - F.col("last")).alias("least"), F.least(before, F.lit(half)).alias("most"))
    ahead = F.struct(F.xxhash64("gram", F.substring("around", before - half + 1, F.lit(half)), F.lit(1)).alias("bucket"),
                     F.greatest(F.col("place") - F.col("last"), F.lit(half + 1)).alias("least"), before.alias("most"))
    sides = surroundings.select("*", F.inline(F.array(after, ahead))).where("least <= most").drop("gram", "last")
    return sides.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        compare, "key long, version int, start long, stop long")


def counted_parts(surroundings: DataFrame, length: int) -> DataFrame:
    """What ``shared_parts`` returns, from the number of times that each string's digests occur."""
    strings = surroundings.select("key", "version", "first", "around", F.explode(F.sequence("first", "last")).alias("start"))
    string = F.substring("around", F.col("start") - F.col("first") + 1, F.lit(length))
    strings = strings.select("key", "version", F.col("start").cast("long").alias("start"),
                             F.xxhash64(string).alias("digest"), F.crc32(string).alias("check"))
    again = strings.groupBy("digest", "check").count().where("count > 1").drop("count")
    return strings.join(again, ["digest", "check"]).select("key", "version", "start", (F.col("start") + length).alias("stop"))


def join_grams(rows: DataFrame, grams: DataFrame, *more: str) -> DataFrame:
    """``rows`` joined to ``grams`` on the gram and the columns ``more``, which are unique in ``grams``.

    The rows of a common gram are dealt over several tasks.
    """
    dealt = rows.withColumn("part", F.pmod(F.hash(*rows.columns), F.lit(PARTS)))
    everywhere = grams.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return dealt.join(everywhere, ["gram", *more, "part"]).drop("part")


def repeated_spans(texts: DataFrame, length: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """(key, version, spans) of all texts (key, version, text) with repeated strings; spans may overlap."""
    found = stretches(texts, length)
    again = found.groupBy("gram").count().where("count > 1").select("gram")
    found = materialize(join_grams(found, again), "repeated-grams")  # most grams are unique and end here
    place = F.struct("key", "version", "first", "last", "place")
    kinds = found.groupBy("gram", "digest").agg(F.count("*").alias("n"), F.min(place).alias("one"))
    copies = join_grams(found, kinds.where("n > 1").select("gram", "digest"), "digest").select(
        "key", "version", F.col("first").cast("long").alias("start"), (F.col("last") + length).cast("long").alias("stop"))
    mixed_grams = kinds.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1")
    open_ones = join_grams(kinds, mixed_grams).select("gram", "kinds", "one.*")
    around = F.substring(F.col("text").cast("binary"), F.col("first") + 1, F.col("last") - F.col("first") + length)
    surroundings = texts.join(open_ones, ["key", "version"]).select(
        "gram", "kinds", "key", "version", "first", "last", "place", around.alias("around"))
    few, many = (surroundings.where(F.col("kinds") <= bucket_rows), surroundings.where(F.col("kinds") > bucket_rows))
    spans = copies.union(shared_parts(few.drop("kinds"), length)).union(counted_parts(many, length))
    return spans.groupBy("key", "version").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def remove_repeated_strings(texts: DataFrame, length: int = 200, key: str = "doc_id", text: str = "text",
                            bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Every row's key with its bytes outside all repeated strings of ``length`` bytes.

    A string is repeated if it also starts anywhere else, in the same text or in another;
    all its occurrences go, judged on the texts as given. Columns: ``key``, ``n_bytes``,
    ``removed`` (start and stop of every removed run, in bytes) and ``kept`` (binary). A
    NULL text is empty; rows equal in key and text are two occurrences of that text. Other
    columns are left out. ``bucket_rows`` bounds a task's memory, not the result.
    """
    given = texts.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    given = given.select("key", F.hash("text").alias("version"), "text")
    joined = given.join(repeated_spans(given, length, bucket_rows), ["key", "version"], "left").select("key", "text", "spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for at, whole, spans in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "spans"))):
                data, runs, kept, end = whole.encode(), [], [], 0
                for start, stop in sorted((s["start"], s["stop"]) for s in spans or ()):
                    if runs and start <= runs[-1]["stop"]:
                        runs[-1]["stop"] = max(stop, runs[-1]["stop"])
                    else:
                        runs.append({"start": start, "stop": stop})
                for run in runs:
                    kept.append(data[end:run["start"]])
                    end = run["stop"]
                rows.append((None if at == NO_KEY else at, len(data), runs, b"".join(kept) + data[end:]))
            run_type = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows) if rows else [()] * 4, (pa.int64(), pa.int64(), run_type, pa.binary()))],
                ["key", "n_bytes", "removed", "kept"])

    schema = "key long, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary"
    return joined.mapInArrow(remove, schema).withColumnRenamed("key", key)


def run_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the bytes and runs removed, and a digest of what stays."""
    kept = remove_repeated_strings(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
