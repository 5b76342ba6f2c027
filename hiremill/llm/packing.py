"""Packing documents into training sequences of a fixed length.

Only the number of pieces of each length reaches the driver, so planning costs the
same for any corpus. The plan follows linear grouping: the large lengths, longest
first, are split into groups of equal cardinality and each rounded up to its group's
longest; full sequences are composed from these few sizes; the actual pieces take
their places; and the small pieces go, longest first, where the least room is left.
The plan names ranks among the pieces of one length, and every task looks up its
own pieces in it.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hiremill.llm.batches import default_tokenizer, slices, unused
from hiremill.llm.byte_bpe import encode_texts, vocabulary
from hiremill.session import materialize

# Pieces over this part of a sequence are large; the others fill what is left.
LARGE = 1 / 8
GROUPS = 256


class Plan:
    """Where the pieces go: rows of (length, first rank, pieces, first sequence, offset).

    The pieces of one row have consecutive ranks and go to consecutive sequences.
    """

    def __init__(self, capacity: int):
        self.capacity, self.rows, self.sequences = capacity, [], 0
        self.room: dict[int, list[tuple[int, int]]] = {}  # by free room: runs of (first sequence, sequences)
        self.rooms: list[int] = []

    def open(self, room: int, first: int, count: int) -> None:
        if room not in self.room:
            insort(self.rooms, room)
        self.room.setdefault(room, []).append((first, count))

    def take(self, length: int) -> tuple[int, int, int]:
        """The run of sequences with the least room of at least ``length``; new ones if there is none."""
        at = bisect_left(self.rooms, length)
        if at == len(self.rooms):
            return self.capacity, self.sequences, 0
        room = self.rooms[at]
        first, count = self.room[room].pop()
        if not self.room[room]:
            del self.room[room], self.rooms[at]
        return room, first, count

    def fill(self, length: int, rank: int, left: int) -> None:
        """Best fit for ``left`` pieces of one length, from ``rank`` on."""
        while left:
            room, first, count = self.take(length)
            each = min(room // length, left)
            used = min(count, left // each) if count else left // each
            if not count:
                self.sequences += used
            for i in range(each):
                self.rows.append((length, rank, used, first, self.capacity - room + i * length))
                rank += used
            left -= each * used
            self.open(room - each * length, first, used)
            if count > used:
                self.open(room, first + used, count - used)


def best_filling(room: int, sizes: np.ndarray, counts: np.ndarray) -> list[int]:
    """The sizes (by place) that fill ``room`` best, none used more often than it is there."""
    reached, last = np.zeros(room + 1, bool), np.full(room + 1, -1)
    reached[0] = True
    for i in np.flatnonzero((counts > 0) & (sizes <= room)):
        for _ in range(min(int(counts[i]), room // int(sizes[i]))):
            new = np.flatnonzero(reached[:room + 1 - sizes[i]] & ~reached[sizes[i]:]) + sizes[i]
            reached[new], last[new] = True, i
        if reached[room]:
            break
    at, chosen = int(np.flatnonzero(reached)[-1]), []
    while at:
        chosen.append(int(last[at]))
        at -= int(sizes[last[at]])
    return chosen


def plan_sequences(pieces: dict[int, int], capacity: int) -> Plan:
    """Pack ``pieces`` (length to number) into sequences of at most ``capacity``."""
    plan = Plan(capacity)
    large = sorted((n for n in pieces if n > capacity * LARGE), reverse=True)
    total = sum(pieces[n] for n in large)
    ends = np.unique(np.arange(1, GROUPS + 1) * total // GROUPS).tolist()  # equal groups, counted from the longest
    queues: list[list[list[int]]] = [[]]  # per group its [length, next rank, pieces], longest first
    done = 0
    for length in large:
        rank = 0
        while rank < pieces[length]:
            if done == ends[len(queues) - 1]:
                queues.append([])
            count = min(pieces[length] - rank, ends[len(queues) - 1] - done)
            if count:
                queues[-1].append([length, rank, count])
            rank, done = rank + count, done + count
    queues = [q for q in queues if q]
    sizes = np.array([q[0][0] for q in queues], np.int64)
    left = np.array([sum(run[2] for run in q) for q in queues], np.int64)
    while left.any():
        longest = int(np.flatnonzero(left)[0])
        others = left - (np.arange(len(left)) == longest)
        slots = [longest, *best_filling(capacity - int(sizes[longest]), sizes, others)]
        needed = np.bincount(slots, minlength=len(sizes))
        times = int((left[needed > 0] // needed[needed > 0]).min())
        left -= times * needed
        place(plan, [queues[i] for i in slots], times)
    for length in sorted((n for n in pieces if n <= capacity * LARGE), reverse=True):
        plan.fill(length, 0, pieces[length])
    return plan


def place(plan: Plan, slots: list[list[list[int]]], times: int) -> None:
    """Give ``times`` new sequences one actual piece for each slot and note the room they leave."""
    runs = []
    for queue in slots:
        need, taken = times, []
        while need:
            length, rank, count = queue[0]
            used = min(count, need)
            taken.append((times - need, length, rank))
            need -= used
            queue[0] = [length, rank + used, count - used]
            if used == count:
                queue.pop(0)
        runs.append(taken)
    cuts = sorted({start for taken in runs for start, *_ in taken} | {times})
    for start, end in zip(cuts, cuts[1:]):
        offset = 0
        for taken in runs:
            begin, length, rank = next(run for run in reversed(taken) if run[0] <= start)
            plan.rows.append((length, rank + start - begin, end - start, plan.sequences + start, offset))
            offset += length
        plan.open(plan.capacity - offset, plan.sequences + start, end - start)
    plan.sequences += times


def pack(pieces: DataFrame, capacity: int, length: str = "length",
         prepare: tuple[Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], T.StructType] | None = None) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in about as few sequences as can hold them.

    Lengths are whole numbers from 1 to ``capacity``; a piece whose length is NULL or
    below 1 takes no room and gets NULL for both. Every row is kept, repeated rows
    included. Columns that are already named ``sequence_id`` or ``offset`` are replaced.

    ``prepare`` makes the pieces from the rows given, a function over Arrow batches and the
    schema it returns, in the same pass that counts them.
    """
    make, schema = prepare or (iter, pieces.drop("sequence_id", "offset").schema)
    if not prepare:
        pieces = pieces.select(*schema.names)
    names = schema.names
    task_name, rank_name, size_name = (unused(n, names) for n in ("__task", "__rank", "__size"))
    inner = T.StructType([*schema, T.StructField(task_name, T.IntegerType()), T.StructField(rank_name, T.LongType())])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, task = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in make(batches):
            sizes = np.clip(batch.column(length).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64), 0, None)
            if len(sizes) and sizes.max() > capacity:
                raise ValueError(f"a piece is longer than a sequence of {capacity}")
            order = np.argsort(sizes, kind="stable")
            ordered = sizes[order]
            ranks = np.empty(len(sizes), np.int64)
            ranks[order] = np.arange(len(sizes)) - np.searchsorted(ordered, ordered) + seen[ordered]
            seen += np.bincount(sizes, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(sizes), task, np.int32)), pa.array(ranks)],
                                             inner.names)

    ranked = materialize(pieces.mapInArrow(rank, inner), "ranked-pieces")
    size = F.greatest(F.coalesce(F.col(length), F.lit(0)), F.lit(0)).cast("long")
    by_task = ranked.groupBy(size.alias(size_name), task_name).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy(size_name).orderBy(task_name)
    before = unused("__before", names)
    # Written first, so that Spark knows how small these counts are beside the pieces they are joined to.
    by_task = materialize(by_task.select(size_name, task_name, (F.sum("n").over(earlier) - F.col("n")).alias(before), "n"),
                          "pieces-by-task")
    totals = {r[0]: r[1] for r in by_task.groupBy(size_name).agg(F.sum("n")).collect() if r[0]}
    rows = np.array(plan_sequences(totals, capacity).rows or np.zeros((0, 5)), np.int64)
    rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
    shorter = np.zeros(capacity + 1, np.int64)  # pieces of every lower length: a rank after them is a place among all
    for n, count in totals.items():
        shorter[n + 1:] += count
    keys = shorter[rows[:, 0]] + rows[:, 1]
    placed = T.StructType([*schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ranks = (batch.column(c).to_numpy() for c in (size_name, rank_name))
            at = np.maximum(np.searchsorted(keys, shorter[sizes] + ranks, "right") - 1, 0)
            found = rows[at] if len(rows) else np.zeros((len(sizes), 5), np.int64)
            yield pa.RecordBatch.from_arrays([
                *(batch.column(n) for n in names), pa.array(found[:, 3] + ranks - found[:, 1], mask=sizes == 0),
                pa.array(found[:, 4], mask=sizes == 0)], placed.names)

    return (ranked.withColumn(size_name, size).join(by_task.drop("n"), [size_name, task_name])
            .withColumn(rank_name, F.col(rank_name) + F.col(before))
            .select(*names, size_name, rank_name).mapInArrow(look_up, placed))


def piece_cutter(kind: T.DataType, tokenizer: str, capacity: int, end: int, key: str = "doc_id", text: str = "text",
                 with_ids: bool = False) -> tuple[Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], T.StructType]:
    """What ``cut_documents`` does to Arrow batches of ``key`` (of type ``kind``) and ``text``, and the schema of its rows."""
    schema = T.StructType([T.StructField(key, kind), T.StructField("piece", T.IntegerType()),
                           T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
                           T.StructField("ids_crc32", T.LongType())] + [T.StructField("ids", T.BinaryType())] * with_ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            done = encode_texts(batch.column(text), tokenizer)
            ids = np.insert(done.ids, done.starts[1:], end).astype("<u4")
            bounds = done.starts + np.arange(len(done.starts))
            sizes = np.diff(bounds)
            pieces = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(sizes)), pieces)
            number = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            stops = sizes[doc] - (pieces[doc] - 1 - number) * capacity
            starts = np.maximum(stops - capacity, 0)
            parts = [ids[a:b].tobytes() for a, b in zip(bounds[doc] + starts, bounds[doc] + stops)]
            columns = [batch.column(key).take(pa.array(doc)), pa.array(number.astype(np.int32)), pa.array(starts),
                       pa.array(stops - starts), pa.array(map(zlib.crc32, parts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(parts, pa.binary())] * with_ids, schema.names)

        vocabulary(tokenizer).cache.clear()

    return cut, schema


def cut_documents(texts: DataFrame, tokenizer: str, capacity: int, end: int, key: str = "doc_id", text: str = "text",
                  with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document, each document closed by the id ``end``.

    Only a longer document is cut: all its pieces are full but the first. Columns:
    ``key``, ``piece`` (from 0), ``start`` (the document's ids before it), ``length``,
    ``ids_crc32`` and, on request, ``ids`` (binary, little-endian unsigned 32-bit). A
    NULL or empty text is one piece with only the end id. Repeated rows and NULL keys
    are documents of their own; other columns are left out.
    """
    return texts.select(key, text).mapInArrow(*piece_cutter(texts.schema[key].dataType, tokenizer, capacity, end, key, text, with_ids))


def run_packing(spark: SparkSession, folder: str, capacity: int = 2048, tokenizer: str | None = None) -> DataFrame:
    """Every piece of every document with its sequence and its place there."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), capacity, tokenizer)


def pack_documents(documents: DataFrame, capacity: int = 2048, tokenizer: str | None = None, end: int = 0,
                   with_ids: bool = False) -> DataFrame:
    """Cut ``documents`` into pieces of at most ``capacity`` tokens, with their ids on request, and pack them."""
    tokenizer = tokenizer or default_tokenizer("byte_bpe_50k.json")
    cutter = piece_cutter(documents.schema["doc_id"].dataType, tokenizer, capacity, end, with_ids=with_ids)
    return pack(documents.select("doc_id", "text"), capacity, prepare=cutter)
