"""Removal of lines and passages that an earlier document already has.

Every line is normalised (case, white space) and reduced to a digest, and so are
windows of twelve words that the words themselves select, wherever in a line they stand.
The digests are grouped over all documents, the occurrence of lowest rank stays, and the
others are cut out of their texts by their original places: lines each on their own,
windows where those in a row make up a long passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hiremill.llm.batches import unused
from hiremill.llm.syncmers import mixed
from hiremill.session import materialize

# Shorter lines (list marks, headings, sign-offs, license notes) are part of a text's form, not copied passages.
MIN_WORDS = 15
# Words of a window, of the groups compared in it, and of the shortest run of repeated windows that goes. The first and the last
# window of a copied passage start and end at most 8 words inside it, so one of 51 words always goes.
WINDOW, GROUP, PASSAGE_WORDS = 12, 3, 35
LINE_DIGEST = 16
# The units of a digest with more than this part of all repeated ones are dealt over several tasks.
HOT = 1000
POWERS = np.uint64(0x9E3779B97F4A7C15) ** np.arange(WINDOW, dtype=np.uint64)
PLACES = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
SPACES = np.array([chr(c).isspace() for c in range(0x3002)])


def window_places(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and stops in characters, and hashes, of the selected windows of ``text``.

    A window is selected if the lowest hash of its groups of words is that of its first or last group.
    That depends on the window alone, so copies of a passage have the same ones. The first and
    the last window of the text are selected too.
    """
    letters = np.frombuffer(text.replace("\u0130", "i").lower().encode("utf-32-le"), "<u4")  # as long as the text
    space = SPACES[np.minimum(letters, len(SPACES) - 1)]
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    starts, stops = edges[::2], edges[1::2]
    if len(starts) < WINDOW:
        return starts[:0], stops[:0], np.zeros(0, np.uint64)
    sizes = stops - starts
    first = np.cumsum(sizes) - sizes
    within = np.arange(first[-1] + sizes[-1]) - np.repeat(first, sizes)
    words = mixed(np.add.reduceat(mixed(letters[~space] + (within.astype(np.uint64) + np.uint64(1) << np.uint64(32))), first))
    windows, groups = (np.lib.stride_tricks.sliding_window_view(words, n) for n in (WINDOW, GROUP))
    groups = np.lib.stride_tricks.sliding_window_view(mixed(groups @ POWERS[:GROUP]), WINDOW - GROUP + 1)
    chosen = np.minimum(groups[:, 0], groups[:, -1]) == groups.min(1)
    chosen[[0, -1]] = True
    at = np.flatnonzero(chosen)
    return starts[at], stops[at + WINDOW - 1], mixed(windows[at] @ POWERS)


def unit_places(texts: DataFrame, min_words: int) -> DataFrame:
    """(key, version, start, stop, digest) of every line with at least ``min_words`` words and every selected window.

    Digests of lines have 16 bytes, those of windows 8.
    """
    names = ["key", "version", "start", "stop", "digest"]

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, windows = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                start = 0
                for line in (text or "").split("\n"):
                    words = line.lower().split()
                    if len(words) >= min_words:
                        digest = blake2b(" ".join(words).encode(), digest_size=LINE_DIGEST).digest()
                        rows.append((row, start, start + len(line), digest))
                    start += len(line) + 1
                windows.append(window_places(text or ""))
            at, starts, stops, digests = zip(*rows) if rows else ((), (), (), ())
            at = pa.array(at, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(at), batch.column("version").take(at), pa.array(starts, pa.int64()),
                 pa.array(stops, pa.int64()), pa.array(digests, pa.binary())], names)
            if windows:
                at = pa.array(np.repeat(np.arange(len(windows)), [len(w[0]) for w in windows]))
                starts, stops, hashes = map(np.concatenate, zip(*windows))
                digests = pa.Array.from_buffers(pa.binary(8), len(hashes), [None, pa.py_buffer(hashes)]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("key").take(at), batch.column("version").take(at),
                                                  pa.array(starts), pa.array(stops), digests], names)

    return texts.mapInArrow(places, T.StructType([texts.schema["key"], *T.StructType.fromDDL(
        "version long, start long, stop long, digest binary")]))


def repeated_units(texts: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(key, version, spans) of the documents with repeated units; spans are (start, stop, line) in characters.

    A line is repeated if it occurs earlier, a window if an earlier document has it.
    """
    units = unit_places(texts, min_words)
    # Most units occur once; their digests alone tell, so only the others' places are ranked.
    common = materialize(units.groupBy("digest").count().where("count > 1"), "repeated-digests")
    share = (common.agg(F.sum("count")).first()[0] or 0) // HOT + 1
    hot = common.where(F.col("count") > share).select("digest", F.ceil(F.col("count") / share).cast("int").alias("parts"))

    def dealt(rows: DataFrame) -> DataFrame:  # fewer than HOT digests have more than their share
        return rows.join(F.broadcast(hot), "digest", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))

    every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    units = dealt(units).withColumn("part", F.pmod(F.hash("key", "version", "start"), F.col("parts")))
    units = materialize(units.join(dealt(common).select("digest", every_part), ["digest", "part"], "left_semi"), "repeated-units")
    first = units.groupBy("digest", "parts").agg(F.min(F.struct("key", "version", "start")).alias("first"))
    first = first.select("digest", "first", every_part)
    line = F.length("digest") == LINE_DIGEST
    same = F.col("key").eqNullSafe(F.col("first.key")) & (F.col("version") == F.col("first.version"))
    return (units.join(first, ["digest", "part"]).where(~(same & (~line | (F.col("start") == F.col("first.start")))))
            .groupBy("key", "version").agg(F.sort_array(F.collect_set(F.struct("start", "stop", line.alias("line")))).alias(
                "spans")))


def places_to_cut(text: str, spans: list[dict]) -> list[tuple[int, int]]:
    """(start, stop) of the repeated lines and of the passages that repeated windows make up, in order."""
    cuts = [(s["start"], s["stop"]) for s in spans if s["line"]]
    runs: list[list[int]] = []
    for start, stop in ((s["start"], s["stop"]) for s in spans if not s["line"]):
        if runs and (start <= runs[-1][1] or text[runs[-1][1]:start].isspace()):
            runs[-1][1] = stop
        else:
            runs.append([start, stop])
    for start, stop in runs:
        if len(text[start:stop].split()) >= PASSAGE_WORDS:
            while text[stop:stop + 1] in (" ", "\t"):
                stop += 1
            cuts.append((start, stop))
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(cuts):
        if merged and start <= merged[-1][1]:
            start, stop = merged[-1][0], max(stop, merged.pop()[1])
        merged.append((start, stop))
    return merged


def cut_out(text: str, cuts: list[tuple[int, int]]) -> str:
    """``text`` without the places in ``cuts``; a line that goes whole takes its line feed with it."""
    lines, start, at = [], 0, 0
    for line in text.split("\n"):
        stop, kept, done = start + len(line), [], start
        while at < len(cuts) and cuts[at][1] <= start:
            at += 1
        if at == len(cuts) or cuts[at][0] > start or cuts[at][1] < stop:
            for a, b in cuts[at:]:
                if a >= stop:
                    break
                kept.append(text[done:a])
                done = min(b, stop)
            lines.append("".join(kept) + text[done:stop])
        start = stop + 1
    return "\n".join(lines)


def remove_repeated_lines(texts: DataFrame, min_words: int = MIN_WORDS, key: str = "doc_id", text: str = "text",
                          spans: str | None = None) -> DataFrame:
    """``texts`` without the lines of at least ``min_words`` words, and the longer passages, that occur earlier.

    Documents rank by ``key`` (NULL first), lines by their place; the first occurrence of a line
    stays, and a repeat goes with its line feed, inside one document too. Of a passage of more
    than 50 words that an earlier document has, wherever it stands in its line, at most 8 words
    stay at either end; shorter ones from ``PASSAGE_WORDS`` words on may go as well. With
    ``spans``, that column holds the removed (start, stop) in characters of the original
    text. Rows equal in key and text are one document and keep the same lines. NULL and
    empty texts stay as they are; every row is kept.
    """
    version: Column = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    cut = repeated_units(texts.select(F.col(key).alias("key"), version.alias("version"), F.col(text).alias("text")), min_words)
    names = [c for c in texts.columns if c != spans]
    places_name, *ids = (unused(n, names) for n in ("__spans", "__key", "__version"))
    cut = cut.toDF(*ids, places_name)
    joined = texts.select(*names).join(cut, F.col(key).eqNullSafe(F.col(ids[0])) & (version == F.col(ids[1])), "left")
    found = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())]))
    schema = T.StructType([texts.schema[c] for c in names] + ([T.StructField(spans, found)] if spans else []))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, places = [], []
            for whole, lost in zip(batch.column(text).to_pylist(), batch.column(places_name).to_pylist()):
                cuts = places_to_cut(whole, lost) if lost else []
                kept.append(cut_out(whole, cuts) if cuts else whole)
                places.append([{"start": a, "stop": b} for a, b in cuts] or None)
            columns = [pa.array(kept, pa.string()) if c == text else batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(places, PLACES)] * bool(spans), schema.names)

    return joined.select(*names, places_name).mapInArrow(remove, schema)


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its text after the removal of repeated lines and passages, and the places removed."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(documents, spans="removed")
