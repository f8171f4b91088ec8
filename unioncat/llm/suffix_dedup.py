"""Byte strings of ``LENGTH`` bytes or more that occur twice anywhere, found by counting hashes.

1. Of all ``SEED``-byte strings inside a window of ``LENGTH`` bytes, the one with the smallest hash is its anchor. The
   index holds one key for all windows with the same anchor in the same part of the window: the hash of the bytes that
   they have in common.
2. Documents come in batches. Every batch gets a level of its own, a table of keys with their counts.
   Two levels made from equally many batches merge into one of twice the size, so an entry is rewritten only as often
   as the number of batches can be halved.
3. An entry that occurs once in all levels rules out every window around it. Around the others, each window is counted by
   its hash. Texts that share an anchor are brought together first, so most repeats meet inside a task.
4. A window that occurs once is sent back to its text; what all other windows cover is removed.

Windows never cross texts. A null text counts as empty. Every row is a place of its own, so rows that repeat a text of
``LENGTH`` bytes or more lose it whole, and a string may repeat inside one text, overlapping itself. Ids and other columns
play no part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .spans import BYTE_VALUES, byte_rows, prefix_hashes, row_of, sliding_min, slices, span_hashes, window_starts
from .substring_dedup import REPEATS, in_lists, lists
from .tables import stored

LENGTH, SEED = 400, 64

#: Parts of a window in which its anchor may lie. With more parts, keys cover more of the window, and there are more keys.
PARTS = 4

#: Documents are indexed in this many batches, a power of two.
BATCHES = 4

#: Windows that a task holds before it sends on the distinct ones.
HELD = 1 << 20

#: Texts are hashed in slices of about this many bytes. The working arrays of a slice take about ninety times as much.
TEXT_BYTES = 512 << 10


class Windows(NamedTuple):
    """Starts of all windows of a batch with each row's range of windows, and runs of windows that share a key."""

    start: np.ndarray
    ranges: np.ndarray
    runs: np.ndarray
    keys: np.ndarray
    running: np.ndarray

    def near(self, anchors: pa.ListArray) -> np.ndarray:
        """Whether the key of each window is in the list of its row."""
        row = np.searchsorted(self.ranges, self.runs, "right") - 1
        return np.repeat(in_lists(self.keys, row, anchors), np.diff(np.append(self.runs, len(self.start))))


def windows(data: np.ndarray, rows: np.ndarray, length: int, seed: int) -> Windows:
    """All windows, in runs with the same anchor in the same one of ``PARTS`` parts of the window.

    The key of a run is the hash of the bytes that all windows with an anchor in that part hold. It depends on what is
    inside a window alone, so equal windows have equal keys.
    """
    running = prefix_hashes(BYTE_VALUES[data])
    start, ranges = window_starts(rows, length)
    if not len(start):
        return Windows(start, ranges, start, np.zeros(0, np.uint64), running)
    at = np.arange(len(data) - seed + 1)
    # The upper half of the hash decides, and of equal ones the first place.
    order = (span_hashes(running, at, at + seed) >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
    place = (sliding_min(order, length - seed + 1)[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    step = -(-(length - seed + 1) // PARTS)
    part = (place - start) // step
    new = np.ones(len(start), bool)
    new[1:] = (place[1:] != place[:-1]) | (part[1:] != part[:-1])
    runs = np.flatnonzero(new)
    place, part = place[runs], part[runs]
    end = place + length - np.minimum((part + 1) * step - 1, length - seed)
    return Windows(start, ranges, runs, span_hashes(running, place - part * step, end), running)


def text_windows(batch: pa.RecordBatch, length: int, seed: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, Windows]]:
    """Slices of a batch, each with the bytes of its texts, the bounds of its rows and its windows."""
    for part in slices(batch, "text", TEXT_BYTES):
        data, rows = byte_rows(part.column("text"))
        yield part, data, rows, windows(data, rows, length, seed)


def _sketches(rows: DataFrame, length: int, seed: int) -> DataFrame:
    """``doc_id, text_key, n_bytes, kept_sha256`` of the whole text, and the hashes of its anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, rows, found in text_windows(batch, length, seed):
                counts = np.searchsorted(found.runs, found.ranges)
                text = data.tobytes()
                whole = [hashlib.sha256(text[a:b]).hexdigest() for a, b in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True)]
                columns = [part.column("doc_id"), part.column("text_key"), pa.array(np.diff(rows)), pa.array(whole)]
                yield pa.RecordBatch.from_arrays([*columns, lists(found.keys.view(np.int64), counts)], ["doc_id", "text_key", "n_bytes", "kept_sha256", "anchors"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, text_key long, n_bytes long, kept_sha256 string, anchors array<long>")


def repeated_anchors(sketches: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Anchors that occur twice or more, from levels of counted keys that grow by merging."""
    levels: dict[int, DataFrame] = {}
    batch = F.pmod("text_key", F.lit(batches))
    for n in range(batches):
        entries = sketches.where(batch == n).select(F.explode("anchors").alias("anchor"))
        array = entries.groupBy("anchor").agg(F.count(F.lit(1)).alias("times"))
        level = 0
        while level in levels:
            older = levels.pop(level).withColumnRenamed("times", "before")
            times = F.coalesce("times", F.lit(0)) + F.coalesce("before", F.lit(0))
            array = older.join(array, "anchor", "full").select("anchor", times.alias("times"))
            level += 1
        levels[level] = stored(array, f"suffixes-{level}")
    (largest,) = levels.values()
    return largest.where("times > 1").select("anchor")


def _counted(candidates: DataFrame, length: int, seed: int) -> DataFrame:
    """``window, text_key, times``: distinct windows around repeated anchors, counted within parts of a task."""

    def send(held: list[np.ndarray], keys: list[np.ndarray]) -> pa.RecordBatch:
        values, first, times = np.unique(np.concatenate(held), return_index=True, return_counts=True)
        # Only a window that occurs once goes back to its text.
        columns = [values.view(np.int64), np.where(times > 1, 0, np.concatenate(keys)[first]), np.minimum(times, 2)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["window", "text_key", "times"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, keys = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for batch in batches:
            for part, _, _, found in text_windows(batch, length, seed):
                near = found.near(part.column("anchors"))
                start = found.start[near]
                held.append(span_hashes(found.running, start, start + length))
                keys.append(part.column("text_key").to_numpy()[row_of(found.ranges)[near]])
                if sum(map(len, held)) > HELD:
                    yield send(held, keys)
                    held, keys = held[:1], keys[:1]
        yield send(held, keys)

    return candidates.select("text_key", "text", "anchors").mapInArrow(run, "window long, text_key long, times long")


def _cut(candidates: DataFrame, length: int, seed: int) -> DataFrame:
    """``text_key, n_removed, kept_sha256, repeats`` from texts with the windows that occur once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, rows, found in text_windows(batch, length, seed):
                near = found.near(part.column("anchors"))
                start, row = found.start[near], row_of(found.ranges)[near]
                start = start[~in_lists(span_hashes(found.running, start, start + length), row, part.column("single"))]
                edges = np.zeros(len(data) + 1, np.int64)
                edges[start] += 1
                edges[start + length] -= 1
                removed = np.cumsum(edges)[:-1] > 0
                # A run ends with its row, even where the next row begins with another one.
                change = np.flatnonzero(np.diff(np.concatenate([[False], removed, [False]])))
                inner = rows[1:-1][(rows[1:-1] > 0) & (rows[1:-1] < len(data))]
                inner = np.unique(inner[removed[inner - 1] & removed[inner]]) if len(inner) else inner
                bounds = np.sort(np.concatenate([change, inner, inner])).astype(np.int64)
                first, end = bounds[::2], bounds[1::2]
                runs = np.searchsorted(first, rows)
                shift = rows[np.searchsorted(rows, first, "right") - 1]
                spans = pa.StructArray.from_arrays([pa.array((x - shift).astype(np.int32)) for x in (first, end)], ["first", "end"])
                counts = np.concatenate([[0], np.cumsum(removed)])[rows]
                text, left = data[~removed].tobytes(), rows - counts
                kept = [hashlib.sha256(text[a:b]).hexdigest() for a, b in zip(left[:-1].tolist(), left[1:].tolist(), strict=True)]
                columns = [part.column("text_key"), pa.array(np.diff(counts)), pa.array(kept), pa.ListArray.from_arrays(pa.array(runs.astype(np.int32)), spans)]
                yield pa.RecordBatch.from_arrays(columns, ["text_key", "n_removed", "kept_sha256", "repeats"])

    out = f"text_key long, n_removed long, kept_sha256 string, repeats {REPEATS}"
    return candidates.select("text_key", "text", "anchors", "single").mapInArrow(run, out)


def find_repeated_bytes(docs: DataFrame, text: str = "text", id: str = "doc_id", length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, kept_sha256, repeats``.

    ``repeats`` are the maximal runs of removed bytes, from ``first`` up to ``end``. ``kept_sha256`` is the hash of the
    bytes that stay.
    """
    rows = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_key"))
    sketches = stored(_sketches(rows, length, seed), "suffixes-anchors")
    anchors = sketches.select("text_key", F.explode("anchors").alias("anchor"))
    seeded = anchors.join(repeated_anchors(sketches), "anchor").groupBy("text_key").agg(F.collect_set("anchor").alias("anchors"))
    near = rows.select("text_key", "text").join(seeded, "text_key").withColumn("nearest", F.array_min("anchors"))
    candidates = stored(near.hint("rebalance", F.col("nearest")), "suffixes-candidates")

    counted = _counted(candidates, length, seed).groupBy("window").agg(F.sum("times").alias("times"), F.min("text_key").alias("text_key"))
    single = counted.where("times = 1").groupBy("text_key").agg(F.collect_list("window").alias("single"))
    cut = _cut(candidates.join(single, "text_key", "left"), length, seed).where("n_removed > 0").dropDuplicates(["text_key"])
    return (
        sketches.drop("anchors").withColumnRenamed("kept_sha256", "whole_sha256")
        .join(cut, "text_key", "left")
        .select(
            "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
            F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"),
            F.coalesce("repeats", F.array().cast(REPEATS)).alias("repeats"),
        )
    )
