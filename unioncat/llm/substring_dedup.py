"""Passages of ``WINDOW`` words or more that repeat across documents, found by seed and extend.

1. Seeds: of all runs of ``SEED`` words inside a window, the one with the smallest hash is the window's anchor. Equal
   windows have equal anchors, and neighbouring windows mostly share one, so there are few anchors. Anchors of one
   document only rule out all their windows at once.
2. Extension: documents that share an anchor are extended from it in both directions, one window for every step, as
   long as the window holds the anchor. Every distinct window belongs to the document with the smallest id that has it.
3. A document loses the words under windows that belong to another one. Overlapping windows merge into maximal repeats.

No two documents are paired: each window is grouped by its own hash, shrinks to one row per task first, and goes back to
its owner alone. A passage in a third of all documents thus costs one row per task.

A null or empty text has no words. A row without an id neither owns windows nor loses words. Rows that share an id count
as one document, so they never take words from each other. Other columns play no part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .spans import (
    byte_rows, mix, pack, prefix_hashes, row_of, sliding_min, slices, span_hashes, split_words, window_starts, word_hashes,
)
from .tables import stored

WINDOW, SEED = 50, 12


def window_hashes(hashes: np.ndarray, bounds: np.ndarray, window: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every window of a batch its first word, hash and anchor, with each row's range of windows."""
    start, ranges = window_starts(bounds, window)
    if not len(start):
        return start, np.zeros(0, np.uint64), np.zeros(0, np.uint64), ranges
    running = prefix_hashes(hashes)
    at = np.arange(len(hashes) - seed + 1)
    anchors = sliding_min(span_hashes(running, at, at + seed), window - seed + 1)
    return start, span_hashes(running, start, start + window), anchors[start], ranges


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))


def in_lists(values: np.ndarray, rows: np.ndarray, column: pa.ListArray) -> np.ndarray:
    """Whether each value is in the list of its row; a null list holds nothing."""
    sizes = np.array(column.value_lengths().fill_null(0))
    held = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    of = np.repeat(np.arange(len(column)), sizes).astype(np.uint64)
    return np.isin(mix(values + mix(rows.astype(np.uint64))), mix(held + mix(of)))


def _digests(data: np.ndarray, start: np.ndarray, end: np.ndarray, bounds: np.ndarray) -> list[str]:
    """SHA-256 of each row's words, joined by one space."""
    packed = pack(data, start, end)
    spaced = np.full(len(packed) + len(start), 32, np.uint8)
    spaced[np.arange(len(packed)) + np.repeat(np.arange(len(start)), end - start)] = packed
    text = spaced.tobytes()
    at = np.concatenate([[0], np.cumsum(end - start + 1)])[bounds]
    return [hashlib.sha256(text[a : max(a, b - 1)]).hexdigest() for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]


def _sketches(docs: DataFrame, window: int, seed: int) -> DataFrame:
    """Per document: ``doc_id, text_key, n_words, kept_sha256`` of the whole text, and its anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, rows = byte_rows(part.column("text"))
                words = split_words(data, rows)
                _, _, anchors, ranges = window_hashes(word_hashes(data, words), words.bounds, window, seed)
                new = np.ones(len(anchors), bool)
                new[1:] = anchors[1:] != anchors[:-1]
                new[ranges[:-1][np.diff(ranges) > 0]] = True
                counts = np.concatenate([[0], np.cumsum(new)])[ranges]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"), part.column("text_key"), pa.array(np.diff(words.bounds)),
                        pa.array(_digests(data, words.start, words.end, words.bounds)), lists(anchors[new].view(np.int64), counts),
                    ],
                    ["doc_id", "text_key", "n_words", "kept_sha256", "anchors"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, text_key long, n_words long, kept_sha256 string, anchors array<long>")


def _extended(candidates: DataFrame, window: int, seed: int) -> DataFrame:
    """``doc_id, windows``: hashes of all windows that hold an anchor which the document shares."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, rows = byte_rows(part.column("text"))
                words = split_words(data, rows)
                _, hashes, anchors, ranges = window_hashes(word_hashes(data, words), words.bounds, window, seed)
                shared = in_lists(anchors, row_of(ranges), part.column("anchors"))
                counts = np.concatenate([[0], np.cumsum(shared)])[ranges]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists(hashes[shared].view(np.int64), counts)], ["doc_id", "windows"])

    kind = candidates.schema["doc_id"].dataType.simpleString()
    return candidates.select("doc_id", "text", "anchors").mapInArrow(run, f"doc_id {kind}, windows array<long>")


def _cut(candidates: DataFrame, window: int, seed: int) -> DataFrame:
    """``doc_id, text_key, n_removed, kept_sha256, repeats`` from texts with the windows they own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, rows = byte_rows(part.column("text"))
                words = split_words(data, rows)
                start, hashes, anchors, ranges = window_hashes(word_hashes(data, words), words.bounds, window, seed)
                row = row_of(ranges)
                lost = in_lists(anchors, row, part.column("anchors")) & ~in_lists(hashes, row, part.column("owned"))
                edges = np.zeros(len(words.start) + 1, np.int64)
                np.add.at(edges, start[lost], 1)
                np.add.at(edges, start[lost] + window, -1)
                removed = np.cumsum(edges)[:-1] > 0
                counts = np.concatenate([[0], np.cumsum(removed)])
                before = np.concatenate([[False], removed])[:-1]
                before[words.bounds[:-1][np.diff(words.bounds) > 0]] = False
                after = np.concatenate([removed, [False]])[1:]
                after[words.bounds[1:][np.diff(words.bounds) > 0] - 1] = False
                first, last = np.flatnonzero(removed & ~before), np.flatnonzero(removed & ~after)
                of = np.searchsorted(words.bounds, first, "right") - 1
                spans = pa.StructArray.from_arrays(
                    [pa.array((first - words.bounds[of]).astype(np.int32)), pa.array((last + 1 - words.bounds[of]).astype(np.int32))], ["first", "end"]
                )
                kept = ~removed
                left = (np.arange(len(counts)) - counts)[words.bounds]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"), part.column("text_key"), pa.array(np.diff(counts[words.bounds])),
                        pa.array(_digests(data, words.start[kept], words.end[kept], left)),
                        pa.ListArray.from_arrays(pa.array(np.searchsorted(first, words.bounds).astype(np.int32)), spans),
                    ],
                    ["doc_id", "text_key", "n_removed", "kept_sha256", "repeats"],
                )

    kind = candidates.schema["doc_id"].dataType.simpleString()
    out = f"doc_id {kind}, text_key long, n_removed long, kept_sha256 string, repeats {REPEATS}"
    return candidates.select("doc_id", "text_key", "text", "anchors", "owned").mapInArrow(run, out)


REPEATS = "array<struct<first:int,end:int>>"


def find_repeats(docs: DataFrame, text: str = "text", id: str = "doc_id", window: int = WINDOW, seed: int = SEED) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed, kept_sha256, repeats``.

    ``repeats`` are the maximal runs of removed words, from ``first`` up to ``end``. ``kept_sha256`` is the hash of the
    words that stay, joined by one space.
    """
    rows = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_key"))
    sketches = stored(_sketches(rows, window, seed), "repeats-anchors")
    anchors = sketches.where("doc_id IS NOT NULL").select("doc_id", F.explode("anchors").alias("anchor"))
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("anchor")
    seeded = anchors.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    candidates = stored(rows.join(seeded, "doc_id"), "repeats-candidates")

    windows = _extended(candidates, window, seed).select("doc_id", F.explode("windows").alias("window"))
    owners = windows.groupBy("window").agg(F.min("doc_id").alias("doc_id"))
    owned = owners.groupBy("doc_id").agg(F.collect_list("window").alias("owned"))
    cut = _cut(candidates.join(owned, "doc_id", "left"), window, seed).where("n_removed > 0").dropDuplicates(["doc_id", "text_key"])
    return (
        sketches.drop("anchors").withColumnRenamed("kept_sha256", "whole_sha256")
        .join(cut, ["doc_id", "text_key"], "left")
        .select(
            "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
            F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"),
            F.coalesce("repeats", F.array().cast(REPEATS)).alias("repeats"),
        )
    )
