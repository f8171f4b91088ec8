"""Language of a text by cross-parsing: how few phrases of a language's own sample it can be put together from.

A suffix automaton of labelled text knows every string that the sample holds. A new text is cut, from left to right, into the
longest phrases that stand somewhere in the sample. The language that needs the fewest phrases, in proportion to the
size of its sample, wins. Texts are compared as UTF-8 bytes of their letters in lower case, so any script will do.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .spans import byte_rows, slices

#: The sample of a language: so many different texts, and so many letters of each.
TEXTS, LETTERS = 200, 150
#: Texts are parsed in pieces of this many bytes, all pieces of a batch at once. No phrase crosses the end of a piece.
PIECE = 256
#: The name for texts without letters.
UNKNOWN = "und"


class Language(NamedTuple):
    """A sample's automaton as one table: for state and byte class the next state's row, and how many phrases ended."""

    name: str
    size: int
    classes: np.ndarray
    table: np.ndarray


def letters(text: Column) -> Column:
    """The words of a text in lower case, with single spaces for all that is no letter."""
    return F.lower(F.regexp_replace(text, r"[^\p{L}\p{M}]+", " "))


def suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of the sample, from state 0."""
    moves: list[dict[int, int]] = [{}]
    length, link, last = [0], [-1], 0
    for byte in sample:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and byte not in moves[at]:
            moves[at][byte] = new
            at = link[at]
        if at >= 0:
            to = moves[at][byte]
            if length[to] != length[at] + 1:
                copy = len(moves)
                moves.append(dict(moves[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = copy
                while at >= 0 and moves[at].get(byte) == to:
                    moves[at][byte] = copy
                    at = link[at]
                to = copy
            link[new] = to
        last = new
    return moves


def parse_table(sample: bytes) -> tuple[np.ndarray, np.ndarray]:
    """``classes`` and ``table`` of a sample. Where a phrase cannot go on, the next one starts with the same byte."""
    known = sorted(set(sample))
    classes = np.zeros(256, np.uint8)
    classes[known] = np.arange(1, len(known) + 1)
    width = len(known) + 1
    moves = suffix_automaton(sample)
    first = np.full(width, 1, np.int64)
    for byte, to in moves[0].items():
        first[classes[byte]] = to * width << 2
    table = np.tile(first + 1, (len(moves), 1))
    table[0] = first
    for state, following in enumerate(moves):
        if following:
            table[state, classes[list(following)]] = np.fromiter(following.values(), np.int64) * width << 2
    return classes, table.ravel().astype(np.int32)


def count_phrases(language: Language, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Phrases of every piece ``data[start:start + length]``; pieces come in falling order of length."""
    symbols = language.classes[data]
    state, phrases = np.zeros(len(start), np.int32), np.zeros(len(start), np.int64)
    for at in range(int(length.max(initial=0))):
        n = int(np.searchsorted(-length, -at))
        found = language.table[state[:n] + symbols[start[:n] + at]]
        phrases[:n] += found & 3
        state[:n] = found >> 2
    return phrases + (state > 0)


def learn_languages(labelled: DataFrame, text: str = "text", language: str = "lang", texts: int = TEXTS, letters_each: int = LETTERS) -> list[Language]:
    """Learns all languages of a table from at most ``texts`` different texts of each, ``letters_each`` letters of a text.

    The texts are those with the smallest hashes, so copies count once and reruns agree. Rows without text or language, and
    texts without letters, teach nothing. What is sent to the tasks later has about ``texts * letters_each`` states a language.
    """
    rows = labelled.select(F.col(language).cast("string").alias("lang"), F.col(text).alias("text")).dropna()
    rows = rows.withColumn("hash", F.xxhash64("text"))
    order = Window.partitionBy("lang").orderBy("hash")
    chosen = rows.select("lang", "hash").distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= texts)
    sample = rows.join(F.broadcast(chosen), ["lang", "hash"]).groupBy("lang", "hash").agg(F.min(F.substring(letters(F.col("text")), 1, letters_each)).alias("text"))

    def build(table: pa.Table) -> pa.Table:
        parts = table.sort_by("hash")
        sample = " ".join(parts["text"].to_pylist()).encode()
        classes, moves = parse_table(sample)
        return pa.table({"lang": parts["lang"][:1], "size": pa.array([len(sample)], pa.int64()), "classes": [classes.tobytes()], "moves": [moves.tobytes()]})

    built = sample.where(F.col("text").rlike(r"\p{L}")).groupBy("lang").applyInArrow(build, "lang string, size long, classes binary, moves binary")
    return [Language(r["lang"], r["size"], np.frombuffer(r["classes"], np.uint8), np.frombuffer(r["moves"], np.int32)) for r in built.orderBy("lang").toLocalIterator()]


def identify(texts: pa.Array, languages: list[Language]) -> tuple[np.ndarray, np.ndarray]:
    """For every text the number of its language, and how much fewer phrases it needs than the next one, from 0 to 1."""
    data, rows = byte_rows(texts)
    size = np.diff(rows)
    pieces = -(-size // PIECE)
    row = np.repeat(np.arange(len(size)), pieces)
    start = rows[row] + PIECE * (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    length = np.minimum(PIECE, rows[row + 1] - start)
    order = np.argsort(-length, kind="stable")
    row, start, length = row[order], start[order], length[order]
    needed = np.array([np.bincount(row, count_phrases(k, data, start, length), len(size)) * np.log(k.size + 1) for k in languages])
    best, rank = needed.argmin(0), np.sort(needed, axis=0)
    return best, 1 - rank[0] / np.maximum(rank[1], 1e-9) if len(languages) > 1 else np.ones(len(size))


def predict_languages(docs: DataFrame, languages: list[Language], text: str = "text", id: str = "doc_id") -> DataFrame:
    """One row per document: ``doc_id, lang_pred, score``.

    Texts that are null or have no letter are ``und`` with score 0, and so is every text if no language was learned. The score
    is the share of phrases saved against the second-best language: 0 for a tie, which goes to the first name, and 1 if
    only one language is known.
    """
    shared = docs.sparkSession.sparkContext.broadcast(languages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([k.name for k in known] + [UNKNOWN], object)
        for batch in batches:
            for part in slices(batch, "text"):
                written = part.column("written").to_numpy(zero_copy_only=False).astype(bool) & bool(known)
                best, score = np.full(len(written), len(known)), np.zeros(len(written))
                if known:
                    found, sure = identify(part.column("text"), known)
                    best[written], score[written] = found[written], sure[written]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id).alias("doc_id"), letters(F.col(text)).alias("text"))
    rows = rows.withColumn("written", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
