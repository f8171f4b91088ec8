"""Line-first cleaning: drop bad lines, then reject documents that lose too much text.

A line fails when it breaks one of these rules (blank lines never fail):

- punctuation: it has fewer than ``SENTENCE`` words and no closing punctuation, or more than ``MARKS`` symbols
  (``#*$%&|<>``) or exclamation marks a word;
- navigation: more than ``MENU`` of its words are separators such as ``|`` or ``>``, or it is in capitals;
- boilerplate: it repeats an earlier line of its document, holds one of ``BOILERPLATE``, or more than ``STUTTER`` of its
  words repeat the word before.

A document is rejected when its failed lines hold more than ``LOSS`` of its characters outside white space. Two rules
on the whole text come first: fewer than ``LEAST_WORDS`` words, or more than ``REPEATED`` of them in repeated windows of
``WINDOW`` words.

A null or empty text has no words and is rejected. Repeated rows are judged alike, and other columns stay as they are.
Each batch of rows is judged with arrays over all its bytes, so a very long text costs no more per byte than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .spans import BYTE_VALUES, byte_rows, mix, prefix_hashes, row_of, slices, span_hashes, split_words, window_starts

#: Texts are cleaned in slices of about this many bytes; the arrays over a slice take a hundred times as much.
CLEANED_BYTES = 1 << 19

LEAST_WORDS, WINDOW, REPEATED = 20, 8, 0.3
SENTENCE, MARKS, MENU, CAPITALS, STUTTER, LOSS = 8, 0.3, 0.2, 0.6, 0.5, 0.5
BOILERPLATE = ("enable javascript", "accept cookies", "terms of use", "privacy policy", "all rights reserved", "lorem ipsum")

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Bytes that can end a sentence or a quotation; in other scripts every last character may.
CLOSING = np.isin(np.arange(256), list(b".!?:;\"')]}")) | (np.arange(256) >= 128)

FIGURES = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
    "base_failed": "boolean", "kept": "boolean",
}


def _sums(flags: np.ndarray) -> np.ndarray:
    """Running counts, so that ``sums[b] - sums[a]`` counts the flags in ``[a, b)``."""
    return np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])


def _repeated_lines(keys: np.ndarray, rows: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which lines equal an earlier one of their row. Hashes find the few to compare, and the lines themselves decide."""
    _, group, times = np.unique(keys, return_inverse=True, return_counts=True)
    repeated, seen = np.zeros(len(keys), bool), set()
    for i in np.flatnonzero(times[group] > 1):
        line = (int(rows[i]), data[start[i] : end[i]].tobytes())
        repeated[i] = line in seen
        seen.add(line)
    return repeated


def judge(column: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Figures of every text, which lines fail, and the lines' starts, ends and ranges per row."""
    data, rows = byte_rows(column)
    words = split_words(data, rows)
    hashes = prefix_hashes(BYTE_VALUES[data])
    characters = _sums((data & 0xC0) != 0x80)
    in_words = np.concatenate([[0], np.cumsum(characters[words.end] - characters[words.start])])
    symbols = _sums(SYMBOLS[data])

    breaks = np.flatnonzero(data == 10)
    start, end = np.sort(np.concatenate([rows[:-1], breaks + 1])), np.sort(np.concatenate([breaks, rows[1:]]))
    lines = np.searchsorted(breaks, rows) + np.arange(len(rows))
    first, last = np.searchsorted(words.start, start), np.searchsorted(words.start, end)
    n = last - first
    filled = n > 0
    line_row = row_of(lines)
    repeated = np.zeros(len(start), bool)
    keys = mix(span_hashes(hashes, start, end) + line_row.astype(np.uint64))
    repeated[filled] = _repeated_lines(keys[filled], line_row[filled], data, start[filled], end[filled])

    at, ranges = window_starts(words.bounds, WINDOW)
    word_keys = span_hashes(hashes, words.start, words.end)
    stutter = np.zeros(len(word_keys), bool)
    stutter[1:] = word_keys[1:] == word_keys[:-1]
    running = prefix_hashes(word_keys)
    keys = mix(span_hashes(running, at, at + WINDOW) + row_of(ranges).astype(np.uint64))
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    twice = at[counts[inverse] > 1]
    edges = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(edges, twice, 1)
    np.add.at(edges, twice + WINDOW, -1)
    covered = _sums(np.cumsum(edges)[:-1] > 0)

    count = lambda sums, a, b: sums[b] - sums[a]
    alone = words.end - words.start == 1
    separators = _sums(alone & SYMBOLS[data[words.start]])
    upper, lower = _sums((data >= 65) & (data <= 90)), _sums((data >= 97) & (data <= 122))
    capitals = count(upper, start, end)
    letters = capitals + count(lower, start, end)
    closed = np.ones(len(start), bool)
    closed[filled] = CLOSING[data[words.end[last[filled] - 1] - 1]]
    text = data.tobytes().lower()
    phrases = np.zeros(len(data) + 1, bool)
    for phrase in BOILERPLATE:
        at = text.find(phrase.encode())
        while at >= 0:
            phrases[at] = True
            at = text.find(phrase.encode(), at + 1)
    failed = filled & (
        (~closed & (n < SENTENCE))
        | (count(symbols, start, end) + count(_sums(data == 33), start, end) > MARKS * n)
        | (count(separators, first, last) > MENU * n)
        | ((capitals > CAPITALS * letters) & (n > 2))
        | repeated
        | (count(_sums(stutter), first, last) > STUTTER * n)
        | (count(_sums(phrases[:-1]), start, end) > 0)
    )
    lost = np.concatenate([[0], np.cumsum(np.where(failed, in_words[last] - in_words[first], 0))])

    n_words, word_chars = np.diff(words.bounds), np.diff(in_words[words.bounds])
    repeats = np.diff(covered[words.bounds])
    base_failed = (n_words < LEAST_WORDS) | (repeats > REPEATED * n_words + 1e-9)
    figures = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": np.diff(symbols[rows]),
        "n_dup_lines": np.diff(_sums(repeated)[lines]),
        "n_repeat_words": repeats,
        "base_failed": base_failed,
        "kept": ~base_failed & (np.diff(lost[lines]) <= LOSS * word_chars),
    }
    return figures, failed, (start, end, lines)


def line_figures(docs: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """One row per document: ``doc_id`` and ``FIGURES``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                figures, *_ = judge(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, figures.values())], ["doc_id", *figures])

    rows = docs.selectExpr(f"`{id}` AS doc_id", f"`{text}` AS text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{k} {v}" for k, v in FIGURES.items()))


def clean_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that stay, without their failed lines and otherwise as they were."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, CLEANED_BYTES):
                figures, failed, (start, end, lines) = judge(part.column(text))
                data = byte_rows(part.column(text))[0]
                bad = np.diff(_sums(failed)[lines]) > 0
                texts = part.column(text).to_pylist()
                for row in np.flatnonzero(bad & figures["kept"]):
                    good = [i for i in range(lines[row], lines[row + 1]) if not failed[i]]
                    texts[row] = b"\n".join(data[start[i] : end[i]].tobytes() for i in good).decode()
                field = part.schema.get_field_index(text)
                cleaned = part.set_column(field, part.schema.field(field), pa.array(texts, part.schema.field(field).type))
                yield cleaned.filter(pa.array(figures["kept"]))

    return docs.mapInArrow(run, docs.schema)
