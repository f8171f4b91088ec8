"""Token counts with a vocabulary that drops white space, without moving a single word between machines.

Such a tokenizer cuts texts at white space first, so a text has as many tokens as its words have. Word lengths are looked
up where the text is read, in two tiers:

1. a table of the commonest words of all documents, at most ``FREQUENT`` of them, which every task gets;
2. for all other words a cache in each worker process, filled by the tokenizer itself and emptied when it has ``CACHED``
   words.

The table comes from a first pass in which every task counts its words and sends its commonest ones only. It saves work
and never changes a count.

A null or empty text has no tokens. Special strings inside a text count as the tokenizer's own ``encode`` counts them.
Repeated rows are counted each, and other columns play no part.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .spans import byte_rows, pack, slices, split_words

FREQUENT = 1 << 15
CACHED = 1 << 19


@lru_cache(maxsize=1)
def load_tokenizer(path: str):
    """The tokenizer of this process; it uses no threads of its own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    whole, parts = tokenizer.encode("a  b\n", add_special_tokens=False).ids, tokenizer.encode_batch(["a", "b"], add_special_tokens=False)
    if whole != [i for part in parts for i in part.ids]:
        raise ValueError(f"{path} keeps white space, so its words cannot be counted one by one")
    return tokenizer


@lru_cache(maxsize=1)
def worker_cache(path: str) -> dict[str, int]:
    return {}


def lengths(words: list[str], path: str) -> list[int]:
    return [len(e) for e in load_tokenizer(path).encode_batch_fast(words, add_special_tokens=False)]


def distinct_words(column: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of a batch, as a dictionary array, and each row's range of words."""
    data, rows = byte_rows(column)
    words = split_words(data, rows)
    offsets = np.concatenate([[0], np.cumsum(words.end - words.start)])
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(pack(data, words.start, words.end))]
    return pa.Array.from_buffers(pa.large_string(), len(words.start), buffers).dictionary_encode(), words.bounds


def frequent_words(docs: DataFrame, text: str, limit: int = FREQUENT) -> list[str]:
    """About the commonest words of all documents: each task names its own, whose counts are added up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, int] = {}
        for batch in batches:
            for part in slices(batch, "text", 16 << 20):
                words, _ = distinct_words(part.column("text"))
                n = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
                often = np.argsort(-n, kind="stable")[:limit]
                for word, count in zip(words.dictionary.take(pa.array(often)).to_pylist(), n[often].tolist(), strict=True):
                    counts[word] = counts.get(word, 0) + count
                if len(counts) > 4 * limit:
                    counts = dict(sorted(counts.items(), key=lambda x: -x[1])[: 2 * limit])
        top = sorted(counts.items(), key=lambda x: -x[1])[:limit]
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["word", "n"])

    named = docs.selectExpr(f"`{text}` AS text").mapInArrow(run, "word string, n long")
    top = named.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(limit)
    return [r["word"] for r in top.collect()]


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", id: str = "doc_id", frequent: int = FREQUENT) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_tokens``. ``tokenizer`` is a file that every worker can read."""
    common = frequent_words(docs, text, frequent)
    table = docs.sparkSession.sparkContext.broadcast(dict(zip(common, lengths(common, tokenizer), strict=True)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, cache = table.value, worker_cache(tokenizer)
        for batch in batches:
            for part in slices(batch, "text"):
                words, bounds = distinct_words(part.column("text"))
                distinct = words.dictionary.to_pylist()
                found = [first.get(w) or cache.get(w, 0) for w in distinct]
                missed = [i for i, n in enumerate(found) if not n]
                if len(cache) + len(missed) > CACHED:
                    cache.clear()
                for i, n in zip(missed, lengths([distinct[i] for i in missed], tokenizer), strict=True):
                    found[i] = cache[distinct[i]] = n
                n = np.array(found, np.int64)[words.indices.to_numpy()]
                tokens = np.diff(np.concatenate([[0], np.cumsum(n)])[bounds])
                size = pc.fill_null(pc.binary_length(part.column("text")), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), size, pa.array(tokens)], ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.selectExpr(f"`{id}` AS doc_id", f"`{text}` AS text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long")
