"""Sampled SentencePiece segmentations that can be repeated, and lossless decoding.

All ways to cut a text into pieces form a lattice. Forward filtering adds up, for every place in the text, the
probabilities of all ways to reach it; backward sampling then walks from the end to the start and draws each piece by its
share. The random numbers depend on the row's key, the seed and the place alone, so a row gets the same pieces in every
run, on any machine and in any order.

A piece has the probability that Zipf's law gives its rank in the vocabulary, to the power ``sharpness``: a high value
nearly always takes the likeliest pieces. No piece crosses from a letter to a following space, so the lattice falls
apart into words, each filtered once a batch and sampled wherever it stands. A run of ``LONGEST`` bytes without
a space is cut there. Characters without a piece become byte pieces, so decoding returns every text to the byte.

A null text has null pieces and decodes to null; an empty text has none. Rows that repeat their key and text get the same
pieces. All columns are kept; one with the name of the new column is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .spans import byte_rows, mix, row_of, slices
from .tables import free_name

#: Texts are encoded in slices of about this many bytes.
TEXT_BYTES = 1 << 20

#: Bytes of words whose lattices are held at once, and the longest word.
CHUNK, LONGEST = 1 << 19, 1 << 16


class Pieces:
    """A vocabulary as bytes: a tree to find its pieces in texts, their probabilities, and the bytes of every id."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.text = [b""] * size
        self.byte_ids = np.zeros(256, np.int32)
        rank = np.full(size, size, np.float64)
        children: list[dict[int, int]] = [{}]
        piece: list[int] = [-1]
        for i in range(size):
            if model.is_control(i) or model.is_unknown(i):
                continue
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[3:5], 16)
                self.text[i], self.byte_ids[value] = bytes([value]), i
                continue
            self.text[i] = model.id_to_piece(i).replace("▁", " ").encode()
            # Runs of spaces have no rank of their own; the library always takes them.
            rank[i] = 1 + (0 if self.text[i].isspace() else -model.get_score(i))
            node = 0
            for b in self.text[i]:
                if b not in children[node]:
                    children[node][b] = len(children)
                    children.append({})
                    piece.append(-1)
                node = children[node][b]
            piece[node] = i
        inner = [n for n, c in enumerate(children) if c]
        number = np.zeros(len(children), np.int32)
        number[inner] = np.arange(len(inner))
        #: The node after a byte, by inner node and byte; 0 for none. ``inner`` is a node's row here, -1 for a leaf.
        self.next = np.zeros((len(inner), 256), np.int32)
        for n in inner:
            for b, child in children[n].items():
                self.next[number[n], b] = child
        self.inner = np.where([bool(c) for c in children], number, -1).astype(np.int32)
        self.piece = np.array(piece, np.int32)
        self.longest = max(map(len, self.text))
        self.weight = -np.log(rank) - np.log(np.log(size) + 0.5772)
        self.sizes = np.array([len(t) for t in self.text])
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        self.flat = np.frombuffer(b"".join(self.text), np.uint8)


@lru_cache(maxsize=1)
def load_pieces(path: str) -> Pieces:
    return Pieces(path)


#: Bytes of a character by its first byte; 0 for the bytes that follow.
CHARACTER = np.repeat([1, 0, 2, 3, 4], [128, 64, 32, 16, 16]).astype(np.int64)


def _edges(pieces: Pieces, data: np.ndarray, place: np.ndarray, left: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length, where pieces of that length start, and which; starts are in the order of ``place``."""
    at, node, found = place, np.zeros(len(place), np.int32), []
    whole = np.zeros(len(data), bool)
    for size in range(1, pieces.longest + 1):
        node = pieces.next[node, data[at + size - 1]]
        hit = (node > 0) & (pieces.piece[node] >= 0)
        start, ids = at[hit], pieces.piece[node[hit]]
        whole[start[CHARACTER[data[start]] == size]] = True
        found.append((start, ids))
        more = (node > 0) & (pieces.inner[node] >= 0) & (left[at] > size)
        at, node = at[more], pieces.inner[node[more]]
        if not len(at):
            break
    # Every byte of a character without a piece of its own is a piece.
    first = np.flatnonzero(CHARACTER[data] > 0)
    bare = ~np.repeat(whole[first], np.diff(np.append(first, len(data))))
    start = place[bare[place]]
    ids = np.full(len(data), -1, np.int32)
    ids[found[0][0]] = found[0][1]
    ids[start] = pieces.byte_ids[data[start]]
    start = place[ids[place] >= 0]
    found[0] = (start, ids[start])
    return found


def _sample(pieces: Pieces, words: pa.DictionaryArray, seeds: np.ndarray, sharpness: float) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all words one after another, and how many each word has."""
    data, bounds = byte_rows(words.dictionary)
    word, size = row_of(bounds), np.diff(bounds)
    offset = np.arange(len(data)) - bounds[word]
    place = np.argsort(offset.astype(np.uint16), kind="stable")
    edges = _edges(pieces, data, place, bounds[word + 1] - np.arange(len(data)))

    # A word of n bytes has n + 1 nodes.
    reached = np.full(len(data) + len(size), -np.inf)
    reached[bounds[:-1] + np.arange(len(size))] = 0
    weight = pieces.weight * sharpness
    steps = [np.searchsorted(offset[start], np.arange(size.max() + 1)) for start, _ in edges]
    values = [weight[ids] for _, ids in edges]
    nodes = [start + word[start] for start, _ in edges]
    for step in range(size.max()):
        for n, node in enumerate(nodes):
            a, b = steps[n][step], steps[n][step + 1]
            if a < b:
                end = node[a:b] + n + 1
                reached[end] = np.logaddexp(reached[end], reached[node[a:b]] + values[n][a:b])

    share = np.zeros((len(reached), len(edges)), np.float32)
    chosen = np.zeros((len(reached), len(edges)), np.int32)
    for n, node in enumerate(nodes):
        share[node + n + 1, n] = np.exp(reached[node] + values[n] - reached[node + n + 1])
        chosen[node + n + 1, n] = edges[n][1]
    np.cumsum(share, axis=1, out=share)

    at = words.indices.to_numpy()
    left, base = size[at], bounds[at] + at
    active, counts, steps = np.arange(len(at)), np.zeros(len(at), np.int64), []
    while len(active):
        node = base[active] + left[active]
        draw = (mix(seeds[active] + left[active].astype(np.uint64)) >> np.uint64(40)).astype(np.float32) / np.float32(1 << 24)
        taken = (share[node] <= (draw * share[node, -1])[:, None]).sum(axis=1)
        steps.append((active, chosen[node, taken]))
        counts[active] += 1
        left[active] -= taken + 1
        active = active[left[active] > 0]
    ends = np.cumsum(counts)
    out = np.empty(counts.sum(), np.int32)
    for n, (active, ids) in enumerate(steps):
        out[ends[active] - n - 1] = ids
    return out, counts


def encode_batch(pieces: Pieces, column: pa.Array, keys: np.ndarray, sharpness: float) -> pa.Array:
    """Sampled pieces of every text; ``keys`` holds a random 64-bit number for each row."""
    raw, rows = byte_rows(column)
    # The vocabulary expects a space before the first word.
    filled = np.diff(rows) > 0
    data = np.insert(raw, rows[:-1][filled], 32)
    rows = rows + np.concatenate([[0], np.cumsum(filled)])
    space = data == 32
    starts = space.copy()
    starts[1:] &= ~space[:-1]
    starts[rows[:-1][filled]] = True
    start = np.flatnonzero(starts)
    long = np.flatnonzero(np.diff(np.append(start, len(data))) > LONGEST)
    if len(long):
        first = np.flatnonzero(CHARACTER[data] > 0)
        ends = np.append(start, len(data))
        cuts = np.concatenate([np.arange(ends[i] + LONGEST - 4, ends[i + 1], LONGEST - 4) for i in long])
        start = np.union1d(start, first[np.searchsorted(first, cuts, "right") - 1])
    bounds = np.append(start, len(data))
    words = np.searchsorted(start, rows)
    row = row_of(words)
    seeds = mix(keys[row] + mix((np.arange(len(start)) - words[row]).astype(np.uint64)))
    ids, counts, at = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], 0
    while at < len(start):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + CHUNK, "right")) - 1)
        buffers = [None, pa.py_buffer(bounds[at : to + 1].astype(np.int64)), pa.py_buffer(data)]
        part = pa.Array.from_buffers(pa.large_string(), to - at, buffers).dictionary_encode()
        for out, new in zip((ids, counts), _sample(pieces, part, seeds[at:to], sharpness), strict=True):
            out.append(new)
        at = to
    ends = np.concatenate([[0], np.cumsum(np.concatenate(counts))])[words]
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.concatenate(ids)), mask=pc.is_null(column))


def decode_batch(pieces: Pieces, column: pa.Array) -> pa.Array:
    """The text of every list of pieces."""
    ids = column.flatten().to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy())])
    sizes = pieces.sizes[ids]
    at = np.concatenate([[0], np.cumsum(sizes)])
    data = pieces.flat[np.arange(at[-1]) + np.repeat(pieces.starts[ids] - at[:-1], sizes)]
    bounds = at[ends]
    filled = np.diff(bounds) > 0
    data = np.delete(data, bounds[:-1][filled])
    bounds = bounds - np.concatenate([[0], np.cumsum(filled)])
    texts = pa.Array.from_buffers(pa.large_string(), len(column), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])
    return pc.if_else(pc.is_null(column), None, texts).cast(pa.string())


def _replaced(batch: pa.RecordBatch, name: str, value: pa.Array, drop: tuple = ()) -> pa.RecordBatch:
    names = [n for n in batch.schema.names if n != name and n not in drop]
    return pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), value], [*names, name])


def encode(docs: DataFrame, model: str, text: str = "text", id: str = "doc_id", into: str = "pieces", sharpness: float = 2.0, seed: int = 0) -> DataFrame:
    """``docs`` with a column of sampled piece ids. ``model`` is a file that every worker can read."""
    key = free_name(docs, "piece_key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(model)
        for batch in batches:
            for part in slices(batch, text, TEXT_BYTES):
                keys = part.column(key).to_numpy().view(np.uint64)
                yield _replaced(part, into, encode_batch(pieces, part.column(text), keys, sharpness), (key,))

    rows = docs.withColumn(key, F.xxhash64(id, F.lit(seed)))
    kept = [f for f in docs.schema if f.name != into]
    return rows.mapInArrow(run, T.StructType([*kept, T.StructField(into, T.ArrayType(T.IntegerType()))]))


def decode(encoded: DataFrame, model: str, pieces: str = "pieces", into: str = "decoded") -> DataFrame:
    """``encoded`` with a column that holds the text of its pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_pieces(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                yield _replaced(part, into, decode_batch(vocabulary, part.column(pieces)))

    kept = [f for f in encoded.schema if f.name != into]
    return encoded.mapInArrow(run, T.StructType([*kept, T.StructField(into, T.StringType())]))
