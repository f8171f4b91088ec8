"""Documents whose sets of word n-grams are alike: a Jaccard join with vertical partitioning.

All n-grams have one global order, that of their hashes, which is cut into fragments. A set falls apart into one part per
fragment, and two sets overlap by the sum of what their parts overlap.

1. Equal sets are one node from here on, however many documents have it.
2. There are more fragments than n-grams in which two linked sets can differ, so linked sets have an equal part somewhere.
   Sets with equal parts form clusters, which are found without listing their pairs. Large sets leave out their smallest
   parts and need ``SEVERAL`` equal ones (see ``part_rule``), or one that many sets have.
3. Clusters are cut into blocks of sets. For each pair of blocks, partial overlaps are counted fragment by fragment and
   summed, and every pair of sets is decided exactly. Out come a spanning forest and link counts, never all pairs.
4. Connected nodes form a component.

Words are lower-cased in A-Z only. A text of fewer words than ``size`` has its whole sequence as one n-gram. A null text or
one without words has no n-gram and is linked with nothing, its own copies included. A null id takes part, but never names
a component with other ids. Rows that repeat an id are documents of their own; other columns play no part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..operators.clusters import connected_nodes
from .spans import (
    byte_rows, lower_ascii, mix, prefix_hashes, row_of, slices, span_hashes, split_words, window_starts, word_hashes,
)
from .tables import free_name, stored

#: Sets of one size class may link; each class reaches up to this many times its smallest size.
CLASS_RATIO = 1.4
#: Parts without any n-gram that a set may have before they count as parts too.
EMPTY = 2
#: Parts in which large sets must agree to come into one cluster.
SEVERAL = 3
#: A part that more sets than this one and so many others have brings them together alone.
NEAR = 7
#: Sets that a task remembers to have listed, and bytes of text whose sets it works out at once.
SEEN, TEXT_BYTES = 1 << 18, 1 << 19
#: Sets per block, and n-grams of a block pair that are counted at once.
BLOCK, FRAGMENT = 512, 4096


def ngram_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of every text in ascending order, and each row's range."""
    data, rows = byte_rows(column)
    data = lower_ascii(data)
    words = split_words(data, rows)
    running = prefix_hashes(word_hashes(data, words))
    start, ranges = window_starts(words.bounds, size)
    n = np.diff(words.bounds)
    short = np.flatnonzero((n > 0) & (n < size))
    hashes = np.concatenate([span_hashes(running, start, start + size), span_hashes(running, words.bounds[short], words.bounds[short + 1])])
    row = np.concatenate([row_of(ranges), short])
    order = np.argsort(hashes)
    order = order[np.argsort(row[order].astype(np.uint16 if len(rows) < 1 << 16 else np.int64), kind="stable")]
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(rows)))


@lru_cache(maxsize=None)
def part_rule(level: int, threshold: float) -> tuple[int, bool]:
    """Least n-grams of a part that is listed, and whether linked sets agree in ``SEVERAL`` parts, for one size class.

    Differences fall into random fragments, as balls into bins, so the number of parts in which two linked sets agree has a
    known mean and spread. Small parts are left out, and single agreements ignored, only where linked sets fall short with
    a chance of about one in ten million. Small sets list every part, and one agreement is enough.
    """
    largest = CLASS_RATIO ** (level + 1)
    differ = 2 * largest * (1 - threshold) / (1 + threshold)
    fragments = int(differ) + 1 + EMPTY
    common = threshold * CLASS_RATIO**level / CLASS_RATIO / fragments
    load = differ / fragments
    rule, short = (1, False), 0.0
    for size in range(1, 7):
        short += math.exp(-common) * common ** (size - 1) / math.factorial(size - 1)
        listed = 1 - short
        mean = fragments * math.exp(-load) * listed
        spread = fragments * (math.exp(-load) - (1 + load) * math.exp(-2 * load)) * listed**2 + mean * short
        if mean - 5.2 * math.sqrt(spread) < SEVERAL:
            break
        rule = (size, True)
    return rule


def part_hashes(hashes: np.ndarray, bounds: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the parts of every set, with each row's range of them.

    Linked sets of up to ``m`` n-grams differ in at most ``2 * m * (1 - t) / (1 + t)`` of them. With ``EMPTY`` + 1 more
    fragments than that, they agree in so many parts that one of these is not empty, or both sets list empty parts as well.
    """
    n = np.diff(bounds)
    own = np.floor(np.log(np.maximum(n, 1)) / np.log(CLASS_RATIO)).astype(np.int64)
    out, of = [], []
    for up in (0, 1):
        # A set also joins the next class if a linked set can be that large.
        level = own + up
        rows = np.flatnonzero((n > 0) & ((up == 0) | (n / threshold + 1 >= CLASS_RATIO**level)))
        largest = CLASS_RATIO ** (level + 1)
        fragments = (2 * largest * (1 - threshold) / (1 + threshold)).astype(np.int64) + 1 + EMPTY
        sizes = n[rows]
        at = np.arange(sizes.sum()) + np.repeat(bounds[rows] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
        row, h = np.repeat(rows, sizes), hashes[at]
        fragment = ((h >> np.uint64(32)) * fragments[row].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (fragment[1:] != fragment[:-1])])) if len(row) else row
        total = np.add.reduceat(mix(h, 1), first) if len(first) else h
        name = lambda r, f: mix((level[r] << 32 | f).astype(np.uint64), 2)
        least, several = np.array([part_rule(i, threshold) for i in range(level.max(initial=0) + 1)]).T[:, level]
        large = np.diff(np.append(first, len(row))) >= least[row[first]]
        # The last bit says whether the part alone brings sets together.
        whole = mix(total + name(row[first], fragment[first])) | np.uint64(1)
        out.append((whole - several[row[first]].astype(np.uint64))[large])
        of.append(row[first][large])
        bare = fragments - np.bincount(row[first], minlength=len(n))
        for r in rows[(bare[rows] > EMPTY) & (several[rows] == 0)]:
            held = np.setdiff1d(np.arange(fragments[r]), fragment[first][row[first] == r])
            out.append(mix(name(np.full(len(held), r), held)) | np.uint64(1))
            of.append(np.full(len(held), r))
    of, out = np.concatenate(of), np.concatenate(out)
    order = np.argsort(of, kind="stable")
    return out[order], np.searchsorted(of[order], np.arange(len(bounds)))


def _sets(rows: DataFrame, size: int, threshold: float) -> DataFrame:
    """``doc_id, row_key, n_shingles, node, parts``; equal sets have the same node."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in slices(batch, "text", TEXT_BYTES):
                hashes, bounds = ngram_sets(part.column("text"), size)
                total = np.concatenate([[0], np.cumsum(mix(hashes, 3))]).astype(np.uint64)
                node = mix(total[bounds[1:]] - total[bounds[:-1]])
                parts, ranges = part_hashes(hashes, bounds, threshold)
                # A task lists the parts of equal sets once only, so many copies send no more than few.
                first = np.zeros(len(node), bool)
                first[np.unique(node, return_index=True)[1]] = True
                first &= [n not in seen for n in node.tolist()]
                seen = seen if len(seen) < SEEN else set()
                seen.update(node[first].tolist())
                sizes = np.diff(ranges)
                parts, ranges = parts[np.repeat(first, sizes)], np.concatenate([[0], np.cumsum(sizes * first)])
                columns = [pa.array(np.diff(bounds)), pa.array(node.view(np.int64))]
                columns.append(pa.ListArray.from_arrays(pa.array(ranges.astype(np.int32)), pa.array(parts.view(np.int64))))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("row_key"), *columns], ["doc_id", "row_key", "n_shingles", "node", "parts"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, row_key long, n_shingles long, node long, parts array<long>")


def agreements(parts: DataFrame) -> DataFrame:
    """Edges ``a, b`` that bring nodes with enough equal parts together, from rows of ``node, part``.

    Where up to ``NEAR`` + 1 nodes have a part, each pair of them gets a tie for it, and enough ties make an edge. All nodes
    with a part that more of them have are joined by it alone, through the first one: its pairs are never listed, and two
    nodes that agree there cannot miss each other.

    Rows are sorted by part over the whole cluster. A part that the end of a task's range may cut counts as widely held too,
    and the first and last parts of all tasks are joined afterwards.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def send(a: np.ndarray, b: np.ndarray, ties: np.ndarray | int, end: np.ndarray | None = None) -> pa.RecordBatch:
            ends = pa.nulls(len(a), pa.int64()) if end is None else pa.array(end)
            columns = [pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b)), ends, pa.array(np.broadcast_to(ties, len(a)).astype(np.int64))]
            return pa.RecordBatch.from_arrays(columns, ["a", "b", "part", "ties"])

        # The last rows before a batch, with their places among the nodes of their part, and the first node of the last part.
        part, node, place, root, opening = *(np.zeros(0, np.int64) for _ in range(3)), None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            old = len(part)
            part, node = (np.concatenate([h, batch.column(c).to_numpy()]) for h, c in ((part, "part"), (node, "node")))
            index = np.arange(len(part))
            if root is None:
                root, opening = node[0], part[0]
                yield send(node[:1], node[:1], SEVERAL, part[:1])
            start = np.zeros(len(part), np.int64)
            start[1:] = np.where(part[1:] != part[:-1], index[1:], 0)
            start = np.maximum.accumulate(start)
            place = index - start + np.where(start == 0, place[0] if old else 0, 0)
            first = np.where((start == 0) & (place > index), root, node[start])
            wide = np.flatnonzero((index >= old) & ((place > NEAR) | ((place > 0) & (part == opening))))
            yield send(node[wide], first[wide], SEVERAL)
            full = np.flatnonzero((index >= old) & (place == NEAR + 1))
            early = (full[:, None] - np.arange(1, NEAR + 1)).ravel()
            yield send(node[early], np.repeat(first[full], NEAR), SEVERAL)
            for back in range(1, min(NEAR, len(part) - 1) + 1):
                same = np.flatnonzero((part[back:] == part[:-back]) & (place[back:] <= NEAR)) + back
                same = same[same >= old]
                yield send(node[same], node[same - back], np.where(part[same] & 1, SEVERAL, 1))
            part, node, place, root = part[-NEAR:], node[-NEAR:], place[-NEAR:], first[-1]
        if root is not None:
            closing = np.flatnonzero(part == part[-1])
            yield send(node[closing], np.full(len(closing), root), SEVERAL)
            yield send(np.array([root]), np.array([root]), SEVERAL, part[-1:])

    ordered = parts.repartitionByRange("part", "node").sortWithinPartitions("part", "node")
    ties = ordered.select("part", "node").mapInArrow(run, "a long, b long, part long, ties long")
    found = ties.groupBy("a", "b", "part").agg(F.sum("ties").alias("ties")).where(f"part IS NOT NULL OR ties >= {SEVERAL}")
    found = stored(found, "ngram-neighbours")
    ends = found.where("part IS NOT NULL").select("part", "a")
    tied = ends.join(ends.groupBy("part").agg(F.min("a").alias("b")), "part").where("a <> b").select("a", "b")
    return found.where("part IS NULL AND a <> b").select("a", "b").unionByName(tied)


def linked_sets(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which sets of two blocks are linked, from overlaps counted in one fragment after the other."""
    n = np.array([len(s) for s in sets])
    values, of = np.concatenate(sets), np.repeat(np.arange(len(sets)), n)
    distinct, column, times = np.unique(values, return_inverse=True, return_counts=True)
    shared = times > 1
    number = np.cumsum(shared) - 1
    of, column = of[shared[column]], number[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    of, column = of[order], column[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), FRAGMENT):
        a, b = np.searchsorted(column, [start, start + FRAGMENT])
        part = np.zeros((len(sets), FRAGMENT), np.float32)
        part[of[a:b], column[a:b] - start] = 1
        overlap += part @ part.T
    union = n[:, None] + n[None, :] - overlap
    linked = overlap >= threshold * union - 1e-3
    np.fill_diagonal(linked, False)
    return linked


def _links(blocks: DataFrame, size: int, threshold: float) -> DataFrame:
    """``node, root, links``: for every block pair the smallest node that a node reaches in it, and its links' documents."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node").sort_values("node")
        hashes, bounds = ngram_sets(pa.array(group["text"], pa.large_string()), size)
        linked = linked_sets(np.split(hashes, bounds[1:-1]), threshold)
        root = np.arange(len(group))
        while True:
            near = np.minimum(root, np.where(linked, root[None, :], len(root)).min(axis=1, initial=len(root)))
            near = near[near]
            if (near == root).all():
                break
            root = near
        block = group["block"].to_numpy()
        crossing = (block[:, None] != block[None, :]) | (group["a"] == group["b"]).to_numpy()[:, None]
        links = (linked & crossing) @ group["copies"].to_numpy()
        nodes = group["node"].to_numpy()
        return pd.DataFrame({"node": nodes, "root": nodes[root], "links": links})[links + (root != np.arange(len(root))) > 0]

    return blocks.groupBy("cluster", "a", "b").applyInPandas(run, "node long, root long, links long")


def _components(rows: DataFrame, size: int, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Rows with n-grams as ``doc_id, row_key, n_shingles, root, component_id, n_links``, and rows without any."""
    sets = stored(_sets(rows, size, threshold), "ngram-sets")
    filled = sets.where("n_shingles > 0")
    nodes = stored(
        filled.groupBy("node").agg(
            F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.min("row_key").alias("row_key"), F.min("n_shingles").alias("n")
        ),
        "ngram-nodes",
    )
    near = agreements(filled.select("node", F.explode("parts").alias("part")))
    members = stored(connected_nodes(near).withColumnRenamed("root", "cluster").join(nodes, "node"), "ngram-clusters")
    texts = rows.select("row_key", "text").join(_block_pairs(members, threshold), "row_key")
    links = stored(_links(texts, size, threshold), "ngram-links")

    components = connected_nodes(links.where("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = nodes.join(components, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    result = named.select("node", "copies", "root").join(smallest, "root").join(counts, "node", "left")
    n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    linked = filled.join(result, "node").select("doc_id", "row_key", "n_shingles", "root", "component_id", n_links)
    return linked, sets.where("n_shingles = 0").select("doc_id", "row_key", "n_shingles")


def _rows(docs: DataFrame, text: str, id: str) -> DataFrame:
    return docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text, id).alias("row_key"))


def join_similar(docs: DataFrame, text: str = "text", id: str = "doc_id", size: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, n_links``.

    ``component_id`` is the smallest id that can be reached by links, and ``n_links`` the number of documents linked
    directly. Two documents are linked when their sets have a Jaccard similarity of ``threshold`` or more.
    """
    linked, alone = _components(_rows(docs, text, id), size, threshold)
    alone = alone.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(0).cast("long").alias("n_links"))
    return linked.select(alone.columns).unionByName(alone)


def drop_similar(docs: DataFrame, text: str = "text", id: str = "doc_id", size: int = 5, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: the one with the smallest id of every component.

    Rows without any n-gram stay. Rows that repeat both id and text stay or go together.
    """
    linked, alone = _components(_rows(docs, text, id), size, threshold)
    key = free_name(docs, "row_key")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    keepers = linked.groupBy("root").agg(first.alias(key)).select(key).unionByName(alone.select(F.col("row_key").alias(key)))
    return docs.withColumn(key, F.xxhash64(text, id)).join(keepers, key, "left_semi").drop(key)


def _block_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """``cluster, a, b, block, node, copies, row_key``: the sets of every pair of blocks whose sizes allow a link.

    Sets are put into blocks by size; a hash cuts sizes that many sets have.
    """
    counts = members.groupBy("cluster", "n").agg(F.count(F.lit(1)).alias("sets"))
    up_to = Window.partitionBy("cluster").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.withColumn("before", F.coalesce(F.sum("sets").over(up_to), F.lit(0)))
    spread = F.col("before") + F.pmod(F.xxhash64("node"), F.col("sets"))
    placed = stored(
        members.join(before, ["cluster", "n"]).select("cluster", "n", "node", "copies", "row_key", F.floor(spread / BLOCK).cast("long").alias("block")),
        "ngram-blocks",
    )
    ranges = placed.groupBy("cluster", "block").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    left, right = (ranges.select("cluster", *(F.col(c).alias(f"{side}_{c}") for c in ("block", "low", "high"))) for side in "ab")
    pairs = left.join(right, "cluster").where(f"a_block <= b_block AND b_low * {threshold} <= a_high")
    cells = pairs.select("cluster", F.col("a_block").alias("a"), F.col("b_block").alias("b"), F.explode(F.array_distinct(F.array("a_block", "b_block"))).alias("block"))
    return placed.select("cluster", "block", "node", "copies", "row_key").join(cells, ["cluster", "block"])
