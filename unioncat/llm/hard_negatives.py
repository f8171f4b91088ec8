"""Hard negatives for contrastive training: vectors with another label that score almost as high as a positive.

Every ``every``-th vector is an anchor. Anchors hang in spanning trees: the score of a row at an anchor lies within edge
length times the row's norm of its score at the parent. Only rows whose bounds reach into the wanted scores are scored
again, and their exact scores bound the anchors below.

Anchors are taken in passes of bounded size. A pass sends its trees to all tasks and reads the vectors where they lie, so
no vector is shuffled, and a task returns no more than its best few rows for each anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .tables import scratch_path, stored

#: Components are multiplied by this and rounded down, so that scores are whole numbers and the same on every machine.
SCALE = 256
#: About so many anchors share a tree, and so many bytes of anchors are sent out in one pass.
TREE, PASS_BYTES = 512, 32 << 20
#: Numbers of a batch that are worked on at once.
CHUNK = 1 << 21


class Tree(NamedTuple):
    """Anchors of a spanning tree. Parent -1 is the zero vector, where every row scores 0."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parent: np.ndarray
    edge: np.ndarray


def whole_vectors(column: pa.Array, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Scaled vectors as the rows of a matrix, and which of them consist of finite numbers only.

    Vectors shorter than ``size`` (default: the longest) are filled up with zeros, longer ones are cut: what no anchor
    has cannot change a score.
    """
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False).astype(float))
    size = int(lengths.max(initial=0)) if size is None else size
    row = np.repeat(np.arange(len(lengths)), lengths)
    at = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    usable = column.is_valid().to_numpy(zero_copy_only=False).copy()
    usable[row[~np.isfinite(flat)]] = False
    vectors = np.zeros((len(lengths), size))
    vectors[row[at < size], at[at < size]] = flat[at < size]
    return vectors, usable


def grow_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Parent and edge length of every vector in the shortest tree that joins them all to the zero vector."""
    squares = (vectors**2).sum(1)
    parent, edge, open_ = np.full(len(vectors), -1), np.sqrt(squares), np.ones(len(vectors), bool)
    for _ in range(len(vectors)):
        new = int(np.argmin(np.where(open_, edge, np.inf)))
        open_[new] = False
        far = np.sqrt(np.maximum(squares + squares[new] - 2 * (vectors @ vectors[new]), 0))
        nearer = open_ & (far < edge)
        parent[nearer], edge[nearer] = new, far[nearer]
    return parent, edge


def plant_trees(anchors: DataFrame) -> DataFrame:
    """One row per tree, of anchors ``id, label, vector``."""

    def plant(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        vectors, usable = whole_vectors(table["vector"].combine_chunks())
        table, vectors = table.filter(pa.array(usable)), vectors[usable]
        parent, edge = grow_tree(vectors)
        return pa.table({
            "tree": pa.array([0], pa.int32()), "size": pa.array([vectors.shape[1]], pa.int32()),
            "ids": [table["id"].to_pylist()], "labels": pa.array([table["label"].to_pylist()], pa.list_(table.schema.field("label").type)),
            "vectors": [vectors.tobytes()], "parent": [parent.tolist()], "edge": [edge.tolist()],
        })

    label = anchors.schema["label"].dataType.simpleString()
    n = max(1, -(-anchors.count() // TREE))
    grown = anchors.groupBy(F.pmod(F.xxhash64("id"), F.lit(n)).alias("tree")).applyInArrow(
        plant, f"tree int, size int, ids array<long>, labels array<{label}>, vectors binary, parent array<long>, edge array<double>"
    )
    return grown.where(F.size("ids") > 0)


def near_scores(tree: Tree, vectors: np.ndarray, wanted: Callable[[int], tuple]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every anchor of a tree the rows that may score as wanted, with their exact scores.

    ``wanted`` gives an anchor's lowest and highest score and the rows that count for it.
    """
    norms = np.sqrt((vectors**2).sum(1))
    children: dict[int, list[int]] = {}
    for i, p in enumerate(tree.parent.tolist()):
        children.setdefault(p, []).append(i)
    nothing = np.zeros(len(vectors))
    waiting = [(i, nothing, nothing) for i in children.get(-1, [])]
    while waiting:
        i, score, away = waiting.pop()
        low, high, counted = wanted(i)
        away = away + tree.edge[i]
        reach = away * norms * (1 + 1e-9) + 1
        near = np.flatnonzero(counted & (score + reach >= low) & (score - reach <= high))
        exact = vectors[near] @ tree.vectors[i]
        yield i, near, exact
        if i in children:
            score = score.copy()
            score[near], away[near] = exact, 0
            waiting += [(c, score, away) for c in children[i]]


def scan(rows: DataFrame, trees: list[Tree], search: Callable, schema: str) -> DataFrame:
    """Runs ``search(tree, state, ids, labels, vectors)`` over all rows; afterwards a task returns what the states hold."""
    shared, names = rows.sparkSession.sparkContext.broadcast(trees), [f.split()[0] for f in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        states: list[dict] = [{} for _ in trees]
        size = trees[0].vectors.shape[1]
        for batch in batches:
            step = max(1, CHUNK // max(1, size))
            for part in (batch.slice(at, step) for at in range(0, batch.num_rows, step)):
                vectors, usable = whole_vectors(part.column("vector"), size)
                ids, labels = (part.column(c).to_numpy(zero_copy_only=False)[usable] for c in ("id", "label"))
                for tree, state in zip(trees, states, strict=True):
                    search(tree, state, ids, labels, vectors[usable])
        found = [(int(tree.ids[i]), place, int(-s), int(r)) for tree, state in zip(trees, states, strict=True) for (i, place), best in state.items() for s, r in best]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found, strict=True) if found else [[]] * 4)], names)

    return rows.mapInArrow(run, schema)


def best(found: DataFrame, keys: list[str], score: str, id: str, n: int) -> DataFrame:
    """The ``n`` rows of every key with the highest score, ties by smaller id, numbered from 1 in ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def positives_search(n: int) -> Callable:
    """Keeps the ``n`` best rows with an anchor's own label."""

    def search(tree: Tree, state: dict, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        def wanted(i: int) -> tuple:
            top = state.get((i, 0), [])
            return -top[-1][0] if len(top) == n else -np.inf, np.inf, (labels == tree.labels[i]) & (ids != tree.ids[i])

        for i, near, exact in near_scores(tree, vectors, wanted):
            order = np.lexsort((ids[near], -exact))[:n]
            state[i, 0] = sorted([*state.get((i, 0), []), *zip((-exact[order]).tolist(), ids[near][order].tolist(), strict=True)])[:n]

    return search


def negatives_search(positives: dict[int, list[int]], n: int, percent: int) -> Callable:
    """Keeps, for every positive of an anchor, the ``n`` best rows of other labels between ``percent`` of its score and its score."""

    def search(tree: Tree, state: dict, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        tops = [[s for s in positives.get(int(a), []) if s >= 0] for a in tree.ids]

        def least(i: int, s: int) -> float:
            top = state.get((i, s), [])
            return max(percent * s / 100, -top[-1][0] if len(top) == n else -np.inf)

        def wanted(i: int) -> tuple:
            low, high = min((least(i, s) for s in tops[i]), default=np.inf), max(tops[i], default=-np.inf)
            return low - 1, high, (labels != tree.labels[i]) & (ids != tree.ids[i])

        for i, near, exact in near_scores(tree, vectors, wanted):
            inside = exact <= max(tops[i], default=-np.inf)
            near, exact = near[inside], exact[inside]
            order = np.lexsort((ids[near], -exact))
            scores, rows = exact[order], ids[near][order]
            for s in set(tops[i]):
                at = int(np.searchsorted(-scores, -s))
                new = [(-x, r) for x, r in zip(scores[at : at + n].tolist(), rows[at : at + n].tolist(), strict=True) if 100 * x >= percent * s]
                if new:
                    state[i, s] = sorted([*state.get((i, s), []), *new])[:n]

    return search


def mine_negatives(
    df: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label",
    every: int = 100, positives: int = 5, negatives: int = 5, percent: int = 80,
) -> DataFrame:
    """The hardest negatives of every anchor and positive: ``anchor_id, positive_id, rank, negative_id`` and both scores.

    Anchors are the rows whose id is divisible by ``every``. The positives of an anchor are the ``positives`` best other rows
    with its label, by inner product. Its negatives for one of them are the ``negatives`` best rows with another label
    that score no more than the positive and at least ``percent`` hundredths of that; ties go to the smaller id.

    Rows without id or label, and vectors that are null or hold a null, an infinite or an undefined number, take no part.
    Where an id is repeated, each row can be found, but only the least of them (by label and vector) is an anchor. An anchor
    without positives, or a positive without negatives, gives no rows; an empty table gives an empty result. Scores are
    exact up to 2**53.
    """
    spark = df.sparkSession
    rows = df.select(F.col(id).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector")).dropna()
    anchors = rows.where(F.col("id") % every == 0).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    trees = stored(plant_trees(anchors).withColumn("tree", F.monotonically_increasing_id()), "anchor-trees")
    size, total = trees.agg(F.max("size"), F.sum(F.size("ids"))).first()
    path = scratch_path(spark, "hard-negatives")
    schema = "anchor_id long, positive_score long, negative_score long, negative_id long"
    passes = max(1, -(-(total or 0) * max(1, size or 0) * 8 // PASS_BYTES))
    for turn in range(passes):
        grown = [unpacked(r, size) for r in trees.where(F.pmod(F.xxhash64("tree"), F.lit(passes)) == turn).toLocalIterator()]
        if not grown:
            continue
        found = scan(rows, grown, positives_search(positives), "anchor_id long, place long, positive_score long, positive_id long")
        top = stored(best(found, ["anchor_id"], "positive_score", "positive_id", positives).drop("place", "rank"), "positives")
        scores: dict[int, list[int]] = {}
        for r in top.select("anchor_id", "positive_score").distinct().toLocalIterator():
            scores.setdefault(r[0], []).append(r[1])
        found = best(scan(rows, grown, negatives_search(scores, negatives, percent), schema), ["anchor_id", "positive_score"], "negative_score", "negative_id", negatives)
        found.join(top, ["anchor_id", "positive_score"]).write.mode("append").parquet(path)
    columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return spark.read.schema(columns).parquet(path) if total else spark.createDataFrame([], columns)


def unpacked(row: Any, size: int) -> Tree:
    """A stored tree as arrays, its vectors filled up to ``size`` numbers."""
    vectors = np.zeros((len(row["ids"]), size))
    vectors[:, : row["size"]] = np.frombuffer(row["vectors"]).reshape(len(row["ids"]), row["size"])
    return Tree(*(np.array(row[c]) for c in ("ids", "labels")), vectors, *(np.array(row[c]) for c in ("parent", "edge")))
