"""Mines hard negatives: rows that score close below an anchor's positives but have another label.

All rows are searched through a tree in the manner of GNAT. Each node has some split points, and every
row goes to the subtree of the nearest one (so hyperplanes halfway between the points part them).
For each split point, the node keeps the range of its distances to the rows of each sibling
subtree. A search asks for scores within a window, which is a ring of distances around the query.
With the distance from the query to a split point, the triangle inequality bounds the distances from
the query to a subtree's rows; a subtree whose bounds miss the ring has nothing to offer. Leaves that
remain are compared in full, so the results are exact.

The split points come from a bounded sample. It also gives every search a first k best scores, and
only better ones are looked for. Rows and searches meet in groups of bounded size, by leaf.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that split points are chosen from.
SAMPLE_ROWS = 4096
SPLIT_POINTS = 8
# Rows of a leaf, and searches, that one group compares; larger leaves are dealt to several groups.
GROUP_ROWS, GROUP_QUERIES = 8192, 32768
# Searches compared at a time within a group.
TOGETHER = 256
SCALE = 256
LIMIT = 2**31 - 1

ROWS = "vec_id long, label long, vector binary"
FOUND = "vec_id long, window long, mark long, found_id long, score long"
# Ranges of scores; number and mark come back with what is found.
WINDOWS = "array<struct<window: long, mark: long, low: double, high: double>>"


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(-1, size).astype(np.float64)


def _distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (x * x).sum(1)[:, None] + (points * points).sum(1) - 2 * x @ points.T
    return np.sqrt(np.maximum(squares, 0))


@dataclass
class Node:
    """Split points, and for each the subtree: another node, or ``-1 - leaf``."""

    points: np.ndarray
    below: list[int] = field(default_factory=list)
    near: np.ndarray | None = None  # least distance from a split point (row) to a subtree's rows (column)
    far: np.ndarray | None = None
    small: np.ndarray | None = None  # least and largest norm of a subtree's rows
    large: np.ndarray | None = None


class Tree:
    """Split points of all nodes; the first node is the root."""

    def __init__(self, sample: np.ndarray, leaf_rows: float):
        """``leaf_rows`` says how many rows of the sample a leaf may have."""
        self.nodes: list[Node] = []
        self.leaves = 0
        self._grow(sample, leaf_rows)

    def _grow(self, x: np.ndarray, leaf_rows: float) -> int:
        points = x[:1] if len(x) else np.zeros((1, x.shape[1]))
        if not self.nodes or (len(x) > leaf_rows and len(x) > 2 * SPLIT_POINTS):
            away = _distances(x, points)[:, 0]
            while len(points) < SPLIT_POINTS and away.max(initial=0) > 0:
                points = np.append(points, x[[away.argmax()]], axis=0)  # the row farthest from all so far
                away = np.minimum(away, _distances(x, points[-1:])[:, 0])
        if self.nodes and len(points) < 2:
            self.leaves += 1
            return -self.leaves
        at, node = len(self.nodes), Node(points)
        self.nodes.append(node)
        side = _distances(x, points).argmin(1)
        for j in range(len(points)):
            node.below.append(self._grow(x[side == j], leaf_rows))
        return at

    def descend(self, x: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Each node with the rows that reach it, their distances to its split points, and their subtrees."""
        waiting = [(0, np.arange(len(x)))]
        while waiting:
            at, rows = waiting.pop()
            node = self.nodes[at]
            distance = _distances(x[rows], node.points)
            side = distance.argmin(1)
            yield at, rows, distance, side
            waiting += [(below, rows[side == j]) for j, below in enumerate(node.below) if below >= 0 and (side == j).any()]

    def leaf(self, x: np.ndarray) -> np.ndarray:
        out = np.zeros(len(x), np.int64)
        for at, rows, _, side in self.descend(x):
            below = np.array(self.nodes[at].below)[side]
            out[rows[below < 0]] = -1 - below[below < 0]
        return out

    def possible(self, x: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether a leaf (column) may have rows that score from ``low`` to ``high`` with each row of ``x``."""
        out = np.zeros((len(x), self.leaves), bool)
        square = (x * x).sum(1)
        waiting = [(0, np.arange(len(x)))]
        while waiting:
            at, rows = waiting.pop()
            node = self.nodes[at]
            distance = _distances(x[rows], node.points)[:, :, None]
            least = np.maximum(distance - node.far, node.near - distance).max(1)
            most = (distance + node.far).min(1)
            # score = (|a|^2 + |b|^2 - distance^2) / 2
            inner = square[rows, None] + node.small**2 - 2 * high[rows, None]
            outer = square[rows, None] + node.large**2 - 2 * low[rows, None]
            slack = 1e-6 * (1 + square[rows, None] + node.large**2)  # of the distances' rounding
            open_ = (outer >= np.maximum(least, 0) ** 2 - slack) & (inner <= most**2 + slack) & np.isfinite(node.near).all(0)
            for j, below in enumerate(node.below):
                if below >= 0:
                    waiting.append((below, rows[open_[:, j]]))
                else:
                    out[rows[open_[:, j]], -1 - below] = True
        return out


@dataclass(frozen=True)
class Index:
    tree: Tree
    size: int  # components of a vector
    ids: np.ndarray  # of the sample, with its labels and vectors
    labels: np.ndarray
    sample: np.ndarray
    groups: np.ndarray  # that each leaf is dealt to
    query_groups: int


def _packer(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("embedding")
            length = np.diff(vectors.offsets.to_numpy())
            row = np.repeat(np.arange(len(length)), length)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
            x = np.zeros((len(length), size), "<i4")
            x[row, nth] = np.clip(np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE), -LIMIT, LIMIT)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array([v.tobytes() for v in x], pa.binary())], ["vec_id", "label", "vector"])

    return pack


def _ranges(tree, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Ranges of one task's rows: distances from each split point to each subtree, and norms."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[int, int], list] = {}
        for batch in batches:
            x = _matrix(batch.column("vector"), size)
            norm = np.sqrt((x * x).sum(1))
            for at, rows, distance, side in tree.value.descend(x):
                for j in np.unique(side):
                    own, lengths = distance[side == j], norm[rows[side == j]]
                    new = [own.min(0), own.max(0), lengths.min(), lengths.max(), len(own)]
                    old = found.get((at, int(j)), new)
                    found[at, int(j)] = [f(a, b) for f, a, b in zip((np.minimum, np.maximum, min, max), old, new, strict=False)] + [new[4] + (old[4] if old is not new else 0)]
        rows = [
            {"node": at, "side": j, "point": i, "near": near[i], "far": far[i], "small": small, "large": large, "n": n}
            for (at, j), (near, far, small, large, n) in found.items()
            for i in range(len(near))
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    return measure


def build_index(rows: DataFrame, size: int, n_rows: int, n_queries: int) -> Index:
    """The search tree of ``rows(vec_id, label, vector)``.

    Its split points are chosen from the ``SAMPLE_ROWS`` rows whose ids have the smallest hashes; the
    ranges cover all rows.
    """
    spark = rows.sparkSession
    sample = rows.orderBy(F.xxhash64("vec_id"), "vector", "label").limit(SAMPLE_ROWS).toArrow()
    ids, labels, x = _distinct(*_columns(sample, size))
    tree = Tree(x, GROUP_ROWS * len(x) / max(n_rows, 1))
    ranges = rows.mapInArrow(_ranges(spark.sparkContext.broadcast(tree), size), "node long, side long, point long, near double, far double, small double, large double, n long")
    merged = ranges.groupBy("node", "side", "point").agg(
        F.min("near").alias("near"), F.max("far").alias("far"), F.min("small").alias("small"), F.max("large").alias("large"), F.sum("n").alias("n")
    )
    for node in tree.nodes:
        k = len(node.points)
        node.near, node.far = np.full((k, k), np.inf), np.zeros((k, k))
        node.small, node.large = np.zeros(k), np.zeros(k)
    groups = np.ones(tree.leaves, np.int64)
    for r in merged.collect():  # a few rows for each node; the sample bounds their number
        node = tree.nodes[r.node]
        node.near[r.point, r.side], node.far[r.point, r.side] = r.near, r.far
        node.small[r.side], node.large[r.side] = r.small, r.large
        if node.below[r.side] < 0:
            groups[-1 - node.below[r.side]] = -(-r.n // GROUP_ROWS)
    return Index(tree, size, ids, labels, x, groups, -(-n_queries // GROUP_QUERIES))


def _best(score: np.ndarray, able: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest able scores of each row; of equal ones, the first columns."""
    n = score.shape[1]
    key = np.where(able, score.astype(np.int64) * n - np.arange(n), np.iinfo(np.int64).min)
    at = np.argpartition(key, n - k, axis=1)[:, -k:] if k < n else np.broadcast_to(np.arange(n), key.shape)
    row = np.repeat(np.arange(len(key)), at.shape[1])
    column = at.ravel()
    held = able[row, column]
    return row[held], column[held]


def _matching(ids: np.ndarray, labels: np.ndarray, other_ids: np.ndarray, other_labels: np.ndarray, same: bool) -> np.ndarray:
    return ((labels[:, None] == other_labels) == same) & (ids[:, None] != other_ids)


def _columns(table: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return table.column("vec_id").to_numpy(), table.column("label").to_numpy(), _matrix(table.column("vector"), size)


def _distinct(ids: np.ndarray, labels: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows by id, repeated ones once."""
    order = np.lexsort((*x.T, labels, ids))
    ids, labels, x = ids[order], labels[order], x[order]
    new = np.append(True, (ids[1:] != ids[:-1]) | (labels[1:] != labels[:-1]) | (x[1:] != x[:-1]).any(1))[: len(ids)]
    return ids[new], labels[new], x[new]


def _router(index, same: bool, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Send every search to the groups of rows that may answer it."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value
        for batch in batches:
            ids, labels, x = _columns(pa.Table.from_batches([batch]), known.size)
            windows = batch.column("windows").to_pylist()
            score, fits = x @ known.sample.T, _matching(ids, labels, known.ids, known.labels, same)
            reach = np.zeros((len(x), known.tree.leaves), bool)
            for nth in range(max(map(len, windows), default=0)):
                has = np.array([i for i, w in enumerate(windows) if nth < len(w)])
                low, high = (np.array([windows[i][nth][c] for i in has]) for c in ("low", "high"))
                if score.shape[1] >= k:  # the sample's own k best rule out anything lower
                    inside = np.where(fits[has] & (score[has] >= low[:, None]) & (score[has] <= high[:, None]), score[has], -np.inf)
                    low = np.maximum(low, np.partition(inside, -k, axis=1)[:, -k])
                for i, least in zip(has, low, strict=True):
                    windows[i][nth]["low"] = float(least)
                reach[has] |= known.tree.possible(x[has], low, high)
            row, leaf = np.nonzero(reach)
            copies = known.groups[leaf]
            row, leaf, part = np.repeat(row, copies), np.repeat(leaf, copies), np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
            sent = pa.table([pa.array(leaf), pa.array(part)], ["leaf", "part"])
            batch = batch.set_column(batch.schema.get_field_index("windows"), "windows", pa.array(windows, batch.column("windows").type))
            for name in batch.schema.names:
                sent = sent.append_column(name, batch.column(name).take(pa.array(row)))
            yield from sent.to_batches()

    return route


def _assigner(index) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value
        for batch in batches:
            leaf = known.tree.leaf(_matrix(batch.column("vector"), known.size))
            yield batch.append_column("leaf", pa.array(leaf)).append_column("groups", pa.array(known.groups[leaf]))

    return assign


def _comparer(size: int, same: bool, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def compare(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = [np.zeros((5, 0), np.int64)]
        if len(rows) and len(queries):
            ids, labels, x = _distinct(*_columns(rows, size))
            for begin in range(0, len(queries), TOGETHER):
                part = queries.slice(begin, TOGETHER)
                own_ids, own_labels, own = _columns(part, size)
                windows = part.column("windows").to_pylist()
                score, fits = own @ x.T, _matching(own_ids, own_labels, ids, labels, same)
                for nth in range(max(map(len, windows))):
                    has = np.array([i for i, w in enumerate(windows) if nth < len(w)])
                    window, mark, low, high = (np.array([windows[i][nth][c] for i in has]) for c in ("window", "mark", "low", "high"))
                    able = fits[has] & (score[has] >= low[:, None]) & (score[has] <= high[:, None])
                    row, column = _best(score[has], able, k)
                    found.append(np.stack([own_ids[has][row], window[row], mark[row], ids[column], score[has[row], column].astype(np.int64)]))
        return pa.table(list(np.concatenate(found, axis=1)), ["vec_id", "window", "mark", "found_id", "score"])

    return compare


def search(rows: DataFrame, queries: DataFrame, index: Index, same_label: bool, k: int) -> DataFrame:
    """The ``k`` highest-scoring rows for each window of each query.

    ``queries`` has ``windows`` beside the columns of ``rows``: numbered ranges of scores. Only rows
    with the query's label count, or only others; never those with its id.
    """
    shared = rows.sparkSession.sparkContext.broadcast(index)
    query_group = F.pmod(F.xxhash64("vec_id"), F.lit(max(index.query_groups, 1)))
    routed = queries.mapInArrow(_router(shared, same_label, k), f"leaf long, part long, {ROWS}, windows {WINDOWS}")
    # Every group of rows meets every group of queries, so neither side of a group grows with the input.
    placed = rows.mapInArrow(_assigner(shared), f"{ROWS}, leaf long, groups long").select(
        "leaf", F.pmod(F.xxhash64("vec_id"), "groups").alias("part"), "vec_id", "label", "vector",
        F.explode(F.expr(f"sequence(0L, {max(index.query_groups, 1) - 1}L)")).alias("query_group"),
    )
    keys = ["leaf", "part", "query_group"]
    found = placed.groupBy(*keys).cogroup(routed.withColumn("query_group", query_group).groupBy(*keys)).applyInArrow(_comparer(index.size, same_label, k), FOUND)
    best = Window.partitionBy("vec_id", "window").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 10, least: int = 30, most: int = 90
) -> DataFrame:
    """Hard negatives for the anchors among ``rows(vec_id, embedding, label)``.

    A vector's components are scaled by 256 and rounded down, and a score is the inner product of two
    vectors. An anchor's positives are its ``n_positives`` highest-scoring other rows of the same
    label. For each of them, the ``n_negatives`` highest-scoring rows of other labels are returned whose
    score is from ``least`` to ``most`` percent of the positive's; equal scores go by ``vec_id``.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows without an id, a label or a vector, or with a null or non-finite component, take no part. A
    shorter vector counts as filled up with zeros. Repeated rows count once; of an anchor's rows that
    differ, the one with the smallest label and vector asks. Scores are exact up to 2^48 in size.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"), is_anchor.alias("_anchor"))
    known = known.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    size, n_rows, n_anchors = known.agg(F.coalesce(F.max(F.size("embedding")), F.lit(0)), F.count("*"), F.count_if("_anchor")).first()
    size = max(size, 1)
    packed = known.select("vec_id", "label", "embedding").mapInArrow(_packer(size), ROWS)
    anchors = known.where("_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("first")).select("vec_id", "first.*")
    anchors = anchors.mapInArrow(_packer(size), ROWS)
    index = build_index(packed, size, n_rows, n_anchors)

    def window(number: Column, mark: Column, low: Column, high: Column) -> Column:
        return F.struct(number.alias("window"), mark.alias("mark"), low.cast("double").alias("low"), high.cast("double").alias("high"))

    everything = F.array(window(F.lit(0), F.lit(0), F.lit("-Infinity"), F.lit("Infinity"))).cast(WINDOWS)
    positives = search(packed, anchors.withColumn("windows", everything), index, True, n_positives)
    score = F.col("score")
    wanted = window(F.col("found_id"), score, F.ceil(score * least / 100), F.floor(score * most / 100))
    wanted = positives.groupBy("vec_id").agg(F.sort_array(F.collect_list(wanted)).cast(WINDOWS).alias("windows"))
    negatives = search(packed, anchors.join(wanted, "vec_id"), index, False, n_negatives)
    return negatives.select(
        F.col("vec_id").alias("anchor_id"),
        F.col("window").alias("positive_id"),
        "rank",
        F.col("found_id").alias("negative_id"),
        F.col("mark").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
