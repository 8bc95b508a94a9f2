import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from unitwise.llm import hard_negatives
from unitwise.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def brute_force(rows, is_anchor, n_positives=5, n_negatives=10):
    known = {}
    for vec_id, vector, label, _ in rows:
        if None not in (vec_id, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            known[vec_id] = np.floor(256 * np.array(vector, np.float32).astype(float)).astype(int), label
    out = set()
    for anchor, (a, label) in known.items():
        if not is_anchor(anchor):
            continue
        scores = sorted((-int(a @ x), vec_id, other == label) for vec_id, (x, other) in known.items() if vec_id != anchor)
        for positive, positive_id, _ in [s for s in scores if s[2]][:n_positives]:
            inside = [s for s in scores if not s[2] and 30 * -positive <= 100 * -s[0] <= 90 * -positive]
            out |= {(anchor, positive_id, rank, vec_id, -positive, -score) for rank, (score, vec_id, _) in enumerate(inside[:n_negatives], 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    """Clusters, one vector that a third of the rows have, and rows that can't take part."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 6))
    vectors = centres[rng.integers(0, 12, 900)] + rng.normal(scale=0.3, size=(900, 6))
    vectors[::3] = vectors[0]
    out = [(k, [float(x) for x in v], int(rng.integers(0, 4)), "own") for k, v in enumerate(vectors.astype(np.float32))]
    out += [(1000, None, 1, "own"), (1001, [0.5] * 6, None, "own"), (1002, [0.5, None, 0.1, 0.1, 0.1, 0.1], 1, "own")]
    out += [(1010, [math.nan] * 6, 1, "own"), (1020, [math.inf] * 6, 1, "own"), (1030, [0.0] * 6, 1, "own"), (None, [1.0] * 6, 1, "own")]
    return out


def found(spark, rows, is_anchor):
    frame = spark.createDataFrame(rows, SCHEMA).repartition(4)
    return [tuple(r) for r in mine_hard_negatives(frame, is_anchor).collect()]


def test_equals_comparing_everything(spark, rows):
    got = found(spark, rows, F.col("vec_id") % 10 == 0)
    assert len(got) == len(set(got))
    assert set(got) == brute_force(rows, lambda k: k % 10 == 0)


def test_large_leaves_and_many_anchors_are_split(spark, rows, monkeypatch):
    for name, value in {"GROUP_ROWS": 40, "GROUP_QUERIES": 16, "TOGETHER": 5, "SAMPLE_ROWS": 200}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    assert set(found(spark, rows, F.col("vec_id") % 10 == 0)) == brute_force(rows, lambda k: k % 10 == 0)


def test_far_subtrees_are_left_out():
    """Scores that only one cluster can reach leave its own leaves and no others."""
    rng = np.random.default_rng(4)
    x = np.round(np.repeat(np.eye(8) * 1000, 50, axis=0) + rng.normal(scale=5, size=(400, 8)))
    tree = hard_negatives.Tree(x, 60)
    for node in tree.nodes:
        k = len(node.points)
        node.near, node.far, node.small, node.large = np.full((k, k), np.inf), np.zeros((k, k)), np.zeros(k), np.zeros(k)
    for at, reached, distance, side in tree.descend(x):
        for j in np.unique(side):
            node, norm = tree.nodes[at], np.linalg.norm(x[reached[side == j]], axis=1)
            node.near[:, j], node.far[:, j] = distance[side == j].min(0), distance[side == j].max(0)
            node.small[j], node.large[j] = norm.min(), norm.max()
    query = x[:1]
    possible = tree.possible(query, np.array([900_000.0]), np.array([np.inf]))[0]
    assert set(tree.leaf(x[x @ query[0] >= 900_000])) <= set(np.flatnonzero(possible))
    assert possible.sum() == 1 < tree.leaves


def test_repeated_rows_count_once_and_short_vectors_are_filled_up(spark):
    rows = [(1, [1.0, 0.0], 0, ""), (2, [1.0], 0, ""), (3, [0.5, 0.1], 1, ""), (3, [0.5, 0.1], 1, ""), (4, [], 1, "")]
    assert found(spark, rows + rows[:1], F.col("vec_id") == 1) == [(1, 2, 1, 3, 65536, 32768)]


def test_empty_table_and_no_anchor(spark, rows):
    assert found(spark, [], F.col("vec_id") == 1) == []
    assert found(spark, rows, F.col("vec_id") < 0) == []
