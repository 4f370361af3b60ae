"""Exact search and hard negatives against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sweepstats.llm.cover_tree import CoverTree, top_matches
from sweepstats.llm.queries import best_matches
from sweepstats.llm.threshold_lists import SortedLists, hard_negatives

VECTORS = "vec_id long, embedding array<float>, label int, row string, cell int, score double"


def _rows(count, seed=1):
    """Made-up vectors around six centres, with copies and repeated ids."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 8))
    return [(i % (count - 10), (centres[i % 6] + rng.normal(size=8) * 0.05 * (i % 3)).round(3).tolist(), i % 4, "x", 1, 0.0)
            for i in range(count)]


def _odd_rows():
    return [(1000, None, 1, None, None, None), (1005, [], 1, None, None, None), (1010, [None] + [1.0] * 7, 1, "", 0, None),
            (1015, [float("nan")] * 8, 2, "", 0, None), (1020, [float("inf")] + [0.0] * 7, 2, "", 0, None),
            (None, [1.0] * 8, 1, "", 0, None), (1025, [3e38] * 8, 1, "", 0, None), (1030, [0.0] * 8, 3, "", 0, None),
            (1035, [5000.0] * 8, 0, "", 0, None), (1040, [0.5, -2.0], 0, "", 0, None)]


def _ranked(df):
    """For each row that takes part: (vec_id, label, others as (-score, vec_id, label) in order)."""
    known = []
    for row in df.collect():
        vector = row["embedding"]
        if row["vec_id"] is None or not vector or None in vector or not np.isfinite(vector).all() or max(vector) > 1e30:
            continue
        whole = np.zeros(8, dtype=object)
        whole[:len(vector)] = [int(x) for x in np.floor(np.array(vector, dtype=np.float64) * 256)]
        known.append((row["vec_id"], row["label"], whole))
    for at, (vec_id, label, vector) in enumerate(known):
        yield vec_id, label, sorted((-int(vector @ other), i, m) for n, (i, m, other) in enumerate(known) if n != at)


@pytest.mark.parametrize(("cell_rows", "block_rows"), [(2048, 4096), (10, 7)])
def test_top_matches(spark, cell_rows, block_rows):
    vectors = spark.createDataFrame(_rows(300) + _odd_rows(), VECTORS)
    found = top_matches(vectors, F.col("vec_id") % 5 == 0, 5, cell_rows, block_rows).collect()
    wanted = [(vec_id, rank, other, -score) for vec_id, _, others in _ranked(vectors) if vec_id % 5 == 0
              for rank, (score, other, _) in enumerate(others[:5], 1)]
    assert sorted(map(tuple, found)) == sorted(wanted)


def test_best_matches_of_the_embeddings(spark, sf001):
    found = best_matches(spark, sf001)
    table = spark.read.parquet(f"{sf001}/embeddings.parquet")
    vectors = np.floor(np.array([r["embedding"] for r in table.orderBy("vec_id").collect()], dtype=np.float64) * 256)
    for row in found.where("rank = 1").collect():
        scores = vectors @ vectors[row["query_id"]]
        scores[row["query_id"]] = -np.inf
        assert (row["vec_id"], row["score"]) == (scores.argmax(), scores.max())
    assert found.count() == 5 * -(-len(vectors) // 50)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_few_vectors(spark, count):
    vectors = spark.createDataFrame([(i, [1.0, 2.0], 0) for i in range(count)], "vec_id long, embedding array<float>, label int")
    assert top_matches(vectors, F.lit(True)).count() == count * (count - 1)
    assert hard_negatives(vectors, F.lit(True)).collect() == []


def test_far_groups_are_never_compared():
    rng = np.random.default_rng(5)
    centres = np.repeat(np.eye(4) * 1000, 20, axis=0)
    tree = CoverTree.grow((centres + rng.normal(size=(80, 4))).round(), 4)
    assert len(tree.centres) == 4
    alive = tree.meeting(np.full(4, 5.0), np.full(4, 5.0), np.full(4, 900_000.0))
    assert (alive == np.eye(4, dtype=bool)).all()
    assert tree.meeting(np.full(4, 5.0), np.full(4, 5.0), np.full(4, -np.inf)).all()


def test_levels_are_nets():
    sample = np.random.default_rng(2).normal(size=(200, 3)) * 100
    tree = CoverTree.grow(sample, 50)
    for size in tree.sizes[1:]:
        net = tree.centres[:size]
        apart = np.linalg.norm(net[:, None] - net[None], axis=2)[np.triu_indices(size, 1)].min()
        away = np.linalg.norm(sample[:, None] - net[None], axis=2).min(axis=1).max()
        assert away <= apart or size == len(tree.centres)
    for level, up in enumerate(tree.parents[1:], 1):
        assert (up[:tree.sizes[level - 1]] == np.arange(tree.sizes[level - 1])).all()  # a centre is its own child


@pytest.mark.parametrize("block_rows", [8192, 40])
def test_hard_negatives(spark, block_rows):
    vectors = spark.createDataFrame(_rows(300) + _odd_rows() + [(7, [1.0] * 8, None, "", 0, 0.0)], VECTORS)
    found = hard_negatives(vectors, F.col("vec_id") % 5 == 0, block_rows=block_rows).collect()
    wanted = []
    for anchor, label, others in _ranked(vectors.where("label IS NOT NULL")):
        if anchor % 5 == 0:
            for score, positive, _ in [o for o in others if o[2] == label][:5]:
                within = [o for o in others if o[2] != label and 30 * -score <= 100 * -o[0] <= 90 * -score]
                wanted += [(anchor, positive, rank, o[1], -score, -o[0]) for rank, o in enumerate(within[:10], 1)]
    assert sorted(map(tuple, found)) == sorted(wanted)


def test_reading_stops_early(monkeypatch):
    """A vector far ahead of all others is found from the heads of the lists."""
    import pandas as pd

    from sweepstats.llm import threshold_lists
    rng = np.random.default_rng(4)
    vectors = rng.integers(-10, 10, size=(5000, 4)).astype(np.int32)
    vectors[1234] = 500
    lists = SortedLists(pd.DataFrame({"vec_id": range(5000), "row": range(5000), "label": 0,
                                      "payload": [v.tobytes() for v in vectors]}))
    scored = []
    inner = threshold_lists.inner_products
    monkeypatch.setattr(threshold_lists, "inner_products", lambda a, b: scored.append(len(b)) or inner(a, b))
    (rows, scores), = lists.best(np.array([3, 1, 2, 1]), np.ones(5000, dtype=bool), [(-10**9, 10**9)], 1)
    assert (rows.tolist(), scores.tolist()) == ([1234], [3500])
    assert sum(scored) < 300
