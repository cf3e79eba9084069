"""Hard negatives against a search of all pairs, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import hard_negatives


def by_all_pairs(rows, positives=5, negatives=5):
    """``rows`` are (id, label, vector, anchor) tuples of whole numbers."""
    found = set()
    for own, label, vector, anchor in rows:
        if anchor:
            scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v, _ in rows if i != own)
            for best, positive, _ in [s for s in scored if s[2] == label][:positives]:
                close = [s for s in scored if s[2] != label and 80 * -best <= 100 * -s[0] <= 100 * -best]
                for rank, (score, negative, _) in enumerate(close[:negatives], 1):
                    found.add((own, positive, rank, negative, -best, -score))
    return found


@pytest.fixture()
def small_trees(monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 16)


def test_equals_all_pairs(spark, small_trees):
    draw = np.random.default_rng(5)
    middles = draw.normal(0, 60, (6, 8))
    vectors = np.floor(middles[draw.integers(0, 6, 400)] + draw.normal(0, 20, (400, 8)))
    vectors[300:320] = vectors[300]  # repeated vectors tie
    vectors[320:325] = 0
    labels = np.where(draw.random(400) < 0.4, 0, draw.integers(0, 4, 400))
    rows = [(i, int(labels[i]), vectors[i].tolist(), i % 20 == 0) for i in range(400)]
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<double>, anchor boolean")
    repeated = table.union(table.limit(30)).withColumn("score", F.lit("a clashing name"))
    got = [tuple(row) for row in hard_negatives.mine(repeated).collect()]
    assert len(got) == len(set(got))
    assert set(got) == by_all_pairs(rows)


def test_odd_rows_take_no_part(spark):
    rows = [
        (0, 1, [1.0, 0.5], True),
        (1, 1, [1.0, 0.0], False),
        (2, 2, [0.9, 0.0], False),
        (3, None, [1.0, 0.0], False),
        (4, 2, None, False),
        (5, 2, [None, 1.0], False),
        (6, 2, [float("nan"), 1.0], False),
        (7, 2, [float("inf"), 1.0], True),
    ]
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<float>, anchor boolean")
    whole = table.withColumn("vector", hard_negatives.whole_numbers(F.col("vector")))
    assert [tuple(r) for r in hard_negatives.mine(whole).collect()] == [(0, 1, 1, 2, 65536, 230 * 256)]
    assert hard_negatives.mine(whole.limit(0)).collect() == []


def test_tree_bounds_hold():
    points = np.floor(np.random.default_rng(2).normal(0, 50, (3000, 5)))
    tree = hard_negatives.cover_tree(points)
    assert sorted(tree["order"]) == list(range(3000))
    anchor = np.array([30.0, -80, 5, 0, 12])
    products, reach = points @ anchor, np.sqrt(anchor @ anchor)
    for centre, radius, start, end in zip(tree["centre"], tree["radius"], tree["start"], tree["end"]):
        inside = products[tree["order"][start:end]]
        assert (np.abs(inside - products[centre]) <= reach * radius).all()
