"""Hard negatives against brute force, on small vectors made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytally.llm import hard_negatives

SCHEMA = "vec_id long, vector array<long>, label int, id string, rank int"


def _expected(rows, every, positives, negatives, low, high):
    rows = [r for r in rows if r[0] is not None and r[2] is not None and r[1] is not None and None not in r[1]]
    out = []

    def ranked(own, of):
        scored = [(sum(a * b for a, b in zip(own, r[1])), r[0]) for r in of]
        return sorted(scored, key=lambda x: (-x[0], x[1]))

    for vec_id, own, label, *_ in rows:
        if vec_id % every:
            continue
        for good, positive in ranked(own, [r for r in rows if r[2] == label and r[0] != vec_id])[:positives]:
            hard = [x for x in ranked(own, [r for r in rows if r[2] != label]) if low * good <= 100 * x[0] <= high * good]
            out += [(vec_id, positive, i, n, good, bad) for i, (bad, n) in enumerate(hard[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("block,spread", [(20_000, 40), (37, 3), (50, 0)])
def test_mined_negatives_equal_brute_force(spark, monkeypatch, block, spread):
    """Several blocks are searched and merged; a small spread makes ties and zero vectors."""
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    rng = random.Random(block)
    rows = [(i, [rng.randint(-spread, spread) for _ in range(6)], rng.randrange(3), "x", 1) for i in range(200)]
    rows += [(500, None, 1, "x", 1), (505, [1, None, 2], 1, "x", 1), (510, [1] * 6, None, "x", 1), (None, [1] * 6, 1, "x", 1), (515, [2, 3], 2, "x", 1)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = hard_negatives.mine(table, F.col("vec_id") % 5 == 0, positives=3, negatives=4)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == _expected([(i, v and v + [0] * (6 - len(v)), *r) for i, v, *r in rows], 5, 3, 4, 30, 90)


def test_few_or_no_rows(spark):
    table = spark.createDataFrame([(0, [3], 1, "x", 1), (0, [3], 1, "x", 1), (1, [2], 1, "x", 1), (2, [1], 2, "x", 1)], SCHEMA)
    anchors = F.col("vec_id") == 0
    assert [tuple(r) for r in hard_negatives.mine(table, anchors).collect()] == [(0, 1, 1, 2, 6, 3)]
    assert hard_negatives.mine(table.limit(0), anchors).count() == 0


def test_search_stops_before_the_end_of_its_lists():
    """With one strong row per coordinate, the first step of a search already settles it."""
    size = 4000
    vectors = np.random.default_rng(1).integers(-3, 4, (size, 3))
    vectors[7] = [50, 50, -50]
    lists = hard_negatives.SortedLists(np.arange(size), np.zeros(size, int), vectors)
    anchor, read = np.array([2, 1, -1]), []
    walk = lists.walk
    lists.walk = lambda a: (read.append(len(x[0])) or x for x in walk(a))
    assert lists.best(anchor, np.ones(size, bool), [None], 1) == [[(7, 200)]] and sum(read) < 100
