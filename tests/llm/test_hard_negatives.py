"""Hard negatives against a plain search over all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from carrierscope.llm import hard_negatives
from carrierscope.llm.hard_negatives import mine_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, part string, block int"


def expected(rows, is_anchor, positives=5, negatives=3):
    """Every anchor against every row, with integers."""
    usable = {}
    for row in rows:
        name, vector, label = row[:3]
        if None in (name, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        whole = (label, [math.floor(256 * x) for x in vector])
        usable[name] = min(usable.get(name, whole), whole)
    out = []
    for anchor in filter(is_anchor, usable):
        label, vector = usable[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, l) for i, (l, v) in usable.items() if i != anchor)
        for minus, positive, _ in [x for x in scored if x[2] == label][:positives]:
            near = [x for x in scored if x[2] != label and 50 * -minus <= 100 * -x[0] <= 95 * -minus][:negatives]
            out += [(anchor, positive, n + 1, x[1], -minus, -x[0]) for n, x in enumerate(near)]
    return sorted(out)


def vectors(count, seed, width=6):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(4)]
    rows = []
    for i in range(count):
        centre = rng.choice(centres)
        rows.append((i, [c / 4 + rng.gauss(0, 0.1) for c in centre], rng.randrange(3), "x", "y", 1))
    return rows


@pytest.mark.parametrize("small_blocks", [False, True])
def test_equals_search_over_all_pairs(spark, monkeypatch, small_blocks):
    if small_blocks:
        for name, value in dict(ANCHOR_BLOCK=20, ROW_BLOCK=30, CLUSTER=4, WALKERS=3, FIRST_STEP=2, LAST_STEP=8).items():
            monkeypatch.setattr(hard_negatives, name, value)
    rows = vectors(400, 1)
    rows += [(1000 + i, rows[7][1], i % 3, "x", "y", 1) for i in range(120)]  # copies of one vector, all tied
    got = mine_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == expected(rows, lambda i: i % 10 == 0)


def test_odd_rows(spark):
    rows = vectors(60, 2)
    rows += [
        (100, None, 1, "x", "y", 1),
        (110, [0.5, None], 1, "x", "y", 1),
        (120, [float("nan"), 0.5], 1, "x", "y", 1),
        (130, [float("inf"), 0.5], 1, "x", "y", 1),
        (140, [0.5, 0.5], None, "x", "y", 1),
        (None, [0.5, 0.5], 1, "x", "y", 1),
        (150, [], 1, "x", "y", 1),
        (160, [0.0] * 6, 2, "x", "y", 1),
        (170, [0.5, 0.25], 2, "x", "y", 1),
        rows[10],
        (20, rows[3][1], 2, "x", "y", 1),
    ]
    got = mine_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == expected(rows, lambda i: i % 10 == 0)


def test_too_few_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mine_negatives(none, F.lit(True)).collect() == []
    one = spark.createDataFrame([(0, [1.0], 1, "x", "y", 1)], SCHEMA)
    assert mine_negatives(one, F.lit(True)).collect() == []


def test_list_ends_before_hopeless_rows():
    """Rows that point away from a cluster are never read."""
    import numpy as np

    members = np.array([[100.0, 1.0], [100.0, -1.0]])
    rows = np.array([[50.0, 0.0]] * 200 + [[-50.0, 0.0]] * 5000)
    shared = hard_negatives.SharedList(members, rows, np.arange(len(rows)))
    read = []
    shared.rows = type("Rows", (), {"__getitem__": lambda self, part: read.append(part) or np.array([[50.0, 0.0]] * 256)})()
    shared.walk(members, np.array([-1, -2]), np.array([0, 1]), np.array([-(2**62)] * 2), np.array([2**62] * 2), 3)
    assert [x.start for x in read] == [0]
