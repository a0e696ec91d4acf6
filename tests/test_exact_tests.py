"""Exact tests against the same sums in whole numbers."""

import random
from collections import defaultdict
from fractions import Fraction
from math import comb, factorial, lgamma

import pytest
from pyspark.sql import functions as F

from carrierscope.functions.exact_tests import benjamini_hochberg, fisher_exact, hardy_weinberg_exact, log_factorial
from carrierscope.operators.case_control import case_control_burden
from carrierscope.plans.cohort import JOIN_CARRIERS_SQL, case_control_burden as burden_query
from oracle import assert_close, data_dir, duck

NEAR = Fraction(10_000_001, 10_000_000)


def fisher(a, n, b, m):
    ways = {k: comb(n, k) * comb(m, a + b - k) for k in range(max(0, a + b - m), min(a + b, n) + 1)}
    return float(Fraction(sum(w for w in ways.values() if w <= ways[a] * NEAR), sum(ways.values())))


def hardy_weinberg(het, copies, n):
    minor = min(copies, 2 * n - copies)
    ways = {}
    for k in range(minor % 2, minor + 1, 2):
        rest = (minor - k) // 2
        ways[k] = Fraction(2**k * factorial(n), factorial(k) * factorial(rest) * factorial(n - k - rest))
    return float(sum(w for w in ways.values() if w <= ways[het] * NEAR) / sum(ways.values()))


def q_values(ps):
    rank = {p: sum(x <= p for x in ps) for p in ps}
    return [min(1.0, min(x * len(ps) / rank[x] for x in ps if x >= p)) for p in ps]


def test_log_factorial(spark):
    df = spark.range(200).union(spark.createDataFrame([(10**6,), (10**9,)], "id long"))
    for x in df.select("id", log_factorial(F.col("id")).alias("log")).collect():
        assert x.log == pytest.approx(lgamma(x.id + 1), rel=1e-13, abs=1e-13)


def test_fisher(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(n + 1), n, rng.randrange(m + 1), m) for n, m in ((rng.randrange(90), rng.randrange(300)) for _ in range(200))]
    rows += [(0, 0, 0, 0), (0, 5, 0, 5), (5, 5, 0, 5), (3, 10, 3, 10), (3, 10, 3, 10), (0, 0, 4, 9), (900, 1000, 10, 2000)]
    df = fisher_exact(spark.createDataFrame(rows, "a long, n long, b long, m long"), "a", "n", "b", "m")
    got = df.collect()
    assert len(got) == len(rows)
    for x in got:
        assert x.p_value == pytest.approx(fisher(x.a, x.n, x.b, x.m), rel=1e-9)


def test_p_value_stays_above_zero(spark):
    row = spark.createDataFrame([(20_000, 20_000, 0, 20_000)], "a long, n long, b long, m long")
    assert 0 < fisher_exact(row, "a", "n", "b", "m").first().p_value < 1e-300


def test_hardy_weinberg(spark):
    rng = random.Random(5)
    rows = [(0, 0, 0), (56, 78, 100)]
    for _ in range(200):
        counts = [rng.randrange(40) for _ in range(3)]
        rows.append((counts[1], counts[1] + 2 * counts[2], sum(counts)))
    for x in hardy_weinberg_exact(spark.createDataFrame(rows, "het long, copies long, n long"), "het", "copies", "n").collect():
        assert x.hwe_p == pytest.approx(hardy_weinberg(x.het, x.copies, x.n), rel=1e-9)


def test_benjamini_hochberg(spark):
    ps = [0.01, 0.02, 0.02, 0.03, 0.5, 0.9, 1.0, 1.0, 0.0001]
    got = benjamini_hochberg(spark.createDataFrame([(p,) for p in ps], "p_value double")).collect()
    assert sorted((x.p_value, round(x.q_value, 12)) for x in got) == sorted(zip(ps, (round(q, 12) for q in q_values(ps))))


def expected_burden(hits, roster):
    sizes = {c: len({s for s, of in roster if of == c}) for c in ("case", "control")}
    found = defaultdict(set)
    for cohort, symbol, sample in hits:
        if symbol is not None:
            found[symbol].add((cohort, sample))
    rows = []
    for symbol, pairs in found.items():
        a, b = (sum(c == cohort for c, _ in pairs) for cohort in ("case", "control"))
        n, m = sizes["case"], sizes["control"]
        odds = a * (m - b) / (b * (n - a)) if b * (n - a) else None
        rows.append([symbol, a, b, a / n if n else None, b / m if m else None, odds, fisher(a, n, b, m)])
    return {row[0]: (*row, q) for row, q in zip(rows, q_values([x[6] for x in rows]))}


def assert_burden(got, expected):
    rows = [tuple(x) for x in got.collect()]
    assert len(rows) == len(expected)
    for row in rows:
        assert_close(row, expected[row[0]])
        assert 0 < row[6] <= 1 and row[7] >= row[6]


def test_burden_of_made_up_cohorts(spark):
    hits = [("case", "A", f"s{i}") for i in range(9)] + [("control", "A", "c1"), ("case", "B", "s1"), ("case", "B", "s1"), ("control", "C", "c2"), ("case", None, "s3")]
    roster = [(f"s{i}", "case") for i in range(9)] + [(f"c{i}", "control") for i in range(14)] + [("s1", "case")]
    for some in (roster, [x for x in roster if x[1] == "case"]):
        kept = [x for x in hits if (x[2], x[0]) in some]
        got = case_control_burden(spark.createDataFrame(kept, "cohort string, symbol string, sample_id string"), spark.createDataFrame(some, "sample_id string, cohort string"))
        assert_burden(got, expected_burden(kept, some))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_burden_of_sample_tables(spark, folder):
    root = data_dir(folder)
    hits = duck(root, f"select distinct cohort, symbol, sample_id from ({JOIN_CARRIERS_SQL}) h where symbol is not null")
    roster = duck(root, "select distinct sample_id, cohort from sample_roster")
    expected = expected_burden(hits.itertuples(index=False, name=None), list(roster.itertuples(index=False, name=None)))
    assert_burden(burden_query(spark, root), expected)
