"""Homozygosity along the genome and families against plain Python, position by position."""

import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from carrierscope.operators import shared_genome
from carrierscope.plans import segments
from oracle import data_dir

SEGMENTS = "kind string, id1 string, id2 string, chrom string, start long, end long"
TARGETS = "chrom string, start long, end long, label string"


def expected_map(runs, roster, targets):
    """Numbers between all neighbouring borders, joined where they stay the same."""
    members = {cohort: {s for s, c in roster if c == cohort} for cohort in ("case", "control")}
    spans = defaultdict(list)
    for kind, sample, _, chrom, start, end in runs:
        if kind == "hbd" and end >= start:
            spans[chrom.removeprefix("chr")].append((start, end + 1, sample))
    out = []
    for chrom, rows in spans.items():
        borders = sorted({x for a, b, _ in rows for x in (a, b)})
        joined = []
        for a, b in zip(borders, borders[1:]):
            there = {s for x, y, s in rows if x <= a < y}
            n = tuple(len(there & members[c]) for c in ("case", "control"))
            if joined and joined[-1][2] == n:
                joined[-1][1] = b
            else:
                joined.append([a, b, n])
        for a, b, n in joined:
            if any(n):
                genes = {g for c, x, y, g in targets if c.removeprefix("chr") == chrom and y > x and x + 1 < b and y >= a and g}
                shares = [k / len(members[c]) if members[c] else None for k, c in zip(n, ("case", "control"))]
                out.append((chrom, a, b - 1, *n, *shares, sorted(genes)))
    return sorted(out)


def expected_families(rows, roster, min_bases):
    """Shared positions merged pair by pair, then families by walking from relative to relative."""
    shared = defaultdict(list)
    for kind, a, b, chrom, start, end in rows:
        if kind == "ibd" and a != b and end > start:
            shared[min(a, b), max(a, b)].append((chrom.removeprefix("chr"), start, end))
    near = defaultdict(set)
    for (a, b), parts in shared.items():
        total, reached = 0, (None, 0)
        for chrom, start, end in sorted(parts):
            start = max(start, reached[1]) if chrom == reached[0] else start
            total += max(end - start, 0)
            reached = (chrom, max(end, start))
        if total >= min_bases:
            near[a].add(b)
            near[b].add(a)
    out = []
    for sample in {s for s, _ in roster} | {s for pair in shared for s in pair}:
        family, todo = {sample}, [sample]
        while todo:
            new = near[todo.pop()] - family
            family |= new
            todo += new
        cohorts = {c for s, c in roster if s in family}
        out.append((sample, min(family), len(family), len(near[sample]), {"case", "control"} <= cohorts))
    return sorted(out)


def rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("block", [16, 1 << 20])
def test_random_runs(spark, monkeypatch, block):
    """Made-up runs that overlap, touch, repeat and belong to samples of no or both cohorts."""
    monkeypatch.setattr(shared_genome, "BLOCK", block)
    rng = random.Random(block)
    runs = []
    for _ in range(60):
        start = rng.randrange(0, 200)
        runs.append((rng.choice(["hbd"] * 4 + ["ibd"]), rng.choice("ABCDEF"), "Z", rng.choice(["1", "chr1", "2"]), start, start + rng.randrange(-2, 40)))
    runs += runs[:9] + [("hbd", "A", "A", "3", 5, 9), ("hbd", "A", "A", "3", 10, 12), ("hbd", "E", "E", "4", 1, 9)]
    roster = [("A", "case"), ("A", "case"), ("B", "case"), ("C", "control"), ("D", "control"), ("D", "case"), ("G", "case")]
    targets = [(rng.choice(["1", "chr2", "3"]), a, a + rng.randrange(0, 30), rng.choice("xyz")) for a in range(0, 240, 7)]
    frames = [
        spark.createDataFrame(runs, SEGMENTS),
        spark.createDataFrame(roster, "sample_id string, cohort string"),
        spark.createDataFrame(targets, TARGETS),
    ]
    assert rows(shared_genome.homozygosity_map(*frames)) == expected_map(runs, roster, targets)
    cases = [x for x in roster if x[1] == "case"]
    frames[1] = spark.createDataFrame(cases, "sample_id string, cohort string")
    assert rows(shared_genome.homozygosity_map(*frames)) == expected_map(runs, cases, targets)


def test_random_families(spark):
    """Made-up segments: a long chain, a star, repeats, reversed pairs and overlaps just below the limit."""
    rng = random.Random(3)
    shared = [("ibd", f"c{i:02}", f"c{i + 1:02}", "1", 0, 100) for i in range(40)]
    shared += [("ibd", f"s{i}", "hub", "chr2", 50, 150) for i in range(6)]
    shared += [("ibd", "p", "q", "1", 0, 60), ("ibd", "q", "p", "chr1", 20, 99), ("ibd", "p", "q", "1", 0, 60)]
    shared += [("ibd", "r", "t", "1", 0, 60), ("ibd", "t", "r", "2", 0, 40), ("hbd", "r", "p", "1", 0, 900), ("ibd", "u", "u", "1", 0, 900)]
    for _ in range(60):
        start = rng.randrange(100)
        shared.append(("ibd", f"x{rng.randrange(12)}", f"x{rng.randrange(12)}", rng.choice("12"), start, start + rng.randrange(70)))
    roster = [("c07", "case"), ("c31", "control"), ("hub", "case"), ("alone", "control"), ("p", "case"), ("p", "control")]
    got = shared_genome.related_samples(
        spark.createDataFrame(shared, SEGMENTS), spark.createDataFrame(roster, "sample_id string, cohort string"), 100
    )
    assert rows(got) == expected_families(shared, roster, 100)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sample_tables(spark, folder):
    root = data_dir(folder)
    table = lambda name, *columns: [tuple(x[c] for c in columns) for x in pq.read_table(f"{root}/{name}.parquet").to_pylist()]
    runs = table("hap_segments", "kind", "id1", "id2", "chrom", "start", "end")
    roster = table("sample_roster", "sample_id", "cohort")
    targets = [x[1:] for x in table("region_lists", "list_name", "chrom", "start", "end", "label") if x[0] == "exome_targets"]
    found = rows(segments.homozygosity_map(spark, root))
    assert found == expected_map(runs, roster, targets)
    assert any(x[-1] for x in found)
    families = rows(segments.related_samples(spark, root))
    assert families == expected_families(runs, roster, 15_000_000)
    assert any(x[2] > 1 for x in families)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SEGMENTS)
    roster = spark.createDataFrame([("A", "case")], "sample_id string, cohort string")
    assert rows(shared_genome.homozygosity_map(none, roster, spark.createDataFrame([], TARGETS))) == []
    assert rows(shared_genome.related_samples(none, roster)) == [("A", "A", 1, 0, False)]
