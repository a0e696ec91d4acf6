"""Target coverage against a count of every single base."""

import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from carrierscope.operators import coverage
from carrierscope.operators.reads import mark_duplicates
from carrierscope.plans import segments
from oracle import data_dir

READS = "sample_id string, qname string, flag int, chrom string, pos long, mapq int, cigar string, pnext long, qual string"


def base_by_base(reads, targets, duplicates):
    genes = defaultdict(set)
    for x in targets:
        genes[x["label"]].update((x["chrom"].removeprefix("chr"), p) for p in range(x["start"] + 1, x["end"] + 1))
    depth = defaultdict(lambda: defaultdict(int))
    for x in {tuple(x.items()) for x in reads}:
        x = dict(x)
        if x["flag"] & (4 | 256 | 2048) or (x["sample_id"], x["qname"], x["flag"]) in duplicates:
            continue
        at = x["pos"]
        for n, kind in re.findall(r"(\d+)(\D)", x["cigar"]):
            if kind in "M=X":
                for p in range(at, at + int(n)):
                    depth[x["sample_id"]][x["chrom"].removeprefix("chr"), p] += 1
            at += int(n) if kind in "M=XDN" else 0
    out = []
    for sample in {x["sample_id"] for x in reads}:
        for gene, positions in genes.items():
            under = [depth[sample][p] for p in positions if p in depth[sample]]
            if positions:
                out.append((sample, gene, len(positions), len(under), round(sum(under) / len(positions), 9)))
    return sorted(out)


def rows(df):
    return sorted((*tuple(x)[:4], round(x.mean_depth, 9)) for x in df.collect())


@pytest.mark.parametrize("tile", [16, 4096])
def test_random_reads(spark, monkeypatch, tile):
    """Made-up reads with all CIGAR operations over targets that overlap, touch and repeat."""
    monkeypatch.setattr(coverage, "TILE", tile)
    rng = random.Random(tile)
    cigars = ["10M", "3S7M", "4M2D3=1X", "2M30N5M", "5M3I5M2H", "*", "2H3S4M1P2M"]
    reads = [
        (rng.choice("AB"), f"q{i}", rng.choice([0, 16, 4, 256, 2048]), rng.choice(["1", "chr1", "2"]), rng.randrange(1, 150), 9, rng.choice(cigars), 0, "I")
        for i in range(150)
    ]
    reads += reads[:20] + [("C", "none", 4, "*", 0, 0, "*", 0, "I")]
    targets = [(rng.choice(["1", "chr1", "2", "3"]), a, a + rng.randrange(0, 25), rng.choice("GHI")) for a in range(0, 160, 9)]
    targets += [("1", 100, 110, "touching"), ("1", 110, 120, "touching"), ("1", 105, 112, "touching"), ("1", 5, 5, "nothing")]
    names = [x.split()[0] for x in READS.split(", ")]
    target_names = ["chrom", "start", "end", "label"]
    got = coverage.target_coverage(
        spark.createDataFrame(reads, READS), spark.createDataFrame(targets, "chrom string, start long, end long, label string")
    )
    expected = base_by_base([dict(zip(names, x)) for x in reads], [dict(zip(target_names, x)) for x in targets], set())
    assert rows(got) == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sample_tables(spark, folder):
    root = data_dir(folder)
    reads = pq.read_table(f"{root}/aligned_reads.parquet").to_pylist()
    targets = [x for x in pq.read_table(f"{root}/region_lists.parquet").to_pylist() if x["list_name"] == "exome_targets"]
    marked = mark_duplicates(spark.read.parquet(f"{root}/aligned_reads.parquet")).where("duplicate").collect()
    expected = base_by_base(reads, targets, {tuple(x)[:3] for x in marked})
    assert rows(segments.target_coverage(spark, root)) == expected
    assert any(x[3] for x in expected)
