"""Genes hit on both copies, against a comparison of every pair in plain Python."""

import random
from collections import defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from carrierscope.operators.recessive import recessive_genes
from carrierscope.plans import cohort
from oracle import data_dir

HITS = "sample_id string, symbol string, impact string, variant_key string, alt_count int"
LINES = "file_name string, line_no int, line string"


def expected(hits, lines):
    names, sides = {}, defaultdict(set)
    for file, _, line in lines:
        if file.endswith(".vcf") and line.startswith("#CHROM"):
            names[file] = line.split("\t")[9:]
    for file, _, line in lines:
        if not file.endswith(".vcf") or line.startswith("#"):
            continue
        f = line.split("\t")
        key = f"{f[0].removeprefix('chr')}:{f[1]}:/{f[4].split(',')[0]}"
        for sample, call in zip(names[file], f[9:]):
            alleles = call.split(":")[0].split("|")
            if len(alleles) == 2 and alleles.count("1") == 1:
                sides[sample, key].add((file, alleles.index("1")))
    genes = defaultdict(set)
    for sample, symbol, impact, key, n in hits:
        if impact in ("HIGH", "MODERATE") and symbol is not None:
            genes[sample, symbol].add((key, n))
    out = []
    for (sample, symbol), found in genes.items():
        het = [key for key, n in found if n == 1]
        hom = sum(n == 2 for _, n in found)
        pairs = sum(not sides[sample, a] & sides[sample, b] for a, b in combinations(het, 2))
        if hom or pairs:
            out.append((sample, symbol, hom, len(het), pairs))
    return sorted(out)


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_random_phases(spark):
    """Made-up calls: both sides, no phase, no calls, other alleles, repeats in one file and across files."""
    rng = random.Random(5)
    calls = ["0|1", "1|0", "0|1:30", "1|0:9:1", "0/1", "1|1", ".|1", "1|.", "2|1", "1|10", "10|1", "./.", "1", "0|0", "11|0"]
    lines = []
    for file in ("a.vcf", "b.vcf", "notes.txt"):
        samples = ["S1", "S2", "S3"] if file != "b.vcf" else ["S3", "S1"]
        lines.append((file, 1, "\t".join(["#CHROM", "POS", "ID", "REF", "ALT", "QUAL", "FILTER", "INFO", "FORMAT", *samples])))
        for i in range(60):
            site = [rng.choice(["1", "chr1"]), str(rng.randrange(1, 30)), ".", "A", rng.choice(["C", "C,G"]), "50", "PASS", ".", "GT"]
            lines.append((file, i + 2, "\t".join(site + [rng.choice(calls) for _ in samples])))
    hits = [
        (sample, rng.choice(["G1", "G2", None]), rng.choice(["HIGH", "MODERATE", "LOW"]), f"1:{pos}:/C", 1 + (pos % 7 == int(sample[1])))
        for sample in ("S1", "S2", "S3", "S4")
        for pos in range(1, 33)
    ]
    hits += hits[:40] + [("S5", "single", "HIGH", "1:3:/C", 1), ("S5", "both", "HIGH", "1:3:/C", 2)]
    got = rows(recessive_genes(spark.createDataFrame(hits, HITS), spark.createDataFrame(lines, LINES)))
    assert got == expected(hits, lines)
    assert any(0 < x[4] < x[3] * (x[3] - 1) / 2 for x in got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sample_tables(spark, folder):
    root = data_dir(folder)
    hits = cohort.staged_job(spark, root, "case_hits").cohort_hits("case")
    hits = [tuple(x) for x in hits.select("sample_id", "symbol", "impact", "variant_key", "alt_count").collect()]
    lines = [(x["file_name"], x["line_no"], x["line"]) for x in pq.read_table(f"{root}/text_lines.parquet").to_pylist()]
    got = rows(cohort.recessive_candidates(spark, root))
    assert got == expected(hits, lines)
    assert got
