"""Left-aligned records and their allele counts against a base-by-base walk in plain Python."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from carrierscope.plans import vcf
from oracle import data_dir


def read(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def known_bases(root):
    seen = defaultdict(set)
    for tile in read(root, "genome_tiles"):
        for i, base in enumerate(tile["seq"].upper()):
            seen[tile["chrom"], tile["start"] + i].add(base)
    return {place: min(bases) for place, bases in seen.items() if len(bases) == 1 and bases != {"N"}}


def walk(bases, chrom, pos, alleles):
    """Moves one base at a time, as long as all alleles end alike."""
    ref = alleles[0]
    under = [bases.get((chrom, pos + i)) for i in range(len(ref))]
    if any(b and b != r for b, r in zip(under, ref)):
        return pos, alleles, False
    if None in under:
        return pos, alleles, None
    if len(set(alleles)) == 1 or any(set(a) - set("ACGT") or not a for a in alleles):
        return pos, alleles, True
    while len({a[-1] for a in alleles}) == 1:
        if min(map(len, alleles)) == 1:
            if (chrom, pos - 1) not in bases:
                break
            pos -= 1
            alleles = [bases[chrom, pos] + a for a in alleles]
        alleles = [a[:-1] for a in alleles]
    while min(map(len, alleles)) > 1 and len({a[0] for a in alleles}) == 1:
        pos, alleles = pos + 1, [a[1:] for a in alleles]
    return pos, alleles, True


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def walked(request):
    root = data_dir(request.param)
    bases, aligned, counts, samples = known_bases(root), {}, {}, {}
    lines = [r for r in read(root, "text_lines") if r["file_name"].endswith(".vcf")]
    for r in lines:
        if r["line"].startswith("#CHROM"):
            samples[r["file_name"]] = r["line"].split("\t")[9:]
    for r in lines:
        if r["line"].startswith("#"):
            continue
        f = r["line"].split("\t")
        chrom = f[0].removeprefix("chr")
        pos, alleles, ok = walk(bases, chrom, int(f[1]), [f[3].upper(), *f[4].upper().split(",")])
        aligned[r["file_name"], r["line_no"]] = (f[0], pos, alleles[0], ",".join(alleles[1:]), ok)
        if f[5] == "." or float(f[5]) <= 20 or alleles[1] == ".":
            continue
        ref, alt = alleles[:2]
        changes = [(pos, alt)]
        if len(alleles) == 2 and len(ref) == len(alt) > 1:
            changes = [(pos + i, b) for i, (a, b) in enumerate(zip(ref, alt)) if a != b]
        for at, base in changes:
            for sample, call in zip(samples[r["file_name"]], f[9:]):
                gt = call.split(":")[0].replace("|", "/").split("/")
                key = f"{chrom}:{at}:/{base}", sample
                counts[key] = max(counts.get(key, 0), 0 if "." in gt else gt.count("1"))
    return root, aligned, counts


def test_records_match_the_walk(spark, walked):
    root, aligned, _ = walked
    found = {(r[0], r[1]): tuple(r[2:]) for r in vcf.normalize_variants_left_aligned(spark, root).collect()}
    assert found == aligned
    assert {r[4] for r in aligned.values()} >= {True, False}


def test_counts_match_the_walk(spark, walked):
    root, _, counts = walked
    rows = vcf.prepare_variants_counts(spark, root).collect()
    assert len(rows) == len(counts) and {(r.key, r.sample_id): r.alt_count for r in rows} == counts
