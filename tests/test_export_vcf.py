"""Exported VCF files against calls merged one by one in plain Python."""

from collections import defaultdict
from pathlib import Path

from carrierscope.operators.export_vcf import export_cohort_vcf
from carrierscope.plans import vcf
from carrierscope.sources.vcf import vcf_headers
from test_left_align import read, walked

LINES = "file_name string, line_no int, line string"


def expected(lines, aligned):
    """`aligned`: chrom, pos, ref and ALT text by file and line."""
    names = {x["file_name"]: x["line"].split("\t")[9:] for x in lines if x["line"].startswith("#CHROM")}
    samples = sorted({s for x in names.values() for s in x})
    sites = defaultdict(lambda: defaultdict(list))
    for x in lines:
        f = x["line"].split("\t")
        if x["line"].startswith("#") or f[5] == "." or float(f[5]) <= 20:
            continue
        chrom, pos, ref, alt = aligned[x["file_name"], x["line_no"]][:4]
        changes = [(pos, ref, alt)] if alt != "." else []
        if "," not in alt and len(ref) == len(alt) > 1:
            changes = [(pos + i, a, b) for i, (a, b) in enumerate(zip(ref, alt)) if a != b]
        for change in changes:
            site = sites[chrom.removeprefix("chr"), *change]
            for sample, call in zip(names.get(x["file_name"], []), f[9:]):
                gt = call.split(":")[0]
                others = sum(a != "0" for a in gt.replace("|", "/").split("/"))
                site[sample].append(("." in gt, -others, x["file_name"], x["line_no"], "./." if "." in gt else gt))
    out, nr = [], defaultdict(int)
    for chrom, *site in sorted(sites):
        nr[chrom] += 1
        calls = sites[chrom, *site]
        out.append((chrom, nr[chrom], *site, [min(calls[s])[-1] if s in calls else "0/0" for s in samples]))
    return out


def test_sample_tables(spark, walked, tmp_path):
    root, aligned, _ = walked
    lines = [x for x in read(root, "text_lines") if x["file_name"].endswith(".vcf")]
    got = sorted(map(tuple, vcf.export_cohort_vcf(spark, root, str(tmp_path)).collect()))
    assert got == expected(lines, aligned)


def test_files_by_hand(spark, tmp_path):
    """Made-up records: two files share a sample, one has no samples, one call is missing."""
    head = "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT"
    rows = [
        ("a.vcf", 1, f"{head}\tS3\tS1"),
        ("a.vcf", 2, "chr1\t20\t.\tA\tG\t50\tPASS\t.\tGT:DP\t./1:3\t0|0:4"),
        ("a.vcf", 3, "1\t9\t.\tAC\tGT\t50\tPASS\t.\tGT\t1|0\t0/1"),
        ("b.vcf", 1, f"{head}\tS2\tS1"),
        ("b.vcf", 2, "1\t20\t.\tA\tG\t50\tPASS\t.\tGT\t1/1\t0/1"),
        ("b.vcf", 3, "1\t30\t.\tA\tG\t20\tPASS\t.\tGT\t1/1\t0/1"),
        ("c.vcf", 1, head.removesuffix("\tFORMAT")),
        ("c.vcf", 2, "X\t5\t.\tA\tC,T\t50\tPASS\t."),
    ]
    lines = spark.createDataFrame(rows, LINES)
    records = [(a, b, *(lambda f: (f[0], int(f[1]), f[3], f[4].split(",")))(x.split("\t"))) for a, b, x in rows if x[0] != "#"]
    aligned = spark.createDataFrame(records, "file_name string, line_no int, chrom string, pos long, ref string, alts array<string>")
    got = export_cohort_vcf(lines, aligned, vcf_headers(lines), f"{tmp_path}/out")
    assert sorted(map(tuple, got.collect())) == [
        ("1", 1, 9, "A", "G", ["0/1", "0/0", "1|0"]),
        ("1", 2, 10, "C", "T", ["0/1", "0/0", "1|0"]),
        ("1", 3, 20, "A", "G", ["0/1", "1/1", "./."]),
        ("X", 1, 5, "A", "C,T", ["0/0", "0/0", "0/0"]),
    ]
    files = {x.parent.name: x.read_text().splitlines() for x in Path(tmp_path, "out").rglob("*.vcf")}
    assert set(files) == {"chrom=1", "chrom=X"}
    assert files["chrom=X"] == [
        "##fileformat=VCFv4.2",
        '##FORMAT=<ID=GT,Number=1,Type=String,Description="Genotype">',
        f"{head}\tS1\tS2\tS3",
        "X\t5\t.\tA\tC,T\t.\tPASS\t.\tGT\t0/0\t0/0\t0/0",
    ]
