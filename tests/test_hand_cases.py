"""Hand-worked boundary cases of the operators, on small rows built here."""

import pytest
from pyspark.sql import functions as F

from carrierscope.config import Params
from carrierscope.operators import annotate as A
from carrierscope.operators import controls as C
from carrierscope.operators import json_preset as J
from carrierscope.operators import report as R
from carrierscope.operators import segments as S
from carrierscope.operators.prioritize import prioritize
from carrierscope.plans.cohort import curate
from carrierscope.sources.frq import convert_frq_counts
from carrierscope.sources.vcf import read_vcf_genotypes, record_genotypes
from carrierscope.streaming.intake import JSON_LINES, TEXT_LINES


def test_rarity_thresholds(spark):
    rows = spark.createDataFrame([("0", "-"), ("0.05", "0"), ("0.051", "0"), ("1e-3", "x&y")], "AFR_AF string, EUR_AF string")
    out = A.classify_rarity(rows.select(*A.frequency_range(["AFR_AF", "EUR_AF"])))
    assert [(r.rare1, r.rare2) for r in out.collect()] == [
        ("NOB", "NOB"), ("false", "true"), ("false", "false"), ("true", "true")
    ]


def test_percentile_ties_missing_and_lone_rows(spark):
    rows = spark.createDataFrame(
        [("case", "1", -1.0), ("case", "1", 0.0), ("case", "1", 0.0), ("case", "1", 9.0), ("case", "1", 10.0),
         ("case", "2", 5.0)],
        "cohort string, chrom string, cadd_raw double",
    )
    out = A.cadd_percentile(rows, bucket_width=4.0)
    got = sorted((r.chrom, r.cadd_raw, r.cadd_pct) for r in out.collect())
    assert got == [("1", -1.0, 0.0), ("1", 0.0, 0.25), ("1", 0.0, 0.25), ("1", 9.0, 0.75), ("1", 10.0, 1.0), ("2", 5.0, 0.0)]


def test_percentile_equals_builtin_percent_rank(spark):
    from pyspark.sql import Window

    rows = spark.range(2000).select(
        F.lit("c").alias("cohort"), (F.col("id") % 3).cast("string").alias("chrom"),
        ((F.col("id") * 7919 % 1013) / 100 - 3).alias("cadd_raw"),
    )
    ours = A.cadd_percentile(rows, bucket_width=0.7)
    w = Window.partitionBy("cohort", "chrom").orderBy("cadd_raw")
    ref = rows.withColumn("ref", F.percent_rank().over(w))
    joined = ours.join(ref.select("chrom", "cadd_raw", "ref").distinct(), ["chrom", "cadd_raw"])
    bad = joined.where(F.abs(F.col("cadd_pct") - F.col("ref")) > 0.0005 + 1e-12).count()
    assert bad == 0


def test_half_up_rounding_is_exact(spark):
    from carrierscope.functions import ratio_half_up

    df = spark.createDataFrame([(1001, 2000), (1, 2000), (0, 0), (2, 3)], "b long, d long")
    assert [r.v for r in df.select(ratio_half_up(F.col("b"), F.col("d")).alias("v")).collect()] == [0.501, 0.001, 0.0, 0.667]


def test_prioritize_rule(spark):
    rows = spark.createDataFrame(
        [("HIGH", "Transcript", "true", 0.7, 0.5, 0), ("LOW", "Transcript", "NOB", 0.0, 0.0, 2),
         ("HIGH", "Transcript", "true", 0.9, 0.4, 1), ("MODIFIER", "Transcript", "true", 1.0, 1.0, 5),
         ("HIGH", "Transcript", "false", 1.0, 1.0, 5)],
        "impact string, feature_type string, rare2 string, pli double, cadd_pct double, n_lists int",
    )
    assert [(r.pli, r.n_lists) for r in prioritize(rows, Params()).collect()] == [(0.7, 0), (0.0, 2)]


def test_grand_mean_counts_missed_draws_as_zero(spark):
    draws = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (2, "d")], "draw int, sample_id string")
    hits = spark.createDataFrame([("G", "a"), ("G", "a"), ("G", "a")], "symbol string, sample_id string")
    rates = C.control_gene_rates(hits, draws, n=2, iterations=2).collect()
    assert [(r.symbol, r.grand_mean, r.discard) for r in rates] == [("G", 0.25, False)]
    by_draw = C.carrier_rate_by_draw(hits, draws, n=2).collect()
    assert [(r.draw, r.rate) for r in by_draw] == [(1, 0.5)]


def test_draws_are_distinct_seeded_and_checked(spark):
    roster = spark.createDataFrame([(f"S{i}", "control", None) for i in range(12)] + [("S0", "control", None)],
                                   "sample_id string, cohort string, category string")
    d1 = C.draw_controls(roster, n=10, iterations=5, seed=7)
    counts = {r.draw: (r.n, r.k) for r in d1.groupBy("draw").agg(F.count("*").alias("n"), F.count_distinct("sample_id").alias("k")).collect()}
    assert counts == {i: (10, 10) for i in range(1, 6)}
    d2 = C.draw_controls(roster.repartition(7), n=10, iterations=5, seed=7)
    assert sorted(d1.collect()) == sorted(d2.collect())
    full = C.draw_controls(roster, n=12, iterations=3, seed=1)
    assert full.count() == 36
    with pytest.raises(ValueError):
        C.draw_controls(roster, n=13, iterations=1)


def test_curate_caps_genes_by_distinct_variants(spark):
    rows = [(f"v{i}", "g1", "A", "f", "HIGH", "c", "true", 1.0, 2, 1.0, 0.9, "s", 1, 0.0) for i in range(5)]
    rows += [(f"w{i}", "g2", "B", "f", "HIGH", "c", "true", 1.0, 2, 1.0, 0.9, "s", 1, 0.0) for i in range(6)]
    rows += [("x", "g3", None, "f", "LOW", "c", "true", 1.0, 2, 1.0, 0.9, "s", 1, 0.0)]
    rows += [("y", "g4", "D", "f", "HIGH", "c", "true", 1.0, 2, 1.0, 0.9, "s", 1, 0.06)]
    hits = spark.createDataFrame(
        rows,
        "variant_key string, gene string, symbol string, feature string, impact string, consequence string, "
        "rare2 string, pli double, n_lists int, cadd_raw double, cadd_pct double, sample_id string, alt_count int, rate double",
    )
    out = curate(hits).collect()
    assert {r.symbol for r in out} == {"A"} and {r.n_variants for r in out} == {5}


def test_frq_conversion_first_and_all_alts(spark):
    lines = spark.createDataFrame(
        [("S1.chr1.frq.count", 1, "CHROM\tPOS\tN_ALLELES\tN_CHR\t{ALLELE:COUNT}"),
         ("S1.chr1.frq.count", 2, "chr1\t100\t3\t2\tC:0\tA:1\tG:1"),
         ("S1.chr1.frq.count", 3, "1\t5\t1\t2\tC:2")],
        TEXT_LINES,
    )
    assert [tuple(r) for r in convert_frq_counts(lines).collect()] == [("chr1:100:/A", "S1", 1)]
    assert sorted(tuple(r) for r in convert_frq_counts(lines, all_alts=True).collect()) == [
        ("chr1:100:/A", "S1", 1), ("chr1:100:/G", "S1", 1)
    ]


def test_unknown_population_decides_rarity_and_distinct(spark):
    columns = ["Location", "Allele", "cohort", "Uploaded_variation", "Gene", "SYMBOL", "Feature", "Feature_type",
               "IMPACT", "Consequence", "CADD_RAW", "CADD_PHRED", "AF", "NEW_AF", "MAX_AF", "NEW_AF_popmax"]
    row = ["1:5", "G", "case", "v", "g", "s", "f", "Transcript", "HIGH", "x", "1", "2", "0"]
    vep = spark.createDataFrame(
        [[*row, "0.2", "0.2", "0"], [*row, "0.2", "0.2", "0"], [*row, "-", "0.9", "-"], [*row, "0", "0", "0.3"]], columns
    )
    rows = A.classify_rarity(A.clean_annotations(A.dedupe_annotations(vep)))
    assert sorted(r.rare2 for r in rows.collect()) == ["NOB", "false", "false"]


def test_list_flags(spark):
    rows = spark.createDataFrame([("a",), ("b",), (None,)], "gene string")
    members = spark.createDataFrame([("a", "L1"), ("a", "L1"), ("a", "L3"), ("b", "L2")], "gene string, list_name string")
    got = {r.gene: (r.L1, r.L2) for r in A.join_list_flags(rows, members, ["L1", "L2"]).collect()}
    assert got == {"a": (1, 0), "b": (0, 1), None: (0, 0)}


def _lines(spark, gts, alts="G"):
    header = "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\t" + "\t".join(f"S{i}" for i in range(len(gts)))
    rec = f"1\t10\t.\tA\t{alts}\t50\tPASS\t.\tGT:DP:GL\t" + "\t".join(gts)
    return spark.createDataFrame([("a.vcf", 1, header), ("a.vcf", 2, rec)], TEXT_LINES)


def test_roh_classes_at_boundaries(spark):
    seg = spark.createDataFrame(
        [("hbd", "a", 1, "a", 2, "1", 0, 500_000, 1.0, 0.1), ("hbd", "a", 1, "a", 2, "1", 0, 5_000_000, 1.0, 0.1),
         ("hbd", "a", 1, "a", 2, "1", 0, 5_000_001, 1.0, 0.1), ("ibd", "a", 1, "b", 2, "1", 0, 9, 1.0, 0.1)],
        "kind string, id1 string, hapid1 int, id2 string, hapid2 int, chrom string, start long, `end` long, lod double, cm double",
    )
    assert [r.roh_class for r in S.classify_roh(seg).orderBy("end").collect()] == ["Short", "Intermediate", "Long"]


def test_variants_count_under_each_impact(spark):
    hits = spark.createDataFrame([("v1", "HIGH", "s"), ("v1", "MODERATE", "s")], "variant_key string, impact string, sample_id string")
    hits = hits.withColumns({"rare2": F.lit("true"), "gene": F.lit("g"), "feature": F.col("impact")})
    rows = {r.metric: r.value for r in R.cohort_report(hits).collect()}
    assert rows["variants"] == 1 and rows["variants_HIGH"] == 1 and rows["variants_MODERATE"] == 1
    assert rows["sd_sites"] is None


def test_nested_rarity(spark):
    # Made-up annotator documents covering absent, all-zero and common frequencies.
    docs = [
        '{"input":"1\\t1\\t.\\tA\\tG\\t.\\t.\\t.\\tGT\\t0/1"}',
        '{"input":"1\\t2\\t.\\tA\\tG\\t.\\t.\\t.\\tGT\\t0/1","colocated_variants":[{"id":"rs1","start":2,"frequencies":{"G":{"x":0.0}}}]}',
        '{"input":"1\\t3\\t.\\tA\\tG,C\\t.\\t.\\t.\\tGT\\t1/2","colocated_variants":[{"id":"rs2","start":3,"frequencies":{"T":{"x":0.01},"C":{"x":0.2}}}]}',
    ]
    df = spark.createDataFrame([("S.vep.json", i + 1, d) for i, d in enumerate(docs)], JSON_LINES)
    got = sorted((r.variant_key, r.rarity_allele, r.rarity) for r in J.classify_rarity_nested(df).collect())
    assert got == [("1:1:/G", None, "NOB"), ("1:2:/G", "G", "true"), ("1:3:/C", "C", "false"), ("1:3:/G", "C", "false")]


def test_mark_duplicates_signatures(spark):
    from carrierscope.operators.reads import mark_duplicates

    q30, q40 = "?" * 4, "I" * 4  # Phred 30 and 40 per base
    rows = [
        # pair a: forward at 100 (2 soft-clipped bases -> 5' end 98), reverse mate 4M ending at 203
        ("S", "a", 99, "1", 100, 60, "2S2M", 200, q30), ("S", "a", 147, "1", 200, 60, "4M", 100, q30),
        # pair b: same signature (forward 98 unclipped, reverse 4M at 200), better quality -> kept
        ("S", "b", 99, "1", 98, 60, "4M", 200, q40), ("S", "b", 147, "1", 200, 60, "4M", 98, q40),
        # pair c: same signature and quality as b, larger name -> duplicate
        ("S", "c", 99, "1", 98, 60, "4M", 200, q40), ("S", "c", 147, "1", 200, 60, "4M", 98, q40),
        # pair d: mate unmapped -> not considered
        ("S", "d", 73, "1", 98, 60, "4M", 98, q40), ("S", "d", 133, "1", 98, 0, "*", 98, q40),
    ]
    reads = spark.createDataFrame(
        rows, "sample_id string, qname string, flag int, chrom string, pos long, mapq int, cigar string, pnext long, qual string"
    )
    got = {(r.qname, r.flag): r.duplicate for r in mark_duplicates(reads).collect()}
    assert got == {("a", 99): True, ("a", 147): True, ("b", 99): False, ("b", 147): False,
                   ("c", 99): True, ("c", 147): True}
    kept = {r.qname for r in mark_duplicates(reads, drop=True).collect()}
    assert kept == {"b"}


def test_hard_clip_outside_a_soft_clip(spark):
    from carrierscope.operators.reads import five_prime

    rows = [(100, "5H3S90M", False), (100, "3S90M", False), (100, "90M3S5H", True), (100, "5H90M", False)]
    df = spark.createDataFrame(rows, "pos long, cigar string, reverse boolean")
    ends = df.select(five_prime(F.col("pos"), F.col("cigar"), F.col("reverse"))).collect()
    assert [x[0] for x in ends] == [97, 97, 192, 100]


def test_repeated_info_keys_keep_their_first_value(spark):
    from carrierscope.sources.vcf import read_vcf_sites

    line = "1\t5\t.\tA\tG\t30\tPASS\tDB;DP=1;DB;DP=2;AF=0.5=x"
    df = spark.createDataFrame([("a.vcf", 1, line), ("a.vcf", 2, line.replace("DB;DP=1;", ""))], TEXT_LINES)
    assert [x.info for x in read_vcf_sites(df).orderBy("line_no").collect()] == [
        {"DB": "", "DP": "1", "AF": "0.5=x"}, {"DB": "", "DP": "2", "AF": "0.5=x"}
    ]


def test_contig_names_with_underscores(spark):
    from carrierscope.operators.lookups import join_cadd, join_fathmm

    site = ("chrUn_KI270742v1", 100, "A", "G")
    ann = spark.createDataFrame([("chrUn_KI270742v1_100_A/G", "T1", "case"), ("1_7_C/T", "T2", "case")], "Uploaded_variation string, Feature string, cohort string")
    scores = [("cadd", *site, 2.5), ("fathmm_coding", *site, 0.5), ("cadd", "2", 7, "C", "T", 1.0)]
    scores = spark.createDataFrame(scores, "source string, chrom string, pos long, ref string, alt string, score double")
    assert sorted(map(tuple, join_cadd(ann, scores).collect()), key=str) == [("1", 7, "C", "T", None), (*site, 2.5)]
    assert sorted((x.feature, x.fathmm_nc, x.fathmm_c) for x in join_fathmm(ann, scores).collect()) == [("T1", 0.0, 0.5), ("T2", 0.0, 0.0)]
