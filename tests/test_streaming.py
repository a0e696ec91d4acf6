"""Restartable intake: landing files in waves and rerunning gives the batch result once."""

import os
import tempfile

from pyspark.sql import functions as F

from carrierscope.sources.frq import convert_frq_counts
from carrierscope.sources.vcf import read_vcf_sites
from carrierscope.sources.vep_json import json_variants, quarantine
from carrierscope.streaming import intake as I
from carrierscope.streaming.carriers import COUNT_SCHEMA, carrier_merge_stream, merge_carrier_batch, read_carrier_table
from oracle import assert_same

# Made-up landed lines for the tests: two VCF files and one count file.
WAVE1 = [
    ("a.vcf", 1, "##fileformat=VCFv4.2"),
    ("a.vcf", 2, "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tS1"),
    ("a.vcf", 3, "1\t100\t.\tA\tG,T\t30\tPASS\tDP=3;SOMATIC;CSQ=G|x\tGT\t0/1"),
    ("S1.chr1.frq.count", 1, "CHROM\tPOS\tN_ALLELES\tN_CHR\t{ALLELE:COUNT}"),
    ("S1.chr1.frq.count", 2, "chr1\t100\t3\t2\tC:0\tA:1\tG:1"),
]
WAVE2 = [
    ("b.vcf", 1, "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO"),
    ("b.vcf", 2, "X\t5\trs1\tAC\tA\t.\tPASS\t."),
    ("S1.chr1.frq.count", 3, "1\t200\t2\t0\tG:0"),
    ("S1.chr1.frq.count", 4, "1\t300\t2\t0\tG:0\tT:0"),
]


def _land(spark, rows, folder, schema=I.TEXT_LINES):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_vcf_and_count_intake_restart(spark):
    work = tempfile.mkdtemp(prefix="intake-")
    landing = os.path.join(work, "landing")
    _land(spark, WAVE1, landing)
    I.vcf_intake(spark, landing, f"{work}/sites", f"{work}/ck_sites")
    I.count_intake(spark, landing, f"{work}/counts", f"{work}/ck_counts")
    _land(spark, WAVE2, landing)
    for _ in range(2):  # the second run finds nothing new and adds nothing
        I.vcf_intake(spark, landing, f"{work}/sites", f"{work}/ck_sites")
        I.count_intake(spark, landing, f"{work}/counts", f"{work}/ck_counts")
    everything = spark.createDataFrame(WAVE1 + WAVE2, I.TEXT_LINES)
    assert_same(spark.read.parquet(f"{work}/sites"), read_vcf_sites(everything).toPandas())
    counts = spark.read.parquet(f"{work}/counts")
    assert_same(counts, convert_frq_counts(everything).toPandas())
    assert sorted(r.key for r in counts.collect()) == ["1:300:/T", "chr1:100:/A"]


def test_json_intake_quarantines_and_restarts(spark):
    work = tempfile.mkdtemp(prefix="intake-")
    landing = os.path.join(work, "landing")
    # Made-up annotator documents; the second is deliberately truncated.
    good = '{"input":"1\\t10\\t.\\tA\\tG,C\\t50\\tPASS\\t.\\tGT\\t0/1","most_severe_consequence":"x"}'
    bad = '{"input":"1\\t20\\t.\\tA\\tG'
    _land(spark, [("S1.vep.json", 1, good)], landing, I.JSON_LINES)
    I.json_intake(spark, landing, f"{work}/v", f"{work}/q", f"{work}/ck")
    _land(spark, [("S1.vep.json", 2, bad)], landing, I.JSON_LINES)
    I.json_intake(spark, landing, f"{work}/v", f"{work}/q", f"{work}/ck")
    I.json_intake(spark, landing, f"{work}/v", f"{work}/q", f"{work}/ck")
    variants = I.table_or_empty(spark, f"{work}/v", I.json_variants_schema(spark))
    expected = json_variants(spark.createDataFrame([("S1.vep.json", 1, good)], I.JSON_LINES))
    assert_same(variants, expected.toPandas())
    q = I.read_batches(spark, f"{work}/q").collect()
    assert [(r.file_name, r.line_no) for r in q] == [("S1.vep.json", 2)]


def test_carrier_merge_replaces_and_is_idempotent(spark):
    work = tempfile.mkdtemp(prefix="merge-")
    table = f"{work}/carriers"
    prioritized = spark.createDataFrame(
        [("case", "1:100:/A", "T1", "G1"), ("control", "1:200:/C", "T2", "G2")],
        "cohort string, variant_key string, feature string, symbol string",
    )
    roster = spark.createDataFrame([("S1", "case", None), ("S2", "control", None)], "sample_id string, cohort string, category string")
    schema = "key string, sample_id string, alt_count int"
    first = spark.createDataFrame([("chr1:100:/A", "S1", 1), ("1:100:/A", "S1", 2), ("1:200:/C", "S2", 1)], schema)
    merge_carrier_batch(first, prioritized, roster, table)
    merge_carrier_batch(first, prioritized, roster, table)
    rows = sorted(tuple(r) for r in read_carrier_table(spark, table).collect())
    assert rows == [("case", "1:100:/A", "T1", "G1", "S1", 2), ("control", "1:200:/C", "T2", "G2", "S2", 1)]
    # S2 is delivered again without carriers: its old rows are replaced, S1 stays.
    merge_carrier_batch(spark.createDataFrame([("1:200:/C", "S2", 0)], schema), prioritized, roster, table)
    rows = sorted(tuple(r) for r in read_carrier_table(spark, table).collect())
    assert rows == [("case", "1:100:/A", "T1", "G1", "S1", 2)]


def test_delivery_of_several_files_keeps_all_rows(spark):
    work = tempfile.mkdtemp(prefix="merge-")
    keys = [f"1:{i}:/A" for i in range(4)]
    prioritized = spark.createDataFrame(
        [("case", k, "T", "G") for k in keys], "cohort string, variant_key string, feature string, symbol string"
    )
    roster = spark.createDataFrame([("S1", "case"), ("S2", "case")], "sample_id string, cohort string")

    def deliver(name, rows):
        spark.createDataFrame(rows, COUNT_SCHEMA).repartition(3).write.parquet(f"{work}/landing/{name}")

    def merged(files):
        path = carrier_merge_stream(spark, f"{work}/landing", prioritized, roster, f"{work}/t", f"{work}/ck", files)
        return sorted((r.sample_id, r.variant_key) for r in read_carrier_table(spark, path).collect())

    deliver("day 1", [(k, s, 1) for k in keys for s in ("S1", "S2")])
    assert merged(1) == [(s, k) for s in ("S1", "S2") for k in keys]
    # S1 comes twice more before the next run: its last delivery counts.
    deliver("day 2", [(k, "S1", 1) for k in keys[:3]])
    deliver("day 3", [(k, "S1", 1) for k in keys[:2]])
    assert merged(None) == [("S1", k) for k in keys[:2]] + [("S2", k) for k in keys]


def test_only_whole_documents_parse(spark):
    # Made-up documents: a number given as text, text after the end, two objects, other kinds of values.
    start = '{"input":"1\\t10\\t.\\tA\\tG","colocated_variants":[{"id":"rs1","start":"5"}]}'
    docs = [start, start + " x", "{},{}", "5", "[{}]", "null", "", None, " {} "]
    lines = spark.createDataFrame([("S1.vep.json", i, d) for i, d in enumerate(docs)], I.JSON_LINES)
    assert sorted(r.line_no for r in quarantine(lines).collect()) == [1, 2, 3, 4, 5, 6, 7]
    assert [r.co_start for r in json_variants(lines).where("alt is not null").collect()] == [5]
