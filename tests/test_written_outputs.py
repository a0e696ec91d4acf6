"""What jobs leave on disk, and inputs whose tables are folders of several files."""

import os
import tempfile

from carrierscope.operators.reads import sort_by_position
from carrierscope.operators.report import gene_burden
from carrierscope.plans import cohort, json_preset, segments, streams
from carrierscope.sources.sinks import read_tsv
from carrierscope.sources.text_tables import read_sample_tables
from carrierscope.streaming.carriers import merge_carrier_batch, read_carrier_table
from oracle import assert_same, data_dir, duck


def test_control_rates_are_written(spark):
    out = tempfile.mkdtemp()
    rates = cohort.gene_rates(spark, data_dir("sf0.001"), out)
    assert rates.count() == spark.read.parquet(f"{out}/control_rates").count() > 0
    assert spark.read.parquet(f"{out}/rates_by_draw").count() > 0
    assert read_tsv(spark, f"{out}/discard").count() == rates.where("grand_mean > 0.5").count()


def test_one_table_per_json_sample(spark):
    out = tempfile.mkdtemp()
    table = json_preset.prioritize_json(spark, data_dir("sf0.01"), out)
    folders = [f for f in os.listdir(f"{out}/by_sample") if f.startswith("sample=")]
    assert len(folders) == table.select("sample_id").distinct().count()
    for f in folders:
        files = [x for x in os.listdir(f"{out}/by_sample/{f}") if x.endswith(".csv")]
        assert len(files) == 1
        assert "sample_id" in open(f"{out}/by_sample/{f}/{files[0]}").readline()


def test_streams_read_tables_that_are_folders(spark):
    root, source = tempfile.mkdtemp(), data_dir("sf0.001")
    for name in ("text_lines", "vep_json"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    for stream in (streams.stream_vcf_intake, streams.stream_count_intake, streams.stream_json_intake):
        assert stream(spark, root).count() == stream(spark, source).count() > 0


def test_repeated_reads_stay_paired(spark):
    root = data_dir("odd")
    flags = segments.mark_duplicates(spark, root)
    assert_same(flags, duck(root, segments.MARK_DUPLICATES_SQL))
    assert flags.count() == flags.select("sample_id", "qname", "flag").distinct().count() == 3252


def test_other_contigs_sort_by_name_and_columns_stay(spark):
    reads = spark.createDataFrame(
        [(s, f"q{i}", 0, c, p, "10M") for i, (s, c, p) in enumerate([("a", "GL2", 1), ("a", "GL1", 9), ("a", "GL2", 0), ("a", "chrX", 5)])],
        "sample_id string, qname string, flag int, chrom string, pos long, cigar string",
    )
    out = f"{tempfile.mkdtemp()}/sorted"
    ranked = sort_by_position(reads, out).orderBy("rank").collect()
    assert [(r.chrom, r.pos) for r in ranked] == [("chrX", 5), ("GL1", 9), ("GL2", 0), ("GL2", 1)]
    assert "cigar" in spark.read.parquet(out).columns


def test_sample_ids_stay_text(spark):
    counts = spark.createDataFrame([("1:5:/T", "007", 1)], "key string, sample_id string, alt_count int")
    hits = spark.createDataFrame([("case", "1:5:/T", "t", "g")], "cohort string, variant_key string, feature string, symbol string")
    roster = spark.createDataFrame([("007", "case", None)], "sample_id string, cohort string, category string")
    path = f"{tempfile.mkdtemp()}/carriers"
    merge_carrier_batch(counts, hits, roster, path)
    assert [r.sample_id for r in read_carrier_table(spark, path).collect()] == ["007"]


def test_chromosome_files_are_told_apart(spark):
    root = tempfile.mkdtemp()
    for name in ("S1.chr1_counts.tsv", "S1.chr1.x_counts.tsv", "S1.chr10_counts.tsv"):
        with open(f"{root}/{name}", "w") as f:
            f.write(f"key\n{name}\n")
    found = {r.key for r in read_sample_tables(spark, root, chrom="chr1").collect()}
    assert found == {"S1.chr1_counts.tsv", "S1.chr1.x_counts.tsv"}


def test_high_burden_is_above_twenty(spark):
    rows = [(g, "LOW", f"v{i}", "s") for g, n in (("A", 21), ("B", 20)) for i in range(n)]
    hits = spark.createDataFrame(rows, "gene string, impact string, variant_key string, sample_id string")
    found = gene_burden(hits.union(hits), ("HIGH", "MODERATE", "LOW"), min_total=20).select("gene", "total")
    assert [tuple(r) for r in found.collect()] == [("A", 21)]
