"""Queries without a SQL statement, checked against their parts or against a direct computation."""

import pytest
from pyspark.sql import functions as F

from carrierscope.config import LEGACY_LISTS, PRESETS
from carrierscope.operators import segments as S
from carrierscope.operators.annotate import af_name
from carrierscope.plans import segments as P
from carrierscope.plans.cohort import CohortJob
from carrierscope.sources.tables import Tables
from oracle import assert_same, data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_segment_study_equals_reference_sql(spark, folder):
    root = data_dir(folder)
    assert_same(P.roh_ibd_summary(spark, root), duck(root, P.ROH_IBD_SUMMARY_SQL))


def test_segment_study_lists_symbols_above_20(spark):
    """Made-up hits: 20 are too few, 21 enough; repeats and MODIFIER don't count, a second impact does."""
    hits = [("TWENTY", f"v{i}", "S1", "LOW") for i in range(20)] * 2 + [("TWENTY", "v99", "S1", "MODIFIER")]
    hits += [("MORE", f"v{i}", "S1", "HIGH") for i in range(20)] + [("MORE", "v1", "S1", "LOW")]
    hits += [(None, f"v{i}", "S1", "HIGH") for i in range(30)]
    hits = spark.createDataFrame(hits, "symbol string, variant_key string, sample_id string, impact string")
    segments = spark.createDataFrame(
        [("hbd", "S1", 1, "S1", 2, "1", 0, 6_000_000, 3.0, 1.0), ("ibd", "S1", 1, "S2", 2, "1", 0, 500_000, 4.0, 1.0)] * 2,
        "kind string, id1 string, hapid1 int, id2 string, hapid2 int, chrom string, start long, `end` long, lod double, cm double",
    )
    roster = spark.createDataFrame([("S1", "north"), ("S2", "north"), ("S2", "north")], "sample_id string, category string")
    assert sorted(map(tuple, S.roh_ibd_summary(segments, roster, hits).collect())) == [
        ("class", "S1", "Long", 12.0, 2, None),
        ("gene", "MORE", None, None, 21, None),
        ("pair", "S1_1_S2_2", "1", 0.5, None, 4.0),
        ("pair", "S1_1_S2_2", "1", 0.5, None, 4.0),
        ("total", "S1", "north", 12.0, None, None),
    ]


def test_legacy_preset_settings(spark):
    legacy = PRESETS["legacy"]
    assert len(legacy.af_columns) == 16 and not legacy.dedupe and legacy.gene_lists == LEGACY_LISTS
    assert {"AF", "gnomAD_AF", "MAX_AF"}.isdisjoint(legacy.af_columns)
    assert len(PRESETS["vcf"].af_columns) == 13 and PRESETS["vcf"].control_exclude_impacts == ("LOW",)
    assert [af_name(c) for c in legacy.af_columns][:2] == ["afr_af", "amr_af"]


def test_legacy_keeps_repeats_and_counts_five_lists(spark):
    root = data_dir("odd")
    t = Tables(spark, root)
    job = CohortJob(spark, root, preset=PRESETS["legacy"])
    ranked = job.annotated
    assert ranked.count() == t.vep_annotations.count()
    five = (
        t.gene_list_members.where(F.col("list_name").isin(*LEGACY_LISTS))
        .groupBy("gene").agg(F.count_distinct("list_name").alias("expected"))
    )
    check = ranked.select("gene", "n_lists").distinct().join(five, "gene", "left").fillna(0, ["expected"])
    assert check.where(F.col("n_lists") != F.col("expected")).count() == 0


def test_vcf_preset_drops_low_control_rows(spark):
    root = data_dir("sf0.01")
    from carrierscope.sources.vcf import csq_annotation_table

    t = Tables(spark, root)
    job = CohortJob(spark, root, preset=PRESETS["vcf"], vep=csq_annotation_table(t.text_lines, t.sample_roster))
    rows = job.prioritized
    assert rows.where("cohort = 'control' and impact = 'LOW'").count() == 0
    assert rows.where("cohort = 'case'").count() > 0
