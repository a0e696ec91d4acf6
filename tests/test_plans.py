"""Plan checks: no Python evaluation, no single-task window over fact rows,
filters and column pruning reaching the Parquet scans."""

import os

import pytest

from carrierscope.operators.annotate import cadd_percentile, clean_annotations, dedupe_annotations
from carrierscope.plans import cohort, lookups, segments, vcf
from carrierscope.sources.tables import Tables
from oracle import data_dir


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [cohort.annotate_cohort, cohort.carrier_table, cohort.gene_rates, vcf.consequence_dosage,
     lookups.restrict_regions, lookups.range_lookup, segments.mark_duplicates],
    ids=lambda q: q.__name__,
)
def test_no_python_and_no_single_partition(spark, query):
    plan = _plan(query(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan


def test_percentile_window_is_partitioned(spark):
    rows = clean_annotations(dedupe_annotations(Tables(spark, data_dir("sf0.001")).vep_annotations))
    plan = _plan(cadd_percentile(rows))
    windows = [line for line in plan.split("\n") if "Window [" in line]
    assert windows and all("windowspecdefinition(cohort" in w for w in windows)


def test_carriers_are_joined_once(spark):
    """Every table of the job comes from one stored join of the prioritised variants with the counts."""
    job = cohort.staged_job(spark, data_dir("sf0.001"), "carriers_once")
    for table in (job.curated, job.final, job.control_rates, job.rates_by_draw):
        assert "allele_counts.parquet" not in _plan(table)


def test_scan_prunes_columns_and_pushes_filters(spark):
    t = Tables(spark, data_dir("sf0.001"))
    from pyspark.sql import functions as F

    df = t.region_lists.where(F.col("list_name") == "site_list").select("chrom", "start")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(list_name), EqualTo(list_name,site_list)]" in plan
    assert "ReadSchema: struct<list_name:string,chrom:string,start:bigint>" in plan


@pytest.mark.parametrize(
    "query",
    [vcf.read_vcf_genotypes, vcf.cohort_allele_counts, vcf.cohort_allele_frequencies, vcf.consequence_dosage],
    ids=lambda q: q.__name__,
)
def test_record_lines_stay_where_they_are(spark, query):
    """With a line table too large to broadcast, only the header table moves."""
    root = data_dir("sf0.01")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", os.path.getsize(f"{root}/text_lines.parquet") // 4)
    try:
        plan = _plan(query(spark, root)).split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "hashpartitioning" not in plan and "SortMergeJoin" not in plan
    assert plan.count("text_lines.parquet") == 1


@pytest.mark.parametrize("query", [lookups.join_cadd, lookups.join_fathmm], ids=lambda q: q.__name__)
def test_only_scores_of_annotated_sites_move(spark, query):
    """Scores meet the small filter of annotated sites before they are shuffled."""
    df = query(spark, data_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString().split("\n")
    for at in [i for i, line in enumerate(plan) if "site_scores.parquet" in line]:
        depth = plan[at].index("FileScan")
        above = [line for line in reversed(plan[:at]) if len(line) - len(line.lstrip(" :+-")) < depth]
        first = next(line for line in above if "Exchange hashpartitioning" in line or "BroadcastHashJoin [_row" in line)
        assert "BroadcastHashJoin [_row" in first
