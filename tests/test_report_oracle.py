"""Summaries of curated hits against their reference SQL."""

import pytest

from carrierscope.plans import report as P
from oracle import assert_close_by_key, assert_same, data_dir, duck

CASES = [
    ("cohort_report", P.cohort_summary, P.COHORT_REPORT_SQL),
    ("multi_hit_genes", P.multi_hit_genes, P.MULTI_HIT_GENES_SQL),
    ("gene_burden", P.gene_burden, P.GENE_BURDEN_SQL),
    ("variants_per_sample", P.variants_per_sample, P.VARIANTS_PER_SAMPLE_SQL),
    ("genes_by_list_count", P.genes_by_list_count, P.GENES_BY_LIST_COUNT_SQL),
    ("consequence_spectrum", P.consequence_spectrum, P.CONSEQUENCE_SPECTRUM_SQL),
    ("features_per_sample", P.features_per_sample, P.FEATURES_PER_SAMPLE_SQL),
    ("score_profile", P.score_profile, P.SCORE_PROFILE_SQL),
    ("shared_genes", P.shared_genes, P.SHARED_GENES_SQL),
    ("gene_sample_matrix", P.gene_sample_matrix, P.GENE_SAMPLE_MATRIX_SQL),
    ("rank_genes", P.rank_genes, P.RANK_GENES_SQL),
    ("high_burden_genes", P.high_burden_genes, P.HIGH_BURDEN_GENES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, query, sql):
    root = data_dir(folder)
    assert_same(query(spark, root), duck(root, sql))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_burden_distribution(spark, folder):
    root = data_dir(folder)
    got = P.burden_distribution(spark, root)
    assert_close_by_key(got, duck(root, P.BURDEN_DISTRIBUTION_SQL), ["point"], "density", 1e-6)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_score_density(spark, folder):
    root = data_dir(folder)
    got = P.score_density(spark, root)
    assert_close_by_key(got, duck(root, P.SCORE_DENSITY_SQL), ["score", "impact", "point"], "density", 1e-6)


def test_write_reports_fans_out_from_one_table(spark):
    import os
    import tempfile

    from carrierscope.plans.cohort import curated_table

    out = tempfile.mkdtemp(prefix="reports-")
    paths = P.write_reports(curated_table(spark, data_dir("sf0.01")), out)
    assert len(paths) == 14 and all(os.path.isdir(p) for p in paths.values())
    back = spark.read.option("sep", "\t").option("header", True).csv(paths["variants_per_sample"])
    assert back.count() == P.variants_per_sample(spark, data_dir("sf0.01")).count()
