"""The annotation and prioritisation queries against their reference SQL."""

import pytest

from carrierscope.operators import annotate as A
from carrierscope.operators import controls as C
from carrierscope.plans import cohort as P
from oracle import assert_same, data_dir, duck


CASES = [
    ("dedupe", P.annotation_row_counts, A.DEDUPE_ANNOTATIONS_SQL),
    ("rarity", P.rarity_classes, A.CLASSIFY_RARITY_SQL),
    ("percentile", P.cadd_percentiles, A.CADD_PERCENTILE_SQL),
    ("lookups", P.lookup_columns, A.JOIN_LOOKUPS_SQL),
    ("list_flags", P.list_flags, P.LIST_FLAGS_SQL),
    ("annotate", P.annotate_cohort, A.ANNOTATE_COHORT_SQL),
    ("prioritize", P.prioritize_filter, P.PRIORITIZE_FILTER_SQL),
    ("carriers", P.carrier_table, P.JOIN_CARRIERS_SQL),
    ("draws", P.control_draws, C.DRAW_CONTROLS_SQL),
    ("rate_by_draw", P.rates_by_draw, P.CARRIER_RATE_BY_DRAW_SQL),
    ("control_rate", P.case_hits_with_control_share, P.JOIN_CONTROL_RATE_SQL),
    ("gene_rates", P.gene_rates, P.CONTROL_GENE_RATES_SQL),
    ("flagship", P.prioritized_cases, P.PRIORITIZE_COHORT_SQL),
    ("curate", P.curated_hits, P.CURATE_HITS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, query, sql):
    root = data_dir(folder)
    assert_same(query(spark, root), duck(root, sql))
