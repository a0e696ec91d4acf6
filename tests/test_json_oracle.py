"""JSON preset queries against their reference SQL."""

import pytest

from carrierscope.plans import json_preset as P
from oracle import assert_same, data_dir, duck

CASES = [
    ("json_variants", P.json_variants, P.JSON_VARIANTS_SQL),
    ("json_consequences", P.json_consequences, P.JSON_CONSEQUENCES_SQL),
    ("classify_rarity_nested", P.classify_rarity_nested, P.CLASSIFY_RARITY_NESTED_SQL),
    ("join_severity", P.join_severity, P.JOIN_SEVERITY_SQL),
    ("prioritize_strict", P.prioritize_strict, P.PRIORITIZE_STRICT_SQL),
    ("prioritize_json", P.prioritize_json, P.PRIORITIZE_JSON_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, query, sql):
    root = data_dir(folder)
    assert_same(query(spark, root), duck(root, sql))
