"""Filter settings counted together, against one SQL count per setting."""

import pytest

from carrierscope.operators.threshold_grid import threshold_grid
from carrierscope.plans import cohort
from oracle import assert_same, data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_setting(spark, folder):
    root = data_dir(folder)
    got = cohort.filter_settings(spark, root).cache()
    assert_same(got, duck(root, cohort.FILTER_SETTINGS_SQL))
    assert got.count() == 108 and got.where("samples > 0").count() > 54


def test_rows_by_hand(spark):
    """Missing scores fail their thresholds; a variant without a carrier in its cohort leaves nothing."""
    ranked = spark.createDataFrame(
        [
            ("case", "1:5:/A", "G", "HIGH", "Transcript", "null", "true", 0.7, 0.9, 0),
            ("case", "1:5:/A", None, "HIGH", "Transcript", "false", "true", None, 0.9, 2),
            ("case", "1:6:/A", "G", "HIGH", "Transcript", "true", "true", 0.9, 0.9, 3),
            ("control", "1:5:/A", "G", "MODIFIER", "Transcript", "true", "true", 0.9, 0.9, 3),
        ],
        "cohort string, variant_key string, symbol string, impact string, feature_type string, rare1 string, rare2 string, pli double, cadd_pct double, n_lists int",
    )
    counts = spark.createDataFrame([("chr1:5:/A", "S", 1), ("1:5:/A", "C", 1), ("1:6:/A", "C", 2)], "key string, sample_id string, alt_count int")
    roster = spark.createDataFrame([("S", "case"), ("C", "control")], "sample_id string, cohort string")
    found = {tuple(x)[:5]: tuple(x)[5:] for x in threshold_grid(ranked, counts, roster).collect()}
    assert found[0.01, 0.7, 0.9, 3, "case"] == (1, 1, 1)
    assert found[0.01, 0.9, 0.5, 1, "case"] == (0, 0, 0)
    assert found[0.05, 0.9, 0.5, 2, "case"] == (1, 0, 1)
    assert {v for k, v in found.items() if k[4] == "control"} == {(0, 0, 0)}
    with pytest.raises(ValueError):
        threshold_grid(ranked, counts, roster, min_pli=(0.1, 0.2, 0.3, 0.4))
