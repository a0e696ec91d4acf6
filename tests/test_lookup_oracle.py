"""Lookup, interval, segment and read queries against their reference SQL."""

import pytest

from carrierscope.plans import lookups as L
from carrierscope.plans import segments as S
from oracle import assert_same, data_dir, duck

CASES = [
    ("join_fathmm", L.join_fathmm, L.JOIN_FATHMM_SQL),
    ("join_cadd", L.join_cadd, L.JOIN_CADD_SQL),
    ("gene_list_matrix", L.gene_list_matrix, L.GENE_LIST_MATRIX_SQL),
    ("range_lookup", L.range_lookup, L.RANGE_LOOKUP_SQL),
    ("select_sites", L.select_sites, L.SELECT_SITES_SQL),
    ("restrict_regions", L.restrict_regions, L.RESTRICT_REGIONS_SQL),
    ("candidate_gene_calls", L.candidate_gene_calls, L.CANDIDATE_GENE_CALLS_SQL),
    ("classify_roh", S.classify_roh, S.CLASSIFY_ROH_SQL),
    ("roh_totals", S.roh_totals, S.ROH_TOTALS_SQL),
    ("roh_by_class", S.roh_by_class, S.ROH_BY_CLASS_SQL),
    ("hits_in_roh", S.hits_in_roh, S.HITS_IN_ROH_SQL),
    ("ibd_pairs", S.ibd_pairs, S.IBD_PAIRS_SQL),
    ("mark_duplicates", S.mark_duplicates, S.MARK_DUPLICATES_SQL),
    ("sort_by_position", S.sort_by_position, S.SORT_BY_POSITION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, query, sql):
    root = data_dir(folder)
    if name == "range_lookup" and folder == "odd":
        pytest.skip("the odd tables hold an overlapping shard; see test_odd_shards_fail")
    assert_same(query(spark, root), duck(root, sql))


def test_odd_shards_fail(spark):
    """The odd tables list a one-base range inside a shard of chromosome 3."""
    with pytest.raises(ValueError):
        L.range_lookup(spark, data_dir("odd")).count()


def test_overlapping_ranges_fail(spark):
    from carrierscope.operators.lookups import range_lookup

    points = spark.createDataFrame([("1", 150)], "chrom string, pos long")
    ranges = spark.createDataFrame(
        [("1", 1, 200, "a"), ("1", 200, 300, "b")], "chrom string, start long, `end` long, label string"
    )
    with pytest.raises(ValueError):
        range_lookup(points, ranges).count()


def test_range_lookup_gaps_and_edges(spark):
    from carrierscope.operators.lookups import range_lookup

    points = spark.createDataFrame(
        [("1", 1), ("1", 100), ("1", 101), ("1", 150), ("1", 3_000_000), ("2", 5)], "chrom string, pos long"
    )
    ranges = spark.createDataFrame(
        [("chr1", 1, 100, "a"), ("1", 120, 2_999_999, "b"), ("1", 3_000_000, 3_000_000, "c")],
        "chrom string, start long, `end` long, label string",
    )
    got = {(r.chrom, r.pos): r.shard for r in range_lookup(points, ranges, bin_size=1000).collect()}
    assert got == {("1", 1): "a", ("1", 100): "a", ("1", 101): None, ("1", 150): "b",
                   ("1", 3_000_000): "c", ("2", 5): None}


def test_hits_take_the_longest_run_of_their_own_sample(spark):
    from carrierscope.operators.segments import hits_in_roh

    hits = [("s1", "1:3000000:/A", None, 1), ("s1", "1:3000000:/A", None, 1), ("s1", "2:5:/C", "G", 2), ("s2", "1:9000001:/A", "G", 1)]
    runs = [("hbd", "s1", "chr1", 2_900_000, 3_000_000), ("hbd", "s1", "1", 3_000_000, 9_000_000), ("ibd", "s1", "2", 1, 9), ("hbd", "s2", "1", 1, 9_000_000)]
    found = hits_in_roh(
        spark.createDataFrame(hits, "sample_id string, variant_key string, symbol string, alt_count int"),
        spark.createDataFrame(runs, "kind string, id1 string, chrom string, start long, `end` long"),
    )
    assert {tuple(r) for r in found.collect()} == {
        ("s1", "1:3000000:/A", None, 1, True, 6.0, "Long"),
        ("s1", "2:5:/C", "G", 2, False, None, None),
        ("s2", "1:9000001:/A", "G", 1, False, None, None),
    }
    assert found.count() == 3
