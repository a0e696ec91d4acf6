"""Hand-worked cases of variant preparation."""

from carrierscope.operators.prepare import normalize_variants, prepare_variants

SITES = "file_name string, line_no int, chrom string, pos long, ref string, alts array<string>, qual double"


def test_left_align_in_repeat(spark):
    genome = spark.createDataFrame([("1", 1, "GCA"), ("1", 4, "CAT")], "chrom string, start long, seq string")
    sites = spark.createDataFrame([("f", 1, "1", 3, "ACA", ["A"], 30.0)], SITES)
    r = normalize_variants(sites, genome).collect()[0]
    assert (r.pos, r.ref, r.alt, r.ref_ok) == (1, "GCA", "G", True)


def test_ref_mismatch_and_trim_without_genome(spark):
    genome = spark.createDataFrame([("1", 1, "GCACAT")], "chrom string, start long, seq string")
    sites = spark.createDataFrame([("f", 1, "1", 2, "TT", ["GT"], 30.0)], SITES)
    r = normalize_variants(sites, genome).collect()[0]
    assert (r.pos, r.ref, r.alt, r.ref_ok) == (2, "TT", "GT", False)
    r = normalize_variants(sites).collect()[0]
    assert (r.pos, r.ref, r.alt, r.ref_ok) == (2, "T", "G", None)


def test_normalize_is_idempotent(spark):
    genome = spark.createDataFrame([("1", 1, "GCACATTTTG")], "chrom string, start long, seq string")
    sites = spark.createDataFrame([("f", 1, "1", 6, "TTT", ["T"], 30.0), ("f", 2, "1", 3, "ACA", ["A"], 30.0)], SITES)
    once = normalize_variants(sites, genome)
    again = normalize_variants(
        once.selectExpr("file_name", "line_no", "chrom", "pos", "ref", "array(alt) as alts", "30.0d as qual"), genome
    )
    def key(rows):
        return sorted((r.line_no, r.pos, r.ref, r.alt) for r in rows)

    assert key(once.collect()) == key(again.collect())
    assert key(once.collect()) == [(1, 5, "ATT", "A"), (2, 1, "GCA", "G")]


def test_prepare_variants_dense_merge(spark):
    from carrierscope.streaming.intake import TEXT_LINES

    # Made-up VCF lines: two batches, one sample in both.
    lines = [
        ("a.vcf", 1, "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tS1\tS2"),
        ("a.vcf", 2, "1\t10\t.\tA\tG,T\t50\tPASS\t.\tGT\t0/2\t./."),
        ("a.vcf", 3, "1\t20\t.\tC\tG\t5\tPASS\t.\tGT\t1/1\t1/1"),
        ("b.vcf", 1, "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\tS3\tS1"),
        ("b.vcf", 2, "1\t30\t.\tCT\tC\t60\tPASS\t.\tGT\t0|1\t1/1"),
    ]
    out = prepare_variants(spark.createDataFrame(lines, TEXT_LINES))
    got = sorted(tuple(r) for r in out.collect())
    assert got == [
        ("1", 10, "A", "G", "S1", "0/0", 0, 2),
        ("1", 10, "A", "G", "S2", "./.", None, 0),
        ("1", 10, "A", "G", "S3", "0/0", 0, 2),
        ("1", 10, "A", "T", "S1", "0/1", 1, 2),
        ("1", 10, "A", "T", "S2", "./.", None, 0),
        ("1", 10, "A", "T", "S3", "0/0", 0, 2),
        ("1", 30, "CT", "C", "S1", "1/1", 2, 2),
        ("1", 30, "CT", "C", "S2", "0/0", 0, 2),
        ("1", 30, "CT", "C", "S3", "0/1", 1, 2),
    ]


def test_a_shift_is_as_long_as_its_repeat(spark):
    # Runs of T longer than any first look to the left: one ends at G, one at an unknown base.
    genome = spark.createDataFrame(
        [("1", 1, "G" + "T" * 3000), ("1", 3002, "TTC"), ("2", 1, "ACGN" + "t" * 700 + "C")], "chrom string, start long, seq string"
    )
    rows = [("f", 1, "1", 3002, "TT", ["T"], 30.0), ("f", 2, "chr2", 703, "TT", ["T"], 30.0)]
    r = sorted(normalize_variants(spark.createDataFrame(rows, SITES), genome).collect())
    assert [(x.pos, x.ref, x.alt, x.ref_ok) for x in r] == [(1, "GT", "G", True), (5, "TT", "T", True)]
