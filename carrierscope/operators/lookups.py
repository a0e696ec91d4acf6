"""Lookups by key and by genomic interval.

Equi-joins on (chrom, pos, [ref,] alt) attach scores; interval lookups
(targets, score shards) are equi-joins on (chrom, bin) plus a range
condition: each interval is exploded into the fixed-width bins it touches,
a point lies in exactly one bin, so the equi-join finds every candidate
interval without comparing all pairs and never duplicates a match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrierscope.config import ALL_LISTS
from carrierscope.functions import chrom_of_key, pos_of_key, strip_chr

BIN = 1_000_000
# Bits of a key filter (8 MB in all), kept in rows of FILTER_WORDS 64-bit words.
FILTER_BITS = 1 << 26
FILTER_WORDS = 512


def uploaded_site(col: str = "Uploaded_variation") -> list:
    """chrom, pos, ref, alt parsed from CHROM_POS_REF/ALT; a contig's name may hold underscores itself."""
    c = F.col(col)
    place = F.substring_index(c, "_", -2)
    allele = F.substring_index(c, "_", -1)
    return [
        F.left(c, F.greatest(F.length(c) - F.length(place) - 1, F.lit(0))).alias("chrom"),
        F.substring_index(place, "_", 1).try_cast("long").alias("pos"),
        F.substring_index(allele, "/", 1).alias("ref"),
        F.substring_index(allele, "/", -1).alias("alt"),
    ]


def best_score(scores: DataFrame, source: str, name: str, keys=("chrom", "pos", "ref", "alt")) -> DataFrame:
    """Largest score of one source per key; repeated keys collapse map-side."""
    return scores.where(F.col("source") == source).groupBy(*keys).agg(F.max("score").alias(name))


def _slot(keys: list[str]) -> list:
    """Row, word and bit of a key in a filter."""
    slot = F.pmod(F.xxhash64(*keys), F.lit(FILTER_BITS))
    in_row = slot % (64 * FILTER_WORDS)
    return [
        F.floor(slot / (64 * FILTER_WORDS)).alias("_row"),
        F.floor(in_row / 64).cast("int").alias("_word"),
        (in_row % 64).cast("int").alias("_bit"),
    ]


def key_filter(rows: DataFrame, keys: list[str]) -> DataFrame:
    """A bitmap of the rows' hashed keys, FILTER_BITS at most however many rows there are."""
    words = rows.select(*_slot(keys)).groupBy("_row", "_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    by_place = F.map_from_entries(F.collect_list(F.struct("_word", "_bits")))
    every = F.sequence(F.lit(0), F.lit(FILTER_WORDS - 1))
    full = F.transform(every, lambda i: F.coalesce(F.try_element_at("_words", i), F.lit(0).cast("long")))
    return words.groupBy("_row").agg(by_place.alias("_words")).select("_row", full.alias("_words"))


def scores_near(scores: DataFrame, sites: DataFrame, keys: list[str]) -> DataFrame:
    """The score rows whose keys occur in `sites`, and a few others.

    Score tables cover whole genomes, annotations few of their sites. The filter is
    small enough to go to every task, so only rows that may match are moved on.
    """
    row = scores.select("*", *_slot(keys)).join(F.broadcast(key_filter(sites, keys)), "_row")
    return row.where("getbit(_words[_word], _bit) = 1").select(*scores.columns)


def join_fathmm(ann: DataFrame, scores: DataFrame, fill: float | None = 0.0) -> DataFrame:
    """Every annotation row (repeats kept) with its non-coding and coding
    FATHMM score by chrom, pos, ref and alt; `fill` when absent."""
    rows = ann.select("Uploaded_variation", "Feature", "cohort", *uploaded_site())
    keys = ["chrom", "pos", "ref", "alt"]
    scores = scores_near(scores.where(F.col("source").startswith("fathmm")), rows, keys)
    rows = rows.join(best_score(scores, "fathmm_noncoding", "fathmm_nc"), keys, "left")
    rows = rows.join(best_score(scores, "fathmm_coding", "fathmm_c"), keys, "left")
    if fill is not None:
        rows = rows.fillna(fill, ["fathmm_nc", "fathmm_c"])
    return rows.select(
        F.col("Uploaded_variation").alias("uploaded_variation"),
        F.col("Feature").alias("feature"),
        "cohort",
        "fathmm_nc",
        "fathmm_c",
    )


def join_cadd(ann: DataFrame, scores: DataFrame) -> DataFrame:
    """Distinct annotated sites with the raw CADD score of (chrom, pos, alt);
    the reference allele is not compared; null if absent."""
    sites = ann.select(*uploaded_site()).distinct()
    keys = ["chrom", "pos", "alt"]
    cadd = best_score(scores_near(scores.where("source = 'cadd'"), sites, keys), "cadd", "cadd", keys)
    return sites.join(cadd, ["chrom", "pos", "alt"], "left").select("chrom", "pos", "ref", "alt", "cadd")


def gene_list_matrix(members: DataFrame, lists=ALL_LISTS) -> DataFrame:
    """One row per gene: a 0/1 flag per named list (lower-case column) and n_lists."""
    flags = [
        F.max(F.when(F.col("list_name") == name, 1).otherwise(0)).cast("int").alias(name.lower())
        for name in lists
    ]
    out = members.groupBy("gene").agg(*flags)
    return out.withColumn("n_lists", sum((F.col(n.lower()) for n in lists), F.lit(0)).cast("int"))


def _bins(lo: F.Column, hi: F.Column, size: int) -> F.Column:
    return F.explode(F.sequence(F.floor(lo / size), F.floor(hi / size))).alias("_bin")


def overlapping_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges (closed intervals) that start at or before the end of an earlier
    range of the same chromosome. The window runs over the range table only."""
    from pyspark.sql import Window

    w = Window.partitionBy("chrom").orderBy("start", "end")
    prev_end = F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    return ranges.withColumn("_prev_end", prev_end).where(F.col("_prev_end") >= F.col("start"))


def check_no_overlap(ranges: DataFrame, what: str = "ranges") -> DataFrame:
    """Fail when two ranges of one chromosome overlap; returns the ranges.

    The check is its own small job over the range table, run before the
    lookup is built, so no later projection or join elimination can skip it.
    """
    bad = overlapping_ranges(ranges).select("chrom", "start", "end").limit(1).collect()
    if bad:
        r = bad[0]
        raise ValueError(f"overlapping {what} on chromosome {r.chrom} at {r.start}-{r.end}")
    return ranges


def range_lookup(points: DataFrame, ranges: DataFrame, bin_size: int = BIN) -> DataFrame:
    """(chrom, pos, shard): the label of the closed range [start, end] holding
    each point on its chromosome, null in a gap. A repeated identical range
    counts once; ranges that truly overlap raise ValueError."""
    r = check_no_overlap(ranges.select(strip_chr("chrom").alias("chrom"), "start", "end", "label").distinct())
    rb = r.select("chrom", "start", "end", "label", _bins(F.col("start"), F.col("end"), bin_size))
    pts = points.withColumn("_bin", F.floor(F.col("pos") / bin_size))
    cond = (
        (pts["chrom"] == rb["chrom"])
        & (pts["_bin"] == rb["_bin"])
        & pts["pos"].between(rb["start"], rb["end"])
    )
    return pts.join(rb, cond, "left").select(pts["chrom"], pts["pos"], rb["label"].alias("shard"))


def count_sites(counts: DataFrame) -> DataFrame:
    """Distinct (chrom, pos) of allele-count keys, 'chr' removed."""
    key = strip_chr("key")
    return counts.select(chrom_of_key(key).alias("chrom"), pos_of_key(key).alias("pos")).distinct()


def select_sites(counts: DataFrame, sites: DataFrame) -> DataFrame:
    """Allele-count rows whose (chrom, pos) is a listed site start; rows as they are."""
    key = strip_chr("key")
    rows = counts.withColumns({"_c": chrom_of_key(key), "_p": pos_of_key(key)})
    s = sites.select(strip_chr("chrom").alias("_c"), F.col("start").alias("_p")).distinct()
    return rows.join(s, ["_c", "_p"], "left_semi").select("key", "sample_id", "alt_count")


def restrict_regions(records: DataFrame, targets: DataFrame, chroms, bin_size: int = BIN) -> DataFrame:
    """Records on `chroms` inside a 0-based half-open target [start, end), i.e.
    start < POS <= end for the 1-based POS; each record once."""
    recs = records.withColumn("_c", strip_chr("chrom")).where(F.col("_c").isin(*chroms))
    recs = recs.withColumn("_bin", F.floor(F.col("pos") / bin_size))
    t = targets.select(
        strip_chr("chrom").alias("_tc"),
        F.col("start").alias("_ts"),
        F.col("end").alias("_te"),
        _bins(F.col("start") + 1, F.col("end"), bin_size),
    ).withColumnRenamed("_bin", "_tb")
    cond = (
        (recs["_c"] == t["_tc"])
        & (recs["_bin"] == t["_tb"])
        & (recs["pos"] > t["_ts"])
        & (recs["pos"] <= t["_te"])
    )
    return recs.join(t, cond, "left_semi").drop("_c", "_bin")


def candidate_gene_calls(ann: DataFrame, members: DataFrame, counts: DataFrame, roster: DataFrame) -> DataFrame:
    """Distinct annotation rows of candidate genes joined to every roster
    sample's distinct count row (any count) for the variant, per cohort.

    The candidate list is a small dimension: rows outside it are dropped by
    the semi-join before the whole-row distinct shuffles anything."""
    from carrierscope.functions import dash_null, variant_key

    genes = members.where(F.col("list_name") == "Candidate").select(F.col("gene").alias("Gene")).distinct()
    rows = ann.join(genes, "Gene", "left_semi").distinct().select(
        "cohort",
        variant_key("Location", "Allele").alias("variant_key"),
        F.col("Gene").alias("gene"),
        dash_null("SYMBOL").alias("symbol"),
        F.col("Feature").alias("feature"),
        F.col("IMPACT").alias("impact"),
    )
    c = counts.where(F.col("alt_count") >= 0).select(
        strip_chr("key").alias("variant_key"), "sample_id", "alt_count", F.col("key").alias("_key")
    ).distinct()
    r = roster.select("sample_id", "cohort").distinct()
    c = c.join(r, "sample_id")
    return rows.join(c, ["cohort", "variant_key"]).select(
        "cohort", "variant_key", "gene", "symbol", "feature", "impact", "sample_id", "alt_count"
    )
