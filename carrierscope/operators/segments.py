"""Runs of homozygosity (HBD) and shared (IBD) segment summaries.

Segments: kind ('hbd' or 'ibd'), id1, hapid1, id2, hapid2, chrom, start, end,
lod, cm. A sample's category comes from the roster; repeated roster rows
count once and a null category matches nothing. Overlapping segments are
summed as they are, not merged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrierscope.functions import chrom_of_key, pos_of_key, strip_chr

SHORT_MB = 0.5
LONG_MB = 5.0


def length_mb(start: str = "start", end: str = "end") -> F.Column:
    return (F.col(end) - F.col(start)) / F.lit(1_000_000)


def roh_class(len_mb: F.Column) -> F.Column:
    """Short up to 0.5 Mb, Long above 5 Mb, else Intermediate."""
    return (
        F.when(len_mb <= SHORT_MB, "Short")
        .when(len_mb > LONG_MB, "Long")
        .otherwise("Intermediate")
    )


def classify_roh(segments: DataFrame) -> DataFrame:
    """Every HBD segment with its length in Mb and size class, repeats kept."""
    hbd = segments.where(F.col("kind") == "hbd")
    return hbd.select(
        "id1", "chrom", "start", "end", length_mb().alias("len_mb"), roh_class(length_mb()).alias("roh_class")
    )


def hits_in_roh(hits: DataFrame, segments: DataFrame) -> DataFrame:
    """Every distinct hit, with the longest HBD segment of its own carrier that holds it.

    A recessive variant is a stronger candidate inside such a run. Hits outside
    any run stay, with in_roh false and no length or class.
    """
    runs = segments.where(F.col("kind") == "hbd").select(
        "id1", strip_chr(F.col("chrom")).alias("contig"), "start", "end", length_mb().alias("len_mb")
    )
    hit = ["sample_id", "variant_key", "symbol", "alt_count"]
    place = pos_of_key("variant_key")
    holds = (
        (F.col("sample_id") == F.col("id1"))
        & (strip_chr(chrom_of_key("variant_key")) == F.col("contig"))
        & place.between(F.col("start"), F.col("end"))
    )
    longest = hits.select(*hit).distinct().join(runs, holds, "left").groupBy(*hit).agg(F.max("len_mb").alias("roh_mb"))
    in_roh = F.col("roh_mb").isNotNull()
    return longest.select(*hit, in_roh.alias("in_roh"), "roh_mb", F.when(in_roh, roh_class(F.col("roh_mb"))).alias("roh_class"))


def categories(roster: DataFrame) -> DataFrame:
    """Distinct (sample_id, category) with a category."""
    return roster.where(F.col("category").isNotNull()).select("sample_id", "category").distinct()


def in_category(roster: DataFrame, category: str) -> DataFrame:
    return categories(roster).where(F.col("category") == category).select("sample_id").distinct()


def roh_totals(segments: DataFrame, roster: DataFrame) -> DataFrame:
    """Per sample and category: total HBD bases and Mb; samples without a category drop out."""
    hbd = segments.where(F.col("kind") == "hbd").select("id1", (F.col("end") - F.col("start")).alias("_len"))
    cats = categories(roster).withColumnRenamed("sample_id", "id1")
    return (
        hbd.join(cats, "id1")
        .groupBy("id1", "category")
        .agg(F.sum("_len").cast("long").alias("roh_bases"))
        .withColumn("roh_mb", F.col("roh_bases") / F.lit(1_000_000))
    )


def roh_by_class(segments: DataFrame, roster: DataFrame, category: str = "north") -> DataFrame:
    """Within one category: total Mb and number of HBD segments per sample and size class."""
    members = in_category(roster, category).withColumnRenamed("sample_id", "id1")
    return (
        classify_roh(segments)
        .join(members, "id1", "left_semi")
        .groupBy("id1", "roh_class")
        .agg(F.sum("len_mb").alias("sum_mb"), F.count(F.lit(1)).alias("n_segments"))
    )


def ibd_pairs(segments: DataFrame, roster: DataFrame, category: str = "north") -> DataFrame:
    """IBD segments between two samples of one category, labelled
    id1_hap1_id2_hap2, with their own length in Mb and LOD."""
    members = in_category(roster, category)
    ibd = segments.where(F.col("kind") == "ibd")
    ibd = ibd.join(members.withColumnRenamed("sample_id", "id1"), "id1", "left_semi")
    ibd = ibd.join(members.withColumnRenamed("sample_id", "id2"), "id2", "left_semi")
    return ibd.select(
        F.concat_ws("_", "id1", "hapid1", "id2", "hapid2").alias("pair"),
        "chrom",
        length_mb().alias("len_mb"),
        "lod",
    )


def high_burden_symbols(hits: DataFrame, above: int = 20, impacts=("HIGH", "MODERATE", "LOW")) -> DataFrame:
    """symbol and n: symbols with more than `above` distinct (variant, sample, impact) among the hits."""
    counted = hits.where(F.col("symbol").isNotNull() & F.col("impact").isin(*impacts))
    counted = counted.select("symbol", "variant_key", "sample_id", "impact").distinct()
    return counted.groupBy("symbol").agg(F.count("*").alias("n")).where(F.col("n") > above)


def roh_ibd_summary(segments: DataFrame, roster: DataFrame, hits: DataFrame, category: str = "north") -> DataFrame:
    """The segment study as one long table: part, item, label, mb, n, lod.

    - 'total': per sample (item) and category (label), all its HBD Mb;
    - 'class': per sample of `category` and size class, Mb and number of segments;
    - 'pair': every IBD segment within `category`: haplotype pair, chromosome, Mb and LOD;
    - 'gene': symbols with more than 20 hits, and how many.
    """
    parts = {
        "total": roh_totals(segments, roster).select(F.col("id1").alias("item"), F.col("category").alias("label"), F.col("roh_mb").alias("mb")),
        "class": roh_by_class(segments, roster, category).select(
            F.col("id1").alias("item"), F.col("roh_class").alias("label"), F.col("sum_mb").alias("mb"), F.col("n_segments").alias("n")
        ),
        "pair": ibd_pairs(segments, roster, category).select(
            F.col("pair").alias("item"), F.col("chrom").alias("label"), F.col("len_mb").alias("mb"), "lod"
        ),
        "gene": high_burden_symbols(hits).select(F.col("symbol").alias("item"), "n"),
    }
    columns = {"item": "string", "label": "string", "mb": "double", "n": "long", "lod": "double"}
    tables = [
        rows.select(F.lit(part).alias("part"), *[(F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c) for c, t in columns.items()])
        for part, rows in parts.items()
    ]
    return reduce(DataFrame.union, tables)
