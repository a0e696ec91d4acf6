"""Prioritisation of one-sample annotator JSON documents (all samples in one job).

Rows are the consequence rows of each document and ALT (see
`sources.vep_json`), carrying the document's variant columns. The preset
classifies rarity from the first colocated variant's frequencies, scores the
most severe consequence by its severity order, attaches pLI, gene-list count,
CADD and FATHMM scores by equi-joins, and applies a strict filter with a
per-sample CADD median.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrierscope.config import LEGACY_LISTS
from carrierscope.functions import impact_rank
from carrierscope.operators.annotate import lists_by_gene, pli_by_transcript
from carrierscope.sources.vep_json import consequence_rows, variant_rows


def rarity_nested(threshold: float = 0.05) -> dict:
    """rarity_allele: the row's ALT if it is a key of `frequencies`, else the
    last key in document order, null for null or empty frequencies. rarity:
    'NOB' without an allele or with an empty population object, 'false' if any
    frequency > threshold, else 'true' (all zeros are 'true')."""
    freqs = F.get(F.col("j.colocated_variants"), 0)["frequencies"]
    keys = F.map_keys(freqs)
    allele = (
        F.when(F.array_contains(keys, F.col("alt")), F.col("alt"))
        .when(F.size(keys) > 0, F.try_element_at(keys, F.lit(-1)))
    )
    pops = F.map_values(F.try_element_at(freqs, allele))
    rarity = (
        F.when(allele.isNull() | (F.coalesce(F.size(pops), F.lit(0)) <= 0), F.lit("NOB"))
        .when(F.exists(pops, lambda v: v > threshold), F.lit("false"))
        .otherwise(F.lit("true"))
    )
    return {"rarity_allele": allele, "rarity": rarity}


def classify_rarity_nested(vep_json: DataFrame, threshold: float = 0.05) -> DataFrame:
    r = rarity_nested(threshold)
    return variant_rows(vep_json).select(
        "sample_id", "variant_key", r["rarity_allele"].alias("rarity_allele"), r["rarity"].alias("rarity")
    )


def severity_terms(terms: DataFrame) -> DataFrame:
    """so_term with so_score = 36 - ordinal (35 most severe) and the impact rank."""
    return terms.select(
        "so_term",
        (F.lit(36) - F.col("ordinal")).cast("int").alias("so_score"),
        impact_rank("impact").cast("int").alias("impact_rank"),
    )


def join_severity(rows: DataFrame, terms: DataFrame) -> DataFrame:
    """Inner join on the document's most severe consequence; unknown terms drop out."""
    return rows.join(
        severity_terms(terms), rows["most_severe_consequence"] == F.col("so_term")
    ).drop("so_term")


def consequence_dosage_json(gt_text: F.Column, alt_index: F.Column) -> F.Column:
    """Copies of the ALT with 0-based position alt_index in a genotype text;
    null when any allele is '.'."""
    alleles = F.split(gt_text, r"[/|]")
    no_call = F.exists(alleles, lambda a: (a == ".") | (a == ""))
    idx = (alt_index + 1).cast("string")
    return F.when(~no_call, F.size(F.filter(alleles, lambda a: a == idx)))


def site_score(scores: DataFrame, source: str, name: str, by_ref: bool = False) -> DataFrame:
    """Largest score of one source per (chrom, pos, alt), optionally also per ref."""
    keys = ["chrom", "pos", "ref", "alt"] if by_ref else ["chrom", "pos", "alt"]
    return scores.where(F.col("source") == source).groupBy(*keys).agg(F.max("score").alias(name))


def strict_rows(vep_json: DataFrame, pli: DataFrame, members: DataFrame, scores: DataFrame) -> DataFrame:
    """Consequence rows with rarity, pLI (null if none), five-list count, CADD
    and the called dosage of the ALT: the unfiltered input of the strict filter."""
    r = rarity_nested()
    rows = consequence_rows(vep_json).select(
        "*",
        r["rarity"].alias("rarity"),
        consequence_dosage_json(F.col("genotype"), F.col("alt_index")).alias("csq_count"),
    )
    rows = rows.join(pli_by_transcript(pli), "feature", "left")
    rows = rows.join(lists_by_gene(members, LEGACY_LISTS), "gene", "left").withColumn(
        "n_lists", F.coalesce("n_lists", F.lit(0))
    )
    return rows.join(site_score(scores, "cadd", "cadd"), ["chrom", "pos", "alt"], "left").drop("j")


STRICT_COLUMNS = (
    "sample_id", "variant_key", "feature", "gene", "symbol", "impact", "rarity", "pli",
    "n_lists", "cadd", "csq_count",
)


def prioritize_strict(
    rows: DataFrame,
    exclude_rare: str = "false",
    min_pli: float = 0.7,
    min_lists: int = 2,
    cadd_q: float = 0.5,
    min_count: int = 1,
) -> DataFrame:
    """All of: genic, not MODIFIER, rarity != exclude_rare, pli, list count,
    csq_count, and CADD at or above the `cadd_q` quantile (linear) of the
    sample's non-null CADD over its unfiltered rows. Nulls fail.

    The per-sample quantile is a grouped aggregate joined back on sample_id, so
    `rows` is read twice and best comes from a stored table.
    """
    q = rows.groupBy("sample_id").agg(F.percentile(F.col("cadd"), F.lit(cadd_q)).alias("_q"))
    return (
        rows.join(q, "sample_id", "left")
        .where(
            (F.col("feature_type") == "genic")
            & (F.col("impact") != "MODIFIER")
            & (F.col("rarity") != exclude_rare)
            & (F.col("pli") >= min_pli)
            & (F.col("n_lists") >= min_lists)
            & (F.col("csq_count") >= min_count)
            & (F.col("cadd") >= F.col("_q"))
        )
        .drop("_q")
    )


def prioritize_json(rows: DataFrame, terms: DataFrame, scores: DataFrame) -> DataFrame:
    """Strict-filtered rows of `strict_rows` with the severity score of the document's most
    severe consequence and both FATHMM scores (null if absent)."""
    kept = join_severity(prioritize_strict(rows), terms)
    kept = kept.join(site_score(scores, "fathmm_noncoding", "fathmm_nc"), ["chrom", "pos", "alt"], "left")
    kept = kept.join(site_score(scores, "fathmm_coding", "fathmm_c"), ["chrom", "pos", "alt"], "left")
    return kept.select(*STRICT_COLUMNS, "most_severe_consequence", "so_score", "fathmm_nc", "fathmm_c")
