"""Prioritisation filter and the carrier join.

`prioritize` keeps annotation rows that are non-excluded transcript hits, not
common, and either intolerant and high-scoring or listed often enough.
`carriers` turns the long allele-count table into one row per variant and
roster sample that carries it; `join_carriers` attaches them per cohort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrierscope.config import Params
from carrierscope.functions import strip_chr


def prioritize(rows: DataFrame, params: Params = Params(), exclude_impacts=None) -> DataFrame:
    """impact not excluded AND feature type matches AND rare2 != exclude_rare AND
    ((pli >= min_pli AND cadd_pct >= min_cadd_pct) OR n_lists >= min_lists).

    Runs after the percentile, which ranks the unfiltered rows.
    """
    impacts = tuple(params.exclude_impacts) + tuple(exclude_impacts or ())
    return rows.where(
        ~F.col("impact").isin(*impacts)
        & (F.col("feature_type") == params.feature_type)
        & (F.col("rare2") != params.exclude_rare)
        & (
            ((F.col("pli") >= params.min_pli) & (F.col("cadd_pct") >= params.min_cadd_pct))
            | (F.col("n_lists") >= params.min_lists)
        )
    )


def roster_members(roster: DataFrame, cohort: str | None = None) -> DataFrame:
    """Distinct (sample_id, cohort) of the roster, optionally of one cohort."""
    r = roster.select("sample_id", "cohort").distinct()
    if cohort is not None:
        r = r.where(F.col("cohort") == cohort)
    return r


def carriers(counts: DataFrame, roster: DataFrame, min_ac: int = 1, keys: DataFrame | None = None) -> DataFrame:
    """One row per (variant_key, roster sample, cohort) with alt_count >= min_ac.

    Repeated count rows collapse to one, keeping the largest count; a 'chr'
    prefix on the key is removed so both naming styles meet. Filtering before
    the aggregation keeps the shuffle to carrier rows only. With `keys`, only
    the variants in its column variant_key are kept, before anything else.
    """
    rows = counts.where(F.col("alt_count") >= min_ac).select(
        strip_chr("key").alias("variant_key"), "sample_id", "alt_count"
    )
    if keys is not None:
        rows = rows.join(keys.select("variant_key"), "variant_key", "left_semi")
    best = rows.groupBy("variant_key", "sample_id").agg(F.max("alt_count").alias("alt_count"))
    return best.join(roster_members(roster), "sample_id")


def join_carriers(rows: DataFrame, carrier_rows: DataFrame) -> DataFrame:
    """Inner join of annotation rows to the carriers of the same cohort.

    Grain: variant x feature x sample. A sort-merge join on the variant key;
    the adaptive planner splits a skewed key's partition.
    """
    return rows.join(carrier_rows, ["cohort", "variant_key"])


def join_control_rate(hits: DataFrame, rates: DataFrame, column: str = "rate") -> DataFrame:
    """Left join of a per-symbol rate onto hits by symbol; unmatched or null symbol is 0."""
    return hits.join(rates.select("symbol", column), "symbol", "left").withColumn(
        column, F.coalesce(F.col(column), F.lit(0.0))
    )
