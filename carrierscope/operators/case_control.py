"""Compares cases with controls, gene by gene."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrierscope.functions.exact_tests import benjamini_hochberg, fisher_exact


def case_control_burden(hits: DataFrame, roster: DataFrame) -> DataFrame:
    """One row per symbol with carriers: is carrying one of `hits` more or less common among cases?

    hits: cohort, symbol and sample_id of prioritised variants with their carriers.
    roster: sample_id and cohort of all samples, carriers or not. A sample counts once
    per symbol. Shares of an empty cohort are null, and so are odds over 0.
    """
    sizes = roster.select("cohort", "sample_id").distinct().agg(
        F.count_if(F.col("cohort") == "case").alias("cases"), F.count_if(F.col("cohort") == "control").alias("controls")
    )
    carriers = (
        hits.where(F.col("symbol").isNotNull())
        .select("symbol", "cohort", "sample_id")
        .distinct()
        .groupBy("symbol")
        .agg(
            F.count_if(F.col("cohort") == "case").alias("case_carriers"),
            F.count_if(F.col("cohort") == "control").alias("control_carriers"),
        )
    )
    genes = carriers.crossJoin(F.broadcast(sizes))  # `sizes` is one row
    tested = benjamini_hochberg(fisher_exact(genes, "case_carriers", "cases", "control_carriers", "controls"))
    a, b = F.col("case_carriers"), F.col("control_carriers")
    return tested.select(
        "symbol",
        "case_carriers",
        "control_carriers",
        F.try_divide(a, F.col("cases")).alias("case_share"),
        F.try_divide(b, F.col("controls")).alias("control_share"),
        F.try_divide(a * (F.col("controls") - b), b * (F.col("cases") - a)).alias("odds_ratio"),
        "p_value",
        "q_value",
    )
