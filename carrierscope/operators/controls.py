"""Seeded control resampling and control carrier rates.

The resampling procedure draws `iterations` random sets of `n` controls and,
per gene symbol, averages the share of each draw that carries a prioritised
variant. Re-reading the carriers once per draw is loop-invariant work; here
the carriers are joined once and weighted by how often each control was drawn:

    grand_mean(symbol) = sum over distinct carriers c of times_drawn(c) / (n * iterations)

which equals the mean over draws with misses counted as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carrierscope.operators.prioritize import roster_members


def _draw_order(seed: int) -> F.Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("draw").cast("string"), F.col("sample_id")))


def draw_controls(roster: DataFrame, n: int = 10, iterations: int = 100, seed: int = 42) -> DataFrame:
    """`iterations` independent draws of exactly `n` distinct controls.

    A draw orders the controls by md5('seed:draw:sample_id') and takes the
    first n, so the result depends only on the seed and the roster, never on
    partitioning. The row_number filter is planned as a per-partition top-n
    before the shuffle. Raises ValueError when the roster has fewer than n
    controls.
    """
    controls = roster_members(roster, "control").select("sample_id")
    available = controls.count()
    if available < n:
        raise ValueError(f"cannot draw {n} controls from a roster of {available}")
    slots = controls.select(
        "sample_id", F.explode(F.sequence(F.lit(1), F.lit(iterations))).alias("draw")
    )
    w = Window.partitionBy("draw").orderBy(_draw_order(seed), "sample_id")
    return (
        slots.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= n)
        .select(F.col("draw").cast("int"), "sample_id")
    )


def carrier_pairs(control_hits: DataFrame) -> DataFrame:
    """Distinct (symbol, sample_id) among control carrier rows with a symbol.

    Collapses a gene's many variants and transcripts before any further
    shuffle, so a gene holding a large share of rows costs one row per carrier.
    """
    return control_hits.where(F.col("symbol").isNotNull()).select("symbol", "sample_id").distinct()


def carrier_rate_by_draw(control_hits: DataFrame, draws: DataFrame, n: int = 10) -> DataFrame:
    """Per draw and symbol, distinct drawn carriers / n (only symbols hit in the draw)."""
    return (
        carrier_pairs(control_hits)
        .join(draws, "sample_id")
        .groupBy("draw", "symbol")
        .agg((F.count(F.lit(1)) / F.lit(n)).alias("rate"))
    )


def control_gene_rates(
    control_hits: DataFrame,
    draws: DataFrame,
    n: int = 10,
    iterations: int = 100,
    threshold: float = 0.5,
) -> DataFrame:
    """grand_mean per symbol with a control carrier, and discard = grand_mean > threshold."""
    times = draws.groupBy("sample_id").agg(F.count(F.lit(1)).alias("_times"))
    return (
        carrier_pairs(control_hits)
        .join(times, "sample_id", "left")
        .groupBy("symbol")
        .agg((F.coalesce(F.sum("_times"), F.lit(0)) / F.lit(n * iterations)).alias("grand_mean"))
        .withColumn("discard", F.col("grand_mean") > F.lit(threshold))
    )


def genes_to_discard(rates: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Symbols whose mean control rate is strictly above the threshold."""
    return rates.where(F.col("grand_mean") > threshold).select("symbol")


def exact_control_rate(control_hits: DataFrame, roster: DataFrame) -> DataFrame:
    """Per symbol, distinct control carriers / distinct roster controls.

    The roster size is one scalar aggregate; the numerator is a grouped count.
    """
    n_controls = roster_members(roster, "control").count()
    return (
        carrier_pairs(control_hits)
        .groupBy("symbol")
        .agg((F.count(F.lit(1)) / F.lit(max(n_controls, 1))).alias("rate"))
    )


def _draw_sql(n: int = 10, iterations: int = 100, seed: int = 42) -> str:
    return f"""
  select draw::int as draw, sample_id from (
    select d.draw, c.sample_id,
           row_number() over (partition by d.draw
               order by md5(concat_ws(':', '{seed}', d.draw::varchar, c.sample_id)), c.sample_id) as r
    from (select distinct sample_id from sample_roster where cohort = 'control') c,
         range(1, {iterations + 1}) d(draw)
  ) where r <= {n}
"""


DRAW_CONTROLS_SQL = _draw_sql()
