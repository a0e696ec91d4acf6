"""What many filter settings would leave, counted in one pass.

Every setting is one bit of a number. A row's thresholds tell which settings keep it, and the
numbers of a variant's rows combine by "or". So rows are not repeated per setting, and
neither the ranking nor the carrier join runs more than once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrierscope.operators.prioritize import carriers, join_carriers

# rarity column by its frequency threshold; values of pLI, CADD percentile and number of gene lists
RARITY = {0.01: "rare1", 0.05: "rare2"}
MIN_PLI = (0.5, 0.7, 0.9)
MIN_CADD = (0.5, 0.7, 0.9)
MIN_LISTS = (1, 2, 3)


def _settings_where(settings: list[tuple], place: int, passes: Callable[[float], Column]) -> Column:
    """The bits of the settings whose threshold at `place` the row passes."""
    parts = []
    for value in dict.fromkeys(x[place] for x in settings):
        bits = sum(1 << i for i, x in enumerate(settings) if x[place] == value)
        parts.append(F.when(passes(value), F.lit(bits).cast("long")).otherwise(0))
    return reduce(Column.bitwiseOR, parts)


def threshold_grid(
    ranked: DataFrame,
    counts: DataFrame,
    roster: DataFrame,
    min_pli: tuple[float, ...] = MIN_PLI,
    min_cadd: tuple[float, ...] = MIN_CADD,
    min_lists: tuple[int, ...] = MIN_LISTS,
) -> DataFrame:
    """Distinct variants, symbols and samples left by each setting, per cohort.

    ranked: annotation rows of both cohorts with rarity, scores and list counts. A setting
    keeps transcript rows that aren't common and pass either both scores or the number
    of lists. Only variants with a carrier in their cohort count. Every setting has a row for
    `case` and `control`, also where nothing is left. At most 63 settings fit.
    """
    settings = list(product(RARITY, min_pli, min_cadd, min_lists))
    if len(settings) > 63:
        raise ValueError(f"{len(settings)} settings, but 63 at most can be counted at once")
    rare = _settings_where(settings, 0, lambda x: F.col(RARITY[x]) != "false")
    pli = _settings_where(settings, 1, lambda x: F.col("pli") >= x)
    cadd = _settings_where(settings, 2, lambda x: F.col("cadd_pct") >= x)
    lists = _settings_where(settings, 3, lambda x: F.col("n_lists") >= x)
    kept = (
        ranked.where("impact <> 'MODIFIER' and feature_type = 'Transcript'")
        .select("cohort", "variant_key", "symbol", rare.bitwiseAND(pli.bitwiseAND(cadd).bitwiseOR(lists)).alias("settings"))
        .where("settings <> 0")
        .groupBy("cohort", "variant_key", "symbol")
        .agg(F.bit_or("settings").alias("settings"))
    )
    hits = join_carriers(kept, carriers(counts, roster, keys=kept.select("variant_key").distinct()))
    things = {"variants": "variant_key", "symbols": "symbol", "samples": "sample_id"}
    named = F.array(*[F.struct(F.lit(what).alias("what"), F.col(column).alias("thing")) for what, column in things.items()])
    distinct = (
        hits.select("cohort", "settings", F.inline(named))
        .where("thing is not null")
        .groupBy("cohort", "what", "thing")
        .agg(F.bit_or("settings").alias("settings"))
    )
    bits = F.filter(F.sequence(F.lit(0), F.lit(len(settings) - 1)), lambda i: F.getbit("settings", i) == 1)
    found = (
        distinct.groupBy("cohort", "what", "settings")
        .agg(F.count("*").alias("n"))
        .select("cohort", "what", "n", F.explode(bits).alias("setting"))
        .groupBy("setting", "cohort")
        .agg(*[F.sum(F.when(F.col("what") == what, F.col("n"))).alias(what) for what in things])
    )
    grid = ranked.sparkSession.createDataFrame(
        [(i, *x, cohort) for i, x in enumerate(settings) for cohort in ("case", "control")],
        "setting int, rare_at double, min_pli double, min_cadd double, min_lists int, cohort string",
    )
    return grid.join(found, ["setting", "cohort"], "left").select(
        "rare_at", "min_pli", "min_cadd", "min_lists", "cohort", *[F.coalesce(what, F.lit(0)).alias(what) for what in things]
    )
