"""Summaries of curated case hits: cohort totals, burdens, spectra, densities.

Input is the curated hit table (variant_key, gene, symbol, feature, impact,
consequence, rare2, pli, n_lists, cadd_raw, sample_id, alt_count, ...). Where
a summary counts distinct values, repeated hits count once. Every summary is a
grouped aggregate; the only driver-side values are single-row statistics.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carrierscope.functions import kde_bandwidth

GRID = 512
# Cells per bandwidth that values are gathered in, and bandwidths beyond which a kernel counts as 0.
CELLS = 512
REACH = 6


def cohort_report(hits: DataFrame) -> DataFrame:
    """(metric, value) rows: totals, distinct variants per impact, and the mean
    and sample standard deviation of per-sample distinct sites, genes and
    transcripts (over samples with hits)."""
    totals = hits.agg(
        F.count_distinct("variant_key").cast("double").alias("variants"),
        F.count_distinct(F.when(F.col("rare2") == "NOB", F.col("variant_key"))).cast("double").alias("nob_variants"),
        F.count_distinct("gene").cast("double").alias("genes"),
        F.count_distinct("feature").cast("double").alias("transcripts"),
    ).unpivot([], ["variants", "nob_variants", "genes", "transcripts"], "metric", "value")
    by_impact = (
        hits.groupBy("impact")
        .agg(F.count_distinct("variant_key").cast("double").alias("value"))
        .select(F.concat(F.lit("variants_"), F.col("impact")).alias("metric"), "value")
    )
    per_sample = hits.groupBy("sample_id").agg(
        F.count_distinct("variant_key").alias("sites"),
        F.count_distinct("gene").alias("genes"),
        F.count_distinct("feature").alias("transcripts"),
    )
    stats = per_sample.agg(
        *[f(F.col(c)).alias(f"{name}_{c}") for c in ("sites", "genes", "transcripts")
          for name, f in (("mean", F.avg), ("sd", F.stddev_samp))]
    )
    names = [f"{name}_{c}" for c in ("sites", "genes", "transcripts") for name in ("mean", "sd")]
    stats = stats.unpivot([], names, "metric", "value")
    return totals.unionByName(by_impact).unionByName(stats)


def multi_hit_genes(hits: DataFrame, by: str = "gene") -> DataFrame:
    """Per sample and gene, distinct variants per impact where above 1;
    HIGH and MODERATE spread to columns, null where not above 1."""
    counts = (
        hits.groupBy("sample_id", by, "impact")
        .agg(F.count_distinct("variant_key").alias("n"))
        .where(F.col("n") > 1)
    )
    return (
        counts.groupBy("sample_id", by)
        .pivot("impact", ["HIGH", "MODERATE"])
        .agg(F.first("n"))
        .withColumnRenamed("HIGH", "high")
        .withColumnRenamed("MODERATE", "moderate")
        .where(F.col("high").isNotNull() | F.col("moderate").isNotNull())
    )


def gene_burden(hits: DataFrame, impacts=("HIGH", "MODERATE"), min_total: int | None = None) -> DataFrame:
    """Distinct (variant, sample) pairs per gene and impact, and their total.

    An impact without pairs is null; `min_total` keeps totals strictly above it.
    """
    pairs = hits.where(F.col("impact").isin(*impacts)).select("gene", "impact", "variant_key", "sample_id").distinct()
    cols = {i: F.nullif(F.count_if(F.col("impact") == i), F.lit(0)).alias(i.lower()) for i in impacts}
    out = pairs.groupBy("gene").agg(*cols.values())
    total = sum((F.coalesce(F.col(i.lower()), F.lit(0)) for i in impacts), F.lit(0))
    out = out.withColumn("total", total.cast("long"))
    if min_total is not None:
        out = out.where(F.col("total") > min_total)
    return out


def _stats(values: DataFrame, value: str, group: list[str]) -> DataFrame:
    return values.groupBy(*group).agg(
        F.count(value).alias("_n"),
        F.stddev_samp(value).alias("_sd"),
        F.percentile(F.col(value), F.array(*[F.lit(q) for q in (0.0, 0.25, 0.75, 0.95, 0.99, 1.0)])).alias("_q"),
        F.min(value).alias("_min"),
        F.max(value).alias("_max"),
        F.first(value).alias("_first"),
    )


def _bandwidth_expr() -> F.Column:
    """The normal-reference bandwidth as a column over the `_stats` columns."""
    sd = F.coalesce(F.col("_sd"), F.lit(0.0))
    iqr = F.get(F.col("_q"), 2) - F.get(F.col("_q"), 1)
    lo = F.least(sd, iqr / 1.34)
    lo = F.when(lo == 0, sd).otherwise(lo)
    lo = F.when(lo == 0, F.abs(F.col("_first"))).otherwise(lo)
    lo = F.when(lo == 0, F.lit(1.0)).otherwise(lo)
    return F.lit(0.9) * lo * F.pow(F.col("_n").cast("double"), F.lit(-0.2))


def _in_cells(weighted: DataFrame, group: list[str], value: str) -> DataFrame:
    """The weights moved to the borders of cells CELLS times narrower than the bandwidth.

    A value's weight is shared between both borders of its cell by its distance to
    them, which changes no density by more than a millionth of a kernel's height.
    The number of borders does not grow with the number of values.
    """
    place = F.col(value) * CELLS / F.col("_h")
    low = F.floor(place)
    borders = F.array(
        F.struct(low.alias("cell"), (F.col("_w") * (low + 1 - place)).alias("w")),
        F.struct((low + 1).alias("cell"), (F.col("_w") * (place - low)).alias("w")),
    )
    shared = weighted.select(*group, "_from", "_to", "_h", "_n", F.inline(borders)).where("w > 0")
    cells = shared.groupBy(*group, "_from", "_to", "_h", "_n", "cell").agg(F.sum("w").alias("_w"))
    return cells.withColumn(value, F.col("cell") * F.col("_h") / CELLS).drop("cell")


def _density_on_grid(weighted: DataFrame, group: list[str], value: str) -> DataFrame:
    """Sum of Gaussian kernels of the (value, _w) rows at each of the GRID points.

    Values are gathered in cells first. Each cell adds to the points within REACH
    bandwidths, and with no weight to all others, so that every point has a row.
    """
    weighted = _in_cells(weighted, group, value)
    step = (F.col("_to") - F.col("_from")) / F.lit(GRID - 1)

    def point(x: F.Column, otherwise: int) -> F.Column:
        """The grid point next to x; with a grid of no width, `otherwise`."""
        place = F.coalesce(F.round(F.try_divide(x - F.col("_from"), step)), F.lit(otherwise))
        return F.least(F.greatest(place, F.lit(0)), F.lit(GRID - 1)).cast("int")

    reach = REACH * F.col("_h")
    near = F.sequence(point(F.col(value) - reach, 0), point(F.col(value) + reach, GRID - 1))
    every = weighted.groupBy(*group, "_from", "_to", "_h", "_n").agg(F.first(value).alias(value)).select(
        *group, value, F.lit(0.0).alias("_w"), "_from", "_to", "_h", "_n",
        F.explode(F.sequence(F.lit(0), F.lit(GRID - 1))).alias("point"),
    )
    x = F.col("_from") + F.col("point") * (F.col("_to") - F.col("_from")) / F.lit(GRID - 1)
    z = (x - F.col(value)) / F.col("_h")
    contrib = F.col("_w") * F.exp(-(z * z) / 2)
    norm = F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))
    return (
        weighted.select(*group, value, "_w", "_from", "_to", "_h", "_n", F.explode(near).alias("point"))
        .unionByName(every)
        .groupBy(*group, "point", "_from", "_to", "_h", "_n")
        .agg(F.sum(contrib).alias("_s"))
        .select(
            *group,
            F.col("point").cast("int"),
            x.alias("x"),
            (F.col("_s") / norm).alias("density"),
        )
    )


def burden_distribution(burden: DataFrame) -> DataFrame:
    """Kernel density of the per-gene totals on GRID points spanning three
    bandwidths beyond the data, with each point's quantile band (how many of
    the 0, 0.95, 0.99 and 1 quantiles are <= x)."""
    s = _stats(burden, "total", []).first()
    if s is None or not s["_n"]:
        return burden.sparkSession.createDataFrame(
            [], "point int, x double, density double, band int"
        )
    q = s["_q"]
    h = kde_bandwidth(s["_n"], s["_sd"], q[1], q[2], s["_first"])
    lo, hi = s["_min"] - 3 * h, s["_max"] + 3 * h
    weighted = burden.groupBy(F.col("total").cast("double").alias("v")).agg(
        F.count(F.lit(1)).alias("_w")
    ).select(
        "v", "_w",
        F.lit(float(lo)).alias("_from"), F.lit(float(hi)).alias("_to"),
        F.lit(float(h)).alias("_h"), F.lit(int(s["_n"])).alias("_n"),
    )
    dens = _density_on_grid(weighted, [], "v")
    band = sum((F.when(F.lit(float(v)) <= F.col("x"), 1).otherwise(0) for v in (q[0], q[3], q[4], q[5])), F.lit(0))
    return dens.select("point", "x", "density", band.cast("int").alias("band"))


def score_density(hits: DataFrame, scores=("cadd_raw", "pli")) -> DataFrame:
    """Kernel density of each score per impact over hit rows (not
    deduplicated), on GRID points from the group's minimum to its maximum;
    groups with fewer than two rows are left out."""
    stack = F.explode(
        F.array(*[F.struct(F.lit(c).alias("score"), F.col(c).cast("double").alias("v")) for c in scores])
    ).alias("_s")
    long = hits.select("impact", stack).select("_s.score", "impact", "_s.v").where(F.col("v").isNotNull())
    group = ["score", "impact"]
    stats = _stats(long, "v", group).where(F.col("_n") >= 2).select(
        *group, "_n", F.col("_min").alias("_from"), F.col("_max").alias("_to"), _bandwidth_expr().alias("_h")
    )
    weighted = long.groupBy(*group, "v").agg(F.count(F.lit(1)).alias("_w")).join(stats, group)
    return _density_on_grid(weighted, group, "v")


def variants_per_sample(hits: DataFrame) -> DataFrame:
    return hits.groupBy("sample_id", "impact").agg(F.count_distinct("variant_key").alias("n"))


def genes_by_list_count(hits: DataFrame) -> DataFrame:
    return hits.groupBy("sample_id", "n_lists").agg(F.count_distinct("gene").alias("n"))


def consequence_spectrum(hits: DataFrame) -> DataFrame:
    """Distinct variants per sample, impact and first comma-separated consequence term."""
    return hits.groupBy(
        "sample_id", "impact", F.substring_index("consequence", ",", 1).alias("first_term")
    ).agg(F.count_distinct("variant_key").alias("n"))


def features_per_sample(hits: DataFrame) -> DataFrame:
    """Per sample, distinct symbols (a null symbol counts as one value) and
    distinct transcripts, in long form."""
    wide = hits.groupBy("sample_id").agg(
        (F.count_distinct("symbol") + F.max(F.col("symbol").isNull().cast("long"))).alias("genes"),
        F.count_distinct("feature").alias("transcripts"),
    )
    return wide.unpivot("sample_id", ["genes", "transcripts"], "measure", "n")


def score_profile(hits: DataFrame) -> DataFrame:
    """Distinct (sample, pLI, CADD, list count, impact) points, each with the
    number of distinct sample-free profiles that have both scores."""
    cols = ["pli", "cadd_raw", "n_lists", "impact"]
    n_profiles = (
        hits.where(F.col("pli").isNotNull() & F.col("cadd_raw").isNotNull())
        .select(*cols)
        .distinct()
        .count()
    )
    return hits.select("sample_id", *cols).distinct().withColumn("n_profiles", F.lit(n_profiles).cast("long"))


def shared_genes(hits: DataFrame) -> DataFrame:
    """Per impact and symbol: distinct (variant, sample) pairs where above 1,
    and the true number of distinct samples."""
    return (
        hits.groupBy("impact", "symbol")
        .agg(
            F.count_distinct("variant_key", "sample_id").alias("pairs"),
            F.count_distinct("sample_id").alias("samples"),
        )
        .where(F.col("pairs") > 1)
    )


def zygosity_class(impact: F.Column, alt_count: F.Column) -> F.Column:
    return (
        F.when((impact == "HIGH") & (alt_count == 2), "highHom")
        .when((impact == "HIGH") & (alt_count == 1), "highHet")
        .when((impact == "MODERATE") & (alt_count == 2), "ModHom")
        .otherwise("ModHet")
    )


def gene_sample_matrix(hits: DataFrame) -> DataFrame:
    """Counts per scope ('shared', 'private', 'all'), sample, symbol and zygosity class.

    Distinct (variant, impact, symbol, sample, dosage) rows; a symbol is
    shared within an impact when it has more than one such row. The group
    size is an aggregate joined back null-safely on (impact, symbol).
    """
    r = hits.select("variant_key", "impact", "symbol", "sample_id", "alt_count").distinct()
    m = r.groupBy("impact", "symbol").agg(F.count(F.lit(1)).alias("_m"))
    joined = r.alias("r").join(
        m.alias("m"),
        (F.col("r.impact") == F.col("m.impact")) & F.col("r.symbol").eqNullSafe(F.col("m.symbol")),
    ).select("r.*", "m._m")
    scopes = F.array(F.lit("all"), F.when(F.col("_m") > 1, "shared").otherwise("private"))
    return (
        joined.select(
            F.explode(scopes).alias("scope"),
            "sample_id",
            "symbol",
            zygosity_class(F.col("impact"), F.col("alt_count")).alias("class"),
        )
        .groupBy("scope", "sample_id", "symbol", "class")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def rank_genes(counts: DataFrame, value: str = "pairs") -> DataFrame:
    """Symbols ordered by the mean of their count rows (ascending, ties by
    symbol, null symbol last). Runs over the symbol-sized result."""
    means = counts.groupBy("symbol").agg(F.avg(value).alias(f"mean_{value}"))
    w = Window.orderBy(F.col(f"mean_{value}").asc(), F.col("symbol").asc_nulls_last())
    return means.withColumn("rank", F.row_number().over(w).cast("int"))
