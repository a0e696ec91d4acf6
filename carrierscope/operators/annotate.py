"""Enrich, key, deduplicate, classify and rank annotation rows.

Input is the annotator's tab table (`vep_annotations`): text columns, '-' for
missing, plus a cohort tag. Population frequency columns are found by name, so
tables with other populations work alike. The chain is

    dedupe -> clean and key -> pLI -> gene-list count -> rarity -> CADD percentile

and runs over every cohort and chromosome in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carrierscope.config import ALL_AF_COLUMNS, PRESETS, Preset, VEP_COLUMNS
from carrierscope.functions import (
    chrom_of_key,
    dash_null,
    numeric_or_zero,
    ratio_half_up,
    variant_key,
)

RAW_COLUMNS = VEP_COLUMNS + ("cohort",)


def af_name(column: str) -> str:
    """Lower snake case name of a frequency column."""
    return column.lower()


def dedupe_annotations(vep: DataFrame) -> DataFrame:
    """Whole-row distinct over every column of the table, the cohort included.

    Must run before ranking: duplicates would change the percentile's
    denominator.
    """
    return vep.distinct()


def annotation_counts(vep: DataFrame) -> DataFrame:
    """Each distinct annotation row with how often it occurs (partial
    aggregation combines repeats before the shuffle)."""
    return (
        vep.groupBy(*vep.columns)
        .agg(F.count(F.lit(1)).alias("n"))
        .select("Uploaded_variation", "Feature", "cohort", "n")
    )


def frequency_columns(vep: DataFrame) -> list[str]:
    """The table's population frequency columns: names that contain AF, but for the overall maximum."""
    return [c for c in vep.columns if "AF" in c and c != "MAX_AF"]


def clean_annotations(vep: DataFrame, af_columns=None) -> DataFrame:
    """Typed, keyed annotation rows.

    Frequencies and CADD become doubles with missing or non-numeric text as
    0.0; `variant_key` is the location without 'chr', ':/', and the allele;
    the symbol '-' becomes null. Of the frequency columns only their largest
    and smallest value are kept (`af_hi`, `af_lo`): that is all rarity needs,
    and it keeps the plan narrow. `af_columns` defaults to `frequency_columns`.
    """
    key = variant_key("Location", "Allele")
    return vep.select(
        F.col("cohort"),
        key.alias("variant_key"),
        chrom_of_key(key).alias("chrom"),
        F.col("Uploaded_variation").alias("uploaded_variation"),
        F.col("Gene").alias("gene"),
        dash_null("SYMBOL").alias("symbol"),
        F.col("Feature").alias("feature"),
        F.col("Feature_type").alias("feature_type"),
        F.col("IMPACT").alias("impact"),
        F.col("Consequence").alias("consequence"),
        *frequency_range(frequency_columns(vep) if af_columns is None else af_columns),
        numeric_or_zero("CADD_RAW").alias("cadd_raw"),
        numeric_or_zero("CADD_PHRED").alias("cadd_phred"),
    )


def frequency_range(af_columns) -> list:
    """`af_hi` and `af_lo`: largest and smallest of the frequency columns read as numbers."""
    af = F.array(*[numeric_or_zero(c) for c in af_columns])
    return [F.array_max(af).alias("af_hi"), F.array_min(af).alias("af_lo")]


def rarity_class(threshold: float, hi: str = "af_hi", lo: str = "af_lo"):
    """'NOB' if every frequency is 0, 'true' if all are <= threshold, else 'false'."""
    hi, lo = F.col(hi), F.col(lo)
    return (
        F.when((hi == 0) & (lo == 0), F.lit("NOB"))
        .when(hi <= threshold, F.lit("true"))
        .otherwise(F.lit("false"))
    )


def classify_rarity(rows: DataFrame, t1: float = 0.01, t2: float = 0.05) -> DataFrame:
    """Adds rare1 and rare2 from the frequency range and drops the range."""
    return rows.withColumns({"rare1": rarity_class(t1), "rare2": rarity_class(t2)}).drop(
        "af_hi", "af_lo"
    )


def pli_by_transcript(pli: DataFrame) -> DataFrame:
    """Largest pLI per transcript; a small gene-level dimension."""
    return pli.groupBy(F.col("transcript").alias("feature")).agg(F.max("pli").alias("pli"))


def lists_by_gene(members: DataFrame, lists=None) -> DataFrame:
    """Number of distinct gene lists per gene, optionally among named lists only."""
    if lists is not None:
        members = members.where(F.col("list_name").isin(*lists))
    return members.groupBy("gene").agg(
        F.count_distinct("list_name").cast("int").alias("n_lists")
    )


def join_pli(rows: DataFrame, pli: DataFrame, fill: float | None = 0.0) -> DataFrame:
    """Left join of the transcript's pLI; unmatched or null pLI becomes `fill`.

    The lookup is a fixed, transcript-sized dimension: Spark's size-checked
    broadcast (or the adaptive planner at run time) turns this into a
    map-side join, and falls back to a sort-merge join beyond the threshold.
    """
    out = rows.join(pli_by_transcript(pli), "feature", "left")
    if fill is not None:
        out = out.withColumn("pli", F.coalesce("pli", F.lit(fill)))
    return out


def join_gene_lists(rows: DataFrame, members: DataFrame, lists=None) -> DataFrame:
    """Left join of the gene's list count; unlisted genes get 0."""
    return rows.join(lists_by_gene(members, lists), "gene", "left").withColumn(
        "n_lists", F.coalesce("n_lists", F.lit(0))
    )


def join_list_flags(rows: DataFrame, members: DataFrame, lists) -> DataFrame:
    """Adds one column per named gene list: 1 if the row's gene is on it, else 0."""
    flags = members.groupBy("gene").pivot("list_name", list(lists)).agg(F.lit(1))
    return rows.join(flags, "gene", "left").fillna(0, list(lists))


def cadd_percentile(
    rows: DataFrame,
    by=("cohort", "chrom"),
    score: str = "cadd_raw",
    out: str = "cadd_pct",
    bucket_width: float = 0.5,
    imputed: float = 0.0,
    spread: int = 256,
    spread_by: tuple[str, ...] = (),
) -> DataFrame:
    """percent_rank of `score` within each `by` group, rounded half up to 3 decimals.

    rank = rows of the group with a strictly lower score, divided by
    (rows - 1); ties share the lowest rank and a lone row gets 0. A window
    per chromosome would put a whole chromosome into one task, so instead:
    count rows per distinct score (repeats, such as the imputed 0, combine
    map-side), prefix-sum the per-bucket totals of a small bucket table,
    rank distinct scores within each score bucket, and join the rank back.
    The `imputed` score of rows without one can hold most of a chromosome; in
    that join its rows are spread over `spread` keys by a hash of the columns
    `spread_by`, or of the whole row if none are named.
    """
    by = list(by)
    counts = (
        rows.groupBy(*by, score)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_b", F.floor(F.col(score) / F.lit(bucket_width)))
    )
    buckets = counts.groupBy(*by, "_b").agg(F.sum("_n").alias("_bn"))
    prior = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        *by,
        "_b",
        F.coalesce(F.sum("_bn").over(prior), F.lit(0)).alias("_before"),
        F.sum("_bn").over(Window.partitionBy(*by)).alias("_total"),
    )
    within = (
        Window.partitionBy(*by, "_b").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = counts.withColumn("_within", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    ranks = counts.join(buckets, [*by, "_b"]).select(
        *by,
        score,
        ratio_half_up(F.col("_before") + F.col("_within"), F.col("_total") - 1).alias(out),
    )
    missing = F.col(score) == imputed
    slots = F.when(missing, F.sequence(F.lit(0), F.lit(spread - 1))).otherwise(F.array(F.lit(0)))
    ranks = ranks.withColumn("_slot", F.explode(slots))
    slot = F.when(missing, F.pmod(F.xxhash64(*(spread_by or rows.columns)), F.lit(spread)).cast("int")).otherwise(F.lit(0))
    return rows.withColumn("_slot", slot).join(ranks, [*by, score, "_slot"], "left").drop("_slot")


ANNOTATED_COLUMNS = (
    "cohort", "variant_key", "chrom", "gene", "symbol", "feature", "feature_type",
    "impact", "consequence", "rare1", "rare2", "pli", "n_lists", "cadd_raw", "cadd_pct",
)


def annotate(
    vep: DataFrame,
    pli: DataFrame,
    members: DataFrame,
    preset: Preset = PRESETS["current"],
    t1: float = 0.01,
    t2: float = 0.05,
    stage_dir: str | None = None,
) -> DataFrame:
    """The whole enrichment chain for every cohort and chromosome at once.

    The percentile reads the deduplicated rows twice (score counts, and the
    rows the ranks join back to). With `stage_dir`, the narrow enriched rows
    are written there once and both reads scan that table, so the
    whole-row distinct - the widest shuffle of the job - runs once, and the
    stored table cuts the lineage for recovery.
    """
    raw = dedupe_annotations(vep) if preset.dedupe else vep
    rows = clean_annotations(raw, preset.af_columns)
    rows = join_pli(rows, pli)
    rows = join_gene_lists(rows, members, preset.gene_lists)
    rows = classify_rarity(rows, t1, t2)
    if stage_dir is not None:
        rows.write.mode("overwrite").parquet(stage_dir)
        rows = vep.sparkSession.read.parquet(stage_dir)
    rows = cadd_percentile(rows, spread_by=("variant_key",))
    return rows.select(*ANNOTATED_COLUMNS)


# The same questions as DuckDB SQL over the tables as views; the tests compare the queries with them.

_KEYED_SQL = """
  select *, regexp_replace(Location, '^chr', '') || ':/' || Allele as variant_key,
         split_part(regexp_replace(Location, '^chr', ''), ':', 1) as chrom
  from {src}
"""

_AF = [c for c in ALL_AF_COLUMNS if c != "MAX_AF"]
_AF_NUM = ", ".join(f"coalesce(try_cast({c} as double), 0.0)" for c in _AF)

_RARITY_SQL = f"""
  case when greatest({_AF_NUM}) = 0 and least({_AF_NUM}) = 0 then 'NOB'
       when greatest({_AF_NUM}) <= {{t}} then 'true' else 'false' end
"""

DEDUPE_ANNOTATIONS_SQL = f"""
select Uploaded_variation, Feature, cohort, count(*) as n
from vep_annotations
group by {", ".join(RAW_COLUMNS)}
"""

CLASSIFY_RARITY_SQL = f"""
select variant_key, Feature as feature, cohort,
       {_RARITY_SQL.format(t=0.01)} as rare1,
       {_RARITY_SQL.format(t=0.05)} as rare2
from ({_KEYED_SQL.format(src="vep_annotations")})
"""

_DISTINCT_KEYED = _KEYED_SQL.format(src="(select distinct * from vep_annotations)")

CADD_PERCENTILE_SQL = f"""
with r as (
  select variant_key, Feature as feature, cohort, chrom,
         coalesce(try_cast(CADD_RAW as double), 0.0) as cadd_raw
  from ({_DISTINCT_KEYED})
), k as (
  select *, (rank() over (partition by cohort, chrom order by cadd_raw) - 1) as b,
         count(*) over (partition by cohort, chrom) - 1 as d
  from r
)
select variant_key, feature, cohort, chrom, cadd_raw,
       case when d = 0 then 0.0 else ((2000 * b + d) // (2 * d)) / 1000 end as cadd_pct
from k
"""

JOIN_LOOKUPS_SQL = """
select v.Feature as feature, v.Gene as gene, v.cohort,
       coalesce(p.pli, 0.0) as pli, coalesce(g.n_lists, 0)::int as n_lists
from vep_annotations v
left join (select transcript, max(pli) as pli from transcript_pli group by 1) p
  on v.Feature = p.transcript
left join (select gene, count(distinct list_name) as n_lists from gene_list_members group by 1) g
  on v.Gene = g.gene
"""

ANNOTATE_COHORT_SQL = f"""
with r as (
  select cohort, variant_key, chrom, Gene as gene, nullif(SYMBOL, '-') as symbol,
         Feature as feature, Feature_type as feature_type, IMPACT as impact,
         Consequence as consequence,
         {_RARITY_SQL.format(t=0.01)} as rare1,
         {_RARITY_SQL.format(t=0.05)} as rare2,
         coalesce(try_cast(CADD_RAW as double), 0.0) as cadd_raw
  from ({_DISTINCT_KEYED})
), k as (
  select *, (rank() over (partition by cohort, chrom order by cadd_raw) - 1) as b,
         count(*) over (partition by cohort, chrom) - 1 as d
  from r
)
select k.cohort, k.variant_key, k.chrom, k.gene, k.symbol, k.feature, k.feature_type,
       k.impact, k.consequence, k.rare1, k.rare2,
       coalesce(p.pli, 0.0) as pli, coalesce(g.n_lists, 0)::int as n_lists, k.cadd_raw,
       case when d = 0 then 0.0 else ((2000 * b + d) // (2 * d)) / 1000 end as cadd_pct
from k
left join (select transcript, max(pli) as pli from transcript_pli group by 1) p
  on k.feature = p.transcript
left join (select gene, count(distinct list_name) as n_lists from gene_list_members group by 1) g
  on k.gene = g.gene
"""
