"""Report queries over the curated case hits of one table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carrierscope.operators import report as R
from carrierscope.plans.cohort import CASE_HITS_SQL, CURATE_HITS_SQL, curated_table, staged_job


def _hits(spark: SparkSession, root: str) -> DataFrame:
    """The curated hits, written once and read back for the summary."""
    return curated_table(spark, root)


def cohort_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.cohort_report(_hits(spark, root))


def multi_hit_genes(spark: SparkSession, root: str) -> DataFrame:
    return R.multi_hit_genes(_hits(spark, root))


def gene_burden(spark: SparkSession, root: str) -> DataFrame:
    return R.gene_burden(_hits(spark, root))


def burden_distribution(spark: SparkSession, root: str) -> DataFrame:
    return R.burden_distribution(R.gene_burden(_hits(spark, root)))


def variants_per_sample(spark: SparkSession, root: str) -> DataFrame:
    return R.variants_per_sample(_hits(spark, root))


def genes_by_list_count(spark: SparkSession, root: str) -> DataFrame:
    return R.genes_by_list_count(_hits(spark, root))


def consequence_spectrum(spark: SparkSession, root: str) -> DataFrame:
    return R.consequence_spectrum(_hits(spark, root))


def features_per_sample(spark: SparkSession, root: str) -> DataFrame:
    return R.features_per_sample(_hits(spark, root))


def score_density(spark: SparkSession, root: str) -> DataFrame:
    return R.score_density(_hits(spark, root))


def score_profile(spark: SparkSession, root: str) -> DataFrame:
    return R.score_profile(_hits(spark, root))


def shared_genes(spark: SparkSession, root: str) -> DataFrame:
    return R.shared_genes(_hits(spark, root))


def gene_sample_matrix(spark: SparkSession, root: str) -> DataFrame:
    return R.gene_sample_matrix(_hits(spark, root))


def rank_genes(spark: SparkSession, root: str) -> DataFrame:
    return R.rank_genes(R.shared_genes(_hits(spark, root)))


def high_burden_genes(spark: SparkSession, root: str) -> DataFrame:
    """Genes with more than 20 distinct (variant, sample, impact) over HIGH,
    MODERATE and LOW case hits before curation, which would remove LOW ones:
    the gene list of the segment study."""
    hits = staged_job(spark, root, "high_burden_genes").cohort_hits("case")
    return R.gene_burden(hits, ("HIGH", "MODERATE", "LOW"), min_total=20)


# The same questions as DuckDB SQL over the tables as views; the tests compare the queries with them.

_H = f"with hits as ({CURATE_HITS_SQL})\n"

COHORT_REPORT_SQL = _H + """
, ps as (
  select sample_id, count(distinct variant_key) as sites, count(distinct gene) as genes,
         count(distinct feature) as transcripts
  from hits group by 1
)
select 'variants' as metric, count(distinct variant_key)::double as value from hits
union all select 'nob_variants', count(distinct case when rare2 = 'NOB' then variant_key end)::double from hits
union all select 'genes', count(distinct gene)::double from hits
union all select 'transcripts', count(distinct feature)::double from hits
union all select 'variants_' || impact, count(distinct variant_key)::double from hits group by impact
union all select 'mean_sites', avg(sites) from ps
union all select 'sd_sites', stddev_samp(sites) from ps
union all select 'mean_genes', avg(genes) from ps
union all select 'sd_genes', stddev_samp(genes) from ps
union all select 'mean_transcripts', avg(transcripts) from ps
union all select 'sd_transcripts', stddev_samp(transcripts) from ps
"""

MULTI_HIT_GENES_SQL = _H + """
, c as (
  select sample_id, gene, impact, count(distinct variant_key) as n from hits group by all having n > 1
)
select sample_id, gene, max(case when impact = 'HIGH' then n end) as high,
       max(case when impact = 'MODERATE' then n end) as moderate
from c where impact in ('HIGH', 'MODERATE') group by 1, 2
"""

_BURDEN = """
, p as (select distinct gene, impact, variant_key, sample_id from hits where impact in ('HIGH', 'MODERATE'))
, b as (
  select gene, nullif(count(*) filter (where impact = 'HIGH'), 0) as high,
         nullif(count(*) filter (where impact = 'MODERATE'), 0) as moderate
  from p group by 1
)
"""

HIGH_BURDEN_GENES_SQL = f"with hits as ({CASE_HITS_SQL})" + """
, p as (select distinct gene, impact, variant_key, sample_id from hits where impact in ('HIGH', 'MODERATE', 'LOW'))
, b as (
  select gene, nullif(count(*) filter (where impact = 'HIGH'), 0) as high,
         nullif(count(*) filter (where impact = 'MODERATE'), 0) as moderate,
         nullif(count(*) filter (where impact = 'LOW'), 0) as low
  from p group by 1
)
select gene, high, moderate, low, (coalesce(high, 0) + coalesce(moderate, 0) + coalesce(low, 0))::bigint as total
from b where coalesce(high, 0) + coalesce(moderate, 0) + coalesce(low, 0) > 20
"""

GENE_BURDEN_SQL = _H + _BURDEN + """
select gene, high, moderate, (coalesce(high, 0) + coalesce(moderate, 0))::bigint as total from b
"""

_KDE = """
, st as (
  select count(*) as n, stddev_samp(v) as sd,
         quantile_cont(v, 0.25) as q1, quantile_cont(v, 0.75) as q3,
         quantile_cont(v, 0.0) as q0, quantile_cont(v, 0.95) as q95,
         quantile_cont(v, 0.99) as q99, quantile_cont(v, 1.0) as q100,
         min(v) as lo, max(v) as hi, first(v) as v1
  from vals {group_by}
), bw as (
  select *, 0.9 * (case when least(coalesce(sd, 0), (q3 - q1) / 1.34) <> 0 then least(coalesce(sd, 0), (q3 - q1) / 1.34)
                        when coalesce(sd, 0) <> 0 then sd
                        when abs(v1) <> 0 then abs(v1) else 1.0 end) * pow(n, -0.2) as h
  from st
)
"""

BURDEN_DISTRIBUTION_SQL = _H + _BURDEN + """
, vals as (select (coalesce(high, 0) + coalesce(moderate, 0))::double as v from b)
""" + _KDE.format(group_by="") + """
, g as (
  select i::int as point, (lo - 3 * h) + i * ((hi + 3 * h) - (lo - 3 * h)) / 511 as x, * from bw, range(512) t(i)
)
select point, x,
       (select sum(exp(-(((x - v) / h) ^ 2) / 2)) from vals) / (n * h * sqrt(2 * pi())) as density,
       ((q0 <= x)::int + (q95 <= x)::int + (q99 <= x)::int + (q100 <= x)::int) as band
from g
"""

SCORE_DENSITY_SQL = _H + """
, vals as (
  select 'cadd_raw' as score, impact, cadd_raw::double as v from hits where cadd_raw is not null
  union all select 'pli', impact, pli::double from hits where pli is not null
)
""" + _KDE.format(group_by="group by score, impact").replace(
    "select count(*) as n,", "select score, impact, count(*) as n,"
) + """
, g as (
  select score, impact, n, h, i::int as point, lo + i * (hi - lo) / 511 as x
  from bw, range(512) t(i) where n >= 2
)
select g.score, g.impact, g.point, g.x,
       sum(exp(-(((g.x - v.v) / g.h) ^ 2) / 2)) / (g.n * g.h * sqrt(2 * pi())) as density
from g join vals v on g.score = v.score and g.impact = v.impact
group by g.score, g.impact, g.point, g.x, g.n, g.h
"""

VARIANTS_PER_SAMPLE_SQL = _H + """
select sample_id, impact, count(distinct variant_key) as n from hits group by 1, 2
"""

GENES_BY_LIST_COUNT_SQL = _H + """
select sample_id, n_lists, count(distinct gene) as n from hits group by 1, 2
"""

CONSEQUENCE_SPECTRUM_SQL = _H + """
select sample_id, impact, split_part(consequence, ',', 1) as first_term, count(distinct variant_key) as n
from hits group by 1, 2, 3
"""

FEATURES_PER_SAMPLE_SQL = _H + """
select sample_id, 'genes' as measure,
       count(distinct symbol) + max(case when symbol is null then 1 else 0 end) as n
from hits group by 1
union all
select sample_id, 'transcripts', count(distinct feature) from hits group by 1
"""

SCORE_PROFILE_SQL = _H + """
select distinct sample_id, pli, cadd_raw, n_lists, impact,
       (select count(*) from (select distinct pli, cadd_raw, n_lists, impact from hits
                              where pli is not null and cadd_raw is not null)) as n_profiles
from hits
"""

_SHARED = """
, sg as (
  select impact, symbol, count(distinct (variant_key, sample_id)) as pairs,
         count(distinct sample_id) as samples
  from hits group by 1, 2 having count(distinct (variant_key, sample_id)) > 1
)
"""

SHARED_GENES_SQL = _H + _SHARED + "select impact, symbol, pairs, samples from sg"

RANK_GENES_SQL = _H + _SHARED + """
select symbol, avg(pairs) as mean_pairs,
       (row_number() over (order by avg(pairs), symbol nulls last))::int as rank
from sg group by symbol
"""

GENE_SAMPLE_MATRIX_SQL = _H + """
, r as (select distinct variant_key, impact, symbol, sample_id, alt_count from hits)
, m as (
  select r.*, count(*) over (partition by impact, symbol) as m,
         case when impact = 'HIGH' and alt_count = 2 then 'highHom'
              when impact = 'HIGH' and alt_count = 1 then 'highHet'
              when impact = 'MODERATE' and alt_count = 2 then 'ModHom' else 'ModHet' end as class
  from r
)
select scope, sample_id, symbol, class, count(*) as n from (
  select 'all' as scope, * from m
  union all select case when m > 1 then 'shared' else 'private' end, * from m
) group by 1, 2, 3, 4
"""


def write_reports(curated: DataFrame, out_dir: str) -> dict[str, str]:
    """Write every curated-hit summary from one stored curated table.

    This is the production fan-out: the curation job runs once, its table is
    read by each summary (each a small aggregate), and every result lands as
    a headed TSV under `out_dir/<name>`.
    """
    from carrierscope.sources.sinks import write_tsv

    burden = R.gene_burden(curated)
    shared = R.shared_genes(curated)
    tables = {
        "cohort_report": R.cohort_report(curated),
        "multi_hit_genes": R.multi_hit_genes(curated),
        "gene_burden": burden,
        "burden_distribution": R.burden_distribution(burden),
        "variants_per_sample": R.variants_per_sample(curated),
        "genes_by_list_count": R.genes_by_list_count(curated),
        "consequence_spectrum": R.consequence_spectrum(curated),
        "features_per_sample": R.features_per_sample(curated),
        "score_density": R.score_density(curated),
        "score_profile": R.score_profile(curated),
        "shared_genes": shared,
        "gene_sample_matrix": R.gene_sample_matrix(curated),
        "rank_genes": R.rank_genes(shared),
        "high_burden_genes": R.gene_burden(curated, ("HIGH", "MODERATE", "LOW"), min_total=20),
    }
    out = out_dir.rstrip("/")
    return {name: write_tsv(df, f"{out}/{name}") for name, df in tables.items()}
