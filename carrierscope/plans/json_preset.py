"""Queries of the JSON preset over one table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrierscope.config import new_run_dir
from carrierscope.operators import json_preset as J
from carrierscope.sources import vep_json as V
from carrierscope.sources.sinks import write_parquet, write_tsv
from carrierscope.sources.tables import Tables


def json_variants(spark: SparkSession, root: str) -> DataFrame:
    return V.json_variants(Tables(spark, root).vep_json)


def json_consequences(spark: SparkSession, root: str) -> DataFrame:
    return V.json_consequences(Tables(spark, root).vep_json)


def classify_rarity_nested(spark: SparkSession, root: str) -> DataFrame:
    return J.classify_rarity_nested(Tables(spark, root).vep_json)


def join_severity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return J.join_severity(V.consequence_rows(t.vep_json), t.consequence_terms).select(
        "sample_id", "variant_key", "feature", "most_severe_consequence", "so_score", "impact_rank"
    )


def _strict_rows(spark: SparkSession, root: str, work: str) -> DataFrame:
    """The unfiltered rows of the strict filter, stored so that the documents are parsed once."""
    t = Tables(spark, root)
    rows = J.strict_rows(t.vep_json, t.transcript_pli, t.gene_list_members, t.site_scores)
    return spark.read.schema(rows.schema).parquet(write_parquet(rows, f"{work}/rows"))


def prioritize_strict(spark: SparkSession, root: str) -> DataFrame:
    rows = _strict_rows(spark, root, new_run_dir(spark, "prioritize_strict"))
    return J.prioritize_strict(rows).select(*J.STRICT_COLUMNS)


def prioritize_json(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Runs the preset for every sample at once, stores the table and writes
    one headed TSV per sample (in a folder `sample=...`); returns the stored table."""
    t = Tables(spark, root)
    work = out_dir or new_run_dir(spark, "prioritize_json")
    out = J.prioritize_json(_strict_rows(spark, root, work), t.consequence_terms, t.site_scores)
    table = spark.read.schema(out.schema).parquet(write_parquet(out, f"{work}/table"))
    by_sample = table.repartition("sample_id").withColumn("sample", F.col("sample_id"))
    write_tsv(by_sample, f"{work}/by_sample", partition_by=("sample",))
    return table


# The same questions as DuckDB SQL over the tables as views; the tests compare the queries with them.

_DOCS = r"""
with d as (
  select file_name, line_no, regexp_replace(file_name, '\.vep\.json$', '') as sample_id, doc::json as j
  from vep_json where json_valid(doc) and json_type(doc::json) = 'OBJECT'
), v0 as (
  select *, string_split(j->>'input', chr(9)) as f from d
), v as (
  select *, unnest(string_split(f[5], ',')) as alt, unnest(range(len(string_split(f[5], ',')))) as alt_index from v0
), vr as (
  select *, f[1] || ':' || f[2] || ':/' || alt as variant_key, f[1] as chrom, try_cast(f[2] as bigint) as pos,
         f[4] as ref, split_part(f[10], ':', 1) as genotype, j->>'most_severe_consequence' as msc,
         cast(j->'colocated_variants'->0->'frequencies' as MAP(VARCHAR, MAP(VARCHAR, DOUBLE))) as freqs
  from v
)
"""

JSON_VARIANTS_SQL = _DOCS + """
select sample_id, variant_key, chrom, pos, ref, alt, genotype, msc as most_severe_consequence,
       j->'colocated_variants'->0->>'id' as rsid,
       try_cast(j->'colocated_variants'->0->>'start' as bigint) as co_start,
       freqs as frequencies
from vr
"""

_CONSEQ = """
, fa as (
  select vr.*,
    case when coalesce(json_array_length(j->'transcript_consequences'), 0) > 0 then 'genic'
         when coalesce(json_array_length(j->'regulatory_feature_consequences'), 0) > 0 then 'regulatory'
         when coalesce(json_array_length(j->'intergenic_consequences'), 0) > 0 then 'intergenic' end as ftype
  from vr
), fe as (
  select fa.*, unnest(cast(case ftype when 'genic' then j->'transcript_consequences'
                               when 'regulatory' then j->'regulatory_feature_consequences'
                               when 'intergenic' then j->'intergenic_consequences' end as JSON[])) as e
  from fa where ftype is not null
), cr as (
  select fe.*,
         case ftype when 'genic' then e->>'transcript_id' when 'regulatory' then e->>'regulatory_feature_id' end as feature,
         ftype as feature_type, e->>'impact' as impact,
         case when ftype = 'genic' then e->>'gene_id' end as gene,
         case when ftype = 'genic' then e->>'gene_symbol' end as symbol
  from fe
  where e->>'variant_allele' = alt
    and list_contains(cast(e->'consequence_terms' as VARCHAR[]), msc)
)
"""

JSON_CONSEQUENCES_SQL = _DOCS + _CONSEQ + """
select sample_id, variant_key, feature, feature_type, impact, gene, symbol from cr
"""

_RARITY = """
, rr as (
  select vr.*,
    case when list_contains(map_keys(freqs), alt) then alt
         when len(map_keys(freqs)) > 0 then map_keys(freqs)[-1] end as rarity_allele
  from vr
), rn as (
  select rr.*,
    case when rarity_allele is null or coalesce(len(map_values(freqs[rarity_allele])), 0) = 0 then 'NOB'
         when list_bool_or(list_transform(map_values(freqs[rarity_allele]), lambda x: x > 0.05)) then 'false'
         else 'true' end as rarity
  from rr
)
"""

CLASSIFY_RARITY_NESTED_SQL = _DOCS + _RARITY + """
select sample_id, variant_key, rarity_allele, rarity from rn
"""

JOIN_SEVERITY_SQL = _DOCS + _CONSEQ + """
select cr.sample_id, cr.variant_key, cr.feature, cr.msc as most_severe_consequence,
       (36 - t.ordinal)::int as so_score,
       (case t.impact when 'HIGH' then 4 when 'MODERATE' then 3 when 'LOW' then 2 when 'MODIFIER' then 1 end)::int as impact_rank
from cr join consequence_terms t on cr.msc = t.so_term
"""

_STRICT = """
, rows as (
  select cr.*, rn.rarity,
         case when list_bool_or(list_transform(string_split_regex(cr.genotype, '[/|]'), lambda a: a = '.' or a = ''))
              then null
              else len(list_filter(string_split_regex(cr.genotype, '[/|]'), lambda a: a = (cr.alt_index + 1)::varchar)) end as csq_count,
         p.pli, coalesce(g.n_lists, 0)::int as n_lists, c.cadd
  from cr
  join rn on cr.file_name = rn.file_name and cr.line_no = rn.line_no and cr.alt_index = rn.alt_index
  left join (select transcript, max(pli) as pli from transcript_pli group by 1) p on cr.feature = p.transcript
  left join (select gene, count(distinct list_name) as n_lists from gene_list_members
             where list_name in ('EmbryoDev', 'DDD', 'Lethal', 'Essential', 'Misc') group by 1) g on cr.gene = g.gene
  left join (select chrom, pos, alt, max(score) as cadd from site_scores where source = 'cadd' group by all) c
    on cr.chrom = c.chrom and cr.pos = c.pos and cr.alt = c.alt
), q as (select sample_id, quantile_cont(cadd, 0.5) as q from rows group by 1)
, kept as (
  select rows.* from rows join q using (sample_id)
  where feature_type = 'genic' and impact <> 'MODIFIER' and rarity <> 'false' and pli >= 0.7
    and n_lists >= 2 and csq_count >= 1 and cadd >= q.q
)
"""

PRIORITIZE_STRICT_SQL = _DOCS + _CONSEQ + _RARITY + _STRICT + """
select sample_id, variant_key, feature, gene, symbol, impact, rarity, pli, n_lists, cadd, csq_count from kept
"""

PRIORITIZE_JSON_SQL = _DOCS + _CONSEQ + _RARITY + _STRICT + """
select k.sample_id, k.variant_key, k.feature, k.gene, k.symbol, k.impact, k.rarity, k.pli, k.n_lists,
       k.cadd, k.csq_count, k.msc as most_severe_consequence, (36 - t.ordinal)::int as so_score,
       nc.s as fathmm_nc, co.s as fathmm_c
from kept k join consequence_terms t on k.msc = t.so_term
left join (select chrom, pos, alt, max(score) as s from site_scores where source = 'fathmm_noncoding' group by all) nc
  on k.chrom = nc.chrom and k.pos = nc.pos and k.alt = nc.alt
left join (select chrom, pos, alt, max(score) as s from site_scores where source = 'fathmm_coding' group by all) co
  on k.chrom = co.chrom and k.pos = co.pos and k.alt = co.alt
"""
