"""Lookup and interval queries over one table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrierscope.config import new_run_dir
from carrierscope.operators import lookups as L
from carrierscope.sources.sinks import write_tsv
from carrierscope.sources.tables import Tables
from carrierscope.sources.vcf import read_vcf_sites

# Chromosomes kept by the region restriction: autosomes and X.
CHROMS = tuple(str(i) for i in range(1, 23)) + ("X",)


def gene_list_matrix(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The membership matrix, also written as a headed TSV."""
    out = L.gene_list_matrix(Tables(spark, root).gene_list_members)
    write_tsv(out, (out_dir or new_run_dir(spark, "gene_list_matrix")) + "/matrix")
    return out


def join_fathmm(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return L.join_fathmm(t.vep_annotations, t.site_scores)


def join_cadd(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return L.join_cadd(t.vep_annotations, t.site_scores)


def range_lookup(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    shards = t.region_lists.where(F.col("list_name") == "score_shards")
    return L.range_lookup(L.count_sites(t.allele_counts), shards)


def select_sites(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return L.select_sites(t.allele_counts, t.region_lists.where(F.col("list_name") == "site_list"))


def restrict_regions(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    recs = read_vcf_sites(t.text_lines).select("file_name", "line_no", "chrom", "pos")
    targets = t.region_lists.where(F.col("list_name") == "exome_targets")
    return L.restrict_regions(recs, targets, CHROMS)


def candidate_gene_calls(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return L.candidate_gene_calls(t.vep_annotations, t.gene_list_members, t.allele_counts, t.sample_roster)


# The same questions as DuckDB SQL over the tables as views; the tests compare the queries with them.

_SITE = """regexp_extract(Uploaded_variation, '^(.*)_[^_]*_[^_]*$', 1) as chrom,
       try_cast(split_part(Uploaded_variation, '_', -2) as bigint) as pos,
       split_part(split_part(Uploaded_variation, '_', -1), '/', 1) as ref,
       split_part(split_part(Uploaded_variation, '_', -1), '/', -1) as alt"""

JOIN_FATHMM_SQL = f"""
with a as (select Uploaded_variation, Feature, cohort, {_SITE} from vep_annotations)
select a.Uploaded_variation as uploaded_variation, a.Feature as feature, a.cohort,
       coalesce(nc.s, 0.0) as fathmm_nc, coalesce(co.s, 0.0) as fathmm_c
from a
left join (select chrom, pos, ref, alt, max(score) as s from site_scores where source = 'fathmm_noncoding' group by all) nc
  on a.chrom = nc.chrom and a.pos = nc.pos and a.ref = nc.ref and a.alt = nc.alt
left join (select chrom, pos, ref, alt, max(score) as s from site_scores where source = 'fathmm_coding' group by all) co
  on a.chrom = co.chrom and a.pos = co.pos and a.ref = co.ref and a.alt = co.alt
"""

JOIN_CADD_SQL = f"""
with s as (select distinct {_SITE} from vep_annotations)
select s.chrom, s.pos, s.ref, s.alt, c.cadd
from s left join (select chrom, pos, alt, max(score) as cadd from site_scores where source = 'cadd' group by all) c
  on s.chrom = c.chrom and s.pos = c.pos and s.alt = c.alt
"""

GENE_LIST_MATRIX_SQL = """
select gene,
  max((list_name = 'EmbryoDev')::int) as embryodev, max((list_name = 'DDD')::int) as ddd,
  max((list_name = 'Lethal')::int) as lethal, max((list_name = 'Essential')::int) as essential,
  max((list_name = 'Misc')::int) as misc, max((list_name = 'DDR')::int) as ddr,
  max((list_name = 'Candidate')::int) as candidate,
  (max((list_name = 'EmbryoDev')::int) + max((list_name = 'DDD')::int) + max((list_name = 'Lethal')::int)
   + max((list_name = 'Essential')::int) + max((list_name = 'Misc')::int) + max((list_name = 'DDR')::int)
   + max((list_name = 'Candidate')::int))::int as n_lists
from gene_list_members group by gene
"""

RANGE_LOOKUP_SQL = """
with p as (
  select distinct split_part(regexp_replace(key, '^chr', ''), ':', 1) as chrom,
         try_cast(split_part(regexp_replace(key, '^chr', ''), ':', 2) as bigint) as pos
  from allele_counts
), r as (select distinct regexp_replace(chrom, '^chr', '') as chrom, start, "end", label from region_lists where list_name = 'score_shards')
select p.chrom, p.pos, r.label as shard from p left join r on p.chrom = r.chrom and p.pos between r.start and r."end"
"""

SELECT_SITES_SQL = """
select key, sample_id, alt_count from allele_counts a
where exists (select 1 from region_lists s where s.list_name = 'site_list'
              and regexp_replace(s.chrom, '^chr', '') = split_part(regexp_replace(a.key, '^chr', ''), ':', 1)
              and s.start = try_cast(split_part(regexp_replace(a.key, '^chr', ''), ':', 2) as bigint))
"""

RESTRICT_REGIONS_SQL = """
with rec as (
  select file_name, line_no, split_part(line, chr(9), 1) as chrom, try_cast(split_part(line, chr(9), 2) as bigint) as pos
  from text_lines where file_name like '%.vcf' and not starts_with(line, '#')
)
select file_name, line_no, chrom, pos from rec
where regexp_replace(chrom, '^chr', '') in ('1','2','3','4','5','6','7','8','9','10','11','12','13','14','15','16','17','18','19','20','21','22','X')
  and exists (select 1 from region_lists t where t.list_name = 'exome_targets'
              and regexp_replace(t.chrom, '^chr', '') = regexp_replace(rec.chrom, '^chr', '')
              and t.start < rec.pos and rec.pos <= t."end")
"""

CANDIDATE_GENE_CALLS_SQL = """
with a as (
  select distinct * from vep_annotations
  where Gene in (select gene from gene_list_members where list_name = 'Candidate')
), c as (
  select distinct key, sample_id, alt_count from allele_counts where alt_count >= 0
), r as (select distinct sample_id, cohort from sample_roster)
select a.cohort, regexp_replace(a.Location, '^chr', '') || ':/' || a.Allele as variant_key, a.Gene as gene,
       nullif(a.SYMBOL, '-') as symbol, a.Feature as feature, a.IMPACT as impact, c.sample_id, c.alt_count
from a join c on regexp_replace(c.key, '^chr', '') = regexp_replace(a.Location, '^chr', '') || ':/' || a.Allele
join r on r.sample_id = c.sample_id and r.cohort = a.cohort
"""
