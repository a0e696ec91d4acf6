"""Segment and read queries over one table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carrierscope.config import new_run_dir
from carrierscope.operators import coverage as C
from carrierscope.operators import reads as RD
from carrierscope.operators import segments as S
from carrierscope.operators import shared_genome as G
from carrierscope.plans.cohort import CASE_HITS_SQL, staged_job
from carrierscope.sources.tables import Tables


def classify_roh(spark: SparkSession, root: str) -> DataFrame:
    return S.classify_roh(Tables(spark, root).hap_segments)


def roh_totals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return S.roh_totals(t.hap_segments, t.sample_roster)


def roh_by_class(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return S.roh_by_class(t.hap_segments, t.sample_roster, "north")


def ibd_pairs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return S.ibd_pairs(t.hap_segments, t.sample_roster, "north")


def hits_in_roh(spark: SparkSession, root: str) -> DataFrame:
    """Which prioritised case hits lie in a run of homozygosity of their carrier."""
    return S.hits_in_roh(staged_job(spark, root, "hits_in_roh").cohort_hits("case"), Tables(spark, root).hap_segments)


def roh_ibd_summary(spark: SparkSession, root: str) -> DataFrame:
    """The segment study of one category, with its list of genes that many case hits fall into."""
    t = Tables(spark, root)
    hits = staged_job(spark, root, "roh_ibd_summary").cohort_hits("case")
    return S.roh_ibd_summary(t.hap_segments, t.sample_roster, hits)


def homozygosity_map(spark: SparkSession, root: str) -> DataFrame:
    """Cases and controls that are homozygous by descent along the genome, with the genes there."""
    t = Tables(spark, root)
    return G.homozygosity_map(t.hap_segments, t.sample_roster, t.region_lists.where("list_name = 'exome_targets'"))


def related_samples(spark: SparkSession, root: str) -> DataFrame:
    """Families of samples that share much of their genome by descent."""
    t = Tables(spark, root)
    return G.related_samples(t.hap_segments, t.sample_roster)


def mark_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return RD.mark_duplicates(Tables(spark, root).aligned_reads)


def target_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Coverage of every gene's exome targets in every sample."""
    t = Tables(spark, root)
    return C.target_coverage(t.aligned_reads, t.region_lists.where("list_name = 'exome_targets'"))


def sort_by_position(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Writes the position-sorted reads under `out_dir` and returns them ranked."""
    path = (out_dir or new_run_dir(spark, "sort_by_position")) + "/sorted"
    return RD.sort_by_position(Tables(spark, root).aligned_reads, path)


# The same questions as DuckDB SQL over the tables as views; the tests compare the queries with them.

_CATS = "(select distinct sample_id, category from sample_roster where category is not null)"

CLASSIFY_ROH_SQL = """
select id1, chrom, start, "end", ("end" - start) / 1000000 as len_mb,
       case when ("end" - start) / 1000000 <= 0.5 then 'Short'
            when ("end" - start) / 1000000 > 5 then 'Long' else 'Intermediate' end as roh_class
from hap_segments where kind = 'hbd'
"""

ROH_TOTALS_SQL = f"""
select h.id1, c.category, sum(h."end" - h.start)::bigint as roh_bases, sum(h."end" - h.start) / 1000000 as roh_mb
from hap_segments h join {_CATS} c on h.id1 = c.sample_id
where h.kind = 'hbd' group by 1, 2
"""

ROH_BY_CLASS_SQL = f"""
select id1, roh_class, sum(len_mb) as sum_mb, count(*) as n_segments from ({CLASSIFY_ROH_SQL}) r
where id1 in (select sample_id from {_CATS} where category = 'north')
group by 1, 2
"""

ROH_IBD_SUMMARY_SQL = f"""
select 'total' as part, id1 as item, category as label, roh_mb as mb, null::bigint as n, null::double as lod from ({ROH_TOTALS_SQL}) t
union all select 'class', id1, roh_class, sum_mb, n_segments, null from ({ROH_BY_CLASS_SQL}) c
union all select 'pair', concat_ws('_', id1, hapid1, id2, hapid2), chrom, ("end" - start) / 1000000, null, lod
from hap_segments
where kind = 'ibd' and id1 in (select sample_id from {_CATS} where category = 'north')
  and id2 in (select sample_id from {_CATS} where category = 'north')
union all select 'gene', symbol, null, null, count(distinct (variant_key, sample_id, impact)), null from ({CASE_HITS_SQL}) h
where symbol is not null and impact in ('HIGH', 'MODERATE', 'LOW')
group by symbol having count(distinct (variant_key, sample_id, impact)) > 20
"""

HITS_IN_ROH_SQL = f"""
with hits as (select distinct sample_id, variant_key, symbol, alt_count from ({CASE_HITS_SQL}) c)
select h.sample_id, h.variant_key, h.symbol, h.alt_count, max(r.id1) is not null as in_roh, max(r.len_mb) as roh_mb,
       arg_max(r.roh_class, r.len_mb) as roh_class
from hits h left join ({CLASSIFY_ROH_SQL}) r
  on h.sample_id = r.id1 and regexp_replace(split_part(h.variant_key, ':', 1), '^chr', '') = regexp_replace(r.chrom, '^chr', '')
 and try_cast(split_part(h.variant_key, ':', 2) as bigint) between r.start and r."end"
group by all
"""

IBD_PAIRS_SQL = f"""
select concat_ws('_', id1, hapid1, id2, hapid2) as pair, chrom, ("end" - start) / 1000000 as len_mb, lod
from hap_segments
where kind = 'ibd'
  and id1 in (select sample_id from {_CATS} where category = 'north')
  and id2 in (select sample_id from {_CATS} where category = 'north')
"""

MARK_DUPLICATES_SQL = r"""
with p as (
  select * from aligned_reads where flag & 4 = 0 and flag & 256 = 0 and flag & 2048 = 0
), e as (
  select sample_id, qname, flag, chrom, (flag & 16) <> 0 as rev,
         case when (flag & 16) <> 0 then
           pos + coalesce((select sum(try_cast(regexp_extract(x, '(\d+)', 1) as bigint))
                           from unnest(regexp_extract_all(cigar, '\d+[MDN=X]')) u(x)), 0)
               + coalesce(try_cast(regexp_extract(cigar, '(\d+)S(?:\d+H)?$', 1) as bigint), 0) - 1
         else pos - coalesce(try_cast(regexp_extract(cigar, '^(?:\d+H)?(\d+)S', 1) as bigint), 0) end as five,
         (select sum(ascii(c) - 33) from unnest(string_split(qual, '')) u(c)) as q
  from (select distinct on (sample_id, qname, flag) * from p)
), pr as (
  select sample_id, qname, min((chrom, five, rev)) as e1, max((chrom, five, rev)) as e2, sum(q) as q
  from e group by 1, 2 having count(*) = 2
), b as (
  select *, row_number() over (partition by sample_id, e1, e2 order by q desc, qname) as r from pr
)
select e.sample_id, e.qname, e.flag, b.r > 1 as duplicate
from e join b on e.sample_id = b.sample_id and e.qname = b.qname
"""

SORT_BY_POSITION_SQL = """
with r as (
  select *, case when regexp_replace(chrom, '^chr', '') = '*' then 1000
                 when try_cast(regexp_replace(chrom, '^chr', '') as integer) is not null then try_cast(regexp_replace(chrom, '^chr', '') as integer)
                 when regexp_replace(chrom, '^chr', '') = 'X' then 23
                 when regexp_replace(chrom, '^chr', '') = 'Y' then 24
                 when regexp_replace(chrom, '^chr', '') in ('M', 'MT') then 25 else 999 end as co
  from aligned_reads
)
select row_number() over (order by co, case when co = 999 then regexp_replace(chrom, '^chr', '') else '' end, pos, qname, flag, sample_id) as rank, sample_id, qname, flag, chrom, pos
from r
"""
