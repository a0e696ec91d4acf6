"""Queries over VCF and frequency-count files landed in `text_lines`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrierscope.config import new_run_dir
from carrierscope.operators import genotypes as G
from carrierscope.operators import prepare as P
from carrierscope.operators import quality as Q
from carrierscope.operators.export_vcf import export_cohort_vcf as export_vcf
from carrierscope.operators.left_align import left_align
from carrierscope.sources import frq, vcf
from carrierscope.sources.sinks import write_parquet, write_tsv
from carrierscope.sources.tables import Tables


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).text_lines


def stored_headers(spark: SparkSession, root: str) -> DataFrame:
    """The header facts of every VCF file, stored first, so that Spark knows
    their small size when it plans the joins with the record lines."""
    headers = vcf.vcf_headers(_lines(spark, root))
    path = write_parquet(headers, new_run_dir(spark, "vcf_headers"))
    return spark.read.schema(headers.schema).parquet(path)


def _calls(spark: SparkSession, root: str) -> DataFrame:
    return vcf.read_vcf_genotypes(_lines(spark, root), keep_site=True, headers=stored_headers(spark, root))


def read_vcf_sites(spark: SparkSession, root: str) -> DataFrame:
    return vcf.read_vcf_sites(_lines(spark, root))


def read_vcf_genotypes(spark: SparkSession, root: str) -> DataFrame:
    return vcf.read_vcf_genotypes(_lines(spark, root), headers=stored_headers(spark, root))


def vcf_csq_table(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Flattens every CSQ entry and writes the table (Parquet) under `out_dir`."""
    out = vcf.vcf_csq_table(_lines(spark, root), stored_headers(spark, root))
    path = (out_dir or new_run_dir(spark, "vcf_csq_table")) + "/csq"
    write_parquet(out, path)
    return spark.read.parquet(path)


def convert_frq_counts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Converts every frequency-count file and writes one count table tagged by sample."""
    out = frq.convert_frq_counts(_lines(spark, root))
    path = (out_dir or new_run_dir(spark, "convert_frq_counts")) + "/counts"
    write_parquet(out, path)
    return spark.read.parquet(path)


def filter_quality(spark: SparkSession, root: str) -> DataFrame:
    return G.filter_quality(vcf.read_vcf_sites(_lines(spark, root)))


def decompose_blocks(spark: SparkSession, root: str) -> DataFrame:
    return G.decompose_blocks(vcf.read_vcf_sites(_lines(spark, root)))


def sample_allele_counts(spark: SparkSession, root: str) -> DataFrame:
    return G.sample_allele_counts(_calls(spark, root))


def genotype_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    return G.genotype_likelihoods(_calls(spark, root))


def cohort_allele_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return G.cohort_allele_frequencies(vcf.record_genotypes(_lines(spark, root)))


def cohort_allele_counts(spark: SparkSession, root: str) -> DataFrame:
    return G.cohort_allele_counts(_lines(spark, root), stored_headers(spark, root))


def consequence_dosage(spark: SparkSession, root: str) -> DataFrame:
    return G.consequence_dosage(_lines(spark, root), stored_headers(spark, root))


def merge_samples(spark: SparkSession, root: str) -> DataFrame:
    headers = stored_headers(spark, root)
    calls = vcf.read_vcf_genotypes(_lines(spark, root), keep_site=True, headers=headers)
    return G.merge_samples(calls, headers.select(F.explode("samples").alias("sample_id")))


def sample_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Call rate, heterozygosity, depth and transitions of every sequenced sample, to find bad ones before merging."""
    return Q.sample_quality_report(_lines(spark, root), stored_headers(spark, root))


def site_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Sites whose calls miss more often in one cohort or have an unlikely share of heterozygotes."""
    return Q.site_quality_report(_lines(spark, root), Tables(spark, root).sample_roster, stored_headers(spark, root))


# The same questions as DuckDB SQL over the tables as views; the tests compare the queries with them.

_REC = """
with rec as (
  select file_name, line_no, string_split(line, chr(9)) as f from text_lines
  where file_name like '%.vcf' and not starts_with(line, '#')
), hdr as (
  select file_name, string_split(line, chr(9))[10:] as samples from text_lines
  where file_name like '%.vcf' and starts_with(line, '#CHROM')
), csqh as (
  select file_name, string_split(regexp_extract(line, 'Format: ([^"]*)', 1), '|') as names from text_lines
  where file_name like '%.vcf' and starts_with(line, '##INFO=<ID=CSQ,')
), calls0 as (
  select rec.file_name, rec.line_no, rec.f, unnest(rec.f[10:]) as sf,
         unnest(range(1, len(rec.f) - 8)) as si, hdr.samples
  from rec join hdr using (file_name)
), calls as (
  select file_name, line_no, f, samples[si] as sample_id, split_part(sf, ':', 1) as gt_text,
         string_split_regex(split_part(sf, ':', 1), '[/|]') as al, sf
  from calls0
), gts as (
  select *, case when list_bool_or(list_transform(al, lambda a: a = '.' or a = '')) then null
                 else list_transform(al, lambda a: try_cast(a as integer)) end as gt
  from calls
)
"""

READ_VCF_SITES_SQL = _REC + """
select file_name, line_no, f[1] as chrom, try_cast(f[2] as bigint) as pos, nullif(f[3], '.') as id,
       f[4] as ref, string_split(f[5], ',') as alts, try_cast(f[6] as double) as qual, f[7] as filter,
       map_from_entries(list_transform(string_split(f[8], ';'), lambda e: {
           'k': split_part(e, '=', 1),
           'v': case when contains(e, '=') then substr(e, strpos(e, '=') + 1) else '' end})) as info,
       f[1] || '_' || f[2] || '_' || f[4] || '/' || f[5] as uploaded_variation
from rec
"""

READ_VCF_GENOTYPES_SQL = _REC + """
select file_name, line_no, sample_id, gt, contains(gt_text, '|') as phased,
       try_cast(split_part(sf, ':', 2) as integer) as dp,
       case when split_part(sf, ':', 3) in ('.', '') then null
            else list_transform(string_split(split_part(sf, ':', 3), ','), lambda x: try_cast(x as double)) end as gl
from gts
"""

_CSQ = """
, ent as (
  select rec.file_name, rec.line_no, rec.f, csqh.names,
         unnest(string_split(regexp_extract(rec.f[8], '(?:^|;)CSQ=([^;]*)', 1), ',')) as entry
  from rec join csqh using (file_name)
  where regexp_matches(rec.f[8], '(^|;)CSQ=')
), ef as (
  select *, string_split(entry, '|') as e from ent
)
"""


def _csq(name: str) -> str:
    return f"nullif(e[list_position(names, '{name}')], '')"


VCF_CSQ_TABLE_SQL = _REC + _CSQ + f"""
select file_name, f[1] || '_' || f[2] || '_' || f[4] || '/' || f[5] as uploaded_variation,
       f[1] || ':' || f[2] as location, f[5] as alt,
       {", ".join(f"{_csq(src)} as {dst}" for src, dst in vcf.CSQ_COLUMNS)},
       {", ".join(f"try_cast({_csq(src)} as double) as {dst}" for src, dst in vcf.CSQ_NUMERIC)}
from ef
"""

FILTER_QUALITY_SQL = _REC + """
select file_name, line_no, f[1] as chrom, try_cast(f[2] as bigint) as pos, try_cast(f[6] as double) as qual
from rec where try_cast(f[6] as double) > 20
"""

DECOMPOSE_BLOCKS_SQL = _REC + """
, s as (select file_name, line_no, f[1] as chrom, try_cast(f[2] as bigint) as pos, f[4] as ref, f[5] as alt from rec)
select file_name, line_no, chrom, pos + i as pos, substr(ref, i + 1, 1) as ref, substr(alt, i + 1, 1) as alt
from s, range(0, length(ref)) t(i)
where not contains(alt, ',') and length(ref) = length(alt) and length(ref) > 1
  and substr(ref, i + 1, 1) <> substr(alt, i + 1, 1)
union all
select file_name, line_no, chrom, pos, ref, alt from s
where not (not contains(alt, ',') and length(ref) = length(alt) and length(ref) > 1)
"""

SAMPLE_ALLELE_COUNTS_SQL = _REC + """
select file_name, line_no, sample_id, f[1] as chrom, try_cast(f[2] as bigint) as pos,
       (len(string_split(f[5], ',')) + 1)::int as n_alleles, coalesce(len(gt), 0)::int as n_chr,
       list_transform(range(len(string_split(f[5], ',')) + 1),
                      lambda i: coalesce(len(list_filter(gt, lambda a: a = i)), 0)::int) as counts
from gts
"""

GENOTYPE_LIKELIHOODS_SQL = _REC + """
, g as (
  select *, case when len(gt) = 2 then (list_max(gt) * (list_max(gt) + 1) // 2 + list_min(gt))
                 when len(gt) = 1 then list_max(gt) end as idx,
         case when split_part(sf, ':', 3) in ('.', '') then null
              else list_transform(string_split(split_part(sf, ':', 3), ','), lambda x: try_cast(x as double)) end as gl
  from gts
)
select file_name, line_no, sample_id, idx::int as gt_index,
       case when idx is not null and idx < len(gl) then gl[idx + 1] end as gl_called
from g
"""

COHORT_ALLELE_FREQUENCIES_SQL = _REC + """
select file_name, line_no,
       sum(len(list_filter(gt, lambda a: a = 0)))::bigint as ref_count,
       sum(len(list_filter(gt, lambda a: a > 0)))::bigint as alt_count,
       sum(len(list_filter(gt, lambda a: a = 0))) / (2 * count(*)) as ref_freq,
       sum(len(list_filter(gt, lambda a: a > 0))) / (2 * count(*)) as alt_freq,
       least(sum(len(list_filter(gt, lambda a: a = 0))), sum(len(list_filter(gt, lambda a: a > 0)))) / (2 * count(*)) as minor_freq,
       count(*) filter (where list_min(gt) <> list_max(gt)) / count(*) as het_freq
from gts where gt is not null
group by 1, 2
"""

COHORT_ALLELE_COUNTS_SQL = _REC + _CSQ + """
, al as (
  select distinct file_name, line_no, f[4] as ref, string_split(f[5], ',') as alts, {allele} as csq_allele from ef
), ix as (
  select *, case when csq_allele = ref then 0
                 when list_position(alts, csq_allele) is not null then list_position(alts, csq_allele) end as idx
  from al
), tal as (
  select file_name, line_no,
         sum(len(list_filter(gt, lambda a: a = 0))) as ref_count,
         sum(len(list_filter(gt, lambda a: a > 0))) as alt_count,
         list(gt) as gts
  from gts where gt is not null group by 1, 2
)
select ix.file_name, ix.line_no, ix.csq_allele,
       case when ix.idx is not null then
         coalesce((select sum(len(list_filter(g, lambda a: a = ix.idx))) from unnest(tal.gts) u(g)), 0) end::bigint as csq_count,
       coalesce(tal.ref_count, 0)::bigint as ref_count, coalesce(tal.alt_count, 0)::bigint as alt_count,
       least(coalesce(tal.ref_count, 0), coalesce(tal.alt_count, 0))::bigint as minor_count
from ix left join tal on ix.file_name = tal.file_name and ix.line_no = tal.line_no
""".replace("{allele}", _csq("Allele"))

CONSEQUENCE_DOSAGE_SQL = _REC + _CSQ + """
, ce as (select distinct file_name, line_no, {feature} as feature, {allele} as csq_allele from ef)
, j as (
  select g.file_name, g.line_no, g.sample_id, ce.feature, ce.csq_allele, g.gt,
         case when ce.csq_allele = '-' then 1 else list_position(string_split(g.f[5], ','), ce.csq_allele) end as idx
  from gts g join ce on g.file_name = ce.file_name and g.line_no = ce.line_no
)
select file_name, line_no, sample_id, feature, csq_allele,
       (case when gt is null then null
             when idx is not null then len(list_filter(gt, lambda a: a = idx))
             else 2 - len(list_filter(gt, lambda a: a > 0)) end)::int as csq_count
from j
""".replace("{feature}", _csq("Feature")).replace("{allele}", _csq("Allele"))

MERGE_SAMPLES_SQL = _REC + """
, c as (
  select f[1] as chrom, try_cast(f[2] as bigint) as pos, f[4] as ref, f[5] as alt, sample_id, file_name,
         replace(gt_text, '|', '/') as gt
  from gts
), firsts as (select chrom, pos, ref, alt, sample_id, arg_min(gt, file_name) as gt from c group by all)
, sites as (select distinct chrom, pos, ref, alt from c)
, smp as (select distinct unnest(samples) as sample_id from hdr)
select s.chrom, s.pos, s.ref, s.alt, smp.sample_id, coalesce(fi.gt, '0/0') as gt
from sites s cross join smp
left join firsts fi on s.chrom = fi.chrom and s.pos = fi.pos and s.ref = fi.ref and s.alt = fi.alt
  and smp.sample_id = fi.sample_id
"""


def normalize_variants(spark: SparkSession, root: str) -> DataFrame:
    """Every ALT in its leftmost, shortest form, with the check of REF against the reference."""
    return P.normalize_variants(vcf.read_vcf_sites(_lines(spark, root)), Tables(spark, root).genome_tiles)


def _aligned(spark: SparkSession, root: str) -> DataFrame:
    sites = vcf.read_vcf_sites(_lines(spark, root)).select("file_name", "line_no", "chrom", "pos", "ref", "alts")
    return left_align(sites, Tables(spark, root).genome_tiles)


def normalize_variants_left_aligned(spark: SparkSession, root: str) -> DataFrame:
    """Every record, all its ALTs together, in its leftmost, shortest form."""
    return _aligned(spark, root).select(
        "file_name", "line_no", "chrom", "pos", "ref", F.array_join("alts", ",").alias("alt"), "ref_ok"
    )


def prepare_variants(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Cohort calls from the landed VCF batches, written as Parquet."""
    path = (out_dir or new_run_dir(spark, "prepare_variants")) + "/calls"
    headers = stored_headers(spark, root)
    calls = P.prepare_variants(_lines(spark, root), Tables(spark, root).genome_tiles, headers=headers)
    write_parquet(calls, path, sort_by=("chrom", "pos"))
    return spark.read.parquet(path)


def prepare_variants_counts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per-sample allele counts of the prepared calls, written as Parquet for the carrier join."""
    out = out_dir or new_run_dir(spark, "prepare_variants_counts")
    headers = stored_headers(spark, root).where("samples is not null")
    write_parquet(P.carrier_counts(_lines(spark, root), _aligned(spark, root), headers), f"{out}/counts")
    return spark.read.parquet(f"{out}/counts")


def export_cohort_vcf(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Writes one sorted VCF file per chromosome with the prepared calls of all samples, for the annotator."""
    folder = (out_dir or new_run_dir(spark, "export_cohort_vcf")) + "/vcf"
    return export_vcf(_lines(spark, root), _aligned(spark, root), stored_headers(spark, root), folder)
