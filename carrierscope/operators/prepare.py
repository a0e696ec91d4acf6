"""From raw per-batch VCF records to cohort calls.

    quality filter -> normalise (trim, left-align) -> split blocks -> merge samples -> allele counts

Each ALT is normalised by itself: left-aligned where a reference sequence is
given (see `left_align`), else only trimmed of the bases that it shares with REF.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrierscope.functions import strip_chr, to_number
from carrierscope.functions.columns import fields_from
from carrierscope.operators.genotypes import SITE, dense_tasks, fill_absent
from carrierscope.operators.left_align import left_align
from carrierscope.sources.vcf import read_vcf_sites, record_genotypes, vcf_headers, vcf_records

RECORD = ["file_name", "line_no"]


def _trim_suffix(ref: F.Column, alt: F.Column) -> F.Column:
    """Number of shared trailing bases that can go while both keep one base."""
    n = F.least(F.length(ref), F.length(alt)) - 1
    steps = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    state = F.aggregate(
        steps,
        F.struct(F.lit(0).alias("k"), F.lit(True).alias("go")),
        lambda acc, i: F.when(
            acc["go"] & (i <= n) & (F.substring(ref, -i, 1) == F.substring(alt, -i, 1)),
            F.struct((acc["k"] + 1).alias("k"), F.lit(True).alias("go")),
        ).otherwise(F.struct(acc["k"].alias("k"), F.lit(False).alias("go"))),
    )
    return state["k"]


def _trim_prefix(ref: F.Column, alt: F.Column) -> F.Column:
    """Number of shared leading bases that can go while both keep one base."""
    n = F.least(F.length(ref), F.length(alt)) - 1
    steps = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    state = F.aggregate(
        steps,
        F.struct(F.lit(0).alias("k"), F.lit(True).alias("go")),
        lambda acc, i: F.when(
            acc["go"] & (i <= n) & (F.substring(ref, i, 1) == F.substring(alt, i, 1)),
            F.struct((acc["k"] + 1).alias("k"), F.lit(True).alias("go")),
        ).otherwise(F.struct(acc["k"].alias("k"), F.lit(False).alias("go"))),
    )
    return state["k"]


def trim(rows: DataFrame) -> DataFrame:
    """Drop shared trailing, then shared leading bases (moving pos right)."""
    k = _trim_suffix(F.col("ref"), F.col("alt"))
    rows = rows.withColumn("_k", k).withColumns(
        {
            "ref": F.expr("substring(ref, 1, length(ref) - _k)"),
            "alt": F.expr("substring(alt, 1, length(alt) - _k)"),
        }
    ).drop("_k")
    k = _trim_prefix(F.col("ref"), F.col("alt"))
    return rows.withColumn("_k", k).withColumns(
        {
            "pos": F.col("pos") + F.col("_k"),
            "ref": F.expr("substring(ref, _k + 1)"),
            "alt": F.expr("substring(alt, _k + 1)"),
        }
    ).drop("_k")


def normalize_variants(sites: DataFrame, genome: DataFrame | None = None) -> DataFrame:
    """One row per record and ALT: trimmed and, with a genome, left-aligned
    (pos, ref, alt), with the REF check `ref_ok` (null without a genome).

    With a genome, records that fail the check keep their place and alleles."""
    rows = sites.select(*RECORD, "chrom", "pos", "ref", F.posexplode("alts").alias("alt_index", "alt"))
    if genome is None:
        rows = trim(rows).withColumn("ref_ok", F.lit(None).cast("boolean"))
    else:
        rows = left_align(rows.withColumn("alts", F.array("alt")).drop("alt"), genome, [*RECORD, "alt_index"])
        rows = rows.withColumn("alt", F.get("alts", F.lit(0)))
    return rows.select(*RECORD, "alt_index", "chrom", "pos", "ref", "alt", "ref_ok")


def split_blocks(rows: DataFrame) -> DataFrame:
    """Per-ALT rows with equal-length multi-base alleles become one row per differing base."""
    block = (F.length("ref") == F.length("alt")) & (F.length("ref") > 1)
    offsets = F.when(
        block,
        F.filter(
            F.sequence(F.lit(0), F.length("ref") - 1),
            lambda i: F.substring(F.col("ref"), i + 1, 1) != F.substring(F.col("alt"), i + 1, 1),
        ),
    ).otherwise(F.array(F.lit(-1)))
    rows = rows.withColumn("_i", F.explode(offsets))
    whole = F.col("_i") < 0
    return rows.withColumns(
        {
            "pos": F.when(whole, F.col("pos")).otherwise(F.col("pos") + F.col("_i")),
            "ref": F.when(whole, F.col("ref")).otherwise(F.substring("ref", F.col("_i") + 1, 1)),
            "alt": F.when(whole, F.col("alt")).otherwise(F.substring("alt", F.col("_i") + 1, 1)),
        }
    ).drop("_i")


def prepare_variants(
    text_lines: DataFrame,
    genome: DataFrame | None = None,
    min_qual: float = 20.0,
    headers: DataFrame | None = None,
) -> DataFrame:
    """Cohort calls: one row per prepared site (chrom, pos, ref, alt) and
    sample named in any header, with the genotype of that ALT ('1' for it,
    '0' for REF or another ALT; './.' for a no-call; '0/0' when no file has
    the sample there,
    the first record by file name and line winning), its dosage (null for a
    no-call) and the number of called alleles.
    """
    headers = (vcf_headers(text_lines) if headers is None else headers).select("file_name", "samples")
    sites = read_vcf_sites(text_lines).where(F.col("qual") > min_qual)
    prepared = split_blocks(normalize_variants(sites, genome))
    samples = headers.select(F.explode("samples").alias("sample_id"))
    tasks = dense_tasks(prepared.join(headers, "file_name"), F.size("samples"), samples)
    calls = (
        prepared.repartition(tasks, *RECORD)
        .join(record_genotypes(text_lines).select(*RECORD, "gts").repartition(tasks, *RECORD), RECORD)
        .join(headers, "file_name")
        .select(*SITE, *RECORD, "alt_index", "samples", F.posexplode("gts").alias("_i", "gt"))
        .withColumn("sample_id", F.get("samples", F.col("_i")))
        .where(F.col("sample_id").isNotNull())
    )
    this = F.col("alt_index") + 1
    marks = F.array_join(F.transform("gt", lambda a: F.when(a == this, "1").otherwise("0")), "/")
    call = {
        "gt": F.coalesce(marks, F.lit("./.")),
        "alt_count": F.when(F.col("gt").isNotNull(), F.size(F.filter("gt", lambda a: a == this))),
        "n_chr": F.when(F.col("gt").isNotNull(), F.size("gt")).otherwise(0),
    }
    first = (
        calls.select(*SITE, "sample_id", *RECORD, "alt_index", F.struct(*[v.alias(k) for k, v in call.items()]).alias("_c"))
        .repartition(tasks, *SITE)
        .groupBy(*SITE, "sample_id")
        .agg(F.min_by("_c", F.struct(*RECORD, "alt_index")).alias("_c"))
        .select(*SITE, "sample_id", "_c.*")
    )
    return fill_absent(first, samples, {"gt": F.lit("0/0"), "alt_count": F.lit(0), "n_chr": F.lit(2)})


def carrier_counts(text_lines: DataFrame, aligned: DataFrame, headers: DataFrame, min_qual: float = 20.0) -> DataFrame:
    """Allele counts (key, sample_id, alt_count) of VCF records, as the carrier join reads them.

    `aligned` holds the left-aligned records with all ALTs, `headers` the sample
    names of each file. Records with a QUAL of `min_qual` or less, or without
    one, are left out. A substitution of several bases counts as one change per
    differing base. Only the first ALT is counted; a genotype with an unknown
    allele counts 0. Of several records with the same key the largest count stays.
    """

    def count(sample: F.Column) -> F.Column:
        alleles = F.split(F.substring_index(sample, ":", 1), "[/|]")
        return F.when(F.array_contains(alleles, "."), 0).otherwise(F.size(F.filter(alleles, lambda a: a == "1")))

    calls = vcf_records(text_lines).where(to_number(F.get("_f", F.lit(5))) > min_qual)
    calls = calls.select(*RECORD, F.transform(fields_from(F.col("_f"), 10), count).alias("counts"))
    first = F.get("alts", F.lit(0))
    whole = aligned.where(first != ".").select(
        *RECORD, "chrom", "pos", "ref", first.alias("alt"), (F.size("alts") == 1).alias("single")
    )
    rows = split_blocks(whole.where("single")).unionByName(whole.where("not single"))
    keys = rows.select(*RECORD, F.concat(strip_chr(F.col("chrom")), F.lit(":"), "pos", F.lit(":/"), "alt").alias("key"))
    return (
        keys.join(calls, RECORD)
        .join(headers.select("file_name", "samples"), "file_name")
        .select("key", "counts", F.posexplode("samples").alias("at", "sample_id"))
        .groupBy("key", "sample_id")
        .agg(F.max(F.coalesce(F.get("counts", F.col("at")), F.lit(0))).cast("int").alias("alt_count"))
    )
