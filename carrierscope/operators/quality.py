"""Quality figures of sequenced samples and sites, from VCF record lines.

The genotypes of a record are taken apart and counted within the task that read the
line. Only sums leave it: one row per file and sample column, or one per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrierscope.functions import strip_chr, to_number
from carrierscope.functions.columns import fields_from
from carrierscope.functions.exact_tests import fisher_exact, hardy_weinberg_exact
from carrierscope.sources.sinks import stored
from carrierscope.sources.vcf import vcf_headers, vcf_records


def _ratio(a: str, b: str) -> Column:
    return F.try_divide(F.col(a), F.col(b))


def sample_quality_report(text_lines: DataFrame, headers: DataFrame | None = None, min_qual: float = 20.0) -> DataFrame:
    """One row per sample over all its VCF files, from records with QUAL above `min_qual`.

    n_sites, n_called and call_rate; n_het, n_hom_alt and het_hom; mean_dp, the mean
    depth of called genotypes; n_ti, n_tv and ti_tv over biallelic single-base
    records. A genotype with a '.' is not called. Ratios over 0 are null.
    """
    f = F.col("_f")
    pair = F.upper(F.concat(F.get(f, 3), F.get(f, 4)))
    records = vcf_records(text_lines).where(to_number(F.get(f, 5)) > min_qual).select(
        "file_name",
        F.when(pair.isin("AG", "GA", "CT", "TC"), "ti").when(pair.rlike("^[ACGT]{2}$"), "tv").alias("change"),
        F.array_position(F.split(F.get(f, 8), ":"), F.lit("DP")).cast("int").alias("dp_at"),
        F.posexplode(fields_from(f, 10)).alias("place", "field"),
    )
    gt = F.substring_index("field", ":", 1)
    alleles = F.split(gt, r"[/|]")
    called = ~gt.contains(".")
    calls = records.select(
        "file_name",
        "place",
        called.alias("called"),
        (called & (F.size(F.array_distinct(alleles)) > 1)).alias("het"),
        (called & (F.size(F.array_distinct(alleles)) == 1) & (F.get(alleles, 0) != "0")).alias("hom_alt"),
        F.when(called & (F.col("dp_at") > 0), to_number(F.get(F.split("field", ":"), F.col("dp_at") - 1))).alias("dp"),
        F.when(called & F.array_contains(alleles, "1"), F.col("change")).alias("change"),
    )
    columns = calls.groupBy("file_name", "place").agg(
        F.count("*").alias("n_sites"),
        *[F.count_if(F.col(x)).alias(f"n_{x}") for x in ("called", "het", "hom_alt")],
        *[F.count_if(F.col("change") == x).alias(f"n_{x}") for x in ("ti", "tv")],
        F.sum("dp").alias("dp"),
        F.count("dp").alias("n_dp"),
    )
    heads = vcf_headers(text_lines) if headers is None else headers
    names = heads.select("file_name", F.posexplode("samples").alias("place", "sample_id"))
    counts = [x for x in columns.columns if x not in ("file_name", "place")]
    samples = columns.join(names, ["file_name", "place"]).groupBy("sample_id").agg(*[F.sum(x).alias(x) for x in counts])
    return samples.select(
        "sample_id",
        "n_sites",
        "n_called",
        _ratio("n_called", "n_sites").alias("call_rate"),
        "n_het",
        "n_hom_alt",
        _ratio("n_het", "n_hom_alt").alias("het_hom"),
        _ratio("dp", "n_dp").alias("mean_dp"),
        "n_ti",
        "n_tv",
        _ratio("n_ti", "n_tv").alias("ti_tv"),
    )


def file_cohorts(headers: DataFrame, roster: DataFrame) -> DataFrame:
    """Per file: members, (place, sample_id, case, control) of every sample column whose sample is in the roster."""
    cohorts = roster.groupBy("sample_id").agg(
        F.bool_or(F.col("cohort") == "case").alias("case"), F.bool_or(F.col("cohort") == "control").alias("control")
    )
    places = headers.select("file_name", F.posexplode("samples").alias("place", "sample_id"))
    return places.join(cohorts, "sample_id").groupBy("file_name").agg(
        F.collect_list(F.struct("place", "sample_id", "case", "control")).alias("members")
    )


def site_quality_report(text_lines: DataFrame, roster: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """One row per site: do calls miss more often in one cohort, and do controls have an odd share of heterozygotes?

    cases and controls are the cohort's samples with a record of the site, and
    cases_called and controls_called those with a call of two alleles. missing_p is
    Fisher's test of called against cohort, hwe_p the exact Hardy-Weinberg test over
    called controls, with all alleles but 0 taken as one. A sample counts once per
    site, with its first call by file name and line.
    """
    f = F.col("_f")
    heads = vcf_headers(text_lines) if headers is None else headers
    site = ["chrom", "pos", "ref", "alt"]
    records = vcf_records(text_lines).select(
        "file_name",
        "line_no",
        strip_chr(F.get(f, 0)).alias("chrom"),
        to_number(F.get(f, 1), "long").alias("pos"),
        F.get(f, 3).alias("ref"),
        F.get(f, 4).alias("alt"),
        F.transform(fields_from(f, 10), lambda x: F.split(F.substring_index(x, ":", 1), r"[/|]")).alias("gts"),
    )
    every = records.join(file_cohorts(heads, roster), "file_name", "left").select(
        *site, "file_name", "line_no", "gts", F.explode_outer("members").alias("m")
    )
    gt = F.get(F.col("gts"), F.col("m.place"))
    called = (F.size(gt) == 2) & ~F.array_contains(gt, ".")
    alts = F.when(called, F.size(F.filter(gt, lambda a: a != "0")))
    calls = every.where(F.col("m").isNull() | gt.isNotNull()).select(
        *site, F.col("m.sample_id"), F.col("m.case"), F.col("m.control"), "file_name", "line_no", alts.alias("alts")
    )
    first = F.min_by("alts", F.when(F.col("alts").isNotNull(), F.struct("file_name", "line_no")))
    samples = calls.groupBy(*site, "sample_id", "case", "control").agg(first.alias("alts"))
    called, control = F.col("alts").isNotNull(), F.col("control")
    sites = samples.groupBy(*site).agg(
        F.count_if("case").alias("cases"),
        F.count_if("control").alias("controls"),
        F.count_if(F.col("case") & called).alias("cases_called"),
        F.count_if(control & called).alias("controls_called"),
        F.count_if(control & (F.col("alts") == 1)).alias("het"),
        F.coalesce(F.sum(F.when(control, F.col("alts"))), F.lit(0)).cast("long").alias("copies"),
    )
    tested = fisher_exact(stored(sites, "site_calls"), "cases_called", "cases", "controls_called", "controls", "missing_p")
    tested = hardy_weinberg_exact(tested, "het", "copies", "controls_called", "hwe_p")
    return tested.select(*site, "cases", "controls", "cases_called", "controls_called", "missing_p", "hwe_p")
