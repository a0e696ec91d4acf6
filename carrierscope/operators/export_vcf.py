"""Writes the calls of a whole cohort as VCF files for the annotator.

One file per chromosome, sorted by position, with a column for every sample. Such a file
is written by one task in one pass over sorted lines, whose memory does not grow with the
file; everything before that is spread by site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrierscope.functions import strip_chr, to_number
from carrierscope.functions.columns import fields_from
from carrierscope.operators.genotypes import RECORD, SITE
from carrierscope.operators.prepare import split_blocks
from carrierscope.sources.landing import number_lines, scan_lines
from carrierscope.sources.sinks import stored
from carrierscope.sources.vcf import vcf_records

META_LINES = ("##fileformat=VCFv4.2", '##FORMAT=<ID=GT,Number=1,Type=String,Description="Genotype">')
COLUMNS = ("#CHROM", "POS", "ID", "REF", "ALT", "QUAL", "FILTER", "INFO", "FORMAT")
ABSENT = "0/0"


def sample_names(headers: DataFrame) -> DataFrame:
    """One row: `names`, every sample of any file once, in order. It is as long as the header line of the result."""
    return headers.select(F.explode("samples").alias("name")).agg(F.array_sort(F.collect_set("name")).alias("names"))


def prepared_sites(aligned: DataFrame) -> DataFrame:
    """Left-aligned records by file_name and line_no with chrom, pos, ref and all ALTs as text; blocks become single bases."""
    rows = aligned.select(
        *RECORD, strip_chr("chrom").alias("chrom"), "pos", "ref", F.array_join("alts", ",").alias("alt")
    ).where("alt <> '.'")
    single = ~F.col("alt").contains(",")
    return split_blocks(rows.where(single)).unionByName(rows.where(~single))


def cohort_genotypes(text_lines: DataFrame, aligned: DataFrame, headers: DataFrame, names: DataFrame, min_qual: float = 20.0) -> DataFrame:
    """One row per site with `genotypes`, a text per sample in the order of `names`.

    Records need a QUAL above min_qual. Where several give a sample the site, a call
    beats a missing one, then more alleles other than 0 win, then the first file and line.
    A sample that no record gives the site is taken as 0/0.
    """
    places = names.select(F.posexplode("names").alias("place", "name"))
    columns = headers.select("file_name", F.posexplode("samples").alias("at", "name")).join(places, "name")
    columns = columns.groupBy("file_name").agg(F.collect_list(F.struct("at", "place")).alias("columns"))
    records = vcf_records(text_lines).where(to_number(F.get("_f", F.lit(5))) > min_qual).select(
        *RECORD, F.transform(fields_from(F.col("_f"), 10), lambda x: F.substring_index(x, ":", 1)).alias("gts")
    )
    # Files without samples keep their sites, with a null place.
    calls = (
        prepared_sites(aligned)
        .join(records, RECORD)
        .join(columns, "file_name", "left")
        .select(*SITE, *RECORD, "gts", F.explode_outer("columns").alias("c"))
        .select(*SITE, *RECORD, F.col("c.place").alias("place"), F.get("gts", F.col("c.at")).alias("gt"))
    )
    missing = F.col("gt").contains(".")
    others = F.size(F.filter(F.split("gt", r"[/|]"), lambda a: a != "0"))
    best = F.min_by("gt", F.when(F.col("gt").isNotNull(), F.struct(missing, -others, *RECORD)))
    one = calls.groupBy(*SITE, "place").agg(best.alias("gt"))
    one = one.withColumn("gt", F.when(F.col("gt").contains("."), "./.").otherwise(F.col("gt")))
    known = F.when(F.col("place").isNotNull() & F.col("gt").isNotNull(), F.struct("place", "gt"))
    sites = one.groupBy(*SITE).agg(F.array_sort(F.collect_list(known)).alias("calls"))

    def gap(start: F.Column, end: F.Column) -> F.Column:
        return F.array_repeat(F.lit(ABSENT), (end - start - 1).cast("int"))

    def place(i: F.Column) -> F.Column:
        return F.coalesce(F.get("calls", i)["place"], F.lit(-1))

    filled = F.flatten(F.transform("calls", lambda c, i: F.concat(gap(place(i - 1), c["place"]), F.array(c["gt"]))))
    sites = sites.crossJoin(F.broadcast(names.select(F.size("names").alias("n"))))  # `names` is one row
    return sites.select(*SITE, F.concat(filled, gap(place(F.size("calls") - 1), F.col("n"))).alias("genotypes"))


def write_vcf(sites: DataFrame, names: DataFrame, folder: str) -> None:
    """Writes the sites into one file per chromosome: <folder>/chrom=<name>/<file>.vcf."""
    record = F.concat_ws(
        "\t", "chrom", "pos", F.lit("."), "ref", "alt", F.lit("."), F.lit("PASS"), F.lit("."), F.lit("GT"), F.array_join("genotypes", "\t")
    )
    heads = F.array(*map(F.lit, META_LINES), F.concat_ws("\t", *map(F.lit, COLUMNS), "names"))
    top = sites.select("chrom").distinct().crossJoin(F.broadcast(names))  # `names` is one row
    top = top.select("chrom", F.posexplode(heads).alias("part", "line"))
    lines = sites.select("chrom", F.lit(len(META_LINES) + 1).alias("part"), "pos", "ref", "alt", record.alias("line")).unionByName(
        top, allowMissingColumns=True
    )
    lines = lines.repartition("chrom").sortWithinPartitions("chrom", "part", "pos", "ref", "alt").select("chrom", "line")
    # Text as it is: one column, no quotes (which lines with the comment mark would get), no trimming.
    plain = {"sep": "\u0001", "comment": "\u0002", "quote": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    lines.write.partitionBy("chrom").options(extension="vcf", **plain).csv(folder)


def read_exported(spark: SparkSession, folder: str) -> DataFrame:
    """The records of written files: chrom, nr (place in the file, from 1), pos, ref, alt, genotypes."""
    lines = number_lines(stored(scan_lines(spark, folder), "exported_lines")).where(~F.col("line").startswith("#"))
    f = F.split("line", "\t")
    return lines.select(
        F.get(f, 0).alias("chrom"),
        (F.col("line_no") - len(META_LINES) - 1).alias("nr"),
        F.get(f, 1).cast("long").alias("pos"),
        F.get(f, 3).alias("ref"),
        F.get(f, 4).alias("alt"),
        fields_from(f, 10).alias("genotypes"),
    )


def export_cohort_vcf(text_lines: DataFrame, aligned: DataFrame, headers: DataFrame, folder: str) -> DataFrame:
    """Writes the prepared calls of all samples under `folder` and returns them as read back from the files."""
    names = stored(sample_names(headers), "sample_names")
    sites = stored(cohort_genotypes(text_lines, aligned, headers, names), "cohort_genotypes")
    write_vcf(sites, names, folder)
    return read_exported(text_lines.sparkSession, folder)
