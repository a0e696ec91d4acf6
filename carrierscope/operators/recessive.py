"""Genes that may have lost both copies in one sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrierscope.functions import strip_chr
from carrierscope.functions.columns import fields_from
from carrierscope.operators.lookups import scores_near
from carrierscope.sources.sinks import stored
from carrierscope.sources.vcf import vcf_headers, vcf_records


def phased_copies(text_lines: DataFrame, variants: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """variant_key, sample_id and copy for phased genotypes with one allele 1: `copy` names the file and the side.

    `variants` holds the keys of interest. A small filter made from them goes to the record
    lines, so that the lines stay where they are and few genotypes of other variants leave them.
    """
    f = F.col("_f")
    heads = (vcf_headers(text_lines) if headers is None else headers).select("file_name", "samples")
    key = F.concat(strip_chr(F.get(f, 0)), F.lit(":"), F.get(f, 1), F.lit(":/"), F.substring_index(F.get(f, 4), ",", 1))
    records = scores_near(vcf_records(text_lines).withColumn("variant_key", key), variants, ["variant_key"])
    side = lambda gt: F.when(gt.rlike(r"^1\|(?!1$)[^|/]*$"), 0).when(gt.rlike(r"^(?!1\|)[^|/]*\|1$"), 1)
    sides = F.transform(
        fields_from(f, 10),
        lambda x, i: F.struct(F.get("samples", i).alias("sample_id"), side(F.substring_index(x, ":", 1)).alias("side")),
    )
    calls = records.join(heads, "file_name").select(
        "variant_key", "file_name", F.inline(F.filter(sides, lambda x: x["side"].isNotNull()))
    )
    return calls.select("variant_key", "sample_id", F.struct("file_name", "side").alias("copy"))


def unshared_pairs(classes: F.Column) -> F.Column:
    """Pairs of variants without a common copy, from `classes`: n variants each, with equal copies."""
    total = lambda xs, value: F.aggregate(xs, F.lit(0).cast("long"), lambda sum, x: sum + value(x))
    # Ordered pairs of different variants: those of other classes, and within a class without any copy.
    apart = lambda x, y: F.when(F.arrays_overlap(x["copies"], y["copies"]), 0).otherwise(x["n"] * y["n"])
    ordered = total(classes, lambda x: total(classes, lambda y: apart(x, y)))
    selves = total(classes, lambda x: F.when(F.size(x["copies"]) == 0, x["n"]).otherwise(0))
    return F.floor((ordered - selves) / 2)


def recessive_genes(hits: DataFrame, text_lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Genes hit on both copies in one sample, for sure or perhaps.

    hits: sample_id, symbol, impact, variant_key and alt_count; those of HIGH or MODERATE
    impact with a symbol count, each variant once. One row per sample and symbol with a
    homozygous hit (n_hom) or a pair of heterozygous hits that aren't known to lie on the
    same copy (n_pairs). Phase comes from the VCF files; pairs of unknown phase count.

    Variants with the same phase are counted together, so pairs are never listed.
    """
    gene = ["sample_id", "symbol"]
    once = hits.where("impact in ('HIGH', 'MODERATE') and symbol is not null").select(*gene, "variant_key", "alt_count").distinct()
    once = stored(once, "gene_hits")
    hets = once.where("alt_count = 1")
    several = hets.groupBy(*gene).agg(F.count("*").alias("n")).where("n > 1").select(*gene)
    paired = hets.join(several, gene, "left_semi")
    copies = phased_copies(text_lines, paired.select("variant_key"), headers)
    phased = paired.join(copies, ["sample_id", "variant_key"], "left").groupBy(*gene, "variant_key").agg(
        F.array_sort(F.collect_set("copy")).alias("copies")
    )
    pairs = (
        phased.groupBy(*gene, "copies").agg(F.count("*").alias("n"))
        .groupBy(*gene).agg(F.collect_list(F.struct("copies", "n")).alias("classes"))
        .select(*gene, unshared_pairs(F.col("classes")).alias("n_pairs"))
    )
    counts = once.groupBy(*gene).agg(F.count_if(F.col("alt_count") == 2).alias("n_hom"), F.count_if(F.col("alt_count") == 1).alias("n_het"))
    return counts.join(pairs, gene, "left").select(*gene, "n_hom", "n_het", F.coalesce("n_pairs", F.lit(0)).alias("n_pairs")).where(
        "n_hom > 0 or n_pairs > 0"
    )
