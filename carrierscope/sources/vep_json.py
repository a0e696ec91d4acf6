"""Annotator JSON output, one document per line (file_name, line_no, doc).

Documents are parsed with `from_json` against an explicit schema (no schema
inference pass over the data). A text that is not exactly one JSON object is
skipped by the variant and consequence tables; `quarantine` returns those rows
instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TERMS = T.ArrayType(T.StringType())

DOC_SCHEMA = T.StructType(
    [
        T.StructField("input", T.StringType()),
        T.StructField("most_severe_consequence", T.StringType()),
        T.StructField(
            "transcript_consequences",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("transcript_id", T.StringType()),
                        T.StructField("gene_id", T.StringType()),
                        T.StructField("gene_symbol", T.StringType()),
                        T.StructField("impact", T.StringType()),
                        T.StructField("variant_allele", T.StringType()),
                        T.StructField("consequence_terms", _TERMS),
                    ]
                )
            ),
        ),
        T.StructField(
            "regulatory_feature_consequences",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("regulatory_feature_id", T.StringType()),
                        T.StructField("impact", T.StringType()),
                        T.StructField("variant_allele", T.StringType()),
                        T.StructField("consequence_terms", _TERMS),
                    ]
                )
            ),
        ),
        T.StructField(
            "intergenic_consequences",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("impact", T.StringType()),
                        T.StructField("variant_allele", T.StringType()),
                        T.StructField("consequence_terms", _TERMS),
                    ]
                )
            ),
        ),
        T.StructField(
            "colocated_variants",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.StringType()),
                        T.StructField("start", T.StringType()),
                        T.StructField(
                            "frequencies",
                            T.MapType(T.StringType(), T.MapType(T.StringType(), T.DoubleType())),
                        ),
                    ]
                )
            ),
        ),
    ]
)

def parse_docs(vep_json: DataFrame) -> DataFrame:
    """Every row with `j`, the parsed document, and `parsed`, whether it is a JSON object.

    Read as the only element of an array, a document with anything after its
    closing brace does not parse.
    """
    array = F.from_json(F.concat(F.lit("["), "doc", F.lit("]")), T.ArrayType(DOC_SCHEMA))
    docs = vep_json.select("file_name", "line_no", array.alias("_a"))
    return docs.select(
        "file_name",
        "line_no",
        F.get("_a", F.lit(0)).alias("j"),
        F.coalesce((F.size("_a") == 1) & F.get("_a", F.lit(0)).isNotNull(), F.lit(False)).alias("parsed"),
    )


def quarantine(vep_json: DataFrame) -> DataFrame:
    """Rows whose document does not parse as a JSON object."""
    docs = parse_docs(vep_json)
    return docs.where(~F.col("parsed")).select("file_name", "line_no")


def variant_rows(vep_json: DataFrame) -> DataFrame:
    """One row per parsed document and ALT of its input line, carrying the
    document for the consequence and rarity operators."""
    docs = parse_docs(vep_json).where("parsed")
    f = F.split(F.col("j.input"), "\t")
    return docs.select(
        "file_name",
        "line_no",
        F.regexp_replace("file_name", r"\.vep\.json$", "").alias("sample_id"),
        F.get(f, 0).alias("chrom"),
        F.get(f, 1).try_cast("long").alias("pos"),
        F.get(f, 3).alias("ref"),
        F.posexplode(F.split(F.get(f, 4), ",")).alias("alt_index", "alt"),
        F.split_part(F.get(f, 9), F.lit(":"), F.lit(1)).alias("genotype"),
        F.concat(F.get(f, 0), F.lit(":"), F.get(f, 1), F.lit(":/")).alias("_site"),
        "j",
    ).withColumn("variant_key", F.concat("_site", "alt")).drop("_site")


def json_variants(vep_json: DataFrame) -> DataFrame:
    """Per document and ALT: genotype, most severe consequence, and the first
    colocated variant's id, start and per-allele population frequencies."""
    first = F.get(F.col("j.colocated_variants"), 0)
    return variant_rows(vep_json).select(
        "sample_id",
        "variant_key",
        "chrom",
        "pos",
        "ref",
        "alt",
        "genotype",
        F.col("j.most_severe_consequence").alias("most_severe_consequence"),
        first["id"].alias("rsid"),
        first["start"].try_cast("long").alias("co_start"),
        first["frequencies"].alias("frequencies"),
    )


def _present(arr: F.Column) -> F.Column:
    return F.coalesce(F.size(arr), F.lit(0)) > 0


def _features() -> F.Column:
    """The first non-empty feature array, as uniform structs."""
    tc = F.transform(
        F.col("j.transcript_consequences"),
        lambda e: F.struct(
            e["transcript_id"].alias("feature"), F.lit("genic").alias("feature_type"),
            e["impact"].alias("impact"), e["gene_id"].alias("gene"), e["gene_symbol"].alias("symbol"),
            e["variant_allele"].alias("variant_allele"), e["consequence_terms"].alias("terms"),
        ),
    )
    rc = F.transform(
        F.col("j.regulatory_feature_consequences"),
        lambda e: F.struct(
            e["regulatory_feature_id"].alias("feature"), F.lit("regulatory").alias("feature_type"),
            e["impact"].alias("impact"), F.lit(None).cast("string").alias("gene"),
            F.lit(None).cast("string").alias("symbol"),
            e["variant_allele"].alias("variant_allele"), e["consequence_terms"].alias("terms"),
        ),
    )
    ic = F.transform(
        F.col("j.intergenic_consequences"),
        lambda e: F.struct(
            F.lit(None).cast("string").alias("feature"), F.lit("intergenic").alias("feature_type"),
            e["impact"].alias("impact"), F.lit(None).cast("string").alias("gene"),
            F.lit(None).cast("string").alias("symbol"),
            e["variant_allele"].alias("variant_allele"), e["consequence_terms"].alias("terms"),
        ),
    )
    return (
        F.when(_present(F.col("j.transcript_consequences")), tc)
        .when(_present(F.col("j.regulatory_feature_consequences")), rc)
        .when(_present(F.col("j.intergenic_consequences")), ic)
    )


def consequence_rows(vep_json: DataFrame) -> DataFrame:
    """Per document and ALT, every entry of the first present feature array
    whose terms include the most severe consequence and whose allele is that
    ALT; repeats kept. Carries the variant columns of the same document."""
    msc = F.col("j.most_severe_consequence")
    rows = variant_rows(vep_json)
    matches = F.filter(
        _features(), lambda e: F.array_contains(e["terms"], msc) & (e["variant_allele"] == F.col("alt"))
    )
    return rows.select("*", F.explode(matches).alias("_e")).select(
        "*",
        F.col("_e.feature").alias("feature"),
        F.col("_e.feature_type").alias("feature_type"),
        F.col("_e.impact").alias("impact"),
        F.col("_e.gene").alias("gene"),
        F.col("_e.symbol").alias("symbol"),
        msc.alias("most_severe_consequence"),
    ).drop("_e")


def json_consequences(vep_json: DataFrame) -> DataFrame:
    return consequence_rows(vep_json).select(
        "sample_id", "variant_key", "feature", "feature_type", "impact", "gene", "symbol"
    )
