"""Readers for the text files the pipeline's inputs arrive as.

The landed Parquet tables are what the jobs read; these readers turn the raw
files into the same tables: annotator tab output, per-sample count files,
lookup tables, homozygosity/shared segment files. All read many files in one
job; the file a row came from is taken from the `_metadata` column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_vep_table(spark: SparkSession, paths, cohort: str | None = None) -> DataFrame:
    """Annotator tab output: '##' meta lines are dropped and the '#'-prefixed
    header names the columns (trimmed). All values are read as text, as written.

    Every file is read by its own header, in one scan; a column that some files lack
    is null there. Only the distinct headers, one per release of the annotator,
    reach the driver. Files without a header take the only one there is; where
    headers differ they raise ValueError.
    """
    lines = spark.read.text([paths] if isinstance(paths, str) else list(paths))
    path, value = F.col("_metadata.file_path"), F.col("value")
    heads = lines.where(value.startswith("#") & ~value.startswith("##")).select(path.alias("path"), "value")
    texts = [x.value for x in heads.groupBy("value").agg(F.min("path").alias("path")).orderBy("path", "value").collect()]
    if not texts:
        raise ValueError("no '#' header line in the annotator output")
    layouts = [[name.strip() for name in text.lstrip("#").split("\t")] for text in texts]
    rows = lines.where(~value.startswith("#")).select(path.alias("path"), F.split("value", "\t").alias("fields"))
    if len(layouts) == 1:
        rows = rows.withColumn("layout", F.lit(0))
    else:
        of_file = heads.select("path", (F.array_position(F.lit(texts), F.col("value")) - 1).cast("int").alias("layout")).distinct()
        if of_file.count() < len(lines.inputFiles()):
            raise ValueError("files with different headers, and some without one")
        rows = rows.join(of_file, "path")

    def column(name: str) -> Column:
        places = [layout.index(name) if name in layout else -1 for layout in layouts]
        return F.get("fields", F.get(F.lit(places), "layout")).alias(name)

    df = rows.select(*[column(name) for name in dict.fromkeys(sum(layouts, []))])
    return df if cohort is None else df.withColumn("cohort", F.lit(cohort))


def read_sample_tables(
    spark: SparkSession, root: str, pattern: str = "*_counts.tsv", chrom: str | None = None,
    sample_regex: str = r"([^/.]+)\.[^/]*$", header: bool = True,
) -> DataFrame:
    """Many per-sample (optionally per-chromosome) headed TSVs under `root`
    as one table tagged with `sample_id` taken from each file name."""
    before, _, after = pattern.partition("*")
    # The character after the chromosome is no digit, so that chr1 does not take chr10.
    glob = pattern if chrom is None else f"{before}*{chrom}{{{after},[^0-9]*{after}}}"
    df = (
        spark.read.option("sep", "\t").option("header", header)
        .option("recursiveFileLookup", True).option("pathGlobFilter", glob)
        .csv(root)
    )
    return df.withColumn("sample_id", F.regexp_extract(F.col("_metadata.file_path"), sample_regex, 1))


LOOKUP_SCHEMAS = {
    "pli": "transcript string, gene string, pli double, n_lof_obs int, n_lof_exp double",
    "gene_lists": None,
    "candidate_genes": "gene string, symbol string",
    "roster": "sample_id string",
    "categories": "sample_id string, category string",
}


def read_lookup(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Typed scans of the lookup files.

    kind: 'pli' (headed), 'gene_lists' (headed: gene id, then one 0/1 column
    per list - returned long, one row per membership), 'candidate_genes'
    (headed), 'roster' (one id per line), 'categories' (id and category, no
    header), 'consequence_terms' (headed; `ordinal` is the line's position in
    the file, 1 = most severe).
    """
    reader = spark.read.option("sep", "\t")
    if kind == "consequence_terms":
        lines = spark.read.text(path, wholetext=True)
        rows = lines.select(F.posexplode(F.split(F.regexp_replace("value", "\r", ""), "\n")).alias("i", "l"))
        rows = rows.where((F.col("i") > 0) & (F.length("l") > 0)).select(
            F.col("i").cast("long").alias("ordinal"), F.split("l", "\t").alias("f")
        )
        return rows.select(
            "ordinal",
            *[F.get(F.col("f"), i).alias(n) for i, n in enumerate(
                ["so_term", "description", "accession", "display_term", "impact"])],
        )
    if kind == "gene_lists":
        wide = reader.option("header", True).csv(path)
        gene, *lists = wide.columns
        stacked = wide.select(
            F.col(gene).alias("gene"),
            F.explode(F.array(*[F.struct(F.lit(n).alias("list_name"), F.col(n).alias("flag")) for n in lists])).alias("m"),
        )
        return stacked.where(F.col("m.flag").try_cast("double") > 0).select("gene", F.col("m.list_name").alias("list_name"))
    schema = LOOKUP_SCHEMAS[kind]
    header = kind in ("pli", "candidate_genes")
    return reader.option("header", header).schema(schema).csv(path)


SEGMENT_SCHEMA = (
    "id1 string, hapid1 int, id2 string, hapid2 int, chrom string, start long, `end` long, lod double, cm double"
)


def read_segments(spark: SparkSession, paths, kind: str) -> DataFrame:
    """Headerless nine-column homozygosity ('hbd') or shared ('ibd') segment files."""
    df = spark.read.option("sep", "\t").schema(SEGMENT_SCHEMA).csv(paths)
    return df.select(F.lit(kind).alias("kind"), *df.columns)


def concat_tables(*dfs: DataFrame) -> DataFrame:
    """Union of tables by column name; a column missing from some is null there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
