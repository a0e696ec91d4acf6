"""Typed scans of the landed Parquet tables.

Each table lives at `<root>/<name>.parquet`. Scans are lazy; Catalyst pushes
filters and column pruning into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "vep_annotations",
    "allele_counts",
    "text_lines",
    "vep_json",
    "site_scores",
    "sample_roster",
    "hap_segments",
    "aligned_reads",
    "transcript_pli",
    "gene_list_members",
    "consequence_terms",
    "region_lists",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table by name."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy accessor: `Tables(spark, root).vep_annotations` scans that table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def path(self, name: str) -> str:
        return table_path(self.root, name)
