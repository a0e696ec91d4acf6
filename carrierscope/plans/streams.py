"""Streaming intake queries over one table folder.

Each query treats the folder as a landing area, runs the intake job over
the landed line table until it has caught up, and returns the resulting
table. Sinks and checkpoints go to a fresh folder under the shared
directory unless one is given; rerunning with the same folder resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carrierscope.config import new_run_dir
from carrierscope.streaming import intake as I


def stream_vcf_intake(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or new_run_dir(spark, "stream_vcf_intake")
    folder, glob = I.landed_table(spark, root, "text_lines")
    I.vcf_intake(spark, folder, f"{work}/sites", f"{work}/checkpoint", glob=glob)
    return spark.read.parquet(f"{work}/sites")


def stream_count_intake(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or new_run_dir(spark, "stream_count_intake")
    folder, glob = I.landed_table(spark, root, "text_lines")
    I.count_intake(spark, folder, f"{work}/counts", f"{work}/checkpoint", glob=glob)
    return spark.read.parquet(f"{work}/counts")


def stream_json_intake(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or new_run_dir(spark, "stream_json_intake")
    folder, glob = I.landed_table(spark, root, "vep_json")
    I.json_intake(spark, folder, f"{work}/variants", f"{work}/quarantine", f"{work}/checkpoint", glob=glob)
    return I.table_or_empty(spark, f"{work}/variants", I.json_variants_schema(spark))
