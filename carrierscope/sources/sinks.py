"""Table writers.

Parquet is the staging format between stages; headed TSV with missing values
written as 'NA' is the hand-off format for people and downstream tools.
Writes overwrite, so rerunning a stopped job replaces partial output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from carrierscope.config import new_run_dir


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: tuple[str, ...] = (),
    sort_by: tuple[str, ...] = (),
    mode: str = "overwrite",
) -> str:
    """Parquet, optionally partitioned (for partition pruning) and sorted within
    each task's output (clusters row groups so min/max statistics prune)."""
    if sort_by or partition_by:
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """The table, written to the shared work folder and read back.

    What follows restarts from there after a lost executor, and Spark knows the
    table's true size when it plans the joins.
    """
    path = write_parquet(df, new_run_dir(df.sparkSession, name))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tsv(
    df: DataFrame,
    path: str,
    null_value: str = "NA",
    partition_by: tuple[str, ...] = (),
    mode: str = "overwrite",
) -> str:
    """Headed, tab-separated text; one folder, one file per task (or per
    partition value when partitioned)."""
    w = df.write.mode(mode).option("sep", "\t").option("header", True).option("nullValue", null_value)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)
    return path


def read_tsv(spark, path: str, schema=None, null_value: str = "NA") -> DataFrame:
    """Read back a headed TSV written by `write_tsv`."""
    r = spark.read.option("sep", "\t").option("header", True).option("nullValue", null_value)
    if schema is not None:
        r = r.schema(schema)
    return r.csv(path)
