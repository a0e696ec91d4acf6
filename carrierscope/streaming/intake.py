"""Incremental intake of landed files with Structured Streaming.

Each job watches a landing folder of Parquet line tables (file_name,
line_no, line / doc), applies the same per-line parse as the batch
operator, and appends to a table. Progress lives in a checkpoint folder on
shared storage, so a job that stops (or loses executors) restarts where it
left off:

- the file sink records committed files in its own log, so the VCF and count
  tables get every line exactly once;
- the JSON job writes two tables per micro-batch with `foreachBatch`; each
  batch overwrites its own `batch=<id>` folder, so a batch replayed after a
  failure replaces its earlier attempt instead of adding to it.

All three parses are stateless per line: no watermark or state store is
needed, and micro-batches of any size give the batch result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carrierscope.sources.frq import convert_frq_counts
from carrierscope.sources.vcf import read_vcf_sites
from carrierscope.sources.vep_json import json_variants, quarantine

TEXT_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)
JSON_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("doc", T.StringType()),
    ]
)


def landed(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming scan of Parquet files arriving in `landing_dir`."""
    r = spark.readStream.schema(schema)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(landing_dir)


def landed_table(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """Where a stream finds a landed table, as folder and file name pattern.

    A table is a folder of Parquet files, or a single file beside the other tables.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return (path.toString(), None) if files.getFileStatus(path).isDirectory() else (root, path.getName())


def append_until_caught_up(stream: DataFrame, sink: str, checkpoint: str, name: str | None = None) -> str:
    """Append a stream to a Parquet table until all landed input is processed.

    Uses the available-now trigger: a scheduled run (or a restart) takes
    whatever has landed since the checkpoint, in as many micro-batches as the
    source's rate limit allows, then stops.
    """
    w = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", sink)
    if name:
        w = w.queryName(name)
    q = w.outputMode("append").trigger(availableNow=True).start()
    q.awaitTermination()
    return sink


def vcf_intake(
    spark: SparkSession, landing_dir: str, sink: str, checkpoint: str, glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> str:
    """Typed VCF site rows appended as VCF line files land."""
    lines = landed(spark, landing_dir, TEXT_LINES, glob, max_files_per_trigger)
    return append_until_caught_up(read_vcf_sites(lines), sink, checkpoint, "vcf_intake")


def count_intake(
    spark: SparkSession, landing_dir: str, sink: str, checkpoint: str, glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> str:
    """Allele-count rows appended as frequency-count line files land."""
    lines = landed(spark, landing_dir, TEXT_LINES, glob, max_files_per_trigger)
    return append_until_caught_up(convert_frq_counts(lines), sink, checkpoint, "count_intake")


def json_intake(
    spark: SparkSession, landing_dir: str, sink: str, quarantine_sink: str, checkpoint: str,
    glob: str | None = None, max_files_per_trigger: int | None = None,
) -> tuple[str, str]:
    """Variant rows of parsed annotator documents, and the file name and line
    of every document that does not parse, written per micro-batch."""
    docs = landed(spark, landing_dir, JSON_LINES, glob, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        json_variants(batch).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")
        quarantine(batch).write.mode("overwrite").parquet(f"{quarantine_sink}/batch={batch_id}")
        batch.unpersist()

    q = (
        docs.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .queryName("json_intake")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return sink, quarantine_sink


def read_batches(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The union of every micro-batch folder written by `json_intake`."""
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(path).drop("batch")


def json_variants_schema(spark: SparkSession) -> T.StructType:
    return json_variants(spark.createDataFrame([], JSON_LINES)).schema


def quarantine_schema() -> T.StructType:
    return T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())])


def table_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a micro-batch table; an intake that saw no input gives an empty table."""
    try:
        return read_batches(spark, path, schema).select(*[F.col(f.name) for f in schema.fields])
    except Exception as exc:  # the folder does not exist until the first batch
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
