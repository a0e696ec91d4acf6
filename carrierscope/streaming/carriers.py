"""Keep the carrier table current as allele counts arrive per sample.

Each delivery holds all count rows of some samples. Merging a delivery
replaces those samples' rows in the carrier table: the table is partitioned
by sample_id and written with dynamic partition overwrite, so only the
delivered samples' partitions are rewritten. Every delivered sample also gets
one marker row (null variant) so that a sample whose new delivery has no
carriers still replaces its old rows; readers drop the markers. Merging the
same delivery twice writes the same partitions again, so the table is
unchanged, and the final table does not depend on the delivery order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carrierscope.operators.prioritize import carriers, join_carriers

CARRIER_COLUMNS = ("cohort", "variant_key", "feature", "symbol", "sample_id", "alt_count")

COUNT_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("sample_id", T.StringType()),
        T.StructField("alt_count", T.IntegerType()),
    ]
)


def merge_carrier_batch(
    batch_counts: DataFrame, prioritized: DataFrame, roster: DataFrame, table_path: str, min_ac: int = 1
) -> None:
    """Replace the delivered samples' rows of the carrier table at `table_path`.

    `prioritized` holds (cohort, variant_key, feature, symbol) of the
    prioritised annotation rows, ideally a stored table.
    """
    rows = join_carriers(prioritized, carriers(batch_counts, roster, min_ac)).select(*CARRIER_COLUMNS)
    markers = batch_counts.select("sample_id").distinct().select(
        F.lit(None).cast("string").alias("cohort"),
        F.lit(None).cast("string").alias("variant_key"),
        F.lit(None).cast("string").alias("feature"),
        F.lit(None).cast("string").alias("symbol"),
        "sample_id",
        F.lit(None).cast("int").alias("alt_count"),
    )
    (
        rows.unionByName(markers)
        .repartition("sample_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("sample_id")
        .parquet(table_path)
    )


def read_carrier_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The carrier table without the per-sample markers."""
    schema = "cohort string, variant_key string, feature string, symbol string, alt_count int, sample_id string"
    return spark.read.schema(schema).parquet(table_path).where(F.col("variant_key").isNotNull()).select(*CARRIER_COLUMNS)


def last_deliveries(rows: DataFrame) -> DataFrame:
    """Of each sample, the rows of its last delivery by name."""
    last = rows.groupBy("sample_id").agg(F.max("delivery").alias("delivery"))
    return rows.join(last, ["sample_id", "delivery"], "left_semi").drop("delivery")


def carrier_merge_stream(
    spark: SparkSession,
    landing_dir: str,
    prioritized: DataFrame,
    roster: DataFrame,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> str:
    """Merge every delivery landed under `landing_dir`; restartable from `checkpoint`.

    A delivery is a folder with any number of Parquet files of count rows. The
    folders' names sort in the order of delivery, and one is complete before
    the next begins. A micro-batch may see only some files of a delivery, so it
    merges the whole folders that its files lie in. If it holds a sample twice,
    the later delivery counts.
    """
    folder = F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("delivery")

    def landed(reader) -> DataFrame:
        return reader.schema(COUNT_SCHEMA).option("recursiveFileLookup", True).parquet(landing_dir).select("*", folder)

    def merge(batch: DataFrame, batch_id: int) -> None:
        names = [r.delivery for r in batch.select("delivery").distinct().collect()]
        whole = landed(spark.read).where(F.col("delivery").isin(names))
        merge_carrier_batch(last_deliveries(whole), prioritized, roster, table_path)

    stream = spark.readStream
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    deliveries = landed(stream)
    q = (
        deliveries.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .queryName("carrier_merge")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return table_path
