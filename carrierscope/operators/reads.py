"""Aligned read operators: positional sort and duplicate marking.

Reads: sample_id, qname, flag (SAM bits), chrom ('*' if unmapped), pos
(1-based leftmost), mapq, cigar, pnext, qual (Phred+33 text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carrierscope.functions import chrom_order, to_number
from carrierscope.functions.columns import OTHER_CONTIG, strip_chr

SORT_KEYS = ("_co", "_name", "pos", "qname", "flag", "sample_id")
_LOCAL_BITS = 33


def _bit(flag: F.Column, bit: int) -> F.Column:
    return (flag.bitwiseAND(F.lit(bit))) != 0


def reference_length(cigar: F.Column) -> F.Column:
    """Bases of the reference a CIGAR spans (M, D, N, = and X operations)."""
    ops = F.regexp_extract_all(cigar, F.lit(r"(\d+)[MDN=X]"), 1)
    return F.aggregate(ops, F.lit(0).cast("long"), lambda acc, x: acc + x.try_cast("long"))


def five_prime(pos: F.Column, cigar: F.Column, reverse: F.Column) -> F.Column:
    """Unclipped 5' end: pos minus the leading soft clip on the forward strand;
    pos + reference length + trailing soft clip - 1 on the reverse strand.
    A hard clip may lie outside the soft one; its bases don't count."""
    lead = F.coalesce(to_number(F.regexp_extract(cigar, r"^(?:\d+H)?(\d+)S", 1), "long"), F.lit(0))
    trail = F.coalesce(to_number(F.regexp_extract(cigar, r"(\d+)S(?:\d+H)?$", 1), "long"), F.lit(0))
    return F.when(reverse, pos + reference_length(cigar) + trail - 1).otherwise(pos - lead)


def base_quality_sum(qual: F.Column) -> F.Column:
    """Sum of Phred scores of a Phred+33 quality string."""
    return F.aggregate(
        F.transform(F.split(qual, ""), lambda c: F.ascii(c) - 33), F.lit(0).cast("long"), lambda a, b: a + b
    )


def primary_reads(reads: DataFrame) -> DataFrame:
    """Mapped reads, without secondary and supplementary alignments."""
    flag = F.col("flag")
    return reads.where(~_bit(flag, 4) & ~_bit(flag, 256) & ~_bit(flag, 2048))


def mark_duplicates(reads: DataFrame, drop: bool = False) -> DataFrame:
    """Duplicate flag for every primary mapped read whose mate is one too
    (with `drop`, only the kept reads, without the flag).

    Repeated rows of a read count once. Mates pair by (sample_id, qname). A pair's signature is the sample and
    the ordered (chrom, 5' end, strand) of both reads; within a signature the
    pair with the largest summed base quality is kept (ties by smallest
    qname), the rest are duplicates. The best pair per signature is a
    grouped minimum (combined map-side, so a signature holding many
    fragments costs one row per task), joined back on the signature.
    """
    reverse = _bit(F.col("flag"), 16)
    ends = primary_reads(reads).select(
        "sample_id",
        "qname",
        "flag",
        F.struct(
            F.col("chrom").alias("chrom"),
            five_prime(F.col("pos"), F.col("cigar"), reverse).alias("five"),
            reverse.alias("reverse"),
        ).alias("_end"),
        base_quality_sum(F.col("qual")).alias("_q"),
    )
    # A read that was landed more than once is still one read of its pair.
    ends = ends.groupBy("sample_id", "qname", "flag").agg(F.min("_end").alias("_end"), F.max("_q").alias("_q"))
    pairs = (
        ends.groupBy("sample_id", "qname")
        .agg(
            F.count(F.lit(1)).alias("_reads"),
            F.min("_end").alias("_e1"),
            F.max("_end").alias("_e2"),
            F.sum("_q").alias("_q"),
        )
        .where(F.col("_reads") == 2)
    )
    sig = ["sample_id", "_e1", "_e2"]
    best = pairs.groupBy(*sig).agg(F.min(F.struct((-F.col("_q")).alias("nq"), F.col("qname").alias("qname"))).alias("_best"))
    flagged = pairs.join(best, sig).select(
        "sample_id", "qname", (F.col("qname") != F.col("_best.qname")).alias("duplicate")
    )
    out = ends.join(flagged, ["sample_id", "qname"]).select("sample_id", "qname", "flag", "duplicate")
    if drop:
        out = out.where(~F.col("duplicate")).drop("duplicate")
    return out


def sort_by_position(reads: DataFrame, work_path: str) -> DataFrame:
    """Reads in (contig, pos, qname, flag) order with a 1-based global rank.

    Numbered contigs come first, then X, Y and M, then all others by name.

    A range-partitioned sort puts consecutive key ranges into consecutive
    partitions; each row records its partition and its position within it,
    and the sorted rows are written to `work_path` (the position-sorted
    output with every column of the reads, and a lineage cut). The rank is then the row's local position
    plus the sizes of all earlier partitions, from a partition-sized table
    joined back - no single-task window over the whole table.
    """
    spark = reads.sparkSession
    keyed = reads.select("*", chrom_order("chrom").alias("_co")).withColumn(
        "_name", F.when(F.col("_co") == OTHER_CONTIG, strip_chr(F.col("chrom"))).otherwise("")
    )
    ordered = keyed.repartitionByRange(*SORT_KEYS).sortWithinPartitions(*SORT_KEYS)
    mid = F.monotonically_increasing_id()
    ordered = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        (mid.bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))).alias("_local"),
    )
    ordered.write.mode("overwrite").parquet(work_path)
    stored = spark.read.parquet(work_path)
    sizes = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    return stored.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_local") + 1).cast("long").alias("rank"),
        "sample_id", "qname", "flag", "chrom", "pos",
    )
