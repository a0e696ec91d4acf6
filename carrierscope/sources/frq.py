"""Per-sample frequency-count files (`SAMPLE.chrN.frq.count`) landed as text lines.

Lines are ragged: `chrom pos n_alleles n_chr REF:count ALT:count [ALT2:count]`,
tab-separated, under a `CHROM ...` header. They are read as text and split
with Spark expressions, never with a CSV reader (which would drop the extra
fields).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrierscope.functions import to_number
from carrierscope.functions.columns import fields_from


def frq_lines(text_lines: DataFrame) -> DataFrame:
    """Data lines of `.frq.count` files with at least six fields, split on tabs."""
    return (
        text_lines.where(F.col("file_name").endswith(".frq.count") & ~F.col("line").startswith("CHROM"))
        .select("file_name", "line_no", F.split("line", "\t").alias("_f"))
        .where(F.size("_f") >= 6)
    )


def convert_frq_counts(text_lines: DataFrame, all_alts: bool = False) -> DataFrame:
    """(key, sample_id, alt_count) per data line: key = chrom:pos:/ALT with the
    chrom as written; the sample is the file name before its first dot.

    By default only the first ALT (sixth field) is used; `all_alts` emits one
    row per ALT field.
    """
    lines = frq_lines(text_lines)
    f = F.col("_f")
    if all_alts:
        lines = lines.select("file_name", "_f", F.explode(fields_from(f, 6)).alias("_a"))
    else:
        lines = lines.select("file_name", "_f", F.get(f, 5).alias("_a"))
    return lines.select(
        F.concat(F.get(f, 0), F.lit(":"), F.get(f, 1), F.lit(":/"), F.substring_index("_a", ":", 1)).alias("key"),
        F.substring_index("file_name", ".", 1).alias("sample_id"),
        to_number(F.substring_index("_a", ":", -1), "int").alias("alt_count"),
    )


CONVERT_FRQ_COUNTS_SQL = """
select split_part(line, '\t', 1) || ':' || split_part(line, '\t', 2) || ':/' ||
         split_part(split_part(line, '\t', 6), ':', 1) as key,
       split_part(file_name, '.', 1) as sample_id,
       try_cast(split_part(split_part(line, '\t', 6), ':', -1) as integer) as alt_count
from text_lines
where file_name like '%.frq.count' and not starts_with(line, 'CHROM')
  and len(string_split(line, '\t')) >= 6
"""
