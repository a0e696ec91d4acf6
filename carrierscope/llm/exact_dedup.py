"""Exact deduplication by a tree of merged digest runs.

Every document belongs to one of many runs. A run holds, per text digest, the
best identifier seen and the number of copies. In each round groups of runs
merge into one, again keeping only the best identifier and the summed count per
digest, until a single run is left. A digest that a third of all documents
share is thereby reduced a little in every round and never meets in one task.

The winners travel back the same way: they join the first runs, which hold at
most one row per run and digest, and from there the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrierscope.llm.text import lower_ascii, stored, text_or_empty
from carrierscope.sources.tables import read_table

RUNS = 4096
FAN_IN = 16

# Two texts count as equal if all three agree: SHA-256, byte length and an independent hash.
_IDENTITY = ["digest", "n_bytes", "check"]


def text_digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = lower_ascii(text_or_empty(text_col))
    return docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
        "id",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.octet_length("text").alias("n_bytes"),
        F.xxhash64("text").alias("check"),
    )


def merge_runs(runs: DataFrame, keep: str) -> DataFrame:
    """One row per run and digest: the identifier that stays and the number of copies."""
    best = F.max if keep == "largest" else F.min
    return runs.groupBy("run", *_IDENTITY).agg(best("keep_id").alias("keep_id"), F.sum("copies").alias("copies"))


def mark_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    runs: int = RUNS,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """One row per document: id, keep_id, group_size, kept, text_sha256.

    Texts are equal if they agree after lower-casing A-Z; a null text counts as
    empty. Of equal texts the document with the smallest (or largest) id stays.
    Rows that repeat an id and its text are marked alike. A null id never wins
    against another; if all ids of a group are null, keep_id is null and all
    stay. Other columns are ignored, whatever their names. An empty table gives
    an empty result.
    """
    digests = stored(text_digests(docs, id_col, text_col), "text_digests").withColumn(
        "run", F.pmod(F.xxhash64("id"), F.lit(runs))
    )
    first = merge_runs(digests.withColumns({"keep_id": F.col("id"), "copies": F.lit(1).cast("long")}), keep)
    merged, left = first, runs
    while left > 1:
        left = -(-left // fan_in)
        merged = merge_runs(merged.withColumn("run", F.pmod("run", F.lit(left))), keep)
    winners = merged.drop("run")
    by_run = first.select("run", *_IDENTITY).join(winners, _IDENTITY)
    return digests.join(by_run, ["run", *_IDENTITY]).select(
        F.col("id").alias(id_col),
        "keep_id",
        F.col("copies").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """One document of each text, the one that `mark_copies` keeps; all columns stay.

    Rows are told apart by id and text. Of rows that repeat both, or that share
    a text without any id, one stays. An id that stands for several texts loses
    only those that are copies.
    """
    marks = mark_copies(docs, id_col, text_col, keep).select(F.col(id_col).alias("id"), "text_sha256", "kept")
    rows = marks.groupBy("id", "text_sha256", "kept").agg(F.count("*").alias("n"))
    copies = stored(rows.where("n > 1 or not kept"), "copies")
    text = F.sha2(lower_ascii(text_or_empty(f"docs.{text_col}")), 256)
    same = F.col(f"docs.{id_col}").eqNullSafe(F.col("copies.id")) & (text == F.col("copies.text_sha256"))
    alias = docs.alias("docs")
    single = alias.join(copies.alias("copies"), same, "left_anti").select("docs.*")
    repeated = copies.where("kept")
    if repeated.isEmpty():
        return single
    found = alias.join(repeated.alias("copies"), same).select("copies.id", "copies.text_sha256", F.struct("docs.*").alias("row"))
    return single.unionByName(found.dropDuplicates(["id", "text_sha256"]).select("row.*"))


# What `exact_copies` returns, in DuckDB's SQL.
EXACT_COPIES_SQL = """
WITH d AS (
    SELECT doc_id,
           sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER w AS keep_id,
       count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept,
       text_sha256
FROM d
WINDOW w AS (PARTITION BY text_sha256)
"""


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays, the one with the largest id."""
    return mark_copies(read_table(spark, folder, "documents"), keep="largest")
