"""Mixing sources to target weights along a training curriculum.

Each source has a weight that changes linearly from the start of training to
its end. The integral of this schedule is the source's share of the tokens.
Its documents lie in a seeded random order on a line of tokens; inverting the
cumulative demand of the schedule tells at which position of the training, from
0 to 1, the token at a given place on that line is due. Sorting by position
gives the training order.

The place on the line is a running sum over a source that may hold a third of
all documents, so it is built in two steps: sums of small bins, then a running
sum within each bin.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carrierscope.llm.text import count_words, stored, text_or_empty
from carrierscope.sources.tables import read_table

# Weight at the start and at the end of training; the means are 5, 2 and 1.
SCHEDULE = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))
MIX_SHARE = 1.5
MAX_PASSES = 2
DOCS_PER_BIN = 2000


def source_targets(
    totals: DataFrame, schedule: Sequence[tuple[float, float]], share: float, max_passes: int
) -> DataFrame:
    """Adds to one row per source (source, source_size): start, finish, target.

    Sources take the schedule's entries in turn, by code point, null last. The
    total is `share` times all sizes. No target exceeds `max_passes` times its
    source's size; what is cut off goes to the other sources by weight.
    """
    everything = Window.partitionBy()
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(schedule)

    def pick(k: int) -> Column:
        return F.element_at(F.array(*[F.lit(float(x[k])) for x in schedule]), (turn + 1).cast("int"))

    weighed = totals.withColumns({"start": pick(0), "finish": pick(1)}).withColumns(
        {
            "weight": (F.col("start") + F.col("finish")) / 2,
            "cap": F.col("source_size") * F.lit(float(max_passes)),
            "total": F.sum("source_size").over(everything) * F.lit(float(share)),
        }
    )
    # In this order the capped sources come first: a source is capped if the level that
    # serves it and all later ones would lift it above its cap.
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    level = (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    capped = weighed.withColumn("level", level).withColumn("capped", F.col("level") * F.col("weight") >= F.col("cap"))
    rest = (F.col("total") - F.sum(F.when(F.col("capped"), F.col("cap")).otherwise(0.0)).over(everything)) / F.sum(
        F.when(F.col("capped"), F.lit(0.0)).otherwise(F.col("weight"))
    ).over(everything)
    return capped.select(
        "source",
        "source_size",
        "n_docs",
        "start",
        "finish",
        F.when(F.col("capped"), F.col("cap")).otherwise(rest * F.col("weight")).alias("target"),
    )


def due(part: Column, start: Column, finish: Column) -> Column:
    """The position, 0 to 1, by which a source has delivered this part of its tokens.

    Solves start * t + (finish - start) * t^2 / 2 = part * (start + finish) / 2.
    """
    area = part * (start + finish) / 2
    root = F.sqrt(F.greatest(start * start + 2 * (finish - start) * area, F.lit(0.0)))
    return F.when(area <= 0, F.lit(0.0)).otherwise(2 * area / (start + root))


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    schedule: Sequence[tuple[float, float]] = SCHEDULE,
    share: float = MIX_SHARE,
    max_passes: int = MAX_PASSES,
    seed: int = 42,
) -> DataFrame:
    """One row per document: id, size, source_size, target, taken, positions, source.

    `size` is the number of words, 0 for a null or empty text. `taken` is the
    number of words that the mix takes from the document, repeats counted: at
    most `max_passes` times its size. Over a source the taken words add up to
    its rounded target, so the document at which the target ends is taken in
    part. `positions` tells where in the training, from 0 to 1, each pass over
    the document is due; it is empty if nothing is taken. A null source is a
    source of its own. The order within a source comes from a seeded hash of
    the id, so reruns agree; rows that repeat an id are documents of their own,
    one after the other. Other columns are ignored. An empty table gives an
    empty result.
    """
    sized = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            count_words(text_or_empty(text_col)).alias("size"),
        ).withColumn("place", F.xxhash64(F.lit(seed), "id")),
        "document_sizes",
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = stored(source_targets(totals, schedule, share, max_passes), "source_targets")
    same_source = sized["source"].eqNullSafe(targets["source"])
    n_bins = F.ceil(F.col("n_docs") / DOCS_PER_BIN)
    binned = sized.join(targets, same_source).select(
        "id",
        "size",
        "place",
        targets["source"],
        "source_size",
        "start",
        "finish",
        "target",
        F.floor((F.col("place") / F.lit(2.0**64) + 0.5) * n_bins).alias("bin"),
    )
    bins = binned.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    offsets = bins.select(
        F.col("source").alias("bin_source"),
        F.col("bin").alias("bin_no"),
        (F.sum("bin_size").over(Window.partitionBy("source").orderBy("bin")) - F.col("bin_size")).alias("offset"),
    )
    within = Window.partitionBy("source", "bin").orderBy("place", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        binned.withColumn("up_to", F.sum("size").over(within))
        .join(offsets, F.col("source").eqNullSafe(F.col("bin_source")) & (F.col("bin") == F.col("bin_no")))
        .withColumn("begin", F.col("offset") + F.col("up_to") - F.col("size"))
    )
    goal = F.round("target").cast("long")
    passes = F.array(*[F.col("source_size") * F.lit(k) + F.col("begin") for k in range(max_passes)])
    taken = F.aggregate(
        passes,
        F.lit(0).cast("long"),
        lambda total, at: total + F.least(F.greatest(goal - at, F.lit(0).cast("long")), F.col("size")),
    )
    positions = F.transform(
        F.filter(passes, lambda at: (at < goal) & (F.col("size") > 0)),
        lambda at: due(at / F.col("target"), F.col("start"), F.col("finish")),
    )
    return placed.select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        taken.alias("taken"),
        positions.alias("positions"),
        F.col("source").alias(source_col),
    )


def in_training_order(mixed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Range-sorts the documents by the position of their first pass; those not taken come last, by id."""
    order = [F.get(F.col("positions"), F.lit(0)).asc_nulls_last(), F.col(id_col)]
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order)


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", **options) -> DataFrame:
    """The documents as the training reads them: whole, repeated and in order.

    A document appears once for every pass, where a pass that the target cuts
    off counts if at least half of the document is taken. All columns stay.
    Rows of a source that repeat an id, or have none, are read equally often.
    """
    plan = mix(docs, id_col, source_col=source_col, **options).where("taken > 0")
    passes = F.slice("positions", F.lit(1), F.round(F.col("taken") / F.col("size")).cast("int"))
    placed = plan.groupBy(F.col(id_col).alias("id"), F.col(source_col).alias("of")).agg(F.max(passes).alias("passes"))
    due_rows = placed.select("id", "of", F.explode("passes").alias("due"))
    same = F.col(f"docs.{id_col}").eqNullSafe(F.col("placed.id")) & F.col(f"docs.{source_col}").eqNullSafe(F.col("placed.of"))
    at = F.col("placed.due")
    joined = docs.alias("docs").join(due_rows.alias("placed"), same)
    return joined.repartitionByRange(at).sortWithinPartitions(at).select("docs.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from every document, in training order."""
    return in_training_order(mix(read_table(spark, folder, "documents")))
