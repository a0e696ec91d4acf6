"""Hard negatives: rows of another label that score a little below an anchor's positives.

Scores are inner products. To find the best rows for many anchors, anchors of one
label that point the same way form a cluster, and the cluster shares one list of
rows. The list is sorted once, by the most that a row can score for any member: its
length times the cosine of its angle to the cluster's centre, less the cluster's
spread. Every member walks the list from the top and stops as soon as the best
score still possible is below the ones that it has. What it leaves unread cannot
be among its results, so they are exact.

Anchors and rows are cut into blocks of bounded size. Each task walks the lists of
one block of anchors over one block of rows and returns a few rows per anchor.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrierscope.llm.text import stored

# Components become whole multiples of 1 / SCALE, so that scores are exact integers.
SCALE = 256
# Above this squared length, a double cannot hold every score exactly.
MAX_SQUARE = 2.0**53
ANCHOR_BLOCK = 131_072
ROW_BLOCK = 131_072
CLUSTER = 256
# Members that walk a list together, and the rows that they read at a time.
WALKERS = 1024
FIRST_STEP, LAST_STEP = 256, 4096


def integer_vectors(rows: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """Distinct (id, label, vector) with whole components; rows that cannot be scored are left out."""
    vector = F.col(vector_col)
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    floored = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    return (
        rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & vector.isNotNull() & usable)
        .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), floored.alias("vector"))
        .where(square < MAX_SQUARE)
        .groupBy("id")
        .agg(F.min(F.struct("label", F.col("vector").cast("array<int>").alias("vector"))).alias("row"))
        .select("id", "row.label", "row.vector")
    )


def matrix(vectors: pa.ChunkedArray, width: int = 0) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros, as do all if `width` asks for more."""
    sizes = pc.list_value_length(vectors).to_numpy()
    out = np.zeros((len(sizes), max(width, sizes.max(initial=0))), np.int32)
    out[np.arange(out.shape[1]) < sizes[:, None]] = pc.list_flatten(vectors).to_numpy()
    return out


def directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The vectors at length 1 (zeros stay zeros) and their lengths."""
    sizes = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.where(sizes > 0, sizes, 1)[:, None], sizes


def nearest_centre(units: np.ndarray, centres: np.ndarray) -> np.ndarray:
    parts = [(units[at : at + 4096] @ centres.T).argmax(axis=1) for at in range(0, len(units), 4096)]
    return np.concatenate(parts)


def cluster_numbers(vectors: np.ndarray, turns: int = 3) -> np.ndarray:
    """Groups vectors of similar direction, about CLUSTER in each.

    The centres are fitted on at most 32 vectors for each of them, evenly picked.
    """
    units, _ = directions(vectors.astype(np.float64))
    count = math.ceil(len(units) / CLUSTER)
    sample = units[:: max(1, len(units) // (32 * count))]
    centres = sample[:: max(1, len(sample) // count)][:count]
    for _ in range(turns):
        near = nearest_centre(sample, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, sample)
        centres = np.where(np.any(sums, axis=1)[:, None], directions(sums)[0], centres)
    return nearest_centre(units, centres)


def clustered(anchors: DataFrame) -> DataFrame:
    """Adds `cluster` to anchors with a column `part`, numbered within part and label."""
    kind = {x.name: x.dataType.simpleString() for x in anchors.schema}

    def number(table: pa.Table) -> pa.Table:
        return table.append_column("cluster", pa.array(cluster_numbers(matrix(table.column("vector"))), pa.int64()))

    schema = ", ".join(f"{name} {kind[name]}" for name in anchors.columns)
    return anchors.groupBy("part", "label").applyInArrow(number, f"{schema}, cluster long")


class SharedList:
    """Rows in the order of the most that they can score for any member of a cluster."""

    def __init__(self, members: np.ndarray, rows: np.ndarray, ids: np.ndarray):
        units, _ = directions(members)
        centre = directions(units.sum(axis=0, keepdims=True))[0][0]
        spread = np.arccos(np.clip((units @ centre).min(), -1, 1)) if centre.any() else np.pi
        row_units, sizes = directions(rows)
        angles = np.arccos(np.clip(row_units @ centre, -1, 1))
        bounds = sizes * np.cos(np.maximum(angles - spread, 0))
        order = np.argsort(-bounds)
        # Room for rounding, in proportion to the longest row.
        self.bounds = bounds[order] + 1e-9 * sizes.max(initial=0)
        self.rows, self.ids = rows[order], ids[order]

    def walk(
        self, members: np.ndarray, own: np.ndarray, which: np.ndarray, low: np.ndarray, high: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The best `count` rows of every search, as (search, id, score).

        Search i looks for the rows that score from low[i] to high[i] for the member which[i].
        A member never finds the row with its own id. Of equal scores, the smaller ids come first.
        """
        sizes = np.sqrt(np.einsum("ij,ij->i", members, members))[which]
        need = low.astype(np.float64)
        found = np.empty(0, np.int64), self.ids[:0], np.empty(0)
        active, at, step = np.arange(len(which)), 0, FIRST_STEP
        while at < len(self.ids) and len(active):
            block, names = self.rows[at : at + step], self.ids[at : at + step]
            walkers, back = np.unique(which[active], return_inverse=True)
            scores = (members[walkers] @ block.T)[back]
            fits = (scores >= need[active, None]) & (scores <= high[active, None])
            search, place = np.nonzero(fits)
            other = names[place] != own[which[active[search]]]
            search, place = search[other], place[other]
            new = active[search], names[place], scores[search, place]
            search, ids, values = (np.concatenate(x) for x in zip(found, new))
            order = np.lexsort((ids, -values, search))
            search, ids, values = search[order], ids[order], values[order]
            rank = np.arange(len(search)) - np.searchsorted(search, search)
            last = rank == count - 1
            need[search[last]] = values[last]
            found = tuple(x[rank < count] for x in (search, ids, values))
            at += step
            step = min(2 * step, LAST_STEP)
            if at < len(self.ids):
                active = active[sizes[active] * self.bounds[at] >= need[active]]
        return found


def best_rows(
    anchors: DataFrame, rows: DataFrame, parts: int, blocks: int, count: int, same_label: bool
) -> DataFrame:
    """For every anchor and range the best `count` rows of its own or of the other labels.

    `anchors` has id, label, vector, part, cluster and `ranges`, an array of (key,
    low, high) with the lowest and highest score that counts. The result is
    anchor_id, key, id, score and rank.
    """
    left = anchors.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    right = rows.select(
        "*",
        F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
    )

    def search(some: pa.Table, others: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64),) * 4]
        width = max(pc.max(pc.list_value_length(x.column("vector"))).as_py() or 0 for x in (some, others))
        ids, vectors = others.column("id").to_numpy(), matrix(others.column("vector"), width)
        for group in some.group_by(["label", "cluster"]).aggregate([]).to_pylist() if len(others) else []:
            label = pa.scalar(group["label"], others.schema.field("label").type)
            wanted = pc.equal(others.column("label"), label).to_numpy() == same_label
            mates = some.filter((pc.field("label") == label) & (pc.field("cluster") == group["cluster"]))
            members, own = matrix(mates.column("vector"), width).astype(np.float64), mates.column("id").to_numpy()
            shared = SharedList(members, vectors[wanted].astype(np.float64), ids[wanted])
            ranges = mates.column("ranges").combine_chunks()
            owner = pc.list_parent_indices(ranges).to_numpy()
            key, low, high = (pc.struct_field(ranges.flatten(), x).to_numpy() for x in ("key", "low", "high"))
            for at in range(0, len(owner), WALKERS):
                part = slice(at, at + WALKERS)
                which, found, scores = shared.walk(members, own, owner[part], low[part], high[part], count)
                results.append((own[owner[part][which]], key[part][which], found, scores.astype(np.int64)))
        return pa.table([np.concatenate(x) for x in zip(*results)], ["anchor_id", "key", "id", "score"])

    found = (
        left.groupBy("part", "block")
        .cogroup(right.groupBy("part", "block"))
        .applyInArrow(search, "anchor_id long, key long, id long, score long")
    )
    order = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_negatives(
    rows: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    low_percent: int = 50,
    high_percent: int = 95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """One row per anchor, positive and negative: the ids, the negative's rank from 1, and both scores.

    Anchors are the rows where the condition `anchors` holds. A score is the inner
    product with the anchor, after every component x becomes floor(256 * x). An
    anchor's positives are its best other rows of the same label, and a positive's
    negatives the best rows of other labels that score from `low_percent` to
    `high_percent` of what the positive scores. Of equal scores, smaller ids come
    first. All are searched, so with fewer rows than asked for, all of them return.

    Rows with a null id or label, a null vector or a component that is null or not
    finite take no part, nor do vectors longer than about 370,000, whose scores are
    not exact. Shorter vectors count as if they ended in zeros. Rows that repeat an
    id count once, with the smallest label and vector. Ids are whole numbers. Other
    columns are ignored. An empty table gives an empty result.
    """
    vectors = stored(integer_vectors(rows, id_col, vector_col, label_col), "vectors")
    chosen = rows.where(anchors).select(F.col(id_col).cast("long").alias("id")).distinct()
    of_anchors = stored(vectors.join(chosen, "id", "left_semi"), "anchors")
    parts = max(1, math.ceil(of_anchors.count() / ANCHOR_BLOCK))
    blocks = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(vectors.count() / ROW_BLOCK))
    part = F.pmod(F.xxhash64("id", F.lit("part")), F.lit(parts)).cast("int")
    of_anchors = stored(clustered(of_anchors.withColumn("part", part)), "anchor_clusters")

    any_score = F.array(F.struct(F.lit(0).cast("long").alias("key"), F.lit(-(2**62)).alias("low"), F.lit(2**62).alias("high")))
    searching = of_anchors.withColumn("ranges", any_score)
    best = stored(best_rows(searching, vectors, parts, blocks, positives, True), "positives").where("score >= 0")
    ranges = best.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_set(
            F.struct(
                F.col("score").alias("key"),
                F.expr(f"(score * {low_percent} + 99) div 100").alias("low"),
                F.expr(f"score * {high_percent} div 100").alias("high"),
            )
        ).alias("ranges")
    )
    searching = stored(of_anchors.join(ranges, "id"), "searches")
    hard = best_rows(searching, vectors, parts, blocks, negatives, False)
    found = best.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("key"))
    return found.join(hard, ["anchor_id", "key"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("id").alias("negative_id"),
        F.col("key").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
