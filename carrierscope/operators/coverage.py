"""How well aligned reads cover target intervals.

Every aligned block of a read opens at its first position and closes behind its last.
Summed per position, these +1 and -1 give the depth at every place where it changes.
Targets are cut at fixed tile borders, so that reads meet them by an equi-join and no
sweep is longer than a tile, however deep the coverage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carrierscope.functions import strip_chr
from carrierscope.operators.reads import mark_duplicates, primary_reads

TILE = 4096


def _tiles(start: F.Column, end: F.Column) -> F.Column:
    """The tiles that the half-open interval touches."""
    return F.explode(F.sequence(F.floor(start / TILE), F.floor((end - 1) / TILE))).alias("tile")


def aligned_blocks(pos: F.Column, cigar: F.Column) -> F.Column:
    """Half-open intervals of reference positions under the read's M, = and X operations."""
    sizes = F.transform(F.regexp_extract_all(cigar, F.lit(r"(\d+)[MIDNSHP=X]"), 1), lambda n: n.cast("long"))
    kinds = F.regexp_extract_all(cigar, F.lit(r"\d+([MIDNSHP=X])"), 1)
    steps = F.arrays_zip(sizes.alias("size"), kinds.alias("kind"))
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")

    def step(state: F.Column, op: F.Column) -> F.Column:
        at, end = state["at"], state["at"] + op["size"]
        covers, moves = op["kind"].isin("M", "=", "X"), op["kind"].isin("M", "=", "X", "D", "N")
        blocks = F.when(covers, F.concat(state["blocks"], F.array(F.struct(at.alias("start"), end.alias("end")))))
        return F.struct(F.when(moves, end).otherwise(at).alias("at"), blocks.otherwise(state["blocks"]).alias("blocks"))

    return F.aggregate(steps, F.struct(pos.cast("long").alias("at"), none.alias("blocks")), step, lambda s: s["blocks"])


def merged_targets(targets: DataFrame) -> DataFrame:
    """Per gene (the label) its target positions as disjoint half-open intervals from position 1 on, cut at tile borders."""
    rows = targets.where("end > start").select(
        F.col("label").alias("gene"),
        strip_chr("chrom").alias("chrom"),
        (F.col("start") + 1).alias("start"),
        (F.col("end") + 1).alias("end"),
    )
    order = Window.partitionBy("gene", "chrom").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("apart", F.coalesce((F.col("start") > reached).cast("int"), F.lit(0)))
    rows = rows.withColumn("island", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    islands = rows.groupBy("gene", "chrom", "island").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return islands.select("gene", "chrom", "start", "end", _tiles(F.col("start"), F.col("end"))).select(
        "gene",
        "chrom",
        "tile",
        F.greatest("start", F.col("tile") * TILE).alias("start"),
        F.least("end", (F.col("tile") + 1) * TILE).alias("end"),
    )


def covering_reads(reads: DataFrame) -> DataFrame:
    """Distinct mapped primary reads that aren't marked as duplicates: sample_id, chrom, pos, cigar."""
    rest = [c for c in reads.columns if c not in ("sample_id", "qname", "flag", "chrom", "pos", "cigar")]
    distinct = primary_reads(reads).select(
        "sample_id", "qname", "flag", "chrom", "pos", "cigar", F.xxhash64(*rest).alias("rest")
    ).distinct()
    marked = mark_duplicates(reads).where("duplicate").select("sample_id", "qname", "flag")
    return distinct.join(marked, ["sample_id", "qname", "flag"], "left_anti").select("sample_id", "chrom", "pos", "cigar")


def depth_sums(reads: DataFrame, tiles: DataFrame) -> DataFrame:
    """Per sample and gene with covered positions: covered_bases and depth, the sum over all positions."""
    blocks = reads.select(
        "sample_id", strip_chr("chrom").alias("chrom"), F.explode(aligned_blocks(F.col("pos"), F.col("cigar"))).alias("b")
    ).where("b.end > b.start")
    blocks = blocks.select("sample_id", "chrom", F.col("b.start").alias("from"), F.col("b.end").alias("to"), _tiles(F.col("b.start"), F.col("b.end")))
    inside = blocks.join(tiles, ["chrom", "tile"]).where("from < end and to > start")
    change = F.array(
        F.struct(F.greatest("from", "start").alias("at"), F.lit(1).alias("by")),
        F.struct(F.least("to", "end").alias("at"), F.lit(-1).alias("by")),
    )
    piece = ["sample_id", "gene", "chrom", "start"]
    # Equal places of many reads combine here, before the shuffle.
    changes = inside.select(*piece, F.inline(change)).groupBy(*piece, "at").agg(F.sum("by").alias("by"))
    order = Window.partitionBy(*piece).orderBy("at")
    depth = F.sum("by").over(order.rowsBetween(Window.unboundedPreceding, 0))
    runs = changes.select("sample_id", "gene", depth.alias("depth"), (F.lead("at").over(order) - F.col("at")).alias("bases"))
    return runs.where("depth > 0").groupBy("sample_id", "gene").agg(
        F.sum("bases").alias("covered_bases"), F.sum(F.col("bases") * F.col("depth")).alias("depth")
    )


def target_coverage(reads: DataFrame, targets: DataFrame) -> DataFrame:
    """One row per sample and gene: target_bases, covered_bases and mean_depth.

    Genes without any read are included, for every sample with rows in `reads`. A
    position in several targets of a gene counts once. Mates that overlap both count.
    """
    tiles = merged_targets(targets)
    genes = tiles.groupBy("gene").agg(F.sum(F.col("end") - F.col("start")).alias("target_bases"))
    # Every sample has a row for every gene, so this product is the size of the result.
    every = reads.select("sample_id").distinct().crossJoin(genes)
    found = depth_sums(covering_reads(reads), tiles)
    return every.join(found, ["sample_id", "gene"], "left").select(
        "sample_id",
        "gene",
        "target_bases",
        F.coalesce("covered_bases", F.lit(0)).alias("covered_bases"),
        (F.coalesce("depth", F.lit(0)) / F.col("target_bases")).alias("mean_depth"),
    )
