"""What samples share by descent: regions homozygous in many of them, and families of relatives.

Segments of one owner (a sample, or a pair of samples) may overlap or repeat. They are
cut to disjoint pieces first, so that no position counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carrierscope.functions import strip_chr
from carrierscope.sources.sinks import stored

# Positions per block of a chromosome: numbers are summed within blocks, then over the few blocks.
BLOCK = 1 << 20


def disjoint(rows: DataFrame, owner: list[str]) -> DataFrame:
    """Half-open intervals [start, end) of each owner, cut to what no earlier one covers."""
    order = Window.partitionBy(*owner).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    rest = rows.withColumn("start", F.greatest("start", F.max("end").over(order)))
    return rest.where("start < end")


def _blocks(start: F.Column, end: F.Column) -> F.Column:
    """The blocks that the positions from start to end touch."""
    return F.explode(F.sequence(F.floor(start / BLOCK), F.floor(end / BLOCK))).alias("block")


def homozygous_stretches(segments: DataFrame, roster: DataFrame) -> DataFrame:
    """chrom, start, end (both included), cases and controls of every stretch with the same two numbers throughout.

    Every piece of a run adds a sample at its start and takes it away behind its end.
    The changes at one position combine before they are shuffled.
    """
    runs = segments.where("kind = 'hbd' and end >= start").select(
        F.col("id1").alias("sample_id"), strip_chr("chrom").alias("chrom"), "start", (F.col("end") + 1).alias("end")
    )
    members = roster.where(F.col("cohort").isin("case", "control")).select("sample_id", "cohort").distinct()
    borders = F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("by")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("by"))
    )
    by = {cohort: F.sum(F.when(F.col("cohort") == cohort, F.col("by")).otherwise(0)) for cohort in ("case", "control")}
    changes = (
        disjoint(runs, ["sample_id", "chrom"])
        .join(members, "sample_id")
        .select("chrom", "cohort", F.inline(borders))
        .groupBy("chrom", "at")
        .agg(by["case"].alias("cases"), by["control"].alias("controls"))
        .where("cases <> 0 or controls <> 0")
        .withColumn("block", F.floor(F.col("at") / BLOCK))
    )
    changes = stored(changes, "homozygosity_changes")

    def before(name: str, order) -> F.Column:
        return F.coalesce(F.sum(name).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    along = Window.partitionBy("chrom").orderBy("block")
    blocks = changes.groupBy("chrom", "block").agg(
        F.sum("cases").alias("cases"), F.sum("controls").alias("controls"), F.min("at").alias("first")
    )
    blocks = blocks.select(
        "chrom",
        "block",
        before("cases", along).alias("cases_before"),
        before("controls", along).alias("controls_before"),
        F.lead("first").over(along).alias("next_block"),
    )
    inside = Window.partitionBy("chrom", "block").orderBy("at")
    return (
        changes.join(blocks, ["chrom", "block"])
        .select(
            "chrom",
            F.col("at").alias("start"),
            (F.coalesce(F.lead("at").over(inside), "next_block") - 1).alias("end"),
            (F.col("cases_before") + before("cases", inside) + F.col("cases")).alias("cases"),
            (F.col("controls_before") + before("controls", inside) + F.col("controls")).alias("controls"),
        )
        .where("cases > 0 or controls > 0")
    )


def homozygosity_map(segments: DataFrame, roster: DataFrame, targets: DataFrame) -> DataFrame:
    """How many cases and controls are homozygous by descent along the genome, and the genes there.

    Many cases and few controls in one place point to a region of recessive disease. One row
    per stretch of homozygous_stretches, with the shares of all samples of each cohort (null
    for an empty cohort) and the sorted labels of the targets with a position in it. A target
    covers start + 1 to end. Samples outside the roster don't count; one in both cohorts counts in each.
    """
    stretches = stored(homozygous_stretches(segments, roster), "homozygous_stretches")
    pieces = stretches.select("chrom", "start", "end", _blocks(F.col("start"), F.col("end")))
    places = targets.where("end > start and label is not null").select(
        strip_chr("chrom").alias("chrom"),
        (F.col("start") + 1).alias("first"),
        F.col("end").alias("last"),
        "label",
        _blocks(F.col("start") + 1, F.col("end")),
    )
    genes = (
        pieces.join(places, ["chrom", "block"])
        .where("first <= end and last >= start")
        .groupBy("chrom", "start")
        .agg(F.array_sort(F.collect_set("label")).alias("genes"))
    )
    sizes = roster.select("cohort", "sample_id").distinct().agg(
        F.count_if(F.col("cohort") == "case").alias("n_cases"), F.count_if(F.col("cohort") == "control").alias("n_controls")
    )
    return stretches.join(genes, ["chrom", "start"], "left").crossJoin(F.broadcast(sizes)).select(  # `sizes` is one row
        "chrom",
        "start",
        "end",
        "cases",
        "controls",
        F.try_divide("cases", "n_cases").alias("case_share"),
        F.try_divide("controls", "n_controls").alias("control_share"),
        F.coalesce("genes", F.array().cast("array<string>")).alias("genes"),
    )


def shared_segments(segments: DataFrame) -> DataFrame:
    """Segments shared by two different samples: a and b (in order), chrom, start, end."""
    return segments.where("kind = 'ibd' and id1 <> id2 and end > start").select(
        F.least("id1", "id2").alias("a"), F.greatest("id1", "id2").alias("b"), strip_chr("chrom").alias("chrom"), "start", "end"
    )


def linked_groups(links: DataFrame) -> DataFrame:
    """One row per sample of `links` (a, b): sample_id and grp, equal for all that are linked by any chain.

    In every turn each sample joins the neighbour with the smallest hash, or stays if its own
    is smaller, and the links move along. The hashes differ by turn, so a fixed part of
    the samples is expected to vanish each time, and long chains take few turns.
    """
    both = links.select("a", "b").union(links.select("b", "a"))
    groups = stored(both.select(F.col("a").alias("sample_id"), F.col("a").alias("grp")).distinct(), "groups")
    turn = 0
    while not both.isEmpty():
        rank = {x: F.struct(F.xxhash64(F.lit(turn), x).alias("hash"), F.col(x).alias("id")) for x in ("a", "b")}
        moves = both.groupBy("a").agg(F.min(rank["b"]).alias("near")).select(
            F.col("a").alias("id"), F.least(rank["a"], "near")["id"].alias("to")
        )
        moves = stored(moves, "moves")
        groups = stored(
            groups.join(moves, groups["grp"] == moves["id"], "left").select("sample_id", F.coalesce("to", "grp").alias("grp")),
            "groups",
        )
        moved = both.join(moves.select(F.col("id").alias("a"), F.col("to").alias("to_a")), "a").join(
            moves.select(F.col("id").alias("b"), F.col("to").alias("to_b")), "b"
        )
        both = stored(moved.where("to_a <> to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(), "links")
        turn += 1
    return groups


def related_samples(segments: DataFrame, roster: DataFrame, min_bases: int = 15_000_000) -> DataFrame:
    """Every sample's family, so that relatives don't count twice when cohorts are compared.

    Two samples are relatives if they share min_bases or more by descent; a family is
    everyone linked through relatives. One row per sample of the roster or of a shared
    segment: family_id (the smallest sample_id of the family), family_size, n_relatives (its own),
    and mixed, whether the family has both cases and controls.
    """
    shared = shared_segments(segments)
    length = disjoint(shared, ["a", "b", "chrom"]).groupBy("a", "b").agg(F.sum(F.col("end") - F.col("start")).alias("bases"))
    links = stored(length.where(F.col("bases") >= min_bases).select("a", "b"), "relatives")
    relatives = links.select(F.explode(F.array("a", "b")).alias("sample_id")).groupBy("sample_id").agg(F.count("*").alias("n_relatives"))
    samples = (
        roster.select("sample_id", "cohort")
        .union(shared.select(F.explode(F.array("a", "b")), F.lit(None)))
        .where("sample_id is not null")
        .groupBy("sample_id")
        .agg(*[F.coalesce(F.bool_or(F.col("cohort") == x), F.lit(False)).alias(x) for x in ("case", "control")])
    )
    grouped = (
        samples.join(linked_groups(links), "sample_id", "left")
        .join(relatives, "sample_id", "left")
        .withColumn("grp", F.coalesce("grp", "sample_id"))
    )
    families = grouped.groupBy("grp").agg(
        F.min("sample_id").alias("family_id"),
        F.count("*").alias("family_size"),
        (F.bool_or("case") & F.bool_or("control")).alias("mixed"),
    )
    return grouped.join(families, "grp").select(
        "sample_id", "family_id", "family_size", F.coalesce("n_relatives", F.lit(0)).alias("n_relatives"), "mixed"
    )
