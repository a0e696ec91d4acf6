"""Left alignment of variants against a reference sequence.

Several records can describe one edit of a repeat. The form chosen here is the
leftmost and shortest: put the reference bases before the site in front of all
alleles, cut off what all of them share at the end, then what they share at the
start, and leave one base at least to each.

The reference comes as tiles (chrom, start, seq), `start` 1-based. They are cut
into bins of equal width, and a record joins the bins that it needs. A record
whose shift uses up these bases goes on from where it stands, with more of them,
until every shift has ended; so a shift is as long as its repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrierscope.config import new_run_dir
from carrierscope.functions import strip_chr
from carrierscope.sources.sinks import write_parquet

BIN = 250
WIDEN = 4


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def reference_bins(genome: DataFrame) -> DataFrame:
    """One row per chromosome and bin: contig, bin, and `bases`, BIN letters.

    N stands for an unknown base: one that is N, in no tile, or not the same in
    all tiles that hold it.
    """
    begin = F.col("start") - 1
    tiles = genome.where(F.length("seq") > 0).select(
        strip_chr(F.col("chrom")).alias("contig"),
        begin.alias("begin"),
        F.upper("seq").alias("seq"),
        F.explode(F.sequence(F.floor(begin / BIN), F.floor((begin + F.length("seq") - 1) / BIN))).alias("bin"),
    )
    before = F.greatest(F.col("begin") - F.col("bin") * BIN, F.lit(0)).cast("int")
    skipped = F.greatest(F.col("bin") * BIN - F.col("begin"), F.lit(0)).cast("int")
    part = F.concat(F.repeat(F.lit("-"), before), F.substring("seq", skipped + 1, BIN - before))
    parts = tiles.select("contig", "bin", F.rpad(part, BIN, "-").alias("part"))

    def agreed(i: Column) -> Column:
        letters = F.array_remove(F.array_distinct(F.transform("parts", lambda p: F.substring(p, i, F.lit(1)))), "-")
        return F.when(F.size(letters) == 1, F.get(letters, F.lit(0))).otherwise("N")

    return parts.groupBy("contig", "bin").agg(F.collect_set("part").alias("parts")).select(
        "contig",
        "bin",
        F.when(F.size("parts") == 1, F.translate(F.get("parts", F.lit(0)), "-", "N"))
        .otherwise(F.array_join(F.transform(F.sequence(F.lit(1), F.lit(BIN)), agreed), ""))
        .alias("bases"),
    )


def shared_start(texts: Column, most: Column) -> Column:
    """How many leading letters all texts share, `most` at most."""

    def first_difference(letters: Column) -> Column:
        differs = F.transform(
            F.sequence(F.lit(0), most - 1), lambda i: F.size(F.array_distinct(F.transform(letters, lambda t: F.get(t, i)))) > 1
        )
        return F.array_position(differs, True).cast("int")

    place = let(F.transform(texts, lambda t: F.split(t, "")), first_difference)
    return F.when(most <= 0, 0).otherwise(let(place, lambda at: F.when(at == 0, most).otherwise(at - 1)))


def shortest_form(alleles: Column, left: Column) -> Column:
    """The alleles behind the bases `left`, cut at both ends, and how many letters went at the start."""

    def spare(texts: Column) -> Column:
        return F.array_min(F.transform(texts, lambda t: F.length(t))) - 1

    def cut_end(texts: Column) -> Column:
        n = shared_start(F.transform(texts, lambda t: F.reverse(t)), spare(texts))
        return let(n, lambda k: F.transform(texts, lambda t: F.substring(t, F.lit(1), F.length(t) - k)))

    def cut_start(texts: Column) -> Column:
        return let(
            shared_start(texts, spare(texts)),
            lambda k: F.struct(k.alias("cut"), F.transform(texts, lambda t: F.substring(t, k + 1, F.length(t))).alias("alleles")),
        )

    return let(let(F.transform(alleles, lambda a: F.concat(left, a)), cut_end), cut_start)


def end_alike(alleles: Column) -> Column:
    return F.size(F.array_distinct(F.transform(alleles, lambda a: F.substring(a, -1, 1)))) == 1


def agrees(ref: Column, under: Column) -> Column:
    """False if REF differs from a known base, else null if a base is unknown, else true."""
    wrong = F.exists(
        F.sequence(F.lit(1), F.length(ref)),
        lambda i: ~F.substring(under, i, F.lit(1)).isin("N", "") & (F.substring(under, i, F.lit(1)) != F.substring(ref, i, F.lit(1))),
    )
    known = ~under.contains("N") & (F.length(under) == F.length(ref))
    return F.when(known, under == ref).when(wrong, False)


def shift(rows: DataFrame, bins: DataFrame, key: Sequence[str], flank: int) -> DataFrame:
    """One step to the left by up to `flank` bases or more; `more` tells whether the shift may go on."""
    alleles = F.concat(F.array("ref"), F.col("alts"))
    reach = F.when(end_alike(alleles), flank).otherwise(0)
    low = F.greatest(F.floor((F.col("pos") - 1 - reach) / BIN), F.lit(0))
    high = F.greatest(F.floor((F.col("pos") - 2 + F.length("ref")) / BIN), low)
    rows = rows.withColumn("needed", F.when(F.col("pos") > 0, F.sequence(low, high)))
    found = (
        rows.select(*key, strip_chr(F.col("chrom")).alias("contig"), F.explode("needed").alias("bin"))
        .join(bins, ["contig", "bin"])
        .groupBy(*key)
        .agg(F.map_from_entries(F.collect_list(F.struct("bin", "bases"))).alias("found"))
    )
    unknown = F.lit("N" * BIN)
    bases = F.array_join(F.transform("needed", lambda b: F.coalesce(F.col("found")[b], unknown)), "")
    offset = (F.col("pos") - 1 - F.get("needed", F.lit(0)) * BIN).cast("int")
    placed = rows.join(found, list(key), "left").withColumns({"bases": bases, "offset": offset})
    before = F.substring("bases", F.lit(1), F.col("offset"))
    placed = placed.withColumns(
        {
            "before": before,
            "left": F.substring_index(before, "N", -1),
            "ref_ok": agrees(F.col("ref"), F.substring("bases", F.col("offset") + 1, F.length("ref"))),
        }
    )
    plain = F.forall(alleles, lambda a: a.rlike("^[ACGT]+$")) & (F.size(F.array_distinct(alleles)) > 1)
    form = F.when(F.col("ref_ok") & plain, shortest_form(alleles, F.col("left")))
    moved = placed.withColumn("form", form)
    new = F.col("form.alleles")
    own = [c for c in rows.columns if c not in ("pos", "ref", "alts", "ref_ok", "needed")]
    return moved.select(
        *own,
        F.coalesce(F.col("pos") - F.length("left") + F.col("form.cut"), "pos").alias("pos"),
        F.coalesce(F.get(new, F.lit(0)), "ref").alias("ref"),
        F.coalesce(F.slice(new, F.lit(2), F.size("alts")), "alts").alias("alts"),
        "ref_ok",
        F.coalesce(
            end_alike(new) & (F.length("left") == F.length("before")) & (F.get("needed", F.lit(0)) > 0), F.lit(False)
        ).alias("more"),
    )


def left_align(rows: DataFrame, genome: DataFrame, key: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """The rows with pos, ref and alts in their leftmost, shortest form, and with ref_ok.

    `rows` has the key, chrom, pos, ref and alts (an array); other columns stay.
    ref_ok is false if REF differs from a known base, null if a base under it is
    unknown, else true. Rows where it isn't true, with an allele of other letters
    than ACGT or with equal alleles only keep their place. Alleles come out in
    upper case. An unknown base ends a shift.
    """
    work = new_run_dir(rows.sparkSession, "left_align")

    def stored(df: DataFrame, name: str) -> DataFrame:
        return df.sparkSession.read.schema(df.schema).parquet(write_parquet(df, f"{work}/{name}"))

    bins = stored(reference_bins(genome), "reference")
    todo = rows.withColumns({"ref": F.upper("ref"), "alts": F.transform("alts", lambda a: F.upper(a))})
    done, flank = [], BIN
    while not done or not todo.isEmpty():
        step = stored(shift(todo, bins, key, flank), f"flank_{flank}")
        done.append(step.where("not more").drop("more"))
        todo, flank = step.where("more").drop("more"), flank * WIDEN
    return reduce(DataFrame.unionByName, done)
