"""Near-duplicate documents by MinHash bands and odd sketches.

A document is the set of its word shingles. MinHash samples of the set are cut
into bands; documents that agree in a band share a bucket and may be similar.
The same samples, folded into a bitmap by parity, form an odd sketch: the number
of bits in which two sketches differ tells how many samples differ, precisely
where similarity is high. Only pairs with close sketches are compared on their
full sets, which alone decide.

Groups of copies can be large, so pairs within a bucket are never listed as they
are. Equal sets collapse to one document first. Then documents are compared with
one leader per bucket, each with the one whose sketch is closest, and what links
up forms components. Only documents of the same bucket that are still in
different components are compared with each other.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carrierscope.llm.components import components
from carrierscope.llm.text import mixed, ngram_hashes, stored, word_hashes
from carrierscope.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
# The largest probability that a pair at the least similarity misses every band, and the samples that bands may use.
MISS = 3e-6
BAND_SAMPLES = 252
# Sketches fold more samples than the bands need, and only of documents that share a bucket.
SAMPLES = 1024
SKETCH_BITS = 2048
# Deviations by which a sketch may stray before a pair is left out.
SLACK = 4.0
BLOCK = 500
LEADER_ROUNDS = 2

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(0, 2**31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2**32, SAMPLES, dtype=np.uint32)
_STREAMS = _RANDOM.integers(0, 2**63, SAMPLES, dtype=np.uint64)
_BAND_FACTORS = _STREAMS * np.uint64(2) + np.uint64(1)


def band_shape(percent: int) -> tuple[int, int]:
    """Number of bands and of samples in each: the longest bands that still find pairs of this similarity."""
    if not 5 <= percent <= 100:
        raise ValueError(f"percent must be from 5 to 100, not {percent}")
    shape = (0, 0)
    for rows in range(1, BAND_SAMPLES + 1):
        agree = (percent / 100) ** rows
        bands = math.ceil(math.log(MISS) / math.log1p(-agree)) if agree < 1 else 1
        if bands * rows > BAND_SAMPLES:
            break
        shape = (bands, rows)
    return shape


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; A-Z count as a-z.

    A text with fewer words has its whole sequence as the only shingle.
    """
    hashes = word_hashes(text.lower().split())
    return np.unique(ngram_hashes(hashes, min(words, len(hashes)))) if len(hashes) else hashes


def min_samples(shingles: np.ndarray, count: int) -> np.ndarray:
    """The first `count` MinHash samples: for each the smallest permuted shingle."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(count, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(values), 512):
        block = values[at : at + 512] * _FACTORS[:count, None]
        block += _SHIFTS[:count, None]
        np.minimum(least, block.min(axis=1), out=least)
    return least


def band_keys(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    samples = min_samples(shingles, bands * rows).reshape(bands, rows).astype(np.uint64) * _BAND_FACTORS[:rows]
    return mixed(samples.sum(axis=1, dtype=np.uint64) + _STREAMS[:bands]).view(np.int64)


def odd_sketch(shingles: np.ndarray) -> np.ndarray:
    """The parity of the samples that fall on each bit, as 64-bit numbers."""
    bits = mixed(min_samples(shingles, SAMPLES).astype(np.uint64) + _STREAMS) % np.uint64(SKETCH_BITS)
    odd = np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def sketch_limit(percent: int) -> int:
    """The most differing bits of two sketches that this similarity may give."""
    apart = SAMPLES * (1 - percent / 100)
    spread = math.sqrt(apart * percent / 100)
    left = math.exp(-4 * apart / SKETCH_BITS)
    bits = SKETCH_BITS / 2 * (1 - left)
    collisions = SKETCH_BITS / 4 * (1 - left * left) - left * left * 2 * apart
    return math.ceil(bits + SLACK * math.hypot(2 * left * spread, math.sqrt(max(collisions, 0.0))))


def per_text(docs: DataFrame, schema: str, fields: Callable[[bytes], tuple]) -> DataFrame:
    """Applies `fields` to every text of (id, text); the result has id and the columns of `schema`."""
    full = docs.select("id").schema.simpleString().removeprefix("struct<").removesuffix(">").replace(":", " ")
    names = [x.split()[0] for x in schema.split(", ")]
    arrow = {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    types = [arrow[x.split()[1]] for x in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = zip(*(fields(x.as_py()) for x in part.column(1).cast(pa.binary())))
                columns = [pa.array(x, t) for x, t in zip(rows, types)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["id", *names])

    return docs.mapInArrow(run, f"{full}, {schema}")


def signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: n_shingles, set_key (equal for equal sets) and bands; null for an empty set."""
    bands, rows = band_shape(percent)

    def fields(text: bytes) -> tuple:
        shingles = shingle_set(text, words)
        if not len(shingles):
            return 0, None, None
        return len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), band_keys(shingles, bands, rows)

    return per_text(docs, "n_shingles long, set_key binary, bands array<long>", fields)


def full_sets(docs: DataFrame, words: int) -> DataFrame:
    """Per document its shingles and their odd sketch; repeated ids count once."""

    def fields(text: bytes) -> tuple:
        shingles = shingle_set(text, words)
        return shingles.view(np.int64), odd_sketch(shingles)

    return per_text(docs, "shingles array<long>, sketch array<long>", fields).dropDuplicates(["id"])


def differing_bits(a: Column, b: Column) -> Column:
    apart = F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(apart, F.lit(0), lambda total, n: total + n)


def leader_pairs(members: DataFrame, sketches: DataFrame, limit: int, turn: int) -> DataFrame:
    """One pair (a, b) at most for every document: itself and the closest leader of another component.

    Every bucket that holds several components has a leader, picked by a hash.
    """
    order = F.struct(F.xxhash64("id", "bucket", F.lit(turn)).alias("o"), F.col("id"), F.col("component"))
    leaders = (
        members.groupBy("bucket")
        .agg(F.min(order).alias("lead"), F.min("component").alias("lo"), F.max("component").alias("hi"))
        .where("lo < hi")
    )
    pairs = (
        members.join(leaders, "bucket")
        .where("component <> lead.component")
        .select(F.col("id").alias("a"), F.col("lead.id").alias("b"))
        .distinct()
    )
    left = sketches.select(F.col("id").alias("a"), F.col("sketch").alias("sketch_a"))
    right = sketches.select(F.col("id").alias("b"), F.col("sketch").alias("sketch_b"))
    apart = pairs.join(left, "a").join(right, "b").select("a", "b", differing_bits(F.col("sketch_a"), F.col("sketch_b")).alias("apart"))
    return apart.where(F.col("apart") <= limit).groupBy("a").agg(F.min_by("b", F.struct("apart", "b")).alias("b"))


def close_pairs(left: pa.Table, right: pa.Table, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (in left, in right) of rows with close sketches and different components.

    Both sides are members of one bucket. A pair that shares several bands counts
    only in the bucket of the first one.
    """

    def matrix(table: pa.Table, column: str) -> np.ndarray:
        return table.column(column).combine_chunks().flatten().to_numpy().reshape(len(table), -1)

    sketches, others = matrix(left, "sketch").view(np.uint64), matrix(right, "sketch").view(np.uint64)
    places, of = left.column("component").to_numpy(), right.column("component").to_numpy()
    found = []
    for i in range(len(left)):
        apart = np.bitwise_count(sketches[i] ^ others).sum(axis=1, dtype=np.int64)
        hits = np.flatnonzero((apart <= limit) & (of != places[i]))
        found.append((np.full(len(hits), i), hits))
    a, b = (np.concatenate(x) for x in zip(*found))
    bands, more = matrix(left, "bands")[a], matrix(right, "bands")[b]
    first = (bands == more).argmax(axis=1)
    once = bands[np.arange(len(a)), first] == left.column("bucket")[0].as_py()
    return a[once], b[once]


def remaining_pairs(members: DataFrame, sketches: DataFrame, bands: DataFrame, limit: int) -> DataFrame:
    """Every pair (a, b) with close sketches that shares a bucket but not a component.

    Buckets are cut into blocks of about BLOCK documents, and each two blocks are
    compared in a task of their own, so a large bucket is spread and never held whole.
    """
    mixed_up = members.groupBy("bucket").agg(
        F.min("component").alias("lo"), F.max("component").alias("hi"), F.ceil(F.count("*") / BLOCK).alias("blocks")
    )
    rows = members.join(mixed_up.where("lo < hi"), "bucket").join(sketches, "id").join(bands, "id")
    blocked = rows.withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    )
    paired = blocked.select(
        "id", "component", "sketch", "bands", "bucket", "block",
        F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"),
    )

    def compare(table: pa.Table) -> pa.Table:
        one, two = table.column("one")[0].as_py(), table.column("two")[0].as_py()
        left, right = table.filter(pc.field("block") == one), table.filter(pc.field("block") == two)
        if not len(left) or not len(right):
            return pa.table({"a": table.column("id").slice(0, 0), "b": table.column("id").slice(0, 0)})
        a, b = close_pairs(left, right, limit)
        if one == two:
            a, b = a[a < b], b[a < b]
        return pa.table({"a": left.column("id").take(pa.array(a)), "b": right.column("id").take(pa.array(b))})

    kind = members.schema["id"].dataType.simpleString()
    return paired.groupBy("bucket", "one", "two").applyInArrow(compare, f"a {kind}, b {kind}")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    both = pairs.join(left, "a").join(right, "b")
    counted = both.select(
        "a",
        "b",
        F.size(F.array_intersect("set_a", "set_b")).cast("long").alias("common"),
        (F.size("set_a") + F.size("set_b")).cast("long").alias("total"),
    )
    return counted.where(100 * F.col("common") >= percent * (F.col("total") - F.col("common"))).select("a", "b")


def near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """One row per document: id, n_shingles, component_id, kept.

    Documents are linked if their shingle sets have a Jaccard similarity of
    `percent` (5 to 100) or more; component_id is the smallest id that a document reaches
    over links, itself included, and that document is the one kept. A null text
    counts as empty; a text without words has no shingles and no links. Rows
    that repeat an id should repeat its text and are marked alike. A null id is
    linked with nothing, its component_id is null and it is kept. Other columns
    are ignored. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    signed = stored(signatures(texts, words, percent), "signatures")
    sets = (
        signed.where("id is not null and set_key is not null")
        .groupBy("set_key")
        .agg(F.min("id").alias("id"), F.first("bands").alias("bands"))
    )
    sets = stored(sets, "distinct_sets")
    members = sets.select("id", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").count().where("count > 1").select("bucket")
    members = stored(members.join(shared, "bucket"), "bucket_members")
    nodes = stored(members.select("id").distinct(), "bucket_ids")
    full = stored(full_sets(texts.join(nodes, "id", "left_semi"), words), "full_sets")
    sketches = full.select("id", "sketch")
    limit = sketch_limit(percent)
    links = found = None
    for turn in range(LEADER_ROUNDS + 1):
        if found is None:
            placed = members.withColumn("component", F.col("id"))
        else:
            placed = members.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
        if turn < LEADER_ROUNDS:
            pairs = leader_pairs(placed, sketches, limit, turn)
        else:
            pairs = remaining_pairs(placed, sketches, sets.select("id", "bands"), limit)
        new = stored(confirmed(pairs, full, percent), "links")
        links = new if links is None else links.union(new)
        found = components(links)
    of_set = sets.join(found, "id", "left").select("set_key", F.coalesce("component", "id").alias("component"))
    of_set = of_set.withColumnRenamed("set_key", "of")
    return signed.join(of_set, F.col("id").isNotNull() & (F.col("set_key") == F.col("of")), "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.coalesce("component", "id").alias("component_id"),
        F.col("id").eqNullSafe(F.coalesce("component", "id")).alias("kept"),
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One document of each group of near copies; all columns stay."""
    copies = near_copies(docs, id_col, text_col, **options).where(~F.col("kept")).select(id_col)
    return docs.join(stored(copies, "near_copies"), id_col, "left_anti").select(docs.columns)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component of near copies, on shingles of four words."""
    return near_copies(read_table(spark, folder, "documents"), words=4)
