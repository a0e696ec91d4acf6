"""Removes long word sequences that occurred earlier in the corpus.

Candidates are found by winnowing. Of the runs of SEED words (edges) in any
window of SPAN words the one with the smallest hash is its anchor, so equal
windows have equal anchors and only every seventh edge needs to be gathered.
Anchors that occur once are dropped by a join, and only windows with a repeated
anchor can have a copy. These are compared by their full word sequence: the source
coordinates of each sequence's first occurrence tell which windows to keep.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrierscope.llm.text import ngram_hashes, stored, word_hashes
from carrierscope.sources.tables import read_table

SPAN = 20
SEED = 8


def anchors(hashes: np.ndarray, span: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all edges, and for every window of `span` words the place of its anchor."""
    edges = ngram_hashes(hashes, seed)
    width = span - seed + 1
    if len(edges) < width:
        return edges, np.empty(0, np.int64)
    # The smallest edge of each window by doubling: first of 2 edges, then of 4, ...
    best, covered = np.arange(len(edges)), 1
    while covered < width:
        step = min(covered, width - covered)
        left, right = best[:-step], best[step:]
        best = np.where(edges[right] < edges[left], right, left)
        covered += step
    return edges, best


def flattened(ids: pa.Array, per_text: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.RecordBatch:
    """One row per array element, each with the id of its text."""
    counts = [len(x[0]) for x in per_text]
    columns = [pa.array(np.concatenate(x)) for x in zip(*per_text)]
    return pa.RecordBatch.from_arrays([ids.take(pa.array(np.repeat(np.arange(len(counts)), counts))), *columns], ["id", *names])


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    """Small slices of the batches, with the words of their texts (the second column)."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            yield part, [x.as_py().split() for x in part.column(1).cast(pa.binary())]


def id_field(df: DataFrame) -> str:
    return f"id {df.schema['id'].dataType.simpleString()}"


def repeated_paths(texts: DataFrame, span: int, seed: int) -> DataFrame:
    """Per document (id) the anchors that occur more than once in the corpus, as an array."""

    def gather(batches):
        for part, words in parts(batches):
            found = []
            for w in words:
                edges, best = anchors(word_hashes(w), span, seed)
                found.append((edges[np.unique(best)].view(np.int64),))
            yield flattened(part.column(0), found, ["edge"])

    edges = texts.where("id is not null").mapInArrow(gather, f"{id_field(texts)}, edge long")
    # Stored, so that the join below can split an edge that a third of all documents share.
    repeated = stored(edges.groupBy("edge").count().where("count > 1").select("edge"), "repeated_edges")
    return edges.join(repeated, "edge").groupBy("id").agg(F.collect_set("edge").alias("path"))


def path_windows(hashes: np.ndarray, path: list[int] | None, span: int, seed: int) -> np.ndarray:
    """The starts of the windows whose anchor is among the repeated ones of `path`."""
    if path is None:
        return np.empty(0, np.int32)
    edges, best = anchors(hashes, span, seed)
    return np.flatnonzero(np.isin(edges[best].view(np.int64), np.array(path, np.int64))).astype(np.int32)


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", span: int = SPAN, seed: int = SEED
) -> DataFrame:
    """One row per document: id, n_words, n_removed, text of the kept words joined by one space.

    Every word is removed that lies in a window of `span` words whose sequence
    also starts earlier: in a document with a smaller id, or earlier in the same
    one. All windows are judged on the input. A null text counts as empty; a
    text with fewer than `span` words stays whole, as does one with a null id.
    Rows that repeat an id should repeat its text; they count as one document.
    Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    paths = stored(repeated_paths(texts, span, seed), "repeated_paths")
    with_paths = texts.join(paths, "id", "left").select("id", "text", "path")

    def sequences(batches):
        for part, words in parts(batches):
            found = []
            for w, path in zip(words, part.column(2).to_pylist()):
                hashes = word_hashes(w) if path else np.empty(0, np.uint64)
                starts = path_windows(hashes, path, span, seed)
                found.append((ngram_hashes(hashes, span)[starts].view(np.int64), starts))
            yield flattened(part.column(0), found, ["sequence", "start"])

    windows = with_paths.mapInArrow(sequences, f"{id_field(texts)}, sequence long, start int")
    first = windows.groupBy("sequence").agg(F.min(F.struct("id", "start")).alias("at"))
    kept = first.groupBy(F.col("at.id").alias("id")).agg(F.collect_list("at.start").alias("first"))

    def cut(batches):
        for part, words in parts(batches):
            rows = []
            for w, path, first_starts in zip(words, part.column(2).to_pylist(), part.column(3).to_pylist()):
                gone = 0
                if path:
                    starts = path_windows(word_hashes(w), path, span, seed)
                    starts = np.setdiff1d(starts, np.array(first_starts or [], np.int32), assume_unique=True)
                    edge = np.zeros(len(w) + 1, np.int64)
                    np.add.at(edge, starts, 1)
                    np.add.at(edge, starts + span, -1)
                    keep = np.cumsum(edge)[:-1] == 0
                    gone = len(w) - int(keep.sum())
                    if gone:
                        w = [w[i] for i in np.flatnonzero(keep)]
                rows.append((len(w) + gone, gone, b" ".join(w)))
            n, removed, text = zip(*rows)
            columns = [pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(text, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["id", "n_words", "n_removed", "text"])

    judged = with_paths.join(kept, "id", "left").select("id", "text", "path", "first")
    result = judged.mapInArrow(cut, f"{id_field(texts)}, n_words long, n_removed long, text string")
    return result.withColumnRenamed("id", id_col)


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, those removed as repeated spans, and a digest of the rest."""
    cleaned = remove_repeats(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
