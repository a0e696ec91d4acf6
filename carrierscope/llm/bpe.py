"""Byte-level BPE encoding and decoding with a segment tree over pair ranks.

A piece of text starts as its single bytes. The leaves of the tree hold the
merge rank of every adjacent pair, and each inner node the smallest below it, so
the root gives the leftmost pair of lowest rank. Merging it changes two pairs,
each a logarithmic update, until no pair can be merged.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrierscope.sources.tables import read_table

# How byte-level BPE vocabularies cut text into pieces before merging.
PIECE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_PAIR = 1 << 62
CACHED_PIECES = 400_000
LONGEST_CACHED = 64


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Encoder(dict):
    """Token ids of text pieces, as packed 32-bit numbers; a mapping that fills itself.

    It forgets everything when it holds CACHED_PIECES pieces, which bounds its memory.
    """

    def __init__(self, tokenizer: str):
        super().__init__()
        spec = json.loads(tokenizer)
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        self.tokens = {i: bytes(map(letters.__getitem__, token)) for token, i in vocab.items()}
        self.single = {b: vocab[letter] for letter, b in letters.items()}
        self.merges = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.merges[vocab[left], vocab[right]] = (rank, vocab[left + right])
        self.added = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.tokens |= {i: content.encode() for content, i in self.added.items()}
        self.piece = regex.compile(PIECE)
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.merge([self.single[b] for b in piece.encode()]), "<u4").tobytes()
        if len(piece) <= LONGEST_CACHED:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def merge(self, ids: list[int]) -> list[int]:
        """Merges the leftmost pair of lowest rank, again and again."""
        n, merges = len(ids), self.merges
        if n < 2:
            return ids
        width = 1 << (n - 2).bit_length()
        # A node holds rank * width + place, so the smallest is also the leftmost.
        tree = [NO_PAIR] * (2 * width)
        for i in range(n - 1):
            if (found := merges.get((ids[i], ids[i + 1]))) is not None:
                tree[width + i] = found[0] * width + i
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def put(i: int) -> None:
            """Writes the rank of the pair that starts at i and updates the nodes above it."""
            found = merges.get((ids[i], ids[after[i]])) if after[i] < n else None
            node = width + i
            tree[node] = NO_PAIR if found is None else found[0] * width + i
            while node > 1:
                node >>= 1
                tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] < NO_PAIR:
            i = tree[1] % width
            gone = after[i]
            ids[i] = merges[ids[i], ids[gone]][1]
            ids[gone] = -1
            after[i] = after[gone]
            if after[i] < n:
                before[after[i]] = i
            if gone < n - 1:
                tree[width + gone] = NO_PAIR
                node = width + gone
                while node > 1:
                    node >>= 1
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
            put(i)
            if before[i] >= 0:
                put(before[i])
        return [x for x in ids if x >= 0]

    def encode(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit numbers."""
        if self.marks is None or not any(x in text for x in self.added):
            return b"".join(map(self.__getitem__, self.piece.findall(text)))
        parts = self.marks.split(text)
        return b"".join(
            np.uint32(self.added[x]).astype("<u4").tobytes()
            if i % 2
            else b"".join(map(self.__getitem__, self.piece.findall(x)))
            for i, x in enumerate(parts)
        )

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


@lru_cache(1)
def encoder(tokenizer: str) -> Encoder:
    """One encoder per worker process, kept between its tasks."""
    return Encoder(tokenizer)


def encode_documents(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = True
) -> DataFrame:
    """One row per document: id, ids (packed 32-bit numbers), and the decoded text if asked for.

    `tokenizer` is the content of a byte-level BPE tokenizer file in JSON. Its
    special tokens are recognised in the text. A null text counts as empty and
    gives no tokens. Rows are encoded one by one; other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    result = source.select("id", F.lit(b"").alias("ids"), F.lit("").alias("decoded"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [bpe.encode(x.as_py()) for x in part.column(1)]
                texts = [bpe.decode(x) if decode else None for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()), pa.array(texts, pa.string())], ["id", "ids", "decoded"]
                )

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in result.schema)
    return source.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def read_tokenizer(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The content of a tokenizer file; the folder defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens, with digests of its token ids and of the decoded text."""
    encoded = encode_documents(read_table(spark, folder, "documents"), read_tokenizer())
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
