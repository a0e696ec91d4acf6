"""Helpers shared by the corpus operators: word and line rules, hashes, stored tables.

A word is a run of characters other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return). Python's
`bytes.split()` cuts at exactly these six.
"""

from __future__ import annotations

import string

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrierscope.config import new_run_dir

WORD = r"[^\x20\x09-\x0D]+"

_MIX = np.uint64(0xFF51AFD7ED558CCD)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def text_or_empty(column: str) -> Column:
    """The text column, with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-cases A-Z and nothing else.

    The built-in `lower` does that for pure ASCII text and is much faster than
    `translate`, which serves the other texts.
    """
    pure = F.octet_length(text) == F.char_length(text)
    return F.when(pure, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def count_words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def bind(value: Column, body) -> Column:
    """`body(value)` with `value` computed once per row, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes a table to the shared work folder and reads it back.

    This cuts the lineage in a way that survives lost executors, and tells
    Spark the table's true size before it plans the joins that follow.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hash of every word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """64-bit hash of every run of n consecutive words; empty if there are fewer words."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:count].copy()
    for i in range(1, n):
        total *= _STEP
        total += hashes[i : i + count]
    return mixed(total)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads differences in any bit over all 64 bits."""
    values = values ^ (values >> np.uint64(33))
    values *= _MIX
    return values ^ (values >> np.uint64(32))
