"""Scalar column helpers.

Everything here returns a Column made of built-in expressions, so it stays
inside whole-stage code generation and works under ANSI mode (no casts or
divisions that can throw).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rank of every contig without a number or a known letter.
OTHER_CONTIG = 999


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_chr(c: Column | str) -> Column:
    """Remove one leading 'chr' from a chromosome name or a key."""
    return F.regexp_replace(_col(c), r"^chr", "")


def dash_null(c: Column | str) -> Column:
    """The annotator writes '-' for a missing value; make it null."""
    return F.nullif(_col(c), F.lit("-"))


def numeric_or_zero(c: Column | str) -> Column:
    """Text read as a double; missing, '-' or non-numeric text becomes 0.0.

    The annotator's missing marker '-' is by far the most common value of
    the frequency columns; testing for it first keeps those values off the
    cast's slow failure path.
    """
    c = _col(c)
    return (
        F.when(c.isNull() | (c == "-") | (c == ""), F.lit(0.0))
        .otherwise(F.coalesce(c.try_cast("double"), F.lit(0.0)))
    )


def to_number(c: Column | str, type_name: str = "double") -> Column:
    """Text as a number, null for empty, '.' or '-' (the missing markers of
    VCF and annotator text) and for other non-numeric text. Missing markers
    are tested before the cast, which is slow on text it rejects."""
    c = _col(c)
    return F.when(~(c.isin("", ".", "-")), c.try_cast(type_name))


def ratio_half_up(num: Column, den: Column, digits: int = 3) -> Column:
    """num / den rounded half up to `digits` decimals, in exact integer arithmetic.

    Both arguments are non-negative integers; a zero denominator gives 0.
    Doubles cannot represent most 3-decimal ratios exactly, so rounding the
    quotient would depend on the engine; floor((2*s*num + den) / (2*den)) / s
    does not.
    """
    scale = 10 ** digits
    q = F.floor((num * (2 * scale) + den) / (den * 2))
    return F.when(den == 0, F.lit(0.0)).otherwise(q / F.lit(float(scale)))


def variant_key(location: Column | str, allele: Column | str) -> Column:
    """The universal join key 'chrom:pos:/alt' from an annotator location and allele."""
    return F.concat(strip_chr(location), F.lit(":/"), _col(allele))


def chrom_of_key(key: Column | str) -> Column:
    return F.split_part(_col(key), F.lit(":"), F.lit(1))


def pos_of_key(key: Column | str) -> Column:
    return to_number(F.split_part(_col(key), F.lit(":"), F.lit(2)), "long")


def alt_of_key(key: Column | str) -> Column:
    return F.substring_index(_col(key), ":/", -1)


def impact_rank(c: Column | str) -> Column:
    """HIGH 4, MODERATE 3, LOW 2, MODIFIER 1, anything else null."""
    c = _col(c)
    return (
        F.when(c == "HIGH", 4)
        .when(c == "MODERATE", 3)
        .when(c == "LOW", 2)
        .when(c == "MODIFIER", 1)
    )


def chrom_order(c: Column | str) -> Column:
    """Sort rank of a contig: 1-22 numerically, then X, Y, M/MT, others, '*' last."""
    c = strip_chr(c)
    n = F.when(c.rlike(r"^[0-9]+$"), c.try_cast("int"))
    return (
        F.when(c == "*", F.lit(1000))
        .when(n.isNotNull(), n)
        .when(c == "X", F.lit(23))
        .when(c == "Y", F.lit(24))
        .when(c.isin("M", "MT"), F.lit(25))
        .otherwise(F.lit(OTHER_CONTIG))
    )


def fields_from(fields: F.Column, first: int) -> F.Column:
    """All array elements from the 1-based place `first` on; empty if there are fewer."""
    return F.slice(fields, F.lit(first), F.greatest(F.size(fields) - (first - 1), F.lit(0)))


def kde_bandwidth(n: int, sd: float | None, q1: float | None, q3: float | None, first: float | None) -> float:
    """The normal-reference bandwidth 0.9 * min(sd, IQR/1.34) * n^-0.2.

    Falls back to sd, then |first value|, then 1 when the preceding choice is 0.
    """
    sd = sd if sd is not None and not math.isnan(sd) else 0.0
    iqr = (q3 - q1) if q1 is not None and q3 is not None else 0.0
    lo = min(sd, iqr / 1.34)
    if lo == 0:
        lo = sd
    if lo == 0:
        lo = abs(first) if first else 0.0
    if lo == 0:
        lo = 1.0
    return 0.9 * lo * n ** -0.2
