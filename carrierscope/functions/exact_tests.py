"""Exact tests on 2 x 2 counts and on genotype counts, and correction for many tests.

Tests are done once per distinct row of counts, of which there are far fewer than genes
or sites. Every table with the same margins becomes a row with its log probability,
and the sum over the rows that are no more probable than the observed one is the p
value. The p values are stored, so that Spark sees how few they are and takes them to
the rows: most sites share the same counts, and would all meet in one task otherwise.
The functions read their rows twice, which should therefore be cheap to read.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carrierscope.sources.sinks import stored

# Up to here log factorials come from a list, above from Stirling's series, which is exact to a double there.
_LISTED = 64
# Probabilities this close to each other count as equal.
EQUAL = 1e-7
SMALLEST = 5e-324


def log_factorial(n: Column) -> Column:
    """Natural logarithm of n! for whole n from 0."""
    small = F.get(F.lit([math.lgamma(i + 1) for i in range(_LISTED)]), F.least(n, F.lit(_LISTED - 1)).cast("int"))
    x = F.greatest(n, F.lit(1)).cast("double")
    series = 1 / (12 * x) - 1 / (360 * x * x * x) + 1 / (1260 * x * x * x * x * x)
    large = x * F.log(x) - x + F.log(2 * math.pi * x) / 2 + series
    return F.when(n < _LISTED, small).otherwise(large)


def _log_choose(n: Column, k: Column) -> Column:
    return log_factorial(n) - log_factorial(k) - log_factorial(n - k)


def _p_values(counts: DataFrame, cases: Column, seen: Column, weight, p: str) -> DataFrame:
    """Adds `p` to the rows of `counts`, which must be distinct, and stores them.

    `cases` lists the possible values, `seen` is the observed one, and weight(value)
    is the logarithm of a value's probability, up to a constant.
    """
    keys = counts.columns
    listed = counts.select("*", weight(seen).alias("_seen"), F.explode(cases).alias("_k")).select(
        "*", weight(F.col("_k")).alias("_w")
    )
    # Weights are taken relative to the largest one, so that no sum overflows or vanishes.
    top = counts.join(listed.groupBy(*keys).agg(F.max("_w").alias("_top")), keys)
    relative = F.exp(F.col("_w") - F.col("_top"))
    rare = F.col("_w") <= F.col("_seen") + math.log1p(EQUAL)
    sums = listed.join(top, keys).groupBy(*keys).agg(
        F.sum(F.when(rare, relative)).alias("_rare"), F.sum(relative).alias("_all")
    )
    value = F.greatest(F.least(F.col("_rare") / F.col("_all"), F.lit(1.0)), F.lit(SMALLEST))
    return stored(sums.select(*keys, value.alias(p)), "p_values")


def fisher_exact(rows: DataFrame, a: str, a_total: str, b: str, b_total: str, p: str = "p_value") -> DataFrame:
    """Adds the two-sided p value of Fisher's exact test: a of a_total against b of b_total.

    It is the summed probability of all tables with the same margins that are no more
    probable than the observed one. The counts must not be null.
    """
    keys = [a, a_total, b, b_total]
    ca, na, cb, nb = (F.col(x) for x in keys)
    both = ca + cb

    def weight(k: Column) -> Column:
        return _log_choose(na, k) + _log_choose(nb, both - k)

    cases = F.sequence(F.greatest(F.lit(0).cast("long"), both - nb), F.least(both, na))
    return rows.join(_p_values(rows.select(*keys).distinct(), cases, ca, weight, p), keys)


def hardy_weinberg_exact(rows: DataFrame, het: str, rare: str, genotypes: str, p: str = "hwe_p") -> DataFrame:
    """Adds the p value of the exact Hardy-Weinberg test.

    `het` counts heterozygotes, `rare` the copies of one of the two alleles and
    `genotypes` all called genotypes. Given the allele counts, the probabilities of
    all numbers of heterozygotes no more probable than the observed one are summed.
    Without genotypes p is 1.
    """
    keys = [het, rare, genotypes]
    seen, copies, n = (F.col(x) for x in keys)
    minor = F.least(copies, 2 * n - copies)

    def weight(k: Column) -> Column:
        homozygous = F.floor((minor - k) / 2)
        return k * math.log(2) - log_factorial(homozygous) - log_factorial(k) - log_factorial(n - k - homozygous)

    cases = F.sequence(minor % 2, minor, F.lit(2).cast("long"))
    return rows.join(_p_values(rows.select(*keys).distinct(), cases, seen, weight, p), keys)


def benjamini_hochberg(rows: DataFrame, p: str = "p_value", q: str = "q_value") -> DataFrame:
    """Adds the smallest false discovery rate at which a row is still found.

    That is the least p x rows / rank among the rows with this p or a higher one, at
    most 1. Both running values go over the table of distinct p values only.
    """
    counts = rows.groupBy(p).agg(F.count("*").alias("_n"))
    rank = F.sum("_n").over(Window.orderBy(p))
    ranked = counts.select(p, rank.alias("_rank")).select(p, "_rank", F.max("_rank").over(Window.partitionBy()).alias("_rows"))
    rate = F.min(F.col(p) * F.col("_rows") / F.col("_rank")).over(Window.orderBy(F.desc(p)))
    return rows.join(ranked.select(p, F.least(F.greatest(rate, F.col(p)), F.lit(1.0)).alias(q)), p)
