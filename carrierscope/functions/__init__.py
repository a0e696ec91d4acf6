"""Column expressions used across the operators; all are built-in Spark expressions."""

from carrierscope.functions.columns import (
    dash_null,
    numeric_or_zero,
    ratio_half_up,
    to_number,
    strip_chr,
    variant_key,
    chrom_of_key,
    pos_of_key,
    alt_of_key,
    impact_rank,
    chrom_order,
    kde_bandwidth,
)

__all__ = [
    "dash_null",
    "numeric_or_zero",
    "to_number",
    "ratio_half_up",
    "strip_chr",
    "variant_key",
    "chrom_of_key",
    "pos_of_key",
    "alt_of_key",
    "impact_rank",
    "chrom_order",
    "kde_bandwidth",
]
