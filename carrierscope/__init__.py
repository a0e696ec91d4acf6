"""carrierscope: rare-variant case/control prioritisation as Spark jobs.

The package turns variant annotations, per-sample allele counts and gene-level
lookups into ranked, filtered carrier tables, estimates how often each gene is
hit in resampled controls, and summarises the curated hits. Every operator is a
function from DataFrames to a DataFrame built from Spark's own expressions, so
Catalyst plans the joins, shuffles and scans.
"""

from carrierscope.config import Params, Preset, PRESETS

__all__ = ["Params", "Preset", "PRESETS"]
