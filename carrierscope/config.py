"""Parameters, presets and session helpers shared by every job."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Population allele-frequency columns of the annotator's tab output, in file order.
ALL_AF_COLUMNS = (
    "AF", "AFR_AF", "AMR_AF", "ASN_AF", "EUR_AF", "EAS_AF", "SAS_AF", "AA_AF", "EA_AF",
    "gnomAD_AF", "gnomAD_AFR_AF", "gnomAD_AMR_AF", "gnomAD_ASJ_AF", "gnomAD_EAS_AF",
    "gnomAD_FIN_AF", "gnomAD_NFE_AF", "gnomAD_OTH_AF", "gnomAD_SAS_AF", "MAX_AF",
)

# Every column of the annotator's tab output, in file order, plus the cohort tag.
VEP_COLUMNS = (
    "Uploaded_variation", "Location", "Allele", "Gene", "Feature", "Feature_type",
    "Consequence", "cDNA_position", "CDS_position", "Protein_position", "Amino_acids",
    "Codons", "Existing_variation", "IMPACT", "SYMBOL", "STRAND", "SIFT", "PolyPhen",
    "EXON", *ALL_AF_COLUMNS, "CADD_RAW", "CADD_PHRED",
)

# The gene lists the older presets know by name.
LEGACY_LISTS = ("EmbryoDev", "DDD", "Lethal", "Essential", "Misc")
ALL_LISTS = LEGACY_LISTS + ("DDR", "Candidate")


@dataclass(frozen=True)
class Preset:
    """What one generation of the pipeline does differently.

    af_columns: frequency columns that decide rarity (None means every column
        of the table whose name contains AF, but for the overall maximum).
    gene_lists: list names counted into n_lists (None means every list).
    dedupe: whether whole-row duplicates are removed before ranking.
    control_exclude_impacts: impacts dropped from control rows on top of
        the shared exclusions.
    """

    name: str
    af_columns: tuple[str, ...] | None
    gene_lists: tuple[str, ...] | None
    dedupe: bool
    control_exclude_impacts: tuple[str, ...] = ()


PRESETS = {
    # Every frequency column but the overall maximum; any gene list.
    "current": Preset("current", None, None, True),
    # Sixteen populations, five fixed lists, no deduplication.
    "legacy": Preset(
        "legacy",
        tuple(c for c in ALL_AF_COLUMNS if c not in ("AF", "gnomAD_AF", "MAX_AF")),
        LEGACY_LISTS,
        False,
    ),
    # The population set an annotated VCF carries; seven lists; LOW also
    # leaves the control rows.
    "vcf": Preset(
        "vcf",
        (
            "AFR_AF", "AMR_AF", "EAS_AF", "EUR_AF", "SAS_AF",
            "gnomAD_AFR_AF", "gnomAD_AMR_AF", "gnomAD_ASJ_AF", "gnomAD_EAS_AF",
            "gnomAD_FIN_AF", "gnomAD_NFE_AF", "gnomAD_OTH_AF", "gnomAD_SAS_AF",
        ),
        ALL_LISTS,
        False,
        ("LOW",),
    ),
}


@dataclass(frozen=True)
class Params:
    """Thresholds of the prioritisation, with the documented example values."""

    rare1: float = 0.01
    rare2: float = 0.05
    feature_type: str = "Transcript"
    exclude_rare: str = "false"
    exclude_impacts: tuple[str, ...] = ("MODIFIER",)
    min_pli: float = 0.7
    min_cadd_pct: float = 0.5
    min_lists: int = 2
    draws: int = 100
    draw_size: int = 10
    seed: int = 42
    min_alt_count: int = 1
    discard_rate: float = 0.5
    max_control_rate: float = 0.05
    max_variants_per_gene: int = 5


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables and checkpoints.

    Intermediate tables, streaming checkpoints and job outputs that must
    survive a lost executor live under it: the folder named by
    spark.checkpoint.dir (or the context's checkpoint folder), else a
    `_carrierscope` folder in the session's warehouse location, which a
    cluster configures as shared storage.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_carrierscope"
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared directory for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
