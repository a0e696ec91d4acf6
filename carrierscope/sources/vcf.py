"""Annotated VCF files landed as text lines (file_name, line_no, line).

Parsing is done with Spark string and array expressions on the line table, so
files of any size split across tasks by line, and all files are parsed in one
job. Per-file header facts (sample names from '#CHROM', CSQ field names from
the '##INFO=<ID=CSQ' line) form a small table with one row per file that is
joined back on file_name. Readers take it as `headers`: where it was stored
first, Spark knows its size and joins it without moving the record lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrierscope.functions import to_number
from carrierscope.functions.columns import fields_from

# CSQ fields the annotation table is built from, as named in the CSQ header.
CSQ_COLUMNS = (
    ("Allele", "allele"), ("Consequence", "consequence"), ("IMPACT", "impact"),
    ("SYMBOL", "symbol"), ("Gene", "gene"), ("Feature_type", "feature_type"),
    ("Feature", "feature"), ("EXON", "exon"), ("cDNA_position", "cdna_position"),
    ("CDS_position", "cds_position"), ("Protein_position", "protein_position"),
    ("Amino_acids", "amino_acids"), ("Codons", "codons"),
    ("Existing_variation", "existing_variation"), ("STRAND", "strand"), ("SIFT", "sift"),
    ("PolyPhen", "polyphen"),
)
# CSQ fields read as numbers.
CSQ_NUMERIC = (("gnomAD_AF", "gnomad_af"), ("CADD_PHRED", "cadd_phred"), ("CADD_RAW", "cadd_raw"))


def vcf_lines(text_lines: DataFrame) -> DataFrame:
    """Lines of files whose name ends in '.vcf'."""
    return text_lines.where(F.col("file_name").endswith(".vcf"))


def vcf_records(text_lines: DataFrame) -> DataFrame:
    """Record lines (not starting with '#') with their tab-separated fields."""
    return (
        vcf_lines(text_lines)
        .where(~F.col("line").startswith("#"))
        .select("file_name", "line_no", F.split("line", "\t").alias("_f"))
    )


def _known_csq_fields() -> tuple[str, ...]:
    from carrierscope.config import VEP_COLUMNS

    names = [src for src, _ in CSQ_COLUMNS + CSQ_NUMERIC] + list(VEP_COLUMNS)
    return tuple(dict.fromkeys(names))


def vcf_headers(text_lines: DataFrame) -> DataFrame:
    """One row per file: sample names (from '#CHROM', tenth field on), CSQ
    field names, and `csq_ix`, the 1-based position of every CSQ field the
    operators read (0 if the file lacks it). Locating fields once per file
    keeps the per-entry work to an array access."""
    heads = vcf_lines(text_lines).where(F.col("line").startswith("#"))
    samples = heads.where(F.col("line").startswith("#CHROM")).select(
        "file_name", fields_from(F.split("line", "\t"), 10).alias("samples")
    )
    names = F.split(F.regexp_extract("line", r"Format: ([^\"]*)", 1), r"\|")
    csq = heads.where(F.col("line").startswith("##INFO=<ID=CSQ,")).select(
        "file_name",
        names.alias("csq_fields"),
        F.struct(*[F.array_position(names, F.lit(n)).cast("int").alias(n) for n in _known_csq_fields()]).alias(
            "csq_ix"
        ),
    )
    return samples.join(csq, "file_name", "full")


def _info_map(info: F.Column) -> F.Column:
    """Key to value; of a key that repeats, the first entry counts."""
    entries = F.split(info, ";")
    keys = F.transform(entries, lambda e: F.substring_index(e, "=", 1))
    first = F.filter(entries, lambda e, i: F.array_position(keys, F.substring_index(e, "=", 1)) == i + 1)
    return F.map_from_entries(
        F.transform(
            F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(first),
            lambda e: F.struct(
                F.substring_index(e, "=", 1).alias("key"),
                F.regexp_extract(e, r"^[^=]*=(.*)$", 1).alias("value"),
            ),
        )
    )


def _site_columns() -> list:
    f = F.col("_f")
    return [
        F.get(f, 0).alias("chrom"),
        to_number(F.get(f, 1), "long").alias("pos"),
        F.nullif(F.get(f, 2), F.lit(".")).alias("id"),
        F.get(f, 3).alias("ref"),
        F.split(F.get(f, 4), ",").alias("alts"),
        to_number(F.get(f, 5)).alias("qual"),
        F.get(f, 6).alias("filter"),
    ]


def read_vcf_sites(text_lines: DataFrame) -> DataFrame:
    """One typed row per record: site columns, ALT list, INFO map and
    uploaded_variation = CHROM_POS_REF/ALT (ALT as written)."""
    f = F.col("_f")
    return vcf_records(text_lines).select(
        "file_name",
        "line_no",
        *_site_columns(),
        _info_map(F.get(f, 7)).alias("info"),
        F.concat_ws("_", F.get(f, 0), F.get(f, 1), F.concat(F.get(f, 3), F.lit("/"), F.get(f, 4))).alias(
            "uploaded_variation"
        ),
    )


def parse_genotype(sample_field: F.Column) -> dict:
    """Columns of one sample field 'GT:DP:GL': allele indexes (null when any
    allele is '.'), phasing, depth and likelihoods."""
    parts = F.split(sample_field, ":")
    gt_text = F.get(parts, 0)
    alleles = F.split(gt_text, r"[/|]")
    no_call = F.exists(alleles, lambda a: (a == ".") | (a == ""))
    gl_text = F.get(parts, 2)
    return {
        "gt": F.when(no_call, F.lit(None)).otherwise(F.transform(alleles, lambda a: a.try_cast("int"))),
        "phased": gt_text.contains("|"),
        "dp": to_number(F.get(parts, 1), "int"),
        "gl": F.when((gl_text.isNull()) | (gl_text == "."), F.lit(None)).otherwise(
            F.transform(F.split(gl_text, ","), lambda x: to_number(x))
        ),
        "gt_text": gt_text,
    }


def record_genotypes(text_lines: DataFrame) -> DataFrame:
    """One row per record with ref, alts, the CSQ text and `gts`, the allele
    indexes of every sample in file order (null for a no-call)."""
    f = F.col("_f")
    return vcf_records(text_lines).select(
        "file_name",
        "line_no",
        F.get(f, 3).alias("ref"),
        F.split(F.get(f, 4), ",").alias("alts"),
        csq_text(F.get(f, 7)).alias("csq"),
        F.transform(fields_from(f, 10), lambda s: parse_genotype(s)["gt"]).alias("gts"),
    )


def record_consequences(text_lines: DataFrame, fields: dict[str, str], headers: DataFrame | None = None) -> DataFrame:
    """The rows of `record_genotypes` with the file's sample names, once for
    every distinct combination of the named CSQ fields (name -> column) in the
    record. Everything comes from the record's own line."""
    heads = (vcf_headers(text_lines) if headers is None else headers).select("file_name", "samples", "csq_ix")

    def values(entry: F.Column) -> F.Column:
        parts = F.split(entry, r"\|", -1)
        return F.struct(
            *[F.nullif(F.get(parts, F.col("csq_ix")[name] - 1), F.lit("")).alias(to) for name, to in fields.items()]
        )

    rows = record_genotypes(text_lines).where(F.col("csq").isNotNull()).join(heads, "file_name")
    distinct = F.array_distinct(F.transform(F.split("csq", ","), values))
    return rows.select("file_name", "line_no", "ref", "alts", "gts", "samples", F.explode(distinct).alias("_v")).select(
        "*", "_v.*"
    ).drop("_v")


def read_vcf_genotypes(
    text_lines: DataFrame, keep_site: bool = False, headers: DataFrame | None = None
) -> DataFrame:
    """One row per record and sample: gt (allele indexes, null for a no-call),
    phased, dp and gl. Sample names come from the file's header.

    With keep_site, the site columns (chrom, pos, ref, alts) and the INFO
    text are kept for downstream genotype operators.
    """
    recs = vcf_records(text_lines)
    heads = (vcf_headers(text_lines) if headers is None else headers).select("file_name", "samples")
    site = _site_columns() + [F.get(F.col("_f"), 7).alias("info_text")] if keep_site else []
    long = recs.join(heads, "file_name").select(
        "file_name",
        "line_no",
        *site,
        F.posexplode(fields_from(F.col("_f"), 10)).alias("_i", "_sf"),
        "samples",
    )
    g = parse_genotype(F.col("_sf"))
    cols = ["file_name", "line_no", F.get(F.col("samples"), F.col("_i")).alias("sample_id")]
    if keep_site:
        cols += ["chrom", "pos", "ref", "alts", "info_text", g["gt_text"].alias("gt_text")]
    cols += [g["gt"].alias("gt"), g["phased"].alias("phased"), g["dp"].alias("dp"), g["gl"].alias("gl")]
    return long.select(*cols)


def csq_text(info: F.Column) -> F.Column:
    """The value of the CSQ INFO entry, up to the next ';' (null if absent)."""
    return F.when(info.rlike(r"(^|;)CSQ="), F.regexp_extract(info, r"(?:^|;)CSQ=([^;]*)", 1))


def csq_entries(text_lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """One row per record and CSQ entry with the record's site columns and the
    entry's fields (`_csq`, split on '|') plus the file's CSQ field names."""
    recs = vcf_records(text_lines).withColumn("_csq", csq_text(F.get(F.col("_f"), 7))).where(
        F.col("_csq").isNotNull()
    )
    heads = (vcf_headers(text_lines) if headers is None else headers).select("file_name", "csq_fields", "csq_ix")
    return recs.join(heads, "file_name").select(
        "file_name",
        "line_no",
        "_f",
        "csq_fields",
        "csq_ix",
        F.posexplode(F.split("_csq", ",")).alias("csq_index", "_entry"),
    ).withColumn("_e", F.split("_entry", r"\|", -1))


def csq_field(name: str) -> F.Column:
    """A named CSQ field of the entry (empty is null), at the position the
    file's header gives it."""
    if name in _known_csq_fields():
        idx = F.col("csq_ix")[name]
    else:
        idx = F.array_position(F.col("csq_fields"), F.lit(name)).cast("int")
    return F.nullif(F.get(F.col("_e"), idx - 1), F.lit(""))


def vcf_csq_table(text_lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """One annotation row per CSQ entry: the VCF-input form of the annotation table."""
    f = F.col("_f")
    return csq_entries(text_lines, headers).select(
        "file_name",
        F.concat_ws("_", F.get(f, 0), F.get(f, 1), F.concat(F.get(f, 3), F.lit("/"), F.get(f, 4))).alias(
            "uploaded_variation"
        ),
        F.concat_ws(":", F.get(f, 0), F.get(f, 1)).alias("location"),
        F.get(f, 4).alias("alt"),
        *[csq_field(src).alias(dst) for src, dst in CSQ_COLUMNS],
        *[to_number(csq_field(src)).alias(dst) for src, dst in CSQ_NUMERIC],
    )


def _vcf_alt_for(csq_allele: F.Column, ref: F.Column, alts: F.Column) -> F.Column:
    """The VCF ALT a CSQ allele stands for: itself when it is an ALT, the only
    ALT of a biallelic record, else the ALT whose bases after the shared first
    base equal it ('-' for a deletion)."""
    trimmed = F.filter(
        alts,
        lambda a: (a.substr(F.lit(2), F.length(a)) == csq_allele)
        | ((csq_allele == "-") & (F.length(a) < F.length(ref))),
    )
    return (
        F.when(F.array_contains(alts, csq_allele), csq_allele)
        .when(F.size(alts) == 1, F.get(alts, 0))
        .otherwise(F.coalesce(F.get(trimmed, 0), F.get(alts, 0)))
    )


def csq_annotation_table(text_lines: DataFrame, roster: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """CSQ entries laid out as the annotator's tab table (same column names,
    text values, '-' for missing) so the tabular jobs can run on VCF input.

    Location is CHROM:POS and Allele is the VCF ALT of the entry, so keys
    match VCF-style allele-count keys. Each entry appears once for every
    cohort with a roster sample in the file's header.
    """
    from carrierscope.config import VEP_COLUMNS

    f = F.col("_f")
    headers = vcf_headers(text_lines) if headers is None else headers
    entries = csq_entries(text_lines, headers)
    alts = F.split(F.get(f, 4), ",")
    cols = {
        "Uploaded_variation": F.concat_ws("_", F.get(f, 0), F.get(f, 1), F.concat(F.get(f, 3), F.lit("/"), F.get(f, 4))),
        "Location": F.concat_ws(":", F.get(f, 0), F.get(f, 1)),
        "Allele": _vcf_alt_for(csq_field("Allele"), F.get(f, 3), alts),
    }
    for name in VEP_COLUMNS:
        if name not in cols:
            cols[name] = F.coalesce(csq_field(name), F.lit("-"))
    rows = entries.select("file_name", *[cols[c].alias(c) for c in VEP_COLUMNS])
    samples = headers.select("file_name", F.explode("samples").alias("sample_id"))
    cohorts = samples.join(roster.select("sample_id", "cohort").distinct(), "sample_id").select(
        "file_name", "cohort"
    ).distinct()
    return rows.join(cohorts, "file_name").drop("file_name")
