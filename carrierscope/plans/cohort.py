"""The case/control prioritisation job and its stages as queries.

`CohortJob` wires the operators over one set of landed tables:

    annotate (both cohorts) -> prioritize -> join carriers
    controls: draws -> per-symbol mean carrier rate -> discard list
    cases:    carriers + control rate -> final table

Every stage is one lazy plan over all chromosomes and samples. `run` writes
the ranked tables, the control rates, the discard list and the final TSV into
an output folder, overwriting, so a rerun after a stop gives the same output.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrierscope.config import ALL_LISTS, PRESETS, Params, Preset, new_run_dir
from carrierscope.functions import numeric_or_zero, variant_key
from carrierscope.operators.annotate import (
    ANNOTATE_COHORT_SQL,
    annotate,
    annotation_counts,
    cadd_percentile,
    classify_rarity,
    clean_annotations,
    dedupe_annotations,
    frequency_columns,
    frequency_range,
    join_gene_lists,
    join_list_flags,
    join_pli,
)
from carrierscope.operators import case_control
from carrierscope.operators.controls import (
    _draw_sql,
    carrier_rate_by_draw,
    control_gene_rates,
    draw_controls,
    exact_control_rate,
    genes_to_discard,
)
from carrierscope.operators.prioritize import (
    carriers,
    join_carriers,
    join_control_rate,
    prioritize,
)
from carrierscope.operators.recessive import recessive_genes
from carrierscope.operators.threshold_grid import threshold_grid
from carrierscope.sources.sinks import write_parquet, write_tsv
from carrierscope.sources.tables import Tables

FINAL_COLUMNS = (
    "variant_key", "chrom", "gene", "symbol", "feature", "feature_type", "impact",
    "consequence", "rare1", "rare2", "pli", "n_lists", "cadd_raw", "cadd_pct",
    "sample_id", "alt_count",
)

CURATED_COLUMNS = (
    "variant_key", "gene", "symbol", "feature", "impact", "consequence", "rare2", "pli",
    "n_lists", "cadd_raw", "cadd_pct", "sample_id", "alt_count", "rate", "n_variants",
)


# A population that only newer releases of the annotator report.
NEW_POPULATION = "gnomAD_MID_AF"


class CohortJob:
    """Stages of the prioritisation over one table folder, built lazily."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        params: Params = Params(),
        preset: Preset = PRESETS["current"],
        annotated: DataFrame | None = None,
        vep: DataFrame | None = None,
        work_dir: str | None = None,
        keep_ranked: bool = False,
    ):
        """`vep` replaces the landed annotation table with rows of the same
        layout from another source (for example annotated VCFs);
        `annotated` supplies an already ranked table. With `work_dir` (on
        shared storage) the enriched rows, the prioritised rows and the
        carrier hits are written there once and later stages read them back;
        `keep_ranked` also writes the whole ranked table."""
        self.spark = spark
        self.t = Tables(spark, root)
        self.params = params
        self.preset = preset
        self._annotated = annotated
        self._vep = vep
        self.work_dir = work_dir.rstrip("/") if work_dir else None
        self.keep_ranked = keep_ranked

    def _stored(self, rows: DataFrame, name: str, sort_by: tuple[str, ...] = ()) -> DataFrame:
        """The rows, read back from a table by cohort under the work folder if there is one."""
        if self.work_dir is None:
            return rows
        path = write_parquet(rows, f"{self.work_dir}/{name}", partition_by=("cohort",), sort_by=sort_by)
        return self.spark.read.schema(rows.schema).parquet(path).select(*rows.columns)

    @cached_property
    def annotated(self) -> DataFrame:
        if self._annotated is not None:
            return self._annotated
        p = self.params
        vep = self._vep if self._vep is not None else self.t.vep_annotations
        stage = f"{self.work_dir}/enriched" if self.work_dir else None
        ranked = annotate(
            vep, self.t.transcript_pli, self.t.gene_list_members,
            self.preset, p.rare1, p.rare2, stage_dir=stage,
        )
        return self._stored(ranked, "ranked", ("chrom", "variant_key")) if self.keep_ranked else ranked

    @cached_property
    def prioritized(self) -> DataFrame:
        rows = prioritize(self.annotated, self.params)
        extra = self.preset.control_exclude_impacts
        if extra:
            rows = rows.where(~((F.col("cohort") == "control") & F.col("impact").isin(*extra)))
        return self._stored(rows, "prioritized")

    @cached_property
    def carrier_hits(self) -> DataFrame:
        """Prioritised rows of both cohorts with their carriers; the counts of other variants are left out first."""
        keys = self.prioritized.select("variant_key").distinct()
        found = carriers(self.t.allele_counts, self.t.sample_roster, self.params.min_alt_count, keys)
        return self._stored(join_carriers(self.prioritized, found), "hits")

    def cohort_hits(self, cohort: str) -> DataFrame:
        return self.carrier_hits.where(F.col("cohort") == cohort)

    @cached_property
    def draws(self) -> DataFrame:
        p = self.params
        return draw_controls(self.t.sample_roster, p.draw_size, p.draws, p.seed)

    @cached_property
    def control_rates(self) -> DataFrame:
        p = self.params
        return control_gene_rates(
            self.cohort_hits("control"), self.draws, p.draw_size, p.draws, p.discard_rate
        )

    @cached_property
    def rates_by_draw(self) -> DataFrame:
        return carrier_rate_by_draw(self.cohort_hits("control"), self.draws, self.params.draw_size)

    @cached_property
    def exact_rates(self) -> DataFrame:
        return exact_control_rate(self.cohort_hits("control"), self.t.sample_roster)

    @cached_property
    def final(self) -> DataFrame:
        """Case carrier rows with the control grand_mean of their symbol."""
        cases = self.cohort_hits("case").select(*FINAL_COLUMNS)
        return join_control_rate(cases, self.control_rates, "grand_mean").select(
            *FINAL_COLUMNS, "grand_mean"
        )

    @cached_property
    def curated(self) -> DataFrame:
        """Case hits with the exact control share, cut and capped per gene."""
        p = self.params
        cases = self.cohort_hits("case").select(*FINAL_COLUMNS)
        hits = join_control_rate(cases, self.exact_rates, "rate")
        return curate(hits, p.max_control_rate, p.max_variants_per_gene)

    def write_control_rates(self, out: str) -> DataFrame:
        """Write the mean rates, the rates per draw and the discard list under `out`; returns the mean rates."""
        write_parquet(self.control_rates, f"{out}/control_rates")
        rates = self.spark.read.parquet(f"{out}/control_rates")
        write_parquet(self.rates_by_draw, f"{out}/rates_by_draw")
        write_tsv(genes_to_discard(rates, self.params.discard_rate), f"{out}/discard")
        return rates

    def run(self, out_dir: str) -> dict[str, str]:
        """Write every output of the job under `out_dir`; returns their paths.

        The ranked table (one folder per cohort) is written first and read
        back, which cuts the lineage: later stages and a rerun restart from
        it, not from the raw annotation scan.
        """
        out = out_dir.rstrip("/")
        paths = {
            "ranked": f"{out}/ranked",
            "control_rates": f"{out}/control_rates",
            "rates_by_draw": f"{out}/rates_by_draw",
            "discard": f"{out}/discard",
            "final": f"{out}/final",
            "final_tsv": f"{out}/final_tsv",
        }
        job = CohortJob(
            self.spark, self.t.root, self.params, self.preset, vep=self._vep, work_dir=out, keep_ranked=True
        )
        if self._annotated is not None:
            job._annotated = self._annotated
        rates = job.write_control_rates(out)
        cases = job.cohort_hits("case").select(*FINAL_COLUMNS)
        final = join_control_rate(cases, rates, "grand_mean").select(*FINAL_COLUMNS, "grand_mean")
        write_parquet(final, paths["final"])
        write_tsv(self.spark.read.parquet(paths["final"]), paths["final_tsv"])
        return paths


def curate(hits: DataFrame, max_rate: float = 0.05, max_n: int = 5) -> DataFrame:
    """rate <= max_rate and impact != LOW, then genes with at most max_n variants.

    The gene is the symbol, or the gene id where the symbol is null. The
    distinct-variant count is a grouped aggregate joined back on the gene,
    never a window holding a whole gene in one task.
    """
    kept = hits.where((F.col("rate") <= max_rate) & (F.col("impact") != "LOW"))
    kept = kept.withColumn("_gkey", F.coalesce(F.col("symbol"), F.concat(F.lit("\u0000"), F.col("gene"))))
    sizes = (
        kept.groupBy("_gkey")
        .agg(F.count_distinct("variant_key").alias("n_variants"))
        .where(F.col("n_variants") <= max_n)
    )
    return kept.join(sizes, "_gkey").select(*CURATED_COLUMNS)


# Queries over a table folder.

def staged_job(spark: SparkSession, root: str, name: str, **kw) -> CohortJob:
    """A job whose intermediate tables go to a fresh folder under the shared directory."""
    return CohortJob(spark, root, work_dir=new_run_dir(spark, name), **kw)


def annotation_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct annotation rows (cohort included) with their number of copies."""
    return annotation_counts(Tables(spark, root).vep_annotations)


def rarity_classes(spark: SparkSession, root: str) -> DataFrame:
    """Rarity at both thresholds for every annotation row, repeats kept."""
    rows = clean_annotations(Tables(spark, root).vep_annotations)
    return classify_rarity(rows).select("variant_key", "feature", "cohort", "rare1", "rare2")


def cadd_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """CADD percentile of each distinct annotation row within cohort and chromosome."""
    rows = clean_annotations(dedupe_annotations(Tables(spark, root).vep_annotations))
    return cadd_percentile(rows, spread_by=("variant_key",)).select("variant_key", "feature", "cohort", "chrom", "cadd_raw", "cadd_pct")


def lookup_columns(spark: SparkSession, root: str) -> DataFrame:
    """pLI and gene-list count attached to every annotation row, repeats kept."""
    t = Tables(spark, root)
    rows = join_gene_lists(join_pli(clean_annotations(t.vep_annotations), t.transcript_pli), t.gene_list_members)
    return rows.select("feature", "gene", "cohort", "pli", "n_lists")


def list_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct annotation row with one 0/1 column per gene list, and the number of lists."""
    t = Tables(spark, root)
    rows = dedupe_annotations(t.vep_annotations).select(
        "cohort", variant_key("Location", "Allele").alias("variant_key"), F.col("Gene").alias("gene"), F.col("Feature").alias("feature")
    )
    rows = join_gene_lists(join_list_flags(rows, t.gene_list_members, ALL_LISTS), t.gene_list_members)
    flags = [F.col(name).alias(name.lower()) for name in ALL_LISTS]
    return rows.select("cohort", "variant_key", "gene", "feature", *flags, "n_lists")


def release_rarity(vep: DataFrame) -> DataFrame:
    """Rarity of every row of annotator files of any release, over all population columns found in them."""
    named = vep.select("*", *[F.lit(None).alias(NEW_POPULATION)] if NEW_POPULATION not in vep.columns else [])
    frequency = F.when(F.col(NEW_POPULATION).isNotNull(), numeric_or_zero(NEW_POPULATION))
    rows = named.select(
        "cohort",
        F.col("Uploaded_variation").alias("uploaded_variation"),
        F.col("Location").alias("location"),
        F.col("Allele").alias("allele"),
        F.col("Feature").alias("feature"),
        frequency.alias("gnomad_mid_af"),
        *frequency_range(frequency_columns(vep)),
    )
    return classify_rarity(rows)


def annotate_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Ranked annotation rows of both cohorts; the job writes them per cohort."""
    return staged_job(spark, root, "annotate_cohort", keep_ranked=True).annotated


def prioritize_filter(spark: SparkSession, root: str) -> DataFrame:
    return staged_job(spark, root, "prioritize_filter").prioritized.select(
        "cohort", "variant_key", "feature", "gene", "symbol", "impact", "rare2", "pli",
        "cadd_pct", "n_lists",
    )


def carrier_table(spark: SparkSession, root: str) -> DataFrame:
    """Prioritised rows of each cohort joined to that cohort's carriers."""
    return staged_job(spark, root, "join_carriers").carrier_hits.select(
        "cohort", "variant_key", "feature", "symbol", "sample_id", "alt_count"
    )


def control_draws(spark: SparkSession, root: str) -> DataFrame:
    return CohortJob(spark, root).draws


def rates_by_draw(spark: SparkSession, root: str) -> DataFrame:
    return staged_job(spark, root, "carrier_rate_by_draw").rates_by_draw


def case_hits_with_control_share(spark: SparkSession, root: str) -> DataFrame:
    job = staged_job(spark, root, "join_control_rate")
    cases = job.cohort_hits("case").select("variant_key", "feature", "symbol", "sample_id")
    return join_control_rate(cases, job.exact_rates, "rate").select(
        "variant_key", "feature", "symbol", "sample_id", "rate"
    )


def gene_rates(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Mean control rates per gene; the rates per draw and the discard list are written beside them."""
    out = out_dir or new_run_dir(spark, "control_gene_rates")
    return CohortJob(spark, root, work_dir=out).write_control_rates(out)


def case_control_burden(spark: SparkSession, root: str) -> DataFrame:
    """Tests every gene for more or fewer carriers of prioritised variants among cases than among controls."""
    job = staged_job(spark, root, "case_control_burden")
    return case_control.case_control_burden(job.carrier_hits, job.t.sample_roster)


def recessive_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Genes that prioritised variants may hit on both copies in one case."""
    from carrierscope.plans.vcf import stored_headers

    job = staged_job(spark, root, "recessive_genes")
    return recessive_genes(job.cohort_hits("case"), job.t.text_lines, stored_headers(spark, root))


def filter_settings(spark: SparkSession, root: str) -> DataFrame:
    """What each of many filter settings would leave of both cohorts, to choose thresholds before a full run."""
    job = staged_job(spark, root, "threshold_grid", keep_ranked=True)
    return threshold_grid(job.annotated, job.t.allele_counts, job.t.sample_roster)


def prioritized_cases(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The flagship: runs the whole job into `out_dir` (a fresh folder under
    the shared directory if not given) and returns the final table."""
    out = out_dir or new_run_dir(spark, "prioritize_cohort")
    paths = CohortJob(spark, root).run(out)
    return spark.read.parquet(paths["final"])


def prioritized_cases_legacy(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The older form: no deduplication, sixteen populations, five fixed gene
    lists; the ranked table written by the first stage is the file the
    second stage reads."""
    out = out_dir or new_run_dir(spark, "prioritize_cohort_legacy")
    paths = CohortJob(spark, root, preset=PRESETS["legacy"]).run(out)
    return spark.read.parquet(paths["final"])


def prioritized_cases_vcf(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The flagship run from annotated VCFs: CSQ entries become annotation
    rows of each cohort with samples in the file, with the VCF population set,
    seven gene lists and LOW impact also dropped from control rows."""
    from carrierscope.plans.vcf import stored_headers
    from carrierscope.sources.vcf import csq_annotation_table

    t = Tables(spark, root)
    vep = csq_annotation_table(t.text_lines, t.sample_roster, stored_headers(spark, root))
    out = out_dir or new_run_dir(spark, "prioritize_cohort_vcf")
    paths = CohortJob(spark, root, preset=PRESETS["vcf"], vep=vep).run(out)
    return spark.read.parquet(paths["final"])


def curated_table(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Curated case hits written once as Parquet and read back, so summaries
    that read them several times do not rerun the job."""
    out = out_dir or new_run_dir(spark, "curated")
    write_parquet(CohortJob(spark, root, work_dir=out).curated, f"{out}/curated")
    return spark.read.parquet(f"{out}/curated")


def curated_hits(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Curated case hits, also written as a headed TSV (missing as NA)."""
    out = out_dir or new_run_dir(spark, "curate_hits")
    curated = curated_table(spark, root, out)
    write_tsv(curated, f"{out}/curated_tsv")
    return curated


LIST_FLAGS_SQL = f"""
with v as (select distinct * from vep_annotations), m as (select distinct gene, list_name from gene_list_members)
select v.cohort, regexp_replace(v.Location, '^chr', '') || ':/' || v.Allele as variant_key, v.Gene as gene, v.Feature as feature,
       {", ".join(f"(select count(*) from m where m.gene = v.Gene and list_name = '{x}')::int as {x.lower()}" for x in ALL_LISTS)},
       (select count(*) from m where m.gene = v.Gene)::int as n_lists
from v
"""

# The same questions as DuckDB SQL over the tables as views; the tests compare the queries with them.

_PRIORITIZED_SQL = f"""
  select * from ({ANNOTATE_COHORT_SQL})
  where impact <> 'MODIFIER' and feature_type = 'Transcript' and rare2 <> 'false'
    and ((pli >= 0.7 and cadd_pct >= 0.5) or n_lists >= 2)
"""

_CARRIERS_SQL = """
  select c.variant_key, c.sample_id, c.alt_count, r.cohort
  from (select regexp_replace(key, '^chr', '') as variant_key, sample_id, max(alt_count) as alt_count
        from allele_counts where alt_count >= 1 group by 1, 2) c
  join (select distinct sample_id, cohort from sample_roster) r using (sample_id)
"""

_HITS_SQL = f"""
  select p.*, c.sample_id, c.alt_count
  from ({_PRIORITIZED_SQL}) p join ({_CARRIERS_SQL}) c
    on p.cohort = c.cohort and p.variant_key = c.variant_key
"""

PRIORITIZE_FILTER_SQL = f"""
select cohort, variant_key, feature, gene, symbol, impact, rare2, pli, cadd_pct, n_lists
from ({_PRIORITIZED_SQL})
"""

JOIN_CARRIERS_SQL = f"""
select cohort, variant_key, feature, symbol, sample_id, alt_count from ({_HITS_SQL})
"""

_CONTROL_PAIRS_SQL = f"""
  select distinct symbol, sample_id from ({_HITS_SQL}) where cohort = 'control' and symbol is not null
"""

CARRIER_RATE_BY_DRAW_SQL = f"""
select d.draw, p.symbol, count(*) / 10 as rate
from ({_CONTROL_PAIRS_SQL}) p join ({_draw_sql()}) d using (sample_id)
group by 1, 2
"""

_GRAND_MEAN_SQL = f"""
  select p.symbol, coalesce(sum(t.times), 0) / 1000 as grand_mean
  from ({_CONTROL_PAIRS_SQL}) p
  left join (select sample_id, count(*) as times from ({_draw_sql()}) group by 1) t using (sample_id)
  group by 1
"""

CONTROL_GENE_RATES_SQL = f"""
select symbol, grand_mean, grand_mean > 0.5 as discard from ({_GRAND_MEAN_SQL})
"""

_EXACT_RATE_SQL = f"""
  select symbol, count(*) / (select count(distinct sample_id) from sample_roster where cohort = 'control') as rate
  from ({_CONTROL_PAIRS_SQL}) group by 1
"""

JOIN_CONTROL_RATE_SQL = f"""
select h.variant_key, h.feature, h.symbol, h.sample_id, coalesce(r.rate, 0.0) as rate
from ({_HITS_SQL}) h left join ({_EXACT_RATE_SQL}) r on h.symbol = r.symbol
where h.cohort = 'case'
"""

PRIORITIZE_COHORT_SQL = f"""
select h.variant_key, h.chrom, h.gene, h.symbol, h.feature, h.feature_type, h.impact,
       h.consequence, h.rare1, h.rare2, h.pli, h.n_lists, h.cadd_raw, h.cadd_pct,
       h.sample_id, h.alt_count, coalesce(g.grand_mean, 0.0) as grand_mean
from ({_HITS_SQL}) h left join ({_GRAND_MEAN_SQL}) g on h.symbol = g.symbol
where h.cohort = 'case'
"""

CASE_HITS_SQL = f"select h.* from ({_HITS_SQL}) h where h.cohort = 'case'"

CURATE_HITS_SQL = f"""
with h as (
  select h.*, coalesce(r.rate, 0.0) as rate
  from ({_HITS_SQL}) h left join ({_EXACT_RATE_SQL}) r on h.symbol = r.symbol
  where h.cohort = 'case'
), k as (
  select *, coalesce(symbol, chr(0) || gene) as gkey from h where rate <= 0.05 and impact <> 'LOW'
), s as (
  select gkey, count(distinct variant_key) as n_variants from k group by 1 having count(distinct variant_key) <= 5
)
select variant_key, gene, symbol, feature, impact, consequence, rare2, pli, n_lists, cadd_raw,
       cadd_pct, sample_id, alt_count, rate, n_variants
from k join s using (gkey)
"""

FILTER_SETTINGS_SQL = f"""
with grid as (
  select * from (values (0.01::double), (0.05)) a(rare_at), (values (0.5::double), (0.7), (0.9)) b(min_pli),
                (values (0.5::double), (0.7), (0.9)) c(min_cadd), (values (1), (2), (3)) d(min_lists), (values ('case'), ('control')) e(cohort)
), hits as (
  select r.*, c.sample_id from ({ANNOTATE_COHORT_SQL}) r join ({_CARRIERS_SQL}) c using (cohort, variant_key)
  where impact <> 'MODIFIER' and feature_type = 'Transcript'
)
select g.rare_at, g.min_pli, g.min_cadd, g.min_lists, g.cohort, count(distinct h.variant_key) as variants,
       count(distinct h.symbol) as symbols, count(distinct h.sample_id) as samples
from grid g left join hits h
  on g.cohort = h.cohort and case when g.rare_at = 0.01 then rare1 else rare2 end <> 'false'
 and ((h.pli >= g.min_pli and h.cadd_pct >= g.min_cadd) or h.n_lists >= g.min_lists)
group by all
"""
