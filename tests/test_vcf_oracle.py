"""VCF and frequency-count queries against their reference SQL."""

import pytest
from carrierscope.plans import vcf as P
from carrierscope.sources import frq
from oracle import assert_same, data_dir, duck

CASES = [
    ("read_vcf_sites", P.read_vcf_sites, P.READ_VCF_SITES_SQL),
    ("read_vcf_genotypes", P.read_vcf_genotypes, P.READ_VCF_GENOTYPES_SQL),
    ("vcf_csq_table", P.vcf_csq_table, P.VCF_CSQ_TABLE_SQL),
    ("convert_frq_counts", P.convert_frq_counts, frq.CONVERT_FRQ_COUNTS_SQL),
    ("filter_quality", P.filter_quality, P.FILTER_QUALITY_SQL),
    ("decompose_blocks", P.decompose_blocks, P.DECOMPOSE_BLOCKS_SQL),
    ("sample_allele_counts", P.sample_allele_counts, P.SAMPLE_ALLELE_COUNTS_SQL),
    ("genotype_likelihoods", P.genotype_likelihoods, P.GENOTYPE_LIKELIHOODS_SQL),
    ("cohort_allele_frequencies", P.cohort_allele_frequencies, P.COHORT_ALLELE_FREQUENCIES_SQL),
    ("cohort_allele_counts", P.cohort_allele_counts, P.COHORT_ALLELE_COUNTS_SQL),
    ("consequence_dosage", P.consequence_dosage, P.CONSEQUENCE_DOSAGE_SQL),
    ("merge_samples", P.merge_samples, P.MERGE_SAMPLES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, query, sql):
    root = data_dir(folder)
    assert_same(query(spark, root), duck(root, sql))
