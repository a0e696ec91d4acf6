"""Properties of the resampling and of partition independence."""

from carrierscope.config import Params
from carrierscope.plans.cohort import CohortJob
from oracle import data_dir, rows_of


def test_full_roster_draws_give_exact_share(spark):
    root = data_dir("sf0.01")
    probe = CohortJob(spark, root)
    n_controls = probe.t.sample_roster.where("cohort = 'control'").select("sample_id").distinct().count()
    job = CohortJob(spark, root, Params(draw_size=n_controls, draws=3))
    sampled = {r.symbol: r.grand_mean for r in job.control_rates.collect()}
    exact = {r.symbol: r.rate for r in job.exact_rates.collect()}
    assert sampled.keys() == exact.keys() and sampled
    assert all(abs(sampled[k] - exact[k]) < 1e-12 for k in exact)


def test_results_do_not_depend_on_partitioning(spark):
    root = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            job = CohortJob(spark, root)
            results.append((rows_of(job.final.toPandas(), 9), rows_of(job.draws.toPandas(), 9)))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
