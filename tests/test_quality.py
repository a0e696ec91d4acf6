"""Sample and site quality against plain Python over the same lines."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from carrierscope.operators.quality import sample_quality_report, site_quality_report
from carrierscope.plans import vcf
from oracle import assert_close, data_dir
from test_exact_tests import fisher, hardy_weinberg

LINES = "file_name string, line_no int, line string"


def records(rows):
    names, out = {}, []
    for x in sorted(rows, key=lambda x: (x["file_name"], x["line_no"])):
        if x["file_name"].endswith(".vcf"):
            fields = x["line"].split("\t")
            if x["line"].startswith("#CHROM"):
                names[x["file_name"]] = fields[9:]
            elif not x["line"].startswith("#"):
                out.append((x["file_name"], fields))
    return [(fields, list(zip(names[name], fields[9:]))) for name, fields in out]


def number(text):
    try:
        return float(text)
    except ValueError:
        return None


def expected_samples(rows):
    found = defaultdict(lambda: defaultdict(float))
    for fields, calls in records(rows):
        if (number(fields[5]) or 0) <= 20:
            continue
        single = {fields[3], fields[4]} <= set("ACGT")
        kind = "ti" if {fields[3], fields[4]} in ({"A", "G"}, {"C", "T"}) else "tv"
        for sample, text in calls:
            s, parts = found[sample], text.split(":")
            alleles = parts[0].replace("|", "/").split("/")
            s["sites"] += 1
            if "." in alleles:
                continue
            s["called"] += 1
            s["het"] += len(set(alleles)) > 1
            s["hom"] += len(set(alleles)) == 1 and alleles[0] != "0"
            named = dict(zip(fields[8].split(":"), parts))
            if number(named.get("DP", ".")) is not None:
                s["dp"] += number(named["DP"])
                s["with_dp"] += 1
            if single and "1" in alleles:
                s[kind] += 1

    def ratio(a, b):
        return a / b if b else None

    return {
        n: (s["sites"], s["called"], ratio(s["called"], s["sites"]), s["het"], s["hom"], ratio(s["het"], s["hom"]),
            ratio(s["dp"], s["with_dp"]), s["ti"], s["tv"], ratio(s["ti"], s["tv"]))
        for n, s in found.items()
    }


def expected_sites(rows, roster):
    sites = defaultdict(dict)
    for fields, calls in records(rows):
        site = sites[fields[0].removeprefix("chr"), int(fields[1]), fields[3], fields[4]]
        for sample, text in calls:
            alleles = text.split(":")[0].replace("|", "/").split("/")
            called = alleles if len(alleles) == 2 and "." not in alleles else None
            site[sample] = site.get(sample) or called
    out = {}
    for key, calls in sites.items():
        of = {c: [calls[s] for s in calls if (s, c) in roster] for c in ("case", "control")}
        good = {c: [x for x in of[c] if x] for c in of}
        alts = [sum(a != "0" for a in x) for x in good["control"]]
        sizes = [len(of["case"]), len(of["control"]), len(good["case"]), len(good["control"])]
        missing = fisher(sizes[2], sizes[0], sizes[3], sizes[1])
        out[key] = (*sizes, missing, hardy_weinberg(alts.count(1), sum(alts), len(alts)))
    return out


def compare(got, expected, keys):
    rows = [tuple(x) for x in got.collect()]
    assert len(rows) == len(expected)
    for row in rows:
        key = row[:keys] if keys > 1 else row[0]
        assert_close(row[keys:], expected[key])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sample_tables(spark, folder):
    root = data_dir(folder)
    rows = pq.read_table(f"{root}/text_lines.parquet").to_pylist()
    roster = {(x["sample_id"], x["cohort"]) for x in pq.read_table(f"{root}/sample_roster.parquet").to_pylist()}
    compare(vcf.sample_quality_report(spark, root), expected_samples(rows), 1)
    compare(vcf.site_quality_report(spark, root), expected_sites(rows, roster), 4)


def test_samples_in_several_files(spark):
    """Made-up calls: a depth at another place in FORMAT, no calls, half calls and a site in two files."""
    head = "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT"
    files = {
        "a.vcf": [
            f"{head}\tS1\tS2",
            "1\t5\t.\tA\tG\t30\tPASS\t.\tGT:DP\t0/1:7\t./.:9",
            "chr1\t9\t.\tA\tC,T\t30\tPASS\t.\tDP:GT\t0/1\t1|2",
            "1\t11\t.\tAC\tA\t20\tPASS\t.\tGT:DP\t1/1:7\t1/1:9",
            "1\t12\t.\tG\tT\t.\tPASS\t.\tGT\t1/1\t1/1",
        ],
        "b.vcf": [
            f"{head}\tS2\tS3",
            "chr1\t5\t.\tA\tG\t21\tPASS\t.\tGT:XX:DP\t1/1:.:11\t0/.:0:3",
            "1\t13\t.\tC\tG\t99\tPASS\t.\tGT:DP\t1|0:.\t1",
        ],
        "notes.txt": ["1\t5\t.\tA\tG\t30\tPASS\t.\tGT:DP\t0/1:7"],
    }
    rows = [dict(file_name=name, line_no=n + 1, line=line) for name, lines in files.items() for n, line in enumerate(lines)]
    roster = [("S1", "case"), ("S2", "control"), ("S2", "control"), ("S4", "case")]
    df = spark.createDataFrame([tuple(x.values()) for x in rows], LINES)
    compare(sample_quality_report(df), expected_samples(rows), 1)
    got = site_quality_report(df, spark.createDataFrame(roster, "sample_id string, cohort string"))
    compare(got, expected_sites(rows, set(roster)), 4)
    assert sample_quality_report(df.where("line_no < 0")).collect() == []


def test_genotypes_are_not_shuffled(spark):
    """Below the first exchange, calls are already summed per file and sample column."""
    plan = vcf.sample_quality_report(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    calls = plan[: plan.index("Generate posexplode(slice")]
    assert calls.rindex("partial_count") > calls.rindex("Exchange")


def test_sites_with_equal_counts_do_not_meet_in_one_task(spark):
    """The few p values go to the sites; the sites are not shuffled by their counts."""
    plan = vcf.site_quality_report(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2 and "hashpartitioning" not in plan
