"""Raw text readers on small files written here (made-up contents)."""

import os
import tempfile

import pytest

from carrierscope.sources.sinks import read_tsv, write_tsv
from carrierscope.sources.text_tables import (
    concat_tables, read_lookup, read_sample_tables, read_segments, read_vep_table,
)


def _write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_vep_table_header_and_meta_lines(spark):
    d = tempfile.mkdtemp(prefix="vep-")
    p = _write(d, "a.txt", "## meta\n## more\n#Uploaded_variation\t Location \tAllele\n1_5_A/G\t1:5\tG\n2_9_C/T\tchr2:9\tT\n")
    df = read_vep_table(spark, p, cohort="case")
    assert df.columns == ["Uploaded_variation", "Location", "Allele", "cohort"]
    assert sorted(tuple(r) for r in df.collect()) == [("1_5_A/G", "1:5", "G", "case"), ("2_9_C/T", "chr2:9", "T", "case")]


def test_each_vep_table_is_read_by_its_own_header(spark):
    d = tempfile.mkdtemp(prefix="vep-")
    _write(d, "a b.txt", "#Location\tAllele\n1:5\tG\n")
    _write(d, "b.txt", "## meta\n#Allele\tLocation\tNEW_AF\nT\t2:9\t0.1\n")
    got = sorted((r.Location, r.Allele, r.NEW_AF) for r in read_vep_table(spark, d).collect())
    assert got == [("1:5", "G", None), ("2:9", "T", "0.1")]
    _write(d, "c.txt", "3:1\tC\n")
    with pytest.raises(ValueError):
        read_vep_table(spark, d)


def test_sample_tables_tagged_by_file(spark):
    d = tempfile.mkdtemp(prefix="counts-")
    _write(d, "x/S1.chr1_counts.tsv", "key\tID\tALTcount\n1:5:/G\tS1\t1\n")
    _write(d, "y/S2.chr2_counts.tsv", "key\tID\tALTcount\n2:9:/T\tS2\t2\n")
    _write(d, "y/notes.txt", "ignored\n")
    df = read_sample_tables(spark, d)
    assert sorted((r.key, r.sample_id) for r in df.collect()) == [("1:5:/G", "S1"), ("2:9:/T", "S2")]
    assert [r.sample_id for r in read_sample_tables(spark, d, chrom="chr2").collect()] == ["S2"]


def test_lookups(spark):
    d = tempfile.mkdtemp(prefix="lookups-")
    terms = _write(d, "terms.tsv", "SO term\tdesc\tacc\tdisplay\tIMPACT\nstop_gained\tx\tSO:1\tStop\tHIGH\nintron_variant\ty\tSO:2\tIntron\tMODIFIER\n")
    t = read_lookup(spark, terms, "consequence_terms").orderBy("ordinal").collect()
    assert [(r.ordinal, r.so_term, r.impact) for r in t] == [(1, "stop_gained", "HIGH"), (2, "intron_variant", "MODIFIER")]
    lists = _write(d, "lists.tsv", "ensID\tDDD\tLethal\nG1\t1\t0\nG2\t0\t0\nG3\t1\t1\n")
    got = sorted(tuple(r) for r in read_lookup(spark, lists, "gene_lists").collect())
    assert got == [("G1", "DDD"), ("G3", "DDD"), ("G3", "Lethal")]
    cats = _write(d, "cats.txt", "S1\tnorth\nS2\tsouth\n")
    assert read_lookup(spark, cats, "categories").count() == 2


def test_segments_union_and_tsv_round_trip(spark):
    d = tempfile.mkdtemp(prefix="seg-")
    p = _write(d, "hbd.txt", "S1\t1\tS1\t2\t3\t100\t600\t4.5\t0.1\n")
    hbd = read_segments(spark, p, "hbd")
    assert [tuple(r) for r in hbd.collect()] == [("hbd", "S1", 1, "S1", 2, "3", 100, 600, 4.5, 0.1)]
    both = concat_tables(hbd.select("kind", "id1"), hbd.select("id1", "lod"))
    assert both.columns == ["kind", "id1", "lod"] and both.count() == 2
    out = os.path.join(d, "out")
    write_tsv(both, out)
    back = read_tsv(spark, out, schema="kind string, id1 string, lod double")
    assert sorted((tuple(r) for r in back.collect()), key=str) == sorted([(None, "S1", 4.5), ("hbd", "S1", None)], key=str)
