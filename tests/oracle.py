"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def data_dir(name: str) -> str:
    """A folder of landed tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for p in glob.glob(os.path.join(root, "*.parquet")):
        t = os.path.basename(p).removesuffix(".parquet")
        con.execute(f'create view "{t}" as select * from read_parquet(\'{p}\')')
    return con.execute(sql).df()


def _norm(v, digits):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, digits))
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return (2, repr([_norm(x, digits) for x in v]))
    if isinstance(v, dict):
        return (2, repr(sorted((k, _norm(x, digits)) for k, x in v.items())))
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, int):
        return (1, v)
    return (3, str(v))


def rows_of(pdf: pd.DataFrame, digits: int) -> list:
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    return sorted(tuple(_norm(v, digits) for v in r) for r in pdf.itertuples(index=False))


def assert_same(spark_df, expected: pd.DataFrame, digits: int = 6):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows_of(got, digits), rows_of(expected, digits)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def assert_close(got: tuple, expected: tuple, rel: float = 1e-9):
    """Equal values, numbers within a relative error; null equals only null."""
    assert len(got) == len(expected)
    for a, b in zip(got, expected):
        assert a == b or (None not in (a, b) and math.isclose(a, b, rel_tol=rel)), (got, expected)


def assert_close_by_key(spark_df, expected: pd.DataFrame, key: list, value: str, rel_of_max: float = 1e-6):
    """Same keys; `value` within rel_of_max of the largest |value| per group of key[:-1]."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    m = got.merge(expected, on=key, suffixes=("", "_exp"), how="outer", indicator=True)
    assert (m["_merge"] == "both").all(), m[m["_merge"] != "both"].head()
    groups = key[:-1]
    top = m.groupby(groups)[value + "_exp"].transform(lambda s: s.abs().max()) if groups else m[value + "_exp"].abs().max()
    err = (m[value] - m[value + "_exp"]).abs()
    assert (err <= rel_of_max * top + 1e-12).all(), m[err > rel_of_max * top].head()
    for c in got.columns:
        if c not in key and c != value:
            a, b = m[c], m[c + "_exp"]
            if a.dtype.kind == "f":
                assert ((a - b).abs() <= 1e-9 * (1 + b.abs())).all(), c
            else:
                assert (a.astype(str) == b.astype(str)).all(), c
