"""Compare a Spark DataFrame with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

TABLES = (
    "link_payloads", "form_exports", "form_dictionary", "lab_sdg", "lab_sdg_user", "lab_sample",
    "lab_sample_user", "lab_aliquot", "lab_aliquot_user", "lab_aliquot_formulation", "lab_unit",
    "lab_phrase_entry", "protocol_listings",
)


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(df, source_dir: str, sql: str) -> int:
    cols, expected = duckdb_rows(source_dir, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = multiset(tuple(r) for r in df.collect())
    want = multiset(expected)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"rows differ: missing {missing} extra {extra}")
    return sum(want.values())
