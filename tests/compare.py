"""Comparing Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from pitchlake.reference_sql import reference_sql

RAW_TABLES = ["fixtures", "gameweeks", "players", "teams", "raw_element_summary"]


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), places)
    return v


def normalised(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in rows)


def spark_rows(df, ignore: tuple[str, ...] = ()) -> tuple[list[str], list[tuple]]:
    cols = [c for c in df.columns if c not in ignore]
    return cols, [tuple(r) for r in df.select(*cols).collect()]


def assert_matches_reference(df, name: str, source_dir: str, ignore: tuple[str, ...] = (), places: int = 6):
    """The Spark result equals the reference SQL's, as a multiset of rows."""
    ref_cols, ref = duckdb_rows(source_dir, reference_sql(name))
    cols, got = spark_rows(df, ignore)
    keep = [ref_cols.index(c) for c in cols]
    ref = [tuple(r[i] for i in keep) for r in ref]
    assert [c for c in ref_cols if c not in ignore] == cols, (ref_cols, cols)
    a, b = normalised(got, places), normalised(ref, places)
    if a != b:
        extra, missing = a - b, b - a
        raise AssertionError(
            f"{name}: {len(got)} rows vs {len(ref)} reference rows; "
            f"unexpected {list(extra.items())[:3]}; missing {list(missing.items())[:3]}")
