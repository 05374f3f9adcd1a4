"""Compare a Spark result with the same query in DuckDB, as bags of rows."""

from __future__ import annotations

import math
import os

import duckdb

RECORD_TABLES = ("exam_results", "placements", "faculty_reviews", "questions", "upload_files")


def duckdb_rows(data_dir: str, sql: str, tables=RECORD_TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(spark_df, data_dir: str, sql: str):
    cols, expected = duckdb_rows(data_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = bag([tuple(r) for r in spark_df.collect()])
    want = bag(expected)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:5]
