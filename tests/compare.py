"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "log_lines", "log_requests", "resolve_requests", "payload_lines", "search_requests",
    "briefings", "file_changes", "check_events", "result_files", "transcript_turns",
)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 7)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def duck(sql: str, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def rows_equal(df, sql: str, folder: str) -> tuple[bool, str]:
    """True when the DataFrame and the SQL give the same multiset of rows."""
    cols, expected = duck(sql, folder)
    got = [tuple(r) for r in df.collect()]
    a = sorted((_norm(r) for r in got), key=repr)
    b = sorted((_norm(r) for r in expected), key=repr)
    if a == b:
        return True, ""
    sa, sb = set(a), set(b)
    only_spark = [r for r in a if r not in sb][:5]
    only_sql = [r for r in b if r not in sa][:5]
    return False, (
        f"spark rows {len(a)}, sql rows {len(b)}; columns {df.columns} vs {cols}\n"
        f"only in spark: {only_spark}\nonly in sql: {only_sql}"
    )
