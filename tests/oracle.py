"""Compare a Spark job's result with its reference SQL run by DuckDB over the same folder."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ("raw_docs", "leagues", "members", "manager_history", "id_requests", "entry_archive")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return format(v, "f")
    if isinstance(v, float):
        return round(v, 9)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, data_dir: str, sql: str) -> tuple[bool, str]:
    """True when both give the same columns and the same multiset of rows."""
    cols, expected = duckdb_rows(data_dir, sql)
    got_cols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        return False, f"columns differ: spark {got_cols} sql {cols}"
    got = normalized(spark_df.collect())
    want = normalized(expected)
    if got == want:
        return True, f"{sum(want.values())} rows equal"
    extra = list((got - want).elements())[:3]
    missing = list((want - got).elements())[:3]
    return False, f"spark {sum(got.values())} rows, sql {sum(want.values())}; only spark {extra}; only sql {missing}"
