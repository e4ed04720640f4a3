"""Build small input tables in a temporary folder from Python values.

All names, ids and documents built with these helpers are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from gaffer.sources.tables import SCHEMAS, table_path

T0 = datetime(2027, 1, 22, 18, 0, tzinfo=timezone.utc)


def at(minutes: float) -> datetime:
    return T0 + timedelta(minutes=minutes)


class RawDocs:
    """Accumulates landed documents; ``doc_id`` increases with each one."""

    def __init__(self):
        self.rows: list[tuple] = []
        self._next = 1

    def add(self, kind, body, *, manager_id=None, league_id=None, gameweek=None, minutes=0.0, status=200,
            landed_after=1.0, doc_id=None, copies=1):
        text = body if isinstance(body, str) else json.dumps(body)
        did = self._next if doc_id is None else doc_id
        self._next = max(self._next, did) + 1
        row = (did, kind, manager_id, league_id, gameweek, at(minutes), at(minutes + landed_after), status, text)
        self.rows.extend([row] * copies)
        return did


def write_tables(spark: SparkSession, root: str, **tables: list[tuple]) -> str:
    """Write each given table (rows in schema order) as ``<root>/<name>.parquet``; others empty."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("errorifexists").parquet(table_path(root, name))
    return root


def frame(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[name])
