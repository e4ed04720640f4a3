"""Fetching documents from the football data service, spread over the cluster.

Requests (kind, request keys and path) are hash-partitioned into a bounded
number of partitions, which caps the number of concurrent connections to
the service, and fetched batch by batch with ``mapInPandas``. Every
response, failed or not, becomes one landed row. Because Spark may run a
task twice, the result is written to the landing folder once and later
steps read what was landed, never the fetching plan itself.
"""

from __future__ import annotations

import hashlib
import http.client
import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaffer.sources.tables import RAW_DOCS

#: Responses that a task holds before it hands them on.
RESPONSES_AT_ONCE = 32
# (path) -> (status, body)
Transport = Callable[[str], tuple[int, str]]


class HttpTransport:
    """GET ``base_url + path``; network failures and responses cut off in transfer become status 0 with the error as body."""

    def __init__(self, base_url: str, timeout_s: float = 10.0):
        self.base_url = base_url.rstrip("/")
        self.timeout_s = timeout_s

    def __call__(self, path: str) -> tuple[int, str]:
        try:
            with urllib.request.urlopen(self.base_url + path, timeout=self.timeout_s) as resp:
                return int(resp.status), resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return int(err.code), _body_of(err)
        except (http.client.HTTPException, OSError) as err:
            return 0, str(err)


def _body_of(response: urllib.error.HTTPError) -> str:
    """The body of an error response, or what is wrong with it if it was cut off."""
    try:
        return response.read().decode("utf-8", errors="replace")
    except (http.client.HTTPException, OSError) as err:
        return str(err)


def _doc_id(path: str, fetched_at: datetime) -> int:
    digest = hashlib.blake2b(f"{path}|{fetched_at.isoformat()}".encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big") & ((1 << 63) - 1)


def _fetcher(transport: Transport):
    def responses(requests: pd.DataFrame) -> pd.DataFrame:
        out = []
        for row in requests.itertuples(index=False):
            status, body = transport(row.path)
            fetched = datetime.now(timezone.utc)
            out.append(
                {
                    "doc_id": _doc_id(row.path, fetched),
                    "kind": row.kind,
                    "manager_id": row.manager_id,
                    "league_id": row.league_id,
                    "gameweek": row.gameweek,
                    "fetched_at": fetched,
                    "landed_at": fetched,
                    "status": status,
                    "body": body,
                }
            )
        frame = pd.DataFrame(out, columns=[f.name for f in RAW_DOCS.fields])
        return frame.astype({"manager_id": "Int64", "league_id": "Int64", "gameweek": "Int32", "status": "int32"})

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), RESPONSES_AT_ONCE):
                yield responses(batch.iloc[start : start + RESPONSES_AT_ONCE])

    return fetch


def fetch_documents(requests: DataFrame, transport: Transport, partitions: int = 8) -> DataFrame:
    """One landed row per request: the service's response to its path.

    ``requests`` has ``kind``, ``path`` and any of ``manager_id``,
    ``league_id``, ``gameweek``. ``partitions`` bounds the parallel
    connections to the service.
    """
    # Ship this module's code with the task so executors need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    keyed = requests.select(
        "kind",
        F.col("manager_id").cast("bigint") if "manager_id" in requests.columns else F.lit(None).cast("bigint").alias("manager_id"),
        F.col("league_id").cast("bigint") if "league_id" in requests.columns else F.lit(None).cast("bigint").alias("league_id"),
        F.col("gameweek").cast("int") if "gameweek" in requests.columns else F.lit(None).cast("int").alias("gameweek"),
        "path",
    )
    return keyed.repartition(partitions, "path").mapInPandas(_fetcher(transport), RAW_DOCS)


def land_documents(fetched: DataFrame, landing_dir: str) -> DataFrame:
    """Append fetched rows to the landing folder once and return the landed rows."""
    stamped = fetched.withColumn("landed_at", F.current_timestamp())
    stamped.write.mode("append").parquet(landing_dir)
    return fetched.sparkSession.read.schema(RAW_DOCS).parquet(landing_dir)
