"""Reading the stored input tables.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Explicit schemas keep reads free of inference and make empty or missing
columns fail loudly rather than silently change type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_DOCS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("manager_id", T.LongType()),
        T.StructField("league_id", T.LongType()),
        T.StructField("gameweek", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

LEAGUES = T.StructType(
    [
        T.StructField("league_id", T.LongType()),
        T.StructField("admin_entry", T.LongType()),
        T.StructField("closed", T.BooleanType()),
        T.StructField("draft_dt", T.TimestampType()),
        T.StructField("draft_pick_time_limit", T.LongType()),
        T.StructField("draft_status", T.StringType()),
        T.StructField("draft_tz_show", T.StringType()),
        T.StructField("ko_rounds", T.LongType()),
        T.StructField("make_code_public", T.BooleanType()),
        T.StructField("max_entries", T.LongType()),
        T.StructField("min_entries", T.LongType()),
        T.StructField("league_name", T.StringType()),
        T.StructField("scoring", T.StringType()),
        T.StructField("start_event", T.IntegerType()),
        T.StructField("stop_event", T.IntegerType()),
        T.StructField("trades", T.StringType()),
        T.StructField("transaction_mode", T.StringType()),
    ]
)

MEMBERS = T.StructType(
    [
        T.StructField("manager_id", T.LongType()),
        T.StructField("team_name", T.StringType()),
        T.StructField("member_id", T.LongType()),
        T.StructField("joined_time", T.TimestampType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("short_name", T.StringType()),
        T.StructField("waiver_pick", T.LongType()),
        T.StructField("league_id", T.LongType()),
    ]
)

HISTORY = T.StructType(
    [
        T.StructField("history_id", T.LongType()),
        T.StructField("points", T.LongType()),
        T.StructField("total_points", T.LongType()),
        T.StructField("event_transfers", T.LongType()),
        T.StructField("points_on_bench", T.LongType()),
        T.StructField("manager_id", T.LongType()),
        T.StructField("gameweek", T.IntegerType()),
    ]
)

ID_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("arg_index", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("manager_text", T.StringType()),
    ]
)

ENTRY_ARCHIVE = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("manager_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "raw_docs": RAW_DOCS,
    "leagues": LEAGUES,
    "members": MEMBERS,
    "manager_history": HISTORY,
    "id_requests": ID_REQUESTS,
    "entry_archive": ENTRY_ARCHIVE,
}
#: Tables that a refresh reads.
REFRESH_INPUTS = ("raw_docs", "leagues", "members", "manager_history", "id_requests")

HISTORY_COLUMNS = [f.name for f in HISTORY.fields]
MEMBER_COLUMNS = [f.name for f in MEMBERS.fields]
LEAGUE_COLUMNS = [f.name for f in LEAGUES.fields]


def table_path(root: str, name: str) -> str:
    """Location of a stored table inside a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Inputs:
    """The stored input tables of one data folder, read lazily.

    Each attribute is a fresh DataFrame over the folder, so Catalyst prunes
    columns and pushes filters into every scan separately.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def raw_docs(self) -> DataFrame:
        return self.table("raw_docs")

    @property
    def leagues(self) -> DataFrame:
        return self.table("leagues")

    @property
    def members(self) -> DataFrame:
        return self.table("members")

    @property
    def manager_history(self) -> DataFrame:
        return self.table("manager_history")

    @property
    def entry_documents(self) -> DataFrame:
        """Archived entry documents and those of ``raw_docs``, with the columns of the latter."""
        archived = self.table("entry_archive").selectExpr("*", "'entry' AS kind", "fetched_at AS landed_at")
        landed = self.raw_docs.where("kind = 'entry'")
        return landed.unionByName(archived, allowMissingColumns=True)

    @property
    def id_requests(self) -> DataFrame:
        return self.table("id_requests")
