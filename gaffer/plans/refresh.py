"""Jobs that write: the full refresh and the onboarding of typed-in managers.

Both write through a :class:`~gaffer.sources.store.TableStore`: every table
is written as a new version first and readers are switched to all of them
with one manifest, so a failed run leaves the previous versions in force.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaffer.operators.registry import register_leagues, requested_ids, resolve_league
from gaffer.plans.landed import Landed
from gaffer.sources.documents import quarantine
from gaffer.sources.store import TableStore
from gaffer.sources.tables import HISTORY_COLUMNS, LEAGUE_COLUMNS, MEMBER_COLUMNS, Inputs

REFRESHED_TABLES = ("managers", "picks", "player_stats", "manager_history")
REGISTRY_TABLES = ("leagues", "members")


def run_label() -> str:
    """A version label of its own for each run; pass an earlier run's label to replay that run."""
    return f"run-{uuid.uuid4().hex}"


class Registry:
    """Registry and history tables in force: the store's versions, else the input tables."""

    def __init__(self, store: TableStore, inputs: Inputs):
        self.store = store
        self.inputs = inputs

    def table(self, name: str) -> DataFrame:
        held = self.store.read(name)
        return held if held is not None else self.inputs.table(name)


def refreshed_tables(landed: Landed) -> dict[str, DataFrame]:
    """Managers, picks, statistics and history up to the load horizon, and the documents that were rejected."""
    h = landed.load_horizon()
    registered = landed.members.select("manager_id").distinct()
    return {
        "managers": landed.managers,
        "picks": landed.picks.join(registered, "manager_id", "left_semi").where(F.col("gameweek") <= h),
        "player_stats": landed.player_stats.where(F.col("gameweek") <= h),
        "manager_history": landed.history().select(*HISTORY_COLUMNS),
        "quarantine": quarantine(landed.raw),
    }


def full_refresh(spark: SparkSession, inputs: Inputs, store: TableStore, label: str | None = None) -> DataFrame:
    """Rebuild managers, picks, statistics and history up to the load horizon.

    Picks are limited to registered managers and, like statistics, to
    gameweeks up to the load horizon of the latest snapshot; history is
    synced in its default mode. Leagues and members are read, never written.
    Invalid documents go to a ``quarantine`` table of the same commit.
    Returns one row per refreshed table with its row count as written.
    """
    reg = Registry(store, inputs)
    landed = Landed(
        raw=inputs.raw_docs,
        members=reg.table("members"),
        leagues=reg.table("leagues"),
        stored_history=reg.table("manager_history"),
    )
    paths = store.write_tables(refreshed_tables(landed), label or run_label())
    counts = [
        spark.read.parquet(paths[name]).agg(F.count("*").alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows"
        )
        for name in REFRESHED_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


def admit_leagues(
    store: TableStore, league_docs: DataFrame, leagues: DataFrame, members: DataFrame, label: str
) -> tuple[dict[str, str], DataFrame, DataFrame]:
    """Write registry versions with the unseen leagues of ``league_docs`` and all their members.

    Returns the paths to commit (none when every league is known) and the
    added league and membership rows, the latter with ``league_name``.
    """
    league_rows, member_rows = register_leagues(league_docs, leagues)
    staged = store.write_versions({"new_leagues": league_rows, "new_members": member_rows}, label)
    added_leagues, added_members = (store.spark.read.parquet(staged[n]) for n in ("new_leagues", "new_members"))
    if added_leagues.isEmpty():
        return {}, added_leagues, added_members
    registry = {
        "leagues": leagues.select(*LEAGUE_COLUMNS).unionByName(added_leagues.select(*LEAGUE_COLUMNS)),
        "members": members.select(*MEMBER_COLUMNS).unionByName(added_members.select(*MEMBER_COLUMNS)),
    }
    return store.write_versions(registry, label), added_leagues, added_members


def onboard_managers(
    spark: SparkSession, inputs: Inputs, store: TableStore, label: str | None = None
) -> DataFrame:
    """Register the leagues of typed-in managers who are not registered yet.

    Each unknown id is resolved through its newest entry lookup; a valid
    id's league is admitted with all its members when the registry lacks it
    and a current league document exists, once however many ids name it.
    When members were added, managers, picks and history are refreshed against
    the new registry, and one commit switches readers to all of it: a run that
    stops before leaves the old tables, and the next one starts over.
    Returns one row per unregistered id with the league's final status.
    """
    reg = Registry(store, inputs)
    leagues = reg.table("leagues")
    members = reg.table("members")
    history = reg.table("manager_history")
    landed = Landed(raw=inputs.raw_docs, members=members, leagues=leagues, stored_history=history)

    unknown = requested_ids(inputs.id_requests).join(members.select("manager_id"), "manager_id", "left_anti")
    resolved = unknown.join(resolve_league(landed.parsed), "manager_id", "left").select(
        "manager_id",
        F.coalesce(F.col("valid"), F.lit(False)).alias("valid"),
        F.coalesce(F.col("league_id"), F.lit(0).cast("bigint")).alias("league_id"),
    )
    wanted = resolved.where(F.col("valid")).select("league_id").distinct()
    candidates = landed.current("league").join(wanted, "league_id", "left_semi")

    label = label or run_label()
    paths, added_leagues, added_members = admit_leagues(store, candidates, leagues, members, label)
    if paths:
        if not added_members.isEmpty():
            grown = Landed(
                raw=inputs.raw_docs,
                members=spark.read.parquet(paths["members"]),
                leagues=spark.read.parquet(paths["leagues"]),
                stored_history=history,
            )
            paths |= store.write_versions(refreshed_tables(grown), label)
        store.commit(paths)

    known_after = leagues.select("league_id").unionByName(added_leagues.select("league_id")).distinct()
    known_after = known_after.withColumn("_known", F.lit(True))
    out = resolved.join(known_after, "league_id", "left")
    return out.select(
        "manager_id",
        "valid",
        "league_id",
        (F.col("valid") & F.coalesce(F.col("_known"), F.lit(False))).alias("league_registered"),
    )
