"""Building blocks of the standings table.

Order of operations matters and follows the published table: rank over the
eligible managers first, then drop those without matched picks (the rank
keeps its holes), then filter to a selection, and only then compute the
points gap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaffer.functions import manager_label, rounded_mean, team_label
from gaffer.operators.ordering import competition_rank, points_gap
from gaffer.session import materialize

STANDINGS_COLUMNS = [
    "manager_id",
    "pos",
    "league",
    "team_name",
    "manager",
    "gw",
    "pts",
    "dif",
    "mp",
    "gs",
    "a",
    "cs",
    "best_gw",
    "worst_gw",
    "avg_gw",
]
GAP_TIE_ORDER = ["gw", "manager_id"]


def current_managers(managers: DataFrame, history: DataFrame) -> DataFrame:
    """Managers with at least one history row at the greatest gameweek of ``history``."""
    latest = history.agg(F.max("gameweek")).scalar()
    at_latest = history.where(F.col("gameweek") == latest).select("manager_id")
    return managers.join(at_latest, "manager_id", "left_semi")


def pick_stats(picks: DataFrame, player_stats: DataFrame) -> DataFrame:
    """Every pick with that player's statistics in that gameweek (inner match).

    Statistics grow with players times gameweeks, not with managers, so the
    pruned side is small and is broadcast; popular players then cause no skew
    in the join.
    """
    stats = player_stats.select(
        "player_id", "gameweek", "minutes", "goals_scored", "assists", "clean_sheets", "total_points"
    )
    joined = picks.join(F.broadcast(stats), ["player_id", "gameweek"])
    return joined.select(
        "manager_id",
        "gameweek",
        "pick_position",
        "player_id",
        "minutes",
        "goals_scored",
        "assists",
        "clean_sheets",
        "total_points",
    )


def picked_player_stats(player_stats: DataFrame, picks: DataFrame) -> DataFrame:
    """Statistics rows of players picked by anyone in any gameweek."""
    # Picks grow with the managers, the players among them don't.
    picked = picks.select("player_id").distinct()
    return player_stats.join(picked, "player_id", "left_semi").select(*player_stats.columns)


def squad_totals(matched: DataFrame) -> DataFrame:
    """Season sums of minutes, goals, assists and clean sheets per manager over matched picks."""
    return matched.groupBy("manager_id").agg(
        F.sum("minutes").cast("bigint").alias("mp"),
        F.sum("goals_scored").cast("bigint").alias("gs"),
        F.sum("assists").cast("bigint").alias("a"),
        F.sum("clean_sheets").cast("bigint").alias("cs"),
    )


def gameweek_form(history: DataFrame, with_last: bool = False) -> DataFrame:
    """Best, worst and exact rounded mean gameweek points per manager, copies counting.

    ``with_last`` also keeps ``last_gameweek``, the manager's greatest gameweek.
    """
    agg = history.groupBy("manager_id").agg(
        F.max("points").alias("best_gw"),
        F.min("points").alias("worst_gw"),
        F.sum("points").alias("_sum"),
        F.count("*").alias("_n"),
        F.max("gameweek").alias("last_gameweek"),
    )
    cols = ["manager_id", "best_gw", "worst_gw", rounded_mean("_sum", "_n").alias("avg_gw")]
    return agg.select(*cols, *(["last_gameweek"] if with_last else []))


def rank_managers(eligible: DataFrame) -> DataFrame:
    """Competition rank by overall points across the whole eligible set."""
    return competition_rank(eligible, "overall_points", "pos")


def display_labels(managers: DataFrame) -> DataFrame:
    """Upper-cased team and manager labels per manager."""
    return managers.select(
        "manager_id",
        team_label("team_name").alias("team_name"),
        manager_label("first_name", "last_name").alias("manager"),
    )


def ranked_rows(managers: DataFrame, history: DataFrame, matched: DataFrame) -> DataFrame:
    """Standings rows before the points gap: ranked, with totals, form and labels.

    Keeps ``league_id`` so that callers can filter or partition by league.
    The per-manager base (eligible managers with form and squad totals, one
    row per manager) is checkpointed: rank and gap each read it twice, and
    without it every read would rerun the document and history plans.
    """
    form = gameweek_form(history, with_last=True)
    # A manager has a row at the global latest gameweek exactly when its own
    # latest gameweek equals it, so eligibility comes from the same aggregate.
    latest = form.agg(F.max("last_gameweek")).scalar()
    eligible = managers.join(form.where(F.col("last_gameweek") == latest), "manager_id")
    totals = squad_totals(matched).withColumn("_matched", F.lit(True)).hint("shuffle_hash")
    base = materialize(
        eligible.join(totals, "manager_id", "left").select(
            "manager_id",
            "league_id",
            F.col("league_name").alias("league"),
            team_label("team_name").alias("team_name"),
            manager_label("first_name", "last_name").alias("manager"),
            F.col("gw_points").alias("gw"),
            F.col("overall_points").alias("pts"),
            "mp",
            "gs",
            "a",
            "cs",
            "best_gw",
            "worst_gw",
            "avg_gw",
            F.coalesce(F.col("_matched"), F.lit(False)).alias("_matched"),
        )
    )
    # Rank over every eligible manager, then drop those without matched picks:
    # the rank keeps its holes.
    ranked = competition_rank(base, "pts", "pos").where(F.col("_matched"))
    return ranked.select(
        "manager_id",
        "league_id",
        "pos",
        "league",
        "team_name",
        "manager",
        "gw",
        "pts",
        "mp",
        "gs",
        "a",
        "cs",
        "best_gw",
        "worst_gw",
        "avg_gw",
    )


def with_points_gap(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Add ``dif`` over pts descending, gw ascending, manager_id ascending."""
    return points_gap(rows, "pts", GAP_TIE_ORDER, "dif", partition_by)


def standings_columns(df: DataFrame, with_league_id: bool = False) -> DataFrame:
    cols = list(STANDINGS_COLUMNS)
    if with_league_id:
        cols.insert(1, "league_id")
    return df.select(*cols)
