"""Gap detection, backfill and the upsert of stored gameweek history.

Stored history is append-only and dirty: repeated rows, corrected points,
missing gameweeks. Fetched history (flattened from current entry documents)
is authoritative for every (manager_id, gameweek) it covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaffer.functions import gameweek_spine
from gaffer.sources.tables import HISTORY_COLUMNS

HISTORY_KEY = ["manager_id", "gameweek"]


def registered_managers(members: DataFrame) -> DataFrame:
    """Distinct managers of the league registry."""
    return members.select("manager_id").where(F.col("manager_id").isNotNull()).distinct()


def latest_gameweek(history: DataFrame) -> DataFrame:
    """One row: the greatest stored gameweek, null when the table is empty."""
    return history.agg(F.max("gameweek").cast("int").alias("gameweek"))


def managers_with_gaps(
    history: DataFrame, horizon: Column | int, members: DataFrame | None = None
) -> DataFrame:
    """Managers with fewer stored rows than the horizon, copies counting.

    With ``members``, registered managers without any stored row are listed
    too, with n_rows 0.
    """
    h = F.lit(horizon) if isinstance(horizon, int) else horizon
    counts = history.groupBy("manager_id").agg(F.count("*").alias("n_rows"))
    out = counts
    if members is not None:
        unloaded = registered_managers(members).join(counts.select("manager_id"), "manager_id", "left_anti")
        out = counts.unionByName(unloaded.withColumn("n_rows", F.lit(0).cast("bigint")))
    return out.where(F.col("n_rows") < h)


def missing_gameweeks(history: DataFrame, members: DataFrame, horizon: Column | int) -> DataFrame:
    """(manager_id, gameweek) for every registered manager and gameweek 1..horizon without a stored row.

    The spine is generated per manager with ``explode``; the difference is
    an anti join, so nulls in stored rows never hide a gap.
    """
    h = F.lit(horizon) if isinstance(horizon, int) else horizon
    grid = registered_managers(members).select("manager_id", F.explode(gameweek_spine(h)).alias("gameweek"))
    stored = history.select(*HISTORY_KEY)
    return grid.join(stored, HISTORY_KEY, "left_anti")


def backfill_history(fetched: DataFrame, missing: DataFrame) -> DataFrame:
    """Fetched rows that fill a stored gap, matched by gameweek value."""
    return fetched.join(missing, HISTORY_KEY, "left_semi").select(*HISTORY_COLUMNS)


def upsert_history(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """All incoming rows plus every stored row whose key has no incoming row (copies kept)."""
    # Both sides grow with the managers, so neither may be broadcast.
    kept = stored.join(incoming.select(*HISTORY_KEY).hint("merge"), HISTORY_KEY, "left_anti")
    return incoming.select(*HISTORY_COLUMNS).unionByName(kept.select(*HISTORY_COLUMNS))


def sync_history(
    stored: DataFrame,
    fetched: DataFrame,
    members: DataFrame,
    gap_horizon: Column | int,
    full: bool,
) -> DataFrame:
    """Upsert stored history with fetched history.

    In full mode every fetched row comes in; otherwise only rows that fill
    a gap up to ``gap_horizon``. The caller decides the mode (full when asked,
    when the stored table is empty, or while play is in progress).
    """
    if full:
        incoming = fetched
    else:
        incoming = backfill_history(fetched, missing_gameweeks(stored, members, gap_horizon))
    return upsert_history(stored, incoming)


def history_reconciliation(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Key-by-key comparison of stored and fetched history points."""
    s = stored.groupBy(*HISTORY_KEY).agg(
        F.count("*").alias("n_stored"),
        F.min("points").alias("stored_min"),
        F.max("points").alias("stored_max"),
        F.count_if(F.col("points").isNull()).alias("_null_points"),
    )
    f = fetched.groupBy(*HISTORY_KEY).agg(F.max("points").alias("fetched_points"))
    j = s.join(f, HISTORY_KEY, "full_outer")
    agree = (
        (F.col("stored_min") == F.col("fetched_points"))
        & (F.col("stored_max") == F.col("fetched_points"))
        & (F.col("_null_points") == 0)
    )
    status = (
        F.when(F.col("n_stored").isNull(), F.lit("fetched_only"))
        .when(F.col("fetched_points").isNull(), F.lit("stored_only"))
        .when(agree, F.lit("match"))
        .otherwise(F.lit("changed"))
    )
    return j.select(
        "manager_id",
        "gameweek",
        F.coalesce(F.col("n_stored"), F.lit(0)).cast("bigint").alias("n_stored"),
        "stored_min",
        "stored_max",
        "fetched_points",
        status.alias("status"),
    )
