"""The combined standings as they stood at many refreshes, worked out in one plan.

A refresh sees the documents that had landed by its instant. Each document
therefore is in force from the first refresh after its landing until the first
one that sees a newer document of the same key. Everything that a document
contributes is computed once for that stretch of refreshes, not once for each
of them: a manager's form from one entry document, and the totals of a squad
from each version of the gameweek's statistics. Squad totals are kept as
changes from one refresh to the next and added up along the refreshes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaffer.functions import manager_label, rounded_mean, team_label
from gaffer.operators.flatten import flatten_history, flatten_managers, flatten_picks, flatten_player_stats
from gaffer.operators.ordering import competition_rank
from gaffer.operators.standings import standings_columns, with_points_gap
from gaffer.session import saved
from gaffer.sources.documents import KEY_COLUMNS, key_columns, parse_documents

TOTALS = {"mp": "minutes", "gs": "goals_scored", "a": "assists", "cs": "clean_sheets"}
STRETCH = ["since", "until"]


def number_refreshes(instants: DataFrame) -> DataFrame:
    """``refresh, refreshed_at``: the distinct instants numbered from 1. There is one for each poll at most."""
    distinct = instants.select(F.col(instants.columns[0]).alias("refreshed_at")).dropna().distinct()
    return distinct.select(F.row_number().over(Window.orderBy("refreshed_at")).alias("refresh"), "refreshed_at")


def _seen_from(landed: DataFrame, refreshes: DataFrame) -> DataFrame:
    """Add ``since``, the first refresh at or after ``landed_at``; rows that no refresh sees are dropped.

    The refreshes are looked up by the hour, each hour listing its own and the
    first one after it. That table has one row for each hour of the season.
    """
    numbered = refreshes.withColumn("hour", F.date_trunc("hour", "refreshed_at"))
    span = numbered.agg(F.min("hour").alias("a"), F.max("hour").alias("b")).where("a is not null")
    hours = span.select(F.explode(F.sequence("a", "b", F.expr("interval 1 hour"))).alias("hour"))
    own = numbered.groupBy("hour").agg(F.sort_array(F.collect_list(F.struct("refreshed_at", "refresh"))).alias("own"))
    after = Window.orderBy("hour").rowsBetween(1, Window.unboundedFollowing)
    listed = hours.join(own, "hour", "left").select("hour", "own", F.min(F.col("own")[0]["refresh"]).over(after).alias("next"))
    first_hour = refreshes.agg(F.date_trunc("hour", F.min("refreshed_at"))).scalar()
    hour = F.greatest(F.date_trunc("hour", "landed_at"), first_hour)
    found = landed.withColumn("hour", hour).join(F.broadcast(listed), "hour")
    in_hour = F.filter("own", lambda r: r["refreshed_at"] >= F.col("landed_at"))
    since = F.coalesce(F.get(in_hour, F.lit(0))["refresh"], F.col("next"))
    return found.withColumn("since", since).where("since is not null").drop("hour", "own", "next")


def documents_in_force(raw: DataFrame, refreshes: DataFrame) -> DataFrame:
    """Valid documents with the refreshes ``since`` to ``until`` (left out) at which they are their key's current one.

    Documents that first count at the same refresh are reduced to the newest
    before the shuffle, so that a key has one row for each refresh at most.
    """
    docs = parse_documents(raw).where("valid")
    keyed = _seen_from(docs.select(*key_columns(), "doc_id", "fetched_at", "landed_at", "doc"), refreshes)
    mark = F.struct("fetched_at", "doc_id")
    newest = keyed.groupBy(*KEY_COLUMNS, "since").agg(F.max(mark).alias("mark"), F.max_by("doc", mark).alias("doc"))
    order = Window.partitionBy(*KEY_COLUMNS).orderBy("since")
    before = F.max("mark").over(order.rowsBetween(Window.unboundedPreceding, -1))
    newer = newest.withColumn("before", before).where("before is null or mark > before")
    return newer.select(*KEY_COLUMNS, "doc", "since", F.lead("since").over(order).alias("until"))


def _form(entries: DataFrame, members: DataFrame, stored: DataFrame) -> DataFrame:
    """Each entry document's history over the stored one: points per gameweek summed up for its stretch."""
    kept = ["manager_id", "since"]
    rows = flatten_history(entries.withColumn("owner", F.col("manager_id")), members, ["owner", "since"])
    fetched = rows.where("owner = manager_id").select(*kept, "gameweek", "points")
    covered = entries.select(*kept).join(stored.select("manager_id", "gameweek", "points").hint("merge"), "manager_id")
    stands = covered.join(fetched.select(*kept, "gameweek").hint("merge"), [*kept, "gameweek"], "left_anti")
    return fetched.unionByName(stands).groupBy(*kept).agg(
        F.max("points").alias("best_gw"),
        F.min("points").alias("worst_gw"),
        rounded_mean(F.sum("points"), F.count("*")).alias("avg_gw"),
        F.max("gameweek").alias("last_gameweek"),
    )


def _total_changes(squads: DataFrame, live: DataFrame) -> DataFrame:
    """Changes of each manager's squad totals and matched picks, by the refresh that first shows them."""
    picks = flatten_picks(squads, STRETCH).drop("pick_position")
    stats = flatten_player_stats(live, STRETCH).select(
        "player_id", "gameweek", *TOTALS.values(), F.col("since").alias("from"), F.col("until").alias("to")
    )
    # There are far more picks than statistics, so only the latter are held in memory, a part in each task.
    both = picks.join(stats.hint("shuffle_hash"), ["player_id", "gameweek"]).select(
        "manager_id",
        F.greatest("since", "from").alias("since"),
        F.least("until", "to").alias("until"),
        *[F.col(c).alias(n) for n, c in TOTALS.items()],
        F.lit(1).alias("matched"),
    )
    names = [*TOTALS, "matched"]
    ends = F.array(
        F.struct(F.col("since").alias("refresh"), F.lit(1).alias("sign")),
        F.struct(F.col("until").alias("refresh"), F.lit(-1).alias("sign")),
    )
    changes = both.where("until is null or since < until").select("manager_id", F.explode(ends).alias("end"), *names)
    return changes.where("end.refresh is not null").groupBy("manager_id", F.col("end.refresh").alias("refresh")).agg(
        *[F.sum(F.col(n) * F.col("end.sign")).alias(n) for n in names]
    )


def standings_at(
    raw: DataFrame, members: DataFrame, leagues: DataFrame, stored_history: DataFrame, instants: DataFrame
) -> DataFrame:
    """``refreshed_at`` and the combined standings of a refresh at each of ``instants`` (one timestamp column).

    Each refresh sees the rows of ``raw`` with ``landed_at`` up to its instant
    and syncs ``stored_history`` in full mode. One without ranked managers
    gives no rows. History elements that name another manager than their
    document's are left out.
    """
    refreshes = saved(number_refreshes(instants), "replay")
    wanted = raw.where(F.col("kind").isin("entry", "picks", "live"))
    docs = saved(documents_in_force(wanted, refreshes), "replay")
    entries = docs.where("kind = 'entry'")
    profiles = flatten_managers(entries, members, leagues, STRETCH)
    states = profiles.join(_form(entries, members, stored_history), ["manager_id", "since"])
    last = refreshes.agg(F.max("refresh")).scalar()
    shown = F.sequence("since", F.coalesce(F.col("until") - 1, last))
    base = states.select(
        F.explode(shown).alias("refresh"), "manager_id", "league_id", F.col("league_name").alias("league"),
        team_label("team_name").alias("team_name"), manager_label("first_name", "last_name").alias("manager"),
        F.col("gw_points").alias("gw"), F.col("overall_points").alias("pts"),
        "best_gw", "worst_gw", "avg_gw", "last_gameweek", F.lit(True).alias("shown"),
    )
    changes = _total_changes(docs.where("kind = 'picks'"), docs.where("kind = 'live'"))
    so_far = Window.partitionBy("manager_id").orderBy("refresh").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = base.join(changes, ["manager_id", "refresh"], "full_outer")
    totals = {n: F.coalesce(F.sum(n).over(so_far), F.lit(0)).cast("bigint") for n in (*TOTALS, "matched")}
    rows = saved(joined.withColumns(totals).where("shown"), "replay")

    stored_last = stored_history.agg(F.max("gameweek")).scalar()
    latest = rows.groupBy("refresh").agg(F.greatest(F.max("last_gameweek"), stored_last).alias("latest"))
    eligible = rows.join(latest, "refresh").where("last_gameweek = latest")
    ranked = competition_rank(eligible, "pts", "pos", ["refresh"]).where("matched > 0")
    gaps = with_points_gap(ranked, ["refresh"]).join(refreshes, "refresh")
    return gaps.select("refreshed_at", *standings_columns(gaps).columns)
