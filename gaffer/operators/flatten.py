"""Flatten current documents into the typed tables.

Inputs are current documents (:func:`gaffer.sources.documents.current_documents`)
with the parsed body in ``doc``. Numbers that are missing or null become 0,
text becomes '' and flags false, except where a key field is missing, which
drops the element instead. Text is kept exactly as sent. ``keep`` names further
columns of the documents to hand on with their rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaffer.functions import flag, num, opt_num, parse_instant, text


def _only_registered(entry_docs: DataFrame, members: DataFrame) -> DataFrame:
    registered = members.select("manager_id").where(F.col("manager_id").isNotNull())
    return entry_docs.join(registered, "manager_id", "left_semi")


def flatten_managers(
    entry_docs: DataFrame, members: DataFrame, leagues: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """One profile per registered manager with a current entry document.

    The league is the first element of ``league_set`` (0 when empty or
    missing) and its name comes from the registry, '' when unregistered.

    Joins on the profiles are shuffled. What is unpacked from documents looks
    far smaller to the optimizer than it is, so it would send all squads to
    every executor instead.
    """
    e = F.col("doc")
    profiles = _only_registered(entry_docs, members).select(
        F.col("manager_id"),
        text(e, "$.entry.name").alias("team_name"),
        text(e, "$.entry.player_first_name").alias("first_name"),
        text(e, "$.entry.player_last_name").alias("last_name"),
        num(e, "$.entry.overall_points").alias("overall_points"),
        num(e, "$.entry.event_points").alias("gw_points"),
        num(e, "$.entry.league_set[0]").alias("league_id"),
        num(e, "$.entry.transactions_event").alias("transactions_event"),
        num(e, "$.entry.transactions_total").alias("transactions_total"),
        *keep,
    )
    names = leagues.select(F.col("league_id").alias("_league"), F.col("league_name").alias("_league_name"))
    # Managers without a league get a null key, which matches nothing and meets in no single task.
    named = profiles.join(names, F.when(F.col("league_id") != 0, F.col("league_id")) == F.col("_league"), "left")
    table = named.select(
        "manager_id",
        F.coalesce(F.col("_league_name"), F.lit("")).alias("league_name"),
        "team_name",
        "first_name",
        "last_name",
        "overall_points",
        "gw_points",
        "league_id",
        "transactions_event",
        "transactions_total",
        *keep,
    )
    return table.hint("shuffle_hash")


def flatten_history(entry_docs: DataFrame, members: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per history element of each registered manager's current entry document.

    The element's own ``entry`` and ``event`` give manager and gameweek;
    elements missing either are dropped.
    """
    rows = _only_registered(entry_docs, members).select(
        F.explode(F.try_variant_get(F.col("doc"), "$.history", "array<variant>")).alias("h"), *keep
    )
    h = F.col("h")
    out = rows.select(
        num(h, "$.id").alias("history_id"),
        num(h, "$.points").alias("points"),
        num(h, "$.total_points").alias("total_points"),
        num(h, "$.event_transfers").alias("event_transfers"),
        num(h, "$.points_on_bench").alias("points_on_bench"),
        opt_num(h, "$.entry").alias("manager_id"),
        opt_num(h, "$.event", "int").alias("gameweek"),
        *keep,
    )
    return out.where(F.col("manager_id").isNotNull() & F.col("gameweek").isNotNull())


def flatten_leagues(league_docs: DataFrame) -> DataFrame:
    """League settings of every current league document, keyed by the requested league id."""
    g = F.col("doc")
    return league_docs.select(
        F.col("league_id"),
        num(g, "$.league.admin_entry").alias("admin_entry"),
        flag(g, "$.league.closed").alias("closed"),
        parse_instant(F.try_variant_get(g, "$.league.draft_dt", "string")).alias("draft_dt"),
        num(g, "$.league.draft_pick_time_limit").alias("draft_pick_time_limit"),
        text(g, "$.league.draft_status").alias("draft_status"),
        text(g, "$.league.draft_tz_show").alias("draft_tz_show"),
        num(g, "$.league.ko_rounds").alias("ko_rounds"),
        flag(g, "$.league.make_code_public").alias("make_code_public"),
        num(g, "$.league.max_entries").alias("max_entries"),
        num(g, "$.league.min_entries").alias("min_entries"),
        text(g, "$.league.name").alias("league_name"),
        text(g, "$.league.scoring").alias("scoring"),
        num(g, "$.league.start_event").cast("int").alias("start_event"),
        num(g, "$.league.stop_event").cast("int").alias("stop_event"),
        text(g, "$.league.trades").alias("trades"),
        text(g, "$.league.transaction_mode").alias("transaction_mode"),
    )


def flatten_members(league_docs: DataFrame) -> DataFrame:
    """Membership rows from each current league document, tagged with the requested league."""
    rows = league_docs.select(
        F.col("league_id"),
        F.explode(F.try_variant_get(F.col("doc"), "$.league_entries", "array<variant>")).alias("m"),
    )
    m = F.col("m")
    out = rows.select(
        opt_num(m, "$.entry_id").alias("manager_id"),
        text(m, "$.entry_name").alias("team_name"),
        num(m, "$.id").alias("member_id"),
        parse_instant(F.try_variant_get(m, "$.joined_time", "string")).alias("joined_time"),
        text(m, "$.player_first_name").alias("first_name"),
        text(m, "$.player_last_name").alias("last_name"),
        text(m, "$.short_name").alias("short_name"),
        num(m, "$.waiver_pick").alias("waiver_pick"),
        F.col("league_id"),
    )
    return out.where(F.col("manager_id").isNotNull())


def league_member_ids(league_docs: DataFrame) -> DataFrame:
    """Distinct (league_id, manager_id) pairs listed in current league documents."""
    rows = league_docs.select(
        F.col("league_id"),
        F.explode(F.try_variant_get(F.col("doc"), "$.league_entries", "array<variant>")).alias("m"),
    )
    ids = rows.select("league_id", opt_num(F.col("m"), "$.entry_id").alias("manager_id"))
    return ids.where(F.col("manager_id").isNotNull()).distinct()


def flatten_picks(pick_docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per named player in each current squad document, with the request keys."""
    rows = pick_docs.select(
        F.col("manager_id"),
        F.col("gameweek"),
        F.explode(F.try_variant_get(F.col("doc"), "$.picks", "array<struct<element: bigint, position: bigint>>")).alias("p"),
        *keep,
    )
    out = rows.select(
        F.col("p.element").alias("player_id"),
        "manager_id",
        "gameweek",
        F.coalesce("p.position", F.lit(0).cast("bigint")).alias("pick_position"),
        *keep,
    )
    return out.where(F.col("player_id").isNotNull())


STAT_MEASURES = [
    "minutes",
    "goals_scored",
    "assists",
    "clean_sheets",
    "goals_conceded",
    "own_goals",
    "penalties_saved",
    "penalties_missed",
    "yellow_cards",
    "red_cards",
    "saves",
    "bonus",
    "bps",
]
STAT_TEXTS = ["influence", "creativity", "threat", "ict_index"]


def flatten_player_stats(live_docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per player of each gameweek's current live document, 18 measures."""
    rows = live_docs.select(
        F.col("gameweek"),
        F.explode(F.try_variant_get(F.col("doc"), "$.elements", "array<variant>")).alias("e"),
        *keep,
    )
    e = F.col("e")
    out = rows.select(
        opt_num(e, "$.id").alias("player_id"),
        "gameweek",
        *[num(e, f"$.stats.{m}").alias(m) for m in STAT_MEASURES],
        *[text(e, f"$.stats.{t}").alias(t) for t in STAT_TEXTS],
        num(e, "$.stats.total_points").alias("total_points"),
        *keep,
    )
    return out.where(F.col("player_id").isNotNull())


def flatten_fixtures(fixture_docs: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per fixture with a non-null id, keeping its 0-based array position as ``slot``.

    ``fixture_docs`` are valid fixtures documents, once per doc_id. With
    ``keep_empty`` a document without usable fixtures still yields one row
    with null fixture columns, so that it can replace an older document.
    """
    exploder = F.posexplode_outer if keep_empty else F.posexplode
    rows = fixture_docs.select(
        "doc_id",
        "fetched_at",
        F.col("gameweek").alias("requested_gameweek"),
        exploder(F.try_variant_get(F.col("doc"), "$", "array<variant>")).alias("slot", "f"),
    )
    f = F.col("f")
    out = rows.select(
        "doc_id",
        "fetched_at",
        "requested_gameweek",
        opt_num(f, "$.id").alias("fixture_id"),
        opt_num(f, "$.event", "int").alias("gameweek"),
        F.col("slot").cast("int").alias("slot"),
        flag(f, "$.started").alias("started"),
        flag(f, "$.finished").alias("finished"),
    )
    if keep_empty:
        return out
    return out.where(F.col("fixture_id").isNotNull())
