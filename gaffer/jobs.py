"""Ready-to-run jobs over one data folder.

Every function takes a SparkSession and the folder holding the input tables
(``raw_docs``, ``leagues``, ``members``, ``manager_history``,
``id_requests``, each ``<name>.parquet``) and returns a DataFrame. Jobs that
write (exports, refreshes, onboarding, streams) write under a fresh folder
below the session's shared checkpoint folder and return what they wrote as
read back. Parameters have defaults so that each job runs as is.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaffer.operators import history as hist
from gaffer.operators import archive, forecast, insights, registry, views
from gaffer.operators import standings as st
from gaffer.operators import clock as season
from gaffer.operators import flatten
from gaffer.plans import refresh, standings
from gaffer.plans.landed import Landed
from gaffer.session import new_run_folder
from gaffer.sources import documents as docs
from gaffer.sources.export import export_csv, read_export
from gaffer.sources.store import TableStore
from gaffer.sources.tables import HISTORY_COLUMNS, REFRESH_INPUTS, Inputs


def _landed(spark: SparkSession, data_dir: str, as_of: datetime | Column | None = None) -> Landed:
    return Landed(Inputs(spark, data_dir), as_of)


def _written(spark: SparkSession, purpose: str, tables: dict[str, DataFrame]) -> TableStore:
    """A fresh store that holds ``tables`` as one committed version."""
    store = TableStore(spark, new_run_folder(spark, purpose))
    store.write_tables(tables, refresh.run_label())
    return store


# documents -------------------------------------------------------------------
def quarantine_bad_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write unusable landed documents, with the reason, to a quarantine table and return it."""
    store = _written(spark, "quarantine", {"quarantine": docs.quarantine(Inputs(spark, data_dir).raw_docs)})
    return store.read("quarantine")


def successful_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed fetches that returned status 200, once per document."""
    return docs.successful_responses(Inputs(spark, data_dir).raw_docs)


def current_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest valid document per key, with the number of fetches of the key."""
    return docs.current_document_index(_landed(spark, data_dir).parsed)


def compact_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landed documents that changed something to an archive table and return it."""
    store = _written(spark, "archive", {"raw_docs": archive.changed_documents(Inputs(spark, data_dir).raw_docs)})
    return store.read("raw_docs")


def table_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and emptiness of each input table."""
    inputs = Inputs(spark, data_dir)
    parts = [
        inputs.table(name).agg(F.count("*").alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", (F.col("n_rows") == 0).alias("is_empty")
        )
        for name in REFRESH_INPUTS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# flat tables -----------------------------------------------------------------
def flatten_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Managers table: one profile per registered manager, with league and league name."""
    return _landed(spark, data_dir).managers


def flatten_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gameweek history of registered managers from their current entry documents."""
    return _landed(spark, data_dir).fetched_history


def flatten_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """League settings of every league with a current league document."""
    return _landed(spark, data_dir).league_rows


def flatten_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Membership rows of every current league document."""
    return _landed(spark, data_dir).member_rows


def flatten_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per fixture of every valid fixtures document, with its array position."""
    return _landed(spark, data_dir).fixtures


def flatten_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per pick of every current squad document."""
    return _landed(spark, data_dir).picks


def flatten_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per player and gameweek from current live documents, 18 measures."""
    return _landed(spark, data_dir).player_stats


def league_member_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """(league_id, manager_id) pairs listed in current league documents."""
    return flatten.league_member_ids(_landed(spark, data_dir).current("league"))


# season clock ----------------------------------------------------------------
def current_gameweek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fixtures snapshot: completed and current gameweek, and whether play started."""
    return _landed(spark, data_dir).clock.clock


def fixture_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The polls at which each fixture was first seen, started and finished."""
    return season.fixture_state_changes(_landed(spark, data_dir).fixtures)


def gameweek_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot: the current gameweek's fixtures by state and the in-progress flag."""
    return _landed(spark, data_dir).clock.progress


def refresh_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot: load and gap horizons."""
    return _landed(spark, data_dir).clock.horizons


def refresh_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot: whether a refresh is due (start-up, or after a poll that saw play)."""
    return season.refresh_due(_landed(spark, data_dir).clock.progress)


def pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixtures documents still to fetch: never-held gameweeks plus the current one."""
    landed = _landed(spark, data_dir)
    return season.pending_fixture_requests(landed.parsed, landed.clock.clock)


def refresh_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document one refresh requests, up to the load horizon."""
    landed = _landed(spark, data_dir)
    return registry.refresh_requests(landed.members, landed.load_horizon())


# history ---------------------------------------------------------------------
def latest_gameweek(spark: SparkSession, data_dir: str) -> DataFrame:
    """The greatest gameweek in stored history."""
    return hist.latest_gameweek(Inputs(spark, data_dir).manager_history)


def managers_with_gaps(
    spark: SparkSession, data_dir: str, horizon: int | None = None, include_unloaded: bool = False
) -> DataFrame:
    """Managers with fewer stored history rows than the horizon (default: latest gap horizon)."""
    landed = _landed(spark, data_dir)
    h = landed.gap_horizon() if horizon is None else horizon
    return hist.managers_with_gaps(landed.stored_history, h, landed.members if include_unloaded else None)


def missing_gameweeks(spark: SparkSession, data_dir: str, horizon: int | None = None) -> DataFrame:
    """(manager, gameweek) pairs up to the horizon with no stored history row."""
    landed = _landed(spark, data_dir)
    h = landed.gap_horizon() if horizon is None else horizon
    return hist.missing_gameweeks(landed.stored_history, landed.members, h)


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched history rows that fill registered managers' stored gaps."""
    landed = _landed(spark, data_dir)
    missing = hist.missing_gameweeks(landed.stored_history, landed.members, landed.gap_horizon())
    return hist.backfill_history(landed.fetched_history, missing)


def sync_history(
    spark: SparkSession, data_dir: str, full: bool = False, store: TableStore | None = None, label: str | None = None
) -> DataFrame:
    """Write stored history upserted with fetched history (gap fill, or full reload) as a new version.

    A run repeated with the same ``store`` and ``label`` keeps the version
    that is there.
    """
    store = store or TableStore(spark, new_run_folder(spark, "history"))
    history = _landed(spark, data_dir).history(full).select(*HISTORY_COLUMNS)
    store.write_tables({"manager_history": history}, label or refresh.run_label())
    return store.read("manager_history")


def sync_history_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored history upserted with all fetched history."""
    return _landed(spark, data_dir).history(True)


def history_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored against fetched history per manager and gameweek: corrections, copies, gaps."""
    landed = _landed(spark, data_dir)
    return hist.history_reconciliation(landed.stored_history, landed.fetched_history)


# registry --------------------------------------------------------------------
def parse_manager_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed-in manager ids parsed strictly."""
    return registry.parse_manager_ids(Inputs(spark, data_dir).id_requests)


def registered_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct managers of the registry."""
    return hist.registered_managers(Inputs(spark, data_dir).members)


def manager_registered(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each valid typed-in id, whether the registry holds it."""
    inputs = Inputs(spark, data_dir)
    return registry.manager_registered(registry.requested_ids(inputs.id_requests), inputs.members)


def league_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every league id seen: registered flag and distinct member count."""
    inputs = Inputs(spark, data_dir)
    return registry.league_summary(inputs.raw_docs, inputs.leagues, inputs.members)


def resolve_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per looked-up manager: validity of the newest lookup and its league."""
    return registry.resolve_league(_landed(spark, data_dir).parsed)


def register_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admit unseen leagues with all their members; returns the new memberships with the league name."""
    landed = _landed(spark, data_dir)
    store = TableStore(spark, new_run_folder(spark, "registry"))
    paths, _, added = refresh.admit_leagues(
        store, landed.current("league"), landed.leagues, landed.members, refresh.run_label()
    )
    if paths:
        store.commit(paths)
    return added


def registry_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Managers who joined, left or kept each registered league, by its current document."""
    landed = _landed(spark, data_dir)
    return registry.registry_reconciliation(landed.current("league"), landed.leagues, landed.members)


def manager_profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered managers whose team or player names changed since they were first looked up."""
    inputs = Inputs(spark, data_dir)
    return archive.profile_changes(inputs.entry_documents, inputs.members)


def free_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players that no manager of a league holds, ranked by season points."""
    landed = _landed(spark, data_dir)
    return insights.free_agents(landed.picks, landed.player_stats, landed.members, landed.member_rows)


def onboard_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Onboard typed-in managers into a fresh store seeded from the folder's tables."""
    store = TableStore(spark, new_run_folder(spark, "onboard"))
    return refresh.onboard_managers(spark, Inputs(spark, data_dir), store)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild managers, picks, statistics and history into a fresh store; row counts."""
    store = TableStore(spark, new_run_folder(spark, "refresh"))
    return refresh.full_refresh(spark, Inputs(spark, data_dir), store)


# standings -------------------------------------------------------------------
def current_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Managers with a history row at the latest gameweek, the only ones ranked."""
    landed = _landed(spark, data_dir)
    return st.current_managers(landed.managers, landed.history())


def pick_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pick with its player's statistics that gameweek."""
    landed = _landed(spark, data_dir)
    return st.pick_stats(landed.picks, landed.player_stats)


def picked_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics rows of players someone picked."""
    landed = _landed(spark, data_dir)
    return st.picked_player_stats(landed.player_stats, landed.picks)


def squad_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season sums of minutes, goals, assists and clean sheets per manager."""
    landed = _landed(spark, data_dir)
    return st.squad_totals(st.pick_stats(landed.picks, landed.player_stats))


def gameweek_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best, worst and exact mean gameweek points per manager."""
    return st.gameweek_form(_landed(spark, data_dir).history())


def rank_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Competition rank of the eligible managers by overall points."""
    landed = _landed(spark, data_dir)
    ranked = st.rank_managers(st.current_managers(landed.managers, landed.history()))
    return ranked.select("manager_id", F.col("overall_points").alias("pts"), "pos")


def points_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points gap of each eligible manager to the row above."""
    landed = _landed(spark, data_dir)
    rows = st.current_managers(landed.managers, landed.history()).select(
        "manager_id", F.col("overall_points").alias("pts"), F.col("gw_points").alias("gw")
    )
    return st.with_points_gap(rows).select("manager_id", "pts", "gw", "dif")


def display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-cased team and manager labels per manager."""
    return st.display_labels(_landed(spark, data_dir).managers)


def combined_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked standings of registered managers across all leagues."""
    return standings.combined_standings(_landed(spark, data_dir))


def league_standings(spark: SparkSession, data_dir: str, league_ids: list[int] | None = None) -> DataFrame:
    """Standings of chosen leagues (default: every registered league)."""
    landed = _landed(spark, data_dir)
    chosen = landed.leagues.select("league_id") if league_ids is None else league_ids
    return standings.league_standings(landed, chosen)


def all_league_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every league's own table: global rank, gap within the league."""
    return standings.all_league_tables(_landed(spark, data_dir))


def standings_as_of(spark: SparkSession, data_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Combined standings from documents fetched by ``as_of`` (default: mid-way through the fetches)."""
    landed = _landed(spark, data_dir)
    t = standings.midpoint_of_fetches(landed.raw) if as_of is None else as_of
    return standings.standings_as_of(landed, t)


def rank_movement(
    spark: SparkSession, data_dir: str, before: datetime | None = None, after: datetime | None = None
) -> DataFrame:
    """Position change between two instants (default: mid-way, and the last fetch)."""
    landed = _landed(spark, data_dir)
    t1 = standings.midpoint_of_fetches(landed.raw) if before is None else before
    t2 = landed.raw.agg(F.max("fetched_at")).scalar() if after is None else after
    return standings.rank_movement(*[view.combined_standings() for view in landed.at_two(t1, t2)])


def search_standings(spark: SparkSession, data_dir: str, text: str = "a") -> DataFrame:
    """Combined standings rows matching every word of a search text."""
    return views.search_table(combined_standings(spark, data_dir), text)


def sort_standings(
    spark: SparkSession, data_dir: str, column: str = "pts", ascending: bool | None = None
) -> DataFrame:
    """Combined standings numbered in a chosen column's order."""
    return views.sort_table(combined_standings(spark, data_dir), column, ascending)


def sort_standings_by_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined standings numbered by league name, as the page first shows them."""
    return views.sort_table(combined_standings(spark, data_dir), "league")


def display_rank(spark: SparkSession, data_dir: str, text: str = "a") -> DataFrame:
    """Searched standings renumbered 1..n in the page's initial order (by league)."""
    found = views.search_table(combined_standings(spark, data_dir), text)
    numbered = views.display_rank(found, views.sort_order("league"))
    return numbered.select("manager_id", "pos", "league", "pts", "display_rank")


def page_standings(
    spark: SparkSession, data_dir: str, column: str = "pts", ascending: bool | None = None, page: int = 1, size: int = 10
) -> DataFrame:
    """One page of standings in a chosen column's order."""
    table = combined_standings(spark, data_dir)
    return views.page_rows(table, views.sort_order(column, ascending), page, size)


def standings_page(
    spark: SparkSession,
    data_dir: str,
    request_id: int | None = None,
    search: str | None = None,
    page: int = 1,
    size: int = 10,
) -> DataFrame:
    """The page served for a form request (default: the earliest request)."""
    inputs = Inputs(spark, data_dir)
    landed = Landed(inputs)
    rid = inputs.id_requests.agg(F.min("request_id")).scalar() if request_id is None else request_id
    out = standings.standings_page(landed, inputs.id_requests, rid, search, page, size)
    return out.drop("league_id")


def export_standings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write combined standings as CSV under a fresh folder and return the lines read back."""
    folder = new_run_folder(spark, "export")
    export_csv(combined_standings(spark, data_dir), folder)
    return read_export(spark, folder)


def league_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of leagues linked by managers who play in several."""
    landed = _landed(spark, data_dir)
    return registry.league_groups(landed.members, landed.member_rows, landed.current("entry"))


# analytics -------------------------------------------------------------------
def player_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squads, leagues and starting squads holding each player per gameweek."""
    landed = _landed(spark, data_dir)
    return insights.player_ownership(landed.picks, landed.managers)


def approx_player_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct managers who picked each player over the season."""
    return insights.approx_player_reach(_landed(spark, data_dir).picks)


def approx_points_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of gameweek points."""
    return insights.approx_points_quantiles(_landed(spark, data_dir).fetched_history)


def top_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty players with most fantasy points."""
    return insights.top_players(_landed(spark, data_dir).player_stats)


def rank_by_gameweek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative points and overall rank after every gameweek."""
    return insights.rank_by_gameweek(_landed(spark, data_dir).fetched_history)


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-gameweek rolling mean of each manager's points."""
    return insights.rolling_form(_landed(spark, data_dir).fetched_history)


def league_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Managers, mean and best points per league and gameweek."""
    landed = _landed(spark, data_dir)
    return insights.league_strength(landed.fetched_history, landed.managers)


def squad_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players in and out per manager between consecutive gameweeks."""
    return insights.squad_changes(_landed(spark, data_dir).picks)


def all_play_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each manager would stand had they met every rival of their league in every gameweek."""
    landed = _landed(spark, data_dir)
    return insights.all_play_table(landed.fetched_history, landed.managers)


def title_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each manager's chance of finishing the season first in their league, and expected final points."""
    landed = _landed(spark, data_dir)
    return forecast.title_odds(landed.managers, landed.fetched_history)


def ownership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spell of a player in a squad, what it scored and who held the player before."""
    landed = _landed(spark, data_dir)
    return insights.ownership_spells(landed.picks, landed.managers, landed.player_stats)


def player_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's forecast and actual points in every gameweek, from earlier gameweeks only."""
    return forecast.player_forecast(_landed(spark, data_dir).player_stats)


def landing_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing delay per document kind and hour of fetch."""
    return insights.landing_freshness(insights.landing_delays(Inputs(spark, data_dir).raw_docs))


def distinct_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows once per document."""
    return docs.one_per_document(Inputs(spark, data_dir).raw_docs)
