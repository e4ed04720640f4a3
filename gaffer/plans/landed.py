"""One refresh's view of the data: landed documents plus the stored tables.

:class:`Landed` wires the operators together lazily. Every property is a
DataFrame over the input scans; nothing is collected except the two
booleans that pick the history sync mode.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaffer.operators.clock import SeasonClock, fixture_elements, fixture_summaries
from gaffer.operators.flatten import (
    flatten_fixtures,
    flatten_history,
    flatten_leagues,
    flatten_managers,
    flatten_members,
    flatten_picks,
    flatten_player_stats,
)
from gaffer.operators.history import sync_history
from gaffer.operators.standings import (
    pick_stats,
    ranked_rows,
    standings_columns,
    with_points_gap,
)
from gaffer.session import materialize, saved
from gaffer.sources.documents import (
    current_documents,
    current_documents_at_two,
    parse_documents,
    valid_documents,
)
from gaffer.sources.tables import Inputs

# Kinds that a refresh reads several times.
REFRESH_KINDS = ("entry", "picks", "live")


class Landed:
    """Documents landed up to an optional instant, with the registry and stored history.

    ``as_of`` restricts the documents to those fetched at or before it; it
    may be a datetime or a Column (for example a scalar subquery).
    ``raw``, ``members``, ``leagues`` and ``stored_history`` override the
    tables of ``inputs``, which lets streaming batches and refresh jobs reuse
    the same plan over other data.
    """

    def __init__(
        self,
        inputs: Inputs | None = None,
        as_of: datetime | Column | None = None,
        *,
        raw: DataFrame | None = None,
        members: DataFrame | None = None,
        leagues: DataFrame | None = None,
        stored_history: DataFrame | None = None,
    ):
        def pick(given: DataFrame | None, name: str) -> DataFrame:
            if given is not None:
                return given
            if inputs is None:
                raise ValueError(f"no {name} table given")
            return inputs.table(name)

        raw = pick(raw, "raw_docs")
        if as_of is not None:
            bound = as_of if isinstance(as_of, Column) else F.lit(as_of)
            raw = raw.where(F.col("fetched_at") <= bound)
        self.raw = raw
        self.members = pick(members, "members")
        self.leagues = pick(leagues, "leagues")
        self.stored_history = pick(stored_history, "manager_history")
        self.parsed = parse_documents(self.raw)
        self._written: DataFrame | None = None
        self._summaries: DataFrame | None = None

    # documents -------------------------------------------------------------
    def current(self, kind: str) -> DataFrame:
        if self._written is not None and kind in REFRESH_KINDS:
            return self._written.where(F.col("kind") == kind)
        return current_documents(self.parsed, (kind,))

    def write_current(self) -> Landed:
        """Write the current documents once; each later use reads them back instead of parsing all landed ones."""
        self._written = saved(current_documents(self.parsed, REFRESH_KINDS), "current")
        return self

    def at_two(self, one: datetime | Column, other: datetime | Column) -> tuple[Landed, Landed]:
        """The views at two instants, for which all documents are parsed once."""
        instants = [t if isinstance(t, Column) else F.lit(t) for t in (one, other)]
        # The instants may be subqueries over all documents, which every use would run again.
        micros = self.raw.sparkSession.range(1).select(*[F.unix_micros(t.cast("timestamp")) for t in instants]).first()
        known = [F.timestamp_micros(F.lit(m).cast("bigint")) for m in micros]
        documents = current_documents_at_two(self.parsed, REFRESH_KINDS, *known)
        summaries = materialize(fixture_summaries(fixture_elements(self.parsed)))
        views = []
        for instant, current in zip(known, documents):
            view = Landed(
                raw=self.raw, members=self.members, leagues=self.leagues, stored_history=self.stored_history, as_of=instant
            )
            view._written = current
            view._summaries = summaries.where(F.col("fetched_at") <= instant)
            views.append(view)
        return views[0], views[1]

    @cached_property
    def clock(self) -> SeasonClock:
        return SeasonClock(self.parsed, self._summaries)

    def gap_horizon(self) -> int:
        """Gap horizon of the latest snapshot, 0 without snapshots."""
        return int(self.clock.latest_value("gap_horizon", 0))

    def load_horizon(self) -> int:
        """Load horizon of the latest snapshot, 0 without snapshots."""
        return int(self.clock.latest_value("load_horizon", 0))

    # flat tables -----------------------------------------------------------
    @property
    def managers(self) -> DataFrame:
        return flatten_managers(self.current("entry"), self.members, self.leagues)

    @property
    def fetched_history(self) -> DataFrame:
        return flatten_history(self.current("entry"), self.members)

    @property
    def picks(self) -> DataFrame:
        return flatten_picks(self.current("picks"))

    @property
    def player_stats(self) -> DataFrame:
        return flatten_player_stats(self.current("live"))

    @property
    def league_rows(self) -> DataFrame:
        return flatten_leagues(self.current("league"))

    @property
    def member_rows(self) -> DataFrame:
        return flatten_members(self.current("league"))

    @property
    def fixtures(self) -> DataFrame:
        docs = valid_documents(self.parsed, "fixtures")
        return flatten_fixtures(docs).drop("requested_gameweek")

    # history -----------------------------------------------------------------
    def full_mode(self, full: bool = False) -> bool:
        """Full sync when asked, when nothing is stored, or while play is in progress."""
        if full:
            return True
        if self.stored_history.isEmpty():
            return True
        return bool(self.clock.latest_value("in_progress", False))

    def history(self, full: bool = False) -> DataFrame:
        """Stored history upserted with fetched history (see :func:`sync_history`)."""
        return sync_history(
            self.stored_history, self.fetched_history, self.members, self.gap_horizon(), self.full_mode(full)
        )

    # standings ---------------------------------------------------------------
    def standings_rows(self, full: bool = False) -> DataFrame:
        """Ranked rows with league_id, before the points gap."""
        matched = pick_stats(self.picks, self.player_stats)
        return ranked_rows(self.managers, self.history(full), matched)

    def combined_standings(self, full: bool = False) -> DataFrame:
        """Standings across every league with the global points gap."""
        return standings_columns(with_points_gap(self.standings_rows(full)))
