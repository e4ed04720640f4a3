"""The season clock: which gameweek the season has reached, per fixtures snapshot.

A snapshot is the distinct ``fetched_at`` of a valid fixtures document. At a
snapshot each requested gameweek is represented by its newest valid fixtures
document fetched at or before it. The lookup is an as-of join done without a
join: document rows and snapshot markers (one per snapshot and gameweek) are
unioned, and ``last(doc_id, ignorenulls)`` over a window partitioned by
gameweek and ordered by time hands every marker the document in force. The
work is linear in snapshots times gameweeks, and gameweeks are bounded by the
season length.

Per document only two small summaries are kept: its first unfinished fixture
and its fixture counts per gameweek. The clock then is a ``min``/``max``
aggregate over the documents in force at each snapshot.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaffer.functions import SEASON_GAMEWEEKS, request_path
from gaffer.operators.flatten import flatten_fixtures
from gaffer.operators.ordering import previous_value
from gaffer.session import materialize
from gaffer.sources.documents import valid_documents


def fixture_elements(parsed: DataFrame) -> DataFrame:
    """Fixtures of every valid fixtures document (once per doc_id), empty documents kept."""
    return flatten_fixtures(valid_documents(parsed, "fixtures"), keep_empty=True)


def fixture_summaries(elements: DataFrame) -> DataFrame:
    """One row per fixtures document: its key and time, first unfinished fixture,
    greatest gameweek present and fixture counts per gameweek.

    Everything the clock needs from a document fits in this row, so the
    table is bounded by the number of polls, not by the size of the season.
    A fixture without a gameweek sorts after all others.
    """
    present = F.col("fixture_id").isNotNull()
    unfinished = F.when(
        present & ~F.col("finished"),
        F.struct(F.col("gameweek").isNull().alias("no_gameweek"), "gameweek", "slot", "started"),
    )
    doc_key = ["doc_id", "requested_gameweek", "fetched_at"]
    per_gameweek = elements.groupBy(*doc_key, "gameweek").agg(
        F.count("fixture_id").alias("n_total"),
        F.count_if(present & F.col("started")).alias("n_started"),
        F.count_if(present & ~F.col("started")).alias("n_not_started"),
        F.count_if(present & F.col("finished")).alias("n_finished"),
        F.min(unfinished).alias("first_unfinished"),
    )
    counted = F.col("n_total") > 0
    counts = F.struct("gameweek", "n_total", "n_started", "n_not_started", "n_finished")
    return per_gameweek.groupBy(*doc_key).agg(
        F.min("first_unfinished").alias("first_unfinished"),
        F.max(F.when(counted, F.col("gameweek"))).alias("max_gameweek"),
        F.collect_list(F.when(counted, counts)).alias("counts"),
    )


def documents_in_force(summaries: DataFrame) -> DataFrame:
    """(snapshot_at, requested_gameweek, doc_id) of the document in force at each snapshot."""
    docs = summaries.select(F.col("requested_gameweek").alias("g"), F.col("fetched_at").alias("t"), "doc_id")
    # A document key may be a null gameweek; it is a key of its own, so it gets markers too.
    known = F.array_sort(F.collect_set("g"))
    with_null = F.when(F.count_if(F.col("g").isNull()) > 0, F.concat(known, F.array(F.lit(None).cast("int"))))
    gameweeks = docs.agg(F.coalesce(with_null, known).alias("gws")).scalar()
    markers = docs.select("t").distinct().select(
        F.explode(gameweeks).alias("g"), "t", F.lit(None).cast("bigint").alias("doc_id"), F.lit(1).alias("tag")
    )
    events = docs.withColumn("tag", F.lit(0)).unionByName(markers)
    w = (
        Window.partitionBy("g")
        .orderBy("t", "tag", "doc_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    in_force = events.withColumn("in_force", F.last("doc_id", ignorenulls=True).over(w))
    return in_force.where((F.col("tag") == 1) & F.col("in_force").isNotNull()).select(
        F.col("t").alias("snapshot_at"), F.col("g").alias("requested_gameweek"), F.col("in_force").alias("doc_id")
    )


def current_gameweek(summaries: DataFrame, in_force: DataFrame | None = None) -> DataFrame:
    """Per snapshot: completed_gw, current_gw and whether the first unfinished match started.

    When every fixture in force is finished, current and completed are both
    the greatest gameweek present and ``started`` is true.
    """
    in_force = documents_in_force(summaries) if in_force is None else in_force
    per = in_force.join(summaries.select("doc_id", "first_unfinished", "max_gameweek"), "doc_id")
    per = per.groupBy("snapshot_at").agg(
        F.min("first_unfinished").alias("fu"), F.max("max_gameweek").alias("max_gameweek")
    )
    fu = F.col("fu")
    return per.select(
        "snapshot_at",
        F.when(fu.isNull(), F.col("max_gameweek")).otherwise(fu.gameweek - 1).cast("int").alias("completed_gw"),
        F.when(fu.isNull(), F.col("max_gameweek")).otherwise(fu.gameweek).cast("int").alias("current_gw"),
        F.when(fu.isNull(), F.lit(True)).otherwise(fu.started).alias("started"),
    )


COUNT_COLUMNS = ("n_total", "n_started", "n_not_started", "n_finished")


def gameweek_progress(summaries: DataFrame, clock: DataFrame, in_force: DataFrame | None = None) -> DataFrame:
    """Per snapshot, counts of the current gameweek's fixtures by state, and in_progress."""
    in_force = documents_in_force(summaries) if in_force is None else in_force
    current = clock.select("snapshot_at", F.col("current_gw").alias("_current"))
    counts = summaries.select("doc_id", F.explode("counts").alias("c")).select("doc_id", "c.*")
    matched = (
        in_force.join(current, "snapshot_at")
        .join(counts, "doc_id")
        .where(F.col("gameweek") == F.col("_current"))
        .groupBy("snapshot_at")
        .agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS])
    )
    out = clock.select("snapshot_at").join(matched, "snapshot_at", "left")
    zero = F.lit(0).cast("bigint")
    res = out.select("snapshot_at", *[F.coalesce(F.col(c), zero).alias(c) for c in COUNT_COLUMNS])
    return res.withColumn("in_progress", (F.col("n_started") > 0) & (F.col("n_finished") < F.col("n_total")))


def refresh_horizons(clock: DataFrame, progress: DataFrame) -> DataFrame:
    """Load and gap horizons per snapshot.

    Load falls back to the completed gameweek between matches; gap stays on
    the current one while the gameweek is in progress.
    """
    joined = clock.join(progress.select("snapshot_at", "in_progress"), "snapshot_at")
    return joined.select(
        "snapshot_at",
        "completed_gw",
        "current_gw",
        "started",
        "in_progress",
        F.when(F.col("started"), F.col("current_gw")).otherwise(F.col("completed_gw")).alias("load_horizon"),
        F.when(F.col("in_progress"), F.col("current_gw")).otherwise(F.col("completed_gw")).alias("gap_horizon"),
    )


def refresh_due(progress: DataFrame) -> DataFrame:
    """Due at the earliest snapshot and after any snapshot that saw play in progress."""
    prev = previous_value(progress.select("snapshot_at", "in_progress"), "snapshot_at", "in_progress", "_prev")
    return prev.select(
        "snapshot_at",
        "in_progress",
        F.when(F.col("_has_prev"), F.col("_prev")).otherwise(F.lit(True)).alias("refresh_due"),
    )


class SeasonClock:
    """Clock, progress and horizons over one set of parsed documents.

    The per-document summaries and the per-snapshot table are each computed
    once and checkpointed: both are bounded by the number of polls and are
    read by every clock table and by the default horizons of other jobs.
    ``summaries`` of the same documents can be given when they are at hand.
    """

    def __init__(self, parsed: DataFrame, summaries: DataFrame | None = None):
        if summaries is None:
            summaries = materialize(fixture_summaries(fixture_elements(parsed)))
        self.summaries = summaries
        in_force = documents_in_force(self.summaries)
        clock = current_gameweek(self.summaries, in_force)
        progress = gameweek_progress(self.summaries, clock, in_force)
        # One row per snapshot: small, and read by every table below.
        snapshots = materialize(clock.join(progress, "snapshot_at"))
        self.clock = snapshots.select("snapshot_at", "completed_gw", "current_gw", "started")
        self.progress = snapshots.select("snapshot_at", *COUNT_COLUMNS, "in_progress")
        self.horizons = refresh_horizons(self.clock, self.progress)

    def latest(self) -> DataFrame:
        """The horizons row of the latest snapshot (no row when there is no snapshot)."""
        h = self.horizons
        return h.agg(F.max_by(F.struct(*h.columns), "snapshot_at").alias("s")).where(F.col("s").isNotNull()).select(
            "s.*"
        )

    @cached_property
    def latest_row(self) -> dict | None:
        """The latest snapshot's clock and horizons, evaluated once; None without snapshots."""
        row = self.latest().first()
        return None if row is None else row.asDict()

    def latest_value(self, column: str, default: int | bool) -> object:
        """One field of the latest snapshot; ``default`` without snapshots."""
        row = self.latest_row
        return default if row is None or row[column] is None else row[column]


def pending_fixture_requests(parsed: DataFrame, clock: DataFrame) -> DataFrame:
    """Fixtures documents still to fetch: gameweeks never held, plus the current one.

    Without any snapshot every gameweek of the season is requested.
    """
    spark = parsed.sparkSession
    season = spark.range(1, SEASON_GAMEWEEKS + 1).select(F.col("id").cast("int").alias("gameweek"))
    held = parsed.where((F.col("kind") == "fixtures") & F.col("valid")).select("gameweek")
    missing = season.join(held, "gameweek", "left_anti")
    latest = clock.agg(F.max_by("current_gw", "snapshot_at").alias("gameweek"))
    current = latest.where(F.col("gameweek").isNotNull()).select(F.col("gameweek").cast("int"))
    wanted = missing.unionByName(current).distinct()
    return wanted.select("gameweek", request_path("fixtures", gameweek="gameweek").alias("path"))


def fixture_state_changes(fixtures: DataFrame) -> DataFrame:
    """Per fixture: its newest gameweek and the polls that first showed it, started and finished."""
    newest = F.max_by("gameweek", F.struct("fetched_at", "doc_id", "slot"))
    return fixtures.groupBy("fixture_id").agg(
        newest.alias("gameweek"),
        F.min("fetched_at").alias("first_seen_at"),
        F.min(F.when(F.col("started"), F.col("fetched_at"))).alias("started_at"),
        F.min(F.when(F.col("finished"), F.col("fetched_at"))).alias("finished_at"),
    )
