"""Structured Streaming jobs over a landing folder of API documents.

Documents land as Parquet files with the ``raw_docs`` schema. Each job reads
the folder with ``readStream`` and does its work in ``foreachBatch``, where
batch DataFrames can be joined with the tables it maintains. Every table
it maintains is written as a new version per micro-batch through a
:class:`~gaffer.sources.store.TableStore`, labelled with the batch id, so a
batch replayed after a crash rewrites the same version and a reader never
sees half a batch. Writes are idempotent against what is already stored
(anti joins on doc_id or on keys), so a restart from the checkpoint neither
loses nor doubles rows.

Ranking windows are not allowed on streaming DataFrames, which is why the
standings are computed inside ``foreachBatch`` on the batch's static view.
"""

from __future__ import annotations

import json
import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaffer.functions import num, opt_num
from gaffer.operators import clock as season
from gaffer.operators.standings import pick_stats, ranked_rows, standings_columns, with_points_gap
from gaffer.plans.landed import Landed
from gaffer.plans.replay import standings_at
from gaffer.sources.documents import current_documents, parse_documents, quarantine
from gaffer.sources.store import TableStore
from gaffer.sources.tables import HISTORY_COLUMNS, RAW_DOCS

REFRESH_INTERVAL = "900 seconds"


def landed_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder as a stream of ``raw_docs`` rows, oldest files first."""
    reader = spark.readStream.schema(RAW_DOCS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _start(stream: DataFrame, handler, checkpoint: str, trigger: dict) -> StreamingQuery:
    return stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def _new_documents(batch: DataFrame, store: TableStore, table: str) -> DataFrame:
    """Batch rows whose doc_id the stored table does not hold yet (one row per doc_id)."""
    held = store.read(table)
    fresh = batch.dropDuplicates(["doc_id"])
    return fresh if held is None else fresh.join(held.select("doc_id"), "doc_id", "left_anti")


def _append(store: TableStore, table: str, rows: DataFrame, label: str) -> DataFrame:
    """Append ``rows`` as one part of the append-only ``table`` and return the whole table.

    Only the batch's new rows are written; earlier parts are left as they are.
    """
    store.append(rows, table, label)
    return store.read(table)


def _label(spark: SparkSession, name: str, checkpoint: str, batch_id: int) -> str:
    """Version label of one micro-batch: the stream's name, the id of its checkpoint and the batch number.

    A replayed batch gets its old label. Another stream over the same store,
    or the same one with a new checkpoint, gets labels of its own.
    """
    run = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
    return f"{name}-{run}-b{batch_id:09d}"


# quarantine ------------------------------------------------------------------
def _quarantine(batch: DataFrame, store: TableStore, label: str) -> None:
    """Append the batch's unusable documents that the quarantine table does not hold yet."""
    _append(store, "quarantine", _new_documents(quarantine(batch), store, "quarantine"), label)


def quarantine_stream(
    spark: SparkSession, landing_dir: str, store: TableStore, checkpoint: str, trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Route unusable documents to the ``quarantine`` table as they land, once per doc_id."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _quarantine(batch, store, _label(spark, "quarantine", checkpoint, batch_id))

    stream = landed_stream(spark, landing_dir, files_per_batch)
    return _start(stream, handle, checkpoint, trigger or {"processingTime": REFRESH_INTERVAL})


# history upsert --------------------------------------------------------------
def _entry_rows(batch: DataFrame, members: DataFrame) -> DataFrame:
    """History rows of each registered manager's newest valid entry document in the batch.

    Rows keep ``doc_manager`` (the requested manager) and ``_mark``, the
    document's (fetched_at, doc_id), so that newer documents can win later.
    Each document also has one row without a gameweek, which lets one with an
    empty history replace an older document.
    """
    docs = current_documents(parse_documents(batch), ("entry",))
    registered = members.select("manager_id").distinct()
    docs = docs.join(registered, "manager_id", "left_semi")
    history = F.try_variant_get(F.col("doc"), "$.history", "array<variant>")
    keyed = docs.select(
        F.col("manager_id").alias("doc_manager"),
        F.struct("fetched_at", "doc_id").alias("_mark"),
        F.explode(F.concat(F.array(F.lit(None).cast("variant")), F.coalesce(history, F.array()))).alias("h"),
    )
    h = F.col("h")
    return keyed.select(
        "doc_manager",
        "_mark",
        num(h, "$.id").alias("history_id"),
        num(h, "$.points").alias("points"),
        num(h, "$.total_points").alias("total_points"),
        num(h, "$.event_transfers").alias("event_transfers"),
        num(h, "$.points_on_bench").alias("points_on_bench"),
        opt_num(h, "$.entry").alias("manager_id"),
        opt_num(h, "$.event", "int").alias("gameweek"),
    )


def _newer_than(held: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming rows whose document is newer than the one held for its manager; one landed again is not."""
    marks = held.groupBy("doc_manager").agg(F.max("_mark").alias("_held"))
    joined = incoming.join(marks, "doc_manager", "left")
    return joined.where(F.col("_held").isNull() | (F.col("_mark") > F.col("_held"))).drop("_held")


def history_upsert_stream(
    spark: SparkSession,
    landing_dir: str,
    store: TableStore,
    members: DataFrame,
    stored_history: DataFrame,
    checkpoint: str,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Merge entry-document history into stored history as documents land.

    The ``fetched_history`` table holds, per registered manager, the rows of
    its newest valid entry document seen so far (by fetched_at, then
    doc_id), whatever order documents land in. After each batch the
    ``manager_history`` table is written: fetched rows, plus stored rows of
    keys no fetched row covers.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        label = _label(spark, "history", checkpoint, batch_id)
        incoming = _entry_rows(batch, members)
        held = store.read("fetched_history")
        candidates = incoming if held is None else held.unionByName(_newer_than(held, incoming))
        best = candidates.groupBy("doc_manager").agg(F.max("_mark").alias("_best"))
        newest = candidates.join(best, "doc_manager").where(F.col("_mark") == F.col("_best")).drop("_best")
        fetched_path = store.write_version(newest, "fetched_history", label)
        fetched = spark.read.parquet(fetched_path).where("manager_id is not null and gameweek is not null")
        kept = stored_history.join(fetched.select("manager_id", "gameweek"), ["manager_id", "gameweek"], "left_anti")
        merged = fetched.select(*HISTORY_COLUMNS).unionByName(kept.select(*HISTORY_COLUMNS))
        history_path = store.write_version(merged, "manager_history", label)
        store.commit({"fetched_history": fetched_path, "manager_history": history_path})

    stream = landed_stream(spark, landing_dir, files_per_batch)
    return _start(stream, handle, checkpoint, trigger or {"processingTime": REFRESH_INTERVAL})


# season clock ----------------------------------------------------------------
def clock_table(fixture_docs: DataFrame) -> DataFrame:
    """Horizons and refresh flags per snapshot from landed fixtures documents."""
    clock = season.SeasonClock(parse_documents(fixture_docs))
    due = season.refresh_due(clock.progress).select("snapshot_at", "refresh_due")
    return clock.horizons.join(due, "snapshot_at")


def _land_fixtures(batch: DataFrame, store: TableStore, label: str) -> DataFrame:
    fixtures = batch.where(F.col("kind") == "fixtures")
    return _append(store, "fixture_docs", _new_documents(fixtures, store, "fixture_docs"), label)


def clock_stream(
    spark: SparkSession, landing_dir: str, store: TableStore, checkpoint: str, trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep the ``clock`` table (horizons and refresh flags per snapshot) current.

    Fixtures documents are kept once per doc_id; snapshots are placed by
    fetched_at, so a document that lands late is slotted in where it
    belongs and the snapshots after it change accordingly. The clock is
    recomputed from the fixtures documents, a table bounded by the number of
    polls, not by the number of managers.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        label = _label(spark, "clock", checkpoint, batch_id)
        docs = _land_fixtures(batch, store, label)
        path = store.write_version(clock_table(docs), "clock", label)
        store.commit({"clock": path})

    stream = landed_stream(spark, landing_dir, files_per_batch)
    return _start(stream, handle, checkpoint, trigger or {"processingTime": REFRESH_INTERVAL})


# live standings --------------------------------------------------------------
def refresh_tables(store: TableStore, landed: Landed, label: str, full: bool) -> None:
    """Write managers, picks, player statistics, history and standings as one commit.

    History is synced first and written; the standings are then ranked over
    the synced version, so both tables of the commit agree. The tables share
    the current documents, which are therefore written first.
    """
    landed.write_current()
    history_path = store.write_version(landed.history(full).select(*HISTORY_COLUMNS), "manager_history", label)
    synced = store.spark.read.parquet(history_path)
    h = landed.load_horizon()
    registered = landed.members.select("manager_id").distinct()
    matched = pick_stats(landed.picks, landed.player_stats)
    tables = {
        "managers": landed.managers,
        "picks": landed.picks.join(registered, "manager_id", "left_semi").where(F.col("gameweek") <= h),
        "player_stats": landed.player_stats.where(F.col("gameweek") <= h),
        "standings": standings_columns(with_points_gap(ranked_rows(landed.managers, synced, matched))),
    }
    paths = store.write_versions(tables, label)
    paths["manager_history"] = history_path
    store.commit(paths)


def live_standings_stream(
    spark: SparkSession,
    landing_dir: str,
    store: TableStore,
    members: DataFrame,
    leagues: DataFrame,
    stored_history: DataFrame,
    checkpoint: str,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep tables and standings current as documents land.

    Every batch's documents are landed (once per doc_id), unusable ones are
    added to the quarantine table, and the clock is brought up to date; when the clock marks a snapshot of this batch as
    due, managers, picks, statistics, history and standings are rebuilt
    from all documents landed so far and committed together. History is
    always synced from ``stored_history``, as it stood before the stream, so
    no row of an outdated document survives. After the
    stream stops, :func:`final_refresh` syncs history in full mode.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        label = _label(spark, "live", checkpoint, batch_id)
        _quarantine(batch, store, label)
        docs = _append(store, "documents", _new_documents(batch, store, "documents"), label)
        fixture_docs = docs.where(F.col("kind") == "fixtures")
        clock = clock_table(fixture_docs)
        clock_path = store.write_version(clock, "clock", label)
        store.commit({"clock": clock_path})
        batch_times = batch.where(F.col("kind") == "fixtures").select(F.col("fetched_at").alias("snapshot_at"))
        due_now = spark.read.parquet(clock_path).where(F.col("refresh_due")).join(batch_times, "snapshot_at", "left_semi")
        if due_now.isEmpty() and store.read("standings") is not None:
            return
        landed = Landed(raw=docs, members=members, leagues=leagues, stored_history=stored_history)
        refresh_tables(store, landed, label, full=False)

    stream = landed_stream(spark, landing_dir, files_per_batch)
    return _start(stream, handle, checkpoint, trigger or {"processingTime": REFRESH_INTERVAL})


def final_refresh(
    store: TableStore, members: DataFrame, leagues: DataFrame, stored_history: DataFrame
) -> DataFrame:
    """The refresh after play: history synced in full mode, then the standings table read back.

    ``stored_history`` is the history as it stood before the stream. Each
    call writes versions of its own, so documents that landed since an earlier
    call count.
    """
    landed = Landed(raw=store.read("documents"), members=members, leagues=leagues, stored_history=stored_history)
    refresh_tables(store, landed, f"final-{uuid.uuid4().hex}", full=True)
    return store.read("standings")


# standings history -----------------------------------------------------------
def standings_history_stream(
    spark: SparkSession,
    landing_dir: str,
    store: TableStore,
    members: DataFrame,
    leagues: DataFrame,
    stored_history: DataFrame,
    checkpoint: str,
    trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep the standings of every refresh that the clock marks as due in ``standings_history``.

    A batch's documents can change refreshes from the earliest landing among
    them on, and fixtures documents can change which refreshes are due from
    their fetch on. Only refreshes from there on are worked out, all in one
    plan. When documents arrive in order these are new and are appended;
    otherwise they take the place of those held. :func:`final_history` adds
    the refresh after the last document.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        label = _label(spark, "standings", checkpoint, batch_id)
        # The batch's own documents, also when a replay finds them stored already.
        fetched = F.when(F.col("kind") == "fixtures", F.col("fetched_at"))
        since = batch.agg(F.least(F.min("landed_at"), F.min(fetched)).alias("since")).first().since
        docs = _append(store, "documents", _new_documents(batch, store, "documents"), label)
        if since is None:
            return
        clock = clock_table(docs.where("kind = 'fixtures'"))
        due = clock.where(F.col("refresh_due") & (F.col("snapshot_at") >= F.lit(since))).select("snapshot_at")
        rows = standings_at(docs, members, leagues, stored_history, due)
        held = store.read("standings_history")
        if held is None or held.where(F.col("refreshed_at") >= F.lit(since)).isEmpty():
            store.append(rows, "standings_history", label)
            return
        kept = held.where(F.col("refreshed_at") < F.lit(since))
        store.write_tables({"standings_history": kept.unionByName(rows)}, label)

    stream = landed_stream(spark, landing_dir, files_per_batch)
    return _start(stream, handle, checkpoint, trigger or {"processingTime": REFRESH_INTERVAL})


def final_history(
    store: TableStore, members: DataFrame, leagues: DataFrame, stored_history: DataFrame
) -> DataFrame:
    """The kept standings of all refreshes, with a last refresh at the newest landing.

    The last refresh goes to a table of its own, since it gives way to a later
    one when more documents land.
    """
    docs = store.read("documents")
    newest = docs.agg(F.max("landed_at").alias("landed_at"))
    rows = standings_at(docs, members, leagues, stored_history, newest)
    store.write_tables({"last_standings": rows}, f"final-{uuid.uuid4().hex}")
    earlier = store.read("standings_history").where(F.col("refreshed_at") < newest.scalar())
    return earlier.unionByName(store.read("last_standings"))


# filing ----------------------------------------------------------------------
FILED_BY = ["filed_as", "fetch_day"]
_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _filed_as(kind: Column) -> Column:
    """Folder name of a kind: different for every text, for an empty one and for null."""
    return F.coalesce(F.concat(F.lit("kind-"), F.url_encode(kind)), F.lit("none"))


def file_documents_stream(
    spark: SparkSession, landing_dir: str, store: TableStore, checkpoint: str, trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """File every landed document once in ``filed_documents``, in a folder for its kind and UTC day of fetch.

    Ids of filed documents are in the stream's state, which is kept on disk
    unless the session names another provider; no batch reads the documents
    filed before. Read them with :func:`filed_documents`.
    """
    if spark.conf.get(_STATE_PROVIDER, None) is None:
        spark.conf.set(_STATE_PROVIDER, _STATE_ON_DISK)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        filed = batch.select(_filed_as(F.col("kind")).alias("filed_as"), day.alias("fetch_day"), *RAW_DOCS.names)
        # Few files for each folder, and several tasks for a folder with much in it.
        spread = filed.hint("rebalance", *FILED_BY)
        store.append(spread, "filed_documents", _label(spark, "filing", checkpoint, batch_id), FILED_BY)

    stream = landed_stream(spark, landing_dir, files_per_batch).dropDuplicates(["doc_id"])
    return _start(stream, handle, checkpoint, trigger or {"processingTime": REFRESH_INTERVAL})


def filed_documents(store: TableStore, kind: str | None = None, day: date | None = None) -> DataFrame:
    """Filed documents with their ``fetch_day``; of one kind or day, only its own folders are opened."""
    columns = ["doc_id", "kind", "fetch_day", *RAW_DOCS.names[2:]]
    filed = store.read("filed_documents")
    if filed is None:
        return store.spark.createDataFrame([], RAW_DOCS).withColumn("fetch_day", F.lit(None).cast("date")).select(columns)
    if kind is not None:
        filed = filed.where(F.col("filed_as") == _filed_as(F.lit(kind)))
    if day is not None:
        filed = filed.where(F.col("fetch_day") == F.lit(day))
    return filed.select(columns)
