"""Numbering at scale, versions that follow their input, and rows that land twice.

Names, ids and documents in the hand-built rows are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from builders import RawDocs, at, frame
from pyspark.sql import functions as F

from gaffer import jobs
from gaffer.operators import clock, registry
from gaffer.operators.ordering import number_rows
from gaffer.plans import refresh
from gaffer.sources.documents import current_documents, parse_documents, quarantine, successful_responses
from gaffer.sources.store import TableStore
from gaffer.sources.tables import Inputs
from gaffer.streaming import jobs as streaming

ENTRY = {"name": "T", "player_first_name": "A", "player_last_name": "B", "overall_points": 10, "league_set": [1]}


def entry(manager_id: int, points: dict[int, int]) -> dict:
    history = [{"id": 100 * manager_id + g, "points": p, "entry": manager_id, "event": g} for g, p in points.items()]
    return {"entry": ENTRY | {"id": manager_id}, "history": history}


@pytest.mark.parametrize("rows", [0, 1, 300_000])
def test_every_row_gets_its_number(spark, rows):
    wide = spark.range(rows).select(F.xxhash64("id").alias("key"), *[F.hex("id").alias(f"c{k}") for k in range(12)])
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        numbered = number_rows(wide, [F.asc("key")])
        steps = numbered.join(numbered.select((F.col("row_no") + 1).alias("row_no"), F.col("key").alias("last")), "row_no")
        assert numbered.agg(F.count("*"), F.count_distinct("row_no"), F.max("row_no")).first() == (rows, rows, rows or None)
        assert steps.where("last >= key").count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_a_renamed_league_reaches_the_next_refresh(spark, test_data_dir, scratch):
    inputs = Inputs(spark, f"{test_data_dir}/sf0.001")
    store = TableStore(spark, f"{scratch}/store")
    refresh.full_refresh(spark, inputs, store)
    store.write_tables({"leagues": inputs.leagues.withColumn("league_name", F.lit("Renamed"))}, "renamed")
    refresh.full_refresh(spark, inputs, store)
    names = {r.league_name for r in store.read("managers").select("league_name").distinct().collect()}
    assert "Renamed" in names and names <= {"Renamed", ""}


def test_admitted_leagues_are_written_and_known_afterwards(spark, test_data_dir, scratch):
    inputs = Inputs(spark, f"{test_data_dir}/sf0.01")
    store = TableStore(spark, f"{scratch}/store")
    docs = current_documents(parse_documents(inputs.raw_docs), ("league",))
    paths, leagues, members = refresh.admit_leagues(store, docs, inputs.leagues, inputs.members, "first")
    assert leagues.count() > 0 and store.read("leagues") is None
    store.commit(paths)
    assert store.read("leagues").count() == inputs.leagues.count() + leagues.count()
    assert store.read("members").count() == inputs.members.count() + members.count()
    again, *_ = refresh.admit_leagues(store, docs, store.read("leagues"), store.read("members"), "second")
    assert again == {}
    assert jobs.register_leagues(spark, inputs.root).count() == members.count()


def test_history_of_a_document_landed_twice_counts_once(spark, scratch):
    docs = RawDocs()
    docs.add("entry", entry(1, {1: 5, 2: 6}), manager_id=1, minutes=0)
    first = frame(spark, "raw_docs", docs.rows)
    docs.add("entry", entry(1, {2: 9}), manager_id=1, minutes=60)
    newest = frame(spark, "raw_docs", docs.rows[1:])
    members = spark.createDataFrame([(1,)], "manager_id long")
    stored = frame(spark, "manager_history", [(7, 1, 1, 0, None, 1, 1), (8, 2, 3, 0, 0, 1, 2)])
    store = TableStore(spark, f"{scratch}/store")
    for landed in (newest, first, newest):
        landed.coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        streaming.history_upsert_stream(
            spark, f"{scratch}/landing", store, members, stored, f"{scratch}/checkpoint", {"availableNow": True}
        ).awaitTermination()
        rows = sorted((r.gameweek, r.points) for r in store.read("manager_history").collect())
        assert rows == [(1, 1), (2, 9)]


def test_a_new_checkpoint_over_an_old_store_starts_no_old_version(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    for k in (1, 2):
        row = frame(spark, "raw_docs", [(k, "entry", k, None, None, at(k), at(k), 500, "")])
        row.write.parquet(f"{scratch}/landing{k}")
        streaming.quarantine_stream(
            spark, f"{scratch}/landing{k}", store, f"{scratch}/checkpoint{k}", {"availableNow": True}
        ).awaitTermination()
    assert {r.doc_id for r in store.read("quarantine").collect()} == {1, 2}


def test_a_body_is_one_json_value(spark):
    docs = RawDocs()
    good = ['{"entry":{"id":1}}', ' {"entry":{"id":1,"id":2}} \n']
    bad = ['{"entry":{"id":1}} <html>cut</html>', '{"entry":{}}]', '{"entry":{}},1', "", '{"entry":{', '{"entry":{}} {}']
    for body in [*good, *bad]:
        docs.add("entry", body, manager_id=1)
    docs.add("entry", "null", manager_id=1)
    found = {r.doc_id: r.reason for r in quarantine(frame(spark, "raw_docs", docs.rows)).collect()}
    assert found == dict.fromkeys(range(3, 9), "malformed") | {9: "shape"}


def test_successful_responses_keep_one_copy(spark):
    docs = RawDocs()
    docs.add("entry", "{}", manager_id=1, copies=3)
    docs.add("entry", "{}", manager_id=1)
    docs.add("entry", "", manager_id=1, status=500)
    assert sorted(r.doc_id for r in successful_responses(frame(spark, "raw_docs", docs.rows)).collect()) == [1, 2]


def test_registry_against_current_documents(spark):
    docs = RawDocs()
    docs.add("league", {"league": {"id": 1}, "league_entries": [{"entry_id": 1}, {"entry_id": 2}]}, league_id=1)
    docs.add("league", {"league": {"id": 2}, "league_entries": []}, league_id=2)
    docs.add("league", {"league": {"id": 3}, "league_entries": [{"entry_id": 9}]}, league_id=3)
    league_docs = current_documents(parse_documents(frame(spark, "raw_docs", docs.rows)), ("league",))
    leagues = spark.createDataFrame([(1,), (2,), (4,)], "league_id long")
    members = spark.createDataFrame([(1, 1), (1, 3), (2, 5), (4, 6)], "league_id long, manager_id long")
    found = registry.registry_reconciliation(league_docs, leagues, members)
    assert sorted(map(tuple, found.collect())) == [(1, 1, "kept"), (1, 2, "joined"), (1, 3, "left"), (2, 5, "left")]


def test_fixture_states_by_poll(spark):
    rows = [(1, at(0), 5, 24, 0, False, False), (2, at(5), 5, 24, 0, True, False), (3, at(9), 5, 25, 0, False, False)]
    fixtures = spark.createDataFrame(
        rows, "doc_id long, fetched_at timestamp, fixture_id long, gameweek int, slot int, started boolean, finished boolean"
    )
    found = clock.fixture_state_changes(fixtures).select(
        "fixture_id", "gameweek", F.unix_seconds("started_at") - F.unix_seconds("first_seen_at"), "finished_at"
    )
    assert [tuple(r) for r in found.collect()] == [(5, 25, 300, None)]
