"""Writers that stop in the middle of a commit, and streams that go on after it; all documents are made up."""

from __future__ import annotations

import pytest
from builders import RawDocs, frame
from pyspark.errors import StreamingQueryException

from gaffer import jobs
from gaffer.sources.store import TableStore
from gaffer.streaming import jobs as streaming


def entry(manager_id: int, points: dict[int, int]) -> dict:
    history = [{"id": g, "points": p, "entry": manager_id, "event": g} for g, p in points.items()]
    return {"entry": {"id": manager_id, "name": "T", "overall_points": 9, "league_set": [7]}, "history": history}


def fixture(started: bool, finished: bool) -> dict:
    return {"id": 1, "event": 2, "started": started, "finished": finished}


@pytest.fixture()
def stopped_once(monkeypatch):
    """The first manifest is written but never put in place, as when its writer is killed there."""
    put, left = TableStore._put_in_place, [1]

    def stop(self, staged, path):
        if left:
            left.pop()
            raise RuntimeError("stopped")
        put(self, staged, path)

    monkeypatch.setattr(TableStore, "_put_in_place", stop)


def test_a_commit_follows_a_stopped_one(spark, scratch, stopped_once):
    store = TableStore(spark, f"{scratch}/store")
    with pytest.raises(RuntimeError):
        store.write_tables({"t": spark.range(1)}, "first")
    assert store.read("t") is None
    store.write_tables({"t": spark.range(2)}, "second")
    assert store.read("t").count() == 2 and store.newest()[0] == 1


def test_two_writers_never_take_the_same_number(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    store.write_tables({"t": spark.range(1)}, "first")
    held = store.newest()
    store.write_tables({"t": spark.range(2)}, "second")
    late = TableStore(spark, f"{scratch}/store")
    late.newest = lambda: held
    with pytest.raises(Exception, match="exists"):
        late.write_tables({"t": spark.range(3)}, "third")
    assert store.read("t").count() == 2


def test_a_repeated_sync_keeps_its_version(spark, test_data_dir, scratch):
    store = TableStore(spark, f"{scratch}/store")
    folder = f"{test_data_dir}/sf0.001"
    once = sorted(jobs.sync_history(spark, folder, store=store, label="night").collect(), key=str)
    again = sorted(jobs.sync_history(spark, folder, store=store, label="night").collect(), key=str)
    assert once == again and len(store.manifest()["manager_history"]) == 1
    assert spark.read.parquet(f"{scratch}/store/manager_history").select("version").distinct().count() == 1


MEMBERS = [(m, "t", m, None, "f", "l", "s", 1, 7) for m in (1, 2)]
STORED = [(1, 99, 99, 0, 0, 1, 1), (2, 50, 50, 0, 0, 2, 1)]


def run(name: str, spark, scratch: str, store: TableStore) -> None:
    members, history = frame(spark, "members", MEMBERS), frame(spark, "manager_history", STORED)
    tables = {"history_upsert": (members, history), "live_standings": (members, frame(spark, "leagues", []), history)}
    start = getattr(streaming, f"{name}_stream")
    query = start(spark, f"{scratch}/landing", store, *tables.get(name, ()), f"{scratch}/{name}", {"availableNow": True}, 1)
    query.awaitTermination()


@pytest.mark.parametrize("name,table", [
    ("quarantine", "quarantine"), ("history_upsert", "manager_history"), ("clock", "clock"), ("live_standings", "documents")
])
def test_streams_go_on_after_a_stopped_commit(spark, scratch, stopped_once, name, table):
    raw = RawDocs()
    raw.add("entry", entry(1, {1: 5, 2: 6}), manager_id=1, minutes=0)
    raw.add("entry", "<html>", manager_id=1, minutes=1, copies=2)
    raw.add("fixtures", [fixture(True, False)], gameweek=2, minutes=2)
    frame(spark, "raw_docs", raw.rows).coalesce(1).write.parquet(f"{scratch}/landing")
    later = RawDocs()
    later.add("entry", entry(1, {}), manager_id=1, minutes=9, doc_id=90)
    frame(spark, "raw_docs", later.rows).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
    store = TableStore(spark, f"{scratch}/store")
    with pytest.raises(StreamingQueryException):
        run(name, spark, scratch, store)
    run(name, spark, scratch, store)
    rows = store.read(table).collect()
    if name == "history_upsert":  # the newest document has no history, so the stored rows stand again
        assert sorted((r.manager_id, r.gameweek, r.points) for r in rows) == [(1, 1, 99), (2, 1, 50)]
    else:
        assert len(rows) == {"quarantine": 1, "clock": 1, "documents": 4}[table]
