"""Season clock golden case and edge cases of parsing, rounding and documents.

All fixtures, ids and texts here are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

from builders import RawDocs, at, frame
from pyspark.sql import functions as F

from gaffer.functions import gameweek_spine, parse_instant, parse_manager_id, rounded_mean
from gaffer.operators import clock as season
from gaffer.operators.flatten import flatten_managers, flatten_player_stats
from gaffer.operators.registry import parse_manager_ids, resolve_league
from gaffer.sources.documents import current_documents, parse_documents, quarantine

# (finished below, started below) per snapshot, over fixtures k = 0..69 in 7 gameweeks
SNAPSHOTS = [(0, 0), (60, 60), (60, 62), (63, 63), (63, 65), (70, 70)]
EXPECTED = [
    # completed, current, started, in progress, load, gap, due
    (0, 1, False, False, 0, 0, True),
    (6, 7, False, False, 6, 6, False),
    (6, 7, True, True, 7, 7, False),
    (6, 7, False, True, 6, 7, True),
    (6, 7, True, True, 7, 7, True),
    (7, 7, True, False, 7, 7, True),
]


def _clock_docs():
    raw = RawDocs()
    for i, (f, s) in enumerate(SNAPSHOTS):
        for gw in range(1, 8):
            ks = range((gw - 1) * 10, gw * 10)
            body = [{"id": 1000 + k, "event": gw, "finished": k < f, "started": k < s} for k in ks]
            raw.add("fixtures", body, gameweek=gw, minutes=60 * i)
    return raw


def test_clock_golden(spark):
    parsed = parse_documents(frame(spark, "raw_docs", _clock_docs().rows))
    clock = season.SeasonClock(parsed)
    due = season.refresh_due(clock.progress).select("snapshot_at", "refresh_due")
    got = clock.horizons.join(due, "snapshot_at").orderBy("snapshot_at").collect()
    assert [
        (r.completed_gw, r.current_gw, r.started, r.in_progress, r.load_horizon, r.gap_horizon, r.refresh_due)
        for r in got
    ] == EXPECTED


def test_late_document_changes_only_later_snapshots(spark):
    raw = _clock_docs()
    # A gameweek-7 document fetched between snapshots 2 and 3, landing last, says play has started.
    body = [{"id": 1000 + k, "event": 7, "finished": False, "started": k < 61} for k in range(60, 70)]
    raw.add("fixtures", body, gameweek=7, minutes=90, landed_after=600)
    parsed = parse_documents(frame(spark, "raw_docs", raw.rows))
    h = season.SeasonClock(parsed).horizons.orderBy("snapshot_at").collect()
    assert len(h) == 7
    assert h[2].snapshot_at == at(90).replace(tzinfo=None) and h[2].load_horizon == 7 and h[2].in_progress
    assert [r.load_horizon for r in h[:2]] == [0, 6]


def test_pending_requests(spark):
    raw = RawDocs()
    assert season.pending_fixture_requests(
        parse_documents(frame(spark, "raw_docs", raw.rows)), season.SeasonClock(parse_documents(frame(spark, "raw_docs", raw.rows))).clock
    ).count() == 38
    parsed = parse_documents(frame(spark, "raw_docs", _clock_docs().rows))
    got = season.pending_fixture_requests(parsed, season.SeasonClock(parsed).clock)
    gws = sorted(r.gameweek for r in got.collect())
    assert gws == [7, *range(8, 39)]
    assert got.where(F.col("gameweek") == 8).first().path == "/api/fixtures?event=8"


def test_rounded_mean_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 22), (1, 16), (-1, 16), (150, 3), (100, 3)], "s bigint, n bigint")
    got = [r[0] for r in df.select(rounded_mean("s", "n")).collect()]
    assert got == [Decimal("0.045"), Decimal("0.063"), Decimal("-0.063"), Decimal("50.000"), Decimal("33.333")]


def test_manager_id_parsing(spark):
    texts = ["12", "+12", " 12", "1.0", "", None, "007", "-5", "١٢", "12\n", "9223372036854775808", "1e3", "12a"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_manager_id("t")).collect()]
    assert got == [12, 12, None, None, None, None, 7, -5, None, None, None, None, None]


def test_parse_manager_ids_flags(spark):
    rows = [(1, 0, at(0), "12"), (1, 1, at(0), "x"), (2, 0, at(1), None)]
    got = parse_manager_ids(frame(spark, "id_requests", rows)).orderBy("request_id", "arg_index").collect()
    assert [(r.manager_id, r.valid) for r in got] == [(12, True), (None, False), (None, False)]


def test_instants(spark):
    texts = ["2026-08-02T18:00:00.530228Z", "2021-08-10T18:00:00Z", "2021-08-10T20:00:00+02:00", "2021-08-10", "x", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_instant("t")).collect()]
    assert got[0].microsecond == 530228
    assert got[1] == got[2]
    assert got[3:] == [None, None, None]


def test_spine_guards_zero(spark):
    df = spark.createDataFrame([(0,), (3,), (None,)], "h int")
    assert [r[0] for r in df.select(gameweek_spine("h")).collect()] == [[], [1, 2, 3], []]


def test_bad_documents_are_rejected_before_defaults(spark):
    raw = RawDocs()
    raw.add("entry", "{bad", manager_id=1)
    raw.add("fixtures", {"detail": "Not found."}, gameweek=3)
    raw.add("picks", {"detail": "Not found."}, manager_id=1, gameweek=1, status=404)
    raw.add("entry", "", manager_id=2, status=500)
    raw.add("live", {"elements": "nope"}, gameweek=1, copies=2)
    raw.add("league", {"league": {"id": 5, "name": "ok"}, "league_entries": []}, league_id=5)
    bad = {r.doc_id: r.reason for r in quarantine(frame(spark, "raw_docs", raw.rows)).collect()}
    assert bad == {1: "malformed", 2: "shape", 3: "status", 4: "status", 5: "shape"}
    current = current_documents(parse_documents(frame(spark, "raw_docs", raw.rows)))
    assert [r.kind for r in current.collect()] == ["league"]


def test_newer_failure_does_not_displace_older_document(spark):
    raw = RawDocs()
    good = raw.add("entry", {"entry": {"id": 1, "league_set": [20, 10]}, "history": []}, manager_id=1, minutes=0)
    raw.add("entry", "<html>503</html>", manager_id=1, minutes=5, status=503)
    raw.add("entry", {"entry": {"id": 2, "league_set": []}, "history": []}, manager_id=2, minutes=0)
    df = frame(spark, "raw_docs", raw.rows)
    parsed = parse_documents(df)
    cur = current_documents(parsed, ("entry",))
    assert {r.manager_id: r.doc_id for r in cur.collect()} == {1: good, 2: 3}
    members = frame(spark, "members", [(1, "t", 1, None, "a", "b", "s", 1, 20), (2, "t", 2, None, "a", "b", "s", 1, 10)])
    leagues = frame(spark, "leagues", [(20, 1, True, None, 1, "", "", 0, False, 1, 1, "South", "", 1, 38, "", "")])
    managers = {r.manager_id: (r.league_id, r.league_name) for r in flatten_managers(cur, members, leagues).collect()}
    assert managers == {1: (20, "South"), 2: (0, "")}
    resolved = {r.manager_id: (r.valid, r.league_id) for r in resolve_league(parsed).collect()}
    assert resolved == {1: (False, 0), 2: (False, 0)}


def test_missing_minutes_default_to_zero(spark):
    raw = RawDocs()
    body = {"elements": [{"id": 7, "stats": {"minutes": None, "influence": "1.5"}}, {"id": 8, "stats": {}}, {"id": None}]}
    raw.add("live", body, gameweek=2)
    stats = flatten_player_stats(current_documents(parse_documents(frame(spark, "raw_docs", raw.rows)), ("live",)))
    got = sorted((r.player_id, r.minutes, r.influence, r.gameweek) for r in stats.collect())
    assert got == [(7, 0, "1.5", 2), (8, 0, "", 2)]
