"""Standings, gaps and views on a small hand-built season.

Seven made-up managers in three made-up leagues over three gameweeks. The
case covers a tie on points, a late joiner, an empty last name, a manager
who ranks but has no matched picks, one with the most points but no row at
the latest gameweek, and one with no history at all.
"""

from __future__ import annotations

import pytest
from builders import RawDocs, at, write_tables
from pyspark.sql import functions as F

from gaffer import jobs
from gaffer.operators.history import managers_with_gaps, missing_gameweeks
from gaffer.sources.export import export_csv

LEAGUES = {10: "North", 20: "South", 30: "East"}
# manager: league, team, first, last, overall, gw points, history per gameweek, picks (gameweek, player, position)
MANAGERS = {
    1: (10, "red fox", "ann", "lee", 150, 50, [60, 40, 50], [(1, 101, 1), (2, 101, 1), (3, 102, 12)]),
    2: (10, "blue owl", "bo", "kim", 120, 45, [45, 30, 45], [(1, 102, 1), (3, 101, 1)]),
    3: (20, "green elk", "cy", "ray", 120, 30, [None, 90, 30], [(2, 101, 1), (3, 103, 1), (3, 999, 2)]),
    4: (20, "grey cat", "di", "", 100, 33, [33, 34, 33], [(1, 103, 1)]),
    5: (30, "gold bee", "ed", "fox", 140, 40, [50, 50, 40], []),
    6: (10, "pink ant", "flo", "day", 200, 0, [110, 90, None], [(1, 104, 1)]),
    7: (30, "teal eel", "gus", "orr", 0, 0, [None, None, None], []),
}
# (player, gameweek): minutes, goals, assists, clean sheets
STATS = {
    (101, 1): (90, 1, 0, 1),
    (101, 2): (80, 0, 1, 0),
    (101, 3): (90, 2, 0, 0),
    (102, 1): (45, 0, 0, 0),
    (102, 3): (30, 1, 1, 0),
    (103, 1): (90, 0, 0, 1),
    (103, 3): (60, 0, 2, 1),
    (104, 1): (90, 0, 0, 0),
    (105, 1): (90, 3, 0, 0),
}

# Ids typed into the form, by request: some known, some unknown, some no ids at all.
FORMS = {7: ["3", "1", "abc", "999", "1"], 8: ["abc", None]}


def _league_rows():
    return [
        (lid, 1, True, None, 90, "post", "UTC", 0, False, 16, 4, name, "h", 1, 38, "yes", "free")
        for lid, name in LEAGUES.items()
    ]


def _member_rows():
    return [
        (m, team, 900000 + m, None, first, last, "XX", 1, league)
        for m, (league, team, first, last, *_rest) in MANAGERS.items()
    ]


def _history_rows():
    rows = []
    for m, (*_, history, _picks) in MANAGERS.items():
        total = 0
        for gw, pts in enumerate(history, start=1):
            if pts is not None:
                total += pts
                rows.append((m * 100 + gw, pts, total, 0, 0, m, gw))
    return rows


def build(spark, root, extra=None):
    raw = RawDocs()
    for m, (league, team, first, last, overall, gw_pts, history, picks) in MANAGERS.items():
        hist = [
            {"id": m * 100 + gw, "points": p, "total_points": 0, "entry": m, "event": gw}
            for gw, p in enumerate(history, start=1)
            if p is not None
        ]
        entry = {
            "id": m,
            "name": team,
            "player_first_name": first,
            "player_last_name": last,
            "overall_points": overall,
            "event_points": gw_pts,
            "league_set": [league],
        }
        raw.add("entry", {"history": hist, "entry": entry}, manager_id=m, minutes=5)
        by_gw = {}
        for gw, player, pos in picks:
            by_gw.setdefault(gw, []).append({"element": player, "position": pos, "multiplier": 1})
        for gw, squad in by_gw.items():
            raw.add("picks", {"picks": squad, "entry_history": {}, "subs": []}, manager_id=m, gameweek=gw, minutes=6)
    for gw in (1, 2, 3):
        elements = [
            {"id": p, "stats": {"minutes": v[0], "goals_scored": v[1], "assists": v[2], "clean_sheets": v[3]}}
            for (p, g), v in STATS.items()
            if g == gw
        ]
        raw.add("live", {"elements": elements}, gameweek=gw, minutes=7)
        fixtures = [{"id": gw * 10 + i, "event": gw, "started": True, "finished": True} for i in range(2)]
        raw.add("fixtures", fixtures, gameweek=gw, minutes=8)
    if extra:
        extra(raw)
    return write_tables(
        spark,
        root,
        raw_docs=raw.rows,
        leagues=_league_rows(),
        members=_member_rows(),
        manager_history=_history_rows(),
        id_requests=[(number, k, at(9), text) for number, texts in FORMS.items() for k, text in enumerate(texts)],
    )


@pytest.fixture(scope="module")
def season(spark, tmp_path_factory):
    return build(spark, str(tmp_path_factory.mktemp("season")))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_combined_standings_csv(spark, season, scratch):
    table = jobs.combined_standings(spark, season)
    export_csv(table, f"{scratch}/out")
    lines = [ln for f in sorted(__import__("glob").glob(f"{scratch}/out/part-*.csv")) for ln in open(f).read().splitlines()]
    header = "POS.,L.,TEAM NAME,MANAGER,GW,PTS,DIF,MP,GS,A,CS,BEST GW,WORST GW,AVG GW"
    assert [ln for ln in lines if ln != header] == [
        "1,North,RED FOX,ANN L,50,150,0,200,2,2,1,60,40,50.000",
        "3,South,GREEN ELK,CY R,30,120,-30,140,0,3,1,90,30,60.000",
        "3,North,BLUE OWL,BO K,45,120,0,135,2,0,0,45,30,40.000",
        "5,South,GREY CAT,DI ,33,100,-20,90,0,0,1,34,33,33.333",
    ]
    assert lines[0] == header


def test_league_standings_keep_global_rank(spark, season):
    north = jobs.league_standings(spark, season, [10])
    assert rows(north, "manager_id", "pos", "dif") == [(1, 1, 0), (2, 3, -30)]
    south = jobs.league_standings(spark, season, [20])
    assert rows(south, "manager_id", "pos", "dif") == [(3, 3, 0), (4, 5, -20)]
    assert jobs.league_standings(spark, season, [30]).count() == 0
    assert jobs.league_standings(spark, season, []).count() == 0


def test_all_league_tables_match_single_leagues(spark, season):
    every = jobs.all_league_tables(spark, season)
    for league in LEAGUES:
        one = jobs.league_standings(spark, season, [league])
        assert rows(every.where(F.col("league_id") == league), "manager_id", "pos", "dif") == rows(
            one, "manager_id", "pos", "dif"
        )


def test_display_rank_by_league(spark, season):
    out = jobs.display_rank(spark, season, "")
    assert rows(out, "display_rank", "manager_id") == [(1, 1), (2, 2), (3, 3), (4, 4)]


def test_picked_player_stats_drop_unpicked(spark, season):
    kept = jobs.picked_player_stats(spark, season)
    assert {r.player_id for r in kept.collect()} == {101, 102, 103, 104}
    assert kept.count() == len(STATS) - 1


def test_gaps_and_missing(spark, season):
    stored = spark.read.parquet(f"{season}/manager_history.parquet")
    members = spark.read.parquet(f"{season}/members.parquet")
    assert rows(managers_with_gaps(stored, 3), "manager_id") == [(3,), (6,)]
    assert rows(managers_with_gaps(stored, 3, members), "manager_id") == [(3,), (6,), (7,)]
    missing = missing_gameweeks(stored.where(F.col("manager_id").isin(3, 6)), members.where(F.col("manager_id").isin(3, 6)), 3)
    assert rows(missing, "manager_id", "gameweek") == [(3, 1), (6, 3)]
    assert missing_gameweeks(stored, members, 0).count() == 0


def test_search_and_page(spark, season):
    found = jobs.search_standings(spark, season, "south  grey")
    assert rows(found, "manager_id") == [(4,)]
    assert jobs.search_standings(spark, season, "").count() == 4
    assert rows(jobs.search_standings(spark, season, "33.333"), "manager_id") == [(4,)]
    page = jobs.page_standings(spark, season, page=1, size=3)
    assert rows(page, "row_no", "manager_id") == [(1, 1), (2, 3), (3, 2)]
    assert jobs.page_standings(spark, season, page=3, size=3).count() == 0
    by_team = jobs.sort_standings(spark, season, "team_name")
    assert rows(by_team, "row_no", "team_name") == [(1, "BLUE OWL"), (2, "GREEN ELK"), (3, "GREY CAT"), (4, "RED FOX")]


def test_rank_and_gap_rules(spark, season):
    ranked = jobs.rank_managers(spark, season)
    assert rows(ranked, "manager_id", "pos") == [(1, 1), (2, 3), (3, 3), (4, 5), (5, 2)]
    gaps = jobs.points_gap(spark, season)
    difs = {r.manager_id: r.dif for r in gaps.collect()}
    assert difs == {1: 0, 5: -10, 3: -20, 2: 0, 4: -20}
    assert sum(difs.values()) == 100 - 150


def test_changed_history_upserts_one_row_per_key(spark, scratch):
    def corrected(raw):
        # A later fetch of manager 2 reports 44 points for gameweek 3 instead of 45.
        hist = [{"id": 200 + g, "points": p, "entry": 2, "event": g} for g, p in ((1, 45), (2, 30), (3, 44))]
        raw.add("entry", {"history": hist, "entry": {"id": 2, "league_set": [10]}}, manager_id=2, minutes=30)

    root = build(spark, scratch, corrected)
    full = jobs.sync_history(spark, root, full=True)
    mine = rows(full.where(F.col("manager_id") == 2), "gameweek", "points")
    assert mine == [(1, 45), (2, 30), (3, 44)]
    again = jobs.sync_history(spark, root, full=False)
    assert rows(again.where(F.col("manager_id") == 2), "gameweek", "points") == [(1, 45), (2, 30), (3, 45)]


def test_page_for_ids_typed_into_the_form(spark, season):
    def page(*args, **options):
        return rows(jobs.standings_page(spark, season, *args, **options), "display_rank", "league", "manager_id", "pos")

    whole = [(1, "North", 1, 1), (2, "North", 2, 3), (3, "South", 3, 3), (4, "South", 4, 5)]
    assert page() == page(7) == whole
    assert page(7, page=2, size=3) == whole[3:]
    assert page(7, search="SOUTH cat") == [(1, "South", 4, 5)]
    assert page(8) == []
