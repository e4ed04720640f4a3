"""Standings at many refreshes against one refresh at a time; all documents are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from builders import RawDocs, at, frame
from pyspark.sql import functions as F

from gaffer.plans.landed import Landed
from gaffer.plans.replay import standings_at


def landed_season(seed: int) -> RawDocs:
    """Three managers whose documents change, fail, repeat and land late."""
    rng, raw = random.Random(seed), RawDocs()
    for _ in range(90):
        minutes, late = rng.randrange(0, 500), rng.choice([1, 1, 30, 200])
        manager, week = rng.choice([1, 2, 3]), rng.choice([1, 2, 3])
        kind = rng.choice(["entry", "entry", "picks", "live"])
        history = [{"id": g, "points": rng.randrange(40), "entry": manager, "event": g} for g in range(1, rng.choice([3, 4, 4, 4]))]
        profile = {"name": f"t{manager}", "player_first_name": "A", "player_last_name": "B",
                   "overall_points": rng.randrange(5), "event_points": rng.randrange(3), "league_set": [7]}
        body = {
            "entry": {"entry": profile, "history": history},
            "picks": {"picks": [{"element": rng.randrange(4), "position": k} for k in range(3)]},
            "live": {"elements": [{"id": p, "stats": {"minutes": rng.randrange(90), "assists": 1}} for p in range(rng.randrange(4))]},
        }[kind]
        raw.add(kind, body, manager_id=None if kind == "live" else manager, gameweek=None if kind == "entry" else week,
                minutes=minutes, landed_after=late, status=rng.choice([200, 200, 200, 500]), copies=rng.choice([1, 1, 2]))
    return raw


@pytest.mark.parametrize("seed", [1])
def test_many_refreshes_equal_single_ones(spark, seed):
    docs = frame(spark, "raw_docs", landed_season(seed).rows)
    members = frame(spark, "members", [(m, "t", m, None, "f", "l", "s", 1, 7) for m in (1, 2, 3)])
    leagues = frame(spark, "leagues", [])
    stored = frame(spark, "manager_history", [(9, 70, 70, 0, 0, 1, 1), (9, 71, 71, 0, 0, 1, 1), (8, 3, 3, 0, 0, 2, 2)])
    instants = [at(m) for m in (-5, 130, 200, 300, 400, 900)]
    table = spark.createDataFrame([(t,) for t in instants * 2], "at timestamp")
    got = standings_at(docs, members, leagues, stored, table).collect()
    found = 0
    for instant in instants:
        seen = docs.where(F.col("landed_at") <= F.lit(instant))
        single = Landed(raw=seen, members=members, leagues=leagues, stored_history=stored)
        want = Counter(tuple(r) for r in single.combined_standings(full=True).collect())
        naive = instant.replace(tzinfo=None)
        assert Counter(tuple(r)[1:] for r in got if r.refreshed_at == naive) == want
        found += sum(want.values())
    assert len(got) == found > 5


def test_no_refresh_gives_no_rows(spark):
    tables = [frame(spark, n, []) for n in ("raw_docs", "members", "leagues", "manager_history")]
    assert standings_at(*tables, spark.createDataFrame([], "at timestamp")).count() == 0
