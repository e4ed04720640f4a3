"""Jobs that need current documents several times parse the landed ones once; all documents are made up."""

from __future__ import annotations

from collections import Counter

import pytest
from builders import at, frame
from pyspark.sql import functions as F
from test_replay_plan import landed_season

from gaffer.plans.landed import REFRESH_KINDS, Landed
from gaffer.sources.store import TableStore
from gaffer.streaming.jobs import refresh_tables


@pytest.fixture()
def landed(spark):
    return Landed(
        raw=frame(spark, "raw_docs", landed_season(2).rows),
        members=frame(spark, "members", [(m, "t", m, None, "f", "l", "s", 1, 7) for m in (1, 2, 3)]),
        leagues=frame(spark, "leagues", []),
        stored_history=frame(spark, "manager_history", [(9, 70, 70, 0, 0, 1, 1)]),
    )


def parses(df) -> bool:
    return "parse_json" in df._jdf.queryExecution().optimizedPlan().toString()


def test_two_instants_share_one_parse(landed):
    columns = ["kind", "manager_id", "gameweek", "doc_id", "fetched_at"]
    instants = [F.lit(at(400)), F.lit(at(150))]
    for instant, view in zip(instants, landed.at_two(*instants)):
        alone = Landed(raw=landed.raw, members=landed.members, leagues=landed.leagues, as_of=instant,
                       stored_history=landed.stored_history)
        for kind in REFRESH_KINDS:
            got, want = view.current(kind), alone.current(kind)
            assert not parses(got)
            assert Counter(got.select(columns).collect()) == Counter(want.select(columns).collect()) != Counter()


def test_tables_of_a_refresh_share_one_parse(spark, landed, scratch):
    refresh_tables(TableStore(spark, scratch), landed, "one", full=True)
    assert not any(parses(landed.current(kind)) for kind in REFRESH_KINDS)
