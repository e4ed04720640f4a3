"""Tables that grow with the managers are joined where they are, never sent whole to every executor."""

from __future__ import annotations

import pytest
from gaffer.operators.flatten import flatten_managers, flatten_picks, flatten_player_stats
from gaffer.operators.standings import picked_player_stats
from gaffer.plans import replay

DOCS = ["id AS manager_id", "1 AS gameweek", "parse_json('{}') AS doc", "1 AS since", "CAST(NULL AS INT) AS until"]


@pytest.fixture()
def docs(spark):
    return spark.range(3).selectExpr(*DOCS)


@pytest.fixture()
def managers(spark, docs):
    leagues = spark.range(3).selectExpr("id AS league_id", "'a' AS league_name")
    return flatten_managers(docs, docs.select("manager_id"), leagues)


def joins(df) -> list[str]:
    """The plan's joins, each from its name on."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return [line[line.index(name):] for line in plan.split("\n") for name in [line.strip(" :+-").split(" ")[0]] if "Join" in name]


def test_only_distinct_players_meet_the_statistics(docs):
    plan = picked_player_stats(flatten_player_stats(docs), flatten_picks(docs))._jdf.queryExecution().sparkPlan().toString()
    assert "LeftSemi" in plan and "HashAggregate(keys=[player_id" in plan


def test_replayed_squads_join_statistics_by_a_shuffle(docs):
    found = joins(replay._total_changes(docs, docs))
    assert [(j.split(" ")[0], "BuildRight" in j) for j in found] == [("ShuffledHashJoin", True)]
