"""Compacted documents, changed names and title odds on small tables; all people, teams and scores are made up."""

from __future__ import annotations

from itertools import product

import pytest
from builders import RawDocs, frame

from gaffer import jobs
from gaffer.functions import SEASON_GAMEWEEKS
from gaffer.operators.archive import changed_documents, profile_changes
from gaffer.operators.forecast import player_forecast, title_odds


def entry(name: str, first: str = "Ann", last: str | None = "Lee") -> dict:
    return {"entry": {"name": name, "player_first_name": first, "player_last_name": last}, "history": []}


def test_only_changed_bodies_stay(spark):
    raw = RawDocs()
    kept = [raw.add("entry", entry("A"), manager_id=1, minutes=0, copies=3)]
    raw.add("entry", entry("A"), manager_id=1, minutes=5)
    raw.add("entry", "<html>", manager_id=1, minutes=6)
    raw.add("entry", entry("A"), manager_id=1, minutes=200, landed_after=0.5)
    kept.append(raw.add("entry", entry("B"), manager_id=1, minutes=201, landed_after=900))
    kept.append(raw.add("entry", entry("A"), manager_id=1, minutes=400))
    raw.add("entry", entry("C"), manager_id=1, minutes=401, status=500)
    kept.append(raw.add("entry", entry("A"), manager_id=None, minutes=3))
    raw.add("entry", entry("A"), manager_id=None, minutes=90)
    kept += [raw.add("picks", {"picks": []}, manager_id=1, gameweek=g) for g in (None, 1, 2)]
    landed = frame(spark, "raw_docs", raw.rows).repartition(4)
    once = changed_documents(landed)
    assert sorted(r.doc_id for r in once.collect()) == sorted(kept)
    assert once.columns == landed.columns and once.exceptAll(landed).isEmpty()
    assert sorted(changed_documents(once).collect()) == sorted(once.collect())


def test_names_are_compared_exactly_between_first_and_newest(spark):
    raw = RawDocs()
    names = {1: ["Café", "Café"], 2: ["A", "B", "A"], 3: ["Team", "team "], 4: ["Only"], 9: ["X", "Y"]}
    for manager, teams in names.items():
        for k, team in enumerate(teams):
            raw.add("entry", entry(team), manager_id=manager, minutes=k)
    raw.add("entry", entry("late", last=None), manager_id=4, minutes=-5, copies=2)
    raw.add("entry", '{"entry": {"name": "cut', manager_id=3, minutes=50)
    members = frame(spark, "members", [(m, "t", m, None, "f", "l", "s", 1, 7) for m in (1, 1, 2, 3, 4, 5)])
    got = {r.manager_id: r for r in profile_changes(frame(spark, "raw_docs", raw.rows), members).collect()}
    assert {m: (r.old_team_name, r.new_team_name) for m, r in got.items()} == {
        1: ("Café", "Café"), 3: ("Team", "team "), 4: ("late", "Only")
    }
    assert (got[4].old_last_name, got[4].new_last_name) == ("", "Lee")


def enumerated_odds(totals: dict[int, int], scores: dict[int, list[int]], remaining: int) -> dict[int, float]:
    """Every possible end of the season, one by one."""
    ends = {m: [totals[m] + sum(d) for d in product(scores[m], repeat=remaining)] for m in totals}
    won, n = dict.fromkeys(totals, 0), 0
    for end in product(*ends.values()):
        n += 1
        for m, total in zip(totals, end):
            won[m] += total == max(end)
    return {m: w / n for m, w in won.items()}


@pytest.mark.parametrize("block", [500, 1])
@pytest.mark.parametrize("remaining", [0, 2])
def test_odds_equal_enumeration(spark, block, remaining):
    totals = {1: 100, 2: 103, 3: 96, 4: -20, 5: 50}
    scores = {1: [3, 3, 9], 2: [-2, 0, 5], 3: [12, 1], 4: [40], 5: [1, 2]}
    league = {1: 10, 2: 10, 3: 10, 4: 10, 5: 11}
    managers = spark.createDataFrame(
        [(m, league[m], t) for m, t in totals.items()] + [(6, 0, 900), (7, 10, 900)],
        "manager_id long, league_id long, overall_points long",
    )
    last = SEASON_GAMEWEEKS - remaining
    history = spark.createDataFrame(
        [(m, last - k, p) for m, own in {**scores, 6: [5]}.items() for k, p in enumerate(own)],
        "manager_id long, gameweek int, points long",
    )
    got = {r.manager_id: r for r in title_odds(managers, history, block).collect()}
    together = enumerated_odds({m: totals[m] for m in (1, 2, 3, 4)}, scores, remaining)
    assert got.keys() == {1, 2, 3, 4, 5}
    for m, odds in {**together, 5: 1.0}.items():
        assert got[m].win_probability == pytest.approx(odds, abs=1e-9)
        assert got[m].expected_points == pytest.approx(totals[m] + remaining * sum(scores[m]) / len(scores[m]))


def test_odds_without_rows(spark):
    none = spark.createDataFrame([], "manager_id long, league_id long, overall_points long")
    assert title_odds(none, spark.createDataFrame([], "manager_id long, gameweek int, points long")).count() == 0


def test_forecasts_use_earlier_gameweeks_only(spark):
    schema = "player_id long, gameweek int, total_points long"
    rows = [(p, g, (p * 7 + g * g * 5) % 11 + p % 4) for p in range(1, 40) for g in (1, 2, 3, 5, 6) if p % 5 or g > 2]
    rows += [(1, 2, 4), (1, None, 9), (1, 39, 9)]

    def forecast(given):
        return {(r.player_id, r.gameweek): r for r in player_forecast(spark.createDataFrame(given, schema)).collect()}

    found = forecast(rows)
    first = {p: min(g for q, g, _ in rows if q == p and g) for p in range(1, 40)}
    assert set(found) == {(p, g) for p in first for g in (2, 3, 5, 6, 7) if g > first[p]}
    assert found[1, 2].actual_points == sum(x for p, g, x in rows if (p, g) == (1, 2))
    assert found[1, 7].actual_points is None
    changed = forecast([(p, g, x if g and g < 5 else 1000 * p) for p, g, x in rows if (p, g) != (3, 5)])
    for key, row in found.items():
        assert row.predicted_points == row.predicted_points
        if key[1] <= 5:
            assert changed[key].predicted_points == pytest.approx(row.predicted_points)
    assert forecast([]) == {}
    assert [r.predicted_points for r in forecast([(1, 1, 3), (1, 38, 5)]).values()] == [3.0]


def test_forecasts_beat_each_players_own_mean(spark, test_data_dir):
    """By two per cent at least, in root mean squared error."""
    stats = jobs.flatten_player_stats(spark, f"{test_data_dir}/sf0.001").select("player_id", "gameweek", "total_points")
    table = player_forecast(stats).where("actual_points IS NOT NULL").toPandas()
    points = stats.toPandas()
    both = table.merge(points, on="player_id", suffixes=("", "_before")).query("gameweek_before < gameweek")
    plain = both.groupby(["player_id", "gameweek"]).total_points.mean().rename("plain").reset_index()
    table = table.merge(plain, on=["player_id", "gameweek"])
    errors = [((table[c] - table.actual_points) ** 2).mean() ** 0.5 for c in ("predicted_points", "plain")]
    assert len(table) > 1000 and errors[0] < 0.98 * errors[1], errors
