"""Replaying standings at an instant: after the last fetch it is the current table."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from gaffer import jobs


def test_as_of_after_last_fetch_is_current(spark, test_data_dir):
    folder = f"{test_data_dir}/sf0.001"
    later = jobs.standings_as_of(spark, folder, as_of=datetime(2100, 1, 1))
    assert Counter(later.collect()) == Counter(jobs.combined_standings(spark, folder).collect())


def test_movement_ends_at_current_positions(spark, test_data_dir):
    folder = f"{test_data_dir}/sf0.001"
    moves = jobs.rank_movement(spark, folder).where(F.col("pos_after").isNotNull())
    current = jobs.combined_standings(spark, folder)
    assert Counter((r.manager_id, r.pos_after) for r in moves.collect()) == Counter(
        (r.manager_id, r.pos) for r in current.collect()
    )
    both = jobs.rank_movement(spark, folder).where(F.col("pos_before").isNotNull() & F.col("pos_after").isNotNull())
    assert all(r.moved == r.pos_before - r.pos_after for r in both.collect())


def test_nothing_fetched_yet_gives_no_rows(spark, test_data_dir):
    folder = f"{test_data_dir}/sf0.001"
    assert jobs.standings_as_of(spark, folder, as_of=datetime(2000, 1, 1)).count() == 0
