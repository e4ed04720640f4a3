"""Every job with reference SQL returns the same rows as DuckDB over the same folder."""

from __future__ import annotations

import pytest
from oracle import compare

from gaffer import jobs
from gaffer.reference_sql import reference_sql

NAMES = sorted(reference_sql())
# The folder with nulls, repeated rows and repeated keys, for the jobs most exposed to them.
ODD_NAMES = [
    "quarantine_bad_documents",
    "current_documents",
    "flatten_history",
    "refresh_horizons",
    "sync_history",
    "combined_standings",
    "all_league_tables",
    "squad_changes",
    "resolve_league",
    "player_ownership",
    "landing_freshness",
    "history_reconciliation",
    "backfill_history",
    "parse_manager_ids",
    "manager_registered",
    "compact_landing",
    "all_play_table",
    "ownership_spells",
    "league_groups",
    "manager_profile_changes",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, test_data_dir, name):
    folder = f"{test_data_dir}/sf0.001"
    ok, message = compare(getattr(jobs, name)(spark, folder), folder, reference_sql()[name])
    assert ok, message


@pytest.mark.parametrize("name", ODD_NAMES)
def test_matches_reference_sql_on_odd_rows(spark, test_data_dir, name):
    folder = f"{test_data_dir}/odd"
    ok, message = compare(getattr(jobs, name)(spark, folder), folder, reference_sql()[name])
    assert ok, message
