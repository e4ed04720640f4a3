"""Exports, the versioned store, rerunnable refresh jobs, approximate bounds and plan shape.

Names and ids in the hand-built rows are made up for the tests.
"""

from __future__ import annotations

import glob
from collections import Counter

from pyspark.sql import functions as F

from gaffer import jobs
from gaffer.plans import refresh
from gaffer.sources.export import export_csv, read_export
from gaffer.sources.store import TableStore
from gaffer.sources.tables import Inputs


def _standings_rows(spark, rows):
    schema = (
        "manager_id bigint, pos int, league string, team_name string, manager string, gw bigint, pts bigint, "
        "dif bigint, mp bigint, gs bigint, a bigint, cs bigint, best_gw bigint, worst_gw bigint, avg_gw decimal(20,3)"
    )
    return spark.createDataFrame(rows, schema)


def test_csv_quoting_round_trip(spark, scratch):
    from decimal import Decimal

    table = _standings_rows(
        spark,
        [
            (1, 1, "North", 'X"Y,Z', "  A B ", 5, 10, 0, 1, 1, 1, 1, 5, 5, Decimal("5.000")),
            (2, 2, "", "LINE\nBREAK", None, 4, 9, -1, 1, 1, 1, 1, 4, 4, Decimal("0.045")),
        ],
    )
    export_csv(table, f"{scratch}/csv")
    text = "".join(open(f).read() for f in sorted(glob.glob(f"{scratch}/csv/part-*.csv")))
    assert '1,North,"X""Y,Z",  A B ,5,10,0,1,1,1,1,5,5,5.000' in text
    assert '2,,"LINE\nBREAK",,4,9,-1,1,1,1,1,4,4,0.045' in text
    back = read_export(spark, f"{scratch}/csv").orderBy("line").collect()
    assert [r.team_name for r in back] == ['X"Y,Z', "LINE\nBREAK"]
    assert [r.manager for r in back] == ["  A B ", None]
    assert [r.line for r in back] == [1, 2]


def test_export_job_round_trips(spark, test_data_dir):
    folder = f"{test_data_dir}/sf0.001"
    lines = jobs.export_standings_csv(spark, folder).orderBy("line").collect()
    table = jobs.combined_standings(spark, folder).orderBy(F.desc("pts"), "gw", "manager_id").collect()
    assert [r.pos for r in lines] == [str(r.pos) for r in table]
    assert [r.avg_gw for r in lines] == [format(r.avg_gw, "f") for r in table]


def test_store_switches_all_tables_together(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    a = spark.range(3).withColumnRenamed("id", "x")
    store.write_tables({"t1": a, "t2": a}, "v1")
    assert store.read("t1").count() == 3
    b = spark.range(5).withColumnRenamed("id", "x")
    store.write_version(b, "t1", "v2")  # written but never committed: a failed run
    assert store.read("t1").count() == 3
    store.write_tables({"t1": b}, "v2")
    assert store.read("t1").count() == 5 and store.read("t2").count() == 3
    path = store.write_version(b, "t1", "v2")
    assert path.endswith("version=v2")
    store.append(a, "log", "p1")
    store.append(b, "log", "p2")
    store.append(b, "log", "p2")  # a replayed append adds nothing
    assert store.read("log").count() == 8 and store.read("t2").count() == 3
    for k in range(6, 12):  # commits are ordered as numbers, not as text
        assert store.commit({"t2": path}) == k
    assert store.newest()[0] == 11 and store.read("t2").count() == 5


def test_full_refresh_rerun_is_identical(spark, test_data_dir, scratch):
    inputs = Inputs(spark, f"{test_data_dir}/sf0.001")
    store = TableStore(spark, f"{scratch}/store")
    first = {r.table_name: r.n_rows for r in refresh.full_refresh(spark, inputs, store).collect()}
    before = store.manifest()
    second = {r.table_name: r.n_rows for r in refresh.full_refresh(spark, inputs, store).collect()}
    after = store.manifest()
    assert first == second
    for name in refresh.REFRESHED_TABLES:
        old_rows = Counter(spark.read.parquet(*before[name]).collect())
        assert Counter(spark.read.parquet(*after[name]).collect()) == old_rows, name
    assert "leagues" not in store.manifest() and "members" not in store.manifest()
    assert store.read("quarantine").count() == jobs.quarantine_bad_documents(spark, inputs.root).count()


def test_onboarding_rerun_registers_nothing(spark, test_data_dir, scratch):
    inputs = Inputs(spark, f"{test_data_dir}/sf0.01")
    store = TableStore(spark, f"{scratch}/store")
    out = refresh.onboard_managers(spark, inputs, store).collect()
    leagues_after = store.read("leagues")
    if leagues_after is not None:
        assert leagues_after.select("league_id").distinct().count() == leagues_after.count()
    again = refresh.onboard_managers(spark, inputs, store).collect()
    assert not [r for r in again if r.league_registered and r.valid and r.manager_id not in {o.manager_id for o in out}]
    registry_before = store.manifest().get("members")
    refresh.onboard_managers(spark, inputs, store)
    assert store.manifest().get("members") == registry_before


def test_flagship_plan_has_no_python_or_single_partition_step(spark, test_data_dir):
    df = jobs.combined_standings(spark, f"{test_data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Single-partition exchanges may only carry aggregates (per-value counts,
    # partial maxima), never manager rows.
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "Aggregate" in lines[i + 1], lines[i + 1]


def test_current_document_choice_limits_before_the_shuffle(spark, test_data_dir):
    picks = jobs.flatten_picks(spark, f"{test_data_dir}/sf0.001")
    plan = picks._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "EqualTo(kind,picks)" in plan


def test_rerun_counts_match(spark, test_data_dir):
    folder = f"{test_data_dir}/sf0.001"
    a = Counter(jobs.sync_history(spark, folder).collect())
    b = Counter(jobs.sync_history(spark, folder).collect())
    assert a == b
