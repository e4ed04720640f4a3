"""The scalable order operators agree with Spark's plain (single-partition) windows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from gaffer.operators.ordering import competition_rank, number_rows, points_gap, previous_value


def _table(spark, n=400, seed=7):
    rnd = random.Random(seed)
    rows = [(i, rnd.randint(0, 40), rnd.randint(0, 5), rnd.randint(1, 4)) for i in range(n)]
    return spark.createDataFrame(rows, "manager_id bigint, pts bigint, gw bigint, league_id bigint")


def test_rank_equals_rank_window(spark):
    df = _table(spark)
    plain = df.withColumn("pos", F.rank().over(Window.orderBy(F.desc("pts"))))
    ours = competition_rank(df, "pts", "pos")
    assert sorted(ours.select("manager_id", "pos").collect()) == sorted(plain.select("manager_id", "pos").collect())


def test_rank_within_partitions(spark):
    df = _table(spark)
    plain = df.withColumn("pos", F.rank().over(Window.partitionBy("league_id").orderBy(F.desc("pts"))))
    ours = competition_rank(df, "pts", "pos", partition_by=["league_id"])
    assert sorted(ours.select("manager_id", "pos").collect()) == sorted(plain.select("manager_id", "pos").collect())


def test_gap_equals_lag_window(spark):
    df = _table(spark)
    for part in ([], ["league_id"]):
        w = Window.partitionBy(*part).orderBy(F.desc("pts"), "gw", "manager_id")
        plain = df.withColumn("dif", F.coalesce(F.col("pts") - F.lag("pts").over(w), F.lit(0)))
        ours = points_gap(df, "pts", ["gw", "manager_id"], partition_by=part)
        assert sorted(ours.select("manager_id", "dif").collect()) == sorted(plain.select("manager_id", "dif").collect())
    total = points_gap(df, "pts", ["gw", "manager_id"]).agg(F.sum("dif")).first()[0]
    lo, hi = df.agg(F.min("pts"), F.max("pts")).first()
    assert total == lo - hi


def test_number_rows_equals_row_number(spark):
    df = _table(spark).repartition(5)
    order = [F.desc("pts"), F.asc("gw"), F.asc("manager_id")]
    plain = df.withColumn("row_no", F.row_number().over(Window.orderBy(*order)))
    ours = number_rows(df, order)
    assert sorted(ours.select("manager_id", "row_no").collect()) == sorted(plain.select("manager_id", "row_no").collect())


def test_previous_value_equals_lag(spark):
    rnd = random.Random(3)
    t0 = datetime(2027, 1, 22)
    rows = [(t0 + timedelta(minutes=15 * i + rnd.random()), rnd.random() < 0.4) for i in range(600)]
    df = spark.createDataFrame(rows, "t timestamp, v boolean")
    plain = df.withColumn("p", F.lag("v").over(Window.orderBy("t"))).withColumn("has", F.lag("t").over(Window.orderBy("t")).isNotNull())
    ours = previous_value(df, "t", "v", "p")
    got = sorted((r.t, r.p, r._has_prev) for r in ours.collect())
    want = sorted((r.t, r.p, r.has) for r in plain.collect())
    assert got == want
