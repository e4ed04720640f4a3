"""Landed copies are dropped without moving the other documents."""

from __future__ import annotations

from builders import RawDocs, frame

from gaffer.sources.documents import successful_responses


def test_only_copied_bodies_are_shuffled(spark):
    raw = RawDocs()
    for i in range(20):
        raw.add("entry", {"n": i}, manager_id=i, copies=2 if i == 3 else 1, status=500 if i == 4 else 200)
    docs = frame(spark, "raw_docs", raw.rows)
    held = docs.repartition(4)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4096")
    try:
        out = successful_responses(held)
        plan = out._jdf.queryExecution().sparkPlan().toString()
        assert len(out.collect()) == 19
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" not in plan
