"""Documents filed by kind and day as they land; all documents are made up."""

from __future__ import annotations

from datetime import date

from builders import RawDocs, frame
from pyspark.sql import DataFrame

from gaffer.sources.store import TableStore
from gaffer.streaming.jobs import file_documents_stream, filed_documents

KINDS = ["entry", "Entry", "entry ", "", None, "a/b=c%", "none", "picks"]


def folders_opened(df: DataFrame) -> str:
    """The scan's condition on folders, which decides what is opened."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("PartitionFilters: [")[1].split("], PushedFilters")[0]


def test_each_document_is_filed_once_under_its_kind_and_day(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    assert filed_documents(store).count() == 0
    raw = RawDocs()
    for k, kind in enumerate(KINDS):
        raw.add(kind, "body", manager_id=None, minutes=k * 200, copies=2, status=500 if k % 2 else 200)
    rows = frame(spark, "raw_docs", raw.rows)
    for part in ("doc_id <= 5", "doc_id >= 4", "doc_id = 1"):
        rows.where(part).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        query = file_documents_stream(spark, f"{scratch}/landing", store, f"{scratch}/checkpoint", {"availableNow": True}, 1)
        query.awaitTermination()
    filed = filed_documents(store)
    assert sorted(filed.drop("fetch_day").collect()) == sorted(rows.distinct().select(filed.drop("fetch_day").columns).collect())
    assert all(r.fetch_day == r.fetched_at.date() for r in filed.collect())
    for kind in KINDS:
        if kind is not None:
            found = filed_documents(store, kind)
            assert [r.kind for r in found.collect()] == [kind]
            assert "(filed_as#" in folders_opened(found)
    one_day = filed_documents(store, day=date(2027, 1, 22))
    assert one_day.count() == 2 and "= 2027-01-22" in folders_opened(one_day)
