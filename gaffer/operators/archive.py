"""What changed between successive fetches of the same document."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaffer.functions import text
from gaffer.sources.documents import KEY_COLUMNS, key_columns, parse_documents
from gaffer.sources.tables import RAW_DOCS

RAW_COLUMNS = [f.name for f in RAW_DOCS.fields]


def _equal(a: DataFrame, b: DataFrame, columns: list[str]) -> Column:
    """Equality in which a null is a value of its own."""
    return reduce(Column.__and__, [a[c].eqNullSafe(b[c]) for c in columns])


def changed_documents(raw: DataFrame) -> DataFrame:
    """Valid documents whose body differs from that of the document fetched just before under the same key.

    The first valid document of a key counts as changed. Copies of a document
    follow it in fetch order with the same body, so they drop out like any
    refetch that brought nothing new. A key's fetches are compared hour by
    hour, each hour starting from the last body of the hour before it, so that
    a key fetched on every page view is spread over many tasks. Only digests
    take part in the comparison between hours.
    """
    hour = [f"_{c}" for c in KEY_COLUMNS] + ["_hour"]
    keyed = (
        parse_documents(raw)
        .where("valid")
        .select(
            *RAW_COLUMNS,
            *[k.alias(f"_{c}") for k, c in zip(key_columns(), KEY_COLUMNS)],
            F.date_trunc("hour", "fetched_at").alias("_hour"),
            F.sha2("body", 256).alias("_digest"),
        )
    )
    last = keyed.groupBy(*hour).agg(F.max(F.struct("fetched_at", "doc_id", "_digest")).alias("_last"))
    earlier = Window.partitionBy(*hour[:-1]).orderBy("_hour")
    carried = last.select(*hour, F.lag("_last._digest").over(earlier).alias("_carried")).where("_carried is not null")
    within = Window.partitionBy(*hour).orderBy("fetched_at", "doc_id", "landed_at")
    compared = keyed.withColumn("_before", F.lag("_digest").over(within))
    joined = compared.join(carried, _equal(compared, carried, hour), "left")
    before = F.coalesce("_before", "_carried")
    return joined.where(before.isNull() | (before != F.col("_digest"))).select(*[compared[c] for c in RAW_COLUMNS])


PROFILE_NAMES = {"team_name": "name", "first_name": "player_first_name", "last_name": "player_last_name"}


def profile_changes(entry_documents: DataFrame, members: DataFrame) -> DataFrame:
    """Registered managers whose names differ between their first and their newest valid entry document.

    ``entry_documents`` has the columns of landed documents. Both ends come
    from one aggregate over narrow rows, which each task applies to its own
    documents first, so a manager looked up on every page view costs no more
    than another. Names are compared exactly: case, white space and the way
    accents are written count.
    """
    names = F.struct(*[text(F.col("doc"), f"$.entry.{field}").alias(name) for name, field in PROFILE_NAMES.items()])
    seen = parse_documents(entry_documents.where("kind = 'entry'")).where("valid")
    seen = seen.select("manager_id", F.struct("fetched_at", "doc_id", names.alias("names")).alias("seen"))
    ends = seen.groupBy("manager_id").agg(F.min("seen").alias("first"), F.max("seen").alias("newest"))
    changed = ends.where(F.col("first.names") != F.col("newest.names")).join(members, "manager_id", "left_semi")
    return changed.select(
        "manager_id",
        F.col("first.fetched_at").alias("first_fetched_at"),
        F.col("newest.fetched_at").alias("newest_fetched_at"),
        *[F.col(f"{end}.names.{n}").alias(f"{age}_{n}") for n in PROFILE_NAMES for age, end in (("old", "first"), ("new", "newest"))],
    )
