"""Landed API documents: validity, quarantine and the current document per key.

A landed row carries the request keys and the response body. Each body is
parsed once into a ``VARIANT`` (``try_parse_json``); validity, shape checks
and all later field extraction read that variant, so no document is parsed
twice. Rows with the same ``doc_id`` are copies of one document.

The current document of a key is chosen with ``row_number() == 1`` over the
key, which Spark plans as a partial ``WindowGroupLimit`` before the shuffle:
only one candidate per key and map partition crosses the network, so a key
fetched millions of times (a showcase manager) does not skew the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaffer.session import saved

KINDS = ("entry", "league", "fixtures", "picks", "live")
KEY_COLUMNS = ["kind", "manager_id", "league_id", "gameweek"]

# Which request columns identify a document of each kind.
_KEY_OF_KIND = {
    "entry": ("manager_id",),
    "league": ("league_id",),
    "fixtures": ("gameweek",),
    "live": ("gameweek",),
    "picks": ("manager_id", "gameweek"),
}


def _uses(column: str) -> Column:
    kinds = [k for k, cols in _KEY_OF_KIND.items() if column in cols]
    return F.col("kind").isin(*kinds)


def key_columns() -> list[Column]:
    """The document key: kind plus the request columns that apply to it, others null."""
    return [
        F.col("kind"),
        F.when(_uses("manager_id"), F.col("manager_id")).cast("bigint").alias("manager_id"),
        F.when(_uses("league_id"), F.col("league_id")).cast("bigint").alias("league_id"),
        F.when(_uses("gameweek"), F.col("gameweek")).cast("int").alias("gameweek"),
    ]


def _is_object(doc: Column, path: str) -> Column:
    return F.try_variant_get(doc, path, "struct<>").isNotNull()


def _is_array(doc: Column, path: str) -> Column:
    # Any array passes, since elements of another type become null; variants would each be copied.
    return F.try_variant_get(doc, path, "array<boolean>").isNotNull()


def _shape_ok(framed: Column) -> Column:
    """Whether the first element of the parsed frame has the shape of its kind."""
    kind = F.col("kind")
    return (
        F.when(kind == "entry", _is_object(framed, "$[0].entry"))
        .when(kind == "league", _is_object(framed, "$[0].league"))
        .when(kind == "picks", _is_array(framed, "$[0].picks"))
        .when(kind == "live", _is_array(framed, "$[0].elements"))
        .when(kind == "fixtures", _is_array(framed, "$[0]"))
        .otherwise(F.lit(False))
    )


def parse_documents(raw: DataFrame) -> DataFrame:
    """Add ``doc`` (parsed body), ``reason`` and ``valid`` to landed rows.

    ``reason`` is ``status`` for a failed fetch, ``malformed`` for a body that
    is not JSON (cut off, empty, an HTML page), ``shape`` for JSON of the wrong
    shape for its kind, and null for a usable document. Failed fetches are
    not parsed at all. The whole body must be one JSON value: parsed between a
    bracket and a closing marker, a body with anything after its value fails.
    A name that an object repeats is legal; the last one counts, for which this
    sets ``spark.sql.variant.allowDuplicateKeys`` in the session.

    The parsed value comes out of a generator of one row. A filter on it, such
    as ``valid``, then reads that value; pushed below a plain column, it would
    parse the body again for each use.
    """
    raw.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    framed = F.expr("try_parse_json('[' || body || ',\"end\"]')")
    alone = F.expr("try_variant_get(_framed, '$[1]', 'string') = 'end' AND try_variant_get(_framed, '$[2]', 'variant') IS NULL")
    raw = raw.select("*", F.explode(F.array(F.when(F.col("status") == 200, framed))).alias("_framed"))
    reason = (
        F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit("status"))
        .when(~F.coalesce(alone, F.lit(False)), F.lit("malformed"))
        .when(~_shape_ok(F.col("_framed")), F.lit("shape"))
    )
    doc = F.when(alone, F.expr("try_variant_get(_framed, '$[0]', 'variant')"))
    parsed = raw.withColumns({"doc": doc, "reason": reason}).drop("_framed")
    return parsed.withColumn("valid", F.col("reason").isNull())


def one_per_document(df: DataFrame) -> DataFrame:
    """Keep one landed row per ``doc_id`` (copies are identical)."""
    w = Window.partitionBy("doc_id").orderBy("landed_at")
    return df.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")


def quarantine(raw: DataFrame) -> DataFrame:
    """One row per unusable document: doc_id, kind, status, fetched_at, reason."""
    cols = ["doc_id", "kind", "status", "fetched_at", "reason"]
    bad = parse_documents(raw).where(~F.col("valid")).select(*cols, "landed_at")
    return one_per_document(bad).select(*cols)


def successful_responses(raw: DataFrame) -> DataFrame:
    """Landed rows whose fetch returned status 200, one per document; bodies unchecked.

    Copies are rare, so their ids are found on the id column alone and only
    their bodies are shuffled. The ids are written first: their true size then
    lets the bodies of all other documents stay where they are.
    """
    good = raw.where(F.col("status") == 200)
    counts = good.groupBy("doc_id").agg(F.count("*").alias("_n"))
    repeated = saved(counts.where("_n > 1").select("doc_id"), "copies")
    single = good.join(repeated, "doc_id", "left_anti").select(*raw.columns)
    return single.unionByName(one_per_document(good.join(repeated, "doc_id", "left_semi")).select(*raw.columns))


def current_documents(parsed: DataFrame, kinds: tuple[str, ...] | None = None) -> DataFrame:
    """The newest valid document of every key: greatest fetched_at, ties to greatest doc_id.

    ``parsed`` comes from :func:`parse_documents`. A newer failed fetch never
    displaces an older valid one, because validity leads the ordering; a key
    whose winner is invalid has no valid document at all and is dropped.
    Output keeps the key columns, ``doc_id``, ``fetched_at`` and ``doc``.
    """
    df = parsed if kinds is None else parsed.where(F.col("kind").isin(*kinds))
    keyed = df.select(*key_columns(), "doc_id", "fetched_at", "valid", "doc")
    w = Window.partitionBy(*KEY_COLUMNS).orderBy(F.desc("valid"), F.desc("fetched_at"), F.desc("doc_id"))
    top = keyed.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    return top.where(F.col("valid")).drop("_rank", "valid")


def current_documents_at_two(
    parsed: DataFrame, kinds: tuple[str, ...], one: Column, other: Column
) -> tuple[DataFrame, DataFrame]:
    """:func:`current_documents` of ``kinds`` as they were at two instants, from one pass that is written once.

    Per key this keeps the newest valid document up to the earlier instant and
    the newest one between both. They are reduced before the shuffle.
    """
    seen = parsed.where(F.col("kind").isin(*kinds) & F.col("valid") & (F.col("fetched_at") <= F.greatest(one, other)))
    document, mark = F.struct("doc_id", "fetched_at", "doc"), F.struct("fetched_at", "doc_id")
    early = F.col("fetched_at") <= F.least(one, other)
    keyed = seen.select(*key_columns(), document.alias("document"), mark.alias("mark"), early.alias("early"))

    def newest(wanted: Column) -> Column:
        return F.max_by("document", F.when(wanted, F.col("mark")))

    written = saved(
        keyed.groupBy(*KEY_COLUMNS).agg(newest(F.col("early")).alias("earlier"), newest(~F.col("early")).alias("later")),
        "current",
    )

    def at(instant: Column) -> DataFrame:
        current = F.when(F.col("later.fetched_at") <= instant, F.col("later")).otherwise(F.col("earlier"))
        return written.select(*KEY_COLUMNS, current.alias("_current")).where("_current is not null").select(
            *KEY_COLUMNS, "_current.*"
        )

    return at(one), at(other)


def current_document_index(parsed: DataFrame) -> DataFrame:
    """Per key with a valid document: the current doc_id and fetched_at, and n_fetches.

    n_fetches counts distinct doc_id of the key, valid or not. Only narrow
    columns are aggregated, so the hash aggregate combines map-side.
    """
    keyed = parsed.select(*key_columns(), "doc_id", "fetched_at", "valid")
    best = F.max(F.when(F.col("valid"), F.struct("fetched_at", "doc_id")))
    agg = keyed.groupBy(*KEY_COLUMNS).agg(best.alias("_best"), F.count_distinct("doc_id").alias("n_fetches"))
    return agg.where(F.col("_best").isNotNull()).select(
        *KEY_COLUMNS,
        F.col("_best.doc_id").alias("doc_id"),
        F.col("_best.fetched_at").alias("fetched_at"),
        "n_fetches",
    )


def valid_documents(parsed: DataFrame, kind: str) -> DataFrame:
    """Every valid document of one kind, once per doc_id."""
    df = parsed.where(F.col("kind") == kind)
    w = Window.partitionBy("doc_id").orderBy(F.desc("valid"))
    top = df.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1)
    return top.where(F.col("valid")).drop("_copy")
