"""Near-duplicate documents by SimHash fingerprints and one-wildcard segment variants.

Two 64-bit fingerprints that differ in at most two bits, cut into two halves,
have a half that differs in at most one bit. Every fingerprint is therefore
indexed under each of its halves with one bit replaced by a wildcard; linked
fingerprints meet under at least one such key and are verified there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaffer.llm.common import map_batches, saved, texts_of
from gaffer.operators.components import connected_components

SEED = 42
#: Distinct fingerprints that may share a key before their links are found by one-bit neighbours.
BUCKET_ROWS = 128
_HASHES_AT_ONCE = 1 << 17


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a UTF-8 text: a bit is 1 if it is set in over half of the shingles' hashes.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case. A text of fewer words than a shingle is one shingle; without words
    the fingerprint is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(shingle_words, len(words))
    stops = ends[width - 1 :]
    starts = np.concatenate(([0], ends[: len(stops) - 1] + 1))
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(stops), _HASHES_AT_ONCE):
        pairs = zip(starts[at : at + _HASHES_AT_ONCE].tolist(), stops[at : at + _HASHES_AT_ONCE].tolist())
        hashes = np.array([digest(joined[s:e], SEED) for s, e in pairs], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(stops)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fp`` per row of ``docs``; ``fp`` holds the 64 bits as a signed long. Null text has no words."""
    return _with_fingerprints(docs.select(F.col("doc_id").cast("long"), "text"), shingle_words, "doc_id long")


def _with_fingerprints(docs: DataFrame, shingle_words: int, others: str) -> DataFrame:
    """The columns of the schema ``others``, which are all of ``docs`` but its text, and ``fp``."""

    def of_batch(batch: pa.RecordBatch) -> dict[str, object]:
        values = np.array([fingerprint(t, shingle_words) for t in texts_of(batch["text"])], np.uint64)
        return {name: batch[name] for name in batch.schema.names if name != "text"} | {"fp": values.view(np.int64)}

    return map_batches(docs, "text", of_batch, f"{others}, fp long")


def _variants(fps: DataFrame) -> DataFrame:
    """Each fingerprint under its 64 keys: half, wildcard position and the other 31 bits of that half."""
    slot = F.explode(F.sequence(F.lit(0), F.lit(63))).alias("slot")
    half = "shiftrightunsigned(fp, int(32 * (slot div 32))) & 4294967295"
    key = F.expr(f"({half} & ~shiftleft(1L, slot % 32)) | shiftleft(bigint(slot), 32)")
    return fps.select("fp", slot).select("fp", "slot", key.alias("key"))


def _differing(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def fingerprint_links(fps: DataFrame, max_bits: int = 2, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``a, b`` that join all distinct fingerprints at ``max_bits`` (0 to 2) or fewer differing bits.

    Every link between two fingerprints is in the result or implied by a path
    of others in it, so components are exact. Keys shared by up to
    ``bucket_rows`` fingerprints are joined and verified. Fingerprints under a
    fuller key, as a large group of near copies has, are instead grouped under
    their one-bit neighbours: two of them share such a neighbour exactly when
    they differ in at most two bits, and at most 65 share one.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    if max_bits == 0:
        return fps.select(F.col("fp").alias("a"), F.col("fp").alias("b")).limit(0)
    keys = saved(
        _variants(fps)
        .groupBy("key")
        .agg(F.count("*").alias("n"), F.min("fp").alias("lo"), F.max("fp").alias("hi"), F.bit_xor("fp").alias("all"))
        .where("n > 1"),
        "simhash-keys",
    )
    # Two or three fingerprints are told by their extremes and their exclusive or, without a join.
    middle = F.when(F.col("n") == 3, F.expr("lo ^ hi ^ all"))
    sides = [("lo", "hi"), ("lo", "mid"), ("mid", "hi")]
    paired = F.explode(F.array(*[F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in sides])).alias("pair")
    small = keys.where("n <= 3").withColumn("mid", middle).select(paired).select("pair.*")
    small = small.where(_differing("a", "b") <= max_bits)
    fuller = saved(keys.where("n > 3").select("key", "n"), "simhash-fuller-keys")
    shared = saved(_variants(fps).join(fuller, "key"), "simhash-variants")
    few = shared.where(F.col("n") <= bucket_rows)
    left, right = few.select("key", "slot", F.col("fp").alias("a")), few.select("key", F.col("fp").alias("b"))
    # Equal halves meet under all 32 wildcards; only the first of those keys reports them.
    reported = F.expr("slot % 32 = 0 OR (shiftrightunsigned(a ^ b, int(32 * (slot div 32))) & 4294967295) <> 0")
    met = left.join(
        right,
        (left["key"] == right["key"]) & (F.col("a") < F.col("b")) & (_differing("a", "b") <= max_bits) & reported,
    ).select("a", "b")
    full = shared.where(F.col("n") > bucket_rows).select("fp").distinct()
    return small.union(met).union(_neighbour_links(full, max_bits)).distinct()


def _neighbour_links(fps: DataFrame, max_bits: int) -> DataFrame:
    flip = F.explode(F.sequence(F.lit(0), F.lit(64))).alias("flip")
    around = fps.select("fp", flip).select(
        "fp", F.when(F.col("flip") == 64, F.col("fp")).otherwise(F.expr("fp ^ shiftleft(1L, flip)")).alias("near")
    )
    groups = around.groupBy("near").agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1)
    if max_bits == 1:  # then only the centre itself is near enough to each of the others
        groups = groups.where(F.array_contains("fps", F.col("near"))).withColumn("hub", F.col("near"))
    else:
        groups = groups.withColumn("hub", F.array_min("fps"))
    return groups.select(F.col("hub").alias("a"), F.explode("fps").alias("b")).where("a <> b")


def _rooted(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``distinct``, which holds each ``fp`` once, with the ``root`` fingerprint of its component."""
    roots = connected_components(fingerprint_links(distinct.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    return distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fp, component_id`` per row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at
    most ``max_bits`` differing bits, the document's own included. Copies are
    reduced to one fingerprint first. Null and empty texts have fingerprint 0
    and link like any other; repeated rows come back repeated; rows with a
    null id come back in the component of their text. Other columns of
    ``docs`` are ignored.
    """
    marked = saved(fingerprints(docs, shingle_words), "simhash")
    first = saved(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    rooted = _rooted(first, max_bits)
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = rooted.join(named, "root").select("fp", "component_id")
    return marked.join(classes, "fp").select("doc_id", "fp", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of each group of near copies in ``docs``, with all its columns.

    The row with the smallest ``doc_id`` stays, or any row of a group without
    ids. Rows are told apart by a digest of id and text, so different texts
    under one id, or under none, each keep a row.
    """
    digest = F.sha2(F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.coalesce("text", F.lit(""))), 256)
    keyed = docs.select(F.col("doc_id").cast("long"), "text", digest.alias("simhash_row"))
    marked = _with_fingerprints(keyed, shingle_words, "doc_id long, simhash_row string")
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "simhash_row")).alias("first")
    first = saved(marked.groupBy("fp").agg(smallest), "simhash-distinct")
    kept = _rooted(first, max_bits).groupBy("root").agg(F.min("first").alias("first")).select("first.simhash_row")
    rows = docs.withColumn("simhash_row", digest).join(kept, "simhash_row", "left_semi").dropDuplicates(["simhash_row"])
    return rows.select(*docs.columns)
