"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated pseudo-randomly (random signs and fast Hadamard
transforms); the axis it then lies closest to is its hash. Several rotations
joined make a bucket, and several buckets per table are probed. Vectors that
meet in a bucket are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaffer.llm.common import map_arrow, saved
from gaffer.operators.components import connected_components

TABLES = 8
ROTATIONS = 3
PROBES = 4
#: Vectors compared at once; a fuller bucket is cut into blocks that are compared pairwise.
BLOCK_VECTORS = 256


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of each row; the length is a power of two."""
    size, half = x.shape[1], 1
    while half < size:
        x = x.reshape(len(x), -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), size)
        half *= 2
    return x / np.sqrt(size)


def bucket_keys(unit: np.ndarray, tables: int = TABLES, rotations: int = ROTATIONS, probes: int = PROBES) -> np.ndarray:
    """Bucket keys of unit vectors, ``probes`` for each table, the own bucket first.

    The further probes replace the hash of one rotation by its second-best
    axis, the closest runners-up first.
    """
    count, width = unit.shape
    size = 1 << max(1, (width - 1).bit_length())
    padded = np.zeros((count, size))
    padded[:, :width] = unit
    rng = np.random.default_rng(width)
    keys = np.empty((count, tables, probes), np.int64)
    rows = np.arange(count)
    for table in range(tables):
        best, second, loss = [], [], []
        for _ in range(rotations):
            x = padded
            for _ in range(3):
                x = _hadamard(x * rng.choice([-1.0, 1.0], size))
            order = np.argpartition(-np.abs(x), 1, axis=1)[:, :2]
            strength = np.abs(x[rows[:, None], order])
            first = strength.argmax(axis=1)
            axes = [order[rows, first], order[rows, 1 - first]]
            best.append(axes[0] * 2 + (x[rows, axes[0]] > 0))
            second.append(axes[1] * 2 + (x[rows, axes[1]] > 0))
            loss.append(strength[rows, first] - strength[rows, 1 - first])
        nearest = np.argsort(np.column_stack(loss), axis=1, kind="stable")
        for probe in range(probes):
            key = np.full(count, table * 4096 + width, np.int64)
            for k in range(rotations):
                swapped = nearest[:, probe - 1] == k if 0 < probe <= rotations else np.zeros(count, bool)
                key = key * (2 * size) + np.where(swapped, second[k], best[k])
            keys[:, table, probe] = key
    return keys.reshape(count, tables * probes)


def _units(column: pa.Array) -> np.ndarray:
    """Rows of equal-length vectors, scaled to length one in double precision."""
    x = np.array(column.to_pylist(), np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        widths = np.array([len(v) for v in batch["embedding"].to_pylist()])
        for width in np.unique(widths):
            some = batch.take(pa.array(np.flatnonzero(widths == width)))
            keys = bucket_keys(_units(some["embedding"]))
            yield pa.RecordBatch.from_pydict({"first_id": some["first_id"], "keys": pa.array(keys.tolist())})


def _linked_pairs(x: np.ndarray, left: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of vectors that link, each pair both ways; only across the two sides if there are two."""
    near = x @ x.T >= threshold
    near |= near.T
    np.fill_diagonal(near, False)
    return np.nonzero(near if left.all() else near & (left[:, None] != left[None, :]))


def _smallest_around(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest id that links ``a``-``b`` reach from each position."""
    label = ids.copy()
    while True:
        spread = label.copy()
        np.minimum.at(spread, a, label[b])
        if (spread == label).all():
            return label
        label = spread


def _found_links(rows: pa.Table, bounds: np.ndarray, threshold: float) -> pa.RecordBatch:
    """Links of all bucket blocks in ``rows``: per vector the linked copies, and the smallest id around it.

    A pair that meets in several buckets is counted in the one with the smallest key.
    """
    ids, copies, key, block, one, two = (
        rows[c].to_numpy() for c in ("first_id", "copies", "key", "block", "one", "two")
    )
    left = (one == two) | (block == one)
    vectors = rows["embedding"].combine_chunks()
    pairs = [np.zeros((2, 0), np.int64)]
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a > 1 and (one[a] == two[a] or left[a:b].any() and not left[a:b].all()):
            pairs.append(np.array(_linked_pairs(_units(vectors.slice(a, b - a)), left[a:b], threshold)) + a)
    a, b = np.concatenate(pairs, axis=1)
    used, place = np.unique(np.concatenate((a, b)), return_inverse=True)
    links = np.zeros(len(ids), np.int64)
    if len(used):
        keys = bucket_keys(_units(vectors.take(pa.array(used))))
        for at in range(0, len(a), 1 << 18):
            some = slice(at, at + (1 << 18))
            of_a, of_b = keys[place[: len(a)][some]], keys[place[len(a) :][some]]
            smallest = np.full(len(of_a), np.iinfo(np.int64).max)
            for k in range(keys.shape[1]):
                common = (of_b == of_a[:, k : k + 1]).any(axis=1)
                smallest = np.where(common, np.minimum(smallest, of_a[:, k]), smallest)
            own = smallest == key[a[some]]
            np.add.at(links, a[some][own], copies[b[some][own]])
    roots = _smallest_around(ids, a, b)
    return pa.RecordBatch.from_pydict({"first_id": ids[used], "links": links[used], "root": roots[used]})


def _compare_blocks(threshold: float):
    """Walk over rows sorted by bucket block and compare the vectors of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            bounds = _block_starts(held)
            yield _found_links(held, bounds, threshold)
            held = held.slice(int(bounds[-1]))
        if held is not None:
            yield _found_links(held, np.append(_block_starts(held), len(held)), threshold)

    return run


def _block_starts(rows: pa.Table) -> np.ndarray:
    """First row of each bucket block."""
    key, one, two = (rows[c].to_numpy() for c in ("key", "one", "two"))
    change = (key[1:] != key[:-1]) | (one[1:] != one[:-1]) | (two[1:] != two[:-1])
    return np.concatenate(([0], np.flatnonzero(change) + 1)).astype(np.int64)


def near_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` per row of ``vectors`` (``vec_id, embedding``).

    Two vectors link at a cosine of ``threshold`` or more. ``n_links`` counts
    the other rows linked directly, ``component_id`` is the smallest ``vec_id``
    reachable and ``kept`` marks its own row. Vectors that are null, empty,
    zero or hold a null or non-finite component link with nothing, as do
    vectors of different lengths. Equal vectors are compared once; a bucket
    of any size is compared in full, block by block. Repeated rows count as
    rows of their own; other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    usable = F.expr(
        "embedding is not null and exists(embedding, x -> x <> 0) and "
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    marked = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    distinct = saved(
        marked.where("usable").groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")),
        "vectors",
    )
    keyed = saved(
        map_arrow(distinct, _with_keys, "first_id long, keys array<long>").select(
            "first_id", F.explode(F.array_distinct("keys")).alias("key")
        ),
        "vector-keys",
    )
    blocks = (F.col("members") / BLOCK_VECTORS).cast("int") + 1
    full = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1").select("key", blocks.alias("blocks"))
    block = F.pmod(F.xxhash64("first_id"), F.col("blocks")).cast("int")
    placed = keyed.join(full, "key").withColumn("block", block)
    pairs = placed.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "key", "first_id", "block", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two")
    )
    ready = (
        pairs.join(distinct, "first_id")
        .repartition("key", "one", "two")
        .sortWithinPartitions("key", "one", "two")
        .select("key", "one", "two", "block", "first_id", "copies", "embedding")
    )
    found = saved(map_arrow(ready, _compare_blocks(threshold), "first_id long, links long, root long"), "vector-links")
    roots = connected_components(found.select(F.col("first_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("first_id").agg(F.sum("links").alias("links"))
    classes = (
        distinct.join(links, "first_id", "left")
        .join(roots.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select(
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "first_id").alias("component_id"),
        )
    )
    linked = marked.where("usable").join(classes, "embedding").select("vec_id", "n_links", "component_id")
    alone = marked.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
