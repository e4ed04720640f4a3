"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaffer.session import saved


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has long columns ``a`` and ``b``; direction, repeats and
    self-links do not matter. Returns ``node, root`` for every node that has
    a link to another one; nodes without links are absent, and an empty table
    gives an empty one.

    Alternating large-star and small-star steps point every node at ever
    smaller neighbours until each component is one star. A step is an
    aggregate and a join per node, never a gathered neighbourhood, so a node
    with very many links costs no single task, and each round is written to
    the shared folder.
    """
    edges = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "components",
    )
    state = _state(edges)
    for _ in range(max_rounds):
        edges = saved(_small_star(_large_star(edges)), "components")
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def _state(edges: DataFrame) -> tuple:
    """Count and an order-free checksum, equal only when a round changed nothing."""
    mixed = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.bit_xor(mixed), F.sum(F.shiftright(mixed, 20))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Point each larger neighbour of a node at the smallest node around it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()
