"""The prefix trie of conversations: which openings they share, and what sharing them saves.

Conversations that begin alike can share the work on their common turns. Every
distinct opening is a node of the trie. Blocks of turns are hashed first, and
conversations are grouped by the digests of their successive blocks. Only
where the blocks after one opening differ are their turns looked at one by
one; anywhere else a block's turns have the same conversations as the block.

A node belongs to the smallest conversation that begins with it, so each
conversation owns the lower end of its path. Totals over a subtree then are
sums over the conversations of its top node of what each of them owns, and no
task ever holds a subtree, an opening's conversations or a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaffer.llm.common import map_arrow, saved

BLOCK_TURNS = 4
#: Turns of one conversation that one task puts in order; longer ones are joined up by the sections' totals.
SECTION_TURNS = 4096
#: Conversation ids whose texts are joined at once.
JOINED_IDS = 1 << 14
NODE = ["depth", "a", "b"]


def _with_earlier(
    df: DataFrame, place: Column, order: list[Column], values: dict[str, Column], total: Callable[[Column], Column],
    add: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add each of ``values`` totalled over the earlier rows of the same conversation.

    ``place`` puts rows into sections that follow ``order``. A section's rows
    are summed by a window, and the sections before it by their totals, which
    only conversations of several sections have.
    """
    df = df.withColumn("_section", F.floor(place / SECTION_TURNS))
    here = Window.partitionBy("conv_id", "_section").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    above = Window.partitionBy("conv_id").orderBy("_section").rowsBetween(Window.unboundedPreceding, -1)
    sections = df.groupBy("conv_id", "_section").agg(*[total(v).alias(n) for n, v in values.items()])
    carried = sections.select(
        "conv_id", "_section", F.lag(F.lit(True)).over(Window.partitionBy("conv_id").orderBy("_section")).alias("_later"),
        *[total(F.col(n)).over(above).alias(f"_{n}") for n in values],
    ).where("_later")
    joined = df.join(carried, ["conv_id", "_section"], "left")
    zero = F.lit(0).cast("long")
    sums = {n: add(F.coalesce(total(v).over(here), zero), F.coalesce(f"_{n}", zero)) for n, v in values.items()}
    return joined.select(*[c for c in df.columns if c != "_section"], *[s.alias(n) for n, s in sums.items()])


def _sum(df: DataFrame, place: Column, order: list[Column], **values: Column) -> DataFrame:
    return _with_earlier(df, place, order, values, F.sum, lambda x, y: x + y)


def _digests(turns: Column) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a block's turns at their place in the conversation."""
    return tuple(F.xxhash64(F.lit(seed), F.col("block"), turns) for seed in (1, 2))


def _blocks(turns: DataFrame) -> DataFrame:
    """One row for each conversation and block: its turns, and digests of all turns before it and up to its end.

    The digest of an opening is the exclusive or of its blocks' digests, each
    of which depends on the block's place.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        *[F.xxhash64(F.lit(seed), role, text).alias(n) for seed, n in ((1, "a"), (2, "b"))],
        F.length(text).cast("long").alias("n_chars"),
    )
    order = [F.asc_nulls_first("turn"), F.col("a"), F.col("b")]
    place = F.coalesce("turn", F.lit(-(1 << 62)))
    numbered = _sum(saved(hashed, "conversations"), place, order, at=F.lit(1).cast("long"))
    blocks = (
        numbered.groupBy("conv_id", F.expr(f"at div {BLOCK_TURNS}").alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("at", "a", "b", "n_chars"))).alias("turns"))
        .withColumns(dict(zip(("own_a", "own_b"), _digests(F.col("turns")))))
    )
    own = {"before_a": F.col("own_a"), "before_b": F.col("own_b")}
    placed = _with_earlier(blocks, F.col("block"), [F.col("block")], own, F.bit_xor, lambda x, y: x.bitwiseXOR(y))
    return placed.select(
        "conv_id", "block", "turns", "before_a", "before_b",
        (F.expr(f"block * {BLOCK_TURNS}") + F.size("turns")).alias("depth"),
        F.expr("before_a ^ own_a").alias("a"),
        F.expr("before_b ^ own_b").alias("b"),
    )


def _branches(blocks: DataFrame) -> DataFrame:
    """Distinct blocks after each opening, with ``lone`` where all conversations go on with the same one."""
    opening = ["block", "before_a", "before_b"]
    branches = blocks.groupBy(*opening, *NODE, "turns").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")
    )
    branches = saved(branches, "conversations")
    lone = (
        branches.groupBy(*opening)
        .agg(F.count("*").alias("_n"), *[F.min(c).alias(c) for c in NODE])
        .where("_n = 1")
        .select(*NODE, F.lit(True).alias("_lone"))
    )
    return branches.join(lone, NODE, "left").withColumn("lone", F.coalesce("_lone", F.lit(False))).drop("_lone")


def _turn_nodes(branches: DataFrame, totals: dict[str, Callable[[str], Column]]) -> DataFrame:
    """One row for each turn node of the blocks, with its parent and ``totals`` of the branches.

    A lone block hands its totals to all of its turns. Where blocks diverge,
    turns with equal digests are one node and their totals are put together.
    """
    turns = branches.select("*", F.posexplode("turns").alias("_at", "_turn"))

    def digest(length: Column, which: int) -> Column:
        before = F.col(("before_a", "before_b")[which])
        return F.when(length == 0, before).otherwise(
            before.bitwiseXOR(_digests(F.slice("turns", F.lit(1), length))[which])
        )

    at = F.col("_at")
    nodes = turns.select(
        "lone",
        (F.col("block") * BLOCK_TURNS + at + 1).alias("depth"),
        digest(at + 1, 0).alias("a"),
        digest(at + 1, 1).alias("b"),
        digest(at, 0).alias("parent_a"),
        digest(at, 1).alias("parent_b"),
        F.col("_turn.n_chars").alias("n_chars"),
        *totals,
    )
    same = {c: F.min for c in ("parent_a", "parent_b", "n_chars")}
    together = nodes.where("not lone").groupBy(*NODE).agg(*[f(c).alias(c) for c, f in {**same, **totals}.items()])
    return nodes.where("lone").select(*together.columns).unionByName(together)


def _ends(blocks: DataFrame, conversations: DataFrame) -> DataFrame:
    """The node at which each conversation ends; the root for one without turns."""
    last = blocks.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end")).select("conv_id", "end.*")
    zero = F.lit(0).cast("long")
    empty = conversations.join(last, "conv_id", "left_anti").select("conv_id", *[zero.alias(c) for c in NODE])
    return last.unionByName(empty)


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's ending conversations: their ids in ascending order, joined by commas.

    The ids are put into texts in parallel. A hash needs its input in order,
    so one task reads the texts of a node one after another, keeping none.
    """
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string"))
    stretch = F.floor(F.col("conv_id") / JOINED_IDS).alias("stretch")
    joined = ends.groupBy(*NODE, stretch).agg(F.array_join(ids, ",").alias("ids"))
    texts = joined.repartition(*NODE).sortWithinPartitions(*NODE, "stretch")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch[c].to_pylist() for c in (*NODE, "ids"))):
                if key == node:
                    digest.update(b",")
                else:
                    if node is not None:
                        done.append((*node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256()
                digest.update(ids.encode())
            yield _digest_rows(done)
        if node is not None:
            yield _digest_rows([(*node, digest.hexdigest())])

    return map_arrow(texts.select(*NODE, "ids"), run, "depth long, a long, b long, ends_sha256 string")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    types = [pa.int64()] * 3 + [pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [*NODE, "ends_sha256"])


def _parent_owners(nodes: DataFrame) -> DataFrame:
    """``parent_conv_id`` of every node but the root.

    Below the top of its owner's path a node has its parent's owner. The tops
    look theirs up. Parents with more than a thousandth of all nodes as
    children, of which there are fewer than a thousand, are broadcast.
    """
    inner = nodes.where("depth > 0 and owned_above > 0").select(*NODE, F.col("conv_id").alias("parent_conv_id"))
    tops = nodes.where("depth > 0 and owned_above = 0").select(
        *NODE, (F.col("depth") - 1).alias("_depth"), F.col("parent_a").alias("_a"), F.col("parent_b").alias("_b")
    )
    parents = nodes.where("n_children > 0").select(
        *[F.col(c).alias(f"_{c}") for c in NODE], F.col("conv_id").alias("parent_conv_id"), "n_children"
    )
    busy = F.col("n_children") > nodes.count() // 1000
    key = [f"_{c}" for c in NODE]
    hubs = F.broadcast(parents.where(busy))
    found = tops.join(hubs, key).unionByName(tops.join(hubs, key, "left_anti").join(parents.where(~busy), key))
    return inner.unionByName(found.select(*inner.columns))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct opening of the conversations in ``turns`` (``conv_id, turn, role, text``).

    Turns are ordered by ``turn``, null first, and equal numbers by a hash of
    role and text; a null role or text is empty. ``conversations`` may name
    further ``conv_id``, which have no turns. Rows without a ``conv_id`` are
    left out, other columns are ignored, and without any conversation there
    are no nodes.

    A node is named by ``conv_id``, the smallest conversation that begins with
    it, and ``depth``, its number of turns; the root is the empty opening.
    Further columns are ``parent_conv_id`` (null for the root), ``n_convs``
    (conversations that begin so), ``n_children``, ``n_leaves`` (childless
    nodes of its subtree, itself included), ``saved_chars`` (characters of all
    turns of its subtree that need not be worked on again) and ``ends_sha256``
    (digest of the ids of the conversations that end there). Openings are told
    apart by 128-bit digests.
    """
    blocks = saved(_blocks(turns), "conversations")
    ids = blocks.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long")).dropna())
    ids = saved(ids.distinct(), "conversations")
    branches = _branches(blocks)
    zero = F.lit(0).cast("long")
    root = ids.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
    nothing = {c: zero for c in (*NODE, "parent_a", "parent_b", "n_chars")}
    nodes = _turn_nodes(branches, {"n_convs": F.sum, "conv_id": F.min}).unionByName(root.withColumns(nothing))
    nodes = saved(nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("n_chars")), "conversations")

    children = nodes.where("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b")
    ).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", zero))
    above = {"saved_above": F.col("saved"), "owned_above": F.lit(1).cast("long")}
    nodes = saved(_sum(nodes, F.col("depth"), [F.col("depth")], **above), "conversations")

    owned = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.count_if(F.col("n_children") == 0).alias("n_leaves"))
    sums = [F.sum(c).alias(c) for c in ("saved", "n_leaves")]
    of_branch = blocks.select("conv_id", *NODE).join(owned, "conv_id").groupBy(*NODE).agg(*sums)
    below = _turn_nodes(branches.join(of_branch, NODE), {"saved": F.sum, "n_leaves": F.sum})
    whole = owned.agg(*sums).where("n_leaves > 0").withColumns({c: zero for c in NODE})
    below = below.select(*whole.columns).unionByName(whole).withColumnRenamed("saved", "saved_below")

    none = hashlib.sha256().hexdigest()
    described = (
        nodes.join(below, NODE)
        .join(_parent_owners(nodes), NODE, "left")
        .join(_end_digests(_ends(blocks, ids)), NODE, "left")
    )
    return described.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("saved_below") - F.col("saved_above")).alias("saved_chars"),
        F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"),
    )
