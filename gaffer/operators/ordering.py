"""Order-dependent operators that scale past a single partition.

An unpartitioned window (``rank() OVER (ORDER BY pts DESC)``) sends every row
to one task. The helpers here compute the same results from small
aggregates instead:

* competition rank and points gap only depend on the distinct values being
  ranked, so they are computed over the per-value counts (a table bounded by
  the number of distinct point totals) and joined back;
* row numbering over a total order uses one written copy of the range-partitioned
  rows, per-partition counts (one row per partition) and offsets;
* "value of the previous row" uses a two-level scheme: a window within a
  coarse bucket of the order key, plus the last value of the preceding
  bucket from a table with one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaffer.session import saved

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def competition_rank(
    df: DataFrame, value: str, out: str = "pos", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``out`` = 1 + number of rows (in the same partition) with a strictly greater ``value``."""
    part = list(partition_by)
    counts = df.groupBy(*part, value).agg(F.count("*").alias("_n"))
    higher = Window.partitionBy(*part).orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(*part, value, (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + 1).cast("int").alias(out))
    return df.join(ranks, [*part, value])


def points_gap(
    df: DataFrame,
    value: str,
    tie_order: Sequence[str],
    out: str = "dif",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``out`` = value minus the previous row's value, rows ordered by value descending.

    Ties on ``value`` are ordered by ``tie_order`` ascending. Only the first
    row of a group of equal values can differ from the row above, so the gap
    is computed once per distinct value and given to that first row; the
    rest get 0, as does the first row of each partition.
    """
    part = list(partition_by)
    ties = F.struct(*tie_order)
    firsts = df.groupBy(*part, value).agg(F.min(ties).alias("_first"))
    w = Window.partitionBy(*part).orderBy(F.desc(value))
    gaps = firsts.withColumn("_gap", F.coalesce(F.col(value) - F.lag(value).over(w), F.lit(0)))
    joined = df.join(gaps, [*part, value])
    dif = F.when(ties == F.col("_first"), F.col("_gap")).otherwise(F.lit(0)).cast("bigint")
    return joined.withColumn(out, dif).drop("_first", "_gap")


def number_rows(df: DataFrame, order: Sequence[Column], out: str = "row_no") -> DataFrame:
    """Add ``out`` = 1-based position of each row in ``order``, which must be a total order.

    Rows are range-partitioned on the order, sorted within partitions and
    written once with their partition and local position. Both the partition
    sizes (one row each, broadcast) and the rows come from that copy: planned
    twice, the range bounds would be sampled twice and could disagree.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright(F.col("_mid"), _LOCAL_BITS).alias("_part"),
        (F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))).alias("_local"),
    )
    tagged = saved(tagged, "numbering")
    sizes = tagged.groupBy("_part").agg(F.count("*").alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(out, (F.col("_offset") + F.col("_local") + 1).cast("bigint")).drop(
        "_mid", "_part", "_local", "_offset"
    )


def previous_value(
    df: DataFrame, order: str, value: str, out: str, bucket: Column | None = None
) -> DataFrame:
    """Add ``out`` = ``value`` of the previous row in ``order`` and ``_has_prev``.

    ``order`` must be unique. ``bucket`` is a coarse, order-preserving
    function of it (default: the UTC day of a timestamp).
    """
    b = F.date_trunc("day", F.col(order)) if bucket is None else bucket
    keyed = df.withColumn("_bucket", b)
    inner = Window.partitionBy("_bucket").orderBy(order)
    local = keyed.select(
        "*",
        F.lag(value).over(inner).alias("_lag"),
        F.lag(order).over(inner).isNotNull().alias("_has_local"),
    )
    tails = keyed.groupBy("_bucket").agg(F.max_by(value, order).alias("_tail"))
    prior = tails.select("_bucket", F.lag("_tail").over(Window.orderBy("_bucket")).alias("_carry"),
                         F.lag("_bucket").over(Window.orderBy("_bucket")).isNotNull().alias("_has_carry"))
    joined = local.join(prior, "_bucket")
    return joined.select(
        *df.columns,
        F.when(F.col("_has_local"), F.col("_lag")).otherwise(F.col("_carry")).alias(out),
        (F.col("_has_local") | F.col("_has_carry")).alias("_has_prev"),
    )
