"""Exact row positions without a single-partition window.

``row_number()`` over a window without ``partitionBy`` moves every row into
one task, and a window partitioned by a party puts a hot party (a third of
all orders) into one task as well. ``with_position`` ranks rows instead by a
range-partitioned sort over the full sort key, so a hot group is spread over
many tasks:

1. range-partition on (group keys, order keys) into a fixed number of
   partitions and sort inside each one;
2. tag each row with its partition and its consecutive id in the partition,
   and checkpoint, which freezes the assignment against recomputation;
3. count rows per (group, partition) -- a table no larger than groups plus
   partitions -- and turn the counts into running offsets per group;
4. position = offset of the (group, partition) + rank inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ranked_partitions(df: DataFrame, order: Sequence[Column],
                      by: Sequence[str] = ()) -> DataFrame:
    """Range-partition and sort ``df``; tag rows with ``_pid`` and ``_mid``.

    The result is checkpointed in the shared folder, so the tags stay fixed
    if an executor is lost later.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = [F.col(b).asc_nulls_first() for b in by] + list(order)
    # Range partitioning samples its input in a job of its own before the
    # shuffle reads it again; keeping the input for the two passes saves
    # computing it twice. It is released once the checkpoint is written.
    # A DataFrame that the caller keeps already is left as it is.
    kept = df.storageLevel != StorageLevel.NONE
    src = df if kept else df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Without an explicit count, adaptive execution may merge small
        # neighbouring ranges (order is kept); the checkpoint freezes the
        # partition tags, so both later passes see the same partitions.
        tagged = (src.repartitionByRange(*keys)
                  .sortWithinPartitions(*keys)
                  .withColumn("_pid", F.spark_partition_id())
                  .withColumn("_mid", F.monotonically_increasing_id()))
        return tagged.checkpoint(eager=True)
    finally:
        if not kept:
            src.unpersist()


def with_position(df: DataFrame, order: Sequence[Column],
                  by: Sequence[str] = (), name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column numbering rows of each ``by`` group in ``order``.

    ``order`` must end in a unique key for positions to be reproducible.
    """
    cols = df.columns
    tagged = ranked_partitions(df, order, by)
    stats = (tagged.groupBy(*by, "_pid")
             .agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0")))
    w = (Window.partitionBy(*by).orderBy("_pid")
         .rowsBetween(Window.unboundedPreceding, -1))
    stats = stats.select(*by, "_pid", "_m0",
                         F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    if not by:
        # One row per partition: bounded by the partition count, not the data.
        stats = F.broadcast(stats)
    t, s = tagged.alias("t"), stats.alias("s")
    cond = F.col("t._pid") == F.col("s._pid")
    for b in by:
        cond = cond & F.col(f"t.{b}").eqNullSafe(F.col(f"s.{b}"))
    return (t.join(s, cond)
            .select(*[F.col(f"t.{c}") for c in cols],
                    (F.col("s._off") + F.col("t._mid") - F.col("s._m0") + 1)
                    .cast("bigint").alias(name)))


def numbered(rows: DataFrame, keys: DataFrame, order: Sequence[Column],
             key: str = "id") -> DataFrame:
    """``rows`` with their ``position`` in ``order``.

    ``keys`` holds the unique ``key`` of every row and the columns of
    ``order``; only these are sorted and checkpointed, and the positions meet
    the wide rows in a join.
    """
    return rows.join(with_position(keys, order).select(key, "position"), key)


def newest_first(created: str = "created_at", key: str = "id") -> list[Column]:
    """Order newest first, NULL times first, then key ascending."""
    return [F.col(created).desc_nulls_first(), F.col(key).asc_nulls_last()]


def oldest_first(created: str = "created_at", key: str = "id") -> list[Column]:
    """Order oldest first, NULL times last, then key ascending."""
    return [F.col(created).asc_nulls_last(), F.col(key).asc_nulls_last()]


def with_running_sums(df: DataFrame, sums: dict[str, str], order: Sequence[Column],
                      by: Sequence[str] = ()) -> DataFrame:
    """Add, for each (name, column) of ``sums``, the sum of ``column`` over the
    rows of the ``by`` group up to and including this row, in ``order`` (which
    must end in a unique key).

    Same plan as ``with_position``: a range-partitioned sort spreads a hot
    group over many partitions; sums run inside each (group, partition)
    slice, and per-slice totals become offsets for the later slices.
    """
    cols = df.columns
    tagged = ranked_partitions(df, order, by)
    inner = (Window.partitionBy(*by, "_pid").orderBy("_mid")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    summed = tagged.withColumns({f"_local_{n}": F.sum(c).over(inner) for n, c in sums.items()})
    stats = tagged.groupBy(*by, "_pid").agg(
        *(F.sum(c).alias(f"_total_{n}") for n, c in sums.items()))
    w = (Window.partitionBy(*by).orderBy("_pid")
         .rowsBetween(Window.unboundedPreceding, -1))
    stats = stats.select(*by, "_pid", *(F.sum(f"_total_{n}").over(w).alias(f"_off_{n}")
                                        for n in sums))
    if not by:
        stats = F.broadcast(stats)
    t, s = summed.alias("t"), stats.alias("s")
    cond = F.col("t._pid") == F.col("s._pid")
    for b in by:
        cond = cond & F.col(f"t.{b}").eqNullSafe(F.col(f"s.{b}"))
    return t.join(s, cond).select(
        *[F.col(f"t.{c}") for c in cols],
        *((F.coalesce(F.col(f"s._off_{n}"), F.lit(0).cast(df.schema[c].dataType))
           + F.col(f"t._local_{n}")).alias(n) for n, c in sums.items()))


def with_running_sum(df: DataFrame, value: str, order: Sequence[Column],
                     by: Sequence[str] = (), name: str = "running_sum") -> DataFrame:
    """Add ``name``, the running sum of ``value``; see ``with_running_sums``."""
    return with_running_sums(df, {name: value}, order, by)
