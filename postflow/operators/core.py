"""Generic building blocks: keyed winners and global positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` struct is smallest.

    An aggregate with ``min_by``: each map task reduces its rows to one per key before the
    shuffle, so a hot key costs one row per task, not all its rows.
    """
    others = [c for c in df.columns if c not in keys]
    won = df.groupBy(*keys).agg(F.min_by(F.struct(*others), F.struct(*order)).alias("_w"))
    return won.select(*keys, *[F.col("_w")[c].alias(c) for c in others])


def nonempty(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (c != "")


def with_position(df: DataFrame, order: Sequence[Column], name: str = "pos") -> DataFrame:
    """Add the 1-based position of each row in the total order ``order``, without moving
    all rows to one task.

    Rows are range-partitioned and sorted within partitions; a row's position is the
    number of rows in earlier partitions plus its index in its own partition. The sorted
    data is checkpointed so both passes see the same partitioning.
    """
    sorted_ = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint()
    )
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    sizes = sorted_.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    # ``offsets`` holds one row per shuffle partition, a bound fixed by configuration.
    return (
        sorted_.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + local + 1).cast("bigint"))
        .drop("_part", "_mono", "_off")
    )
