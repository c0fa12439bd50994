"""Bursts: posts naming one street that follow each other closely.

A piece is a stretch of posts without a gap of more than the allowed hours: ``street, area,
started, ended, posts, sources``. A single post is a piece too, and pieces of any origin can be
put together, since a gap that one piece closes is closed in all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PIECES = "street string, area string, started timestamp, ended timestamp, posts bigint, sources array<string>"
_HOUR = 3_600_000_000


def pieces(parts: DataFrame, gap_hours: int) -> DataFrame:
    """Put together the pieces that begin in the same ``gap_hours`` of the calendar.

    These always belong to one burst, so each task sums up its own before the shuffle, and a
    street that very many posts name leaves one row per stretch of the calendar."""
    width = F.lit(max(gap_hours * _HOUR, 1))
    begun = F.unix_micros("started")
    return parts.groupBy("street", "area", (begun - F.pmod(begun, width)).alias("_begun")).agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("posts").alias("posts"),
        F.array_distinct(F.flatten(F.collect_set("sources"))).alias("sources"),
    ).drop("_begun")


def joined(parts: DataFrame, gap_hours: int) -> DataFrame:
    """The bursts that ``parts`` make up: ``street, area, started, ended, posts, sources``, the
    last being the number of different sources. Posts without a source add none."""
    order = Window.partitionBy("street", "area").orderBy("started", "ended")
    reached = F.max("ended").over(order.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.unix_micros("started") - F.unix_micros(reached)
    starts = pieces(parts, gap_hours).withColumn("_new", F.coalesce(gap > gap_hours * _HOUR, F.lit(True)).cast("int"))
    numbered = starts.withColumn("_burst", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    sources = F.array_compact(F.array_distinct(F.flatten(F.collect_set("sources"))))
    return numbered.groupBy("street", "area", "_burst").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("posts").alias("posts"),
        F.size(sources).cast("bigint").alias("sources"),
    ).drop("_burst")
