"""The wordings that posts have had over the runs that saw them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

POST = ("source", "platform_id")


def _series(rows: DataFrame, within: list[str], order: list[str]) -> DataFrame:
    """Add ``series``: the number, from 1, of the series of equal wordings that a row lies in."""
    w = Window.partitionBy(*within).orderBy(*order)
    same = F.lag("title").over(w).eqNullSafe(F.col("title")) & F.lag("text").over(w).eqNullSafe(F.col("text"))
    starts = rows.withColumn("_starts", ((F.row_number().over(w) == 1) | ~same).cast("bigint"))
    return starts.withColumn("series", F.sum("_starts").over(w.rowsBetween(Window.unboundedPreceding, 0))).drop("_starts")


def versions(sightings: DataFrame, order: list[str]) -> DataFrame:
    """One row per version of a post: ``source, platform_id, version, title, text, sightings,
    valid_from, valid_to``.

    ``sightings`` holds ``source, platform_id, title, text, batch_id`` and the columns ``order``,
    which tell what came first within a run. A version is a longest series of sightings with the
    same title and text, nulls being equal; a wording that returns later is a new version.
    ``valid_to`` is the run that brought the next version, null for the newest.

    Each run's sightings are reduced to its changes first. A post that is seen again and again is
    thus spread over tasks by run, and only one row per run and change meets in one.
    """
    run = [*POST, "batch_id"]
    changes = _series(sightings, run, order).groupBy(*run, F.col("series").alias("change")).agg(
        F.first("title").alias("title"), F.first("text").alias("text"), F.count(F.lit(1)).alias("seen"))
    found = _series(changes, list(POST), ["batch_id", "change"]).groupBy(*POST, F.col("series").alias("version")).agg(
        F.first("title").alias("title"), F.first("text").alias("text"), F.sum("seen").alias("sightings"),
        F.min("batch_id").alias("valid_from"))
    following = F.lead("valid_from").over(Window.partitionBy(*POST).orderBy("version"))
    return found.select(*POST, "version", "title", "text", "sightings", "valid_from", following.alias("valid_to"))
