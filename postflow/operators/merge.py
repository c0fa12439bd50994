"""Keyed merges of stored and landed rows: new wins, old wins, composite dedup, unseen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.operators.core import first_by, nonempty


def union_batches(*frames: DataFrame) -> DataFrame:
    """Bag union aligned by column name; columns missing on one side are null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def drop_missing(df: DataFrame, nonnull: Sequence[str] = (), nonblank: Sequence[str] = (),
                 nonempty_cols: Sequence[str] = ()) -> DataFrame:
    """Drop rows with a null in ``nonnull``, a blank (null or whitespace) value in
    ``nonblank`` or a null or empty value in ``nonempty_cols``."""
    from postflow.functions.text import is_blank

    cond = F.lit(True)
    for c in nonnull:
        cond = cond & F.col(c).isNotNull()
    for c in nonblank:
        cond = cond & ~is_blank(c)
    for c in nonempty_cols:
        cond = cond & nonempty(c)
    return df.where(cond)


def merge_new_wins(rows: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """Upsert: one row per non-empty ``key``, greatest ``batch_id`` first, then ``order``."""
    return first_by(rows.where(nonempty(key)), [key], [-F.col("batch_id"), *order])


def merge_old_wins(rows: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """Insert if absent: one row per ``key``, earliest ``batch_id`` then ``order``; null and
    empty keys form one group of their own."""
    k = F.coalesce(F.col(key), F.lit(""))
    won = first_by(rows.withColumn("_key", k), ["_key"], [F.col("batch_id"), *order])
    return won.drop("_key")


def dedup_composite(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per ``keys`` (nulls equal), newest ``batch_id`` then lowest ``seq`` winning."""
    return first_by(rows, list(keys), [-F.col("batch_id"), F.col("seq")])


def only_unseen(batch: DataFrame, seen: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """Batch rows whose ``key`` is not stored yet, one per key (the ``order`` minimum).
    The seen side is not broadcast: it grows with the archive, so the planner chooses."""
    fresh = batch.join(seen.select(F.col(key)).distinct(), key, "left_anti")
    return first_by(fresh, [key], list(order))
