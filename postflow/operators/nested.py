"""Nested reshaping: attach comments to posts, flatten them, render them as text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.schemas import COMMENTS


def flatten_comments(posts: DataFrame) -> DataFrame:
    """One row per comment, plus one for each post without comments; nulls become ''."""
    e = posts.select("platform_id", "created_at", "text", F.explode_outer("comments").alias("c"))
    def z(c):
        return F.coalesce(c, F.lit(""))

    return e.select(
        z(F.col("platform_id")).alias("post_id"), z(F.col("created_at")).alias("post_date"),
        z(F.col("text")).alias("post_text"), z(F.col("c.comment_id")).alias("comment_id"),
        z(F.col("c.text")).alias("comment_text"),
    )


def render_comments(comments: str | Column) -> Column:
    """``[@author: text (Likes: n)]`` per comment, null fields as ``None``, joined by ``' | '``."""
    c = F.col(comments) if isinstance(comments, str) else comments

    def show(x: Column) -> Column:
        return F.coalesce(x.cast("string"), F.lit("None"))

    def one(x: Column) -> Column:
        return F.concat(F.lit("[@"), show(x["author"]), F.lit(": "), show(x["text"]), F.lit(" (Likes: "),
                        show(x["likes"]), F.lit(")]"))

    return F.array_join(F.transform(F.coalesce(c, F.array().cast(COMMENTS)), one), " | ")
