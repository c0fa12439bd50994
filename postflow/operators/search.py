"""Words of posts: ranked search for terms, and words that a month uses more than before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postflow.functions.text import WHITESPACE_CLASS, col_, fold_unstripped
from postflow.session import stored

URL = rf"(?i)https?://[^{WHITESPACE_CLASS[1:]}*"


def words(c: str | Column) -> Column:
    """Runs of letters and numbers, without accents and in lower case."""
    return F.regexp_extract_all(fold_unstripped(col_(c)), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def ranked(posts: DataFrame, terms: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` posts that fit each ``term`` best by BM25 (k1 = 1.2, b = 0.75), best first:
    ``term, rank, post_no, source, score``. Equal scores go by ``post_no``.

    Only words of the terms leave the scan, as one count per post and word. Each task keeps
    its best ``k`` posts of a term before the ranking, however many posts hold it.
    """
    asked = terms.select("term").distinct().select("term", F.explode(F.array_distinct(words("term"))).alias("word"))
    asked = stored(asked, "search")
    texts = posts.select("post_no", "source", words("text").alias("words")).where(F.size("words") > 0)
    texts = texts.withColumn("size", F.size("words"))
    found = texts.select("post_no", "source", "size", F.explode("words").alias("word"))
    found = found.join(asked.select("word").distinct(), "word", "left_semi")
    hits = stored(found.groupBy("post_no", "source", "size", "word").agg(F.count(F.lit(1)).alias("f")), "search")
    holding = hits.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    whole = texts.agg(F.struct(F.count(F.lit(1)).alias("all"), F.avg("size").alias("mean"))).scalar()
    weights = holding.withColumn("whole", whole).select(
        "word", "whole.mean", F.log(1 + (F.col("whole.all") - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("weight"))
    part = F.col("weight") * 2.2 * F.col("f") / (F.col("f") + 1.2 * (0.25 + 0.75 * F.col("size") / F.col("mean")))
    scores = hits.join(weights, "word").join(asked, "word").groupBy("term", "post_no", "source").agg(F.round(F.sum(part), 6).alias("score"))
    order = Window.partitionBy("term").orderBy(F.desc("score"), "post_no")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("term", "rank", "post_no", "source", "score")


def emerging(posts: DataFrame, k: int = 20, months: int = 6) -> DataFrame:
    """The ``k`` words of each month whose share of posts grew most over the ``months`` before,
    by log-likelihood ratio: ``month, rank, word, posts, posts_before, score``.

    ``posts`` holds ``created`` (a date) and ``text``. Links don't count as words. Each month's
    counts are passed on to the months after it, so no month is compared with posts again.
    """
    dated = posts.where("created IS NOT NULL").select(F.trunc("created", "month").alias("month"), "text")
    each = dated.select("month", F.explode(F.array_distinct(words(F.regexp_replace("text", URL, " ")))).alias("word"))

    def with_before(counts: DataFrame, keys: list[str], now: str, before: str) -> DataFrame:
        later = F.explode(F.sequence(F.lit(0), F.lit(months))).alias("later")
        spread = counts.select("*", later).withColumn("month", F.add_months("month", F.col("later")))
        return spread.groupBy("month", *keys).agg(
            F.coalesce(F.sum(F.when(F.col("later") == 0, F.col("count"))), F.lit(0)).alias(now),
            F.coalesce(F.sum(F.when(F.col("later") > 0, F.col("count"))), F.lit(0)).alias(before))

    held = with_before(stored(each.groupBy("month", "word").count(), "emerging"), ["word"], "a", "b").where("a > 0")
    sizes = with_before(dated.groupBy("month").count(), [], "n", "m").where("n > 0 AND m > 0")
    both = held.join(sizes, "month").where("a * m > b * n").withColumn("r", F.expr("(a + b) / (n + m)"))
    score = F.expr("round(2 * (a * ln(a / (n * r)) + if(b = 0, 0, b * ln(b / (m * r)))), 6)")
    order = Window.partitionBy("month").orderBy(F.desc("score"), "word")
    return both.withColumn("score", score).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "month", "rank", "word", F.col("a").alias("posts"), F.col("b").alias("posts_before"), "score")
