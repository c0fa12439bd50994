"""Archive quality: per-feed profile, issues, summary, freshness and volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.dates import date_shape_ok, parse_timestamp
from postflow.functions.text import strip
from postflow.operators.core import nonempty

# Feeds a report always lists, with zeros when they hold no rows.
DEFAULT_FEEDS = ("news", "reddit", "bluesky", "youtube")

COUNTERS = ("total", "no_text", "short_text", "no_date", "bad_date", "no_source", "no_platform_id")
ISSUES = ("no_text", "short_text", "no_date", "bad_date", "no_source", "no_platform_id", "duplicate_ids")
PROFILE_COLUMNS = ("feed", "total", "no_text", "short_text", "no_date", "bad_date", "no_source",
                   "no_platform_id", "duplicate_ids", "text_min", "text_max", "text_mean",
                   "valid_records", "valid_rows")


def row_flags(posts: DataFrame) -> DataFrame:
    """Per-row inputs of the profile: the flags and the stripped text length."""
    t = strip("text")
    tl = F.length(t)
    return posts.select(
        "feed",
        F.col("platform_id"),
        (F.col("text").isNull() | (t == "")).alias("f_no_text"),
        F.coalesce((tl >= 1) & (tl <= 19), F.lit(False)).alias("f_short_text"),
        (F.col("created_at").isNull() | (F.col("created_at") == "")).alias("f_no_date"),
        (nonempty("created_at") & ~date_shape_ok("created_at")).alias("f_bad_date"),
        (~nonempty("source")).alias("f_no_source"),
        (~nonempty("platform_id")).alias("f_no_platform_id"),
        F.when(tl > 0, tl).alias("text_len"),
        (F.coalesce(t != "", F.lit(False)) & nonempty("source")).alias("f_valid_row"),
    )


def _feed_list(spark, present: DataFrame, defaults: Sequence[str]) -> DataFrame:
    base = spark.createDataFrame([(f,) for f in defaults], "feed string")
    return base.unionByName(present.select("feed")).distinct()


def finish_profile(spark, sums: DataFrame, defaults: Sequence[str] = DEFAULT_FEEDS) -> DataFrame:
    """Profile columns from per-feed sums (``total``, flag counts, ``ids``, ``distinct_ids``,
    ``len_min``, ``len_max``, ``len_sum``, ``len_n``, ``valid_rows``); feeds in
    ``defaults`` without rows get zeros."""
    feeds = _feed_list(spark, sums, defaults)

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    mean = F.bround(F.col("len_sum") / F.col("len_n"), 0)
    out = feeds.join(sums, "feed", "left").select(
        "feed",
        *[z(c).alias(c) for c in COUNTERS],
        (z("ids") - z("distinct_ids")).alias("duplicate_ids"),
        z("len_min").alias("text_min"),
        z("len_max").alias("text_max"),
        F.coalesce(mean, F.lit(0)).cast("bigint").alias("text_mean"),
        (z("total") - z("no_text") - z("no_source")).alias("valid_records"),
        z("valid_rows").alias("valid_rows"),
    )
    return out.select(*PROFILE_COLUMNS)


def profile_sums(posts: DataFrame) -> DataFrame:
    """Additive per-feed sums of one set of rows (a whole archive or one micro-batch)."""
    f = row_flags(posts)
    return f.groupBy("feed").agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("f_" + c)).alias(c) for c in COUNTERS[1:]],
        F.count(F.when(nonempty("platform_id"), F.col("platform_id"))).alias("ids"),
        F.min("text_len").alias("len_min"),
        F.max("text_len").alias("len_max"),
        F.sum("text_len").alias("len_sum"),
        F.count("text_len").alias("len_n"),
        F.count_if("f_valid_row").alias("valid_rows"),
    )


def quality_report(posts: DataFrame, defaults: Sequence[str] = DEFAULT_FEEDS) -> DataFrame:
    """One profile row per feed: completeness, date shapes, duplicate ids, text lengths
    and validity, in one aggregate (the distinct id count adds one shuffle)."""
    sums = profile_sums(posts)
    distinct_ids = (
        posts.where(nonempty("platform_id")).groupBy("feed").agg(F.count_distinct("platform_id").alias("distinct_ids"))
    )
    return finish_profile(posts.sparkSession, sums.join(distinct_ids, "feed", "left"), defaults)


def quality_issues(profile: DataFrame) -> DataFrame:
    """One ``(feed, issue, n)`` row for each issue counter above zero."""
    long = profile.unpivot("feed", list(ISSUES), "issue", "n")
    return long.where(F.col("n") > 0).select("feed", "issue", F.col("n").cast("bigint"))


def quality_summary(profile: DataFrame) -> DataFrame:
    """One row over all feeds: totals, validity, problem count and the empty feeds."""
    active = F.col("total") > 0
    s = profile.agg(
        F.sum("total").cast("bigint").alias("total"),
        F.sum(F.when(active, F.col("valid_records")).otherwise(0)).cast("bigint").alias("valid"),
        F.sum(F.col("no_text") + F.col("no_source") + F.col("duplicate_ids")).cast("bigint").alias("problems"),
        F.count_if(active).cast("bigint").alias("active_feeds"),
        F.count(F.lit(1)).cast("bigint").alias("expected_feeds"),
        F.sort_array(F.collect_list(F.when(~active, F.col("feed")))).alias("empty_feeds"),
    )
    pct = F.when(F.col("total") > 0, F.lit(100.0) * F.col("valid") / F.col("total"))
    return s.select("total", "valid", pct.cast("double").alias("valid_pct"), "problems", "active_feeds",
                    "expected_feeds", "empty_feeds")


def feed_freshness(posts: DataFrame) -> DataFrame:
    ts = parse_timestamp("created_at")
    return posts.withColumn("_ts", ts).groupBy("feed").agg(
        F.max("_ts").alias("latest_created"),
        F.max("batch_id").alias("latest_batch"),
        F.count_if(F.col("_ts").isNull()).cast("bigint").alias("unparsed"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )


def daily_volume(posts: DataFrame) -> DataFrame:
    day = F.to_date(parse_timestamp("created_at"))
    return posts.withColumn("day", day).groupBy("feed", "day").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct(F.when(nonempty("platform_id"), F.col("platform_id"))).cast("bigint").alias("ids"),
    )


def duplicate_ids(posts: DataFrame) -> DataFrame:
    return (
        posts.where(nonempty("platform_id"))
        .groupBy("feed", "platform_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("copies"),
            F.min("batch_id").alias("first_batch"),
            F.max("batch_id").alias("last_batch"),
            F.count_distinct("text").cast("bigint").alias("texts"),
        )
        .where(F.col("copies") >= 2)
    )


def text_length_quantiles(posts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 of stripped text length per feed (Greenwald-Khanna
    sketch, rank error 1/accuracy) and the exact count."""
    tl = F.length(strip("text"))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return (
        posts.select("feed", tl.alias("len"))
        .where(F.col("len") > 0)
        .groupBy("feed")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q"))
        .select("feed", "n", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )


def daily_summaries(posts: DataFrame) -> DataFrame:
    """One mergeable summary per feed and creation day: exact counts, a sketch of the distinct
    ids (error about 2 %) and one of the stripped text lengths (rank error below 1 %)."""
    day = F.to_date(parse_timestamp("created_at"))
    size = F.length(strip("text"))
    valid = F.coalesce(size > 0, F.lit(False)) & nonempty("source")
    return posts.select(
        "feed", day.alias("day"), valid.alias("valid"), F.when(nonempty("platform_id"), F.col("platform_id")).alias("id"),
        F.when(size > 0, size.cast("bigint")).alias("size"),
    ).where("day IS NOT NULL").groupBy("feed", "day").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if("valid").alias("valid_rows"), F.hll_sketch_agg("id", 12).alias("ids"),
        F.count("size").alias("texts"), F.kll_sketch_agg_bigint("size", 400).alias("sizes"))


def period_profile(summaries: DataFrame) -> DataFrame:
    """Months, quarters and years of each feed from :func:`daily_summaries` alone: ``feed,
    period, start, posts, valid_rows, ids, text_p50, text_p90``."""
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("start")) for p in ("month", "quarter", "year")])
    merged = summaries.select("*", F.explode(periods).alias("p")).groupBy("feed", "p.period", "p.start").agg(
        F.sum("posts").alias("posts"), F.sum("valid_rows").alias("valid_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("ids"), F.sum("texts").alias("texts"),
        F.kll_merge_agg_bigint(F.when(F.col("texts") > 0, F.col("sizes")), 400).alias("sizes"))
    quantiles = [F.when(F.col("texts") > 0, F.kll_sketch_get_quantile_bigint("sizes", F.lit(q))).alias(n) for n, q in (("text_p50", 0.5), ("text_p90", 0.9))]
    return merged.select("feed", "period", "start", "posts", "valid_rows", "ids", *quantiles)
