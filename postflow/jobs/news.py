"""News jobs: feed items, publishers, article text, archive ingest and backfill."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postflow.functions.html import choose_text as choose
from postflow.functions.text import is_blank, publisher_from_title as publisher
from postflow.operators import news
from postflow.operators.core import with_position
from postflow.plans import pipelines
from postflow.session import new_run_dir, read_table, stored, use_utc
from postflow.sources import rss
from postflow.sources.files import write_csv_snapshot
from postflow.sources.snapshots import IngestState


def _items(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return rss.read_rss_items(read_table(spark, tables_dir, "rss_feeds"))


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "article_html")


def read_rss_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per item of every well-formed landed feed; malformed feeds are written to
    quarantine instead of failing the read."""
    feeds = read_table(spark, tables_dir, "rss_feeds")
    rss.malformed_feeds(feeds).write.mode("errorifexists").parquet(new_run_dir(spark, "read_rss_items") + "/quarantine")
    return _items(spark, tables_dir).select("feed_id", "batch_id", "item_no", "title", "link", "published")


def publisher_from_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The publisher named after the last ' - ' of each feed item's title."""
    return _items(spark, tables_dir).select("feed_id", "item_no", "title", publisher("title").alias("source_name"))


def approx_top_publishers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` publishers seen most often in feed items, with their counts.

    Counts are exact: a partial aggregate per publisher keeps the shuffle to one row per
    publisher and task, which is already cheaper than a sketch at any scale."""
    p = _items(spark, tables_dir).select(publisher("title").alias("publisher")).where(F.col("publisher") != "")
    counts = p.groupBy("publisher").agg(F.count(F.lit(1)).cast("double").alias("count_est"))
    top = counts.orderBy(F.desc("count_est"), F.asc("publisher")).limit(k)
    return top.select("publisher", "count_est",
                      F.row_number().over(Window.orderBy(F.desc("count_est"), F.asc("publisher"))).cast("bigint").alias("rank"))


def extract_article_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary (article) and fallback (body without chrome) text of fetched pages."""
    return news.article_candidates(_pages(spark, tables_dir)).select("link", "fetched_at", "primary", "fallback")


def choose_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fetched article's text: the primary when longer than 200 characters."""
    c = news.article_candidates(_pages(spark, tables_dir))
    return c.select("link", "fetched_at", choose("primary", "fallback").alias("text"))


def normalize_news(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed item as a canonical news post with resolved URL and article text."""
    posts = news.news_posts(_items(spark, tables_dir), _pages(spark, tables_dir))
    return posts.select("feed_id", "item_no", "source", "platform_id", "title", "link", "source_name", "url", "text",
                        "created_at")


def ingest_news(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The deduplicated news archive after this run's feeds, newest first, stored as a
    new snapshot with a flat CSV copy; malformed feeds and items without link are
    quarantined. With a ``state_dir`` the archive of the run before takes the place of the
    stored one."""
    use_utc(spark)
    # Stored, so that feeds and dates are parsed once for the quarantine and the archive.
    found = stored(news.dated(rss.feed_rows(read_table(spark, tables_dir, "rss_feeds"))), "ingest_news")
    items = rss.items_of(found)
    state = IngestState(spark, "ingest_news", state_dir)
    run = state.run
    bad_items = items.where(is_blank("link")).select("feed_id", "batch_id", F.lit("no_link").alias("reason"), "item_no")
    rss.malformed_of(found).withColumn("item_no", F.lit(None).cast("int")).unionByName(bad_items).write.mode(
        "errorifexists").parquet(run + "/quarantine")
    archive = read_table(spark, tables_dir, "post_archive").where(F.col("feed") == "news")
    pages = _pages(spark, tables_dir)
    merged = pipelines.news_archive(items, pages, archive)
    if state.archive.latest_version():
        archive = state.archive.read(merged.schema)
        merged = pipelines.news_archive(items, pages, archive)
    posts = state.archive.commit_next(merged)
    flat = posts.select("source", "platform_id", "title", "author", "text", "url", "created_at", "batch_id", "seq")
    write_csv_snapshot(flat, run + "/archive_csv", flat.columns)
    known = archive.select("platform_id").distinct().withColumn("known", F.lit(True))
    counted = posts.select("source", "platform_id").join(known, "platform_id", "left")
    counted.groupBy("source").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("known").isNull() & F.col("platform_id").isNotNull()).alias("new_records"),
    ).write.mode("errorifexists").parquet(run + "/counts")
    order = [F.col("created_ts").desc_nulls_last(), F.col("platform_id").asc_nulls_last()]
    return with_position(posts, order)


def backfill_news(spark: SparkSession, tables_dir: str, start: str = "2025-01-01", as_of: str | None = None) -> DataFrame:
    """Feed items labelled with their calendar-month backfill period."""
    use_utc(spark)
    feeds = read_table(spark, tables_dir, "rss_feeds")
    end = F.lit(dt.date.fromisoformat(as_of)) if as_of else feeds.agg(F.max(F.to_date("fetched_at"))).scalar()
    return news.month_periods(_items(spark, tables_dir), dt.date.fromisoformat(start), end)


def article_fetch_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed links without a usable page yet: never fetched, or fetched in vain, with the
    number of attempts, the latest status, and the feeds that hold the link."""
    links = _items(spark, tables_dir).where(~is_blank("link")).groupBy("link").agg(
        F.count_distinct("feed_id").alias("feeds"), F.min("batch_id").alias("first_batch"))
    usable = F.coalesce((F.col("http_status") == 200) & ~is_blank("html"), F.lit(False))
    fetched = _pages(spark, tables_dir).groupBy("link").agg(
        F.count(F.lit(1)).alias("attempts"), F.max(usable).alias("done"),
        F.max(F.struct("fetched_at", "http_status")).alias("latest"))
    return links.join(fetched, "link", "left").where(~F.coalesce("done", F.lit(False))).select(
        "link", F.when(F.col("attempts").isNull(), "not_fetched").otherwise("failed").alias("reason"),
        F.coalesce("attempts", F.lit(0)).alias("attempts"), F.col("latest.http_status").alias("last_status"),
        "feeds", "first_batch")


def extract_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of fetched pages without a usable article element, free of the menus and
    link lists around it."""
    return news.main_texts(_pages(spark, tables_dir))


def collection_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates per search term that no news fetch has covered, for a backfill to close."""
    use_utc(spark)
    return news.collection_gaps(read_table(spark, tables_dir, "rss_feeds"))
