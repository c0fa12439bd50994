"""Feeds and news jobs on small made-up feeds and pages."""

import datetime as dt

import pytest

from postflow.jobs import news
from postflow.session import work_root

ITEM = "<item><title>Obras - Jornal</title><link>{}</link><pubDate>2025-01-02</pubDate></item>"


def feed(*links):
    return "<rss><channel>" + "".join(ITEM.format(x) for x in links) + "</channel></rss>"


@pytest.fixture
def landed(spark, tmp_path):
    """Three feeds and the fetches of their links."""
    day = dt.datetime(2025, 1, 3, 23, 30)
    feeds = [(1, 2025010300, "t", None, None, day, feed("a", "b", " ")), (2, 2025010306, "t", None, None, day, feed("b", "c", "d", "e")),
             (3, 2025010306, "t", None, None, day, feed("c"))]
    pages = [("a", "u", day, 200, "<p>x</p>"), ("a", "u", day, 500, None), ("b", "u", day, 404, "no"), ("b", None, day, 500, None),
             ("c", "u", day - dt.timedelta(1), 200, " "), ("c", "u", day, 301, None), ("z", "u", day, 500, None)]
    stored = [("news", "news", "a", 2025010306, 0), ("news", "news", "old", 2025010400, 1), ("news", "news", None, 2025010400, 2)]
    tables = {
        "rss_feeds": (feeds, "feed_id long, batch_id long, term string, period_start string, period_end string, fetched_at timestamp, xml string"),
        "article_html": (pages, "link string, url string, fetched_at timestamp, http_status int, html string"),
        "post_archive": (stored, "feed string, source string, platform_id string, batch_id long, seq long"),
    }
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for name, (rows, schema) in tables.items():
        df = spark.createDataFrame(rows, schema)
        if name == "post_archive":
            df = df.selectExpr(
                "*", *(f"cast(null as string) {c}" for c in "title author text url link source_name media_type media_url created_at".split()),
                "cast(map() as map<string,bigint>) metrics",
                "cast(array() as array<struct<comment_id:string,parent_id:string,author:string,text:string,url:string,created_at:string,likes:bigint>>) comments")
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_links_without_a_usable_page(spark, landed):
    rows = {r.link: tuple(r)[1:] for r in news.article_fetch_backlog(spark, landed).collect()}
    assert rows == {
        "b": ("failed", 2, 500, 2, 2025010300), "c": ("failed", 2, 301, 2, 2025010306),
        "d": ("not_fetched", 0, None, 1, 2025010306), "e": ("not_fetched", 0, None, 1, 2025010306),
    }


def test_new_records_come_from_the_feeds_only(spark, landed):
    archive = news.ingest_news(spark, landed)
    assert {r.platform_id for r in archive.collect()} >= {"a", "b", "c", "d", "e", "old"}
    counts = spark.read.parquet(f"{work_root(spark)}/postflow/ingest_news/*/counts").collect()
    assert (4, archive.count()) in {(r.new_records, r.total_records) for r in counts}


def test_backfill_dates_do_not_depend_on_the_session_zone(spark, landed):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    first = {tuple(r) for r in news.backfill_news(spark, landed).collect()}
    assert first == {tuple(r) for r in news.backfill_news(spark, landed).collect()}
    assert {r[4] for r in first} == {dt.date(2025, 1, 3)}
