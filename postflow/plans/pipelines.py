"""The ingest, gazetteer and quality pipelines as DataFrame compositions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.dates import parse_timestamp
from postflow.operators import gazetteer as gz
from postflow.operators import merge, news, platforms, quality, reddit
from postflow.operators.core import first_by
from postflow.schemas import INGEST_COLUMNS, empty_comments, empty_metrics


def news_archive(items: DataFrame, pages: DataFrame, archive: DataFrame) -> DataFrame:
    """News ingest: feed items inside their window, first sighting per
    link, merged onto the stored news rows (stored rows always win); article text is
    extracted only for links that are new."""
    stored = archive.select(
        *[c for c in INGEST_COLUMNS if c != "created_ts"],
        F.lit(0).alias("_origin"), F.col("batch_id").alias("_o1"), F.col("seq").alias("_o2"), F.lit(0).alias("_o3"),
    )
    kept = news.window_keep(items)
    first = first_by(kept, ["link"], [F.col(c) for c in news.ITEM_ORDER])
    fresh = first.join(archive.select(F.col("platform_id").alias("link")), "link", "left_anti")
    fresh = news.attach_articles(fresh, pages)
    new_rows = fresh.select(
        F.lit("news").alias("source"), F.col("link").alias("platform_id"), "title",
        F.lit(None).cast("string").alias("author"), "text", "url", F.col("published").alias("created_at"),
        empty_metrics().alias("metrics"), empty_comments().alias("comments"), "batch_id",
        F.col("item_no").cast("bigint").alias("seq"),
        F.lit(1).alias("_origin"), F.col("batch_id").alias("_o1"), F.col("feed_id").alias("_o2"),
        F.col("item_no").alias("_o3"),
    )
    won = first_by(stored.unionByName(new_rows), ["platform_id"],
                   [F.col("_origin"), F.col("_o1"), F.col("_o2"), F.col("_o3")])
    return won.withColumn("created_ts", parse_timestamp("created_at")).select(*INGEST_COLUMNS)


def reddit_posts(listing: DataFrame, mark: Column) -> DataFrame:
    """Reddit ingest: listing rows after the mark as canonical posts, without their comments."""
    new = reddit.after_mark(listing, mark).where(F.col("id").isNotNull() & F.col("created_utc").isNotNull())
    posts = reddit.canonical_posts(new).withColumn("created_ts", parse_timestamp("created_at"))
    return posts.select(*[c for c in INGEST_COLUMNS if c != "comments"])


def reddit_clean_view(raw_log: DataFrame, raw_comments: DataFrame) -> DataFrame:
    """One row per (title, author, url) of the raw log, newest run then lowest seq, with the
    comments that its ingest (``ingest``) found. Only these rows take their comments. Rows logged
    with comments of their own, as the log once had them, keep these."""
    newest = merge.dedup_composite(raw_log, ["title", "author", "url"]).withColumnRenamed("comments", "_own").checkpoint()
    keys = ["ingest", "platform_id"]
    entries = raw_comments.join(newest.select(*keys), keys, "left_semi")
    view = reddit.with_comments(newest, reddit.nested(entries, *keys), *keys)
    return view.withColumn("comments", F.coalesce("_own", "comments")).select(*INGEST_COLUMNS)


def bluesky_archive(pages: DataFrame) -> DataFrame:
    """Bluesky ingest: newest sighting per uri, with the latest thread's direct replies."""
    return platforms.to_ingest(platforms.bluesky_posts(pages), platforms.newest_then_arrival(),
                               comments=platforms.bluesky_comments(pages))


def youtube_tables(pages: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """YouTube ingest: (first row per video, gated comments, assembled posts)."""
    # Both tables feed a log and the assembly; checkpointing them (to the shared
    # checkpoint folder) parses each landed page once.
    videos = platforms.normalize_youtube_videos(pages).checkpoint()
    comments = platforms.gate_children(videos, platforms.normalize_youtube_comments(pages)).checkpoint()
    first_videos = first_by(videos, ["video_id"], platforms.arrival())
    posts = platforms.to_ingest(platforms.youtube_posts(videos), platforms.arrival(),
                                comments=platforms.nested_youtube_comments(comments))
    return first_videos, comments, posts


SNAPSHOT_PLATFORMS = {
    "facebook": (platforms.normalize_facebook, None, ()),  # comments come inside the posts
    "instagram": (platforms.instagram_media, platforms.instagram_comments, ("media_type", "media_url")),
    "threads": (platforms.threads_posts, platforms.threads_replies, ("media_type",)),
}


def snapshot_posts(pages: DataFrame, platform: str) -> DataFrame:
    """Stateless full refresh of one platform: newest sighting per post id."""
    posts, comments, extra = SNAPSHOT_PLATFORMS[platform]
    return platforms.to_ingest(posts(pages), platforms.newest_then_arrival(), extra, comments(pages) if comments else None)


def gazetteer(register: DataFrame, mapping: DataFrame, fixes: DataFrame, additions: DataFrame,
              municipality: str) -> DataFrame:
    """Seed gazetteer ``(street, area)`` of one municipality."""
    return gz.build_gazetteer(register, mapping, fixes, additions, municipality)


def quality_report(posts: DataFrame) -> DataFrame:
    """Per-feed quality profile of stored posts."""
    return quality.quality_report(posts)
