"""Platform normalisers: landed items to the canonical post and comment shapes.

Inputs are ``api_pages`` rows; items come from :func:`postflow.sources.landing.usable_items`,
so each field is a typed ``try_variant_get`` on the parsed payload. Arrival order of an
item is ``(batch_id, page_id, item_no)``.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.dates import parse_timestamp
from postflow.operators.core import first_by
from postflow.schemas import COMMENTS, INGEST_COLUMNS, comment, empty_comments, empty_metrics, metrics
from postflow.sources.landing import usable, usable_items, vget

ARRIVAL = ("batch_id", "page_id", "item_no")

YOUTUBE_WATCH = "https://www.youtube.com/watch?v="


def arrival() -> list[Column]:
    return [F.col(c) for c in ARRIVAL]


def newest_then_arrival() -> list[Column]:
    """Winner order for refreshed snapshots: latest run first, then earliest arrival."""
    return [-F.col("batch_id"), F.col("page_id"), F.col("item_no")]


def _arr(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "array<variant>")


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _page_keys() -> list[str]:
    return ["page_id", "item_no", "batch_id", "request_key"]


def with_comments(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """``posts`` with the ``(parent, comments)`` row of their id, empty where there is none."""
    joined = posts.join(comments, posts["platform_id"] == comments["parent"], "left").drop("parent")
    return joined.withColumn("comments", F.coalesce(F.col("comments"), empty_comments()))


# Bluesky ----------------------------------------------------------------------------

def bluesky_thread_comments(pages: DataFrame) -> DataFrame:
    """``(uri, comments)`` from the latest usable thread page per requested uri (by
    batch_id, then page_id): its direct replies that hold a post, in order."""
    threads = pages.where(
        (F.col("platform") == "bluesky") & (F.col("kind") == "thread") & (F.col("http_status") == 200)
    ).select("page_id", "batch_id", "request_key", F.expr("try_parse_json(payload)").alias("doc"))
    threads = threads.where(F.col("doc").isNotNull())
    replies = F.coalesce(_arr(F.col("doc"), "$.thread.replies"), F.array().cast("array<variant>"))
    with_post = F.filter(replies, lambda r: _is_object(F.try_variant_get(r, "$.post", "variant")))
    as_comments = F.transform(
        with_post,
        lambda r: comment(
            author=F.try_variant_get(r, "$.post.author.handle", "string"),
            text=F.try_variant_get(r, "$.post.record.text", "string"),
            likes=F.try_variant_get(r, "$.post.like_count", "bigint"),
        ),
    )
    # Each page is parsed once; the latest page per uri wins inside the aggregate.
    per_page = threads.select("request_key", "batch_id", "page_id", as_comments.cast(COMMENTS).alias("comments"))
    latest = first_by(per_page, ["request_key"], [-F.col("batch_id"), -F.col("page_id")])
    return latest.select(F.col("request_key").alias("uri"), "comments")


def bluesky_posts(pages: DataFrame) -> DataFrame:
    """Canonical columns of usable Bluesky search items, without their comments."""
    items = usable_items(pages, "bluesky", "search")
    return items.select(
        *_page_keys(),
        F.lit("bluesky").alias("source"),
        F.col("item_id").alias("platform_id"),
        vget("item", "$.author.handle").alias("author"),
        vget("item", "$.record.text").alias("text"),
        vget("item", "$.record.created_at").alias("created_at"),
        metrics(likes=vget("item", "$.like_count", "bigint"), replies=vget("item", "$.reply_count", "bigint")).alias("metrics"),
    )


def normalize_bluesky(pages: DataFrame) -> DataFrame:
    """One canonical row per usable Bluesky search item, keyed by ``(page_id, item_no)``."""
    return with_comments(bluesky_posts(pages), bluesky_comments(pages))


def bluesky_comments(pages: DataFrame) -> DataFrame:
    """``(parent, comments)`` of :func:`bluesky_thread_comments`."""
    return bluesky_thread_comments(pages).withColumnRenamed("uri", "parent")


# YouTube ----------------------------------------------------------------------------

def normalize_youtube_videos(pages: DataFrame) -> DataFrame:
    """Nine-column video table (plus arrival columns); absent or non-numeric counters are 0."""
    items = usable_items(pages, "youtube", "videos")

    def count(path: str) -> Column:
        return F.coalesce(vget("item", path, "bigint"), F.lit(0).cast("bigint"))

    return items.select(
        *_page_keys(),
        F.col("item_id").alias("video_id"),
        F.concat(F.lit(YOUTUBE_WATCH), F.col("item_id")).alias("video_url"),
        vget("item", "$.snippet.title").alias("title"),
        vget("item", "$.snippet.description").alias("description"),
        vget("item", "$.snippet.channelTitle").alias("channel"),
        vget("item", "$.snippet.publishedAt").alias("published_date"),
        count("$.statistics.viewCount").alias("views"),
        count("$.statistics.likeCount").alias("likes"),
        count("$.statistics.commentCount").alias("comments_count"),
    )


def youtube_comment_rows(pages: DataFrame) -> DataFrame:
    """Top-level comments of usable comment threads and usable replies, every arrival,
    with ``total_reply_count`` for top-level comments."""
    top = usable_items(pages, "youtube", "comment_threads").select(
        *ARRIVAL,
        vget("item", "$.snippet.videoId").alias("video_id"),
        vget("item", "$.snippet.topLevelComment.id").alias("comment_id"),
        F.lit(None).cast("string").alias("parent_id"),
        vget("item", "$.snippet.topLevelComment.snippet.authorDisplayName").alias("author"),
        vget("item", "$.snippet.topLevelComment.snippet.textDisplay").alias("comment_text"),
        vget("item", "$.snippet.topLevelComment.snippet.likeCount", "bigint").alias("likes"),
        vget("item", "$.snippet.topLevelComment.snippet.publishedAt").alias("published_date"),
        vget("item", "$.snippet.totalReplyCount", "bigint").alias("total_reply_count"),
    )
    replies = usable_items(pages, "youtube", "replies").select(
        *ARRIVAL,
        vget("item", "$.snippet.videoId").alias("video_id"),
        F.col("item_id").alias("comment_id"),
        vget("item", "$.snippet.parentId").alias("parent_id"),
        vget("item", "$.snippet.authorDisplayName").alias("author"),
        vget("item", "$.snippet.textDisplay").alias("comment_text"),
        vget("item", "$.snippet.likeCount", "bigint").alias("likes"),
        vget("item", "$.snippet.publishedAt").alias("published_date"),
        F.lit(None).cast("bigint").alias("total_reply_count"),
    )
    return top.unionByName(replies).where(F.col("comment_id").isNotNull())


def normalize_youtube_comments(pages: DataFrame) -> DataFrame:
    """Seven-column comment table, one row per comment id, earliest arrival winning;
    arrival columns and ``total_reply_count`` are kept for ordering and gating."""
    return first_by(youtube_comment_rows(pages), ["comment_id"], arrival())


def gate_children(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Keep comments of videos whose earliest row reports comments, and replies only
    under threads whose earliest row reports replies; unknown parents count 0."""
    counts = first_by(videos.select("video_id", *ARRIVAL, "comments_count"), ["video_id"], arrival()).select(
        "video_id", "comments_count"
    )
    threads = comments.where(F.col("parent_id").isNull()).select(
        F.col("comment_id").alias("thread_id"), F.col("total_reply_count").alias("thread_replies")
    )
    g = comments.join(counts.where(F.col("comments_count") > 0), "video_id", "left_semi")
    # Only replies look up their thread: top-level rows (null parent) stay out of the join,
    # since a join would send every null key to one task.
    top = g.where(F.col("parent_id").isNull())
    replies = g.where(F.col("parent_id").isNotNull())
    replies = replies.join(threads.where(F.col("thread_replies") > 0), replies["parent_id"] == threads["thread_id"], "left_semi")
    return top.unionByName(replies)


def _youtube_comment() -> Column:
    return comment(F.col("comment_id"), F.col("parent_id"), F.col("author"), F.col("comment_text"), None,
                   F.col("published_date"), F.col("likes"))


def youtube_posts(videos: DataFrame) -> DataFrame:
    """Canonical columns of each video id (earliest video row), without its comments."""
    return first_by(videos, ["video_id"], arrival()).select(
        F.lit("youtube").alias("source"),
        F.col("video_id").alias("platform_id"),
        "title",
        F.col("channel").alias("author"),
        F.coalesce(F.col("description"), F.lit("")).alias("text"),
        F.col("video_url").alias("url"),
        F.col("published_date").alias("created_at"),
        metrics(views=F.col("views"), likes=F.col("likes"), comments=F.col("comments_count")).alias("metrics"),
        *ARRIVAL,
    )


def nested_youtube_comments(comments: DataFrame) -> DataFrame:
    """``(parent, comments)``: each video's top-level comments by arrival, each followed by its
    replies by arrival."""
    own = F.struct(*arrival())
    tops = comments.where(F.col("parent_id").isNull())
    thread_arrival = tops.select(F.col("comment_id").alias("_tid"), own.alias("_tarr"))
    replies = comments.where(F.col("parent_id").isNotNull())
    # Replies take their thread's arrival as group key; top-level comments (null parent)
    # never enter the join, which would send every null key to one task.
    replies = replies.join(thread_arrival, replies["parent_id"] == thread_arrival["_tid"], "left").select(
        *comments.columns, F.coalesce(F.col("_tarr"), own).alias("_g"))
    c = tops.select(*comments.columns, own.alias("_g")).unionByName(replies)
    packed = c.select(
        "video_id",
        F.struct(
            F.col("_g").alias("g"), F.col("parent_id").isNotNull().alias("r"), own.alias("o"),
            _youtube_comment().alias("c"),
        ).alias("_e"),
    )
    # sort_array compares in compiled code; array_sort calls a lambda for each comparison.
    return packed.groupBy("video_id").agg(F.sort_array(F.collect_list("_e")).alias("_l")).select(
        F.col("video_id").alias("parent"), F.transform("_l", lambda e: e["c"]).alias("comments")
    )


def assemble_youtube_posts(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """One post per video id with its comments nested; unknown videos' comments dropped."""
    return with_comments(youtube_posts(videos), nested_youtube_comments(comments))


# Facebook, Instagram, Threads -------------------------------------------------------

def normalize_facebook(pages: DataFrame) -> DataFrame:
    """One canonical row per usable Facebook post item, with its embedded comments."""
    items = usable_items(pages, "facebook", "posts")
    embedded = F.coalesce(_arr(F.col("item"), "$.comments.data"), F.array().cast("array<variant>"))
    comments = F.transform(
        embedded,
        lambda c: comment(
            comment_id=F.try_variant_get(c, "$.id", "string"),
            author=F.try_variant_get(c, "$.from.name", "string"),
            text=F.try_variant_get(c, "$.message", "string"),
            created_at=F.try_variant_get(c, "$.created_time", "string"),
        ),
    )
    return items.select(
        *_page_keys(),
        F.lit("facebook").alias("source"),
        F.col("item_id").alias("platform_id"),
        F.lit(None).cast("string").alias("author"),
        F.coalesce(vget("item", "$.message"), F.lit("")).alias("text"),
        vget("item", "$.created_time").alias("created_at"),
        empty_metrics().alias("metrics"),
        comments.cast(COMMENTS).alias("comments"),
    )


def _children(pages: DataFrame, platform: str, kind: str, url_path: str | None) -> DataFrame:
    """``(parent, child_id, c)`` and arrival of the usable child items of each parent id (the
    page's request_key), one per child id with its earliest arrival."""
    items = usable_items(pages, platform, kind)
    rows = items.select(
        F.col("request_key").alias("parent"), F.col("item_id").alias("child_id"), *ARRIVAL,
        comment(
            comment_id=F.col("item_id"),
            author=vget("item", "$.username"),
            text=vget("item", "$.text"),
            url=vget("item", url_path) if url_path else None,
            created_at=vget("item", "$.timestamp"),
            likes=vget("item", "$.like_count", "bigint"),
        ).alias("c"),
    )
    return first_by(rows, ["parent", "child_id"], arrival())


def _child_comments(pages: DataFrame, platform: str, kind: str, url_path: str | None) -> DataFrame:
    """``(parent, comments)``: the children of each parent id in arrival order."""
    packed = _children(pages, platform, kind, url_path).select("parent", F.struct(F.struct(*arrival()).alias("o"), F.col("c")).alias("e"))
    return packed.groupBy("parent").agg(F.sort_array(F.collect_list("e")).alias("l")).select(
        "parent", F.transform("l", lambda e: e["c"]).alias("comments")
    )


def instagram_comments(pages: DataFrame) -> DataFrame:
    """``(parent, comments)`` landed for Instagram media."""
    return _child_comments(pages, "instagram", "comments", None)


def threads_replies(pages: DataFrame) -> DataFrame:
    """``(parent, comments)`` landed for Threads posts."""
    return _child_comments(pages, "threads", "replies", "$.permalink")


def instagram_media(pages: DataFrame) -> DataFrame:
    """Canonical columns of usable Instagram media items, without their comments."""
    items = usable_items(pages, "instagram", "media")
    return items.select(
        *_page_keys(),
        F.lit("instagram").alias("source"),
        F.col("item_id").alias("platform_id"),
        F.lit(None).cast("string").alias("author"),
        F.coalesce(vget("item", "$.caption"), F.lit("")).alias("text"),
        vget("item", "$.permalink").alias("url"),
        vget("item", "$.media_type").alias("media_type"),
        vget("item", "$.media_url").alias("media_url"),
        vget("item", "$.timestamp").alias("created_at"),
        metrics(likes=vget("item", "$.like_count", "bigint"), comments=vget("item", "$.comments_count", "bigint")).alias("metrics"),
    )


def threads_posts(pages: DataFrame) -> DataFrame:
    """Canonical columns of usable Threads posts, without their replies."""
    items = usable_items(pages, "threads", "posts")
    return items.select(
        *_page_keys(),
        F.lit("threads").alias("source"),
        F.col("item_id").alias("platform_id"),
        vget("item", "$.username").alias("author"),
        F.coalesce(vget("item", "$.text"), F.lit("")).alias("text"),
        vget("item", "$.permalink").alias("url"),
        vget("item", "$.media_type").alias("media_type"),
        vget("item", "$.timestamp").alias("created_at"),
        metrics(
            likes=vget("item", "$.like_count", "bigint"), replies=vget("item", "$.reply_count", "bigint"),
            reposts=vget("item", "$.repost_count", "bigint"), quotes=vget("item", "$.quote_count", "bigint"),
        ).alias("metrics"),
    )


def normalize_instagram(pages: DataFrame) -> DataFrame:
    """One canonical row per usable Instagram media item with its landed comments."""
    return with_comments(instagram_media(pages), instagram_comments(pages))


def normalize_threads(pages: DataFrame) -> DataFrame:
    """One canonical row per usable Threads post with four counters and its replies."""
    return with_comments(threads_posts(pages), threads_replies(pages))


# Snapshot form ----------------------------------------------------------------------

def to_ingest(posts: DataFrame, winner_order: list[Column], extra: tuple[str, ...] = (),
              comments: DataFrame | None = None) -> DataFrame:
    """One row per platform id (the ``winner_order`` minimum) in the ingest columns.

    ``comments`` are ``(parent, comments)`` rows for posts that come without theirs. They join
    last, so that a long thread is nested once and not moved by the steps before.

    ``seq`` grows with arrival: rows are range-partitioned and sorted by run, page and position in
    the page, then numbered in that order with gaps, so page ids may be of any size. Store the
    result before reading it twice."""
    won = first_by(posts, ["platform_id"], winner_order)
    for col in INGEST_COLUMNS:
        if col not in won.columns and col not in ("created_ts", "seq", "comments"):
            won = won.withColumn(col, F.lit(None).cast("string"))
    won = won.withColumn("created_ts", parse_timestamp("created_at"))
    ordered = won.repartitionByRange(*ARRIVAL).sortWithinPartitions(*ARRIVAL).withColumn("seq", F.monotonically_increasing_id())
    whole = ordered if comments is None else with_comments(ordered, comments)
    return whole.select(*INGEST_COLUMNS, *extra)


# All platforms ----------------------------------------------------------------------

# Where posts are landed: platform and kind of page, then where an item holds the post's author,
# title, text and creation time (None: the platform has none).
POST_PATHS = {
    ("bluesky", "search"): ("$.author.handle", None, "$.record.text", "$.record.created_at"),
    ("facebook", "posts"): (None, None, "$.message", "$.created_time"),
    ("instagram", "media"): (None, None, "$.caption", "$.timestamp"),
    ("threads", "posts"): ("$.username", None, "$.text", "$.timestamp"),
    ("youtube", "videos"): ("$.snippet.channelTitle", "$.snippet.title", "$.snippet.description", "$.snippet.publishedAt"),
}


def post_sightings(pages: DataFrame) -> DataFrame:
    """``source, platform_id, author, title, text, created_at`` of every usable post item of all
    platforms, with its arrival columns, from one reading of ``pages``. A missing text is ''
    where the platform's posts may lack one, and null for Bluesky posts and YouTube videos."""
    kinds = [(F.col("platform") == platform) & (F.col("kind") == kind) for platform, kind in POST_PATHS]
    items = usable(pages.where(reduce(or_, kinds)))

    def field(n: int) -> Column:
        known = [F.when(F.col("platform") == platform, vget("item", paths[n]))
                 for (platform, _), paths in POST_PATHS.items() if paths[n]]
        return F.coalesce(*known)

    may_lack_text = F.col("platform").isin("facebook", "instagram", "threads")
    return items.select(
        F.col("platform").alias("source"), F.col("item_id").alias("platform_id"), field(0).alias("author"),
        field(1).alias("title"), F.coalesce(field(2), F.when(may_lack_text, "")).alias("text"),
        field(3).alias("created_at"), *ARRIVAL)


def landing_posts(pages: DataFrame) -> DataFrame:
    """Canonical columns of every usable post item in ``pages`` with its winner order:
    newest run first for refreshed platforms, earliest arrival for YouTube videos."""
    video = F.col("source") == "youtube"
    order = F.struct(F.when(video, F.col("batch_id")).otherwise(-F.col("batch_id")).alias("o1"),
                     F.col("page_id").alias("o2"), F.col("item_no").alias("o3"))
    text = F.when(video, F.coalesce("text", F.lit(""))).otherwise(F.col("text"))
    return post_sightings(pages).select(
        "source", "platform_id", "author", text.alias("text"), "created_at", "batch_id", order.alias("_ord"))


def post_comments(pages: DataFrame) -> DataFrame:
    """``source, platform_id, c`` for every comment under a post of the five platforms, as the
    platform's normaliser nests it, one row each: a post with very many never becomes one row."""
    facebook = first_by(normalize_facebook(pages).select("platform_id", "comments", *ARRIVAL), ["platform_id"], newest_then_arrival())
    embedded = facebook.select(F.lit("facebook").alias("source"), "platform_id", "comments").unionByName(
        bluesky_thread_comments(pages).select(F.lit("bluesky").alias("source"), F.col("uri").alias("platform_id"), "comments"))
    rows = embedded.select("source", "platform_id", F.explode("comments").alias("c"))
    for platform, kind, url in (("instagram", "comments", None), ("threads", "replies", "$.permalink")):
        children = _children(pages, platform, kind, url)
        rows = rows.unionByName(children.select(F.lit(platform).alias("source"), F.col("parent").alias("platform_id"), "c"))
    youtube = normalize_youtube_comments(pages).select(
        F.lit("youtube").alias("source"), F.col("video_id").alias("platform_id"), _youtube_comment().alias("c"))
    return rows.unionByName(youtube)
