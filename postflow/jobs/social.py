"""Jobs over landed social-platform API pages: normalise, merge, gate and ingest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postflow.operators import merge, nested, platforms
from postflow.operators.core import first_by, nonempty
from postflow.plans import pipelines
from postflow.schemas import COMMENT_LOG_COLUMNS, VIDEO_LOG_COLUMNS
from postflow.session import read_table, stored, use_utc
from postflow.sources import landing
from postflow.sources.files import append_csv, write_csv_snapshot
from postflow.sources.snapshots import IngestState, SnapshotStore
from postflow.sql_text import strip_sql


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "api_pages")


def _archive(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    return read_table(spark, tables_dir, "post_archive").where(F.col("feed") == feed)


# Pages ------------------------------------------------------------------------------

def unnest_api_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed page as one row per item of its item array, item as compact JSON."""
    return landing.unnest_pages(_pages(spark, tables_dir))


def quarantine_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unusable page or item, with the first reason that applies."""
    return landing.quarantine(_pages(spark, tables_dir))


def landing_retry_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages landed more than once with identical content in a run.

    Pages are grouped on a SHA-256 digest of the payload, so the shuffle moves 32 bytes
    per page instead of the body."""
    p = _pages(spark, tables_dir).withColumn("_digest", F.sha2("payload", 256))
    g = p.groupBy("platform", "kind", "request_key", "batch_id", "_digest").agg(
        F.count(F.lit(1)).cast("bigint").alias("copies"), F.min("page_id").alias("first_page_id")
    )
    return g.where(F.col("copies") >= 2).select("platform", "kind", "request_key", "batch_id", "copies", "first_page_id")


# Normalisers ------------------------------------------------------------------------

def normalize_bluesky(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical rows of Bluesky search sightings with direct replies from their thread."""
    return platforms.normalize_bluesky(_pages(spark, tables_dir)).select(
        "page_id", "item_no", "platform_id", "author", "text", "created_at", "metrics", "comments"
    )


def normalize_youtube_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine-column video table of every usable landed video item."""
    return platforms.normalize_youtube_videos(_pages(spark, tables_dir)).drop("batch_id", "request_key")


def normalize_youtube_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven-column comment table, unique by comment id."""
    return platforms.normalize_youtube_comments(_pages(spark, tables_dir)).select(*COMMENT_LOG_COLUMNS)


def gate_children(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments of videos that report comments; replies under threads that report replies."""
    pages = _pages(spark, tables_dir)
    g = platforms.gate_children(platforms.normalize_youtube_videos(pages), platforms.normalize_youtube_comments(pages))
    return g.select("comment_id", "video_id", "parent_id")


def assemble_youtube_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One canonical post per video with its comments nested in thread order."""
    pages = _pages(spark, tables_dir)
    posts = platforms.assemble_youtube_posts(
        platforms.normalize_youtube_videos(pages), platforms.normalize_youtube_comments(pages)
    )
    return posts.select("source", "platform_id", "title", "author", "text", "url", "created_at", "metrics", "comments")


def normalize_facebook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical rows of landed Facebook posts with embedded comments."""
    return platforms.normalize_facebook(_pages(spark, tables_dir)).select(
        "page_id", "item_no", "platform_id", "author", "text", "created_at", "metrics", "comments"
    )


def normalize_instagram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical rows of landed Instagram media with their landed comments."""
    return platforms.normalize_instagram(_pages(spark, tables_dir)).select(
        "page_id", "item_no", "platform_id", "text", "url", "media_type", "media_url", "created_at", "metrics",
        "comments",
    )


def normalize_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical rows of landed Threads posts with their landed replies."""
    return platforms.normalize_threads(_pages(spark, tables_dir)).select(
        "page_id", "item_no", "platform_id", "author", "text", "url", "media_type", "created_at", "metrics",
        "comments",
    )


# Merges -----------------------------------------------------------------------------

def _bluesky_merge_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored and landed Bluesky rows with one arrival order: run, then stored rows (by
    seq) before landed items (by page and position)."""
    a = _archive(spark, tables_dir, "bluesky").select(
        "platform_id", "author", "text", "created_at", "batch_id", F.lit("archive").alias("origin"),
        F.lit(0).alias("_o1"), F.col("seq").alias("_o2"), F.lit(0).cast("bigint").alias("_o3"),
    )
    b = platforms.normalize_bluesky(_pages(spark, tables_dir)).select(
        "platform_id", "author", "text", "created_at", "batch_id", F.lit("landing").alias("origin"),
        F.lit(1).alias("_o1"), F.col("page_id").alias("_o2"), F.col("item_no").cast("bigint").alias("_o3"),
    )
    return a.unionByName(b)


_MERGE_OUT = ("platform_id", "author", "text", "created_at", "batch_id", "origin")


def merge_new_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed Bluesky posts upserted into the stored archive, newest sighting winning."""
    rows = _bluesky_merge_rows(spark, tables_dir)
    return merge.merge_new_wins(rows, "platform_id", [F.col("_o1"), F.col("_o2"), F.col("_o3")]).select(*_MERGE_OUT)


def merge_old_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed Bluesky posts inserted only when absent, earliest row winning."""
    rows = _bluesky_merge_rows(spark, tables_dir)
    return merge.merge_old_wins(rows, "platform_id", [F.col("_o1"), F.col("_o2"), F.col("_o3")]).select(*_MERGE_OUT)


def only_unseen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed Bluesky uris not yet stored, each once from its earliest arrival."""
    items = landing.usable_items(_pages(spark, tables_dir), "bluesky", "search").select(
        F.col("item_id").alias("uri"), "batch_id", "page_id", "item_no"
    )
    seen = _archive(spark, tables_dir, "bluesky").where(nonempty("platform_id")).select(F.col("platform_id").alias("uri"))
    return merge.only_unseen(items, seen, "uri", platforms.arrival()).select("uri", "batch_id", "page_id", "item_no")


def admit_up_to(spark: SparkSession, tables_dir: str, cap: int = 800) -> DataFrame:
    """Newly found videos admitted in arrival order until the archive holds ``cap``."""
    existing = _archive(spark, tables_dir, "youtube").where(nonempty("platform_id")).select(
        F.col("platform_id").alias("video_id")
    ).distinct()
    room = max(0, cap - existing.count())
    found = landing.usable_items(_pages(spark, tables_dir), "youtube", "search").select(
        landing.vget("item", "$.id.videoId").alias("video_id"), *platforms.ARRIVAL
    )
    found = found.where(nonempty(F.btrim("video_id")))
    fresh = first_by(found.join(existing, "video_id", "left_anti"), ["video_id"], platforms.arrival())
    admitted = fresh.orderBy(*platforms.ARRIVAL).limit(room)
    # At most ``cap`` rows remain after the limit, so one ordered window over them is cheap.
    return admitted.select("video_id", F.row_number().over(Window.orderBy(*platforms.ARRIVAL)).cast("bigint").alias("rank"))


# Ingests ----------------------------------------------------------------------------

def _quarantine(pages: DataFrame, platform: str, run: str) -> None:
    """Write what one platform landed but can't be used, with reasons."""
    landing.quarantine(pages.where(F.col("platform") == platform)).write.mode("errorifexists").parquet(run + "/quarantine")


def _added(archive: DataFrame, posts: DataFrame, by_run: Column) -> DataFrame:
    """Archive and new posts with one row per id: the run that ``by_run`` puts first, and of
    one run what is stored already. Numbers of different ingests aren't compared."""
    both = archive.withColumn("_new", F.lit(0)).unionByName(posts.withColumn("_new", F.lit(1)))
    return first_by(both, ["platform_id"], [by_run, F.col("_new"), F.col("seq")]).drop("_new")


def ingest_bluesky(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Bluesky archive snapshot (newest sighting wins) and the digest log of new posts. With a
    ``state_dir`` both continue from the run before."""
    pages = _pages(spark, tables_dir)
    state = IngestState(spark, "ingest_bluesky", state_dir)
    _quarantine(pages, "bluesky", state.run)
    posts = pipelines.bluesky_archive(pages)
    if state.archive.latest_version():
        posts = _added(state.archive.read(posts.schema), posts, -F.col("batch_id"))
    # The log names the archive version it covers. After a stop between archive and log, new
    # posts are those that the covered version lacks, less what the log got before the stop.
    covered = SnapshotStore(spark, state.kept + "/digest_covers")
    version = covered.read("version long").agg(F.max("version")).first()[0]
    complete = version == state.archive.latest_version()
    before = state.archive.read(posts.schema, version) if version else posts.limit(0)
    out = state.archive.commit_next(posts)
    seen = _archive(spark, tables_dir, "bluesky").select("platform_id").union(before.select("platform_id"))
    new = out.join(seen, "platform_id", "left_anti")
    digest = new.select(
        "created_at", "author", "text", F.col("metrics")["likes"].alias("likes"),
        F.col("metrics")["replies"].alias("replies"), nested.render_comments("comments").alias("comments"),
    )
    if not complete:
        logged = state.logged("digest_log", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in digest.schema))
        digest = stored(digest.exceptAll(logged), "ingest_bluesky")
    append_csv(digest, state.kept + "/digest_log", digest.columns)
    covered.commit_next(spark.createDataFrame([(state.archive.latest_version(),)], "version long"))
    return out


def ingest_youtube(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Video and comment logs plus one assembled post per video (earliest row wins). With a
    ``state_dir`` the archive lasts, and the logs take only videos and comments that they
    don't hold yet."""
    pages = _pages(spark, tables_dir)
    state = IngestState(spark, "ingest_youtube", state_dir)
    _quarantine(pages, "youtube", state.run)
    first_videos, comments, posts = pipelines.youtube_tables(pages)
    known = _archive(spark, tables_dir, "youtube").select(F.col("platform_id").alias("video_id"))
    for log, rows, columns, key, seen in (
        ("video_log", first_videos, VIDEO_LOG_COLUMNS, "video_id", known),
        ("comment_log", comments, COMMENT_LOG_COLUMNS, "comment_id", None),
    ):
        logged = state.logged(log, ", ".join(f"{c} string" for c in columns)).select(key)
        fresh = rows.join(logged.union(seen) if seen else logged, key, "left_anti")
        # Stored first: the log can't be appended to while it is read.
        append_csv(stored(fresh.select(*columns), "ingest_youtube"), f"{state.kept}/{log}", columns)
    if state.archive.latest_version():
        posts = _added(state.archive.read(posts.schema), posts, F.col("batch_id"))
    return state.archive.commit_next(posts)


def _ingest_snapshot(spark: SparkSession, tables_dir: str, platform: str, state_dir: str | None) -> tuple[DataFrame, IngestState]:
    """Replace a platform's snapshot by what landed; a run without usable posts keeps the one
    before."""
    pages = _pages(spark, tables_dir)
    state = IngestState(spark, f"ingest_{platform}", state_dir)
    _quarantine(pages, platform, state.run)
    return state.archive.commit_next(pipelines.snapshot_posts(pages, platform)), state


def ingest_facebook(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Facebook posts snapshot with embedded comments, and its flat CSV export."""
    out, state = _ingest_snapshot(spark, tables_dir, "facebook", state_dir)
    flat = nested.flatten_comments(out)
    write_csv_snapshot(flat, state.run + "/flat_comments", flat.columns, bom=True)
    return out


def ingest_instagram(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Instagram media snapshot with the separately landed comments nested."""
    return _ingest_snapshot(spark, tables_dir, "instagram", state_dir)[0]


def ingest_threads(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Threads posts snapshot with four counters and the landed replies nested."""
    return _ingest_snapshot(spark, tables_dir, "threads", state_dir)[0]


# Reference statement (DuckDB, tables as views) stating what landing_retry_duplicates returns.

LANDING_RETRY_DUPLICATES_SQL = """
SELECT platform, kind, request_key, batch_id, count(*) AS copies, min(page_id) AS first_page_id
FROM api_pages GROUP BY platform, kind, request_key, batch_id, payload HAVING count(*) >= 2
"""

# Items of usable pages: status 200, valid JSON without an error key, with their position.
_ITEMS = """
SELECT page_id, platform, kind, request_key, batch_id, item_no, item FROM (
  SELECT page_id, platform, kind, request_key, batch_id,
         unnest(CAST(json_extract(payload, arr) AS JSON[])) AS item,
         generate_subscripts(CAST(json_extract(payload, arr) AS JSON[]), 1) - 1 AS item_no
  FROM (SELECT *, CASE WHEN platform = 'youtube' THEN '$.items'
                       WHEN platform = 'bluesky' AND kind = 'search' THEN '$.posts'
                       WHEN platform = 'bluesky' AND kind = 'thread' THEN '$.thread.replies'
                       WHEN platform IN ('facebook', 'instagram', 'threads') THEN '$.data'
                       WHEN platform = 'osm' THEN '$.elements' END AS arr
        FROM api_pages WHERE http_status = 200 AND json_valid(payload)
          AND json_extract(payload, '$.error') IS NULL)
  WHERE json_type(json_extract(payload, arr)) = 'ARRAY')
"""

_ARRAY_PATH = """CASE WHEN platform = 'youtube' THEN '$.items'
  WHEN platform = 'bluesky' AND kind = 'search' THEN '$.posts'
  WHEN platform = 'bluesky' AND kind = 'thread' THEN '$.thread.replies'
  WHEN platform IN ('facebook', 'instagram', 'threads') THEN '$.data'
  WHEN platform = 'osm' THEN '$.elements' ELSE '$.__none__' END"""

_ID_PATH = """CASE WHEN platform = 'bluesky' AND kind = 'search' THEN '$.uri'
  WHEN platform = 'bluesky' AND kind = 'thread' THEN '$.post.id' ELSE '$.id' END"""

_ITEM_ID = strip_sql(f"coalesce(json_extract_string(item, {_ID_PATH}), '')")

ONLY_UNSEEN_SQL = f"""
WITH i AS ({_ITEMS}),
u AS (SELECT json_extract_string(item, '$.uri') AS uri, batch_id, page_id, item_no FROM i
      WHERE platform = 'bluesky' AND kind = 'search' AND json_type(item) = 'OBJECT' AND {_ITEM_ID} <> ''),
s AS (SELECT platform_id FROM post_archive WHERE feed = 'bluesky' AND platform_id <> '')
SELECT uri, batch_id, page_id, CAST(item_no AS INTEGER) AS item_no FROM (
  SELECT *, row_number() OVER (PARTITION BY uri ORDER BY batch_id, page_id, item_no) AS rn FROM u
  WHERE uri NOT IN (SELECT platform_id FROM s)) WHERE rn = 1
"""

NORMALIZE_YOUTUBE_VIDEOS_SQL = f"""
WITH i AS ({_ITEMS})
SELECT page_id, CAST(item_no AS INTEGER) AS item_no, json_extract_string(item, '$.id') AS video_id,
  'https://www.youtube.com/watch?v=' || json_extract_string(item, '$.id') AS video_url,
  json_extract_string(item, '$.snippet.title') AS title, json_extract_string(item, '$.snippet.description') AS description,
  json_extract_string(item, '$.snippet.channelTitle') AS channel,
  json_extract_string(item, '$.snippet.publishedAt') AS published_date,
  coalesce(TRY_CAST(json_extract_string(item, '$.statistics.viewCount') AS BIGINT), 0) AS views,
  coalesce(TRY_CAST(json_extract_string(item, '$.statistics.likeCount') AS BIGINT), 0) AS likes,
  coalesce(TRY_CAST(json_extract_string(item, '$.statistics.commentCount') AS BIGINT), 0) AS comments_count
FROM i WHERE platform = 'youtube' AND kind = 'videos' AND json_type(item) = 'OBJECT' AND {_ITEM_ID} <> ''
"""

QUARANTINE_RECORDS_SQL = f"""
WITH pages AS (
  SELECT page_id, CAST(NULL AS INTEGER) AS item_no,
    CASE WHEN http_status <> 200 THEN 'http_error' WHEN payload IS NULL THEN 'no_payload'
         WHEN NOT json_valid(payload) THEN 'bad_json' WHEN json_extract(payload, '$.error') IS NOT NULL THEN 'error_body'
         WHEN json_type(json_extract(payload, {_ARRAY_PATH})) IS DISTINCT FROM 'ARRAY' THEN 'no_items'
    END AS reason FROM api_pages),
i AS ({_ITEMS}),
items AS (
  SELECT page_id, CAST(item_no AS INTEGER) AS item_no,
    CASE WHEN json_type(item) <> 'OBJECT' THEN 'not_object'
         WHEN platform = 'osm' THEN NULL
         WHEN platform = 'bluesky' AND kind = 'thread' THEN NULL
         WHEN {_ITEM_ID} = '' THEN 'no_id'
    END AS reason FROM i)
SELECT * FROM pages WHERE reason IS NOT NULL UNION ALL SELECT * FROM items WHERE reason IS NOT NULL
"""
