"""Jobs over the stored post archive: quality, freshness, compaction and lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postflow.functions import dates, text
from postflow.operators import merge, nested, quality
from postflow.operators.core import first_by, nonempty, with_position
from postflow.plans import pipelines
from postflow.schemas import ARCHIVE
from postflow.session import new_run_dir, read_table, stored, use_utc
from postflow.sql_text import DATE_SHAPES_RE2, fold_sql, parse_ts_sql, strip_sql
from postflow.sources.files import read_json_archive, write_json_snapshot
from postflow.sources.snapshots import Exports, SnapshotStore


def _archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "post_archive")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-feed quality profile of the stored archive."""
    return pipelines.quality_report(_archive(spark, tables_dir))


def quality_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each issue counter above zero, per feed."""
    return quality.quality_issues(quality_report(spark, tables_dir))


def quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row over all feeds."""
    return quality.quality_summary(quality_report(spark, tables_dir))


def feed_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest creation time, newest run and unreadable dates per feed."""
    return quality.feed_freshness(_archive(spark, tables_dir))


def daily_volume_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct ids per feed and UTC creation day."""
    return quality.daily_volume(_archive(spark, tables_dir))


def feed_profile_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed's months, quarters and years, from one stored summary per day: posts, valid
    rows, estimated distinct ids, and median and 90 % text length."""
    return quality.period_profile(stored(quality.daily_summaries(_archive(spark, tables_dir)), "daily_summaries"))


def posting_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored posts per feed and UTC hour of day of their parsed creation time, with
    distinct ids: the daily rhythm of each platform. Unparseable dates are left out."""
    a = _archive(spark, tables_dir).withColumn("_ts", dates.parse_timestamp("created_at")).where(F.col("_ts").isNotNull())
    return a.groupBy("feed", F.hour("_ts").alias("hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct(F.when(nonempty("platform_id"), F.col("platform_id"))).cast("bigint").alias("ids"),
    )


def duplicate_ids_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids stored more than once per feed, with copies, run span and distinct texts."""
    return quality.duplicate_ids(_archive(spark, tables_dir))


def approx_text_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and tail text lengths per feed."""
    return quality.text_length_quantiles(_archive(spark, tables_dir))


def seen_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-empty ids per feed: the state that decides what a run skips."""
    return _archive(spark, tables_dir).where(nonempty("platform_id")).select("feed", "platform_id").distinct()


def archive_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (feed, id), newest stored version winning; stored as a new snapshot."""
    a = _archive(spark, tables_dir).where(nonempty("platform_id")).select("feed", "platform_id", "batch_id", "seq", "text")
    won = first_by(a, ["feed", "platform_id"], [-F.col("batch_id"), F.col("seq")])
    store = SnapshotStore(spark, new_run_dir(spark, "archive_compaction"))
    return store.commit(won, version=1)


def ingest_counts(spark: SparkSession, tables_dir: str, batch_id: int | None = None) -> DataFrame:
    """New (this run) and accumulated (up to this run) rows per source."""
    a = _archive(spark, tables_dir)
    b = F.lit(batch_id) if batch_id is not None else a.agg(F.max("batch_id")).scalar()
    return a.groupBy("source").agg(
        F.count_if(F.col("batch_id") == b).cast("bigint").alias("new_records"),
        F.count_if(F.col("batch_id") <= b).cast("bigint").alias("total_records"),
    )


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored creation strings parsed leniently to UTC timestamps."""
    a = _archive(spark, tables_dir)
    return a.select("batch_id", "seq", "created_at", dates.parse_timestamp("created_at").alias("created_ts"))


def flag_date_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each stored creation string starts like an accepted date."""
    a = _archive(spark, tables_dir)
    return a.select("batch_id", "seq", "created_at", dates.date_shape_ok("created_at").alias("date_ok"))


def filter_recent(spark: SparkSession, tables_dir: str, as_of: str = "2025-12-31", days: int = 7) -> DataFrame:
    """Stored posts created in the ``days`` before ``as_of``, both ends included."""
    a = _archive(spark, tables_dir)
    end = dt.date.fromisoformat(as_of)
    d = F.to_date(dates.parse_timestamp("created_at"))
    return a.where(d.between(F.lit(end - dt.timedelta(days=days)), F.lit(end))).select(
        "feed", "platform_id", "created_at", "batch_id", "seq"
    )


def filter_topic(spark: SparkSession, tables_dir: str, term: str = "serravale") -> DataFrame:
    """Stored posts whose title or text mentions ``term``, ignoring case and accents."""
    a = _archive(spark, tables_dir)
    t = text.fold_unstripped(F.lit(term))
    hit = F.coalesce(F.contains(text.fold_unstripped("title"), t), F.lit(False)) | F.coalesce(
        F.contains(text.fold_unstripped("text"), t), F.lit(False)
    )
    return a.where(hit).select("feed", "platform_id", "batch_id", "seq")


def newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored posts ordered newest first, unparseable dates last, with their position."""
    a = _archive(spark, tables_dir).select(
        "batch_id", "seq", "platform_id", dates.parse_timestamp("created_at").alias("created_ts")
    )
    order = [F.col("created_ts").desc_nulls_last(), F.col("platform_id").asc_nulls_last(), "batch_id", "seq"]
    order = [F.col(o) if isinstance(o, str) else o for o in order]
    return with_position(a, order).select("batch_id", "seq", "platform_id", "created_ts", "pos")


def top_engaged_posts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most engaged ids per feed (counters plus comments of the latest row)."""
    a = _archive(spark, tables_dir).where(nonempty("platform_id"))
    latest = first_by(a.select("feed", "platform_id", "batch_id", "seq", "metrics", "comments"),
                      ["feed", "platform_id"], [-F.col("batch_id"), -F.col("seq")])
    eng = F.aggregate(F.map_values("metrics"), F.lit(0).cast("bigint"), lambda acc, v: acc + F.coalesce(v, F.lit(0))) + F.size("comments")
    w = Window.partitionBy("feed").orderBy(F.col("engagement").desc(), F.col("platform_id").asc())
    return (
        latest.select("feed", "platform_id", eng.cast("bigint").alias("engagement"))
        .withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= k)
        .select("feed", "rank", "platform_id", "engagement")
    )


def flatten_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored Facebook posts as one row per comment for the spreadsheet export."""
    return nested.flatten_comments(_archive(spark, tables_dir).where(F.col("feed") == "facebook"))


def comment_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored Bluesky posts with all their comments rendered in one string."""
    a = _archive(spark, tables_dir).where(F.col("feed") == "bluesky")
    return a.select(
        "batch_id", "seq", "created_at", "author", "text",
        F.col("metrics")["likes"].alias("likes"), F.col("metrics")["replies"].alias("replies"),
        nested.render_comments("comments").alias("comments"),
    )


def import_relational_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the stored archive into linked tables of posts, comments and metrics, and return
    their records in one frame, told apart by ``record``. Of a post stored more than once the
    newest row counts, with its comments and metrics; rows without an id are quarantined."""
    archive = _archive(spark, tables_dir)
    run = new_run_dir(spark, "relational")
    archive.where(~nonempty("platform_id")).write.parquet(run + "/quarantine")
    key = ["feed", "platform_id"]
    columns = [*key, "title", "author", "text", "url", "created_at", "metrics", "comments", "batch_id", "seq"]
    newest = stored(
        first_by(archive.where(nonempty("platform_id")).select(*columns), key, [-F.col("batch_id"), -F.col("seq")]), "relational")
    comments = newest.select(*key, F.posexplode_outer("comments").alias("item", "c")).where(F.col("item").isNotNull())
    metrics = newest.select(*key, F.explode_outer("metrics").alias("item", "value")).where(F.col("item").isNotNull())
    tables = {
        "post": newest.select(*key, F.lit("").alias("item"), "title", "author", "text", "url", dates.parse_timestamp("created_at").alias("created_ts")),
        "comment": comments.select(
            *key, F.col("item").cast("string").alias("item"), "c.author", "c.text", "c.url", "c.comment_id", "c.parent_id",
            dates.parse_timestamp("c.created_at").alias("created_ts"), F.col("c.likes").alias("value")),
        "metric": metrics,
    }
    records = []
    for record, rows in tables.items():
        rows.write.parquet(f"{run}/{record}s")
        records.append(spark.read.schema(rows.schema).parquet(f"{run}/{record}s").withColumn("record", F.lit(record)))
    return merge.union_batches(*records).select(
        "record", *key, "item", "title", "author", "text", "url", "comment_id", "parent_id", "created_ts", "value")


def json_archive_roundtrip(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Write the archive as JSON (nulls and non-ASCII kept) and read it back typed. With a
    ``state_dir`` it replaces the export before: ``Exports`` over its ``archive_json`` names the newest."""
    a = _archive(spark, tables_dir)
    exports = Exports(spark, f"{state_dir or new_run_dir(spark, 'json_archive')}/archive_json")
    path = exports.replace(lambda new: write_json_snapshot(a, new))
    schema = a.schema if set(a.columns) == set(ARCHIVE.fieldNames()) else ARCHIVE
    return read_json_archive(spark, path, schema)


# Reference statements (DuckDB, tables as views) stating what the jobs above return.

SEEN_KEYS_SQL = """
SELECT DISTINCT feed, platform_id FROM post_archive WHERE platform_id IS NOT NULL AND platform_id <> ''
"""

DUPLICATE_IDS_SQL = """
SELECT feed, platform_id, count(*) AS copies, min(batch_id) AS first_batch, max(batch_id) AS last_batch,
       count(DISTINCT text) AS texts
FROM post_archive WHERE platform_id IS NOT NULL AND platform_id <> ''
GROUP BY feed, platform_id HAVING count(*) >= 2
"""

INGEST_COUNTS_SQL = """
SELECT source, count(*) FILTER (WHERE batch_id = m) AS new_records, count(*) FILTER (WHERE batch_id <= m) AS total_records
FROM post_archive, (SELECT max(batch_id) AS m FROM post_archive) GROUP BY source
"""

ARCHIVE_COMPACTION_SQL = """
SELECT feed, platform_id, batch_id, seq, text FROM (
  SELECT *, row_number() OVER (PARTITION BY feed, platform_id ORDER BY batch_id DESC, seq) AS rn
  FROM post_archive WHERE platform_id <> '') WHERE rn = 1
"""

FLAG_DATE_SHAPES_SQL = f"""
SELECT batch_id, seq, created_at,
       CASE WHEN created_at IS NULL OR created_at = '' THEN false
            ELSE regexp_matches({strip_sql('created_at')}, '{DATE_SHAPES_RE2}') END AS date_ok
FROM post_archive
"""

QUALITY_REPORT_SQL = f"""
WITH r AS (
  SELECT feed, platform_id, source, created_at, text, {strip_sql('text')} AS t,
         length({strip_sql('text')}) AS tl FROM post_archive),
s AS (
  SELECT feed, count(*) AS total,
    count(*) FILTER (WHERE text IS NULL OR t = '') AS no_text,
    count(*) FILTER (WHERE tl BETWEEN 1 AND 19) AS short_text,
    count(*) FILTER (WHERE created_at IS NULL OR created_at = '') AS no_date,
    count(*) FILTER (WHERE created_at <> '' AND NOT regexp_matches({strip_sql('created_at')}, '{DATE_SHAPES_RE2}')) AS bad_date,
    count(*) FILTER (WHERE source IS NULL OR source = '') AS no_source,
    count(*) FILTER (WHERE platform_id IS NULL OR platform_id = '') AS no_platform_id,
    count(platform_id) FILTER (WHERE platform_id <> '') - count(DISTINCT platform_id) FILTER (WHERE platform_id <> '') AS duplicate_ids,
    min(tl) FILTER (WHERE tl > 0) AS text_min, max(tl) FILTER (WHERE tl > 0) AS text_max,
    round_even(avg(tl) FILTER (WHERE tl > 0), 0) AS text_mean,
    count(*) FILTER (WHERE t <> '' AND source <> '') AS valid_rows
  FROM r GROUP BY feed),
f AS (SELECT 'news' AS feed UNION SELECT 'reddit' UNION SELECT 'bluesky' UNION SELECT 'youtube'
      UNION SELECT DISTINCT feed FROM post_archive)
SELECT f.feed, coalesce(total, 0) AS total, coalesce(no_text, 0) AS no_text, coalesce(short_text, 0) AS short_text,
  coalesce(no_date, 0) AS no_date, coalesce(bad_date, 0) AS bad_date, coalesce(no_source, 0) AS no_source,
  coalesce(no_platform_id, 0) AS no_platform_id, coalesce(duplicate_ids, 0) AS duplicate_ids,
  coalesce(text_min, 0) AS text_min, coalesce(text_max, 0) AS text_max, CAST(coalesce(text_mean, 0) AS BIGINT) AS text_mean,
  coalesce(total, 0) - coalesce(no_text, 0) - coalesce(no_source, 0) AS valid_records, coalesce(valid_rows, 0) AS valid_rows
FROM f LEFT JOIN s ON f.feed = s.feed
"""

QUALITY_ISSUES_SQL = f"""
WITH q AS ({QUALITY_REPORT_SQL})
SELECT feed, issue, n FROM (UNPIVOT q ON no_text, short_text, no_date, bad_date, no_source, no_platform_id, duplicate_ids
  INTO NAME issue VALUE n) WHERE n > 0
"""

QUALITY_SUMMARY_SQL = f"""
WITH q AS ({QUALITY_REPORT_SQL})
SELECT CAST(sum(total) AS BIGINT) AS total,
  CAST(sum(CASE WHEN total > 0 THEN valid_records ELSE 0 END) AS BIGINT) AS valid,
  CASE WHEN sum(total) > 0 THEN 100.0 * sum(CASE WHEN total > 0 THEN valid_records ELSE 0 END) / sum(total) END AS valid_pct,
  CAST(sum(no_text + no_source + duplicate_ids) AS BIGINT) AS problems,
  count(*) FILTER (WHERE total > 0) AS active_feeds, count(*) AS expected_feeds,
  coalesce(list_sort(list(feed) FILTER (WHERE total = 0)), []) AS empty_feeds
FROM q
"""

PARSE_TIMESTAMPS_SQL = f"""
SELECT batch_id, seq, created_at, {parse_ts_sql('created_at')} AS created_ts FROM post_archive
"""

NEWEST_FIRST_SQL = f"""
WITH p AS (SELECT batch_id, seq, platform_id, {parse_ts_sql('created_at')} AS created_ts FROM post_archive)
SELECT batch_id, seq, platform_id, created_ts,
       row_number() OVER (ORDER BY created_ts DESC NULLS LAST, platform_id ASC NULLS LAST, batch_id, seq) AS pos
FROM p
"""

FEED_FRESHNESS_SQL = f"""
WITH p AS (SELECT feed, batch_id, {parse_ts_sql('created_at')} AS ts FROM post_archive)
SELECT feed, max(ts) AS latest_created, max(batch_id) AS latest_batch, count(*) FILTER (WHERE ts IS NULL) AS unparsed,
       count(*) AS rows
FROM p GROUP BY feed
"""

DAILY_VOLUME_SQL = f"""
WITH p AS (SELECT feed, platform_id, CAST({parse_ts_sql('created_at')} AS DATE) AS day FROM post_archive)
SELECT feed, day, count(*) AS rows, count(DISTINCT platform_id) FILTER (WHERE platform_id <> '') AS ids
FROM p GROUP BY feed, day
"""

FILTER_RECENT_SQL = f"""
SELECT feed, platform_id, created_at, batch_id, seq FROM post_archive
WHERE CAST({parse_ts_sql('created_at')} AS DATE) BETWEEN DATE '2025-12-24' AND DATE '2025-12-31'
"""

FILTER_TOPIC_SQL = f"""
SELECT feed, platform_id, batch_id, seq FROM post_archive
WHERE contains({fold_sql('title')}, 'serravale') OR contains({fold_sql('text')}, 'serravale')
"""

POSTING_HOURS_SQL = f"""
WITH p AS (SELECT feed, platform_id, {parse_ts_sql('created_at')} AS ts FROM post_archive)
SELECT feed, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS rows,
       count(DISTINCT platform_id) FILTER (WHERE platform_id <> '') AS ids
FROM p WHERE ts IS NOT NULL GROUP BY feed, hour(ts)
"""

COMMENT_DIGEST_SQL = """
SELECT batch_id, seq, created_at, author, text, metrics['likes'] AS likes, metrics['replies'] AS replies,
  array_to_string(list_transform(comments, lambda c: '[@' || coalesce(c.author, 'None') || ': '
    || coalesce(c.text, 'None') || ' (Likes: ' || coalesce(CAST(c.likes AS VARCHAR), 'None') || ')]'), ' | ') AS comments
FROM post_archive WHERE feed = 'bluesky'
"""

FLATTEN_COMMENTS_SQL = """
SELECT coalesce(platform_id, '') AS post_id, coalesce(created_at, '') AS post_date, coalesce(text, '') AS post_text,
       coalesce(c.comment_id, '') AS comment_id, coalesce(c.text, '') AS comment_text
FROM (SELECT platform_id, created_at, text,
             unnest(CASE WHEN len(comments) = 0 THEN [NULL] ELSE comments END) AS c
      FROM post_archive WHERE feed = 'facebook')
"""

TOP_ENGAGED_POSTS_SQL = """
WITH l AS (
  SELECT feed, platform_id, metrics, comments,
         row_number() OVER (PARTITION BY feed, platform_id ORDER BY batch_id DESC, seq DESC) AS rn
  FROM post_archive WHERE platform_id <> ''),
e AS (SELECT feed, platform_id,
             CAST(coalesce(list_sum(map_values(metrics)), 0) + len(comments) AS BIGINT) AS engagement
      FROM l WHERE rn = 1)
SELECT feed, rank, platform_id, engagement FROM (
  SELECT feed, row_number() OVER (PARTITION BY feed ORDER BY engagement DESC, platform_id) AS rank,
         platform_id, engagement FROM e) WHERE rank <= 10
"""

