"""Jobs over landed Reddit listings and comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.dates import format_epoch
from postflow.functions.text import clean_text as clean
from postflow.operators import reddit
from postflow.operators.core import first_by
from postflow.plans import pipelines
from postflow.schemas import COMMENTS
from postflow.session import expect_long_rows, new_run_dir, read_table, stored, use_utc
from postflow.sources.files import append_csv, read_csv_log
from postflow.sql_text import WHITE_SPACE
from postflow.sources.snapshots import IngestState, SnapshotStore

SOURCE = "reddit"


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "reddit_listing")


def _replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "reddit_replies")


def _stored_mark(spark: SparkSession, tables_dir: str, source: str = SOURCE):
    """The stored high-water mark of ``source`` as a scalar column (null when absent)."""
    marks = read_table(spark, tables_dir, "sync_marks")
    return marks.where(F.col("source") == source).agg(F.max("high_water")).scalar()


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comment bodies without tags and without characters outside words, spaces and . , ! ?"""
    return _replies(spark, tables_dir).select("comment_id", clean("body").alias("clean"))


def format_epochs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Epoch-second creation times as UTC ``yyyy-MM-dd HH:mm:ss`` strings."""
    return _listing(spark, tables_dir).select("batch_id", "seq", "created_utc", format_epoch("created_utc").alias("created_at"))


def normalize_reddit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing sighting as a canonical post with its cleaned comment list."""
    expect_long_rows(spark)
    posts = reddit.normalize_reddit(_listing(spark, tables_dir), _replies(spark, tables_dir))
    return posts.select("batch_id", "seq", "source", "platform_id", "title", "author", "text", "url", "created_at",
                        "metrics", "comments")


def nest_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed post with its landed comments as one ordered array; orphans dropped."""
    replies = _replies(spark, tables_dir)
    entry = F.struct(
        F.col("batch_id").alias("b"), F.col("seq").alias("s"),
        F.struct("comment_id", "parent_id", F.col("author.name").alias("author"), F.col("body").alias("text"),
                 F.col("score").alias("likes")).alias("c"),
    )
    nested = replies.groupBy("post_id").agg(F.sort_array(F.collect_set(entry)).alias("_l")).select(
        "post_id", F.transform("_l", lambda e: e["c"]).alias("comments")
    )
    ids = _listing(spark, tables_dir).select(F.col("id").alias("post_id")).distinct()
    out = ids.join(nested, "post_id", "left")
    return out.withColumn("comments", F.coalesce(F.col("comments"), F.array().cast(nested.schema["comments"].dataType)))


def dedup_composite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean view of the raw log: one row per title, author and URL, newest winning."""
    v = reddit.clean_view(_listing(spark, tables_dir))
    return v.select("title", "author", "url", F.col("id").alias("platform_id"), "batch_id", "seq", "score")


def after_high_water(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing rows strictly later than the stored mark."""
    kept = reddit.after_mark(_listing(spark, tables_dir), F.lit(_stored_mark(spark, tables_dir)))
    return kept.select("batch_id", "seq", "id", "created_utc")


def advance_high_water(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next mark per source: reddit moves to the latest time seen, never backwards."""
    marks = read_table(spark, tables_dir, "sync_marks").select("source", "high_water")
    latest = _listing(spark, tables_dir).agg(F.max("created_utc").alias("_seen")).select(F.lit(SOURCE).alias("source"), "_seen")
    j = marks.join(latest, "source", "full")
    out = j.select("source", F.greatest("high_water", "_seen").cast("double").alias("high_water"))
    # The marks are state: they are stored last, after everything else of the run.
    return SnapshotStore(spark, new_run_dir(spark, "sync_marks")).commit(out, version=1)


def engagement_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each post's score and comment count moved between first and last sighting."""
    return reddit.engagement_growth(_listing(spark, tables_dir))


def comment_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared comment count of each post beside the comments actually landed."""
    return reddit.comment_coverage(_listing(spark, tables_dir), _replies(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str, threshold_days: int = 7) -> DataFrame:
    """Per run, how many posts and comments were created long before the run."""
    return reddit.late_arrivals(_listing(spark, tables_dir), _replies(spark, tables_dir), threshold_days)


def top_commenters(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The most active commenters by distinct comments, with the posts they touched."""
    return reddit.top_commenters(_replies(spark, tables_dir), k)


def approx_distinct_authors(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct comment authors per UTC month, estimated with HyperLogLog++."""
    r = _replies(spark, tables_dir).where(F.col("author.name").isNotNull())
    month = F.trunc(F.to_date(F.timestamp_seconds(F.floor("created_utc").cast("bigint"))), "month")
    return r.groupBy(month.alias("month")).agg(
        F.approx_count_distinct("author.name", rsd).cast("double").alias("authors_est")
    )


def reply_tree_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every comment's depth in its reply tree, or an orphan flag."""
    d = reddit.resolve_depths(reddit.reply_nodes(_replies(spark, tables_dir)))
    return d.select("comment_id", "post_id", "depth", "orphan")


def thread_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, direct replies, depth and largest branch of each post's comment tree."""
    return reddit.thread_shape(reddit.resolve_depths(reddit.reply_nodes(_replies(spark, tables_dir))))


CSV_LOG_COLUMNS = ("batch_id", "seq", "post_id", "comment_id", "parent_id", "author", "body", "score")
CSV_LOG_SCHEMA = ("batch_id bigint, seq bigint, post_id string, comment_id string, parent_id string, "
                  "author string, body string, score bigint")


def csv_log_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append comments to a headed CSV log in two runs and read the log back."""
    r = _replies(spark, tables_dir).select(*[F.col("author.name").alias("author") if c == "author" else c
                                            for c in CSV_LOG_COLUMNS])
    median = r.agg(F.percentile_approx("batch_id", 0.5)).scalar()
    path = new_run_dir(spark, "comment_log") + "/log"
    append_csv(r.where(F.col("batch_id") < median), path, CSV_LOG_COLUMNS)
    append_csv(r.where(F.col("batch_id") >= median), path, CSV_LOG_COLUMNS)
    return read_csv_log(spark, path, CSV_LOG_SCHEMA)


MARKS_SCHEMA = "source string, high_water double"


def ingest_reddit(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """New posts after the stored mark appended to the raw log, the clean view written,
    then the advanced mark stored (data first, so a crash never skips posts). With a
    ``state_dir`` the log and the mark of the run before are continued.

    The raw log keeps posts and comments in two tables, tied by the ingest that added them: a
    post seen in many runs has one log row for each, but its thread is logged once an ingest."""
    expect_long_rows(spark)
    listing = _listing(spark, tables_dir)
    state = IngestState(spark, "ingest_reddit", state_dir)
    mark_store = SnapshotStore(spark, state.kept + "/sync_marks")
    marks = read_table(spark, tables_dir, "sync_marks").select("source", "high_water")
    if mark_store.latest_version():
        marks = mark_store.read(MARKS_SCHEMA)
    m = F.lit(marks.where(F.col("source") == SOURCE).agg(F.max("high_water")).scalar()).cast("double")
    bad = reddit.after_mark(listing, m).where(F.col("id").isNull() | F.col("created_utc").isNull())
    bad.write.mode("errorifexists").parquet(state.run + "/quarantine")
    ingest = F.lit(state.run.rsplit("/", 1)[-1]).alias("ingest")
    posts = pipelines.reddit_posts(listing, m).select(ingest, "*")
    # Only comments of new posts are cleaned. The ids are stored, so that the planner knows their
    # size and can send them to the comments instead of moving all comments.
    ids = stored(posts.select(F.col("platform_id").alias("post_id")).distinct(), "ingest_reddit")
    replies = _replies(spark, tables_dir).join(ids, "post_id", "left_semi")
    comments = reddit.comment_entries(replies).withColumnRenamed("post_id", "platform_id").select(ingest, "*")
    raw_log, raw_comments = state.kept + "/raw_log", state.kept + "/raw_comments"
    comments.write.mode("append").parquet(raw_comments)
    posts.write.mode("append").parquet(raw_log)
    view = pipelines.reddit_clean_view(spark.read.schema(posts.schema.add("comments", COMMENTS)).parquet(raw_log),
                                       spark.read.schema(comments.schema).parquet(raw_comments))
    seen_max = listing.agg(F.max("created_utc")).scalar()
    new_mark = F.greatest(m, F.lit(seen_max).cast("double"))
    out = state.archive.commit_next(view.withColumn("new_mark", new_mark))
    moved = spark.range(1).select(F.lit(SOURCE).alias("source"), new_mark.alias("high_water"))
    mark_store.commit_next(marks.where(F.col("source") != SOURCE).unionByName(moved))
    return out


def accumulate_snapshots(spark: SparkSession, tables_dir: str, months_per_fold: int = 3) -> DataFrame:
    """Fold the listing runs in ascending order into a stored clean view, each fold read
    back from the latest committed version as the next base.

    Runs are grouped into folds of ``months_per_fold`` calendar months; the result is the
    same for any grouping because the winner of a key is a total-order minimum.
    """
    listing = _listing(spark, tables_dir).withColumn("author", reddit.author_or_deleted())
    cols = ["title", "author", "url", "id", "batch_id", "seq"]
    month = F.floor(F.col("batch_id") / 10000)
    fold_no = (F.floor(month / 100) * 12 + (month % 100) - 1) / months_per_fold
    listing = listing.select(*cols).withColumn("_fold", F.floor(fold_no).cast("bigint"))
    folds = [r["_fold"] for r in listing.select("_fold").distinct().orderBy("_fold").collect()]
    store = SnapshotStore(spark, new_run_dir(spark, "accumulate_snapshots"))
    schema = listing.drop("_fold").schema
    for v, f in enumerate(folds, start=1):
        base = store.read(schema)
        merged = first_by(base.unionByName(listing.where(F.col("_fold") == f).drop("_fold")),
                          ["title", "author", "url"], [-F.col("batch_id"), F.col("seq")])
        store.commit(merged, v)
    out = store.read(schema)
    return out.select("title", "author", "url", F.col("id").alias("platform_id"), "batch_id", "seq")


# Reference statements (DuckDB, tables as views) stating what the jobs above return.

CLEAN_TEXT_SQL = f"""
SELECT comment_id, coalesce(regexp_replace(regexp_replace(body, '<[^>]+>', '', 'g'),
  '[^\\pL\\pN_{WHITE_SPACE[1:-1]}\\x{{1c}}-\\x{{1f}}.,!?]', '', 'g'), '') AS clean
FROM reddit_replies
"""

FORMAT_EPOCHS_SQL = """
SELECT batch_id, seq, created_utc,
       strftime(epoch_ms(CAST(floor(created_utc) AS BIGINT) * 1000), '%Y-%m-%d %H:%M:%S') AS created_at
FROM reddit_listing
"""

DEDUP_COMPOSITE_SQL = """
SELECT title, author, url, platform_id, batch_id, seq, score FROM (
  SELECT title, coalesce(author.name, 'Deleted') AS author, url, id AS platform_id, batch_id, seq, score,
         row_number() OVER (PARTITION BY title, coalesce(author.name, 'Deleted'), url ORDER BY batch_id DESC, seq) AS rn
  FROM reddit_listing) WHERE rn = 1
"""

AFTER_HIGH_WATER_SQL = """
SELECT batch_id, seq, id, created_utc
FROM reddit_listing, (SELECT max(high_water) AS m FROM sync_marks WHERE source = 'reddit')
WHERE m IS NULL OR m = 0 OR created_utc > m
"""

ADVANCE_HIGH_WATER_SQL = """
SELECT coalesce(m.source, l.source) AS source,
       CASE WHEN m.high_water IS NULL THEN l.seen WHEN l.seen IS NULL THEN m.high_water
            ELSE greatest(m.high_water, l.seen) END AS high_water
FROM sync_marks m FULL JOIN (SELECT 'reddit' AS source, max(created_utc) AS seen FROM reddit_listing) l
  ON m.source = l.source
"""

ENGAGEMENT_GROWTH_SQL = """
WITH s AS (
  SELECT id, batch_id, score, num_comments,
         row_number() OVER (PARTITION BY id ORDER BY batch_id, seq) AS a,
         row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, seq DESC) AS b
  FROM reddit_listing)
SELECT id, count(*) AS sightings, min(batch_id) AS first_batch, max(batch_id) AS last_batch,
  max(score) FILTER (WHERE a = 1) AS score_first, max(score) FILTER (WHERE b = 1) AS score_last,
  max(num_comments) FILTER (WHERE a = 1) AS comments_first, max(num_comments) FILTER (WHERE b = 1) AS comments_last,
  max(score) FILTER (WHERE b = 1) - max(score) FILTER (WHERE a = 1) AS score_growth,
  max(num_comments) FILTER (WHERE b = 1) - max(num_comments) FILTER (WHERE a = 1) AS comments_growth
FROM s GROUP BY id
"""

COMMENT_COVERAGE_SQL = """
WITH d AS (
  SELECT id, num_comments AS declared FROM (
    SELECT id, num_comments, row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, seq DESC) AS rn
    FROM reddit_listing) WHERE rn = 1),
l AS (SELECT post_id, count(DISTINCT comment_id) AS landed FROM reddit_replies GROUP BY post_id)
SELECT id, declared, coalesce(landed, 0) AS landed,
       CASE WHEN declared <> 0 THEN coalesce(landed, 0) / declared END AS coverage
FROM d LEFT JOIN l ON d.id = l.post_id
"""

LATE_ARRIVALS_SQL = """
WITH r AS (
  SELECT 'post' AS kind, batch_id, created_utc FROM reddit_listing
  UNION ALL SELECT 'comment', batch_id, created_utc FROM reddit_replies),
g AS (SELECT kind, batch_id, epoch(strptime(CAST(batch_id AS VARCHAR), '%Y%m%d%H')) - created_utc AS lag FROM r)
SELECT kind, batch_id, count(*) AS rows, count(*) FILTER (WHERE lag > 7 * 86400) AS late, max(lag) / 3600.0 AS max_lag_hours
FROM g GROUP BY kind, batch_id
"""

TOP_COMMENTERS_SQL = """
SELECT row_number() OVER (ORDER BY comments DESC, author) AS rank, author, comments, posts FROM (
  SELECT author.name AS author, count(DISTINCT comment_id) AS comments, count(DISTINCT post_id) AS posts
  FROM reddit_replies WHERE author.name IS NOT NULL GROUP BY 1)
ORDER BY comments DESC, author LIMIT 20
"""

REPLY_TREE_DEPTH_SQL = """
WITH RECURSIVE n AS (
  SELECT comment_id, parent_id, post_id FROM (
    SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY batch_id, seq) AS rn FROM reddit_replies)
  WHERE rn = 1),
d(comment_id, depth) AS (
  SELECT comment_id, 1 FROM n WHERE parent_id = post_id
  UNION ALL
  SELECT c.comment_id, d.depth + 1 FROM n c JOIN d ON c.parent_id = d.comment_id
    JOIN n p ON p.comment_id = d.comment_id AND p.post_id = c.post_id AND c.parent_id <> c.post_id)
SELECT n.comment_id, n.post_id, CAST(d.depth AS INTEGER) AS depth, d.depth IS NULL AS orphan
FROM n LEFT JOIN d ON n.comment_id = d.comment_id
"""

THREAD_SHAPE_SQL = """
WITH RECURSIVE n AS (
  SELECT comment_id, parent_id, post_id FROM (
    SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY batch_id, seq) AS rn FROM reddit_replies)
  WHERE rn = 1),
d(comment_id, depth, top) AS (
  SELECT comment_id, 1, comment_id FROM n WHERE parent_id = post_id
  UNION ALL
  SELECT c.comment_id, d.depth + 1, d.top FROM n c JOIN d ON c.parent_id = d.comment_id
    JOIN n p ON p.comment_id = d.comment_id AND p.post_id = c.post_id AND c.parent_id <> c.post_id),
x AS (SELECT n.comment_id, n.post_id, d.depth, d.top FROM n LEFT JOIN d ON n.comment_id = d.comment_id),
br AS (SELECT post_id, max(c) AS lb FROM (
         SELECT post_id, top, count(*) AS c FROM x WHERE top IS NOT NULL GROUP BY post_id, top) GROUP BY post_id)
SELECT x.post_id, count(*) AS comments, count(*) FILTER (WHERE depth = 1) AS top_level,
       count(*) FILTER (WHERE depth IS NULL) AS orphans, CAST(max(depth) AS INTEGER) AS max_depth,
       coalesce(max(br.lb), 0) AS largest_branch
FROM x LEFT JOIN br ON x.post_id = br.post_id GROUP BY x.post_id
"""

