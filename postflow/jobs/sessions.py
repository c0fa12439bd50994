"""Catch up on landed social data session by session, and report what each session added.

A session is a calendar quarter of runs. What it lands is stored under its own key in a ledger, so
repeating a session replaces what it stored before instead of adding to it, and a run that
stopped goes on with the latest session begun. The archive after any session is read from the
ledger: all sessions' posts for platforms whose posts are collected, the latest session's for
platforms that are refreshed as a whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postflow.operators import platforms
from postflow.operators.core import first_by
from postflow.schemas import COMMENT_LOG_COLUMNS
from postflow.session import new_run_dir, read_table, use_utc
from postflow.sources.snapshots import BatchOutputs

#: Sources whose posts add up, and those of which each session lands a whole new snapshot.
COLLECTED = ("bluesky", "reddit", "youtube")
REFRESHED = ("facebook", "instagram", "threads")

_POST = "source string, platform_id string, author string, text string, created_at string, batch_id bigint"
_COMMENT = ", ".join(f"{c} {'bigint' if c == 'likes' else 'string'}" for c in COMMENT_LOG_COLUMNS)


def _quarters(*tables: DataFrame) -> list[dt.date]:
    """The first days of all quarters from the first to the last run of any table."""
    ends = [t.agg(F.min("batch_id"), F.max("batch_id")).first() for t in tables]
    found = [(b // 10**6, b // 10**4 % 100) for row in ends for b in row if b is not None]
    if not found:
        return []
    first, last = (4 * year + (month - 1) // 3 for year, month in (min(found), max(found)))
    return [dt.date(q // 4, q % 4 * 3 + 1, 1) for q in range(first, last + 1)]


def _key(day: dt.date) -> int:
    """The number that every run since ``day`` reaches."""
    return int(day.strftime("%Y%m%d")) * 100


def _next(day: dt.date) -> dt.date:
    """The first day of the quarter after the one that begins on ``day``."""
    return (day + dt.timedelta(days=95)).replace(day=1)


def _reddit_posts(listing: DataFrame, mark: float | None) -> DataFrame:
    """Posts created after the mark, each from its latest sighting."""
    fresh = listing if mark is None else listing.where(F.col("created_utc") > mark)
    newest = first_by(fresh, ["id"], [-F.col("batch_id"), F.col("seq")])
    return newest.select(
        F.lit("reddit").alias("source"), F.col("id").alias("platform_id"), F.col("author.name").alias("author"),
        F.col("selftext").alias("text"), F.col("created_utc").cast("string").alias("created_at"), "batch_id",
    )


def _run_session(pages: DataFrame, listing: DataFrame, key: int, ledger: BatchOutputs, comments: BatchOutputs,
                 marks: BatchOutputs) -> None:
    """Store what one session landed. The mark comes last and tells that the session is whole."""
    mark = marks.read("mark double", before=key).agg(F.max("mark")).first()[0]
    landed = first_by(platforms.landing_posts(pages), ["source", "platform_id"], [F.col("_ord")]).drop("_ord")
    ledger.write(landed.unionByName(_reddit_posts(listing, mark)), key)
    rows = first_by(platforms.youtube_comment_rows(pages), ["comment_id"], platforms.arrival())
    logged = comments.read(_COMMENT, before=key).select("comment_id")
    comments.write(rows.join(logged, "comment_id", "left_anti").select(*COMMENT_LOG_COLUMNS), key)
    # A session without later posts, or without any, leaves the mark where it is.
    marks.write(listing.agg(F.greatest(F.max("created_utc"), F.lit(mark).cast("double")).alias("mark")), key)


def added_by_session(ledger: DataFrame, sessions: list[dt.date]) -> DataFrame:
    """``(source, session, landed, new_posts, stored_posts)`` for every source and session, from
    the ledger's ``(source, platform_id, _mb)`` rows, one for each post that a session landed."""
    spark = ledger.sparkSession
    grid = spark.createDataFrame(
        [(s, day, _key(day), s in REFRESHED) for s in COLLECTED + REFRESHED for day in sessions],
        "source string, session date, _mb bigint, refreshed boolean",
    )
    sizes = ledger.groupBy("source", "_mb").agg(F.count(F.lit(1)).alias("landed"))
    # Sessions that landed posts, numbered by source; one row for each source and session.
    numbered = sizes.withColumn("n", F.row_number().over(Window.partitionBy("source").orderBy("_mb")))
    sightings = ledger.join(numbered.select("source", "_mb", "n"), ["source", "_mb"])
    last = F.lag("n").over(Window.partitionBy("source", "platform_id").orderBy("n"))
    stored_before = F.when(F.col("source").isin(*REFRESHED), F.col("last") == F.col("n") - 1).otherwise(F.col("last").isNotNull())
    new = sightings.withColumn("last", last).groupBy("source", "_mb").agg(
        F.count_if(~F.coalesce(stored_before, F.lit(False))).alias("new_posts")
    )
    so_far = Window.partitionBy("source").orderBy("_mb")
    stored = F.when(F.col("refreshed"), F.last("landed", ignorenulls=True).over(so_far)).otherwise(F.sum("new_posts").over(so_far))
    return grid.join(sizes, ["source", "_mb"], "left").join(new, ["source", "_mb"], "left").select(
        "source", "session", F.coalesce("landed", F.lit(0)).alias("landed"), F.coalesce("new_posts", F.lit(0)).alias("new_posts"),
        F.coalesce(stored, F.lit(0)).alias("stored_posts"),
    )


def resume_ingests(spark: SparkSession, tables_dir: str, state_dir: str | None = None, until: dt.date | None = None) -> DataFrame:
    """Run all sessions that aren't stored yet, oldest first, and report what each added.

    With a ``state_dir`` the ledger lasts: the next call repeats the latest stored session, as
    more may have landed for it, and goes on from there; sessions whose runs are no longer in the
    tables stay as they are. ``until`` stops before the session that
    holds this day.
    """
    use_utc(spark)
    pages, listing = (read_table(spark, tables_dir, name) for name in ("api_pages", "reddit_listing"))
    root = f"{state_dir.rstrip('/')}/resume_ingests" if state_dir else new_run_dir(spark, "resume_ingests")
    ledger, comments, marks = (BatchOutputs(spark, f"{root}/{name}") for name in ("posts", "youtube_comments", "reddit_marks"))
    sessions = [day for day in _quarters(pages, listing) if until is None or _next(day) <= until]
    latest = marks.read("mark double").agg(F.max("_mb")).first()[0] or 0
    for day in sessions:
        if (key := _key(day)) >= latest:
            inside = (F.col("batch_id") >= key) & (F.col("batch_id") < _key(_next(day)))
            _run_session(pages.where(inside), listing.where(inside), key, ledger, comments, marks)
    stored = _quarters(marks.read("mark double").select(F.col("_mb").alias("batch_id")))
    return added_by_session(ledger.read(_POST).select("source", "platform_id", "_mb"), stored)
