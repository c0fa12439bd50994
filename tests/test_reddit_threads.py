"""Long Reddit threads seen in many runs, on made-up posts and comments."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postflow.jobs import reddit
from postflow.schemas import INGEST_COLUMNS

LISTING = ("batch_id long, seq long, listing string, id string, title string, author struct<name:string>, selftext string, "
           "created_utc double, url string, score long, num_comments long, subreddit string")
REPLIES = ("batch_id long, seq long, post_id string, comment_id string, parent_id string, author struct<name:string>, "
           "body string, score long, created_utc double")
SIGHTINGS, COMMENTS = 60, 300


@pytest.fixture
def threads(spark, tmp_path):
    """A long thread seen in 60 runs beside a post without comments."""
    seen = [(b, 0, "hot", "long", "t", None, "x", 5.0 + b, "u", b, COMMENTS, "s") for b in range(1, SIGHTINGS + 1)]
    rows = [(1, n, "long", f"c{n:03}", "long", None, f"{n} " + "word " * 60, 0, 6.0) for n in range(COMMENTS)]
    spark.createDataFrame([*seen, (1, 1, "hot", "alone", "a", None, "x", 5.0, "v", 0, 0, "s")], LISTING).write.parquet(f"{tmp_path}/reddit_listing.parquet")
    spark.createDataFrame(rows + rows[:9], REPLIES).write.parquet(f"{tmp_path}/reddit_replies.parquet")
    spark.createDataFrame([], "source string, high_water double").write.parquet(f"{tmp_path}/sync_marks.parquet")
    return str(tmp_path)


def test_every_sighting_has_its_thread_and_is_written_in_small_groups(spark, threads, tmp_path):
    out = f"{tmp_path}/out"
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more comments than one task should hold
    try:
        posts = reddit.normalize_reddit(spark, threads)
        posts.write.options(**{"parquet.block.size": 1 << 20, "parquet.enable.dictionary": "false"}).parquet(out)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    rows = spark.read.parquet(out).collect()
    assert len(rows) == SIGHTINGS + 1
    for r in rows:
        assert [c.comment_id for c in r.comments] == ([f"c{n:03}" for n in range(COMMENTS)] if r.platform_id == "long" else [])
    # A thread takes about 100 kB here, so that a group of 1 MB has room for few of them.
    parts = [pq.ParquetFile(f).metadata for f in tmp_path.glob("out/*.parquet")]
    assert max(m.row_group(i).num_rows for m in parts for i in range(m.num_row_groups)) <= 30


def test_the_ingest_logs_a_thread_once(spark, threads, tmp_path):
    state = f"{tmp_path}/state"
    view = {r.platform_id: r for r in reddit.ingest_reddit(spark, threads, state).collect()}
    assert {i: (len(r.comments), r.batch_id) for i, r in view.items()} == {"long": (COMMENTS, SIGHTINGS), "alone": (0, 1)}
    assert [c.comment_id for c in view["long"].comments] == [f"c{n:03}" for n in range(COMMENTS)]
    assert spark.read.parquet(f"{state}/ingest_reddit/raw_log").count() == SIGHTINGS + 1
    assert spark.read.parquet(f"{state}/ingest_reddit/raw_comments").distinct().count() == COMMENTS
    # A later ingest that finds nothing new keeps the posts and the comments that they had.
    assert {r.platform_id: r.comments for r in reddit.ingest_reddit(spark, threads, state).collect()} == {i: r.comments for i, r in view.items()}


def test_a_log_with_comments_in_its_posts_is_continued(spark, threads, tmp_path):
    state = f"{tmp_path}/state"
    old = reddit.ingest_reddit(spark, threads).where("platform_id = 'long'").withColumn("title", F.lit("old"))
    old.select(*INGEST_COLUMNS).write.parquet(f"{state}/ingest_reddit/raw_log")
    view = {r.title: len(r.comments) for r in reddit.ingest_reddit(spark, threads, state).collect()}
    assert view == {"old": COMMENTS, "t": COMMENTS, "a": 0}
