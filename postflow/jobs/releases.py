"""Publish posts, comments, streets and places together for the projects that read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.dates import parse_timestamp
from postflow.jobs.analysis import canonical_posts_all_platforms
from postflow.jobs.gazetteer import enrich_gazetteer
from postflow.operators import mentions, platforms, reddit
from postflow.session import new_run_dir, read_table, use_utc
from postflow.sources.snapshots import Releases

POST = ["source", "platform_id"]


def _comments(spark: SparkSession, tables_dir: str, posts: DataFrame) -> DataFrame:
    """The comments under ``posts``, one row each, with the post they belong to."""
    on_reddit = reddit.post_comments(read_table(spark, tables_dir, "reddit_replies")).select(
        F.lit("reddit").alias("source"), "platform_id", "c")
    found = platforms.post_comments(read_table(spark, tables_dir, "api_pages")).unionByName(on_reddit)
    return found.join(posts.select(*POST), POST, "left_semi").select(
        *POST, "c.*", parse_timestamp("c.created_at").alias("created_ts"))


def _places(posts: DataFrame, streets: DataFrame) -> DataFrame:
    """Each post with every street and area that its text names."""
    post = F.struct(*POST).alias("post")
    named = mentions.tags(posts.where(F.col("text").isNotNull()).select(post, "text"), streets, "post")
    return named.select("post.*", "street", "area").join(posts.select(*POST, "created_ts"), POST)


def releases(spark: SparkSession, state_dir: str) -> Releases:
    """The releases published with ``state_dir``; ``read("posts")`` and so on give the newest."""
    return Releases(spark, f"{state_dir.rstrip('/')}/releases")


def publish_release(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Publish ``posts``, ``comments``, ``streets`` and ``places`` as one release and count what
    its readers find: records per dataset and part, with their earliest and latest creation time.

    A part is the source of posts and comments, and the area of streets and places. Readers see
    the release once all four are written; a run that stops before leaves them the previous one.
    """
    use_utc(spark)
    shelf = releases(spark, state_dir or new_run_dir(spark, "publish_release"))
    release = shelf.begin()
    posts = shelf.add(release, "posts", canonical_posts_all_platforms(spark, tables_dir))
    streets = shelf.add(release, "streets", enrich_gazetteer(spark, tables_dir))
    shelf.add(release, "comments", _comments(spark, tables_dir, posts))
    shelf.add(release, "places", _places(posts, streets))
    shelf.publish(release)

    def counted(dataset: str, part: str) -> DataFrame:
        rows = shelf.read(dataset)
        ts = F.col("created_ts") if "created_ts" in rows.columns else F.lit(None).cast("timestamp")
        return rows.groupBy(F.col(part).alias("part")).agg(
            F.count(F.lit(1)).alias("records"), F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts")
        ).select(F.lit(dataset).alias("dataset"), "part", "records", "first_ts", "last_ts")

    return (counted("posts", "source").unionByName(counted("comments", "source"))
            .unionByName(counted("streets", "area")).unionByName(counted("places", "area")))
