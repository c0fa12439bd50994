"""Cross-source jobs: near duplicates, street mentions, the all-platform archive and the
runner of the enabled ingests."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.dates import format_epoch, parse_timestamp
from postflow.functions.text import clean_text
from postflow.jobs import news as news_jobs
from postflow.jobs import reddit as reddit_jobs
from postflow.jobs import social as social_jobs
from postflow.jobs.gazetteer import gazetteer_rows
from postflow.operators import graph, history, mentions, merge, news, platforms, reddit, search, similarity
from postflow.operators.core import first_by, nonempty
from postflow.session import read_table, stored, use_utc
from postflow.sources import rss

log = logging.getLogger(__name__)


def _archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "post_archive")


def near_duplicate_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of stored posts whose texts are near copies (shingle Jaccard >= 0.8)."""
    return similarity.near_duplicates(_archive(spark, tables_dir).select("batch_id", "seq", "text"))


def _streets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seed gazetteer, stored: the mention plans read it three times, and with its real
    size known the planner chooses how to join it."""
    return stored(gazetteer_rows(spark, tables_dir), "streets")


def _post_mentions(spark: SparkSession, tables_dir: str, streets: DataFrame) -> DataFrame:
    """Mentions per distinct stored row; copies of a row are counted through ``copies``."""
    a = _archive(spark, tables_dir)
    # Rows equal in (batch_id, seq) are copies; search each once and count its copies.
    rows = a.groupBy("batch_id", "seq").agg(
        F.count(F.lit(1)).alias("copies"), F.first("platform_id").alias("platform_id"),
        F.first("created_at").alias("created_at"), F.first("text").alias("text"))
    m = mentions.mentions(rows.select("batch_id", "seq", "text"), streets)
    return m.join(rows.drop("text"), ["batch_id", "seq"])


def street_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored posts naming each gazetteer street (0 for streets never named)."""
    streets = _streets(spark, tables_dir)
    m = _post_mentions(spark, tables_dir, streets)
    counts = m.groupBy("street", "area").agg(
        F.sum("copies").cast("bigint").alias("posts"),
        F.count_distinct(F.when(nonempty("platform_id"), F.col("platform_id"))).cast("bigint").alias("ids"),
    )
    return streets.select("street", "area").join(counts, ["street", "area"], "left").select(
        "street", "area", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
        F.coalesce("ids", F.lit(0)).cast("bigint").alias("ids"),
    )


def parish_activity_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored posts naming any street of a parish, per parish and creation month."""
    m = _post_mentions(spark, tables_dir, _streets(spark, tables_dir))
    month = F.trunc(F.to_date(parse_timestamp("created_at")), "month")
    return m.select("area", month.alias("month"), "batch_id", "seq").distinct().groupBy("area", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("posts"))


def canonical_posts_all_platforms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One canonical row per (source, id) over all seven sources."""
    use_utc(spark)
    pages = read_table(spark, tables_dir, "api_pages")
    cols = ["source", "platform_id", "author", "text", "created_at", "n_comments"]
    items = rss.read_rss_items(read_table(spark, tables_dir, "rss_feeds"))
    first_items = first_by(items.where(nonempty("link")), ["link"], [F.col(c) for c in news.ITEM_ORDER])
    news_rows = news.attach_articles(first_items, read_table(spark, tables_dir, "article_html")).select(
        F.lit("news").alias("source"), F.col("link").alias("platform_id"), F.lit(None).cast("string").alias("author"),
        "text", F.col("published").alias("created_at"), F.lit(0).alias("n_comments"))
    # Only the number of comments is needed, so comments are counted with a partial
    # aggregate instead of being nested into arrays (the hot thread never becomes one row).
    listing = read_table(spark, tables_dir, "reddit_listing")
    replies = read_table(spark, tables_dir, "reddit_replies")
    rd = first_by(listing.where(nonempty("id")), ["id"], [-F.col("batch_id"), F.col("seq")])
    counts = replies.select("post_id", "batch_id", "seq").distinct().groupBy("post_id").agg(
        F.count(F.lit(1)).alias("_n"))
    rd = rd.join(counts, rd["id"] == counts["post_id"], "left").select(
        F.lit("reddit").alias("source"), F.col("id").alias("platform_id"),
        reddit.author_or_deleted().alias("author"), clean_text("selftext").alias("text"),
        format_epoch("created_utc").alias("created_at"), F.coalesce(F.col("_n"), F.lit(0)).alias("n_comments"))
    landed = first_by(platforms.landing_posts(pages), ["source", "platform_id"], [F.col("_ord")])
    per_post = platforms.post_comments(pages).groupBy("source", "platform_id").agg(F.count(F.lit(1)).alias("_n"))
    social = landed.join(per_post, ["source", "platform_id"], "left").withColumn("n_comments", F.coalesce(F.col("_n"), F.lit(0)))
    out = news_rows.unionByName(rd).unionByName(social.select(*cols))
    return out.select("source", "platform_id", "author", "text", "created_at",
                      parse_timestamp("created_at").alias("created_ts"), F.col("n_comments").cast("int"))


def post_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every wording that the landed posts of all sources have had, with the runs between which
    each was current, so that edits stay traceable."""
    use_utc(spark)
    columns = ["source", "platform_id", "title", "text", "batch_id", "page_id", "item_no"]
    items = rss.read_rss_items(read_table(spark, tables_dir, "rss_feeds"))
    articles = news.news_posts(items.where(nonempty("link")), read_table(spark, tables_dir, "article_html"))
    listing = read_table(spark, tables_dir, "reddit_listing").where(nonempty("id")).select(
        F.lit("reddit").alias("source"), F.col("id").alias("platform_id"), "title", clean_text("selftext").alias("text"),
        "batch_id", F.col("seq").alias("page_id"), F.lit(0).alias("item_no"))
    sightings = (
        articles.withColumnRenamed("feed_id", "page_id").select(*columns).unionByName(listing)
        .unionByName(platforms.post_sightings(read_table(spark, tables_dir, "api_pages")).select(*columns)))
    return history.versions(sightings, ["page_id", "item_no"])


def reply_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long posts wait for their first and their median comment, per platform and month of
    the post: posts, those with a comment, and the medians of both waits in seconds. Comments
    without a time or earlier than their post don't count."""
    use_utc(spark)
    pages = read_table(spark, tables_dir, "api_pages")
    newest = platforms.newest_then_arrival()

    def seconds(created: str) -> Column:
        return parse_timestamp(created).cast("double")

    listing = first_by(read_table(spark, tables_dir, "reddit_listing").where(nonempty("id")), ["id"], [-F.col("batch_id"), F.col("seq")])
    replies = first_by(read_table(spark, tables_dir, "reddit_replies").select("batch_id", "seq", "post_id", "created_utc"), ["batch_id", "seq"], [F.col("post_id")])
    videos = first_by(platforms.normalize_youtube_videos(pages), ["video_id"], platforms.arrival())
    answers = platforms.normalize_youtube_comments(pages)
    posts = [
        listing.select(F.lit("reddit").alias("source"), F.col("id").alias("post"), F.col("created_utc").alias("at")),
        videos.where(nonempty("video_id")).select(F.lit("youtube").alias("source"), F.col("video_id").alias("post"), seconds("published_date").alias("at")),
    ]
    comments = [
        replies.select(F.lit("reddit").alias("source"), F.col("post_id").alias("post"), F.col("created_utc").alias("said")),
        answers.select(F.lit("youtube").alias("source"), F.col("video_id").alias("post"), seconds("published_date").alias("said")),
    ]
    for normalize in (platforms.normalize_facebook, platforms.normalize_instagram, platforms.normalize_threads):
        kept = first_by(normalize(pages).where(nonempty("platform_id")), ["platform_id"], newest)
        kept = kept.select("source", F.col("platform_id").alias("post"), "created_at", "comments").checkpoint()
        posts.append(kept.select("source", "post", seconds("created_at").alias("at")))
        each = kept.select("source", "post", F.explode_outer("comments").alias("c")).where(F.col("c").isNotNull())
        comments.append(each.select("source", "post", seconds("c.created_at").alias("said")))
    asked = merge.union_batches(*posts).where(F.col("at").isNotNull())
    waits = asked.join(merge.union_batches(*comments).where(F.col("said").isNotNull()), ["source", "post"])
    waits = waits.where(F.col("said") >= F.col("at")).groupBy("source", "post").agg(
        F.min(F.col("said") - F.col("at")).alias("first"), F.percentile(F.col("said") - F.col("at"), 0.5).alias("median"))
    month = F.trunc(F.to_date(F.timestamp_seconds("at")), "month")
    return asked.join(waits, ["source", "post"], "left").groupBy("source", month.alias("month")).agg(
        F.count(F.lit(1)).alias("posts"), F.count("first").alias("answered"),
        F.percentile("first", 0.5).alias("first_seconds"), F.percentile("median", 0.5).alias("median_seconds"))


URL = r"https?://[^\s\"<>]+"


def _domain(url):
    return F.lower(F.regexp_extract(url, r"^https?://([^/:?#]+)", 1))


def linked_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and linked web domain: the distinct posts that link to it and the number
    of different links in them, from Reddit link posts (their url) and URLs inside stored
    post text. A post seen in several runs counts its link once. Shows which outside sites
    (news publishers, photo hosts) the collected conversation points to."""
    use_utc(spark)
    listing = read_table(spark, tables_dir, "reddit_listing").select(
        F.lit("reddit").alias("source"), F.col("id").alias("post"), F.col("url").alias("u"))
    a = _archive(spark, tables_dir).where(nonempty("platform_id"))
    in_text = a.select(
        F.coalesce(F.col("source"), F.col("feed")).alias("source"), F.col("platform_id").alias("post"),
        F.explode_outer(F.regexp_extract_all("text", F.lit(URL), 0)).alias("u"),
    ).where(F.col("u").isNotNull())
    links = listing.unionByName(in_text).distinct().withColumn("domain", _domain(F.col("u"))).where(F.col("domain") != "")
    return links.groupBy("source", "domain").agg(
        F.count_distinct("post").cast("bigint").alias("posts"), F.count(F.lit(1)).cast("bigint").alias("links"))


LINKED_DOMAINS_SQL = """
WITH l AS (
  SELECT 'reddit' AS source, id AS post, url AS u FROM reddit_listing
  UNION
  SELECT coalesce(source, feed), platform_id, unnest(regexp_extract_all(text, 'https?://[^\\s"<>]+'))
  FROM post_archive WHERE platform_id <> ''),
d AS (SELECT *, lower(regexp_extract(u, '^https?://([^/:?#]+)', 1)) AS domain FROM l)
SELECT source, domain, count(DISTINCT post) AS posts, count(*) AS links FROM d WHERE domain <> '' GROUP BY source, domain
"""


# Cross-platform archive ------------------------------------------------------------------

def _canonical(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "canonical_archive")


def near_duplicate_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of near copies of each cross-platform post with at least 8 words: posts
    connected by near copies, named by their least ``post_no``, with the cluster's size."""
    posts = _canonical(spark, tables_dir)
    docs = similarity.shingle_sets(posts.select("post_no", "text"), ["post_no"])
    found = graph.components(similarity.near_copy_links(docs, "post_no"))
    named = docs.select("post_no").join(found, F.col("post_no") == F.col("node"), "left").select(
        "post_no", F.coalesce("component", "post_no").alias("cluster"))
    named = named.join(posts.select("post_no", "source"), "post_no")
    sizes = named.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return named.join(sizes, "cluster").select("post_no", "source", "cluster", "size")


def _links(posts: DataFrame) -> DataFrame:
    """``(post_no, link)``: each post's own URL and the URLs in its text, without fragment and
    closing punctuation."""
    found = F.concat(F.array("url"), F.coalesce(F.regexp_extract_all("text", F.lit(r"(?U)https?://[^\s\"<>]*"), 0), F.array()))
    links = posts.select("post_no", F.explode_outer(found).alias("link")).where(F.col("link").isNotNull())
    bare = F.regexp_replace(F.regexp_replace("link", r"(?s)#.*", ""), r"[.,!?)/]+\z", "")
    return links.select("post_no", bare.alias("link")).where(F.col("link") != "").distinct()


def cross_platform_stories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stories that two platforms or more picked up: posts connected by shared links or near
    copies, with a mark at each platform's first post."""
    posts = _canonical(spark, tables_dir)
    links = _links(posts)
    # Posts of one link are tied to its first post, so a link that many posts share costs one
    # tie a post.
    first = links.groupBy("link").agg(F.min("post_no").alias("a"))
    shared = links.join(first, "link").select("a", F.col("post_no").alias("b"))
    docs = similarity.shingle_sets(posts.select("post_no", "text"), ["post_no"])
    found = graph.components(shared.union(similarity.near_copy_links(docs, "post_no")))
    told = posts.select("post_no", "batch_id", "source").join(found, F.col("post_no") == F.col("node"), "left").select(
        "post_no", "batch_id", "source", F.coalesce("component", "post_no").alias("story"))
    firsts = told.groupBy("story", "source").agg(F.min(F.struct("batch_id", "post_no")).alias("first"))
    wide = firsts.groupBy("story").agg(F.count(F.lit(1)).alias("sources")).where(F.col("sources") > 1).select("story")
    return told.join(firsts.join(wide, "story", "left_semi"), ["story", "source"]).select(
        "post_no", "source", "story", (F.col("post_no") == F.col("first.post_no")).alias("first_of_source"))


def parish_mentions_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts that name a street of each parish, per platform and week (its Monday), and their
    share of the platform's posts of that week that name any street."""
    posts = _canonical(spark, tables_dir)
    named = mentions.mentions(posts.select("post_no", "text"), _streets(spark, tables_dir), ["post_no"])
    week = F.trunc(F.to_date(parse_timestamp("created_at")), "week").alias("week")
    named = named.select("post_no", "area").distinct().join(posts.select("post_no", "source", week), "post_no").checkpoint()
    total = named.groupBy("source", "week").agg(F.count_distinct("post_no").alias("all_posts"))
    counts = named.groupBy("area", "source", "week").agg(F.count(F.lit(1)).alias("posts"))
    same = (counts["source"] == total["source"]) & counts["week"].eqNullSafe(total["week"])
    return counts.join(total, same).select(
        "area", counts["source"], counts["week"], "posts", (F.col("posts") / F.col("all_posts")).alias("share"))


def search_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten stored posts of all platforms that fit each search term of the news feeds best."""
    return search.ranked(_canonical(spark, tables_dir), read_table(spark, tables_dir, "rss_feeds"))


def emerging_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each month's posts use more than the half year before: new local topics."""
    created = F.to_date(parse_timestamp("created_at")).alias("created")
    return search.emerging(_canonical(spark, tables_dir).select(created, "text"))


INGESTS = {
    "bluesky": social_jobs.ingest_bluesky,
    "news": news_jobs.ingest_news,
    "reddit": reddit_jobs.ingest_reddit,
    "youtube": social_jobs.ingest_youtube,
    "facebook": social_jobs.ingest_facebook,
    "instagram": social_jobs.ingest_instagram,
    "threads": social_jobs.ingest_threads,
}
ENABLED = ("bluesky", "news", "reddit", "youtube")

# The key of each ingest's output rows; Reddit's clean view is unique on these three.
INGEST_KEYS = {"reddit": ("title", "author", "url")}


def run_source_ingests(
    spark: SparkSession, tables_dir: str, sources: Sequence[str] = ENABLED, state_dir: str | None = None
) -> DataFrame:
    """Run the enabled ingests one after another; a failing source is reported and the
    others still run. Counts are new keys (absent from that source's stored archive
    before the run) and the rows of the archive the ingest wrote. With a ``state_dir`` every
    ingest continues from the run before."""
    archive = _archive(spark, tables_dir)
    report = []
    for source in sources:
        try:
            out = INGESTS[source](spark, tables_dir, state_dir)
            keys = INGEST_KEYS.get(source, ("platform_id",))
            before = archive.where(F.col("feed") == source).select(*[F.col(k).alias("_" + k) for k in keys]).distinct()
            same = None
            for k in keys:
                c = out[k].eqNullSafe(before["_" + k])
                same = c if same is None else same & c
            new = out.join(before, same, "left_anti")
            report.append((source, "ok", new.count(), out.count()))
        except Exception:
            log.exception("the %s ingest failed", source)
            report.append((source, "failed", None, None))
    return spark.createDataFrame(report, "source string, status string, new_records bigint, total_records bigint")
