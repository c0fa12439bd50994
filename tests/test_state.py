"""Ingests that continue from an earlier run, on small made-up landed pages."""

import json

import pytest

from postflow.jobs import analysis, reddit, social
from postflow.plans import pipelines
from postflow.schemas import ARCHIVE
from postflow.sources.files import read_csv_log

PAGES = "page_id long, platform string, kind string, request_key string, batch_id long, page_no int, fetched_at timestamp, http_status int, payload string"


@pytest.fixture
def land(spark, tmp_path):
    """Write the tables of one run and return their folder."""
    runs = iter(range(100))

    def write(pages=(), listing=(), marks=()):
        folder = f"{tmp_path}/{next(runs)}"
        rows = [(i, platform, kind, key, batch, 1, None, 200, json.dumps(body)) for i, (platform, kind, key, batch, body) in enumerate(pages)]
        tables = {
            "api_pages": (rows, PAGES), "post_archive": ([], ARCHIVE), "sync_marks": (list(marks), "source string, high_water double"),
            "reddit_listing": (list(listing), "batch_id long, seq long, listing string, id string, title string, author struct<name:string>, selftext string, created_utc double, url string, score long, num_comments long, subreddit string"),
            "reddit_replies": ([], "batch_id long, seq long, post_id string, comment_id string, parent_id string, author struct<name:string>, body string, score long, created_utc double"),
        }
        for name, (data, schema) in tables.items():
            spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
        return folder

    return write


def bluesky(batch, **posts):
    return "bluesky", "search", "t", batch, {"posts": [{"uri": u, "author": {"handle": "h"}, "record": {"text": t}} for u, t in posts.items()]}


def facebook(batch, body):
    return "facebook", "posts", "a", batch, body


def test_bluesky_archive_and_digest_grow(spark, land, tmp_path):
    state = f"{tmp_path}/state"
    social.ingest_bluesky(spark, land([bluesky(1, a="old", b="b")]), state)
    out = social.ingest_bluesky(spark, land([bluesky(2, a="new", c="c")]), state)
    assert {(r.platform_id, r.text) for r in out.collect()} == {("a", "new"), ("b", "b"), ("c", "c")}
    out = social.ingest_bluesky(spark, land(), state)
    assert out.count() == 3
    log = spark.read.option("header", True).csv(f"{state}/ingest_bluesky/digest_log")
    assert sorted(r.text for r in log.collect()) == ["b", "c", "old"]
    assert social.ingest_bluesky(spark, land([bluesky(3, d="d")])).count() == 1


def test_a_run_without_posts_keeps_the_snapshot(spark, land, tmp_path):
    state = f"{tmp_path}/state"
    social.ingest_facebook(spark, land([facebook(1, {"data": [{"id": "1", "message": "m"}, {"id": "2"}]})]), state)
    kept = social.ingest_facebook(spark, land([facebook(2, {"error": {"message": "x", "code": 1}})]), state)
    assert {r.platform_id for r in kept.collect()} == {"1", "2"}
    replaced = social.ingest_facebook(spark, land([facebook(3, {"data": [{"id": "3"}]})]), state)
    assert {r.platform_id for r in replaced.collect()} == {"3"}


def test_youtube_comments_are_logged_once(spark, land, tmp_path):
    state = f"{tmp_path}/state"

    def run(batch, *comments):
        video = {"items": [{"id": "v", "snippet": {"title": "t"}, "statistics": {"commentCount": "3"}}]}
        threads = {"items": [{"id": c, "snippet": {"videoId": "v", "totalReplyCount": 0, "topLevelComment": {"id": c, "snippet": {"textDisplay": c}}}} for c in comments]}
        return social.ingest_youtube(spark, land([("youtube", "videos", "v", batch, video), ("youtube", "comment_threads", "v", batch, threads)]), state)

    run(1, "c1", "c2")
    assert run(2, "c2", "c3").count() == 1
    log = read_csv_log(spark, f"{state}/ingest_youtube/comment_log", "video_id string, comment_id string")
    assert sorted(r.comment_id for r in log.collect()) == ["c1", "c2", "c3"]
    assert read_csv_log(spark, f"{state}/ingest_youtube/video_log", "video_id string").count() == 1


def test_the_reddit_mark_never_falls(spark, land, tmp_path):
    state = f"{tmp_path}/state"

    def run(*posts):
        rows = [(b, 0, "hot", i, i, None, "x", t, i, 1, 0, "s") for b, i, t in posts]
        out = reddit.ingest_reddit(spark, land(listing=rows, marks=[("reddit", 50.0), ("other", 7.0)]), state).collect()
        return {r.platform_id for r in out}, {r.new_mark for r in out}

    assert run((1, "a", 100.0), (1, "z", 40.0)) == ({"a"}, {100.0})
    assert run((2, "late", 90.0)) == ({"a"}, {100.0})
    assert run((3, "b", 110.0), (3, "late", 90.0)) == ({"a", "b"}, {110.0})


def test_waits_for_replies(spark, land):
    """The medians over two answered posts; early and undated comments don't count."""
    def post(i, at, *said):
        return {"id": i, "created_time": at, "comments": {"data": [{"id": f"{i}{k}", "created_time": s} for k, s in enumerate(said)]}}

    day = "2025-01-01T00:00:"
    body = {"data": [post("a", day + "00Z", day + "10Z", day + "20Z", day + "50Z", "no", "2024-12-31"), post("b", day + "00Z", day + "30Z"),
                     post("c", "2025-01-31"), post("d", None, day + "30Z"), post("e", "2025-02-01")]}
    rows = analysis.reply_latency(spark, land([facebook(1, body)])).collect()
    assert {(r.source, str(r.month), *tuple(r)[2:]) for r in rows} == {
        ("facebook", "2025-01-01", 3, 2, 20.0, 25.0), ("facebook", "2025-02-01", 1, 0, None, None)}


def test_a_stop_between_archive_and_digest_log_loses_nothing(spark, land, tmp_path, monkeypatch):
    state, append = f"{tmp_path}/state", social.append_csv
    social.ingest_bluesky(spark, land([bluesky(1, a="a")]), state)

    def stop(*_):
        raise RuntimeError("stopped")

    def write_and_stop(*args):
        append(*args)
        stop()

    for batch, broken in ((2, stop), (3, write_and_stop)):
        monkeypatch.setattr(social, "append_csv", broken)
        with pytest.raises(RuntimeError, match="stopped"):
            social.ingest_bluesky(spark, land([bluesky(batch, **{f"b{batch}": f"b{batch}"})]), state)
        monkeypatch.setattr(social, "append_csv", append)
        social.ingest_bluesky(spark, land([bluesky(batch + 10, **{f"c{batch}": f"c{batch}"})]), state)
    log = spark.read.option("header", True).csv(f"{state}/ingest_bluesky/digest_log")
    assert sorted(r.text for r in log.collect()) == ["a", "b2", "b3", "c2", "c3"]


@pytest.mark.parametrize("first_page", [0, 10**13, 2**63 - 3])
def test_arrival_order_holds_for_page_ids_of_any_size(spark, land, first_page):
    pages = land([facebook(7, {"data": [{"id": "1", "message": "first"}, {"id": "2"}]}), facebook(7, {"data": [{"id": "3"}, {"id": "1", "message": "again"}]})])
    moved = spark.read.parquet(f"{pages}/api_pages.parquet").selectExpr(f"page_id + {first_page}L AS page_id", "* EXCEPT (page_id)")
    moved.write.parquet(f"{pages}/moved/api_pages.parquet")
    rows = sorted(social.ingest_facebook(spark, f"{pages}/moved").collect(), key=lambda r: r.seq)
    assert [(r.platform_id, r.text) for r in rows] == [("1", "first"), ("2", ""), ("3", "")]


def nodes(plan):
    yield plan
    for i in range(plan.children().size()):
        yield from nodes(plan.children().apply(i))


def test_threads_are_not_moved_to_number_the_posts(spark, land):
    pages = spark.read.parquet(f"{land([bluesky(1, a='x')])}/api_pages.parquet")
    for posts in (pipelines.bluesky_archive(pages), pipelines.youtube_tables(pages)[2],
                  pipelines.snapshot_posts(pages, "instagram"), pipelines.snapshot_posts(pages, "threads")):
        dealt = [n for n in nodes(posts._jdf.queryExecution().analyzed()) if n.nodeName() == "RepartitionByExpression"]
        assert dealt and "comments" in posts.columns
        assert not any("comments#" in n.output().mkString(" ") for n in dealt)
