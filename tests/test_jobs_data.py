"""Jobs over the landed test tables: reference SQL, round trips and fold laws."""

import os
from collections import Counter

import pytest

from postflow.jobs import analysis, archive, reddit, social
from postflow.session import new_run_dir
from postflow.sources.files import read_postal_register, write_postal_register_text
from tests.oracle import as_bag


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_json_archive_round_trip(spark, tables):
    src = spark.read.parquet(os.path.join(tables, "post_archive.parquet"))
    back = archive.json_archive_roundtrip(spark, tables)
    assert back.schema == src.schema
    assert as_bag(back.collect()) == as_bag(src.collect())


def test_csv_log_round_trip(spark, tables):
    back = reddit.csv_log_roundtrip(spark, tables)
    src = spark.read.parquet(os.path.join(tables, "reddit_replies.parquet")).selectExpr(
        "batch_id", "seq", "post_id", "comment_id", "parent_id", "author.name AS author", "body", "score")
    assert as_bag(back.collect()) == as_bag(src.collect())


def test_postal_register_text_round_trip(spark, tables):
    src = spark.read.parquet(os.path.join(tables, "postal_register.parquet"))
    path = new_run_dir(spark, "register_test") + "/register"
    write_postal_register_text(src, path)
    back = read_postal_register(spark, path)
    blank_to_null = [tuple(None if v == "" else v for v in r) for r in src.collect()]
    assert Counter(map(tuple, back.collect())) == Counter(blank_to_null)


def test_reply_depths_match_parent_walk(spark, tables):
    got = {r.comment_id: (r.depth, r.orphan) for r in reddit.reply_tree_depth(spark, tables).collect()}
    rows = spark.read.parquet(os.path.join(tables, "reddit_replies.parquet")).orderBy("batch_id", "seq").collect()
    node = {}
    for r in rows:
        node.setdefault(r.comment_id, (r.parent_id, r.post_id))
    for cid, (parent, post) in node.items():
        depth, cur, seen = 1, cid, {cid}
        while True:
            p, _ = node[cur]
            if p == post:
                exp = (depth, False)
                break
            if p not in node or node[p][1] != post or p in seen:
                exp = (None, True)
                break
            seen.add(p)
            cur, depth = p, depth + 1
        assert got[cid] == exp, cid


def test_newest_first_positions(spark, tables):
    out = archive.newest_first(spark, tables).collect()
    assert sorted(r.pos for r in out) == list(range(1, len(out) + 1))
    ordered = sorted(out, key=lambda r: r.pos)
    ts = [r.created_ts for r in ordered]
    known = [t for t in ts if t is not None]
    assert known == sorted(known, reverse=True) and ts[len(known):] == [None] * (len(ts) - len(known))


def test_canonical_posts_unique(spark, tables):
    keys = [(r.source, r.platform_id) for r in analysis.canonical_posts_all_platforms(spark, tables).collect()]
    assert len(keys) == len(set(keys)) and all(k[1] for k in keys)


def test_canonical_comment_counts_match_nested_posts(spark, tables):
    got = {(r.source, r.platform_id): r for r in analysis.canonical_posts_all_platforms(spark, tables).collect()}
    latest = {}
    for r in reddit.normalize_reddit(spark, tables).collect():
        cur = latest.get(r.platform_id)
        if cur is None or (-r.batch_id, r.seq) < (-cur.batch_id, cur.seq):
            latest[r.platform_id] = r
    for pid, r in latest.items():
        assert (got[("reddit", pid)].n_comments, got[("reddit", pid)].text) == (len(r.comments), r.text)
    for r in social.assemble_youtube_posts(spark, tables).collect():
        assert got[("youtube", r.platform_id)].n_comments == len(r.comments)


def test_canonical_child_counts_match_nested_posts(spark, tables):
    got = {(r.source, r.platform_id): r.n_comments for r in analysis.canonical_posts_all_platforms(spark, tables).collect()}
    for source, job in (("instagram", social.ingest_instagram), ("threads", social.ingest_threads)):
        for r in job(spark, tables).collect():
            assert got[(source, r.platform_id)] == len(r.comments)


def test_approximations_within_stated_error(spark, tables):
    from pyspark.sql import functions as F

    from postflow.functions.text import strip

    est = {r.month: r.authors_est for r in reddit.approx_distinct_authors(spark, tables).collect()}
    r = spark.read.parquet(os.path.join(tables, "reddit_replies.parquet")).where("author.name is not null")
    month = F.trunc(F.to_date(F.timestamp_seconds(F.floor("created_utc").cast("bigint"))), "month")
    exact = {x.month: x.n for x in r.groupBy(month.alias("month")).agg(F.count_distinct("author.name").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - v) <= 0.05 * v for k, v in exact.items())
    q = {x.feed: x for x in archive.approx_text_length_quantiles(spark, tables).collect()}
    rows = spark.read.parquet(os.path.join(tables, "post_archive.parquet")).select(
        "feed", F.length(strip("text")).alias("l")).where("l > 0").collect()
    by = {}
    for x in rows:
        by.setdefault(x.feed, []).append(x.l)
    for feed, lengths in by.items():
        lengths.sort()
        n = len(lengths)
        assert q[feed].n == n
        for frac, value in ((0.5, q[feed].p50), (0.9, q[feed].p90), (0.99, q[feed].p99)):
            lo = lengths.index(value) + 1
            hi = n - lengths[::-1].index(value)
            assert lo - 0.01 * n - 1 <= frac * n <= hi + 0.01 * n + 1
