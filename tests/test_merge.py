from pyspark.sql import functions as F

from postflow.jobs import reddit as reddit_jobs
from postflow.operators import gazetteer, merge, nested
from postflow.schemas import COMMENTS


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def merge_input(spark):
    # archive row first at equal batch, then landed items by position
    data = [("a", "old", 1, 0, 0), ("a", "new1", 2, 1, 0), ("a", "new2", 2, 1, 1), ("", "z", 2, 1, 2)]
    return spark.createDataFrame(data, "platform_id string, text string, batch_id long, o1 int, o2 int")


def test_new_wins_and_old_wins(spark):
    df = merge_input(spark)
    order = [F.col("o1"), F.col("o2")]
    assert rows(merge.merge_new_wins(df, "platform_id", order), "platform_id", "text") == [("a", "new1")]
    assert rows(merge.merge_old_wins(df, "platform_id", order), "platform_id", "text") == [("", "z"), ("a", "old")]


def test_merges_are_idempotent(spark):
    df = merge_input(spark)
    order = [F.col("o1"), F.col("o2")]
    once = merge.merge_new_wins(df, "platform_id", order)
    twice = merge.merge_new_wins(once.unionByName(df), "platform_id", order)
    assert rows(once, "platform_id", "text") == rows(twice, "platform_id", "text")


def test_dedup_composite_newest_wins_nulls_equal(spark):
    data = [("t", None, "u", "id1", 1, 0), ("t", None, "u", "id2", 2, 5), ("t", None, "u", "id3", 2, 9)]
    df = spark.createDataFrame(data, "title string, author string, url string, id string, batch_id long, seq long")
    assert rows(merge.dedup_composite(df, ["title", "author", "url"]), "id") == [("id2",)]


def test_apply_corrections(spark):
    m = spark.createDataFrame([(1, "A"), (1, "B"), (2, "C"), (None, "N")], "postal_code long, area string")
    fx = spark.createDataFrame([(1, "X"), (3, "Y")], "postal_code long, area string")
    got = sorted((r.postal_code or -1, r.area) for r in gazetteer.apply_corrections(m, fx).collect())
    assert got == [(-1, "N"), (1, "X"), (2, "C"), (3, "Y")]


def test_flatten_render(spark):
    archive = spark.createDataFrame(
        [("p", "d", "t", [("c", None, "u", "oi", None, None, 2)]), ("q", None, None, [])],
        f"platform_id string, created_at string, text string, comments {COMMENTS.simpleString()}",
    )
    flat = rows(nested.flatten_comments(archive), "post_id", "post_date", "post_text", "comment_id", "comment_text")
    assert flat == [("p", "d", "t", "c", "oi"), ("q", "", "", "", "")]
    rendered = [r[0] for r in archive.select(nested.render_comments("comments")).collect()]
    assert rendered == ["[@u: oi (Likes: 2)]", ""]


def test_comments_nest_in_arrival_order(spark, tmp_path):
    """Repeated rows count once, posts without comments get an empty list, orphans go."""
    entry = "post_id string, comment_id string, batch_id long, seq long, parent_id string, author struct<name:string>, body string, score long"
    said = [("p1", "c2", 1, 2), ("p1", "c3", 2, 0), ("p1", "c1", 1, 1), ("p1", "c1", 1, 1), ("gone", "c9", 1, 3)]
    spark.createDataFrame([(*c, None, None, None, 0) for c in said], entry).write.parquet(f"{tmp_path}/reddit_replies.parquet")
    spark.createDataFrame([("p1",), ("p2",), ("p1",)], "id string").write.parquet(f"{tmp_path}/reddit_listing.parquet")
    got = {r.post_id: [c.comment_id for c in r.comments] for r in reddit_jobs.nest_comments(spark, str(tmp_path)).collect()}
    assert got == {"p1": ["c1", "c2", "c3"], "p2": []}


def test_union_fills_missing_columns(spark):
    a, b = spark.createDataFrame([(1, "x")], "k int, s string"), spark.createDataFrame([("y", 2)], "s string, n int")
    assert sorted(map(tuple, merge.union_batches(a, b, a).collect()), key=str) == [(1, "x", None), (1, "x", None), (None, "y", 2)]
