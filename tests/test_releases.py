"""Releases: counted against the jobs they come from, and never half-written."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from postflow.jobs import analysis, releases


def test_a_release_holds_every_comment_and_survives_a_stopped_run(spark, small, tmp_path, monkeypatch):
    state = str(tmp_path / "state")
    with pytest.raises(FileNotFoundError):
        releases.releases(spark, state).read("posts")
    first = {tuple(r) for r in releases.publish_release(spark, small, state).collect()}
    count = {(r[0], r[1]): r[2] for r in first}
    posts = analysis.canonical_posts_all_platforms(spark, small)
    for source, n, comments in posts.groupBy("source").agg(F.count("*"), F.sum("n_comments")).collect():
        assert count["posts", source] == n and count.get(("comments", source), 0) == comments
    assert {d for d, _ in count} >= {"posts", "comments", "streets"}

    shelf = releases.releases(spark, state)
    texts = Counter(r.text for r in shelf.read("posts").collect())
    assert texts == Counter(r.text for r in posts.collect())

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(releases, "_places", stop)
        with pytest.raises(RuntimeError):
            releases.publish_release(spark, small, state)
    assert Counter(r.text for r in shelf.read("posts").collect()) == texts
    assert shelf.read("places").count() == sum(n for (d, _), n in count.items() if d == "places")


def test_places_keep_posts_of_different_sources_apart(spark):
    posts = spark.createDataFrame(
        [("news", "a", "na Rua Direita hoje"), ("reddit", "a", "nada"), ("reddit", "b", None)],
        "source string, platform_id string, text string").withColumn("created_ts", F.lit(None).cast("timestamp"))
    streets = spark.createDataFrame([("Rua Direita", "A"), ("Rua Direita", None), ("Rua Nova", "A")], "street string, area string")
    places = releases._places(posts, streets).select("source", "platform_id", "street", "area")
    assert {tuple(r) for r in places.collect()} == {("news", "a", "Rua Direita", "A"), ("news", "a", "Rua Direita", None)}
