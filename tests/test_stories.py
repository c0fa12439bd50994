"""Clusters of near copies and cross-platform stories on made-up posts."""

import pytest

from postflow.jobs import analysis

STORY = "the council opens the new bridge over the river on monday after years of works and long delays for all"


@pytest.fixture
def posts(spark, tmp_path):
    rows = [
        (1, 5, "news", "http://n.example/a/", "short"), (2, 4, "reddit", None, "see http://n.example/a#top. now"),
        (3, 6, "reddit", "http://n.example/a", None), (4, 1, "facebook", None, STORY), (5, 2, "bluesky", "", STORY.upper() + "!"),
        (6, 3, "facebook", None, STORY.replace("monday", "tuesday") + " drivers who waited for it every single day of the past ten years"),
        (7, 1, "news", "http://n.example/b", "alone"), (8, 1, "threads", "http://n.example/c", "same platform"),
        (9, 2, "threads", "http://n.example/c?", None), (10, 9, "facebook", None, STORY + " today"),
    ]
    df = spark.createDataFrame([(*r, "2025-01-01") for r in rows], "post_no long, batch_id long, source string, url string, text string, created_at string")
    df.write.parquet(f"{tmp_path}/canonical_archive.parquet")
    return str(tmp_path)


def test_clusters_have_a_row_for_each_long_post(spark, posts):
    rows = {tuple(r) for r in analysis.near_duplicate_clusters(spark, posts).collect()}
    assert rows == {(4, "facebook", 4, 3), (5, "bluesky", 4, 3), (10, "facebook", 4, 3), (6, "facebook", 6, 1)}


def test_stories_span_platforms(spark, posts):
    rows = {tuple(r) for r in analysis.cross_platform_stories(spark, posts).collect()}
    assert rows == {
        (1, "news", 1, True), (2, "reddit", 1, True), (3, "reddit", 1, False),
        (4, "facebook", 4, True), (5, "bluesky", 4, True), (10, "facebook", 4, False),
    }
