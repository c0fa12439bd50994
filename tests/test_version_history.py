"""Versions of post wordings against a walk through each post's sightings, one by one."""

import random
from itertools import groupby

from pyspark.sql import functions as F

from postflow.jobs import analysis, social
from postflow.operators import history, platforms
from postflow.session import read_table

SIGHTINGS = "source string, platform_id string, title string, text string, batch_id long, page_id long, item_no int"


def walked(rows):
    """The versions of ``rows``, found by reading each post's sightings in order."""
    out = []
    rows = sorted(rows, key=lambda r: (r[0], r[1], r[4], r[5], r[6]))
    for post, seen in groupby(rows, key=lambda r: r[:2]):
        series = [(wording, list(same)) for wording, same in groupby(seen, key=lambda r: r[2:4])]
        begun = [same[0][4] for _, same in series] + [None]
        out += [(*post, n + 1, *wording, len(same), begun[n], begun[n + 1]) for n, (wording, same) in enumerate(series)]
    return sorted(out, key=str)


def test_versions_equal_a_walk_through_the_sightings(spark):
    rng = random.Random(3)
    rows = [("s", rng.choice("aab"), rng.choice([None, "t"]), rng.choice([None, "", "x"]), rng.randrange(12), n, n % 3)
            for n in range(300)]
    found = history.versions(spark.createDataFrame(rows, SIGHTINGS), ["page_id", "item_no"])
    assert sorted(map(tuple, found.collect()), key=str) == walked(rows)


def test_a_wording_that_returns_is_a_new_version(spark):
    rows = [("s", "a", None, text, run, 1, 0) for run, text in [(1, "old"), (2, "old"), (3, "new"), (5, "old")]]
    found = history.versions(spark.createDataFrame(rows, SIGHTINGS), ["page_id", "item_no"]).orderBy("version")
    assert [(r.text, r.sightings, r.valid_from, r.valid_to) for r in found.collect()] == [
        ("old", 2, 1, 3), ("new", 1, 3, 5), ("old", 1, 5, None)]
    assert history.versions(spark.createDataFrame([], SIGHTINGS), ["page_id", "item_no"]).count() == 0


def test_every_landed_sighting_belongs_to_a_version(spark, medium):
    found = analysis.post_version_history(spark, medium).groupBy("source").agg(F.sum("sightings"), F.max("version"))
    seen = {source: (n, most) for source, n, most in found.collect()}
    listing = read_table(spark, medium, "reddit_listing").where("id <> ''").count()
    assert len(seen) == 7 and seen["reddit"][0] == listing and max(most for _, most in seen.values()) > 1


def test_sightings_read_in_one_pass_equal_the_normalised_posts(spark, medium):
    pages = read_table(spark, medium, "api_pages")
    got = platforms.post_sightings(pages)
    columns = ["platform_id", "text", "page_id", "item_no"]
    for source in ("bluesky", "facebook", "instagram", "threads"):
        wanted = getattr(social, f"normalize_{source}")(spark, medium).select(*columns)
        mine = got.where(F.col("source") == source).select(*columns)
        assert mine.exceptAll(wanted).isEmpty() and wanted.exceptAll(mine).isEmpty() and not mine.isEmpty()
    columns = ["title", "description", "published_date", "page_id", "item_no"]
    videos = platforms.normalize_youtube_videos(pages).select(*columns)
    mine = got.where("source = 'youtube'").select("title", "text", "created_at", "page_id", "item_no")
    assert mine.exceptAll(videos).isEmpty() and videos.exceptAll(mine).isEmpty() and not mine.isEmpty()
