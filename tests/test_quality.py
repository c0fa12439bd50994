from postflow.operators import quality

# One feed of five made-up rows covering every counter.
ROWS = [
    ("news", "news", "a", "x" * 20, "2026-03-03"),
    ("news", "news", "a", " abcde ", "ontem"),
    ("news", None, "b", " ", None),
    ("news", "news", "", "y" * 19, " "),
    ("news", "news", "a", "z" * 6, "1772524800000"),
]
SCHEMA = "feed string, source string, platform_id string, text string, created_at string"


def test_profile_of_one_feed(spark):
    posts = spark.createDataFrame(ROWS, SCHEMA)
    rows = {r.feed: r for r in quality.quality_report(posts).collect()}
    r = rows["news"]
    assert (r.total, r.no_text, r.short_text, r.no_date, r.bad_date, r.no_source, r.no_platform_id) == (5, 1, 3, 1, 2, 1, 1)
    assert (r.duplicate_ids, r.text_min, r.text_max, r.text_mean, r.valid_records, r.valid_rows) == (2, 5, 20, 12, 3, 4)
    assert set(rows) == {"news", "reddit", "bluesky", "youtube"}
    assert rows["reddit"].total == 0 and rows["reddit"].text_mean == 0


def test_issues_and_summary(spark):
    profile = quality.quality_report(spark.createDataFrame(ROWS, SCHEMA))
    issues = {(r.feed, r.issue): r.n for r in quality.quality_issues(profile).collect()}
    assert issues[("news", "duplicate_ids")] == 2 and ("news", "no_text") in issues
    assert all(f == "news" for f, _ in issues)
    s = quality.quality_summary(profile).first()
    assert (s.total, s.valid, s.problems, s.active_feeds, s.expected_feeds) == (5, 3, 4, 1, 4)
    assert s.valid_pct == 60.0
    assert s.empty_feeds == ["bluesky", "reddit", "youtube"]


def test_profile_independent_of_partitioning(spark):
    posts = spark.createDataFrame(ROWS * 3, SCHEMA)
    a = sorted(quality.quality_report(posts).collect())
    b = sorted(quality.quality_report(posts.repartition(7)).collect())
    assert a == b
