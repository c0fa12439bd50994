from postflow.operators import platforms
from postflow.sources import landing

# Made-up landed pages, one per failure mode, plus a page of mixed items.
PAGES = [
    (1, "facebook", "posts", "acct", 2024010100, 500, None),
    (2, "facebook", "posts", "acct", 2024010100, 200, None),
    (3, "facebook", "posts", "acct", 2024010100, 200, '{"data": [{"id": "1"'),
    (4, "facebook", "posts", "acct", 2024010100, 200, '{"error": {"message": "x", "code": 1}}'),
    (5, "facebook", "posts", "acct", 2024010100, 200, '{"paging": {}}'),
    (6, "facebook", "posts", "acct", 2024010100, 200,
     '{"data": [{"id": "7", "message": null, "comments": {"data": [{"id": "c", "from": {"name": "Ana"}, "message": "oi"}]}},'
     ' 5, {"id": "  "}, {"id": "8", "message": "m"}]}'),
    (7, "youtube", "videos", "v1", 2024010100, 200,
     '{"items": [{"id": "v1", "snippet": {"title": "t"}, "statistics": {"viewCount": "71", "likeCount": 3, "commentCount": "n/a"}}]}'),
]
SCHEMA = "page_id long, platform string, kind string, request_key string, batch_id long, http_status int, payload string"


def test_quarantine_reasons(spark):
    pages = spark.createDataFrame(PAGES, SCHEMA)
    got = sorted((r.page_id, r.item_no, r.reason) for r in landing.quarantine(pages).collect())
    assert got == [(1, None, "http_error"), (2, None, "no_payload"), (3, None, "bad_json"), (4, None, "error_body"),
                   (5, None, "no_items"), (6, 1, "not_object"), (6, 2, "no_id")]


def test_unnest_keeps_every_element(spark):
    pages = spark.createDataFrame(PAGES, SCHEMA)
    got = sorted((r.page_id, r.item_no) for r in landing.unnest_pages(pages).collect())
    assert got == [(6, 0), (6, 1), (6, 2), (6, 3), (7, 0)]


def test_facebook_posts_and_quoted_counters(spark):
    pages = spark.createDataFrame(PAGES, SCHEMA)
    fb = {r.platform_id: r for r in platforms.normalize_facebook(pages).collect()}
    assert set(fb) == {"7", "8"}
    assert fb["7"].text == "" and fb["7"].comments[0].author == "Ana" and fb["7"].comments[0].text == "oi"
    assert fb["8"].comments == [] and fb["8"].metrics == {}
    v = platforms.normalize_youtube_videos(pages).first()
    assert (v.views, v.likes, v.comments_count) == (71, 3, 0)
    assert v.video_url == "https://www.youtube.com/watch?v=v1"


def test_a_repeated_key_does_not_reject_the_page(spark):
    page = (1, "facebook", "posts", "a", 1, 200, '{"data": [{"id": "1", "message": "a", "message": "b"}]}')
    pages = spark.createDataFrame([page], SCHEMA)
    assert landing.quarantine(pages).count() == 0
    assert [r.text for r in platforms.normalize_facebook(pages).collect()] == ["b"]
