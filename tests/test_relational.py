from postflow.jobs import archive
from postflow.schemas import ARCHIVE


def test_records_belong_to_the_newest_row_of_each_post(spark, tmp_path):
    """A post stored twice, one without an id, and one without comments; all made up."""
    def row(feed, pid, batch, seq, title, metrics=None, comments=()):
        said = [{"comment_id": c, "parent_id": None, "author": "a", "text": c, "url": None, "created_at": "2025-01-01", "likes": k} for k, c in enumerate(comments)]
        return {"feed": feed, "platform_id": pid, "title": title, "created_at": "x", "metrics": metrics or {}, "comments": said, "batch_id": batch, "seq": seq}

    rows = [row("news", "1", 1, 5, "old", {"likes": 1}, ["gone"]), row("news", "1", 2, 0, "new", {"likes": 7, "views": None}, ["c0", "c1"]),
            row("reddit", "1", 1, 0, None), row("news", "", 1, 0, "no id"), row("news", None, 1, 0, "no id")]
    spark.createDataFrame(rows, ARCHIVE).write.parquet(f"{tmp_path}/post_archive.parquet")
    got = {(r.record, r.feed, r.platform_id, r.item, r.title, r.comment_id, r.value) for r in archive.import_relational_tables(spark, str(tmp_path)).collect()}
    assert got == {
        ("post", "news", "1", "", "new", None, None), ("post", "reddit", "1", "", None, None, None),
        ("comment", "news", "1", "0", None, "c0", 0), ("comment", "news", "1", "1", None, "c1", 1),
        ("metric", "news", "1", "likes", None, None, 7), ("metric", "news", "1", "views", None, None, None),
    }
