"""The canonical post schema and the fixed layouts of the landed tables and logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, LongType, MapType, StringType, StructField, StructType,
)

COMMENT = StructType([
    StructField("comment_id", StringType()),
    StructField("parent_id", StringType()),
    StructField("author", StringType()),
    StructField("text", StringType()),
    StructField("url", StringType()),
    StructField("created_at", StringType()),
    StructField("likes", LongType()),
])
COMMENTS = ArrayType(COMMENT)
METRICS = MapType(StringType(), LongType())

POST_FIELDS = ("source", "platform_id", "title", "author", "text", "url", "link", "source_name",
               "media_type", "media_url", "created_at")

# The stored archive: the canonical post plus the archive (feed) it belongs to and its
# arrival order (run, position in the run).
ARCHIVE = StructType(
    [StructField("feed", StringType())]
    + [StructField(f, StringType()) for f in POST_FIELDS]
    + [StructField("metrics", METRICS), StructField("comments", COMMENTS),
       StructField("batch_id", LongType()), StructField("seq", LongType())]
)

# Columns of ingest outputs, in order.
INGEST_COLUMNS = ("source", "platform_id", "title", "author", "text", "url", "created_at", "created_ts",
                  "metrics", "comments", "batch_id", "seq")

POSTAL_REGISTER_COLUMNS = (
    "dd", "cc", "llll", "localidade", "art_cod", "art_tipo", "pri_prep", "art_titulo", "seg_prep",
    "art_desig", "art_local", "troco", "porta", "cliente", "cp4", "cp3", "cpalf",
)

VIDEO_LOG_COLUMNS = ("video_id", "video_url", "title", "description", "channel", "published_date",
                     "views", "likes", "comments_count")
COMMENT_LOG_COLUMNS = ("video_id", "comment_id", "parent_id", "author", "comment_text", "likes",
                       "published_date")


def comment(comment_id=None, parent_id=None, author=None, text=None, url=None, created_at=None,
            likes=None) -> Column:
    """A canonical comment struct; omitted fields are typed nulls."""
    def s(x):
        return F.lit(None).cast("string") if x is None else x.cast("string")
    return F.struct(
        s(comment_id).alias("comment_id"), s(parent_id).alias("parent_id"), s(author).alias("author"),
        s(text).alias("text"), s(url).alias("url"), s(created_at).alias("created_at"),
        (F.lit(None) if likes is None else likes).cast("bigint").alias("likes"),
    )


def empty_comments() -> Column:
    return F.array().cast(COMMENTS)


def empty_metrics() -> Column:
    return F.create_map().cast(METRICS)


def metrics(**pairs: Column) -> Column:
    """A counters map; a null counter is left out of the map."""
    entries = F.array(*[F.struct(F.lit(k).alias("key"), v.cast("bigint").alias("value")) for k, v in pairs.items()])
    return F.map_from_entries(F.filter(entries, lambda e: e["value"].isNotNull())).cast(METRICS)
