"""Landed API pages: parse once, explode the item array in order, sort out what is usable.

A page is parsed into a ``VARIANT`` with ``try_parse_json`` (null for a cut-short body),
so every later field access is a cheap typed ``try_variant_get``. Quoted counters cast
like numbers, and one bad page or item never fails the batch: it is routed to
quarantine with a reason instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.functions.text import is_blank

# Where the item array sits in a page, by platform and kind.
ITEM_ARRAYS = {
    ("youtube", None): "$.items",
    ("bluesky", "search"): "$.posts",
    ("bluesky", "thread"): "$.thread.replies",
    ("facebook", None): "$.data",
    ("instagram", None): "$.data",
    ("threads", None): "$.data",
    ("osm", None): "$.elements",
}

# Where an item's identifier sits when not at ``$.id``; osm elements and thread replies
# without a post need none.
ID_PATHS = {
    ("bluesky", "search"): "$.uri",
    ("bluesky", "thread"): "$.post.id",
}


def _by_platform_kind(table: dict, default: str | None) -> Column:
    expr = None
    for (platform, kind), path in table.items():
        cond = F.col("platform") == platform
        if kind is not None:
            cond = cond & (F.col("kind") == kind)
        expr = F.when(cond, F.lit(path)) if expr is None else expr.when(cond, F.lit(path))
    return expr.otherwise(F.lit(default))


def vget(v: Column | str, path: str, typ: str = "string") -> Column:
    """Typed field of a variant; null when absent, JSON null or not castable."""
    v = F.col(v) if isinstance(v, str) else v
    return F.try_variant_get(v, path, typ)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed payload), ``items`` (its item array) and
    ``page_reason`` (why the page is unusable, null when usable). Of a key that an object
    repeats, the last value counts, as in most JSON readers."""
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    doc = F.expr("try_parse_json(payload)")
    return (
        pages.withColumn("doc", doc)
        .withColumn(
            "items",
            F.expr(
                "CASE " + " ".join(
                    f"WHEN platform = '{p}'" + (f" AND kind = '{k}'" if k else "")
                    + f" THEN try_variant_get(doc, '{path}', 'array<variant>')"
                    for (p, k), path in ITEM_ARRAYS.items()
                ) + " END"
            ),
        )
        .withColumn(
            "page_reason",
            F.when(F.col("http_status") != 200, F.lit("http_error"))
            .when(F.col("payload").isNull(), F.lit("no_payload"))
            .when(F.col("doc").isNull(), F.lit("bad_json"))
            .when(vget("doc", "$.error", "variant").isNotNull(), F.lit("error_body"))
            .when(F.col("items").isNull(), F.lit("no_items")),
        )
    )


def page_items(pages: DataFrame) -> DataFrame:
    """One row per element of each usable page's item array, with ``item_no`` (0-based),
    ``item`` (variant), ``is_object``, ``item_id`` and ``item_reason`` (``not_object`` or
    ``no_id``, null when usable)."""
    # The test lies inside the exploded array: as a filter it would parse each page again.
    exploded = parse_pages(pages).select(
        *[c for c in pages.columns if c != "payload"],
        F.posexplode_outer(F.when(F.col("page_reason").isNull(), F.col("items"))).alias("item_no", "item"),
    ).where(F.col("item_no").isNotNull()).withColumn("item_no", F.col("item_no").cast("int"))
    id_path = F.expr(
        "CASE " + " ".join(
            f"WHEN platform = '{p}' AND kind = '{k}' THEN try_variant_get(item, '{path}', 'string')"
            for (p, k), path in ID_PATHS.items()
        ) + " ELSE try_variant_get(item, '$.id', 'string') END"
    )
    return (
        exploded.withColumn("is_object", F.coalesce(F.expr("schema_of_variant(item)").startswith("OBJECT"), F.lit(False)))
        .withColumn("item_id", id_path)
        .withColumn("item_reason", _item_reason(F.col("item")))
    )


def usable(pages: DataFrame) -> DataFrame:
    """Usable items of ``pages``: page status 200, parseable payload, object item with a
    non-blank id."""
    return page_items(pages.where(F.col("http_status") == 200)).where(F.col("is_object") & ~is_blank("item_id"))


def usable_items(pages: DataFrame, platform: str, kind: str) -> DataFrame:
    """Usable items of one platform and kind. Filters reach the parquet scan before parsing."""
    return usable(pages.where((F.col("platform") == platform) & (F.col("kind") == kind)))


def unnest_pages(pages: DataFrame) -> DataFrame:
    """Every element of every usable page's item array, re-serialised as compact JSON."""
    return page_items(pages).select(
        "page_id", "platform", "kind", "request_key", "batch_id", "item_no",
        F.to_json("item").alias("item"),
    )


def _item_reason(item: Column) -> Column:
    """Why an array element is unusable (``not_object`` or ``no_id``), null when usable."""
    is_object = F.coalesce(F.schema_of_variant(item).startswith("OBJECT"), F.lit(False))
    bluesky = F.col("platform") == "bluesky"
    item_id = F.when(bluesky, F.try_variant_get(item, "$.uri", "string")).otherwise(F.try_variant_get(item, "$.id", "string"))
    # Map elements and replies in a Bluesky thread are used without an id.
    exempt = (F.col("platform") == "osm") | (bluesky & (F.col("kind") == "thread"))
    return F.when(~is_object, F.lit("not_object")).when(~exempt & is_blank(item_id), F.lit("no_id"))


def quarantine(pages: DataFrame) -> DataFrame:
    """Every rejected page (``item_no`` null) or item, with the first reason that applies.

    One pass: each page is parsed once and yields either its own reason or the reasons
    of its unusable items."""
    p = parse_pages(pages)
    item_rows = F.filter(
        F.transform("items", lambda x, i: F.struct(i.alias("item_no"), _item_reason(x).alias("reason"))),
        lambda r: r["reason"].isNotNull(),
    )
    page_row = F.array(F.struct(F.lit(None).cast("int").alias("item_no"), F.col("page_reason").alias("reason")))
    rows = F.when(F.col("page_reason").isNotNull(), page_row).otherwise(item_rows)
    out = p.select("page_id", F.explode_outer(rows).alias("r")).where(F.col("r").isNotNull())
    return out.select("page_id", F.col("r.item_no").cast("int").alias("item_no"), F.col("r.reason").alias("reason"))
