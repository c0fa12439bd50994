"""Allow or block pages by a list of URL rules, looked up through a blocked Bloom filter.

A rule is a canonical URL without scheme: a host in small letters and a path. It fits the pages
of its host and of all subdomains whose path begins with its own; the longest fitting rule
decides. Each URL is turned into the few rule strings that could fit it. The filter drops
nearly all strings that are not listed without moving a row, and only the rest meets the rule
table in an exact join, so a false positive never changes a verdict.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.llm.bloom import bits_of, block_of, bloom_filter, may_hold


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://`` with A-Z in small letters, and the path up to a query or
    fragment; both empty when the URL is null or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.char_length(url)))
    capitals, small = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), capitals, small)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def possible_hits(urls: DataFrame, table: np.ndarray) -> DataFrame:
    """``(url, rule)`` for those strings in the array column ``rules`` that the filter may hold."""
    sent = urls.sparkSession.sparkContext.broadcast(table)
    blocks = len(table)

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            rules, block, bits = (batch.column(c).flatten() for c in ("rules", "block", "bits"))
            owner = pa.array(np.repeat(np.arange(len(batch)), batch.column("rules").value_lengths().to_numpy(zero_copy_only=False)))
            held = pa.array(may_hold(sent.value, block.to_numpy(), bits.to_numpy()))
            yield pa.RecordBatch.from_arrays([batch.column("url").take(owner.filter(held)), rules.filter(held)], ["url", "rule"])

    return urls.select(
        "url",
        "rules",
        F.transform("rules", lambda r: block_of(r, blocks)).alias("block"),
        F.transform("rules", bits_of).alias("bits"),
    ).mapInArrow(run, "url string, rule string")


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", listed_urls: DataFrame | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to the ``page_id`` of every page.

    ``rules`` has ``host``, ``path`` (beginning with a slash) and ``verdict``. The longest fitting
    rule wins; of rules listed twice, ``block`` wins. Pages that no rule fits get a null rule and
    the verdict ``otherwise``; so do null and relative URLs, whose host and path are empty. Each
    distinct URL is looked up once, however many pages have it. Other columns are ignored.

    ``listed_urls`` has ``url`` (canonical: host and path, without scheme) and ``verdict``. Where
    no rule fits, the page's own URL decides if it is listed, and stands as its ``rule``. An
    empty path counts as a slash; of URLs listed twice, ``block`` wins.
    """
    rules = rules.select(F.concat("host", "path").alias("rule"), "host", "path", "verdict").where("rule IS NOT NULL")
    listed = rules.groupBy("rule").agg(F.max("verdict").alias("verdict"))
    shapes = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))).alias("labels"), F.collect_set(F.char_length("path")).alias("lengths")
    ).first()
    pages = pages.select("page_id", F.col("url").cast("string"))
    host, path = host_and_path(F.col("url"))
    fitting = [F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, m)) for n in shapes.labels for m in shapes.lengths]
    urls = pages.select("url").where("url IS NOT NULL").distinct().select("url", host.alias("host"), path.alias("path"))
    urls = urls.where("host <> ''").select("url", F.array_distinct(F.array(*fitting) if fitting else F.array().cast("array<string>")).alias("rules"))
    best = (
        possible_hits(urls, bloom_filter(listed, "rule"))
        .join(listed, "rule")
        .groupBy("url")
        .agg(F.max(F.struct(F.char_length("rule").alias("size"), F.char_length(F.substring_index("rule", "/", 1)).alias("host_size"), "rule", "verdict")).alias("best"))
    )
    if listed_urls is not None:
        slashed = F.when(F.instr("url", "/") > 0, F.col("url")).otherwise(F.concat("url", F.lit("/")))
        exact = listed_urls.where("url IS NOT NULL").groupBy(slashed.alias("rule")).agg(F.max("verdict").alias("verdict"))
        own = F.concat(host, F.when(path == "", "/").otherwise(path))
        named = pages.select("url").where("url IS NOT NULL").distinct().where(host != "").select("url", F.array(own).alias("rules"))
        named = possible_hits(named, bloom_filter(exact, "rule")).join(exact, "rule").select("url", F.struct("rule", "verdict").alias("named"))
        best = best.select("url", F.struct("best.rule", "best.verdict").alias("best")).join(named, "url", "full")
        best = best.select("url", F.coalesce("best", "named").alias("best"))
    return pages.join(best, "url", "left").select(
        "page_id", host.alias("host"), path.alias("path"), F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    )
