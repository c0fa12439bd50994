"""Remove lines that a site repeats on many of its pages, such as menus and notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.llm.names import unused
from postflow.session import stored


#: White space that may stand at the ends of a line, carriage returns included.
WHITE_SPACE = " \t\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def _key(line: Column) -> Column:
    """What tells lines apart: their characters without outer white space."""
    return F.xxhash64(F.trim(line, F.lit(WHITE_SPACE)))


def boilerplate_lines(documents: DataFrame, site: str, text: str = "text", ratio: float = 0.01, least_pages: int = 5) -> DataFrame:
    """One row for each site that has boilerplate, with the keys of its lines.

    A line is boilerplate where more than ``ratio`` of the site's pages hold it, and at least
    ``least_pages`` do. A site has at most (lines per page) / ``ratio`` such lines, so each
    array stays small. Pages are counted once per line however often they repeat it.
    """
    pages = documents.where(F.col(site).isNotNull()).select(F.col(site).alias("site"), text)
    totals = pages.groupBy("site").agg(F.count(F.lit(1)).alias("pages"))
    keys = F.array_distinct(F.transform(F.split(text, "\n"), _key))
    return (
        pages.select("site", F.explode(keys).alias("line"))
        .groupBy("site", "line")
        .agg(F.count(F.lit(1)).alias("holding"))
        .where((F.col("holding") >= least_pages) & (F.col("line") != _key(F.lit(""))))
        .join(totals, "site")
        .where(F.col("holding") > ratio * F.col("pages"))
        .groupBy("site")
        .agg(F.collect_list("line").alias("boilerplate"))
    )


def drop_boilerplate(documents: DataFrame, site: str, text: str = "text", ratio: float = 0.01, least_pages: int = 5) -> DataFrame:
    """``documents`` without their sites' boilerplate lines; every row and column stays.

    Sites are the values of column ``site``, without regard to anything else; rows with a null
    site or text stay as they are. A text made only of boilerplate becomes empty. Blank lines
    are kept, also those of white space such as carriage returns. Texts of any length are read
    whole, and repeated rows stay repeated and count as pages of their own.
    """
    found_site, found_lines = (unused(name, documents.columns) for name in ("_site", "_boilerplate"))
    found = stored(boilerplate_lines(documents, site, text, ratio, least_pages), "boilerplate").toDF(found_site, found_lines)
    kept = F.array_join(
        F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(found_lines, _key(line))), "\n"
    )
    columns = [F.when(F.col(found_lines).isNull(), F.col(text)).otherwise(kept).alias(c) if c == text else F.col(c) for c in documents.columns]
    return documents.join(found, F.col(site) == F.col(found_site), "left").select(*columns)
