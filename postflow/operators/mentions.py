"""Street mentions in post text: which gazetteer streets each stored post names.

A mention is the folded street name inside the folded text with no letter or digit
right before or after it. Such a match always covers whole words, so candidates come
from an equi-join between word windows of the text and each street's first (up to
three) words:

1. one native regex pass captures, at every word start, the window of the next three
   words (a zero-width lookahead, so windows overlap);
2. windows whose first word starts no street are dropped by a semi-join against the
   streets' first words (a small table, which the planner broadcasts);
3. the 1-, 2- and 3-word keys of the remaining windows are joined to the street keys;
4. each candidate (post, street) is confirmed on the full text with the exact
   boundary pattern; only texts with candidates are folded a second time for this.

No post is compared with every street, and exploded rows carry only the post key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postflow.functions.text import fold_spaced

_W = r"[\p{L}\p{N}]"
_NW = r"[^\p{L}\p{N}]"
WINDOW = rf"(?<!{_W})(?=({_W}+(?:{_NW}+{_W}+){{0,2}}))"
PREFIX_WORDS = 3


def _norm(c):
    """Words of a window joined by one space."""
    return F.regexp_replace(c, _NW + "+", " ")


def street_keys(streets: DataFrame) -> DataFrame:
    f = fold_spaced("street")
    s = streets.select("street", "area", f.alias("fs")).withColumn("_w", F.regexp_extract_all("fs", F.lit(_W + "+"), 0))
    s = s.where(F.size("_w") > 0)
    n = F.least(F.size("_w"), F.lit(PREFIX_WORDS))
    return s.select(
        "street", "area", n.alias("n"), F.array_join(F.slice("_w", 1, n), " ").alias("key"),
        F.col("_w")[0].alias("k1"),
        F.concat(F.lit(rf"(?<!{_W})\Q"), F.col("fs"), F.lit(rf"\E(?!{_W})")).alias("pattern"),
    )


def mentions(posts: DataFrame, streets: DataFrame, keys: Sequence[str] = ("batch_id", "seq")) -> DataFrame:
    """``(keys..., street, area)`` for each post naming a street; ``keys`` identify a
    post row and ``posts`` holds its ``text``."""
    return _mentions_in_text(posts, streets, keys).select(*keys, "street", "area")


def _mentions_in_text(posts: DataFrame, streets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """:func:`mentions` with the post's folded text ``ft``."""
    keys = list(keys)
    folded = posts.select(*keys, fold_spaced("text").alias("ft"))
    sk = street_keys(streets)
    first_words = sk.select("k1").distinct()
    windows = folded.select(*keys, F.explode_outer(F.regexp_extract_all("ft", F.lit(WINDOW), 1)).alias("w"))
    windows = windows.where(F.col("w").isNotNull()).withColumn("k1", F.regexp_extract("w", "^" + _W + "+", 0))
    windows = windows.join(first_words, "k1", "left_semi")
    two = F.regexp_extract("w", f"^{_W}+{_NW}+{_W}+", 0)
    grams = F.array(
        F.struct(F.lit(1).alias("n"), F.col("k1").alias("key")),
        F.struct(F.lit(2).alias("n"), _norm(two).alias("key")),
        F.struct(F.lit(3).alias("n"), _norm(F.col("w")).alias("key")),
    )
    g = windows.select(*keys, F.explode_outer(grams).alias("g")).select(*keys, "g.n", "g.key").distinct()
    cand = g.join(sk.drop("k1"), ["n", "key"]).select(*keys, "street", "area", "pattern").distinct()
    # One row a post, so that its text is folded once and after the join.
    per_post = cand.groupBy(*keys).agg(F.collect_list(F.struct("street", "area", "pattern")).alias("_c"))
    texts = posts.select(*keys, "text").join(per_post, keys).select(*keys, fold_spaced("text").alias("ft"), "_c")
    return texts.select(*keys, "ft", F.inline("_c")).where(F.expr("ft RLIKE pattern")).drop("pattern")


def tags(posts: DataFrame, streets: DataFrame, key: str) -> DataFrame:
    """``(key, street, area)`` for each post that names a street for its own sake.

    An occurrence inside a longer street's occurrence doesn't count: 'Travessa da Rua Direita'
    names 'Rua Direita' only if that also stands elsewhere in the text. ``key`` tells the rows of
    ``posts`` apart. Streets of several areas, and spellings with one folded form, all count.
    """
    named = _mentions_in_text(posts, streets, [key]).groupBy(key, fold_spaced("street").alias("fs")).agg(
        F.first("ft").alias("ft"), F.collect_set(F.struct("street", "area")).alias("streets"))
    # A text is cut before each occurrence, so the lengths of the pieces add up to its places.
    # The blank in front keeps the first place from being the text's beginning.
    cut = F.expr(rf"split(concat(' ', ft), concat('(?<!{_W})(?=\\Q', fs, '\\E(?!{_W}))'), -1)")
    pieces = named.select(key, "fs", "streets", F.posexplode(cut).alias("n", "piece")).select(
        key, "fs", "streets", "n", F.char_length("piece").alias("size"))
    earlier = Window.partitionBy(key, "fs").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    places = pieces.withColumn("start", F.sum("size").over(earlier)).where("n > 0").withColumn("end", F.col("start") + F.char_length("fs"))
    # Going from left to right, longer first, an occurrence lies inside another one exactly if
    # one before it reaches as far.
    before = Window.partitionBy(key).orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    own = places.withColumn("reached", F.max("end").over(before)).where("reached IS NULL OR reached < end")
    return own.select(key, F.inline("streets")).distinct()
