"""Near-duplicate posts: MinHash locality-sensitive hashing over word 3-shingles, with
every candidate pair verified by its exact Jaccard similarity.

Identical shingle sets are first collapsed to one representative, so copies of one
story do not flood the LSH buckets; pairs inside a group of identical sets (Jaccard 1)
and between similar representatives are expanded back to the member rows at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tokens(text: Column) -> Column:
    """Lower-cased words: runs of letters or digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda t: t != "")


def shingles(toks: Column, n: int = 3) -> Column:
    """Distinct ``n``-word shingles of a token array (pass a column, not an expression,
    so the tokens are computed once per row)."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(toks) - n + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.array_join(F.slice(toks, i, n), " ")))


def shingle_sets(rows: DataFrame, keys: Sequence[str], min_tokens: int = 8) -> DataFrame:
    """``keys`` with the shingle set ``sh`` of each text that has at least ``min_tokens``
    words, and ``set_key``, a digest that equal sets share. Checkpointed, since the steps
    below read it several times."""
    docs = rows.select(*keys, tokens(F.col("text")).alias("_t")).where(F.size("_t") >= min_tokens)
    docs = docs.select(*keys, shingles(F.col("_t")).alias("sh"))
    return docs.withColumn("set_key", F.sha2(F.array_join(F.array_sort("sh"), "\u0001"), 256)).checkpoint()


def similar_sets(docs: DataFrame, threshold: float = 0.8, bands: int = 10, rows_per_band: int = 5) -> DataFrame:
    """Pairs ``(ka, kb, jaccard)`` of different sets that are similar enough.

    With 10 bands of 5 hashes a pair at Jaccard 0.8 shares a band with probability 0.98.
    """
    reps = docs.groupBy("set_key").agg(F.first("sh").alias("sh"))
    k = bands * rows_per_band
    # One row per (set, shingle); the k MinHash values are plain min() aggregates over
    # seeded 64-bit hashes, so the whole signature step runs in generated code.
    # explode_outer: plain explode would make the optimizer re-evaluate the computed
    # array in an inferred size(sh) > 0 filter.
    per_shingle = reps.select("set_key", F.explode_outer("sh").alias("s")).withColumn("h", F.xxhash64("s"))
    sig = per_shingle.groupBy("set_key").agg(*[F.min(F.xxhash64("h", F.lit(i))).alias(f"m{i}") for i in range(k)])
    band_keys = F.array(*[
        F.struct(F.lit(b).alias("band"),
                 F.xxhash64(*[F.col(f"m{b * rows_per_band + j}") for j in range(rows_per_band)]).alias("bkey"))
        for b in range(bands)
    ])
    banded = sig.select("set_key", F.explode_outer(band_keys).alias("bk")).select("set_key", "bk.band", "bk.bkey")
    a, b = banded.alias("a"), banded.alias("b")
    cand = (
        a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bkey") == F.col("b.bkey"))
               & (F.col("a.set_key") < F.col("b.set_key")))
        .select(F.col("a.set_key").alias("ka"), F.col("b.set_key").alias("kb"))
        .distinct()
    )
    sa = reps.select(F.col("set_key").alias("ka"), F.col("sh").alias("sa"))
    sb = reps.select(F.col("set_key").alias("kb"), F.col("sh").alias("sb"))
    inter = F.size(F.array_intersect("sa", "sb"))
    jac = inter / (F.size("sa") + F.size("sb") - inter)
    return cand.join(sa, "ka").join(sb, "kb").select("ka", "kb", jac.cast("double").alias("jaccard")).where(
        F.col("jaccard") >= threshold
    )


def near_duplicates(rows: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs ``(a, b)`` of rows (ids ``batch_id, seq``, ``a < b``) whose shingle-set Jaccard
    similarity is at least ``threshold``, with that exact similarity."""
    docs = shingle_sets(rows, ["batch_id", "seq"])
    members = docs.select("set_key", "batch_id", "seq")
    similar = similar_sets(docs, threshold)
    ma = members.select(F.col("set_key").alias("ka"), F.struct("batch_id", "seq").alias("x"))
    mb = members.select(F.col("set_key").alias("kb"), F.struct("batch_id", "seq").alias("y"))
    across = similar.join(ma, "ka").join(mb, "kb").select("x", "y", "jaccard")
    m1 = members.select("set_key", F.struct("batch_id", "seq").alias("x"))
    m2 = members.select("set_key", F.struct("batch_id", "seq").alias("y"))
    within = m1.join(m2, "set_key").where(F.col("x") < F.col("y")).select("x", "y", F.lit(1.0).alias("jaccard"))
    pairs = across.unionByName(within)
    lo, hi = F.least("x", "y"), F.greatest("x", "y")
    return pairs.select(
        lo["batch_id"].alias("a_batch_id"), lo["seq"].alias("a_seq"), hi["batch_id"].alias("b_batch_id"),
        hi["seq"].alias("b_seq"), "jaccard",
    ).where((F.col("a_batch_id") != F.col("b_batch_id")) | (F.col("a_seq") != F.col("b_seq"))).distinct()


def near_copy_links(docs: DataFrame, key: str, threshold: float = 0.8) -> DataFrame:
    """Links ``(a, b)`` that connect all near copies among ``docs`` (from
    :func:`shingle_sets`): each row with the least ``key`` of its equal sets, and these with
    each other where their sets are similar. Grows with the rows, not with their pairs."""
    first = docs.groupBy("set_key").agg(F.min(key).alias("first"))
    equal = docs.join(first, "set_key").select(F.col("first").alias("a"), F.col(key).alias("b"))
    a, b = (first.select(F.col("set_key").alias(k), F.col("first").alias(v)) for k, v in (("ka", "a"), ("kb", "b")))
    return equal.union(similar_sets(docs, threshold).join(a, "ka").join(b, "kb").select("a", "b"))
