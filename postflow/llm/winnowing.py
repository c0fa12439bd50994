"""Find documents that hold passages of benchmark texts, by winnowed fingerprints.

Every run of ``GRAM`` words has a hash. Of each window of neighbouring hashes only the least is
kept, which leaves about one in four. Two texts that share a passage as long as a window and
its last run hold the same least hash there, so a join of the kept hashes misses no such
passage. Each hit is then extended word by word to both sides, which also rules out chance hits.

Everything here is a Spark SQL expression or join. The benchmark's side of the join is stored
first, so Spark knows its size and sends it to the documents if it is small; then no text moves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.session import stored

#: Words are runs of digits, letters A-Z and all characters beyond ASCII; this is what lies between.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Most words in a run that is hashed.
GRAM = 4
#: Places in a window are told apart by the lowest four bits of a hash.
PLACES = 16


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, BETWEEN_WORDS), "")


def words_of(text: str) -> Column:
    """The words of a text column, with A-Z in small letters."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return _words(F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower())))


def _fingerprints(texts: DataFrame, length: int, *keep: str, all_runs: bool = False) -> DataFrame:
    """The kept runs of ``texts.text`` that any passage of ``length`` words shares with its copies
    (or all runs): ``gram`` (hash), ``at`` (index of the first word), and the words ``before`` and
    ``after`` that index, as far as a passage of that length around the run can reach.

    Windows are looked up by index in their text's arrays, so nothing needs sorting.
    """
    width = min(GRAM, length)
    reach = length - width
    window = 1 if all_runs else reach + 1

    def run(place: int) -> Column:
        """Hash of the run ``place`` words into the window, with the lowest bits of its index."""
        at = F.col("first") + place
        return F.get("runs", at).bitwiseAND(F.lit(-PLACES)).bitwiseOR(at.bitwiseAND(F.lit(PLACES - 1)))

    runs = texts.select(*keep, words_of("text").alias("words")).withColumn("runs", F.transform("words", lambda w: F.xxhash64(w)))
    have = 1
    while have < width:  # from one word to runs of ``width``, the longer from two shorter ones
        step = min(have, width - have)
        runs = runs.withColumn("runs", F.zip_with("runs", F.slice("runs", F.lit(step + 1), F.size("runs")), lambda a, b: F.xxhash64(a, b)))
        have += step
    last = F.size("words") - width - window + 1
    windows = runs.select("*", F.explode_outer(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("first")).where("first IS NOT NULL")
    least = F.least(*map(run, range(window))) if window > 1 else run(0)
    # A window keeps another run than the one before it if that run came in or the least one left.
    kept = windows.withColumn("kept", least).where((F.col("first") == 0) | (F.col("kept") == run(window - 1)) | (run(-1) < F.col("kept")))
    place = (F.col("kept").bitwiseAND(F.lit(PLACES - 1)).cast("int") - F.col("first")).bitwiseAND(F.lit(PLACES - 1))
    found = kept.select(*keep, "words", F.col("kept").bitwiseAND(F.lit(-PLACES)).alias("gram"), (F.col("first") + place).alias("at"))
    before = F.slice("words", F.greatest(F.col("at") - reach + 1, F.lit(1)), F.least("at", F.lit(reach)))
    return found.select(*keep, "gram", "at", F.array_join(before, " ").alias("before"), F.array_join(F.slice("words", F.col("at") + 1, F.lit(length)), " ").alias("after"))


def _benchmark_side(items: DataFrame, length: int, longest: int) -> DataFrame:
    """Every run of the items with ``length`` words (or more, if that is ``longest``) whose hash
    is among their fingerprints. Where a run occurs twice in a window, documents may keep the
    other occurrence, so all of them are here."""
    size = F.size(words_of("text"))
    mine = items.where(size >= length if length == longest else size == length)
    kept = _fingerprints(mine, length, "item").select("item", "gram").distinct()
    return _fingerprints(mine, length, "item_id", "item", all_runs=True).join(kept, ["item", "gram"], "left_semi")


def _run(one: Column, other: Column) -> Column:
    """How many words two word lists have in common from their beginning."""
    same = F.zip_with(one, other, lambda a, b: a.eqNullSafe(b))
    return F.when(F.array_contains(same, False), F.array_position(same, False) - 1).otherwise(F.size(same)).cast("int")


def _split(words: str) -> Column:
    return F.when(F.col(words) == "", F.array().cast("array<string>")).otherwise(F.split(words, " "))


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Passages of ``length`` words or more that documents share with benchmark texts.

    Words are compared with A-Z in small letters; signs and white space between them don't
    matter. A benchmark text with fewer words must occur whole; one without words never occurs.
    Returns for each row of ``documents``: ``doc_id``, ``n_words``, ``spans`` (shared passages
    as index of the first word and of the word after the last; they may overlap) and ``items``
    (distinct ``item_id`` values as sorted strings). Both are empty for clean documents and for
    null and empty texts. Repeated rows stay repeated, items that repeat an id count once, and
    items with a null id have spans but no entry in ``items``. Other columns are ignored.
    """
    if not GRAM <= length < GRAM + PLACES:
        raise ValueError(f"length must lie between {GRAM} and {GRAM + PLACES - 1}")
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("mark"))
    items = stored(
        benchmark.select("item_id", F.col("text").cast("string")).distinct().withColumn("item", F.xxhash64("item_id", "text")), "winnowing"
    )
    sizes = items.select(F.least(F.size(words_of("text")), F.lit(length)).alias("n")).where("n > 0").distinct()
    lengths = sorted(r.n for r in sizes.collect())  # at most ``length`` numbers
    counted = documents.select("doc_id", "mark", F.coalesce(F.size(_words(F.col("text"))), F.lit(0)).cast("long").alias("n_words"))
    no_spans, no_items = F.array().cast("array<struct<first:int,end:int>>"), F.array().cast("array<string>")
    if not lengths:
        return counted.select("doc_id", "n_words", no_spans.alias("spans"), no_items.alias("items"))

    parts = [_benchmark_side(items, n, length).withColumn("needed", F.lit(n)) for n in lengths]
    listed = stored(
        reduce(DataFrame.unionByName, parts).select("gram", "item_id", "needed", F.col("before").alias("item_before"), F.col("after").alias("item_after")).distinct(),
        "winnowing",
    )
    back = _run(F.reverse(_split("before")), F.reverse(_split("item_before")))
    ahead = _run(_split("after"), _split("item_after"))
    hits = (
        reduce(DataFrame.unionByName, [_fingerprints(documents, n, "doc_id", "mark") for n in lengths])
        .join(listed, "gram")
        .select("doc_id", "mark", "item_id", "needed", "at", back.alias("back"), ahead.alias("ahead"))
        .where("back + ahead >= needed")
    )
    found = hits.groupBy("doc_id", "mark").agg(
        F.array_sort(F.collect_set(F.struct((F.col("at") - F.col("back")).alias("first"), (F.col("at") + F.col("ahead")).alias("end")))).alias("spans"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
    )
    found = stored(found, "winnowing").withColumnsRenamed({"doc_id": "found_id", "mark": "found_mark"})
    return counted.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")) & F.col("mark").eqNullSafe(F.col("found_mark")), "left").select(
        "doc_id", "n_words", F.coalesce("spans", no_spans).alias("spans"), F.coalesce("items", no_items).alias("items")
    )


def words_in(spans: str) -> Column:
    """How many words a column of sorted spans covers."""
    none = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("end"))

    def add(total: Column, span: Column) -> Column:
        fresh = F.greatest(F.lit(0), span["end"] - F.greatest(span["first"], total["end"]))
        return F.struct((total["words"] + fresh).alias("words"), F.greatest(total["end"], span["end"]).alias("end"))

    return F.aggregate(spans, none, add, lambda total: total["words"])
