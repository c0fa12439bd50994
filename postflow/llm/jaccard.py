"""Similarity join of documents on the Jaccard index of their word n-grams.

Documents are the rows and n-grams the columns of a sparse 0/1 matrix A; the entries of
A times its transpose are the overlaps of all pairs of documents. The product is taken in
blocks of columns, and bounds that follow from the set sizes keep it small:

* Two sets that overlap enough share a certain number of the first few n-grams of each, in any
  fixed order of the n-grams. Only these columns enter the product, and only documents that
  share that many of them with others of their size stay in it. Frequent n-grams come last in the
  order, so that shared passages rarely matter.
* Sets whose sizes differ too much, or whose overlap summed over 256 classes of n-grams
  can't reach the bound, are dropped before their n-grams are compared.

Documents with equal sets count as one. Large groups of near copies are linked to a few hubs
first; the remaining pairs are examined only across the components found that way. All links
between components are thus found, without listing the pairs inside a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.llm import words
from postflow.llm.batches import give_back, slices, utf8
from postflow.llm.bloom import bits_of, block_of, bloom_filter, may_hold
from postflow.llm.names import unused
from postflow.operators.graph import components
from postflow.session import stored

#: Most n-grams whose frequency orders the columns; it bounds what every task is sent.
ORDERED_GRAMS = 1 << 20
#: N-gram entries that a task gathers before it counts or sends them.
GATHERED = 1 << 22
#: Hundredths of its set that a document must share among its leading n-grams. A larger part
#: means more leading n-grams, and fewer documents left.
SHARED_PERCENT = 10
#: Documents of one n-gram that are compared in one go.
TILE = 2000
CLASSES = 256
#: Rounds in which documents are compared with hubs, and different hubs for a document in each.
HUB_ROUNDS = 2
HUBS = 8


def _profile(width: int):
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each document its set size and a 128-bit sum of its set; besides, marked as
        ``gram``, n-grams that many documents of this task share, with their number."""
        gathered: list[np.ndarray] = []

        def frequent() -> pa.RecordBatch:
            grams = np.concatenate([np.empty(0, np.uint64), *gathered])
            gathered.clear()
            grams.sort()
            many = np.unique(grams[3:][grams[3:] == grams[:-3]])
            count = np.searchsorted(grams, many, "right") - np.searchsorted(grams, many)
            return batch(True, pa.nulls(len(many), pa.int64()), count, many, np.zeros(len(many), np.uint64))

        def batch(gram, doc, n, a, b) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(n), gram)), doc, pa.array(n, pa.int64()), pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["gram", "doc_id", "n", "a", "b"]
            )

        for piece in slices(rows):
            text, grams = words.shingle_sets(*utf8(piece.column("text")), width)
            n = np.bincount(text, minlength=len(piece))
            sums = [np.r_[np.uint64(0), np.cumsum(words.mix(grams ^ np.uint64(seed)))] for seed in (1, 2)]
            ends = np.cumsum(n)
            yield batch(False, piece.column("doc_id"), n, *(s[ends] - s[ends - n] for s in sums))
            gathered.append(grams)
            if sum(map(len, gathered)) > GATHERED:
                yield frequent()
        yield frequent()

    return run


def _common_grams(profile: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams, sorted, and their counts: all above the lowest power of two
    that at most ``ORDERED_GRAMS`` reach. They only decide the order of the columns."""
    counts = profile.where("gram").groupBy("a").agg(F.sum("n").alias("n"))
    levels = counts.groupBy(F.floor(F.log2("n")).alias("level")).count().orderBy(F.desc("level")).collect()
    total, least = 0, None
    for level, count in levels:
        if (total := total + count) > ORDERED_GRAMS:
            break
        least = 2**level
    if least is None:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    found = counts.where(F.col("n") >= least).toPandas()
    order = np.argsort(grams := found["a"].to_numpy(np.int64).view(np.uint64))
    return grams[order], found["n"].to_numpy(np.int64)[order]


def _leading(text: np.ndarray, grams: np.ndarray, n: np.ndarray, common, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the leading n-grams of each set, and how often each of these occurs in the
    corpus if it is a common one (else 0).

    A similar set has at least ``percent`` hundredths of the set in common with it. Of the
    n-grams in common, as many as are added to the rest of the set here must lead in both."""
    names, counts = common
    often = np.zeros(len(grams), np.int64)
    if len(names):
        at = np.minimum(np.searchsorted(names, grams), len(names) - 1)
        often = np.where(names[at] == grams, counts[at], 0)
    start = np.cumsum(n) - n
    rare = often == 0
    seen = np.cumsum(rare)
    before = (seen - rare)[np.minimum(start, max(len(grams) - 1, 0))] if len(grams) else start
    place = seen - 1 - before[text]
    rare_of = np.bincount(text[rare], minlength=len(n))
    late = np.flatnonzero(~rare)
    late = late[np.lexsort((grams[late], often[late], text[late]))]
    owner = text[late]
    late_of = np.bincount(owner, minlength=len(n))
    place[late] = np.arange(len(late)) - (np.cumsum(late_of) - late_of)[owner] + rare_of[owner]
    needed = n - (percent * n + 99) // 100 + np.maximum(1, SHARED_PERCENT * n // 100)
    chosen = np.flatnonzero(place < needed[text])
    return chosen, often[chosen]


def _columns(width: int, percent: int, common, blocks: int):
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Leading n-grams with their documents, packed by block of columns. Of equal sets in
        a slice only the first is sent. Very frequent columns are spread over blocks."""
        names, counts = common.value
        parts: list[tuple] = []

        def packed() -> Iterator[pa.RecordBatch]:
            if not parts:
                return
            gram, doc, n, block = (np.concatenate(x) for x in zip(*parts))
            parts.clear()
            if not len(gram):
                return
            order = np.argsort(block, kind="stable")
            gram, doc, n, block = (x[order] for x in (gram, doc, n, block))
            cuts = np.flatnonzero(np.r_[True, np.diff(block) != 0])
            pieces = [[x[a:b].tobytes() for a, b in zip(cuts, [*cuts[1:], len(order)])] for x in (gram, doc, n)]
            yield pa.RecordBatch.from_arrays([pa.array(block[cuts], pa.int64()), *(pa.array(x, pa.binary()) for x in pieces)], ["block", "gram", "doc", "n"])

        for piece in slices(rows):
            text, grams = words.shingle_sets(*utf8(piece.column("text")), width)
            n = np.bincount(text, minlength=len(piece))
            ends = np.cumsum(n)
            total = np.r_[np.uint64(0), np.cumsum(words.mix(grams))]
            _, first = np.unique(total[ends] - total[ends - n], return_index=True)
            fresh = np.zeros(len(piece), bool)
            fresh[first] = True
            chosen, often = _leading(text, grams, n, (names, counts), percent)
            keep = fresh[text[chosen]]
            chosen, often = chosen[keep], often[keep]
            docs = piece.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)[text[chosen]]
            spread = 1 + (often >> 18)
            salt = words.mix(docs.view(np.uint64)) % spread.astype(np.uint64)
            block = (words.mix(grams[chosen] + salt) % np.uint64(blocks)).astype(np.int64)
            size = n[text[chosen]] * np.where(spread > 1, -1, 1)
            parts.append((grams[chosen], docs, size, block))
            if sum(len(p[0]) for p in parts) > GATHERED // 8:
                yield from packed()
        yield from packed()

    return run


def _shared(percent: int):
    def run(block: pa.Table) -> pa.Table:
        """The entries of one block of columns whose n-gram leads in two documents or more of
        compatible size. By size, the next smaller or larger document tells."""
        gram, doc, n = (np.frombuffer(b"".join(block.column(c).to_pylist()), t) for c, t in (("gram", np.uint64), ("doc", np.int64), ("n", np.int64)))
        spread, n = n < 0, np.abs(n)
        order = np.lexsort((n, gram))
        gram, size = gram[order], n[order]
        near = (gram[1:] == gram[:-1]) & (100 * size[:-1] >= percent * size[1:])
        keep = np.r_[near, False] | np.r_[False, near] | spread[order]
        return pa.table({"gram": gram[keep].view(np.int64), "doc_id": doc[order][keep], "n": size[keep]})

    return run


def _sets(width: int, wanted):
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each wanted document's n-grams as sorted 64-bit numbers, and how many fall in each
        class (all 255 if one count is larger; such sets are bounded by their sizes alone)."""
        for batch in rows:
            held = may_hold(wanted.value, *(batch.column(c).to_numpy() for c in ("block", "bits")))
            yield from packed(batch.filter(pa.array(held)))

    def packed(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for piece in slices([batch]):
            text, grams = words.shingle_sets(*utf8(piece.column("text")), width)
            n = np.bincount(text, minlength=len(piece))
            cuts = np.r_[0, np.cumsum(n)]
            classes = np.bincount(text * CLASSES + (grams % np.uint64(CLASSES)).astype(np.int64), minlength=len(piece) * CLASSES).reshape(-1, CLASSES)
            classes[classes.max(axis=1, initial=0) > 255] = 255
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array([grams[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()), pa.array([x.tobytes() for x in classes.astype(np.uint8)], pa.binary())],
                ["doc_id", "grams", "classes"],
            )

    return run


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets are similar enough, by exact comparison."""

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            linked = np.zeros(len(batch), bool)
            for k, (x, y) in enumerate(zip(batch.column("x"), batch.column("y"))):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.sort(np.concatenate([x, y]))
                overlap = int((both[1:] == both[:-1]).sum())
                linked[k] = 100 * overlap >= percent * (len(both) - overlap)
            yield batch.select(["a", "b"]).filter(pa.array(linked))
        give_back()

    one, other = (sets.select(F.col("doc_id").alias(k), F.col("grams").alias(v)) for k, v in (("a", "x"), ("b", "y")))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def _across(percent: int):
    def run(rows: pa.Table) -> pa.Table:
        """Pairs of documents in different components that share an n-gram and that neither
        their sizes nor their class counts rule out."""
        gram, doc, n, component, part, p, q = (rows.column(c).to_numpy() for c in ("gram", "doc_id", "n", "component", "part", "p", "q"))
        classes = np.frombuffer(b"".join(rows.column("classes").to_pylist()), np.uint8).reshape(-1, CLASSES)
        order = np.lexsort((q, p, gram))
        cuts = np.flatnonzero(np.r_[True, (np.diff(gram[order]) != 0) | (np.diff(p[order]) != 0) | (np.diff(q[order]) != 0)])
        found = [np.empty((0, 2), np.int64)]
        for a, b in zip(cuts, [*cuts[1:], len(order)]):
            tile = order[a:b]
            for i in range(len(tile) - 1):
                x, others = tile[i], tile[i + 1 :]
                if p[x] != q[x]:
                    others = others[part[others] != part[x]]
                sizes = n[others]
                others = others[(component[others] != component[x]) & (100 * np.minimum(sizes, n[x]) >= percent * np.maximum(sizes, n[x]))]
                if len(others):
                    most = np.minimum(classes[others], classes[x]).sum(axis=1, dtype=np.int64)
                    most = np.where(most == 255 * CLASSES, np.minimum(n[others], n[x]), most)
                    others = others[100 * most >= percent * (n[others] + n[x] - most)]
                    found.append(np.stack([np.full(len(others), doc[x]), doc[others]], axis=1))
        pairs = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return run


def _hub_pairs(labelled: DataFrame, percent: int, turn: int) -> DataFrame:
    """Pairs ``(a, b)`` of documents and hubs that no links connect yet. A hub is one of the
    documents that share an n-gram and have about the same size.

    The first round takes the least document of each n-gram. A near copy of most of its group
    may still differ too much from that one, so later rounds draw several hubs. Every other round
    moves the size classes by half a class, so that groups on their bounds grow together."""
    size_class = F.floor(F.log("n") / float(np.log(100 / percent)) + turn % 2 / 2)
    rank = F.xxhash64("doc_id", F.pmod(F.xxhash64("gram"), F.lit(HUBS)), F.lit(turn)) if turn else F.col("doc_id")
    sized = labelled.withColumn("size_class", size_class)
    hubs = sized.groupBy("gram", "size_class").agg(F.min_by(F.struct("doc_id", "component"), rank).alias("hub"))
    met = sized.join(hubs, ["gram", "size_class"]).where("component <> hub.component")
    return met.select(F.least("doc_id", "hub.doc_id").alias("a"), F.greatest("doc_id", "hub.doc_id").alias("b")).distinct()


def near_copies(documents: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """Group documents by links between those whose sets of ``width``-word shingles have a
    Jaccard index of ``percent`` hundredths or more.

    Words are split at ASCII white space, and A-Z count as small letters. A text with fewer
    words than ``width`` has its whole word sequence as its one shingle; null, empty and blank
    texts have no shingles and no links. Returns ``doc_id, n_shingles, component_id`` for each
    row of ``documents``: the set's size and the least ``doc_id`` that links lead to, itself
    included. An id that occurs with several texts has the links of all of them. Rows with a
    null id have no links and a null component. Other columns are ignored.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    profile = stored(documents.mapInArrow(_profile(width), "gram boolean, doc_id long, n long, a long, b long"), "near_copies")
    members = profile.where("NOT gram")
    documents = documents.where("doc_id IS NOT NULL")
    first = members.where("n > 0 AND doc_id IS NOT NULL").groupBy("n", "a", "b").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    copies = stored(
        members.join(first.where("copies > 1"), ["n", "a", "b"]).where("doc_id <> first").select("doc_id", "first"), "near_copies"
    )

    common = spark.sparkContext.broadcast(_common_grams(profile))
    entries = int(members.agg(F.sum("n")).first()[0] or 0) * (100 - percent + SHARED_PERCENT) // 100
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), entries >> 20)
    # The other set may be smaller by the same bound, and so have fewer n-grams to share.
    enough = F.greatest(F.lit(1), F.floor(F.floor(F.col("n") * percent / 100) * SHARED_PERCENT / 100))
    shared = (
        documents.mapInArrow(_columns(width, percent, common, blocks), "block long, gram binary, doc binary, n binary")
        .groupBy("block")
        .applyInArrow(_shared(percent), "gram long, doc_id long, n long")
        .withColumn("leading", F.count(F.lit(1)).over(Window.partitionBy("doc_id")))
        .where(F.col("leading") >= enough)
        .join(copies, "doc_id", "left")
        .select("gram", F.coalesce("first", "doc_id").alias("doc_id"), "n")
        .distinct()
    )
    shared = stored(shared, "near_copies")
    common.destroy()
    wanted = spark.sparkContext.broadcast(bloom_filter(shared.select("doc_id").distinct(), "doc_id", 1 << 18))
    keyed = documents.select("*", block_of(F.col("doc_id"), len(wanted.value)).alias("block"), bits_of(F.col("doc_id")).alias("bits"))
    sets = stored(keyed.mapInArrow(_sets(width, wanted), "doc_id long, grams binary, classes binary"), "near_copies")
    wanted.destroy()

    labelled, links = shared.withColumn("component", F.col("doc_id")), None
    for turn in range(HUB_ROUNDS):
        new = stored(_verified(_hub_pairs(labelled, percent, turn), sets, percent), "near_copies")
        links = new if links is None else links.union(new)
        labelled = shared.join(components(links), F.col("doc_id") == F.col("node"), "left").select(
            "gram", "doc_id", "n", F.coalesce("component", "doc_id").alias("component"))
    mixed = (
        labelled.groupBy("gram")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("size"))
        .where("low < high")
        .select("gram", F.ceil(F.col("size") / TILE).alias("parts"))
    )
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    tiles = (
        labelled.join(mixed, "gram")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select("gram", "doc_id", "n", "component", "part", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"))
        .join(sets.select("doc_id", "classes"), "doc_id")
        .withColumn("tile", F.pmod(F.xxhash64("gram", "p", "q"), F.lit(8 * blocks)))
    )
    rest = tiles.groupBy("tile").applyInArrow(_across(percent), "a long, b long").distinct()
    found = components(links.union(_verified(rest, sets, percent)))
    return (
        members.join(copies, "doc_id", "left")
        .withColumn("node", F.coalesce("first", "doc_id"))
        .join(found, "node", "left")
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "node").alias("component_id"))
    )


def drop_near_copies(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each group of near copies, the one with the least
    ``doc_id`` (null last); all columns stay. Rows without words are nobody's copies and stay.
    Rows that share an id, or have none, are judged one by one."""
    if documents.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        groups = near_copies(documents, width, percent)
        extra = stored(groups.where("doc_id <> component_id").select("doc_id"), "near_copies")
        return documents.join(extra, "doc_id", "left_anti").select(*documents.columns)
    # Ids don't tell these rows apart, so each gets a number, which is stored to stay the same.
    row = unused("_row", documents.columns)
    rows = stored(documents.withColumn(row, F.monotonically_increasing_id()), "near_copies")
    groups = near_copies(rows.select(F.col(row).alias("doc_id"), "text"), width, percent).withColumnRenamed("doc_id", row)
    least = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))
    kept = rows.select(row, "doc_id").join(groups, row).groupBy("component_id").agg(least[row].alias(row))
    return rows.join(stored(kept.select(row), "near_copies"), row, "left_semi").select(*documents.columns)
