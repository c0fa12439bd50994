"""Rank all documents for each text of a query set by the words they share.

Documents are split into shards that fit a task's memory. A shard keeps a posting list for each
query term. A list's documents are clustered by similarity into blocks, and each block has a
summary: the greatest value that any of its documents has for each term. A query's score on the
summary is an exact upper bound for the block, so the block is read only if that bound reaches
the query's k-th best score so far. Each task returns its best documents; Spark merges them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.llm import words
from postflow.llm.batches import slices, utf8
from postflow.session import stored

#: Terms are runs of digits, letters and bytes of characters beyond ASCII.
IN_TERM = np.isin(np.arange(256), [*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", *range(128, 256)])
#: Bytes of query text that are searched for in one go; a longer text goes alone.
QUERY_BYTES = 1 << 18
#: Terms times documents of a shard, at most.
SHARD = 1 << 24
#: Documents in a block, on average.
BLOCK = 64
#: Dimensions in which documents are compared for clustering.
SKETCH = 16


class Query(NamedTuple):
    """A query's terms (places in the vocabulary) and what each counts."""

    item: int | None
    terms: np.ndarray
    counts: np.ndarray


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text and the hash of every term in a row of texts, with A-Z as small letters."""
    data, offsets = utf8(texts)
    found = words.runs(IN_TERM[data], offsets)
    return found.text, words.run_hashes(words.LOWER[data], found)


def _parsed(rows: list) -> tuple[np.ndarray, list[Query]]:
    """The sorted vocabulary of a block of query texts, and its queries. Texts that share an id
    make one query."""
    owner, hashes = term_hashes(pa.array([r.text for r in rows], pa.string()))
    terms: dict[int | None, Counter] = {}
    for i, term in zip(owner.tolist(), hashes.tolist()):
        terms.setdefault(rows[i].item_id, Counter())[term] += 1
    vocabulary = np.unique(hashes)
    return vocabulary, [
        Query(item, np.searchsorted(vocabulary, np.array(list(held), np.uint64)), np.array(list(held.values()), np.int64)) for item, held in terms.items()
    ]


def _term_counts(vocabulary):
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document's number of terms, and its query terms with their counts."""
        names = vocabulary.value
        for piece in slices(rows):
            owner, hashes = term_hashes(piece.column("text"))
            n = np.bincount(owner, minlength=len(piece))
            at = np.minimum(np.searchsorted(names, hashes), len(names) - 1)
            held = names[at] == hashes
            pairs, counts = np.unique(owner[held] * len(names) + at[held], return_counts=True)
            ends = np.searchsorted(pairs, np.arange(len(piece) + 1) * len(names)).tolist()
            terms, counts = (pairs % len(names)).astype("<i4"), counts.astype("<i4")
            lists = [pa.array([x[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(n), *lists], ["doc_id", "n", "terms", "counts"])

    return run


def _holding(size: int):
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many of this task's documents hold each term."""
        total = np.zeros(size, np.int64)
        for batch in rows:
            total += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), "<i4"), minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "df"])

    return run


class Best:
    """The best documents of a query so far: highest score first, ties by id."""

    def __init__(self, k: int) -> None:
        self.k, self.ids, self.scores = k, np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.r_[self.ids, ids], np.r_[self.scores, scores]
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[order], scores[order]

    @property
    def needed(self) -> int:
        """The score that a further document must reach."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1


def blocks_of(documents: np.ndarray, sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cluster a posting list: its documents in the order of their blocks, and where each block
    begins. Every document joins the most similar of some documents chosen evenly."""
    leaders = documents[:: max(BLOCK, 1)]
    if len(leaders) == 1:
        return documents, np.zeros(1, np.int64)
    block = (sketches[documents] @ sketches[leaders].T).argmax(axis=1)
    order = np.argsort(block, kind="stable")
    return documents[order], np.flatnonzero(np.r_[True, np.diff(block[order]) != 0])


def search_shard(ids: np.ndarray, values: np.ndarray, queries: list[Query], weights: np.ndarray, best: list[Best]) -> int:
    """Add a shard's documents to the ``best`` of each query; returns how many were scored.

    ``values`` holds a row for each term and a column for each document. Lists are read from the
    heaviest term to the lightest. A document that a query hasn't met yet holds none of the
    terms read before, so its bound needs only the others; once these can't reach the query's
    k-th best score together, the query is done.
    """
    highest = values.max(axis=1, initial=0).astype(np.int64)
    plane = np.random.default_rng(5).standard_normal((len(values), SKETCH)).astype(np.float32)
    sketches = values.T.astype(np.float32) @ plane
    sketches /= np.maximum(np.linalg.norm(sketches, axis=1, keepdims=True), 1)
    lists: dict[int, list[tuple[int, np.ndarray, np.ndarray]]] = {}
    for q, query in enumerate(queries):
        order = np.argsort(-weights[query.terms], kind="stable")
        terms, factors = query.terms[order], (weights[query.terms] * query.counts)[order]
        for place in np.flatnonzero(highest[terms]).tolist():
            lists.setdefault(int(terms[place]), []).append((q, terms[place:], factors[place:]))
    met = np.zeros((len(queries), len(ids)), bool)
    scored = 0
    for term in sorted(lists, key=lambda t: (-weights[t], t)):
        reading = [x for x in lists[term] if int(x[2] @ highest[x[1]]) >= best[x[0]].needed]
        if not reading:
            continue
        documents, begins = blocks_of(np.flatnonzero(values[term]), sketches)
        columns = np.unique(np.concatenate([terms for _, terms, _ in reading]))
        summary = np.maximum.reduceat(values[np.ix_(columns, documents)], begins, axis=1)
        ends = np.r_[begins[1:], len(documents)]
        for q, terms, factors in reading:
            bounds = factors @ summary[np.searchsorted(columns, terms)]
            for b in np.argsort(-bounds, kind="stable"):
                if bounds[b] < best[q].needed:
                    break
                fresh = documents[begins[b] : ends[b]]
                fresh = fresh[~met[q, fresh]]
                if len(fresh):
                    met[q, fresh] = True
                    scored += len(fresh)
                    every = queries[q]
                    best[q].add(ids[fresh], (weights[every.terms] * every.counts) @ values[np.ix_(every.terms, fresh)])
    return scored


def _searched(sent, k: int, most: int):
    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """This task's best documents for each query, from shards of ``most`` documents."""
        queries, weights, documents, all_terms = sent.value
        best = [Best(k) for _ in queries]
        for batch in rows:
            for at in range(0, len(batch), most):
                part = batch.slice(at, most)
                terms, counts = (np.frombuffer(b"".join(part.column(c).to_pylist()), "<i4").astype(np.int64) for c in ("terms", "counts"))
                held = np.array([len(x) // 4 for x in part.column("terms").to_pylist()], np.int64)
                length = 25 + 75 * part.column("n").to_numpy() * documents // all_terms
                values = np.zeros((len(weights), len(part)), np.int32)
                owner = np.repeat(np.arange(len(part)), held)
                values[terms, owner] = 1_000_000_000 * counts // (1000 * counts + 8 * length[owner])
                search_shard(part.column("doc_id").to_numpy(), values, queries, weights, best)
        found = [(query.item, *pair) for query, b in zip(queries, best) for pair in zip(b.ids.tolist(), b.scores.tolist())]
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], pa.int64()) for i in range(3)], ["item_id", "doc_id", "score"])

    return run


def search(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring ``documents`` for each of ``queries(item_id, text)``.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, with A-Z in small
    letters. A rare term weighs more; repeats in a document count ever less, the less the longer
    it is; repeats in a query add up. Scores are whole numbers. Returns ``item_id, rank, doc_id,
    score`` with ranks from 1, equal scores by ``doc_id``, and only scores above 0.

    Null and empty texts have no terms: such documents are never found and such queries find
    nothing. Texts that share an ``item_id`` make one query (exact repeats count once).
    Documents without an id count in the statistics but are not returned; those that repeat an
    id are ranked one by one. Other columns are ignored. Queries are searched for in blocks of
    about ``QUERY_BYTES`` of text, each of which reads the documents once.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    asked = stored(queries.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text <> ''").distinct(), "lexical")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // QUERY_BYTES
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        vocabulary, parsed = _parsed(rows)
        if not len(vocabulary):
            continue
        names = spark.sparkContext.broadcast(vocabulary)
        counts = stored(documents.mapInArrow(_term_counts(names), "doc_id long, n long, terms binary, counts binary").where("n > 0"), "lexical")
        names.destroy()
        holding, all_terms = counts.agg(F.count(F.lit(1)), F.sum("n")).first()
        if not holding:
            continue
        df = dict(counts.select("terms").mapInArrow(_holding(len(vocabulary)), "term long, df long").groupBy("term").agg(F.sum("df")).collect())
        weights = np.array([math.floor(1000 * math.log((2 * holding + 2) / (2 * df.get(t, 0) + 1))) for t in range(len(vocabulary))], np.int64)
        sent = spark.sparkContext.broadcast((parsed, weights, holding, all_terms))
        held = counts.where("doc_id IS NOT NULL AND terms <> X''")
        found = found.union(stored(held.mapInArrow(_searched(sent, k, max(1, SHARD // len(vocabulary))), "item_id long, doc_id long, score long"), "lexical"))
        sent.destroy()
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
