"""Ranked search, against scores of all documents by plain counting."""

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from postflow.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def terms(text):
    return [t.translate(SMALL) for t in TERM.findall(text or "")]


def expected(docs, queries, k=10):
    held = [(i, Counter(terms(t)), len(terms(t))) for i, t in docs if terms(t)]
    documents, all_terms = len(held), sum(n for *_, n in held)
    df = Counter(t for _, counts, _ in held for t in counts)
    ranked = set()
    for item, text in queries:
        scores = []
        for doc, counts, n in held:
            m = 25 + 75 * n * documents // all_terms
            weight = lambda t: math.floor(1000 * math.log((2 * documents + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * m)) for t in terms(text) if counts[t])
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        ranked |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return ranked


@pytest.fixture(scope="module")
def tables():
    """Texts made up for the test: frequent and rare terms, copies that tie, and odd rows."""
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)]
    make = lambda n: " ".join(vocabulary[min(int(rng.expovariate(0.02)), 399)] for _ in range(n))
    docs = [None, "", "...", "W1", "É é E", "w2 " * 9000, *[make(rng.randint(1, 80)) for _ in range(700)]]
    docs += [docs[20]] * 40
    queries = [(i, make(rng.randint(1, 40))) for i in range(25)] + [(90, None), (91, ""), (92, "unheard-of"), (93, "w0 w0 W0 w1"), (94, "é")]
    return list(enumerate(docs)) + [(None, docs[30])], queries


@pytest.mark.parametrize(("shard", "query_bytes"), [(1 << 24, 1 << 18), (20_000, 1 << 18), (1 << 24, 1000)])
def test_best_documents_equal_plain_scoring(spark, tables, monkeypatch, shard, query_bytes):
    monkeypatch.setattr(lexical, "SHARD", shard)
    monkeypatch.setattr(lexical, "QUERY_BYTES", query_bytes)
    docs, queries = tables
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(2)
    asked = spark.createDataFrame([*queries, queries[0]], "item_id long, text string")
    assert {tuple(r) for r in lexical.search(table, asked).collect()} == expected(docs, queries)


def test_bounds_spare_blocks():
    """Documents about other things than the query aren't scored once good ones are known."""
    rng = np.random.default_rng(2)
    values = np.zeros((40, 4000), np.int32)
    topic = np.arange(4000) % 20
    values[topic, np.arange(4000)] = 1000 * rng.integers(1, 900, 4000)
    values[20:] = rng.integers(0, 50, (20, 4000))
    weights = np.r_[np.full(20, 900), np.full(20, 10)]
    query, best = lexical.Query(1, np.arange(0, 40, 4), np.ones(10, np.int64)), [lexical.Best(5)]
    scored = lexical.search_shard(np.arange(4000), values, [query], weights, best)
    scores = (weights[query.terms] @ values[query.terms]).astype(int)
    assert best[0].scores.tolist() == sorted(scores, reverse=True)[:5] and scored < 2000


def test_searching_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical.search(none, asked).collect() == []
    assert lexical.search(none, asked.limit(0)).collect() == []
