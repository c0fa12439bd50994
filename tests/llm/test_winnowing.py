"""Passages shared with benchmark texts, against a search for every window of words."""

import random
import re
import string

import pytest

from postflow.llm import winnowing

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SMALL = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return WORD.findall((text or "").translate(SMALL))


def expected(text, items, length=10):
    """Number of words, indexes of shared words, and ids of items found, window by window."""
    own, hit, found = words(text), set(), set()
    for item, other in items:
        other = words(other)
        n = min(length, len(other))
        windows = {tuple(other[i : i + n]) for i in range(len(other) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(str(item))
    return len(own), hit, sorted(found)


@pytest.fixture(scope="module")
def texts():
    """Texts made up for the test from few words, so that runs repeat and passages overlap."""
    rng = random.Random(8)
    vocabulary = ["a", "b", "Éa", "éa", "C3", "dd", "E", "f"]
    make = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, make(n)) for i, n in enumerate([1, 3, 4, 6, 9, 10, 11, 14, 30, 60])]
    items += [(20, "x " * 25), (21, None), (22, ""), (23, "?! --"), (5, items[5][1]), (24, items[7][1])]
    docs = [None, "", " \n\t", "x", "X-x.x " * 30, "b" * 5000, make(9), make(3000)]
    for _ in range(60):
        _, item = rng.choice(items[3:10])
        cut = item.split()[rng.randint(0, 3) :][: rng.randint(5, 40)]
        docs.append(f"{make(rng.randint(0, 30))}, {'; '.join(cut).upper()}\n{make(rng.randint(0, 8))}")
    return docs, items


@pytest.mark.parametrize("least_words", [0, 9])
def test_shared_passages_equal_a_plain_search(spark, texts, least_words):
    docs, items = texts
    items = [x for x in items if len(words(x[1])) >= least_words]
    table = spark.createDataFrame([(i, t, "k") for i, t in enumerate(docs)], "doc_id long, text string, gram string").repartition(3)
    rows = winnowing.benchmark_passages(table, spark.createDataFrame(items, "item_id long, text string")).select("*", winnowing.words_in("spans").alias("hit")).collect()
    assert len(rows) == len(docs)
    for r in rows:
        n, hit, found = expected(docs[r.doc_id], items)
        assert (r.n_words, r["items"], r.hit) == (n, found, len(hit)), docs[r.doc_id]
        assert {i for span in r.spans for i in range(span.first, span.end)} == hit


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, passage), (1, passage), (1, "other"), (None, passage)], "doc_id long, text string")
    items = spark.createDataFrame([(None, passage)], "item_id long, text string")
    found = winnowing.benchmark_passages(docs, items).select("doc_id", "n_words", winnowing.words_in("spans").alias("hit"), "items").collect()
    assert sorted(map(tuple, found), key=str) == [(1, 1, 0, []), (1, 11, 11, []), (1, 11, 11, []), (None, 11, 11, [])]
    assert [r.spans for r in winnowing.benchmark_passages(docs.limit(1), items.limit(0)).collect()] == [[]]
    assert winnowing.benchmark_passages(docs.limit(0), items).collect() == []
