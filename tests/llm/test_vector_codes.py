"""Vector codes, against rounds of comparing every part with every codebook entry."""

import math

import numpy as np
import pytest

from postflow.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, codes string"


def expected(vectors, parts, entries, rounds):
    whole = np.floor(1024 * np.array(vectors, np.float32).astype(float)).astype(np.int64)
    split = np.split(whole, parts, axis=1)
    books = [part[:entries].copy() for part in split]
    for step in range(rounds + 1):
        away = [((part[:, None] - book[None]) ** 2).sum(axis=2) for part, book in zip(split, books)]
        codes = np.stack([a.argmin(axis=1) for a in away], axis=1)
        if step < rounds:
            for p, book in enumerate(books):
                for e in set(codes[:, p].tolist()):
                    mine = split[p][codes[:, p] == e]
                    book[e] = mine.sum(axis=0) // len(mine)
    return codes, sum(a.min(axis=1) for a in away), np.stack(books)


@pytest.mark.parametrize("cell", [1, 32, 5000])
def test_codes_equal_plain_assignment(spark, cell, monkeypatch):
    rng = np.random.default_rng(1)
    vectors = np.r_[rng.normal(0, 0.2, (300, 8)), np.zeros((40, 8)), np.repeat(rng.normal(0, 0.2, (3, 8)), 20, axis=0)].tolist()
    odd = [None, [], [0.1] * 7, [None] + [0.1] * 7, [math.nan] + [0.1] * 7, [math.inf] * 8]
    rows = [(i, v, i % 3, "x") for i, v in enumerate(vectors)] + [(-i, v, 1, "x") for i, v in enumerate(odd, 1)]
    table, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(3), parts=4, entries=16, cell=cell)
    codes, errors, expected_books = expected(vectors, 4, 16, 4)
    found = {r.vec_id: (r.codes, r.error, r.label) for r in table.collect()}
    assert found == {i: (codes[i].tolist(), errors[i], i % 3) for i in range(len(vectors))}
    assert (books == expected_books).all()


def test_a_full_memory_changes_nothing(monkeypatch):
    rng = np.random.default_rng(6)
    book, parts = rng.integers(-300, 300, (50, 4)), rng.integers(-300, 300, (500, 4))
    plain = ((parts[:, None] - book) ** 2).sum(axis=2)
    monkeypatch.setattr(vector_codes, "REMEMBERED", 10)
    monkeypatch.setattr(vector_codes, "STEP", 37)
    index, error = vector_codes.Cells(book, 16).nearest(parts)
    assert (index == plain.argmin(axis=1)).all() and (error == plain.min(axis=1)).all()


def test_few_huge_or_no_vectors(spark):
    table, books = vector_codes.compress(spark.createDataFrame([(1, [1e30] * 4, None, ""), (2, [-1e30] * 4, 1, ""), (2, [-1e30] * 4, 1, "")], SCHEMA))
    assert sorted((r.vec_id, r.error) for r in table.collect()) == [(1, 0), (2, 0), (2, 0)] and books.shape == (4, 3, 1)
    table, books = vector_codes.compress(spark.createDataFrame([(1, None, 1, "")], SCHEMA))
    assert table.collect() == [] and not books.size
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress(spark.createDataFrame([(1, [0.5] * 5, 1, "")], SCHEMA))
