"""Words, quality statistics, near copies and boilerplate, against plain Python."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from postflow.llm import batches, boilerplate, jaccard, quality, words

WORD = r"[^\x20\x09-\x0D]+"
PROSE = "one small step after another leads the whole party over the old stone bridge to town"

# Made up for the test: null, empty and blank texts, odd white space, repeats, one long word.
ODD = [
    None, "", "   ", "\n\n", "word", "a b c", "a b c", "A  B\tc", "a b c d e", "x" * 5000, "\x0b\x0cv\x1cw x",
    "line\nline\nLine\n line\n\nline", "r e p e a t e d w " * 6, "été " * 30, "#*$ %& |<>", PROSE, PROSE,
]


def plain_words(text):
    return re.findall(WORD, text or "")


def documents(spark, texts):
    """Documents with columns whose names also occur inside the operators."""
    return spark.createDataFrame(
        [(i, t, i % 3, "x") for i, t in enumerate(texts)], "doc_id long, text string, n long, a string"
    )


def test_runs_and_hashes_tell_words_apart():
    texts = [t for t in ODD if t] + ["b b", "ab", "a b"]
    data, offsets = batches.utf8(pa.array(texts))
    r = words.runs(words.IN_WORD[data], offsets)
    found = [(int(t), bytes(data[a:b]).decode()) for t, a, b in zip(*r)]
    assert found == [(i, w) for i, t in enumerate(texts) for w in plain_words(t)]
    by_hash = dict(zip(words.run_hashes(data, r).tolist(), (w for _, w in found)))
    assert len(by_hash) == len({w for _, w in found})


def test_long_data_hashes_like_short_data(monkeypatch):
    data, offsets = batches.utf8(pa.array(["some words, some more"]))
    r = words.runs(words.IN_WORD[data], offsets)
    usual = words.run_hashes(data, r)
    monkeypatch.setattr(words, "_TABLE", 0)
    assert (words.run_hashes(data, r) == usual).all()


def test_slices_keep_every_row_in_order():
    batch = pa.record_batch({"text": pa.array(ODD), "k": pa.array(range(len(ODD)))})
    pieces = list(batches.slices(iter([batch]), max_bytes=50))
    assert [k for p in pieces for k in p.column("k").to_pylist()] == list(range(len(ODD)))
    assert len(pieces) > 3


def expected_stats(text):
    w = plain_words(text)
    seen = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
    covered = {k for i in range(len(w) - 7) if seen[tuple(w[i : i + 8])] > 1 for k in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if plain_words(line)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_quality_statistics_and_verdicts(spark):
    good = " ".join(f"{w}{i}" for i in range(5) for w in PROSE.split())
    texts = [*ODD, good, "again and " * 40, " ".join(f"w{i}###" for i in range(40))]
    rows = quality.judge(documents(spark, texts)).collect()
    assert {r.doc_id: tuple(r[s] for s in quality.STATS) for r in rows} == {i: expected_stats(t) for i, t in enumerate(texts)}
    assert {r.doc_id for r in rows if r.kept} == {texts.index(good)}
    kept = quality.keep_good(documents(spark, texts)).collect()
    assert [(r.doc_id, r.text, r.a) for r in kept] == [(texts.index(good), good, "x")]


@pytest.mark.parametrize("order", [quality.RULES, quality.RULES[::-1]])
def test_rule_order_does_not_change_verdicts(order):
    t = quality.measured(*batches.utf8(pa.array(ODD)))
    each = np.any([rule.rejects(t) for rule in quality.RULES], axis=0)
    assert ((quality.cascade(t, order) >= 0) == each).all()


def expected_groups(texts, width, percent):
    def shingles(text):
        w = plain_words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(w[i : i + width]) for i in range(len(w) - width + 1)} or ({tuple(w)} if w else set())

    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= percent * len(sets[i] | sets[j]):
            old, new = max(root[i], root[j]), min(root[i], root[j])
            root = [new if r == old else r for r in root]
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


@pytest.fixture(scope="module")
def copies():
    """Texts made up for the test: copies, chains of ever more distant copies, a group whose
    members are nearly similar enough, and unrelated texts that share one passage."""
    rng = np.random.default_rng(5)

    def fresh(n):
        return [f"w{x}" for x in rng.integers(0, 10**6, n)]

    texts = list(ODD)
    base = fresh(120)
    chain = list(base)
    for k in range(12):
        chain[9 * k] = f"new{k}"
        texts.append(" ".join(chain))
    for k in range(30):
        copy = list(base)
        for at in rng.integers(0, 120, 4):
            copy[at] = f"edit{k}"
        texts.append(" ".join(copy))
    passage = fresh(60)
    texts += [" ".join(fresh(int(n)) + passage) for n in rng.integers(5, 80, 25)]
    return [*texts, texts[-1].upper(), texts[20]]


@pytest.mark.parametrize("tile", [2000, 5])
@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_near_copies_match_all_pairs(spark, copies, width, percent, tile, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE", tile)
    rows = jaccard.near_copies(documents(spark, copies), width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected_groups(copies, width, percent)


def test_near_copies_with_more_shingles_than_class_counts_hold(spark, monkeypatch):
    """One set holds the other, and they lie in different size classes."""
    monkeypatch.setattr(jaccard, "CLASSES", 1)
    texts = [" ".join(f"w{i}" for i in range(n)) for n in (338, 363)]
    rows = jaccard.near_copies(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {0: (335, 0), 1: (360, 0)}


def test_one_document_of_each_group_stays(spark):
    rows = jaccard.drop_near_copies(documents(spark, [PROSE, None, PROSE, "", PROSE.upper()])).collect()
    assert sorted((r.doc_id, r.text) for r in rows) == [(0, PROSE), (1, None), (3, "")]


def test_rows_that_share_an_id_are_judged_one_by_one(spark):
    other, third = (" ".join(f"{k}{i}" for i in range(20)) for k in "ab")
    rows = [(7, PROSE.upper()), (3, PROSE), (3, PROSE), (7, other), (None, PROSE), (None, third), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = jaccard.drop_near_copies(docs).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, PROSE), (7, other), (None, third), (None, None), (None, None)], key=str)


def test_near_copies_of_nothing(spark):
    assert jaccard.near_copies(documents(spark, [])).count() == 0
    assert {r.component_id for r in jaccard.near_copies(documents(spark, [None, "", " "])).collect()} == {0, 1, 2}


def test_rows_without_an_id_keep_their_set_size(spark):
    docs = spark.createDataFrame([(None, PROSE), (1, PROSE), (2, PROSE), (None, None)], "doc_id long, text string")
    n = len(PROSE.split()) - 3
    rows = jaccard.near_copies(docs).collect()
    assert sorted(map(tuple, rows), key=str) == sorted([(None, n, None), (1, n, 1), (2, n, 1), (None, 0, None)], key=str)


def test_boilerplate_goes_only_where_its_site_repeats_it(spark):
    menu = "Home | News | Contact"
    rows = [("s", f"{menu}\nstory {i}\n\n{menu} ") for i in range(10)] + [("t", f"{menu}\nother"), (None, menu), ("s", None), ("t", menu)]
    docs = spark.createDataFrame([(i, *r, "kept") for i, r in enumerate(rows)], "doc_id long, site string, text string, line string")
    out = boilerplate.drop_boilerplate(docs, "site", ratio=0.5).collect()
    assert out[0].asDict().keys() == {"doc_id", "site", "text", "line"}
    texts = {r.doc_id: r.text for r in out}
    assert texts == {i: f"story {i}\n" for i in range(10)} | {10: f"{menu}\nother", 11: menu, 12: None, 13: menu}


def test_boilerplate_equals_plain_counting(spark):
    """Windows line ends, repeated rows and columns named like the operator's own."""
    rng = random.Random(9)
    lines = ["menu\r", " menu", "a\t", "", "\r", " \t", "b", "c", "\u00a0c"]
    rows = [(rng.choice("st"), "\n".join(rng.choices(lines, k=rng.randint(1, 6))) + f"\nown {i}") for i in range(60)]
    rows += [rows[0]] * 3 + [("s", ""), ("s", None)]
    docs = spark.createDataFrame([(i, *r, 1, 2) for i, r in enumerate(rows)], "doc_id long, site string, text string, _boilerplate int, _site int")
    pages = Counter(site for site, _ in rows)
    holding = Counter((site, line) for site, text in rows for line in {x.strip() for x in (text or "").split("\n")} - {""})
    dropped = {x for x, n in holding.items() if n >= 5 and n > 0.3 * pages[x[0]]}
    expected = {i: text and "\n".join(x for x in text.split("\n") if (site, x.strip()) not in dropped) for i, (site, text) in enumerate(rows)}
    out = boilerplate.drop_boilerplate(docs, "site", ratio=0.3).collect()
    assert dropped and {r.doc_id: r.text for r in out} == expected and {(r._boilerplate, r._site) for r in out} == {(1, 2)}
    assert boilerplate.drop_boilerplate(docs.limit(0), "site").collect() == []


def test_helper_columns_spare_the_table(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text, "x"), (1, text, "y"), (2, text + " end", "z")], "doc_id long, text string, _row string")
    kept = jaccard.drop_near_copies(docs).collect()
    assert len(kept) == 1 and kept[0].doc_id == 1 and kept[0]._row in "xy"
