"""Ranked search and emerging words, against plain computations over small made-up posts."""

import datetime as dt
import math
import re
import unicodedata
from collections import Counter

from postflow.operators import search


def plain_words(text):
    bare = "".join(c for c in unicodedata.normalize("NFD", text or "") if unicodedata.category(c) != "Mn").lower()
    return re.findall(r"[^\W_]+", bare)


TEXTS = ["Incêndio na Rua Direita", "rua rua RUA direita", "nada a dizer", None, "", "...", "obras na rua", "obras na rua",
         "incendio " * 9 + "longe", "Água_rua 25"]


def test_ranked_posts_equal_a_plain_score(spark):
    terms = ["rua incêndio", "INCENDIO rua", "Rua rua", "água", "ausente", "!"]
    posts = spark.createDataFrame([(i, "news", t) for i, t in enumerate(TEXTS)], "post_no long, source string, text string")
    asked = spark.createDataFrame([(t,) for t in terms * 2], "term string")
    docs = {i: Counter(w) for i, t in enumerate(TEXTS) if (w := plain_words(t))}
    mean = sum(d.total() for d in docs.values()) / len(docs)
    want = set()
    for term in terms:
        scores = {}
        for word in set(plain_words(term)):
            n = sum(word in d for d in docs.values())
            for i, d in docs.items():
                if f := d[word]:
                    part = math.log(1 + (len(docs) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * d.total() / mean))
                    scores[i] = scores.get(i, 0) + part
        best = sorted(scores.items(), key=lambda x: (-round(x[1], 6), x[0]))[:3]
        want |= {(term, r, i, "news", round(s, 6)) for r, (i, s) in enumerate(best, 1)}
    assert set(map(tuple, search.ranked(posts, asked, 3).collect())) == want


def test_emerging_words_equal_a_plain_count(spark):
    old = [(dt.date(2025, m, 3), "obras na rua") for m in (1, 2, 7)]
    new = [(dt.date(2025, 8, d), t) for d, t in ((1, "Cheias na rua HTTPS://a.b/obras"), (2, "cheias, cheias"), (31, None))]
    posts = spark.createDataFrame([*old, *new, (None, "cheias")], "created date, text string")
    got = [tuple(r) for r in search.emerging(posts).orderBy("month", "rank").collect()]
    # August has 3 posts, the six months before it 2; January is too old.
    a, n, m = 2, 3, 2
    assert got == [(dt.date(2025, 8, 1), 1, "cheias", 2, 0, round(2 * a * math.log(a / (n * a / (n + m))), 6))]
