import itertools
import random
import re
import unicodedata

from postflow.operators import mentions, similarity


def brute_pairs(rows):
    def sh(t):
        toks = [x for x in re.split(r"[^\w]+|_", t.lower()) if x]
        return None if len(toks) < 8 else {" ".join(toks[i:i + 3]) for i in range(len(toks) - 2)}

    sets = [(b, s, sh(t)) for b, s, t in rows if t]
    out = {}
    for (b1, s1, x), (b2, s2, y) in itertools.combinations([r for r in sets if r[2]], 2):
        j = len(x & y) / len(x | y)
        if j >= 0.8:
            out[tuple(sorted([(b1, s1), (b2, s2)]))] = j
    return out


def test_near_duplicates_match_brute_force(spark):
    # Invented word soup: a few base stories, exact copies and one-word edits.
    rnd = random.Random(7)
    words = [f"w{i}" for i in range(60)]
    base = [" ".join(rnd.choice(words) for _ in range(40)) for _ in range(6)]
    texts = []
    for i, b in enumerate(base):
        texts += [b, b, b.replace(b.split()[5], "zz", 1), b + " extra end"]
    texts += ["too short text", None]
    rows = [(1, i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "batch_id long, seq long, text string")
    got = {((r.a_batch_id, r.a_seq), (r.b_batch_id, r.b_seq)): r.jaccard for r in similarity.near_duplicates(df).collect()}
    exp = brute_pairs(rows)
    assert set(got) <= set(exp)
    assert len(got) >= 0.9 * len(exp) and len(exp) > 20
    assert all(abs(got[k] - exp[k]) < 1e-9 for k in got)


def fold(s):
    s = "".join(c for c in unicodedata.normalize("NFD", s) if unicodedata.category(c) != "Mn").lower()
    return " ".join(s.split())


def test_mentions_match_brute_force(spark):
    streets = [("Rua de São João", "A"), ("Rua de São João da Cruz", "A"), ("Largo D. Maria", "B"), ("Rua", "C"),
               ("Travessa do Sol", "B")]
    # Invented post texts with accents, case, punctuation and boundaries.
    texts = ["Obras na RUA DE SAO JOAO da cruz hoje.", "rua de são joãozinho", "Largo d. maria, 3", "Ruas e travessas",
             "x-rua-y", "Travessa  do\tSol!", None]
    posts = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "seq long, text string")
    st = spark.createDataFrame(streets, "street string, area string")
    got = sorted((r.seq, r.street) for r in mentions.mentions(posts, st, keys=["seq"]).collect())
    exp = []
    for i, t in enumerate(texts):
        if t is None:
            continue
        for s, _ in streets:
            if re.search(r"(?<![^\W_])" + re.escape(fold(s)) + r"(?![^\W_])", fold(t)):
                exp.append((i, s))
    assert got == sorted(exp)
