from postflow.functions.text import fold
from postflow.operators import gazetteer


def one_letter_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_streets_one_letter_apart_are_all_found(spark):
    names = ["Rua Direita", "Rua Direta", "RUA DIREITO", "Rua Direitas", "rua direitá", "Rua Dierita", "ua Direita", "aab", "abb", "ab", "ba", "a", "b", "😀b", ""]
    drawn = [(n, a) for n in names for a in ("X", "Y")]
    known = [(n, "X") for n in names[::2]] + [("Rua Direita", "Y"), ("Rua Direita", "Y")]
    schema = "street string, area string"
    found = gazetteer.spelling_matches(spark.createDataFrame(drawn, schema), spark.createDataFrame(known, schema)).collect()
    folded = {r.street: r.f for r in spark.createDataFrame(drawn, schema).select("street", fold("street").alias("f")).collect()}
    taken = {(folded[s], a) for s, a in known}
    want = {(m, ma, s, a, ma == a) for m, ma in drawn for s, a in known
            if (folded[m], ma) not in taken and one_letter_apart(folded[m], folded[s])}
    assert set(map(tuple, found)) == want and len(found) == len(want) > 20
