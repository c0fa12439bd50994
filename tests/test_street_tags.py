"""Streets that posts name, also when one street's name holds another's."""

import os

import pytest
from pyspark.sql import functions as F

from postflow.operators.mentions import tags

STREETS = [("Rua Direita", "A"), ("Travessa da Rua Direita", "A"), ("Travessa da Rua Direita", "B"), ("RUA DIREITA", "C"),
           ("Largo do Pão", "B"), ("Rua A Rua", "A"), ("Rua", "D")]


@pytest.mark.parametrize(("text", "named"), [
    ("Travessa da Rua Direita", {"Travessa da Rua Direita"}),
    ("na TRAVESSA  da rua\ndireita e na Rua Direita.", {"Travessa da Rua Direita", "Rua Direita", "RUA DIREITA"}),
    ("rua direita, travessa da rua direita", {"Travessa da Rua Direita", "Rua Direita", "RUA DIREITA"}),
    ("Largo do Pao!", {"Largo do Pão"}),
    ("largo do pãozinho, 3Rua Direita", set()),
    ("rua a rua a rua", {"Rua A Rua"}),
    ("rua a rua b rua", {"Rua A Rua", "Rua"}),
    (None, set()),
    ("", set()),
])
def test_longer_streets_hide_the_shorter_ones_inside(spark, text, named):
    posts = spark.createDataFrame([(1, text), (2, "sem nada")], "post_no long, text string")
    found = {(r.street, r.area) for r in tags(posts, spark.createDataFrame(STREETS, "street string, area string"), "post_no").collect()}
    assert found == {x for x in STREETS if x[0] in named}


def test_texts_are_searched_once(spark, capsys):
    posts = spark.createDataFrame([(1, "Obras na Rua Direita")], "id long, text string")
    streets = spark.createDataFrame([("Rua Direita", "A"), ("Rua Direita", "B")], "street string, area string")
    found = tags(posts, streets, "id")
    assert sorted(tuple(r) for r in found.collect()) == [(1, "Rua Direita", "A"), (1, "Rua Direita", "B")]
    capsys.readouterr()
    found.explain(True)
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert plan.count("Generate explode(regexp_extract_all(") == 1
