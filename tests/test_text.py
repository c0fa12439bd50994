import unicodedata

from pyspark.sql import functions as F

from postflow.functions import text
from tests.conftest import one_col


def col_values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_strip_removes_python_whitespace(spark):
    df = one_col(spark, ["　 a b\t\x1c", " ", None])
    assert col_values(df, text.strip("x")) == ["a b", "", None]


def test_clean_text_examples(spark):
    df = one_col(spark, ["<b>Olá</b>, mundo! 😀", "a < b e c > d", "guarda-chuva: 5€ m²", "&amp;", None])
    assert col_values(df, text.clean_text("x")) == ["Olá, mundo! ", "a  d", "guardachuva 5 m²", "amp", ""]


def test_fold_examples(spark):
    df = one_col(spark, [" Rua São JOÃO ", "Praça", "Straße ø", "rua são joão"])
    assert col_values(df, text.fold("x")) == ["rua sao joao", "praca", "straße ø", "rua sao joao"]


def test_fold_spaced_collapses_inner_whitespace(spark):
    df = one_col(spark, ["  Rua\t\tde  Cima "])
    assert col_values(df, text.fold_spaced("x")) == ["rua de cima"]


def test_publisher_from_title(spark):
    df = one_col(spark, ["Obras - fase 2 - Jornal X ", "a - - b", "Sem-editor", None, "x - "])
    assert col_values(df, text.publisher_from_title("x")) == ["Jornal X", "- b", "", "", ""]


def test_normalize_area(spark):
    df = one_col(spark, ["União das Freguesias de Beta", " União das freguesias de Alfa ", "União das freguesias do Vale", None])
    assert col_values(df, text.normalize_area("x")) == ["BETA", "ALFA", "UNIÃO DAS FREGUESIAS DO VALE", ""]


def test_compose_street(spark):
    df = spark.createDataFrame(
        [("Rua", " de ", None, "nan", "Cima"), (None, None, None, None, None), (" Av.", "", "  ", "da  Paz", " nan ")],
        "art_tipo string, pri_prep string, art_titulo string, seg_prep string, art_desig string",
    )
    assert col_values(df, text.compose_street()) == ["Rua de Cima", "", "Av. da  Paz"]


def test_postal_key(spark):
    df = spark.createDataFrame(
        [("1000", "7"), (" 100", "12 "), ("12345", "1"), ("1000", " "), ("10A0", "1"), (None, None)],
        "cp4 string, cp3 string",
    )
    assert col_values(df, text.postal_key()) == [1000007, 100012, 12345001, 1000000, None, None]


def test_is_blank(spark):
    df = one_col(spark, [None, "", " \n", "x"])
    assert col_values(df, text.is_blank("x")) == [True, True, True, False]
    assert col_values(df, F.length(text.strip("x"))) == [None, 0, 0, 1]


def test_marks_go_as_in_full_decomposition(spark):
    """Every code point with a canonical decomposition, and texts that mix scripts."""
    each = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000 and unicodedata.normalize("NFD", chr(c)) != chr(c)]
    values = ["".join(each[i : i + 50]) for i in range(0, len(each), 50)] + ["한국 São 가각 \U0001f600 x", "", None]
    expected = [v and "".join(c for c in unicodedata.normalize("NFD", v) if unicodedata.category(c) != "Mn") for v in values]
    assert col_values(one_col(spark, values), text.strip_marks("x")) == expected
