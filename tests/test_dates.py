import datetime as dt

from postflow.functions import dates
from tests.conftest import one_col

UTC_0800 = dt.datetime(2026, 3, 3, 8, 0)


def values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_parse_timestamp_shapes(spark):
    df = one_col(spark, [
        "Tue, 03 Mar 2026 08:00:00 GMT", "2026-03-03T08:00:00+0000", "1772524800", "1772524800000",
        "3 Mar 2026 09:00:00 +0100", " 2026-03-03 08:00:00 ", "2026-03-03T08:00:00.000Z", "2026-03-03T10:00:00+02:00",
    ])
    assert values(df, dates.parse_timestamp("x")) == [UTC_0800] * 8


def test_parse_timestamp_date_only_and_day_month_year(spark):
    df = one_col(spark, ["2026-03-03", "03/03/2026"])
    assert values(df, dates.parse_timestamp("x")) == [dt.datetime(2026, 3, 3)] * 2


def test_parse_timestamp_rejects(spark):
    df = one_col(spark, ["ontem", "31/02/2026", "1772524800.0", " ", None, "2026-02-30", "2026-99-99x",
                         "Tue, 03 Foo 2026 08:00:00 GMT"])
    assert values(df, dates.parse_timestamp("x")) == [None] * 8


def test_date_shape_ok(spark):
    ok = ["2026-99-99x", "Tue, 3 Mar 2026", "31/12/2025", "1772524800000", "1772524800", "٢٠٢٦-٠٣-٠٣"]
    bad = ["1772524800.0", "17725248000000", "3/1/2026", " ", None, "", "ontem"]
    df = one_col(spark, ok + bad)
    assert values(df, dates.date_shape_ok("x")) == [True] * len(ok) + [False] * len(bad)


def test_format_epoch_floors_fraction(spark):
    df = one_col(spark, [1772524800.9, None], "double")
    assert values(df, dates.format_epoch("x")) == ["2026-03-03 08:00:00", None]
