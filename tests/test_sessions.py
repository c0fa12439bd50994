"""Catching up session by session, on made-up landed pages and on the small tables."""

import datetime as dt

from postflow.jobs import sessions
from tests.test_state import bluesky, facebook, land

Q = [dt.date(2024, m, 1) for m in (1, 4, 7, 10)]


def reddit(batch, seq, post, created):
    return (batch, seq, "hot", post, "t", None, None, float(created), "u", 1, 0, "s")


def report(df, source):
    return [tuple(r)[1:] for r in sorted(df.where(df.source == source).collect(), key=lambda r: r.session)]


def test_sessions_add_replace_or_keep(spark, land, tmp_path):
    pages = [bluesky(2024010106, a="1", b="1"), bluesky(2024033118, b="2"), bluesky(2024050100, b="3", c="1"), bluesky(2024120100, A="1"),
             facebook(2024020100, {"data": [{"id": "1"}, {"id": "2"}]}), facebook(2024080100, {"data": [{"id": "2"}, {"id": "3"}, {"id": " "}]}),
             facebook(2024100100, {"data": [{"id": "1"}]}), facebook(2024050100, {"error": {"message": "x", "code": 1}})]
    # Post y comes too late: the first session has seen a later one.
    listing = [reddit(2024010100, 1, "x", 50), reddit(2024010200, 1, "x", 50), reddit(2024040100, 1, "y", 50), reddit(2024040100, 2, "z", 60),
               reddit(2024100100, 1, "w", 55), reddit(2024100100, 2, "v", 61)]
    tables = land(pages, listing)
    expected = {
        "bluesky": [(Q[0], 2, 2, 2), (Q[1], 2, 1, 3), (Q[2], 0, 0, 3), (Q[3], 1, 1, 4)],
        "facebook": [(Q[0], 2, 2, 2), (Q[1], 0, 0, 2), (Q[2], 2, 1, 2), (Q[3], 1, 1, 1)],
        "reddit": [(Q[0], 1, 1, 1), (Q[1], 1, 1, 2), (Q[2], 0, 0, 2), (Q[3], 1, 1, 3)],
        "threads": [(q, 0, 0, 0) for q in Q],
    }
    whole = sessions.resume_ingests(spark, tables)
    assert {s: report(whole, s) for s in expected} == expected

    state = f"{tmp_path}/state"
    part = sessions.resume_ingests(spark, tables, state, until=dt.date(2024, 8, 1))
    assert report(part, "bluesky") == expected["bluesky"][:2]
    for _ in range(2):  # goes on, then repeats the latest session
        again = sessions.resume_ingests(spark, tables, state)
        assert {s: report(again, s) for s in expected} == expected
    later = sessions.resume_ingests(spark, land([bluesky(2025010100, d="1", a="9")]), state)
    assert report(later, "bluesky") == [*expected["bluesky"], (dt.date(2025, 1, 1), 2, 1, 5)]


def test_nothing_landed(spark, land):
    assert sessions.resume_ingests(spark, land()).collect() == []


def test_stops_do_not_matter_on_landed_tables(spark, small, tmp_path):
    whole = sorted(map(tuple, sessions.resume_ingests(spark, small).collect()))
    state = str(tmp_path)
    sessions.resume_ingests(spark, small, state, until=dt.date(2024, 7, 2))
    assert sorted(map(tuple, sessions.resume_ingests(spark, small, state).collect())) == whole
    assert {r[0] for r in whole if r[2]} == {*sessions.COLLECTED, *sessions.REFRESHED}
