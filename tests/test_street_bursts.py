"""Bursts of street mentions, put together from pieces and from a restarted stream."""

import datetime as dt
import os
import random

import pytest

from postflow.operators import bursts

START = dt.datetime(2025, 1, 1)


def in_order(posts, gap_hours):
    """Bursts of ``(street, area, created, source)``, found by going through the posts in order."""
    out = []
    for street, area, created, source in sorted(posts, key=lambda p: (p[0], str(p[1]), p[2])):
        last = out[-1] if out else None
        if last and last[:2] == [street, area] and created - last[3] <= dt.timedelta(hours=gap_hours):
            last[3], last[4] = created, last[4] + 1
            last[5].add(source)
        else:
            out.append([street, area, created, created, 1, {source}])
    return sorted(((*b[:5], len(b[5] - {None})) for b in out), key=str)


@pytest.mark.parametrize("gap_hours", [0, 1, 5])
def test_pieces_in_any_grouping_make_the_same_bursts(spark, gap_hours):
    rng = random.Random(gap_hours)
    posts = [(rng.choice("RS"), rng.choice(["A", None]), START + dt.timedelta(hours=rng.randrange(400)), rng.choice(["x", "y", None]))
             for _ in range(200)]
    parts = None
    for group in (posts[:20], posts[20:150], posts[150:]):
        rows = spark.createDataFrame([(s, a, t, t, 1, [source]) for s, a, t, source in group], bursts.PIECES)
        part = bursts.pieces(rows, gap_hours)
        parts = part if parts is None else parts.unionByName(part)
    assert sorted(map(tuple, bursts.joined(parts, gap_hours).collect()), key=str) == in_order(posts, gap_hours)
