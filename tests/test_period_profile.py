"""Feed profiles of months, quarters and years from stored daily summaries."""

from collections import defaultdict

from pyspark.sql import functions as F

from postflow.functions.dates import parse_timestamp
from postflow.functions.text import strip
from postflow.jobs import archive
from postflow.session import read_table


def test_periods_stay_within_the_stated_error(spark, medium):
    size = F.length(strip("text"))
    rows = read_table(spark, medium, "post_archive").select(
        "feed", F.to_date(parse_timestamp("created_at")).alias("day"), "platform_id", size.alias("size"), "source").collect()
    groups = defaultdict(list)
    for r in rows:
        if r.day:
            for period, month in (("month", r.day.month), ("quarter", (r.day.month - 1) // 3 * 3 + 1), ("year", 1)):
                groups[r.feed, period, r.day.replace(month=month, day=1)].append(r)
    found = archive.feed_profile_by_period(spark, medium).collect()
    assert {(r.feed, r.period, r.start) for r in found} == set(groups) and len(found) == len(groups)
    for r in found:
        held = groups[r.feed, r.period, r.start]
        sizes = sorted(x.size for x in held if x.size)
        ids = len({x.platform_id for x in held if x.platform_id})
        assert (r.posts, r.valid_rows) == (len(held), sum(bool(x.size and x.source) for x in held))
        assert abs(r.ids - ids) <= max(2, 0.1 * ids)
        for q, value in ((0.5, r.text_p50), (0.9, r.text_p90)):
            if not sizes:
                assert value is None
                continue
            ranks = [i for i, s in enumerate(sizes, 1) if s == value]
            assert ranks and min(abs(i - q * len(sizes)) for i in ranks) <= 0.03 * len(sizes) + 1
