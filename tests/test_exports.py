"""Exports: each replaces the one before, and a stopped one leaves it in place."""

import pytest

from postflow.jobs import archive
from postflow.sources.snapshots import Exports


def test_the_newest_complete_export_counts(spark, tmp_path):
    exports = Exports(spark, str(tmp_path))
    assert exports.newest() is None
    for n in (3, 5):
        path = exports.replace(lambda new, n=n: spark.range(n).write.csv(new))
        assert exports.newest() == path and spark.read.csv(path).count() == n

    def stopped(new):
        spark.range(1).write.csv(new)
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        exports.replace(stopped)
    assert exports.newest() == path
