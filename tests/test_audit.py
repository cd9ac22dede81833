"""Snapshot differences."""

from __future__ import annotations

from ledgerline.operators.audit import snapshot_changes


def test_snapshot_changes(spark):
    before = spark.createDataFrame([("a", 1, "x"), ("b", 2, None), ("c", 3, "z"), ("d", None, None)],
                                   "k string, v int, w string")
    after = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y"), ("d", None, None), ("e", 5, "e")],
                                  "k string, v int, w string")
    got = sorted((r.k, r.change, tuple(r.changed_columns))
                 for r in snapshot_changes(before, after, ["k"]).collect())
    assert got == [("b", "changed", ("w",)), ("c", "removed", ()), ("e", "added", ())]
