"""The report of landed fields."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from ledgerline.functions.tasks import count_json_fields
from ledgerline.operators.landed_fields import landed_fields
from ledgerline.plans import call_reports, landed_reports


def _landed(spark, *bodies):
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "n bigint, body string")
    return rows.select("body", F.timestamp_seconds("n").alias("fetched_at"))


def test_fields_of_made_up_bodies(spark):
    landed = _landed(spark, '[{"a": 1, "A": "x"}, {"a": null}]', '[{"a": 2.5, "a": true}]', '{"a": [[1], []]}', "7",
                     None, "", "[1", "NaN", "9" * 5000, r'{"\ud800": 1}', "[" * 100_000)
    found = {(r.path, r.type): (r.occurrences, r.bodies, r.first_at.second, r.last_at.second)
             for r in landed_fields(landed, "test").collect()}
    assert found == {
        ("$", "array"): (2, 2, 0, 1), ("$[]", "object"): (3, 2, 0, 1), ("$[].a", "number"): (1, 1, 0, 0),
        ("$[].A", "string"): (1, 1, 0, 0), ("$[].a", "null"): (1, 1, 0, 0), ("$[].a", "boolean"): (1, 1, 1, 1),
        ("$", "object"): (2, 2, 2, 9), ("$.a", "array"): (1, 1, 2, 2), ("$.a[]", "array"): (2, 1, 2, 2),
        ("$.a[][]", "number"): (1, 1, 2, 2), ("$", "number"): (2, 2, 3, 8), ("$.?", "number"): (1, 1, 9, 9)}
    assert landed_fields(landed.limit(0), "test").count() == 0


def test_fields_agree_with_the_decoded_calls(spark, sf001):
    found = {(r.source, r.path, r.type): r.occurrences for r in landed_reports.landed_field_report(spark, sf001).collect()}
    batches = call_reports._batches(spark, sf001)
    named = batches.select(F.explode(F.from_json("body", "array<struct<entry_id: string>>")).alias("c")).where(
        F.json_array_length("body").isNotNull() & F.col("c.entry_id").isNotNull())
    assert found["calls", "$[].entry_id", "string"] == named.count()
    assert ("ad_stats", "$.data[].costs", "object") in found


def test_bodies_become_texts_one_at_a_time():
    bodies = pa.array(['"' + "é" * 1_000_000 + '"'] * 40)
    batch = pa.RecordBatch.from_arrays([bodies, pa.array(range(40))], names=["body", "seen_at"])
    tracemalloc.start()
    try:
        found = [row for counted in count_json_fields([batch]) for row in counted.to_pylist()]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == [{"path": "$", "type": "string", "occurrences": 40, "bodies": 40, "first_at": 0, "last_at": 39}]
    assert peak < 20_000_000
