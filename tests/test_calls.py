"""Telephony decoding, dedup and reports against a brute-force Python reading."""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq
import pytest

from ledgerline import schemas
from ledgerline.operators import calls as C
from ledgerline.plans import call_reports

DIGITS = re.compile(r"^[0-9]+$")


def _text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def _decode(body):
    if body is None:
        return "no_body", None
    try:
        calls = json.loads(body)
    except ValueError:
        return "bad_json", None
    if not isinstance(calls, list) or not all(isinstance(c, dict) for c in calls):
        return "bad_json", None
    for c in calls:
        start = c.get("start")
        ok = (isinstance(start, int) and not isinstance(start, bool)) or (
            isinstance(start, str) and DIGITS.match(start))
        if not ok:
            return "bad_start", calls
    return None, calls


def _brute_calls(folder):
    rows = pq.read_table(f"{folder}/call_batches.parquet").to_pylist()
    kept = {}
    for row in sorted(rows, key=lambda r: r["batch_id"]):
        reason, calls = _decode(row["body"])
        if reason:
            continue
        for c in calls:
            if c.get("entry_id") is None or c["entry_id"] in kept:
                continue
            kept[c["entry_id"]] = tuple(
                [int(c["start"])] + [_text(c.get(f)) for f in schemas.CALL_FIELDS[1:]])
    return kept


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_calls_table_matches_brute_force(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    expected = sorted(_brute_calls(folder).values(), key=repr)
    got = sorted((tuple(r) for r in call_reports._calls(spark, folder).collect()), key=repr)
    assert got == expected


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_rejected_reasons_match_brute_force(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    rows = pq.read_table(f"{folder}/call_batches.parquet").to_pylist()
    expected = sorted((r["batch_id"], _decode(r["body"])[0]) for r in rows if _decode(r["body"])[0])
    got = sorted((r.batch_id, r.reason) for r in call_reports.rejected_call_batches(spark, folder).collect())
    assert got == expected


def test_hand_built_batches(spark):
    # Made-up telephony bodies for the test.
    bodies = [
        (1, 10, 20, '[{"start":15,"records":["a","b"],"extra":1,"entry_id":"e1"},{"start":"16","entry_id":"e2"}]'),
        (2, 20, 30, '[]'),
        (3, 30, 40, '[{"start":"n/a","entry_id":"e3"}]'),
        (4, 30, 40, '[{"start":35,"entry_id":"e3"},{"start":16,"entry_id":"e2"}]'),
        (5, 40, 50, '[{"start":45,"entry_id":"e4"}'),
        (6, 50, 60, None),
        (7, 60, 70, '{"start":65,"entry_id":"e5"}'),
        (8, 70, 90, '[{"start":95,"entry_id":"e6"}]'),
    ]
    df = spark.createDataFrame([(b, lo, hi, None, body) for b, lo, hi, body in bodies],
                               "batch_id bigint, date_from bigint, date_to bigint, "
                               "fetched_at timestamp, body string")
    calls = {r.entry_id: r for r in C.calls_table(df).collect()}
    assert sorted(calls) == ["e1", "e2", "e3", "e6"]
    assert calls["e1"].records == '["a","b"]' and calls["e1"].location is None
    assert calls["e2"].start == 16
    rejected = {r.batch_id: (r.reason, r.calls, r.retried) for r in C.rejected_batches(df).collect()}
    assert rejected == {3: ("bad_start", 1, True), 5: ("bad_json", None, False),
                        6: ("no_body", None, False), 7: ("bad_json", None, False)}
    late = [(r.batch_id, r.entry_id, r.side, r.seconds_outside) for r in C.late_calls(df).collect()]
    assert sorted(late) == [(4, "e2", "before", 14), (8, "e6", "after", 5)]
    gaps = [(r.gap_from, r.gap_to, r.seconds) for r in C.coverage_gaps(df).collect()]
    assert gaps == [(41, 69, 29)]


def test_coverage_gaps_match_brute_force(spark, sf001):
    rows = pq.read_table(f"{sf001}/call_batches.parquet").to_pylist()
    ranges = sorted((r["date_from"], r["date_to"]) for r in rows if _decode(r["body"])[0] is None)
    gaps, reach = [], ranges[0][1]
    for lo, hi in ranges[1:]:
        if lo > reach + 1:
            gaps.append((reach + 1, lo - 1))
        reach = max(reach, hi)
    got = sorted((r.gap_from, r.gap_to) for r in call_reports.calls_coverage_gaps(spark, sf001).collect())
    assert got == gaps


def _brute_events(folder):
    return list(_brute_calls(folder).values())


def test_missed_callbacks_brute_force(spark, sf001):
    names = schemas.CALL_FIELDS
    calls = [dict(zip(names, c)) for c in _brute_events(sf001)]

    def digits(p):
        d = re.sub(r"[^0-9]", "", p or "")
        if len(d) == 11 and d.startswith("8"):
            d = "7" + d[1:]
        return d or None

    def answered(c):
        return bool(c["answer"] and DIGITS.match(c["answer"]) and c["answer"] != "0")

    by_phone = {}
    for c in calls:
        if c["call_type"] == "2" and digits(c["to_number"]):
            by_phone.setdefault(digits(c["to_number"]), []).append(c)
        if c["call_type"] == "1" and answered(c) and digits(c["from_number"]):
            by_phone.setdefault(digits(c["from_number"]), []).append(c)
    expected = {}
    for c in calls:
        if c["call_type"] != "1" or answered(c) or not digits(c["from_number"]):
            continue
        options = [(o["start"], o["entry_id"]) for o in by_phone.get(digits(c["from_number"]), [])
                   if c["start"] < o["start"] <= c["start"] + 86400]
        best = min(options) if options else (None, None)
        expected[c["entry_id"]] = (best[1], None if best[0] is None else best[0] - c["start"])
    got = {r.entry_id: (r.callback_entry_id, r.seconds_to_callback)
           for r in call_reports.missed_call_callbacks(spark, sf001).collect()}
    assert got == expected


def test_coverage_gaps_random_ranges(spark):
    import random

    rng = random.Random(7)
    ranges = []
    for _ in range(400):
        lo = rng.randrange(0, 100_000)
        width = rng.choice([0, 5, 50, 500, 20_000])
        ranges.append((lo, lo + width))
    df = spark.createDataFrame(ranges, "date_from bigint, date_to bigint").repartition(6)
    got = sorted((r.gap_from, r.gap_to) for r in C.coverage_gaps_of(df).collect())
    ordered = sorted(ranges)
    expected, reach = [], ordered[0][1]
    for lo, hi in ordered[1:]:
        if lo > reach + 1:
            expected.append((reach + 1, lo - 1))
        reach = max(reach, hi)
    assert got == expected
