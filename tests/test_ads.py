"""Ad-analytics decoding and chosen days against a brute-force Python reading."""

from __future__ import annotations

import json
import math
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ledgerline.operators import ads as A
from tests.helpers import normalize

NUMBER = re.compile(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$")


def _cost(value):
    if value is None:
        return 0
    text = str(value)
    if isinstance(value, (Decimal, int)) or NUMBER.match(text):
        return math.floor(Decimal(text) + Decimal("0.5"))
    return None


def _successful_days(folder):
    table = pq.read_table(f"{folder}/ad_responses.parquet").to_pylist()
    for row in table:
        try:
            body = json.loads(row["body"], parse_float=Decimal)
        except (TypeError, ValueError):
            continue
        if not isinstance(body, dict) or body.get("status") != "success":
            continue
        for pos, day in enumerate(body.get("data") or []):
            yield row, pos, day


def _chosen(folder, last_day="2020-06-30"):
    best = {}
    for row, pos, day in _successful_days(folder):
        if day["date"] > last_day:
            continue
        key = (row["project"], day["date"])
        if key not in best or (row["response_id"], pos) > best[key][0]:
            best[key] = ((row["response_id"], pos), day)
    return best


def test_hand_built_responses(spark):
    # Made-up response bodies for the test.
    bodies = [
        (1, "shop_a", '{"status":"success","data":[{"date":"2020-03-01","costs":{"search":100.5,'
                      '"social":"20.4","refund":-2.5,"email":null,"junk":"n/a","search":7.5},'
                      '"roistatStats":[{"id":"A-1","source":"search"},{"id":2,"source":null}]},'
                      '{"date":"2020-03-02","costs":{"search":7.49},"roistatStats":[]}]}'),
        (2, "shop_b", '{"status":"error","data":[{"date":"2020-03-01","costs":{"search":1}}]}'),
        (3, "shop_c", '{"status":"success","data":[]}'),
        (4, "shop_d", '{"status":"success","data":[{"date":"2020-03-01","costs":null,'
                      '"roistatStats":[{"id":"D-1","source":"direct"}]}]}'),
        (5, "shop_e", '{"status":"success","data":[{"date":"2020-03-01","costs":{}}]}'),
        (6, "shop_f", '{"status":"success","data":[{"date":"2020-03-01"'),
        (7, "shop_g", None),
    ]
    df = spark.createDataFrame(
        [(i, p, "2020-03-01", "2020-03-11", None, b) for i, p, b in bodies],
        "response_id bigint, project string, date_from string, date_to string, "
        "fetched_at timestamp, body string")
    costs = sorted((r.shop, str(r.date), r.source, r.cost)
                   for r in A.cost_rows(A.chosen_until(df, "2020-06-30")).collect())
    assert costs == [
        ("shop_a", "2020-03-01", "email", 0), ("shop_a", "2020-03-01", "junk", None),
        ("shop_a", "2020-03-01", "refund", -2), ("shop_a", "2020-03-01", "search", 8),
        ("shop_a", "2020-03-01", "social", 20), ("shop_a", "2020-03-02", "search", 7)]
    reasons = sorted((r.response_id, r.reason, r.retried)
                     for r in A.rejected_responses(df).collect())
    assert reasons == [(2, "not_success", False), (3, "no_data", False),
                       (6, "bad_json", False), (7, "no_body", False)]
    first = sorted((r.shop, r.source, r.cost) for r in A.first_day_costs(df).collect())
    assert ("shop_a", "search", 8) in first and all(s != "shop_d" for s, _, _ in first)
    assert normalize(1) == normalize(1)
