"""Column helpers: rounding, phone and name keys, calendar arithmetic, JSON checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.functions.calendar import period_bounds, utc_date, whole_days_between
from ledgerline.functions.json_text import is_json_array, is_json_object, iso_date, last_value_map
from ledgerline.functions.money import ad_cost, round_half_away
from ledgerline.plans.order_sales_sync import shift_months


def test_ad_cost_rounding(spark):
    df = spark.createDataFrame([("2.5",), ("-2.5",), ("7.49",), ("100.5",), (None,), ("n/a",),
                                ("0.49999999999999994",), ("-0.5",), ("1e2",)], "a string")
    got = [r.c for r in df.select(ad_cost(F.col("a")).alias("c")).collect()]
    assert got == [3, -2, 7, 101, 0, None, 0, 0, 100]


def test_decimal_rounding_half_away(spark):
    df = spark.createDataFrame([("300.50",), ("-300.50",), ("0.49",)], "a string")
    got = [r.c for r in df.select(round_half_away(F.col("a").cast("decimal(18,2)")).alias("c")).collect()]
    assert got == [301, -301, 0]


def test_calendar(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 1, 1, 23, 0), dt.datetime(2020, 1, 2, 1, 0))],
                               "a timestamp, b timestamp")
    row = df.select(whole_days_between(F.col("a"), F.col("b")).alias("d"),
                    utc_date(F.col("a")).alias("day")).first()
    assert row.d == 0 and row.day == dt.date(2020, 1, 1)
    assert period_bounds("2019-11-29", "month") == (1572566400, 1575158399)
    utc = dt.timezone.utc
    assert shift_months(dt.datetime(2020, 3, 31, 5, tzinfo=utc), -1) == dt.datetime(2020, 2, 29, 5, tzinfo=utc)


def test_json_checks(spark):
    texts = ['{"a":1}', '[1]', '[{"a":1}', 'null', None, '{"a":1,"a":2}']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(is_json_object(F.col("t")).alias("o"), is_json_array(F.col("t")).alias("a")).collect()
    assert [(r.o, r.a) for r in rows] == [(True, False), (False, True), (False, False),
                                          (False, False), (False, False), (True, False)]
    m = df.where(F.col("t") == '{"a":1,"a":2}').select(
        last_value_map(F.from_json("t", "map<string,string>")).alias("m")).first().m
    assert m == {"a": "2"}
    dates = spark.createDataFrame([("2020-02-29",), ("2020-02-30",), ("2020-2-1",)], "d string")
    assert [r.x for r in dates.select(iso_date(F.col("d")).alias("x")).collect()] == [
        dt.date(2020, 2, 29), None, None]
