"""Versions of order headers and the time spent in a status."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.calendar import ts_lit
from ledgerline.operators import order_history as H
from ledgerline.operators.quantiles import median_and_p90
from ledgerline.plans import history_reports
from ledgerline.sources.tables import read_table
from tests.helpers import assert_same_rows, rows_of

HEADER = ["order_id", *H.EDITABLE]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_versions_give_the_headers_of_any_moment(spark, request, folder):
    folder = request.getfixturevalue(folder)
    orders, changes = (read_table(spark, folder, name) for name in ("crm_orders", "order_changes"))
    history = history_reports.order_history(spark, folder).persist()
    edit = changes.where("changed_at < '2019-06-01'").agg(F.max("changed_at").cast("string")).first()[0]
    for moment in ("2018-07-01 00:00:00", edit, "2020-01-01 00:00:00", "2031-01-01 00:00:00"):
        at = ts_lit(moment)
        held = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        assert_same_rows(rows_of(held, HEADER), rows_of(
            H.orders_as_of(orders, changes, moment).withColumnRenamed("id", "order_id"), HEADER))
    by_order = defaultdict(list)
    for row in history.collect():
        by_order[row.order_id].append(row)
    assert max(map(len, by_order.values())) > 2
    for versions in by_order.values():
        versions.sort(key=lambda r: r.version)
        assert [r.version for r in versions] == list(range(1, len(versions) + 1))
        assert versions[-1].valid_to is None
        for one, following in zip(versions, versions[1:]):
            assert one.valid_to == following.valid_from > one.valid_from and one[4:] != following[4:]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_fulfilment_times_by_hand(spark, request, folder):
    folder = request.getfixturevalue(folder)
    shops = {r.id: r.title_eng for r in read_table(spark, folder, "shops").collect()}
    statuses = {r.id: r.slug for r in read_table(spark, folder, "order_statuses").collect()}
    shop_of = {r.id: shops.get(r.shop_id) for r in read_table(spark, folder, "crm_orders").collect()}
    stays = []
    for r in history_reports.order_history(spark, folder).orderBy("order_id", "version").collect():
        if stays and stays[-1][:2] == [r.order_id, r.status_id]:
            stays[-1][3] = r.valid_to
        else:
            stays.append([r.order_id, r.status_id, r.valid_from, r.valid_to])
    groups = defaultdict(list)
    for order, status, start, end in stays:
        seconds = None if end is None else (end - start).total_seconds()
        groups[shop_of[order], start.date().replace(day=1), statuses.get(status)].append(seconds)
    expected = {}
    for place, lengths in groups.items():
        ended = sorted(s for s in lengths if s is not None)
        expected[place] = (len(lengths), len(lengths) - len(ended), statistics.median(ended) if ended else None,
                           ended[math.ceil(0.9 * len(ended)) - 1] if ended else None)
    found = history_reports.fulfilment_times(spark, folder).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == expected and len(found) == len(expected)


def test_quantiles_of_ties_and_small_groups(spark):
    groups = {"one": [7], "two": [3, 8], "tied": [5] * 9 + [90], "none": [None], None: list(range(-50, 51))}
    rows = spark.createDataFrame([((g,), v) for g, values in groups.items() for v in values],
                                 "place struct<name: string>, seconds bigint")
    found = {r.place.name: (r.median, r.p90) for r in median_and_p90(rows, "place", "seconds", 10).collect()}
    assert found == {"one": (7, 7), "two": (5.5, 8), "tied": (5, 5), None: (0, 40)}
