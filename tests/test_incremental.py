"""Marks, next ranges, restatement, upsert and incremental rollups."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.calendar import epoch
from ledgerline.operators import ads as A
from ledgerline.operators import sales as S
from ledgerline.operators.backlog import backlog_ranges
from ledgerline.plans import order_sales_sync as sync
from ledgerline.sources.month_table import MonthTable
from ledgerline.sources.tables import read_crm, read_table
from tests.helpers import assert_same_rows, rows_of

AS_OF = "2020-03-10 12:00:00"


def _ts(text):
    return None if text is None else dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


@pytest.mark.parametrize("last,lag,action,start,end", [
    (None, 1164, "load", "2017-01-01 00:00:01", "2017-01-31 00:00:01"),
    ("2020-02-08 11:59:59", 31, "load", "2020-02-08 12:00:00", "2020-03-09 12:00:00"),
    ("2020-02-08 12:00:00", 30, "load", "2020-02-08 12:00:01", "2020-03-10 12:00:00"),
    ("2020-03-08 11:59:59", 2, "load", "2020-03-08 12:00:00", "2020-03-10 12:00:00"),
    ("2020-03-08 12:00:00", 1, "restate", "2019-09-10 12:00:00", "2020-03-10 12:00:00"),
    ("2020-03-09 12:00:00", 0, "none", None, None),
])
def test_sales_next_range(spark, last, lag, action, start, end):
    target = spark.createDataFrame([(_ts(last),)] if last else [], "created_at timestamp")
    row = sync.sales_next_range(target, AS_OF).first()
    assert (row.lag_days, row.action, row.from_ts, row.to_ts) == (lag, action, _ts(start), _ts(end))


def test_restate_cutoff_clamps_to_month_end():
    assert sync.restatement_cutoff("2020-08-31 10:00:00").isoformat() == "2020-02-29T10:00:00+00:00"


def test_stats_next_range(spark):
    marks = spark.createDataFrame(
        [("a", dt.date(2020, 3, 9)), ("b", dt.date(2020, 3, 10)), ("c", dt.date(2020, 3, 7))],
        "shop string, last_date date")
    projects = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "shop string")
    got = {r.shop: (r.range_from, r.range_to) for r in
           A.next_stats_range(marks, projects, "2020-03-09", ("2017-03-01", "2017-03-11"), 11).collect()}
    assert got == {"a": (None, None), "b": (None, None),
                   "c": (dt.date(2020, 3, 8), dt.date(2020, 3, 18)),
                   "d": (dt.date(2017, 3, 1), dt.date(2017, 3, 11))}


def test_backlog_ranges_are_disjoint_and_complete(spark):
    projects = spark.createDataFrame([("a",), ("b",)], "project string")
    df = backlog_ranges(spark, projects, "2018-03-01 12:00:00", calls_start="2018-01-02 00:00:00",
                        calls_step_days=10, sales_start="2017-01-01 00:00:01",
                        sales_step_days=30, stats_start="2017-03-01", stats_days=11)
    rows = df.collect()
    for job, shop in {(r.job, r.shop) for r in rows}:
        series = sorted((r.range_from, r.range_to) for r in rows if (r.job, r.shop) == (job, shop))
        for (a_from, a_to), (b_from, _) in zip(series, series[1:]):
            assert b_from - a_to == dt.timedelta(seconds=1)
        assert series[-1][1] == (dt.datetime(2018, 3, 1, 12) if job != "ad_stats"
                                 else dt.datetime(2018, 2, 28, 23, 59, 59))


@pytest.fixture()
def crm(spark, sf001):
    return read_crm(spark, sf001)


def test_sync_rerun_adds_nothing(spark, crm, workdir):
    targets = sync.SalesTargets.at(spark, workdir)
    first = rows_of(sync.sync_order_sales(crm, targets, "2020-07-01 12:00:00"))
    again = rows_of(sync.sync_order_sales(crm, targets, "2020-07-01 12:00:00"))
    assert_same_rows(first, again)
    assert len(first) == len({r[0] for r in first})


def test_legacy_sync_restates_recent_orders_and_reruns_quietly(spark, crm, workdir):
    table = MonthTable(spark, f"{workdir}/legacy", schemas.ORDER_SALES_LEGACY, "created_at")
    newest = set(sync.sync_order_sales_legacy(crm, table, "2020-06-30 12:00:00").collect())
    # A day and a half after the newest row, the last six months are computed anew.
    as_of = str(max(r.created_at for r in newest) + dt.timedelta(hours=36))
    changed = replace(crm, crm_orders=crm.crm_orders.withColumn("order_sum", F.lit(None).cast("decimal(18,2)")))
    restated = set(sync.sync_order_sales_legacy(changed, table, as_of).collect())
    cutoff = sync.restatement_cutoff(as_of).replace(tzinfo=None)
    late = [r for r in restated if r.created_at > cutoff]
    assert late and all(r.order_sum is None for r in late)
    assert restated - set(late) == {r for r in newest if r.created_at <= cutoff}
    assert set(sync.sync_order_sales_legacy(crm, table, max(r.created_at for r in late).isoformat(" ")).collect()) == restated


def test_sync_in_steps_keeps_every_order(spark, crm, workdir):
    targets = sync.SalesTargets.at(spark, workdir)
    sync.sync_order_sales(crm, targets, "2019-06-01 00:00:00")
    stepped = sync.sync_order_sales(crm, targets, "2020-07-01 12:00:00")
    at_once = S.order_sales(crm, sync.first_load_start(), "2020-07-01 12:00:00", sort=False)
    # Numbers shared by two orders on both sides of a step are grouped per step.
    shared = at_once.join(stepped, "order_number", "left_anti").count()
    assert shared == 0
    assert stepped.select("order_number").distinct().count() == at_once.count()


def _prior(spark, crm, workdir):
    targets = sync.SalesTargets.at(spark, workdir)
    facts = S.order_sales(crm, sync.first_load_start(), "2020-03-01 12:00:00", sort=False)
    targets.sales.overwrite(
        facts.where(~F.col("order_number").endswith("3")).withColumn(
            "order_sum", F.when(F.col("order_number").endswith("7"), F.col("order_sum") + 1)
            .otherwise(F.col("order_sum")).cast("decimal(18,2)")))
    return targets


def test_restatement_replaces_only_after_cutoff(spark, crm, workdir):
    targets = _prior(spark, crm, workdir)
    cutoff = "2020-01-01 12:00:00"
    before = rows_of(targets.sales.read().where(F.col("created_at") <= F.lit(cutoff).cast("timestamp")))
    restated = sync.restate_sales(crm, targets, "2020-07-01 12:00:00")
    kept = rows_of(restated.where(F.col("created_at") <= F.lit(cutoff).cast("timestamp")))
    assert_same_rows(kept, before)
    fresh = S.order_sales(crm, epoch(cutoff) + 1, "2020-07-01 12:00:00", sort=False)
    after = restated.where(F.col("created_at") > F.lit(cutoff).cast("timestamp"))
    assert_same_rows(rows_of(after), rows_of(fresh))
    # Rollups were refreshed from the restated table.
    day = targets.by_day.read().agg(F.sum("order_count")).first()[0]
    assert day == restated.count()


def test_incremental_rollups_equal_full_recompute(spark, crm, workdir):
    targets = _prior(spark, crm, workdir)
    sync.refresh_rollups(targets)
    sync.restate_sales(crm, targets, "2020-07-01 12:00:00", refresh=False)
    incremental = rows_of(sync.incremental_rollups(targets, sync.restatement_cutoff("2020-07-01 12:00:00")))
    full = rows_of(sync.refresh_rollups(targets))
    assert_same_rows(incremental, full)


def test_upsert_is_idempotent(spark, crm, workdir):
    targets = _prior(spark, crm, workdir)
    prior_numbers = {r.order_number for r in targets.sales.read().collect()}
    updates = S.order_sales(crm, "2020-01-01 00:00:00", "2020-07-01 12:00:00", sort=False)
    once = rows_of(sync.upsert_order_sales(targets, updates))
    twice = rows_of(sync.upsert_order_sales(targets, updates))
    assert_same_rows(once, twice)
    numbers = [r[0] for r in once]
    assert len(numbers) == len(set(numbers))
    update_numbers = {r.order_number for r in updates.collect()}
    assert set(numbers) == prior_numbers | update_numbers


def test_order_changes_of_any_age_replace_touched_numbers_only(spark, sf0001, workdir):
    crm, since, as_of = read_crm(spark, sf0001), "2020-06-01 00:00:00", "2020-07-01 12:00:00"
    changes = read_table(spark, sf0001, "order_changes")
    targets = sync.SalesTargets.at(spark, workdir)
    # Every stored sum is made one too high, to tell rows computed anew from those left alone.
    prior = S.order_sales(crm, sync.first_load_start(), since, sort=False).withColumn(
        "order_sum", (F.col("order_sum") + 1).cast("decimal(18,2)"))
    targets.sales.overwrite(prior)
    before = {r.order_number: r for r in targets.sales.read().collect()}

    low, high = _ts(since), _ts(as_of)
    orders = crm.crm_orders.select("id", "order_number", "created_at").collect()
    edited = {r.order_id for r in changes.collect() if low < r.changed_at <= high}
    touched = {o.order_number for o in orders if o.id in edited or (o.created_at and low < o.created_at <= high)}
    want = {r.order_number: r for r in S.order_sales(crm, sync.first_load_start(), as_of, sort=False).collect()
            if r.order_number in touched}
    old = [n for n in want if want[n].created_at < _ts("2020-01-01 00:00:00")]
    assert old and len(touched) < len(before)
    want |= {number: row for number, row in before.items() if number not in touched}

    for _ in range(2):
        found = sync.apply_order_changes(crm, changes, targets, since, as_of).collect()
        assert len(found) == len(want) and {r.order_number: r for r in found} == want
    assert targets.by_year.read().agg(F.sum("order_count")).first()[0] == len(want)


def test_delete_after_keeps_rows_at_cutoff(spark, workdir):
    targets = sync.SalesTargets.at(spark, workdir)
    rows = [("a", _ts("2020-01-01 12:00:00")), ("b", _ts("2020-01-01 12:00:01")), ("c", None)]
    df = spark.createDataFrame(rows, "order_number string, created_at timestamp")
    for f in schemas.ORDER_SALES.fields[2:]:
        df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    targets.sales.overwrite(df)
    left = sorted(r.order_number for r in sync.delete_after(targets, "2020-01-01 12:00:00").collect())
    assert left == ["a", "c"]


def test_sync_restates_when_one_day_behind(spark, crm, workdir):
    targets = sync.SalesTargets.at(spark, workdir)
    loaded = S.order_sales(crm, sync.first_load_start(), "2020-05-31 00:00:00", sort=False)
    targets.sales.overwrite(loaded)
    decision = sync.sales_next_range(targets.sales.read(), "2020-06-01 12:00:00").first()
    assert decision.action == "restate"
    result = sync.sync_order_sales(crm, targets, "2020-06-01 12:00:00")
    cutoff = epoch("2019-12-01 12:00:00")
    # Rows at or before the cutoff stay exactly as loaded (an order number
    # shared across the cutoff keeps its merged row there).
    prior = loaded.where(F.col("created_at") <= F.timestamp_seconds(F.lit(cutoff)))
    fresh = S.order_sales(crm, cutoff + 1, "2020-06-01 12:00:00", sort=False)
    assert_same_rows(rows_of(result), rows_of(prior.unionByName(fresh)))
    day_total = targets.by_day.read().agg(F.sum("order_count")).first()[0]
    assert day_total == result.count()
