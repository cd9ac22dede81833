"""Call-centre and revenue reports against pandas versions of their definitions."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pyarrow.parquet as pq

from ledgerline.plans import analytics_reports as AR
from ledgerline.plans import call_reports


def _calls(spark, folder):
    calls = call_reports._calls(spark, folder).toPandas()
    calls["ts"] = pd.to_datetime(calls.start, unit="s")
    calls["day"] = calls.ts.dt.date
    calls["month"] = calls.ts.dt.to_period("M").dt.start_time.dt.date
    calls["answered"] = (calls.answer.str.fullmatch(r"[0-9]+").fillna(False).astype(bool)
                         & (calls.answer != "0"))
    digits = calls.call_duration.str.fullmatch(r"[0-9]+").fillna(False).astype(bool)
    calls["talk"] = calls.call_duration.where(digits).astype(float)
    return calls


def _key(value):
    return None if value is None or (isinstance(value, float) and math.isnan(value)) else value


def test_daily_calls_by_line(spark, sf001):
    calls = _calls(spark, sf001)
    got = {(r.day, r.line_number): (r.calls, r.incoming, r.answered, r.missed, r.talk_seconds)
           for r in call_reports.daily_calls_by_line(spark, sf001).collect()}
    expected = {}
    for (day, line), g in calls.groupby(["day", "line_number"], dropna=False):
        answered = int(g.answered.sum())
        expected[(day, _key(line))] = (len(g), int((g.call_type == "1").sum()), answered,
                                       len(g) - answered, int(g.talk.fillna(0).sum()))
    assert got == expected


def test_answer_rate_and_busiest_lines(spark, sf001):
    calls = _calls(spark, sf001)
    incoming = calls[calls.call_type == "1"]
    expected = {(int(wd) + 1, int(h)): (len(g), int(g.answered.sum())) for (wd, h), g in
                incoming.groupby([incoming.ts.dt.weekday, incoming.ts.dt.hour])}
    got = {(r.weekday, r.hour): (r.calls, r.answered)
           for r in call_reports.answer_rate_by_hour(spark, sf001).collect()}
    assert got == expected
    top = {}
    for month, g in calls.dropna(subset=["line_number"]).groupby("month"):
        counts = g.groupby("line_number").size().reset_index(name="n")
        counts = counts.sort_values(["n", "line_number"], ascending=[False, True]).head(3)
        for rank, row in enumerate(counts.itertuples(), start=1):
            top[(month, rank)] = (row.line_number, row.n)
    got = {(r.month, r.rank): (r.line_number, r.calls)
           for r in call_reports.busiest_lines_top(spark, sf001).collect()}
    assert got == top


def test_operator_workload(spark, sf001):
    calls = _calls(spark, sf001)
    answered = calls[calls.answered & calls.person.notna() & (calls.person != "")]
    expected = {(p, m): (len(g), int(g.talk.fillna(0).sum()))
                for (p, m), g in answered.groupby(["person", "month"])}
    got = {(r.person, r.month): (r.answered, r.talk_seconds)
           for r in call_reports.operator_workload(spark, sf001).collect()}
    assert got == expected


def _exact_quantile(values, q):
    values = sorted(values)
    return values[max(1, math.ceil(q * len(values))) - 1]


def test_order_sum_quantiles_within_tolerance(spark, sf001):
    orders = pq.read_table(f"{sf001}/crm_orders.parquet").to_pandas()
    shops = pq.read_table(f"{sf001}/shops.parquet").to_pandas().rename(columns={"id": "shop_id"})
    orders = orders.dropna(subset=["created_at", "order_sum"]).merge(shops, on="shop_id", how="left")
    orders["month"] = orders.created_at.dt.tz_convert(None).dt.to_period("M").dt.start_time.dt.date
    for r in AR.order_sum_quantiles(spark, sf001).collect():
        sel = orders[(orders.month == r.month) & (orders.title_eng.isna() if r.shop is None
                                                    else orders.title_eng == r.shop)]
        values = sel.order_sum.astype(float).tolist()
        assert r.orders == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _exact_quantile(values, max(q - 0.01, 0)) <= got <= _exact_quantile(values, min(q + 0.01, 1))


def test_attribution_reports(spark, sf001):
    facts = AR._facts(spark, sf001).toPandas()
    attribution = AR._attribution(spark, sf001).toPandas()
    orders = pq.read_table(f"{sf001}/crm_orders.parquet").to_pandas()
    numbers = set(orders.order_number)
    orphans = attribution[~attribution.order_id.isin(numbers)]
    expected = orphans.groupby(["shop", "date", "order_id"], dropna=False).size().to_dict()
    got = {(r.shop, r.date, r.order_id): r.occurrences
           for r in AR.attribution_orphans(spark, sf001).collect()}
    assert got == {(s, d, _key(o)): n for (s, d, o), n in expected.items()}
    shops = set(attribution.shop)
    claimed = set(zip(attribution.shop, attribution.order_id))
    expected_un = {r.order_number for r in facts.itertuples()
                   if r.project_name in shops and (r.project_name, r.order_number) not in claimed}
    got_un = {r.order_number for r in AR.unattributed_orders(spark, sf001).collect()}
    assert got_un == expected_un
    a = attribution.assign(source=attribution.source.str.strip().str.lower()).dropna(subset=["source"])
    m = a.merge(facts.rename(columns={"order_number": "order_id", "project_name": "shop"}),
                on=["order_id", "shop"])
    expected_rate = {}
    for (shop, source), g in m.groupby(["shop", "source"]):
        n = g.order_id.nunique()
        c = g[g.order_status == "cancelled"].order_id.nunique()
        expected_rate[(shop, source)] = (n, c)
    got_rate = {(r.shop, r.source): (r.orders, r.cancelled)
                for r in AR.cancellation_rate_by_source(spark, sf001).collect()}
    assert got_rate == expected_rate


def test_month_over_month_growth(spark, sf001):
    facts = AR._facts(spark, sf001).toPandas()
    facts["month"] = pd.to_datetime(facts.created_at).dt.to_period("M").dt.start_time.dt.date
    revenue = {(_key(s), m): float(g.order_sum.sum())
               for (s, m), g in facts.groupby(["project_name", "month"], dropna=False)}
    for r in AR.month_over_month_growth(spark, sf001).collect():
        prev_month = (dt.date(r.month.year - (r.month.month == 1), (r.month.month - 2) % 12 + 1, 1))
        prev = revenue.get((r.project_name, prev_month))
        assert float(r.revenue) == revenue[(r.project_name, r.month)]
        assert (r.prev_revenue is None) == (prev is None)
        if prev:
            assert abs(r.growth - (revenue[(r.project_name, r.month)] - prev) / prev) < 1e-9
