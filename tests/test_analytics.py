"""Analytics reports against brute-force Python versions and held-out quality."""

from __future__ import annotations

import itertools
import math
import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from ledgerline.plans import analytics_reports as AR
from ledgerline.plans import call_reports


def _digits(phone):
    d = re.sub(r"[^0-9]", "", phone or "")
    if len(d) == 11 and d.startswith("8"):
        d = "7" + d[1:]
    return d or None


def _name(name):
    if name is None:
        return None
    key = " ".join(unicodedata.normalize("NFC", name).split()).lower()
    return key or None


def test_identity_components_match_union_find(spark, sf001):
    orders = pq.read_table(f"{sf001}/crm_orders.parquet").to_pandas()
    parent = {i: i for i in orders.id}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = defaultdict(list)
    for row in orders.itertuples():
        if _digits(row.phone_key):
            groups[("p", _digits(row.phone_key))].append(row.id)
        if not pd.isna(row.shop_id) and _name(row.client_name):
            groups[("n", row.shop_id, _name(row.client_name))].append(row.id)
    for ids in groups.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for i in orders.id:
        members[find(i)].append(i)
    expected = {i: (min(m), len(m)) for m in members.values() for i in m}
    got = {r.order_id: (r.component, r.size) for r in AR.customer_identity_components(spark, sf001).collect()}
    assert got == expected


def _baskets(folder):
    lines = pq.read_table(f"{folder}/order_lines.parquet").to_pandas()
    known = set(pq.read_table(f"{folder}/variants.parquet").to_pandas().id)
    baskets = defaultdict(set)
    for row in lines.itertuples():
        if not pd.isna(row.item_modification_id) and int(row.item_modification_id) in known:
            baskets[row.order_id].add(int(row.item_modification_id))
    return [b for b in baskets.values() if b]


def test_frequent_itemsets_brute_force(spark, sf001):
    baskets = _baskets(sf001)
    n = len(baskets)
    counts = Counter()
    singles = Counter(i for b in baskets for i in b)
    frequent = {i for i, c in singles.items() if c / n >= 0.005}
    for b in baskets:
        items = sorted(b & frequent)
        for size in (1, 2, 3):
            counts.update(itertools.combinations(items, size))
    expected = {k: v for k, v in counts.items() if v / n >= 0.005}
    got = {tuple(r["items"]): r["orders"] for r in AR.frequent_itemsets(spark, sf001).collect()}
    assert got == expected


def test_basket_pairs_brute_force(spark, sf001):
    counts = Counter()
    for b in _baskets(sf001):
        counts.update(itertools.combinations(sorted(b), 2))
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))[:100]
    expected = [(i + 1, a, b, c) for i, ((a, b), c) in enumerate(ranked)]
    got = sorted(tuple(r) for r in AR.basket_pairs(spark, sf001).collect())
    assert got == expected


def test_call_to_order_match_brute_force(spark, sf001):
    calls = call_reports._calls(spark, sf001).where("call_type = '1'").toPandas()
    calls["phone"] = calls.from_number.map(_digits)
    by_phone = defaultdict(list)
    for row in calls.itertuples():
        if row.phone:
            by_phone[row.phone].append((row.start, row.entry_id))
    orders = pq.read_table(f"{sf001}/crm_orders.parquet").to_pandas()
    expected = {}
    for row in orders.itertuples():
        if pd.isna(row.created_at) or not _digits(row.phone_key):
            continue
        t = int(row.created_at.timestamp())
        options = [c for c in by_phone.get(_digits(row.phone_key), []) if t - 259200 <= c[0] <= t]
        best = max(options) if options else None
        expected[row.id] = (best[1], t - best[0]) if best else (None, None)
    got = {r.order_id: (r.entry_id, r.seconds_before)
           for r in call_reports.call_to_order_match(spark, sf001).collect()}
    assert got == expected


def test_distinct_callers_within_tolerance(spark, sf001):
    calls = call_reports._calls(spark, sf001).where("call_type = '1'").toPandas()
    calls["caller"] = calls.from_number.map(_digits)
    calls["month"] = pd.to_datetime(calls.start, unit="s").dt.to_period("M").dt.start_time.dt.date
    exact = calls.dropna(subset=["caller"]).groupby("month").caller.nunique().to_dict()
    got = {r.month: r.callers for r in call_reports.distinct_callers_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def _exact_quantile(values, q):
    values = sorted(values)
    k = max(1, math.ceil(q * len(values)))
    return values[k - 1]


def test_duration_quantiles_within_tolerance(spark, sf001):
    calls = call_reports._calls(spark, sf001).toPandas()
    ok = (calls.answer.str.fullmatch(r"[0-9]+").fillna(False) & (calls.answer != "0")
          & calls.line_number.notna() & calls.call_duration.str.fullmatch(r"[0-9]+").fillna(False))
    calls = calls[ok]
    for r in call_reports.call_duration_quantiles(spark, sf001).collect():
        values = calls[calls.line_number == r.line_number].call_duration.astype(int).tolist()
        assert r.calls == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _exact_quantile(values, q - 0.01) <= got <= _exact_quantile(values, min(q + 0.01, 1))


def test_rolling_and_growth_brute_force(spark, sf001):
    facts = AR._facts(spark, sf001).toPandas()
    facts["day"] = pd.to_datetime(facts.created_at).dt.date
    daily = facts.groupby(["project_name", "day"], dropna=False).order_sum.sum()
    got = {(r.project_name, r.day): (r.revenue, r.revenue_7d)
           for r in AR.sales_rolling_7d(spark, sf001).collect()}
    for (shop, day), revenue in daily.items():
        shop = None if pd.isna(shop) else shop
        window = sum(v for (s, d), v in daily.items()
                     if (None if pd.isna(s) else s) == shop and 0 <= (day - d).days <= 6)
        assert got[(shop, day)] == (revenue, window)


def test_anomalies_brute_force(spark, sf001):
    costs = AR._costs(spark, sf001).where("cost is not null").toPandas()
    expected = set()
    for (shop, source), g in costs.groupby(["shop", "source"]):
        by_day = dict(zip(g.date, g.cost))
        for day, cost in by_day.items():
            hist = [v for d, v in by_day.items() if 1 <= (day - d).days <= 28]
            if len(hist) >= 7:
                mean, sd = np.mean(hist), np.std(hist)
                if sd > 0 and abs(cost - mean) > 3 * sd:
                    expected.add((shop, source, day))
    got = {(r.shop, r.source, r.date) for r in AR.ad_cost_anomalies(spark, sf001).collect()}
    assert got == expected


def _auc(labels, scores):
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.asarray(labels)
    pos, neg = labels.sum(), len(labels) - labels.sum()
    return (ranks[labels == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_cancellation_model_held_out_auc(spark, sf001):
    scores = AR.cancellation_model(spark, sf001)
    orders = AR._orders(spark, sf001).select(F.col("id").alias("order_id"), "status_id")
    pdf = scores.join(orders, "order_id").toPandas()
    assert pdf.p_cancel.between(0, 1).all()
    labels = (pdf.status_id == 5).astype(int)
    if labels.sum() >= 200 and (1 - labels).sum() >= 200:
        assert _auc(labels, pdf.p_cancel) >= 0.62


def test_revenue_forecast_within_30_percent(spark, sf001):
    forecast = AR.revenue_forecast(spark, sf001).toPandas()
    assert (forecast.forecast >= 0).all()
    facts = AR._facts(spark, sf001).where(
        "created_at >= timestamp'2020-06-01 00:00:00' and created_at < timestamp'2020-07-01 00:00:00'")
    actual = {r.project_name: float(r.s) for r in
              facts.groupBy("project_name").agg(F.sum("order_sum").alias("s")).collect()}
    for shop, g in forecast.groupby("shop"):
        assert len(g) == 30
        assert abs(g.forecast.sum() - actual[shop]) <= 0.3 * actual[shop]


@pytest.mark.parametrize("report", ["customer_lifetime_value", "order_sum_quantiles"])
def test_reports_run_on_odd_rows(spark, odd, report):
    assert getattr(AR, report)(spark, odd).count() > 0


def test_caller_sessions_brute_force(spark, sf001):
    calls = call_reports._calls(spark, sf001).where("call_type = '1'").toPandas()
    calls["caller"] = calls.from_number.map(_digits)
    calls = calls.dropna(subset=["caller"]).sort_values(["caller", "start", "entry_id"])
    answered = calls.answer.str.fullmatch(r"[0-9]+").fillna(False) & (calls.answer != "0")
    calls["answered"] = answered
    expected = []
    for caller, g in calls.groupby("caller"):
        current = None
        for row in g.itertuples():
            if current and row.start - current[2] <= 1800:
                current = [caller, current[1], row.start, current[3] + 1, current[4] + int(row.answered)]
            else:
                if current:
                    expected.append(tuple(current))
                current = [caller, row.start, row.start, 1, int(row.answered)]
        expected.append(tuple(current))
    got = sorted(tuple(r) for r in call_reports.caller_sessions(spark, sf001).collect())
    assert got == sorted(expected)


def test_order_call_share_adds_up(spark, sf001):
    matches = call_reports.call_to_order_match(spark, sf001)
    share = call_reports.order_call_share(spark, sf001).collect()
    assert sum(r.orders for r in share) == matches.count()
    assert sum(r.after_call for r in share) == matches.where("entry_id is not null").count()
    assert all(0 <= r.share <= 1 for r in share)
