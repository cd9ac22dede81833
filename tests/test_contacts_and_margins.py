"""Contact histories, product margins and stalled-order alerts, against plain Python readings."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import contacts
from ledgerline.plans import analytics_reports, call_reports, history_reports
from ledgerline.sources.tables import read_table
from ledgerline.streaming import stalled_orders


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_customer_timeline(spark, request, folder):
    folder = request.getfixturevalue(folder)
    histories = defaultdict(list)
    for r in contacts.contacts_of(read_table(spark, folder, "crm_orders"), call_reports._calls(spark, folder)).collect():
        histories[r.customer].append((r.at, r.kind, r.ref, r.order_id))
    expected = set()
    for customer, history in histories.items():
        history.sort(key=lambda c: c[:3])
        for i, (at, kind, ref, _) in enumerate(history):
            since = int((at - history[i - 1][0]).total_seconds()) if i else None
            ahead = next((order for *_, order in history[i:] if order is not None), None)
            expected.add((customer, i + 1, at, kind, ref, since, ahead))
    found = history_reports.customer_timeline(spark, folder).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_contacts_of_every_kind(spark):
    """Made-up orders and calls."""
    orders = spark.createDataFrame([(1, "2020-01-01 10:00:00", "8 (912) 345-67-89"), (2, None, "1"), (3, "2020-01-01 10:00:00", "-")],
                                   "id bigint, created_at string, phone_key string").withColumn("created_at", F.to_timestamp("created_at"))
    calls = spark.createDataFrame(
        [("a", 5, "1", "79123456789", "7", "12"), ("b", 6, "1", "79123456789", "7", "0"), ("c", 7, "1", "79123456789", "7", None),
         ("d", 8, "2", "7", "+79123456789", "12"), ("e", 9, "3", "79123456789", "7", "12"), ("f", 9, None, "79123456789", "7", "12")],
        "entry_id string, start bigint, call_type string, from_number string, to_number string, answer string")
    found = contacts.customer_timeline(orders, calls).orderBy("seq").collect()
    assert [(r.seq, r.kind, r.ref, r.next_order) for r in found] == [
        (1, "incoming", "a", 1), (2, "missed", "b", 1), (3, "missed", "c", 1), (4, "outgoing", "d", 1), (5, "order", "1", 1)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_product_margins(spark, request, folder):
    folder = request.getfixturevalue(folder)
    table = {n: read_table(spark, folder, n).collect() for n in ("order_lines", "crm_orders", "variants", "products", "line_statuses")}
    variants = {v.id: v for v in table["variants"]}
    returned = {s.id for s in table["line_statuses"] if s.slug == "returned"}
    lines_of = defaultdict(list)
    for line in table["order_lines"]:
        variant = variants.get(line.item_modification_id)
        cost = float(variant.prime_cost or 0) if variant else 0.0
        lines_of[line.order_id].append((variant and variant.item_id, cost, line.status_id in returned))
    expected = defaultdict(lambda: [0, 0, 0.0, 0.0])
    for order in table["crm_orders"]:
        lines = lines_of[order.id] if order.created_at else []
        total = sum(cost for _, cost, _ in lines)
        for product, cost, back in lines:
            row = expected[product, order.created_at.date().replace(day=1)]
            share = cost / total if total else 1 / len(lines)
            for i, value in enumerate((1, back, float(order.order_sum or 0) * share, cost)):
                row[i] += value
    titles = {p.id: p.title for p in table["products"]}
    found = analytics_reports.product_margins(spark, folder).collect()
    assert len(found) == len(expected)
    for r in found:
        assert [r.lines, r.returned, r.revenue, float(r.cost)] == pytest.approx(expected[r.product_id, r.month])
        assert r.title == titles.get(r.product_id) and r.margin == pytest.approx(r.revenue - float(r.cost))


def _stalled(changes):
    """Alerts read off the whole change log at once."""
    latest = max(c.changed_at for c in changes)
    steps = defaultdict(list)
    for c in sorted(changes, key=lambda c: (c.changed_at, c.change_id)):
        if c.field == "status_id" and c.old_value != c.new_value:
            steps[c.order_id].append(c)
    found = set()
    for order in steps.values():
        for step, following in zip(order, [*order[1:], None]):
            until = following.changed_at if following else latest
            value = (step.new_value or "").strip()
            if value.isdigit() and int(value) not in (4, 5, 6) and until - step.changed_at > timedelta(days=7):
                found.add((step.change_id, step.order_id, int(value), step.changed_at))
    return found


def test_stalled_orders_do_not_depend_on_restarts(spark, sf0001, workdir):
    changes = read_table(spark, sf0001, "order_changes").persist()
    tables = stalled_orders.StalledOrderTables.at(spark, f"{workdir}/tables")
    size = changes.count() // 3 + 1
    ids = [r[0] for r in changes.select("change_id").orderBy("change_id").collect()]
    for part in range(3):
        some = ids[part * size:(part + 1) * size]
        piece = changes.where(F.col("change_id").between(some[0], some[-1]))
        piece.coalesce(1).write.mode("append").parquet(f"{workdir}/landed")
        stalled_orders.start_stalled_orders(spark, f"{workdir}/landed", tables, f"{workdir}/checkpoint").awaitTermination()
        stalled_orders.apply_changes(tables, piece, part, 7 * 86_400)  # the micro-batch comes again
    found = tables.alerts.read().collect()
    assert {tuple(r) for r in found} == _stalled(changes.collect()) and len(found) == len({r.change_id for r in found})
    assert os.path.isdir(f"{workdir}/checkpoint")
