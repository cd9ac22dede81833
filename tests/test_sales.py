"""Order-sales facts and rollups against hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal


from ledgerline.operators import sales as S
from ledgerline.plans import sales_reports
from ledgerline.sources.tables import CrmTables


def _crm(spark):
    ts = lambda s: dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    orders = spark.createDataFrame([
        (1, "A-1", ts("2020-01-01 00:00:00"), "p1", "Client 1", Decimal("1000.00"), Decimal("10.00"), 1, 2),
        (2, "A-2", ts("2020-01-15 12:00:00"), "p2", "Client 2", Decimal("500.00"), None, 9, 9),
        (3, "A-3", ts("2020-01-31 00:00:00"), "p3", "Client 3", Decimal("700.00"), Decimal("0.00"), 2, 1),
        (4, "A-4", ts("2020-01-31 00:00:01"), "p4", "Client 4", Decimal("100.00"), Decimal("0.00"), 1, 1),
        (5, "A-5", ts("2020-01-10 00:00:00"), "p5", "Client 5", Decimal("200.00"), Decimal("0.00"), 1, 1),
        (6, "A-6", ts("2020-01-20 09:00:00"), None, "Client 6", Decimal("300.00"), Decimal("0.00"), 1, 1),
        (7, "A-6", ts("2020-01-21 09:00:00"), "p7", "Client 7", Decimal("400.00"), Decimal("5.00"), 2, 2),
        (8, "A-8", None, "p8", "Client 8", Decimal("1.00"), None, 1, 1),
    ], "id bigint, order_number string, created_at timestamp, phone_key string, client_name string, "
       "order_sum decimal(18,2), dop_trata decimal(18,2), shop_id bigint, status_id bigint")
    lines = spark.createDataFrame([
        (1, 1, 10, 4), (2, 1, 11, 5), (3, 2, 12, 4), (4, 2, 99, 1), (5, 3, 13, 1), (6, 4, 13, 4),
        (7, 99, 13, 4), (8, 6, 13, 4), (9, 7, 10, 1), (9, 7, 10, 1), (10, 8, 10, 4), (11, 6, None, None),
    ], "id bigint, order_id bigint, item_modification_id bigint, status_id bigint")
    variants = spark.createDataFrame([
        (10, 1, "s10", Decimal("100.25")), (11, 1, "s11", Decimal("200.25")),
        (12, 2, "s12", None), (13, 3, "s13", Decimal("50.00"))],
        "id bigint, item_id bigint, sku string, prime_cost decimal(18,2)")
    shops = spark.createDataFrame([(1, "shop_a"), (2, "shop_b")], "id bigint, title_eng string")
    statuses = spark.createDataFrame([(1, "new"), (2, "done")], "id bigint, slug string")
    products = spark.createDataFrame([(1, "x")], "id bigint, title string")
    return CrmTables(order_lines=lines, crm_orders=orders, variants=variants, products=products,
                     line_statuses=statuses, shops=shops, order_statuses=statuses)


def test_order_sales_hand_built(spark):
    df = S.order_sales(_crm(spark), "2020-01-01 00:00:00", "2020-01-31 00:00:00")
    got = [(r.order_number, r.net_price, r.project_name, r.order_status, r.item_count, r.phone_key)
           for r in df.collect()]
    # A-1: 100.25 + 200.25 = 300.50 rounds away from zero to 301.
    # A-2: unknown variant and null cost -> null net price; unknown lookups -> null.
    # A-6: two ids share the number; lowest id's header wins; four lines in all
    #      (one line of id 6 has no variant), costs 50 + 100.25 + 100.25 (a repeated row).
    assert got == [
        ("A-1", 301, "shop_a", "done", 2, "p1"),
        ("A-2", None, None, None, 2, "p2"),
        ("A-6", 251, "shop_a", "new", 4, None),
        ("A-3", 50, "shop_b", "new", 1, "p3"),
    ]


def test_legacy_hand_built(spark):
    df = S.order_sales_legacy(_crm(spark), "2020-01-01 00:00:00", "2020-01-31 00:00:00")
    got = [(r.order_number, r.net_price, r.order_sum) for r in df.collect()]
    assert got == [("A-1", 301, Decimal("1000.00")), ("A-2", None, Decimal("500.00")),
                   ("A-6", 50, Decimal("300.00"))]


def test_positions_follow_sort(spark, sf001):
    facts = sales_reports.order_sales(spark, sf001)
    expected = [(r.order_number, i + 1) for i, r in enumerate(facts.collect())]
    got = sorted(((r.order_number, r.position) for r in
                  sales_reports.sales_sorted(spark, sf001).collect()), key=lambda x: x[1])
    assert got == expected
