"""Why the CRM's orders and revenue differ from what the order-sales table reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.calendar import ts_lit, utc_month
from ledgerline.operators.lookups import shop_names
from ledgerline.operators.sales import orders_in_range
from ledgerline.sources.tables import CrmTables


def reconcile_order_sales(crm: CrmTables, start, end) -> DataFrame:
    """Orders and their revenue per shop, month and outcome, for a table loaded from ``start`` to ``end``.

    Every CRM order has one outcome: ``outside`` (created out of the range or
    at no known time), ``no_lines`` (nothing was ordered), ``reported`` (its
    header is the one the table shows) or ``merged`` (another order of the same
    number has a lower id and stands for both).

    Lines shrink to one row per order id before they meet the orders.  The
    order that stands for a number comes from a partial aggregation and is
    matched by its own id, so neither a number on many orders nor orders
    without one gather in a task.
    """
    orders = crm.crm_orders.select("id", "order_number", "created_at", "shop_id", "order_sum")
    with_lines = crm.order_lines.select(F.col("order_id").alias("id")).distinct()
    first = (orders_in_range(orders, start, end).join(with_lines, "id", "left_semi")
             .groupBy("order_number").agg(F.min("id").alias("id"))
             .select("id", F.col("order_number").alias("stands_for"), F.lit(True).alias("reported")))
    inside = F.col("created_at").between(ts_lit(start), ts_lit(end))
    found = (orders.join(with_lines.withColumn("has_lines", F.lit(True)), "id", "left")
             .join(first, (orders["id"] == first["id"]) & orders["order_number"].eqNullSafe(first["stands_for"]), "left")
             .join(shop_names(crm.shops, name="shop"), "shop_id", "left"))
    outcome = (F.when(~F.coalesce(inside, F.lit(False)), "outside").when(F.col("has_lines").isNull(), "no_lines")
               .when(F.col("reported"), "reported").otherwise("merged"))
    return (found.groupBy("shop", utc_month(F.col("created_at")).alias("month"), outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.coalesce(F.sum("order_sum"), F.lit(0)).cast("decimal(28,2)").alias("order_sum")))
