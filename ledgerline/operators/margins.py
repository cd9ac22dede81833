"""What each product earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.calendar import utc_month
from ledgerline.operators.lookups import broadcast_if_small
from ledgerline.sources.tables import CrmTables


def product_margins(crm: CrmTables) -> DataFrame:
    """Per product and month of the order: lines, returns, revenue, cost of goods and margin.

    An order's sum is spread over its lines by their cost, or equally where
    they cost nothing.  Unknown costs and sums count as 0, and lines without a
    known variant share a row with a null product.  Lines are added up per
    order and product first, so a very long order stays small.
    """
    variants = broadcast_if_small(crm.variants.select(
        F.col("id").alias("item_modification_id"), F.col("item_id").alias("product_id"), "prime_cost"))
    statuses = F.broadcast(crm.line_statuses.select(F.col("id").alias("status_id"), "slug"))
    parts = (crm.order_lines.join(variants, "item_modification_id", "left").join(statuses, "status_id", "left")
             .groupBy("order_id", "product_id")
             .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("slug") == "returned").alias("returned"),
                  F.sum(F.coalesce("prime_cost", F.lit(0))).alias("cost")))
    orders = crm.crm_orders.where(F.col("created_at").isNotNull()).select(
        F.col("id").alias("order_id"), utc_month(F.col("created_at")).alias("month"),
        F.coalesce("order_sum", F.lit(0)).cast("double").alias("order_sum"))
    order = Window.partitionBy("order_id")
    all_cost = F.sum("cost").over(order)
    share = F.when(all_cost != 0, F.col("cost").cast("double") / all_cost.cast("double")).otherwise(
        F.col("lines") / F.sum("lines").over(order))
    earned = (parts.withColumn("share", share).join(orders, "order_id").groupBy("product_id", "month")
              .agg(F.sum("lines").alias("lines"), F.sum("returned").alias("returned"),
                   F.sum(F.col("order_sum") * F.col("share")).alias("revenue"),
                   F.sum("cost").cast("decimal(28,2)").alias("cost")))
    titles = broadcast_if_small(crm.products.select(F.col("id").alias("product_id"), "title"))
    return earned.join(titles, "product_id", "left").select(
        "product_id", "month", "title", "lines", "returned", "revenue", "cost",
        (F.col("revenue") - F.col("cost").cast("double")).alias("margin"))
