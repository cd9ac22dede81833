"""Data-quality reports over a CRM extract.

Every check is a join with a lookup plus a counting aggregate.  Fixed-size
lookups (variants, statuses) are broadcast; order headers are joined by a
shuffle on the order id, which AQE turns into a broadcast when they are few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.calendar import utc_month
from ledgerline.operators.lookups import broadcast_if_small
from ledgerline.sources.tables import CrmTables


def _flag(cond) -> F.Column:
    return F.count(F.when(cond, 1))


def crm_snapshot_check(crm: CrmTables) -> DataFrame:
    """Ten (table_name, check_name, bad_rows) rows, zeros included."""
    order_ids = crm.crm_orders.select(F.col("id").alias("order_id"), F.lit(True).alias("has_order"))
    variant_ids = F.broadcast(crm.variants.select(
        F.col("id").alias("item_modification_id"), F.lit(True).alias("has_variant")))
    status_ids = F.broadcast(crm.line_statuses.select(
        F.col("id").alias("status_id"), F.lit(True).alias("has_status")))
    lines = (crm.order_lines.join(order_ids.distinct(), "order_id", "left")
             .join(variant_ids, "item_modification_id", "left")
             .join(status_ids, "status_id", "left"))
    line_checks = lines.agg(
        (F.count(F.lit(1)) - F.count_distinct("id")).alias("duplicate_row"),
        _flag(F.col("has_order").isNull()).alias("orphan_order"),
        _flag(F.col("item_modification_id").isNull()).alias("null_variant"),
        _flag(F.col("item_modification_id").isNotNull() & F.col("has_variant").isNull())
        .alias("unknown_variant"),
        _flag(F.col("has_status").isNull()).alias("unknown_status"))
    shared = (crm.crm_orders.groupBy("order_number").agg(F.count(F.lit(1)).alias("n"))
              .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
                   .alias("shared_number")))
    shops = broadcast_if_small(crm.shops.select(F.col("id").alias("shop_id"),
                                                F.lit(True).alias("has_shop")))
    statuses = F.broadcast(crm.order_statuses.select(
        F.col("id").alias("status_id"), F.lit(True).alias("has_status")))
    order_checks = (crm.crm_orders.join(shops, "shop_id", "left").join(statuses, "status_id", "left")
                    .agg(_flag(F.col("created_at").isNull()).alias("null_created_at"),
                         _flag(F.col("has_shop").isNull()).alias("unknown_shop"),
                         _flag(F.col("has_status").isNull()).alias("unknown_status")))
    variant_checks = crm.variants.agg(_flag(F.col("prime_cost").isNull()).alias("null_cost"))

    def melt(df: DataFrame, table: str, checks: list[str]) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("check_name"),
                     F.col(c).cast("bigint").alias("bad_rows")) for c in checks])).alias("r")
        ).select("r.*")

    return (melt(line_checks, "order_lines", ["duplicate_row", "orphan_order", "null_variant",
                                              "unknown_variant", "unknown_status"])
            .unionByName(melt(shared, "crm_orders", ["shared_number"]))
            .unionByName(melt(order_checks, "crm_orders",
                              ["null_created_at", "unknown_shop", "unknown_status"]))
            .unionByName(melt(variant_checks, "variants", ["null_cost"])))


def duplicate_order_numbers(orders: DataFrame) -> DataFrame:
    """Order numbers carried by two or more order ids."""
    return (orders.groupBy("order_number")
            .agg(F.count(F.lit(1)).alias("ids"), F.min("id").alias("min_id"),
                 F.max("id").alias("max_id"), F.min("created_at").alias("first_created_at"),
                 F.max("created_at").alias("last_created_at"))
            .where(F.col("ids") >= 2))


def orphan_order_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct line ids whose order id names no order, with their copy count."""
    return (lines.join(orders.select(F.col("id").alias("order_id")), "order_id", "left_anti")
            .groupBy("id").agg(F.min("order_id").alias("order_id"),
                               F.count(F.lit(1)).alias("copies")))


def _dated_lines(crm: CrmTables) -> DataFrame:
    """Order lines (repeats included) of orders with a created_at, with their UTC month."""
    orders = crm.crm_orders.where(F.col("created_at").isNotNull()).select(
        F.col("id").alias("order_id"), utc_month(F.col("created_at")).alias("month"))
    return crm.order_lines.join(orders, "order_id")


def lines_missing_cost(crm: CrmTables) -> DataFrame:
    """Monthly share of lines whose cost of goods is unknown."""
    variants = F.broadcast(crm.variants.select(
        F.col("id").alias("item_modification_id"), F.lit(True).alias("known"), "prime_cost"))
    lines = _dated_lines(crm).join(variants, "item_modification_id", "left")
    return (lines.groupBy("month")
            .agg(F.count(F.lit(1)).alias("lines"),
                 _flag(F.col("item_modification_id").isNull()).alias("null_variant"),
                 _flag(F.col("item_modification_id").isNotNull() & F.col("known").isNull())
                 .alias("unknown_variant"),
                 _flag(F.col("known") & F.col("prime_cost").isNull()).alias("null_cost"))
            .withColumn("missing_share",
                        (F.col("null_variant") + F.col("unknown_variant") + F.col("null_cost"))
                        / F.col("lines")))


def top_variants_by_lines(crm: CrmTables, top: int = 10) -> DataFrame:
    """Each month's ``top`` variants by line count, ties by smaller id."""
    variants = F.broadcast(crm.variants.select(F.col("id").alias("item_modification_id"), "sku"))
    counts = (_dated_lines(crm).join(variants, "item_modification_id")
              .groupBy("month", "item_modification_id", "sku")
              .agg(F.count(F.lit(1)).alias("lines")))
    ranked = counts.withColumn("rank", F.row_number().over(
        Window.partitionBy("month").orderBy(F.desc("lines"), "item_modification_id")).cast("int"))
    return ranked.where(F.col("rank") <= top).select(
        "month", "rank", F.col("item_modification_id").alias("variant_id"), "sku", "lines")
