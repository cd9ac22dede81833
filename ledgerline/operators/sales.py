"""Per-order sales facts built from the CRM extract.

The fact has one row per order number: the header of the lowest order id
carrying that number, the cost of goods of all its lines (``net_price``) and
its line count.  Plan shape, chosen for large extracts:

1. orders are filtered on ``created_at`` at the Parquet scan (pushed filter);
2. lines are semi-joined to the in-range order ids (AQE broadcasts the ids
   when the range is small, otherwise both sides shuffle once on the order id),
   then joined to variant costs with a broadcast: ``variants`` is a fixed-size
   catalog, and the broadcast also defuses the best-selling variant that sits
   on a tenth of all lines;
3. lines are aggregated per order id (partial aggregation on the map side, and
   the shuffle on ``order_id`` is shared with the semi-join);
4. one row per order joins its header and the per-number aggregate picks the
   header of the lowest id with ``min_by`` -- no window, no sort.

``products`` and ``line_statuses`` are accepted for completeness of the CRM
extract but never change the result, so they are not joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.calendar import ts_lit
from ledgerline.functions.money import round_half_away
from ledgerline.operators.lookups import shop_names
from ledgerline.sources.tables import CrmTables

SALES_COLUMNS = [
    "order_number", "created_at", "phone_key", "client_name", "net_price", "order_sum",
    "project_name", "order_status", "extra_expence", "item_count",
]
LEGACY_COLUMNS = ["order_number", "created_at", "net_price", "order_sum"]
# Line statuses counted by the legacy fact (sold, sold as part of a bundle).
LEGACY_LINE_STATUSES = (4, 5)


def _bound(value) -> Column:
    return value if isinstance(value, Column) else ts_lit(value)


def orders_in_range(orders: DataFrame, start, end) -> DataFrame:
    """Orders created from ``start`` to ``end``, both inclusive; null never qualifies."""
    return orders.where(F.col("created_at").between(_bound(start), _bound(end)))


def line_totals(crm: CrmTables, order_ids: DataFrame, line_statuses=None) -> DataFrame:
    """Cost of goods and line count per order id, for the given order ids.

    Every line row counts, repeated rows again.  An unknown or null variant,
    or a null cost, adds nothing to the sum; the sum is null when no line has
    a cost.
    """
    lines = crm.order_lines.select("order_id", "item_modification_id", "status_id")
    if line_statuses is not None:
        lines = lines.where(F.col("status_id").isin(*line_statuses))
    lines = lines.join(order_ids.select(F.col("id").alias("order_id")), "order_id", "left_semi")
    costs = F.broadcast(crm.variants.select(
        F.col("id").alias("item_modification_id"), "prime_cost"))
    return (lines.join(costs, "item_modification_id", "left")
            .groupBy("order_id")
            .agg(F.sum("prime_cost").alias("cost_sum"), F.count(F.lit(1)).alias("lines")))


def _per_number(totals: DataFrame, orders: DataFrame, header: list[str]) -> DataFrame:
    joined = totals.join(orders.withColumnRenamed("id", "order_id"), "order_id")
    return (joined.groupBy("order_number")
            .agg(F.min_by(F.struct(*header), F.col("order_id")).alias("h"),
                 round_half_away(F.sum("cost_sum")).alias("net_price"),
                 F.sum("lines").alias("item_count")))


def order_sales(crm: CrmTables, start, end, *, sort: bool = True) -> DataFrame:
    """The ten-column order-sales fact for orders created from ``start`` to ``end``.

    Bounds are UTC texts, epoch seconds or timestamp columns; both ends are
    inclusive.  When ``sort`` is set the rows come oldest first, ties by order
    number, which is the order the reporting table receives them in.
    """
    orders = orders_in_range(crm.crm_orders, start, end).select(
        "id", "order_number", "created_at", "phone_key", "client_name", "order_sum",
        F.col("dop_trata").alias("extra_expence"), "shop_id", "status_id")
    facts = _per_number(
        line_totals(crm, orders), orders,
        ["created_at", "phone_key", "client_name", "order_sum", "extra_expence", "shop_id",
         "status_id"])
    # order_statuses is a fixed lookup and is broadcast; shops grows with the
    # business and is broadcast only after a size check.
    shops = shop_names(crm.shops)
    statuses = F.broadcast(crm.order_statuses.select(
        F.col("id").alias("status_id"), F.col("slug").alias("order_status")))
    out = (facts.select("order_number", "h.*", "net_price", "item_count")
           .join(shops, "shop_id", "left")
           .join(statuses, "status_id", "left")
           .select(*SALES_COLUMNS))
    return out.orderBy("created_at", "order_number") if sort else out


def order_sales_legacy(crm: CrmTables, start, end, *, sort: bool = True) -> DataFrame:
    """The older four-column fact, counting only lines in status 4 or 5.

    Orders whose lines all have other or null statuses do not appear.
    """
    orders = orders_in_range(crm.crm_orders, start, end).select(
        "id", "order_number", "created_at", "order_sum")
    facts = _per_number(line_totals(crm, orders, LEGACY_LINE_STATUSES), orders,
                        ["created_at", "order_sum"])
    out = facts.select("order_number", "h.created_at", "net_price", "h.order_sum")
    return out.orderBy("created_at", "order_number") if sort else out


def sales_positions(facts: DataFrame) -> DataFrame:
    """Delivery position of each fact: 1.. by created_at, ties by order number.

    A window without partition keys would pull every row into one task, so the
    position is built from the range-partitioned sort instead: each row gets
    its partition id and its index inside the partition, one row per partition
    carries the partition's size, and a running total over those (a few
    hundred rows at most) gives each partition's offset.  The offsets are
    broadcast; their size is bounded by the shuffle partition count.  The sorted
    rows are checkpointed, since a second evaluation of the sort could cut its
    ranges elsewhere.
    """
    ordered = (facts.select("order_number", "created_at")
               .orderBy("created_at", "order_number")
               .withColumn("_rid", F.monotonically_increasing_id()).checkpoint())
    ordered = ordered.withColumn("_part", F.shiftrightunsigned("_rid", 33)).withColumn(
        "_local", F.col("_rid").bitwiseAND(F.lit((1 << 33) - 1)))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    return (ordered.join(F.broadcast(offsets), "_part")
            .select("order_number", "created_at",
                    (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + 1)
                    .cast("bigint").alias("position")))
