"""One contact history per customer, from orders and telephone calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.calendar import utc_month
from ledgerline.functions.keys import phone_digits
from ledgerline.operators.calls import is_answered


def contacts_of(orders: DataFrame, calls: DataFrame) -> DataFrame:
    """Orders and calls with a customer's phone: customer, at, kind, ref and, for orders, order_id.

    Internal calls and contacts without a phone or an order time are left out.
    """
    placed = orders.where(F.col("created_at").isNotNull()).select(
        phone_digits(F.col("phone_key")).alias("customer"), F.col("created_at").alias("at"),
        F.lit("order").alias("kind"), F.col("id").cast("string").alias("ref"), F.col("id").alias("order_id"))
    incoming = F.col("call_type") == "1"
    talked = calls.where(F.col("call_type").isin("1", "2")).select(
        phone_digits(F.when(incoming, F.col("from_number")).otherwise(F.col("to_number"))).alias("customer"),
        F.timestamp_seconds("start").alias("at"),
        F.when(~incoming, "outgoing").when(is_answered(F.col("answer")), "incoming").otherwise("missed").alias("kind"),
        F.col("entry_id").alias("ref"))
    return placed.unionByName(talked, allowMissingColumns=True).where(F.col("customer").isNotNull())


def customer_timeline(orders: DataFrame, calls: DataFrame) -> DataFrame:
    """Every contact with its number in the customer's history and the order it led up to.

    A phone can hold a large share of all contacts, so histories are numbered
    month by month; one row per customer and month then carries the count, the
    last contact and the next order across the months.
    """
    month = ["customer", "month"]
    forward = Window.partitionBy(*month).orderBy("at", "kind", "ref")
    backward = (Window.partitionBy(*month).orderBy(F.desc("at"), F.desc("kind"), F.desc("ref"))
                .rowsBetween(Window.unboundedPreceding, 0))
    contacts = (contacts_of(orders, calls).withColumn("month", utc_month(F.col("at")))
                .withColumn("place", F.row_number().over(forward)).withColumn("before", F.lag("at").over(forward))
                .withColumn("next_order", F.last("order_id", ignorenulls=True).over(backward)).checkpoint())
    earlier = Window.partitionBy("customer").orderBy("month")
    later = Window.partitionBy("customer").orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1)
    months = (contacts.groupBy(*month).agg(
        F.count(F.lit(1)).alias("n"), F.max("at").alias("last_at"),
        F.max(F.when(F.col("place") == 1, F.col("next_order"))).alias("first_order"))
        .select(*month, F.coalesce(F.sum("n").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("skipped"),
                F.lag("last_at").over(earlier).alias("month_before"),
                F.last("first_order", ignorenulls=True).over(later).alias("later_order")))
    return contacts.join(months, month).select(
        "customer", (F.col("skipped") + F.col("place")).alias("seq"), "at", "kind", "ref",
        (F.unix_seconds("at") - F.unix_seconds(F.coalesce("before", "month_before"))).alias("since_previous"),
        F.coalesce("next_order", "later_order").alias("next_order"))
