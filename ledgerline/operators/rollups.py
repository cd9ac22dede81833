"""Day, month and year order summaries over the order-sales table.

Only the day grain scans the facts; the month grain re-aggregates day rows
and the year grain re-aggregates month rows, so the three summaries agree by
construction and the two coarser ones cost almost nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.calendar import month_start, utc_date, year_start

ROLLUP_COLUMNS = ["period", "project_name", "order_count", "order_sum", "net_price",
                  "extra_expence", "item_count"]
GRAINS = ("day", "month", "year")


def _sums(order_count) -> list:
    return [
        order_count.alias("order_count"),
        F.sum("order_sum").cast("decimal(28,2)").alias("order_sum"),
        F.sum("net_price").cast("bigint").alias("net_price"),
        F.sum("extra_expence").cast("decimal(28,2)").alias("extra_expence"),
        F.sum("item_count").cast("bigint").alias("item_count"),
    ]


def orders_by_day(facts: DataFrame) -> DataFrame:
    """One row per (UTC date of created_at, project_name); null names group together."""
    return (facts.where(F.col("created_at").isNotNull())
            .groupBy(utc_date(F.col("created_at")).alias("period"), "project_name")
            .agg(*_sums(F.count(F.lit(1)))))


def coarser(rollup: DataFrame, grain: str) -> DataFrame:
    """Re-aggregate a finer rollup to months or years."""
    truncate = {"month": month_start, "year": year_start}[grain]
    return (rollup.groupBy(truncate(F.col("period")).alias("period"), "project_name")
            .agg(*_sums(F.sum("order_count").cast("bigint"))))


def orders_by_month(facts: DataFrame) -> DataFrame:
    """Monthly rollup, re-aggregated from the daily one."""
    return coarser(orders_by_day(facts), "month")


def orders_by_year(facts: DataFrame) -> DataFrame:
    """Yearly rollup, re-aggregated from the monthly one."""
    return coarser(orders_by_month(facts), "year")


def all_rollups(facts: DataFrame) -> dict[str, DataFrame]:
    """The three grains, each derived from the next finer one."""
    day = orders_by_day(facts)
    month = coarser(day, "month")
    return {"day": day, "month": month, "year": coarser(month, "year")}


def tagged(rollups: dict[str, DataFrame]) -> DataFrame:
    """The three grains as one DataFrame with a ``grain`` column."""
    parts = [df.select(F.lit(g).alias("grain"), *ROLLUP_COLUMNS) for g, df in rollups.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
