"""Backlog splitting: bounded, disjoint ranges that cover everything to load.

A polling loader advances one bounded step per poll and can stall on an
empty step.  Splitting the whole backlog into its steps up front turns the
catch-up into independent ranges that Spark loads in parallel, and makes
the plan of a catch-up inspectable before it runs.  Ranges are generated
with ``sequence`` + ``explode``, so one row per range is all that exists.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.calendar import parse_utc


def time_ranges(spark: SparkSession, job: str, start: str, end: str, step_seconds: int) -> DataFrame:
    """[s, s + step - 1 s] ranges from ``start``, the last one ending at ``end``."""
    first, last = int(parse_utc(start).timestamp()), int(parse_utc(end).timestamp())
    starts = spark.range(1).select(F.explode(F.sequence(
        F.lit(first), F.lit(last), F.lit(step_seconds))).alias("s"))
    return starts.select(
        F.lit(job).alias("job"), F.lit(None).cast("string").alias("shop"),
        F.timestamp_seconds("s").alias("range_from"),
        F.timestamp_seconds(F.least(F.col("s") + step_seconds - 1, F.lit(last))).alias("range_to"))


def day_ranges(projects: DataFrame, job: str, first_day: str, last_day: str,
               days: int) -> DataFrame:
    """Per project, ranges of ``days`` days from ``first_day``, the last ending on ``last_day``.

    Bounds are the first second of the first day and the last second of the
    last day.
    """
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    starts = projects.select(F.col("project").alias("shop"), F.explode(F.sequence(
        first, last, F.expr(f"INTERVAL {days} DAYS"))).alias("d"))
    end_day = F.least(F.date_add("d", days - 1), last)
    day_start = lambda d: F.timestamp_seconds(F.unix_date(d).cast("bigint") * 86_400)
    return starts.select(
        F.lit(job).alias("job"), "shop", day_start(F.col("d")).alias("range_from"),
        (day_start(F.date_add(end_day, 1)) - F.expr("INTERVAL 1 SECOND")).alias("range_to"))


def backlog_ranges(spark: SparkSession, projects: DataFrame, as_of: str, *, calls_start: str,
                   calls_step_days: int, sales_start: str, sales_step_days: int,
                   stats_start: str, stats_days: int) -> DataFrame:
    """All three loads' backlogs from empty targets up to ``as_of``."""
    yesterday = (parse_utc(as_of) - timedelta(days=1)).strftime("%Y-%m-%d")
    return (time_ranges(spark, "calls", calls_start, as_of, calls_step_days * 86_400)
            .unionByName(time_ranges(spark, "order_sales", sales_start, as_of,
                                     sales_step_days * 86_400))
            .unionByName(day_ranges(projects.select("project").distinct(), "ad_stats",
                                    stats_start, yesterday, stats_days)))
