"""Ad-analytics responses: decoding, daily costs and order attribution.

A landed response is one fetch of one shop's (``project``) daily statistics
for a window of days.  Its body is ``{"status", "data": [day, ...]}`` where a
day holds a ``costs`` object (ad source -> amount) and a ``roistatStats``
list of attributed orders.  Windows overlap and days are fetched again with
restated costs, so every report picks, for each (shop, date), the day from
the newest successful response holding it ("chosen day").

All steps are built-in expressions: ``from_json`` against a declared schema,
``posexplode``/``explode`` for the nested arrays and maps, and ``max_by``
aggregations keyed by (shop, date) -- groups hold only the few refetches of
one day, so no key can grow with the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.json_text import is_json_object, iso_date, last_value_map
from ledgerline.functions.money import ad_cost

SUCCESS = "success"


def decode_responses(responses: DataFrame) -> DataFrame:
    """Responses with ``no_body``, ``is_object``, ``status`` and the decoded ``data`` array.

    ``is_object`` depends on a row number, so that a filter on it is not pushed
    below the decoding, where it would decode every body again.
    """
    body = F.from_json("body", schemas.STATS_BODY)
    return responses.select(
        "response_id", "project", "date_from", "date_to", "fetched_at",
        F.col("body").isNull().alias("no_body"),
        is_json_object(F.col("body")).alias("is_object"),
        body.alias("_b"), F.monotonically_increasing_id().alias("_row")).withColumn(
        "is_object", F.col("is_object") & (F.col("_row") >= 0)).select(
        "*", F.when(F.col("is_object"), F.col("_b.status")).alias("status"),
        F.when(F.col("is_object"), F.col("_b.data")).alias("data")).drop("_b", "_row")


def stats_days(responses: DataFrame) -> DataFrame:
    """One row per element of every decodable body's ``data`` array, any status.

    Columns: response_id, project, date_from, fetched_at, status, position, day,
    costs (text values, repeated keys resolved to the last), attributions.
    """
    return days_of(decode_responses(responses))


def days_of(decoded: DataFrame) -> DataFrame:
    """``stats_days`` from responses already decoded by ``decode_responses``."""
    decoded = decoded.where("is_object")
    return (decoded.select("response_id", "project", "date_from", "fetched_at", "status",
                           F.posexplode("data").alias("position", "d"))
            .select("response_id", "project", "date_from", "fetched_at", "status",
                    F.col("position").cast("int").alias("position"),
                    iso_date(F.col("d.date")).alias("day"),
                    last_value_map(F.col("d.costs")).alias("costs"),
                    F.col("d.roistatStats").alias("attributions")))


def successful_days(responses: DataFrame) -> DataFrame:
    """``stats_days`` of responses whose status is exactly 'success'."""
    return stats_days(responses).where(F.col("status") == SUCCESS)


def cost_entries(days: DataFrame) -> DataFrame:
    """One row per cost entry of the given days: amount text and rounded cost."""
    return (days.select("response_id", "project", "position", "day",
                        F.explode("costs").alias("source", "amount"))
            .withColumn("cost", ad_cost(F.col("amount"))))


def unnest_costs(responses: DataFrame) -> DataFrame:
    """Every cost entry of every successful response, refetches included."""
    return cost_entries(successful_days(responses)).select(
        "response_id", F.col("project").alias("shop"), F.col("day").alias("date"),
        "source", "amount", "cost")


def chosen_days(days: DataFrame) -> DataFrame:
    """For each (project, day), the element of the newest response holding it.

    ``days`` should already be restricted to successful responses.  Ties
    inside one response go to the later element.
    """
    return (days.where(F.col("day").isNotNull())
            .groupBy("project", "day")
            .agg(F.max_by(F.struct("response_id", "date_from", "position", "costs", "attributions"),
                          F.struct("response_id", "position")).alias("c"))
            .select("project", "day", "c.*"))


def cost_rows(chosen: DataFrame, *more: Column) -> DataFrame:
    """cost_per_day rows of chosen days: date, source, cost, shop and any ``more`` columns of the day."""
    return (chosen.select("*", F.explode("costs").alias("source", "amount"))
            .select(F.col("day").alias("date"), "source",
                    ad_cost(F.col("amount")).alias("cost"), F.col("project").alias("shop"), *more))


def attribution_rows(chosen: DataFrame) -> DataFrame:
    """order_source rows of chosen days: date, order_id, source, shop."""
    return (chosen.select("project", "day", F.explode("attributions").alias("a"))
            .select(F.col("day").alias("date"), F.col("a.id").alias("order_id"),
                    F.col("a.source").alias("source"), F.col("project").alias("shop")))


def chosen_until(responses: DataFrame, last_day: str) -> DataFrame:
    """Chosen days dated up to ``last_day`` (inclusive)."""
    return chosen_days(successful_days(responses).where(F.col("day") <= F.lit(last_day).cast("date")))


def first_day_costs(responses: DataFrame) -> DataFrame:
    """Costs of only the first element of each successful response, refetches kept."""
    first = successful_days(responses).where(F.col("position") == 0)
    return cost_entries(first).select(
        "response_id", F.col("day").alias("date"), "source", "cost",
        F.col("project").alias("shop"))


def last_cost_per_shop(responses: DataFrame) -> DataFrame:
    """Resume point of an insertion-ordered cost log, beside the latest date.

    Cost rows were inserted by response_id, then element position, from every
    successful element with a non-empty costs object; the last inserted row
    of a shop need not carry its latest date.
    """
    inserted = successful_days(responses).where(F.size("costs") > 0)
    return (inserted.groupBy(F.col("project").alias("shop"))
            .agg(F.max_by("day", F.struct("response_id", "position")).alias("last_inserted_date"),
                 F.max("day").alias("max_date")))


def cost_restatements(responses: DataFrame) -> DataFrame:
    """Cost entries that changed between the first and the last fetch of a day."""
    entries = cost_entries(successful_days(responses)).where(F.col("day").isNotNull())
    order = F.struct("response_id", "position")
    grouped = (entries.groupBy(F.col("project").alias("shop"), F.col("day").alias("date"), "source")
               .agg(F.min_by("cost", order).alias("first_cost"),
                    F.max_by("cost", order).alias("last_cost"),
                    F.min("response_id").alias("first_response_id"),
                    F.max("response_id").alias("last_response_id")))
    return grouped.where(
        (F.col("first_response_id") != F.col("last_response_id"))
        & ~F.col("first_cost").eqNullSafe(F.col("last_cost")))


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Unusable responses with the first matching reason and whether a retry fixed them.

    Reasons, first match wins: no_body, bad_json, not_success, no_data.
    ``retried`` is true when a later response for the same project and
    date_from is successful with non-empty data.  The retry lookup is one
    aggregate per (project, date_from) joined back, not a pairwise search.
    """
    return rejected_of(decode_responses(responses))


def rejected_of(decoded: DataFrame) -> DataFrame:
    """``rejected_responses`` from responses already decoded by ``decode_responses``."""
    reason = (F.when(F.col("no_body"), "no_body")
              .when(~F.col("is_object"), "bad_json")
              .when(F.col("status").isNull() | (F.col("status") != SUCCESS), "not_success")
              .when(F.col("data").isNull() | (F.size("data") == 0), "no_data"))
    return (decoded.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .join(last_usable(decoded), ["project", "date_from"], "left")
            .select("response_id", "project", "date_from", "fetched_at", "reason",
                    F.coalesce(F.col("last_good") > F.col("response_id"), F.lit(False))
                    .alias("retried")))


def last_usable(decoded: DataFrame) -> DataFrame:
    """(project, date_from, last_good): the newest successful response with data of each window."""
    usable = (F.col("status") == SUCCESS) & (F.size("data") > 0)
    return (decoded.where(usable).groupBy("project", "date_from")
            .agg(F.max("response_id").alias("last_good")))


def coverage_gaps(responses: DataFrame, last_day: str) -> DataFrame:
    """Runs of days without usable costs, from each shop's first covered day to ``last_day``.

    A day is covered when a successful response has an element of that date
    whose costs is an object (empty counts).  Gaps come from consecutive
    covered days (``lag`` over each shop's distinct covered days, which are
    bounded by the calendar) plus the tail after the last covered day.
    """
    end = F.lit(last_day).cast("date")
    covered = (successful_days(responses)
               .where(F.col("day").isNotNull() & F.col("costs").isNotNull() & (F.col("day") <= end))
               .select(F.col("project").alias("shop"), "day").distinct())
    by_shop = Window.partitionBy("shop").orderBy("day")
    inner = (covered.withColumn("prev", F.lag("day").over(by_shop))
             .where(F.datediff("day", "prev") > 1)
             .select("shop", F.date_add("prev", 1).alias("gap_from"),
                     F.date_sub("day", 1).alias("gap_to")))
    tail = (covered.groupBy("shop").agg(F.max("day").alias("last"))
            .where(F.col("last") < end)
            .select("shop", F.date_add("last", 1).alias("gap_from"), end.alias("gap_to")))
    return inner.unionByName(tail).withColumn(
        "days", (F.datediff("gap_to", "gap_from") + 1).cast("bigint"))


def next_stats_range(marks: DataFrame, projects: DataFrame, yesterday: str,
                     seed: tuple[str, str], window_days: int) -> DataFrame:
    """Per shop, the next window of days to request from its cost mark.

    ``marks`` has (shop, last_date); ``projects`` lists the shops to plan for.
    An empty mark starts at the seed window; a mark at or past yesterday needs
    nothing; otherwise the window runs from the day after the mark for
    ``window_days`` days, not clipped.
    """
    last = F.col("last_date")
    done = last >= F.lit(yesterday).cast("date")
    return (projects.join(marks, "shop", "left")
            .select("shop", "last_date",
                    F.when(last.isNull(), F.lit(seed[0]).cast("date"))
                    .when(~done, F.date_add(last, 1)).alias("range_from"),
                    F.when(last.isNull(), F.lit(seed[1]).cast("date"))
                    .when(~done, F.date_add(last, window_days)).alias("range_to")))


def day_costs(responses: DataFrame, day: str) -> DataFrame:
    """Cost rows of one day for every shop, from the newest response holding it."""
    days = successful_days(responses).where(F.col("day") == F.lit(day).cast("date"))
    return cost_rows(chosen_days(days))
