"""Telephony batches: decoding, acceptance, the deduplicated calls table.

A landed batch is one fetch of the calls made in an epoch-second range; its
body is a JSON array of call objects.  A batch is accepted when its body is
a JSON array of objects and every object has a ``start`` that is a JSON
integer or a string of digits.  Ranges are fetched again and some calls
arrive one batch late, so the calls table keeps one row per ``entry_id``:
the copy from the accepted batch with the smallest ``batch_id``.

Decoding is ``from_json`` against a declared all-text schema (numbers,
quoted numbers and nested arrays survive as their JSON text); the dedup is a
``min_by`` aggregate keyed by ``entry_id`` -- map-side partial aggregation,
and a group holds only the copies of one call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions import tasks
from ledgerline.functions.json_text import DIGITS, INTEGER, is_json_array

CALL_COLUMNS = list(schemas.CALL_FIELDS)


def decode_batches(batches: DataFrame) -> DataFrame:
    """Batches with their decoded calls, object count and rejection reason.

    reason: no_body, bad_json (not a JSON array of objects) or bad_start
    (some object without an integer start); null when accepted.

    ``reason`` depends on a row number, which keeps a filter on it above the
    decoding: pushed below, the filter would decode every body again, and
    before the batches are spread over the cluster.
    """
    calls = F.from_json("body", schemas.CALL_BODY)
    decoded = batches.select(
        "batch_id", "date_from", "date_to", "fetched_at",
        F.col("body").isNull().alias("no_body"),
        (is_json_array(F.col("body")) & calls.isNotNull()).alias("is_array"),
        calls.alias("calls"), F.monotonically_increasing_id().alias("_row"))
    decoded = decoded.withColumn("is_array", F.col("is_array") & ~F.coalesce(
        F.exists("calls", lambda c: c.isNull()), F.lit(False)))
    bad_start = F.exists("calls", lambda c: c["start"].isNull() | ~c["start"].rlike(INTEGER))
    reason = (F.when(F.col("no_body") | (F.col("_row") < 0), "no_body")
              .when(~F.col("is_array"), "bad_json")
              .when(bad_start, "bad_start"))
    return decoded.withColumn("reason", reason).withColumn(
        "n_calls", F.when(F.col("is_array"), F.size("calls")).cast("int")).drop("_row")


def accepted_calls(batches: DataFrame) -> DataFrame:
    """One row per call object of every accepted batch, repeats kept.

    Columns: batch_id, date_from, date_to, position and the 17 call fields
    with ``start`` as bigint.
    """
    return calls_of(decode_batches(batches))


def calls_of(decoded: DataFrame) -> DataFrame:
    """``accepted_calls`` from batches already decoded by ``decode_batches``."""
    exploded = (decoded.where(F.col("reason").isNull())
                .select("batch_id", "date_from", "date_to",
                        F.posexplode("calls").alias("position", "c")))
    fields = [F.col("c.start").try_cast("bigint").alias("start")] + [
        F.col(f"c.{name}").alias(name) for name in CALL_COLUMNS[1:]]
    return exploded.select("batch_id", "date_from", "date_to",
                           F.col("position").cast("int").alias("position"), *fields)


def parse_call_batches(batches: DataFrame) -> DataFrame:
    """Accepted calls as delivered: batch_id, position and the 17 fields."""
    return accepted_calls(batches).select("batch_id", "position", *CALL_COLUMNS)


def first_copies(calls: DataFrame) -> DataFrame:
    """One row per entry_id: the copy with the smallest (batch_id, position).

    Keeps ``batch_id``, ``date_from`` and ``position`` of the kept copy beside the fields.
    """
    return (calls.where(F.col("entry_id").isNotNull())
            .groupBy("entry_id")
            .agg(F.min_by(F.struct("batch_id", "date_from", "position", *CALL_COLUMNS),
                          F.struct("batch_id", "position")).alias("c"))
            .select("c.*"))


def calls_table(batches: DataFrame) -> DataFrame:
    """The deduplicated calls table: one row per entry_id, 17 columns."""
    return first_copies(accepted_calls(batches)).select(*CALL_COLUMNS)


def rejected_batches(batches: DataFrame) -> DataFrame:
    """Batches that cannot be loaded, with reason, call count and retry flag.

    ``retried`` is true when a later batch with the same date_from and
    date_to is accepted; it is one aggregate per range joined back.
    """
    return rejected_of(decode_batches(batches))


def rejected_of(decoded: DataFrame) -> DataFrame:
    """``rejected_batches`` from batches already decoded by ``decode_batches``."""
    return (decoded.where(F.col("reason").isNotNull())
            .join(last_accepted(decoded), ["date_from", "date_to"], "left")
            .select("batch_id", "date_from", "date_to", "fetched_at", "reason",
                    F.when(F.col("reason") != "bad_json", F.col("n_calls")).cast("int")
                    .alias("calls"),
                    F.coalesce(F.col("last_good") > F.col("batch_id"), F.lit(False))
                    .alias("retried")))


def last_accepted(decoded: DataFrame) -> DataFrame:
    """(date_from, date_to, last_good): the newest accepted batch of each range."""
    return (decoded.where(F.col("reason").isNull())
            .groupBy("date_from", "date_to").agg(F.max("batch_id").alias("last_good")))


def late_calls(batches: DataFrame) -> DataFrame:
    """Calls delivered by a batch whose requested range does not contain them."""
    calls = accepted_calls(batches)
    outside = calls.where((F.col("start") < F.col("date_from")) | (F.col("start") > F.col("date_to")))
    return outside.select(
        "batch_id", "entry_id", "start",
        F.when(F.col("start") < F.col("date_from"), "before").otherwise("after").alias("side"),
        F.when(F.col("start") < F.col("date_from"), F.col("date_from") - F.col("start"))
        .otherwise(F.col("start") - F.col("date_to")).alias("seconds_outside"))


def is_answered(answer) -> "F.Column":
    """A call is answered when ``answer`` is a string of digits other than '0'."""
    return F.coalesce(answer.rlike(DIGITS) & (answer != "0"), F.lit(False))


def talk_seconds(duration) -> "F.Column":
    """``call_duration`` when it is a string of digits, else null."""
    return F.when(duration.rlike(DIGITS), duration.try_cast("bigint"))


def coverage_gaps_of(ranges: DataFrame) -> DataFrame:
    """Maximal runs of seconds that no [date_from, date_to] range covers.

    Only gaps between the first covered second and the last are returned.
    Fully distributed in three steps:

    1. ranges are range-partitioned by ``date_from`` and each partition merges
       its sorted ranges into covered runs in one pass (``mapInPandas``);
    2. per partition, the furthest second covered by all earlier partitions
       is a running maximum over one row per partition (bounded by the
       partition count) and is broadcast back;
    3. each partition scans its runs from that reach and reports the seconds
       no run reaches -- a window per partition, never one over all runs.
    """
    local = (ranges.select("date_from", "date_to")
             .repartitionByRange("date_from").sortWithinPartitions("date_from")
             .mapInPandas(tasks.merge_sorted_ranges, "run_from bigint, run_to bigint")
             .withColumn("part", F.spark_partition_id())
             .checkpoint())
    per_part = local.groupBy("part").agg(F.max("run_to").alias("part_reach"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    reach_in = per_part.select("part", F.max("part_reach").over(earlier).alias("reach_in"))
    within = Window.partitionBy("part").orderBy("run_from").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.greatest(F.col("reach_in"), F.max("run_to").over(within))
    return (local.join(F.broadcast(reach_in), "part")
            .withColumn("reach", reach)
            .where(F.col("reach").isNotNull() & (F.col("run_from") > F.col("reach") + 1))
            .select((F.col("reach") + 1).alias("gap_from"), (F.col("run_from") - 1).alias("gap_to"))
            .withColumn("seconds", F.col("gap_to") - F.col("gap_from") + 1))


def coverage_gaps(batches: DataFrame) -> DataFrame:
    """Stretches of seconds no accepted batch covers, between the first and last covered second."""
    accepted = decode_batches(batches).where(F.col("reason").isNull())
    return coverage_gaps_of(accepted)
