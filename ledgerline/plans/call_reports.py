"""Telephony reports that read a landed-batches folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline import config
from ledgerline.functions.calendar import epoch, period_bounds
from ledgerline.operators import call_analytics as CA
from ledgerline.operators import calls as C
from ledgerline.plans import calls_sync as sync
from ledgerline.plans import settings
from ledgerline.sources.tables import read_call_batches, read_table

AS_OF_EPOCH = epoch(settings.AS_OF)
# The calendar month reloaded by the standard backfill: November 2019 UTC.
BACKFILL_MONTH = period_bounds("2019-11-01", "month")


def _batches(spark: SparkSession, folder: str) -> DataFrame:
    return read_call_batches(spark, folder)


def _calls(spark: SparkSession, folder: str) -> DataFrame:
    return C.calls_table(_batches(spark, folder))


def parse_call_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Every call object of every loadable batch, as delivered."""
    return C.parse_call_batches(_batches(spark, folder))


def rejected_call_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batches that cannot be loaded, why, and whether a refetch replaced them."""
    return C.rejected_batches(_batches(spark, folder))


def late_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Calls delivered by a batch whose requested range does not contain them."""
    return C.late_calls(_batches(spark, folder))


def calls_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of time no loadable batch covers."""
    return C.coverage_gaps(_batches(spark, folder))


def sync_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Sync an empty calls table to the standard ``as_of``."""
    targets = sync.CallTargets.at(spark, config.new_work_folder(spark, "calls"))
    return sync.sync_calls(_batches(spark, folder), targets, AS_OF_EPOCH)


def backfill_calls_period(spark: SparkSession, folder: str) -> DataFrame:
    """Sync a calls table, then reload November 2019 and return that month's rows."""
    batches = _batches(spark, folder)
    targets = sync.CallTargets.at(spark, config.new_work_folder(spark, "calls"))
    sync.sync_calls(batches, targets, AS_OF_EPOCH)
    return sync.backfill_calls_period(batches, targets, *BACKFILL_MONTH)


def last_call(spark: SparkSession, folder: str) -> DataFrame:
    """The call a sync would insert last, beside the latest start."""
    return sync.last_call(_batches(spark, folder), AS_OF_EPOCH)


def daily_calls_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """Daily calls, answered and missed calls and talk time per line."""
    return CA.daily_calls_by_line(_calls(spark, folder))


def missed_call_callbacks(spark: SparkSession, folder: str) -> DataFrame:
    """Each missed incoming call and how fast the caller was reached again."""
    return CA.missed_call_callbacks(_calls(spark, folder))


def call_to_order_match(spark: SparkSession, folder: str) -> DataFrame:
    """Each order with the latest incoming call from its phone in the 3 days before."""
    orders = read_table(spark, folder, "crm_orders")
    return CA.call_to_order_match(orders, _calls(spark, folder))


def order_call_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of orders placed within three days after an incoming call, per shop and month."""
    orders = read_table(spark, folder, "crm_orders")
    matches = CA.call_to_order_match(orders, _calls(spark, folder))
    return CA.order_call_share(matches, orders, read_table(spark, folder, "shops"))


def caller_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each caller's incoming calls grouped into sessions."""
    return CA.caller_sessions(_calls(spark, folder))


def answer_rate_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Answer rate of incoming calls by weekday and hour."""
    return CA.answer_rate_by_hour(_calls(spark, folder))


def busiest_lines_top(spark: SparkSession, folder: str) -> DataFrame:
    """The three busiest lines of each month."""
    return CA.busiest_lines_top(_calls(spark, folder))


def operator_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Answered calls and talk time per operator and month."""
    return CA.operator_workload(_calls(spark, folder))


def distinct_callers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct callers per month from mergeable daily sketches."""
    return CA.distinct_callers_approx(_calls(spark, folder))


def call_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and tail talk times of answered calls per line."""
    return CA.call_duration_quantiles(_calls(spark, folder))
