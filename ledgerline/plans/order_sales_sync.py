"""Incremental maintenance of the order-sales table and its rollups.

The order-sales table is kept current from the CRM extract by one of three
actions chosen from its high-water mark (the newest ``created_at`` stored):

* ``load``: the mark lags ``as_of`` by two days or more.  The whole backlog up
  to ``as_of`` is loaded in one distributed plan (so an order number is
  grouped over the whole loaded range) and appended.
* ``restate``: the mark lags by exactly one day.  Everything created after
  ``as_of`` minus the horizon (six calendar months) is recomputed and the
  table is republished in one commit, absorbing edits, deletions and late
  orders without a window in which readers see rows missing.
* ``none``: the table is current.

After every run the day, month and year rollups are replaced in that order;
an error stops the run.  Only the one-row decision reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.functions.calendar import (
    parse_utc, ts_lit, utc_date, whole_days_between, year_start,
)
from ledgerline.operators import rollups as R
from ledgerline.operators.sales import order_sales, order_sales_legacy
from ledgerline.plans import settings
from ledgerline.sources.tables import CrmTables
from ledgerline.sources.month_table import MonthTable
from ledgerline.sources.targets import SnapshotTable


@dataclass
class SalesTargets:
    """The order-sales table and its three rollups under one folder."""

    sales: MonthTable
    by_day: SnapshotTable
    by_month: SnapshotTable
    by_year: SnapshotTable

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "SalesTargets":
        folder = folder.rstrip("/")
        rollup = lambda name: SnapshotTable(spark, f"{folder}/{name}", schemas.ROLLUP,
                                            {"year": ("period", year_start)})
        return cls(
            sales=MonthTable(spark, f"{folder}/order_sales", schemas.ORDER_SALES, "created_at"),
            by_day=rollup("orders_by_day"), by_month=rollup("orders_by_month"),
            by_year=rollup("orders_by_year"))


def last_sale(target: DataFrame, seed: str = settings.SALES_SEED) -> DataFrame:
    """One row: the newest ``created_at`` stored and the instant a load resumes from."""
    return target.agg(F.max("created_at").alias("last_created_at")).select(
        "last_created_at",
        (F.coalesce(F.col("last_created_at"), ts_lit(seed)) + F.expr("INTERVAL 1 SECOND"))
        .alias("next_from"))


def sales_next_range(target: DataFrame, as_of: str, *, seed: str = settings.SALES_SEED,
                     step_days: int = settings.SALES_STEP_DAYS,
                     horizon_months: int = settings.RESTATE_MONTHS) -> DataFrame:
    """One row: mark, lag in whole days, and the action with its time range.

    For ``restate`` the ``from_ts`` is an exclusive cutoff.
    """
    now = ts_lit(as_of)
    mark = last_sale(target, seed)
    lag = whole_days_between(F.col("next_from"), now)
    load_to = F.when(F.col("lag_days") > step_days,
                     F.col("next_from") + F.make_interval(F.lit(0), F.lit(0), F.lit(0),
                                                          F.lit(step_days))).otherwise(now)
    return (mark.withColumn("lag_days", lag)
            .withColumn("action", F.when(F.col("lag_days") >= 2, "load")
                        .when(F.col("lag_days") == 1, "restate").otherwise("none"))
            .select(
                "last_created_at", "lag_days", "action",
                F.when(F.col("action") == "load", F.col("next_from"))
                .when(F.col("action") == "restate", ts_lit(restatement_cutoff(as_of, horizon_months)))
                .alias("from_ts"),
                F.when(F.col("action") == "load", load_to)
                .when(F.col("action") == "restate", now).alias("to_ts")))


def shift_months(moment: datetime, months: int) -> datetime:
    """Calendar-month shift with the day clamped to the month's end, time kept."""
    total = moment.year * 12 + moment.month - 1 + months
    year, month = divmod(total, 12)
    month += 1
    next_first = datetime(year + (month == 12), month % 12 + 1, 1, tzinfo=moment.tzinfo)
    last_day = (next_first - timedelta(days=1)).day
    return moment.replace(year=year, month=month, day=min(moment.day, last_day))


def restatement_cutoff(as_of: str, horizon_months: int = settings.RESTATE_MONTHS) -> datetime:
    """``as_of`` minus the horizon in calendar months, time kept."""
    return shift_months(parse_utc(as_of), -horizon_months)


def delete_after(targets: SalesTargets, cutoff: str | datetime) -> DataFrame:
    """Remove rows created strictly after ``cutoff`` from the order-sales table.

    A row exactly at the cutoff, and a row with no ``created_at``, stays.  No
    row is written: the removal is an entry in the table's manifest.
    """
    targets.sales.replace_after(parse_utc(cutoff) if isinstance(cutoff, str) else cutoff)
    return targets.sales.read()


def refresh_rollups(targets: SalesTargets) -> DataFrame:
    """Replace the day, month and year rollups, in that order, from the table."""
    facts = targets.sales.read()
    day = R.orders_by_day(facts)
    targets.by_day.overwrite(day)
    month = R.coarser(targets.by_day.read(), "month")
    targets.by_month.overwrite(month)
    year = R.coarser(targets.by_month.read(), "year")
    targets.by_year.overwrite(year)
    return read_rollups(targets)


def read_rollups(targets: SalesTargets) -> DataFrame:
    """The three stored rollups as one DataFrame with a ``grain`` column."""
    return R.tagged({"day": targets.by_day.read(), "month": targets.by_month.read(),
                     "year": targets.by_year.read()})


def restate_sales(crm: CrmTables, targets: SalesTargets, as_of: str, *,
                  horizon_months: int = settings.RESTATE_MONTHS,
                  refresh: bool = True) -> DataFrame:
    """Recompute everything after ``as_of`` minus the horizon and publish it at once.

    Rows at or before the cutoff (or without ``created_at``) are untouched, as
    are their files; rows after it come from the CRM extract for (cutoff, as_of].
    """
    cutoff = restatement_cutoff(as_of, horizon_months)
    fresh = order_sales(crm, int(cutoff.timestamp()) + 1, as_of, sort=False)
    targets.sales.replace_after(cutoff, fresh)
    if refresh:
        refresh_rollups(targets)
    return targets.sales.read()


def bring_up_to(table: MonthTable, facts: Callable[[int, str], DataFrame], as_of: str, *,
                seed: str = settings.SALES_SEED, step_days: int = settings.SALES_STEP_DAYS,
                horizon_months: int = settings.RESTATE_MONTHS) -> None:
    """Load or restate a table of orders, or leave it, by how far its newest row lags ``as_of``.

    ``facts(start, end)`` computes its rows for orders created in that time,
    both ends inclusive.
    """
    decision = (sales_next_range(table.read(), as_of, seed=seed, step_days=step_days, horizon_months=horizon_months)
                .select("action", F.unix_seconds("from_ts").alias("from_epoch")).first())
    if decision.action == "load":
        # The step only bounds one request of a polling loader; here the whole
        # backlog is one distributed plan, loaded straight through to as_of.
        table.append(facts(decision.from_epoch, as_of))
    elif decision.action == "restate":
        cutoff = restatement_cutoff(as_of, horizon_months)
        table.replace_after(cutoff, facts(int(cutoff.timestamp()) + 1, as_of))


def sync_order_sales_legacy(crm: CrmTables, table: MonthTable, as_of: str, *,
                            seed: str = settings.SALES_SEED,
                            step_days: int = settings.SALES_STEP_DAYS,
                            horizon_months: int = settings.RESTATE_MONTHS) -> DataFrame:
    """Bring the older four-column order-sales table up to ``as_of`` and return it.

    It has no rollups.  A rerun with the same ``as_of`` changes nothing.
    """
    bring_up_to(table, lambda start, end: order_sales_legacy(crm, start, end, sort=False), as_of,
                seed=seed, step_days=step_days, horizon_months=horizon_months)
    return table.read()


def sync_order_sales(crm: CrmTables, targets: SalesTargets, as_of: str, *,
                     seed: str = settings.SALES_SEED,
                     step_days: int = settings.SALES_STEP_DAYS,
                     horizon_months: int = settings.RESTATE_MONTHS) -> DataFrame:
    """Bring the order-sales table up to ``as_of``, then refresh the rollups.

    Returns the table as it stands afterwards.  A rerun with the same
    ``as_of`` finds the table current and adds nothing.
    """
    bring_up_to(targets.sales, lambda start, end: order_sales(crm, start, end, sort=False), as_of,
                seed=seed, step_days=step_days, horizon_months=horizon_months)
    refresh_rollups(targets)
    return targets.sales.read()


def incremental_rollups(targets: SalesTargets, cutoff: str | datetime) -> DataFrame:
    """Rewrite only rollup periods that contain or follow ``cutoff``.

    Facts are read from the start of the cutoff's year (the coarsest period
    that can contain it).  Each rollup table is partitioned by year, so only
    the partitions of that year and later are read and rewritten; periods
    before each grain's cutoff period keep their stored rows.  The result
    equals a full recompute.
    """
    cutoff_ts = ts_lit(cutoff)
    cutoff_day = utc_date(cutoff_ts)
    first = year_start(cutoff_day)
    first_second = F.timestamp_seconds(F.unix_date(first).cast("bigint") * 86_400)
    facts = targets.sales.between(first_second, None)
    fresh = R.all_rollups(facts)
    starts = {"day": cutoff_day, "month": F.trunc(cutoff_day, "month"), "year": first}
    tables = {"day": targets.by_day, "month": targets.by_month, "year": targets.by_year}
    moment = cutoff if isinstance(cutoff, datetime) else parse_utc(cutoff)
    from_year = F.col("year") >= F.lit(f"{moment.year:04d}-01-01")
    for grain in R.GRAINS:
        affected = F.col("period") >= starts[grain]
        tables[grain].replace_in_partitions(
            from_year, affected, fresh[grain].where(affected).select(*R.ROLLUP_COLUMNS))
    return read_rollups(targets)


def upsert_order_sales(targets: SalesTargets, updates: DataFrame) -> DataFrame:
    """Merge fresh rows by order number: every update row, plus prior rows no update names.

    Only months that hold a replaced row are written anew, and a rerun with
    the same updates leaves the table unchanged.
    """
    updates = updates.select(*schemas.ORDER_SALES.fieldNames()).checkpoint()
    targets.sales.replace_keys(updates.select("order_number").distinct(), updates)
    return targets.sales.read()


def apply_order_changes(crm: CrmTables, changes: DataFrame, targets: SalesTargets, since: str, as_of: str, *,
                        seed: str = settings.SALES_SEED) -> DataFrame:
    """Bring orders created or edited after ``since`` and up to ``as_of`` into the table, whatever their age.

    ``changes`` is the CRM's log of edits.  An order number is touched if one
    of its orders was created or edited in that time.  Touched numbers are
    computed anew from all their orders since ``seed``, and go if none is
    left; all others keep their rows.  The rollups follow, and a rerun changes
    nothing.
    """
    start, end = ts_lit(since), ts_lit(as_of)
    edited = (changes.where((F.col("changed_at") > start) & (F.col("changed_at") <= end))
              .select(F.col("order_id").alias("id")).distinct())
    created = crm.crm_orders.where((F.col("created_at") > start) & (F.col("created_at") <= end))
    numbers = (crm.crm_orders.join(edited, "id", "left_semi").select("order_number")
               .union(created.select("order_number")).distinct().checkpoint())
    # The rest of the computation reads the touched orders alone.
    orders = crm.crm_orders.join(numbers, "order_number", "left_semi").select(*crm.crm_orders.columns)
    fresh = order_sales(replace(crm, crm_orders=orders), first_load_start(seed), as_of, sort=False)
    targets.sales.replace_keys(numbers, fresh)
    refresh_rollups(targets)
    return targets.sales.read()


def first_load_start(seed: str = settings.SALES_SEED) -> int:
    """Epoch second an empty table starts loading from: the seed plus one second."""
    return int(parse_utc(seed).timestamp()) + 1
