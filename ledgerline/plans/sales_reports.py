"""Order-sales reports that read a CRM extract folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline import config, schemas
from ledgerline.operators import reconciliation
from ledgerline.operators import rollups as R
from ledgerline.operators import sales as S
from ledgerline.plans import order_sales_sync as sync
from ledgerline.plans import settings
from ledgerline.sources.month_table import MonthTable
from ledgerline.sources.tables import read_crm


def order_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per-order sales fact of the standard monthly window, oldest first."""
    return S.order_sales(read_crm(spark, folder), *settings.SALES_WINDOW)


def order_sales_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy four-column fact (lines in status 4 or 5) of the standard window."""
    return S.order_sales_legacy(read_crm(spark, folder), *settings.SALES_WINDOW)


def sales_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery positions of the standard window's facts."""
    facts = S.order_sales(read_crm(spark, folder), *settings.SALES_WINDOW, sort=False)
    return S.sales_positions(facts)


def synced_facts(spark: SparkSession, folder: str, as_of: str = settings.AS_OF) -> DataFrame:
    """The order-sales rows a sync from an empty table leaves at ``as_of``.

    From an empty table one sync loads the whole backlog, seed + 1 s to
    ``as_of``, as a single fact computation; this builds the same rows
    without writing them.
    """
    return S.order_sales(read_crm(spark, folder), sync.first_load_start(), as_of,
                         sort=False)


def orders_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily order summary per shop over the synced order-sales rows."""
    return R.orders_by_day(synced_facts(spark, folder))


def orders_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly order summary per shop over the synced order-sales rows."""
    return R.orders_by_month(synced_facts(spark, folder))


def orders_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly order summary per shop over the synced order-sales rows."""
    return R.orders_by_year(synced_facts(spark, folder))


def sync_order_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Run a sync at the standard ``as_of`` into a fresh table under the shared folder."""
    targets = sync.SalesTargets.at(spark, config.new_work_folder(spark, "order-sales"))
    return sync.sync_order_sales(read_crm(spark, folder), targets, settings.AS_OF)


def sync_order_sales_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """Run a sync of the older four-column table at the standard ``as_of`` into a fresh table."""
    table = MonthTable(spark, f"{config.new_work_folder(spark, 'order-sales')}/order_sales_legacy",
                       schemas.ORDER_SALES_LEGACY, "created_at")
    return sync.sync_order_sales_legacy(read_crm(spark, folder), table, settings.AS_OF)


def reconcile_order_sales(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every CRM order in a table synced at the standard ``as_of``, per shop and month."""
    return reconciliation.reconcile_order_sales(read_crm(spark, folder), sync.first_load_start(), settings.AS_OF)


def refresh_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Sync a fresh table at the standard ``as_of`` and return its refreshed rollups."""
    targets = sync.SalesTargets.at(spark, config.new_work_folder(spark, "order-sales"))
    sync.sync_order_sales(read_crm(spark, folder), targets, settings.AS_OF)
    return sync.read_rollups(targets)
