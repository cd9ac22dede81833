"""Reports on how orders changed and who was in touch: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline import config, schemas
from ledgerline.operators import contacts
from ledgerline.operators import order_history as H
from ledgerline.operators.calls import calls_table
from ledgerline.sources.tables import read_call_batches, read_crm, read_table
from ledgerline.sources.targets import SnapshotTable


def refresh_order_history(orders: DataFrame, changes: DataFrame, history: SnapshotTable) -> DataFrame:
    """Publish the history of order headers as a new snapshot of its table."""
    history.overwrite(H.order_versions(orders, changes))
    return history.read()


def order_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history table of order headers, one row per version."""
    table = SnapshotTable(spark, config.new_work_folder(spark, "order-history"), schemas.ORDER_HISTORY)
    return refresh_order_history(
        read_table(spark, folder, "crm_orders"), read_table(spark, folder, "order_changes"), table)


def fulfilment_times(spark: SparkSession, folder: str) -> DataFrame:
    """How long orders stay in each status, per shop and month."""
    crm = read_crm(spark, folder)
    return H.fulfilment_times(order_history(spark, folder), crm.crm_orders, crm.shops, crm.order_statuses)


def customer_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's orders and calls in one history, with the order each contact led up to."""
    return contacts.customer_timeline(
        read_table(spark, folder, "crm_orders"), calls_table(read_call_batches(spark, folder)))
