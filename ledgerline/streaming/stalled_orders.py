"""Alerts for unfinished orders that sit in one status for too long.

The CRM's change log is read as a stream in the order in which it was written,
so a change never comes before one that an earlier micro-batch held.  Between
micro-batches only the steps that may still cause an alert are kept: an order's
last step, if it is unfinished and not yet overdue.  That is a few days' worth
of orders, however long the log is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline import schemas
from ledgerline.sources.targets import SnapshotTable
from ledgerline.streaming.ingest import read_landed, run_batches

FINISHED = (4, 5, 6)  # done, cancelled, returned
ALERT = T.StructType([
    T.StructField("change_id", T.LongType()), T.StructField("order_id", T.LongType()),
    T.StructField("status_id", T.LongType()), T.StructField("since", T.TimestampType())])
# Steps that wait, and one row without an order that holds the latest time seen; all with their micro-batch.
WAITING = T.StructType([*ALERT.fields, T.StructField("micro_batch", T.LongType())])


@dataclass
class StalledOrderTables:
    """The alerts and what the stream keeps between micro-batches."""

    alerts: SnapshotTable
    waiting: SnapshotTable

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "StalledOrderTables":
        folder = folder.rstrip("/")
        return cls(SnapshotTable(spark, f"{folder}/stalled_orders", ALERT),
                   SnapshotTable(spark, f"{folder}/waiting_steps", WAITING))


def status_steps(changes: DataFrame) -> DataFrame:
    """Real changes of an order's status; ``status_id`` is null where the new value is no whole number."""
    number = F.regexp_extract("new_value", r"^\s*([+-]?[0-9]+)\s*$", 1).try_cast("bigint")
    return (changes.where((F.col("field") == "status_id") & ~F.col("old_value").eqNullSafe(F.col("new_value")))
            .select("change_id", "order_id", number.alias("status_id"), F.col("changed_at").alias("since")))


def _seconds_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 1_000_000


def apply_changes(tables: StalledOrderTables, changes: DataFrame, micro_batch: int, limit_seconds: int) -> None:
    """Fold one micro-batch of the change log into the alerts.

    Alerts are written before the waiting steps.  A repeated micro-batch leaves
    out the alerts it wrote before, and does nothing if it had finished.
    """
    before = tables.waiting.read()
    done, seen = before.agg(F.max("micro_batch"), F.unix_micros(F.max(F.when(F.col("order_id").isNull(), F.col("since"))))).first()
    if done is not None and done >= micro_batch:
        return
    latest = changes.agg(F.unix_micros(F.max("changed_at"))).first()[0]
    if latest is None:
        return
    now = F.timestamp_micros(F.lit(max(latest, seen or latest)))
    following = Window.partitionBy("order_id").orderBy("since", "change_id")
    steps = (before.where(F.col("order_id").isNotNull()).select(*ALERT.names).unionByName(status_steps(changes))
             .withColumn("next_at", F.lead("since").over(following))
             .where(F.col("status_id").isNotNull() & ~F.col("status_id").isin(*FINISHED))
             .withColumn("overdue", _seconds_between(F.col("since"), F.coalesce("next_at", now)) > limit_seconds)
             .checkpoint())
    known = tables.alerts.read().select("change_id")
    tables.alerts.append(steps.where("overdue").join(known, "change_id", "left_anti"))
    mark = changes.sparkSession.range(1).select(now.alias("since"))
    tables.waiting.overwrite(steps.where(~F.col("overdue") & F.col("next_at").isNull()).select(*ALERT.names)
                             .unionByName(mark, allowMissingColumns=True).withColumn("micro_batch", F.lit(micro_batch)))


def start_stalled_orders(spark: SparkSession, source: str, tables: StalledOrderTables, checkpoint: str, *,
                         limit_days: int = 7, available_now: bool = True,
                         files_per_trigger: int | None = None) -> StreamingQuery:
    """Watch the landed change log; ``tables`` and ``checkpoint`` belong together."""
    stream = read_landed(spark, source, schemas.ORDER_CHANGES, files_per_trigger)
    return run_batches(stream, lambda df, number: apply_changes(tables, df, number, limit_days * 86_400),
                       checkpoint, available_now)
