"""Order headers through time, from the CRM's change log.

``order_changes`` has one row per edited column: order_id, changed_at, field,
old_value and new_value as text.  The orders table holds the state after the
last edit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerline.functions.calendar import epoch_date, ts_lit, utc_month
from ledgerline.operators.lookups import shop_names
from ledgerline.operators.quantiles import median_and_p90

# Columns the CRM lets users edit; the other columns of an order never change.
EDITABLE = ("phone_key", "client_name", "order_sum", "dop_trata", "status_id")


def orders_as_of(orders: DataFrame, changes: DataFrame, moment: str) -> DataFrame:
    """Orders created up to ``moment`` as their headers stood then.

    An edited column takes the old value of its first edit after the moment.
    Text that is no number gives null in a numeric column.  The edits are one
    small aggregate per order, so the orders are joined once.
    """
    later = changes.where((F.col("changed_at") > ts_lit(moment)) & F.col("field").isin(*EDITABLE))
    first = F.struct("changed_at", "change_id")
    undone = later.groupBy(F.col("order_id").alias("id")).agg(*(
        F.min_by(F.when(F.col("field") == name, F.struct("old_value")),
                 F.when(F.col("field") == name, first)).alias(f"{name}_before") for name in EDITABLE))
    joined = orders.where(F.col("created_at") <= ts_lit(moment)).join(undone, "id", "left")

    def then(name: str, kind: str) -> Column:
        before = F.col(f"{name}_before.old_value")
        value = before if kind == "string" else F.trim(before).try_cast(kind)
        return F.when(F.col(f"{name}_before").isNotNull(), value).otherwise(F.col(name)).alias(name)

    return joined.select(*(then(c, t) if c in EDITABLE else F.col(c) for c, t in orders.dtypes))


def edits_missed_by_restatement(orders: DataFrame, changes: DataFrame, as_of: str, months: int) -> DataFrame:
    """Orders edited when they were already older than the restatement horizon of ``months``.

    A restatement at the time of the edit no longer takes such an order in.
    Rows saved without a change are no edits.
    """
    edits = changes.where((F.col("changed_at") <= ts_lit(as_of)) & ~F.col("old_value").eqNullSafe(F.col("new_value")))
    changed = F.unix_seconds("changed_at")
    # The same UTC time of day, ``months`` calendar months earlier.
    horizon = (F.unix_date(F.add_months(epoch_date(changed), -months)).cast("long") * 86_400
               + F.pmod(changed, F.lit(86_400)))
    known = orders.where(F.col("created_at").isNotNull()).select(
        F.col("id").alias("order_id"), "order_number", "created_at").distinct()
    return (edits.join(known, "order_id").where(F.unix_micros("created_at") <= horizon * 1_000_000)
            .groupBy("order_id", "order_number", "created_at")
            .agg(F.count(F.lit(1)).alias("missed_edits"), F.min("changed_at").alias("first_missed_at"),
                 F.max("changed_at").alias("last_missed_at"), F.sort_array(F.collect_set("field")).alias("fields")))


def order_versions(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Every state an order header has had, with the time it held.

    ``valid_to`` is the start of the next version, null for the present one.
    Edits up to the order's creation belong to version 1, and an edit that
    leaves the header as it was starts none.  Orders without a creation time
    are left out.  A state at a moment is what ``orders_as_of`` gives for it:
    each column takes the old value of its next edit, or its present value.
    """
    created = orders.where(F.col("created_at").isNotNull()).select(
        F.col("id").alias("order_id"), F.col("created_at").alias("valid_from"), *EDITABLE)
    edits = changes.where(F.col("field").isin(*EDITABLE)).groupBy("order_id", "changed_at").agg(*(
        F.min_by(F.when(F.col("field") == name, F.struct("old_value")),
                 F.when(F.col("field") == name, F.col("change_id"))).alias(f"{name}_before") for name in EDITABLE))
    edited = (created.join(edits, "order_id").where(F.col("changed_at") > F.col("valid_from"))
              .withColumn("valid_from", F.col("changed_at")).drop("changed_at"))
    moments = created.unionByName(edited, allowMissingColumns=True)
    after = (Window.partitionBy("order_id").orderBy(F.desc("valid_from"))
             .rowsBetween(Window.unboundedPreceding, -1))
    kinds = dict(orders.dtypes)

    def then(name: str) -> Column:
        undone = F.last(f"{name}_before", ignorenulls=True).over(after)
        value = undone["old_value"] if kinds[name] == "string" else F.trim(undone["old_value"]).try_cast(kinds[name])
        return F.when(undone.isNotNull(), value).otherwise(F.col(name)).alias(name)

    in_order = Window.partitionBy("order_id").orderBy("valid_from")
    states = moments.select("order_id", "valid_from", *map(then, EDITABLE))
    return (_starts(states, in_order, *EDITABLE)
            .select("order_id", F.row_number().over(in_order).alias("version"), "valid_from",
                    F.lead("valid_from").over(in_order).alias("valid_to"), *EDITABLE))


def _starts(rows: DataFrame, in_order: WindowSpec, *columns: str) -> DataFrame:
    """The rows that differ in any of the columns from the row before them."""
    state = F.struct(*columns)
    return (rows.withColumn("_before", F.lag(state).over(in_order))
            .where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(state)).drop("_before"))


def fulfilment_times(versions: DataFrame, orders: DataFrame, shops: DataFrame, statuses: DataFrame) -> DataFrame:
    """How long orders stay in a status, per shop, month in which the stay began, and status.

    A stay runs over all successive versions with one status, whatever else was
    edited meanwhile.  Open stays are counted but have no length yet.
    """
    in_order = Window.partitionBy("order_id").orderBy("valid_from")
    stays = _starts(versions.select("order_id", "valid_from", "status_id"), in_order, "status_id").withColumn(
        "seconds", F.unix_seconds(F.lead("valid_from").over(in_order)) - F.unix_seconds("valid_from"))
    slugs = F.broadcast(statuses.select(F.col("id").alias("status_id"), F.col("slug").alias("order_status")))
    named = (stays.join(orders.select(F.col("id").alias("order_id"), "shop_id"), "order_id")
             .join(shop_names(shops, name="shop"), "shop_id", "left").join(slugs, "status_id", "left")
             .select(F.struct("shop", utc_month(F.col("valid_from")).alias("month"), "order_status").alias("place"), "seconds"))
    counts = named.groupBy("place").agg(
        F.count(F.lit(1)).alias("stays"), F.count_if(F.col("seconds").isNull()).alias("open_stays"))
    return counts.join(median_and_p90(named, "place", "seconds", bucket_size=3600), "place", "left").select(
        "place.*", "stays", "open_stays", F.col("median").alias("median_seconds"),
        F.col("p90").cast("double").alias("p90_seconds"))
