"""Predictive reports: order cancellation risk and daily revenue forecast.

The cancellation model is a Spark ML pipeline (feature assembly and a
logistic regression that standardises internally) trained where the data
lives.  Features of an order use only its own header and lines and the
customer's earlier orders, never its own status or anything created after it.  The revenue forecast is a
seasonal-level model computed with aggregates per shop.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.calendar import iso_weekday, ts_lit, utc_date, utc_hour_of_epoch
from ledgerline.functions.keys import phone_digits
from ledgerline.sources.tables import CrmTables

CANCELLED_STATUS = 5
FINAL_STATUSES = (3, 4, 5, 6)   # shipped, done, cancelled, returned


def prior_orders(orders: DataFrame) -> DataFrame:
    """Add each order's count of the customer's earlier orders and earlier cancellations.

    A distributed prefix sum in two passes, so a customer with a very large
    share of orders never becomes one window: counts inside each (customer,
    month) come from a window over that month; the months before come from
    per-month totals accumulated over the customer's months (one row per
    month) and joined back.  Orders without a phone have no earlier orders.
    """
    cancelled = (F.col("status_id") == CANCELLED_STATUS).cast("int")
    keyed = orders.withColumn("month", F.trunc(utc_date(F.col("created_at")), "month"))
    # Orders without a phone are their own customer, so they never pile up
    # in one window partition.
    who = F.coalesce(F.col("customer"), F.concat(F.lit("#"), F.col("id").cast("string")))
    in_month = (Window.partitionBy(who, "month").orderBy("created_at", "id")
                .rowsBetween(Window.unboundedPreceding, -1))
    local = (keyed.withColumn("n_local", F.count(F.lit(1)).over(in_month))
             .withColumn("c_local", F.coalesce(F.sum(cancelled).over(in_month), F.lit(0))))
    months = keyed.where(F.col("customer").isNotNull()).groupBy("customer", "month").agg(
        F.count(F.lit(1)).alias("n"), F.sum(cancelled).alias("c"))
    before = Window.partitionBy("customer").orderBy("month").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = months.select("customer", "month",
                            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
                            F.coalesce(F.sum("c").over(before), F.lit(0)).alias("c_before"))
    with_offsets = local.join(offsets, ["customer", "month"], "left")
    known = F.col("customer").isNotNull()
    return with_offsets.select(
        *orders.columns,
        F.when(known, F.col("n_before") + F.col("n_local")).otherwise(0).cast("double")
        .alias("prior_orders"),
        F.when(known, F.col("c_before") + F.col("c_local")).otherwise(0).cast("double")
        .alias("prior_cancelled"))


def order_features(crm: CrmTables) -> DataFrame:
    """One feature row per order with a created_at."""
    orders = crm.crm_orders.where(F.col("created_at").isNotNull())
    costs = F.broadcast(crm.variants.select(F.col("id").alias("item_modification_id"), "prime_cost"))
    lines = (crm.order_lines.join(costs, "item_modification_id", "left")
             .groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"),
                                      F.sum("prime_cost").alias("cogs")))
    feats = (prior_orders(orders.withColumn("customer", phone_digits(F.col("phone_key"))))
             .join(lines.withColumnRenamed("order_id", "id"), "id", "left"))
    amount = F.coalesce(F.col("order_sum").cast("double"), F.lit(0.0))
    return feats.select(
        "id", "created_at", "status_id",
        F.log1p(F.greatest(amount, F.lit(0.0))).alias("log_sum"),
        (amount <= 0).cast("double").alias("non_positive_sum"),
        F.col("dop_trata").isNull().cast("double").alias("no_extra"),
        F.log1p(F.greatest(F.coalesce(F.col("dop_trata").cast("double"), F.lit(0.0)), F.lit(0.0)))
        .alias("log_extra"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("double").alias("lines"),
        (F.coalesce(F.col("cogs").cast("double"), F.lit(0.0)) / F.greatest(amount, F.lit(1.0)))
        .alias("cost_ratio"),
        F.col("customer").isNull().cast("double").alias("no_phone"),
        F.col("phone_key").startswith("+").cast("double").alias("intl_phone"),
        F.log1p("prior_orders").alias("log_prior"),
        (F.col("prior_cancelled") / F.greatest(F.col("prior_orders"), F.lit(1.0))).alias("cancel_rate"),
        (F.length("client_name") > 40).cast("double").alias("long_name"),
        F.coalesce(F.col("shop_id"), F.lit(0)).cast("double").alias("shop"),
        iso_weekday(utc_date(F.col("created_at"))).cast("double").alias("weekday"),
        # Hour of the UTC day in 3-hour blocks: night orders behave differently.
        F.floor(utc_hour_of_epoch(F.unix_seconds("created_at")) / 3).cast("double").alias("hour_block"),
        # Order value in half-e-fold bands, so large orders can differ non-linearly.
        F.least(F.greatest(F.floor(F.log1p(F.greatest(amount, F.lit(0.0))) * 2) - 12, F.lit(0)),
                F.lit(8)).cast("double").alias("value_band"),
    ).fillna(0.0)


NUMERIC = ["log_sum", "non_positive_sum", "no_extra", "log_extra", "lines", "cost_ratio",
           "no_phone", "intl_phone", "log_prior", "cancel_rate", "long_name"]
CATEGORICAL = ["shop", "weekday", "hour_block", "value_band"]


def cancellation_scores(crm: CrmTables, train_before: str, score_from: str,
                        score_to: str) -> DataFrame:
    """p_cancel for labelled orders created from ``score_from`` to ``score_to``."""
    feats = order_features(crm).where(F.col("status_id").isin(*FINAL_STATUSES)).withColumn(
        "label", (F.col("status_id") == CANCELLED_STATUS).cast("double"))
    train = feats.where(F.col("created_at") < ts_lit(train_before))
    score = feats.where(F.col("created_at").between(ts_lit(score_from), ts_lit(score_to)))
    pipeline = Pipeline(stages=[
        OneHotEncoder(inputCols=CATEGORICAL, outputCols=[c + "_vec" for c in CATEGORICAL],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC + [c + "_vec" for c in CATEGORICAL],
                        outputCol="features"),
        # The regression standardises features internally.
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                           maxIter=100),
    ])
    # The fit passes over the training rows several times; keep them cached
    # for the fit only (scoring recomputes its own rows once).
    train = train.persist()
    try:
        model = pipeline.fit(train)
    finally:
        train.unpersist()
    return model.transform(score).select(
        F.col("id").alias("order_id"),
        vector_to_array("probability")[1].alias("p_cancel"))


def revenue_forecast(facts: DataFrame, train_before: str, horizon_days: int,
                     min_facts: int = 3000, level_days: int = 112,
                     season_weeks: int = 16) -> DataFrame:
    """Daily revenue forecast per shop for ``horizon_days`` from ``train_before``.

    forecast = level x weekday factor, where level is the mean daily revenue
    of the last ``level_days`` days and the factor is the weekday's mean over
    the last ``season_weeks`` weeks relative to the overall mean then.  Days
    without facts count as zero revenue.
    """
    start = F.lit(train_before[:10]).cast("date")
    train = facts.where((F.col("created_at") < ts_lit(train_before))
                        & F.col("project_name").isNotNull())
    shops = (train.groupBy(F.col("project_name").alias("shop")).agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") >= min_facts).select("shop"))
    daily = (train.groupBy(F.col("project_name").alias("shop"),
                           utc_date(F.col("created_at")).alias("day"))
             .agg(F.coalesce(F.sum("order_sum"), F.lit(0)).cast("double").alias("revenue"))
             .join(shops, "shop", "left_semi"))
    season_start = F.date_sub(start, 7 * season_weeks)
    recent = daily.where(F.col("day") >= season_start)
    level = (recent.where(F.col("day") >= F.date_sub(start, level_days))
             .groupBy("shop").agg((F.sum("revenue") / F.lit(level_days)).alias("level")))
    overall = recent.groupBy("shop").agg((F.sum("revenue") / F.lit(7 * season_weeks)).alias("mean"))
    by_weekday = (recent.groupBy("shop", iso_weekday(F.col("day")).alias("weekday"))
                  .agg((F.sum("revenue") / F.lit(season_weeks)).alias("wmean")))
    days = shops.select("shop", F.explode(F.sequence(
        start, F.date_add(start, horizon_days - 1))).alias("day"))
    out = (days.withColumn("weekday", iso_weekday(F.col("day")))
           .join(level, "shop", "left").join(overall, "shop", "left")
           .join(by_weekday, ["shop", "weekday"], "left"))
    factor = F.when(F.col("mean") > 0, F.coalesce(F.col("wmean"), F.lit(0.0)) / F.col("mean")).otherwise(1.0)
    return out.select("shop", "day", F.greatest(
        F.coalesce(F.col("level"), F.lit(0.0)) * factor, F.lit(0.0)).alias("forecast"))
