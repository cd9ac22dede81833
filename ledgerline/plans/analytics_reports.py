"""Customer, quality, basket, revenue and model reports: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import ads as A
from ledgerline.operators import baskets as B
from ledgerline.operators import customers as CU
from ledgerline.operators import margins
from ledgerline.operators import models as M
from ledgerline.operators import order_history as H
from ledgerline.operators import quality as Q
from ledgerline.operators import sales as S
from ledgerline.operators import sales_analytics as SA
from ledgerline.plans import settings
from ledgerline.sources.tables import read_ad_responses, read_crm, read_table

# Reporting day the segmentation measures recency to.
SEGMENT_DAY = "2020-07-01"
# Cancellation model: train before, score within (UTC, inclusive).
MODEL_TRAIN_BEFORE = "2020-01-01 00:00:00"
MODEL_SCORE = ("2020-01-01 00:00:00", "2020-05-31 23:59:59")
# Revenue forecast: history before this instant, forecast for the 30 days from it.
FORECAST_FROM = "2020-06-01 00:00:00"
FORECAST_DAYS = 30
# Moment to which past order headers are rebuilt.
HEADERS_AT = "2020-01-01 00:00:00"


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "crm_orders")


def _facts(spark: SparkSession, folder: str) -> DataFrame:
    return S.order_sales(read_crm(spark, folder), *settings.HISTORY, sort=False)


def _chosen(spark: SparkSession, folder: str) -> DataFrame:
    return A.chosen_until(read_ad_responses(spark, folder), settings.YESTERDAY)


def _attribution(spark, folder):
    return A.attribution_rows(_chosen(spark, folder))


def _costs(spark, folder):
    return A.cost_rows(_chosen(spark, folder))


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer phone: orders, first and last order, total spent, shops, cancellations."""
    return CU.customer_lifetime_value(_orders(spark, folder))


def new_vs_returning_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: ordering customers, how many were new and how many returned."""
    return CU.new_vs_returning_customers(_orders(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each first-order cohort ordering again N months later."""
    return CU.cohort_retention(_orders(spark, folder))


def order_status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per shop, month and status, with the status share of the month."""
    crm = read_crm(spark, folder)
    return CU.order_status_funnel(crm.crm_orders, crm.shops, crm.order_statuses)


def order_sum_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and upper quantiles of order value per shop and month."""
    crm = read_crm(spark, folder)
    return CU.order_sum_quantiles(crm.crm_orders, crm.shops)


def customer_identity_components(spark: SparkSession, folder: str) -> DataFrame:
    """Orders grouped into customers through shared phones and in-shop names."""
    return CU.identity_components(_orders(spark, folder))


def customer_segments_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Four recency/frequency/spend segments of customers (k-means)."""
    return CU.customer_segments(_orders(spark, folder), SEGMENT_DAY)


def crm_snapshot_check(spark: SparkSession, folder: str) -> DataFrame:
    """Broken references and duplicates of a CRM extract, ten counts."""
    return Q.crm_snapshot_check(read_crm(spark, folder))


def duplicate_order_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Order numbers carried by more than one CRM order."""
    return Q.duplicate_order_numbers(_orders(spark, folder))


def orphan_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines that point to no order header."""
    crm = read_crm(spark, folder)
    return Q.orphan_order_lines(crm.order_lines, crm.crm_orders)


def lines_missing_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly share of order lines without a known cost of goods."""
    return Q.lines_missing_cost(read_crm(spark, folder))


def top_variants_by_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's ten variants with most order lines."""
    return Q.top_variants_by_lines(read_crm(spark, folder))


def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of up to three variants bought together in at least 0.5% of orders."""
    crm = read_crm(spark, folder)
    return B.frequent_itemsets(crm.order_lines, crm.variants)


def basket_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 variant pairs found together in most orders."""
    crm = read_crm(spark, folder)
    return B.basket_pairs(crm.order_lines, crm.variants)


def sales_rolling_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue per shop with its trailing seven-day total."""
    return SA.sales_rolling_7d(_facts(spark, folder))


def month_over_month_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue per shop and its growth over the previous month."""
    return SA.month_over_month_growth(_facts(spark, folder))


def cancellation_rate_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Share of attributed orders that end cancelled, per shop and ad source."""
    return SA.cancellation_rate_by_source(_facts(spark, folder), _attribution(spark, folder))


def shop_month_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly profit and loss per shop: revenue, cost of goods, extras, ad spend."""
    return SA.shop_month_pnl(_facts(spark, folder), _costs(spark, folder))


def ad_roas_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of attributed orders against ad cost, per shop, source and month."""
    return SA.ad_roas_by_source(_facts(spark, folder), _attribution(spark, folder),
                                _costs(spark, folder))


def cost_per_attributed_order(spark: SparkSession, folder: str) -> DataFrame:
    """Daily ad cost per attributed order of each shop."""
    return SA.cost_per_attributed_order(_attribution(spark, folder), _costs(spark, folder))


def unattributed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of shops with ad analytics that no ad source claims."""
    return SA.unattributed_orders(_facts(spark, folder), _attribution(spark, folder))


def attribution_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Attributed order ids that name no CRM order."""
    return SA.attribution_orphans(_attribution(spark, folder), _orders(spark, folder))


def ad_cost_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Days whose ad spend departs from the previous four weeks by over 3 sd."""
    return SA.ad_cost_anomalies(_costs(spark, folder))


def cancellation_model(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellation probability of recent orders from a model trained on older ones."""
    return M.cancellation_scores(read_crm(spark, folder), MODEL_TRAIN_BEFORE, *MODEL_SCORE)


def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue forecast of each large shop for the month after the history."""
    return M.revenue_forecast(_facts(spark, folder), FORECAST_FROM, FORECAST_DAYS)


def orders_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Order headers as they stood at the start of 2020, rebuilt from the change log."""
    return H.orders_as_of(_orders(spark, folder), read_table(spark, folder, "order_changes"), HEADERS_AT)


def stale_restatement_window(spark: SparkSession, folder: str) -> DataFrame:
    """Orders edited too late for a six-month restatement to absorb the edit."""
    return H.edits_missed_by_restatement(_orders(spark, folder), read_table(spark, folder, "order_changes"),
                                         settings.AS_OF, settings.RESTATE_MONTHS)


def customer_acquisition_return(spark: SparkSession, folder: str) -> DataFrame:
    """What new customers cost per ad source and month, and what they have spent since."""
    return SA.customer_acquisition_return(CU.customer_orders(_orders(spark, folder)), read_table(spark, folder, "shops"),
                                          _attribution(spark, folder), _costs(spark, folder))


def product_margins(spark: SparkSession, folder: str) -> DataFrame:
    """What each product earned per month, after cost of goods."""
    return margins.product_margins(read_crm(spark, folder))
