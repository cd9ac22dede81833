"""Reports are UTC reports whatever the session time zone is."""

from __future__ import annotations

import pytest

from ledgerline.plans import analytics_reports, call_reports, sales_reports
from tests.helpers import assert_same_rows, rows_of

REPORTS = [sales_reports.orders_by_day, sales_reports.order_sales,
           call_reports.answer_rate_by_hour, call_reports.busiest_lines_top,
           analytics_reports.cohort_retention]


@pytest.mark.parametrize("report", REPORTS, ids=lambda r: r.__name__)
def test_same_rows_in_another_zone(spark, sf0001, report):
    utc = rows_of(report(spark, sf0001))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shifted = rows_of(report(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(shifted, utc)
