"""SQL statements of expected results, shipped beside the operators, used to test them.

Each ``.sql`` file next to an operator module states, in plain SQL over the
input tables, what one standard report returns.  Tests run it with DuckDB
over the same Parquet files and compare the rows with the Spark result.
"""

from __future__ import annotations

from importlib import resources

# Report name -> SQL file in ledgerline/operators.
SQL_FILES = {
    "order_sales": "order_sales_window.sql",
    "order_sales_legacy": "order_sales_legacy_window.sql",
    "orders_by_day": "orders_by_day_synced.sql",
    "sync_order_sales_legacy": "order_sales_legacy_synced.sql",
    "reconcile_order_sales": "order_reconciliation.sql",
    "customer_lifetime_value": "customer_lifetime_value.sql",
    "duplicate_order_numbers": "duplicate_order_numbers.sql",
    "orphan_order_lines": "orphan_order_lines.sql",
    "lines_missing_cost": "lines_missing_cost.sql",
    "top_variants_by_lines": "top_variants_by_lines.sql",
    "order_status_funnel": "order_status_funnel.sql",
    "new_vs_returning_customers": "new_vs_returning_customers.sql",
    "cohort_retention": "cohort_retention.sql",
    "crm_snapshot_check": "crm_snapshot_check.sql",
}


def sql_text(file_name: str) -> str:
    """The text of one SQL file."""
    return resources.files("ledgerline.operators").joinpath(file_name).read_text()


def all_sql() -> dict[str, str]:
    """Report name -> SQL text of its expected result."""
    return {name: sql_text(file_name) for name, file_name in SQL_FILES.items()}
