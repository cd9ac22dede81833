"""Physical plans keep filters and column pruning at the scan and broadcast fixed lookups."""

from __future__ import annotations

import re

from ledgerline.operators import sales as S
from ledgerline.sources.tables import read_crm


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_order_sales_plan(spark, sf001):
    plan = _plan(S.order_sales(read_crm(spark, sf001), "2020-01-01 00:00:00", "2020-01-31 00:00:00"))
    # The time range is evaluated at the orders scan.
    assert re.search(r"DataFilters: \[isnotnull\(created_at#\d+\), \(created_at#\d+ >= 2020-01-01", plan)
    # Lines are read with the two columns the fact needs, never the whole row.
    assert re.search(r"FileScan parquet \[order_id#\d+L,item_modification_id#\d+L\]", plan)
    # The variant catalog is broadcast: no shuffle of lines on the variant id.
    assert "hashpartitioning(item_modification_id" not in plan
    assert "BroadcastHashJoin [item_modification_id" in plan
