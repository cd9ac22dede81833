"""Joining small lookup tables.

Fixed catalogs (variants, statuses) have a size bound by construction and
are broadcast directly.  Tables that grow with the business (shops) are
broadcast only after their row count is checked against a limit; past it
the join stays a shuffle join, where AQE can still split a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup broadcast without question: a few MB of keys and names.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(lookup: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``lookup`` marked for broadcast when it has at most ``row_limit`` rows."""
    return F.broadcast(lookup) if lookup.limit(row_limit + 1).count() <= row_limit else lookup


def shop_names(shops: DataFrame, key: str = "shop_id", name: str = "project_name") -> DataFrame:
    """(key, name) pairs of the shops table, broadcast when small enough."""
    return broadcast_if_small(shops.select(F.col("id").alias(key), F.col("title_eng").alias(name)))
