"""Differences between two snapshots of a reporting table.

Restatements and upserts rewrite rows in place; auditing what they changed
means comparing the snapshot before with the snapshot after.  The
comparison is one full outer join on the key (both sides shuffle once on
it) and a null-safe comparison of every other column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_changes(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """Rows added, removed or changed between two snapshots, keyed by ``keys``.

    Columns: the keys, ``change`` ('added', 'removed' or 'changed') and
    ``changed_columns`` (names of the non-key columns whose values differ,
    nulls compared as equal; empty for added and removed rows).  Unchanged
    rows are not returned.
    """
    values = [c for c in before.columns if c not in keys]
    b = before.select(*keys, F.struct(*values).alias("_b"), F.lit(True).alias("_in_b"))
    a = after.select(*keys, F.struct(*values).alias("_a"), F.lit(True).alias("_in_a"))
    joined = b.join(a, [b[k].eqNullSafe(a[k]) for k in keys], "full")
    key_cols = [F.coalesce(b[k], a[k]).alias(k) for k in keys]
    differing = F.filter(
        F.array(*[F.when(~F.col("_b")[c].eqNullSafe(F.col("_a")[c]), F.lit(c)) for c in values]),
        lambda name: name.isNotNull())
    change = (F.when(F.col("_in_a").isNull(), "removed")
              .when(F.col("_in_b").isNull(), "added")
              .when(F.size(differing) > 0, "changed"))
    empty = F.array().cast("array<string>")
    return (joined.select(*key_cols, change.alias("change"),
                          F.when(change == "changed", differing).otherwise(empty)
                          .alias("changed_columns"))
            .where(F.col("change").isNotNull()))
