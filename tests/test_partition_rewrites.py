"""Partition rewrites leave no old rows behind, and global positions are complete."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T
from ledgerline.sources.targets import SnapshotTable

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("day", T.DateType())])


def _table(spark, folder):
    return SnapshotTable(spark, f"{folder}/t", SCHEMA, {"month": ("day", lambda day: F.date_format(day, "yyyy-MM"))})


def _rows(spark, *rows):
    return spark.createDataFrame([(i, dt.date(2020, m, 1)) for i, m in rows], SCHEMA)


def _ids(table):
    return sorted((r.id, r.day.month) for r in table.read().collect())


def test_row_moved_to_another_month_appears_once(spark, workdir):
    table = _table(spark, workdir)
    table.overwrite(_rows(spark, (1, 1), (2, 2)))
    table.replace_keys(spark.createDataFrame([(1,)], "id long"), _rows(spark, (1, 3)))
    assert _ids(table) == [(1, 3), (2, 2)]


def test_keys_replaced_by_nothing_disappear(spark, workdir):
    table = _table(spark, workdir)
    table.overwrite(_rows(spark, (1, 1), (2, 2)))
    table.replace_keys(spark.createDataFrame([(1,)], "id long"), _rows(spark))
    assert _ids(table) == [(2, 2)]
    table.append(_rows(spark, (5, 1)))
    assert _ids(table) == [(2, 2), (5, 1)]


def test_reloaded_month_without_rows_is_empty(spark, workdir):
    table = _table(spark, workdir)
    table.overwrite(_rows(spark, (1, 1), (2, 2), (3, 2)))
    table.replace_in_partitions(F.col("month") == "2020-02", F.month("day") == 2, _rows(spark))
    assert _ids(table) == [(1, 1)]
