"""The monthly table: what a change writes, what readers see, and what its scans open."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.calendar import ts_lit
from ledgerline.sources import month_table

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("at", T.TimestampType())])
CUTOFF = dt.datetime(2020, 2, 10, 12, tzinfo=dt.timezone.utc)


def _rows(spark, *rows):
    return spark.createDataFrame([(i, at and dt.datetime.fromisoformat(at)) for i, at in rows], SCHEMA)


@pytest.fixture()
def table(spark, workdir):
    made = month_table.MonthTable(spark, f"{workdir}/t", SCHEMA, "at")
    made.overwrite(_rows(spark, (1, "2020-01-05"), (2, "2020-02-10 12:00:00"), (3, "2020-02-10 12:00:01"),
                         (4, "2020-03-01"), (5, None)))
    return made


def _ids(rows):
    return sorted(row.id for row in rows.collect())


def _files(table):
    return set(glob.glob(f"{table.path}/data/*/*/*.parquet"))


def test_delete_after_writes_no_row(spark, table):
    reader, files = table.read(), _files(table)
    table.replace_after(CUTOFF)
    assert _ids(table.read()) == [1, 2, 5] and _files(table) == files
    assert _ids(reader) == [1, 2, 3, 4, 5]
    assert [part.month for part in sorted(table.parts())] == ["2020-01-01", "2020-02-01", month_table.NO_MONTH]


def test_replacement_writes_new_rows_only(spark, table):
    files = _files(table)
    table.replace_after(CUTOFF, _rows(spark, (6, "2020-02-11"), (7, "2020-04-01")))
    assert _ids(table.read()) == [1, 2, 5, 6, 7]
    assert {f.rsplit("/", 2)[1] for f in _files(table) - files} == {"month=2020-02-01", "month=2020-04-01"}
    # An earlier cutoff in the same month ends both of its parts, a later one changes nothing.
    table.replace_after(CUTOFF.replace(day=20))
    assert _ids(table.read()) == [1, 2, 5, 6]
    table.replace_after(CUTOFF.replace(day=1))
    assert _ids(table.read()) == [1, 5]
    assert len(table.unused_folders()) == 2 and len(table.unused_folders(keep=9)) == 0


def test_keys_replaced_in_their_months(spark, table):
    keys = spark.createDataFrame([(2,), (4,), (5,), (9,)], "id long")
    table.replace_keys(keys, _rows(spark, (2, "2020-01-20"), (9, "2020-05-01")))
    assert _ids(table.read()) == [1, 2, 3, 9]
    assert table.read().where("id = 2").first().at == dt.datetime(2020, 1, 20)


def test_time_bounds_become_partition_filters(table):
    found = table.between(ts_lit("2020-02-10 12:00:01"), ts_lit("2020-03-31 00:00:00"))
    assert _ids(found) == [3, 4]
    plan = found._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "2020-02-01" in filters and "2020-03-01" in filters
    assert _ids(table.between(None, None)) == [1, 2, 3, 4, 5]


def test_months_in_many_parts_are_joined(spark, table, monkeypatch):
    monkeypatch.setattr(month_table, "MOST_PARTS", 2)
    table.replace_after(CUTOFF)
    for number in (10, 11, 12):
        table.append(_rows(spark, (number, "2020-02-15")))
    assert _ids(table.read()) == [1, 2, 5, 10, 11, 12]
    assert len([part for part in table.parts() if part.month == "2020-02-01"]) <= 2


def test_empty_table(spark, workdir):
    table = month_table.MonthTable(spark, f"{workdir}/t", SCHEMA, "at")
    table.replace_after(CUTOFF)
    table.replace_keys(spark.createDataFrame([(1,)], "id long"), _rows(spark))
    assert _ids(table.read()) == [] and _ids(table.between(F.lit(None).cast("timestamp"), None)) == []
