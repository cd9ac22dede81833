"""A table of dated rows that is changed month by month and read as it was published last.

Every write puts its rows into a new folder, one part per month.  A manifest
names the parts that make up the table, and for each the time up to which its
rows count, so rows after a cutoff are deleted by a manifest entry instead of a
rewrite.  The manifest is a small snapshot table of its own: a change appears
at once when its snapshot is committed, months that it does not touch keep
their files, and a reader of an older manifest still finds everything.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.calendar import ts_lit, utc_month
from ledgerline.sources.targets import SnapshotTable, prepared, within

MANIFEST = T.StructType([
    T.StructField("month", T.StringType()), T.StructField("piece", T.StringType()),
    T.StructField("until", T.LongType())])
#: A month in more parts than this is written anew as one part when it is changed next.
MOST_PARTS = 8
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"


class Part(NamedTuple):
    """The rows of one month that one write left; ``until`` is the last epoch second that counts."""

    month: str
    piece: str
    until: int | None = None


class MonthTable:
    """A reporting table in monthly parts by the timestamp column ``dated``; rows without one have a part too."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, dated: str):
        self.spark, self.path, self.schema, self.dated = spark, path.rstrip("/"), schema, dated
        self.partitions: dict[str, tuple[str, Callable]] = {"month": (dated, utc_month)}
        self.manifest = SnapshotTable(spark, f"{self.path}/manifest", MANIFEST)

    # -- reading ---------------------------------------------------------------
    def parts(self) -> list[Part]:
        """The parts of the table as published last: at most MOST_PARTS and one for each month."""
        return [Part(*row) for row in self.manifest.read().collect()]

    def read(self) -> DataFrame:
        """The table as published last, or an empty one."""
        return self._stored(self.parts()).select(*self.schema.fieldNames())

    def between(self, low: Column | None, high: Column | None) -> DataFrame:
        """The rows dated within the bounds, both inclusive, from the months that can hold them."""
        return within(self._stored(self.parts()), self.partitions, low, high).select(*self.schema.fieldNames())

    def _folder(self, part: Part) -> str:
        return f"{self.path}/data/piece={part.piece}/month={part.month}"

    def _stored(self, parts: list[Part]) -> DataFrame:
        """The rows that count in the given parts, with their month."""
        schema = T.StructType(self.schema.fields + [T.StructField(c, T.StringType()) for c in ("piece", "month")])
        if not parts:
            return self.spark.createDataFrame([], schema)
        stored = (self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
                  .parquet(*map(self._folder, parts)))
        deleted = [(F.col("piece") == p.piece) & (F.col("month") == p.month) & (F.col(self.dated) > ts_lit(p.until))
                   for p in parts if p.until is not None]
        return stored.where(~F.coalesce(reduce(Column.__or__, deleted), F.lit(False))) if deleted else stored

    # -- writing ---------------------------------------------------------------
    def overwrite(self, rows: DataFrame) -> None:
        """Publish ``rows`` as the whole table."""
        self._publish(self._write(rows))

    def append(self, rows: DataFrame) -> None:
        """Add rows; no stored file changes."""
        self._publish(self.parts() + self._write(rows))

    def replace_after(self, cutoff: datetime, rows: DataFrame | None = None) -> None:
        """Delete what is dated after ``cutoff`` and add ``rows`` in its place, in one step.

        Later months leave the manifest, the cutoff's own month gets an end
        time, and no row that stays is written again.  Undated rows stay.
        """
        last, month = int(cutoff.timestamp()), cutoff.strftime("%Y-%m-01")
        kept = [part if part.month != month else part._replace(until=last if part.until is None else min(last, part.until))
                for part in self.parts() if part.month == NO_MONTH or part.month <= month]
        self._publish(kept + (self._write(rows) if rows is not None else []))

    def replace_keys(self, keys: DataFrame, rows: DataFrame) -> None:
        """Replace every row whose key is among ``keys`` by ``rows``.

        Months that hold such a row are written anew without it; others only
        receive their new rows.
        """
        parts = self.parts()
        found = self._stored(parts).select("month", *keys.columns).join(keys, keys.columns, "left_semi")
        months = {row.month or NO_MONTH for row in found.select("month").distinct().collect()}
        touched = [part for part in parts if part.month in months]
        kept = self._stored(touched).select(*self.schema.fieldNames()).join(keys, keys.columns, "left_anti")
        self._publish([part for part in parts if part.month not in months]
                      + self._write(kept.select(*self.schema.fieldNames()).unionByName(rows.select(*kept.columns))
                                    if touched else rows))

    def _write(self, rows: DataFrame) -> list[Part]:
        """Write rows into a folder of their own; few files a month, and large months in several."""
        piece = uuid.uuid4().hex[:12]
        (prepared(rows, self.schema, self.partitions).hint("rebalance", F.col("month"))
         .write.partitionBy("month").parquet(f"{self.path}/data/piece={piece}"))
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.path}/data/piece={piece}")
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [status.getPath().getName() for status in files.listStatus(folder)]
        return [Part(name.removeprefix("month="), piece) for name in names if name.startswith("month=")]

    def _publish(self, parts: list[Part]) -> None:
        """Make the given parts the table, after joining those of months in too many."""
        crowded = {month for month, count in Counter(part.month for part in parts).items() if count > MOST_PARTS}
        if crowded:
            parts = ([part for part in parts if part.month not in crowded]
                     + self._write(self._stored([part for part in parts if part.month in crowded])))
        self.manifest.overwrite(self.spark.createDataFrame([tuple(part) for part in parts], MANIFEST).coalesce(1))

    def unused_folders(self, keep: int = 1) -> list[str]:
        """Folders of parts that none of the last ``keep`` manifests names, for a clean-up job to remove."""
        versions = [{Part(*row)[:2] for row in self.manifest.read(version).select("month", "piece").collect()}
                    for version in self.manifest.versions()]
        needed = set().union(*versions[-keep:])
        return sorted(self._folder(Part(*part)) for part in set().union(*versions) - needed)
