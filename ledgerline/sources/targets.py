"""Versioned Parquet tables for the reporting targets.

A target is a folder of numbered snapshots, ``v000001``, ``v000002``, ...;
each snapshot is an ordinary Parquet dataset.  Readers take the newest
snapshot that carries Spark's ``_SUCCESS`` marker, so a rewrite becomes
visible all at once when its job commits and readers never see a table with
rows missing.  Appends add files to the newest snapshot through Spark's
output committer (files appear at job commit).  Old snapshots are left in
place for readers still on them; expiring them is an operations task.

Partition columns are derived at write time (for example the UTC month of a
timestamp) and dropped on read, so the table keeps its declared schema while
month filters prune folders.

A rewrite of single partitions replaces their folders.  A partition that is
left without rows would keep its old files, so each rewritten partition also
gets one placeholder row, told apart by ``_live`` and never returned to readers.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SUCCESS = "_SUCCESS"
_LIVE = "_live"


def prepared(df: DataFrame, schema: T.StructType, partitions: dict[str, tuple[str, Callable]]) -> DataFrame:
    """The columns of ``schema`` in their types, with the partition columns."""
    df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df.select("*", *(of(F.col(source)).cast("string").alias(name) for name, (source, of) in partitions.items()))


def within(stored: DataFrame, partitions: dict[str, tuple[str, Callable]], low: Column | None,
           high: Column | None) -> DataFrame:
    """Rows whose partitioned column lies within the bounds, filtered by partition as well."""
    for name, (source, of) in partitions.items():
        if low is not None:
            stored = stored.where((F.col(name) >= of(low).cast("string")) & (F.col(source) >= low))
        if high is not None:
            stored = stored.where((F.col(name) <= of(high).cast("string")) & (F.col(source) <= high))
    return stored


class SnapshotTable:
    """A reporting table stored as versioned Parquet snapshots.

    ``partitions`` maps the name of a partition column to the column it is made
    from and the function that makes it.  The function must keep order: a later
    date never gets an earlier partition text.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 partitions: dict[str, tuple[str, Callable[[Column], Column]]] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partitions = partitions or {}

    # -- file system -----------------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def versions(self) -> list[int]:
        """Numbers of the committed snapshots, oldest first."""
        fs, root = self._fs_path(self.path)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
                fs_child, marker = self._fs_path(f"{self.path}/{name}/{_SUCCESS}")
                if fs_child.exists(marker):
                    found.append(int(name[1:]))
        return sorted(found)

    def _version_path(self, version: int) -> str:
        return f"{self.path}/v{version:06d}"

    def _next_version(self) -> int:
        fs, root = self._fs_path(self.path)
        if not fs.exists(root):
            return 1
        numbers = [int(s.getPath().getName()[1:]) for s in fs.listStatus(root)
                   if s.getPath().getName()[1:].isdigit()]
        return max(numbers, default=0) + 1

    # -- reading ---------------------------------------------------------------
    def exists(self) -> bool:
        return bool(self.versions())

    def read(self, version: int | None = None) -> DataFrame:
        """The newest committed snapshot or the given one; an empty table if there is none."""
        return self._read_stored(version).select(*[f.name for f in self.schema.fields])

    def between(self, low: Column | None, high: Column | None) -> DataFrame:
        """The rows whose dated column lies within the bounds, both inclusive; null bounds are open.

        The scan opens only the partitions that can hold such rows.
        """
        return within(self._read_stored(), self.partitions, low, high).select(*self.schema.fieldNames())

    def _stored_schema(self) -> T.StructType:
        return T.StructType(self.schema.fields + [T.StructField(_LIVE, T.BooleanType())] + [
            T.StructField(name, T.StringType()) for name in self.partitions])

    def _read_stored(self, version: int | None = None) -> DataFrame:
        """A snapshot, by default the newest, with its partition columns and without placeholders."""
        versions = self.versions() if version is None else [version]
        if not versions:
            return self.spark.createDataFrame([], self._stored_schema()).drop(_LIVE)
        stored = self.spark.read.schema(self._stored_schema()).parquet(self._version_path(versions[-1]))
        return (stored.where(F.coalesce(F.col(_LIVE), F.lit(True))) if self.partitions else stored).drop(_LIVE)

    # -- writing ---------------------------------------------------------------
    def _prepared(self, df: DataFrame) -> DataFrame:
        return prepared(df, self.schema, self.partitions)

    def _write(self, df: DataFrame, path: str, mode: str) -> None:
        writer = self._prepared(df).write.mode(mode)
        if self.partitions:
            writer = writer.partitionBy(*self.partitions)
        writer.parquet(path)

    def overwrite(self, df: DataFrame) -> int:
        """Publish ``df`` as a new snapshot; returns its version number.

        ``df`` may be computed from the current snapshot: the new snapshot is a
        different folder, so the read and the write never overlap.
        """
        version = self._next_version()
        self._write(df, self._version_path(version), "errorifexists")
        return version

    def append(self, df: DataFrame) -> None:
        """Add rows to the newest snapshot (creating the first if needed)."""
        versions = self.versions()
        if not versions:
            self.overwrite(df)
        else:
            self._write(df, self._version_path(versions[-1]), "append")

    def replace_in_partitions(self, partition_filter: Column, condition: Column,
                              rows: DataFrame) -> None:
        """Replace rows matching ``condition`` by ``rows``, rewriting only their partitions.

        ``partition_filter`` (on partition columns) must select every
        partition holding a row that matches ``condition``; the scan is
        pruned to it.  The touched partitions are rebuilt from their kept rows
        (checkpointed first, since their folders are about to be replaced)
        and the new rows, then swapped in with a dynamic partition overwrite
        of the newest snapshot: other partitions are not read or written.
        Each partition swap is a folder replacement at job commit.
        """
        if not self.partitions:
            raise ValueError("replace_in_partitions needs a partitioned table")
        versions = self.versions()
        if not versions:
            self.overwrite(rows)
            return
        stored = self._read_stored().where(partition_filter)
        fresh = self._prepared(rows).checkpoint()
        touched = self._partition_values(stored.where(condition), fresh)
        if touched:
            self._rewrite(touched, stored.where(~condition | condition.isNull()), fresh)

    def _partition_values(self, *frames: DataFrame) -> list[tuple]:
        """The partitions that hold a row of any of the frames (the months one load touches)."""
        parts = list(self.partitions)
        found = reduce(DataFrame.union, (f.select(*parts) for f in frames)).distinct()
        return [tuple(r) for r in found.collect()]

    def _rewrite(self, touched: list[tuple], stored: DataFrame, fresh: DataFrame) -> None:
        """Rebuild the touched partitions of the newest snapshot from their rows in ``stored`` and ``fresh``."""
        parts = list(self.partitions)
        in_touched = F.lit(False)
        for values in touched:
            in_touched = in_touched | reduce(
                lambda a, b: a & b, (F.col(n).eqNullSafe(F.lit(v)) for n, v in zip(parts, values)))
        kept = stored.where(in_touched).checkpoint()
        places = self.spark.createDataFrame(
            touched, T.StructType([T.StructField(n, T.StringType()) for n in parts])).withColumn(_LIVE, F.lit(False))
        (kept.unionByName(fresh.select(*kept.columns)).withColumn(_LIVE, F.lit(True))
         .unionByName(places, allowMissingColumns=True).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*parts)
         .parquet(self._version_path(self.versions()[-1])))

    def replace_keys(self, keys: DataFrame, rows: DataFrame) -> None:
        """Replace every row whose key matches a row of ``keys`` by ``rows``.

        Only partitions that hold a matching row or receive a new row are
        rewritten.  Matching rows are located with a scan pruned to the key
        and partition columns; the touched partition values (a bounded list,
        e.g. the months one load touches) are gathered to prune the rewrite.
        The touched partitions are rebuilt from their kept rows (checkpointed
        first, since their folders are about to be replaced) plus the new
        rows, with a dynamic partition overwrite of the newest snapshot, so
        running the same replacement again gives the same table.
        """
        if not self.partitions:
            raise ValueError("replace_keys needs a partitioned table")
        if not self.versions():
            self.overwrite(rows)
            return
        key_cols = keys.columns
        stored = self._read_stored()
        fresh = self._prepared(rows).checkpoint()
        located = stored.select(*key_cols, *self.partitions).join(keys, key_cols, "left_semi")
        touched = self._partition_values(located, fresh)
        if touched:
            self._rewrite(touched, stored.join(keys, key_cols, "left_anti"), fresh)
