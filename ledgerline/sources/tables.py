"""Declared-schema readers for the CRM extract and the landed API responses.

Each input table is one Parquet dataset named after the table inside a
folder.  The reader checks the file schema against the declaration before any
data is scanned (only footers are read), so a renamed or retyped column fails
fast instead of surfacing as silent nulls.  Only declared columns are
selected, which keeps the Parquet scan pruned to what the jobs use.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline import schemas


# Decoded and cached, so many responses take some tens of megabytes.
REPLIES_PER_TASK = 2000


class SchemaMismatch(ValueError):
    """An input table lacks a declared column or stores it with another type."""


def _same_type(found: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.TimestampType):
        # Parquet timestamps with or without a zone both carry instants here.
        return isinstance(found, (T.TimestampType, T.TimestampNTZType))
    return found == declared


def check_schema(df: DataFrame, declared: T.StructType, table: str) -> None:
    """Raise SchemaMismatch when ``df`` does not carry every declared column."""
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"{field.name} missing")
        elif not _same_type(found[field.name], field.dataType):
            problems.append(
                f"{field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def read_table(spark: SparkSession, folder: str, name: str,
               declared: T.StructType | None = None) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` and return exactly its declared columns."""
    declared = declared or schemas.INPUT_TABLES[name]
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    check_schema(df, declared, name)
    cols = []
    for field in declared.fields:
        col = df[field.name]
        if df.schema[field.name].dataType != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(cols)


@dataclass(frozen=True)
class CrmTables:
    """The seven CRM tables of one extract."""

    order_lines: DataFrame
    crm_orders: DataFrame
    variants: DataFrame
    products: DataFrame
    line_statuses: DataFrame
    shops: DataFrame
    order_statuses: DataFrame


def read_crm(spark: SparkSession, folder: str) -> CrmTables:
    """Read the CRM extract stored in ``folder``."""
    return CrmTables(**{name: read_table(spark, folder, name) for name in (
        "order_lines", "crm_orders", "variants", "products", "line_statuses", "shops",
        "order_statuses")})


def spread(df: DataFrame) -> DataFrame:
    """Round-robin landed responses over the cluster, at most ``REPLIES_PER_TASK`` to a task.

    They are rows with large JSON bodies.  A file with one row group is read by
    one task, into however many splits it is cut, which would leave the decoding
    to that task; and with a fixed number of tasks, what one of them decodes and
    caches would grow with the table.  Inputs in enough splits are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    tasks = max(cores, -(-df.count() // REPLIES_PER_TASK))
    return df.repartition(tasks) if df.rdd.getNumPartitions() < tasks else df


def read_ad_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Landed ad-analytics responses, one row per fetch, spread for decoding."""
    return spread(read_table(spark, folder, "ad_responses"))


def read_call_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Landed telephony responses, one row per fetched range, spread for decoding."""
    return spread(read_table(spark, folder, "call_batches"))


def read_crm_jdbc(spark: SparkSession, url: str, properties: dict[str, str], *,
                  partition_column: str = "id", bounds: dict[str, tuple[int, int]] | None = None,
                  num_partitions: int = 10) -> CrmTables:
    """Read the CRM tables straight from the operational database over JDBC.

    Large tables are split into ``num_partitions`` range reads on their id
    (``bounds`` gives each table's id range); keep ``num_partitions`` within
    the database's connection budget.  Every table is checked against its
    declaration like a Parquet extract.
    """
    bounds = bounds or {}
    tables = {}
    for name in ("order_lines", "crm_orders", "variants", "products", "line_statuses", "shops",
                 "order_statuses"):
        if name in bounds:
            lower, upper = bounds[name]
            df = spark.read.jdbc(url, name, column=partition_column, lowerBound=lower,
                                 upperBound=upper, numPartitions=num_partitions,
                                 properties=properties)
        else:
            df = spark.read.jdbc(url, name, properties=properties)
        declared = schemas.INPUT_TABLES[name]
        check_schema(df, declared, name)
        tables[name] = df.select([df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])
    return CrmTables(**tables)
