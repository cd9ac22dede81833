"""The fields that a service has ever sent, to notice changed replies before a load breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import tasks

_COUNTS = "path string, type string, occurrences bigint, bodies bigint, first_at bigint, last_at bigint"


def landed_fields(landed: DataFrame, source: str) -> DataFrame:
    """Every path and type in the JSON bodies of landed replies, with first and last sight.

    ``$`` is the whole body, ``.key`` a field of an object and ``[]`` an element
    of an array.  Of a key repeated in one object the last value counts.  Bodies
    that are no JSON are left out.  Tasks count before anything is shuffled.
    """
    counted = (landed.where(F.col("body").isNotNull()).select("body", F.unix_micros("fetched_at").alias("seen_at"))
               .mapInArrow(tasks.count_json_fields, _COUNTS))
    return counted.groupBy(F.lit(source).alias("source"), "path", "type").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("bodies").alias("bodies"),
        F.timestamp_micros(F.min("first_at")).alias("first_at"), F.timestamp_micros(F.max("last_at")).alias("last_at"))
