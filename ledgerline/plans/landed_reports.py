"""Reports on landed replies of both services: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.landed_fields import landed_fields
from ledgerline.sources.tables import read_ad_responses, read_call_batches


def landed_field_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every field and type that the telephony and ad-analytics services have ever sent."""
    return landed_fields(read_call_batches(spark, folder), "calls").unionByName(
        landed_fields(read_ad_responses(spark, folder), "ad_stats"))
