"""Exact medians and upper ranks of groups of any size.

Values are counted first, then looked up in two steps: the bucket that holds a
rank, and the place within this bucket.  No task sorts a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def median_and_p90(values: DataFrame, group: str, value: str, bucket_size: int) -> DataFrame:
    """Per ``group``: the median of an integer column and the least value that 90 % do not exceed.

    The median of an even number of values is the mean of the middle two.
    ``bucket_size`` is the width of a bucket; a group should span at most some
    ten thousand buckets.  Null values are left out.  ``group`` may be a struct,
    whose null fields equal each other.
    """
    counted = (values.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("n"))
               .withColumn("bucket", F.floor(F.col(value) / bucket_size)).checkpoint())
    in_order = Window.partitionBy(group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    size = F.col("size")
    ranks = {"lower": F.expr("(size + 1) div 2"), "upper": F.expr("size div 2 + 1"), "p90": F.expr("(9 * size + 9) div 10")}
    buckets = (counted.groupBy(group, "bucket").agg(F.sum("n").alias("held"))
               .withColumn("before", F.coalesce(F.sum("held").over(in_order), F.lit(0)))
               .withColumn("size", F.sum("held").over(Window.partitionBy(group)))
               .where(F.exists(F.array(*ranks.values()), lambda rank: (rank > F.col("before")) & (
                   rank <= F.col("before") + F.col("held"))))
               .select(group, "bucket", "before", size))
    within = Window.partitionBy(group, "bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    placed = counted.join(buckets, [group, "bucket"]).withColumn("until", F.col("before") + F.sum("n").over(within))
    found = placed.groupBy(group).agg(*(
        F.max(F.when((rank > F.col("until") - F.col("n")) & (rank <= F.col("until")), F.col(value))).alias(name)
        for name, rank in ranks.items()))
    return found.select(group, ((F.col("lower") + F.col("upper")) / 2).alias("median"), "p90")
