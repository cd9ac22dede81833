"""Market-basket reports over order lines.

A basket is the set of distinct known variants of one order id.  Frequent
itemsets use Spark ML's distributed FP-growth.  The top pairs report counts
pairs only among variants frequent enough to reach the top, lowering that
bar until the top list is complete -- so the pairs it enumerates are bounded
by the bar, not by the square of the largest basket's variety.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def basket_items(lines: DataFrame, variants: DataFrame) -> DataFrame:
    """Distinct (order_id, item) pairs of lines whose variant is known."""
    known = F.broadcast(variants.select(F.col("id").alias("item")))
    return (lines.select("order_id", F.col("item_modification_id").alias("item"))
            .join(known, "item").distinct())


def frequent_itemsets(lines: DataFrame, variants: DataFrame, min_support: float = 0.005,
                      max_size: int = 3) -> DataFrame:
    """Itemsets of up to ``max_size`` variants with support of at least ``min_support``."""
    items = basket_items(lines, variants)
    baskets = items.groupBy("order_id").agg(F.array_sort(F.collect_list("item")).alias("items"))
    n = baskets.count()
    if n == 0:
        return baskets.select(F.col("items"), F.lit(0).alias("size"),
                              F.lit(0).cast("bigint").alias("orders"),
                              F.lit(0.0).alias("support")).limit(0)
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(baskets)
    sets = model.freqItemsets.where(F.size("items") <= max_size)
    return sets.select(F.array_sort("items").cast("array<bigint>").alias("items"),
                       F.size("items").cast("int").alias("size"),
                       F.col("freq").cast("bigint").alias("orders"),
                       (F.col("freq") / F.lit(n)).alias("support"))


def basket_pairs(lines: DataFrame, variants: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` variant pairs held together by most baskets; ties by a, then b.

    A pair's count never exceeds either item's basket count, so with a bar T
    only items in at least T baskets can form pairs counted at least T.  The
    bar starts at the count of the ``top``-th most common item and halves
    until ``top`` pairs reach it (or it reaches 1, counting every pair).
    """
    items = basket_items(lines, variants).checkpoint()
    counts = items.groupBy("item").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    ranked = counts.orderBy(F.desc("n")).limit(top).collect()
    bar = ranked[-1].n if ranked else 1
    while True:
        frequent = counts.where(F.col("n") >= bar).select("item")
        kept = items.join(F.broadcast(frequent), "item") if bar > 1 else items
        a, b = kept.alias("a"), kept.alias("b")
        pairs = (a.join(b, (F.col("a.order_id") == F.col("b.order_id"))
                        & (F.col("a.item") < F.col("b.item")))
                 .groupBy(F.col("a.item").alias("variant_a"), F.col("b.item").alias("variant_b"))
                 .agg(F.count(F.lit(1)).alias("orders"))
                 .where(F.col("orders") >= bar)).checkpoint()
        if bar <= 1 or pairs.count() >= top:
            break
        bar = max(1, bar // 2)
    order = Window.orderBy(F.desc("orders"), "variant_a", "variant_b")
    best = pairs.orderBy(F.desc("orders"), "variant_a", "variant_b").limit(top)
    return best.select(F.row_number().over(order).cast("int").alias("rank"),
                       "variant_a", "variant_b", "orders")
