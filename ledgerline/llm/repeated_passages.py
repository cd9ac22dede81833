"""Repeated passages of 100 bytes or more, found by naming strings at chosen anchors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm import repeat_kernels

RUNS = "anchor long, whole long, doc long, body long, start long, many int, done boolean"
PIECES = "group long, doc long, body long, start long, many int, bytes binary"
#: Runs of one anchor beyond which its strings are grouped one by one.
LARGE_GROUP = 100_000


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Bytes of every text that are covered by a 100-byte string which also starts earlier.

    Earlier means in a document with a smaller doc_id, or at a smaller place
    of the same one; rows without doc_id come last, and a null text is empty.
    Texts are UTF-8 bytes, matches never cross documents and may overlap, and
    all strings are judged on the input.  Returns, per row of ``docs``: doc_id,
    n_bytes, n_removed, ``removed`` (maximal runs of removed bytes, end
    exclusive) and kept_sha256, the digest of the remaining bytes.

    Every string of 100 bytes is known by its anchor, the 32-byte string inside
    it with the least scrambled name, so sorting the anchors decides most
    positions at once: an anchor that occurs once has no repeats, and where all
    bytes around equal anchors are equal, all but the first are repeats.  The
    bytes around the anchors left over travel once; only where those of one
    anchor have met are they taken apart into single strings and compared.
    """
    base = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc"),
        F.xxhash64("text").alias("body"), F.col("text").cast("string").alias("text"))
    runs = base.mapInArrow(repeat_kernels.anchor_batches, RUNS)
    place = F.struct("doc", "start")
    equal = Window.partitionBy("anchor", "whole").orderBy("doc", "start")
    group = Window.partitionBy("anchor")
    small = F.count("*").over(group) <= LARGE_GROUP
    runs = (runs.withColumn("later", F.first(place).over(equal) != place)
            .withColumn("several", F.min("whole").over(group) != F.max("whole").over(group))
            .withColumn("anchor", F.when(small & ~F.col("done") & ~F.col("later"), F.col("anchor")))
            .where("done or later or several")
            .groupBy("doc", "body").agg(F.collect_list(F.struct(
                "start", "many", (F.col("done") | F.col("later")).alias("done"), "anchor")).alias("runs")))
    pieces = base.join(runs, ["doc", "body"]).mapInArrow(repeat_kernels.piece_batches, PIECES).repartition("group")
    last = F.when(F.col("bytes").isNull(), 0).otherwise(F.col("many") - 1)
    string = F.substring("bytes", F.col("nth") + 1, F.lit(repeat_kernels.LENGTH))
    named = Window.partitionBy("group", "left", "right").orderBy("doc", "at")
    place = F.struct("doc", "at")
    found = F.bit_or(F.when(F.col("later"), F.expr("shiftleft(1L, nth)")).otherwise(F.lit(0).cast("long")))
    repeats = (pieces.withColumn("nth", F.explode(F.sequence(F.lit(0), last)))
               .select("group", "doc", "body", "start", "many", "nth", F.col("bytes").isNull().alias("done"),
                       (F.col("start") + F.col("nth")).alias("at"), F.xxhash64(string).alias("left"),
                       F.xxhash64(F.lit(repeat_kernels.LENGTH), string).alias("right"))
               .withColumn("later", F.first(place).over(named) != place)
               .groupBy("group", "doc", "body", "start", "many", "done").agg(found.alias("found"))
               .where("done or found != 0").groupBy("doc", "body")
               .agg(F.collect_list(F.struct("start", "many", F.expr("if(done, null, found)").alias("found")))
                    .alias("runs")))
    return (base.join(repeats, ["doc", "body"], "left")
            .select(F.when(F.col("doc") < (1 << 63) - 1, F.col("doc")).alias("doc_id"), "text", "runs")
            .mapInArrow(repeat_kernels.cut_batches, "doc_id long, n_bytes long, n_removed long, "
                        "removed array<struct<start: bigint, end: bigint>>, kept_sha256 string"))
