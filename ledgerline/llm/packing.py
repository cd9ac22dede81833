"""Packing of documents into training sequences of fixed capacity, by best fit."""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm import token_kernels

CAPACITY, END_ID = 2048, 0


def best_fit_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Where pieces go, worked out for runs of equal pieces and equal gaps.

    ``counts`` has the number of pieces of each length.  Lengths are taken from
    the longest to the shortest; each goes to the smallest gap that holds it,
    equal gaps in the order of their sequences, or else opens a sequence.
    Pieces of a length are interchangeable, so the plan names them by rank.
    Rows: length, first rank, end rank, first sequence, pieces per sequence,
    offset of the first of them.
    """
    plan, gaps, sizes, opened = [], {}, [], 0

    def leave(size, first, count):
        if size and count:
            if size not in gaps:
                insort(sizes, size)
            gaps.setdefault(size, []).append((first, count))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, count = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            else:
                gap, first = capacity, opened
                count = -(-left // (capacity // length))
                opened += count
            each = min(gap // length, left)
            used = min(count, left // each)
            plan.append((length, rank, rank + used * each, first, each, capacity - gap))
            leave(gap - each * length, first, used)
            leave(gap, first + used, count - used)
            rank, left = rank + used * each, left - used * each
    return plan


def pack(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenize ``docs`` and place every token in a sequence of at most ``capacity`` tokens.

    ``vocabulary`` is the text of a tokenizer file.  A document is its ids
    followed by ``end_id``; null counts as an empty text.  Only a longer
    document is cut, into full pieces after a first one that may be shorter.
    Returns a row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset.

    Documents and gaps are matched by sweeps over sorted sizes, each gap taking
    its successor among the lengths.  All pieces of a length move as one run,
    so the sweeps need the number of pieces of each length, at most
    ``capacity`` numbers, and the pieces themselves are ranked and placed by
    one join.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    pieces = (docs.select("doc_id", F.col("text").cast("string").alias("text"))
              .mapInArrow(token_kernels.piece_batches(shared, capacity, end_id),
                          f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, "
                          "length long, ids_crc32 long, part int, place long").checkpoint())
    parts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("pieces"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("pieces").over(earlier), F.lit(0))).drop("pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().toLocalIterator()}
    plan = F.broadcast(docs.sparkSession.createDataFrame(
        best_fit_plan(counts, capacity),
        "length long, first_rank long, end_rank long, first_sequence long, each long, base long"))
    ranked = pieces.join(parts, ["length", "part"]).withColumn("rank", F.col("before") + F.col("place"))
    step = F.col("rank") - F.col("first_rank")
    return (ranked.join(plan, "length").where("rank >= first_rank and rank < end_rank")
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("first_sequence") + F.floor(step / F.col("each"))).alias("sequence_id"),
                    (F.col("base") + step % F.col("each") * F.col("length")).alias("offset")))
