"""How document filters overlap: what each one removes in every order of application."""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filters by letter; in a set of filters the n-th letter stands for the bit 2^n.
LETTERS = "ABCDE"
SPACES = "[\\x20\\x09-\\x0D]+"
LEAST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT = 200, 50, 3
MARKUP = "[#$%&*|]"


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of five filters removes from each language, at every step of all 120 orders.

    A text fails A with under 200 words, B if under half of its words are
    distinct, C if over 3 per cent of its characters are A-Z, D if it holds one
    of ``#$%&*|``, and E if a document with a smaller doc_id has the same text.
    Words are runs of characters other than space and 0x09-0x0D.

    ``docs`` has doc_id, text and lang, ``labels`` has doc_id, quality and
    toxic; other columns are ignored.  Returns one row per ``part`` (a
    language), ``filter_order`` and ``step``; see ``removal_steps``.  A null
    text counts as empty and a null language as "".  Rows that repeat a doc_id
    and its text pass or fail E together if their language is the same; with
    several languages only those of the first pass.  A row without doc_id comes
    after all others.  Repeated labels count as 1 if one of them is 1.  Without
    documents there is no part and no row.
    """
    return removal_steps(failures_by_part(docs, labels))


def failures_by_part(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, n, good, toxic): numbers of documents by the set of filters they fail."""
    marks = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), "quality", "toxic").groupBy("doc_id")
             .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    key = ["part", "failed", "good", "toxic"]
    # One short row per document; the texts are read once and stay where they are.
    judged = (_judged(docs).join(marks, "doc_id", "left")
              .select("doc_id", "digest", "part", "failed", *(F.coalesce(c, F.lit(False)).alias(c) for c in key[2:]))
              .groupBy("doc_id", "digest", *key).agg(F.count(F.lit(1)).alias("n")).checkpoint())
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *key, "n")).alias("first")
    firsts = judged.groupBy("digest").agg(first).select(*(F.col(f"first.{c}").alias(c) for c in [*key, "n"]))
    repeats = F.col("failed").bitwiseOR(F.lit(1 << LETTERS.index("E"))).alias("failed")
    # All documents count as repeats, then the first ones move to where they belong.
    moves = (judged.select("part", repeats, *key[2:], "n").union(firsts.select("part", repeats, *key[2:], -F.col("n")))
             .union(firsts))
    return moves.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"))


def _judged(docs: DataFrame) -> DataFrame:
    """(doc_id, part, digest, failed) with the filters that a text fails on its own, as a set of bits."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.filter(F.split(text, SPACES), lambda word: word != "")
    measured = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"), words.alias("words"), F.length(text).alias("characters"),
        F.length(F.regexp_replace(text, "[^A-Z]+", "")).alias("capitals"), text.rlike(MARKUP).alias("markup"))
    counted = measured.withColumn("distinct", F.size(F.array_distinct("words"))).withColumn("words", F.size("words"))
    fails = {
        "A": F.col("words") < LEAST_WORDS,
        "B": F.col("distinct").cast("long") * 100 < F.col("words").cast("long") * LEAST_DISTINCT_PERCENT,
        "C": F.col("capitals").cast("long") * 100 > F.col("characters").cast("long") * MOST_CAPITALS_PERCENT,
        "D": F.col("markup")}
    return counted.select("doc_id", "part", "digest", _as_set(fails).alias("failed"))


def _as_set(members: dict[str, Column]) -> Column:
    """The set of the filters whose condition holds, as the sum of their bits."""
    return sum((F.when(holds, 1 << LETTERS.index(letter)).otherwise(0) for letter, holds in members.items()), F.lit(0))


def removal_steps(failures: DataFrame) -> DataFrame:
    """Every step of every order of the filters, from counts by the set of filters failed.

    The removal game gives a coalition of filters the documents that fail any
    of them.  A step removes the difference between the coalitions after and
    before it.  ``shapley`` is what the filter removes in all orders taken
    together: the potential of all filters less the potential without it.

    Counts per row: ``kept`` after the step, ``removed`` by it, ``redundant``
    (fail the filter, removed earlier), ``unique_fails`` (fail only this
    filter), and ``good_lost`` and ``toxic_lost``, the good and toxic ones of
    those removed.
    """
    everything = (1 << len(LETTERS)) - 1

    def worths(column: str) -> Column:
        """The worth of every coalition, in the order of their numbers."""
        return F.array(*(F.sum(F.when(F.col("failed").bitwiseAND(F.lit(members)) != 0, F.col(column)).otherwise(0))
                         for members in range(everything + 1)))

    games = failures.groupBy("part").agg(
        F.sum("n").alias("n"), *(worths(c).alias(f"{c}_worth") for c in ("n", "good", "toxic")))
    orders = F.array(*(F.lit("".join(order)) for order in permutations(LETTERS)))
    steps = (games.withColumn("potential", _potentials(F.col("n_worth")))
             .withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(LETTERS)))))
             .withColumn("before", _as_set({x: F.instr("filter_order", x) < F.col("step") for x in LETTERS}))
             .withColumn("own", _as_set({x: F.instr("filter_order", x) == F.col("step") for x in LETTERS})))
    after, others = F.col("before") + F.col("own"), F.lit(everything) - F.col("own")

    def gain(game: str, members: Column, without: Column) -> Column:
        return F.get(game, members) - F.get(game, without)

    removed = gain("n_worth", after, F.col("before"))
    return steps.select(
        "part", "filter_order", "step", (F.col("n") - F.get("n_worth", after)).alias("kept"), removed.alias("removed"),
        (F.get("n_worth", F.col("own")) - removed).alias("redundant"),
        gain("n_worth", F.lit(everything), others).alias("unique_fails"),
        gain("good_worth", after, F.col("before")).alias("good_lost"),
        gain("toxic_worth", after, F.col("before")).alias("toxic_lost"),
        gain("potential", F.lit(everything), others).alias("shapley"))


def _potentials(worth: Column) -> Column:
    """The potential of every coalition, times the number of orders, which makes it whole.

    A coalition's potential is its worth plus the potentials of the coalitions
    that lack one member, over its size; those have smaller numbers.
    """
    bits = [1 << n for n in range(len(LETTERS))]

    def extended(known: Column, members: Column) -> Column:
        lacking = sum((F.when(members.bitwiseAND(F.lit(bit)) != 0, F.get(known, members - bit)).otherwise(0)
                       for bit in bits), F.lit(0).cast("long"))
        total = F.get(worth, members) * factorial(len(LETTERS)) + lacking
        return F.concat(known, F.array(F.round(total / F.bit_count(members)).cast("long")))

    return F.aggregate(F.sequence(F.lit(1), F.lit((1 << len(LETTERS)) - 1)), F.array(F.lit(0).cast("long")), extended)
