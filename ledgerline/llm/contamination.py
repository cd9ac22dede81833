"""Benchmark passages in documents, found by multi-pattern search over words."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import pattern_kernels
from ledgerline.llm.arrow_columns import text_column

#: Characters of benchmark text in one broadcast; a larger benchmark is searched in several blocks.
BLOCK_CHARS = 8_000_000


def benchmark_search(items: DataFrame):
    """A function from a text column to a struct of ``n_words``, ``n_hit`` and ``items``.

    ``items`` has ``item_id`` and ``text``.  Words are runs of digits, ASCII
    letters (A-Z in lower case) and characters beyond ASCII.  Ten consecutive
    words of an item, or all of a shorter one, make a window; a document word
    inside any occurrence of a window is hit.  ``items`` lists the ids, as
    sorted distinct strings, of the items with an occurrence; an item without
    an id counts for the hits only.  A null or empty text has no words.

    The search tables are broadcast in blocks of bounded size, so a benchmark
    of any length is searched whole.
    """
    texts = items.select(F.col("item_id").cast("string").alias("item_id"),
                         F.col("text").cast("string").alias("text")).where("text is not null").distinct()
    count = math.ceil((texts.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS)
    blocks = []
    for number in range(count):
        part = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == number).toArrow()
        tables = pattern_kernels.build(part.column("text"))
        blocks.append(items.sparkSession.sparkContext.broadcast((part.column("item_id").to_pylist(), tables)))
    return text_column(pattern_kernels.searcher(blocks), "struct<n_words: bigint, n_hit: bigint, items: array<string>>")


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, n_words, n_hit and the ids of the benchmark items found, for every row of ``docs``."""
    search = benchmark_search(items)
    return docs.select("doc_id", search(F.col("text")).alias("found")).select("doc_id", "found.*")


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs``, unchanged, that hold no benchmark passage."""
    return docs.where(benchmark_search(items)(F.col("text"))["n_hit"] == 0)
