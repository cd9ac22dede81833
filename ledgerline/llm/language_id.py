"""Language of texts by a convolutional network over their bytes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm import language_kernels
from ledgerline.llm.arrow_columns import text_column

#: Bound of the training sample: documents per language, and windows taken from each.
DOCUMENTS_PER_LANGUAGE, WINDOWS_PER_DOCUMENT = 1000, 6
UNKNOWN = "und"


def train_languages(labelled: DataFrame) -> tuple[list[str], dict]:
    """Languages and network weights learned from ``text`` and ``lang``.

    The sample is bounded: the documents of each language with the smallest
    text hashes, and evenly spaced windows from each.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    size = language_kernels.WINDOW
    sample = (labelled.where("lang is not null and length(text) > 0").select("lang", "text")
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= DOCUMENTS_PER_LANGUAGE)
              .select("lang", F.explode(F.array_distinct(F.transform(
                  F.sequence(F.lit(0), F.lit(WINDOWS_PER_DOCUMENT - 1)),
                  lambda i: F.substring("text", (F.floor(i * F.length("text") / WINDOWS_PER_DOCUMENT) + 1).cast("int"),
                                        F.lit(size))))).alias("text")).toArrow())
    languages = sorted(set(sample.column("lang").to_pylist()))
    if not languages:
        return [], {}
    windows, row, _ = language_kernels.windows_of(sample.column("text"))
    labels = np.array([languages.index(name) for name in sample.column("lang").to_pylist()])[row]
    return languages, language_kernels.train(windows, labels, len(languages))


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` reduced to doc_id, ``lang_pred`` and ``score``.

    Every fixed-length window of the whole text is judged and the windows'
    probabilities are averaged by length; the best language and its share are
    returned.  A text that is null or has no letter is ``und`` with score 0,
    and so is every text if nothing is labelled.
    """
    model = train_languages(labelled)
    if not model[0]:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    predict = text_column(language_kernels.predictor(docs.sparkSession.sparkContext.broadcast(model)),
                          "struct<label: string, score: double>")
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.select("doc_id", lettered.alias("lettered"), predict(F.col("text")).alias("found"))
    return found.select("doc_id", F.when(F.col("lettered"), F.col("found.label")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("lettered"), F.col("found.score")).otherwise(0.0).alias("score"))
