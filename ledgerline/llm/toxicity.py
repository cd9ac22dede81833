"""Toxicity of texts by a recurrent network over overlapping windows of words."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm import toxicity_kernels
from ledgerline.llm.arrow_columns import text_column

#: Bound of the training sample: texts per label, and the longest text taken.
TEXTS_PER_LABEL, LONGEST_TEXT = 3000, 20_000


def train_toxicity(labelled: DataFrame) -> dict | None:
    """Network weights learned from ``text`` and ``label`` (0 or 1); None unless both labels occur.

    The sample is bounded: of each label the texts with the smallest hashes.
    """
    order = Window.partitionBy("label").orderBy(F.xxhash64("text"), "text")
    sample = (labelled.where(f"label in (0, 1) and length(text) between 1 and {LONGEST_TEXT}").select("label", "text")
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= TEXTS_PER_LABEL)
              .orderBy("label", "place").select("label", "text").toArrow())
    labels = sample.column("label").to_numpy().astype(int)
    return toxicity_kernels.train(sample.column("text"), labels) if len(set(labels.tolist())) == 2 else None


def labelled_texts(docs: DataFrame, labels: DataFrame, per_label: int = TEXTS_PER_LABEL) -> DataFrame:
    """(text, label) of up to ``per_label`` documents for each label, from ``labels`` (doc_id, label).

    The documents are chosen by their labels alone, so only the chosen texts move.
    """
    def chosen(label):
        return (labels.where(F.col("label") == label).select("doc_id", "label")
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label))

    return docs.select("doc_id", "text").join(F.broadcast(chosen(0).union(chosen(1))), "doc_id").select("text", "label")


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """doc_id and ``score``, the probability that the text is toxic, for every row of ``docs``.

    All overlapping windows of the whole text are scored.  A text without
    words, null included, gets 0, and so does every text if the labelled ones
    do not show both labels.
    """
    model = train_toxicity(labelled)
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    predict = text_column(toxicity_kernels.predictor(docs.sparkSession.sparkContext.broadcast(model)), "double")
    return docs.select("doc_id", predict(F.col("text")).alias("score"))
