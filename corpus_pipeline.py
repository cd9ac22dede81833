"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept; ``run`` writes
every result as Parquet under the session's shared folder and reads it again,
so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.config import new_work_folder
from ledgerline.llm.contamination import drop_contaminated
from ledgerline.llm.near_duplicates import drop_near_duplicates
from ledgerline.llm.packing import pack
from ledgerline.llm.quality_rules import keep_good_documents
from ledgerline.llm.queries import read_vocabulary
from ledgerline.llm.secret_scan import mask_secrets


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break a quality rule or come from a rejected source."""
    return keep_good_documents(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets in the texts; every document stays."""
    return mask_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    return pack(docs, read_vocabulary())


STAGES = [
    ("quality rules", quality),
    ("near copies", near_copies),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    work = new_work_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
