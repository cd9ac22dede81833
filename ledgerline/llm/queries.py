"""The corpus operators with their production parameters, over the tables of a folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.contamination import contamination
from ledgerline.llm.filter_audit import audit_filters
from ledgerline.llm.fingerprint_groups import fingerprint_groups
from ledgerline.llm.html_extraction import extract_text
from ledgerline.llm.language_id import identify_languages
from ledgerline.llm.near_duplicates import near_duplicates
from ledgerline.llm.packing import pack
from ledgerline.llm.quality_rules import judge_documents
from ledgerline.llm.repeated_passages import repeated_passages
from ledgerline.llm.secret_scan import KINDS, find_secrets
from ledgerline.llm.toxicity import labelled_texts, score_toxicity
from ledgerline.llm.whitening import whiten


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies; links need a similarity of 0.85."""
    return near_duplicates(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality measures and whether its own rules and its host's keep it."""
    return judge_documents(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words and items it shares with the benchmark in runs of ten words."""
    found = contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of secrets of each known form and the places of all secrets."""
    found = find_secrets(_table(spark, folder, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *(count(kind) for kind in KINDS),
        F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The pieces of all documents in training sequences of 2048 tokens.

    ``tokenizers`` is the folder that holds ``byte_bpe_50k.json``; by default
    the environment variable TOKENIZER_DIR names it.
    """
    return pack(_table(spark, folder, "documents"), read_vocabulary(tokenizers))


def read_vocabulary(tokenizers: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer file, which lies beside the program that submits the job."""
    return (Path(tokenizers or os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def passages_repeated_earlier(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the bytes that repeat an earlier passage of at least 100 bytes."""
    found = repeated_passages(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
                        "kept_sha256")


def _held_out(folds: int, fold: int):
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones of three folds out of four."""
    docs = _table(spark, folder, "documents")
    found = identify_languages(docs, docs.where(~_held_out(4, 2)).select("text", "lang"))
    return found.select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four folds out of five."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    labels = labels.where(~_held_out(5, 0)).select("doc_id", F.col("toxic").alias("label"))
    found = score_toxicity(docs, labelled_texts(docs, labels))
    return found.select("doc_id", _held_out(5, 0).alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    found = extract_text(_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def fingerprinted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint in hexadecimal digits and its group of close ones."""
    found = fingerprint_groups(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove from every language, step by step in all their orders."""
    return audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 16 leading principal components, scaled to unit variance."""
    return whiten(_table(spark, folder, "embeddings"))
