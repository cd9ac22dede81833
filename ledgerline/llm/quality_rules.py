"""Quality rules per document and per host, in DataFrame operations only.

The rules of a document look at its own text.  How often a host's documents
break them is shrunk towards the other hosts with a beta prior fitted to all
hosts, so that a host with three documents is not judged by one bad page, and
the verdict on a host goes back to its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.lookups import broadcast_if_small

#: A document with fewer words, or a larger share of words in repeated windows, is rejected.
LEAST_WORDS, MOST_REPEATED_PERCENT, WINDOW_WORDS = 10, 20, 5
#: Marks of a poor page that count against its host only: symbols per character in words, and repeated lines.
MOST_SYMBOLS_PERCENT, MOST_DUPLICATE_LINES = 5, 10
#: A host is rejected if the shrunk share of its documents with a mark exceeds this.
MOST_BAD_DOCUMENTS = 0.6

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _let(value: Column, use) -> Column:
    """``use`` of a value that is computed once, however often it is named."""
    return F.transform(F.array(value), use)[0]


def measures_of(text: Column) -> Column:
    """A struct of the five measures of a whole text, and ``failed``: whether they reject it.

    A word is a run of characters other than space and 0x09-0x0D.  A null text
    counts as empty.  ``n_repeat_words`` counts the words that lie in a
    five-word window found twice or more in the same text, the first place
    included; ``n_dup_lines`` the lines with a word that equal an earlier line.
    """
    def with_body(body):
        pieces = F.split(F.regexp_replace(body, r"[\x09-\x0D]", " "), " ")
        lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x09-\x0D ]"))
        duplicates = _let(lines, lambda all_lines: F.size(all_lines) - F.size(F.array_distinct(all_lines)))
        return _let(pieces, lambda found: _let(
            F.transform(F.filter(found, lambda piece: piece != ""), lambda word: F.xxhash64(word)),
            lambda words: _let(_repeated(words), lambda repeated: _struct(
                n_words=F.size(words), word_chars=F.length(body) - F.size(found) + 1,
                n_symbols=F.regexp_count(body, F.lit(r"[#*$%&|<>]")), n_dup_lines=duplicates, n_repeat_words=repeated,
                failed=(F.size(words) < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * F.size(words))))))

    return _let(F.coalesce(text.cast("string"), F.lit("")), with_body)


def _struct(failed: Column, **measures: Column) -> Column:
    return F.struct(*(value.cast("long").alias(name) for name, value in measures.items()), failed.alias("failed"))


def _repeated(words: Column) -> Column:
    """Number of words in windows that occur more than once, from the words' hashes."""
    windows = F.when(F.size(words) >= WINDOW_WORDS, F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS),
        lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW_WORDS))))).otherwise(
        F.array().cast("array<bigint>"))

    def places(ordered):
        def same(one, i):
            return (F.coalesce(one["hash"] == F.get(ordered, i - 1)["hash"], F.lit(False))
                    | F.coalesce(one["hash"] == F.get(ordered, i + 1)["hash"], F.lit(False)))
        return F.sort_array(F.transform(F.filter(ordered, same), lambda one: one["place"]))

    def covered(at):
        new = F.transform(at, lambda p, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(at, i + 1) - p,
                                                                                  F.lit(WINDOW_WORDS))))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    def count(all_windows):
        # Only a text with an equal pair of windows is sorted to find where they are.
        ordered = F.sort_array(F.transform(all_windows, lambda w, i: F.struct(w.alias("hash"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(all_windows)) < F.size(all_windows),
                      _let(_let(ordered, places), covered)).otherwise(0)

    return _let(windows, count)


def _marked(measures: str) -> Column:
    m = F.col(measures)
    return (m["failed"] | (100 * m["n_symbols"] > MOST_SYMBOLS_PERCENT * m["word_chars"])
            | (m["n_dup_lines"] > MOST_DUPLICATE_LINES))


def rejected_hosts(measured: DataFrame, host: str, measures: str = "measures") -> DataFrame:
    """Hosts most of whose documents are poor, as (host, documents, bad_share).

    The prior is the beta distribution with the mean and variance of the
    hosts' shares (each host counts once).  Documents without a host form none.
    """
    hosts = (measured.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host"))
             .agg(F.count(F.lit(1)).alias("documents"), F.sum(_marked(measures).cast("long")).alias("bad")))
    share = F.col("bad") / F.col("documents")
    fit = hosts.agg(F.avg(share).alias("mean"), F.var_pop(share).alias("variance")).first()
    mean = min(max(fit["mean"] or 0.0, 0.001), 0.999)
    strength = max(mean * (1 - mean) / max(fit["variance"] or 0.0, 1e-6) - 1, 1.0)
    return (hosts.withColumn("bad_share", (F.col("bad") + mean * strength) / (F.col("documents") + strength))
            .where(F.col("bad_share") > MOST_BAD_DOCUMENTS).select("host", "documents", "bad_share"))


def judge_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """doc_id, the five measures, ``base_failed`` and ``kept`` for every row of ``docs``.

    A document is kept unless it breaks a rule itself or its host is rejected.
    """
    measured = docs.select("doc_id", F.col(host).alias("host"), measures_of(F.col("text")).alias("measures")).checkpoint()
    hosts = broadcast_if_small(rejected_hosts(measured, "host").select("host", F.lit(True).alias("host_rejected")))
    failed = F.col("measures.failed")
    return (measured.join(hosts, "host", "left")
            .select("doc_id", *(F.col(f"measures.{m}").alias(m) for m in MEASURES), failed.alias("base_failed"),
                    (~failed & F.col("host_rejected").isNull()).alias("kept")))


def keep_good_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The rows of ``docs``, unchanged, that ``judge_documents`` keeps."""
    measured = docs.select(F.col(host).alias("host"), measures_of(F.col("text")).alias("measures")).checkpoint()
    hosts = broadcast_if_small(rejected_hosts(measured, "host").select(F.col("host").alias(host)))
    return docs.join(hosts, host, "left_anti").where(~measures_of(F.col("text"))["failed"]).select(*docs.columns)
