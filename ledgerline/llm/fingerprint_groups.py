"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import fingerprint_kernels as kernels
from ledgerline.llm.graphs import components

#: Fingerprints that one task takes from a cell; fuller cells are divided.
MOST_MEMBERS = 200_000


def fingerprint_groups(docs: DataFrame) -> DataFrame:
    """Group documents whose 64-bit fingerprints differ in at most four bits.

    A fingerprint bit is the majority of that bit over the XXH64 hashes of all
    four-word shingles, repeats included; see ``fingerprint``.  Texts that are
    null, empty or without words have fingerprint 0 and are linked like others.
    Returns, for each row of ``docs``: ``doc_id``, ``fingerprint`` (a long with
    the 64 bits) and ``component_id`` (the smallest doc_id reachable over
    links).  Rows that repeat a doc_id are grouped each by its own text; a row
    without doc_id gets no component, but still links others.  Only doc_id and
    text are read from ``docs``.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = docs.mapInArrow(kernels.fingerprint_batches, "doc_id long, fingerprint long").checkpoint()
    distinct = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = components(near_links(distinct.select("fingerprint")))
    placed = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    lowest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(lowest, "component").select("fingerprint", "component_id")
    return found.join(named, "fingerprint").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def near_links(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints connected by differences of up to four bits.

    Fingerprints meet in the cells of their variants.  Cells start with as many
    leading bits as the number of fingerprints needs and grow by more bits
    where they stay crowded, down to single variants, whose holders all link
    to the lowest of them.
    """
    count, depth = fingerprints.count(), kernels.STEP_BITS
    while depth < kernels.BITS and count * len(kernels.flips(depth, 0, kernels.HALF_RADIUS)) > MOST_MEMBERS << depth:
        depth += kernels.STEP_BITS
    members = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("cell")).mapInArrow(
        kernels.deeper_batches(0, depth), "fingerprint long, cell long").checkpoint()
    links = None
    while True:
        sizes = members.groupBy("cell").count()
        crowded = sizes.where(F.col("count") > MOST_MEMBERS).select("cell").checkpoint()
        done = crowded.isEmpty()
        rest = members if done else members.join(crowded, "cell", "left_anti").select("fingerprint", "cell")
        found = rest.groupBy("cell").applyInArrow(kernels.cell_links(depth), "a long, b long")
        links = (found if links is None else links.union(found)).distinct().checkpoint()
        if done:
            return links
        members = members.join(crowded, "cell", "left_semi").select("fingerprint", "cell")
        if depth == kernels.BITS:
            lowest = members.groupBy("cell").agg(F.min("fingerprint").alias("a"))
            return links.union(members.join(lowest, "cell").where("a != fingerprint")
                               .select("a", F.col("fingerprint").alias("b"))).distinct()
        members = members.mapInArrow(kernels.deeper_batches(depth, kernels.STEP_BITS),
                                     "fingerprint long, cell long").checkpoint()
        depth += kernels.STEP_BITS
