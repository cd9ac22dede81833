"""Near-duplicate documents by SetSketch registers, banding and exact confirmation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import sketch_kernels
from ledgerline.llm.graphs import components
from ledgerline.operators.lookups import broadcast_if_small

#: Registers per document, read as BANDS slices of BAND_REGISTERS.  Two sets of
#: similarity 0.85 share no slice with a probability of about 1 in 100,000.
BANDS, BAND_REGISTERS = 20, 5
REGISTERS = BANDS * BAND_REGISTERS
#: Buckets up to this size compare all their members at once; larger ones first compare with their hub.
SMALL_BUCKET = 32
#: A pair is dropped before the exact test only if its registers make the
#: threshold less likely than the best estimate by this log-likelihood (about 4.5 sigma).
SLACK = 10.0


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose sets of five-word shingles overlap.

    Words are runs of characters other than space and 0x09-0x0D, A-Z in lower
    case; a shorter text is one shingle; an empty or null one has none and is
    linked with nothing.  Two documents are linked if the intersection of
    their sets is at least ``percent`` per cent of the union.  Returns, for
    each row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest doc_id reachable over links) and ``kept`` (it is that document).
    Rows that repeat a doc_id are one document with several texts; a row
    without doc_id gets no component and is kept.

    Documents with equal sets are merged by a fingerprint of the whole set and
    take part once.  The others meet in buckets of equal register slices.  All
    pairs of a small bucket are compared; members of a large one are compared
    with its hub, the member that meets most others.  Where that leaves a large
    bucket in several groups, its documents are compared across groups with
    those that share one of their rarest shingles, which no linked pair can
    lack.  Pairs are first judged by their registers and then confirmed on the
    whole sets.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = docs.mapInArrow(
        sketch_kernels.sketch_batches(REGISTERS),
        "doc_id long, n_shingles long, set_a long, set_b long, registers binary").checkpoint()
    same = ["n_shingles", "set_a", "set_b"]
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    leaders = filled.groupBy(*same).agg(F.min("doc_id").alias("leader"))
    grouped = filled.select("doc_id", *same).join(leaders, same).select("doc_id", "n_shingles", "leader")
    distinct = (filled.join(leaders, same).where(F.col("doc_id") == F.col("leader"))
                .select(F.col("leader").alias("id"), F.col("n_shingles").alias("size"), "registers")
                .dropDuplicates(["id", "registers"])).checkpoint()

    links = _links(distinct, docs, percent)
    lowest = grouped.groupBy("doc_id").agg(F.min("leader").alias("a"), F.max("leader").alias("high"))
    repeated = (grouped.join(lowest.where("a < high"), "doc_id").select("a", F.col("leader").alias("b")))
    found = components(links.union(repeated))
    leader_of = leaders.join(found, F.col("leader") == F.col("node"), "left").select(
        *same, F.coalesce("component", "leader").alias("component"))
    out = sketches.drop("registers").join(leader_of, same, "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def _links(distinct: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Confirmed links (a, b) that connect all documents connected by any similarity link."""
    band = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band")
    part = F.substring("registers", F.col("band") * 2 * BAND_REGISTERS + 1, F.lit(2 * BAND_REGISTERS))
    # ``home`` is the group that the links found so far put a document in.
    entries = (distinct.select("id", "registers", band)
               .select("id", "band", F.xxhash64("band", part).alias("key"), F.col("id").alias("home")))
    buckets = entries.join(_undecided(entries), "key").checkpoint()
    large = buckets.where(F.col("members") > SMALL_BUCKET)
    weights = large.groupBy("id").agg(F.sum("members").alias("weight"))
    hubs = (large.join(weights, "id").groupBy("key")
            .agg(F.max_by("id", F.struct("weight", -F.col("id"))).alias("hub")))
    to_hub = large.join(hubs, "key").where("id != hub")
    small = buckets.where(F.col("members") <= SMALL_BUCKET).select("key", "id")
    pairs = (small.join(small.select("key", F.col("id").alias("b")), "key").where("id < b")
             .select(F.col("id").alias("a"), "b")
             .union(to_hub.select(F.least("id", "hub"), F.greatest("id", "hub"))).distinct())
    links = _confirmed(pairs, distinct, docs, percent).checkpoint()
    if large.isEmpty():
        return links
    groups = components(links).withColumnRenamed("node", "id")
    large = large.select("id", "key").join(groups, "id", "left").select(
        "id", "key", F.coalesce("component", "id").alias("home"))
    apart = large.join(_undecided(large), "key").select("id", "home").distinct().checkpoint()
    return links.union(_confirmed(_sharing_rare_shingles(apart, docs, percent), distinct, docs, percent))


def _sharing_rare_shingles(members: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of members (id, home) of different homes that may reach the similarity.

    In one order of all shingles, rare ones first, two similar sets share an
    early one, and the shingles that follow it bound what else they share.
    Shingles that a whole family has come late, so its members seldom meet
    over them.
    """
    counts = sketch_kernels.summed_slots(
        docs.select("text").mapInArrow(sketch_kernels.slot_batches, "part int, counts binary")
        .groupBy("part").applyInArrow(sketch_kernels.added_slots, "part int, counts binary").toPandas())
    texts = docs.join(broadcast_if_small(members.withColumnRenamed("id", "doc_id")), "doc_id")
    entries = texts.select("doc_id", "home", "text").mapInArrow(
        sketch_kernels.rarest_batches(counts, percent),
        "shingle long, id long, home long, size long, place long, first boolean").checkpoint()

    def side(name):
        return entries.select("shingle", *(F.col(c).alias(f"{c}_{name}") for c in ("id", "home", "size", "place", "first")))

    # The shingle itself and at most those after it in the shorter rest.
    shared = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    return (side("a").where("first_a").join(side("b"), "shingle")
            .where((F.struct("size_a", "id_a") < F.struct("size_b", "id_b")) & (F.col("home_a") != F.col("home_b"))
                   & (F.col("size_a") * 100 >= F.col("size_b") * percent)
                   & (shared * (100 + percent) >= (F.col("size_a") + F.col("size_b")) * percent))
            .select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct())


def _undecided(entries: DataFrame) -> DataFrame:
    """(key, members) of the buckets that hold documents of more than one group."""
    return (entries.groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.min("home").alias("low"),
                                       F.max("home").alias("high")).where("low < high").select("key", "members"))


def _confirmed(pairs: DataFrame, distinct: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that reach the similarity, first by their registers, then on their whole sets."""
    def side(name):
        return distinct.select(F.col("id").alias(name), F.col("size").alias(f"size_{name}"),
                               F.col("registers").alias(f"registers_{name}"))

    likely = (pairs.join(side("a"), "a").join(side("b"), "b")
              .where(F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent)
              .mapInArrow(sketch_kernels.plausible_batches(percent / 100, SLACK), "a long, b long").checkpoint())
    needed = likely.select(F.col("a").alias("doc_id")).union(likely.select("b")).distinct().checkpoint()
    texts = docs.join(broadcast_if_small(needed), "doc_id", "left_semi")
    return (likely.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .mapInArrow(sketch_kernels.similar_batches(percent), "a long, b long"))


def drop_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The rows of ``docs``, unchanged, with one document of each group of near copies.

    Rows that share a doc_id are judged each by its own text: one of equal rows
    stays, and different texts are documents of their own.  Rows without a
    doc_id, and without words, all stay.
    """
    number = F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    repeated = (docs.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("id"))
                .agg(F.count(F.lit(1)).alias("rows"), F.min(number).alias("first")).where("rows > 1").checkpoint())
    # Further texts of a doc_id get numbers beyond those of all documents.
    own = F.when(F.col("first").isNull() | (F.col("first") == F.col("number")), F.col("id")).otherwise(
        F.col("number").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62))
    rows = (docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), "text", number.alias("number"))
            .join(broadcast_if_small(repeated.select("id", "first")), "id", "left")
            .select("row", own.alias("doc_id"), "text", F.col("first").isNotNull().alias("repeated")))
    dropped = near_duplicates(rows, percent).where("not kept").select("doc_id").distinct().checkpoint()
    left = rows.join(broadcast_if_small(dropped), "doc_id", "left_anti")
    return (left.where("not repeated").select("row.*")
            .union(left.where("repeated").dropDuplicates(["doc_id"]).select("row.*")))
