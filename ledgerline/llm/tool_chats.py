"""Chats with tool calls: calls linked with results, ordered, validated and written as canonical JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import chat_kernels

CALLS = "array<struct<id: string, name: string, arguments: string>>"


def format_tool_chats(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One canonical JSON text per conversation.

    ``messages`` has conv_id, turn, role, text, ``tool_calls`` (JSON array of
    id, name and arguments, on the message that calls) and ``tool_call_id`` (on
    a message with role ``tool``).  ``schemas`` maps tool names to JSON
    schemas of their arguments.

    Results are joined to calls by conversation and id; the earliest result
    counts, and of calls that share an id the earliest gets it.  A result
    follows its call at once, and a call that names an earlier one in its
    arguments (``"$id"``) comes after that.  A result without a call is
    dropped and counted in ``n_orphans``; a call with an unknown tool or with
    arguments that do not fit is kept and marked.  Where ``tool_calls`` holds no
    readable call, the message stays with that text, if it has none of its own,
    and is counted in ``n_unreadable``.  Exact repeats of a message
    count once; null turns come first, and rows without conv_id form no chat.
    """
    rows = messages.where("conv_id is not null").select(
        "conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"), "role", "text", "tool_calls",
        "tool_call_id").distinct()
    readable = F.coalesce(F.size(F.filter(F.from_json("tool_calls", CALLS), lambda call: call.isNotNull())) > 0, F.lit(False))
    rows = rows.withColumn("unreadable", F.col("tool_calls").isNotNull() & (F.trim("tool_calls") != "[]") & ~readable)
    unreadable = rows.where("unreadable").groupBy("conv_id").agg(F.count(F.lit(1)).alias("n_unreadable"))
    rows = rows.withColumn("text", F.when(F.col("unreadable") & (F.coalesce("text", F.lit("")) == ""), F.col("tool_calls"))
                           .otherwise(F.col("text")))
    results = (rows.where("role = 'tool'").groupBy("conv_id", F.col("tool_call_id").alias("id"))
               .agg(F.min_by(F.coalesce("text", F.lit("")), F.struct("turn", "text")).alias("result"),
                    F.count(F.lit(1)).alias("results")))
    calls = (rows.where("not unreadable").select("conv_id", "turn", F.posexplode(F.from_json("tool_calls", CALLS)).alias("place", "call"))
             .select("conv_id", "turn", (F.col("place") + 1).alias("place"), "call.*"))
    owners = calls.groupBy("conv_id", "id").agg(F.min(F.struct("turn", "place")).alias("owner"))
    linked = owners.join(results, ["conv_id", "id"], "full")
    orphans = linked.where("owner is null").groupBy("conv_id").agg(F.sum("results").alias("n_orphans"))
    calls = (calls.join(linked.where("owner is not null").drop("results"), ["conv_id", "id"], "left")
             .withColumn("result", F.when(F.col("owner") == F.struct("turn", "place"), F.col("result"))))
    nothing = F.lit(None).cast("string")
    said = rows.where("coalesce(role, '') != 'tool' and not (tool_calls is not null and coalesce(text, '') = '')").select(
        "conv_id", "turn", F.lit(0).alias("place"), "role", "text", nothing.alias("id"), nothing.alias("name"),
        nothing.alias("arguments"), nothing.alias("result"))
    parts = said.unionByName(calls.select("conv_id", "turn", "place", F.lit("call").alias("role"), nothing.alias("text"),
                                          "id", "name", "arguments", "result"))
    fields = [c for c in parts.columns if c != "conv_id"]
    chats = parts.groupBy("conv_id").agg(F.collect_list(F.struct(*fields)).alias("parts")).mapInArrow(
        chat_kernels.conversation_batches(schemas), f"conv_id {messages.schema['conv_id'].dataType.simpleString()}, "
        "chat string, n_messages long, n_calls long, n_linked long, n_invalid long")
    return (chats.join(orphans, "conv_id", "left").join(unreadable, "conv_id", "left")
            .withColumns({n: F.coalesce(n, F.lit(0)) for n in ("n_orphans", "n_unreadable")}))
