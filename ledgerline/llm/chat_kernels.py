"""Ordering, validation and canonical JSON of single conversations, inside Spark tasks."""

from __future__ import annotations

import json
import re
import sys
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: How the arguments of a call name an earlier result: "$" and the id of its call.
REFERENCE = re.compile(r'"\$([^"]+)"')
TYPES = {"string": str, "object": dict, "array": list, "boolean": bool, "null": type(None)}


def canonical(value):
    """JSON with sorted keys and no spaces; equal values give equal texts."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def _is_type(value, name):
    if name in ("integer", "number"):
        return not isinstance(value, bool) and (isinstance(value, int) or isinstance(value, float) and (
            name == "number" or value.is_integer()))
    return isinstance(value, TYPES[name])


def valid(value, schema):
    """Whether a value fits a JSON schema made of type, enum, required, properties, additionalProperties and items."""
    kinds = schema.get("type")
    if kinds is not None and not any(_is_type(value, k) for k in ([kinds] if isinstance(kinds, str) else kinds)):
        return False
    if "enum" in schema and value not in schema["enum"]:
        return False
    if isinstance(value, dict):
        known = schema.get("properties", {})
        return (all(k in value for k in schema.get("required", ()))
                and (schema.get("additionalProperties", True) or all(k in known for k in value))
                and all(valid(v, known[k]) for k, v in value.items() if k in known))
    if isinstance(value, list) and "items" in schema:
        return all(valid(v, schema["items"]) for v in value)
    return True


def ordered(keys, before):
    """Keys in an order that respects ``before`` (key -> keys that must precede it), else by key.

    Keys on a cycle come last, by key.
    """
    waiting, after = {k: 0 for k in keys}, {}
    for key, needs in before.items():
        for need in needs:
            if need in waiting and need != key:
                waiting[key] += 1
                after.setdefault(need, []).append(key)
    ready = [k for k in keys if not waiting[k]]
    heapify(ready)
    out = []
    while ready:
        key = heappop(ready)
        out.append(key)
        for k in after.get(key, ()):
            waiting[k] -= 1
            if not waiting[k]:
                heappush(ready, k)
    done = set(out)
    return out + sorted(k for k in keys if k not in done)


def conversation(parts, schemas):
    """Canonical JSON of one conversation and the counts of its calls.

    Each part has turn, place, role, text and, for a call, id, name, arguments
    and the linked result.
    """
    items = {(p["turn"], p["place"], n): p for n, p in enumerate(sorted(
        parts, key=lambda p: (p["turn"], p["place"], p["role"] or "", p["text"] or "", p["id"] or "")))}
    owner = {}
    for key in sorted(items):
        if items[key]["role"] == "call":
            owner.setdefault(items[key]["id"], key)
    before = {k: {owner[r] for r in REFERENCE.findall(p["arguments"] or "") if r in owner}
              for k, p in items.items() if p["role"] == "call"}
    messages, calls, linked, invalid = [], 0, 0, 0
    for key in ordered(list(items), before):
        part = items[key]
        if part["role"] != "call":
            messages.append({"role": part["role"], "content": part["text"] or ""})
            continue
        try:
            arguments = json.loads(part["arguments"] or "")
        except ValueError:
            arguments = None
        fits = part["name"] in schemas and valid(arguments, schemas[part["name"]])
        calls, linked, invalid = calls + 1, linked + (part["result"] is not None), invalid + (not fits)
        messages.append({"role": "assistant", "tool_call": {
            "id": part["id"], "name": part["name"], "arguments": arguments, "valid": fits}})
        if part["result"] is not None:
            messages.append({"role": "tool", "tool_call_id": part["id"], "content": part["result"]})
    return canonical(messages), len(messages), calls, linked, invalid


def conversation_batches(schemas):
    """mapInArrow function: conv_id, parts -> the conversation and its counts."""
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = [conversation(p, schemas) for p in part.column("parts").to_pylist()]
                columns = list(zip(*rows)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [part.column("conv_id"), pa.array(columns[0], pa.string()),
                     *(pa.array(c, pa.int64()) for c in columns[1:])],
                    names=["conv_id", "chat", "n_messages", "n_calls", "n_linked", "n_invalid"])
    return run
