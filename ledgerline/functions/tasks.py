"""Python code that runs inside Spark tasks (pandas UDFs, ``mapInPandas``).

The module registers itself to be pickled by value, so executors need only
pandas and numpy -- not this package -- to run these functions.
"""

from __future__ import annotations

import json
import sys
import unicodedata

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def name_key_text(name):
    """NFC, whitespace runs collapsed, trimmed, lower-cased; empty gives None."""
    if name is None:
        return None
    key = " ".join(unicodedata.normalize("NFC", name).split()).lower()
    return key or None


def name_keys(names: pd.Series) -> pd.Series:
    """``name_key_text`` over a pandas Series."""
    return names.map(name_key_text, na_action="ignore")


def merge_sorted_ranges(batches):
    """Union of [date_from, date_to] ranges arriving sorted by date_from.

    Consumes one partition's Arrow batches in order and yields the maximal
    covered runs as (run_from, run_to).
    """
    runs = []
    cur_from = cur_to = None
    for pdf in batches:
        for lo, hi in zip(pdf["date_from"].to_numpy(), pdf["date_to"].to_numpy()):
            lo, hi = int(lo), int(hi)
            if cur_from is None:
                cur_from, cur_to = lo, hi
            elif lo <= cur_to + 1:
                cur_to = max(cur_to, hi)
            else:
                runs.append((cur_from, cur_to))
                cur_from, cur_to = lo, hi
    if cur_from is not None:
        runs.append((cur_from, cur_to))
    yield pd.DataFrame(runs, columns=["run_from", "run_to"], dtype="int64")


def nearest_centre(points, centres):
    """Index of the nearest centre for each point (ties to the lower index) and its distance."""
    import numpy as np

    d = np.sqrt(((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2))
    best = d.argmin(axis=1)
    return best, d[np.arange(len(points)), best]


def kmeans_round(centres, previous, columns):
    """A ``mapInPandas`` function: per-partition sums of one Lloyd round.

    Yields, for each centre, the member count, the feature sums and how many
    members were assigned elsewhere under ``previous`` centres.
    """
    import numpy as np

    cur = np.asarray(centres, dtype="float64")
    prev = None if previous is None else np.asarray(previous, dtype="float64")

    def run(batches):
        k, width = cur.shape
        counts = np.zeros(k, dtype="int64")
        sums = np.zeros((k, width))
        moved = np.zeros(k, dtype="int64")
        for pdf in batches:
            x = pdf[columns].to_numpy(dtype="float64")
            if not len(x):
                continue
            seg, _ = nearest_centre(x, cur)
            np.add.at(counts, seg, 1)
            np.add.at(sums, seg, x)
            if prev is not None:
                before, _ = nearest_centre(x, prev)
                np.add.at(moved, seg, (before != seg).astype("int64"))
        out = {"segment": np.arange(k, dtype="int32"), "n": counts, "moved": moved}
        for j, c in enumerate(columns):
            out["sum_" + c] = sums[:, j]
        yield pd.DataFrame(out)

    return run


def kmeans_assign(centres, columns, key):
    """A ``mapInPandas`` function: each row's nearest centre and distance."""
    import numpy as np

    cur = np.asarray(centres, dtype="float64")

    def run(batches):
        for pdf in batches:
            x = pdf[columns].to_numpy(dtype="float64")
            if len(x):
                seg, dist = nearest_centre(x, cur)
            else:
                seg, dist = np.zeros(0, dtype="int64"), np.zeros(0)
            yield pd.DataFrame({key: pdf[key], "segment": seg.astype("int32"), "distance": dist})

    return run


def _not_json(name):
    """NaN and Infinity are read by Python's decoder but are no JSON."""
    raise ValueError(name)


def count_json_fields(batches):
    """Count every path and type in JSON bodies: Arrow batches of ``body`` and ``seen_at`` (an integer) in.

    Yields per batch one row per path and type with its values, its bodies and
    the least and greatest ``seen_at`` of these.  Other texts are left out.
    One body at a time becomes a Python text, as bodies are large.
    """
    names = ["path", "type", "occurrences", "bodies", "first_at", "last_at"]
    types = [pa.string(), pa.string(), *[pa.int64()] * 4]
    kinds = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}
    for batch in batches:
        found: dict[tuple[str, str], list[int]] = {}
        for body, seen_at in zip(batch["body"], batch["seen_at"].to_pylist()):
            try:
                waiting = [("$", json.loads(body.as_py(), parse_int=float, parse_constant=_not_json))]
            except (TypeError, ValueError, RecursionError):
                continue
            counts: dict[tuple[str, str], int] = {}
            while waiting:
                path, value = waiting.pop()
                field = path, kinds[type(value)]
                counts[field] = counts.get(field, 0) + 1
                if isinstance(value, dict):
                    waiting.extend((f"{path}.{key}", inner) for key, inner in value.items())
                elif isinstance(value, list):
                    waiting.extend((f"{path}[]", inner) for inner in value)
            for field, n in counts.items():
                values, bodies, first, last = found.get(field, (0, 0, seen_at, seen_at))
                found[field] = [values + n, bodies + 1, min(first, seen_at), max(last, seen_at)]
        # A lone surrogate in a key has no UTF-8 form and becomes a question mark.
        rows = [(path.encode("utf-8", "replace").decode(), kind, *numbers) for (path, kind), numbers in found.items()]
        columns = zip(*rows) if rows else [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(column, of) for column, of in zip(columns, types)], names=names)
