"""Decoding helpers for landed JSON bodies.

Bodies are decoded with ``from_json`` against a declared schema; scalar
fields are declared as text so that numbers, quoted numbers and JSON null
all survive decoding and are interpreted afterwards.  ``json_object_keys``
and ``json_array_length`` tell whether a body is a JSON object or array at
all, which ``from_json`` alone does not (it reads a bare object as a
one-element array, for instance).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = r"^[0-9]+$"
INTEGER = r"^-?[0-9]+$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def is_json_object(text: Column) -> Column:
    """True when the text parses as a JSON object and ends with it; false otherwise (null text too)."""
    return F.coalesce(F.json_object_keys(text).isNotNull() & _ends_with(text, "}"), F.lit(False))


def is_json_array(text: Column) -> Column:
    """True when the text parses as a JSON array and ends with it."""
    return F.coalesce(F.json_array_length(text).isNotNull() & _ends_with(text, "]"), F.lit(False))


def _ends_with(text: Column, bracket: str) -> Column:
    """Whether nothing but white space follows the last bracket; the decoder ignores what does."""
    return F.rtrim(text, F.lit(" \t\r\n")).endswith(bracket)


def iso_date(text: Column) -> Column:
    """A ``yyyy-MM-dd`` text as a date; anything else (or an impossible date) is null."""
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def last_value_map(m: Column) -> Column:
    """A decoded map with repeated keys reduced to each key's last value.

    JSON objects may repeat a key; the decoder keeps every occurrence, in order.
    Each entry survives only if no later entry has the same key.
    """
    entries = F.map_entries(m)
    kept = F.filter(entries, lambda e, i: ~F.exists(
        F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))),
        lambda later: later["key"] == e["key"]))
    return F.when(m.isNotNull(), F.map_from_entries(kept))
