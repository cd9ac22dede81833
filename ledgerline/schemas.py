"""Declared schemas of the input tables and of the reporting tables.

Inputs are always read against these declarations, never inferred; a column
that is missing or has another type stops the read (see ``sources.tables``).
"""

from __future__ import annotations

import re

from pyspark.sql import types as T


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "decimal(18,2)": T.DecimalType(18, 2),
    "decimal(28,2)": T.DecimalType(28, 2),
    "decimal(38,2)": T.DecimalType(38, 2),
}


def _struct(columns: str) -> T.StructType:
    """Build a schema from ``"name type, name type"`` with the flat types above."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", columns):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# CRM extract.
ORDER_LINES = _struct("id bigint, order_id bigint, item_modification_id bigint, status_id bigint")
CRM_ORDERS = _struct(
    "id bigint, order_number string, created_at timestamp, phone_key string, client_name string, "
    "order_sum decimal(18,2), dop_trata decimal(18,2), shop_id bigint, status_id bigint")
ORDER_CHANGES = _struct(
    "change_id bigint, order_id bigint, changed_at timestamp, field string, old_value string, new_value string")
VARIANTS = _struct("id bigint, item_id bigint, sku string, prime_cost decimal(18,2)")
PRODUCTS = _struct("id bigint, title string")
ORDER_STATUSES = _struct("id bigint, slug string")
LINE_STATUSES = _struct("id bigint, slug string")
SHOPS = _struct("id bigint, title_eng string")

# Landed API responses.
AD_RESPONSES = _struct(
    "response_id bigint, project string, date_from string, date_to string, "
    "fetched_at timestamp, body string")
CALL_BATCHES = _struct(
    "batch_id bigint, date_from bigint, date_to bigint, fetched_at timestamp, body string")

INPUT_TABLES: dict[str, T.StructType] = {
    "order_lines": ORDER_LINES,
    "crm_orders": CRM_ORDERS,
    "order_changes": ORDER_CHANGES,
    "variants": VARIANTS,
    "products": PRODUCTS,
    "order_statuses": ORDER_STATUSES,
    "line_statuses": LINE_STATUSES,
    "shops": SHOPS,
    "ad_responses": AD_RESPONSES,
    "call_batches": CALL_BATCHES,
}

# The seventeen fields of a call as the telephony service delivers them.
CALL_FIELDS = [
    "start", "start_day", "start_time", "answer_time", "answer", "finish", "from_number",
    "to_number", "disconnect_reason", "line_number", "records", "entry_id", "location",
    "person", "client", "call_type", "call_duration",
]

# Shape used to decode a telephony body: every field as text, so that numbers,
# quoted numbers and nested arrays all survive and are interpreted later.
CALL_BODY = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in CALL_FIELDS]))

# Shape used to decode an ad-analytics body.  Amounts and ids stay text; the
# corrupt-record column catches bodies whose fields have the wrong JSON kind.
ATTRIBUTION = T.StructType([T.StructField("id", T.StringType()), T.StructField("source", T.StringType())])
STATS_DAY = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("costs", T.MapType(T.StringType(), T.StringType())),
    T.StructField("roistatStats", T.ArrayType(ATTRIBUTION)),
])
STATS_BODY = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("data", T.ArrayType(STATS_DAY)),
])

# Reporting tables.
CALLS = _struct(
    "start bigint, start_day string, start_time string, answer_time string, answer string, "
    "finish string, from_number string, to_number string, disconnect_reason string, "
    "line_number string, records string, entry_id string, location string, person string, "
    "client string, call_type string, call_duration string")
COST_PER_DAY = _struct("date date, source string, cost bigint, shop string")
ORDER_SOURCE = _struct("date date, order_id string, source string, shop string")
ORDER_SALES = _struct(
    "order_number string, created_at timestamp, phone_key string, client_name string, "
    "net_price bigint, order_sum decimal(18,2), project_name string, order_status string, "
    "extra_expence decimal(18,2), item_count bigint")
ORDER_SALES_LEGACY = _struct(
    "order_number string, created_at timestamp, net_price bigint, order_sum decimal(18,2)")
ORDER_HISTORY = _struct(
    "order_id bigint, version int, valid_from timestamp, valid_to timestamp, phone_key string, "
    "client_name string, order_sum decimal(18,2), dop_trata decimal(18,2), status_id bigint")
ROLLUP = _struct(
    "period date, project_name string, order_count bigint, order_sum decimal(28,2), "
    "net_price bigint, extra_expence decimal(28,2), item_count bigint")
