"""Declared schemas of the raw inputs and a reader for a folder of Parquet tables.

Schemas are never inferred: the raw records keep their nested lists and maps
exactly as the ticketing API and the configuration files deliver them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()

ADDON = T.StructType([T.StructField("name", S), T.StructField("productId", S)])

TICKET_FEED = T.StructType([
    *[T.StructField(n, S) for n in (
        "_id", "eventId", "transactionId", "ticketTypeId", "ticketName", "categoryName", "barcode",
        "customerId", "currency", "status", "city", "country", "underShopId", "createdAt", "updatedAt")],
    T.StructField("personalized", T.BooleanType()),
    T.StructField("expired", T.BooleanType()),
    T.StructField("addOns", T.ArrayType(ADDON)),
    T.StructField("extraFields", T.MapType(S, S)),
    T.StructField("region_schema", S),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("page_no", T.IntegerType()),
])

SHOP_TICKET = T.StructType([
    T.StructField("_id", S), T.StructField("baseTicket", S),
    T.StructField("amount", T.IntegerType()), T.StructField("active", T.BooleanType()),
])
SHOP = T.StructType([
    T.StructField("_id", S), T.StructField("name", S), T.StructField("active", T.BooleanType()),
    T.StructField("tickets", T.ArrayType(SHOP_TICKET)),
])
EVENT_FEED = T.StructType([
    *[T.StructField(n, S) for n in (
        "_id", "name", "sellerId", "locationName", "timezone", "start", "end", "sellStart", "sellEnd",
        "cartAutomationRules", "groups")],
    T.StructField("tickets", T.ArrayType(T.StructType([T.StructField("_id", S), T.StructField("name", S)]))),
    T.StructField("underShops", T.ArrayType(SHOP)),
    T.StructField("region_schema", S),
])

EVENT_SETTINGS = T.StructType([T.StructField("key", S), T.StructField("value", S)])

CAPACITY_SETTINGS = T.StructType([
    T.StructField("region_schema", S), T.StructField("section", S), T.StructField("event_day", S),
    T.StructField("ticket_group", S), T.StructField("capacity", T.IntegerType()),
    T.StructField("position", T.IntegerType()),
])

COUNTRY_CODES = T.StructType([T.StructField("Code", S), T.StructField("Country", S)])

COUNTRY_TREE = T.StructType([
    T.StructField("region", S), T.StructField("sub_region", S), T.StructField("code", S),
    T.StructField("position", T.IntegerType()),
])

COUPON_SERIES_FEED = T.StructType([
    T.StructField("_id", S), T.StructField("name", S), T.StructField("active", T.BooleanType()),
    T.StructField("region_schema", S),
])

COUPON_FEED = T.StructType([
    T.StructField("_id", S), T.StructField("code", S), T.StructField("name", S),
    T.StructField("active", T.BooleanType()), T.StructField("used", T.IntegerType()),
    T.StructField("couponSeriesId", S), T.StructField("region_schema", S),
])

DISTRIBUTED_CODES = T.StructType([
    T.StructField("region_schema", S), T.StructField("line_no", T.LongType()),
    T.StructField("Code", S), T.StructField("Category", S),
])

REPAIR_ATTEMPTS = T.StructType([
    T.StructField("attempt_id", T.LongType()), T.StructField("ticket_id", S),
    T.StructField("ticket_name", S), T.StructField("attempted_at", T.TimestampNTZType()),
    T.StructField("dry_run", T.BooleanType()), T.StructField("response_status", T.IntegerType()),
    T.StructField("response_body", S), T.StructField("error_message", S),
])

GROUP_SNAPSHOTS = T.StructType([
    T.StructField("region_schema", S), T.StructField("ticket_group", S),
    T.StructField("total_count", T.LongType()), T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("ticket_type_ids", T.ArrayType(S)), T.StructField("ticket_names", T.ArrayType(S)),
])

FIELD_SETTINGS = T.StructType([T.StructField("key", S), T.StructField("value", S), T.StructField("position", T.IntegerType())])

PARTNER_CODE_LINES = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("cells", T.ArrayType(S))])

SERIES_EXPORT_LINES = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("code", S), T.StructField("used", S)])

SCHEMAS: dict[str, T.StructType] = {
    "ticket_feed": TICKET_FEED,
    "event_feed": EVENT_FEED,
    "event_settings": EVENT_SETTINGS,
    "capacity_settings": CAPACITY_SETTINGS,
    "country_codes": COUNTRY_CODES,
    "country_tree": COUNTRY_TREE,
    "coupon_series_feed": COUPON_SERIES_FEED,
    "coupon_feed": COUPON_FEED,
    "distributed_codes": DISTRIBUTED_CODES,
    "repair_attempts": REPAIR_ATTEMPTS,
    "group_snapshots": GROUP_SNAPSHOTS,
    "field_settings": FIELD_SETTINGS,
    "partner_code_lines": PARTNER_CODE_LINES,
    "series_export_lines": SERIES_EXPORT_LINES,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw input table of ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
