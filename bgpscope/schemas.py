"""Explicit schemas of the stored tables and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DecimalType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampType)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Inputs -------------------------------------------------------------------

ROUTE_FEED = _struct(
    ("id", LongType()), ("source", StringType()), ("collected_at", TimestampType()),
    ("received_at", TimestampType()), ("prefix", StringType()),
    ("origin_asn", LongType()), ("as_path", StringType()),
    ("communities", ArrayType(StringType())), ("raw_data", StringType()))

COLLECTION_LOG = _struct(
    ("id", LongType()), ("source", StringType()), ("collected_at", TimestampType()),
    ("started_at", TimestampType()), ("finished_at", TimestampType()),
    ("error_msg", StringType()))

RESPONSES = _struct(
    ("resource", StringType()), ("collected_at", TimestampType()),
    ("http_status", IntegerType()), ("body", StringType()))

ASN_LOOKUPS = _struct(
    ("resource", StringType()), ("endpoint", StringType()),
    ("collected_at", TimestampType()), ("http_status", IntegerType()),
    ("body", StringType()))

TABLE_DUMP = _struct(
    ("collected_at", TimestampType()), ("line_no", LongType()), ("line", StringType()))

ASN_REGISTRY = _struct(
    ("asn", LongType()), ("name", StringType()), ("type", StringType()),
    ("country", StringType()), ("city", StringType()), ("state", StringType()),
    ("updated_at", TimestampType()))

REGISTRY_EDITS = _struct(
    ("edit_id", LongType()), ("asn", LongType()), ("name", StringType()),
    ("type", StringType()), ("country", StringType()), ("city", StringType()),
    ("state", StringType()), ("edited_at", TimestampType()))

INPUT_SCHEMAS = {
    "route_feed": ROUTE_FEED,
    "collection_log": COLLECTION_LOG,
    "prefix_lists": RESPONSES,
    "prefix_status": RESPONSES,
    "neighbour_lists": RESPONSES,
    "asn_lookups": ASN_LOOKUPS,
    "table_dump": TABLE_DUMP,
    "asn_registry": ASN_REGISTRY,
    "registry_edits": REGISTRY_EDITS,
}

# Outputs ------------------------------------------------------------------

ROUTE_COLUMNS = ["id", "source", "collected_at", "prefix", "origin_asn", "as_path",
                 "as_path_list", "communities", "is_mitigated", "mitigator_asn",
                 "raw_data"]

ROUTES = _struct(
    ("id", LongType()), ("source", StringType()), ("collected_at", TimestampType()),
    ("prefix", StringType()), ("origin_asn", LongType()), ("as_path", StringType()),
    ("as_path_list", ArrayType(LongType())), ("communities", ArrayType(StringType())),
    ("is_mitigated", BooleanType()), ("mitigator_asn", LongType()),
    ("raw_data", StringType()))

RUNS = _struct(
    ("id", LongType()), ("source", StringType()), ("collected_at", TimestampType()),
    ("status", StringType()), ("started_at", TimestampType()), ("finished_at", TimestampType()),
    ("records_found", LongType()), ("error_msg", StringType()))

SNAPSHOT_KEY = ["source", "collection_ts", "prefix", "origin_asn"]
SNAPSHOT_MEASURES = ["total_paths", "mitigated_paths", "mitigation_ratio",
                     "is_fully_mitigated", "mitigator_asn"]

SNAPSHOTS = _struct(
    ("source", StringType()), ("collection_ts", TimestampType()),
    ("prefix", StringType()), ("origin_asn", LongType()),
    ("total_paths", LongType()), ("mitigated_paths", LongType()),
    ("mitigation_ratio", DecimalType(6, 4)), ("is_fully_mitigated", BooleanType()),
    ("mitigator_asn", LongType()))

EVENT_KEY = ["source", "prefix", "origin_asn"]
EVENT_COLUMNS = ["source", "prefix", "origin_asn", "mitigator_asn", "started_at",
                 "ended_at", "duration_seconds"]

REGISTRY_COLUMNS = ["asn", "name", "type", "country", "city", "state", "updated_at"]

# Every version of every registry entry; the bounds are NULL where open.
REGISTRY_HISTORY = _struct(
    ("asn", LongType()), ("version", IntegerType()), ("name", StringType()), ("type", StringType()),
    ("country", StringType()), ("city", StringType()), ("state", StringType()),
    ("updated_at", TimestampType()), ("set_by", StringType()), ("valid_from", TimestampType()),
    ("valid_to", TimestampType()))
