"""Declared schemas of the shipping tables.

Tables are always read with these schemas, never inferred, so a drifted file
fails at the scan instead of silently changing a column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

SHIPMENT_COLUMNS = [
    "package_id",
    "origin_city",
    "destination_city",
    "region",
    "status",
    "weight_kg",
    "shipping_cost",
]

SHIPMENT_HISTORY = T.StructType(
    [
        T.StructField("package_id", T.StringType()),
        T.StructField("origin_city", T.StringType()),
        T.StructField("destination_city", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("weight_kg", T.DoubleType()),
        T.StructField("shipping_cost", T.DoubleType()),
    ]
)

PARCEL_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("package_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("scanner_id", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

SHIPMENT_UPLOADS = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
    ]
)

FUEL_INDEX = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("fuel_surcharge", T.DoubleType()),
    ]
)

FUEL_RATE_UPDATES = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("fuel_surcharge", T.DoubleType()),
        T.StructField("effective_at", T.TimestampType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

SLA_TARGETS = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("target_hours", T.DoubleType()),
        T.StructField("effective_at", T.TimestampType()),
    ]
)

CITIES = T.StructType(
    [
        T.StructField("city_id", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("country_code", T.StringType()),
    ]
)

REGION_MEMBERS = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("city", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "shipment_history": SHIPMENT_HISTORY,
    "parcel_events": PARCEL_EVENTS,
    "shipment_uploads": SHIPMENT_UPLOADS,
    "fuel_index": FUEL_INDEX,
    "fuel_rate_updates": FUEL_RATE_UPDATES,
    "sla_targets": SLA_TARGETS,
    "cities": CITIES,
    "region_members": REGION_MEMBERS,
}
