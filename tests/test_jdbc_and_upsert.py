"""Rates in a JDBC database (in-process Derby) and the upload merge."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F
from cargolake.plans.upload_jobs import upsert_uploads
from cargolake.schemas import  SHIPMENT_HISTORY, SHIPMENT_UPLOADS
from cargolake.sources.catalog import replace_table_atomically

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


HEADER = "package_id,origin_city,destination_city,region,status,weight_kg,shipping_cost"


def _uploads(spark, rows):
    return spark.createDataFrame(
        [(i + 1, f, n, line, t) for i, (f, n, line, t) in enumerate(rows)],
        SHIPMENT_UPLOADS.simpleString().replace("uploaded_at:timestamp", "uploaded_at:string"),
    ).withColumn("uploaded_at", F.to_timestamp("uploaded_at"))


def test_upsert_replaces_inserts_and_is_idempotent(spark, scratch_dir):
    history = spark.createDataFrame(
        [("PKG-1", "A", "B", "EU_WEST", "In-Transit", 1.0, 10.0),
         ("PKG-2", "A", "C", "EU_WEST", "In-Transit", 2.0, 20.0),
         ("PKG-2", "A", "C", "EU_WEST", "In-Transit", 2.0, 20.0)],
        SHIPMENT_HISTORY,
    )
    lines = _uploads(spark, [
        ("u1.csv", 1, HEADER, "2026-01-06 09:00:00"),
        ("u1.csv", 2, "PKG-1,A,B,EU_WEST,Delayed,1.0,10.0", "2026-01-06 09:00:00"),
        ("u2.csv", 1, HEADER, "2026-01-07 09:00:00"),
        ("u2.csv", 2, "PKG-1,A,B,EU_WEST,Delivered,1.0,", "2026-01-07 09:00:00"),
        ("u2.csv", 3, "PKG-9,X,Y,EU_SOUTH,In-Transit,3.0,30.0", "2026-01-07 09:00:00"),
    ])
    name = f"shipping.upsert_{uuid.uuid4().hex[:8]}"
    root = f"{scratch_dir}/versions"
    replace_table_atomically(history, name, root)
    first = {r.package_id: tuple(r) for r in upsert_uploads(spark, name, lines, root).collect()}
    assert first["PKG-1"] == ("PKG-1", "A", "B", "EU_WEST", "Delivered", 1.0, None)
    assert first["PKG-2"][4] == "In-Transit" and first["PKG-9"][3] == "EU_SOUTH"
    assert len(first) == 3
    second = {r.package_id: tuple(r) for r in upsert_uploads(spark, name, lines, root).collect()}
    assert second == first
