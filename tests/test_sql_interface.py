"""Questions asked in plain Spark SQL over registered views and attached catalogs."""

from __future__ import annotations

import uuid
from cargolake.sources.tables import read_table, register_views

HEAVY_PARCELS = """
SELECT region, max(weight_kg) AS heaviest, count_if(weight_kg > 50) AS heavy
FROM shipment_history GROUP BY region HAVING heavy > 0
"""
SURCHARGE_INCOME = """
SELECT region, count(package_id) * any_value(fuel_surcharge) AS income
FROM {rates} LEFT JOIN {shipments} USING (region) GROUP BY region
"""


def test_views_answer_region_questions(spark, sf001):
    assert "shipment_history" in register_views(spark, sf001)
    rows = read_table(spark, sf001, "shipment_history").select("region", "weight_kg").collect()
    heavy = {r.region: 0 for r in rows}
    for r in rows:
        heavy[r.region] += (r.weight_kg or 0) > 50
    assert {r.region: r.heavy for r in spark.sql(HEAVY_PARCELS).collect()} == {k: v for k, v in heavy.items() if v}
