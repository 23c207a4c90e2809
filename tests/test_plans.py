"""Physical plan checks: pruning, pushdown, broadcast sides, no Python UDFs."""

from __future__ import annotations

import contextlib
import io

import pytest

from cargolake.plans import scan_jobs, shipment_jobs


def _formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_delay_report_prunes_columns_and_pushes_the_status_filter(spark, sf001):
    plan = _formatted(shipment_jobs.delayed_by_origin(spark, sf001))
    assert "ReadSchema: struct<origin_city:string,status:string,shipping_cost:double>" in plan
    assert "EqualTo(status,Delayed)" in plan


def test_invoices_broadcast_the_rates_not_the_shipments(spark, sf001):
    plan = shipment_jobs.invoice_by_region(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "BuildRight" in plan
    formatted = _formatted(shipment_jobs.invoice_by_region(spark, sf001))
    assert "ReadSchema: struct<region:string,shipping_cost:double>" in formatted


@pytest.mark.parametrize(
    "job",
    [
        shipment_jobs.origin_baseline,
        shipment_jobs.region_assignment,
        shipment_jobs.duplicate_package_report,
        scan_jobs.parcel_transit_times,
        scan_jobs.status_transition_counts,
        scan_jobs.event_sessions,
        scan_jobs.asof_invoice_pricing,
        scan_jobs.rolling_7day_delays_by_city,
    ],
)
def test_hot_paths_stay_in_the_jvm(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_delayed_scans_are_filtered_in_the_scan(spark, sf001):
    plan = _formatted(scan_jobs.rolling_7day_delays_by_city(spark, sf001))
    assert "EqualTo(status,Delayed)" in plan
