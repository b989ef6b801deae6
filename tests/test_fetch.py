"""Sending requests: one stored row per planned request, failures kept to their own row."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from nordvaer.plans import ingest
from nordvaer.sources.provider import http_transport


def test_fetch_stores_one_row_per_request(spark, tables_dir, scratch_dir):
    # Defined inside the test so that Spark ships the function itself to its workers.
    def fake_transport(url: str):
        """Made up for the test: answers by latitude, with one HTTP error and one failure."""
        lat = float(url.split("lat=")[1].split("&")[0]) if "lat=nan" not in url else None
        if lat is None:
            raise ConnectionError("no route to host")
        if lat > 70:
            return 503, "busy", None
        body = {"name": f"P{lat:.2f}", "dt": 1751371200, "coord": {"lat": lat, "lon": 10.0},
                "weather": [{"description": "clear sky"}], "main": {"temp": 290.0}}
        return 200, json.dumps(body), None

    plan = ingest.poll_request_plan(spark, tables_dir)
    out = ingest.fetch_observations(spark, tables_dir, out_dir=scratch_dir, transport=fake_transport)
    assert out.count() == plan.count()
    assert out.select("response_id").distinct().count() == out.count()
    assert sorted(r.point_id for r in out.collect()) == sorted(r.point_id for r in plan.collect())
    failed = out.filter(F.col("lat_provided").isNull() | F.isnan("lat_provided"))
    assert failed.filter(F.col("status").isNotNull() | F.col("error").isNull()).count() == 0
    triaged = ingest.P.with_triage(out)
    by_reason = dict(triaged.groupBy("reason").count().collect())
    assert by_reason.get(None, 0) == out.filter((F.col("status") == 200)).count()
    assert by_reason.get("http_error", 0) == out.filter(F.col("status") == 503).count()


def test_http_transport_reports_failures_without_the_key():
    send = http_transport(api_key="made-up-key-123", timeout_s=2.0)
    status, body, error = send("http://127.0.0.1:9/v1?lat=60&lon=10")
    assert status is None and body is None
    assert error and "made-up-key-123" not in error
