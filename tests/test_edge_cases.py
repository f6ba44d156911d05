"""A small hand-built claim set whose answers are known, covering the edge rules.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from claimflow.plans import metrics, quality, quantities
from claimflow.schemas import CLAIMS_SCHEMA, REVERTS_SCHEMA

T = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def tables(spark):
    pharmacies = spark.createDataFrame(
        [("alpha", "01"), ("beta", "02"), ("gamma", "03"), ("delta", "04")], "chain string, npi string"
    )
    rows = [
        ("c01", "01", "A", "10.00", 30.0),   # reverted twice
        ("c02", "01", "A", "10.25", 30.0),   # mean 10.125 rounds up; 30 equals 30.0
        ("c03", "02", "A", "20", 8.5),       # its only revert lacks a time
        ("c04", "03", "A", "20.004", 8.5),   # ties c03 only after rounding
        ("c05", "04", "A", "50", 90.0),
        ("c06", "09", "A", "1", 1.0),        # unlisted pharmacy, reverted
        ("c07", "09", "A", "1", 2.0),
        ("c08", "09", "A", "1", 180.0),      # loses the frequency tie
        ("c09", "01", "B", "8", 10.0),
        ("c10", "01", "B", "oops", 10.0),    # unparsable price
        ("c11", "01", "B", "0", 0.0),        # zero is a valid price and quantity
        ("c12", "02", "B", "6", None),       # no quantity
        ("c13", "03", "B", None, 10.0),      # no price
        ("c14", "", "B", "7", 5.0),          # empty pharmacy code
    ]
    claims = spark.createDataFrame(
        [(i, n, d, p, q, T, T, "f.json") for i, n, d, p, q in rows], CLAIMS_SCHEMA
    )
    reverts = spark.createDataFrame([
        ("r1", "c01", T, T, "r.json"),
        ("r1", "c01", T + dt.timedelta(hours=3), T, "r.json"),
        ("r2", "c06", T, T, "r.json"),
        ("r3", "c99", T, T, "r.json"),
        ("r4", "c03", None, T, "r.json"),
    ], REVERTS_SCHEMA)
    return claims, reverts, pharmacies


def test_claim_metrics(tables):
    claims, reverts, pharmacies = tables
    got = sorted(tuple(r) for r in metrics.claim_metrics(claims, reverts, pharmacies).collect())
    assert got == [
        ("01", "A", 2, 1, 10.13, 20.25),
        ("01", "B", 3, 0, 2.67, 8.0),
        ("02", "A", 1, 0, 20.0, 20.0),
        ("03", "A", 1, 0, 20.0, 20.004),
        ("04", "A", 1, 0, 50.0, 50.0),
    ]


def test_common_quantities(tables):
    claims, _, _ = tables
    got = {r["ndc"]: r["top_quantities"] for r in quantities.common_quantities(claims).collect()}
    assert got == {"A": [8.5, 30.0, 1.0, 2.0, 90.0], "B": [10.0, 0.0, 5.0]}


def test_rejected_and_invalid(tables):
    claims, reverts, pharmacies = tables
    rejected = sorted((r["record_id"], tuple(r["missing"]))
                      for r in quality.rejected_records(claims, reverts, pharmacies).collect())
    assert rejected == [("c12", ("quantity",)), ("c13", ("price",)), ("c14", ("npi",)), ("r4", ("timestamp",))]
    assert [r["id"] for r in quality.invalid_prices(claims, pharmacies).collect()] == ["c10"]


def test_metrics_run_counts_rows_written(spark, small_dir, scratch):
    from claimflow.plans import jobs

    out = os.path.join(scratch, "run")
    counts = {r["stage"]: r["row_count"] for r in jobs.claim_metrics_run(spark, small_dir, out).collect()}
    assert counts == {r["stage"]: r["row_count"] for r in jobs.run_counts(spark, small_dir).collect()}
    part = [f for f in os.listdir(os.path.join(out, "metrics")) if f.startswith("part-")][0]
    with open(os.path.join(out, "metrics", part), encoding="utf-8") as fh:
        assert len(json.load(fh)) == counts["metrics_written"]
