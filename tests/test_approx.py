"""Estimates stay within their error bounds of the exact answers."""

from __future__ import annotations

import bisect
import os

import duckdb
import pytest

from claimflow.plans import jobs

PRICE = ("CASE WHEN regexp_full_match(trim(price), '[+-]?[0-9]+(\\.[0-9]+)?') "
         "THEN TRY_CAST(trim(price) AS DECIMAL(20, 6)) END")


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "odd"])
def tables_dir(request, odd_dir):
    return os.path.join(os.path.dirname(odd_dir), request.param)


def _con(tables_dir):
    con = duckdb.connect()
    for t in ("claims", "reverts"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con


def _rank_ok(values: list[float], v: float, q: float) -> bool:
    n = len(values)
    below = bisect.bisect_right(values, v)
    above = n - bisect.bisect_left(values, v)
    return v in values and below >= (q - 0.01) * n and above >= (1 - q - 0.01) * n


def test_distinct_pharmacies_are_exact(spark, tables_dir):
    exact = dict(_con(tables_dir).execute(
        "SELECT ndc, count(DISTINCT npi) FILTER (WHERE npi IS NOT NULL AND npi <> '') FROM claims "
        "WHERE ndc IS NOT NULL AND ndc <> '' GROUP BY ndc").fetchall())
    got = {r["ndc"]: r["approx_pharmacies"] for r in jobs.approx_pharmacies_per_drug(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for ndc, n in exact.items():
        assert got[ndc] == n


def test_price_quantiles_within_rank_error(spark, tables_dir):
    rows = _con(tables_dir).execute(
        f"SELECT ndc, CAST({PRICE} AS DOUBLE) AS p FROM claims WHERE ndc IS NOT NULL AND ndc <> ''").fetchall()
    prices = {}
    for ndc, p in rows:
        if p is not None:
            prices.setdefault(ndc, []).append(p)
    for values in prices.values():
        values.sort()
    got = jobs.approx_price_quantiles(spark, tables_dir).collect()
    assert {r["ndc"] for r in got} == set(prices)
    for r in got:
        values = prices[r["ndc"]]
        assert r["priced_fills"] == len(values)
        assert _rank_ok(values, r["p50"], 0.5) and _rank_ok(values, r["p90"], 0.9)
