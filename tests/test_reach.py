"""Pharmacy counts from merged daily sketches against exact counts."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from claimflow.plans import jobs
from claimflow.plans.reach import daily_reach, drug_reach_by_period, reach_between


def _near(got: int, exact: set) -> bool:
    return abs(got - len(exact)) <= 0.05 * len(exact)


@pytest.fixture(scope="module")
def fills(spark):
    """Fills made up for the test: drug a at thousands of pharmacies over two years, drug b at one."""
    rows = [("a", str(k % 9000), dt.datetime(2024, 11, 1) + dt.timedelta(days=k % 200)) for k in range(30_000)]
    rows += [("b", "1", dt.datetime(2024, 12, 31)), ("b", "1", dt.datetime(2025, 3, 1)), ("b", "", dt.datetime(2025, 4, 1)), (None, "1", dt.datetime(2025, 4, 1)), ("b", "1", None)]
    return rows, spark.createDataFrame(rows, "ndc string, npi string, timestamp timestamp_ntz")


def test_periods(fills):
    rows, claims = fills
    number = lambda at: at.year * 12 + at.month
    known = [(ndc, npi, at) for ndc, npi, at in rows if ndc and npi and at]
    by_month = defaultdict(set)
    for ndc, npi, at in known:
        by_month[ndc, number(at)].add(npi)
    got = drug_reach_by_period(daily_reach(claims)).collect()
    assert {(r.ndc, number(r.month)) for r in got} == by_month.keys() and len(got) == len(by_month)
    for r in got:
        month = number(r.month)
        within = lambda first: set().union(*(x for (ndc, m), x in by_month.items() if ndc == r.ndc and first <= m <= month))
        assert _near(r.in_month, within(month)) and _near(r.in_three_months, within(month - 2)) and _near(r.in_year, within(r.month.year * 12 + 1)), r


def test_any_range(fills):
    rows, claims = fills
    first, last = dt.date(2024, 12, 20), dt.date(2025, 1, 9)
    got = {r.ndc: r.pharmacies for r in reach_between(daily_reach(claims), first, last).collect()}
    assert got.keys() == {"a", "b"} and got["b"] == 1
    assert _near(got["a"], {npi for ndc, npi, at in rows if ndc == "a" and first <= at.date() <= last})


def test_job_on_odd_tables(spark, odd_dir):
    exact = jobs._claims(spark, odd_dir).where("npi <> '' and ndc <> '' and timestamp is not null").selectExpr(
        "ndc", "cast(trunc(timestamp, 'month') as date) month", "npi").groupBy("ndc", "month").agg({"npi": "approx_count_distinct"})
    assert jobs.drug_reach_by_period(spark, odd_dir).count() == exact.count()
