"""Price shifts and typing slips equal plain searches through all possibilities."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import numpy as np
import pytest

from claimflow.operators.near_texts import one_slip_apart
from claimflow.plans import jobs
from claimflow.plans.shifts import drug_price_shifts, period_starts
from claimflow.schemas import CLAIMS_SCHEMA


def _cost(fills, level, cuts):
    edges, cost = [0, *cuts, len(level)], len(cuts)
    for a, b in zip(edges, edges[1:]):
        cost += np.sum(fills[a:b] * (level[a:b] - np.average(level[a:b], weights=fills[a:b])) ** 2)
    return cost


def test_cuts_cost_least():
    rng = np.random.default_rng(4)
    for _ in range(40):
        n = int(rng.integers(1, 10))
        fills, level = rng.integers(1, 9, n).astype(float), rng.normal(3, 1, n).round(1)
        least = min(_cost(fills, level, cuts) for k in range(n) for cuts in combinations(range(1, n), k))
        assert _cost(fills, level, period_starts(fills, level)) == pytest.approx(least, abs=1e-9)


def test_planted_shift_is_found_and_steady_drugs_give_none(spark):
    rng, first = random.Random(3), dt.datetime(2025, 1, 1, 8)
    rows = []
    for day in range(120):
        at = first + dt.timedelta(days=day)
        for _ in range(4):
            rows += [("i", "p", ndc, f" {2.5 * q * level * rng.uniform(0.9, 1.1):.4f} ", q, at, at, "f")
                     for ndc, level, q in (("steady", 1, 10.0), ("dearer", 1.5 if day >= 70 else 1, 30.0))]
    odd = [(None, "1"), ("", "1"), ("steady", None), ("steady", "oops"), ("steady", "0"), ("steady", "-3"), ("steady", "9" * 400), ("once", "5")]
    rows += [("i", "p", ndc, price, 1.0, first, first, "f") for ndc, price in odd]
    rows += [("i", "p", "steady", "1000000", q, at, first, "f") for q, at in ((0.0, first), (None, first), (float("nan"), first), (1.0, None))]
    claims = spark.createDataFrame(rows, CLAIMS_SCHEMA)
    found = drug_price_shifts(claims).collect()
    assert [(r.ndc, r.shift_day, r.fills_before, r.fills_after) for r in found] == [("dearer", dt.date(2025, 3, 12), 280, 200)]
    assert found[0].change == pytest.approx(1.5, rel=0.02)
    assert drug_price_shifts(claims.limit(0)).count() == 0


def _one_slip(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(short == long[:i] + long[i + 1:] for i in range(len(long)))


def test_one_slip_apart(spark):
    rng = random.Random(8)
    texts = sorted({"".join(rng.choice("aab é💊") for _ in range(rng.randint(0, 5))) for _ in range(250)} | {"x" * 3000, "x" * 3001})
    frame = lambda rows: spark.createDataFrame([(x,) for x in [*rows, None]], "text string")
    got = sorted(map(tuple, one_slip_apart(frame(texts[::2]), frame(texts)).collect()))
    assert got == sorted((a, b) for a in texts[::2] for b in texts if _one_slip(a, b)) and len(got) > 100


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_mistyped_codes_and_names(spark, tables, request):
    folder = request.getfixturevalue(tables)
    claims, listings = (spark.read.parquet(f"{folder}/{name}.parquet").toPandas() for name in ("claims", "pharmacies"))
    known = {r.npi for r in listings.itertuples() if r.npi and r.chain}
    codes, names = claims["npi"].value_counts().to_dict(), listings["chain"].value_counts().to_dict()
    want = [("npi", a, b, n) for a, n in codes.items() if a and a not in known for b in known if _one_slip(a, b)]
    want += [("chain", a, b, n) for a, n in names.items() if a for b, more in names.items() if b and more > n and _one_slip(a, b)]
    assert sorted(map(tuple, jobs.mistyped_codes_and_names(spark, folder).collect())) == sorted(want)
