"""Statements equal a month-by-month recount of everything that has arrived."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pytest

from claimflow.plans import jobs
from claimflow.plans.statements import issue_statements, read_statements
from claimflow.sources.tables import ClaimTables

CENT = Decimal("0.01")


def _recount(t: ClaimTables) -> list[tuple]:
    listed = {r.npi for r in t.pharmacies.collect() if r.npi and r.chain}
    claims = [r for r in t.claims.collect() if r.id and r.npi in listed and r.ndc and r.price and r.quantity is not None and r.timestamp and r.loaded_at]
    reverts = [r for r in t.reverts.collect() if r.id and r.claim_id and r.timestamp and r.loaded_at]
    rows, before = [], {}
    for month in sorted({r.loaded_at.date().replace(day=1) for r in [*claims, *reverts]}):
        end = dt.datetime.combine((month + dt.timedelta(days=32)).replace(day=1), dt.time())
        current = {}
        for r in claims:
            if r.loaded_at < end:
                version = (r.loaded_at, r.src_file or "", r.price, r.npi)
                current[r.id] = max(current.get(r.id, version), version)
        reversed_ids, sums = {r.claim_id for r in reverts if r.loaded_at < end}, {}
        for key, (_, _, price, npi) in current.items():
            amount = Decimal(price.strip(" ")) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", price.strip(" ")) else Decimal(0)
            gross, credit = sums.get(npi, (0, 0))
            sums[npi] = gross + amount, credit + (amount if key in reversed_ids else 0)
        now = {npi: tuple(Decimal(x).quantize(CENT, ROUND_HALF_UP) for x in pair) for npi, pair in sums.items()}
        for npi in before.keys() | now.keys():
            (gross, credit), (old_gross, old_credit) = now.get(npi, (Decimal(0),) * 2), before.get(npi, (Decimal(0),) * 2)
            if (gross, credit) != (old_gross, old_credit):
                rows.append((month, npi, gross - old_gross, credit - old_credit, gross - credit))
        before = now
    return sorted(rows)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_statements(spark, tables, request):
    folder = request.getfixturevalue(tables)
    want = _recount(ClaimTables.load(spark, folder))
    assert sorted(map(tuple, jobs.monthly_statements(spark, folder).collect())) == want and want


def test_issued_months_stay(spark, small_dir, scratch):
    t, store = ClaimTables.load(spark, small_dir), f"{scratch}/statements"
    files = lambda: {p: p.stat().st_mtime_ns for p in Path(store).rglob("month=*/*.parquet")}
    months = sorted({r[0] for r in _recount(t)})
    cut = months[len(months) // 2]
    issue_statements(t.claims, t.reverts, t.pharmacies, None, cut, store)
    early = files()
    for _ in range(2):  # the second run repeats the first
        issue_statements(t.claims, t.reverts, t.pharmacies, cut, dt.date(2100, 1, 1), store)
    assert early and early.items() < files().items()
    assert sorted(map(tuple, read_statements(spark, store).collect())) == _recount(t)
