"""Monthly metrics refreshed batch by batch."""

from __future__ import annotations

import datetime as dt
import os
import random

from claimflow.plans.metrics import monthly_pharmacy_metrics
from claimflow.plans.refresh import _metrics_at, arrival_history, read_months, refresh_all, refresh_months
from claimflow.schemas import CLAIMS_SCHEMA, PHARMACIES_SCHEMA, REVERTS_SCHEMA


def test_batches_rewrite_only_what_they_change(spark, scratch):
    rng = random.Random(3)
    day = lambda low, high: dt.datetime(2025, 1, 1) + dt.timedelta(days=rng.randrange(low, high))
    claims = [(rng.choice([None, *map(str, range(80))]), rng.choice("123"), rng.choice("ab"), rng.choice(["1.5", "x", ""]), 1.0, day(0, 40), day(30, 120), "f") for _ in range(90)]
    reverts = [("r", str(rng.randrange(90)), day(0, 90), day(30, 150), "f") for _ in range(25)]
    frames = (spark.createDataFrame(claims, CLAIMS_SCHEMA), spark.createDataFrame(reverts, REVERTS_SCHEMA),
              spark.createDataFrame([("x", "1"), ("y", "2")], PHARMACIES_SCHEMA))
    got = {tuple(r) for r in refresh_all(*frames, scratch).collect()}

    want, before = set(), {}
    for month in range(1, 7):
        until = f"loaded_at < timestamp_ntz'2025-{month + 1:02d}-01 00:00:00'"
        rows: dict = {}
        for r in monthly_pharmacy_metrics(frames[0].where(until), frames[1].where(until), frames[2]).collect():
            rows.setdefault(r.month, set()).add(tuple(r))
        want |= {(dt.date(2025, month, 1), m, len(x), sum(r[3] for r in x), sum(r[4] for r in x)) for m, x in rows.items() if before.get(m) != x}
        before = rows
    assert got == want and len(got) > 4
    assert {tuple(r) for r in read_months(spark, scratch).select("month", "npi", "ndc", "fills", "reverted", "total_price").collect()} == set().union(*before.values())

    files = lambda: {(root, name) for root, _, names in os.walk(f"{scratch}/metrics") for name in names if name.startswith("part-")}
    kept = files()
    assert refresh_months(*frames, dt.date(2025, 5, 1), dt.date(2025, 7, 1), scratch) == [] and files() == kept


def test_metrics_of_a_day_follow_from_the_history_without_a_shuffle(spark):
    at = lambda month: dt.datetime(2025, month, 3)
    claims = spark.createDataFrame([("c", "1", "a", "1.5", 1.0, at(1), at(2), "f"), ("d", "1", "a", "2", 1.0, at(1), at(3), "f")], CLAIMS_SCHEMA)
    reverts = spark.createDataFrame([("r", "c", at(2), at(month), "f") for month in (4, 3)], REVERTS_SCHEMA)
    history = arrival_history(claims, reverts, spark.createDataFrame([("x", "1")], PHARMACIES_SCHEMA))
    found = [_metrics_at(history, dt.date(2025, month, 1)) for month in (2, 3, 4)]
    assert [[tuple(r)[2:5] for r in x.collect()] for x in found] == [[], [(1, 0, 1.5)], [(2, 1, 3.5)]]
    assert "Exchange" not in found[2]._jdf.queryExecution().executedPlan().toString()
