"""Raw files that are easy to misread, written by hand for these tests."""

from __future__ import annotations

import os

import pytest

from claimflow.__main__ import main
from claimflow.plans import jobs


def _files(spark, **contents):
    rows = [(name.replace("__", "/").replace("_dot_", "."), text) for name, text in contents.items()]
    return spark.createDataFrame(rows, "path string, content string")


def test_three_jobs_run_from_the_shell_on_a_raw_folder(spark, scratch):
    contents = {
        "claims/a.json": b'[{"id":"c1","npi":"1","ndc":"d","price":10.0,"quantity":2,"timestamp":"2025-01-01T00:00:00"}]',
        "claims/b.csv": b'note,id,npi,ndc,price,quantity,timestamp\n"x,\n""y""","c2","1","d","20","2","2025-01-02T00:00:00"\n',
        "claims/bad.csv": b"id\n\xff",
        "reverts/a.json": b'[{"id":"r1","claim_id":"c2","timestamp":"2025-01-03T00:00:00"}]',
        "pharmacies/a.csv": b"npi,chain\n1,health\n",
    }
    for path, content in contents.items():
        os.makedirs(os.path.dirname(f"{scratch}/in/{path}"), exist_ok=True)
        with open(f"{scratch}/in/{path}", "wb") as file:
            file.write(content)
    for _ in range(2):  # the second run overwrites the first
        assert main(["raw-folder", f"{scratch}/in", f"{scratch}/out"]) == 0
    rows = jobs.raw_folder_summary(spark, f"{scratch}/out").collect()
    assert [r.asDict(recursive=True) for r in rows] == [
        {"ndc": "d", "fills": 2, "reverted": 1, "chains": [{"name": "health", "avg_price": 15.0}], "top_quantities": [2.0]}]
    outcomes = {r["path"]: r["status"] for r in spark.read.json(f"{scratch}/out/files").collect()}
    assert outcomes["claims/bad.csv"] == "unreadable" and outcomes["claims/b.csv"] == "loaded"
