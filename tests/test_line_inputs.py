"""Line-oriented raw inputs give the same metrics as the stored tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from claimflow.__main__ import main, reports
from claimflow.plans import metrics
from claimflow.sources.files import (
    CLAIM_TEXT_SCHEMA,
    REVERT_TEXT_SCHEMA,
    malformed_json_lines,
    read_csv_with_header,
    read_json_lines,
    typed_claims,
)
from claimflow.sources.tables import ClaimTables
from tests.oracle import close, sort_key, spark_rows


def test_json_lines_and_csv_round_trip(spark, small_dir, scratch):
    t = ClaimTables.load(spark, small_dir)
    claims_dir = os.path.join(scratch, "claims")
    reverts_dir = os.path.join(scratch, "reverts")
    pharm_dir = os.path.join(scratch, "pharmacies")
    t.claims.select(
        "id", "npi", "ndc", "price", "quantity",
        F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss").alias("timestamp"),
    ).write.option("ignoreNullFields", "true").json(claims_dir)
    t.reverts.select("id", "claim_id", F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss").alias("timestamp")
                     ).write.json(reverts_dir)
    t.pharmacies.write.option("header", "true").option("emptyValue", '""').csv(pharm_dir)
    claims = typed_claims(read_json_lines(spark, claims_dir, CLAIM_TEXT_SCHEMA))
    reverts = read_json_lines(spark, reverts_dir, REVERT_TEXT_SCHEMA)
    pharmacies = read_csv_with_header(spark, pharm_dir, ["chain", "npi"])
    assert pharmacies.count() == t.pharmacies.count()
    got = sorted(spark_rows(metrics.claim_metrics(claims, reverts, pharmacies)), key=sort_key)
    want = sorted(spark_rows(metrics.claim_metrics(t.claims, t.reverts, t.pharmacies)), key=sort_key)
    assert len(got) == len(want)
    assert all(close(g, w) for g, w in zip(got, want))


def test_command_line_writes_a_report(spark, small_dir, scratch):
    assert "claim_metrics" in reports() and "cheapest_chains" in reports()
    out = os.path.join(scratch, "cq")
    assert main(["common_quantities", small_dir, out]) == 0
    assert spark.read.json(out).count() > 0


def test_csv_files_with_other_column_orders_are_refused(spark, scratch):
    for name, text in {"a": "chain,npi\nhealth,1\n", "b": "npi,chain\n2,saver\n"}.items():
        with open(f"{scratch}/{name}.csv", "w") as file:
            file.write(text)
    with pytest.raises(Exception, match="header"):
        read_csv_with_header(spark, scratch, ["chain", "npi"]).collect()


def test_lines_that_are_dropped_are_reported(spark, scratch):
    with open(f"{scratch}/a.json", "w") as file:
        file.write('{"id":"1","claim_id":7}\n{"id":"2",\n\n{"id":"3"}\nnone\n')
    assert [r["id"] for r in read_json_lines(spark, scratch, REVERT_TEXT_SCHEMA).collect()] == ["1", "3"]
    dropped = malformed_json_lines(spark, scratch, REVERT_TEXT_SCHEMA).collect()
    assert [(os.path.basename(r["src_file"]), r["line"]) for r in dropped] == [("a.json", '{"id":"2",'), ("a.json", "none")]
