"""The landing-file jobs against a plain-Python reading of the same files."""

from __future__ import annotations

import decimal
import os
import re

import duckdb
import pandas as pd
import pytest

from claimflow.plans import jobs
from tests import landing_reference as ref
from tests.oracle import close, normalize, sort_key, spark_rows, sql_for


def _files(tables_dir):
    df = pd.read_parquet(os.path.join(tables_dir, "landing_files.parquet"))
    return list(zip(df["path"], df["content"]))


def _sorted(rows):
    return sorted((tuple(normalize(x) for x in r) for r in rows), key=sort_key)


def _same(got, want):
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)}"
    for g, w in zip(got, want):
        assert close(g, w), f"{g} != {w}"


def _dec(text):
    try:
        t = text.strip(" ")
        if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
            return None
        return float(decimal.Decimal(t).quantize(decimal.Decimal("0.000001"), rounding=decimal.ROUND_HALF_UP))
    except (AttributeError, decimal.InvalidOperation):
        return None


def _num(text):
    try:
        return float(text.strip())
    except (AttributeError, ValueError):
        return None


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "sf0.001" else odd_dir


def test_file_report(spark, tables_dir):
    want = []
    for path, content in _files(tables_dir):
        status, recs = ref.parse_file(path, content)
        folder = path.split("/", 1)[0]
        valid = sum(1 for _, r in recs if not ref.missing(folder, r))
        want.append((path, status, len(recs), valid))
    got = spark_rows(jobs.file_report(spark, tables_dir))
    _same(sorted(got, key=sort_key), _sorted(want))


def test_rejected_landing_records(spark, tables_dir):
    want = [(p, pos, tuple(ref.missing(f, r))) for f, p, pos, r in ref.all_records(_files(tables_dir))
            if ref.missing(f, r)]
    got = spark_rows(jobs.rejected_landing_records(spark, tables_dir))
    _same(sorted(got, key=sort_key), _sorted(want))


def test_ingest_landing_claims(spark, tables_dir):
    want = []
    for f, p, pos, r in ref.all_records(_files(tables_dir)):
        if f == "claims" and not ref.missing(f, r):
            ts = pd.to_datetime(r["timestamp"].strip(), errors="coerce", format="ISO8601")
            want.append((p, pos, r["id"], r["npi"], r["ndc"], _dec(r["price"]), _num(r["quantity"]),
                         None if pd.isna(ts) else ts.to_pydatetime()))
    got = spark_rows(jobs.ingest_landing_claims(spark, tables_dir))
    _same(sorted(got, key=sort_key), _sorted(want))


def test_ingest_landing_reverts_and_pharmacies(spark, tables_dir):
    recs = ref.all_records(_files(tables_dir))
    want_r = [(p, pos, r["id"], r["claim_id"]) for f, p, pos, r in recs if f == "reverts" and not ref.missing(f, r)]
    got_r = [row[:4] for row in spark_rows(jobs.ingest_landing_reverts(spark, tables_dir))]
    _same(sorted(got_r, key=sort_key), _sorted(want_r))
    want_p = [(p, pos, r["chain"], r["npi"]) for f, p, pos, r in recs if f == "pharmacies" and not ref.missing(f, r)]
    got_p = spark_rows(jobs.ingest_landing_pharmacies(spark, tables_dir))
    _same(sorted(got_p, key=sort_key), _sorted(want_p))


def _duck(tables: dict[str, pd.DataFrame], sql: str):
    con = duckdb.connect()
    for name, frame in tables.items():
        con.register(name, frame)
    return con.execute(sql).fetchall()


def test_chains_and_quantities_from_landing(spark, tables_dir):
    recs = ref.all_records(_files(tables_dir))
    claims = pd.DataFrame([[r.get("npi"), r.get("ndc"), r.get("price"), _num(r.get("quantity"))]
                           for f, p, pos, r in recs if f == "claims"],
                          columns=["npi", "ndc", "price", "quantity"]).astype(
        {"npi": object, "ndc": object, "price": object, "quantity": "float64"})
    pharm = pd.DataFrame([[r.get("chain"), r.get("npi")] for f, p, pos, r in recs if f == "pharmacies"],
                         columns=["chain", "npi"], dtype=object)
    want = _duck({"claims": claims, "pharmacies": pharm}, sql_for("cheapest_chains"))
    got = spark_rows(jobs.cheapest_chains_from_landing(spark, tables_dir))
    _same(sorted(got, key=sort_key), _sorted(want))
    want_q = _duck({"claims": claims}, sql_for("common_quantities"))
    got_q = spark_rows(jobs.common_quantities_from_landing(spark, tables_dir))
    _same(sorted(got_q, key=sort_key), _sorted(want_q))
