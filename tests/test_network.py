"""Chain groups and the chain price index against direct computations."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import numpy as np
import pytest

from claimflow.plans import jobs
from claimflow.plans.network import solve_chain_effects


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "sf0.001" else odd_dir


def _con(tables_dir):
    con = duckdb.connect()
    for t in ("claims", "pharmacies"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con


def _components(pairs):
    parent = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a, b in pairs:
        parent[find(a)] = find(b)
    return find


def test_chain_overlap_groups(spark, tables_dir):
    listings = _con(tables_dir).execute(
        "SELECT DISTINCT chain, npi FROM pharmacies WHERE chain <> '' AND npi <> ''").fetchall()
    find = _components([(("c", c), ("n", n)) for c, n in listings])
    chains = sorted({c for c, _ in listings})
    members = {}
    for c in chains:
        members.setdefault(find(("c", c)), []).append(c)
    want = sorted((c, min(members[find(("c", c))]), len(members[find(("c", c))])) for c in chains)
    got = sorted(tuple(r) for r in jobs.chain_overlap_groups(spark, tables_dir).collect())
    assert got == want


def _fitted(obs):
    """{chain: (observations, index or None)} by numpy's least squares over (drug, chain, ln price) rows."""
    counts = Counter(c for _, c, _ in obs)
    top = min(counts, key=lambda c: (-counts[c], c))
    find = _components([(("c", c), ("d", d)) for d, c, _ in obs])
    main = sorted(c for c in counts if find(("c", c)) == find(("c", top)))
    rows = [(d, c, y) for d, c, y in obs if c in main]
    drugs = sorted({d for d, _, _ in rows})
    di = {d: i for i, d in enumerate(drugs)}
    ci = {c: i for i, c in enumerate(main)}
    x = np.zeros((len(rows), len(drugs) + len(main)))
    for k, (d, c, _) in enumerate(rows):
        x[k, di[d]] = 1.0
        x[k, len(drugs) + ci[c]] = 1.0
    effects = np.linalg.lstsq(x, np.array([y for _, _, y in rows]), rcond=None)[0][len(drugs):]
    effects = effects - effects.mean()
    return {c: (n, math.exp(effects[ci[c]]) if c in ci else None) for c, n in counts.items()}


@pytest.mark.parametrize("monthly", [False, True])
def test_chain_price_index_is_least_squares(spark, tables_dir, monthly):
    obs = _con(tables_dir).execute("""
        WITH listings AS (SELECT DISTINCT chain, npi FROM pharmacies WHERE chain <> '' AND npi <> '')
        SELECT CAST(date_trunc('month', c."timestamp") AS DATE), c.ndc, l.chain, ln(CAST(TRY_CAST(trim(c.price) AS DECIMAL(20, 6)) AS DOUBLE)) AS y
        FROM claims c JOIN listings l ON c.npi = l.npi
        WHERE c.id <> '' AND c.npi <> '' AND c.ndc <> '' AND c.price <> '' AND c.quantity IS NOT NULL
          AND c."timestamp" IS NOT NULL
          AND regexp_full_match(trim(c.price), '[+-]?[0-9]+(\\.[0-9]+)?')
          AND TRY_CAST(trim(c.price) AS DECIMAL(20, 6)) > 0
    """).fetchall()
    if monthly:
        rows = jobs.chain_price_index_by_month(spark, tables_dir).collect()
    else:
        obs = [(None, *o[1:]) for o in obs]
        rows = [(None, *r) for r in jobs.chain_price_index(spark, tables_dir).collect()]
    want = {(m, c): v for m in {o[0] for o in obs} for c, v in _fitted([o[1:] for o in obs if o[0] == m]).items()}
    got = {(m, c): (n, index) for m, c, n, index in rows}
    assert set(got) == set(want)
    for key, (n, index) in got.items():
        assert n == want[key][0]
        assert index == (None if want[key][1] is None else pytest.approx(want[key][1], rel=1e-6))


def test_a_fit_that_does_not_converge_is_an_error(spark):
    # Two chains at clearly different prices (made up): no step allowed, so no answer.
    cells = spark.createDataFrame([(0, "d", "a", 1, 1.0), (0, "d", "b", 1, 2.0)], "period int, ndc string, chain string, n long, s double")
    assert solve_chain_effects(cells).round(9).tolist() in ([-0.5, 0.5], [0.5, -0.5])
    with pytest.raises(RuntimeError, match="did not converge"):
        solve_chain_effects(cells, max_steps=0)


def test_preview_rows_come_from_the_join(spark, tables_dir):
    rows = jobs.preview_enriched_claims(spark, tables_dir).collect()
    assert len(rows) == 5
    con = _con(tables_dir)
    for r in rows:
        hit = con.execute(
            "SELECT count(*) FROM claims c JOIN pharmacies p ON c.npi = p.npi "
            "WHERE c.id IS NOT DISTINCT FROM ? AND c.npi = ? AND p.chain IS NOT DISTINCT FROM ? "
            "AND c.price IS NOT DISTINCT FROM ? AND c.loaded_at = ?",
            [r["id"], r["npi"], r["chain"], r["price"], r["loaded_at"]]).fetchall()[0][0]
        assert hit >= 1
