"""Reports over links between chains, pharmacies and drugs.

* :func:`chain_overlap_groups` groups chains that share listed pharmacies.
* :func:`chain_price_index` fits ln(price) = drug effect + chain effect by
  least squares and reports exp(chain effect) as a price level per chain.

Both keep the claims distributed. The price fit first reduces claims to
one cell per (drug, chain) with a count and a sum, then solves for the
chain effects with conjugate gradients: each step is one distributed pass
over the cells, and only the vector of chain effects — one number per chain
— travels to the driver. The drug effects are never materialised.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions import parse_price
from claimflow.operators.graph import bipartite_components
from claimflow.operators.joins import with_listing_chains
from claimflow.operators.validation import pharmacy_listings, valid_claims
from claimflow.session import checkpoint_dir


def chain_overlap_groups(pharmacies: DataFrame) -> DataFrame:
    """Each listed chain with its group: chains linked through shared npi, transitively.

    group_id is the smallest chain text of the group; group_size its chains.
    """
    listings = pharmacy_listings(pharmacies)
    labels = bipartite_components(listings, "chain", "npi")
    sizes = labels.groupBy(F.col("component").alias("group_id")).agg(F.count(F.lit(1)).alias("group_size"))
    return labels.select("chain", F.col("component").alias("group_id")).join(sizes, "group_id").select(
        "chain", "group_id", "group_size"
    )


def price_cells(claims: DataFrame, pharmacies: DataFrame, period: Column) -> DataFrame:
    """(period, ndc, chain, n, s): observations and the sum of their ln(price) per cell.

    Observations are valid claims with a parsable price above 0, once per
    distinct chain listing the claim's npi.
    """
    priced = valid_claims(claims).select("npi", "ndc", period.alias("period"), parse_price("price").alias("p"))
    obs = with_listing_chains(priced.where(F.col("p") > 0), pharmacies)
    return obs.groupBy("period", "ndc", "chain").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.ln(F.col("p").cast("double"))).alias("s")
    )


def _product(cells: DataFrame, vector: pd.Series) -> pd.Series:
    """M·v for the reduced normal equations of the chain effects, per period.

    (M v)_c = N_c v_c - sum_d n_dc * (sum_c' n_dc' v_c') / n_d
    """
    # One row per period and chain, built on the driver: small enough to broadcast.
    v = cells.sparkSession.createDataFrame(vector.rename("v").reset_index())
    weighted = cells.join(F.broadcast(v), ["period", "chain"])
    per_drug = weighted.groupBy("period", "ndc").agg((F.sum(F.col("n") * F.col("v")) / F.sum("n")).alias("u"))
    per_chain = weighted.join(per_drug, ["period", "ndc"]).groupBy("period", "chain").agg(
        F.sum(F.col("n") * (F.col("v") - F.col("u"))).alias("mv")
    )
    return per_chain.toPandas().set_index(["period", "chain"])["mv"].reindex(vector.index)


def _per_period(values: pd.Series) -> pd.Series:
    return values.groupby(level="period").transform("sum")


def solve_chain_effects(cells: DataFrame, tol: float = 1e-11, max_steps: int | None = None) -> pd.Series:
    """Least-squares chain effects by (period, chain); each period is a connected set of cells, mean 0.

    Preconditioned conjugate gradients on the reduced normal equations
    M b = r, with r_c = Y_c - sum_d n_dc Y_d / n_d and the diagonal of M as
    preconditioner (chains differ widely in size). M is positive
    semi-definite with the constant vector as null space; the result is
    shifted to mean 0, which fixes that freedom. All periods advance in the
    same passes, each by its own step lengths. Raises an error when a period
    has not converged after ``max_steps``.
    """
    per_drug = cells.groupBy("period", "ndc").agg((F.sum("s") / F.sum("n")).alias("ybar"), F.sum("n").alias("nd"))
    sums = cells.join(per_drug, ["period", "ndc"]).groupBy("period", "chain").agg(
        F.sum(F.col("s") - F.col("n") * F.col("ybar")).alias("r"),
        F.sum(F.col("n") - F.col("n") * F.col("n") / F.col("nd")).alias("diag"),
        F.sum(F.abs("s") + F.col("n")).alias("size"),
    ).toPandas().set_index(["period", "chain"]).astype(float)
    r, diag = sums["r"], sums["diag"].where(sums["diag"] > 0, 1.0)
    # Below a share of the summed terms, what is left of r is rounding.
    enough = np.maximum(tol**2 * _per_period(r * r), 1e-28 * _per_period(sums["size"] ** 2))
    x, z = 0.0 * r, r / diag
    p, rz = z, _per_period(r * z)
    steps = 4 * len(r) + 10 if max_steps is None else max_steps
    for step in range(steps + 1):
        active = _per_period(r * r) > enough
        if not active.any():
            return x - x.groupby(level="period").transform("mean")
        if step == steps:
            break
        q = _product(cells, p.where(active, 0.0))
        alpha = (rz / _per_period(p * q)).where(active, 0.0)
        x, r = x + alpha * p, r - alpha * q
        z = r / diag
        before, rz = rz, _per_period(r * z)
        p = (z + rz / before * p).where(active, 0.0)
    raise RuntimeError(f"chain effects did not converge within {steps} steps")


def _price_index(cells: DataFrame) -> DataFrame:
    """Per period and chain: observations and exp(chain effect), null for chains outside the main group."""
    checkpoint_dir(cells.sparkSession)
    cells = cells.checkpoint()
    observations = cells.groupBy("period", "chain").agg(F.sum("n").alias("observations"))
    largest = observations.groupBy("period").agg(
        F.min_by("chain", F.struct(-F.col("observations"), "chain")).alias("chain")
    )
    node = F.struct("period", "chain").alias("node")
    labels = bipartite_components(cells.select(node, F.struct("period", "ndc").alias("drug")), "node", "drug")
    main = labels.join(largest.select(node), "node").select("component")
    linked = labels.join(main, "component", "left_semi").select("node.*")
    effects = solve_chain_effects(cells.join(linked, ["period", "chain"], "left_semi").checkpoint())
    if effects.empty:
        return observations.withColumn("price_index", F.lit(None).cast("double"))
    # One row per period and fitted chain, built on the driver: broadcast as is.
    index = cells.sparkSession.createDataFrame(np.exp(effects).rename("price_index").reset_index())
    return observations.join(F.broadcast(index), ["period", "chain"], "left")


def chain_price_index(claims: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Per chain: observations and exp(chain effect) from the joint fit.

    Effects are normalised to mean 0 over the chains linked, through shared
    drugs, to the chain with most observations (ties: smallest name). Other
    chains get a null index.
    """
    return _price_index(price_cells(claims, pharmacies, F.lit(0))).select("chain", "observations", "price_index")


def chain_price_index_by_month(claims: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """:func:`chain_price_index` of each calendar month on its own, to show chains drifting apart."""
    month = F.year("timestamp") * 12 + F.month("timestamp") - 1
    first_day = F.make_date(F.floor(F.col("period") / 12).cast("int"), (F.col("period") % 12 + 1).cast("int"), F.lit(1))
    index = _price_index(price_cells(claims, pharmacies, month))
    return index.select(first_day.alias("month"), "chain", "observations", "price_index")
