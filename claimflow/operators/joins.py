"""Joins between claims, reversals and the pharmacy listing.

The listing is a dimension table: it holds one row per pharmacy, not per
claim, so it is broadcast — but only after its size has been checked, and a
listing past the bound falls back to a shuffled join. Reversals grow with
claims, so they are never broadcast. Shuffles of large tables are cut into as
many parts as keep each within a task's memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.operators.validation import (
    listed_npis,
    matchable_pharmacies,
    pharmacy_listings,
    valid_reverts,
)

# Largest row count a side may have to be broadcast. The setting
# ``claimflow.broadcast.maxRows`` of the session overrides it.
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000

# Claims that a task sorts at a time: 100 to 200 MB in memory.
ROWS_PER_PART = 500_000


def broadcast_max_rows(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("claimflow.broadcast.maxRows", None)
    return int(conf) if conf else DEFAULT_BROADCAST_MAX_ROWS


def bounded_broadcast(df: DataFrame, max_rows: int | None = None, bound_by: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it provably holds at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap for a
    large table. ``bound_by`` may name a frame with at least as many rows as
    ``df`` — the raw table that ``df`` filters or de-duplicates — whose
    count needs only a scan. Past the bound the frame is returned unmarked
    and the planner shuffles both sides instead.
    """
    limit = broadcast_max_rows(df) if max_rows is None else max_rows
    probe = df if bound_by is None else bound_by
    if probe.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def session_parts(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def shuffle_parts(*tables: DataFrame) -> int:
    """Into how many parts a shuffle must cut these tables' rows for each to hold about ``ROWS_PER_PART``; at least the session's number."""
    return max(session_parts(tables[0]), -(-sum(t.count() for t in tables) // ROWS_PER_PART))


def spread(df: DataFrame, keys: Sequence[str], parts: int) -> DataFrame:
    """``df`` shuffled by ``keys`` into ``parts``, which joins and groups on these keys then keep.

    Where both sides of a join are large or grouped, both must be spread.
    Up to the session's number of shuffle partitions ``df`` stays as it is,
    since the steps that follow shuffle it themselves.
    """
    return df.repartition(parts, *keys) if parts > session_parts(df) else df


def only_listed(claims: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Claims whose npi is the exact text of a valid listing's npi (semi-join).

    The semi-join never multiplies claims, however often a pharmacy is listed.
    """
    return claims.join(bounded_broadcast(listed_npis(pharmacies), bound_by=pharmacies), "npi", "left_semi")


def not_listed(claims: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Claims whose npi matches no valid listing (anti-join)."""
    return claims.join(bounded_broadcast(listed_npis(pharmacies), bound_by=pharmacies), "npi", "left_anti")


def reverted_claim_ids(reverts: DataFrame) -> DataFrame:
    """Distinct claim ids named by a valid revert, with a constant flag.

    Reducing reverts to a set first means a claim reverted twice still
    counts once, and the join below cannot fan out.
    """
    return (
        valid_reverts(reverts)
        .select(F.col("claim_id").alias("id"))
        .distinct()
        .withColumn("is_reverted", F.lit(True))
    )


def flag_reverted(claims: DataFrame, reverts: DataFrame) -> DataFrame:
    """Add ``is_reverted`` to each claim row: true when a valid revert names its id.

    A shuffled left join on the id: both sides are hash-partitioned by id and
    the distinct over reverts reuses that partitioning.
    """
    return (
        claims.join(reverted_claim_ids(reverts), "id", "left")
        .withColumn("is_reverted", F.coalesce(F.col("is_reverted"), F.lit(False)))
    )


def with_listing_chains(claims: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Pair each claim with every distinct chain that lists its npi.

    Repeated listings add nothing; an npi under two chains yields two rows.
    """
    return claims.join(bounded_broadcast(pharmacy_listings(pharmacies), bound_by=pharmacies), "npi", "inner")


def with_chain_rows(claims: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Pair each claim with every listing row of its npi, repeats included.

    This is the join of the cheapest-chains job: null or '' npi never
    matches, a repeated listing counts the claim again, and the chain may
    be null or ''.
    """
    return claims.join(bounded_broadcast(matchable_pharmacies(pharmacies), bound_by=pharmacies), "npi", "inner")
