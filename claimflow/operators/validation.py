"""Required-field validation and the cleaned views the jobs share.

A row is valid when each required field is non-null and, for text, not ''.
Validation runs on the raw values, before any conversion, so a claim with a
price of 'oops' is valid (the metrics count it as 0) and nothing is rejected
for an unparsable number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions import all_present, is_present, missing_fields
from claimflow.schemas import CLAIM_FIELDS, PHARMACY_FIELDS, REVERT_FIELDS


def valid_claims(claims: DataFrame) -> DataFrame:
    """Claims with id, npi, ndc, price present and quantity, timestamp non-null."""
    return claims.where(all_present(CLAIM_FIELDS))


def valid_reverts(reverts: DataFrame) -> DataFrame:
    """Reverts with id and claim_id present and a timestamp."""
    return reverts.where(all_present(REVERT_FIELDS))


def valid_pharmacies(pharmacies: DataFrame) -> DataFrame:
    """Listing rows with both chain and npi present."""
    return pharmacies.where(all_present(PHARMACY_FIELDS))


def listed_npis(pharmacies: DataFrame) -> DataFrame:
    """Distinct npi texts of valid listing rows: the pharmacies a job accepts."""
    return valid_pharmacies(pharmacies).select("npi").distinct()


def pharmacy_listings(pharmacies: DataFrame) -> DataFrame:
    """Distinct (chain, npi) pairs of valid listing rows.

    Repeated listings collapse; an npi listed under two chains keeps both.
    """
    return valid_pharmacies(pharmacies).select("chain", "npi").distinct()


def matchable_pharmacies(pharmacies: DataFrame) -> DataFrame:
    """Every listing row whose npi can match a claim (npi non-null, not '').

    Rows are not de-duplicated and the chain is not required: this is the
    pharmacy side of the cheapest-chains job, where a repeated listing
    counts its claims again.
    """
    return pharmacies.where(is_present("npi")).select("chain", "npi")


def rejected_rows(df: DataFrame, fields, keep: list[str]) -> DataFrame:
    """Rows failing the presence check, with ``missing``: the names they lack."""
    return (
        df.select(*keep, missing_fields(fields).alias("missing"))
        .where(F.size("missing") > 0)
    )


def rejected_claims(claims: DataFrame) -> DataFrame:
    return rejected_rows(claims, CLAIM_FIELDS, ["id", "src_file"])


def rejected_reverts(reverts: DataFrame) -> DataFrame:
    return rejected_rows(reverts, REVERT_FIELDS, ["id", "src_file"])


def rejected_pharmacies(pharmacies: DataFrame) -> DataFrame:
    return rejected_rows(pharmacies, PHARMACY_FIELDS, ["chain", "npi"])
