"""Pharmacy codes and chain names that look like typing slips of known ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions import is_present
from claimflow.operators.near_texts import one_slip_apart
from claimflow.operators.validation import listed_npis


def mistyped_codes_and_names(claims: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Unlisted pharmacy codes and rare chain names one slip away from a known one, with the rows they affect.

    A claim's code is compared with listed codes, a chain's name with those of
    chains that have more listing rows. A value can have several candidates.
    """
    counted = lambda df, column: df.where(is_present(column)).groupBy(F.col(column).alias("text")).agg(F.count(F.lit(1)).alias("n"))
    listed = listed_npis(pharmacies).select(F.col("npi").alias("text"))
    unlisted, chains = counted(claims, "npi").join(listed, "text", "left_anti"), counted(pharmacies, "chain")
    rows = lambda df, name: df.select(F.col("text").alias(name), F.col("n").alias(f"{name}_rows"))

    codes = one_slip_apart(unlisted, listed).join(rows(unlisted, "value"), "value")
    names = one_slip_apart(chains, chains).join(rows(chains, "value"), "value").join(rows(chains, "candidate"), "candidate")
    names = names.where("candidate_rows > value_rows")
    report = lambda df, field: df.select(F.lit(field).alias("field"), "value", "candidate", F.col("value_rows").alias("affected_rows"))
    return report(codes, "npi").unionByName(report(names, "chain"))
