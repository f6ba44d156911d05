"""Most frequently dispensed quantities per drug.

Every claim row counts, whatever its pharmacy, price or validity. Counting
happens per (ndc, quantity) with a partial aggregate on the map side, so the
shuffle carries one row per distinct quantity per partition, not one per
claim. Quantities compare as numbers (30 equals 30.0); null quantities are
not ranked; ties on count go to the smaller quantity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.operators.ranking import collect_sorted, top_k_counted, top_k_frequent


def common_quantities(claims: DataFrame, k: int = 5) -> DataFrame:
    """One row per drug with any claim; ``top_quantities`` most frequent first.

    The list holds 0 to k quantities and is empty when all of the drug's
    quantities are null.
    """
    top = top_k_frequent(claims.select("ndc", "quantity"), ["ndc"], "quantity", k)
    return nest_quantities(top)


def quantity_counts(claims: DataFrame) -> DataFrame:
    """Rows per (ndc, quantity), null quantity included: (ndc, quantity, cnt)."""
    return claims.groupBy("ndc", "quantity").agg(F.count(F.lit(1)).alias("cnt"))


def common_quantities_from_counts(counts: DataFrame, k: int = 5) -> DataFrame:
    """The common-quantities result from (ndc, quantity, cnt) counts."""
    return nest_quantities(top_k_counted(counts, ["ndc"], "quantity", k))


def nest_quantities(top: DataFrame) -> DataFrame:
    return collect_sorted(
        top,
        ["ndc"],
        sort_fields=["position"],
        out_fields=[("quantity", "quantity")],
        alias="top_quantities",
        keep=F.col("quantity").isNotNull(),
    )
