"""Claim metrics per pharmacy and drug, and the reports built on them.

The metrics job keeps valid claims from listed pharmacies, marks each claim
that a valid revert names, and aggregates once per (npi, ndc):

* ``fills`` counts claim rows — repeated rows and repeated ids each count;
* ``reverted`` counts the marked claim rows, however many reverts name them;
* ``total_price`` sums exact prices, an unparsable price adding 0;
* ``avg_price`` is the unrounded total over fills.

Reverted claims stay in every column. Money is summed as ``decimal(20,6)``
and rounded half-up before it becomes a double, so results do not depend on
the order partitions are summed in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions import exact_mean, price_or_zero, round_money
from claimflow.operators.joins import flag_reverted, only_listed, with_listing_chains
from claimflow.operators.validation import valid_claims

METRICS_COLUMNS = ["npi", "ndc", "fills", "reverted", "avg_price", "total_price"]


def metric_claims(claims: DataFrame, reverts: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Valid claims from listed pharmacies with exact price and revert flag.

    Columns: id, npi, ndc, price_value, timestamp, is_reverted. This is the
    row set every metrics-style report aggregates.
    """
    claims = valid_claims(claims).select(
        "id", "npi", "ndc", "timestamp", price_or_zero("price").alias("price_value")
    )
    return flag_reverted(only_listed(claims, pharmacies), reverts)


def metric_aggregates() -> list:
    return [
        F.count(F.lit(1)).alias("fills"),
        F.count_if(F.col("is_reverted")).alias("reverted"),
        F.sum("price_value").alias("total_exact"),
    ]


def finish_metrics(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(
        *keys,
        "fills",
        "reverted",
        exact_mean(F.col("total_exact"), F.col("fills")).alias("avg_price"),
        round_money(F.col("total_exact"), 5).alias("total_price"),
    )


def claim_metrics(claims: DataFrame, reverts: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Fills, reverted fills, average and total price per listed (npi, ndc)."""
    flagged = metric_claims(claims, reverts, pharmacies)
    agg = flagged.groupBy("npi", "ndc").agg(*metric_aggregates())
    return finish_metrics(agg, ["npi", "ndc"])


def chain_drug_metrics(claims: DataFrame, reverts: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """The metrics rolled up to (chain, ndc).

    A claim counts once toward every chain that lists its npi; repeated
    listings add nothing.
    """
    flagged = metric_claims(claims, reverts, pharmacies)
    joined = with_listing_chains(flagged, pharmacies)
    agg = joined.groupBy("chain", "ndc").agg(*metric_aggregates())
    return finish_metrics(agg, ["chain", "ndc"])


def monthly_pharmacy_metrics(claims: DataFrame, reverts: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """The metrics per calendar month of the fill, per listed (npi, ndc).

    A claim counts as reverted in its own month, whenever the revert came.
    """
    flagged = metric_claims(claims, reverts, pharmacies)
    month = F.trunc(F.to_date("timestamp"), "month").alias("month")
    agg = flagged.groupBy(month, "npi", "ndc").agg(*metric_aggregates())
    return agg.select(
        "month", "npi", "ndc", "fills", "reverted",
        round_money(F.col("total_exact"), 5).alias("total_price"),
    )


def _revert_rate(flagged: DataFrame, key: str) -> DataFrame:
    agg = flagged.groupBy(key).agg(
        F.count(F.lit(1)).alias("fills"), F.count_if(F.col("is_reverted")).alias("reverted")
    )
    return agg.withColumn("revert_rate", F.col("reverted") / F.col("fills"))


def pharmacy_revert_rates(claims: DataFrame, reverts: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Share of each listed pharmacy's valid fills that were reversed."""
    return _revert_rate(metric_claims(claims, reverts, pharmacies), "npi")


def drug_revert_rates(claims: DataFrame, reverts: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Share of each drug's valid fills at listed pharmacies that were reversed."""
    return _revert_rate(metric_claims(claims, reverts, pharmacies), "ndc")


def reverted_amounts(claims: DataFrame, reverts: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Per listed pharmacy with a reversed fill: fills, reversed fills and their value."""
    flagged = metric_claims(claims, reverts, pharmacies)
    agg = flagged.groupBy("npi").agg(
        F.count(F.lit(1)).alias("fills"),
        F.count_if(F.col("is_reverted")).alias("reverted"),
        F.sum(F.when(F.col("is_reverted"), F.col("price_value"))).alias("reverted_exact"),
    )
    return agg.where(F.col("reverted") > 0).select(
        "npi", "fills", "reverted", round_money(F.col("reverted_exact"), 2).alias("reverted_amount")
    )


def listed_valid_claims(claims: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Valid claims from listed pharmacies, exact price (unparsable as 0)."""
    claims = valid_claims(claims).select(
        "id", "npi", "ndc", "timestamp", price_or_zero("price").alias("price_value")
    )
    return only_listed(claims, pharmacies)


def top_drugs_by_fills(claims: DataFrame, pharmacies: DataFrame, k: int = 10) -> DataFrame:
    """The k drugs with most valid fills at listed pharmacies, ndc breaking ties.

    The top-k is a global sort with a limit, which Spark runs as a
    per-partition top-k followed by one small merge.
    """
    fills = listed_valid_claims(claims, pharmacies).groupBy("ndc").agg(F.count(F.lit(1)).alias("fills"))
    top = fills.orderBy(F.col("fills").desc(), F.col("ndc").asc()).limit(k)
    w = Window.orderBy(F.col("fills").desc(), F.col("ndc").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "ndc", "fills")


def top_pharmacies_by_revenue(claims: DataFrame, pharmacies: DataFrame, k: int = 10) -> DataFrame:
    """The k listed pharmacies with the largest exact claim value, npi breaking ties."""
    per_npi = listed_valid_claims(claims, pharmacies).groupBy("npi").agg(
        F.count(F.lit(1)).alias("fills"), F.sum("price_value").alias("total_exact")
    )
    top = per_npi.orderBy(F.col("total_exact").desc(), F.col("npi").asc()).limit(k)
    w = Window.orderBy(F.col("total_exact").desc(), F.col("npi").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("position"),
        "npi", "fills", round_money(F.col("total_exact"), 2).alias("total_price"),
    )


def cumulative_daily_fills(claims: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Per drug and fill day: that day's fills and the running total since the first day.

    The running sum runs over one row per (drug, day) after aggregation, so
    a window partition holds at most the days of the calendar.
    """
    daily = listed_valid_claims(claims, pharmacies).groupBy(
        "ndc", F.to_date("timestamp").alias("day")
    ).agg(F.count(F.lit(1)).alias("fills"))
    w = Window.partitionBy("ndc").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_fills", F.sum("fills").over(w))


def rolling_revert_rate(
    claims: DataFrame, reverts: DataFrame, pharmacies: DataFrame, days: int = 7
) -> DataFrame:
    """Sliding ``days``-day revert rate of valid fills at listed pharmacies.

    Each fill day's counts are added to the windows ending on that day and
    the next ``days - 1`` days, then summed per window end: no single-task
    window. Every window end from the first fill day to the last plus
    ``days - 1`` has a row, even when no fill falls in it.
    """
    flagged = metric_claims(claims, reverts, pharmacies)
    daily = flagged.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("fills"), F.count_if(F.col("is_reverted")).alias("reverted")
    )
    spread = daily.select(
        F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("window_end"),
        "fills", "reverted",
    )
    sums = spread.groupBy("window_end").agg(
        F.sum("fills").alias("fills"), F.sum("reverted").alias("reverted")
    )
    calendar = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", F.date_add("hi", days - 1))).alias("window_end")
    )
    out = calendar.join(sums, "window_end", "left").select(
        "window_end",
        F.coalesce("fills", F.lit(0)).cast("bigint").alias("fills"),
        F.coalesce("reverted", F.lit(0)).cast("bigint").alias("reverted"),
    )
    return out.withColumn("revert_rate", F.try_divide(F.col("reverted"), F.col("fills")).cast("double"))


def fills_rollup(claims: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Fills and exact claim value per (chain, ndc), per chain and overall.

    Chain levels count a claim once per chain listing its npi; the overall
    row counts each valid claim from a listed pharmacy once.
    """
    listed = listed_valid_claims(claims, pharmacies)
    by_chain = with_listing_chains(listed, pharmacies).rollup("chain", "ndc").agg(
        F.count(F.lit(1)).alias("fills"),
        F.sum("price_value").alias("total_exact"),
        F.grouping_id().alias("gid"),
    ).where(F.col("gid") < 3)
    chain_levels = by_chain.select(
        F.when(F.col("gid") == 0, F.lit("chain_ndc")).otherwise(F.lit("chain")).alias("level"),
        "chain", "ndc", "fills", "total_exact",
    )
    overall = listed.agg(
        F.count(F.lit(1)).alias("fills"), F.sum("price_value").alias("total_exact")
    ).select(
        F.lit("all").alias("level"), F.lit(None).cast("string").alias("chain"),
        F.lit(None).cast("string").alias("ndc"), "fills", "total_exact",
    )
    return chain_levels.unionByName(overall).select(
        "level", "chain", "ndc", "fills", round_money(F.col("total_exact"), 2).alias("total_price")
    )
