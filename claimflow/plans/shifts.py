"""Days on which a drug's price level changed, to find price changes that nobody announced.

Only the mean of a day matters to where periods are cut, so claims are reduced
to one row per drug and day before a drug's days meet in one task. What a task
holds follows the calendar and not the number of claims.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions import is_plain_decimal, is_present

#: What one more cut has to save in squared deviations of the log price.
CUT_COST = 1.0

SHIFT_SCHEMA = "ndc string, shift_day date, fills_before bigint, fills_after bigint, change double"


def daily_price_levels(claims: DataFrame) -> DataFrame:
    """(ndc, day, fills, level): rows of each drug and day and the mean log of their price per unit.

    Counted are claims with a drug, a time, a quantity above 0 and a price that
    is a plain decimal number above 0.
    """
    price = F.when(is_plain_decimal("price"), F.trim("price").cast("double"))
    unit_price = F.ln(price) - F.ln(F.col("quantity").cast("double"))
    rows = claims.where(is_present("ndc") & F.col("timestamp").isNotNull() & (F.col("quantity") > 0)).select(
        "ndc", F.to_date("timestamp").alias("day"), unit_price.alias("level"))
    # Infinite values and NaN have no size to compare.
    return rows.where(F.abs("level") < float("inf")).groupBy("ndc", "day").agg(F.count(F.lit(1)).alias("fills"), F.avg("level").alias("level"))


def period_starts(fills: np.ndarray, level: np.ndarray, cut_cost: float = CUT_COST) -> list[int]:
    """Where to cut a series of weighted days so that squared deviations from the period means plus the cuts cost least.

    Returns the first place of every period but the first. The best cuts up to
    each day follow from those up to earlier days. A day that is a worse start
    of the last period than a new cut would be can't become better, so it is
    left out from then on.
    """
    level = level - np.average(level, weights=fills)
    zero = np.zeros(1)
    n, total, squares = (np.concatenate((zero, np.cumsum(x))) for x in (fills, fills * level, fills * level**2))
    best, last = np.zeros(len(n)), np.zeros(len(n), np.int64)
    best[0] = -cut_cost
    starts = np.zeros(1, np.int64)
    for end in range(1, len(n)):
        inside = total[end] - total[starts]
        deviation = squares[end] - squares[starts] - inside**2 / (n[end] - n[starts])
        cost = best[starts] + deviation
        at = int(cost.argmin())
        best[end], last[end] = cost[at] + cut_cost, starts[at]
        starts = np.append(starts[cost <= best[end] + 1e-9], end)
    cuts, end = [], int(last[-1])
    while end > 0:
        cuts.append(end)
        end = int(last[end])
    return cuts[::-1]


def _shifts(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day", ignore_index=True)
    fills, level = days["fills"].to_numpy(np.float64), days["level"].to_numpy(np.float64)
    cuts = period_starts(fills, level)
    edges = [0, *cuts, len(days)]
    count = [int(days["fills"].iloc[a:b].sum()) for a, b in zip(edges, edges[1:])]
    mean = [np.average(level[a:b], weights=fills[a:b]) for a, b in zip(edges, edges[1:])]
    return pd.DataFrame({
        "ndc": days["ndc"].iloc[0], "shift_day": days["day"].iloc[cuts].to_numpy(), "fills_before": count[:-1], "fills_after": count[1:],
        "change": np.exp(np.diff(mean))})


def drug_price_shifts(claims: DataFrame) -> DataFrame:
    """One row per change of a drug's price level: its day, the fills of the periods before and after, and the factor."""
    return daily_price_levels(claims).groupBy("ndc").applyInPandas(_shifts, SHIFT_SCHEMA)
