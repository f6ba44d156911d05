"""How many pharmacies dispensed a drug, for any range of days, from small stored summaries.

Distinct counts don't add up over days: a pharmacy that dispenses on two days
would count twice. The stored daily summaries are HyperLogLog sketches, which
can be merged. Any range is then answered without reading claims again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions import is_present

#: Sketches of 2**14 registers are off by 0.8 % (one standard error) for large counts, and exact for small ones.
SKETCH_SIZE = 14


def daily_reach(claims: DataFrame) -> DataFrame:
    """(ndc, day, pharmacies): a sketch of the pharmacies that dispensed each drug on each day."""
    fills = claims.where(is_present("npi") & is_present("ndc") & F.col("timestamp").isNotNull())
    return fills.groupBy("ndc", F.to_date("timestamp").alias("day")).agg(F.hll_sketch_agg("npi", SKETCH_SIZE).alias("pharmacies"))


def reach_between(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(ndc, pharmacies): the estimated number from the first to the last day, both included."""
    return daily.where(F.col("day").between(first, last)).groupBy("ndc").agg(
        F.hll_sketch_estimate(F.hll_union_agg("pharmacies")).alias("pharmacies"))


def drug_reach_by_period(daily: DataFrame) -> DataFrame:
    """Per drug and month with a fill: the pharmacies of that month, of three months and of the year so far.

    Days are merged into months first, and each month's sketch then goes to the
    periods that hold it: those ending in it, in the next two months and in the
    rest of its year.
    """
    months = daily.groupBy("ndc", F.trunc("day", "month").alias("own")).agg(F.hll_union_agg("pharmacies").alias("pharmacies"))
    last = F.greatest(F.add_months("own", 2), F.add_months(F.trunc("own", "year"), 11))
    sent = months.select("ndc", "own", "pharmacies", F.explode(F.sequence("own", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    reach = lambda holds: F.hll_sketch_estimate(F.hll_union_agg(F.when(holds, F.col("pharmacies"))))
    own, month = F.col("own"), F.col("month")
    return sent.groupBy("ndc", "month").agg(
        F.max(own == month).alias("has_fills"), reach(own == month).alias("in_month"),
        reach(own >= F.add_months("month", -2)).alias("in_three_months"), reach(F.year("own") == F.year("month")).alias("in_year"),
    ).where("has_fills").drop("has_fills")
