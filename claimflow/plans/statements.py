"""Monthly statements per pharmacy that are never changed once issued.

Corrections and reversals that arrive late are booked in the month they
arrive. A statement therefore depends only on what had arrived by the end of
its month, and a later run adds months without touching earlier ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.functions import parse_price
from claimflow.operators.joins import only_listed
from claimflow.operators.validation import valid_claims, valid_reverts

STATEMENT_SCHEMA = "npi string, billed decimal(20,2), credited decimal(20,2), balance decimal(20,2), month date"

#: Keeps every digit of a price such as 2.9000000000000057, so that sums are rounded only once.
EXACT_PRICE = "decimal(38,18)"


def monthly_statements(claims: DataFrame, reverts: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Per month of arrival and pharmacy, what was billed and credited in it and the balance at its end.

    A claim id counts with its latest version at the pharmacy that version
    names, from the month it arrives until the month of the next one. It is
    credited from the month its first reversal arrives. Months in which
    nothing changes for a pharmacy have no row.
    """
    month = F.trunc("loaded_at", "month")
    arrived = only_listed(valid_claims(claims), pharmacies).where("loaded_at is not null")
    versions = arrived.groupBy("id", month.alias("since")).agg(F.max(F.struct("loaded_at", "src_file", "price", "npi")).alias("version"))
    until = F.lead("since").over(Window.partitionBy("id").orderBy("since"))
    amount = F.coalesce(parse_price("version.price", EXACT_PRICE), F.lit(0).cast(EXACT_PRICE))
    versions = versions.select("id", "since", until.alias("until"), "version.npi", amount.alias("amount"))
    reversals = valid_reverts(reverts).where("loaded_at is not null").groupBy(F.col("claim_id").alias("id")).agg(F.min(month).alias("reversed"))

    none, amount = F.lit(0).cast(EXACT_PRICE), F.col("amount")
    credited_since = F.when(F.col("reversed").isNotNull(), F.greatest("since", "reversed"))
    is_credited = credited_since.isNotNull() & (F.col("until").isNull() | (credited_since < F.col("until")))
    booking = lambda at, gross, credit: F.struct(at.alias("month"), gross.alias("gross"), credit.alias("credit"))
    bookings = versions.join(reversals, "id", "left").select("npi", F.inline(F.array(
        booking(F.col("since"), amount, none), booking(F.col("until"), -amount, none),
        booking(F.when(is_credited, credited_since), none, amount), booking(F.when(is_credited, F.col("until")), none, -amount),
    ))).where("month is not null")

    by_month = Window.partitionBy("npi").orderBy("month")
    totals = bookings.groupBy("npi", "month").agg(F.sum("gross").alias("gross"), F.sum("credit").alias("credit"))
    so_far = lambda c: F.round(F.sum(c).over(by_month), 2).cast("decimal(20,2)").alias(c)
    totals = totals.select("npi", "month", so_far("gross"), so_far("credit"))
    change = lambda c: (F.col(c) - F.coalesce(F.lag(c).over(by_month), F.lit(0).cast("decimal(20,2)"))).cast("decimal(20,2)")
    return totals.select(
        "month", "npi", change("gross").alias("billed"), change("credit").alias("credited"),
        (F.col("gross") - F.col("credit")).cast("decimal(20,2)").alias("balance")).where("billed != 0 or credited != 0")


def issue_statements(claims: DataFrame, reverts: DataFrame, pharmacies: DataFrame, issued_until: dt.date | None, until: dt.date, store: str) -> None:
    """Add the statements of the months from ``issued_until`` until before ``until``, both first days of months, to ``store``.

    Without ``issued_until`` all earlier months are issued. Issued months are
    neither read nor written. A run that failed can be repeated: it replaces
    the months it adds.
    """
    arrived = lambda df: df.where(F.col("loaded_at") < F.lit(until).cast("timestamp_ntz"))
    found = monthly_statements(arrived(claims), arrived(reverts), pharmacies)
    if issued_until:
        found = found.where(F.col("month") >= F.lit(issued_until))
    found.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(store)


def read_statements(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(STATEMENT_SCHEMA).parquet(store).select("month", "npi", "billed", "credited", "balance")


def issue_all(claims: DataFrame, reverts: DataFrame, pharmacies: DataFrame, store: str) -> None:
    """Catch up on all months but the latest, then add the latest one as a monthly schedule would."""
    latest = claims.select("loaded_at").unionByName(reverts.select("loaded_at")).agg(F.max("loaded_at")).first()[0]
    last = (latest or dt.datetime(1970, 1, 1)).date().replace(day=1)
    issue_statements(claims, reverts, pharmacies, None, last, store)
    issue_statements(claims, reverts, pharmacies, last, (last + dt.timedelta(days=32)).replace(day=1), store)
