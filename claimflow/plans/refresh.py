"""Monthly metrics stored by fill month, of which a batch of arrivals rewrites only the months it changes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions import price_or_zero, round_money
from claimflow.operators.joins import only_listed
from claimflow.operators.validation import valid_claims, valid_reverts
from claimflow.plans.quality import input_counts
from claimflow.session import scratch_path
from claimflow.sources.sinks import write_json_lines

STORED_SCHEMA = "npi string, ndc string, fills bigint, reverted bigint, total_price double, month date"
REPORT_SCHEMA = "batch_month date, fill_month date, groups bigint, fills bigint, reverted bigint"

FILL_MONTH = "cast(trunc(timestamp, 'month') as date)"


def _months(rows: DataFrame) -> list[dt.date]:
    """The distinct months in ``rows``, of which a calendar has few."""
    return sorted(r[0] for r in rows.selectExpr("month").distinct().collect())


def arrival_history(claims: DataFrame, reverts: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """(month, npi, ndc, parts): the claims behind each row of the monthly metrics, summed by arrival, in a new stored table.

    A part holds the day its claims ``arrived``, the day the first reversal of
    each did (``reversed``, or null), their number ``n`` and ``total`` price.
    From this the metrics of any day follow row by row, without a shuffle.
    """
    day = F.to_date("loaded_at")
    listed = only_listed(valid_claims(claims).select("id", "npi", "ndc", F.expr(FILL_MONTH).alias("month"), day.alias("arrived"), price_or_zero("price").alias("price")), pharmacies)
    first = valid_reverts(reverts).groupBy(F.col("claim_id").alias("id")).agg(F.min(day).alias("reversed"))
    parts = listed.join(first, "id", "left").groupBy("month", "npi", "ndc", "arrived", "reversed").agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("total"))
    history = parts.groupBy("month", "npi", "ndc").agg(F.collect_list(F.struct("arrived", "reversed", "n", "total")).alias("parts"))
    path = scratch_path(claims.sparkSession, "arrival-history")
    history.write.partitionBy("month").parquet(path)
    return claims.sparkSession.read.schema(history.schema).parquet(path)


def _metrics_at(history: DataFrame, until: dt.date) -> DataFrame:
    """The monthly metrics of what arrived before ``until``."""
    parts = F.filter("parts", lambda x: x["arrived"] < F.lit(until))
    kind = history.schema["parts"].dataType.elementType["total"].dataType
    count = lambda some: F.aggregate(some, F.lit(0).cast("bigint"), lambda n, x: n + x["n"])
    total = F.aggregate("parts", F.lit(0).cast(kind), lambda n, x: (n + x["total"]).cast(kind))
    return history.withColumn("parts", parts).where(F.size("parts") > 0).select(
        "npi", "ndc", count(F.col("parts")).alias("fills"), count(F.filter("parts", lambda x: x["reversed"] < F.lit(until))).alias("reverted"),
        round_money(total, 5).alias("total_price"), "month")


def _digests(rows: DataFrame) -> dict[dt.date, tuple]:
    """Per month, the number of rows and sums of two 64-bit hashes, which are equal for equal rows in any order."""
    sums = [F.sum(F.xxhash64(F.lit(k), *rows.columns).cast("decimal(20,0)")) for k in range(2)]
    return {r[0]: tuple(r)[1:] for r in rows.groupBy("month").agg(F.count(F.lit(1)), *sums).collect()}


def refresh_months(
    claims: DataFrame, reverts: DataFrame, pharmacies: DataFrame, since: dt.date, until: dt.date, store: str, history: DataFrame | None = None
) -> list[tuple]:
    """Bring the metrics under ``store/metrics`` up to date with what arrived from ``since`` until before ``until``.

    Returns (fill month, groups, fills, reverted) of each month rewritten. Only
    months with a new claim or a newly reversed one are computed anew, and only
    those whose rows differ from the stored ones are written; the files of
    other months stay. Running a batch again changes nothing. The run's row
    counts go to ``store/runs``. Runs over the same tables can share their
    ``history``, as :func:`arrival_history` makes it.
    """
    spark, path = claims.sparkSession, f"{store.rstrip('/')}/metrics"
    new = lambda df: df.where((F.col("loaded_at") >= F.lit(since).cast("timestamp_ntz")) & (F.col("loaded_at") < F.lit(until).cast("timestamp_ntz")))
    history = arrival_history(claims, reverts, pharmacies) if history is None else history
    within = lambda day: (day >= F.lit(since)) & (day < F.lit(until))
    touched = _months(history.where(F.exists("parts", lambda x: (x["arrived"] < F.lit(until)) & (within(x["arrived"]) | within(x["reversed"])))))

    columns = [field.split()[0] for field in STORED_SCHEMA.split(", ")]
    fresh = _metrics_at(history.where(F.col("month").isin(touched)), until).select(*columns)
    now, before = _digests(fresh), _digests(read_months(spark, store).where(F.col("month").isin(touched)).select(*columns))
    rewritten = fresh.where(F.col("month").isin([month for month, digest in now.items() if before.get(month) != digest]))
    sums = rewritten.groupBy("month").agg(F.count(F.lit(1)), F.sum("fills"), F.sum("reverted")).collect()
    if sums:
        rewritten.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)
    written = spark.createDataFrame([("metrics_written", sum(r[1] for r in sums))], "stage string, row_count bigint")
    write_json_lines(input_counts(new(claims), new(reverts), pharmacies).unionByName(written), f"{store.rstrip('/')}/runs/batch={since}")
    return [tuple(r) for r in sums]


def read_months(spark: SparkSession, store: str) -> DataFrame:
    """The stored metrics of all months; none before the first run."""
    path = f"{store.rstrip('/')}/metrics"
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place):
        return spark.createDataFrame([], STORED_SCHEMA)
    return spark.read.schema(STORED_SCHEMA).parquet(path)


def _calendar(first: dt.date, last: dt.date) -> Iterator[tuple[dt.date, dt.date]]:
    start = first.replace(day=1)
    while start <= last:
        end = (start + dt.timedelta(days=32)).replace(day=1)
        yield start, end
        start = end


def refresh_all(claims: DataFrame, reverts: DataFrame, pharmacies: DataFrame, store: str) -> DataFrame:
    """Run the refresh for each calendar month of arrival, oldest first; one row per batch and month it changed."""
    arrivals = claims.select("loaded_at").unionByName(reverts.select("loaded_at"))
    first, last = arrivals.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    batches = _calendar(first.date(), last.date()) if first else []
    history = arrival_history(claims, reverts, pharmacies)
    rows = [(since, *row) for since, until in batches for row in refresh_months(claims, reverts, pharmacies, since, until, store, history)]
    return claims.sparkSession.createDataFrame(rows, REPORT_SCHEMA)
