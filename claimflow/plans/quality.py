"""Input-quality reports: rejected rows, bad values, duplicates and arrival.

These turn what a loading job would only log into tables a data team can
watch. Each is one or two aggregations over the raw tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from claimflow.functions import all_present, is_plain_decimal, is_present, missing_fields
from claimflow.operators.joins import not_listed, only_listed
from claimflow.operators.validation import valid_claims
from claimflow.schemas import CLAIM_FIELDS, PHARMACY_FIELDS, REVERT_FIELDS


def rejected_records(claims: DataFrame, reverts: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Every row of the three inputs that lacks a required field, with the names lacked."""
    parts = [
        claims.select(F.lit("claims").alias("dataset"), F.col("id").alias("record_id"),
                      "src_file", missing_fields(CLAIM_FIELDS).alias("missing")),
        reverts.select(F.lit("reverts").alias("dataset"), F.col("id").alias("record_id"),
                       "src_file", missing_fields(REVERT_FIELDS).alias("missing")),
        pharmacies.select(F.lit("pharmacies").alias("dataset"), F.col("npi").alias("record_id"),
                          F.lit(None).cast("string").alias("src_file"),
                          missing_fields(PHARMACY_FIELDS).alias("missing")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.where(F.size("missing") > 0)


def invalid_prices(claims: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Valid claims from listed pharmacies whose price text is not a plain number."""
    bad = valid_claims(claims).where(~is_plain_decimal("price")).select(
        "id", "npi", "ndc", "price", "src_file"
    )
    return only_listed(bad, pharmacies).select("id", "npi", "ndc", "price", "src_file")


def input_counts(claims: DataFrame, reverts: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Rows read and rows passing the presence check, per input (six stages)."""
    def counts(df: DataFrame, name: str, valid) -> DataFrame:
        agg = df.agg(F.count(F.lit(1)).alias("read"), F.count_if(valid).alias("valid"))
        return agg.select(F.inline(F.array(
            F.struct(F.lit(f"{name}_read").alias("stage"), F.col("read").alias("row_count")),
            F.struct(F.lit(f"{name}_valid").alias("stage"), F.col("valid").alias("row_count")),
        )))

    return (
        counts(pharmacies, "pharmacies", all_present(PHARMACY_FIELDS))
        .unionByName(counts(claims, "claims", all_present(CLAIM_FIELDS)))
        .unionByName(counts(reverts, "reverts", all_present(REVERT_FIELDS)))
    )


def counting(claims: DataFrame, reverts: DataFrame, pharmacies: DataFrame) -> tuple[list[DataFrame], Callable[[SparkSession], DataFrame]]:
    """The inputs, set to count their rows in the next job that reads them whole, and a function that returns the counts.

    The counts are those of :func:`input_counts`.
    """
    inputs = {"pharmacies": (pharmacies, PHARMACY_FIELDS), "claims": (claims, CLAIM_FIELDS), "reverts": (reverts, REVERT_FIELDS)}
    seen = {name: Observation() for name in inputs}
    counted = {
        name: df.observe(seen[name], F.count(F.lit(1)).alias("read"), F.count_if(all_present(fields)).alias("valid"))
        for name, (df, fields) in inputs.items()}

    def counts(spark: SparkSession) -> DataFrame:
        rows = [(f"{name}_{kind}", seen[name].get[kind]) for name in inputs for kind in ("read", "valid")]
        return spark.createDataFrame(rows, "stage string, row_count bigint")

    return [counted["claims"], counted["reverts"], counted["pharmacies"]], counts


def run_counts(claims: DataFrame, reverts: DataFrame, pharmacies: DataFrame, metrics: DataFrame) -> DataFrame:
    """Rows read and valid per input, and rows of the metrics result."""
    written = metrics.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("metrics_written").alias("stage"), "row_count"
    )
    return input_counts(claims, reverts, pharmacies).unionByName(written)


def column_null_profile(claims: DataFrame, reverts: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Per table and column: rows, null values and '' values (text columns only).

    Each table is scanned once; the per-column counts are then unpivoted.
    """
    def profile(df: DataFrame, table: str) -> DataFrame:
        aggs = [F.count(F.lit(1)).alias("total_rows")]
        items = []
        for i, field in enumerate(df.schema.fields):
            aggs.append(F.count_if(F.col(field.name).isNull()).alias(f"n{i}"))
            if field.dataType.typeName() == "string":
                aggs.append(F.count_if(F.col(field.name) == F.lit("")).alias(f"e{i}"))
                empty = F.col(f"e{i}")
            else:
                empty = F.lit(0).cast("bigint")
            items.append(F.struct(
                F.lit(table).alias("table_name"), F.lit(field.name).alias("column_name"),
                F.col("total_rows"), F.col(f"n{i}").alias("null_values"), empty.alias("empty_values"),
            ))
        return df.agg(*aggs).select(F.inline(F.array(*items)))

    return profile(claims, "claims").unionByName(profile(reverts, "reverts")).unionByName(
        profile(pharmacies, "pharmacies")
    )


def malformed_codes(claims: DataFrame) -> DataFrame:
    """npi values not of exactly 10 ASCII digits and ndc values not of 11, with counts.

    Both fields are examined in one scan: each row emits at most two
    (field, value) pairs, which are then counted.
    """
    pairs = F.array(
        F.when(is_present("npi") & ~F.col("npi").rlike(r"^[0-9]{10}\z"),
               F.struct(F.lit("npi").alias("field"), F.col("npi").alias("value"))),
        F.when(is_present("ndc") & ~F.col("ndc").rlike(r"^[0-9]{11}\z"),
               F.struct(F.lit("ndc").alias("field"), F.col("ndc").alias("value"))),
    )
    exploded = claims.select(F.explode(F.array_compact(pairs)).alias("p")).select("p.field", "p.value")
    return exploded.groupBy("field", "value").agg(F.count(F.lit(1)).alias("rows"))


def claims_per_source_file(claims: DataFrame) -> DataFrame:
    """Per claims batch file: rows, valid rows, unparsable prices and arrival span."""
    bad_price = is_present("price") & ~is_plain_decimal("price")
    return claims.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(all_present(CLAIM_FIELDS)).alias("valid"),
        F.count_if(bad_price).alias("bad_prices"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )


def late_claims_report(claims: DataFrame) -> DataFrame:
    """Per arrival day: claims arrived, those more than a day late, undated ones, worst delay."""
    delay_us = F.timestamp_diff("MICROSECOND", F.col("timestamp"), F.col("loaded_at"))
    return claims.groupBy(F.to_date("loaded_at").alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("arrived"),
        F.count_if(delay_us > F.lit(24 * 3600 * 1_000_000)).alias("late"),
        F.count_if(F.col("timestamp").isNull()).alias("undated"),
        (F.max(delay_us).cast("double") / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
    )


def chain_name_variants(pharmacies: DataFrame) -> DataFrame:
    """Chain names that differ only in case or surrounding white space."""
    folded = F.lower(F.regexp_replace("chain", r"^\s+|\s+$", ""))
    named = pharmacies.where(F.col("chain").isNotNull()).select("chain", folded.alias("folded"))
    agg = named.where(F.col("folded") != F.lit("")).groupBy("folded").agg(
        F.sort_array(F.collect_set("chain")).alias("variants"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.where(F.size("variants") > 1)


def conflicting_pharmacy_listings(pharmacies: DataFrame) -> DataFrame:
    """Pharmacy codes listed in more than one row, and whether their chains disagree."""
    agg = pharmacies.where(is_present("npi")).groupBy("npi").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sort_array(F.collect_set("chain")).alias("chains"),
    )
    return agg.where(F.col("rows") > 1).withColumn("conflict", F.size("chains") > 1)


def unlisted_pharmacy_claims(claims: DataFrame, pharmacies: DataFrame) -> DataFrame:
    """Pharmacy codes on claims that the listing lacks, with claim counts and active period."""
    unlisted = not_listed(claims.where(is_present("npi")), pharmacies)
    return unlisted.groupBy("npi").agg(
        F.count(F.lit(1)).alias("claims"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def repeated_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` occurs in more than one row; null is a value like any other.

    The repeated keys are found from the key alone, so that only their rows
    meet the distinct counts, which copy each row once per count.
    """
    repeated = df.groupBy(F.col(key).alias("repeated")).agg(F.count("*").alias("rows")).where("rows > 1")
    return df.join(repeated, df[key].eqNullSafe(repeated["repeated"]), "left_semi")


def duplicate_claim_ids(claims: DataFrame) -> DataFrame:
    """Claim ids seen in more than one row: exact re-deliveries versus changed versions."""
    return repeated_rows(claims.where(is_present("id")), "id").groupBy("id").agg(
        F.count("*").alias("rows"),
        F.count_distinct(F.struct(*claims.columns)).alias("distinct_rows"),
        F.count_distinct("price").alias("distinct_prices"),
        F.count_distinct("src_file").alias("files"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )


def repeated_revert_ids(reverts: DataFrame) -> DataFrame:
    """Revert ids in more than one row, with how their claims and times differ."""
    return repeated_rows(reverts, "id").groupBy("id").agg(
        F.count("*").alias("rows"),
        F.count_distinct("claim_id").alias("distinct_claim_ids"),
        F.count_distinct("timestamp").alias("distinct_timestamps"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        (F.count("*") - F.count_distinct(F.struct(*reverts.columns))).alias("exact_copies"),
    )


def orphan_reverts(reverts: DataFrame, claims: DataFrame) -> DataFrame:
    """Reversals naming a claim id that no claim carries.

    Claim ids grow with the claims, so the anti-join shuffles both sides by
    id rather than broadcasting.
    """
    claim_ids = claims.where(F.col("id").isNotNull()).select(F.col("id").alias("claim_id")).distinct()
    orphans = reverts.where(is_present("claim_id")).join(claim_ids, "claim_id", "left_anti")
    return orphans.groupBy("id", "claim_id").agg(
        F.count(F.lit(1)).alias("revert_rows"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )

