"""Runnable jobs: each takes a session and the folder holding the tables.

These are the entry points a scheduler calls. Each reads the stored tables
it needs, runs one report and returns its DataFrame; the ``*_job``
functions that own an output also write it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.plans import chains, history, ingest, metrics, models, network, pricing, quality, quantities, reach, refresh, shifts, slips, statements, timelines
from claimflow.session import scratch_path
from claimflow.sources.files import CLAIM_TEXT_SCHEMA, malformed_json_lines, read_json_lines, read_landing_area, typed_claims
from claimflow.sources.landing import folder_records, rejected_of
from claimflow.sources.large_files import read_large_area
from claimflow.sources.sinks import read_json_array, write_json_array, write_json_lines
from claimflow.sources.tables import ClaimTables, read_landing_files, read_table


def _tables(spark: SparkSession, tables_dir: str) -> ClaimTables:
    return ClaimTables.load(spark, tables_dir)


def _claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "claims")


# Claim metrics and the reports that share its rules.

def claim_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return metrics.claim_metrics(t.claims, t.reverts, t.pharmacies)


def chain_drug_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return metrics.chain_drug_metrics(t.claims, t.reverts, t.pharmacies)


def monthly_pharmacy_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return metrics.monthly_pharmacy_metrics(t.claims, t.reverts, t.pharmacies)


def pharmacy_revert_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return metrics.pharmacy_revert_rates(t.claims, t.reverts, t.pharmacies)


def drug_revert_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return metrics.drug_revert_rates(t.claims, t.reverts, t.pharmacies)


def reverted_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return metrics.reverted_amounts(t.claims, t.reverts, t.pharmacies)


def rolling_revert_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return metrics.rolling_revert_rate(t.claims, t.reverts, t.pharmacies)


def top_drugs_by_fills(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return metrics.top_drugs_by_fills(t.claims, t.pharmacies)


def top_pharmacies_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return metrics.top_pharmacies_by_revenue(t.claims, t.pharmacies)


def cumulative_daily_fills(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return metrics.cumulative_daily_fills(t.claims, t.pharmacies)


def fills_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return metrics.fills_rollup(t.claims, t.pharmacies)


# Chain and pharmacy prices.

def cheapest_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return chains.cheapest_chains(t.claims, t.pharmacies)


def cheapest_chains_by_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return chains.cheapest_chains_by_quantity(t.claims, t.pharmacies)


def cheapest_pharmacies(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return chains.cheapest_pharmacies(t.claims, t.pharmacies)


def chain_price_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return chains.chain_price_spread(t.claims, t.pharmacies)


def median_chain_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return chains.median_chain_price(t.claims, t.pharmacies)


def chain_market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return chains.chain_market_share(t.claims, t.pharmacies)


def chain_price_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return chains.chain_price_reconciliation(t.claims, t.pharmacies)


def drug_pharmacy_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return chains.drug_pharmacy_reach(t.claims, t.pharmacies)


def preview_enriched_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return chains.preview_enriched_claims(t.claims, t.pharmacies)


def chain_overlap_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network.chain_overlap_groups(read_table(spark, tables_dir, "pharmacies"))


def drug_price_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shifts.drug_price_shifts(_claims(spark, tables_dir))


def recommendation_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return chains.recommendation_backtest(t.claims, t.pharmacies)


def monthly_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issue all statements into a new folder and return them as stored; ``statements.issue_statements`` adds to an existing one."""
    t, store = _tables(spark, tables_dir), scratch_path(spark, "statements")
    statements.issue_all(t.claims, t.reverts, t.pharmacies, store)
    return statements.read_statements(spark, store)


def mistyped_codes_and_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return slips.mistyped_codes_and_names(t.claims, t.pharmacies)


def chain_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return network.chain_price_index(t.claims, t.pharmacies)


# Models.

def daily_fill_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.forecast_daily_fills(_claims(spark, tables_dir))


def revert_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return models.revert_risk_model(t.claims, t.reverts, t.pharmacies)


def pharmacy_price_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return models.pharmacy_price_clusters(t.claims, t.pharmacies)


# Quantities and price statistics.

def common_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quantities.common_quantities(_claims(spark, tables_dir))


def approx_common_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.approx_common_quantities(_claims(spark, tables_dir))


def drug_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.drug_price_stats(_claims(spark, tables_dir))


def price_per_fill_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.price_per_fill_model(_claims(spark, tables_dir))


def approx_pharmacies_per_drug(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.approx_pharmacies_per_drug(_claims(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pricing.approx_price_quantiles(_claims(spark, tables_dir))


# Input quality.

def rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return quality.rejected_records(t.claims, t.reverts, t.pharmacies)


def invalid_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return quality.invalid_prices(t.claims, t.pharmacies)


def run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    result = metrics.claim_metrics(t.claims, t.reverts, t.pharmacies)
    return quality.run_counts(t.claims, t.reverts, t.pharmacies, result)


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return quality.column_null_profile(t.claims, t.reverts, t.pharmacies)


def malformed_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.malformed_codes(_claims(spark, tables_dir))


def claims_per_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.claims_per_source_file(_claims(spark, tables_dir))


def late_claims_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_claims_report(_claims(spark, tables_dir))


def chain_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.chain_name_variants(read_table(spark, tables_dir, "pharmacies"))


def conflicting_pharmacy_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.conflicting_pharmacy_listings(read_table(spark, tables_dir, "pharmacies"))


def unlisted_pharmacy_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return quality.unlisted_pharmacy_claims(t.claims, t.pharmacies)


def duplicate_claim_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_claim_ids(_claims(spark, tables_dir))


def repeated_revert_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_revert_ids(read_table(spark, tables_dir, "reverts"))


def orphan_reverts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return quality.orphan_reverts(t.reverts, t.claims)


# Claim and reversal histories.

def current_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.current_claims(_claims(spark, tables_dir))


def revert_status_per_claim(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return history.revert_status_per_claim(t.claims, t.reverts)


def revert_delay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return history.revert_delay_stats(t.claims, t.reverts)


def approx_revert_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return history.approx_revert_delay_quantiles(t.claims, t.reverts)


def revert_time_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return history.revert_time_anomalies(t.reverts, t.claims)


def cheapest_chain_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return chains.cheapest_chain_savings(t.claims, t.pharmacies)


def monthly_fill_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return history.monthly_fill_completion(t.claims, t.pharmacies)


def chain_price_index_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return network.chain_price_index_by_month(t.claims, t.pharmacies)


def pharmacy_drug_price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suspicious prices among the claims and the claims keyed in by hand."""
    t = _tables(spark, tables_dir)
    claims = t.claims.unionByName(read_table(spark, tables_dir, "keyed_claims"))
    return pricing.drug_price_outliers(claims, t.pharmacies)


def claim_metrics_without_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metrics job over all claims but those with suspicious prices."""
    t = _tables(spark, tables_dir)
    claims = t.claims.unionByName(read_table(spark, tables_dir, "keyed_claims"))
    usual = pricing.without_outliers(claims, pricing.drug_price_outliers(claims, t.pharmacies))
    return metrics.claim_metrics(usual, t.reverts, t.pharmacies)


def previous_fill_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timelines.previous_fill_price(read_table(spark, tables_dir, "keyed_claims"), _claims(spark, tables_dir))


def open_reversal_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return timelines.open_reversal_peaks(t.claims, t.reverts)


def fill_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timelines.fill_bursts(_claims(spark, tables_dir))


def drug_reach_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pharmacies per drug and period, answered from daily summaries stored in the checkpoint folder."""
    summaries = scratch_path(spark, "daily-reach")
    reach.daily_reach(_claims(spark, tables_dir)).write.parquet(summaries)
    return reach.drug_reach_by_period(spark.read.parquet(summaries))


def monthly_metrics_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored monthly metrics brought up to date month by month of arrival, in a new store."""
    t = _tables(spark, tables_dir)
    return refresh.refresh_all(t.claims, t.reverts, t.pharmacies, scratch_path(spark, "metrics-store"))


# Raw landing files.

def ingest_landing_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.ingest_landing_claims(read_landing_files(spark, tables_dir))


def ingest_landing_reverts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.ingest_landing_reverts(read_landing_files(spark, tables_dir))


def ingest_landing_pharmacies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.ingest_landing_pharmacies(read_landing_files(spark, tables_dir))


def file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.file_report(read_landing_files(spark, tables_dir))


def rejected_landing_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.rejected_landing_records(read_landing_files(spark, tables_dir))


def claim_metrics_from_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.claim_metrics_from_landing(read_landing_files(spark, tables_dir))


def cheapest_chains_from_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.cheapest_chains_from_landing(read_landing_files(spark, tables_dir))


def common_quantities_from_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.common_quantities_from_landing(read_landing_files(spark, tables_dir))


# Jobs that write their result.

def claim_metrics_job(spark: SparkSession, tables_dir: str, output_path: str) -> DataFrame:
    """Compute the metrics and overwrite ``output_path`` with one JSON array file."""
    result = claim_metrics(spark, tables_dir)
    write_json_array(result, output_path, single_file=True)
    return result


def claim_metrics_run(spark: SparkSession, tables_dir: str, output_dir: str) -> DataFrame:
    """One full metrics run: write metrics and rejected records, return the run's row counts.

    ``output_dir/metrics`` gets the result as one JSON array file and
    ``output_dir/rejected`` the rows failing the presence check. Input rows
    are counted while the rejected ones are written. Rows written are counted
    from the written file — one element per line — so the metrics are not
    computed twice.
    """
    base = output_dir.rstrip("/")
    t = _tables(spark, tables_dir)
    result = metrics.claim_metrics(t.claims, t.reverts, t.pharmacies)
    write_json_array(result, f"{base}/metrics", single_file=True)
    counted, counts = quality.counting(t.claims, t.reverts, t.pharmacies)
    write_json_lines(quality.rejected_records(*counted), f"{base}/rejected")
    written = spark.read.text(f"{base}/metrics").agg(
        F.count_if(F.col("value").rlike(r"^[\[,]\{")).alias("row_count")
    ).select(F.lit("metrics_written").alias("stage"), "row_count")
    return counts(spark).unionByName(written)


def cheapest_chains_job(spark: SparkSession, tables_dir: str, output_path: str) -> DataFrame:
    """Compute the cheapest chains and overwrite ``output_path`` with JSON Lines."""
    result = cheapest_chains(spark, tables_dir)
    write_json_lines(result, output_path)
    return result


def common_quantities_job(spark: SparkSession, tables_dir: str, output_path: str) -> DataFrame:
    """Compute the common quantities and overwrite ``output_path`` with JSON Lines."""
    result = common_quantities(spark, tables_dir)
    write_json_lines(result, output_path)
    return result


def claim_metrics_from_landing_job(spark: SparkSession, landing: DataFrame, output_dir: str) -> DataFrame:
    """The whole metrics job from raw files, writing three outputs under ``output_dir``.

    ``metrics``: the result as one JSON array file; ``rejected``: records
    lacking a required field; ``files``: each file's outcome. Unreadable and
    unsupported files are skipped, not fatal.
    """
    base = output_dir.rstrip("/")
    landing = landing.persist()
    result = ingest.claim_metrics_from_landing(landing)
    write_json_array(result, f"{base}/metrics", single_file=True)
    write_json_lines(ingest.rejected_landing_records(landing), f"{base}/rejected")
    write_json_lines(ingest.file_report(landing), f"{base}/files")
    landing.unpersist()
    return result


def claim_metrics_from_large_files_job(spark: SparkSession, root: str, output_dir: str) -> DataFrame:
    """The metrics job on a folder of raw files of any size; returns the metrics as written.

    The outputs are those of :func:`claim_metrics_from_landing_job`.
    """
    base = output_dir.rstrip("/")
    files = read_large_area(spark, root)
    result = ingest.claim_metrics_from_records(files.records)
    write_json_array(result, f"{base}/metrics", single_file=True)
    write_json_lines(rejected_of(files.records), f"{base}/rejected")
    write_json_lines(files.outcomes, f"{base}/files")
    return read_json_array(spark, f"{base}/metrics", result.schema)


def cheapest_chains_from_landing_job(spark: SparkSession, landing: DataFrame, output_path: str) -> DataFrame:
    """The cheapest-chains job from raw files, overwriting ``output_path`` with JSON Lines."""
    result = ingest.cheapest_chains_from_landing(landing)
    write_json_lines(result, output_path)
    return result


def common_quantities_from_landing_job(spark: SparkSession, landing: DataFrame, output_path: str) -> DataFrame:
    """The common-quantities job from raw files, overwriting ``output_path`` with JSON Lines."""
    result = ingest.common_quantities_from_landing(landing)
    write_json_lines(result, output_path)
    return result


def run_raw_folder(spark: SparkSession, root: str, output_dir: str) -> None:
    """Run the three jobs on a folder of raw files, overwriting their results under ``output_dir``.

    ``root`` holds the folders claims, reverts and pharmacies. Written are
    ``metrics``, ``cheapest_chains`` and ``common_quantities``, and with them
    the ``rejected`` records and the outcome of all ``files``, unreadable ones
    included.
    """
    landing, base = read_landing_area(spark, root), output_dir.rstrip("/")
    claim_metrics_from_landing_job(spark, landing, base)
    cheapest_chains_from_landing_job(spark, landing, f"{base}/cheapest_chains")
    common_quantities_from_landing_job(spark, landing, f"{base}/common_quantities")


def run_json_lines_folder(spark: SparkSession, root: str, output_dir: str) -> None:
    """Cheapest chains and common quantities from a folder of JSON Lines claims and CSV listings, overwriting the results.

    ``root`` holds the folders claims and pharmacies. A malformed line costs
    only itself and is written to ``malformed``, compressed, since a folder can
    hold as many of them as records. Large claim files are split between tasks. Listing columns bind by each file's own header.
    """
    base, folder = output_dir.rstrip("/"), f"{root.rstrip('/')}/claims"
    claims = typed_claims(read_json_lines(spark, folder, CLAIM_TEXT_SCHEMA))
    listings = folder_records(read_landing_area(spark, root, ["pharmacies"]), "pharmacies", ["chain", "npi"], accepted_only=False)
    write_json_lines(chains.cheapest_chains(claims, listings), f"{base}/cheapest_chains")
    write_json_lines(quantities.common_quantities(claims), f"{base}/common_quantities")
    write_json_lines(malformed_json_lines(spark, folder, CLAIM_TEXT_SCHEMA), f"{base}/malformed", compression="gzip")


def json_lines_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """One row per drug in either result of :func:`run_json_lines_folder`, read from the written files."""
    base = output_dir.rstrip("/")
    best = spark.read.schema("ndc string, chains array<struct<name:string,avg_price:double>>").json(f"{base}/cheapest_chains")
    common = spark.read.schema("ndc string, top_quantities array<double>").json(f"{base}/common_quantities")
    return best.unionByName(common, True).groupBy("ndc").agg(
        F.first("chains", ignorenulls=True).alias("chains"), F.first("top_quantities", ignorenulls=True).alias("top_quantities"))


def raw_folder_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """One row per drug in any result of :func:`run_raw_folder`, read from the written files."""
    base = output_dir.rstrip("/")
    chains_type, quantities_type = "array<struct<name:string,avg_price:double>>", "array<double>"
    written = [
        spark.read.schema("ndc string, fills bigint, reverted bigint").json(f"{base}/metrics", multiLine=True),
        spark.read.schema(f"ndc string, chains {chains_type}").json(f"{base}/cheapest_chains"),
        spark.read.schema(f"ndc string, top_quantities {quantities_type}").json(f"{base}/common_quantities"),
    ]
    rows = written[0].unionByName(written[1], True).unionByName(written[2], True)
    return rows.groupBy("ndc").agg(
        F.coalesce(F.sum("fills"), F.lit(0)).alias("fills"),
        F.coalesce(F.sum("reverted"), F.lit(0)).alias("reverted"),
        F.first("chains", ignorenulls=True).alias("chains"),
        F.first("top_quantities", ignorenulls=True).alias("top_quantities"),
    )
