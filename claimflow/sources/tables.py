"""Readers for the stored claim tables.

Each table is one Parquet dataset under a folder. Scans are lazy: Catalyst
prunes columns and pushes filters into the Parquet reader, so a job that
reads two columns of claims never decodes the other six.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("claims", "reverts", "pharmacies", "landing_files")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class ClaimTables:
    """The three analysis inputs, read lazily from one folder."""

    claims: DataFrame
    reverts: DataFrame
    pharmacies: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "ClaimTables":
        return cls(
            claims=read_table(spark, tables_dir, "claims"),
            reverts=read_table(spark, tables_dir, "reverts"),
            pharmacies=read_table(spark, tables_dir, "pharmacies"),
        )


def read_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw-file table: one row per landed file (path, modified_at, content)."""
    return read_table(spark, tables_dir, "landing_files")
