"""Steps that the text operators share: stored intermediate tables and small batches.

Intermediate tables lie in the shared folder named by ``spark.checkpoint.dir``.

Long jobs write what several later steps read and read it back, so that a lost
executor costs one step and nothing is computed twice. The folder must be
shared by driver and executors; the setting is read from the session.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from claimflow.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a new Parquet table and read back."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def small_batches(batches: Iterator[pa.RecordBatch], size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes, so that a task's memory doesn't follow Spark's batch size."""
    for batch in batches:
        rows = max(1, batch.num_rows * size // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
