"""Read a landing area of raw files into the (path, modified_at, content) form.

The landing folders hold small JSON and CSV batch files. Spark's
``binaryFile`` source lists them in parallel and each task reads whole files,
so the per-file parsing in :mod:`claimflow.sources.landing` works the same on
files as on the stored ``landing_files`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_landing_area(spark: SparkSession, root: str, folders=("claims", "reverts", "pharmacies")) -> DataFrame:
    """Every file directly inside ``root/<folder>/`` as one row.

    ``path`` is relative to ``root`` (``claims/output-1.json``), matching the
    stored table. A file that is not UTF-8 has null content, which the parser
    reports as unreadable. Files Spark hides (names starting with '_' or '.')
    are not listed.
    """
    base = root.rstrip("/")
    frames = []
    for folder in folders:
        frames.append(
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "false")
            .load(f"{base}/{folder}")
            .select(
                F.concat(F.lit(folder + "/"), F.regexp_extract("path", r"([^/]+)$", 1)).alias("path"),
                F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
                F.try_validate_utf8(F.col("content").cast("string")).alias("content"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Line-oriented raw inputs. Unlike one-array-per-file JSON, these split
# across tasks, so they are the layout for large volumes. Every field is
# read as text, so the presence and price rules apply exactly as on the
# stored tables; a malformed line is dropped alone.

CLAIM_TEXT_SCHEMA = (
    "id string, npi string, ndc string, price string, quantity string, timestamp string"
)
REVERT_TEXT_SCHEMA = "id string, claim_id string, timestamp string"
PHARMACY_TEXT_SCHEMA = "chain string, npi string"


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """JSON Lines (or one object per line) under a fixed all-text schema.

    Numbers keep their literal text; fields missing from a line are null;
    a line that is not a JSON object is dropped, and listed by
    :func:`malformed_json_lines`.
    """
    return (
        spark.read.schema(schema)
        .option("mode", "DROPMALFORMED")
        .option("primitivesAsString", "true")
        .json(path)
    )


def malformed_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The lines that :func:`read_json_lines` drops: src_file, line."""
    options = {"primitivesAsString": "true", "columnNameOfCorruptRecord": "malformed"}
    parsed = F.from_json("value", f"{schema}, malformed string", options)
    lines = spark.read.text(path).select(F.input_file_name().alias("src_file"), F.col("value").alias("line"), parsed["malformed"].alias("malformed"))
    return lines.where("trim(line) <> '' and malformed is not null").select("src_file", "line")


def read_csv_with_header(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """CSV files with a header line, columns bound by name, all text.

    Every file must carry the same header, else reading fails; for folders
    whose files order columns differently, parse them per file with
    :mod:`claimflow.sources.landing` instead.
    """
    df = (
        spark.read.option("header", "true")
        .option("enforceSchema", "false")  # compare each file's header
        .option("mode", "PERMISSIVE")
        .option("nullValue", None)
        .option("emptyValue", "")
        .csv(path)
    )
    return df.select(*[F.col(c).cast("string") if c in df.columns else F.lit(None).cast("string").alias(c)
                       for c in columns])


def typed_claims(raw: DataFrame) -> DataFrame:
    """Raw text claims with quantity and time converted; price stays text."""
    return raw.select(
        "id", "npi", "ndc", "price",
        F.trim("quantity").try_cast("double").alias("quantity"),
        F.trim("timestamp").try_cast("timestamp_ntz").alias("timestamp"),
    )
