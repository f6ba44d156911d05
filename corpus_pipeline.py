"""From raw documents to token files: filter, de-duplicate, decontaminate, mix, encode.

``run`` applies the stages to the ``documents`` table of a folder. Each stage
takes (spark, docs, tables folder) and returns a DataFrame, which is written as
Parquet and read back as the next stage's documents. All stages but the last
return the columns of ``documents``.

Rows with nulls pass every stage: a null text is scored as an empty one, has no
near duplicates and no benchmark words, and is encoded as the end id alone. An
empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.decontamination import without_overlaps
from claimflow.llm.mixing import in_training_order, repeating_weights, training_plan
from claimflow.llm.near_duplicates import without_near_duplicates
from claimflow.llm.quality import scored
from claimflow.llm.queries import GOOD, quality_network, token_files_of
from claimflow.llm.storage import table
from claimflow.session import scratch_path

#: Share of a document's words that benchmark passages may hold before the whole document goes instead of the passages.
MOST_COVERED = 0.5


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose whole text the quality network accepts."""
    return scored(docs, quality_network(spark, tables_dir)).where(F.col("score") >= GOOD).select("doc.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates (five-word shingles, similarity 0.8 or more)."""
    return without_near_duplicates(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of benchmark items; those that mostly consist of such passages go as a whole."""
    return without_overlaps(docs, table(spark, tables_dir, "benchmark"), most_share=MOST_COVERED)


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in training order, each as often as the mix trains on it."""
    return in_training_order(training_plan(docs, repeating_weights()))


def encoded_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token files, described document by document as read back."""
    return token_files_of(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("source mixing", mixed_documents),
    ("token files", encoded_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns what the last one makes."""
    docs = table(spark, tables_dir, "documents")
    folder = scratch_path(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
