"""Each operator applied to its whole stored table, as functions of (spark, tables folder).

``tables_dir`` holds ``documents``, ``pages``, ``benchmark`` and ``labels`` as
Parquet tables; tokenizer files come from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.collocations import collocations
from claimflow.llm.decontamination import n_hit, overlaps
from claimflow.llm.fingerprints import as_text, edited_fingerprints, likeness, within_radius
from claimflow.llm.language_model import text_scores
from claimflow.llm.main_text import main_text
from claimflow.llm.near_duplicates import near_duplicates
from claimflow.llm.pieces import with_piece_ids, with_piece_text
from claimflow.llm.quality import Network, scored, trained
from claimflow.llm.ranked_search import ranked
from claimflow.llm.sharding import sharded
from claimflow.llm.storage import stored, table
from claimflow.llm.token_files import read_token_files, write_token_files
from claimflow.llm.url_filter import judged
from claimflow.session import scratch_path

END_ID = 1


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_files_of(docs: DataFrame) -> DataFrame:
    """Write the documents' token files to the shared folder and describe every document as read back."""
    spark = docs.sparkSession
    out = scratch_path(spark, "token-files")
    write_token_files(docs, out, tokenizer_file(), END_ID)
    return read_token_files(spark, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return token_files_of(table(spark, tables_dir, "documents"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_duplicates(table(spark, tables_dir, "documents"), percent=85)


def document_benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs, items = table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")
    found = overlaps(docs.select("doc_id", "text"), items).select("doc.doc_id", "n_words", n_hit().alias("n_hit"), "items")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


#: A text counts as good from this score on.
GOOD = 0.7


def _remainder(parts: int) -> F.Column:
    return F.crc32(F.col("doc_id").cast("string")) % parts


def quality_network(spark: SparkSession, tables_dir: str) -> Network:
    """The quality network, which never sees the held-out quarter of the labels."""
    labels = table(spark, tables_dir, "labels").where(_remainder(4) != 2)
    return trained(table(spark, tables_dir, "documents"), labels)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = scored(docs.select("doc_id", "text"), quality_network(spark, tables_dir)).select("doc.doc_id", "score")
    return found.select("doc_id", (_remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


SHARD_BYTES = 64 << 20
BLOCK_RULES = ["net/", "example.com/de/"]
ALLOW_RULES = ["example.net/en/", "org/fr/"]


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard of at most ``SHARD_BYTES`` of text."""
    return sharded(table(spark, tables_dir, "documents"), SHARD_BYTES, carry=["doc_id"]).select("doc.doc_id", "bytes", "shard", "depth", "shard_bytes")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    found = judged(table(spark, tables_dir, "pages").select("page_id", "url"), tokenizer_file(), BLOCK_RULES, ALLOW_RULES)
    return found.select("page.page_id", "host", "path", "rule", "verdict", "block_score")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every text and its edited form, and how many documents lie within three bits."""
    found = stored(edited_fingerprints(table(spark, tables_dir, "documents")), "edited-fingerprints")
    own = F.col("fingerprint")
    return found.join(within_radius(found), "fingerprint").select(
        "doc_id", "n_chars", "edited_sha256", as_text(own).alias("fingerprint"), as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        likeness(own, F.col("edited_fingerprint")).alias("near_edited"), likeness(own, F.col("next_fingerprint")).alias("near_next"),
        (F.col("n_near") - 1).alias("n_within_radius"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    found = main_text(table(spark, tables_dir, "pages"))
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def document_text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every text under a model of six sevenths of the texts."""
    found = text_scores(table(spark, tables_dir, "documents"), _remainder(7) == 2, tokenizer_file(), carry=["doc_id"])
    return found.select("doc.doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collocations(table(spark, tables_dir, "documents"))


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every text's SentencePiece ids and of the text they decode to."""
    found = with_piece_text(with_piece_ids(table(spark, tables_dir, "documents").select("doc_id", "text"), piece_model()), piece_model())
    return found.select(
        "doc.doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best documents for each benchmark item."""
    return ranked(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
