"""Shards of bounded size by extendible hashing.

A row's place is given by the leading bits of a hash. The directory starts
with one shard; only a shard over its byte limit is split, on the next bit, so
shards differ in depth. The directory is found from the byte totals of hash
prefixes, not by moving rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.storage import stored
from claimflow.operators.joins import bounded_broadcast

STEP = 12  # hash bits looked at in one round
MOST_BITS = 60


def _prefix(bits: int | Column) -> Column:
    """The leading ``bits`` of the hash, as text of 0 and 1."""
    return F.substring(F.lpad(F.bin("hash"), 64, "0"), F.lit(1), F.lit(bits) if isinstance(bits, int) else bits)


def directory(rows: DataFrame, limit: int) -> DataFrame:
    """(shard, depth, shard_bytes) from (hash, bytes): the shortest prefixes whose rows fit ``limit`` bytes.

    Each round looks ``STEP`` bits deeper, and only at prefixes still over the
    limit. Rows equal in all ``MOST_BITS`` bits can't be told apart: they stay
    one shard, whatever its size.
    """
    cells = stored(rows.groupBy(F.shiftright("hash", 64 - MOST_BITS).alias("cell")).agg(F.sum("bytes").alias("bytes")), "hash-cells")
    cells = cells.withColumn("hash", F.shiftleft("cell", 64 - MOST_BITS))
    found, depth = None, 0
    while True:
        deepest = min(MOST_BITS, depth + STEP)
        totals = cells.groupBy(_prefix(deepest).alias("prefix")).agg(F.sum("bytes").alias("bytes"))
        levels = totals.select(F.explode(F.sequence(F.lit(depth + 1 if depth else 0), F.lit(deepest))).alias("depth"), "prefix", "bytes")
        levels = levels.groupBy(F.substring("prefix", F.lit(1), F.col("depth")).alias("shard"), "depth").agg(F.sum("bytes").alias("shard_bytes"))
        fits = (F.col("shard_bytes") <= limit) | (F.col("depth") == MOST_BITS)
        levels = stored(levels.withColumn("fits", fits), "shard-levels")
        # A shard is a fitting prefix whose parent had to be split; the parents of a round's first level had to.
        split = levels.where(~F.col("fits")).select(F.col("shard").alias("parent"))
        fitting = levels.where("fits").withColumn("parent", F.substring("shard", F.lit(1), F.col("depth") - 1))
        first = fitting.where(F.col("depth") == (depth + 1 if depth else 0))
        here = first.unionByName(fitting.where(F.col("depth") > (depth + 1 if depth else 0)).join(split, "parent", "left_semi").select(fitting.columns))
        here = here.select("shard", "depth", "shard_bytes")
        found = here if found is None else found.unionByName(here)
        over = levels.where((F.col("depth") == deepest) & ~F.col("fits")).select("shard")
        if over.isEmpty():
            return stored(found, "shard-directory")
        cells = cells.withColumn("shard", _prefix(deepest)).join(over, "shard", "left_semi").select("cell", "bytes", "hash")
        depth = deepest


def sharded(docs: DataFrame, limit: int, doc_id: str = "doc_id", text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """(doc, bytes, shard, depth, shard_bytes): every row with the shard it belongs to.

    ``doc`` holds the columns ``carry`` (all by default), ``bytes`` the UTF-8
    length of the text (0 for null). Rows hash by id and text, so one id with
    many texts spreads. A single text over the limit, or repeats of one id and
    text that exceed it together, fill a shard of their own.
    """
    content = F.col(text).cast("string")
    rows = docs.select(F.struct(*(carry or docs.columns)).alias("doc"), F.coalesce(F.octet_length(content), F.lit(0)).cast("long").alias("bytes"), F.xxhash64(F.col(doc_id), content).alias("hash"))
    shards = directory(rows.select("hash", "bytes"), limit)
    depths = [x[0] for x in shards.select("depth").distinct().orderBy("depth").collect()]  # at most MOST_BITS + 1
    shards = bounded_broadcast(shards)
    prefixes = F.array(*(_prefix(d) for d in depths))
    if len(depths) == 1:
        return rows.withColumn("shard", _prefix(depths[0])).join(shards, "shard").select("doc", "bytes", "shard", "depth", "shard_bytes")
    return rows.withColumn("shard", F.explode(prefixes)).join(shards, "shard").select("doc", "bytes", "shard", "depth", "shard_bytes")
