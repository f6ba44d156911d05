"""SimHash fingerprints of whole texts, and search within a Hamming radius.

The terms of a text are its pairs of neighbouring words, each weighing as much
as it is long. Every term's 64-bit hash votes for or against each bit of the
fingerprint. All of it is DataFrame operations: two vote counters share one
64-bit sum, so a text needs 32 sums, kept where its words are read.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from claimflow.llm.storage import stored

BITS = 64
_LANES = 0x0000000100000001


def with_votes(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """(keys, fingerprint) for every ``text`` but null; the keys tell the texts apart.

    A text without words has one empty term without weight, and so the
    fingerprint 0.
    """
    split = F.split(F.btrim(text, F.lit(" \t\n\x0b\x0c\r")), r"[\x20\x09-\x0D]+")
    words = texts.select(*keys, split.alias("w"))
    terms = words.select(*keys, F.inline(F.arrays_zip(F.col("w").alias("a"), F.slice("w", 2, F.size("w")).alias("b"))))
    weight = F.length("a") + F.coalesce(F.length("b"), F.lit(0))
    hashed = terms.select(*keys, F.xxhash64("a", "b").alias("h"), weight.cast("long").alias("n"))
    votes = hashed.groupBy(*keys).agg(F.sum("n").alias("all"), *(
        F.sum(F.shiftrightunsigned("h", k).bitwiseAND(F.lit(_LANES)) * F.col("n")).alias(f"v{k}") for k in range(32)))
    for_bit = lambda k: F.col(f"v{k % 32}").bitwiseAND(F.lit(0xFFFFFFFF)) if k < 32 else F.shiftrightunsigned(f"v{k % 32}", 32)
    bits = [F.when(for_bit(k) * 2 > F.col("all"), F.lit(1 << k if k < 63 else -(1 << 63))).otherwise(F.lit(0)) for k in range(BITS)]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return votes.select(*keys, total.cast("long").alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits, from 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def as_text(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def with_next(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(part, place, guest, doc_id, text, next_text): each text with the next one by descending id, the first after the last.

    ``doc_id`` is a number; null ids come last, rows of one id by a hash of
    their text. Ids are cut into ranges of about equal counts, and the first
    row of the following range is a guest at the end of each range, so each
    text moves once and no task sees the whole order.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    cuts = rows.agg(F.percentile_approx("doc_id", [k / n for k in range(1, n)] or [0.5], 100 * n)).first()[0]
    bounds = F.array(*(F.lit(x) for x in sorted(set(cuts or []), reverse=True))).cast("array<double>")
    part = F.when(F.col("doc_id").isNull(), n + 1).otherwise(F.size(F.filter(bounds, lambda x: x >= F.col("doc_id"))))
    rows = rows.withColumn("part", part)
    firsts = stored(rows.groupBy("part").agg(F.max("doc_id").alias("first_id")), "first-ids")  # a row per range
    around = Window.orderBy("part")
    host = F.coalesce(F.lag("part").over(around), F.max("part").over(Window.partitionBy()))
    firsts = F.broadcast(firsts.select(F.col("part").alias("own"), "first_id", host.alias("host")))
    first = (F.col("part") == F.col("own")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    seats = F.array(F.struct("part", F.lit(False).alias("guest")))
    guests = F.array(F.struct(F.col("host").alias("part"), F.lit(True).alias("guest")))
    rows = rows.join(firsts, first, "left").select("doc_id", "text", F.inline(F.when(F.col("own").isNull(), seats).otherwise(F.concat(seats, guests))))
    order = Window.partitionBy("part").orderBy("guest", F.col("doc_id").desc_nulls_last(), F.xxhash64("text"))
    return rows.select("part", F.row_number().over(order).alias("place"), "guest", "doc_id", "text", F.lead("text", 1, "").over(order).alias("next_text"))


def edited_fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of each text, of the same text with its last third replaced, and of the next text.

    The last third of the characters gives way to as many from the start of
    the next document by descending id (see ``with_next``). Returns ``doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, next_fingerprint``
    with fingerprints as 64-bit integers. Texts without words, null among
    them, have the fingerprint 0.
    """
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - third), F.substring("next_text", F.lit(1), third))
    # What is known of a text travels with its terms as part of their key, so every text is shuffled once.
    facts = ["part", "place", "guest", "doc_id", "n_chars", "edited_sha256"]
    rows = with_next(docs, doc_id, text).withColumn("edited", edited).withColumns({
        "n_chars": F.length("text").cast("long"), "edited_sha256": F.sha2("edited", 256)})
    both = rows.select(*facts, F.inline(F.array(
        F.struct(F.lit(False).alias("is_edited"), F.col("text").alias("content")), F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("content")))))
    found = with_votes(both, [*facts, "is_edited"], "content").groupBy(*facts).agg(
        F.max(F.when(~F.col("is_edited"), F.col("fingerprint"))).alias("fingerprint"),
        F.max(F.when(F.col("is_edited"), F.col("fingerprint"))).alias("edited_fingerprint"))
    order = Window.partitionBy("part").orderBy("place")
    return found.select("guest", "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                        F.lead("fingerprint").over(order).alias("next_fingerprint")).where("not guest").drop("guest")


def within_radius(fingerprints: DataFrame, radius: int = 3, column: str = "fingerprint") -> DataFrame:
    """(fingerprint, n_rows, n_near) per distinct fingerprint: the rows that carry it and all rows within ``radius`` bits.

    The bits are cut into ``radius + 3`` blocks. Two fingerprints within the
    radius agree in at least three of them, so there is a table for every
    choice of three blocks, and fingerprints that agree there are compared in
    full. Equal fingerprints count as one entry with their number of rows.
    """
    distinct = stored(fingerprints.groupBy(F.col(column).alias("fingerprint")).agg(F.count("*").alias("n_rows")).where("fingerprint is not null"), "fingerprints")
    blocks, start = [], 0
    for k in range(radius + 3):
        end = BITS * (k + 1) // (radius + 3)
        blocks.append((1 << end) - (1 << start))
        start = end
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    masks = [signed(a | b | c) for a, b, c in combinations(blocks, 3)]
    entries = distinct.select("fingerprint", "n_rows", F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks))).alias("in_table", "key"))
    other = entries.select("in_table", "key", F.col("fingerprint").alias("near"), F.col("n_rows").alias("near_rows"))
    close = (F.col("fingerprint") < F.col("near")) & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("near"))) <= radius)
    pairs = entries.join(other, ["in_table", "key"]).where(close).select("fingerprint", "n_rows", "near", "near_rows").distinct()
    both = pairs.select(F.inline(F.array(F.struct(F.col("fingerprint").alias("f"), F.col("near_rows").alias("n")), F.struct(F.col("near").alias("f"), F.col("n_rows").alias("n")))))
    more = both.groupBy(F.col("f").alias("fingerprint")).agg(F.sum("n").alias("more"))
    return distinct.join(more, "fingerprint", "left").select("fingerprint", "n_rows", (F.col("n_rows") + F.coalesce("more", F.lit(0))).alias("n_near"))
