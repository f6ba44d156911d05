"""Texts that one typing slip turns into each other, found without comparing all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_slip_apart(values: DataFrame, candidates: DataFrame) -> DataFrame:
    """(value, candidate) pairs where inserting, deleting or replacing one character turns one into the other.

    Both inputs have a column ``text`` of distinct texts; null is left out.
    Two texts that differ in one character are equal without it. So each text
    is listed once as a whole and once without each of its characters, and only
    entries that agree meet: a whole text with a shortened one, or two texts
    shortened at the same place. At most one text per character of the alphabet
    shares such an entry, so no entry gathers many texts. The entries are
    hashes, and each pair found is compared in full.
    """
    text = F.col("text")
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    shortened = F.transform(places, lambda i: F.xxhash64(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))))

    def entries(df: DataFrame, name: str, whole: int, short: int) -> DataFrame:
        entry = lambda kind, key: F.struct(kind.alias("kind"), key.alias("key"))
        rows = df.where(text.isNotNull()).select(text.alias(name), F.xxhash64(text).alias("hash"), shortened.alias("shortened"))
        return rows.select(name, F.inline(F.concat(
            F.array(entry(F.lit(whole), F.col("hash"))),
            F.transform(F.array_distinct("shortened"), lambda key: entry(F.lit(short), key)),
            F.transform("shortened", lambda key, i: entry(i + 1, key)))))

    # Kinds below 1 join a whole text with a shortened one; the others are the place of a replaced character.
    met = entries(values, "value", 0, -1).join(entries(candidates, "candidate", -1, 0), ["kind", "key"])
    return met.where((F.col("value") != F.col("candidate")) & (F.levenshtein("value", "candidate", 1) == 1)).select("value", "candidate").distinct()
