"""Phrases whose words stand together far more often than chance, per language.

Counts come from a suffix tree that is never built as a whole:

* The words from each position on, up to ``LONGEST``, are its suffix. It ends
  early where the next two words stand together too rarely for any phrase.
* The prefixes of the suffixes are dealt into groups that fit a memory budget.
  A prefix with too many suffixes for a group is extended by a word first.
* Each group's subtree is built in a task of its own. Its leaves are distinct
  suffixes with their counts, and a phrase's count is the sum of the leaves
  under it.

Words are 64-bit hashes of language and word until the phrases are known.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.llm.storage import small_batches, stored
from claimflow.llm.words import NOT_SPACE, mix, words
from claimflow.operators.joins import bounded_broadcast

LONGEST = 5
#: Suffixes that a task holds to build a subtree.
GROUP_ROWS = 1_000_000
#: Bits of the filter for frequent pairs of words; its size does not depend on the corpus.
FILTER_BITS = 1 << 27
#: Text that a task takes at a time. Suffixes take many times the memory of their text, and few of them repeat within a batch.
BATCH_BYTES, SUFFIX_BATCH_BYTES = 8 << 20, 2 << 20

_BREAKS = np.zeros(256, np.int64)
_BREAKS[[10, 11, 12, 13, *b".,;:!?"]] = 1
_WORD = NOT_SPACE.copy()
_WORD[_BREAKS > 0] = 0
_NEXT = np.uint64(0xD6E8FEB86659FD93)


def _language(name: str) -> np.uint64:
    return np.uint64(int.from_bytes(hashlib.blake2b(name.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little"))


class Text:
    """The words of a batch of texts in one row: hashes, and the numbers of their pieces."""

    def __init__(self, languages: list[str], texts: list[str | None]):
        hashes, pieces, self.spans, piece = [], [], [], 0
        for language, text in zip(languages, texts):
            raw, start, end, found = words(text, _WORD)
            self.spans.append((raw, start, end))
            hashes.append(mix(found ^ _language(language)))
            pieces.append(piece + np.cumsum(_BREAKS[np.frombuffer(raw, np.uint8)])[start])
            piece = int(pieces[-1][-1]) + 1 if len(start) else piece
        self.words = np.concatenate(hashes)
        self.pieces = np.concatenate(pieces)

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of words that another follows in their piece, and a hash of both."""
        at = np.flatnonzero(self.pieces[1:] == self.pieces[:-1])
        return at, mix(self.words[at] * _NEXT + self.words[at + 1])


def _batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[list[str], Text]]:
    for batch in small_batches(batches, size):
        languages = batch.column(0).to_pylist()
        if languages:
            yield languages, Text(languages, batch.column(1).to_pylist())


def _table(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: v if isinstance(v, (list, pa.Array)) else pa.array(v) for k, v in columns.items()})


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for languages, text in _batches(batches, BATCH_BYTES):
        key, first, n = np.unique(text.words, return_index=True, return_counts=True)
        ends = np.cumsum([len(start) for _, start, _ in text.spans])
        owner = np.searchsorted(ends, first, "right")
        names = []
        for doc, at in zip(owner.tolist(), first.tolist()):
            raw, start, end = text.spans[doc]
            at -= int(ends[doc]) - len(start)
            names.append(raw[start[at]:end[at]].lower().decode("utf-8", "surrogatepass"))
        yield _table(lang=pa.array([languages[k] for k in owner], pa.string()), word=pa.array(names, pa.string()), key=key.view(np.int64), n=n)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, text in _batches(batches, SUFFIX_BATCH_BYTES):
        key, n = np.unique(text.pairs()[1], return_counts=True)
        yield _table(pair=key.view(np.int64), n=n)


def _filter(pairs: DataFrame) -> np.ndarray:
    """One bit per hash of a frequent pair. Other pairs may share a bit; they only make suffixes longer."""
    bit = F.col("pair").bitwiseAND(FILTER_BITS - 1)
    parts = pairs.select(bit.alias("bit")).groupBy(F.shiftright("bit", 15).alias("part")).agg(
        F.bitmap_construct_agg(F.col("bit").bitwiseAND((1 << 15) - 1)).alias("bits"))
    out = np.zeros((FILTER_BITS >> 15, 1 << 12), np.uint8)
    for part, bits in parts.toLocalIterator():
        out[part] = np.frombuffer(bits, np.uint8)
    return out.reshape(-1)


def _suffixes(frequent):
    """Distinct suffixes of two words or more in each batch, with counts; 0 stands after the last word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = frequent.value
        for _, text in _batches(batches, SUFFIX_BATCH_BYTES):
            at, pair = text.pairs()
            bit = (pair & np.uint64(FILTER_BITS - 1)).astype(np.int64)
            joined = np.zeros(len(text.words) + LONGEST, bool)
            joined[at[(bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1]] = True
            start = np.flatnonzero(joined)
            goes_on, columns, key = np.ones(len(start), bool), [text.words[start]], text.words[start]
            for k in range(1, LONGEST):
                goes_on = goes_on & joined[start + k - 1]
                columns.append(np.where(goes_on, text.words[np.minimum(start + k, len(text.words) - 1)], np.uint64(0)))
                key = mix(key * _NEXT + columns[-1])
            _, first, n = np.unique(key, return_index=True, return_counts=True)
            yield _table(**{f"w{k + 1}": c[first].view(np.int64) for k, c in enumerate(columns)}, n=n)

    return run


WORDS = [f"w{k + 1}" for k in range(LONGEST)]


def _grouped(suffixes: DataFrame, group_rows: int) -> DataFrame:
    """Add ``depth``, the words of each row's prefix, and ``part``, the group its prefix is dealt to.

    A prefix counts as too large from an eighth of a group on, so that groups
    come out even. There are few such prefixes: eight for each group at most.
    """
    rows = suffixes.withColumn("depth", F.lit(1))
    for k in range(1, LONGEST):
        prefix = WORDS[:k]
        heavy = stored(rows.where(F.col("depth") == k).groupBy(*prefix).count().where(F.col("count") > group_rows // 8).select(*prefix), "large-prefixes")
        if heavy.isEmpty():
            break
        rows = rows.join(bounded_broadcast(heavy).withColumn("more", F.lit(1)), prefix, "left").withColumn("depth", F.col("depth") + F.coalesce("more", F.lit(0))).drop("more")
    groups = 1 + suffixes.count() // group_rows
    prefix = F.xxhash64(*[F.when(F.col("depth") > k, F.col(w)) for k, w in enumerate(WORDS)])
    return rows.withColumn("part", F.pmod(prefix, F.lit(groups)))


def _subtree(table: pa.Table) -> pa.Table:
    """Phrases of two words or more with their counts. Those shorter than their group's prefix go on in other groups."""
    columns = [table[w].to_numpy() for w in WORDS]
    order = np.lexsort(columns[::-1])
    columns, n, depth = [c[order] for c in columns], table["n"].to_numpy()[order], table["depth"].to_numpy()[order]
    least = table["least"][0].as_py()
    new = np.zeros(len(order), bool)
    new[0] = True
    phrases, counts = [], []
    for k, column in enumerate(columns):
        new[1:] |= column[1:] != column[:-1]
        if k:
            start = np.flatnonzero(new)
            total = np.add.reduceat(n, start)
            keep = (column[start] != 0) & ((total >= least) | (depth[start] > k + 1))
            phrases += np.stack([c[start[keep]] for c in columns[:k + 1]], 1).tolist()
            counts.append(total[keep])
    return pa.table({"words": pa.array(phrases, pa.list_(pa.int64())), "f": pa.array(np.concatenate(counts), pa.int64())})


def _counted(texts: DataFrame, least: int, group_rows: int) -> tuple[DataFrame, DataFrame]:
    """Words (lang, word, key, n) and phrases of two words or more (words, f) that occur at least ``least`` times."""
    spark = texts.sparkSession
    vocabulary = stored(texts.mapInArrow(_count_words, "lang string, word string, key long, n long").groupBy("lang", "word", "key").agg(F.sum("n").alias("n")), "word-counts")
    pairs = texts.mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    frequent = spark.sparkContext.broadcast(_filter(pairs))
    columns = ", ".join(f"{w} long" for w in WORDS)
    suffixes = stored(texts.mapInArrow(_suffixes(frequent), f"{columns}, n long"), "suffixes")
    leaves = _grouped(suffixes, group_rows).withColumn("least", F.lit(least))
    nodes = leaves.groupBy("part").applyInArrow(_subtree, "words array<long>, f long")
    return vocabulary, stored(nodes.groupBy("words").agg(F.sum("f").alias("f")).where(F.col("f") >= least), "phrases")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, text: str = "text", lang: str = "lang", group_rows: int = GROUP_ROWS) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` phrases of 2 to 5 words.

    ``a`` is how often the phrase occurs, overlaps included, and at least
    ``least``; ``n`` counts the language's words. Cut after its first words, a
    phrase scores 1000 * a * n / (l * r), rounded down, where ``l`` and ``r``
    count its two parts; its lowest score holds, and of equal ones the first
    cut. A phrase is left out when a longer one around it is as frequent.
    Words end at blanks and tabs, phrases also at punctuation and line ends.

    Null languages count as ``und``. Null and empty texts have no words, and an
    empty table gives no rows. Repeated rows count each time. Other columns are
    ignored.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("string").alias("text"))
    vocabulary, phrases = _counted(texts, least, group_rows)
    totals = vocabulary.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = bounded_broadcast(vocabulary.where(F.col("n") >= least).select("lang", "word", "key", F.col("n").alias("f")), 1_000_000)
    known = bounded_broadcast(phrases.unionByName(frequent.select(F.array("key").alias("words"), "f")), 1_000_000)

    size = F.size("words")
    cuts = phrases.select("words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "words", "a", "k", F.slice("words", 1, F.col("k")).alias("left"), F.slice("words", F.col("k") + 1, size - F.col("k")).alias("right"))
    cuts = cuts.join(known.toDF("left", "l"), "left").join(known.toDF("right", "r"), "right")

    spelled = phrases.select("words", F.posexplode("words").alias("at", "key")).join(frequent, "key").groupBy("words").agg(
        F.any_value("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("parts"))
    spelled = spelled.select("words", "lang", F.array_join(F.col("parts.word"), " ").alias("phrase"))

    exact = lambda x: F.col(x).cast("decimal(19,0)")
    cuts = cuts.join(spelled, "words").join(totals, "lang").withColumn("up", (F.lit(1000) * F.col("a")).cast("decimal(19,0)") * exact("n")).withColumn("down", exact("l") * exact("r"))
    scored = cuts.groupBy("lang", "words", "phrase", "a", "n").agg(F.min(F.struct(F.expr("up div down").alias("score"), "k", "l", "r")).alias("cut"))

    # A phrase inside a longer one of equal frequency is also inside one that is a word longer.
    inner = phrases.where(size > 2).select(F.explode(F.array(F.slice("words", 1, size - 1), F.slice("words", 2, size - 1))).alias("words"), "f")
    around = inner.groupBy("words").agg(F.max("f").alias("around"))
    kept = scored.join(around, "words", "left").where(F.coalesce("around", F.lit(0)) < F.col("a")).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

    order = [F.col("score").desc(), F.col("a").desc(), "phrase"]
    first = F.row_number().over(Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*order))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    best = kept.withColumn("rank", first).where(F.col("rank") <= top).withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
