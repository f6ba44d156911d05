"""Token ids of a document table in compact files, and their reader.

``write_token_files`` encodes whole texts, counts every id over the whole
table, derives one canonical length-limited Huffman code from those counts and
writes the ids in ascending document order. The files are three tables:

* ``blocks``: runs of whole documents of about ``BLOCK_IDS`` ids, each
  decodable on its own: ``shard, block, first`` (ids before it in its shard),
  ``doc_ids, doc_tokens, coded, marks`` (bit offsets, see ``huffman``);
* ``code``: ``symbol, bits`` — at most one row per id of the vocabulary;
* ``shards``: ``shard, first`` (ids in all earlier shards).

Null and empty texts hold the end id alone. Documents with a null id come
first; documents that share an id stay separate, in no fixed order. An empty
table gives files without blocks. Other columns are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window
from tokenizers import normalizers

from claimflow.llm.huffman import Code, code_lengths
from claimflow.llm.storage import small_batches, stored
from claimflow.llm.words import PARTS, words

BLOCK_IDS = 1 << 18
CACHED_WORDS = 3 << 19
#: The letter by which byte-level vocabularies write each byte: printable bytes stand for themselves, the others follow from 256 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {b: 256 + k for k, b in enumerate(sorted({*range(256)} - {*_PRINTED}))}

#: What the tokenizers do to letters before they merge them.
FOLD = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])


class WordTokens:
    """Encodes texts with a tokenizer that lower-cases them and treats runs of letters and of punctuation apart.

    Each such part is encoded by the tokenizer once and looked up by its hash
    from then on; past ``CACHED_WORDS`` parts the memory starts afresh. Texts
    that may hold the name of a special token are encoded as a whole.
    """

    kinds = PARTS

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = self.load(path)
        self.clear()

    def load(self, path: str):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(path)

    def read(self, text: str | None) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
        return words(text, self.kinds)

    def ids_of(self, texts: list[str]) -> list[list[int]]:
        """The ids of each part. The tokenizer never splits a run of letters, so those go straight to its merges."""
        found: list[list[int]] = [[]] * len(texts)
        letters = [k for k, x in enumerate(texts) if x.isalpha()]
        folded = FOLD.normalize_str(" ".join(texts[k] for k in letters))
        spelled = folded.encode().decode("latin-1").translate(BYTE_LETTERS).split(chr(BYTE_LETTERS[32]))
        merge, done = self.tokenizer.model.tokenize, set()
        for k, plain, x in zip(letters, folded.split(" "), spelled):
            if plain.isalpha():  # folding can add a mark to a letter
                found[k] = [t.id for t in merge(x)]
                done.add(k)
        others = [k for k in range(len(texts)) if k not in done]
        for a in range(0, len(others), 4096):
            for k, x in zip(others[a:], self.tokenizer.encode_batch_fast([texts[k] for k in others[a : a + 4096]], add_special_tokens=False)):
                found[k] = x.ids
        return found

    def clear(self) -> None:
        self.known = np.empty(0, np.uint64)
        self.first, self.count = np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids, self.used = np.empty(1 << 16, np.uint32), 0

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        found = self.ids_of(texts)
        count = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for x in found for i in x), np.uint32, int(count.sum()))
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate((self.ids, np.empty_like(self.ids)))
        self.ids[self.used : self.used + len(flat)] = flat
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.first = np.insert(self.first, at, self.used + np.cumsum(count) - count)
        self.count = np.insert(self.count, at, count)
        self.used += len(flat)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each text."""
        if self.kinds is PARTS and any("<|" in (x or "") for x in texts):
            found = [np.array(self.tokenizer.encode(x or "", add_special_tokens=False).ids, np.uint32) if "<|" in (x or "") else self.encode([x])[0] for x in texts]
            return np.concatenate(found), np.fromiter(map(len, found), np.int64, len(found))
        if len(self.known) > CACHED_WORDS:
            self.clear()
        found = [self.read(x) for x in texts]
        sizes = np.fromiter((len(x[3]) for x in found), np.int64, len(found))
        hashes, where = np.unique(np.concatenate([x[3] for x in found]), return_inverse=True)
        if not len(hashes):
            return np.empty(0, np.uint32), sizes
        at = np.minimum(np.searchsorted(self.known, hashes), max(0, len(self.known) - 1))
        new = np.flatnonzero(self.known[at] != hashes) if len(self.known) else np.arange(len(hashes))
        if len(new):
            place = np.empty(len(hashes), np.int64)
            place[where] = np.arange(len(where))
            ends = np.cumsum(sizes)
            doc = np.searchsorted(ends, place[new], side="right")
            inner = place[new] - (ends - sizes)[doc]
            self._learn(hashes[new], [found[d][0][found[d][1][i] : found[d][2][i]].decode("utf-8", "surrogatepass") for d, i in zip(doc.tolist(), inner.tolist())])
            at = np.searchsorted(self.known, hashes)
        at = at[where]
        count = self.count[at]
        ends = np.cumsum(count)
        ids = self.ids[np.repeat(self.first[at] - (ends - count), count) + np.arange(ends[-1])]
        by_text = np.concatenate(([0], ends))[np.concatenate(([0], np.cumsum(sizes)))]
        return ids, np.diff(by_text)


_encoders: dict[str, WordTokens] = {}


def encoder(path: str) -> WordTokens:
    """One encoder per worker process and tokenizer file, kept between tasks."""
    if path not in _encoders:
        _encoders[path] = WordTokens(path)
    return _encoders[path]


def encoded(docs: DataFrame, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_tokens, packed): per document its ids with ``end_id`` after them, packed as zstd of 32-bit ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in small_batches(batches):
            packed, counts = [], []
            ids, sizes = encoder(tokenizer).encode(batch.column(1).to_pylist())
            for part in np.split(ids, np.cumsum(sizes)[:-1]):
                part = np.append(part, np.uint32(end_id)).astype("<u4")
                # the four bytes of the ids apart: the upper ones are nearly constant
                packed.append(pack(part.view(np.uint8).reshape(-1, 4).T.tobytes()))
                counts.append(len(part))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(packed, pa.binary())], ["doc_id", "n_tokens", "packed"])

    schema = T.StructType([T.StructField("doc_id", docs.schema[doc_id].dataType), T.StructField("n_tokens", T.LongType()), T.StructField("packed", T.BinaryType())])
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(run, schema)


def _unpacked(packed: pa.Array) -> Iterator[np.ndarray]:
    unpack = zstandard.ZstdDecompressor().decompress
    for x in packed:
        yield np.ascontiguousarray(np.frombuffer(unpack(x.as_py()), np.uint8).reshape(4, -1).T).view("<u4").reshape(-1)


def id_counts(ids: DataFrame) -> DataFrame:
    """(symbol, n) over the whole encoded table, added up in every task before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for part in _unpacked(batch.column(0)):
                here = np.bincount(part, minlength=len(total))
                here[: len(total)] += total
                total = here
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["symbol", "n"])

    return ids.select("packed").mapInArrow(run, "symbol long, n long").groupBy("symbol").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, out: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text", shards: int | None = None) -> None:
    """Encode every text of ``docs`` and write the ids to the new folder ``out``.

    ``shards`` is the number of document ranges (the session's shuffle
    partitions unless given). Only the count per id, bounded by the
    vocabulary, passes through the driver.
    """
    spark = docs.sparkSession
    ids = stored(encoded(docs, tokenizer, end_id, doc_id, text), "token-ids")
    counts = id_counts(ids).orderBy("symbol").toPandas()
    symbols, lengths = counts["symbol"].to_numpy(), code_lengths(counts["n"].to_numpy())
    spark.createDataFrame(list(zip(symbols.tolist(), lengths.tolist())), "symbol long, bits int").coalesce(1).write.parquet(f"{out}/code")
    shared = spark.sparkContext.broadcast((symbols, lengths))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, shard, block, first = Code(*shared.value), TaskContext.get().partitionId(), 0, 0
        keys: list = []
        held: list[np.ndarray] = []
        size = 0

        def flush() -> pa.RecordBatch:
            coded, marks = code.encode(np.concatenate(held))
            row = ([shard], [block], [first], [keys], [[len(x) for x in held]], [coded], [marks.astype("<i8").tobytes()])
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(row, kinds)], names)

        for batch in batches:
            for key, part in zip(batch.column(0).to_pylist(), _unpacked(batch.column(1))):
                keys.append(key)
                held.append(part)
                size += len(part)
                if size >= BLOCK_IDS:
                    yield flush()
                    block, first, keys, held, size = block + 1, first + size, [], [], 0
        if held:
            yield flush()

    schema = T.StructType([
        T.StructField("shard", T.IntegerType()), T.StructField("block", T.IntegerType()), T.StructField("first", T.LongType()),
        T.StructField("doc_ids", T.ArrayType(docs.schema[doc_id].dataType)), T.StructField("doc_tokens", T.ArrayType(T.LongType())),
        T.StructField("coded", T.BinaryType()), T.StructField("marks", T.BinaryType()),
    ])
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)
    kinds, names = arrow.types, arrow.names
    n = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = ids.select("doc_id", "packed").repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, schema).write.parquet(f"{out}/blocks")
    sizes = spark.read.schema(schema).parquet(f"{out}/blocks").groupBy("shard").agg(
        F.sum(F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row per shard
    sizes.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")).coalesce(1).write.parquet(f"{out}/shards")


def read_token_files(spark: SparkSession, out: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) per document; ``ids`` are little-endian unsigned 32-bit integers."""
    codes = spark.read.parquet(f"{out}/code").toPandas()
    shared = spark.sparkContext.broadcast((codes["symbol"].to_numpy(), codes["bits"].to_numpy()))
    blocks = spark.read.parquet(f"{out}/blocks")
    offsets = spark.read.parquet(f"{out}/shards").withColumnRenamed("first", "before")
    key = blocks.schema["doc_ids"].dataType.elementType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(*shared.value)
        for batch in batches:
            for k in range(batch.num_rows):
                start, keys, sizes, coded, marks = (batch.column(c)[k] for c in range(5))
                sizes = np.array(sizes.as_py(), np.int64)
                ids = code.decode(coded.as_py(), np.frombuffer(marks.as_py(), "<i8"), int(sizes.sum())).astype("<u4")
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [keys.values, pa.array(start.as_py() + ends - sizes), pa.array(sizes), pa.array([x.tobytes() for x in np.split(ids, ends[:-1])], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    schema = T.StructType([T.StructField("doc_id", key), T.StructField("start", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])
    placed = blocks.join(offsets, "shard").select((F.col("before") + F.col("first")).alias("start"), "doc_ids", "doc_tokens", "coded", "marks")
    return placed.mapInArrow(run, schema)
