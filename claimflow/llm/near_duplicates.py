"""Near-duplicate documents by an LSH forest, confirmed on full shingle sets.

Documents with equal shingle sets form one class; everything below works on
classes, so copies cost nothing more. Each class has a MinHash signature that
is read in ``TREES`` different orders. Sorted in one such order, classes with a
long common prefix stand together; they are candidates for each other. The
prefix that counts is ``SHALLOW`` values, and longer where many classes share
it (up to ``DEEP``), so that a widespread passage does not tie unlike
documents together.

Candidates that are joined directly or through others form a region. Inside a
region full sets are compared, never estimates. A region of up to ``BLOCK``
classes is compared in one task. A larger one is dealt into blocks; its best
connected class goes to every block, and only classes that are not linked with
it are compared across blocks. No pairs are written out: tasks return one row
per class and the few links that join groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.llm.storage import small_batches, stored
from claimflow.llm.words import mix, shingle_set
from claimflow.operators.graph import bipartite_components
from claimflow.operators.joins import bounded_broadcast

TREES, SHALLOW, DEEP = 16, 4, 6
CROWD = 64  # classes that may share a prefix before it is lengthened
BLOCK = 512
BATCH_BYTES = 4 << 20

_FACTORS = np.random.default_rng(5).integers(1, 2**63, TREES * DEEP, dtype=np.uint64) | np.uint64(1)


def digest(shingles: np.ndarray) -> bytes:
    """16 bytes that are equal for equal sets."""
    return np.array([shingles.sum(dtype=np.uint64), mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64)], np.uint64).tobytes()


def prefix_keys(sets: list[np.ndarray]) -> np.ndarray:
    """(set, depth, tree) hashes of each signature order's first 4, 5 and 6 values; sets are not empty."""
    flat = np.concatenate(sets)
    start = np.cumsum([0, *map(len, sets[:-1])])
    least = np.stack([np.minimum.reduceat(flat * f, start) for f in _FACTORS], 1).reshape(len(sets), TREES, DEEP)
    key = np.broadcast_to(np.arange(TREES, dtype=np.uint64), (len(sets), TREES))
    out = []
    for d in range(DEEP):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + least[:, :, d])
        if d + 1 >= SHALLOW:
            out.append(key)
    return np.stack(out, 1).view(np.int64)


def signed(docs: DataFrame, doc_id: str, text: str, width: int) -> DataFrame:
    """(doc_id, n_shingles, node, keys) per document; node and keys are null without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, BATCH_BYTES):
            sets = [shingle_set(x, width) for x in batch.column(1).to_pylist()]
            sizes, full = [len(x) for x in sets], [k for k, x in enumerate(sets) if len(x)]
            keys: list = [None] * len(sets)
            group, size = [], 0
            for k in full:
                group.append(k)
                size += sizes[k]
                if size >= 1 << 17 or k == full[-1]:  # small enough to stay in the processor's cache
                    for i, row in zip(group, prefix_keys([sets[i] for i in group])):
                        keys[i] = row.reshape(-1)
                    group, size = [], 0
            nodes = [digest(x) if len(x) else None for x in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "node", "keys"])

    schema = T.StructType([
        T.StructField("doc_id", docs.schema[doc_id].dataType), T.StructField("n_shingles", T.LongType()),
        T.StructField("node", T.BinaryType()), T.StructField("keys", T.ArrayType(T.LongType())),
    ])
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(run, schema)


def regions(classes: DataFrame) -> DataFrame:
    """(node, region) for every class that has a candidate."""
    part = lambda d: F.slice("keys", d * TREES + 1, TREES)
    rows = classes.select("node", F.explode(F.arrays_zip(*(part(d).alias(f"k{d}") for d in range(DEEP - SHALLOW + 1)))).alias("k")).select("node", "k.*")

    def shared(at: DataFrame, key: str) -> DataFrame:
        return at.join(at.groupBy(key).agg(F.count("*").alias("n")).where("n > 1"), key)

    found, rows = [], stored(shared(rows, "k0"), "forest-prefixes")
    for d in range(DEEP - SHALLOW + 1):
        last = d == DEEP - SHALLOW
        found.append((rows if last else rows.where(F.col("n") <= CROWD)).select("node", F.col(f"k{d}").alias("bucket")))
        if not last:
            rows = shared(rows.where(F.col("n") > CROWD).drop("n"), f"k{d + 1}")
    buckets = found[0]
    for more in found[1:]:
        buckets = buckets.unionByName(more)
    return bipartite_components(buckets, "node", "bucket").select("node", F.col("component").alias("region"))


def shared_counts(left: list[np.ndarray], right: list[np.ndarray] | None = None) -> np.ndarray:
    """Sizes of the intersections of every left with every right set, as products of 0/1 matrices."""
    both = left + (right or [])
    flat = np.concatenate(both)
    owner = np.repeat(np.arange(len(both)), [len(x) for x in both])
    _, column, seen = np.unique(flat, return_inverse=True, return_counts=True)
    keep = seen[column] > 1
    owner, column = owner[keep], (np.cumsum(seen > 1) - 1)[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    n = len(left)
    total = np.zeros((n, len(both) - n if right else n), np.float32)
    step = 4096
    for base in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, (base, base + step))
        cells = np.zeros((len(both), step), np.float32)
        cells[owner[a:b], column[a:b] - base] = 1
        total += cells[:n] @ (cells[n:] if right else cells).T
    return total


def linked(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> np.ndarray:
    """Where 100 * intersection >= percent * union."""
    common = shared_counts(left, right).astype(np.int64)
    sizes = lambda sets: np.array([len(x) for x in sets], np.int64)
    union = sizes(left)[:, None] + sizes(right or left)[None] - common
    return 100 * common >= percent * union


def groups_of(links: np.ndarray) -> np.ndarray:
    """The lowest index reachable from each row of a symmetric matrix of links."""
    n = len(links)
    label = np.full(n, -1)
    for k in range(n):
        if label[k] < 0:
            front = np.array([k])
            label[k] = k
            while len(front):
                front = np.flatnonzero(links[front].any(0) & (label < 0))
                label[front] = k
    return label


def _sets(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x.as_py(), np.uint64) for x in column]


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): one row per document with its group of near duplicates.

    Two documents are linked when their sets of ``width``-word shingles share at
    least ``percent`` in a hundred of their union. ``component_id`` is the
    smallest id reachable over links. Documents without words (null, empty,
    white space) are linked with nothing. Rows with a null id stay alone:
    their component is null and they are kept. Rows that share an id are
    separate documents of that id. Other columns are ignored.
    """
    spark = docs.sparkSession
    sign = stored(signed(docs, doc_id, text, width), "signatures")
    classes = sign.where("node is not null and doc_id is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"), F.any_value("keys").alias("keys"))
    near = stored(regions(classes), "regions").join(
        sign.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id")), "node")

    # Full sets of the classes that have candidates, made anew from one of their texts.
    wanted = bounded_broadcast(stored(near.select("node", "region", "first_id"), "candidates"), 1_000_000)
    id_type = docs.schema[doc_id].dataType

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, BATCH_BYTES):
            found = [shingle_set(x, width) for x in batch.column(2).to_pylist()]
            # another text may carry the same id
            same = pa.array([len(x) > 0 and digest(x) == node for x, node in zip(found, batch.column(0).to_pylist())], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([x.tobytes() for x in found], pa.binary())], ["node", "region", "shingles"]).filter(same)

    texts = docs.select(F.col(doc_id).alias("first_id"), F.col(text).cast("string").alias("text")).join(wanted, "first_id").select("node", "region", "text")
    sized = near.groupBy("region").agg(F.count("*").alias("n"), F.min("node").alias("hub"))
    full = texts.mapInArrow(sets, "node binary, region binary, shingles binary").join(sized, "region")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    full = stored(full.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")), "candidate-sets")
    hubs = F.explode(F.when((F.col("node") == F.col("hub")) & (F.col("blocks") > 1), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block")))

    def within(table: pa.Table) -> pa.Table:
        label = groups_of(linked(_sets(table["shingles"]), None, percent))
        nodes = table["node"].combine_chunks()
        hub = np.array([a == b for a, b in zip(nodes.to_pylist(), table["hub"].to_pylist())])
        by_hub = np.isin(label, label[hub])
        return pa.table({"node": nodes, "root": nodes.take(pa.array(label)), "region": table["region"], "blocks": table["blocks"], "block": table["block"], "by_hub": pa.array(by_hub)})

    grouped = stored(full.withColumn("block", hubs).groupBy("region", "block").applyInArrow(
        within, "node binary, root binary, region binary, blocks int, block int, by_hub boolean"), "linked-in-blocks")
    links = grouped.select("node", "root")
    if not grouped.where("blocks > 1").isEmpty():
        links = links.unionByName(_across_blocks(full, grouped, percent))
        links = bipartite_components(links, "node", "root").select("node", F.col("component").alias("root"))

    first = sign.where("doc_id is not null and node is not null").select("doc_id", "node").join(links.dropDuplicates(["node"]), "node")
    smallest = first.groupBy("root").agg(F.min("doc_id").alias("linked_id"))
    of_class = links.dropDuplicates(["node"]).join(smallest, "root").select("node", "linked_id")
    alone = classes.select("node", "first_id")
    component = alone.join(of_class, "node", "left").select("node", F.coalesce("linked_id", "first_id").cast(id_type).alias("component_id"))
    out = sign.select("doc_id", "n_shingles", "node").join(component, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _across_blocks(full: DataFrame, grouped: DataFrame, percent: int) -> DataFrame:
    """(node, root) links between classes of different blocks, one for each class that has any.

    Classes linked with the region's hub belong together already. Every other
    class meets all blocks of its region but its own.
    """
    apart = grouped.where("blocks > 1 and not by_hub").select("node").distinct()
    large = full.where("blocks > 1")
    others = F.explode(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b != F.col("block")))
    asking = large.join(apart, "node", "left_semi").select("region", F.col("block").alias("i"), others.alias("j"), "node", "shingles", F.lit(True).alias("asks"))
    asked = asking.select("region", "i").distinct().join(large, "region").where("i != block").select(
        "region", "i", F.col("block").alias("j"), "node", "shingles", F.lit(False).alias("asks"))

    def between(table: pa.Table) -> pa.Table:
        asks = np.array(table["asks"].to_pylist(), bool)
        sets, nodes = _sets(table["shingles"]), table["node"].combine_chunks()
        left, right = np.flatnonzero(asks), np.flatnonzero(~asks)
        if not len(left) or not len(right):
            return pa.table({"node": nodes[:0], "root": nodes[:0]})
        both = np.zeros((len(asks), len(asks)), bool)
        both[np.ix_(left, right)] = linked([sets[k] for k in left], [sets[k] for k in right], percent)
        label = groups_of(both | both.T)
        joined = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"node": pa.concat_arrays([nodes.take(pa.array(joined)), nodes.take(pa.array(label[joined]))]), "root": pa.concat_arrays([nodes.take(pa.array(label[joined]))] * 2)})

    return asking.unionByName(asked).groupBy("region", "i", "j").applyInArrow(between, "node binary, root binary")


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id.

    Rows with a null id and documents without words all stay. Rows that repeat
    both id and text count as one document; other rows that share an id are
    separate documents, of which each stays or goes by its own text.
    """
    content = F.col(text).cast("string")
    named = F.col(doc_id).isNotNull()
    key = F.when(named, F.struct(F.col(doc_id).alias("id"), F.when(named, F.xxhash64(content)).alias("content")))  # both parts nullable, as in stored tables
    found = near_duplicates(docs.select(key.alias("key"), content.alias("text")), "key", "text", width, percent)
    gone = bounded_broadcast(stored(found.where(~F.col("kept")).select("doc_id.id", "doc_id.content").distinct().toDF("gone_id", "gone_content"), "dropped-documents"))
    left = docs.join(gone, (F.col(doc_id) == F.col("gone_id")) & (F.xxhash64(content) == F.col("gone_content")), "left_anti")
    repeated = stored(docs.where(F.col(doc_id).isNotNull()).groupBy(doc_id).count().where("count > 1").select(doc_id), "repeated-ids")
    if repeated.isEmpty():
        return left
    repeated = bounded_broadcast(repeated)
    again = left.join(repeated, doc_id, "left_semi").dropDuplicates([doc_id, text])
    return left.join(repeated, doc_id, "left_anti").unionByName(again).select(docs.columns)
