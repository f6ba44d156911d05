"""Ranked search for texts: each query's best documents by exact integer scores.

Documents are searched where they lie. A task builds an inverted index of a
block of documents for the terms that occur in queries, and searches it in a
hybrid of the two classic orders:

* Term at a time: a query's short lists are summed into accumulators.
* Document at a time: the accumulators then count as one more list beside the
  long ones. Every list has a bound, its highest score in the block. Lists whose
  bounds together can't reach the best documents found so far bring in no
  documents; they are only looked up for documents that others bring in, and a
  document is dropped as soon as it can't reach the best any more.

Each task returns its best documents per query, and Spark merges them. No list
is cut: what is skipped can't be among the best.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.llm.storage import small_batches
from claimflow.llm.words import LETTERS, words

#: Query terms that one pass over the documents looks for; more queries take further passes.
QUERY_TERMS = 1_000_000
#: A list is short when it holds at most this share of a block's documents.
SHORT = 1 / 16
BLOCK_BYTES = 8 << 20


def _flat(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All terms of the texts in one array, and each text's number of terms."""
    found = [words(text, LETTERS)[3] for text in texts]
    return np.concatenate(found) if found else np.empty(0, np.uint64), np.array([len(x) for x in found], np.int64)


class Index:
    """The inverted index of a block of documents for the terms of ``vocabulary`` (sorted)."""

    def __init__(self, texts: list[str | None], vocabulary: np.ndarray):
        flat, self.lengths = _flat(texts)
        n = len(texts)
        at = np.minimum(np.searchsorted(vocabulary, flat), len(vocabulary) - 1)
        known = vocabulary[at] == flat
        key, self.tf = np.unique(at[known] * n + np.repeat(np.arange(n), self.lengths)[known], return_counts=True)
        term, self.document = np.divmod(key, n)
        self.terms, start = np.unique(term, return_index=True)
        self.start = np.append(start, len(key))

    def weigh(self, documents: int, terms: int) -> None:
        """Set each posting's share of a score, given the corpus' numbers of documents and terms."""
        m = 75 + 25 * self.lengths * documents // max(terms, 1)
        self.share = 1_000_000_000 * self.tf // (1000 * self.tf + 12 * m[self.document])

    def lists(self, terms: np.ndarray, weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """(documents, scores) of each term that occurs in the block."""
        at = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        out = []
        for k, term, weight in zip(at.tolist(), terms.tolist(), weights.tolist()):
            if len(self.terms) and self.terms[k] == term and weight > 0:
                a, b = self.start[k], self.start[k + 1]
                out.append((self.document[a:b], weight * self.share[a:b]))
        return out


def summed(lists: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One list with the sums of several."""
    documents, scores = (np.concatenate(x) for x in zip(*lists))
    order = np.argsort(documents, kind="stable")
    documents, scores = documents[order], scores[order]
    start = np.flatnonzero(np.diff(documents, prepend=-1))
    return documents[start], np.add.reduceat(scores, start)


def candidates(lists: list[tuple[np.ndarray, np.ndarray]], short: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """All documents whose summed score is at least ``floor``, with their scores."""
    few = [x for x in lists if len(x[0]) <= short]
    iterators = [x for x in lists if len(x[0]) > short] + ([summed(few)] if few else [])
    iterators.sort(key=lambda x: x[1].max())
    bound = np.cumsum([0] + [int(x[1].max()) for x in iterators])  # of all lists before one
    first = int(np.searchsorted(bound[1:], floor))  # lists before it can't reach the floor together
    if first == len(iterators):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    documents, scores = summed(iterators[first:])
    for k in range(first - 1, -1, -1):
        reach = scores + bound[k + 1] >= floor
        documents, scores = documents[reach], scores[reach]
        there, score = iterators[k]
        at = np.minimum(np.searchsorted(there, documents), len(there) - 1)
        scores = scores + np.where(there[at] == documents, score[at], 0)
    reach = scores >= max(floor, 1)
    return documents[reach], scores[reach]


def _slices(items: DataFrame) -> Iterator[list[tuple[object, np.ndarray, np.ndarray]]]:
    """(item id, distinct terms, repeats) of the items with terms, in lists of bounded size."""
    held, size = [], 0
    for name, text in items.distinct().toLocalIterator():
        terms, repeats = np.unique(words(text, LETTERS)[3], return_counts=True)
        if len(terms):
            held.append((name, terms, repeats))
            size += len(terms)
        if size >= QUERY_TERMS:
            yield held
            held, size = [], 0
    if held:
        yield held


def _statistics(docs: DataFrame, vocabulary) -> tuple[int, int, dict[int, int]]:
    """Documents with terms, all their terms, and for each query term the documents that hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = vocabulary.value
        held, documents, terms = np.zeros(len(wanted), np.int64), 0, 0
        for batch in small_batches(batches, BLOCK_BYTES):
            index = Index(batch.column(1).to_pylist(), wanted)
            held[index.terms] += np.diff(index.start)
            documents += int((index.lengths > 0).sum())
            terms += int(index.lengths.sum())
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array([-2, -1, *found.tolist()], pa.int64()), pa.array([documents, terms, *held[found].tolist()], pa.int64())], ["term", "n"])

    counts = dict(docs.mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).toLocalIterator())
    return counts.pop(-2, 0), counts.pop(-1, 0), counts


def ranked(docs: DataFrame, items: DataFrame, k: int = 20, doc_id: str = "doc_id", text: str = "text",
           item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): each item's ``k`` documents with the highest scores above 0.

    Terms are runs of ASCII letters and digits and of characters beyond ASCII;
    A-Z count as a-z. Equal scores rank by document id, null ids first. Items
    and documents without terms (null, empty, punctuation) give no rows, and so
    does an empty table. Rows that repeat an item's id and text count as one
    item; items that share only their id are ranked each for itself. Repeated
    documents are documents of their own. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    items = items.select(F.col(item_id).alias("item_id"), F.col(item_text).cast("string").alias("text"))
    schema = T.StructType([
        T.StructField("item", T.LongType()), items.schema["item_id"], T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("score", T.LongType())])
    out = spark.createDataFrame([], schema)
    for number, part in enumerate(_slices(items)):
        vocabulary = np.unique(np.concatenate([terms for _, terms, _ in part]))
        n_documents, n_terms, held = _statistics(docs, spark.sparkContext.broadcast(vocabulary))
        weight = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * held.get(t, 0) + 1))) for t in range(len(vocabulary))], np.int64)
        queries = []
        for name, terms, repeats in part:
            at = np.searchsorted(vocabulary, terms)
            queries.append((name, at, weight[at] * repeats))
        shared = spark.sparkContext.broadcast((vocabulary, queries))
        out = out.unionByName(docs.mapInArrow(_search(shared, number << 32, k, n_documents, n_terms, schema), schema))
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
    return out.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _search(shared, first: int, k: int, n_documents: int, n_terms: int, schema: T.StructType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, queries = shared.value
        best: list[list[tuple]] = [[] for _ in queries]  # (-score, whether it has an id, id)
        id_type = None
        for batch in small_batches(batches, BLOCK_BYTES):
            id_type = batch.column(0).type
            index = Index(batch.column(1).to_pylist(), vocabulary)
            index.weigh(n_documents, n_terms)
            for q, (_, terms, weights) in enumerate(queries):
                lists = index.lists(terms, weights)
                if not lists:
                    continue
                floor = -best[q][-1][0] if len(best[q]) == k else 1
                documents, scores = candidates(lists, int(batch.num_rows * SHORT), floor)
                if len(scores) > k:
                    reach = scores >= np.partition(scores, -k)[-k]
                    documents, scores = documents[reach], scores[reach]
                ids = batch.column(0).take(pa.array(documents)).to_pylist()
                best[q] = sorted([*best[q], *((-s, x is not None, x) for s, x in zip(scores.tolist(), ids))])[:k]
        rows = [(first + q, queries[q][0], x, -s) for q, found in enumerate(best) for s, _, x in found]
        if rows:
            item, name, document, score = zip(*rows)
            names = pa.array(name)
            yield pa.RecordBatch.from_arrays([pa.array(item, pa.int64()), names, pa.array(document, id_type), pa.array(score, pa.int64())], schema.names)

    return run
