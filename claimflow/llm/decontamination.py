"""Passages of benchmark items in documents, found with a generalised suffix automaton.

The automaton holds every run of words of every item. A document streams
through it word by word while the length of the longest run that ends at the
current word is kept. A *window* is ``window`` consecutive words of an item, or
the whole item where it is shorter; each word inside an occurrence of a window
is hit. Words consist of ASCII letters and digits and of characters beyond
ASCII; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.llm.storage import small_batches, stored
from claimflow.llm.words import LETTERS, words

#: Item words that one automaton holds; more items are matched in further passes.
AUTOMATON_WORDS = 100_000


class Automaton:
    """All runs of words of the items, as (item id or null, word hashes)."""

    def __init__(self, items: list[tuple[str | None, np.ndarray]], window: int):
        self.window = window
        items = [x for x in items if len(x[1])]
        self.vocabulary = np.unique(np.concatenate([x[1] for x in items])) if items else np.empty(0, np.uint64)
        self.shortest = min((min(window, len(x[1])) for x in items), default=window)
        texts = [np.searchsorted(self.vocabulary, x[1]) for x in items]
        pairs = [x[:-1] * len(self.vocabulary) + x[1:] for x in texts]
        self.pairs = np.unique(np.concatenate(pairs)) if items else np.empty(0, np.int64)
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends = []
        for text in texts:
            at = 0
            for word in text.tolist():
                at = self._extend(at, word)
            ends.append(at)
        self.full: dict[int, set] = {}  # by state: items with the window that ends there
        self.short: dict[int, list] = {}  # by state: shorter items that end there
        for (name, _), text, end in zip(items, texts, ends):
            if len(text) < window:
                self.short.setdefault(self._holding(end, len(text)), []).append((len(text), name))
                continue
            at = 0
            for k, word in enumerate(text.tolist()):
                at = self.next[at][word]
                if k + 1 >= window:
                    self.full.setdefault(self._holding(at, window), set()).add(name)

    def _add(self, length: int, link: int, follow: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(follow)
        return len(self.link) - 1

    def _split(self, before: int, word: int, state: int) -> int:
        """A state for the runs of ``state`` that end right after those of ``before``."""
        copy = self._add(self.length[before] + 1, self.link[state], dict(self.next[state]))
        self.link[state] = copy
        while before >= 0 and self.next[before].get(word) == state:
            self.next[before][word] = copy
            before = self.link[before]
        return copy

    def _extend(self, last: int, word: int) -> int:
        have = self.next[last].get(word)
        if have is not None:
            return have if self.length[have] == self.length[last] + 1 else self._split(last, word, have)
        new = self._add(self.length[last] + 1, 0, {})
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            have = self.next[at][word]
            self.link[new] = have if self.length[have] == self.length[at] + 1 else self._split(at, word, have)
        return new

    def _holding(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a run that ends in ``state``."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _stretches(self, hashes: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
        """Word numbers, and the stretches whose neighbouring words all stand together in some item."""
        if not len(self.vocabulary) or not len(hashes):
            return hashes, []
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == hashes
        joined = np.zeros(len(at) + 1, bool)
        if len(self.pairs) and len(at) > 1:
            pair = at[:-1] * len(self.vocabulary) + at[1:]
            joined[1:-1] = known[:-1] & known[1:] & (self.pairs[np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)] == pair)
        start, end = np.flatnonzero(~joined[:-1]), np.flatnonzero(~joined[1:]) + 1
        keep = (end - start >= self.shortest) & known[start]
        return at, list(zip(start[keep].tolist(), end[keep].tolist()))

    def hits(self, hashes: np.ndarray) -> tuple[list[list[int]], set]:
        """Ranges [first word, end) that are hit, in order and apart, and the items behind them."""
        at, stretches = self._stretches(hashes)
        ranges: list[list[int]] = []
        found: set = set()

        def hit(first: int, end: int) -> None:
            while ranges and ranges[-1][1] >= first:
                first = min(first, ranges.pop()[0])
            ranges.append([first, end])

        for start, end in stretches:
            state, length = 0, 0
            for k, word in enumerate(at[start:end].tolist(), start):
                while state and word not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                if word in self.next[state]:
                    state, length = self.next[state][word], length + 1
                if length >= self.window:
                    found |= self.full.get(self._holding(state, self.window), set())
                    hit(k + 1 - self.window, k + 1)
                up = state if self.short else 0
                while up:
                    for size, name in self.short.get(up, ()):
                        if size <= length:
                            found.add(name)
                            hit(k + 1 - size, k + 1)
                    up = self.link[up]
        return ranges, found


def _slices(items: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[str | None, np.ndarray]]]:
    held, size = [], 0
    for name, content in items.select(F.col(item_id).cast("string"), F.col(text).cast("string")).toLocalIterator():
        held.append((name, words(content, LETTERS)[3]))
        size += len(held[-1][1])
        if size >= AUTOMATON_WORDS:
            yield held
            held, size = [], 0
    if held:
        yield held


def overlaps(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(doc, n_words, hits, items): each row of ``docs`` as a struct, with what it shares with the items.

    ``hits`` are the hit word ranges (``first``, ``end``), apart and in order;
    ``items`` the distinct non-null ids of the items whose windows occur,
    sorted as text. Null texts have no words; items without words match
    nothing; items without an id hit words but are not named.
    """
    spark = docs.sparkSession
    result = docs.select(F.struct("*").alias("doc"), F.col(text).cast("string").alias("text"), F.lit(0).cast("long").alias("n_words"),
                         F.expr("cast(array() as array<struct<first: int, end: int>>)").alias("hits"), F.expr("cast(array() as array<string>)").alias("items"))
    schema = T.StructType(result.schema.fields)
    for number, part in enumerate(_slices(items, item_id, item_text)):
        shared = spark.sparkContext.broadcast(part)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            automaton = Automaton(shared.value, window)
            for batch in small_batches(batches):
                counts, hits, names = [], [], []
                for content, before, named in zip(*(batch.column(k).to_pylist() for k in (1, 3, 4))):
                    hashes = words(content, LETTERS)[3]
                    ranges, found = automaton.hits(hashes)
                    counts.append(len(hashes))
                    hits.append(_joined([[x["first"], x["end"]] for x in before], ranges))
                    names.append(sorted({*named, *(found - {None})}))
                made = [pa.array(x, batch.schema.field(k).type) for k, x in ((2, counts), (3, [[{"first": a, "end": b} for a, b in x] for x in hits]), (4, names))]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *made], schema=batch.schema)

        if number:
            result = stored(result, "overlaps")  # one automaton at a time in a task's memory
        result = result.mapInArrow(run, schema)
    return result.drop("text")


def _joined(a: list[list[int]], b: list[list[int]]) -> list[list[int]]:
    if not a or not b:
        return a or b
    out: list[list[int]] = []
    for first, end in sorted(a + b):
        if out and out[-1][1] >= first:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([first, end])
    return out


def n_hit() -> F.Column:
    """Hit words of a row of ``overlaps``."""
    return F.aggregate("hits", F.lit(0).cast("long"), lambda total, x: total + (x["end"] - x["first"]))


def without_overlaps(docs: DataFrame, items: DataFrame, window: int = 10, most_share: float = 0.0, text: str = "text") -> DataFrame:
    """``docs`` without the passages they share with the items.

    A document of whose words more than ``most_share`` are hit goes as a
    whole; from any other the hit words are cut, each passage leaving one
    blank. Documents without a hit stay as they are.
    """
    found = overlaps(docs, items, window, text)
    left = found.where((F.size("hits") == 0) | (n_hit() <= most_share * F.col("n_words")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            names = batch.column(0).type.names
            columns = batch.column(0).flatten()
            texts = []
            for content, hits in zip(columns[names.index(text)].to_pylist(), batch.column(1).to_pylist()):
                if hits:
                    raw, start, end, _ = words(content, LETTERS)
                    at, kept = 0, []
                    for x in hits:
                        kept.append(raw[at : start[x["first"]]])
                        at = end[x["end"] - 1]
                    content = b" ".join([*kept, raw[at:]]).decode("utf-8", "surrogatepass")
                texts.append(content)
            columns[names.index(text)] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    if most_share <= 0:
        return left.select("doc.*")
    # Stored, since a task that finds and cuts at once needs two Python processes.
    return stored(left.select("doc", "hits"), "overlaps").mapInArrow(cut, docs.schema)
