"""Log probability of whole texts under a causal self-attention model in numpy.

A text is a row of symbols: each of the up to ``COMMON`` most frequent words of the
training texts is one symbol, and so is any word that repeats the one before it;
other words are their subwords (the first ``MERGES`` merges of a public BPE
vocabulary) and a mark for their end; one end symbol closes the text. The model predicts the class of the next symbol from
the classes before it: common subwords are a class each, words share classes by
frequency, and within a class symbols have the shares they have in the training
texts. Long texts are scored in overlapping windows, each symbol once.

Word counts are taken over all training texts and stay distributed: a bounded
table of the most common words goes to every task, and all other words meet
their counts in a join.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from claimflow.llm.storage import small_batches, stored
from claimflow.llm.token_files import WordTokens
from claimflow.llm.words import NOT_SPACE, words

COMMON = 500_000  # most words whose counts every task holds
MERGES = 250
CLASSES, WORD_CLASSES, WIDTH = 256, 40, 24
WINDOW, CONTEXT = 32, 8  # symbols of a window, and how many of them only give context


REPEATED = np.uint64(0x5265706561746564)  # in place of the hash of a word that repeats the one before it


class Symbols(WordTokens):
    """Symbols of texts: ``frequent`` words (by hash) one each, all others by subwords."""

    kinds = NOT_SPACE

    def __init__(self, path: str, frequent: np.ndarray):
        self.frequent = frequent
        self.read_words: list[np.ndarray] = []  # the word hashes of the texts encoded last
        super().__init__(path)

    def load(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            full = json.load(file)
        model = full["model"]
        model["merges"] = model["merges"][:MERGES]
        merged = {"".join(x) if isinstance(x, list) else x.replace(" ", "") for x in model["merges"]}
        kept = [x for x in model["vocab"] if len(x.removesuffix("</w>")) == 1 or x in merged]
        model["vocab"] = {x: k for k, x in enumerate(kept)}
        full["added_tokens"] = []
        self.word_end, self.text_end, self.repeat, self.first_word = range(len(kept), len(kept) + 4)
        return Tokenizer.from_str(json.dumps(full))

    def read(self, text: str | None) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
        *where, hashes = super().read(text)
        self.read_words.append(hashes.copy())
        again = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
        hashes[again] = REPEATED
        return (*where, hashes)

    def ids_of(self, texts: list[str]) -> list[list[int]]:
        return [[*x, self.word_end] for x in super().ids_of(texts)]

    def clear(self) -> None:
        super().clear()
        single = np.concatenate(([REPEATED], self.frequent))
        order = np.argsort(single)
        n = len(order)
        self.known, self.first, self.count = single[order], order.astype(np.int64), np.ones(n, np.int64)
        self.ids = np.empty(max(1 << 16, 2 * n), np.uint32)
        self.ids[:n] = self.repeat + np.arange(n)
        self.used = n


class Attention:
    """One causal self-attention layer over classes, with numpy gradients."""

    def __init__(self, seed: int = 3):
        make = np.random.default_rng(seed).normal
        d = WIDTH
        self.w = {k: make(0, s, size).astype(np.float32) for k, s, size in (
            ("embed", 0.5, (CLASSES, d)), ("place", 0.1, (WINDOW, d)), ("q", d**-0.5, (d, d)), ("k", d**-0.5, (d, d)), ("v", d**-0.5, (d, d)),
            ("o", 0.1, (d, d)), ("out", 0.1, (d, CLASSES)), ("bias", 0.0, CLASSES))}
        self.steps, self.moments = 0, {}
        self.future = np.triu(np.full((WINDOW, WINDOW), -1e9, np.float32), 1)

    def attend(self, seen: np.ndarray) -> tuple[np.ndarray, ...]:
        """For windows of classes (n, WINDOW): what is known at each place, and the parts it is made of."""
        w = self.w
        x = w["embed"][seen] + w["place"]
        q, k, v = x @ w["q"], x @ w["k"], x @ w["v"]
        a = q @ k.transpose(0, 2, 1) * np.float32(WIDTH**-0.5) + self.future
        a -= a.max(-1, keepdims=True)
        np.exp(a, out=a)
        a /= a.sum(-1, keepdims=True)
        h = a @ v
        return x + h @ w["o"], x, q, k, v, a, h

    def log_chance(self, known: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Natural log of the probability of each target class."""
        z = known @ self.w["out"]
        z += self.w["bias"]
        z -= z.max(-1, keepdims=True)
        hit = z[np.arange(len(z)), target]
        np.exp(z, out=z)
        return hit - np.log(z.sum(-1))

    def gradient(self, seen: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        w, scale = self.w, np.float32(WIDTH**-0.5)
        y, x, q, k, v, a, h = self.attend(seen)
        flat = lambda m: m.reshape(-1, m.shape[-1])
        p = flat(y) @ w["out"]
        p += w["bias"]
        p -= p.max(-1, keepdims=True)
        np.exp(p, out=p)
        p /= p.sum(-1, keepdims=True)
        p[np.arange(len(p)), target.reshape(-1)] -= 1
        p /= len(p)
        g = {"out": flat(y).T @ p, "bias": p.sum(0)}
        dy = (p @ w["out"].T).reshape(y.shape)
        g["o"] = flat(h).T @ flat(dy)
        dh = dy @ w["o"].T
        da, dv = dh @ v.transpose(0, 2, 1), a.transpose(0, 2, 1) @ dh
        ds = a * (da - (da * a).sum(-1, keepdims=True)) * scale
        dq, dk = ds @ k, ds.transpose(0, 2, 1) @ q
        dx = dy + dq @ w["q"].T + dk @ w["k"].T + dv @ w["v"].T
        g["q"], g["k"], g["v"] = (flat(x).T @ flat(m) for m in (dq, dk, dv))
        g["place"] = dx.sum(0)
        g["embed"] = np.zeros_like(w["embed"])
        np.add.at(g["embed"], seen.reshape(-1), flat(dx))
        return g

    def step(self, seen: np.ndarray, target: np.ndarray, rate: float) -> None:
        """One step of Adam."""
        self.steps += 1
        for k, g in self.gradient(seen, target).items():
            m, v = self.moments.setdefault(k, (np.zeros_like(g), np.zeros_like(g)))
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            self.w[k] -= rate * (m / (1 - 0.9**self.steps)) / (np.sqrt(v / (1 - 0.99**self.steps)) + 1e-7)

    def fit(self, stream: np.ndarray, steps: int = 700, batch: int = 96, rate: float = 6e-3, seed: int = 4) -> Attention:
        """Learn from random windows of a row of classes."""
        if len(stream) <= WINDOW + 1:
            return self
        rng = np.random.default_rng(seed)
        for step in range(1, steps + 1):
            at = rng.integers(0, len(stream) - WINDOW - 1, batch)[:, None] + np.arange(WINDOW)
            self.step(stream[at], stream[at + 1], rate * min(1.0, 2 * (1 - step / (steps + 1))))
        return self

    def learn(self, streams: Iterator[np.ndarray], end: int, batch: int = 96, rate: float = 1e-3) -> int:
        """Learn to predict every class in ``streams`` once; returns how many there were. ``end`` stands before the first."""
        left, n, size = np.array([end]), 0, batch * WINDOW
        pace = lambda: rate / (1 + self.steps / 200) ** 0.5
        for stream in streams:
            n += len(stream)
            left = np.concatenate((left, stream))
            full = (len(left) - 1) // size
            at = np.random.default_rng(n).permutation(full * batch).reshape(full, batch, 1) * WINDOW + np.arange(WINDOW)
            for some in at:
                self.step(left[some], left[some + 1], pace())
            left = left[full * size :]
        if len(left) > 1:
            windows = -(-(len(left) - 1) // WINDOW)
            left = np.concatenate((np.full(windows * WINDOW + 1 - len(left), end), left))
            at = np.arange(windows * WINDOW).reshape(windows, WINDOW)
            self.step(left[at], left[at + 1], pace() * windows / batch)
        return n

    def score(self, symbols: np.ndarray, sizes: np.ndarray, of_class: np.ndarray, share: np.ndarray, end: int) -> np.ndarray:
        """log10 probability of each text, given as its number of ``symbols`` (the end symbol included)."""
        classes = of_class[symbols]
        first = np.cumsum(sizes) - sizes
        step = WINDOW - CONTEXT
        windows = 1 + np.maximum(0, -(-(sizes - WINDOW) // step))
        text = np.repeat(np.arange(len(sizes)), windows)
        start = (np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)) * step
        place = start[:, None] + np.arange(WINDOW)
        scored = (place < sizes[text][:, None]) & ((start == 0)[:, None] | (np.arange(WINDOW) >= CONTEXT))
        at = np.minimum(first[text][:, None] + place, len(classes) - 1)
        seen = np.where(place == 0, of_class[end], classes[at - 1])
        total = np.zeros(len(sizes))
        for a in range(0, len(text), 256):
            here = scored[a : a + 256]
            found = self.log_chance(self.attend(seen[a : a + 256])[0][here], classes[at[a : a + 256][here]])
            total += np.bincount(np.broadcast_to(text[a : a + 256, None], here.shape)[here], found, len(sizes))
        inner = np.concatenate(([0.0], np.cumsum(share[symbols])))
        return (total + inner[first + sizes] - inner[first]) / np.log(10)


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n): how often each word, given by its hash, occurs in the column ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1 << 23):
            word, n = np.unique(np.concatenate([words(x)[3] for x in batch.column(0).to_pylist()]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    return texts.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def most_common(counts: DataFrame) -> DataFrame:
    """The words that occur at least n times, for the lowest n that at most ``COMMON`` words reach."""
    reached = F.sum("words").over(Window.orderBy(F.desc("n")))  # a row per number of occurrences
    levels = counts.groupBy("n").agg(F.count("*").alias("words")).withColumn("reached", reached)
    least = levels.where(F.col("reached") <= COMMON).agg(F.min("n")).first()[0]
    return counts.where(F.lit(False) if least is None else F.col("n") >= least)


def stretches(texts: DataFrame, n_texts: int, sample: int, most_chars: int = 2000) -> list[str]:
    """Up to ``most_chars`` characters from anywhere in each of ``sample`` texts, of which there are ``n_texts``.

    A hash of the row picks texts and places. Only hashes so low that about
    twice as many rows as needed have one are sorted, so what reaches the
    driver doesn't grow with the number of partitions.
    """
    by = F.xxhash64("doc", "text")
    highest = min(2**63 - 1, (2 * sample + 100) * 2**64 // max(1, n_texts) - 2**63)
    start = F.pmod(F.xxhash64("text", "doc"), F.greatest(F.length("text") - most_chars + 1, F.lit(1))).cast("int") + 1
    low = texts.where(by <= F.lit(highest)).select(by.alias("by"), F.substring("text", start, F.lit(most_chars)).alias("part"))
    return [row["part"] for row in low.orderBy("by", "part").limit(sample).collect()]


def encoded(texts: DataFrame, tokenizer: str, frequent: np.ndarray) -> DataFrame:
    """The texts' symbols in rows of a few hundred KB, and in a row for each task how often it saw each symbol below ``first_word``."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = Symbols(tokenizer, shared.value)
        row = lambda stream, seen: pa.RecordBatch.from_arrays([pa.array([stream], pa.binary()), pa.array([seen], pa.list_(pa.int64()))], ["symbols", "seen"])
        seen = np.zeros(symbols.first_word, np.int64)
        for batch in small_batches(batches, 1 << 19):
            symbols.read_words = []
            ids, sizes = symbols.encode(batch.column(0).to_pylist())
            stream = np.insert(ids, np.cumsum(sizes), symbols.text_end).astype(np.uint32)
            seen += np.bincount(stream[stream < len(seen)], minlength=len(seen))
            yield row(stream.tobytes(), None)
        yield row(None, seen)

    return stored(texts.select("text").mapInArrow(run, "symbols binary, seen array<long>"), "training-symbols")


def learned(streams: DataFrame, model: Attention, of_class: np.ndarray, end: int) -> dict[str, np.ndarray]:
    """The weights after every training text: each task goes on from ``model`` over its share, and the mean of all tasks counts."""
    shared = streams.sparkSession.sparkContext.broadcast((model.w, of_class.astype(np.uint8)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, classes = shared.value
        model = Attention()
        model.w = {k: v.copy() for k, v in weights.items()}
        n = model.learn((classes[np.frombuffer(x.as_py(), np.uint32)].astype(np.int64) for batch in batches for x in batch.column(0)), int(classes[end]))
        if n:
            flat = np.concatenate([x.reshape(-1) for x in model.w.values()])
            yield pa.RecordBatch.from_arrays([pa.array([flat], pa.list_(pa.float32())), pa.array([n])], ["weights", "n"])

    found = streams.where("symbols is not null").select("symbols").mapInArrow(run, "weights array<float>, n long")
    mean = F.sum(F.col("weight") * F.col("n")) / F.sum("n")
    rows = found.select("n", F.posexplode("weights").alias("at", "weight")).groupBy("at").agg(mean.alias("weight")).toPandas()
    if rows.empty:
        return model.w
    flat = rows.sort_values("at")["weight"].to_numpy(np.float32)
    parts = np.split(flat, np.cumsum([x.size for x in model.w.values()])[:-1])
    return {k: x.reshape(v.shape) for (k, v), x in zip(model.w.items(), parts)}


def text_scores(docs: DataFrame, held_out: Column, tokenizer: str, text: str = "text", carry: list[str] | None = None, sample: int = 3000) -> DataFrame:
    """(doc, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    ``doc`` holds the columns ``carry`` (all by default). Tokens are words and
    one end; rows where ``held_out`` is false or null are the training texts.
    ``base_score`` is the log10 probability under add-one word counts, ``score``
    that under the attention model. It learns from every training text, starting
    from weights fitted on a stretch each of ``sample`` of them. Null texts are empty: they
    hold the end alone. Without any training text all counts are 0.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct(*(carry or docs.columns)).alias("doc"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    training = rows.where("not held_out")
    counts = stored(word_counts(training), "word-counts")
    total = counts.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
    n_texts = training.select("held_out").count()
    tokens, distinct = (total["n"] or 0) + n_texts, total["v"] + (n_texts > 0)
    common = most_common(counts).toPandas().sort_values(["n", "word"], ascending=[False, True])
    word, often = common["word"].to_numpy(np.int64).view(np.uint64), common["n"].to_numpy(np.int64)

    # The model: symbols of the training texts, their classes, and the weights. Every other word
    # that was seen once is read by its subwords, as if it were unseen, so that these are learned too.
    once = often == 1
    as_unseen = once & (word & np.uint64(1) == 0)
    symbols = Symbols(tokenizer, word[~as_unseen])
    streams = encoded(training, tokenizer, word[~as_unseen])
    seen = streams.select(F.posexplode("seen").alias("symbol", "n")).groupBy("symbol").agg(F.sum("n").alias("n")).toPandas()
    chosen = stretches(training, n_texts, sample)
    ids, sizes = symbols.encode(chosen) if chosen else (np.empty(0, np.uint32), np.empty(0, np.int64))
    ends = np.cumsum(sizes)
    stream = np.insert(ids, ends, symbols.text_end)
    n_pieces = symbols.first_word
    pieces = np.bincount(seen["symbol"].to_numpy(np.int64), seen["n"].to_numpy(float), n_pieces) + 0.1
    weight = np.concatenate((pieces, np.where(once, 0.5, often)))
    of_class = np.full(len(weight), CLASSES - 1)
    own = np.argsort(-pieces, kind="stable")[: CLASSES - WORD_CLASSES - 1]
    of_class[own] = np.arange(len(own))
    mass = np.cumsum(weight[n_pieces:])
    of_class[n_pieces:] = CLASSES - 1 - WORD_CLASSES + (mass / max(1, mass[-1] if len(mass) else 1) * (WORD_CLASSES - 1)).astype(np.int64)
    of_all = np.bincount(of_class, weight, CLASSES)
    share = np.log(weight / of_all[of_class])
    place = np.concatenate((np.arange(n_pieces), n_pieces + np.flatnonzero(~as_unseen)))  # of the sample's symbols among all
    model = Attention()
    model.w["bias"] = np.log((of_all + 0.5) / of_all.sum()).astype(np.float32)
    model.w = learned(streams, model.fit(of_class[place[stream]]), of_class[place], symbols.text_end)
    shared = spark.sparkContext.broadcast((word, often, of_class, share, model.w))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, often, of_class, share, weights = shared.value
        symbols, model, done = Symbols(tokenizer, word), Attention(), TaskContext.get().partitionId() << 40
        model.w = weights
        order = np.argsort(word)
        word, often = word[order], often[order]
        gain = np.log10(often + 1)
        for batch in small_batches(batches, 1 << 19):
            texts = batch.column(2).to_pylist()
            symbols.read_words = found = []
            ids, sizes = symbols.encode(texts)
            scores = model.score(np.insert(ids, np.cumsum(sizes), symbols.text_end), sizes + 1, of_class, share, symbols.text_end)
            flat = np.concatenate(found)
            of_text = np.repeat(np.arange(len(found)), [len(x) for x in found])
            at = np.minimum(np.searchsorted(word, flat), max(0, len(word) - 1))
            known = word[at] == flat if len(word) else np.zeros(len(flat), bool)
            n = len(texts)
            rare = np.split(flat[~known].view(np.int64), np.cumsum(np.bincount(of_text[~known], minlength=n))[:-1])
            made = [np.arange(done, done + n), np.bincount(of_text, minlength=n) + 1, np.bincount(of_text[known], minlength=n),
                    np.bincount(of_text[known], gain[at[known]] if len(word) else None, n).astype(float), scores]
            done += n
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, made), pa.array(rare, pa.list_(pa.int64()))], names)

    names = ["doc", "held_out", "row", "n_tokens", "known", "gain", "score", "rare"]
    kinds = [rows.schema["doc"].dataType, T.BooleanType(), T.LongType(), T.LongType(), T.LongType(), T.DoubleType(), T.DoubleType(), T.ArrayType(T.LongType())]
    scored = stored(rows.mapInArrow(run, T.StructType([T.StructField(a, b) for a, b in zip(names, kinds)])), "text-scores")
    if distinct > len(word) + 1:
        others = scored.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_gain"))
        scored = scored.join(others, "row", "left")
    else:
        scored = scored.withColumns({"more_known": F.lit(0), "more_gain": F.lit(0.0)})
    ending = F.lit(float(np.log10(n_texts + 1)))
    base = F.col("gain") + F.coalesce("more_gain", F.lit(0.0)) + ending - F.col("n_tokens") * F.lit(float(np.log10(tokens + distinct + 1)))
    n_known = F.col("known") + F.coalesce("more_known", F.lit(0)) + F.lit(int(n_texts > 0))
    return scored.select("doc", "held_out", "n_tokens", n_known.cast("long").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score")
