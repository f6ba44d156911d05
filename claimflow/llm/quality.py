"""Quality score of whole texts by a small byte-level convolutional network in numpy.

Learned filters slide over the bytes of a text. Their highest outputs within
each chunk of two ``SEGMENT``-byte stretches (neighbouring chunks overlap by
half) describe the chunk; one hidden layer rates every chunk, and the mean over
all chunks gives one probability. Work and memory per text follow its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.llm.storage import small_batches
from claimflow.operators.joins import bounded_broadcast

SEGMENT, WIDTH, STRIDE = 128, 8, 2
CODE, FILTERS, HIDDEN = 8, 32, 16  # numbers per byte value, filters, hidden units
POSITIONS = SEGMENT // STRIDE


class Layout:
    """Texts laid end to end, each starting a new segment and followed by zero bytes."""

    def __init__(self, texts: list[bytes]):
        sizes = np.array([len(x) for x in texts], np.int64)
        room = (sizes + WIDTH + SEGMENT - 1) // SEGMENT
        first = np.cumsum(room) - room
        self.bytes = np.zeros(int(room.sum()) * SEGMENT + WIDTH, np.uint8)
        for start, text in zip((first * SEGMENT).tolist(), texts):
            self.bytes[start : start + len(text)] = np.frombuffer(text, np.uint8)
        self.doc = np.repeat(np.arange(len(texts)), room)  # by segment
        left = np.repeat(sizes, room) - (np.arange(len(self.doc)) - first[self.doc]) * SEGMENT
        self.used = left > 0
        self.inside = np.arange(POSITIONS)[None] * STRIDE < left[:, None]
        self.chunks = np.bincount(self.doc[self.used], minlength=len(texts)).astype(np.float32)
        self.follows = np.append(left[:-1] > SEGMENT, False)  # the next segment belongs to the same text


class Network:
    def __init__(self, seed: int = 7):
        make = np.random.default_rng(seed).normal
        self.w = {
            "code": make(0, 0.5, (256, CODE)), "filters": make(0, (2 / (WIDTH * CODE)) ** 0.5, (WIDTH * CODE, FILTERS)), "fbias": np.zeros(FILTERS),
            "hidden": make(0, (2 / FILTERS) ** 0.5, (FILTERS, HIDDEN)), "hbias": np.zeros(HIDDEN), "out": make(0, 0.3, HIDDEN), "obias": np.zeros(1),
        }
        self.w = {k: v.astype(np.float32) for k, v in self.w.items()}

    def forward(self, at: Layout) -> dict[str, np.ndarray]:
        w = self.w
        coded = w["code"][at.bytes]
        n = len(at.doc) * POSITIONS
        windows = np.lib.stride_tricks.as_strided(coded, (n, WIDTH * CODE), (STRIDE * CODE * 4, 4))
        signal = (np.ascontiguousarray(windows) @ w["filters"]).reshape(-1, POSITIONS, FILTERS)
        signal[~at.inside] = -1e9
        top = signal.max(1) + w["fbias"]
        following = np.where(at.follows[:, None], np.roll(top, -1, 0), -1e9)
        chunk = np.maximum(np.maximum(top, following), 0)
        hidden = np.maximum(chunk @ w["hidden"] + w["hbias"], 0) * at.used[:, None]
        mean = np.zeros((len(at.chunks), HIDDEN), np.float32)
        np.add.at(mean, at.doc, hidden)
        mean /= np.maximum(at.chunks, 1)[:, None]
        return {"signal": signal, "top": top, "following": following, "chunk": chunk, "hidden": hidden, "mean": mean, "logit": mean @ w["out"] + w["obias"]}

    def gradient(self, at: Layout, label: np.ndarray) -> dict[str, np.ndarray]:
        w, x = self.w, self.forward(at)
        error = ((1 / (1 + np.exp(-x["logit"]))) - label).astype(np.float32) / len(label)
        g = {"out": x["mean"].T @ error, "obias": error.sum(keepdims=True)}
        back = (error[:, None] * w["out"] / np.maximum(at.chunks, 1)[:, None])[at.doc] * (x["hidden"] > 0)
        g["hidden"], g["hbias"] = x["chunk"].T @ back, back.sum(0)
        chunk = back @ w["hidden"].T * (x["chunk"] > 0)
        own = x["top"] >= x["following"]
        top = chunk * own
        top[1:] += (chunk * ~own)[:-1]
        g["fbias"] = top.sum(0)
        segment, unit = np.nonzero(top)
        amount = top[segment, unit]
        place = (segment * POSITIONS + x["signal"].argmax(1)[segment, unit]) * STRIDE
        found = at.bytes[place[:, None] + np.arange(WIDTH)]
        parts = w["code"][found].reshape(-1, WIDTH * CODE) * amount[:, None]
        filters = np.zeros((FILTERS, WIDTH * CODE), np.float32)
        np.add.at(filters, unit, parts)
        g["filters"] = filters.T
        g["code"] = np.zeros_like(w["code"])
        np.add.at(g["code"], found.reshape(-1), (w["filters"].T[unit] * amount[:, None]).reshape(-1, CODE))
        return g

    def fit(self, texts: list[bytes], labels: np.ndarray, steps: int = 800, batch: int = 32, rate: float = 4e-3, seed: int = 1) -> Network:
        """Adam on the log loss, in an order that depends on ``seed`` alone."""
        epochs = min(60, -(-steps * batch // len(texts)))
        rng, step, done = np.random.default_rng(seed), 0, {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.w.items()}
        total = epochs * -(-len(texts) // batch)
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for start in range(0, len(order), batch):
                here = order[start : start + batch]
                step += 1
                pace = rate * min(1, 1.5 * (1 - step / (total + 1)))
                for k, g in self.gradient(Layout([texts[i] for i in here]), labels[here]).items():
                    m, v = done[k]
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    self.w[k] -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
        return self

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-self.forward(Layout(texts))["logit"].astype(np.float64)))


def trained(docs: DataFrame, labels: DataFrame, most_rows: int = 4000, most_chars: int = 2048, doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> Network:
    """A network fitted on at most ``most_rows`` labelled rows, picked by a hash of their id.

    Of each text a stretch of up to ``most_chars`` characters from a place set
    by the same hash is learned, which bounds what reaches the driver; scoring
    reads whole texts. Labels and texts that are null don't count. Without any
    labelled text, the network is as it starts and its scores mean nothing.
    """
    by = F.xxhash64(F.col("key"), F.lit(17))
    chosen = labels.select(F.col(doc_id).alias("key"), F.col(label).cast("float").alias("label")).where("key is not null and label is not null")
    chosen = chosen.orderBy(by, "label").limit(most_rows)
    start = F.pmod(by, F.greatest(F.length("content") - most_chars + 1, F.lit(1))).cast("int") + 1
    rows = docs.select(F.col(doc_id).alias("key"), F.col(text).cast("string").alias("content")).join(bounded_broadcast(chosen, most_rows), "key")
    rows = rows.select("key", "label", F.substring("content", start, F.lit(most_chars)).alias("part")).where("part is not null").limit(most_rows).toPandas()
    rows = rows.sort_values(["key", "part"], kind="stable")
    network = Network()
    return network.fit([x.encode("utf-8", "surrogatepass") for x in rows["part"]], rows["label"].to_numpy(np.float32)) if len(rows) else network


def scored(docs: DataFrame, network: Network, text: str = "text") -> DataFrame:
    """(doc, score): each row of ``docs`` as a struct with its probability of good quality.

    Null reads as an empty text; texts without a byte all get the same score.
    """
    shared, place = docs.sparkSession.sparkContext.broadcast(network.w), docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Network()
        model.w = shared.value
        for batch in small_batches(batches, 1 << 17):
            texts = [(x or "").encode("utf-8", "surrogatepass") for x in batch.column(0).field(place).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(texts))], ["doc", "score"])

    rows = docs.select(F.struct("*").alias("doc"))
    return rows.mapInArrow(run, T.StructType([rows.schema["doc"], T.StructField("score", T.DoubleType())]))
