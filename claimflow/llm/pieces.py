"""SentencePiece ids of texts from a merge-type prefix table, and texts from ids.

Byte-pair encoding merges neighbouring pieces, the best-scored first. Yet every
prefix of a text has exactly one piece that its encoding can end with, so no
merging is needed. An automaton finds all pieces that end at a character. The
one that stands behind the last piece of the prefix before it, without the two
merging differently, is the last piece of this prefix. Ids are then read from
the table backwards.

Whether two pieces can stand side by side follows from how each was merged:
while they grow, the pieces at their common border must never form a piece that
would have been merged earlier than the ones they grow into.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from claimflow.llm.storage import small_batches

SPACE = "▁"  # stands for a blank in pieces
CUT = "\ud800"  # half a character, which no text holds
KEPT_WORDS, KEPT_LENGTH = 300_000, 64  # words whose ids a task remembers
KEPT_PAIRS = 1_000_000


class Encoder:
    """Encodes texts with a SentencePiece model of the byte-pair type."""

    def __init__(self, model_file: str):
        self.library = model = SentencePieceProcessor(model_file=model_file)
        special = lambda k: model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k)
        self.ids = {model.id_to_piece(k): k for k in range(model.get_piece_size()) if not special(k)}
        self.order = {piece: -model.get_score(k) for piece, k in self.ids.items() if len(piece) > 1}  # smallest merges first
        self.inside = {piece[k:k + 2] for piece in self.order for k in range(len(piece) - 1)}
        # Pieces that share one score, as runs of blanks do, have no order among them: they are merged last, from the left.
        shared = Counter(self.order.values())
        self.last = {piece for piece, order in self.order.items() if shared[order] > 1}
        if self.last and min(self.order[piece] for piece in self.last) < max(order for piece, order in self.order.items() if piece not in self.last):
            raise ValueError("pieces with equal scores must have the lowest score of all")
        self.order = {piece: order for piece, order in self.order.items() if piece not in self.last}
        self.last_pairs = {piece[:2] for piece in self.last}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.end = model.eos_id()
        # Pieces at the left and right end of each piece while it grows, with the order of the merge that ends them.
        self.left: dict[str, list[tuple[str, float]]] = {}
        self.right: dict[str, list[tuple[str, float]]] = {}
        for piece in [piece for piece in self.ids if len(piece) == 1]:
            self.left[piece] = self.right[piece] = [(piece, math.inf)]
        for piece, order in sorted(self.order.items(), key=lambda x: x[1]):
            self._grow(piece, order)
        self.automaton = ahocorasick.Automaton()
        self.pieces = list(self.left)
        for k, piece in enumerate(self.pieces):
            self.automaton.add_word(piece, (k, len(piece)))
        self.automaton.make_automaton()
        # Nothing merges across the start of a run of blanks or across a line break, unless a piece holds one inside.
        self.divides = not any(re.search(f"[^{SPACE}]{SPACE}|\n", piece) for piece in self.ids if len(piece) > 1)
        self.pairs: dict[int, bool] = {}  # whether two pieces fit, by their numbers
        self.known: dict[str, bytes] = {}  # ids of words as 32-bit integers
        self.before: dict[str, bytes] = {}  # those known before the table was last full

    def _grow(self, piece: str, order: float) -> None:
        """Note how ``piece`` is merged; one that merging never makes stays out of the table."""
        for cut in range(1, len(piece)):
            a, b = piece[:cut], piece[cut:]
            if a in self.left and b in self.left and self._fits(a, b, order):
                until = lambda ends: [(x, min(limit, order)) for x, limit in ends]
                self.left[piece] = [(piece, math.inf), *until(self.left[a])]
                self.right[piece] = [(piece, math.inf), *until(self.right[b])]
                return

    def _fits(self, a: str, b: str, until: float = math.inf) -> bool:
        """Whether ``a`` and ``b`` stay side by side when merging up to ``until``. Of equal merges the left one comes first."""
        for x, x_ends in self.right[a]:
            for y, y_ends in self.left[b]:
                order = self.order.get(x + y)
                if order is not None and order < until and order < x_ends and order <= y_ends:
                    return False
        return True

    def _word(self, word: str) -> list[int]:
        last: list[tuple[int, int] | None] = [None] * (len(word) + 1)  # by last character; no piece stands before the first
        pairs, pieces = self.pairs, self.pieces
        for end, piece in self.automaton.iter(word):
            if last[end] is None:
                before = last[end - piece[1]]
                if before is not None:
                    pair = before[0] << 32 | piece[0]
                    fits = pairs.get(pair)
                    if fits is None:
                        if len(pairs) >= KEPT_PAIRS:
                            pairs.clear()
                        fits = pairs[pair] = self._fits(pieces[before[0]], pieces[piece[0]])
                    if not fits:
                        continue
                last[end] = piece
        found, at = [], len(word) - 1
        while at >= 0:
            piece = last[at]
            found.append(pieces[piece[0]] if piece else word[at])
            at -= piece[1] if piece else 1
        found.reverse()
        if any(pair in word for pair in self.last_pairs):
            found = self._merged_last(found)
        ids = []
        for piece in found:
            k = self.ids.get(piece)
            ids += [k] if k is not None else [self.bytes[b] for b in piece.encode()]  # a character without a piece
        return ids

    def _merged_last(self, pieces: list[str]) -> list[str]:
        out: list[str] = []
        for piece in pieces:
            out.append(piece)
            while len(out) > 1 and out[-2] + out[-1] in self.last:
                out[-2:] = [out[-2] + out[-1]]
        return out

    def _known(self, word: str) -> bytes | None:
        return self.known.get(word) or self.before.get(word)

    def _new(self, word: str) -> bytes:
        """Ids of a new word. Last characters that no piece joins to the one before, as most commas, are encoded apart."""
        end = len(word)
        while end > 1 and word[end - 2:end] not in self.inside:
            end -= 1
        ids = [self._known(word[:end]) or self._packed(word[:end]), *(self._known(x) or self._packed(x) for x in word[end:])]
        return b"".join(ids)

    def _packed(self, word: str) -> bytes:
        return np.array(self._word(word), np.int32).tobytes()

    def _words(self, text: str) -> list[str]:
        """Parts of a normalised text that merging never joins."""
        if not self.divides:
            return [text]
        text = text.replace(SPACE, CUT + SPACE).replace("\n", f"{CUT}\n{CUT}")
        while SPACE + CUT + SPACE in text:
            text = text.replace(SPACE + CUT + SPACE, SPACE + SPACE)
        return text.split(CUT)

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of the whole text, the end id last. Null reads as an empty text."""
        found = self._words(self.library.normalize(text)) if text else []
        new = {*found}.difference(self.known)
        if len(self.known) + len(new) > KEPT_WORDS:
            self.before, self.known, new = self.known, {}, {*found}
        for word in new:
            self.known[word] = self._known(word) or self._new(word)
        ids = b"".join(map(self.known.__getitem__, found))
        for word in new:
            if len(word) > KEPT_LENGTH:
                del self.known[word]
        return np.append(np.frombuffer(ids, np.int32), np.int32(self.end))


@lru_cache(1)
def encoder(model_file: str) -> Encoder:
    """One encoder per Python worker, which Spark uses for many tasks."""
    return Encoder(model_file)


def with_piece_ids(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """(doc, ids): each row of ``docs`` as a struct, with the ids of its whole text and the end id.

    Null and empty texts have the end id alone. Repeated rows and any other
    columns stay as they are; an empty table gives an empty one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(model_file).encode
        for batch in small_batches(batches):
            found = [encode(x) for x in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, np.concatenate(found))], ["doc", "ids"])

    rows = docs.select(F.struct("*").alias("doc"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, rows.select("doc", F.array(F.lit(0)).alias("ids")).schema)


def with_piece_text(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` (doc, ids) with ``decoded``, the text that the ids stand for. Null ids give an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = encoder(model_file).library.decode
        for batch in small_batches(batches):
            lists = batch.column(1)
            ids, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            there = lists.is_valid().to_pylist()
            texts = pa.array([decode(ids[a:b].tolist()) if ok and a < b else "" for a, b, ok in zip(ends[:-1], ends[1:], there)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], ["doc", "ids", "decoded"])

    rows = encoded.select("doc", "ids")
    return rows.mapInArrow(run, rows.withColumn("decoded", F.lit("")).schema)
