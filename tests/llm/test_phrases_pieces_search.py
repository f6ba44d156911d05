"""Phrase mining, piece encoding and ranked search against plain Python, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from claimflow.llm import queries, ranked_search
from claimflow.llm.collocations import FILTER_BITS, _suffixes, collocations
from claimflow.llm.pieces import with_piece_ids, with_piece_text
from claimflow.llm.ranked_search import ranked

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, lang string, rank int, ids string, score long, n int"


def _fold(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def _texts(rng: random.Random) -> list[str | None]:
    usual = ["the", "of", "New", "york", "É", "in", "a", "b2", "don't", "a"]
    words = lambda n: "".join(rng.choice(usual) + rng.choice([" ", " ", " ", " ", "\t", ", ", ".\n", "  "]) for _ in range(n))
    line = "once upon a time there was a King"
    return [None, "", " \n.", "New York", *(words(rng.randint(1, 60)) for _ in range(60)), *[line] * 7, words(3000), line + " again"]


@pytest.fixture(scope="module")
def texts():
    return _texts(random.Random(4))


@pytest.fixture(scope="module")
def docs(spark, texts):
    langs = ["en", None, "und", "de", "en"]
    rows = [(k // 2 if k % 9 == 0 else k, text, langs[k % 5], 1, "x", 2, 3) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:9], SCHEMA).repartition(5)


def plain_collocations(rows, least: int, top: int) -> set:
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _fold(text)):
            found = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(found)
            counts.update((lang or "und", *found[i:j]) for i in range(len(found)) for j in range(i + 1, min(i + 5, len(found)) + 1))
    out = {}
    for (lang, *words), a in counts.items():
        if len(words) < 2 or a < least:
            continue
        around = [w for w, f in counts.items() if w[0] == lang and len(w) - 1 > len(words) and f >= a and any(list(w[k:k + len(words)]) == words for k in range(1, len(w)))]
        if not around:
            parts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((1000 * a * totals[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
            out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
            for lang, found in out.items() for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)}


@pytest.mark.parametrize("least,top,group", [(3, 2000, 40), (5, 7, 10**6)])
def test_collocations(docs, least, top, group):
    got = [tuple(r) for r in collocations(docs, least, top, group_rows=group).collect()]
    want = plain_collocations([(r.lang, r.text) for r in docs.collect()], least, top)
    assert len(got) == len(want) > 10 and set(got) == want


def test_collocations_of_nothing(docs):
    assert collocations(docs.where("false"), 3).count() == 0
    assert collocations(docs.where("text is null"), 3).count() == 0


def test_pieces_equal_the_library(docs, texts, spark):
    rng = random.Random(5)
    odd = ["".join(rng.choice(["a", "e", "th", " ", "  ", "é", "\n", "漢", "😀", "▁", "ing", "..", "==", "\t", "\x00", "<s>"]) for _ in range(rng.randint(1, 20))) for _ in range(3000)]
    odd += ["7" * 50_000, "a" * 50_000, " " * 50_000, "," * 50_000]
    rows = spark.createDataFrame([(k, x) for k, x in enumerate([*texts, *odd])], "doc_id long, text string")
    library = SentencePieceProcessor(model_file=MODEL)
    found = with_piece_text(with_piece_ids(rows, MODEL), MODEL).collect()
    assert len(found) == len(texts) + len(odd)
    for r in found:
        ids = library.encode(r.doc.text or "") + [library.eos_id()]
        assert r.ids == ids and r.decoded == library.decode(ids)
    assert with_piece_ids(docs, MODEL).select("doc.*").schema == docs.schema
    assert with_piece_ids(docs.where("false"), MODEL).count() == 0


def plain_ranking(documents, items, k: int = 20) -> list:
    terms = lambda text: [_fold(t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    held = [(name, Counter(terms(text))) for name, text in documents]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for name, counts in held:
            m = 75 + 25 * sum(counts.values()) * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m)) for t in terms(text))
            if score > 0:
                scores.append((-score, name is not None, name))
        out += [(item, rank, name, -score) for rank, (score, _, name) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("block", [1 << 23, 700])
def test_ranked_search(spark, docs, texts, block, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block)
    items = [("a", "the KING of New York"), ("b", "time time É"), ("c", None), ("d", "..."), ("e", "absent"), ("f", texts[-1]), ("g", "b2 don't")]
    got = ranked(docs.unionByName(docs.limit(1).selectExpr("null doc_id", "'the king' text", "lang", "rank", "ids", "score", "n")),
                 spark.createDataFrame([*items, items[0]], "item_id string, text string"))
    want = plain_ranking([(r.doc_id, r.text) for r in docs.collect()] + [(None, "the king")], items)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_ranked_search_of_nothing(spark, docs):
    items = spark.createDataFrame([("a", "king")], "item_id string, text string")
    assert ranked(docs.where("false"), items).count() == 0
    assert ranked(docs, items.where("false")).count() == 0


def test_queries_on_odd_tables(spark, odd_dir):
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text", "lang").collect()
    library = SentencePieceProcessor(model_file=MODEL)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for r in documents:
        ids = library.encode(r.text or "") + [library.eos_id()]
        want.append((r.doc_id, len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids))))
    assert Counter(map(tuple, queries.document_pieces(spark, odd_dir).collect())) == Counter(want)

    items = {(r.item_id, r.text) for r in spark.read.parquet(f"{odd_dir}/benchmark.parquet").collect()}
    ranking = plain_ranking([(r.doc_id, r.text) for r in documents], items)
    assert Counter(map(tuple, queries.benchmark_search(spark, odd_dir).collect())) == Counter(ranking)


def test_suffixes_are_made_from_a_few_megabytes_at_a_time():
    every_pair = type("Shared", (), {"value": np.full(FILTER_BITS >> 3, 255, np.uint8)})
    texts = pa.RecordBatch.from_pydict({"lang": ["en"] * 6000, "text": ["some made up words " * 53] * 6000})
    made = list(_suffixes(every_pair)(iter([texts])))
    assert len(made) >= 3 and sum(sum(x.column("n").to_pylist()) for x in made) == 6000 * (4 * 53 - 1)
