"""The text operators against plain Python, on small rows made up for these tests and on the odd tables."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
import xxhash

from claimflow.llm import near_duplicates as near
from claimflow.llm.decontamination import n_hit, overlaps, without_overlaps
from claimflow.llm.fingerprints import edited_fingerprints, within_radius
from claimflow.llm.huffman import Code, code_lengths
from claimflow.llm.language_model import text_scores
from claimflow.llm.main_text import candidates, main_text
from claimflow.llm.quality import Network, scored
from claimflow.llm.sharding import sharded
from claimflow.llm.token_files import WordTokens, read_token_files, write_token_files
from claimflow.llm.url_filter import Words, judged
from claimflow.session import scratch_path

SCHEMA = "doc_id long, text string, source string, count long, shard string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
rng = random.Random(3)
WORDS = ["".join(rng.choice("abcdefg") for _ in range(rng.randint(2, 7))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


BASE = prose(300)
TEXTS = [None, "", " \n\t", "One", "one", "Two words", BASE, BASE.upper(), BASE + " more", prose(9000), "don't <|endoftext|> É́, ok?!", "a b ,x ’s", BASE.replace(" ", "\n", 5), *(prose(60) for _ in range(20))]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts under clashing extra columns; one row comes twice."""
    rows = [(i, t, [None, "a", "b"][i % 3], i, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[6]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_codes_decode_to_what_was_encoded():
    ids = np.minimum(np.random.default_rng(1).zipf(1.2, 50_000), 70_000).astype(np.int64)
    symbols, counts = np.unique(ids, return_counts=True)
    for some, n in ((ids, counts), (ids[:1], np.array([1]))):
        symbols = np.unique(some)
        lengths = code_lengths(n)
        assert lengths.max() <= 20 and sum(2.0 ** -lengths.astype(float)) <= 1
        code = Code(symbols, lengths)
        coded, marks = code.encode(some)
        assert (code.decode(coded, marks, len(some)) == some).all()


def test_single_words_get_the_tokenizers_ids():
    from tokenizers import Tokenizer

    # letters that folding or composing changes, among them some that turn into a letter and a mark
    parts = ["İstanbul", "ΣΑΣ", "\u212b", "A\u030a", "ǅ", "ß", "ẞ", "ﬁn", "ªº", "한국", "\u1112\u1161\u11ab", "हिन्दी", "東京", "'s", "...", "x1", "\u00a0", "Word"]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    assert WordTokens(TOKENIZER).ids_of(parts) == [tokenizer.encode(x, add_special_tokens=False).ids for x in parts]
    assert WordTokens(TOKENIZER).ids_of(["1"]) == [tokenizer.encode("1", add_special_tokens=False).ids]


def test_token_files_hold_the_tokenizers_ids(spark, docs, empty):
    from tokenizers import Tokenizer

    tokenizer, out = Tokenizer.from_file(TOKENIZER), scratch_path(spark, "test-tokens")
    write_token_files(docs, out, TOKENIZER, 1)
    rows = sorted(read_token_files(spark, out).collect(), key=lambda r: r["start"])
    start = 0
    for row, doc in zip(rows, sorted([*range(len(TEXTS)), 6]), strict=True):
        ids = [*tokenizer.encode(TEXTS[doc] or "", add_special_tokens=False).ids, 1]
        assert (row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (doc, start, ids)
        start += len(ids)
    none = scratch_path(spark, "test-tokens")
    write_token_files(empty, none, TOKENIZER, 1)
    assert read_token_files(spark, none).count() == 0


def test_near_duplicates_equal_a_comparison_of_all_pairs(docs, empty, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", 2)  # so that groups span blocks
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").lower().split(" ") if i != 12 else BASE.split()) and (t or "").strip() else set() for i, t in enumerate(TEXTS)}
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    got = near.near_duplicates(docs, percent=85).collect()
    assert len(got) == len(TEXTS) + 1
    assert {r["doc_id"]: r["component_id"] for r in got} == label
    assert near.without_near_duplicates(docs, percent=85).count() == len(set(label.values()))
    assert near.near_duplicates(empty).count() == 0


def test_documents_that_share_an_id_stay_or_go_by_their_own_text(spark):
    other, third = prose(100), prose(100)
    rows = [(3, BASE), (5, BASE + " more"), (5, other), (6, other + " more"), (7, third), (7, third + " more")]
    left = near.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["doc_id"] for r in left) == [3, 5, 7]
    assert {r["text"] for r in left if r["doc_id"] < 7} == {BASE, other}


def test_a_quoted_benchmark_passage_is_cut_from_a_long_document(spark, scratch):
    import corpus_pipeline

    item, around = prose(12), prose(200)
    spark.createDataFrame([("i", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(1, f"{around} {item} {around}"), (2, f"{item} end")], "doc_id long, text string")
    left = corpus_pipeline.clean_documents(spark, docs, scratch).collect()
    assert [(r["doc_id"], r["text"].split()) for r in left] == [(1, around.split() * 2)]


def test_hits_equal_a_search_for_every_window(spark, docs, empty):
    words = BASE.split()
    items = [("i1", " ".join(words[20:45])), ("i2", "Two words"), ("i3", None), ("i4", ""), (None, "one"), ("i1", " ".join(words[40:60]))]
    bench = spark.createDataFrame(items, "item_id string, text string")
    got = {r["doc_id"]: r for r in overlaps(docs, bench).select("doc.doc_id", "n_words", n_hit().alias("hit"), "items").collect()}
    assert (got[6]["hit"], got[6]["items"]) == (40, ["i1"])
    assert (got[5]["hit"], got[5]["items"]) == (2, ["i2"])
    assert (got[4]["hit"], got[4]["items"]) == (1, [])
    assert (got[0]["n_words"], got[0]["hit"]) == (0, 0)
    left = {r["doc_id"]: r["text"] for r in without_overlaps(docs, bench, most_share=0.5).collect()}
    assert " ".join(left[6].split()) == " ".join(words[:20] + words[60:]) and 5 not in left and left[9] == TEXTS[9]
    assert without_overlaps(empty, bench).count() == 0 and overlaps(docs, bench.limit(0)).where("size(hits) > 0").isEmpty()


def test_passages_are_found_and_cut_in_separate_steps(docs):
    plan = without_overlaps(docs, docs.selectExpr("cast(doc_id as string) as item_id", "text").limit(5), most_share=0.5)
    assert plan._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1


def test_the_quality_network_learns_and_scores_whole_texts(docs, empty):
    good, bad = [prose(80).encode() for _ in range(150)], [(prose(40).upper() + "!!").replace(" ", "!! ").encode() for _ in range(150)]
    network = Network().fit(good[:100] + bad[:100], np.repeat([1.0, 0.0], 100).astype(np.float32), steps=150)
    assert network.scores(good[100:]).min() > network.scores(bad[100:]).max()
    assert network.scores([good[0] * 9, b""])[0] == pytest.approx(network.scores([good[0] * 9])[0], rel=1e-4)
    assert scored(docs, network).where("score between 0 and 1").count() == len(TEXTS) + 1 and scored(empty, network).count() == 0


def simhash(text: str) -> int:
    """The fingerprint of one text, vote by vote, as a signed 64-bit integer."""
    words, votes = re.findall(r"[^\x20\x09-\x0D]+", text), [0] * 64
    for a, b in zip(words, [*words[1:], None]):
        term = xxhash.xxh64_intdigest(a.encode(), 42)
        term = term if b is None else xxhash.xxh64_intdigest(b.encode(), term)
        for k in range(64):
            votes[k] += (len(a) + len(b or "")) * (1 if term >> k & 1 else -1)
    found = sum(1 << k for k in range(64) if votes[k] > 0)
    return found - (1 << 64 if found >> 63 else 0)


def test_edited_texts_and_fingerprints(docs, empty):
    rows = edited_fingerprints(docs.dropDuplicates(["doc_id"])).collect()
    got = {r["doc_id"]: r for r in rows}
    for i, text in enumerate(TEXTS):
        text, following = text or "", TEXTS[i - 1] or ""
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (got[i]["n_chars"], got[i]["fingerprint"], got[i]["edited_fingerprint"]) == (len(text), simhash(text), simhash(edited))
        assert got[i]["next_fingerprint"] == got[(i - 1) % len(TEXTS)]["fingerprint"]
    spark = docs.sparkSession
    values = [0, 7, 15, -1, -1, 1 << 40]
    near_rows = within_radius(spark.createDataFrame([(x,) for x in values], "fingerprint long")).collect()
    bits = lambda a, b: bin((a ^ b) & (2**64 - 1)).count("1")
    assert {r["fingerprint"]: r["n_near"] for r in near_rows} == {x: sum(bits(x, y) <= 3 for y in values) for x in values}
    assert edited_fingerprints(empty).count() == 0


def test_shards_fit_their_limit(docs, empty):
    rows = sharded(docs.dropDuplicates(["doc_id"]), 5000).select("bytes", "shard", "shard_bytes").collect()
    assert len(rows) == len(TEXTS)
    for shard in {r["shard"] for r in rows}:
        inside = [r for r in rows if r["shard"] == shard]
        assert inside[0]["shard_bytes"] == sum(r["bytes"] for r in inside)
        assert inside[0]["shard_bytes"] <= 5000 or sum(r["bytes"] > 0 for r in inside) == 1
    assert sharded(empty, 5000).count() == 0


def test_urls_by_rule_and_by_words(spark):
    assert Words(TOKENIZER).split("freecasinobonus") == ["free", "casino", "bonus"]
    urls = {"http://A.example.net/en/1?x": "allow", "http://example.net/de/": "block", "https://example.com/de/x": "block", "http://x.org/fr/": "allow",
            "http://bestcasino.example.com/en/1": "block", "http://library.example.com/en/1": "allow", None: "allow", "no url": "allow", "http://notexample.com": "allow"}
    pages = spark.createDataFrame([(u, "h") for u in urls], "url string, host string")
    got = judged(pages, TOKENIZER, ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"]).select("page.url", "verdict").collect()
    assert {r["url"]: r["verdict"] for r in got} == urls
    assert judged(pages.limit(0), TOKENIZER, ["net/"], []).count() == 0


def test_the_last_part_of_a_path_counts(spark):
    urls = [f"http://casino{w}.example.com/online-casino-bonus" for w in ("club", "house", "world", "city", "star", "king")]
    urls += [f"http://{w}.example.com/garden-news.html" for w in ("library", "school", "museum", "river", "music", "history")]
    asked = ["http://paper.example.com/online-casino-bonus", "http://paper.example.com/garden-news.html"]
    got = judged(spark.createDataFrame([(u,) for u in urls + asked], "url string"), TOKENIZER, [], []).select("page.url", "verdict").collect()
    assert [dict(got)[u] for u in asked] == ["block", "allow"]


def test_main_text_leaves_out_what_surrounds_it(spark):
    page = ("<html><head><title>T</title><script>x='</p><p>no'</script></head><body><header>Site</header><nav><ul><li>Menu</ul></nav><div class='cookie-notice'>Accept</div>"
            "<article><h1>On  {0}</h1><p>First &amp; <b>bold</b>\n text {0}<br>more<p>Second<form>Mail</form><section id=comments><p>Reader</section></article>"
            "<aside>Side</aside><footer>F</footer>")
    rows = [(f"http://h.org/{k}", page.format(k), "x") for k in range(10)] + [(None, None, "x"), ("u", "", "x"), ("http://p.org", "<p>Plain", "x")]
    got = {r["url"]: r["text"] for r in main_text(spark.createDataFrame(rows, "url string, html string, host string")).select("page.url", "text").collect()}
    assert got["http://h.org/3"] == "On 3\n\nFirst & bold text 3 more\n\nSecond"
    assert (got[None], got["u"], got["http://p.org"]) == ("", "", "Plain")


@pytest.mark.parametrize("page", [
    "<body><form id='aspnetForm'><nav>Menu</nav><article><p>Text</article></form>", "<body><form id='aspnetForm'><nav>Menu</nav><div><p>Text</div></form>",
    "<div class='content with-sidebar'><article><p>Text</article><div class='sidebar'>Side</div></div>", "<article class='post tag-alert tags-open'><p>Text</article>",
    "<article><section id='related-work'><p>Text</section><div class='related-posts'>More</div><div id='comment-12'>Reader</div></article>"])
def test_names_and_forms_around_an_article_do_not_hide_it(page):
    assert [text for _, text in candidates(page)[0]] == ["Text"]


def test_pages_with_and_without_an_article_share_a_host(spark):
    rows = [("http://h.org/1", "<article><p>One</article><p>Around"), ("http://h.org/2", "<p>Two"), ("http://h.org/3", "<main><p>Three</main><p>Around"),
            (None, "<article><p>Four</article>"), ("no url", "<p>Five")]
    got = main_text(spark.createDataFrame(rows, "url string, html string")).select("text").collect()
    assert sorted(r["text"] for r in got) == ["Five", "Four", "One", "Three", "Two"]


def test_only_text_around_no_article_counts_as_template(spark):
    article = "<article><h1>On {0}</h1><h3>Summary</h3><p>Text {0}</p><table><tr><td>Same</table></article>"
    rows = [(f"http://a.org/{k}", article.format(k)) for k in range(9)] + [(f"http://copies.org/{k}", "<p>Text<blockquote>Quoted</blockquote>") for k in range(9)]
    rows += [(f"http://b.org/{k}", f"<p>All about number {k}<p>A notice") for k in range(3)] + [("http://v.org/1", "<p>A long text"), ("http://v.org/2", "<p>A long text<p>More")]
    got = dict(main_text(spark.createDataFrame(rows, "url string, html string")).select("page.url", "text").collect())
    assert got["http://a.org/8"] == "On 8\n\nSummary\n\nText 8\n\nSame"
    assert got["http://copies.org/8"] == "Text\n\nQuoted"
    assert got["http://b.org/2"] == "All about number 2"
    assert got["http://v.org/2"] == "A long text\n\nMore"


def test_text_scores_follow_the_counts(docs, empty):
    from pyspark.sql import functions as F

    rows = text_scores(docs, F.col("doc_id") % 7 == 2, TOKENIZER, sample=50).select("doc.doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score").collect()
    assert len(rows) == len(TEXTS) + 1 and all(r["score"] < 0 and r["base_score"] < 0 for r in rows)
    assert sum(r["n_tokens"] for r in rows if not r["held_out"]) == rows[0]["train_tokens"]
    assert all(r["n_known"] == r["n_tokens"] for r in rows if not r["held_out"])
    assert text_scores(empty, F.lit(False), TOKENIZER).count() == 0


def test_the_model_learns_from_texts_outside_its_starting_sample(spark):
    from pyspark.sql import functions as F

    texts = spark.createDataFrame([(i, "ba dc " * 200) for i in range(400)], "doc_id long, text string")
    rows = text_scores(texts, F.col("doc_id") % 7 == 2, TOKENIZER, sample=0).where("held_out").selectExpr("score / n_tokens as mean").collect()
    assert all(r["mean"] > -0.4 for r in rows)
