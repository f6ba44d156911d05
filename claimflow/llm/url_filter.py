"""Allow or block URLs by rules, and by the words in their host and path.

Names run together in hosts are split into words by the most probable
sequence under a unigram model (Viterbi). A multinomial naive Bayes model then
weighs the words. It learns from the URLs themselves: hosts that contain one of
the ``BLOCKED`` words teach the blocked class, all others the allowed one.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of hosts that publish gambling, adult, drug, advertising or fraudulent content.
BLOCKED = """
adult ads adserver affiliate banner bet bets betting bingo cams casino cialis clicks crack dating erotic escort escorts
gamble gambling hentai jackpot keygen loan loans lottery malware milf naked nude nudes payday phishing pill pills poker popup
porn porno replica roulette scam sex sexy slot slots spam spyware steroids strip torrent track tracker tracking tramadol viagra
virus wager warez webcam xanax xxx
""".split()

LONGEST = 20  # letters of a word in the unigram model
SMOOTHING = 5.0  # words
UNKNOWN = "?"  # stands for stretches that are no word
DIGITS = "[0-9]+"  # hold no words; paths that differ in them alone are split once


class Words:
    """A unigram model from a public tokenizer's vocabulary, whose order follows word frequency."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        whole = sorted((i, x[:-4]) for x, i in vocabulary.items() if re.fullmatch(r"[a-z]{2,20}</w>|[ai]</w>", x))
        total = sum(1 / (k + 10) for k in range(len(whole)))
        self.cost = {word: math.log((k + 10) * total) for k, (_, word) in enumerate(whole)}
        for word in BLOCKED:
            self.cost[word] = min(self.cost.get(word, 99.0), math.log(5000 * total))

    def split(self, name: str) -> list[str]:
        """The cheapest split of a run of letters; a letter outside all words costs more than any word."""
        best: list[tuple[float, int, str]] = [(0.0, 0, "")]
        for end in range(1, len(name) + 1):
            choices = [(best[end - 1][0] + 14.0, end - 1, UNKNOWN)]
            for start in range(max(0, end - LONGEST), end):
                cost = self.cost.get(name[start:end])
                if cost is not None:
                    choices.append((best[start][0] + cost, start, name[start:end]))
            best.append(min(choices))
        out, end = [], len(name)
        while end:
            _, end, word = best[end]
            if word != UNKNOWN or not out or out[-1] != UNKNOWN:
                out.append(word)
        return out[::-1]

    def of(self, text: str) -> list[str]:
        return [word for run in re.findall("[a-z]+", text.lower()) for word in self.split(run)]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to a slash, question mark or hash (A-Z in lower case), and from there up to a question mark or hash."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), capitals, capitals.lower())
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule (host and start of path, as ``example.net/en/``) that fits; null if none does."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, rest = rule.partition("/")
        out = F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest), F.lit(rule)).otherwise(out)
    return out


def word_counts(urls: DataFrame, vocabulary: str) -> DataFrame:
    """(word, blocked, n): how many distinct hosts of each class show a word in their name or paths.

    ``urls`` has ``host`` and ``path``. A host counts once per word, however
    many pages it has. Digits are no words. The words are those of the
    vocabulary, which bounds the result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = lru_cache(1 << 16)(Words(vocabulary).of)
        for batch in batches:
            rows = {(host, word, bool(set(split(host)) & bad)) for host, path in zip(*(c.to_pylist() for c in batch.columns)) for word in split(host) + split(path)}
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows) if rows else ((), (), ()), (pa.string(), pa.string(), pa.bool_()))], ["host", "word", "blocked"])

    bad = set(BLOCKED)
    found = urls.select("host", F.regexp_replace("path", DIGITS, "0").alias("path")).distinct().mapInArrow(run, "host string, word string, blocked boolean")
    return found.distinct().groupBy("word", "blocked").agg(F.count("*").alias("n"))


def judged(pages: DataFrame, vocabulary: str, block: list[str], allow: list[str], url: str = "url") -> DataFrame:
    """(page, host, path, rule, verdict, block_score) for every row.

    ``page`` holds the row. The longest fitting rule decides; without one, a
    ``block_score`` (log odds of the blocked class) above 0 blocks. Null URLs
    and those without ``://`` have an empty host and path and are allowed.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col(url).cast("string"))
    rows = pages.select(F.struct("*").alias("page"), host.alias("host"), path.alias("path"))
    counts = {False: {}, True: dict.fromkeys(BLOCKED, 0.1)}
    for word, blocked, n in word_counts(rows, vocabulary).toLocalIterator():  # bounded by the vocabulary
        counts[blocked][word] = counts[blocked].get(word, 0) + n
    totals = {k: sum(v.values()) for k, v in counts.items()}
    # Smoothed towards a word's share of all words, so that words common to both classes don't count.
    share = lambda word: (counts[False].get(word, 0) + counts[True].get(word, 0)) / sum(totals.values())
    chance = lambda k, word: (counts[k].get(word, 0) + SMOOTHING * share(word)) / (totals[k] + SMOOTHING)
    odds = spark.sparkContext.broadcast({w: math.log(chance(True, w) / chance(False, w)) for w in counts[False].keys() | counts[True].keys()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = Words(vocabulary).of
        score = lru_cache(1 << 16)(lambda text: sum(odds.value.get(word, 0.0) for word in split(text)))
        for batch in batches:
            paths = (re.sub(DIGITS, "0", x) for x in batch.column(2).to_pylist())
            scores = [score(a) + score(b) for a, b in zip(batch.column(1).to_pylist(), paths)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "block_score"])

    from pyspark.sql import types as T

    scored = rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("block_score", T.DoubleType())]))
    ruled = scored.withColumn("rule", matching_rule(F.col("host"), F.col("path"), block + allow))
    by_words = F.when(F.col("block_score") > 0, "block").otherwise("allow")
    verdict = F.when(F.col("rule").isin(block), "block").when(F.col("rule").isin(allow), "allow").otherwise(by_words)
    return ruled.select("page", "host", "path", "rule", verdict.alias("verdict"), "block_score")
