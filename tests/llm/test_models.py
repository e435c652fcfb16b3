"""The language and quality models against plain computations over small invented texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from billreach.llm import language, quality


def code_length(text: str, learned: list[str]) -> float:
    """Bits for a text of small letters and blanks after the learned ones, by partial matching of three symbols at most."""
    seen = defaultdict(Counter)
    for known in learned:
        padded = "   " + re.sub(" +", " ", known).lstrip()
        for at in range(3, len(padded)):
            for order in range(4):
                seen[padded[at - order:at]][padded[at]] += 1
    symbols = [chr(c) for c in range(ord("a"), ord("z") + 1)] + [" "] + list("0123456789ABCDEF")

    def chances(context: str) -> dict[str, float]:
        lower = chances(context[1:]) if context else dict.fromkeys(symbols, 1 / len(symbols))
        found = seen[context]
        if not found:
            return lower
        total, escape = sum(found.values()), len(found)
        free = sum(p for s, p in lower.items() if s not in found)
        return {s: (found[s] if s in found else escape * p / free) / (total + escape) for s, p in lower.items()}

    padded = "   " + re.sub(" +", " ", text).lstrip()
    return sum(-math.log2(chances(padded[at - 3:at])[padded[at]]) for at in range(3, len(padded)))


def test_languages_by_code_length(spark):
    draw = random.Random(5)
    letters = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "abijklmn"}
    rows = [(i, " ".join("".join(draw.choices(letters[lang], k=4)) for _ in range(3)), lang) for i, lang in enumerate(list(letters) * 4)]
    learned = defaultdict(list)
    for _, text, lang in rows:
        learned[lang].append(text)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(i, "".join(draw.choices("abcdefghijkl ", k=6)) + "a") for i in range(20)], "doc_id long, text string")
    for r in language.identify(asked, language.train(docs)).collect():
        bits = {lang: code_length(r.text, known) for lang, known in learned.items()}
        best = min(bits, key=bits.get)
        assert r.lang_pred == best and r.score == pytest.approx(1 / sum(2 ** (bits[best] - b) for b in bits.values()), abs=1e-4)


def test_languages_of_awkward_rows(docs, rows):
    got = language.cross_checked(docs.withColumn("lang", F.lit("aa"))).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, *_ in rows)
    unknown = {i for i, text, *_ in rows if i is not None and not any(c.isalpha() for c in text or "")}
    assert {r.doc_id for r in got if r.lang_pred == language.UNKNOWN and r.doc_id is not None} == unknown
    assert all((r.score == 0) == (r.lang_pred == language.UNKNOWN) for r in got)


def ngrams(text: str) -> list[tuple]:
    tokens = text.split()
    marked = [next((back for back in (1, 2, 3) if at >= back and tokens[at - back] == token), token) for at, token in enumerate(tokens)]
    return [(m,) for m in marked] + list(zip(marked, marked[1:]))


def test_quality_sample_by_hand(spark):
    draw = random.Random(9)
    words = {1: ["alpha", "beta", "gamma"], 0: ["beta", "delta", "omega"]}
    texts = [(i, " ".join(draw.choices(words[i % 2], k=25)), i % 2) for i in range(60)]
    docs = spark.createDataFrame([t[:2] for t in texts], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in texts if i < 40], "doc_id long, quality int")
    drawn = {r.doc_id: r for r in docs.select("doc_id", F.xxhash64("doc_id", F.lit(7)).alias("noise"),
                                              (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)) == 0).alias("fits")).collect()}
    raw = Counter(g for _, text, _ in texts for g in ngrams(text))
    target = Counter(g for i, text, q in texts if i < 40 and q and drawn[i].fits for g in ngrams(text))
    share, prior = sum(target.values()) / sum(raw.values()), quality.PRIOR
    weight = {i: sum(math.log((target[g] + prior) / (raw[g] * share + prior)) for g in ngrams(text)) for i, text, _ in texts}
    key = {i: weight[i] - math.log(-math.log((((r.noise % (1 << 64)) >> 11) + 0.5) / (1 << 53))) for i, r in drawn.items()}
    size = sum(w >= quality.fit(docs, labels).split for w in weight.values())
    chosen = set(sorted(key, key=key.get, reverse=True)[:size])
    got = quality.importance_sample(docs, labels).collect()
    assert {r.doc_id: r.log_weight for r in got} == pytest.approx(weight, abs=1e-3)
    assert 0 < size < 60 and {r.doc_id for r in got if r.kept} == chosen


def test_quality_of_awkward_rows(spark, docs, rows):
    labels = spark.createDataFrame([(i, i % 2, "x") for i in range(30)] + [(None, 1, None), (3, None, None), (999, 1, "x")],
                                   "doc_id long, quality int, text string")
    got = quality.importance_sample(docs, labels).collect()
    assert Counter(r.doc_id for r in got) == Counter(i for i, *_ in rows)
    assert all(r.log_weight == 0 for r in got if r.doc_id in {i for i, text, *_ in rows if not text} - {None})
    kept = quality.selected_documents(docs, labels)
    assert kept.columns == docs.columns and kept.count() == sum(r.kept for r in got)
