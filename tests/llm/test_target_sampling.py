"""Drawing documents like the target texts, against plain Python over the whole definition."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from billreach.llm import target_sampling
from billreach.llm.target_sampling import target_sample

TARGETS = ["The quick brown fox", "word word", None, "ünïcode text"]


def buckets(text: str | None) -> list[int]:
    lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return [crc32(" ".join(words[i:i + size]).encode()) % 10_000 for size in (1, 2, 3) for i in range(len(words) - size + 1)]


def expected(rows: list[tuple], percent: int, min_words: int) -> Counter:
    corpus = Counter(b for _, text, *_ in rows for b in buckets(text))
    target = Counter(b for text in TARGETS for b in buckets(text))
    s_all, t_all = corpus.total() + 10_000, target.total() + 10_000
    found = []
    for doc_id, text, *_ in rows:
        own = buckets(text)
        weight = sum(math.floor(1000 * math.log((target[b] + 1) * s_all / ((corpus[b] + 1) * t_all))) for b in own)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        found.append((doc_id, len(own), weight, score, (len(own) + 3) // 3 >= min_words if len(own) > 3 else False))
    long_enough = sorted((row for row in found if row[4]), key=lambda row: (-row[3], row[0] is not None, row[0]))
    drawn = len(long_enough) * percent // 100
    ranks = [(*row[:4], i + 1 if i < drawn else None) for i, row in enumerate(long_enough)]
    return Counter(ranks + [(*row[:4], None) for row in found if not row[4]])


@pytest.mark.parametrize("block", [1 << 20, 7])
def test_target_sample(spark, docs, rows, monkeypatch, block):
    """Also with blocks so small that most features cross their borders."""
    for text in TARGETS:
        whole = [b for _, _, found in target_sampling.features([text.encode()] if text else [None]) for b in found]
        assert sorted(whole) == sorted(buckets(text))
    monkeypatch.setattr(target_sampling, "BLOCK", block)
    texts = [text for _, text, *_ in rows if len(text or "") < 10_000]
    per_text = Counter((int(o), int(b)) for owners, _, found in target_sampling.features([t and t.encode() for t in texts]) for o, b in zip(owners, found))
    assert per_text == Counter((i, b) for i, text in enumerate(texts) for b in buckets(text))
    target = spark.createDataFrame([(t,) for t in TARGETS], "text string")
    got = target_sample(docs, target, percent=30)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, got.collect())) == expected(rows, 30, 20)


def test_target_sample_without_rows(docs, empty):
    assert target_sample(empty, docs).collect() == []
    assert target_sample(docs, empty).count() == docs.count()


def test_ranks_follow_the_order_over_many_partitions(spark):
    rows = spark.range(1000).select(F.pmod(F.xxhash64("id"), F.lit(50)).alias("score"), "id")
    got = [(r.rank, r.score, r.id) for r in target_sampling.ranked(rows, F.desc("score"), F.asc("id")).collect()]
    assert [(-s, i) for _, s, i in sorted(got)] == sorted((-s, i) for _, s, i in got)
    assert [rank for rank, _, _ in sorted(got)] == list(range(1, 1001))
