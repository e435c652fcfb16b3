"""Repeated passages against a search of the texts themselves."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from billreach.llm.passages import PASSAGE, cut, repeated_passages, runs, without_repeated_passages
from billreach.llm.span_hash import text_bytes

from .conftest import sentence


def expected(rows: list[tuple]) -> dict:
    """Per id and text the bytes in runs of chunks that a smaller id also holds."""
    first, spans = {}, defaultdict(set)
    texts = {(r[0], r[1]) for r in rows if r[0] is not None and r[1]}
    for i, text in texts:
        data = text.encode()
        for a, b in zip(*runs(text_bytes(text), PASSAGE)):
            first[data[a:b]] = min(i, first.get(data[a:b], i))
            spans[i, text].add((a, b))
    covered = {key: {n for a, b in found if first[key[1].encode()[a:b]] < key[0] for n in range(a, b)} for key, found in spans.items()}
    return {key: at for key, at in covered.items() if at}


def check(spark, docs, rows):
    want = defaultdict(list)
    for (i, text), at in expected(rows).items():
        want[i].append((len(at), at))
    texts = defaultdict(list)
    for r in rows:
        texts[r[0]].append((r[1] or "").encode())
    got = repeated_passages(docs).collect()
    assert sorted((r.doc_id, r.repeated_bytes) for r in got) == sorted((i, n) for i, found in want.items() for n, _ in found)
    for r in got:
        assert {n for p in r.passages for n in range(p.start, p.start + p.length)} in [at for _, at in want[r.doc_id]]
        for p in r.passages:
            assert p.first_id < r.doc_id and p.length >= PASSAGE
            assert any(data[p.start:p.start + p.length] in first for data in texts[r.doc_id] for first in texts[p.first_id])
    return {r.doc_id: r for r in got}


def test_shared_passages_are_found_and_others_left(spark):
    draw = random.Random(6)
    shared = [sentence(draw, 60) for _ in range(20)]
    rows = [(i, f"{sentence(draw, draw.randint(5, 90))} {shared[i % 20] if i < 40 else ''} {sentence(draw, 30)}") for i in range(80)]
    got = check(spark, spark.createDataFrame(rows, "doc_id long, text string"), rows)
    assert set(got) == set(range(20, 40)) and all(p.first_id == i - 20 for i, r in got.items() for p in r.passages)


def test_no_passage_is_made_of_parts_from_several_documents(spark):
    draw = random.Random(7)
    x, y, z, other = (sentence(draw, 60) for _ in range(4))
    rows = [(1, f"{x} {y}"), (2, f"{y} {z}"), (3, f"{x} {y} {z}"), (4, f"{z} {other} {x}")]
    got = check(spark, spark.createDataFrame(rows, "doc_id long, text string"), rows)
    assert {p.first_id for p in got[3].passages} == {1, 2}


def test_short_common_phrases_do_not_add_up(spark):
    draw = random.Random(8)
    phrases = [sentence(draw, 6)[:PASSAGE // 2] for _ in range(40)]
    rows = [(i, f"{sentence(draw, 20)} {p} {sentence(draw, 20)}") for i, p in enumerate(phrases)] + [(99, " ".join(phrases))]
    assert check(spark, spark.createDataFrame(rows, "doc_id long, text string"), rows) == {}


def test_awkward_rows(spark, docs, rows):
    check(spark, docs, rows)


def test_removal_leaves_each_passage_once(spark, docs, rows):
    clean = without_repeated_passages(docs)
    assert clean.columns == docs.columns and clean.count() == len(rows)
    covered = expected(rows)
    want = [(r[0], r[1] if (r[0], r[1]) not in covered else
             cut(r[1], [(n, 1) for n in covered[r[0], r[1]]]), *r[2:]) for r in rows]
    assert sorted(map(repr, map(tuple, clean.collect()))) == sorted(map(repr, want))


@pytest.mark.parametrize("spans,left", [([], "aé漢b"), ([(1, 1)], "aé漢b"), ([(1, 2)], "a漢b"), ([(0, 4)], "漢b"), ([(0, 7)], ""),
                                        ([(1, 3), (3, 3)], "ab")])
def test_cut_keeps_characters_whole(spans, left):
    assert cut("aé漢b", spans) == left
