"""Conversation repair against an exhaustive search and a search from left to right."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import defaultdict

import pytest

from billreach.llm.conversations import cheapest_repair, conversation_digests, conversation_repairs, repaired_turns, span

VALID = re.compile("(s?(ua)+)?")


def exhaustive(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Try every edit of every turn, with up to two insertions in each gap."""
    gaps = [("", 0, "")] + [("".join(p), 3 * n, "I" * n) for n in (1, 2) for p in itertools.product("ua", repeat=n)]
    parts = [gaps]
    for role, fault in turns:
        extra = 3 * (fault == "t")
        stay = [(role, extra, "K"), ("u", 3 + extra, "R"), ("a", 3 + extra, "R")]
        parts += [[("", 4, "D")] + stay * (fault != "x"), gaps]
    return min((sum(cost for _, cost, _ in way), "".join(audit for *_, audit in way)) for way in itertools.product(*parts)
               if VALID.fullmatch("".join(role for role, *_ in way)))


def left_to_right(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Extend the cheapest edits of each last role by one turn after the other."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, "")}

    def offer(to: dict, role: str, edit: tuple[int, str]) -> None:
        to[role] = min(to.get(role, edit), edit)

    def insert(to: dict) -> None:
        for _ in range(3):
            for role, (cost, audit) in list(to.items()):
                for after in follows[role].replace("s", ""):
                    offer(to, after, (cost + 3, audit + "I"))

    insert(best)
    for role, fault in turns:
        then: dict = {}
        for last, (cost, audit) in best.items():
            offer(then, last, (cost + 4, audit + "D"))
            for after in follows[last] if fault != "x" else "":
                if after == role:
                    offer(then, after, (cost + 3 * (fault == "t"), audit + "K"))
                if after != "s":
                    offer(then, after, (cost + 3 + 3 * (fault == "t"), audit + "R"))
        insert(then)
        best = then
    return min(edit for role, edit in best.items() if role in ("", "a"))


def test_cheapest_repair():
    draw = random.Random(3)
    kinds = [(role, fault) for role in "sua-" for fault in ".tx"]
    for turns in [[k] for k in kinds] + [draw.choices(kinds, k=2) for _ in range(60)] + [draw.choices(kinds, k=3) for _ in range(6)]:
        assert cheapest_repair([span("".join(map("".join, turns)))]) == exhaustive(turns) == left_to_right(turns)
    long = draw.choices(kinds, k=700)
    text = "".join(map("".join, long))
    assert cheapest_repair([span(text)]) == cheapest_repair([span(text[:250]), span(text[250:260]), span(text[260:])]) == left_to_right(long)


def plain(rows: list[tuple]) -> dict:
    """The whole definition, one conversation at a time."""
    grouped = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        grouped[conv].append((turn is not None, turn or 0, role or "", hashlib.sha256((text or "").encode()).digest(), text or ""))
    out = {}
    for conv, turns in grouped.items():
        seen, marks, faults = set(), [], {"b": 0, "d": 0, "t": 0}
        for *_, role, _, text in sorted(turns):
            kept = text.strip(" \t\n\x0b\f\r")
            fault = "b" if not kept else "d" if (role, text) in seen else "t" if kept[-1] not in ".!?" else "."
            seen.add((role, text))
            faults[fault] = faults.get(fault, 0) + 1
            marks.append((role[:1] if role[:1] in tuple("sua") else "-", {"b": "x", "d": "x"}.get(fault, fault)))
        numbers = [number for known, number, *_ in turns if known]
        cost, audit = left_to_right(marks)
        length = len(audit) - audit.count("D")
        roles = iter((["system"] if length % 2 else []) + ["user", "assistant"] * (length // 2))
        rest, lines = iter(sorted(turns)), []
        for edit in audit:
            turn = next(rest) if edit != "I" else None
            if edit != "D":
                role = next(roles)
                lines.append(f"{turn[2] if edit == 'K' else role}:{turn[4] if turn else ''}")
        pairs = [a + b for (a, _), (b, _) in zip(marks, marks[1:])]
        out[conv] = (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, faults["b"], faults["d"], faults["t"],
                     sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
                     hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)
    return out


@pytest.fixture(scope="module")
def turns(spark):
    """Conversations made up for the test, deliberately damaged; one holds a third of all turns."""
    draw = random.Random(4)
    texts = ["Hello there.", "What now?", "cut off in the", "", "  \n", None, "Yes!", "Fine. \t", "a longer text " * 500 + ".", "ünïcode…"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    rows = [(draw.choice([1, 2, 3, 5, 2 ** 60 + 1, None]), draw.choice([None, *range(12)]), draw.choice(roles), draw.choice(texts), "x")
            for _ in range(120)]
    rows += [(7, i, ("user", "assistant")[i % 2], f"Text {i}.", "x") for i in range(60)] + [(8, None, "user", "Only.", "x"), (9, 0, "tool", "", None)]
    return rows


def test_conversations(spark, turns):
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, place string").repartition(5)
    repairs = conversation_repairs(df)
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired_turns(df, repairs)).collect()}
    got = {r[0]: (*r[1:], digests.get(r[0])) for r in repairs.collect()}
    assert got == plain(turns)


def test_repaired_turns(spark):
    rows = [(1, 0, "assistant", "Hi."), (1, 1, "assistant", "How are you?"), (1, 2, "user", "")]
    df = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    repairs = conversation_repairs(df)
    assert [(r.cost, r.audit) for r in repairs.collect()] == [(7, "RKD")]
    assert [tuple(r) for r in repaired_turns(df, repairs).collect()] == [(1, 0, "R", "user", "Hi."), (1, 1, "K", "assistant", "How are you?")]
    nothing = df.limit(0)
    assert repaired_turns(nothing, conversation_repairs(nothing)).collect() == []
