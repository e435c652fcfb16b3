"""Address rules against plain Python, and the character models on held-out addresses."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from billreach.llm.url_filter import CHARACTERS, PRIOR, SYMBOLS, judged_addresses, log_ratios, with_runs

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
ODD = [None, "", "no scheme", "HTTP://WWW.Example.NET/en/x?y#z", "http://net", "http://net/", "a://notexample.net/en/", "https://a.org/fr",
       "https://a.org/fr/#", "x?u=http://b.example.com/de/q", "https://ÜBER.example.com/de/", "http://a.net?x/", "h://example.net/EN/", "a" * 5000]


def parts(url: str | None) -> tuple[str, str]:
    _, mark, rest = (url or "").partition("://")
    for stop in "?#":
        rest = rest.split(stop)[0]
    host, slash, path = rest.partition("/")
    return host.translate({c: c + 32 for c in range(65, 91)}), slash + path


def rule(url: str | None) -> str | None:
    host, path = parts(url)
    fits = [r for r in RULES if f".{host}".endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
    return max(fits, key=len, default=None)


@pytest.fixture(scope="module")
def urls() -> list[str | None]:
    """Invented addresses: those to block are shops, whatever the rules can say about them."""
    draw = random.Random(5)

    def one(host: str, words: list[str]) -> str:
        return f"https://{draw.choice(words)}{draw.choice(words)}.{host}{draw.choice(words)}/{draw.randrange(10 ** 5)}"

    good, bad = ["river", "museum", "history", "garden"], ["casino", "winbet", "jackpot", "poker"]
    return ODD + [one("example.net/en/", good) for _ in range(300)] + [one("shop.net/", bad) for _ in range(300)] + \
        [one("example.edu/", good) for _ in range(50)] + [one("example.biz/", bad) for _ in range(50)]


def test_judged_addresses(spark, urls):
    df = spark.createDataFrame([(i, u, "old", 1) for i, u in enumerate(urls)], "page_id long, url string, verdict string, runs int")
    got = sorted(judged_addresses(df, RULES).collect())
    assert [(r.url, r.host, r.path, r.rule, r.runs) for r in got] == [(u, *parts(u), rule(u), 1) for u in urls]
    assert all(r.verdict == RULES[r.rule] for r in got if r.rule)
    assert Counter(r.verdict for r in got[-100:-50]) == {"allow": 50}
    assert Counter(r.verdict for r in got[-50:]) == {"block": 50}


def test_log_ratios(spark):
    """Smoothed probabilities counted by hand."""
    examples = [("ab", True), ("ab1", True), ("b?", False), (None, False)]
    df = with_runs(spark.createDataFrame(examples, "url string, accepted boolean"), "url", 1)
    ratios = log_ratios(df, 1).first()[0]
    assert len(ratios) == SYMBOLS ** 2

    def chance(before: str, char: str, accepted: bool) -> float:
        texts = [" " + (u or "").replace("1", "0").replace("?", "~") for u, a in examples if a == accepted and u]
        chars, pairs = Counter(c for t in texts for c in t[1:]), Counter(p for t in texts for p in zip(t, t[1:]))
        short = (chars[char] + PRIOR / SYMBOLS) / (chars.total() + PRIOR)
        return (pairs[before, char] + PRIOR * short) / (sum(n for (b, _), n in pairs.items() if b == before) + PRIOR)

    for before, char in [(" ", "a"), ("a", "b"), ("b", "0"), ("b", "~"), ("x", "y")]:
        run = (CHARACTERS.find(before) + 1) * SYMBOLS + CHARACTERS.find(char) + 1
        assert math.isclose(ratios[run], math.log(chance(before, char, True) / chance(before, char, False)), abs_tol=1e-9)


def test_addresses_without_examples(spark):
    df = spark.createDataFrame([(1, "https://a.com/"), (2, None)], "page_id long, url string")
    assert [r.verdict for r in judged_addresses(df, RULES).collect()] == ["allow", "allow"]
    assert judged_addresses(df.limit(0), RULES).collect() == []
