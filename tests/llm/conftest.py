"""Small text tables with the awkward rows that real ones hold."""

from __future__ import annotations

import random

import pytest

#: doc_id, text, an extra column whose name an operator might use itself.
SCHEMA = "doc_id long, text string, id string, kept int"


def sentence(draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """Invented documents: plain ones, copies, near copies, nulls, blanks, a very long one and repeated rows."""
    draw = random.Random(1)
    texts = [sentence(draw, draw.randint(30, 80)) + ".\n" + sentence(draw, 20) for _ in range(30)]
    texts += [texts[0].replace(" ", "  "), texts[0], texts[1] + " tail", texts[2].replace(texts[2].split()[3], "changed"), None, "", " ", "\n",
              "word", "word word word", sentence(draw, 40_000), "!!! ???", "ünïcode ▁ text\t<|endoftext|>  end "]
    out = [(i, t, "x", 0) for i, t in enumerate(texts)]
    return out + [out[5], (None, texts[6], None, None), (None, None, None, None)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
