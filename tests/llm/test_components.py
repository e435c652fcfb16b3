"""Connected components of small graphs against a plain search."""

from __future__ import annotations

import random

import pytest

from billreach.llm.components import connected_components


def reached(edges):
    """The smallest node that every node can reach, by repeated relabelling."""
    label = {n: n for e in edges if e[0] != e[1] for n in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if a != b and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


SHUFFLED = random.Random(3).sample(range(40), 40)
GRAPHS = {
    "pairs": [(2, 1), (3, 4), (1, 2), (5, 5)],
    "path": list(zip(SHUFFLED, SHUFFLED[1:])),
    "hub in the middle": [(20, n) for n in range(40) if n != 20] + [(50, 51)],
    "random": [(random.Random(i).randrange(60), random.Random(-i - 1).randrange(60)) for i in range(45)],
    "empty": [],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_components_equal_a_plain_search(spark, name):
    found = connected_components(spark.createDataFrame(GRAPHS[name], "a long, b long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == reached(GRAPHS[name])
