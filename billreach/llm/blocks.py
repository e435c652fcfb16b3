"""All-pairs comparison of large groups in blocks of bounded size.

A group's members are dealt into blocks by hash, and every two blocks meet in
one task. A task returns, per member, how much it links to and one link that
keeps its part of the graph connected, never the pairs themselves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billreach.llm.tables import written


def block_pairs(members: DataFrame, block: int) -> DataFrame:
    """Send every member of a ``crowd`` to each pair of blocks that it is part of.

    ``members`` has ``crowd`` and ``node``. The result adds ``left`` and
    ``right``, the numbers of the two blocks, and ``own``, the member's block.
    """
    sizes = written(members.groupBy("crowd").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")), "crowd-sizes")
    dealt = members.join(sizes, "crowd").withColumn("own", F.expr("cast(pmod(xxhash64(node), blocks) as int)"))
    return (dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("left", F.least("own", "other")).withColumn("right", F.greatest("own", "other"))
            .drop("other", "blocks"))


def forest(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` members the smallest one it can reach over the links a-b."""
    root = np.arange(size)
    while len(a):
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
        if (root == before).all():
            break
    return root


def block_links(rows: pd.DataFrame, linked: np.ndarray) -> pd.DataFrame:
    """Links between two blocks, or within one: ``node``, ``links`` and ``root`` per linked member.

    ``links`` sums the partners' ``weight``. A pair inside one block counts
    only in the task that compares the block with itself.
    """
    left, right, own = rows.left.iloc[0], rows.right.iloc[0], rows.own.to_numpy()
    linked = linked & (own[:, None] != own) if left != right else linked.copy()
    np.fill_diagonal(linked, False)
    held = linked.any(axis=1)
    nodes = rows.node.to_numpy()
    return pd.DataFrame({"node": nodes[held], "links": (linked @ rows.weight.to_numpy(np.int64))[held],
                         "root": nodes[forest(len(nodes), *np.nonzero(linked))][held]})
