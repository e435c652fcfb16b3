"""Near-duplicate embeddings by an epsilon grid order join.

On unit vectors a cosine of t is a distance of sqrt(2 - 2t), epsilon. Vectors
are sorted by their grid cells of that width on the leading principal axes and
cut into blocks in that order. Intervals of the sequence are joined
recursively: two intervals whose bounding boxes lie further apart than epsilon
hold no pair, so none of their parts is looked at. What remains is compared in
tiles: a few neighbouring blocks meet a few others, so a block travels once a
tile and not once a partner. Tasks return link counts and spanning forests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billreach.llm.blocks import forest
from billreach.llm.components import connected_components
from billreach.llm.tables import written

#: Vectors of one block, blocks joined to one interval a level up, and principal axes in use.
BLOCK, FAN, AXES = 1024, 16, 8
#: Neighbouring blocks on each side of a tile, and the bytes that a tile's vectors may take.
TILE, TILE_BYTES = 8, 1 << 26
#: Vectors that the principal axes are taken from; any axes give the same links.
AXIS_ROWS = 5_000


def _unit_vectors():
    @F.pandas_udf("binary")
    def unit(vectors: pd.Series) -> pd.Series:
        out = []
        for vector in vectors:
            v = None if vector is None else np.asarray(vector, np.float64)
            with np.errstate(all="ignore"):
                scaled = None if v is None or not len(v) or not np.isfinite(v).all() or not v.any() else v / np.abs(v).max()
            out.append(None if scaled is None else (scaled / np.linalg.norm(scaled)).tobytes())
        return pd.Series(out, dtype=object)

    return unit


def _projected(axes: np.ndarray):
    @F.pandas_udf("array<double>")
    def project(units: pd.Series) -> pd.Series:
        if not len(units):
            return pd.Series([], dtype=object)
        return pd.Series(list(np.frombuffer(b"".join(units)).reshape(len(units), -1) @ axes), dtype=object)

    return project


def _blocks(size: int):
    """Cut a sorted partition into blocks of ``size`` vectors with their bounding boxes."""

    def block(rows: pd.DataFrame, number: int) -> pd.DataFrame:
        at = np.stack(rows.place)
        return pd.DataFrame({"part": [rows.part.iloc[0]], "number": [number], "nodes": [rows.node.to_numpy()],
                             "weights": [rows.weight.to_numpy()], "units": [b"".join(rows.unit)],
                             "low": [at.min(axis=0)], "high": [at.max(axis=0)]})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        number = 0
        for batch in batches:
            held = pd.concat([held, batch], ignore_index=True)
            while len(held) >= size:
                yield block(held[:size], number)
                held, number = held[size:], number + 1
        if len(held):
            yield block(held, number)

    return cut


def near_intervals(boxes: DataFrame, count: int, epsilon: float) -> DataFrame:
    """Pairs ``a`` <= ``b`` of blocks that may hold linked vectors.

    ``boxes`` has ``seq`` from 0 to count - 1, ``low`` and ``high``. From the
    whole sequence down, each pair of intervals that may hold links gives way
    to the pairs of their parts.
    """
    levels = [boxes]
    while count > 1:
        ends = [f(F.col(side)[i]).alias(f"{side}{i}") for side, f in (("low", F.min), ("high", F.max)) for i in range(AXES)]
        up = levels[-1].groupBy(F.floor(F.col("seq") / FAN).alias("seq")).agg(*ends).select(
            "seq", *[F.array(*[f"{side}{i}" for i in range(AXES)]).alias(side) for side in ("low", "high")])
        levels.append(written(up, "intervals"))
        count = -(-count // FAN)
    pairs = levels.pop().select(F.col("seq").alias("a"), F.col("seq").alias("b"))
    gaps = [F.greatest(F.col("low_a")[i] - F.col("high_b")[i], F.col("low_b")[i] - F.col("high_a")[i], F.lit(0.0)) for i in range(AXES)]
    distance = sum((g * g for g in gaps[1:]), gaps[0] * gaps[0])
    for level in reversed(levels):
        for side in "ab":
            parts = level.select(F.floor(F.col("seq") / FAN).alias(side), F.col("seq").alias(f"part_{side}"),
                                 F.col("low").alias(f"low_{side}"), F.col("high").alias(f"high_{side}"))
            pairs = pairs.join(parts, side)
        pairs = written(pairs.where("part_a <= part_b").where(distance <= epsilon * epsilon + 1e-9)
                        .select(F.col("part_a").alias("a"), F.col("part_b").alias("b")), "interval-pairs")
    return pairs


def _linked(one, two, threshold: float) -> pd.DataFrame | None:
    """Links between two blocks, or within one that is given twice."""
    same = one.seq == two.seq
    a, b = (np.frombuffer(block.units).reshape(len(block.nodes), -1) for block in (one, two))
    linked = a @ b.T >= threshold
    if same:
        np.fill_diagonal(linked, False)
    first, second = np.nonzero(linked)
    if not len(first):
        return None
    nodes = np.r_[one.nodes, two.nodes]
    links = np.r_[linked @ two.weights, (one.weights @ linked) * (not same)]
    roots = forest(len(nodes), first, second + (0 if same else len(a)))
    held = links > 0
    return pd.DataFrame({"node": nodes[held], "links": links[held], "root": nodes[roots[held]]})


def _compare(threshold: float):
    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        blocks = {block.seq: block for block in tile.itertuples()}
        found = [_linked(one, blocks[other], threshold) for one in blocks.values() for other in one.partners]
        return pd.concat([pd.DataFrame({"node": [], "links": [], "root": []}, dtype=np.int64), *(f for f in found if f is not None)])

    return compare


def tiles(pairs: DataFrame, side: int) -> DataFrame:
    """The blocks that each tile of ``side`` times ``side`` pairs needs, each with its ``partners`` there."""
    at = [F.floor(F.col(c) / side).alias(f"tile_{c}") for c in "ab"]
    needs = pairs.select(*at, F.inline(F.array(F.struct(F.col("a").alias("seq"), F.col("b").alias("partner")),
                                               F.struct(F.col("b").alias("seq"), F.lit(None).cast("long").alias("partner")))))
    return needs.groupBy("tile_a", "tile_b", "seq").agg(F.collect_list("partner").alias("partners"))


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    threshold: float = 0.9) -> DataFrame:
    """Join vectors with themselves on a cosine of at least ``threshold``.

    Ids are whole numbers. Returns one row per input row: ``id_col``,
    ``n_links`` (other rows linked directly), ``component_id`` (the smallest id
    reachable through links) and ``kept`` (whether that is the row's own id).
    Vectors that are null, empty, zero or not finite link with nothing, nor do
    vectors of different lengths, and rows with a null id have a null component.
    Equal vectors are compared once and counted as often as they occur.
    """
    rows = written(vectors.select(F.col(id_col).alias("id"), _unit_vectors()(vector_col).alias("unit")), "unit-vectors")
    distinct = written(rows.where("unit is not null and id is not null").groupBy("unit").agg(
        F.min("id").alias("node"), F.count("*").alias("weight")), "distinct-vectors")
    parts = []
    for (size,) in distinct.select(F.length("unit")).distinct().collect():
        parts.append(_links_of_length(distinct.where(F.length("unit") == size), threshold))
    if parts:
        links = parts[0]
        for part in parts[1:]:
            links = links.union(part)
        links = written(links, "vector-links")
    else:
        links = distinct.select("node", F.col("weight").alias("links"), F.col("node").alias("root"))
    components = connected_components(links, "node", "root")
    about = written(distinct.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
                    .join(components, "node", "left").select(
        "unit", F.coalesce("component", "node").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links")), "vector-classes")
    component = F.when(F.col("n_links").isNull() | F.col("id").isNull(), F.col("id")).otherwise(F.col("component"))
    return rows.join(about, "unit", "left").select(
        F.col("id").alias(id_col), F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))


def _links_of_length(distinct: DataFrame, threshold: float) -> DataFrame:
    """Links among distinct unit vectors of one length: ``node``, ``links`` and ``root``."""
    epsilon = float(np.sqrt(max(0.0, 2 - 2 * threshold)))
    total = distinct.count()
    sample = distinct.sample(min(1.0, 1.2 * AXIS_ROWS / total), seed=3).limit(AXIS_ROWS).toPandas().unit
    size = len(distinct.first().unit) // 8
    known = np.frombuffer(b"".join(sample)).reshape(-1, size) if len(sample) else np.eye(size)
    axes = np.linalg.svd(known - known.mean(axis=0), full_matrices=True)[2][:AXES].T if len(known) <= size else \
        np.linalg.eigh(np.cov(known.T))[1].reshape(size, size)[:, ::-1][:, :AXES]
    axes = np.pad(axes, ((0, 0), (0, AXES - axes.shape[1])))
    cells = [F.floor(F.col("place")[i] / max(epsilon, 1e-6)) for i in range(AXES)]
    ordered = (distinct.withColumn("place", _projected(axes)("unit"))
               .repartitionByRange(max(1, total // (8 * BLOCK)), *cells, F.col("place")[0], "node")
               .sortWithinPartitions(*cells, F.col("place")[0], "node").withColumn("part", F.spark_partition_id()))
    blocks = written(ordered.mapInPandas(_blocks(BLOCK), "part int, number int, nodes array<long>, weights array<long>, units binary, "
                                                  "low array<double>, high array<double>"), "blocks")
    counts = {r.part: r.n for r in blocks.groupBy("part").agg(F.count("*").alias("n")).collect()}
    before = dict(zip(sorted(counts), np.r_[0, np.cumsum([counts[p] for p in sorted(counts)])].tolist()))
    starts = distinct.sparkSession.createDataFrame(list(before.items()), "part int, before long")
    blocks = written(blocks.join(F.broadcast(starts), "part").withColumn("seq", F.col("before") + F.col("number")), "sequence")
    pairs = near_intervals(blocks.select("seq", "low", "high"), sum(counts.values()), epsilon)
    needs = tiles(pairs, max(1, min(TILE, TILE_BYTES // (2 * BLOCK * size * 8))))
    return (needs.join(blocks.select("seq", "nodes", "weights", "units"), "seq").groupBy("tile_a", "tile_b")
            .applyInPandas(_compare(threshold), "node long, links long, root long"))
