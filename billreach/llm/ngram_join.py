"""Documents whose word n-gram sets have a Jaccard similarity over a threshold.

MinHash banding finds the candidates: the numbers of bands and of rows in a
band follow from the recall wanted at the threshold. Documents with the same
n-gram set are one node of the join, so copies are never paired with each
other. Candidates from ordinary buckets are paired one by one and verified on
their whole n-gram sets. Documents that meet in a crowded bucket go to blocks
of bounded size, and each task compares two blocks, returning counts and a
spanning forest instead of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from billreach.llm.blocks import block_links, block_pairs
from billreach.llm.components import connected_components
from billreach.llm.span_hash import mix, word_ngrams
from billreach.llm.tables import written

#: Buckets with more members than this are compared in blocks.
CROWDED = 64
#: Documents of one block; a task holds the n-gram sets of two blocks.
BLOCK = 256
#: Estimated similarity may miss the true one by this much; six standard deviations of 120 hashes at 0.8.
SLACK = 0.25


def choose_bands(threshold: float, recall: float = 0.9999, hashes: int = 128) -> tuple[int, int]:
    """Bands and rows: the most selective bands that still reach the recall at the threshold."""
    best = (1, 1)
    for rows in range(1, hashes + 1):
        bands = max(1, math.ceil(math.log(1 - recall) / math.log1p(-(threshold ** rows)))) if threshold < 1 else 1
        if bands * rows > hashes:
            break
        best = (bands, rows)
    return best


def _minima(grams: np.ndarray, count: int) -> np.ndarray:
    """The smallest value of each of ``count`` hash functions over a set."""
    factors = mix(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.full(count, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(grams), 2048):
        np.minimum(least, (grams[at: at + 2048] * factors[:, None]).min(axis=1), out=least)
    return least


def _signatures(n: int, bands: int, rows: int):
    """Per text: a 128-bit name of its n-gram set, one key per band, one byte per hash."""

    @F.pandas_udf("set_id binary, bands array<long>, sketch binary")
    def sign(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weights = (2 * np.arange(rows, dtype=np.uint64) + np.uint64(1))
        numbers = mix(np.arange(bands, dtype=np.uint64))
        for batch in texts:
            out = []
            for text in batch:
                grams = word_ngrams(text, n)
                if not len(grams):
                    out.append((None, None, None))
                    continue
                least = _minima(grams, bands * rows)
                keys = mix((mix(least).reshape(bands, rows) * weights).sum(axis=1, dtype=np.uint64) ^ numbers)
                out.append((blake2b(grams.tobytes(), digest_size=16).digest(), keys.view(np.int64),
                            (least >> np.uint64(40)).astype(np.uint8).tobytes()))
            yield pd.DataFrame(out, columns=["set_id", "bands", "sketch"])

    return sign


@F.pandas_udf(DoubleType())
def _estimate(a: pd.Series, b: pd.Series) -> pd.Series:
    """Similarity estimated from two sketches of one byte per hash."""
    if not len(a):
        return pd.Series([], dtype=float)
    same = np.frombuffer(b"".join(a), np.uint8) == np.frombuffer(b"".join(b), np.uint8)
    return pd.Series(same.reshape(len(a), -1).mean(axis=1))


def _gram_sets(n: int):
    @F.pandas_udf("array<long>")
    def grams(texts: pd.Series) -> pd.Series:
        return pd.Series([word_ngrams(t, n).view(np.int64) for t in texts], dtype=object)

    return grams


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of every two sets of a list."""
    sizes = np.array([len(s) for s in sets])
    names, columns = np.unique(np.concatenate(sets), return_inverse=True)
    rows = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, len(names), 4096):
        a, b = np.searchsorted(columns, [first, first + 4096])
        held = np.zeros((len(sets), 4096), np.float32)
        held[rows[a:b], columns[a:b] - first] = 1
        common += held @ held.T
    return common


def _compare_blocks(threshold: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.asarray(s) for s in rows.grams]
        common = _overlaps(sets)
        sizes = np.array([len(s) for s in sets], np.float64)
        linked = common >= threshold * (sizes[:, None] + sizes - common)
        return block_links(rows, linked)

    return compare


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                      threshold: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """Join documents with themselves on n-gram similarity.

    Returns one row per input row: ``id_col``, ``class_id`` (the smallest id
    reachable through links), ``n_links`` (other rows linked directly, copies
    included) and ``kept`` (whether it is the one that stands for its class).
    Words are lower-cased runs of letters and digits, or single letters in
    scripts without blanks between words. A text of fewer than n words is one n-gram. A text without words, or null, links with nothing.
    Rows that share an id share its class; of rows with a null id, each class
    takes the smallest id that is not null. Extra columns are ignored.
    """
    bands, rows = choose_bands(threshold, recall)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = written(texts.select("id", _signatures(n, bands, rows)("text").alias("s")).select("id", "s.*"), "signed")
    sets = written(signed.where("set_id is not null").groupBy("set_id").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies"),
        F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "gram-sets")

    keys = sets.select("set_id", F.explode("bands").alias("band"))
    buckets = written(keys.groupBy("band").agg(F.count("*").alias("members"), F.min("set_id").alias("least"))
                      .where("members > 1"), "buckets")
    met = written(keys.join(buckets, "band"), "met")
    crowds = written(connected_components(met.where(F.col("members") > CROWDED), "set_id", "least"), "crowds")

    ordinary = met.where(F.col("members") <= CROWDED).select("band", "set_id")
    pairs = (ordinary.withColumnRenamed("set_id", "a").join(ordinary.withColumnRenamed("set_id", "b"), "band")
             .where("a < b").select("a", "b").distinct())
    for side in "ab":
        about = sets.join(crowds, sets.set_id == crowds.node, "left").select(
            F.col("set_id").alias(side), F.col("sketch").alias(f"sketch_{side}"), F.col("component").alias(f"crowd_{side}"))
        pairs = pairs.join(about, side)
    likely = written(pairs.where(~F.coalesce(F.expr("crowd_a = crowd_b"), F.lit(False)))
                     .where(_estimate("sketch_a", "sketch_b") >= threshold - SLACK).select("a", "b"), "likely")

    needed = likely.select("a").union(likely.select("b")).union(crowds.select("node")).distinct().toDF("set_id")
    wanted = written(sets.join(needed, "set_id").select("set_id", "first_id", "copies"), "wanted")
    grams = written(texts.join(wanted, F.col("id").eqNullSafe(F.col("first_id")), "left_semi")
                    .select(_gram_sets(n)("text").alias("grams")).select(_set_name("grams").alias("set_id"), "grams")
                    .join(wanted, "set_id").select("set_id", "copies", "grams").dropDuplicates(["set_id"]), "grams")

    checked = likely
    for side in "ab":
        checked = checked.join(grams.select(F.col("set_id").alias(side), F.col("copies").alias(f"copies_{side}"),
                                            F.col("grams").alias(f"grams_{side}")), side)
    common = F.size(F.array_intersect("grams_a", "grams_b"))
    checked = written(checked.withColumn("common", common)
                      .where(F.col("common") >= threshold * (F.size("grams_a") + F.size("grams_b") - F.col("common")))
                      .select("a", "b", "copies_a", "copies_b"), "checked")
    blocks = block_pairs(grams.join(crowds, grams.set_id == crowds.node).select(
        F.col("component").alias("crowd"), F.col("set_id").alias("node"), F.col("copies").alias("weight"), "grams"), BLOCK)
    within = written(blocks.groupBy("crowd", "left", "right").applyInPandas(
        _compare_blocks(threshold), "node binary, links long, root binary"), "within")

    classes = connected_components(checked.select("a", "b").union(within.select("node", "root")))
    links = (checked.select(F.col("a").alias("node"), F.col("copies_b").alias("links"))
             .union(checked.select("b", "copies_a")).union(within.select("node", "links"))
             .groupBy("node").agg(F.sum("links").alias("links")))
    about = written(sets.select("set_id", "first_id", "copies")
                    .join(classes.withColumnRenamed("node", "set_id"), "set_id", "left")
                    .join(links.withColumnRenamed("node", "set_id"), "set_id", "left"), "linked-sets")
    heads = written(about.where("component is not null").groupBy("component").agg(F.min("first_id").alias("head")), "heads")
    about = written(about.join(heads, "component", "left").select(
        "set_id", F.coalesce("head", "first_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "classes")
    class_id = F.when(F.col("n_links").isNull(), F.col("id")).otherwise(F.col("class_id"))
    return signed.select("id", "set_id").join(about, "set_id", "left").select(
        F.col("id").alias(id_col), class_id.alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.col("id").eqNullSafe(class_id).alias("kept"))


@F.pandas_udf(BinaryType())
def _set_name(grams: pd.Series) -> pd.Series:
    """The 128-bit name of an n-gram set."""
    return pd.Series([blake2b(np.asarray(g, np.int64).tobytes(), digest_size=16).digest() for g in grams], dtype=object)
