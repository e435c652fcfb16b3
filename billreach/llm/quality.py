"""Quality selection by importance resampling over hashed n-grams.

Two generative models share one hashed feature space: one of the documents
labelled good (the target), one of all documents (the raw text). A document's
importance weight is the ratio of its probabilities under the two. Gumbel
noise on the log weights turns taking the k largest into sampling without
replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billreach.llm.span_hash import mix, span_hashes, text_bytes
from billreach.llm.tables import written

BUCKETS = 1 << 16
#: Labelled documents used for fitting, at most: one half for the target model, the other to place the split.
FIT_ROWS = 20_000
#: Counts below about this many say little, and leave a bucket's ratio near one.
PRIOR = 20.0
_KIND = np.array([0 if c <= 32 else 1 if c >= 128 or chr(c).isalnum() else 2 for c in range(256)], np.int8)


def features(text: str | None) -> np.ndarray:
    """Buckets of a text's one- and two-token n-grams.

    Tokens are lower-cased runs of letters and digits, or of punctuation. One
    that repeats any of the three before it is replaced by a repeat mark, so
    all stuck text looks alike whatever it repeats.
    """
    data = text_bytes(text and text.lower())
    if not len(data):
        return np.zeros(0, np.int64)
    kinds = _KIND[data]
    edges = np.flatnonzero(np.r_[True, kinds[1:] != kinds[:-1], True])
    starts, ends = edges[:-1], edges[1:]
    token = kinds[starts] > 0
    tokens = span_hashes(data, starts[token], ends[token])
    marked = tokens.copy()
    for back in (3, 2, 1):
        marked[back:][tokens[back:] == tokens[:-back]] = back
    pairs = mix(marked[:-1] * np.uint64(3) + marked[1:])
    return (np.r_[mix(marked), pairs] % np.uint64(BUCKETS)).astype(np.int64)


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Feature counts of a partition: over all rows and over the target's rows."""
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for text, good in zip(batch.text, batch.good):
            found = np.bincount(features(text), minlength=BUCKETS)
            counts[0] += found
            if good:
                counts[1] += found
    held = np.flatnonzero(counts[0])
    yield pd.DataFrame({"bucket": held, "raw": counts[0, held], "target": counts[1, held]})


def _weights(ratios: np.ndarray):
    @F.pandas_udf("double")
    def weigh(texts: pd.Series) -> pd.Series:
        return pd.Series([float(ratios[features(t)].sum()) for t in texts], dtype=float)

    return weigh


@dataclass
class QualityModel:
    """Log ratio of target to raw probability per bucket, and the log weight that splits the labels."""

    ratios: np.ndarray
    split: float

    def log_weight(self, text_col: str) -> Column:
        return _weights(self.ratios)(text_col)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        fit_rows: int = FIT_ROWS) -> QualityModel:
    """Fit both models; ``labels`` has ``id_col`` and ``quality`` (1 good, 0 bad).

    The raw model counts every document. The target model counts the good ones
    in one half of at most ``fit_rows`` labelled documents, taken in hash order;
    the other half places the split. Rows whose id or label is null, and labels
    without a document, take no part. Without any good or any bad label in the
    second half every document passes.
    """
    sample = (labels.where(F.col(id_col).isNotNull() & F.col("quality").isin(0, 1))
              .groupBy(F.col(id_col).alias("label_id")).agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("label_id"), "label_id").limit(fit_rows)
              .withColumn("fits", F.pmod(F.xxhash64("label_id", F.lit(1)), F.lit(2)) == 0))
    sample = written(sample, "labelled-sample")
    labelled = docs.select(F.col(id_col).alias("label_id"), F.col(text_col).alias("text")).join(
        F.broadcast(sample), "label_id", "left")
    counts = (labelled.select("text", F.coalesce(F.expr("fits and quality = 1"), F.lit(False)).alias("good"))
              .mapInPandas(_counted, "bucket long, raw long, target long")
              .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas())
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[counts.bucket], target[counts.bucket] = counts.raw, counts.target
    expected = raw * (target.sum() / max(raw.sum(), 1))
    ratios = np.log((target + PRIOR) / (expected + PRIOR)).astype(np.float32)
    found = (labelled.where("not fits").select("quality", _weights(ratios)("text").alias("weight"))
             .toPandas())
    return QualityModel(ratios, _best_split(found.weight.to_numpy(), found.quality.to_numpy() == 1))


def _best_split(weights: np.ndarray, good: np.ndarray) -> float:
    """The middle of the gap that best separates good from bad; a good share lost costs ten times a bad one kept."""
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(weights)
    weights, good = weights[order], good[order]
    lost = np.r_[0, np.cumsum(good)] / good.sum()
    caught = np.r_[0, np.cumsum(~good)] / (~good).sum()
    at = int(np.argmax(caught - 10 * lost))
    if at == 0:
        return -np.inf
    return float(weights[at - 1: at + 1].mean())


def gumbel(id_col: str | Column, seed: int) -> Column:
    """Gumbel noise fixed by a row's id and the seed."""
    uniform = (F.shiftrightunsigned(F.xxhash64(id_col, F.lit(seed)), 11) + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


def kth_largest(keys: DataFrame, k: int, bins: int = 4096, few: int = 5000) -> float:
    """The k-th largest value of column ``key``, by counting ever narrower bins.

    No more than ``few`` values come to the driver, unless all of them are equal.
    """
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    above = 0
    while True:
        width = (high - low) / bins
        inside = keys.where(F.col("key").between(low, high))
        if width <= 0 or low + width == low:
            return low
        place = F.least(F.floor((F.col("key") - low) / width), F.lit(bins - 1)).alias("bin")
        for row in inside.groupBy(place).agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).orderBy(
                F.desc("bin")).toLocalIterator():
            if above + row.n >= k:
                break
            above += row.n
        low, high = row.low, row.high
        if row.n <= few:
            values = [r.key for r in keys.where(F.col("key").between(low, high)).select("key").collect()]
            return sorted(values, reverse=True)[k - above - 1]


def resampled(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text",
              seed: int = 7) -> tuple[DataFrame, float]:
    """Weigh every document and find the sampling key from which on it is selected.

    As many documents are selected as have a log weight over the model's split.
    Returns the rows ``id``, ``log_weight`` and ``key``, and the smallest
    selected key.
    """
    keyed = written(docs.select(F.col(id_col).alias("id"), model.log_weight(text_col).alias("log_weight"))
                    .withColumn("key", F.col("log_weight") + gumbel("id", seed)), "importance")
    k = keyed.where(F.col("log_weight") >= model.split).count()
    return keyed, kth_largest(keyed, k) if k else np.inf


def importance_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      seed: int = 7, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Select documents by importance resampling towards the ones labelled good.

    Returns one row per input row: ``id_col``, ``log_weight`` and ``kept``. Null
    and empty texts have weight 0. Rows with equal id and text share a verdict.
    """
    keyed, cut = resampled(docs, fit(docs, labels, id_col, text_col, fit_rows), id_col, text_col, seed)
    return keyed.select(F.col("id").alias(id_col), "log_weight", (F.col("key") >= cut).alias("kept"))


def selected_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       seed: int = 7, fit_rows: int = FIT_ROWS) -> DataFrame:
    """The selected documents with all their columns.

    The key is worked out again from each row, so no text crosses the network.
    """
    model = fit(docs, labels, id_col, text_col, fit_rows)
    _, cut = resampled(docs, model, id_col, text_col, seed)
    return docs.where(model.log_weight(text_col) + gumbel(id_col, seed) >= cut)
