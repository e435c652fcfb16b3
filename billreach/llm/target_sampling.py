"""Drawing documents whose word n-grams resemble those of target texts.

Every run of one to three words is a feature, hashed to one of 10,000 buckets.
A bucket's gain says how much more often the target uses it than the corpus;
a document's weight is the sum of its gains. Gumbel noise on the weights turns
taking the highest scores into a draw without replacement.

A batch's texts are joined with a separator that no text can hold, so one
regular expression finds the words of all of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billreach.llm.tables import written

BUCKETS = 10_000
LONGEST = 3
#: This byte never occurs in UTF-8.
SEPARATOR = b"\xff"
WORD, GAP = re.compile(rb"[0-9a-z\x80-\xfe]+"), re.compile(rb"[^0-9a-z\x80-\xfe]")
IN_WORD = np.array([WORD.match(bytes([byte])) is not None for byte in range(256)])
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Bytes handled at a time, which bounds the memory of batches of long texts.
BLOCK = 1 << 20


def features(texts: Sequence[bytes | None]) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Features of a batch, a block of text at a time: their texts (by place in the batch), length in words and buckets."""
    texts = [text or b"" for text in texts]
    begins = np.cumsum([0] + [len(text) + 1 for text in texts])
    joined = SEPARATOR.join(texts).translate(LOWER)
    at, words, owners = 0, [], np.zeros(0, np.int64)
    while at < len(joined):
        gap = GAP.search(joined, at + BLOCK)
        end = gap.start() if gap else len(joined)
        inside = IN_WORD[np.frombuffer(joined, np.uint8, end - at, at)]
        starts = at + np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
        seen = len(words)
        words += WORD.findall(joined, at, end)
        owners = np.r_[owners, np.searchsorted(begins, starts, side="right") - 1]
        spaced = [b" " + word for word in words]
        sums = list(map(crc32, words))
        for size in range(1, LONGEST + 1):
            if size > 1:
                sums = list(map(crc32, spaced[size - 1:], sums))
            first = max(seen, size - 1)
            whole = owners[first:] == owners[first - size + 1:len(owners) - size + 1]
            yield owners[first:][whole], size, np.fromiter(sums, np.int64, len(sums))[first - size + 1:][whole] % BUCKETS
        at, words, owners = end, words[1 - LONGEST:], owners[1 - LONGEST:]


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Features per bucket over a partition."""
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, _, buckets in features(batch.text):
            counts += np.bincount(buckets, minlength=BUCKETS)
    held = np.flatnonzero(counts)
    yield pd.DataFrame({"bucket": held, "n": counts[held]})


def bucket_counts(texts: DataFrame, text_col: str) -> np.ndarray:
    """Features per bucket over all whole texts."""
    found = (texts.select(F.col(text_col).cast("binary").alias("text")).mapInPandas(_counted, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(BUCKETS)
    counts[found.bucket] = found.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of smoothed target to corpus frequency, rounded down."""
    ratio = (target + 1) * (corpus.sum() + BUCKETS) / ((corpus + 1) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio))


def _measured(gains: np.ndarray):
    @F.pandas_udf("n_words long, n_features long, weight long")
    def measure(texts: pd.Series) -> pd.DataFrame:
        totals = np.zeros((3, len(texts)))
        for owners, size, buckets in features(texts):
            found = np.bincount(owners, minlength=len(texts))
            totals[0] += found * (size == 1)
            totals[1] += found
            totals[2] += np.bincount(owners, gains[buckets], len(texts))
        return pd.DataFrame(totals.T.astype(np.int64), columns=["n_words", "n_features", "weight"])

    return measure


def noise(id_col: str, seed: int) -> Column:
    """A thousand times the Gumbel noise that a row's id and the seed fix, rounded down."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """Add ``rank``, from 1 on in the given order, without bringing all rows to one task."""
    place = F.monotonically_increasing_id()
    rows = written(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", place), "ranked")
    part = F.shiftright("place", 33)
    sizes = rows.groupBy(part.alias("part")).count()
    before = sizes.select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before"))
    within = F.col("place").bitwiseAND((1 << 33) - 1)
    return (rows.withColumn("part", part).join(F.broadcast(before), "part")
            .withColumn("rank", F.col("before") + within + 1).drop("part", "place", "before"))


def target_sample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents that have ``min_words`` words, favouring those like the ``target`` texts.

    Returns one row per document: ``id_col``, ``n_features``, ``weight``,
    ``score`` and ``rank`` (1 for the highest score; null where not drawn).
    Null and empty texts have no features and weight 0. Ties go to the smaller
    id, a null id first. Repeated rows count each time. Without target texts
    the draw favours rare words; without documents the result is empty.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, text_col))
    measured = written(docs.select(F.col(id_col), _measured(gains)(F.col(text_col).cast("binary")).alias("found"))
                       .select(id_col, "found.*").withColumn("score", F.col("weight") + noise(id_col, seed)), "weighed")
    long_enough = F.col("n_words") >= min_words
    drawn = measured.where(long_enough).count() * percent // 100
    columns = [id_col, "n_features", "weight", "score"]
    placed = ranked(measured.where(long_enough).select(columns), F.desc("score"), F.asc(id_col))
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).cast("long").alias("rank")
    rest = measured.where(~long_enough).select(*columns, F.lit(None).cast("long").alias("rank"))
    return placed.select(*columns, rank).unionByName(rest)
