"""Passages that repeat across documents, found by content-defined chunking.

A gear hash rolls over the bytes of every text, and a chunk ends where it hits
a pattern. The hash sees only the last 16 bytes, so an insertion moves no
chunk end but those beside it, and a shared passage gives the same chunks in
every document. From each chunk on, the fewest chunks that make a passage are
deduplicated by digest. Those that follow each other in the same way in the
document that holds them first join to longer passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from billreach.llm.span_hash import mix, text_bytes
from billreach.llm.tables import written

#: A chunk ends at one byte in 32, but no sooner than 16 after another such place, and at 1,024 at last.
CUT_BITS, LEAST, MOST = 5, 16, 1024
#: Chunks in a row count as a passage from this many bytes on.
PASSAGE = 64
_GEAR = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Where the chunks of a text end; the last one ends with the text."""
    if not len(data):
        return np.zeros(0, np.int64)
    rolled = _GEAR[data]
    for step in (1, 2, 4, 8):
        rolled[step:] += rolled[:-step] << np.uint32(step)
    hits = np.flatnonzero(rolled >> np.uint32(32 - CUT_BITS) == 0) + 1
    hits = hits[np.diff(hits, prepend=-LEAST) >= LEAST]
    ends = np.unique(np.r_[hits, len(data)])
    starts = np.r_[0, ends[:-1]]
    parts = -(-(ends - starts) // MOST)
    if (parts == 1).all():
        return ends
    number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts) + 1
    return np.minimum(np.repeat(starts, parts) + number * MOST, np.repeat(ends, parts))


def runs(data: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the fewest chunks with ``least`` bytes, from every chunk on that has as many behind it."""
    ends = chunk_ends(data)
    starts = np.r_[0, ends[:-1]][: len(ends)]
    last = np.searchsorted(ends, starts + least)
    whole = last < len(ends)
    return starts[whole], ends[last[whole]]


def _digested(least: int):
    @F.pandas_udf("start array<int>, end array<int>, high array<long>, low array<long>")
    def digest(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            out = []
            for text in batch:
                data = text_bytes(text)
                starts, ends = runs(data, least)
                view = memoryview(data)
                digests = b"".join([blake2b(view[a:b], digest_size=16).digest() for a, b in zip(starts.tolist(), ends.tolist())])
                halves = np.frombuffer(digests, np.int64).reshape(-1, 2)
                out.append((starts.astype(np.int32), ends.astype(np.int32), halves[:, 0], halves[:, 1]))
            yield pd.DataFrame(out, columns=["start", "end", "high", "low"])

    return digest


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = PASSAGE) -> DataFrame:
    """Passages of at least ``least`` bytes that a document with a smaller id also holds.

    Returns one row per document with any: ``id_col``, ``text_key`` (xxhash64 of
    the text), ``passages`` (start and length in UTF-8 bytes, and ``first_id``,
    the smallest id that holds the passage's beginning and, in one piece, the
    whole of it) and ``repeated_bytes``. Passages with different first ids may
    overlap; none lies inside another, and bytes count once.

    Rows that share their id but not their text get a row each, and equal rows
    one together; what only rows of one id share is no repeated passage. Rows
    with a null id neither have nor give any. Null, empty and shorter texts have none.
    """
    digest = ["high", "low"]
    found = written(docs.where(F.col(id_col).isNotNull())
                    .select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), _digested(least)(text_col).alias("r"))
                    .select("id", "text_key", F.inline(F.arrays_zip("r.start", "r.end", "r.high", "r.low"))), "runs")
    repeated = (found.groupBy(*digest).agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
                .where("first_id < last_id").drop("last_id"))
    shared = written(found.join(repeated, digest), "repeated-runs")
    places = (shared.where("id = first_id").groupBy(*digest)
              .agg(F.min(F.struct("text_key", "start")).alias("place"))
              .select(*digest, F.col("place.text_key").alias("first_text"), F.col("place.start").alias("first_start")))
    later = (shared.where("id > first_id").join(places, digest)
             .select("id", "text_key", "start", "end", "first_id", "first_text", (F.col("start") - F.col("first_start")).alias("shift"))
             .distinct())

    document, source = ["id", "text_key"], ["first_id", "first_text", "shift"]
    along = Window.partitionBy(*document, *source).orderBy("start")
    apart = F.coalesce(F.col("start") > F.lag("end").over(along), F.lit(False)).cast("int")
    joined = (later.withColumn("apart", apart).withColumn("number", F.sum("apart").over(along))
              .groupBy(*document, *source, "number").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    before = Window.partitionBy(*document).orderBy("start", F.desc("end"), *source).rowsBetween(Window.unboundedPreceding, -1)
    outer = joined.withColumn("covered", F.coalesce(F.max("end").over(before), F.lit(0))).where("end > covered")
    return outer.groupBy(F.col("id").alias(id_col), "text_key").agg(
        F.sort_array(F.collect_list(F.struct("start", (F.col("end") - F.col("start")).alias("length"), "first_id"))).alias("passages"),
        F.sum(F.col("end") - F.greatest("start", "covered")).alias("repeated_bytes"))


def cut(text: str, passages: list[tuple[int, int]]) -> str:
    """The text without the given spans of its UTF-8 bytes; characters that a span holds in part stay."""
    data = text.encode("utf-8", "replace")
    inside = np.zeros(len(data) + 1, np.int32)
    for start, length in passages:
        inside[start] += 1
        inside[start + length] -= 1
    kept = np.cumsum(inside[:-1]) == 0
    data = np.frombuffer(data, np.uint8)
    begins = np.flatnonzero(data & 0xC0 != 0x80)
    kept = np.logical_or.reduceat(kept, begins)
    return data[np.repeat(kept, np.diff(begins, append=len(data)))].tobytes().decode()


@F.pandas_udf(StringType())
def _cut(texts: pd.Series, starts: pd.Series, lengths: pd.Series) -> pd.Series:
    return pd.Series([text if start is None else cut(text, list(zip(start, length)))
                      for text, start, length in zip(texts, starts, lengths)], dtype=object)


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = PASSAGE) -> DataFrame:
    """All documents, each without the passages that one with a smaller id also holds.

    Rows, columns and their order stay as they are, whatever the columns' names.
    The first document with a passage keeps it. See :func:`repeated_passages` for
    rows without an id and rows that share one.
    """
    found = repeated_passages(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "id", "text", least)
    rows = docs.select(F.struct("*").alias("document"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"))
    rows = rows.join(found.select("id", "text_key", "passages"), ["id", "text_key"], "left")
    text = F.when(F.col("passages").isNull(), F.col("document")[text_col]).otherwise(
        _cut(F.col("document")[text_col], "passages.start", "passages.length"))
    return rows.select(*[(text if c == text_col else F.col("document")[c]).alias(c) for c in docs.columns])
