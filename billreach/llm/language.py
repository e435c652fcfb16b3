"""Language identification by prediction by partial matching (PPM).

Every language has a tree of byte contexts up to three long with counts of
what followed them. The code length of a byte comes from the longest context
that has seen it; each shorter one costs an escape, whose chance grows with
the number of different successors, and bytes already ruled out are left out.
The counts stay as they are after training, so all code lengths are worked out
once, and the language with the shortest code for a text wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billreach.llm.span_hash import text_bytes

#: Letters without case, one symbol for all other ASCII, and 16 for bytes over 127 by their low bits.
SYMBOLS = 43
_SYMBOL = np.array([27 + (b & 15) if b > 127 else b - 96 if 97 <= b <= 122 else 0 for b in range(256)], np.int32)
UNKNOWN = "und"


def contexts(text: str | None) -> np.ndarray:
    """One number per byte of a text for the byte and the three before it; separators count once in a row."""
    symbols = _SYMBOL[text_bytes(text and text.lower())]
    symbols = np.r_[np.zeros(3, np.int32), symbols]
    symbols = symbols[np.r_[True, True, True, (symbols[3:] > 0) | (symbols[2:-1] > 0)]]
    return ((symbols[:-3] * SYMBOLS + symbols[1:-2]) * SYMBOLS + symbols[2:-1]) * SYMBOLS + symbols[3:]


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Context counts of a partition by language."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch.text, batch.lang):
            held = counts.setdefault(lang, np.zeros(SYMBOLS ** 4, np.int32))
            np.add.at(held, contexts(text), 1)
    for lang, held in counts.items():
        found = np.flatnonzero(held)
        yield pd.DataFrame({"lang": lang, "context": found, "n": held[found]})


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits that PPM spends on each symbol after each context of three, from the counts of both."""
    levels = [counts.reshape((SYMBOLS,) * 4).astype(np.float64)]
    for _ in range(3):
        levels.append(levels[-1].sum(axis=0))
    chance = np.full(SYMBOLS, 1 / SYMBOLS)
    for seen in reversed(levels):
        total, kinds = seen.sum(axis=-1, keepdims=True), (seen > 0).sum(axis=-1, keepdims=True)
        left = np.where(seen > 0, 0, chance)
        free = left.sum(axis=-1, keepdims=True)
        escape = np.where(free > 0, kinds, 0)
        weight = np.maximum(total + escape, 1)
        chance = np.where(total > 0, seen / weight + escape / weight * left / np.where(free > 0, free, 1), chance)
    return -np.log2(chance).astype(np.float32).ravel()


@dataclass
class LanguageModel:
    """Languages and, per context and symbol, each language's code length in bits."""

    languages: list[str]
    bits: np.ndarray

    def judge(self, text_col: str | Column) -> Column:
        languages, bits = self.languages, self.bits

        @F.pandas_udf("lang string, score double")
        def judge(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for batch in texts:
                out = []
                for text in batch:
                    found, total = contexts(text), np.zeros(len(languages))
                    for at in range(0, len(found), 1 << 18):
                        total += bits[found[at: at + (1 << 18)]].sum(axis=0, dtype=np.float64)
                    best = int(total.argmin())
                    out.append((languages[best], 1 / np.exp2(np.maximum(total[best] - total, -1000)).sum()))
                yield pd.DataFrame(out, columns=["lang", "score"])

        return judge(text_col)


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count the contexts of all labelled documents.

    What reaches the driver is bounded by the number of contexts, about three
    million, times the number of languages. Rows without a text or a language
    take no part.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    counts = (rows.mapInPandas(_count, "lang string, context int, n long").groupBy("lang", "context")
              .agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts.lang.unique())
    bits = np.empty((SYMBOLS ** 4, len(languages)), np.float32)
    for i, lang in enumerate(languages):
        own, dense = counts[counts.lang == lang], np.zeros(SYMBOLS ** 4, np.int64)
        dense[own.context] = own.n
        bits[:, i] = code_lengths(dense)
    return LanguageModel(languages, bits)


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, its probability when all languages are equally likely.

    A text that is null or has no letter, and any text where nothing was
    learned, gets ``und`` with score 0.
    """
    known = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)) if model.languages else F.lit(False)
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    return (docs.withColumn("judged", F.when(known, model.judge(F.when(known, F.col(text_col)))))
            .withColumns({"lang_pred": F.coalesce("judged.lang", F.lit(UNKNOWN)), "score": F.coalesce("judged.score", F.lit(0.0))})
            .drop("judged"))


def cross_checked(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Identify every document with a model that has not seen a fixed third of them.

    A document is held out when the CRC-32 of its id as text leaves 1 when
    divided by 3; a null id is neither held out nor learned from. Returns
    ``id_col``, ``held_out``, ``lang_pred`` and ``score``.
    """
    fold = F.crc32(F.col(id_col).cast("string")) % 3
    model = train(docs.where(fold != 1), text_col, lang_col)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(fold == 1, F.lit(False)).alias("held_out"), F.col(text_col).alias("text"))
    return identify(rows, model).select(F.col("id").alias(id_col), "held_out", "lang_pred", "score")
