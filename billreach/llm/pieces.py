"""Encode and decode texts with a SentencePiece model through a table of distinct words.

No piece of the model holds a word marker behind another character, so a text
can be cut before every run of markers and each part segmented on its own.
Each distinct marked word is segmented once; its ids and its decoded text are
then joined back by position.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billreach.llm.word_table import WordTable, in_portions

MARK = "▁"
_MARKED = re.compile(r" +[^ ]*")


@lru_cache(maxsize=1)
def _tables(model: bytes):
    """Ids, as text, and decoded text of the words that follow one marker."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    if any(MARK in processor.id_to_piece(i).lstrip(MARK) for i in range(processor.get_piece_size())):
        raise ValueError("pieces of this model cross word markers")

    marker = [processor.piece_to_id(MARK)]

    def segment(words: list[str]) -> Iterator[tuple[str, str]]:
        ids = [found or marker for found in processor.encode(words, num_threads=1)]
        for found, word, decoded in zip(ids, words, processor.decode(ids, num_threads=1)):
            yield "".join([f",{i}" for i in found]), word if decoded == word else decoded

    return WordTable(segment)


def marked_words(text: str) -> list[str]:
    """What follows each run's last but one marker; the text itself begins with a marker."""
    if "  " in text or text[:1] == " " or text[-1:] == " ":
        return [word[1:] for word in _MARKED.findall(" " + text)]
    return text.split(" ")


def encoded(model: bytes, texts: Iterable[str | None]) -> Iterator[tuple[str, str]]:
    """Per text its ids, joined by commas, and the text they decode to."""
    table = _tables(model)
    for portion in in_portions(texts):
        words = [marked_words(text.replace(MARK, " ")) if text else [] for text in portion]
        table.learn(set().union(*words))
        for parts in words:
            found = [table[word] for word in parts]
            yield "".join([f[0] for f in found])[1:], " ".join([f[1] for f in found])


def _round_trip(model: bytes, keep: bool):
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string, ids string, decoded string")
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for ids, decoded in encoded(model, batch):
                rows.append((ids.count(",") + 1 if ids else 0, hashlib.sha256(ids.encode()).hexdigest(),
                             hashlib.sha256(decoded.encode()).hexdigest(), ids if keep else None, decoded if keep else None))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256", "ids", "decoded"])

    return run


def round_trip(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model_file: str | None = None,
               keep: bool = False) -> DataFrame:
    """Encode every text and decode its ids again.

    ``model_file`` is a SentencePiece model, by default the one in the folder
    that TOKENIZER_DIR names. Returns one row per input row: ``id_col``,
    ``n_tokens``, ``ids_sha256`` of the ids joined by commas and
    ``decoded_sha256``; with ``keep`` also ``ids`` (an array) and ``decoded``.
    Null counts as empty, and an empty text has no ids.
    """
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    out = docs.select(F.col(id_col).alias("id"), _round_trip(model, keep)(text_col).alias("r")).select(
        F.col("id").alias(id_col), "r.*")
    if not keep:
        return out.drop("ids", "decoded")
    ids = F.when(F.col("ids") == "", F.array().cast("array<int>")).otherwise(F.split("ids", ",").cast("array<int>"))
    return out.withColumn("ids", ids)
