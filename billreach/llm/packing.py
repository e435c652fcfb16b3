"""Pack tokenized documents into as few training sequences as possible.

Only the number of pieces of each length matters for where they go, and there
are no more lengths than a sequence has places. So the packing is planned on
that histogram: Martello and Toth's dominance reduction first fixes small sets
of lengths that no other filling can beat, then best fit, longest first,
places what is left. The plan says, for runs of equally long pieces, which
sequences take them; every piece finds its place from its rank among the
pieces of its length.
"""

from __future__ import annotations

import json
import re
import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from billreach.llm.tables import written

SEQUENCE = 2048
#: Id 0 ends every document.
END = 0
#: Pieces of one length that one task ranks.
RANKED = 200_000
#: How byte-level vocabularies split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The characters that stand for bytes in such vocabularies: printable ones for themselves, the rest from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = {chr(b): b for b in _PRINTABLE} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}


class Plan:
    """Places for pieces by length: runs of pieces that go to consecutive sequences."""

    def __init__(self, counts: dict[int, int], size: int = SEQUENCE):
        self.size, self.left, self.sequences = size, dict(sorted(counts.items())), 0
        self.ranks: dict[int, int] = defaultdict(int)
        self.runs: list[tuple[int, int, int, int]] = []  # length, first rank, first sequence, offset
        self._reduce()
        self.fixed = self.sequences
        self._best_fit()

    def _place(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.runs.append((length, self.ranks[length], sequence, offset))
        self.ranks[length] += count
        self.left[length] -= count
        if not self.left[length]:
            del self.left[length]

    def _fix(self, lengths: list[int], count: int) -> None:
        """Fill ``count`` new sequences with one piece of each length."""
        offset = 0
        for length in lengths:
            self._place(length, count, self.sequences, offset)
            offset += length
        self.sequences += count

    def _reduce(self) -> None:
        """Fix each set that dominates every other one holding the same longest piece.

        That is the piece alone where nothing fits beside it, and the piece
        with the longest one that fits if this fills the sequence or no two
        others fit together.
        """
        lengths = sorted(self.left)
        for length in reversed(lengths):
            while self.left.get(length):
                room, own = self.size - length, self.left[length]
                free = lambda n: self.left.get(n, 0) - (n == length)
                small = [n for n in lengths if free(n) > 0][:2] if own else []
                if not small or small[0] > room:
                    self._fix([length], own)
                    continue
                partner = next((n for n in range(room, 0, -1) if free(n) > 0), 0)
                two = 2 * small[0] if free(small[0]) > 1 else small[0] + small[1] if len(small) > 1 else room + 1
                if partner != room and two <= room:
                    break
                self._fix([length, partner], own // 2 if partner == length else min(own, self.left[partner]))

    def _best_fit(self) -> None:
        """Put the longest piece left where least room remains, opening sequences when none fits."""
        rooms: list[int] = []
        open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room: (first sequence, count)

        def leave(room: int, first: int, count: int) -> None:
            if room and count:
                if not open_runs[room]:
                    insort(rooms, room)
                open_runs[room].append((first, count))

        for length in sorted(self.left, reverse=True):
            while count := self.left.get(length, 0):
                at = bisect_left(rooms, length)
                if at < len(rooms):
                    room = rooms[at]
                    first, held = open_runs[room].pop()
                    if not open_runs[room]:
                        rooms.pop(at)
                    used = min(held, count)
                    self._place(length, used, first, self.size - room)
                    leave(room, first + used, held - used)
                    leave(room - length, first, used)
                else:
                    fits = self.size // length
                    full, each = (count // fits, fits) if count >= fits else (1, count)
                    for i in range(each):
                        self._place(length, full, self.sequences, i * length)
                    leave(self.size - each * length, self.sequences, full)
                    self.sequences += full

    def places(self):
        """A pandas UDF from (length, rank) to sequence and offset."""
        runs = np.array(sorted(self.runs), np.int64).reshape(-1, 4)
        keys = runs[:, 0] << 48 | runs[:, 1]

        @F.pandas_udf("sequence_id long, offset long")
        def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
            run = runs[np.searchsorted(keys, length.to_numpy(np.int64) << 48 | rank.to_numpy(np.int64), "right") - 1]
            return pd.DataFrame({"sequence_id": run[:, 2] + rank.to_numpy() - run[:, 1], "offset": run[:, 3]})

        return place


LONG_BLANKS = re.compile(r"\s{10000}")


@lru_cache(maxsize=1)
def _tokenizer(definition: str):
    """The tokenizer itself, which a worker loads only if a text needs it."""
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Callable[[str], list[int]]:
    """Text to ids for a tokenizer definition.

    Where the merges of a byte-level vocabulary stand in the order of their
    ids, they are its ranks, and the faster rank encoder gives the same ids. A
    text that holds a special token goes to the tokenizer itself, and so does one
    with a very long run of blanks, on which the other's pattern overflows.
    """
    import tiktoken

    model = json.loads(definition)["model"]
    special = [t["content"] for t in json.loads(definition)["added_tokens"]]
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    exact = lambda text: _tokenizer(definition).encode(text, add_special_tokens=False).ids
    if [model["vocab"][m] for m in merged] != list(range(256, 256 + len(merged))):
        return exact
    ranks = {bytes(_BYTES[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    by_rank = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return lambda text: exact(text) if any(s in text for s in special) or LONG_BLANKS.search(text) else by_rank(text)


def token_bytes(definition: str, text: str | None) -> bytes:
    """All ids of a document, little-endian, with the end id."""
    return np.array(_encoder(definition)(text or "") + [END], "<u4").tobytes()


def cut(count: int, size: int = SEQUENCE) -> list[tuple[int, int]]:
    """Start and length of a document's pieces; only the first may be shorter than a sequence."""
    first = count % size or size
    return [(0, first)] + [(at, size) for at in range(first, count, size)]


def _tokenized(definition: str, size: int, keep_ids: bool):
    @F.pandas_udf("array<struct<piece:int,start:long,length:long,ids_crc32:long,ids:binary>>")
    def tokenize(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            out = []
            for text in batch:
                ids = token_bytes(definition, text)
                out.append([{"piece": i, "start": at, "length": n, "ids_crc32": zlib.crc32(ids[4 * at: 4 * (at + n)]),
                             "ids": ids[4 * at: 4 * (at + n)] if keep_ids else None}
                            for i, (at, n) in enumerate(cut(len(ids) // 4, size))])
            yield pd.Series(out, dtype=object)

    return tokenize


def packed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_file: str | None = None,
           size: int = SEQUENCE, keep_ids: bool = False) -> DataFrame:
    """Tokenize documents and give every piece its place in a sequence.

    ``tokenizer_file`` is a tokenizers JSON file, by default the byte-level one
    in the folder that TOKENIZER_DIR names. Returns per piece: ``id_col``,
    ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``, and with ``keep_ids`` the ids themselves as little-endian
    32-bit numbers. Null and empty texts are one piece that holds the end id.
    Repeated rows are packed as often as they occur.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    pieces = written(docs.select(F.col(id_col).alias("id"), F.inline(_tokenized(definition, size, keep_ids)(text_col))), "pieces")
    total = pieces.count()
    shares = max(1, -(-total // RANKED))
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64("id", "piece"), F.lit(shares)))
    counts = written(dealt.groupBy("length", "share").agg(F.count("*").alias("n")), "piece-counts")
    plan = Plan({r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, size)
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("length", "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("skip"))
    order = Window.partitionBy("length", "share").orderBy("id", "piece", "ids_crc32")
    ranked = dealt.withColumn("rank", F.row_number().over(order) - 1).join(counts, ["length", "share"])
    placed = ranked.withColumn("place", plan.places()("length", F.col("rank") + F.col("skip")))
    return placed.select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset",
                         *["ids"] * keep_ids)


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves, from pieces that kept their ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.array_join(F.transform(parts, lambda p: F.hex(p["ids"])), "").alias("ids")).select(
        "sequence_id", F.unhex("ids").alias("ids"))
