"""Cheapest repair of conversations with empty, repeated, cut off or misplaced turns.

A repaired conversation is empty, or alternates user and assistant turns after
at most one system turn. Its grammar has one nonterminal for every two states of
a conversation, which derives the turns that lead from the one to the other, and
every rule in Chomsky normal form splits such a span at a state between them.
Spans are parsed bottom-up by length. Because the nonterminals name both ends of
a span, one split of it is as good as any other, so spans double in length and
long conversations are parsed in pieces, by many tasks, before the pieces join.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from billreach.llm.tables import text_of, written

#: States: nothing said yet, and the role that spoke last.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a turn with this role initial leads from a state.
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
COMPLETE = (START, ASSISTANT)
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
BLANKS = " \t\n\x0b\f\r"

#: The cheapest edits of a span per pair of states: cost, and the edits' initials.
Cell = dict[tuple[int, int], tuple[int, str]]


def _cheapest(edits: Iterable[tuple[tuple[int, int], tuple[int, str]]]) -> Cell:
    """Of equal costs the initials that sort first win.

    Equal costs never leave one string the beginning of another, so the choice
    for a span holds whatever follows it.
    """
    cell: Cell = {}
    for states, edit in edits:
        cell[states] = min(cell.get(states, edit), edit)
    return cell


def _joined(left: Cell, right: Cell) -> Cell:
    return _cheapest(((a, d), (cost + more, done + then)) for (a, b), (cost, done) in left.items()
                     for (c, d), (more, then) in right.items() if b == c)


def _insertions() -> Cell:
    """Any number of inserted turns: the closure of inserting none or one."""
    one = {(a, b): (INSERT, "I") for (a, role), b in NEXT.items() if role != "s"}
    cell = one | {(state, state): (0, "") for state in range(4)}
    while (wider := _joined(cell, cell)) != cell:
        cell = wider
    return cell


INSERTED = _insertions()


@lru_cache
def _turn(role: str, fault: str) -> Cell:
    """One turn, with insertions before it; ``fault`` is ``x`` where it must go, ``t`` where it is cut off."""
    edits = [((state, state), (DELETE, "D")) for state in range(4)]
    if fault != "x":
        extra = CUT_OFF if fault == "t" else 0
        edits += [((a, b), (extra, "K")) for (a, by), b in NEXT.items() if by == role]
        edits += [((a, b), (extra + REROLE, "R")) for (a, by), b in NEXT.items() if by != "s"]
    return _joined(INSERTED, _cheapest(edits))


def _merged(cells: list[Cell]) -> Cell:
    """Join neighbouring spans until one is left."""
    while len(cells) > 1:
        cells = [_joined(*pair) if len(pair) == 2 else pair[0] for pair in (cells[i:i + 2] for i in range(0, len(cells), 2))]
    return cells[0]


@lru_cache(10_000)
def _short_span(turns: str) -> Cell:
    return _merged([_turn(*turns[i:i + 2]) for i in range(0, len(turns), 2)])


def span(turns: str) -> Cell:
    """Parse adjacent turns, two characters each: role initial and fault."""
    return _merged([_short_span(turns[i:i + 16]) for i in range(0, len(turns), 16)])


def cheapest_repair(spans: list[Cell]) -> tuple[int, str]:
    """Cost and edits' initials for a whole conversation given as adjacent spans."""
    whole = _joined(_merged(spans), INSERTED)
    return min(edit for (first, last), edit in whole.items() if first == START and last in COMPLETE)


@F.pandas_udf(BinaryType())
def _parsed(turns: pd.Series) -> pd.Series:
    return turns.map(lambda piece: pickle.dumps(span(piece)))


@F.pandas_udf(StructType().add("illegal", LongType()).add("cost", LongType()).add("audit", StringType()))
def _repaired(turns: pd.Series, cells: pd.Series) -> pd.DataFrame:
    rows = []
    for pieces, parsed in zip(turns, cells):
        roles = "".join(pieces)[::2]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        rows.append((illegal, *cheapest_repair([pickle.loads(cell) for cell in parsed])))
    return pd.DataFrame(rows, columns=["illegal", "cost", "audit"])


def _keyed(rows: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    return rows.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), text_of(role_col).alias("role"),
                       text_of(text_col).alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))


def _times(copies: Column, turn: Column) -> Column:
    return F.repeat(turn, copies.cast("int"))


def conversation_repairs(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """Find each conversation's faults and its cheapest repair.

    Turns are taken by number, nulls first, then by role and by the SHA-256 of
    their text. A turn's first fault counts: ``blank``, ``duplicate`` (role and
    text came before) or ``truncated`` (it does not end in ``.``, ``!`` or ``?``).
    ``gaps`` counts missing turn numbers, ``illegal`` the neighbours whose roles
    cannot follow each other. ``audit`` holds the initials of the edits in order:
    Keep, Rerole, Delete, Insert; deleting costs 4, the others but keeping 3, and
    a cut off turn that stays 3 more. Null roles and texts are empty; rows with a
    null conversation form one. No rows give no conversations.
    """
    trimmed = F.rtrim("text", F.lit(BLANKS))
    turns = (_keyed(rows, conv_col, turn_col, role_col, text_col)
             .select("conv", "turn", "role", "digest", (trimmed == "").alias("blank"),
                     (~F.right(trimmed, F.lit(1)).isin(".", "!", "?")).alias("cut"))
             .groupBy("conv", "turn", "role", "digest", "blank", "cut").agg(F.count("*").alias("copies"))
             .withColumn("nth", F.expr("row_number() over (partition by conv, role, digest order by turn)")))
    fresh = (F.col("nth") == 1) & ~F.col("blank")
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("-")
    first = F.concat(initial, F.when(~fresh, "x").when(F.col("cut"), "t").otherwise("."))
    turns = written(turns.select(
        "conv", "turn", "role", "digest", F.when(F.col("blank"), F.col("copies")).otherwise(0).alias("blank"),
        F.when(F.col("blank"), 0).otherwise(F.col("copies") - fresh.cast("int")).alias("duplicate"),
        (fresh & F.col("cut")).cast("int").alias("truncated"),
        F.concat(first, _times(F.col("copies") - 1, F.concat(initial, F.lit("x")))).alias("turns")), "turns")
    order = ["conv", "turn", "role", "digest"]
    pieces = (turns.repartitionByRange(*order).withColumn("part", F.spark_partition_id())
              .groupBy("conv", "part").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "digest", "turns"))).alias("all"))
              .select("conv", "part", F.array_join("all.turns", "").alias("turns")).withColumn("cell", _parsed("turns")))
    repairs = (pieces.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("part", "turns", "cell"))).alias("all"))
               .select("conv", _repaired("all.turns", "all.cell").alias("found")).select("conv", "found.*"))
    faults = turns.groupBy(F.col("conv").alias("of")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *(F.sum(fault).cast("long").alias(fault) for fault in ("blank", "duplicate", "truncated")))
    return written(faults.join(repairs, F.col("of").eqNullSafe(F.col("conv"))).select(
        F.col("of").alias(conv_col), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"), "repairs")


def _script(audit: str) -> Iterator[tuple[str, str | None]]:
    """Each edit with the role that its turn gets."""
    stay = len(audit) - audit.count("D")
    place = -(stay % 2)
    for edit in audit:
        yield edit, None if edit == "D" else "system" if place < 0 else ("user", "assistant")[place % 2]
        place += edit != "D"


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's edits to the turns that follow them in the stream."""
    edits, upcoming, place = iter(()), None, 0
    for batch in batches:
        found = []
        for at, (audit, role, text) in enumerate(zip(*(batch.column(name).to_pylist() for name in ("audit", "role", "text")))):
            if audit is not None:
                edits, place = _script(audit), 0
            else:
                edit, new_role = upcoming
                if edit != "D":
                    found.append((at, place, edit, role if edit == "K" else new_role, text))
                    place += 1
            while (upcoming := next(edits, None)) and upcoming[0] == "I":
                found.append((at, place, "I", upcoming[1], ""))
                place += 1
        at, places, kinds, roles, texts = zip(*found) if found else ((),) * 5
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv").take(pa.array(at, pa.int64())), pa.array(places, pa.int64()), pa.array(kinds, pa.string()),
             pa.array(roles, pa.string()), pa.array(texts, pa.string())], ["conv", "place", "edit", "role", "text"])


def repaired_turns(rows: DataFrame, repairs: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                   role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The turns after the edits of ``conversation_repairs``: conversation, ``place`` (from 0), ``edit``, role and text.

    A conversation's turns stand together and in order. They pass through one
    task as a stream, so a long conversation needs time there but no memory.
    """
    turns = _keyed(rows, conv_col, turn_col, role_col, text_col)
    edits = repairs.select(F.col(conv_col).alias("conv"), "audit")
    conv_type = turns.schema["conv"].dataType.simpleString()
    stream = turns.unionByName(edits, allowMissingColumns=True).repartition("conv").sortWithinPartitions(
        "conv", F.col("audit").isNull(), "turn", "role", "digest")
    edited = stream.select("conv", "audit", "role", "text").mapInArrow(
        _edited, f"conv {conv_type}, place long, edit string, role string, text string")
    return edited.select(F.col("conv").alias(conv_col), "place", "edit", F.col("role").alias(role_col), F.col("text").alias(text_col))


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash one conversation after the other; each begins at place 0."""
    conv, running, conv_type = None, None, None
    for batch in batches:
        done, conv_type = [], batch.schema.field("conv").type
        for key, place, line in zip(*(batch.column(name).to_pylist() for name in ("conv", "place", "line"))):
            if place == 0:
                if running:
                    done.append((conv, running.hexdigest()))
                conv, running = key, sha256()
            else:
                running.update(b"\n")
            running.update(line)
        yield _digest_rows(done, conv_type)
    if running:
        yield _digest_rows([(conv, running.hexdigest())], conv_type)


def _digest_rows(done: list[tuple], conv_type: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([conv for conv, _ in done], conv_type), pa.array([text for _, text in done], pa.string())],
                                      ["conv", "sha256"])


def conversation_digests(turns: DataFrame, conv_col: str = "conv_id", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, for turns as ``repaired_turns`` returns them."""
    lines = turns.select(F.col(conv_col).alias("conv"), "place", F.concat(role_col, F.lit(":"), text_col).cast("binary").alias("line"))
    return lines.mapInArrow(_digested, f"conv {lines.schema['conv'].dataType.simpleString()}, sha256 string").withColumnRenamed(
        "conv", conv_col)
