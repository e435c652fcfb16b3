"""Exact duplicates of documents found through content-defined chunk recipes.

Each text is cut where its content says so (after the first sentence end past
a minimal length). Equal chunks get one short identifier, checked against the
chunk texts themselves, and a document becomes the ordered list of its chunk
identifiers, its recipe. Documents are equal when their recipes are. Each
distinct chunk crosses the network once to check its identifier; after that
only recipes move, about eight bytes for a thousand characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from billreach.llm.tables import text_of, written

#: Runs of blanks that are not already one space.
UNEVEN_BLANKS = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
#: From 1,000 characters on, a chunk ends after a sentence; at 8,000 it ends anyway.
CHUNK = r"(?s).{1000,8000}?(?<=[.!?] )|.{1,8000}"


def normalized(text: str | Column) -> Column:
    """The text with every run of blanks, tabs and line ends as one space."""
    return F.regexp_replace(text_of(text), UNEVEN_BLANKS, " ")


def chunks(text: Column) -> Column:
    """The chunks of a text in order; together they are the text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def short_id(chunk: Column, bits: int) -> Column:
    """Identifier of a chunk before it is checked: the leading bits of a 64-bit hash."""
    return F.shiftright(F.xxhash64(chunk), 64 - bits)


def ambiguous_ids(chunked: DataFrame, bits: int) -> DataFrame:
    """Identifiers that stand for more than one chunk text."""
    distinct = (chunked.select(F.explode("chunks").alias("chunk"))
                .select(short_id(F.col("chunk"), bits).alias("chunk_id"), "chunk").distinct())
    return distinct.groupBy("chunk_id").count().where("count > 1").select("chunk_id")


def told_apart(chunked: DataFrame, ambiguous: DataFrame, bits: int) -> DataFrame:
    """For documents holding an ambiguous identifier: which text each occurrence stands for.

    Returns one row per id and text with ``which``, the (position, number)
    pairs of those chunks, where number counts the texts of one identifier.
    """
    found = (chunked.select("id", F.sha2("text", 256).alias("whole"), F.posexplode("chunks").alias("at", "chunk"))
             .withColumn("chunk_id", short_id(F.col("chunk"), bits)).join(ambiguous, "chunk_id", "left_semi"))
    numbered = (found.select("chunk_id", "chunk").distinct()
                .withColumn("number", F.row_number().over(Window.partitionBy("chunk_id").orderBy("chunk"))))
    return (found.join(numbered, ["chunk_id", "chunk"]).distinct()
            .groupBy("id", "whole").agg(F.sort_array(F.collect_list(F.struct("at", "number"))).alias("which")))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", id_bits: int = 64) -> DataFrame:
    """Group documents whose texts are equal after evening out blanks.

    Returns one row per input row: ``id_col``, ``keep_id`` (the smallest id of
    its group), ``group_size``, ``kept`` and ``text_sha256`` of the evened
    text. A null text counts as empty. Rows that share an id share a verdict;
    a null id is kept only where its whole group has none. Other columns of
    the input are ignored, and an empty input gives an empty result.
    """
    evened = docs.select(F.col(id_col).alias("id"), normalized(text_col).alias("text"))
    chunked = evened.select("id", "text", chunks(F.col("text")).alias("chunks"))
    recipes = chunked.select("id", F.sha2("text", 256).alias("text_sha256"),
                             F.transform("chunks", lambda c: short_id(c, id_bits)).alias("recipe"))
    ambiguous = written(ambiguous_ids(chunked, id_bits), "ambiguous-chunks")
    if ambiguous.isEmpty():
        recipes = recipes.withColumn("which", F.lit(None).cast("array<struct<at:int,number:int>>"))
    else:
        which = told_apart(chunked, ambiguous, id_bits).withColumnRenamed("id", "which_id")
        same_row = F.col("id").eqNullSafe(F.col("which_id")) & (F.col("text_sha256") == F.col("whole"))
        recipes = recipes.join(which, same_row, "left").drop("which_id", "whole")
    recipes = written(recipes, "recipes")
    groups = written(recipes.groupBy("recipe", "which").agg(F.min("id").alias("keep_id"), F.count("*").alias("n"))
                     .where("n > 1").withColumnsRenamed({"recipe": "same", "which": "same_which"}), "copies")
    same = (F.col("recipe") == F.col("same")) & F.col("which").eqNullSafe(F.col("same_which"))
    keep_id = F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return recipes.join(groups, same, "left").select(
        F.col("id").alias(id_col), keep_id.alias("keep_id"), F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"), "text_sha256")
