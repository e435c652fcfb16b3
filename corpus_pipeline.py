"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept and returns a
DataFrame, which is written as Parquet and read again for the next stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billreach.llm.exact_dedup import exact_duplicates
from billreach.llm.ngram_join import similar_documents
from billreach.llm.packing import packed
from billreach.llm.quality import selected_documents
from billreach.llm.secrets import without_secrets
from billreach.llm.tables import table, written


def _without(docs: DataFrame, judge: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Drop the documents that ``judge`` does not keep.

    It gets each row under a name that orders rows by doc_id and tells apart
    those that share one or have none. The columns of the documents stay packed
    meanwhile, so none of their names can clash.
    """
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col("_metadata.file_name").alias("file"),
                     F.col("_metadata.row_index").alias("at")).alias("row")
    whole = F.struct("*").alias("document")
    try:
        rows = docs.select(place, whole, "text")
    except AnalysisException:  # the rows do not come from files yet
        rows = written(docs, "documents").select(place, whole, "text")
    dropped = judge(rows.select("row", "text"), "row").where("not kept").select("row")
    return rows.join(dropped, "row", "left_anti").select("document.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents selected by importance towards those labelled good."""
    return selected_documents(docs, table(spark, tables_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first of each group of documents that are equal but for blanks."""
    return _without(docs, exact_duplicates)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first of each class of documents with similar n-gram sets."""
    return _without(docs, similar_documents)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep every document, with a mark in the place of each secret."""
    clean = without_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 2,048."""
    return packed(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take ``documents`` through all stages."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name)
    return docs
