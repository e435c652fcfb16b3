"""The training-text operators applied to whole tables.

Each job takes the session and a folder of ``<name>.parquet`` tables.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from billreach.llm.exact_dedup import exact_duplicates
from billreach.llm.language import cross_checked
from billreach.llm.lines import repeated_lines
from billreach.llm.ngram_join import similar_documents
from billreach.llm.packing import packed
from billreach.llm.passages import repeated_passages
from billreach.llm.pieces import round_trip
from billreach.llm.quality import importance_sample
from billreach.llm.secrets import secret_findings
from billreach.llm.tables import table
from billreach.llm.target_sampling import target_sample
from billreach.llm.url_filter import judged_addresses
from billreach.llm.vector_join import similar_vectors

#: Verdicts for addresses whose host and path begin like this.
ADDRESS_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: DuckDB SQL for the same result as ``exact_documents``.
EXACT_DOCUMENTS_SQL = (Path(__file__).parent / "sql" / "exact_documents.sql").read_text()


def exact_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat an earlier one, blanks aside."""
    return exact_duplicates(table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces placed in sequences of 2,048."""
    return packed(table(spark, tables_dir, "documents"))


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents selected by importance towards those labelled good."""
    return importance_sample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def similar_document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents whose five-word shingles overlap by 0.8 or more."""
    return similar_documents(table(spark, tables_dir, "documents"))


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every credential-like run of characters with the verdict on it."""
    return secret_findings(table(spark, tables_dir, "documents"))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents encoded to SentencePiece ids and decoded again."""
    return round_trip(table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen a third of them."""
    return cross_checked(table(spark, tables_dir, "documents"))


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that repeat across documents, per later document."""
    return repeated_passages(table(spark, tables_dir, "documents"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of embeddings whose cosine is 0.9 or more."""
    return similar_vectors(table(spark, tables_dir, "embeddings"))


def similar_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that say nearly the same as others, and which of them to keep."""
    return repeated_lines(table(spark, tables_dir, "documents"))


def benchmark_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn in favour of those that resemble the benchmark texts."""
    return target_sample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to take, judged by their addresses alone."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    return judged_addresses(pages, ADDRESS_RULES).drop("url")
