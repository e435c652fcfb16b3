"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billreach.session import scratch_path

#: Makes Spark delete the shuffle files of a query when it ends, not when its plan is garbage collected.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a step's rows once and read them back.

    Later steps then neither repeat the work nor depend on an executor that
    may be lost, and joins plan their own exchanges, which adaptive execution
    can split where one key holds many rows. The shuffle files behind the rows
    are deleted as soon as they are written, so that the disk holds those of
    one step at a time.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(FREE_SHUFFLES) if before is None else spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.parquet(path)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the text tables in a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def text_of(column: str | Column) -> Column:
    """A text column with null as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))
