"""Evaluate an expensive expression once per row.

When later columns extract several fields of a parsed value
(``from_json(...).a``, ``.b``, ...), the optimizer may fold the parse into
every extraction and parse the text once per field. Routing the value
through a one-element ``inline`` generator gives it its own plan node, so
it is computed once and its fields become plain columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def with_fields_of(df: DataFrame, struct_value: Column) -> DataFrame:
    """Add the fields of a struct-valued expression as columns, computing it once.

    A null struct gives null fields; the row is kept.
    """
    return df.select("*", F.inline_outer(F.array(struct_value)))


def with_value(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add ``value`` as column ``name``, computed once per row."""
    return with_fields_of(df, F.struct(value.alias(name)))


def keep_greatest(df: DataFrame, keys: list[str], order: list[Column], counts: str | None = None,
                  extra: tuple[Column, ...] = ()) -> DataFrame:
    """One row per key: the row whose ``order`` values are greatest (nulls lose).

    Runs as an aggregate of ``max(struct(order..., row))``, which combines on
    the map side before the shuffle, so a key with very many copies costs one
    row per task instead of one sorted partition. The whole row is the last
    sort field, so ties resolve the same way on every run. ``counts`` names
    an optional column with the number of rows the key had, and ``extra`` are
    named aggregates over all rows of the key to add.
    """
    others = [c for c in df.columns if c not in keys]
    best = F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                          F.struct(*[F.col(c) for c in others]).alias("_row")))
    aggs = [best.alias("_best")] + ([F.count(F.lit(1)).alias(counts)] if counts else [])
    out = df.groupBy(*keys).agg(*aggs, *extra)
    added = out.columns[len(keys) + 1:]
    return out.select(*keys, *[F.col(f"_best._row.{c}").alias(c) for c in others], *added)


def earliest(ts: Column) -> Column:
    """An ordering value that is greatest for the earliest time (null last)."""
    return -F.unix_micros(ts)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` once and return it read back under its own schema.

    Cuts the lineage (later steps read the files, not the plan), fixes
    values that must not be recomputed (random ids, side effects), and
    skips schema inference on the way back.
    """
    schema = df.schema
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def existing(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` gives, or None where its path does not exist; any other failure is raised."""
    try:
        return read()
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def materialize_once(spark: SparkSession, make: Callable[[], DataFrame], path: str) -> DataFrame:
    """Like :func:`materialize`, but rows that an earlier attempt finished writing are used again."""
    finished = f"{path}.finished"
    if existing(lambda: spark.read.parquet(finished)) is None:
        materialize(make(), path)
        spark.range(1).write.mode("overwrite").parquet(finished)
    return spark.read.parquet(path)
