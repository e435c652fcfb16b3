"""Tables that keep one current row per key and are updated in place.

Rows lie in folders by some of their key columns and, below these, by a hash
of the whole key. An update reads and rewrites only the folders that its keys
fall into; all other files stay as they are.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billreach.functions.frames import keep_greatest, materialize
from billreach.session import scratch_path

#: Hash folders per combination of the folder columns, fixed when a table is first written.
PARTS = 16
_PART = "part_of_"


def latest_versions(stored: DataFrame | None, incoming: DataFrame, keys: tuple[str, ...], version: str) -> DataFrame:
    """The row with the greatest ``version`` per key, the incoming one on equal versions."""
    inc = incoming.withColumn("_incoming", F.lit(1))
    both = inc if stored is None else stored.withColumn("_incoming", F.lit(0)).unionByName(inc)
    return keep_greatest(both, list(keys), [F.col(version), F.col("_incoming")]).select(*incoming.columns)


def _folder(columns: list[str]) -> Column:
    """One text per folder; a null is told apart from every value."""
    return F.to_json(F.struct(*columns))


def _stored(incoming: DataFrame, table: str) -> DataFrame | None:
    """The table under the column types of ``incoming``, with its hash column."""
    spark = incoming.sparkSession
    try:
        found = spark.read.parquet(table)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no table, or none with rows
            return None
        raise
    part = next(c for c in found.columns if c.startswith(_PART))
    return spark.read.schema(incoming.withColumn(part, F.lit(0)).schema).parquet(table)


def upsert(incoming: DataFrame, table: str, keys: tuple[str, ...], version: str, folders: tuple[str, ...] = (),
           parts: int = PARTS) -> None:
    """Put ``incoming`` into the table at the path ``table``, which need not exist yet.

    Per key the row with the greatest ``version`` stays, the incoming one on
    equal versions. ``folders`` are key columns whose values name folders; an
    empty text in them counts as null. One update runs at a time. The new
    content of the changed folders is complete below the checkpoint root before
    the first old file goes; if the job ends while folders are exchanged, it
    can be put in place from there.
    """
    incoming = incoming.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in folders})
    stored = _stored(incoming, table)
    if stored is not None:
        parts = int(next(c for c in stored.columns if c.startswith(_PART)).removeprefix(_PART))
    part = f"{_PART}{parts}"
    places = [*folders, part]
    merged = incoming.withColumn(part, F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int"))
    if stored is None:
        merged = latest_versions(None, merged, keys, version)
    else:
        merged = materialize(merged, scratch_path(incoming.sparkSession, "upsert-incoming"))
        touched = [r[0] for r in merged.select(_folder(places)).distinct().collect()]
        merged = materialize(latest_versions(stored.where(_folder(places).isin(touched)), merged, keys, version),
                             scratch_path(incoming.sparkSession, "upsert-merged"))
    (merged.hint("rebalance", *places).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*places).parquet(table))


def read_kept(like: DataFrame, table: str) -> DataFrame:
    """The rows of a kept table, if there are any, with the columns and types of ``like``."""
    stored = _stored(like, table)
    return like.limit(0) if stored is None else stored.select(*like.columns)
