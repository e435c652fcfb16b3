"""Readers for the nightly extract's source tables.

Each table is read from ``<base>/<name>.parquet`` (a file or a folder of
part files) under its declared schema: declared columns in declared order,
absent columns null, nothing inferred. ``conform`` does the same for a
DataFrame that is already loaded, casting where stored types differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billreach.schemas import SOURCE_FIELDS


def conform(df: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    """Project ``df`` onto the declared ``(name, type)`` list."""
    stored = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in df.schema.fields}
    cols = []
    for name, dtype in fields:
        hit = stored.get(name.lower())
        if hit is None:
            cols.append(F.lit(None).cast(dtype).alias(name))
        elif hit[1].replace(" ", "") == dtype.replace(" ", ""):
            cols.append(F.col(hit[0]).alias(name) if hit[0] != name else F.col(name))
        else:
            cols.append(F.col(hit[0]).cast(dtype).alias(name))
    return df.select(*cols)


def read_source(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one source table under ``base`` with its declared schema.

    The reader takes the declared schema, so nothing is inferred: columns
    resolve by name, an absent column reads as null, and a column whose
    stored type cannot be read as the declared one fails the job.
    """
    fields = SOURCE_FIELDS[name]
    ddl = ", ".join(f"`{n}` {t}" for n, t in fields)
    return spark.read.schema(ddl).parquet(f"{base.rstrip('/')}/{name}.parquet")


class Sources:
    """Lazy access to the source tables of one extract folder.

    ``Sources(spark, base).pending_activity`` is the conformed DataFrame;
    each table is planned once per object so self-joins share one scan plan.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.base, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_FIELDS:
            return self.table(name)
        raise AttributeError(name)

    def register_views(self) -> None:
        """Expose every source table as a temporary view of the same name."""
        for name in SOURCE_FIELDS:
            self.table(name).createOrReplaceTempView(name)
