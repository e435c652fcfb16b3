"""Contact history kept in a relational table, written and read through JDBC.

The table has eight columns: the history key, campaign, channel, status,
reason, transaction id, contact time and creation time. Writes append;
suppression reads filter by campaign, status and time in the database
(Spark pushes the predicates into the JDBC query) and split the read into
ranges of the contact time so several tasks read in parallel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

JDBC_COLUMNS = ["ban_hash", "campaign_id", "channel_type", "status", "reason_code", "transaction_id",
                "contact_ts", "created_ts"]


def write_history_jdbc(events: DataFrame, url: str, table: str, properties: dict[str, str],
                       partitions: int | None = None) -> None:
    """Append history events to the relational table (status kept as written)."""
    rows = events.select(*JDBC_COLUMNS)
    if partitions:
        rows = rows.repartition(partitions)
    rows.write.jdbc(url, table, mode="append", properties=properties)


def read_history_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                      since: dt.datetime, until: dt.datetime, partitions: int = 8) -> DataFrame:
    """Read history rows contacted in ``[since, until)``, split into time ranges across tasks."""
    df = spark.read.jdbc(url, table, column="contact_ts", lowerBound=since.isoformat(sep=" "),
                         upperBound=until.isoformat(sep=" "), numPartitions=partitions, properties=properties)
    return df.filter((F.col("contact_ts") >= F.lit(since)) & (F.col("contact_ts") < F.lit(until)))
