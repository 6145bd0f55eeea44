"""Parquet tables that are stored in buckets of a key, so that joining or grouping two of
them by it moves no rows.

The catalog holds what a folder of files can't say: how the rows were dealt out. Tables
are registered under a name made from their folder, and again by any session that reads
them first.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

# Tables can be joined without a shuffle if they have equally many.
BUCKETS = 64


def _name(folder: str) -> str:
    return f"bucketed_{hashlib.md5(folder.encode()).hexdigest()}"


def write_bucketed(rows: DataFrame, folder: str, key: str = "page_id", buckets: int = BUCKETS) -> None:
    """Write ``rows`` to a new folder, one sorted file per bucket."""
    writer = rows.repartition(buckets, key).write.format("parquet").option("path", folder)
    writer.bucketBy(buckets, key).sortBy(key).saveAsTable(_name(folder))


def read_bucketed(spark: SparkSession, folder: str, key: str = "page_id", buckets: int = BUCKETS) -> DataFrame:
    """The table that ``write_bucketed`` wrote to ``folder`` with the same key and buckets."""
    name = _name(folder)
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(folder).schema)
        spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) SORTED BY (`{key}`) "
            f"INTO {buckets} BUCKETS LOCATION '{folder}'"
        )
    return spark.table(name)
