"""Readers for the page tables, with declared schemas.

Tables live as ``<name>.parquet`` under a data folder. Every reader declares
its schema instead of inferring it, so a wrong export fails loudly at read time
and the scan reads only the columns a query needs (Catalyst prunes the declared
columns that are never referenced).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LABELLED_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("category", T.LongType()),
    ]
)

UNLABELLED_SCHEMA = T.StructType(
    [T.StructField("page_id", T.LongType()), T.StructField("body", T.StringType())]
)

SUBMISSION_SCHEMA = T.StructType(
    [T.StructField("page_id", T.LongType()), T.StructField("category", T.LongType())]
)

CATEGORY_SCHEMA = T.StructType(
    [
        T.StructField("category", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("plain_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("category", T.LongType()),
        T.StructField("extracted_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("batch_no", T.IntegerType()),
    ]
)

CORRECTION_SCHEMA = T.StructType(
    [
        T.StructField("correction_id", T.LongType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("category", T.LongType()),
        T.StructField("corrected_at", T.TimestampNTZType()),
        T.StructField("reviewer", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

SCHEMAS = {
    "court_pages": LABELLED_SCHEMA,
    "unlabelled_pages": UNLABELLED_SCHEMA,
    "submission_sample": SUBMISSION_SCHEMA,
    "page_categories": CATEGORY_SCHEMA,
    "page_feed": FEED_SCHEMA,
    "label_corrections": CORRECTION_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one page table as delivered, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def distinct_pages(df: DataFrame, key: str = "page_id") -> DataFrame:
    """Keep one row per key, for tables whose rows equal in ``key`` are copies.

    Copies are rare, so the rows are dealt out by key first and sorted once,
    instead of once more before the shuffle. Later per-page groupings
    (``groupBy(key, ...)``) reuse that partitioning without another exchange.
    """
    return df.repartition(key).dropDuplicates([key])


def labelled_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """court_pages with exact repeated rows counted once."""
    return distinct_pages(read_table(spark, data_dir, "court_pages"))


def unlabelled_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "unlabelled_pages")


def label_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_categories")


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_feed")


def corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "label_corrections")


def as_timestamp(col: str | F.Column) -> F.Column:
    """Wall-clock timestamps, which are in UTC, as Spark TIMESTAMP values.

    They go through text, because as a time in the session's zone some of them do not
    exist: the hour that is skipped when summer time begins.
    """
    return F.concat((F.col(col) if isinstance(col, str) else col).cast("string"), F.lit("Z")).cast("timestamp")
