"""Page exports as files: Parquet, or CSV with quoted multi-line fields.

CSV exports are read with a declared schema (never inferred). Only an empty field
without quotes is null, and a quoted one is '': markers such as 'NA' or 'null' stay text. Quoted fields may hold
commas, doubled quotes and line breaks, so CSV files are read whole
(``multiLine``) rather than split by line.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pagelens.sources.tables import SCHEMAS

CSV_READ_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "quote": '"',
    # Stands for an empty field inside the reader; with "" it would take '' for null.
    "nullValue": "\u0000",
    "emptyValue": "",
    "mode": "FAILFAST",
}

CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "quote": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_pages(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read the ``name`` export under ``data_dir`` with its declared schema."""
    schema = SCHEMAS[name]
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(os.path.join(data_dir, f"{name}.parquet"))
    if fmt == "csv":
        return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(os.path.join(data_dir, f"{name}.csv"))
    raise ValueError(f"unsupported format {fmt!r}")


def read_csv_export(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one CSV export file or folder with the schema of table ``name``."""
    return spark.read.schema(SCHEMAS[name]).options(**CSV_READ_OPTIONS).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV that :func:`read_csv_export` reads back unchanged
    (white space kept, '' distinct from null)."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
