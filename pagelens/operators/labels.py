"""Label-domain operators: filtering, naming and class balance.

The label domain is a small table ``(category, name, plain_name, position)``.
It is inlined as an ``IN`` list, which the Parquet scan can push down, or joined;
Spark broadcasts a table of that size, so the pages aren't shuffled to consult it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagelens.operators.common import keep_listed, round_half_even

UNKNOWN = -1
CLASSES = (0, 1, 2, 3, 4)


def filter_valid_labels(pages: DataFrame, domain: DataFrame, label: str = "category") -> DataFrame:
    """Pages whose label belongs to the domain; the unknown class stays.

    Null labels and codes outside the domain are dropped.
    """
    return keep_listed(pages, label, domain.select("category"))


def drop_unlabelled(pages: DataFrame, unknown: int = UNKNOWN, label: str = "category") -> DataFrame:
    """Pages with a non-null label other than ``unknown``; foreign codes stay."""
    return pages.where(F.col(label).isNotNull() & (F.col(label) != F.lit(unknown)))


def keep_classes(pages: DataFrame, classes=CLASSES, label: str = "category") -> DataFrame:
    """Pages whose label is one of the trainable classes."""
    return pages.where(F.col(label).isin(list(classes)))


def attach_label_names(pages: DataFrame, domain: DataFrame, label: str = "category") -> DataFrame:
    """Add ``category_name`` and ``plain_name`` from the domain.

    A non-null code outside the domain is named 'Classe <code>'; a null code
    gets null names.
    """
    names = domain.select(
        F.col("category").alias("__pl_cat"),
        F.col("name").alias("__pl_name"),
        F.col("plain_name").alias("__pl_plain"),
    )
    joined = pages.join(names, pages[label] == names["__pl_cat"], "left")
    fallback = F.concat(F.lit("Classe "), F.col(label).cast("string"))
    return joined.select(
        *pages.columns,
        F.coalesce("__pl_name", fallback).alias("category_name"),
        F.coalesce("__pl_plain", fallback).alias("plain_name"),
    )


def label_counts(pages: DataFrame, label: str = "category") -> DataFrame:
    """Rows per raw non-null label, ascending."""
    return (
        pages.where(F.col(label).isNotNull())
        .groupBy(label)
        .agg(F.count("*").alias("n_rows"))
        .orderBy(label)
    )


def class_counts(pages: DataFrame, label: str = "category") -> DataFrame:
    """Pages per label: a partial aggregate, so at most one row per label
    leaves each task."""
    return pages.groupBy(label).agg(F.count("*").alias("n_pages"))


def complete_domain(result: DataFrame, domain: DataFrame, label: str = "category") -> DataFrame:
    """One row per declared class, in declared order; absent classes get nulls."""
    return (
        domain.select("category", "name", "position")
        .join(result.withColumnRenamed(label, "category"), "category", "left")
        .orderBy("position")
    )


def class_distribution(valid_pages: DataFrame, domain: DataFrame, label: str = "category") -> DataFrame:
    """Count and share (2 dp, half to even) of pages for every declared class."""
    counts = class_counts(valid_pages, label)
    full = complete_domain(counts, domain)
    total = F.sum("n_pages").over(Window.partitionBy())
    # The window runs over the declared classes only (a handful of rows).
    return full.select(
        "category",
        "name",
        "position",
        F.col("n_pages").cast("bigint").alias("n_pages"),
        round_half_even(F.try_divide(F.col("n_pages") * 100.0, total), 2).alias("pct"),
    ).orderBy("position")


def class_imbalance(distribution: DataFrame) -> DataFrame:
    """Total, largest and smallest class and their ratio, from class_distribution.

    Absent classes are skipped; ties go to the lower declared position.
    """
    present = distribution.where(F.col("n_pages").isNotNull())
    largest = F.max_by(
        F.struct("name", "n_pages"), F.struct(F.col("n_pages"), -F.col("position"))
    )
    smallest = F.min_by(F.struct("name", "n_pages"), F.struct(F.col("n_pages"), F.col("position")))
    agg = present.agg(
        F.coalesce(F.sum("n_pages"), F.lit(0)).cast("bigint").alias("total"),
        largest.alias("l"),
        smallest.alias("s"),
    )
    return agg.select(
        "total",
        F.col("l.name").alias("largest_name"),
        F.col("l.n_pages").cast("bigint").alias("largest_count"),
        F.col("s.name").alias("smallest_name"),
        F.col("s.n_pages").cast("bigint").alias("smallest_count"),
        round_half_even(F.try_divide(F.col("l.n_pages"), F.col("s.n_pages")), 2)
        .cast("double")
        .alias("ratio"),
    )
