"""Exact-duplicate jobs: one page per text, label conflicts, train/test leaks.

Texts are grouped through their SHA-256 digest, so shuffles carry 32 bytes per
page instead of whole page texts, and every grouping is a partial aggregate:
the boilerplate text that a large share of pages repeat is combined map-side
and never lands in one task as a list of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def text_key(col: str) -> F.Column:
    """Binary SHA-256 of a text's UTF-8 bytes; null text gives null (one group)."""
    return F.unhex(F.sha2(F.col(col), 256))


def first_per_text(pages: DataFrame, text: str = "body", key: str = "page_id") -> DataFrame:
    """One row per distinct text: the row with the lowest ``key``.

    ``min_by`` keeps one candidate row per text per task before the shuffle.
    """
    cols = pages.columns
    best = pages.groupBy(text_key(text).alias("__k")).agg(F.min_by(F.struct(*cols), F.col(key)).alias("__r"))
    return best.select("__r.*")


def dedupe_exact(pages: DataFrame, text: str = "body", label: str = "category") -> DataFrame:
    """Lowest page per distinct text, with the number of pages sharing the text
    and the number of distinct non-null labels among them.

    Pages are chosen by digest; only the chosen ones' texts are fetched afterwards.
    """
    per_label = pages.groupBy(text_key(text).alias("__k"), F.col(label).alias("__l")).agg(
        F.count("*").alias("__n"),
        F.min("page_id").alias("__id"),
    )
    best = per_label.groupBy("__k").agg(
        F.min("__id").alias("page_id"),
        F.sum("__n").cast("bigint").alias("n_copies"),
        F.count("__l").cast("bigint").alias("n_categories"),
    )
    return pages.join(best.drop("__k"), "page_id").select("page_id", label, text, "n_copies", "n_categories")


def label_conflicts(pages: DataFrame, domain: DataFrame, text: str = "body", label: str = "category") -> DataFrame:
    """Non-null texts held by pages of two or more distinct labels.

    ``top_category`` is the most frequent label of the text, ties to the lower
    declared position.
    """
    positions = domain.select(F.col("category").alias(label), "position")
    per_label = (
        pages.where(F.col(text).isNotNull())
        .groupBy(F.sha2(F.col(text), 256).alias("body_sha256"), label)
        .agg(F.count("*").alias("__n"), F.min("page_id").alias("__min"))
    )
    per_label = per_label.join(positions, label, "left")
    agg = per_label.groupBy("body_sha256").agg(
        F.sum("__n").cast("bigint").alias("n_pages"),
        F.array_sort(F.collect_list(label)).alias("categories"),
        F.max_by(label, F.struct(F.col("__n"), -F.col("position"))).alias("top_category"),
        F.min("__min").alias("min_page_id"),
    )
    return agg.where(F.size("categories") >= 2).select(
        "body_sha256", "n_pages", F.col("categories").cast("array<bigint>"), "top_category", "min_page_id"
    )


def shared_texts(train: DataFrame, test: DataFrame, key: str, label: str = "category") -> DataFrame:
    """Keys present in both tables (empty keys ignored), with per-table counts,
    the distinct non-null training labels and the lowest test page id."""
    t = train.where(F.col(key) != "").select(
        F.sha2(F.col(key), 256).alias("text_sha256"),
        F.lit(1).alias("__tr"),
        F.lit(0).alias("__te"),
        F.col(label).alias("__l"),
        F.lit(None).cast("bigint").alias("__tid"),
    )
    u = test.where(F.col(key) != "").select(
        F.sha2(F.col(key), 256).alias("text_sha256"),
        F.lit(0).alias("__tr"),
        F.lit(1).alias("__te"),
        F.lit(None).cast("bigint").alias("__l"),
        F.col("page_id").alias("__tid"),
    )
    # Labels per key are first reduced to distinct (key, label) pairs, so the
    # label list of a key is bounded by the number of label codes.
    per = t.unionByName(u).groupBy("text_sha256", "__l").agg(
        F.sum("__tr").alias("__tr"), F.sum("__te").alias("__te"), F.min("__tid").alias("__tid")
    )
    agg = per.groupBy("text_sha256").agg(
        F.sum("__tr").cast("bigint").alias("n_train"),
        F.sum("__te").cast("bigint").alias("n_test"),
        F.array_sort(F.collect_list(F.when(F.col("__tr") > 0, F.col("__l")))).alias("train_categories"),
        F.min("__tid").alias("min_test_page_id"),
    )
    return agg.where((F.col("n_train") > 0) & (F.col("n_test") > 0)).select(
        "text_sha256",
        "n_train",
        "n_test",
        F.col("train_categories").cast("array<bigint>"),
        "min_test_page_id",
    )
