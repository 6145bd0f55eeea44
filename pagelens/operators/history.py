"""Every past state of each page, from a log of dated changes.

The log has one row per change: ``source`` ('corpus', 'feed' or 'correction'),
``change_id`` (null for 'corpus'), page_id, op ('upsert', 'delete' or 'correct'),
body, category and ``at`` (null for 'corpus', which comes first).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagelens.operators.feed import VALID_CORRECTION_CLASSES
from pagelens.sources.tables import as_timestamp

CHANGES = "page_id bigint, source string, change_id bigint, op string, body string, category bigint, at timestamp"


def changes(corpus: DataFrame, deliveries: DataFrame, corrections: DataFrame) -> DataFrame:
    """The corpus, valid deliveries and corrections with a class from 0 to 4, as a log."""
    first = corpus.selectExpr(
        "page_id", "'corpus' AS source", "CAST(NULL AS bigint) AS change_id", "'upsert' AS op", "body", "category",
        "CAST(NULL AS timestamp) AS at",
    )
    fed = deliveries.select(
        "page_id", F.lit("feed").alias("source"), F.col("feed_id").alias("change_id"), "op", "body", "category",
        as_timestamp("received_at").alias("at"),
    )
    corrected = corrections.where(F.col("category").isin(list(VALID_CORRECTION_CLASSES))).select(
        "page_id", F.lit("correction").alias("source"), F.col("correction_id").alias("change_id"),
        F.lit("correct").alias("op"), F.lit(None).cast("string").alias("body"), "category",
        as_timestamp("corrected_at").alias("at"),
    )
    return first.unionByName(fed).unionByName(corrected)


def record(new: DataFrame, log: str) -> DataFrame:
    """Append the changes that the log at ``log`` lacks, and return the whole log.

    The folder is made at the first use. Each change may be listed once in ``new``.
    """
    spark = new.sparkSession
    spark.createDataFrame([], CHANGES).write.mode("append").parquet(log)
    known = spark.read.schema(CHANGES).parquet(log).select("page_id", "source", "change_id").alias("known")
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"known.{c}")) for c in known.columns]
    new.alias("new").join(known, same, "left_anti").write.mode("append").parquet(log)
    return spark.read.schema(CHANGES).parquet(log)


def versions(log: DataFrame) -> DataFrame:
    """The versions of each page, numbered from 1, with the time each was valid.

    Changes apply in order of time; at equal times deliveries come before
    corrections, then the smaller id. A page that is absent can be neither deleted
    nor corrected. Texts stay out of the sort: a version names the change that
    brought its text, and gets it by a join.
    """
    order = [F.col("at").asc_nulls_first(), F.col("source") == "correction", F.col("change_id").asc_nulls_first()]
    by_page = Window.partitionBy("page_id").orderBy(*order)
    before = by_page.rowsBetween(Window.unboundedPreceding, -1)
    so_far = by_page.rowsBetween(Window.unboundedPreceding, 0)
    brings_text = F.col("op") != "correct"

    present = F.last(F.when(brings_text, F.col("op") == "upsert"), ignorenulls=True).over(before)
    events = log.drop("body").withColumn("present", F.coalesce(present, F.lit(False)))
    applied = events.where((F.col("op") == "upsert") | F.col("present"))
    text_from = F.last(F.when(brings_text, F.struct("change_id")), ignorenulls=True).over(so_far)
    numbered = applied.select(
        "page_id", "source", "change_id", "op", "category", F.col("at").alias("valid_from"),
        F.lead("at").over(by_page).alias("valid_to"),
        F.count_if(F.col("op") != "delete").over(so_far).cast("int").alias("version"),
        text_from["change_id"].alias("text_from"),
    ).where(F.col("op") != "delete")
    texts = log.where(F.col("op") == "upsert").select(
        F.col("page_id").alias("text_page"), F.col("change_id").alias("text_id"), "body"
    )
    own = (F.col("page_id") == F.col("text_page")) & F.col("text_from").eqNullSafe(F.col("text_id"))
    return numbered.join(texts, own).select(
        "page_id", "version", "source", "change_id", "body", "category", "valid_from", "valid_to"
    )


def as_of(history: DataFrame, when: Column, columns: Sequence[str] = ("page_id", "body", "category")) -> DataFrame:
    """``columns`` of the corpus as it was at a time."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= when)
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > when))).select(*columns)
