"""Cleaned texts that are kept between runs, a table for each level, and brought up to
date without cleaning everything again."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelens.functions import text as X
from pagelens.operators.duplicates import text_key
from pagelens.plans.changes import merge_feed
from pagelens.session import materialize, run_dir
from pagelens.sources import tables as S
from pagelens.sources import versioned
from pagelens.sources.bucketed import read_bucketed, write_bucketed

# The column of each level's text, and the name of its table.
LEVELS = {"body_basica": "basic", "body_completa": "full"}


def stored_stage(spark: SparkSession, folder: str, column: str) -> DataFrame | None:
    """(page_id, body_key, text) of one level, or None before the first run."""
    newest = versioned.newest(spark, os.path.join(folder, LEVELS[column]))
    return read_bucketed(spark, newest[1]) if newest else None


def stored_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Both levels side by side, joined bucket by bucket: (page_id, body_basica, body_completa)."""
    basic, full = (stored_stage(spark, folder, c).select("page_id", F.col("text").alias(c)) for c in LEVELS)
    return basic.join(full, "page_id")


def refresh_stages(pages: DataFrame, folder: str) -> DataFrame:
    """Bring the tables in ``folder`` in line with ``pages`` (page_id, body).

    Only pages that are new or whose body changed are cleaned; pages that are gone lose
    their rows. If nothing changed, nothing is written. Each table is replaced by one
    commit, and each remembers which bodies it was made from, so after a run that broke
    off between the two the next one mends the other. Returns (page_id, change): 'new',
    'recleaned' or 'kept'.
    """
    spark = pages.sparkSession
    scratch = run_dir(spark, "refresh_stages")
    # A missing body differs from every text.
    keyed = pages.select("page_id", "body", F.coalesce(text_key("body"), F.lit(b"")).alias("body_key"))
    old = {c: stored_stage(spark, folder, c) for c in LEVELS}
    state = keyed.select("page_id", "body_key")
    for c, table in old.items():
        known = spark.createDataFrame([], "page_id bigint, body_key binary") if table is None else table
        state = state.join(known.select("page_id", F.col("body_key").alias(c)), "page_id", "left")
    same = [F.coalesce(F.col(c) == F.col("body_key"), F.lit(False)) for c in LEVELS]
    change = F.when(same[0] & same[1], "kept").when(F.coalesce(*LEVELS).isNull(), "new").otherwise("recleaned")
    changes = materialize(state.select("page_id", change.alias("change")), os.path.join(scratch, "changes"))

    kept = changes.where("change = 'kept'").select("page_id")
    total, same_rows = changes.count(), kept.count()
    if total == same_rows and all(table is not None and table.count() == total for table in old.values()):
        return changes
    stale = keyed.join(changes.where("change != 'kept'"), "page_id", "left_semi")
    fresh = materialize(X.with_stages(stale, "body", *LEVELS).select("page_id", "body_key", *LEVELS), os.path.join(scratch, "cleaned"))
    for c, table in old.items():
        rows = fresh.select("page_id", "body_key", F.col(c).alias("text"))
        rows = rows if table is None else rows.unionByName(table.join(kept, "page_id", "left_semi"))
        name = os.path.join(folder, LEVELS[c])
        before = versioned.newest(spark, name)
        versioned.commit(rows, name, before[0] + 1 if before else 1, write_bucketed)
    return changes


def refresh_clean_pages(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The cleaned texts of the corpus after the feed was merged into it.

    ``folder`` keeps the curated pages and the tables of cleaned texts; a new one starts
    from the labelled pages.
    """
    folder = folder or run_dir(spark, "clean_pages")
    corpus = S.labelled_pages(spark, data_dir).select("page_id", "body", "category")
    if stored_stage(spark, folder, "body_basica") is None:
        refresh_stages(corpus, folder)
    pages = merge_feed(S.feed(spark, data_dir), os.path.join(folder, "pages"), corpus)
    changes = refresh_stages(pages, folder)
    return (
        stored_stages(spark, folder)
        .join(pages.select("page_id", "category"), "page_id")
        .join(changes, "page_id")
        .select("page_id", "category", *LEVELS, "change")
    )
