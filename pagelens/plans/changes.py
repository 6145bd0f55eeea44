"""Batch jobs over change data: reviewer corrections and the OCR feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelens.functions import text as X
from pagelens.operators import feed as FD
from pagelens.operators import history as H
from pagelens.operators import summaries
from pagelens.operators.drift import divergence
from pagelens.operators.terms import term_counts
from pagelens.session import materialize, run_dir
from pagelens.sources import tables as S
from pagelens.sources import versioned
from pagelens.sources.tables import as_timestamp


def _corrections(spark, data_dir):
    pages = S.labelled_pages(spark, data_dir)
    winners, rejected = FD.winning_corrections(pages, S.corrections(spark, data_dir))
    return pages, winners, rejected


def label_corrections_applied(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine invalid corrections, write the corrected corpus (a merge on
    page_id) and return the winning correction of every changed page.

    The corrected corpus is a function of the corpus and the corrections
    alone, so running again with the same corrections writes the same table.
    """
    out = out_dir or run_dir(spark, "label_corrections")
    pages, winners, rejected = _corrections(spark, data_dir)
    rejected.withColumn("corrected_at", as_timestamp("corrected_at")).write.mode("overwrite").parquet(
        os.path.join(out, "quarantine")
    )
    winners = materialize(winners, os.path.join(out, "winners"))
    FD.apply_corrections(pages, winners).write.mode("overwrite").parquet(os.path.join(out, "corpus"))
    return winners


def apply_label_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning valid correction of every corrected page."""
    return label_corrections_applied(spark, data_dir)


def label_correction_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages moved from each old category to each new one."""
    _, winners, _ = _corrections(spark, data_dir)
    return FD.correction_flows(winners)


def valid_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's valid deliveries, each once."""
    tagged = FD.tag_deliveries(FD.distinct_deliveries(S.feed(spark, data_dir)))
    return tagged.where(F.col("reason").isNull())


def feed_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries and their lateness per arrival day."""
    return FD.arrival_lag(FD.distinct_deliveries(S.feed(spark, data_dir))).orderBy("day")


def page_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid delivery per page, read in one batch."""
    latest = FD.latest_delivery(valid_deliveries(spark, data_dir))
    return latest.withColumn("received_at", as_timestamp("received_at"))


def merge_feed(deliveries: DataFrame, table: str, corpus: DataFrame) -> DataFrame:
    """Merge deliveries into the curated table in folder ``table``, and return its pages.

    A table that doesn't exist yet starts from ``corpus``. Each merge is one commit
    (see ``pagelens.sources.versioned``). How many pages it inserted, updated and
    deleted is written under ``<table>/reports``. Deliveries that were merged before
    change nothing, whatever came since.
    """
    spark = deliveries.sparkSession
    tagged = FD.tag_deliveries(FD.distinct_deliveries(deliveries)).where(F.col("reason").isNull())
    before = versioned.newest(spark, table)
    curated = spark.read.parquet(before[1]) if before else FD.as_curated(corpus)
    version = before[0] + 1 if before else 1
    versioned.commit(FD.merge_deliveries(curated, FD.latest_delivery(tagged)), table, version)
    merged = spark.read.parquet(versioned.newest(spark, table)[1])
    counts = [F.count_if(F.col("change") == c).alias(c) for c in ("inserted", "updated", "deleted")]
    merged.agg(*counts).write.mode("overwrite").parquet(os.path.join(table, "reports", f"version={version}"))
    pages = merged.where(~F.col("withdrawn"))
    return pages.select("page_id", "body", "category", "source", as_timestamp("received_at").alias("updated_at"))


def upsert_feed_pages(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The labelled corpus after merging the feed into the curated table in folder
    ``table`` (default: a new one)."""
    return merge_feed(S.feed(spark, data_dir), table or os.path.join(run_dir(spark, "feed_upsert"), "pages"), S.labelled_pages(spark, data_dir))


def page_history(spark: SparkSession, data_dir: str, log: str | None = None) -> DataFrame:
    """Add the corpus, the feed and the corrections to the change log in folder
    ``log`` (default: a new one), and return every version of every page."""
    new = H.changes(S.labelled_pages(spark, data_dir), valid_deliveries(spark, data_dir), S.corrections(spark, data_dir))
    return H.versions(H.record(new, log or os.path.join(run_dir(spark, "page_history"), "log")))


def page_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every past state of each page, with the time it was valid."""
    return page_history(spark, data_dir)


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month's deliveries are from the corpus, in classes and in words."""
    corpus = S.labelled_pages(spark, data_dir)
    fed = valid_deliveries(spark, data_dir).where(F.col("op") == "upsert")
    fed = fed.withColumn("month", F.trunc(F.to_date("received_at"), "month"))
    known = F.col("category").isin(list(FD.VALID_CORRECTION_CLASSES))

    folder = run_dir(spark, "feed_drift")

    # The counts are read several times; the texts are cleaned for them once.
    def terms(pages: DataFrame, name: str, *group: str) -> DataFrame:
        cleaned = X.with_full_clean(pages, "body", "full").select(*group, X.whitespace_tokens("full").alias("tokens"))
        counts = term_counts(cleaned, "tokens", group, doc_counts=False).withColumnRenamed("freq", "n")
        return materialize(counts, os.path.join(folder, name))

    classes = divergence(
        fed.where(known).groupBy("month", "category").agg(F.count("*").alias("n")),
        corpus.where(known).groupBy("category").agg(F.count("*").alias("n")),
        "month", "category",
    )
    words = divergence(terms(fed, "deliveries", "month"), terms(corpus, "corpus"), "month", "term")
    months = fed.groupBy("month").agg(F.count("*").alias("n_deliveries"), F.count_if(known).alias("n_labelled"))
    return (
        months.join(classes.select("month", F.col("shift").alias("class_shift")), "month", "left")
        .join(words.withColumnRenamed("shift", "term_shift"), "month", "left")
        .select("month", "n_deliveries", "n_labelled", "class_shift", "term_shift", "unseen_share")
    )


def running_corpus_profile(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Length and vocabulary figures of the growing corpus at the end of each month.

    The corpus and the feed add their summaries to those in folder ``table`` (default:
    a new one); later intakes extend it by ``summaries.add_intake``.
    """
    table = table or os.path.join(run_dir(spark, "running_profile"), "table")
    nothing = F.lit(None)
    corpus = S.labelled_pages(spark, data_dir).select(nothing.cast("bigint").alias("id"), nothing.cast("date").alias("month"), "body")
    fed = FD.tag_deliveries(S.feed(spark, data_dir)).where(F.col("reason").isNull() & (F.col("op") == "upsert"))
    fed = fed.select(F.col("feed_id").alias("id"), F.trunc(F.to_date("received_at"), "month").alias("month"), "body")
    summaries.add_intake(corpus, table, "corpus")
    summaries.add_intake(fed, table, "feed")
    return summaries.running_profile(spark, table)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the change-data jobs.
# ---------------------------------------------------------------------------

WINNING_CORRECTIONS_SQL = """
WITH p AS (SELECT DISTINCT page_id, category FROM court_pages),
     v AS (SELECT c.* FROM label_corrections c
           WHERE c.page_id IN (SELECT page_id FROM p) AND c.category IN (0, 1, 2, 3, 4)),
     r AS (SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY corrected_at DESC, correction_id DESC) AS k FROM v)
SELECT r.page_id, p.category AS old_category, r.category AS new_category, r.corrected_at, r.correction_id,
       lower(trim(r.reviewer)) AS reviewer
FROM r JOIN p USING (page_id) WHERE k = 1
"""

CORRECTION_FLOWS_SQL = f"""
SELECT old_category, new_category, count(*) AS n_pages,
       coalesce(old_category = new_category, false) AS unchanged
FROM ({WINNING_CORRECTIONS_SQL}) GROUP BY ALL
"""

_VALID_FEED = """
SELECT DISTINCT feed_id, page_id, lower(trim(op)) AS op, body, category, extracted_at, received_at FROM page_feed
WHERE lower(trim(op)) = 'delete' OR (lower(trim(op)) = 'upsert' AND body IS NOT NULL)
"""

PAGE_STATE_SQL = f"""
WITH v AS ({_VALID_FEED}),
     r AS (SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY received_at DESC, feed_id DESC) AS k,
                  count(*) OVER (PARTITION BY page_id) AS n FROM v)
SELECT page_id, op, body, category, received_at, feed_id, n AS n_deliveries FROM r WHERE k = 1
"""

UPSERT_PAGES_SQL = f"""
WITH s AS ({PAGE_STATE_SQL}), c AS (SELECT DISTINCT page_id, body, category FROM court_pages)
SELECT c.page_id, c.body, c.category, 'corpus' AS source, NULL::TIMESTAMP AS updated_at
FROM c WHERE c.page_id NOT IN (SELECT page_id FROM s)
UNION ALL
SELECT page_id, body, category, 'feed', received_at FROM s WHERE op = 'upsert'
"""

ARRIVAL_LAG_SQL = """
WITH d AS (SELECT DISTINCT * FROM page_feed),
     l AS (SELECT received_at::DATE AS day, extracted_at,
                  epoch_us(received_at) / 1e6 - epoch_us(extracted_at) / 1e6 AS lag FROM d)
SELECT day, count(*) AS n_deliveries, count(*) FILTER (WHERE extracted_at IS NULL) AS n_no_scan_time,
       count(*) FILTER (WHERE lag > 86400) AS n_late, avg(lag) AS mean_lag_s,
       quantile_cont(lag, 0.5) AS median_lag_s, max(lag) AS max_lag_s
FROM l GROUP BY day ORDER BY day
"""

CLASS_COUNTS_SQL = f"""
SELECT date_trunc('day', extracted_at) AS window_start, date_trunc('day', extracted_at) + INTERVAL 1 DAY AS window_end,
       category, count(*) AS n_deliveries
FROM ({_VALID_FEED}) WHERE op = 'upsert' AND extracted_at IS NOT NULL GROUP BY ALL
"""
