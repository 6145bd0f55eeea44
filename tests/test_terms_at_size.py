"""What keeps term jobs within bounds on large tables, on rows made up for the test."""

import datetime as dt
import math

from pagelens.operators import terms as TM
from pagelens.plans import changes
from pagelens.sources.tables import FEED_SCHEMA


def test_large_tables_keep_their_number_of_tasks(spark):
    """Adaptive execution merges partitions unless their number was asked for."""
    cores, rows = spark.sparkContext.defaultParallelism, spark.range(10)
    plan = lambda tasks: TM.dealt_out(rows, tasks, "id")._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan(cores + 1) and "REPARTITION_BY_NUM" not in plan(cores)


def test_counted_terms_are_stored_for_the_bag_of_words(spark):
    pages = spark.createDataFrame([(1, ["a", "b", "a"]), (2, ["a", "b"]), (3, ["c"])], "page_id bigint, tokens array<string>")
    found = TM.bag_of_words(pages, "tokens")
    assert "tokens#" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert {tuple(r) for r in found.collect()} == {(1, "a", 2, 2), (1, "b", 1, 2), (2, "a", 1, 2), (2, "b", 1, 2)}


def test_terms_on_too_few_pages_tell_nothing():
    def ratio(a, b, size, other):
        """Log-likelihood ratio of a term on ``a`` pages of a class and ``b`` others."""
        total, part = size + other, lambda o, e: o * math.log(o / e) if o else 0.0
        n = a + b
        return 2 * sum(part(o, s * h / total) for o, s, h in (
            (a, size, n), (b, other, n), (size - a, size, total - n), (other - b, other, total - n)))

    for sizes in ([3, 40, 7], [1, 200], [30, 30], [2, 2], [12]):
        least, total = TM._least_pages(sizes, 10.83), sum(sizes)
        usual = [
            a + b for s in sizes for a in range(s + 1) for b in range(total - s + 1)
            if a * (total - s) > b * s and ratio(a, b, s, total - s) >= 10.83
        ]
        assert least == min(usual, default=1)


def test_drift_reads_stored_counts(spark, tmp_path):
    at = dt.datetime(2026, 1, 5)
    pages = [(1, "recurso agravo", 0), (2, "sentença autor", 1)]
    spark.createDataFrame(pages, "page_id bigint, body string, category bigint").write.parquet(f"{tmp_path}/court_pages.parquet")
    spark.createDataFrame([(1, 7, "upsert", "recurso novo", 0, at, at, 0)], FEED_SCHEMA).write.parquet(f"{tmp_path}/page_feed.parquet")
    found = changes.feed_drift(spark, str(tmp_path))
    assert "regexp_extract_all" not in found._jdf.queryExecution().optimizedPlan().toString()
    row = found.first()
    assert (row.n_deliveries, row.n_labelled, row.unseen_share) == (1, 1, 0.5)
