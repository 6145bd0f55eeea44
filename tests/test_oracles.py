"""Jobs compared with reference SQL run by DuckDB over the same files."""

import datetime as dt
import math
import os

import duckdb
import pytest

from pagelens.plans import changes, reports
from pagelens.streaming import feed as streams

TABLES = ("court_pages", "unlabelled_pages", "submission_sample", "page_categories", "page_feed", "label_corrections")

CASES = {
    "label_counts": (reports.label_counts, reports.LABEL_COUNTS_SQL),
    "filter_valid_labels": (reports.filter_valid_labels, reports.VALID_PAGES_SQL),
    "drop_unlabelled": (reports.drop_unlabelled, reports.DROP_UNLABELLED_SQL),
    "attach_label_names": (reports.attach_label_names, reports.LABEL_NAMES_SQL),
    "class_distribution": (reports.class_distribution, reports.CLASS_DISTRIBUTION_SQL),
    "class_imbalance": (reports.class_imbalance, reports.CLASS_IMBALANCE_SQL),
    "duplicate_count": (reports.duplicate_count, reports.DUPLICATE_COUNT_SQL),
    "null_counts": (reports.null_counts, reports.NULL_COUNTS_SQL),
    "length_metrics": (reports.length_metrics, reports.LENGTH_METRICS_SQL),
    "noise_metrics": (reports.noise_metrics, reports.NOISE_METRICS_SQL),
    "length_by_class": (reports.length_by_class, reports.LENGTH_BY_CLASS_SQL),
    "describe_lengths": (reports.describe_lengths, reports.DESCRIBE_LENGTHS_SQL),
    "length_histogram": (reports.length_histogram, reports.LENGTH_HISTOGRAM_SQL),
    "uppercase_word_count": (reports.uppercase_word_count, reports.UPPERCASE_WORDS_SQL),
    "apply_label_corrections": (changes.apply_label_corrections, changes.WINNING_CORRECTIONS_SQL),
    "label_correction_flows": (changes.label_correction_flows, changes.CORRECTION_FLOWS_SQL),
    "feed_arrival_lag": (changes.feed_arrival_lag, changes.ARRIVAL_LAG_SQL),
    "upsert_feed_pages": (changes.upsert_feed_pages, changes.UPSERT_PAGES_SQL),
    "stream_page_state": (streams.stream_page_state, changes.PAGE_STATE_SQL),
    "stream_class_counts": (streams.stream_class_counts, changes.CLASS_COUNTS_SQL),
}


def run_sql(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return float(v)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def key(row):
    return tuple((x is None, round(x, 4) if isinstance(x, float) else str(x)) for x in row)


def same(a, e):
    if isinstance(a, float) or isinstance(e, float):
        return a is not None and e is not None and math.isclose(a, e, rel_tol=1e-9, abs_tol=1e-6)
    return a == e


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, table_dir, name):
    job, sql = CASES[name]
    cols, expected = run_sql(table_dir, sql)
    got = job(spark, table_dir).select(*cols).collect()
    exp = sorted((tuple(norm(v) for v in r) for r in expected), key=key)
    act = sorted((tuple(norm(v) for v in r) for r in got), key=key)
    assert len(act) == len(exp)
    for a, e in zip(act, exp):
        assert len(a) == len(e) and all(same(x, y) for x, y in zip(a, e)), (a, e)
