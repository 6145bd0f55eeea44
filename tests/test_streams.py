"""Feed streams: batch boundaries and restarts do not change the results."""

import os

import pyarrow.parquet as pq
import pytest

from pagelens.session import run_dir
from pagelens.streaming import feed as streams


@pytest.fixture(scope="module", params=["in order", "reversed"])
def split_feed(request, spark, sf001):
    """A data folder whose feed is a folder of three files, one micro-batch each,
    oldest or newest deliveries first."""
    folder = os.path.join(run_dir(spark, "test_feed").replace("file:", ""), "page_feed.parquet")
    os.makedirs(folder)
    feed = pq.read_table(os.path.join(sf001, "page_feed.parquet")).sort_by("received_at")
    edges = [i * feed.num_rows // 3 for i in range(4)]
    order = range(3) if request.param == "in order" else range(2, -1, -1)
    for seconds, i in enumerate(order):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(feed.slice(edges[i], edges[i + 1] - edges[i]), path)
        os.utime(path, (1_700_000_000 + seconds,) * 2)  # a stream takes the oldest file first
    return folder


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def test_page_state_independent_of_batches(spark, sf001, split_feed):
    one = streams.stream_page_state(spark, sf001)
    many = streams.page_state(spark, streams.read_feed_stream(spark, split_feed, files_per_batch=1),
                              run_dir(spark, "test_state"))
    assert _sorted(one) == _sorted(many)


def test_term_counts_independent_of_batches(spark, sf001, split_feed):
    one = streams.stream_term_counts(spark, sf001)
    many = streams.term_counts(spark, streams.read_feed_stream(spark, split_feed, files_per_batch=1),
                               run_dir(spark, "test_terms"))
    assert _sorted(one) == _sorted(many)


def test_clean_feed_restart_writes_nothing_twice(spark, split_feed):
    out = run_dir(spark, "test_restart")
    first = _sorted(streams.clean_feed(spark, streams.read_feed_stream(spark, split_feed, files_per_batch=1), out))
    again = _sorted(streams.clean_feed(spark, streams.read_feed_stream(spark, split_feed, files_per_batch=1), out))
    assert first == again
    assert len({r[0] for r in first}) == len(first)


def test_clean_feed_independent_of_batches(spark, sf001, split_feed):
    many = streams.clean_feed(spark, streams.read_feed_stream(spark, split_feed, files_per_batch=1), run_dir(spark, "test_clean"))
    assert _sorted(streams.stream_clean_feed(spark, sf001)) == _sorted(many)


def test_jobs_read_a_feed_stored_as_a_folder(spark, sf001, split_feed):
    folder = os.path.dirname(split_feed)
    for job in (streams.stream_page_state, streams.stream_class_counts):
        assert _sorted(job(spark, folder)) == _sorted(job(spark, sf001))


def test_class_counts_independent_of_batches(spark, sf001, split_feed):
    if "part-0" != sorted(os.listdir(split_feed), key=lambda f: os.path.getmtime(os.path.join(split_feed, f)))[0][:6]:
        pytest.skip("months-old scans are past the allowance of this job")
    one = streams.stream_class_counts(spark, sf001)
    many = streams.class_counts(spark, streams.read_feed_stream(spark, split_feed, files_per_batch=1),
                                run_dir(spark, "test_counts"))
    assert _sorted(one) == _sorted(many)
