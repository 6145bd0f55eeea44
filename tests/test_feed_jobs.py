"""Page history, drift, spelling, running counts and classification on arrival,
against plain Python over whole tables."""

import datetime as dt
import math
import os
import re
import unicodedata
from collections import Counter, defaultdict

import plainrules
import pytest
from pyspark.sql import functions as F

from pagelens.functions.stopwords import cleaning_stopwords
from pagelens.operators import history
from pagelens.operators.terms import spelling_variants
from pagelens.plans import changes, cleaning, terms
from pagelens.session import run_dir
from pagelens.sources import tables as S
from pagelens.streaming import feed as streams


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _valid(spark, folder):
    """Valid deliveries, each once."""
    for r in {r.feed_id: r for r in S.feed(spark, folder).collect()}.values():
        op = (r.op or "").strip(" ").lower()
        if op == "delete" or op == "upsert" and r.body is not None:
            yield r, op


def test_rejoined_lines(spark, table_dir):
    wrong = re.compile(r"\s+")

    def rejoin(text):
        out, at, joined = "", 0, 0
        for run in wrong.finditer(text):
            before, after = text[: run.start()], text[run.end() : run.end() + 1]
            out += text[at : run.start()]
            at = run.end()
            if run[0].count("\n") == 1 and before and before[-1] not in ".!?:;" and unicodedata.category(after or " ") == "Ll":
                out += "" if before[-1] == "-" and before[-2:-1].isalpha() else " "
                joined += 1
            else:
                out += run[0]
        return out + text[at:], joined

    before = cleaning.strip_boilerplate(spark, table_dir).select("page_id", cleaning.X.repaired("text").alias("text"))
    assert _rows(cleaning.rejoin_wrapped_lines(spark, table_dir)) == sorted(((r.page_id, *rejoin(r.text)) for r in before.collect()), key=repr)


def test_page_versions(spark, table_dir):
    log = run_dir(spark, "test_history")
    found = _rows(changes.page_history(spark, table_dir, log))
    events = defaultdict(list)
    start = {r.page_id: r for r in S.labelled_pages(spark, table_dir).collect()}
    for r, op in _valid(spark, table_dir):
        events[r.page_id].append((r.received_at, 0, r.feed_id, op, r.body, r.category))
    for r in S.corrections(spark, table_dir).collect():
        if r.category in (0, 1, 2, 3, 4):
            events[r.page_id].append((r.corrected_at, 1, r.correction_id, "correct", None, r.category))
    expected = []
    for page in start.keys() | events.keys():
        own, here = [], page in start
        if here:
            own.append([page, 1, "corpus", None, start[page].body, start[page].category, None, None])
        body = own[0][4] if here else None
        for at, kind, change, op, text, category in sorted(events[page], key=lambda e: e[:3]):
            if op != "upsert" and not here:
                continue
            if here:
                own[-1][7] = at
            here = op != "delete"
            if here:
                body = text if op == "upsert" else body
                own.append([page, len(own) + 1, "correction" if kind else "feed", change, body, category, at, None])
        expected += map(tuple, own)
    assert found == sorted(expected, key=repr)

    assert _rows(changes.page_history(spark, table_dir, log)) == found  # applied again
    versions = history.versions(spark.read.parquet(log))
    latest = changes.upsert_feed_pages(spark, table_dir).select("page_id", "body")
    assert _rows(history.as_of(versions, F.lit(dt.datetime(2100, 1, 1))).drop("category")) == _rows(latest)
    assert _rows(history.as_of(versions, F.lit(dt.datetime(2000, 1, 1)))) == _rows(S.labelled_pages(spark, table_dir))


def test_drift(spark, table_dir):
    def apart(p, q):
        a, b = sum(p.values()), sum(q.values())
        if not a or not b:
            return None
        pairs = [(p[k] / a, q[k] / b) for k in p.keys() | q.keys()]
        return sum(x * math.log2(2 * x / (x + y)) for pair in pairs for x, y in (pair, pair[::-1]) if x) / 2

    stopwords = set(cleaning_stopwords())
    pages = S.labelled_pages(spark, table_dir).collect()
    words = lambda rows: Counter(w for r in rows for w in plainrules.fully_cleaned(r.body, stopwords).split())
    classes = lambda rows: Counter(r.category for r in rows if r.category in (0, 1, 2, 3, 4))
    months = defaultdict(list)
    for r, op in _valid(spark, table_dir):
        if op == "upsert":
            months[r.received_at.date().replace(day=1)].append(r)
    corpus, found = words(pages), {r.month: r for r in changes.feed_drift(spark, table_dir).collect()}
    assert found.keys() == months.keys()
    for month, rows in months.items():
        own, r = words(rows), found[month]
        assert (r.n_deliveries, r.n_labelled) == (len(rows), sum(classes(rows).values()))
        assert r.class_shift == pytest.approx(apart(classes(rows), classes(pages)))
        assert r.term_shift == pytest.approx(apart(own, corpus))
        assert r.unseen_share == pytest.approx(sum(n for w, n in own.items() if w not in corpus) / sum(own.values()))


def test_spelling_variants(spark, sf001):
    counts = {"decisão": 500, "decisao": 50, "decisã": 9, "decsao": 5, "decisaos": 4, "recurso": 90, "recorso": 9, "recurs": 10, "curso": 90, "cursos": 9}
    found = spelling_variants(spark.createDataFrame(list(counts.items()), "term string, freq bigint"))
    assert _rows(found) == sorted([
        ("decisao", 50, "decisão", 500), ("decisã", 9, "decisão", 500), ("decsao", 5, "decisao", 50),
        ("decisaos", 4, "decisao", 50), ("recorso", 9, "recurso", 90), ("cursos", 9, "curso", 90),
    ], key=repr)
    assert all(r.likely_freq >= 10 * r.freq and r.term.isalpha() for r in terms.ocr_spelling_variants(spark, sf001).collect())


def test_classified_on_arrival(spark, sf001):
    found = streams.stream_classify_feed(spark, sf001)
    expected = {(r.feed_id, r.page_id) for r, op in _valid(spark, sf001) if op == "upsert" and r.category is None}
    rows = found.collect()
    assert len(rows) == len(expected) and {(r.feed_id, r.page_id) for r in rows} == expected
    assert all(r.category in range(5) and 0 <= r.probability <= 1 for r in rows)
    folder = os.path.dirname(os.path.dirname(found.inputFiles()[0])).rsplit("/", 1)[0]
    again = streams.classify_feed(spark, streams.read_feed_stream(spark, S.table_path(sf001, "page_feed")), f"{folder}/model", folder)
    assert _rows(again) == _rows(found)  # a restart with nothing new


def test_merges_in_turn_equal_one(spark, table_dir, tmp_path):
    corpus, feed = S.labelled_pages(spark, table_dir), S.feed(spark, table_dir)
    at_once = _rows(changes.upsert_feed_pages(spark, table_dir))
    table = str(tmp_path / "pages")
    odd = F.col("batch_no") % 2 == 1
    for part in (feed.where(odd), feed.where(~odd), feed.where(odd), feed):
        merged = changes.merge_feed(part, table, corpus)
    assert _rows(merged) == at_once
    reports = {r.version: tuple(r)[:3] for r in spark.read.parquet(f"{table}/reports").collect()}
    assert reports[3] == reports[4] == (0, 0, 0)
    start, inserted = corpus.count(), sum(r[0] for r in reports.values())
    assert start + inserted - sum(r[2] for r in reports.values()) == len(at_once)
