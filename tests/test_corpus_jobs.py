"""Whole jobs over a small data folder, by what must hold for their results."""

import os

import pandas as pd
import pytest

from pagelens.functions import text as X
from pagelens.plans import changes, reports, stages, terms, training


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_every_unlabelled_page_gets_a_type(spark, small, tmp_path):
    found = training.naive_bayes_predictions(spark, small, out_dir=str(tmp_path)).collect()
    assert sorted(r.page_id for r in found) == sorted(pd.read_parquet(f"{small}/unlabelled_pages.parquet").page_id)
    model = spark.read.parquet(f"{tmp_path}/model/log_weights")
    assert model.count() == model.select("term").distinct().count() * model.select("category").distinct().count()
    assert all(r.margin >= 0 and 0 <= r.category <= 4 for r in found)


def test_folds_hold_every_training_page(spark, small):
    rows = {r.page_id: r.category for r in training.build_training_set(spark, small).collect()}
    found = training.leakfree_folds(spark, small).collect()
    assert {r.page_id: r.category for r in found} == rows and len(found) == len(rows)
    assert len({(r.group_id, r.fold) for r in found}) == len({r.group_id for r in found})


def test_equal_texts_are_judged_alike(spark, small):
    found = {r.page_id: r for r in reports.failed_extractions(spark, small).collect()}
    pages = X.with_basic_clean(reports.S.labelled_pages(spark, small), "body", "text").collect()
    assert set(found) == {p.page_id for p in pages}
    by_text = {}
    for p in pages:
        by_text.setdefault(p.text, set()).add((found[p.page_id].order_gain, found[p.page_id].failed))
    assert all(len(v) == 1 for v in by_text.values()) and by_text.get("", {(None, True)}) == {(None, True)}


def test_phrases_come_once_per_class(spark, small):
    found = terms.telling_phrases(spark, small).collect()
    assert len({(r.category, r.phrase) for r in found}) == len(found)
    assert all(r.score >= 10.83 and 1 <= len(r.phrase.split()) <= 3 for r in found)


def test_monthly_profile_counts_every_text(spark, small):
    pages = pd.read_parquet(f"{small}/court_pages.parquet").drop_duplicates("page_id")
    feed = pd.read_parquet(f"{small}/page_feed.parquet").drop_duplicates("feed_id")
    feed = feed[(feed.op.str.strip().str.lower() == "upsert") & feed.body.notna()]
    months = feed.received_at.dt.to_period("M")
    found = {r.month.strftime("%Y-%m"): r.n_texts for r in changes.running_corpus_profile(spark, small).collect()}
    assert found == {str(m): pages.body.notna().sum() + (months <= m).sum() for m in months.unique()}


def test_refreshed_texts_equal_cleaning_from_scratch(spark, small, tmp_path):
    found = stages.refresh_clean_pages(spark, small, str(tmp_path))
    whole = X.with_stages(changes.upsert_feed_pages(spark, small), "body", *stages.LEVELS)
    expected = sorted(map(tuple, whole.select("page_id", *stages.LEVELS).collect()))
    assert sorted(map(tuple, found.select("page_id", *stages.LEVELS).collect())) == expected
    corpus = dict(pd.read_parquet(f"{small}/court_pages.parquet")[["page_id", "body"]].itertuples(index=False))
    bodies = {r.page_id: r.body for r in whole.select("page_id", "body").collect()}
    change = lambda i: "new" if i not in corpus else "kept" if bodies[i] == corpus[i] else "recleaned"
    assert {r.page_id: r.change for r in found.collect()} == {i: change(i) for i in bodies}
    again = stages.refresh_clean_pages(spark, small, str(tmp_path))
    assert {r.change for r in again.select("change").distinct().collect()} == {"kept"}
