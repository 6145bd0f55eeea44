"""Whole-table checks of the text jobs against plain-Python statements."""

import os

import pandas as pd
import pytest

import plainrules
from pagelens.functions.stopwords import NEGATION_WORDS, cleaning_stopwords, profiling_stopwords
from pagelens.plans import cleaning, reports


def _pages(table_dir, name):
    df = pd.read_parquet(os.path.join(table_dir, f"{name}.parquet"))
    df = df.drop_duplicates("page_id")
    return {int(r.page_id): (None if r.body is None or (isinstance(r.body, float)) else r.body) for r in df.itertuples()}


def _collect(df, key="page_id"):
    return {r[key]: r for r in df.collect()}


def _check(got, expected, column):
    assert set(got) == set(expected)
    bad = [(k, got[k][column], v) for k, v in expected.items() if got[k][column] != v]
    assert not bad, bad[:3]


def test_unwrap_body(spark, table_dir):
    pages = _pages(table_dir, "court_pages")
    _check(_collect(cleaning.unwrap_body(spark, table_dir)), {k: plainrules.unwrapped(v) for k, v in pages.items()}, "text")


def test_repair_mojibake(spark, table_dir):
    pages = _pages(table_dir, "court_pages")
    got = _collect(cleaning.repair_mojibake(spark, table_dir))
    _check(got, {k: plainrules.repaired(v) for k, v in pages.items()}, "text")
    _check(got, {k: v is not None and plainrules.repaired(v) != v for k, v in pages.items()}, "changed")


def test_unlabelled_steps(spark, table_dir):
    pages = _pages(table_dir, "unlabelled_pages")
    steps = {
        cleaning.normalize_text: plainrules.composed_lower,
        cleaning.strip_urls: plainrules.without_web,
        cleaning.strip_emails: lambda t: plainrules.without(plainrules.EMAIL, t),
        cleaning.strip_folio_refs: lambda t: plainrules.without(plainrules.FOLIO, t),
        cleaning.collapse_whitespace: plainrules.one_spaced,
    }
    for job, rule in steps.items():
        _check(_collect(job(spark, table_dir)), {k: rule(v) for k, v in pages.items()}, "text")


def test_basic_and_full(spark, table_dir):
    pages = _pages(table_dir, "court_pages")
    words = set(cleaning_stopwords())
    _check(_collect(cleaning.clean_basic(spark, table_dir)), {k: plainrules.lightly_cleaned(v) for k, v in pages.items()}, "text")
    _check(_collect(cleaning.clean_full(spark, table_dir)), {k: plainrules.fully_cleaned(v, words) for k, v in pages.items()}, "text")
    noise = {k: plainrules.without_noise(plainrules.lightly_cleaned(v)) for k, v in pages.items()}
    _check(_collect(cleaning.strip_ocr_noise(spark, table_dir)), noise, "text")
    tokens = {k: plainrules.telling_words(plainrules.lightly_cleaned(v)) for k, v in pages.items()}
    _check(_collect(cleaning.filter_tokens(spark, table_dir)), tokens, "tokens")
    kept = {k: [t for t in ts if t not in words] for k, ts in tokens.items()}
    _check(_collect(cleaning.remove_stopwords(spark, table_dir)), kept, "tokens")


def test_keep_negation(spark, table_dir):
    pages = _pages(table_dir, "court_pages")
    words = set(cleaning_stopwords()) - set(NEGATION_WORDS)
    got = _collect(cleaning.remove_stopwords_keep_negation(spark, table_dir))
    _check(got, {k: plainrules.fully_cleaned(v, words) for k, v in pages.items()}, "text")
    full = {k: plainrules.fully_cleaned(v, set(cleaning_stopwords())) for k, v in pages.items()}
    spared = set(NEGATION_WORDS) & set(cleaning_stopwords())
    for k, r in got.items():
        assert " ".join(t for t in r["text"].split() if t not in spared) == full[k]


def test_features(spark, table_dir):
    pages = _pages(table_dir, "court_pages")
    got = _collect(reports.length_metrics(spark, table_dir))
    for k, v in pages.items():
        assert (got[k]["num_chars"], got[k]["num_words"], got[k]["num_sentences"]) == plainrules.sizes(v)
    got = _collect(reports.noise_metrics(spark, table_dir))
    for k, v in pages.items():
        assert tuple(got[k][c] for c in ("special_ratio", "digit_ratio", "upper_ratio")) == pytest.approx(
            plainrules.noise_shares(v)
        )
    got = _collect(reports.uppercase_word_count(spark, table_dir))
    for k, v in pages.items():
        assert (got[k]["upper_words"], got[k]["words"]) == plainrules.capital_words(v)
    words = set(profiling_stopwords())
    got = _collect(cleaning.tokenize_words(spark, table_dir))
    _check(got, {k: plainrules.corpus_words(v, words) for k, v in pages.items()}, "tokens")


def test_tokenize_whitespace_round_trip(spark, table_dir):
    pages = _pages(table_dir, "unlabelled_pages")
    rows = cleaning.tokenize_whitespace(spark, table_dir).collect()
    by_page = {}
    for r in rows:
        by_page.setdefault(r.page_id, []).append((r.position, r.token))
    for k, v in pages.items():
        text = plainrules.lightly_cleaned(v)
        toks = [t for _, t in sorted(by_page.get(k, []))]
        assert [p for p, _ in sorted(by_page.get(k, []))] == list(range(len(toks)))
        assert " ".join(toks) == text


def test_truncate_head_tail(spark, table_dir):
    pages = _pages(table_dir, "court_pages")
    got = _collect(cleaning.truncate_head_tail(spark, table_dir))
    for k, v in pages.items():
        toks = plainrules.lightly_cleaned(v).split()
        cut = len(toks) > 512
        expected = toks[:128] + toks[-384:] if cut else toks
        assert (got[k]["n_tokens"], got[k]["truncated"], got[k]["text"]) == (len(toks), cut, " ".join(expected))


# Made-up texts with what light and full cleaning make of them.
WORKED = [
    (None, "", ""),
    ('{"conclusÃ£o da uniÃ£o"}', "conclusão da união", "conclusão união"),
    ("uniÃ£o ação", "uniã£o ação", "uniã ação"),
    ('{"disse ""sim"" hoje"}', 'disse "sim" hoje', "disse sim hoje"),
    ('{"k": "v"}', 'k": "v', ""),
    ('{"}', "", ""),
    ('{"aberto', '{"aberto', "aberto"),
    ("Ver HTTPS://x.br/a, www.y.br e a.b@c.gov.br.", "ver e .", "ver"),
    ("fls. 12/15 pg 3 flor Flávio", "/15 flor flávio", "flor flávio"),
    ("Straße aa÷bb niño", "straße aa÷bb niño", "stra aa÷bb niño"),
    ("um\xa0voto\x1ffinal", "um voto final", "voto final"),
]


def test_worked_examples(spark):
    from pagelens.functions import text as X

    words = set(cleaning_stopwords())
    rows = X.with_stages(spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(WORKED)], "i int, body string"), "body", "light", "full")
    assert [(r.light, r.full) for r in rows.orderBy("i").collect()] == [(b, f) for _, b, f in WORKED]
    assert [(plainrules.lightly_cleaned(t), plainrules.fully_cleaned(t, words)) for t, _, _ in WORKED] == [(b, f) for _, b, f in WORKED]
