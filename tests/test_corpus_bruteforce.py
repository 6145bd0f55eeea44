"""Whole-table checks of the corpus reports against plain-Python computations."""

import hashlib
import math
import os
import re
import statistics
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

import plainrules
from pagelens.functions.stopwords import cleaning_stopwords
from pagelens.plans import cleaning, pipelines, reports, terms, training
from pagelens.streaming import feed as streams


@pytest.fixture(scope="module")
def corpus(spark, table_dir):
    words = set(cleaning_stopwords())
    raw = pd.read_parquet(os.path.join(table_dir, "court_pages.parquet")).drop_duplicates("page_id")
    cats = set(pd.read_parquet(os.path.join(table_dir, "page_categories.parquet")).category)
    pages = {}
    for r in raw.itertuples():
        body = r.body if isinstance(r.body, str) else None
        cat = None if pd.isna(r.category) else int(r.category)
        pages[int(r.page_id)] = (cat, body, plainrules.lightly_cleaned(body), plainrules.fully_cleaned(body, words))
    test = pd.read_parquet(os.path.join(table_dir, "unlabelled_pages.parquet"))
    unl = {int(r.page_id): (r.body if isinstance(r.body, str) else None) for r in test.itertuples()}
    valid = {k: v for k, v in pages.items() if v[0] in cats}
    return {"dir": table_dir, "pages": pages, "valid": valid, "test": unl, "words": words}


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def stage_texts(valid):
    return {
        "Original": [v[1] for v in valid.values() if v[1] is not None],
        "Limpeza Basica": [v[2] for v in valid.values()],
        "Limpeza Completa": [v[3] for v in valid.values()],
    }


def test_consolidate_stages(spark, corpus):
    got = {r.page_id: r for r in cleaning.consolidate_stages(spark, corpus["dir"]).collect()}
    assert set(got) == set(corpus["valid"])
    for k, (cat, body, basic, full) in corpus["valid"].items():
        assert (got[k].category, got[k].body, got[k].body_basica, got[k].body_completa) == (cat, body, basic, full)


def test_vocabulary_and_comparison(spark, corpus):
    texts = stage_texts(corpus["valid"])
    vocab = {r.stage: r for r in reports.vocabulary_by_stage(spark, corpus["dir"]).collect()}
    comp = {r.stage: r for r in pipelines.compare_cleaning_stages(spark, corpus["dir"]).collect()}
    base_mean = base_vocab = None
    for stage, items in texts.items():
        toks = [t.split() for t in items]
        v = len({t for ts in toks for t in ts})
        assert (vocab[stage].vocabulary, vocab[stage].total_tokens) == (v, sum(map(len, toks)))
        counts = [len(ts) for ts in toks]
        mean, median = statistics.fmean(counts), statistics.median(counts)
        if base_mean is None:
            base_mean, base_vocab = mean, v
        assert comp[stage].mean_tokens == round(mean, 1)
        assert comp[stage].median_tokens == round(median, 1)
        assert comp[stage].vocabulary == v
        assert comp[stage].token_reduction_pct == round((1 - mean / base_mean) * 100, 1)
        assert comp[stage].vocab_reduction_pct == round((1 - v / base_vocab) * 100, 1)


def test_token_reduction_and_summary(spark, corpus):
    got = {(r.split, r.level): r for r in reports.token_reduction(spark, corpus["dir"]).collect()}
    test_pages = corpus["test"]
    splits = {
        "train": [(v[1], v[2], v[3]) for v in corpus["valid"].values()],
        "test": [(b, plainrules.lightly_cleaned(b), plainrules.fully_cleaned(b, corpus["words"])) for b in test_pages.values()],
    }
    for split, rows in splits.items():
        before = statistics.fmean([len(b.split()) for b, _, _ in rows if b is not None])
        for level, idx in (("basica", 1), ("completa", 2)):
            after = statistics.fmean([len(r[idx].split()) for r in rows])
            r = got[(split, level)]
            assert r.n_pages == len(rows) and close(r.mean_before, before) and close(r.mean_after, after)
            assert close(r.reduction_pct, (1 - after / before) * 100)
    summary = {r.level: r for r in reports.cleaning_summary(spark, corpus["dir"]).collect()}
    texts = stage_texts(corpus["valid"])
    raw_vocab = len({t for x in texts["Original"] for t in x.split()})
    for level, stage in (("basica", "Limpeza Basica"), ("completa", "Limpeza Completa")):
        assert summary[level].vocabulary == len({t for x in texts[stage] for t in x.split()})
        assert summary[level].vocabulary_before == raw_vocab
        assert summary[level].n_pages == len(corpus["valid"])


def test_clean_term_tops(spark, corpus):
    counts, by_cat, grams = Counter(), defaultdict(Counter), defaultdict(Counter)
    docs = defaultdict(Counter)
    for cat, _, _, full in corpus["valid"].values():
        toks = full.split()
        counts.update(toks)
        by_cat[cat].update(toks)
        if cat in (0, 1, 2, 3, 4):
            g = [" ".join(toks[i:i + 2]) for i in range(len(toks) - 1)]
            grams[cat].update(g)
            docs[cat].update(set(g))
    top = terms.top_clean_terms(spark, corpus["dir"]).collect()
    assert [(r.term, r.freq) for r in top] == sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = defaultdict(list)
    for r in terms.top_clean_terms_by_class(spark, corpus["dir"]).collect():
        got[r.category].append((r.rank, r.term, r.freq))
    for cat, c in by_cat.items():
        exp = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        assert [(t, f) for _, t, f in sorted(got[cat])] == exp
    got = defaultdict(list)
    for r in terms.ngrams_by_class(spark, corpus["dir"]).collect():
        got[r.category].append((r.rank, r.ngram, r.freq, r.n_docs))
    for cat, c in grams.items():
        exp = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        assert [(t, f, d) for _, t, f, d in sorted(got[cat])] == [(t, f, docs[cat][t]) for t, f in exp]


def test_truncation_coverage(spark, corpus):
    per = defaultdict(list)
    for cat, _, basic, _ in corpus["valid"].values():
        per[cat].append(len(basic.split()))
    got = {r.category: r for r in reports.truncation_coverage(spark, corpus["dir"]).collect()}
    for cat, counts in per.items():
        q = np.percentile(counts, [50, 75, 95])
        r = got[cat]
        assert (r.n_pages, r.max_tokens, r.n_over) == (len(counts), max(counts), sum(c > 512 for c in counts))
        assert all(close(a, b) for a, b in zip((r.p50, r.p75, r.p95), q))


def test_token_histogram(spark, corpus):
    texts = stage_texts(corpus["valid"])
    got = defaultdict(list)
    for r in reports.token_histogram_by_stage(spark, corpus["dir"]).collect():
        got[r.stage].append(r)
    for stage, items in texts.items():
        counts = np.array([len(t.split()) for t in items], dtype=float)
        limit = math.floor(np.percentile(counts, 99))
        clipped = np.minimum(counts, limit)
        lo, hi = clipped.min(), clipped.max()
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        hist, _ = np.histogram(clipped, bins=40, range=(lo, hi))
        rows = sorted(got[stage], key=lambda r: r.bin)
        assert [r.n_pages for r in rows] == list(hist)
        assert all(r.clip_limit == limit for r in rows)
        assert close(rows[0].mean, counts.mean()) and close(rows[0].median, float(np.median(counts)))


def test_duplicates(spark, corpus):
    pages = corpus["pages"]
    groups = defaultdict(list)
    for k, (cat, body, _, _) in pages.items():
        groups[body].append((k, cat))
    got = {r.page_id: r for r in training.dedupe_exact(spark, corpus["dir"]).collect()}
    assert len(got) == len(groups)
    for body, members in groups.items():
        k, cat = min(members)
        r = got[k]
        assert (r.category, r.body, r.n_copies) == (cat, body, len(members))
        assert r.n_categories == len({c for _, c in members if c is not None})
    conflicts = {r.body_sha256: r for r in training.duplicate_label_conflicts(spark, corpus["dir"]).collect()}
    expected = {}
    for body, members in groups.items():
        cats = [c for k, c in members if k in corpus["valid"]]
        if body is not None and len(set(cats)) >= 2:
            expected[hashlib.sha256(body.encode()).hexdigest()] = sorted(set(cats))
    assert {k: list(v.categories) for k, v in conflicts.items()} == expected


def test_train_test_overlap(spark, corpus):
    train = defaultdict(list)
    for k, (cat, _, basic, _) in corpus["pages"].items():
        if basic:
            train[basic].append(cat)
    test = defaultdict(list)
    for k, body in corpus["test"].items():
        b = plainrules.lightly_cleaned(body)
        if b:
            test[b].append(k)
    got = {r.text_sha256: r for r in training.train_test_overlap(spark, corpus["dir"]).collect()}
    shared = set(train) & set(test)
    assert set(got) == {hashlib.sha256(t.encode()).hexdigest() for t in shared}
    for t in shared:
        r = got[hashlib.sha256(t.encode()).hexdigest()]
        assert (r.n_train, r.n_test, r.min_test_page_id) == (len(train[t]), len(test[t]), min(test[t]))
        assert list(r.train_categories) == sorted({c for c in train[t] if c is not None})


def test_drop_short_documents(spark, corpus):
    got = {r.page_id: r.num_words for r in training.drop_short_documents(spark, corpus["dir"]).collect()}
    exp = {k: len(v[2].split()) for k, v in corpus["pages"].items() if len(v[2].split()) >= 5}
    assert got == exp


def test_strip_boilerplate(spark, corpus):
    pages = corpus["pages"]
    lines = {k: plainrules.unwrapped(v[1]).split("\n") for k, v in pages.items()}
    df = Counter()
    for k, ls in lines.items():
        df.update({plainrules.one_spaced(x) for x in ls if plainrules.one_spaced(x)})
    boiler = {key for key, n in df.items() if n >= 0.01 * len(pages)}
    case = re.compile(r"\d{7}-\d{2}\.\d{4}\.\d\.\d{2}\.\d{4}")
    date = re.compile(r"\d{1,2}/\d{1,2}/\d{4}")
    got = {r.page_id: r for r in cleaning.strip_boilerplate(spark, corpus["dir"]).collect()}
    for k, ls in lines.items():
        kept = [date.sub(" ", case.sub(" ", x)) for x in ls if plainrules.one_spaced(x) not in boiler]
        assert (got[k].text, got[k].removed_lines) == ("\n".join(kept), len(ls) - len(kept))


def test_bag_of_words(spark, corpus):
    rows = training.training_rows(spark, corpus["dir"]).collect()
    tfs = {r.page_id: Counter(r.body_full.split()) for r in rows}
    df = Counter()
    for c in tfs.values():
        df.update(c.keys())
    vocab = {t for t, n in df.items() if 2 <= n <= 0.95 * len(rows)}
    got = {(r.page_id, r.term): (r.tf, r.df) for r in terms.bag_of_words(spark, corpus["dir"]).collect()}
    exp = {(k, t): (n, df[t]) for k, c in tfs.items() for t, n in c.items() if t in vocab}
    assert got == exp


def test_stream_jobs_match_batch(spark, corpus):
    feed = pd.read_parquet(os.path.join(corpus["dir"], "page_feed.parquet")).drop_duplicates("feed_id")
    op = feed.op.str.strip().str.lower()
    valid = feed[(op == "delete") | ((op == "upsert") & feed.body.notna())].assign(op=op)
    got = {r.feed_id: r for r in streams.stream_clean_feed(spark, corpus["dir"]).collect()}
    assert set(got) == set(valid.feed_id)
    counts, docs = Counter(), Counter()
    for r in valid.itertuples():
        g = got[r.feed_id]
        if r.op == "delete":
            assert g.body_basic is None and g.body_full is None
        else:
            assert g.body_basic == plainrules.lightly_cleaned(r.body)
            assert g.body_full == plainrules.fully_cleaned(r.body, corpus["words"])
            if not pd.isna(r.category):
                toks = g.body_full.split()
                counts.update((int(r.category), t) for t in toks)
                docs.update((int(r.category), t) for t in set(toks))
    terms_got = {(r.category, r.term): (r.freq, r.n_deliveries) for r in streams.stream_term_counts(spark, corpus["dir"]).collect()}
    assert terms_got == {k: (n, docs[k]) for k, n in counts.items()}


def test_class_examples_and_preview(spark, corpus):
    valid = corpus["valid"]
    first = {}
    for k in sorted(valid):
        first.setdefault(valid[k][0], k)
    got = {r.category: r for r in reports.class_examples(spark, corpus["dir"]).collect()}
    assert set(got) == set(first)
    for cat, k in first.items():
        body = valid[k][1]
        assert got[cat].page_id == k
        assert got[cat].excerpt == (None if body is None else body[:400].strip())
    rows = reports.cleaning_preview(spark, corpus["dir"]).collect()
    for r in rows:
        cat, body, basic, full = valid[r.page_id]
        assert first[cat] == r.page_id and cat in (0, 1, 2, 3, 4)
        text = {"Original": body, "Limpeza Basica": basic, "Limpeza Completa": full}[r.stage]
        if body is None:
            assert r.n_tokens is None and r.head is None
        else:
            assert (r.n_tokens, r.head) == (len(text.split()), text[:280])


def test_corpus_summary(spark, corpus):
    words = [len(v[1].split()) for v in corpus["valid"].values() if v[1] is not None]
    r = reports.corpus_summary(spark, corpus["dir"]).collect()[0]
    assert (r.n_train, r.n_test, r.n_classes) == (len(corpus["valid"]), len(corpus["test"]), 6)
    assert r.mean_words == round(statistics.fmean(words), 1)
    assert r.median_words == round(statistics.median(words), 1)
    sizes = Counter(v[0] for v in corpus["valid"].values())
    assert r.largest_pct == round(100 * max(sizes.values()) / len(corpus["valid"]), 2)


def test_ingest_validation(spark, corpus):
    d = corpus["dir"]
    train = pd.read_parquet(os.path.join(d, "court_pages.parquet")).astype(object).drop_duplicates()
    test = pd.read_parquet(os.path.join(d, "unlabelled_pages.parquet")).astype(object).drop_duplicates()
    cats = set(pd.read_parquet(os.path.join(d, "page_categories.parquet")).category)
    train_ids, test_ids = Counter(train.page_id), Counter(test.page_id)
    expected = set()
    for r in train.itertuples():
        ok = r.page_id is not None and train_ids[r.page_id] == 1 and r.page_id not in test_ids
        if ok and not pd.isna(r.category) and int(r.category) in cats:
            expected.add(("train", int(r.page_id)))
    for r in test.itertuples():
        if r.page_id is not None and test_ids[r.page_id] == 1 and r.page_id not in train_ids:
            expected.add(("test", int(r.page_id)))
    got = pipelines.ingest_raw_pages(spark, d).collect()
    assert {(r.split, r.page_id) for r in got} == expected
    assert len(got) == len(expected)


def test_profiling_term_reports(spark, corpus):
    from pagelens.functions.stopwords import profiling_stopwords

    words = set(profiling_stopwords())
    freq, docs, by_cat, sizes = Counter(), Counter(), defaultdict(Counter), Counter()
    for cat, body, _, _ in corpus["valid"].values():
        toks = plainrules.corpus_words(body, words)
        freq.update(toks)
        docs.update(set(toks))
        by_cat[cat].update(toks)
        sizes[cat] += 1
    got = {r.term: (r.freq, r.n_docs) for r in terms.term_frequencies(spark, corpus["dir"]).collect()}
    assert got == {t: (n, docs[t]) for t, n in freq.items()}
    rows = defaultdict(list)
    for r in terms.top_terms_by_class(spark, corpus["dir"]).collect():
        rows[r.category].append(r)
    for cat, counts in by_cat.items():
        exp = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        got_cat = sorted(rows.get(cat, []), key=lambda r: r.rank)
        assert [(r.term, r.freq) for r in got_cat] == exp
        assert all(r.n_pages == sizes[cat] for r in got_cat)
    vt = terms.vocabulary_totals(spark, corpus["dir"]).collect()[0]
    assert (vt.vocabulary, vt.total_tokens, vt.n_pages) == (len(freq), sum(freq.values()), len(corpus["valid"]))


def _training(corpus):
    """The training pages, and the pages left after each rule before the last."""
    labelled = {k: v for k, v in corpus["pages"].items() if v[0] in range(5)}
    first = {}
    for page in sorted(labelled):
        first.setdefault(labelled[page][1], page)
    unique = {k: labelled[k] for k in first.values()}
    return {k: v for k, v in unique.items() if v[3]}, unique, labelled


def test_training_set(spark, corpus):
    kept, unique, labelled = _training(corpus)
    rows = training.build_training_set(spark, corpus["dir"]).collect()
    assert sorted(map(tuple, rows)) == sorted((k, v[0], v[3]) for k, v in kept.items())
    sizes = [len(x) for x in (corpus["pages"], labelled, unique, kept)]
    report = tuple(training.training_set_report(spark, corpus["dir"]).first())
    assert report == (sizes[0], *(a - b for a, b in zip(sizes, sizes[1:])), sizes[-1])


def test_telling_terms_by_class(spark, corpus):
    kept = _training(corpus)[0]
    counts = {k: Counter(v[3].split()) for k, v in kept.items()}
    df = Counter(t for c in counts.values() for t in c)
    weights, held, pages = defaultdict(float), Counter(), Counter(v[0] for v in kept.values())
    for page, own in counts.items():
        raw = {t: n * math.log((len(kept) + 1) / (df[t] + 1)) for t, n in own.items()}
        norm = math.sqrt(sum(x * x for x in raw.values()))
        for t, x in raw.items():
            weights[kept[page][0], t] += x / norm if norm else 0
            held[kept[page][0], t] += 1
    found = terms.tfidf_terms_by_class(spark, corpus["dir"]).collect()
    for category in pages:
        own = [r for r in found if r.category == category]
        best = sorted((w / pages[category] for (c, _), w in weights.items() if c == category), reverse=True)[:10]
        assert [r["rank"] for r in own] == list(range(1, len(best) + 1))
        assert [r.mean_weight for r in own] == pytest.approx(best)
        for r in own:
            assert r.n_docs == held[category, r.term]
            assert r.mean_weight == pytest.approx(weights[category, r.term] / pages[category])


def test_table_profile(spark, corpus):
    found = {(r.split, r.column_name): tuple(r)[2:] for r in reports.table_profile(spark, corpus["dir"]).collect()}
    expected = {}
    for split, name in (("train", "court_pages"), ("test", "unlabelled_pages")):
        table = pd.read_parquet(os.path.join(corpus["dir"], f"{name}.parquet"))
        for i, c in enumerate(table.columns):
            kind = "string" if c == "body" else "bigint"
            expected[split, c] = (i, kind, len(table), table.shape[1], int(table[c].notna().sum()))
    assert found == expected


def test_profiled_pages(spark, corpus):
    names = pd.read_parquet(os.path.join(corpus["dir"], "page_categories.parquet")).set_index("category")["name"]
    found = {r.page_id: tuple(r)[1:] for r in pipelines.profile_corpus(spark, corpus["dir"]).collect()}
    assert found == {r.page_id: tuple(r)[1:] for r in reports.profiled_pages(spark, corpus["dir"]).collect()}
    assert found.keys() == corpus["valid"].keys()
    values = defaultdict(list)
    for page, (category, body, *_) in corpus["valid"].items():
        assert found[page][:5] == (category, names[category], *plainrules.sizes(body))
        shares = plainrules.noise_shares(body)
        assert found[page][5:] == pytest.approx(shares)
        values[category].append((plainrules.sizes(body)[1], *found[page][5:]))

    means = {r.category: tuple(r)[2:] for r in reports.noise_by_class(spark, corpus["dir"]).collect()}
    assert means.keys() == set(names.index)
    for category, own in means.items():
        expected = [statistics.fmean(v[i] for v in values[category]) if values[category] else None for i in (1, 2, 3)]
        assert own == (pytest.approx(expected, abs=5.1e-5) if values[category] else (None,) * 3)

    rows = reports.approx_length_quantiles(spark, corpus["dir"]).collect()
    metrics = ("num_words", "special_ratio", "digit_ratio", "upper_ratio")
    known = {(c, m): sorted(v[i] for v in own if v[i] is not None) for c, own in values.items() for i, m in enumerate(metrics)}
    assert {(r.category, r.metric) for r in rows} == {k for k, v in known.items() if v}
    for r in rows:
        own = known[r.category, r.metric]
        assert (r.n, r.min, r.max) == (len(own), own[0], own[-1])
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            low, high = np.searchsorted(own, value, "left") + 1, np.searchsorted(own, value, "right")
            assert low <= high and low - 1 <= q * len(own) + 0.01 * len(own) and high + 1 >= q * len(own) - 0.01 * len(own)
