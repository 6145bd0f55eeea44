"""Models over words and letters, against plain computations. The texts are made up."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pagelens.operators import extraction
from pagelens.operators import terms as TM
from pagelens.operators.extraction import order_gain
from pagelens.operators.sampling import grouped_folds


def _pages(n, seed=3, classes=3):
    rng = random.Random(seed)
    for i in range(n):
        label = min(rng.randrange(classes * 2), classes - 1)
        yield i, label, [f"w{min(rng.randrange(40), rng.randrange(40)) + label * 7}" for _ in range(rng.randint(1, 30))]


def _tfidf(pages, df, n):
    for i, label, tokens in pages:
        x = {t: c * math.log((n + 1) / (df[t] + 1)) for t, c in Counter(tokens).items() if t in df}
        norm = math.sqrt(sum(v * v for v in x.values()))
        yield i, label, {t: v / norm if norm else 0.0 for t, v in x.items()}


def test_telling_terms(spark):
    pages = [(c, ["the", *tokens]) for _, c, tokens in _pages(300)]
    found = TM.telling_terms(spark.createDataFrame(pages, "category bigint, words array<string>"), "words").collect()
    expected = {}
    for c in {c for c, _ in pages}:
        for t in {t for _, tokens in pages for t in tokens}:
            cells = Counter((label == c, t in tokens) for label, tokens in pages)
            rows = {b: cells[b, True] + cells[b, False] for b in (True, False)}
            held = {b: cells[True, b] + cells[False, b] for b in (True, False)}
            score = 2 * sum(n * math.log(n * len(pages) / (rows[a] * held[b])) for (a, b), n in cells.items() if n)
            if score >= 10.83 and cells[True, True] / rows[True] > cells[False, True] / rows[False]:
                expected[c, t] = (pytest.approx(score), cells[True, True], cells[False, True])
    assert expected and {(r.category, r.term): (r.score, r.n_docs, r.n_docs_other) for r in found} == expected
    one = spark.createDataFrame([(0, ["a"]), (0, ["b"])], "category bigint, words array<string>")
    assert TM.telling_terms(one, "words").count() == TM.telling_terms(one.limit(0), "words").count() == 0


def test_letters_in_random_order_stand_out(spark):
    rng = random.Random(1)
    words = ["acórdão", "recurso", "tribunal", "justiça", "processo", "sentença", "𝔄bc", "autor", "réu"]
    texts = [" ".join(rng.choice(words) for _ in range(30)) for _ in range(200)]
    shuffled = ["".join(rng.sample(t, len(t))) for t in texts[:20]]
    rows = [*enumerate(texts + shuffled + texts[:50]), (900, ""), (901, "a")]
    got = {r.page_id: r.order_gain for r in order_gain(spark.createDataFrame(rows, "page_id bigint, text string"), "text").collect()}

    counts = Counter(t[i : i + 3] for t in {f" {t} " for _, t in rows if t} for i in range(len(t) - 2))
    pairs, last = Counter(), Counter()
    for t, n in counts.items():
        pairs[t[:2]] += n
        last[t[2]] += n
    alphabet = len({c for t in counts for c in t})
    gain = {t: math.log2((n + 1) / (pairs[t[:2]] + alphabet) / (last[t[2]] / counts.total())) for t, n in counts.items()}
    mean = lambda t: sum(gain[t[i : i + 3]] for i in range(len(t) - 2)) / (len(t) - 2)
    assert got == {i: pytest.approx(mean(f" {t} ")) if t else None for i, t in rows}
    real, odd = [got[i] for i in range(200)], [got[i] for i in range(200, 220)]
    assert sorted(real)[10] > max(odd)


def test_rare_letters_count_like_frequent_ones(spark, monkeypatch):
    """The result is the same where only a few triples are known to every task."""
    rng = random.Random(2)
    rows = [(i, "".join(rng.choice("aaaabbbccdé ") for _ in range(30)).strip()) for i in range(80)]
    pages = spark.createDataFrame(rows, "page_id bigint, text string")
    found = {r.page_id: r.order_gain for r in order_gain(pages, "text").collect()}
    monkeypatch.setattr(extraction, "COMMON_TRIPLES", 20)
    assert {r.page_id: r.order_gain for r in order_gain(pages, "text").collect()} == pytest.approx(found)
    assert len(found) == 80


def test_large_tables_go_to_more_tasks(spark, monkeypatch):
    """Terms, counts and weights stay the same however many tasks share them."""
    pages = spark.createDataFrame([(i, tokens) for i, _, tokens in _pages(120)], "page_id bigint, tokens array<string>")

    def weights():
        counts = TM.page_term_counts(pages, "tokens")
        idf = TM.idf_table(counts, 120).localCheckpoint()
        found = TM.tfidf_weights(counts, idf)
        return counts.rdd.getNumPartitions(), found.rdd.getNumPartitions(), {(r.page_id, r.term): r.weight for r in found.collect()}

    *_, expected = weights()
    monkeypatch.setattr(TM, "TASK_PAGES", 10)
    monkeypatch.setattr(TM, "TASK_ROWS", 100)
    by_page, by_term, found = weights()
    assert by_page == 12 and by_term > 8 and found == pytest.approx(expected)


def _near_copies():
    """Texts with copies and copies of copies, on both sides of the bound."""
    rng = random.Random(6)
    pages = []
    for group in range(60):
        words = [f"w{min(rng.randrange(400), rng.randrange(400))}" for _ in range(rng.randint(1, 40))]
        for _ in range(rng.choice([1, 1, 2, 5, 20])):
            pages.append(words + words[:2])
            if rng.random() < 0.8:
                words = [w for w in words if rng.random() > 0.06] + [f"w{rng.randrange(400)}"] * rng.randrange(3)
    rng.shuffle(pages)
    return [*enumerate(pages), (5000, []), (5001, [])]


def test_groups_stay_in_one_fold(spark):
    rng = random.Random(2)
    pages = [(i, rng.choice([0, 0, 0, 1, 2]), min(rng.randrange(300), rng.randrange(300)) // 2) for i in range(900)]
    table = spark.createDataFrame(pages, "page_id bigint, category bigint, group_id bigint")
    found = grouped_folds(table, k=4).collect()
    assert sorted(tuple(r)[:3] for r in found) == pages and {r.fold for r in found} == {0, 1, 2, 3}
    folds, classes = {}, {}
    for r in found:
        folds.setdefault(r.group_id, Counter())[r.fold] += 1
        classes.setdefault(r.group_id, Counter())[r.category] += 1
    assert all(len(f) == 1 for f in folds.values())
    kind = {g: min(c, key=lambda k: (-c[k], k)) for g, c in classes.items()}
    for c in range(3):
        sizes = Counter({f: 0 for f in range(4)})
        for g, f in folds.items():
            sizes += f if kind[g] == c else Counter()
        largest = max(f.total() for g, f in folds.items() if kind[g] == c)
        assert max(sizes[f] for f in range(4)) - min(sizes[f] for f in range(4)) <= largest
    assert sorted(map(tuple, grouped_folds(table, k=4).collect())) == sorted(map(tuple, found))
