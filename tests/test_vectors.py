"""Word vectors and labels for unknown pages, on texts made up for the test."""

import random
from collections import Counter

import numpy as np

from pagelens.functions import text as X
from pagelens.operators import vectors as V
from pagelens.operators.vectors import neighbour_counts, word_vectors
from pagelens.plans import training


def test_neighbours_are_counted(spark):
    pages = [["a", "b", "a", "c"], ["b"], [], ["a", "b"]]
    expected = Counter()
    for tokens in pages:
        for i, a in enumerate(tokens):
            for distance, b in enumerate(tokens[i + 1 : i + 3], 1):
                expected[a, b] += 1 / distance
    found = neighbour_counts(spark.createDataFrame([(t,) for t in pages], "tokens array<string>"), "tokens", window=2)
    assert {(r.a, r.b): r.n for r in found.collect()} == expected


def test_words_used_alike_are_nearest(spark):
    """Each topic has words of its own, and one of them in two spellings."""
    rng = random.Random(5)
    pages = []
    for _ in range(600):
        topic = rng.randrange(6)
        words = [f"t{topic}w{rng.randrange(6)}" if rng.random() < 0.7 else f"common{rng.randrange(8)}" for _ in range(25)]
        for i in range(3, 25, 8):
            words[i] = f"t{topic}{rng.choice(['judiciário', 'judiciario'])}"
        pages.append((words + ["rare"] * (len(pages) < 4),))
    rows = word_vectors(spark.createDataFrame(pages, "tokens array<string>"), "tokens", size=12).collect()
    counts = Counter(t for tokens, in pages for t in tokens)
    assert {r.word for r in rows} == {w for w, n in counts.items() if n >= 5}
    names, vectors = [r.word for r in rows], np.array([r.vector for r in rows])
    assert np.isfinite(vectors).all() and np.linalg.norm(vectors, axis=1).min() > 0
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T - 2 * np.eye(len(names))
    same_topic = [names[near[i].argmax()][:2] == n[:2] for i, n in enumerate(names) if n.startswith("t")]
    assert np.mean(same_topic) > 0.95
    for topic in range(6):
        one, two = (names.index(f"t{topic}{w}") for w in ("judiciário", "judiciario"))
        others = [i for i, n in enumerate(names) if n[:2] != f"t{topic}"]
        assert near[one, two] > near[one, others].max()


def test_vectors_travel_to_few_blocks(spark, monkeypatch):
    """Shuffle partitions don't multiply what each round of the factorisation sends."""
    used = []

    class Noted(V.ALS):
        def fit(self, ratings):
            used.extend([self.getNumUserBlocks(), self.getNumItemBlocks()])
            return super().fit(ratings)

    monkeypatch.setattr(V, "ALS", Noted)
    pages = spark.createDataFrame([(["um", "dois", "três", "dois"],)] * 6, "tokens array<string>")
    assert {r.word for r in word_vectors(pages, "tokens", size=2, rounds=1).collect()} == {"um", "dois", "três"}
    assert used == [spark.sparkContext.defaultParallelism] * 2 and used[0] < int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_unknown_pages_get_a_type(spark, tmp_path, monkeypatch):
    kinds = ["recurso extraordinário agravo tema", "sentença autor réu pedido"]
    rows = [(i, f"{kinds[i % 2]} número {'abcdefgh'[i % 8] * 3}", i % 2) for i in range(60)]
    rows += [(100, "CÓPIA igual", 3), (101, "cópia  igual", 3), (102, "cópia igual ", 1), (103, "Cópia igual", -1), (104, "cópia igual", None)]
    rows += [(200, f"{kinds[0]} novo", -1), (201, f"{kinds[1]} novo", 77), (202, None, -1), (203, "", 5), (103, "Cópia igual", -1)]
    spark.createDataFrame(rows, "page_id bigint, body string, category bigint").write.parquet(f"{tmp_path}/court_pages.parquet")
    cleanings, clean = [], X.with_full_clean
    monkeypatch.setattr(X, "with_full_clean", lambda *args, **more: cleanings.append(1) or clean(*args, **more))
    found = {r.page_id: r for r in training.label_unknown_pages(spark, str(tmp_path)).collect()}
    assert set(found) == {103, 104, 200, 201, 202, 203}
    assert all((found[i].category, found[i].method, found[i].confidence) == (3, "copy", 2 / 3) for i in (103, 104))
    assert (found[200].category, found[201].category, found[201].old_category) == (0, 1, 77)
    assert all(r.method == "classifier" and 0 <= r.confidence <= 1 for i, r in found.items() if i > 104)
    assert found[202].category == found[203].category and len(cleanings) == 1
