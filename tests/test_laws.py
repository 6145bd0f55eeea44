"""Laws and worked examples for the aggregate, sampling and model jobs."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pagelens.operators import profiling as PR
from pagelens.operators import sampling as SM
from pagelens.operators.common import seeded_hash
from pagelens.plans import reports, terms, training


def test_box_and_histogram_examples(spark):
    long = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5, 6, 7, 8, 9, 100]], "value double")
    long = long.withColumn("metric", F.lit("m"))
    box = PR.box_stats(long, ["metric"]).collect()[0]
    assert (box.lower_whisker, box.upper_whisker, box.n_outliers) == (1.0, 9.0, 1)
    assert (box.q1, box.median, box.q3) == pytest.approx((3.25, 5.5, 7.75))
    hist = PR.histogram(long, [], 3).orderBy("bin").collect()
    assert [r.n_pages for r in hist] == [9, 0, 1]
    clipped = PR.histogram(long.withColumn("stage", F.lit("s")), ["stage"], 40, clip_quantile=0.99).collect()
    assert {r.clip_limit for r in clipped} == {91}
    assert sum(r.n_pages for r in clipped) == 10
    desc = PR.describe(long, ["metric"], 1).collect()[0]
    assert (desc.mean, desc.std, desc.p25, desc.median, desc.p75) == (14.5, 30.2, 3.2, 5.5, 7.8)


def test_class_distribution_example(spark):
    from pagelens.operators import labels as L

    # Made-up label codes covering an absent class, a foreign code and a null.
    pages = spark.createDataFrame([(i, c) for i, c in enumerate([-1, 0, 3, 3, 9, None])], "page_id long, category long")
    domain = spark.createDataFrame(
        [(c, f"n{c}", f"p{c}", i) for i, c in enumerate([-1, 0, 1, 2, 3, 4])],
        "category long, name string, plain_name string, position int",
    )
    valid = L.filter_valid_labels(pages, domain)
    assert valid.count() == 4
    dist = {r.category: r.pct for r in L.class_distribution(valid, domain).collect()}
    assert dist == {-1: 25.0, 0: 25.0, 1: None, 2: None, 3: 50.0, 4: None}
    imb = L.class_imbalance(L.class_distribution(valid, domain)).collect()[0]
    assert (imb.total, imb.largest_name, imb.smallest_name, imb.ratio) == (4, "n3", "n-1", 2.0)


def test_seeded_hash_matches_md5(spark):
    import hashlib

    got = spark.range(5).select("id", seeded_hash(42, "id").alias("h")).collect()
    for r in got:
        assert r.h == int(hashlib.md5(f"42:{r.id}".encode()).hexdigest()[:8], 16)


def test_sampling_laws(spark, sf001):
    rows = training.training_rows(spark, sf001).select("page_id", "category").collect()
    sizes = Counter(r.category for r in rows)
    weights = training.class_weights(spark, sf001).collect()
    assert sum(r.n_pages * r.weight for r in weights) == pytest.approx(len(rows))
    folds = training.stratified_folds(spark, sf001).collect()
    per = defaultdict(Counter)
    for r in folds:
        per[r.category][r.fold] += 1
    for cat, counts in per.items():
        assert sum(counts.values()) == sizes[cat]
        assert max(counts.values()) - min(counts.get(f, 0) for f in range(5)) <= 1
    over = training.oversample(spark, sf001).groupBy("category").count().collect()
    assert {r["count"] for r in over} == {max(sizes.values())}
    under = training.undersample(spark, sf001).groupBy("category").count().collect()
    cap = 3 * min(sizes.values())
    assert {r.category: r["count"] for r in under} == {c: min(n, cap) for c, n in sizes.items()}


def test_folds_follow_hash_order(spark):
    import hashlib

    # Made-up pages: two classes, one much larger, to exercise the ranking.
    pages = spark.createDataFrame([(i, 3 if i % 5 else 0) for i in range(1, 400)], "page_id long, category long")
    got = {r.page_id: r.fold for r in SM.stratified_folds(pages, 5, 7).collect()}
    for cat in (0, 3):
        ids = sorted((i for i in range(1, 400) if (3 if i % 5 else 0) == cat),
                     key=lambda i: (int(hashlib.md5(f"7:{i}".encode()).hexdigest()[:8], 16), i))
        assert [got[i] for i in ids] == [n % 5 for n in range(len(ids))]


def test_tfidf_norms(spark, sf001):
    rows = terms.tfidf(spark, sf001).groupBy("split", "page_id").agg(F.sum(F.col("weight") ** 2).alias("s")).collect()
    assert rows and all(math.isclose(r.s, 1.0, abs_tol=1e-9) or r.s == 0 for r in rows)


def test_term_frequency_laws(spark, sf001):
    rows = terms.term_frequencies(spark, sf001).collect()
    assert all(r.freq >= r.n_docs >= 1 for r in rows)
    top = terms.top_terms(spark, sf001).collect()
    expected = sorted(rows, key=lambda r: (-r.freq, r.term))[:20]
    assert [(r.term, r.freq) for r in top] == [(r.term, r.freq) for r in expected]


def test_vocabulary_laws(spark, sf001):
    rows = reports.vocabulary_by_stage(spark, sf001).collect()
    assert [r.stage for r in rows] == ["Original", "Limpeza Basica", "Limpeza Completa"]
    assert all(r.vocabulary <= r.total_tokens for r in rows)
    approx = {r.stage: r.vocabulary_estimate for r in reports.approx_vocabulary_by_stage(spark, sf001).collect()}
    for r in rows:
        assert abs(approx[r.stage] - r.vocabulary) <= 0.05 * r.vocabulary


def test_heavy_hitters_exact_within_bounds(spark, sf001):
    cons = terms.consolidated(spark, sf001).select("body_completa").collect()
    counts = Counter(t for r in cons for t in r.body_completa.split())
    total = sum(counts.values())
    got = terms.approx_top_terms(spark, sf001).collect()
    for r in got:
        assert abs(r.freq_estimate - counts[r.term]) <= 0.001 * total
        assert counts[r.term] >= 0.004 * total
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    names = {r.term for r in got}
    assert all(t in names for t, c in top if c > 0.005 * total)


def test_word_vectors_laws(spark, sf001):
    rows = training.word2vec_embeddings(spark, sf001).collect()
    assert rows and all(len(r.vector) == 100 and all(math.isfinite(x) for x in r.vector) for r in rows)
    assert all(any(x != 0 for x in r.vector) for r in rows)
    assert len({tuple(r.vector) for r in rows}) > 1


def test_exact_quantiles_match_numpy(spark):

    rng = np.random.default_rng(5)
    # Made-up values: one large group, one small, one single-valued; repeats included.
    data = [("big", float(v)) for v in rng.integers(0, 500, 3000)] + [("small", float(v)) for v in rng.random(7)]
    data += [("one", 4.0)]
    long = spark.createDataFrame(data, "g string, value double")
    qs = {"a": 0.25, "b": 0.5, "c": 0.9, "d": 0.99}
    got = {r.g: r for r in PR.exact_quantiles(PR.value_counts(long, ["g"]), ["g"], qs).collect()}
    for g in ("big", "small", "one"):
        vals = [v for k, v in data if k == g]
        assert got[g].n == len(vals)
        for name, q in qs.items():
            assert got[g][name] == pytest.approx(float(np.percentile(vals, q * 100)))


def test_tfidf_idf_formula(spark, sf001):
    n = training.training_rows(spark, sf001).count()
    rows = terms.tfidf(spark, sf001).where("split = 'train'").collect()
    df = Counter(r.term for r in rows)
    for r in rows[:2000]:
        assert r.idf == pytest.approx(math.log((n + 1) / (df[r.term] + 1)))
        assert r.tf >= 1


def test_misclassified_pages_are_those_off_the_diagonal(spark, sf001):
    wrong = training.misclassified_pages(spark, sf001).collect()
    assert wrong and len({r.page_id for r in wrong}) == len(wrong)
    assert all(0 <= r.true_probability <= r.probability <= 1 for r in wrong)
    first = Counter((r.true_category, r.predicted_category) for r in wrong if r.fold == 0)
    matrix = training.confusion_matrix(spark, sf001).collect()
    assert first == {(r.true_category, r.predicted_category): r.n_pages for r in matrix if r.n_pages and r.true_category != r.predicted_category}


def test_ranks_and_quantiles_without_shuffle_reuse(spark):
    """Both read their partitions twice, and must see the same ones."""
    from pagelens.operators.common import rank_within

    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(500_000).select("id", (F.col("id") % 2).alias("g"), F.xxhash64("id").alias("h"), F.lit("more").alias("extra"))
        ranked = rank_within(rows, ["g"], ["h", "id"]).groupBy("g").agg(
            F.min("rank"), F.max("rank"), F.count_distinct("rank"), F.max("h").alias("h"), F.max_by("h", "rank").alias("last")
        )
        assert all(tuple(r)[1:4] == (1, 250_000, 250_000) and r.h == r["last"] for r in ranked.collect())
        values = spark.range(500_001).select((F.xxhash64("id") / 1e6).alias("value"), F.lit(1).alias("c"))
        got = PR.exact_quantiles(values, [], {"a": 0.25, "b": 0.5}).first()
        assert [got.a, got.b] == pytest.approx(np.quantile(values.toPandas()["value"], [0.25, 0.5]).tolist())
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_frequent_terms_are_spread(spark):
    """One term on every page gets the right weights from several tasks."""
    from pagelens.operators import terms as TM

    tf = spark.range(2000).select(F.col("id").alias("page_id"), F.explode(F.array(F.lit("the"), F.concat(F.lit("w"), "id"))).alias("term"), F.lit(1).alias("tf"))
    rows = TM.join_terms(tf, TM.document_frequency(tf), ["page_id"]).withColumn("task", F.xxhash64("page_id") % 8)
    the = rows.where("term = 'the'").agg(F.count("*"), F.min("df"), F.count_distinct("task")).first()
    assert the[0] == 2000 and the[1] == 2000 and the[2] > 1
