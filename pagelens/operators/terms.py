"""Term statistics: frequencies, top-k, n-grams, heavy hitters, bag of words
and TF-IDF in long form ``(page, term, ...)``.

Frequent terms are hot keys: a handful of words make up a large share of all
tokens. Every count here is therefore a partial aggregate (map-side combine
before the shuffle), and per-group top-k uses a ranked window that Spark turns
into a ``WindowGroupLimit`` on both sides of the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagelens.functions import text as X
from pagelens.session import materialize, run_dir

# Rows of one term that a join may always send to one task.
LEAST_SPREAD = 100_000

# Pages, and rows of page terms, that one task holds on average at most. Larger tables are
# dealt out to more tasks, so that the memory of a task doesn't grow with them.
TASK_PAGES, TASK_ROWS = 5_000, 500_000


def dealt_out(df: DataFrame, tasks: float, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` to at least ``tasks`` tasks.

    Adaptive execution may merge the usual partitions until there is one for each core,
    whatever their size. Where that is too few, their number is fixed.
    """
    spark = df.sparkSession
    if tasks <= spark.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(max(math.ceil(tasks), int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys)


def _rows(terms: DataFrame) -> int:
    """Rows of the (page, term) table that ``terms`` was counted from."""
    return terms.agg(F.sum("df")).first()[0] or 0


def term_counts(
    df: DataFrame, tokens: str, group: Sequence[str] = (), doc_counts: bool = True
) -> DataFrame:
    """``(group..., term, freq[, n_docs])`` from an array-of-tokens column.

    ``freq`` counts every occurrence; ``n_docs`` counts rows holding the term.
    Both come from one shuffle: the occurrences and the per-row distinct terms
    are exploded side by side and summed together.
    """
    group = list(group)
    if not doc_counts:
        terms = df.select(*group, F.explode_outer(tokens).alias("term")).where(F.col("term").isNotNull())
        return terms.groupBy(*group, "term").agg(F.count("*").alias("freq"))
    occ = F.transform(F.col(tokens), lambda t: F.struct(t.alias("term"), F.lit(1).alias("f"), F.lit(0).alias("d")))
    docs = F.transform(
        F.array_distinct(F.col(tokens)),
        lambda t: F.struct(t.alias("term"), F.lit(0).alias("f"), F.lit(1).alias("d")),
    )
    exploded = df.select(*group, F.explode_outer(F.concat(occ, docs)).alias("__it")).where(F.col("__it").isNotNull())
    return exploded.groupBy(*group, F.col("__it.term").alias("term")).agg(
        F.sum("__it.f").cast("bigint").alias("freq"),
        F.sum("__it.d").cast("bigint").alias("n_docs"),
    )


def top_n(counts: DataFrame, n: int, freq: str = "freq", term: str = "term") -> DataFrame:
    """The ``n`` most frequent terms, ties by term ascending, with rank 1..n.

    Planned as a single ``TakeOrderedAndProject``; the rank window then runs
    over at most ``n`` rows.
    """
    top = counts.orderBy(F.desc(freq), F.asc(term)).limit(n)
    w = Window.orderBy(F.desc(freq), F.asc(term))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_n_by(counts: DataFrame, group: Sequence[str], n: int, freq: str = "freq", term: str = "term") -> DataFrame:
    """Top ``n`` terms per group, ties by term ascending, with rank 1..n."""
    w = Window.partitionBy(*group).orderBy(F.desc(freq), F.asc(term))
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def ngrams(tokens: str, n: int) -> F.Column:
    """Word n-grams of one token array, joined by one space."""
    size = F.size(F.col(tokens))
    idx = F.sequence(F.lit(1), size - (n - 1))
    grams = F.transform(idx, lambda i: F.array_join(F.slice(F.col(tokens), i, n), " "))
    return F.when(size >= n, grams).otherwise(F.array().cast("array<string>"))


# ---------------------------------------------------------------------------
# Heavy hitters
# ---------------------------------------------------------------------------


def approx_top_terms(
    df: DataFrame, text: str, n: int = 20, phi: float = 0.005, eps: float = 0.001
) -> DataFrame:
    """Heavy-hitter terms of a whitespace-tokenized text column.

    Candidates come from Spark's frequent-items sketch, which tracks many more than
    1/eps terms in bounded memory. At most 1/phi terms can hold more than ``phi`` of
    all tokens, and the sketch lists twice as many. Their counts are then taken
    exactly in one filtered pass, so every returned frequency is exact.
    """
    tokens = df.select(F.explode(X.whitespace_tokens(text)).alias("term"))
    listed, tracked = F.lit(int(2 / phi)), F.lit(int(10 / eps))
    found, total = tokens.agg(F.call_function("approx_top_k", "term", listed, tracked), F.count("*")).first()
    cand = [r["item"] for r in found or []]
    if not cand:
        return df.sparkSession.createDataFrame([], "rank int, term string, freq_estimate bigint")
    exact = tokens.where(F.col("term").isin(cand)).groupBy("term").agg(F.count("*").alias("freq_estimate"))
    exact = exact.where(F.col("freq_estimate") >= (phi - eps) * total)
    ranked = top_n(exact, n, freq="freq_estimate")
    return ranked.select("rank", "term", F.col("freq_estimate").cast("bigint"))


# ---------------------------------------------------------------------------
# Bag of words and TF-IDF in long form
# ---------------------------------------------------------------------------


def page_term_counts(df: DataFrame, tokens: str, key: Sequence[str] = ("page_id",), dealt: bool = False) -> DataFrame:
    """``(key..., term, tf)``, dealt out by the first column of ``key``.

    Pages travel once, before their tokens are set apart; counting, and figures per
    page afterwards, need no other shuffle. ``dealt`` says that they lie that way already.
    """
    key = list(key)
    pages = df.select(*key, tokens)
    pages = pages if dealt else dealt_out(pages, df.count() / TASK_PAGES, key[0])
    exploded = pages.select(*key, F.explode_outer(F.col(tokens)).alias("term")).where(F.col("term").isNotNull())
    return exploded.groupBy(*key, "term").agg(F.count("*").cast("bigint").alias("tf"))


def document_frequency(tf: DataFrame) -> DataFrame:
    """``(term, df)``: rows of the (page, term) table per term."""
    return tf.groupBy("term").agg(F.count("*").cast("bigint").alias("df"))


def join_terms(tf: DataFrame, terms: DataFrame, key: Sequence[str]) -> DataFrame:
    """Join page terms with figures per term, among them ``df``.

    A word found on nearly every page would send a row per page to one task. Terms
    with more than a quarter of an average task's rows are therefore spread over
    several parts, in proportion to their ``df``. There are at most four such terms
    for each task, so their list can be broadcast at any size.
    """
    rows, usual = _rows(terms), int(tf.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(usual, math.ceil(rows / TASK_ROWS))
    most = max(rows / (4 * tasks), LEAST_SPREAD)
    parts = F.ceil(F.col("df") / most).cast("int")
    frequent = terms.where(F.col("df") > most).select("term", parts.alias("__parts"))
    part = F.pmod(F.xxhash64(*key), F.coalesce("__parts", F.lit(1))).cast("int")
    spread = tf.join(F.broadcast(frequent), "term", "left").withColumn("__part", part).drop("__parts")
    copies = terms.withColumn("__part", F.explode(F.sequence(F.lit(0), F.greatest(parts, F.lit(1)) - 1)))
    if rows > TASK_ROWS * tf.sparkSession.sparkContext.defaultParallelism:
        spread, copies = (side.repartition(tasks, "term", "__part") for side in (spread, copies))
    return spread.join(copies, ["term", "__part"]).drop("__part")


def bag_of_words(df: DataFrame, tokens: str, min_df: int = 2, max_df: float = 0.95) -> DataFrame:
    """``(page_id, term, tf, df)`` for terms held by at least ``min_df`` pages
    and at most ``max_df`` x N pages."""
    folder = run_dir(df.sparkSession, "vocabulary")
    tf = materialize(page_term_counts(df, tokens), f"{folder}/counts")
    n_pages = df.select("page_id").distinct().count()
    vocab = document_frequency(tf).where((F.col("df") >= min_df) & (F.col("df") <= max_df * n_pages))
    vocab = materialize(vocab, f"{folder}/terms")
    return join_terms(tf, vocab, ["page_id"]).select("page_id", "term", "tf", "df")


def idf_table(train_tf: DataFrame, n_pages) -> DataFrame:
    """``(term, df, idf)`` with idf = ln((N + 1) / (df + 1))."""
    return document_frequency(train_tf).withColumn(
        "idf", F.log((F.lit(n_pages) + 1.0) / (F.col("df") + 1.0))
        if isinstance(n_pages, int)
        else F.log((n_pages + 1.0) / (F.col("df") + 1.0))
    )


def tfidf_weights(tf: DataFrame, idf: DataFrame, key: Sequence[str] = ("page_id",)) -> DataFrame:
    """Join term counts with idf (terms outside the vocabulary drop out) and
    L2-normalize tf x idf within each page; a zero norm gives 0.0."""
    key = list(key)
    joined = join_terms(tf, idf.select("term", "df", "idf"), key).drop("df").withColumn("__x", F.col("tf") * F.col("idf"))
    joined = dealt_out(joined, _rows(idf) / TASK_ROWS, key[0])
    norm = F.sqrt(F.sum(F.col("__x") * F.col("__x")).over(Window.partitionBy(*key)))
    return (
        joined.withColumn("__norm", norm)
        .withColumn("weight", F.coalesce(F.try_divide(F.col("__x"), F.when(F.col("__norm") > 0, F.col("__norm"))), F.lit(0.0)))
        .drop("__x", "__norm")
    )


def mean_weight_by_class(weights: DataFrame, pages: DataFrame, k: int, label: str = "category") -> DataFrame:
    """Per class, the ``k`` terms with the highest mean weight over the class's
    pages (absent terms count 0), ties by term, with the pages holding them."""
    sizes = pages.groupBy(label).agg(F.count("*").alias("__pages"))
    per = weights.groupBy(label, "term").agg(
        F.sum("weight").alias("__sum"), F.count("*").cast("bigint").alias("n_docs")
    )
    # One row per class on the right: bounded by the label domain.
    means = per.join(F.broadcast(sizes), label).withColumn("mean_weight", F.col("__sum") / F.col("__pages"))
    ranked = top_n_by(means, [label], k, freq="mean_weight")
    return ranked.select(label, "rank", "term", "mean_weight", "n_docs")


def _least_pages(sizes: Sequence[int], least: float) -> int:
    """Pages that must hold a term before its log-likelihood ratio can reach ``least``: the
    ratio is highest if all of them are of one class."""
    total = sum(sizes)

    def highest(size: int, n: int) -> float:
        without = total - n
        rest = (size - n) * math.log((size - n) * total / (size * without)) if size > n else 0.0
        return 2 * (n * math.log(total / size) + rest + (total - size) * math.log(total / without))

    fitting = (n for n in range(1, max(sizes) + 1) if any(n <= s < total and highest(s, n) >= least - 1e-6 for s in sizes))
    return next(fitting, 1)


def telling_terms(pages: DataFrame, terms: str, least: float = 10.83, label: str = "category") -> DataFrame:
    """Terms that set a class apart: ``(label, term, score, n_docs, n_docs_other)``.

    ``terms`` is an array column. The score is the log-likelihood ratio of whether a
    page holds the term against whether it is of the class: 0 for a term that all
    classes use alike, however frequent, and high for one that a class has to itself.
    Only terms more usual inside the class than outside are returned, with a score of at
    least ``least`` (10.83: one chance in a thousand).
    """
    # One row per class.
    sizes = {r[0]: r[1] for r in pages.groupBy(label).count().collect()}
    if not sizes:
        schema = f"{label} bigint, term string, score double, n_docs bigint, n_docs_other bigint"
        return pages.sparkSession.createDataFrame([], schema)
    total = sum(sizes.values())
    held = pages.select(label, F.explode(F.array_distinct(terms)).alias("term"))
    per_class = [F.count_if(F.col(label) == c).alias(f"__n{i}") for i, c in enumerate(sizes)]
    counts = held.groupBy("term").agg(F.count("*").alias("__all"), *per_class)
    # Most phrases are on too few pages to tell anything, so they aren't scored.
    counts = counts.where(F.col("__all") >= _least_pages(list(sizes.values()), least))

    def cell(seen: F.Column, size: int, holding: F.Column) -> F.Column:
        return F.when(seen > 0, seen * F.log(seen * total / (F.lit(size) * holding))).otherwise(0.0)

    rows = []
    for i, (c, size) in enumerate(sizes.items()):
        inside, everywhere, other = F.col(f"__n{i}"), F.col("__all"), total - size
        outside, without = everywhere - inside, F.lit(total) - everywhere
        score = cell(inside, size, everywhere) + cell(outside, other, everywhere)
        score += cell(size - inside, size, without) + cell(other - outside, other, without)
        usual = inside * other > outside * size
        values = {label: F.lit(c).cast(pages.schema[label].dataType), "score": F.when(usual, 2 * score), "n_docs": inside, "n_docs_other": outside}
        rows.append(F.struct(*[v.alias(name) for name, v in values.items()]))
    found = counts.select("term", F.inline(F.array(*rows))).where(F.col("score") >= least)
    return found.select(label, "term", "score", "n_docs", "n_docs_other")


def _spelling_keys(term: str) -> F.Column:
    """The term, and the term without each of its characters."""
    whole = F.col(term)
    without = lambda i: F.concat(F.substring(whole, 1, i - 1), F.substring(whole, i + 1, F.char_length(whole)))
    return F.array_union(F.array(whole), F.transform(F.sequence(F.lit(1), F.char_length(whole)), without))


def spelling_variants(counts: DataFrame, min_length: int = 6, ratio: int = 10) -> DataFrame:
    """Terms that are one edit away from a term at least ``ratio`` times as frequent.

    ``counts`` has term and freq. Returns (term, freq, likely_term, likely_freq) with
    the most frequent such term, ties to the first in code point order. Terms one
    edit apart agree once a character is left out of one or both, so they meet in
    a join on those keys and are then checked exactly.
    """
    rare = counts.where(F.char_length("term") >= min_length).select("term", "freq", F.explode(_spelling_keys("term")).alias("key"))
    known = counts.where((F.col("freq") >= ratio) & (F.char_length("term") >= min_length - 1)).select(
        F.col("term").alias("likely_term"), F.col("freq").alias("likely_freq"), F.explode(_spelling_keys("term")).alias("key")
    )
    near = rare.join(known, "key").where(
        (F.col("likely_freq") >= ratio * F.col("freq")) & (F.levenshtein("term", "likely_term") == 1)
    )
    best = near.groupBy("term", "freq").agg(F.min(F.struct((-F.col("likely_freq")).alias("f"), "likely_term")).alias("b"))
    return best.select("term", "freq", F.col("b.likely_term").alias("likely_term"), (-F.col("b.f")).alias("likely_freq"))
