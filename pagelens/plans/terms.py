"""Term reports: profiling-word frequencies, cleaned-token top lists, n-grams,
heavy hitters, bag of words and TF-IDF."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelens.functions import text as X
from pagelens.operators import features as FT
from pagelens.operators import sampling as SM
from pagelens.operators import terms as TM
from pagelens.operators.neighbours import most_similar, rivals
from pagelens.plans.inputs import consolidated, stored_training_rows, training_rows, valid_pages
from pagelens.session import materialize, run_dir
from pagelens.sources import tables as S


def _valid_words(spark, data_dir) -> DataFrame:
    return FT.with_profiling_words(valid_pages(spark, data_dir))


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and pages of every profiling word over valid pages."""
    return TM.term_counts(_valid_words(spark, data_dir), "tokens").select("term", "freq", "n_docs")


def vocabulary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct profiling words, total tokens, pages and tokens per page."""
    freq = term_frequencies(spark, data_dir).agg(
        F.count("*").cast("bigint").alias("vocabulary"),
        F.coalesce(F.sum("freq"), F.lit(0)).cast("bigint").alias("total_tokens"),
    )
    pages = valid_pages(spark, data_dir).select(F.count("*")).scalar().cast("bigint")
    return freq.select(
        "vocabulary",
        "total_tokens",
        pages.alias("n_pages"),
        F.try_divide(F.col("total_tokens"), F.when(pages > 0, pages)).cast("double").alias("tokens_per_page"),
    )


def top_terms(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The most frequent profiling words."""
    return TM.top_n(term_frequencies(spark, data_dir), n).select("rank", "term", "freq").orderBy("rank")


def top_terms_by_class(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The most frequent profiling words within each declared class."""
    pages = _valid_words(spark, data_dir)
    counts = TM.term_counts(pages, "tokens", ["category"], doc_counts=False)
    top = TM.top_n_by(counts, ["category"], n)
    sizes = pages.groupBy("category").agg(F.count("*").cast("bigint").alias("n_pages"))
    domain = S.label_domain(spark, data_dir).select("category", "name", "position")
    # Both sides hold one row per declared class.
    out = top.join(F.broadcast(sizes), "category").join(F.broadcast(domain), "category")
    return out.select("category", "name", "n_pages", "rank", "term", "freq").orderBy("category", "rank")


def _clean_tokens(spark, data_dir, column: str = "body_completa") -> DataFrame:
    if column not in ("body_completa", "body_basica"):
        raise ValueError("column must be 'body_completa' or 'body_basica'")
    cons = consolidated(spark, data_dir)
    return cons.select("page_id", "category", X.whitespace_tokens(column).alias("tokens"))


def top_clean_terms(spark: SparkSession, data_dir: str, n: int = 20, column: str = "body_completa") -> DataFrame:
    """The most frequent tokens of a cleaned stage over valid pages."""
    counts = TM.term_counts(_clean_tokens(spark, data_dir, column), "tokens", doc_counts=False)
    return TM.top_n(counts, n).select("rank", "term", "freq").orderBy("rank")


def top_clean_terms_by_class(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten most frequent fully cleaned tokens per observed class."""
    pages = _clean_tokens(spark, data_dir).where(F.col("category").isNotNull())
    counts = TM.term_counts(pages, "tokens", ["category"], doc_counts=False)
    return TM.top_n_by(counts, ["category"], n).select("category", "rank", "term", "freq").orderBy("category", "rank")


def ngrams_by_class(spark: SparkSession, data_dir: str, n: int = 2, k: int = 10) -> DataFrame:
    """The most frequent word n-grams of fully cleaned text per class 0-4."""
    pages = _clean_tokens(spark, data_dir).where(F.col("category").isin(0, 1, 2, 3, 4))
    grams = pages.select("category", TM.ngrams("tokens", n).alias("grams"))
    counts = TM.term_counts(grams, "grams", ["category"])
    top = TM.top_n_by(counts, ["category"], k)
    return top.select("category", "rank", F.col("term").alias("ngram"), "freq", "n_docs").orderBy("category", "rank")


def approx_top_terms(spark: SparkSession, data_dir: str, n: int = 20, phi: float = 0.005, eps: float = 0.001) -> DataFrame:
    """Heavy-hitter tokens of fully cleaned text, found in bounded memory."""
    import os

    from pagelens.session import materialize, run_dir

    # Three passes read the cleaned text (total, candidates, exact counts):
    # clean once and read the written text.
    cons = consolidated(spark, data_dir).select("body_completa")
    cons = materialize(cons, os.path.join(run_dir(spark, "approx_top_terms"), "text"))
    return TM.approx_top_terms(cons, "body_completa", n, phi, eps)


def _train_tokens(spark, data_dir, job: str | None = None) -> DataFrame:
    rows = stored_training_rows(spark, data_dir, job) if job else training_rows(spark, data_dir)
    return rows.select("page_id", "category", X.whitespace_tokens("body_full").alias("tokens"))


def bag_of_words(spark: SparkSession, data_dir: str, min_df: int = 2, max_df: float = 0.95) -> DataFrame:
    """Sparse term counts of training pages within document-frequency limits."""
    return TM.bag_of_words(_train_tokens(spark, data_dir, "bag_of_words"), "tokens", min_df, max_df)


def _tfidf_parts(spark, data_dir):
    """Training pages, their term counts and the table of term weights, all written once."""
    folder = run_dir(spark, "tfidf")
    train = materialize(_train_tokens(spark, data_dir), f"{folder}/training")
    train_tf = materialize(TM.page_term_counts(train, "tokens", key=("page_id", "category")), f"{folder}/counts")
    return train, train_tf, materialize(TM.idf_table(train_tf, train.count()), f"{folder}/terms")


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF of fully cleaned terms, fitted on training pages and applied to
    training and unlabelled pages."""
    train, train_tf, idf = _tfidf_parts(spark, data_dir)
    # Dealt out before they are cleaned, so that all tasks share the work.
    test = S.unlabelled_pages(spark, data_dir)
    test = X.with_full_clean(TM.dealt_out(test, test.count() / TM.TASK_PAGES, "page_id"), "body", "full")
    test_tf = TM.page_term_counts(test.select("page_id", X.whitespace_tokens("full").alias("tokens")), "tokens", dealt=True)
    cols = ["split", "page_id", "term", "tf", "idf", "weight"]
    tr = TM.tfidf_weights(train_tf, idf, key=("page_id", "category")).withColumn("split", F.lit("train"))
    te = TM.tfidf_weights(test_tf, idf).withColumn("split", F.lit("test"))
    return tr.select(*cols).unionByName(te.select(*cols))


def tfidf_terms_by_class(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per class, the terms with the highest mean TF-IDF weight."""
    train, train_tf, idf = _tfidf_parts(spark, data_dir)
    weights = TM.tfidf_weights(train_tf, idf, key=("page_id", "category"))
    return TM.mean_weight_by_class(weights, train.select("page_id", "category"), k).orderBy("category", "rank")


def smote_oversample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Synthetic TF-IDF rows that grow each small class to the largest one,
    interpolated between each page and its same-class neighbour."""
    from pagelens.operators.smote import smote

    train, train_tf, idf = _tfidf_parts(spark, data_dir)
    weights = TM.tfidf_weights(train_tf, idf, key=("page_id", "category")).select("page_id", "term", "weight")
    return smote(weights, train.select("page_id", "category"), seed)


def ocr_spelling_variants(spark: SparkSession, data_dir: str, min_length: int = 6, ratio: int = 10) -> DataFrame:
    """Rare spellings with the frequent word they most likely stand for."""
    cleaned = X.with_full_clean(S.labelled_pages(spark, data_dir), "body", "full")
    counts = TM.term_counts(cleaned.select(X.whitespace_tokens("full").alias("tokens")), "tokens", doc_counts=False)
    words = materialize(counts.where(F.col("term").rlike(r"^\p{L}+$")), f"{run_dir(spark, 'spelling')}/words")
    return TM.spelling_variants(words, min_length, ratio)


def telling_phrases(spark: SparkSession, data_dir: str, longest: int = 3, least: float = 10.83) -> DataFrame:
    """Words and phrases of up to ``longest`` words that set each document type apart."""
    pages = materialize(_train_tokens(spark, data_dir), f"{run_dir(spark, 'telling_phrases')}/pages")
    phrases = pages.select("category", F.concat(*[TM.ngrams("tokens", n) for n in range(1, longest + 1)]).alias("phrases"))
    return TM.telling_terms(phrases, "phrases", least).withColumnRenamed("term", "phrase")


def undersample_borderline(spark: SparkSession, data_dir: str, seed: int = 42, cap: int | None = None) -> DataFrame:
    """Large classes cut to a cap, pages first that a smaller class could claim."""
    train, train_tf, idf = _tfidf_parts(spark, data_dir)
    weights = TM.tfidf_weights(train_tf, idf, key=("page_id", "category"))
    found = rivals(most_similar(weights.select("page_id", "term", "weight")), train)
    return SM.undersample_borderline(train, found, seed, cap)
