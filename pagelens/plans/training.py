"""Training-set preparation, class balancing, folds, models and evaluation."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagelens.functions import text as X
from pagelens.operators import duplicates as D
from pagelens.operators import labels as L
from pagelens.operators import models as M
from pagelens.operators import sampling as SM
from pagelens.operators.bayes import NaiveBayes
from pagelens.operators.common import fence
from pagelens.operators.significance import compare_f1
from pagelens.operators.similar import near_copy_groups
from pagelens.operators.smote import smote_vectors
from pagelens.operators.terms import join_terms
from pagelens.operators.vectors import word_vectors
from pagelens.plans.inputs import prepared_pages, stored_training_rows, training_pages, training_rows, valid_pages
from pagelens.session import materialize, run_dir
from pagelens.sources import tables as S


def dedupe_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """One page per distinct raw text (lowest page_id), with copy counts."""
    return D.dedupe_exact(S.labelled_pages(spark, data_dir))


def duplicate_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw texts held by valid pages of two or more categories."""
    return D.label_conflicts(valid_pages(spark, data_dir), S.label_domain(spark, data_dir))


def train_test_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic-cleaned texts present in both labelled and unlabelled pages."""
    train = fence(X.with_basic_clean(S.labelled_pages(spark, data_dir), "body", "key").select("category", "key"))
    test = fence(X.with_basic_clean(S.unlabelled_pages(spark, data_dir), "body", "key").select("page_id", "key"))
    return D.shared_texts(train, test, "key")


def drop_short_documents(spark: SparkSession, data_dir: str, min_words: int = 5) -> DataFrame:
    """Pages whose basic-cleaned text has at least ``min_words`` tokens."""
    pages = X.with_basic_clean(S.labelled_pages(spark, data_dir), "body", "basic")
    counted = fence(pages.withColumn("num_words", F.coalesce(X.count_tokens("basic"), F.lit(0))))
    return counted.where(F.col("num_words") >= min_words).select("page_id", "category", "body", "num_words")


def training_set_report(spark: SparkSession, data_dir: str, min_words: int = 1, final: DataFrame | None = None) -> DataFrame:
    """Rows dropped at each rule on the way to the training table, which may be given
    as ``final`` where it is written already."""
    pages = S.labelled_pages(spark, data_dir)
    kept = L.keep_classes(pages)
    unique = D.first_per_text(kept)
    final = training_rows(spark, data_dir, min_words) if final is None else final
    counts = {
        "input": pages.select(F.count("*")).scalar(),
        "known_label": kept.select(F.count("*")).scalar(),
        "distinct_text": unique.select(F.count("*")).scalar(),
        "kept": final.select(F.count("*")).scalar(),
    }
    row = spark.range(1).select(*[c.alias(n) for n, c in counts.items()])
    return row.select(
        "input",
        (F.col("input") - F.col("known_label")).alias("dropped_unknown_label"),
        (F.col("known_label") - F.col("distinct_text")).alias("dropped_duplicate_text"),
        (F.col("distinct_text") - F.col("kept")).alias("dropped_short_page"),
        "kept",
    )


def build_training_set(spark: SparkSession, data_dir: str, out_dir: str | None = None, min_words: int = 1) -> DataFrame:
    """Write the training table and the per-rule drop report; return the table.

    Tables are written under ``out_dir`` (default: a new folder under the
    session's shared checkpoint folder).
    """
    out = out_dir or run_dir(spark, "training_set")
    rows = materialize(training_rows(spark, data_dir, min_words), os.path.join(out, "training"))
    training_set_report(spark, data_dir, min_words, rows).write.mode("overwrite").parquet(os.path.join(out, "report"))
    return rows


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights of the training table."""
    return SM.class_weights(training_rows(spark, data_dir))


def undersample(spark: SparkSession, data_dir: str, seed: int = 42, cap: int | None = None) -> DataFrame:
    """Training pages with large classes cut to a seeded-hash cap."""
    return SM.undersample(stored_training_rows(spark, data_dir, "undersample", columns=("page_id", "category")), seed, cap)


def oversample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Training pages copied until every class matches the largest."""
    return SM.oversample(stored_training_rows(spark, data_dir, "oversample", columns=("page_id", "category")), seed)


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """A stratified fold number for every training page."""
    return SM.stratified_folds(stored_training_rows(spark, data_dir, "folds", columns=("page_id", "category")), k, seed)


def leakfree_folds(spark: SparkSession, data_dir: str, k: int = 5, min_similarity: float = 0.8, seed: int = 42) -> DataFrame:
    """A fold for every training page, with near copies always in the same one."""
    rows = stored_training_rows(spark, data_dir, "leakfree_folds")
    groups = near_copy_groups(rows.select("page_id", X.whitespace_tokens("body_full").alias("tokens")), "tokens", min_similarity)
    return SM.grouped_folds(rows.select("page_id", "category").join(groups, "page_id"), k, seed)


def word2vec_embeddings(spark: SparkSession, data_dir: str, size: int = 100, min_count: int = 5,
                        window: int = 5, seed: int = 42) -> DataFrame:
    """Word vectors learned from basic-cleaned training pages."""
    pages = materialize(training_rows(spark, data_dir, text="basic"), os.path.join(run_dir(spark, "word_vectors"), "pages"))
    return word_vectors(pages.select(X.whitespace_tokens("basic").alias("tokens")), "tokens", size, min_count, window, seed)


def _folded_training(spark: SparkSession, data_dir: str, k: int, seed: int, job: str, rows: DataFrame | None = None) -> DataFrame:
    """Training rows (or ``rows``, if they are written already) with their fold, written
    once so that every fit reads cleaned text instead of re-cleaning it."""
    rows = stored_training_rows(spark, data_dir, job) if rows is None else rows
    folds = SM.stratified_folds(rows, k, seed).select("page_id", "fold")
    return materialize(rows.join(folds, "page_id"), os.path.join(run_dir(spark, job), "folded"))


def _with_vectors(folded: DataFrame, job: str) -> DataFrame:
    """Training rows with their term vectors, written once for all fits."""
    rows = M.with_term_vectors(folded).drop("body_full")
    return materialize(rows, os.path.join(run_dir(folded.sparkSession, job), "vectors"))


def holdout_predictions(spark: SparkSession, data_dir: str, model: str = "logreg", k: int = 5, seed: int = 42,
                        rows: DataFrame | None = None) -> DataFrame:
    """Predictions for fold 0 of a model fitted on the other folds."""
    folded = _folded_training(spark, data_dir, k, seed, "holdout", rows)
    fitted = M.fit(folded.where(F.col("fold") != 0), model, seed)
    return M.predict(fitted, folded.where(F.col("fold") == 0))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out counts by true and predicted class, all 25 pairs."""
    return M.confusion(holdout_predictions(spark, data_dir), spark)


def f1_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall and F1 on held-out pages, with means."""
    return M.f1_table(confusion_matrix(spark, data_dir))


def misclassified_pages(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42,
                        out_dir: str | None = None) -> DataFrame:
    """Training pages that the baseline classifier gets wrong without having seen them.

    Each fold is predicted by a model fitted on the others. Returns the wrong pages
    with the probabilities of the predicted and the true class, and writes how often
    each pair of classes is confused under ``<out>/confused``.
    """
    folded = _folded_training(spark, data_dir, k, seed, "misclassified")
    out, wrong = out_dir or run_dir(spark, "misclassified"), []
    chance = vector_to_array("probability")
    for fold in range(k):
        fitted = M.fit(folded.where(F.col("fold") != fold), "logreg", seed)
        scored = M.predict(fitted, folded.where(F.col("fold") == fold))
        wrong.append(
            scored.where(F.col("predicted") != F.col("category")).select(
                "page_id",
                F.col("fold").cast("int").alias("fold"),
                F.col("category").alias("true_category"),
                F.col("predicted").alias("predicted_category"),
                F.get(chance, F.col("predicted").cast("int")).alias("probability"),
                F.coalesce(F.get(chance, F.col("category").cast("int")), F.lit(0.0)).alias("true_probability"),
            )
        )
    pages = materialize(reduce(DataFrame.unionByName, wrong), os.path.join(out, "pages"))
    pairs = pages.groupBy("true_category", "predicted_category").agg(F.count("*").alias("n_pages"))
    pairs.orderBy(F.desc("n_pages")).write.mode("overwrite").parquet(os.path.join(out, "confused"))
    return pages


def cross_validate_classifiers(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42,
                               models=M.MODELS, parallelism: int = 4) -> DataFrame:
    """Per-fold macro and weighted F1 of each model type, with mean and spread.

    Vocabulary, IDF, class weights and model are fitted inside each training
    fold. The loop runs k x models fits; each is a distributed MLlib job.
    """
    folded = _with_vectors(_folded_training(spark, data_dir, k, seed, "cross_validation"), "cross_validation")
    sizes = {r["fold"]: r["n"] for r in folded.groupBy("fold").agg(F.count("*").alias("n")).collect()}

    def evaluate(task):
        model, fold = task
        fitted = M.fit(folded.where(F.col("fold") != fold), model, seed)
        scored = M.predict(fitted, folded.where(F.col("fold") == fold))
        table = {r["label"]: r["f1"] for r in M.f1_table(M.confusion(scored, spark)).collect()}
        return (model, fold, int(sizes.get(fold, 0)), float(table["macro"] or 0.0), float(table["weighted"] or 0.0))

    # Fits are independent Spark jobs; submitting a few at once keeps the
    # cluster busy while each small fit waits on its driver-side steps.
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(evaluate, [(m, f) for m in models for f in range(k)]))
    df = spark.createDataFrame(results, "model string, fold int, n_rows bigint, macro_f1 double, weighted_f1 double")
    return with_spread(df, "model")


def with_spread(folds: DataFrame, group: str) -> DataFrame:
    """Adds the mean and spread of macro F1 over the folds of each group."""
    w = Window.partitionBy(group)
    return folds.withColumns(
        {"mean_macro_f1": F.avg("macro_f1").over(w), "std_macro_f1": F.stddev_samp("macro_f1").over(w)}
    ).orderBy(group, "fold")


def classifier_significance(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42, models=M.MODELS,
                            resamples: int = 1000, parallelism: int = 4) -> DataFrame:
    """Whether the model types differ in macro F1 by more than chance, pair by pair.

    Every training page is predicted once by each model, fitted on the folds that
    don't hold the page.
    """
    folded = _with_vectors(_folded_training(spark, data_dir, k, seed, "significance"), "significance")
    out = os.path.join(run_dir(spark, "significance"), "predictions")

    def predict(task):
        model, fold = task
        scored = M.predict(M.fit(folded.where(F.col("fold") != fold), model, seed), folded.where(F.col("fold") == fold))
        scored.select("page_id", "category", F.lit(model).alias("model"), "predicted").write.parquet(os.path.join(out, model, str(fold)))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(predict, [(m, f) for m in models for f in range(k)]))
    schema = "page_id bigint, category bigint, model string, predicted bigint"
    predictions = spark.read.schema(schema).option("recursiveFileLookup", True).parquet(out)
    return compare_f1(predictions, models, resamples, seed)


BALANCING = ("none", "weights", "undersample", "oversample", "smote")


def balanced(pages: DataFrame, strategy: str, seed: int = 42) -> DataFrame:
    """Training pages (page_id, category, tfidf) after one remedy for class imbalance,
    as (category, tfidf, weight)."""
    if strategy == "weights":
        return SM.with_weights(pages).select("category", "tfidf", "weight")
    if strategy in ("undersample", "oversample"):
        # One row per page that stays, or per copy.
        chosen = getattr(SM, strategy)(pages, seed).select("page_id")
        pages = pages.join(chosen, "page_id")
    elif strategy == "smote":
        pages = pages.select("category", "tfidf").unionByName(smote_vectors(pages, "tfidf", seed))
    elif strategy != "none":
        raise ValueError(f"unknown strategy {strategy!r}; expected one of {BALANCING}")
    return pages.select("category", "tfidf", F.lit(1.0).alias("weight"))


def compare_class_balancing(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42,
                            strategies=BALANCING, parallelism: int = 4) -> DataFrame:
    """Cross-validated F1 of the baseline classifier under each remedy for class imbalance.

    Only the folds that a model learns from are balanced. Term weights are fitted on
    those folds as they were before, so every remedy works on the same vectors.
    """
    folded = _folded_training(spark, data_dir, k, seed, "balancing")
    out = run_dir(spark, "balancing_vectors")
    *features, classifier = M.build_pipeline("logreg", seed).getStages()
    rows = M.with_model_inputs(folded)

    def vectors(fold):
        fitted = Pipeline(stages=features).fit(rows.where(F.col("fold") != fold))
        return materialize(fitted.transform(rows).select("page_id", "category", "fold", "tfidf"), os.path.join(out, str(fold)))

    def evaluate(task):
        strategy, fold = task
        pages = by_fold[fold]
        train = balanced(pages.where(F.col("fold") != fold), strategy, seed).withColumn("label", F.col("category").cast("double"))
        train = materialize(train, os.path.join(out, f"{strategy}_{fold}"))
        scored = classifier.fit(train).transform(pages.where(F.col("fold") == fold))
        matrix = M.confusion(scored.withColumn("predicted", F.col("prediction").cast("bigint")), spark)
        table = {r["label"]: r for r in M.f1_table(matrix).collect()}
        macro, weighted = table["macro"], table["weighted"]
        return strategy, fold, train.count(), int(macro["support"] or 0), float(macro["f1"] or 0.0), float(weighted["f1"] or 0.0)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        by_fold = list(pool.map(vectors, range(k)))
        results = list(pool.map(evaluate, [(s, f) for s in strategies for f in range(k)]))
    schema = "strategy string, fold int, n_train bigint, n_rows bigint, macro_f1 double, weighted_f1 double"
    return with_spread(spark.createDataFrame(results, schema), "strategy")


def classify_unlabelled_pages(spark: SparkSession, data_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Fit the baseline classifier on all training rows, score every page of
    the answer template and write the answer file (CSV with header
    page_id,category) plus the held-out evaluation; return the answers."""
    out = out_dir or run_dir(spark, "classification")
    rows = materialize(training_rows(spark, data_dir), os.path.join(out, "training"))
    template = S.read_table(spark, data_dir, "submission_sample").select("page_id")
    bodies = S.unlabelled_pages(spark, data_dir)
    pages = template.join(bodies, "page_id", "left")
    cleaned = X.with_full_clean(pages, "body", "body_full")
    fitted = M.fit(rows, "logreg", seed)
    answers = M.predict(fitted, cleaned).select("page_id", F.col("predicted").alias("category"))
    answers.write.mode("overwrite").option("header", True).csv(os.path.join(out, "answers"))
    folded_scored = holdout_predictions(spark, data_dir, "logreg", 5, seed, rows)
    matrix = M.confusion(folded_scored, spark)
    matrix.write.mode("overwrite").parquet(os.path.join(out, "holdout_confusion"))
    M.f1_table(matrix).write.mode("overwrite").parquet(os.path.join(out, "holdout_f1"))
    schema = "page_id bigint, category bigint"
    return spark.read.schema(schema).option("header", True).csv(os.path.join(out, "answers"))


def naive_bayes_predictions(spark: SparkSession, data_dir: str, smoothing: float = 0.3, out_dir: str | None = None) -> DataFrame:
    """The type of every unlabelled page by a table of term weights per class.

    The model is written under ``<out>/model`` and the pages are scored from there.
    """
    out = out_dir or run_dir(spark, "naive_bayes_predictions")
    train = materialize(training_rows(spark, data_dir), os.path.join(out, "training"))
    model = NaiveBayes(smoothing).fit(M.with_model_inputs(train), os.path.join(out, "model"))
    pages = X.with_full_clean(S.unlabelled_pages(spark, data_dir).repartition("page_id"), "body", "body_full")
    pages = materialize(M.with_model_inputs(pages, label=None).select("page_id", "tokens"), os.path.join(out, "pages"))
    return model.scores(pages).select("page_id", "category", "score", "margin")


def label_unknown_pages(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A type for every page whose label is unknown or invalid.

    Labelled pages with the same basic-cleaned text decide by majority; where there are
    none, the baseline classifier does, fitted on the training rows only.
    """
    folder = run_dir(spark, "label_unknown")
    pages = X.with_full_clean(S.labelled_pages(spark, data_dir), "body", "body_full", basic_out="basic")
    known = F.coalesce(F.col("category").isin(list(M.CLASSES)), F.lit(False))
    key, empty = D.text_key("basic").alias("term"), (F.col("basic") == "").alias("empty")
    pages = pages.select("page_id", "category", known.alias("known"), key, empty, "body", "body_full")
    pages = materialize(prepared_pages(pages, full="body_full"), os.path.join(folder, "pages"))
    unknown = pages.where("NOT known")

    votes = pages.where("known AND NOT empty").groupBy("term", "category").agg(F.count("*").alias("n"))
    copies = votes.groupBy("term").agg(
        F.max_by("category", F.struct("n", -F.col("category"))).alias("copied"), (F.max("n") / F.sum("n")).alias("share")
    )
    # One text may belong to a large part of the unknown pages.
    asked = unknown.groupBy("term").agg(F.count("*").alias("df")).join(copies, "term")
    copied = join_terms(unknown.select("page_id", "term"), materialize(asked, os.path.join(folder, "copies")), ["page_id"])
    copied = copied.select("page_id", "copied", "share")

    fitted = M.fit(materialize(training_pages(pages), os.path.join(folder, "training")), "logreg", seed)
    scored = M.predict(fitted, unknown.join(copied, "page_id", "left_anti"))
    chance = F.get(vector_to_array("probability"), F.col("predicted").cast("int"))

    def answers(rows: DataFrame, category: str, method: str, confidence: Column) -> DataFrame:
        names = {"old_category": F.col("category"), "category": F.col(category), "method": F.lit(method), "confidence": confidence}
        return rows.select("page_id", *[c.alias(name) for name, c in names.items()])

    taken = answers(unknown.join(copied, "page_id"), "copied", "copy", F.col("share"))
    return taken.unionByName(answers(scored, "predicted", "classifier", chance))
