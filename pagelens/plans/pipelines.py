"""End-to-end jobs that write several tables: ingest, profile, clean and
export, and compare cleaning stages.

Each job writes under an output folder (by default a new folder under the
session's shared checkpoint folder) and returns its main table read back from
what it wrote. Expensive intermediates (cleaned text) are written once and
every report reads them, instead of cleaning again per report.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelens.functions import text as X
from pagelens.operators import labels as L
from pagelens.operators import profiling as PR
from pagelens.operators import terms as TM
from pagelens.plans import reports as R
from pagelens.plans import terms as TP
from pagelens.plans.inputs import valid_pages
from pagelens.session import materialize, run_dir
from pagelens.sources import tables as S
from pagelens.sources.files import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS, read_pages


# ---------------------------------------------------------------------------
# Ingest
# ---------------------------------------------------------------------------


def validate_pages(train: DataFrame, test: DataFrame, domain: DataFrame) -> DataFrame:
    """Tag every distinct delivered row with ``reason`` (null when it passes).

    A row fails when its page_id is null, when rows of the same (split,
    page_id) disagree, when the page_id occurs in both splits, or (train only)
    when its category is null or undeclared. Checks are grouped aggregates on
    page_id over distinct (split, page_id, row digest) rows, so a repeated
    page never has to be gathered into one task.
    """
    rows = train.select(F.lit("train").alias("split"), "page_id", "category", "body").unionByName(
        test.select(F.lit("test").alias("split"), "page_id", F.lit(None).cast("bigint").alias("category"), "body")
    )
    digest = F.sha2(F.concat_ws("\u0001", F.coalesce(F.col("category").cast("string"), F.lit("\u0000")),
                                F.coalesce(F.col("body"), F.lit("\u0000"))), 256)
    rows = rows.withColumn("__d", digest).dropDuplicates(["split", "page_id", "__d"])
    per = rows.where(F.col("page_id").isNotNull()).groupBy("page_id").agg(
        F.countDistinct("split").alias("__splits"),
        F.count("*").alias("__rows"),
    )
    flags = per.select(
        "page_id",
        (F.col("__splits") > 1).alias("__cross"),
        ((F.col("__splits") == 1) & (F.col("__rows") > 1)).alias("__conflict"),
    )
    declared = domain.select("category").distinct().withColumn("__declared", F.lit(True))
    tagged = rows.join(flags, "page_id", "left").join(declared, "category", "left")
    reason = (
        F.when(F.col("page_id").isNull(), F.lit("null page_id"))
        .when(F.col("__cross"), F.lit("page_id in both splits"))
        .when(F.col("__conflict"), F.lit("conflicting copies"))
        .when((F.col("split") == "train") & F.col("category").isNull(), F.lit("null category"))
        .when((F.col("split") == "train") & F.col("__declared").isNull(), F.lit("undeclared category"))
    )
    return tagged.withColumn("reason", reason).select("split", "page_id", "category", "body", "reason")


def ingest(spark: SparkSession, train: DataFrame, test: DataFrame, domain: DataFrame, out_dir: str) -> DataFrame:
    """Validate, write the quarantine, the curated table and a per-split
    report, and return the curated table."""
    tagged = materialize(validate_pages(train, test, domain), os.path.join(out_dir, "tagged"))
    tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    curated = tagged.where(F.col("reason").isNull()).select("split", "page_id", "category", "body")
    curated.write.mode("overwrite").parquet(os.path.join(out_dir, "pages"))
    read = train.select(F.lit("train").alias("split")).unionByName(test.select(F.lit("test").alias("split")))
    report = read.groupBy("split").agg(F.count("*").alias("n_read")).join(
        tagged.groupBy("split").agg(
            F.count_if(F.col("reason").isNull()).alias("n_kept"),
            F.count_if(F.col("reason").isNotNull()).alias("n_quarantined"),
        ),
        "split",
        "left",
    )
    report.write.mode("overwrite").parquet(os.path.join(out_dir, "report"))
    return spark.read.parquet(os.path.join(out_dir, "pages"))


def ingest_raw_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Read both page exports with declared schemas, quarantine bad rows and
    write one curated page table (split, page_id, category, body)."""
    out = out_dir or run_dir(spark, "ingest")
    train = read_pages(spark, data_dir, "court_pages", fmt)
    test = read_pages(spark, data_dir, "unlabelled_pages", fmt)
    return ingest(spark, train, test, S.label_domain(spark, data_dir), out)


# ---------------------------------------------------------------------------
# Profile
# ---------------------------------------------------------------------------


def profile_corpus(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile the labelled corpus and write every report on the way.

    Reports: structure and nulls of both raw tables, duplicate texts, raw
    label counts, the profiled table, class distribution, length and noise
    summaries, term summaries and the corpus summary.
    """
    out = out_dir or run_dir(spark, "profile")

    def save(name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(os.path.join(out, name))

    for name in ("table_profile", "null_counts", "duplicate_count", "label_counts"):
        save(name, getattr(R, name)(spark, data_dir))
    profiled = materialize(R.profiled_pages(spark, data_dir), os.path.join(out, "profiled_pages"))
    domain = S.label_domain(spark, data_dir)
    dist = L.class_distribution(profiled, domain)
    save("class_distribution", dist)
    save("class_imbalance", L.class_imbalance(dist))
    long = PR.to_long(profiled, ["category"], ["num_chars", "num_words", "num_sentences"])
    save("describe_lengths", PR.describe(long.drop("category"), ["metric"]))
    save("length_by_class", PR.grouped_means(profiled, "category", {
        "mean_chars": "num_chars", "mean_words": "num_words", "mean_sentences": "num_sentences"}, 1))
    save("noise_by_class", PR.grouped_means(profiled, "category", {
        "mean_special": "special_ratio", "mean_digits": "digit_ratio", "mean_upper": "upper_ratio"}, 4))
    box_long = PR.to_long(profiled, ["category"], list(R.BOX_METRICS))
    save("box_stats", PR.box_stats(box_long, ["category", "metric"]))
    save("length_histogram", PR.histogram(PR.to_long(profiled, [], ["num_words"]), [], 50))
    freqs = materialize(TP.term_frequencies(spark, data_dir), os.path.join(out, "term_frequencies"))
    save("top_terms", TM.top_n(freqs, 20).select("rank", "term", "freq"))
    save("top_terms_by_class", TP.top_terms_by_class(spark, data_dir))
    save("corpus_summary", R.corpus_summary(spark, data_dir))
    return profiled


# ---------------------------------------------------------------------------
# Clean and export
# ---------------------------------------------------------------------------


def parse_levels(levels: Sequence[str]) -> list[str]:
    """Lower-case cleaning level names, rejecting unknown ones before any
    data is read."""
    from pagelens.operators.cleaning import parse_level

    parsed = []
    for level in levels:
        name = parse_level(level)
        if name not in parsed:
            parsed.append(name)
    return parsed


def clean_and_export(spark: SparkSession, data_dir: str, levels: Sequence[str] = ("basica", "completa"),
                     out_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Clean labelled (valid labels) and unlabelled pages at each level and
    write one dataset per (split, level); only labelled pages have a category.

    Returns ``(split, level, page_id, category, text)`` read back from the
    written files; empty cleaned text reads back as ''.
    """
    chosen = parse_levels(levels)
    out = out_dir or run_dir(spark, "clean_export")
    train = valid_pages(spark, data_dir).select(F.lit("train").alias("split"), "page_id", "category", "body")
    test = S.unlabelled_pages(spark, data_dir).select(
        F.lit("test").alias("split"), "page_id", F.lit(None).cast("bigint").alias("category"), "body"
    )
    staged = X.with_stages(train.unionByName(test), "body", "basica", "completa")
    staged = materialize(staged, os.path.join(out, "stages"))
    stacked = PR.stack_stages(staged, [c for c in chosen], [(lv, i) for i, lv in enumerate(chosen)],
                              keep=("split", "page_id", "category", "body"))
    rows = stacked.select("split", F.col("stage").alias("level"), "page_id", "category", "text")
    options, written = (CSV_WRITE_OPTIONS, CSV_READ_OPTIONS) if fmt == "csv" else ({}, {}), []
    for split, columns in (("train", "page_id bigint, category bigint"), ("test", "page_id bigint")):
        path = os.path.join(out, "pages", f"split={split}")
        own = rows.where(F.col("split") == split).drop("split", *["category"] * (split == "test"))
        own.write.mode("overwrite").partitionBy("level").format(fmt).options(**options[0]).save(path)
        reader = spark.read.schema(f"{columns}, text string, level string").options(**options[1])
        written.append(reader.format(fmt).load(path).withColumn("split", F.lit(split)))
    written = written[0].unionByName(written[1], allowMissingColumns=True)
    raw = staged.select("split", "body", "basica", "completa")
    report = PR.token_reduction(raw, "body", {lv: lv for lv in chosen}, ["split"])
    report.write.mode("overwrite").parquet(os.path.join(out, "report"))
    return written.select("split", "level", "page_id", "category", "text")


def clean_and_export_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both splits cleaned at both levels, as written."""
    return clean_and_export(spark, data_dir)


# ---------------------------------------------------------------------------
# Compare stages
# ---------------------------------------------------------------------------


def compare_cleaning_stages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare raw, basic and full text and write the stage reports.

    The staged table is written once (full derived from basic); histograms,
    vocabularies, top terms and the cleaning summary all read it. The vocabularies
    are counted once for all reports.
    """
    from pagelens.plans.inputs import consolidated

    out = out_dir or run_dir(spark, "compare_stages")

    def save(name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(os.path.join(out, name))

    cons = materialize(consolidated(spark, data_dir), os.path.join(out, "stages"))
    stacked = PR.stack_stages(cons, ["body", "body_basica", "body_completa"])
    counts = PR.stage_token_counts(stacked)
    long = counts.select("stage", "position", F.col("n_tokens").cast("double").alias("value"))
    save("token_histograms", PR.histogram(long, ["stage", "position"], 40, clip_quantile=0.99))
    vocab = materialize(PR.stage_vocabulary(stacked.where(F.col("text").isNotNull())), os.path.join(out, "vocabulary"))
    tokens = cons.select("category", X.whitespace_tokens("body_completa").alias("tokens"))
    save("top_terms", TM.top_n(TM.term_counts(tokens, "tokens", doc_counts=False), 20))
    by_class = TM.term_counts(tokens.where(F.col("category").isNotNull()), "tokens", ["category"], doc_counts=False)
    save("top_terms_by_class", TM.top_n_by(by_class, ["category"], 10))
    save("cleaning_summary", R.summarize_cleaning(cons, vocab))
    return PR.compare_stages(stacked, vocab)
