"""Profiling reports over the page tables, one function per report.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame; nothing is collected except small parameter tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelens.functions import text as X
from pagelens.operators import features as FT
from pagelens.operators import labels as L
from pagelens.operators import profiling as PR
from pagelens.operators.common import round_half_even
from pagelens.operators.extraction import order_gain
from pagelens.plans.inputs import consolidated, valid_pages
from pagelens.session import materialize, run_dir
from pagelens.sources import tables as S


def _splits(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "train": S.read_table(spark, data_dir, "court_pages"),
        "test": S.read_table(spark, data_dir, "unlabelled_pages"),
    }


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, types and non-null counts of both page tables."""
    return PR.table_profile(_splits(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and blank values per column of both page tables."""
    return PR.null_counts(_splits(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies of raw text, and of whole rows, per table."""
    return PR.duplicate_count(_splits(spark, data_dir))


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw category code, before any filtering."""
    return L.label_counts(S.read_table(spark, data_dir, "court_pages"))


def filter_valid_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages whose category is declared (the unknown class -1 included)."""
    return valid_pages(spark, data_dir).select("page_id", "category", "body")


def drop_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages without the unknown class -1 and without a null category."""
    return L.drop_unlabelled(S.labelled_pages(spark, data_dir)).select("page_id", "category", "body")


def attach_label_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with its class name, 'Classe <n>' for undeclared codes."""
    pages = S.labelled_pages(spark, data_dir).select("page_id", "category")
    return L.attach_label_names(pages, S.label_domain(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of valid pages per declared class, in declared order."""
    return L.class_distribution(valid_pages(spark, data_dir), S.label_domain(spark, data_dir))


def class_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest and smallest class and their ratio."""
    return L.class_imbalance(class_distribution(spark, data_dir))


def length_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters, words and sentence marks of each raw page."""
    pages = S.labelled_pages(spark, data_dir)
    return FT.with_length_metrics(pages).select("page_id", *FT.LENGTH_COLUMNS)


def noise_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of special characters, digits and capitals of each raw page."""
    pages = S.labelled_pages(spark, data_dir)
    return FT.with_noise_metrics(pages).select("page_id", *FT.NOISE_COLUMNS)


def uppercase_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-capital words and all words of each raw page."""
    pages = S.labelled_pages(spark, data_dir)
    return FT.with_uppercase_words(pages).select("page_id", "upper_words", "words")


def profiled_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pages with class name, length and noise measures of the raw body."""
    pages = valid_pages(spark, data_dir)
    domain = S.label_domain(spark, data_dir)
    named = pages.join(domain.select("category", F.col("name").alias("category_name")), "category", "left")
    return FT.with_profile_features(named).select(
        "page_id", "category", "category_name", *FT.LENGTH_COLUMNS, *FT.NOISE_COLUMNS
    )


def describe_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of raw characters, words and sentence marks."""
    feats = FT.with_length_metrics(valid_pages(spark, data_dir))
    long = PR.to_long(feats, [], FT.LENGTH_COLUMNS)
    return PR.describe(long, ["metric"], digits=1)


def _by_class_means(spark, data_dir, columns: dict[str, str], digits: int, features) -> DataFrame:
    feats = features(valid_pages(spark, data_dir))
    means = PR.grouped_means(feats, "category", columns, digits)
    return L.complete_domain(means, S.label_domain(spark, data_dir)).select("category", "name", *columns)


def length_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean raw length per declared class (1 dp)."""
    cols = {"mean_chars": "num_chars", "mean_words": "num_words", "mean_sentences": "num_sentences"}
    return _by_class_means(spark, data_dir, cols, 1, FT.with_length_metrics)


def noise_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean page noise ratios per declared class (4 dp)."""
    cols = {"mean_special": "special_ratio", "mean_digits": "digit_ratio", "mean_upper": "upper_ratio"}
    return _by_class_means(spark, data_dir, cols, 4, FT.with_noise_metrics)


BOX_METRICS = ("num_words", "special_ratio", "digit_ratio", "upper_ratio")


def _class_metric_long(spark, data_dir) -> DataFrame:
    feats = FT.with_profile_features(valid_pages(spark, data_dir))
    return PR.to_long(feats, ["category"], BOX_METRICS)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics per class for word count and noise ratios."""
    return PR.box_stats(_class_metric_long(spark, data_dir), ["category", "metric"])


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 (rank error 0.1%) with exact n, min, max."""
    return PR.approx_quantiles(_class_metric_long(spark, data_dir), ["category", "metric"], [0.5, 0.9, 0.99], 1000)


def length_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """50-bin histogram of raw word counts, with mean and median."""
    feats = FT.with_length_metrics(valid_pages(spark, data_dir))
    long = PR.to_long(feats, [], ["num_words"])
    return PR.histogram(long, [], bins)


def _stacked(spark, data_dir) -> DataFrame:
    cons = consolidated(spark, data_dir)
    return PR.stack_stages(cons, ["body", "body_basica", "body_completa"])


def token_histogram_by_stage(spark: SparkSession, data_dir: str, bins: int = 40) -> DataFrame:
    """Per stage, token counts clipped at the floor of their 99th percentile,
    in 40 bins, with unclipped mean and median."""
    counts = PR.stage_token_counts(_stacked(spark, data_dir))
    long = counts.select("stage", "position", F.col("n_tokens").cast("double").alias("value"))
    hist = PR.histogram(long, ["stage", "position"], bins, clip_quantile=0.99)
    return hist.orderBy("position", "bin").drop("position")


def vocabulary_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct whitespace tokens and all tokens per cleaning stage."""
    vocab = PR.stage_vocabulary(_stacked(spark, data_dir).where(F.col("text").isNotNull()))
    return vocab.select("stage", F.col("position").cast("int"), "vocabulary", "total_tokens").orderBy("position")


def approx_vocabulary_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tokens (HyperLogLog++, 1% s.d.) per stage."""
    vocab = PR.approx_stage_vocabulary(_stacked(spark, data_dir).where(F.col("text").isNotNull()))
    return vocab.select(
        "stage", F.col("position").cast("int"), "vocabulary_estimate", "total_tokens"
    ).orderBy("position")


def compare_cleaning_stages_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and vocabulary per stage, with reductions against raw."""
    return PR.compare_stages(_stacked(spark, data_dir))


def token_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean tokens before and after each cleaning level, per split."""
    train = valid_pages(spark, data_dir).select("page_id", "body").withColumn("split", F.lit("train"))
    test = S.unlabelled_pages(spark, data_dir).select("page_id", "body").withColumn("split", F.lit("test"))
    both = X.with_stages(train.unionByName(test), "body", "basica", "completa")
    return PR.token_reduction(both, "body", {"basica": "basica", "completa": "completa"}, ["split"])


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages processed and, per cleaning level, token reduction and vocabulary."""
    return summarize_cleaning(materialize(consolidated(spark, data_dir), f"{run_dir(spark, 'cleaning_summary')}/stages"))


def summarize_cleaning(cons: DataFrame, vocab: DataFrame | None = None) -> DataFrame:
    """The cleaning summary of a table with raw, basic and full text side by side.

    ``vocab`` is the written vocabulary of the three, in this order, where there is one.
    """
    red = PR.token_reduction(cons, "body", {"basica": "body_basica", "completa": "body_completa"})
    if vocab is None:
        stacked = PR.stack_stages(cons, ["body", "body_basica", "body_completa"]).where(F.col("text").isNotNull())
        vocab = materialize(PR.stage_vocabulary(stacked), f"{run_dir(cons.sparkSession, 'cleaning_summary')}/vocabulary")
    before = vocab.where("position = 0").select("vocabulary").scalar()
    level = F.when(F.col("position") == 1, "basica").otherwise("completa")
    levels = vocab.where("position > 0").select(level.alias("level"), "vocabulary")
    return red.join(levels, "level", "left").select(
        "level",
        "n_pages",
        "mean_before",
        "mean_after",
        "reduction_pct",
        F.coalesce("vocabulary", F.lit(0)).cast("bigint").alias("vocabulary"),
        F.coalesce(before, F.lit(0)).cast("bigint").alias("vocabulary_before"),
    )


def truncation_coverage(spark: SparkSession, data_dir: str, budget: int = 512) -> DataFrame:
    """Per class: basic-cleaned token count quantiles and pages over budget."""
    pages = X.with_basic_clean(valid_pages(spark, data_dir), "body", "basic")
    counts = pages.select("category", F.coalesce(X.count_tokens("basic"), F.lit(0)).alias("n"))
    counts = materialize(counts, f"{run_dir(spark, 'truncation')}/counts")
    return PR.quantile_coverage(counts, ["category"], "n", budget)


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: split sizes, declared classes, vocabulary, word statistics and
    the largest and smallest classes with their shares."""
    measured = FT.with_profiling_words(FT.with_length_metrics(valid_pages(spark, data_dir)))
    measured = measured.select("page_id", "category", "num_words", F.array_distinct("tokens").alias("terms"))
    valid = materialize(measured, f"{run_dir(spark, 'corpus_summary')}/pages")
    test = S.unlabelled_pages(spark, data_dir)
    domain = S.label_domain(spark, data_dir)
    dist = L.class_distribution(valid, domain)
    imb = L.class_imbalance(dist)
    lengths = valid.select(F.col("num_words").cast("double").alias("value"))
    median = PR.exact_quantiles(PR.value_counts(lengths, []), [], {"median": 0.5})
    words = lengths.agg(F.avg("value").alias("mean"), median.select("median").scalar().alias("median"))
    pct = dist.select("name", "pct")
    largest = imb.select("largest_name")
    smallest = imb.select("smallest_name")
    cols = {
        "n_train": valid.select(F.count("*")).scalar().cast("bigint"),
        "n_test": test.select(F.count("*")).scalar().cast("bigint"),
        "n_classes": domain.select(F.count("*")).scalar().cast("int"),
        "vocabulary": valid.select(F.explode("terms").alias("term")).distinct().select(F.count("*")).scalar().cast("bigint"),
        "mean_words": round_half_even(words.select("mean").scalar(), 1),
        "median_words": round_half_even(words.select("median").scalar(), 1),
        "largest_name": largest.scalar(),
        "largest_pct": pct.join(largest, pct["name"] == largest["largest_name"]).select("pct").scalar(),
        "smallest_name": smallest.scalar(),
        "smallest_pct": pct.join(smallest, pct["name"] == smallest["smallest_name"]).select("pct").scalar(),
    }
    return spark.range(1).select(*[c.alias(n) for n, c in cols.items()])


def class_examples(spark: SparkSession, data_dir: str, n_chars: int = 400) -> DataFrame:
    """Opening characters of the lowest-id page of each non-empty class."""
    pages = valid_pages(spark, data_dir)
    first = pages.groupBy("category").agg(
        F.min_by(F.struct("page_id", F.substring("body", 1, n_chars).alias("head")), F.col("page_id")).alias("f")
    )
    domain = S.label_domain(spark, data_dir)
    named = first.join(domain.select("category", "name", "position"), "category")
    return named.select(
        "category", "name", F.col("f.page_id").alias("page_id"), X.strip_ws("f.head").alias("excerpt"), "position"
    ).orderBy("position").drop("position")


def cleaning_preview(spark: SparkSession, data_dir: str, n_chars: int = 280) -> DataFrame:
    """Token count and opening characters of one page per class 0-4 at each
    cleaning stage. Pages are chosen first, so only they are cleaned."""
    pages = L.keep_classes(valid_pages(spark, data_dir))
    first = pages.groupBy("category").agg(F.min_by(F.struct("page_id", "body"), F.col("page_id")).alias("f"))
    chosen = first.select(F.col("f.page_id").alias("page_id"), "category", F.col("f.body").alias("body"))
    staged = X.with_stages(chosen, "body", "basic", "full")
    stacked = PR.stack_stages(staged, ["body", "basic", "full"], keep=("page_id", "category", "body"))
    raw_null = F.col("body").isNull()
    return stacked.select(
        "page_id",
        "category",
        "stage",
        F.when(raw_null, None).otherwise(X.count_tokens("text")).cast("bigint").alias("n_tokens"),
        F.when(raw_null, None).otherwise(F.substring("text", 1, n_chars)).alias("head"),
    )



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what some reports return. Tables are
# views named after the page tables; tests compare the reports with these.
# ---------------------------------------------------------------------------

_WS = r"\t-\r\x{1c}-\x{1f}\x{85}\p{Z}"

LABEL_COUNTS_SQL = """
SELECT category, count(*) AS n_rows FROM court_pages
WHERE category IS NOT NULL GROUP BY category ORDER BY category
"""

VALID_PAGES_SQL = """
SELECT DISTINCT page_id, category, body FROM court_pages
WHERE category IN (SELECT category FROM page_categories)
"""

DROP_UNLABELLED_SQL = """
SELECT DISTINCT page_id, category, body FROM court_pages
WHERE category IS NOT NULL AND category <> -1
"""

LABEL_NAMES_SQL = """
SELECT p.page_id, p.category,
       coalesce(c.name, 'Classe ' || p.category::VARCHAR) AS category_name,
       coalesce(c.plain_name, 'Classe ' || p.category::VARCHAR) AS plain_name
FROM (SELECT DISTINCT page_id, category FROM court_pages) p
LEFT JOIN page_categories c USING (category)
"""

CLASS_DISTRIBUTION_SQL = """
WITH v AS (SELECT DISTINCT page_id, category FROM court_pages
           WHERE category IN (SELECT category FROM page_categories)),
     n AS (SELECT category, count(*) AS n_pages FROM v GROUP BY category)
SELECT c.category, c.name, c.position, n.n_pages,
       round_even(100.0 * n.n_pages / (SELECT count(*) FROM v), 2) AS pct
FROM page_categories c LEFT JOIN n USING (category) ORDER BY c.position
"""

CLASS_IMBALANCE_SQL = """
WITH v AS (SELECT DISTINCT page_id, category FROM court_pages
           WHERE category IN (SELECT category FROM page_categories)),
     n AS (SELECT c.name, c.position, count(*) AS n_pages FROM v JOIN page_categories c USING (category)
           GROUP BY c.name, c.position)
SELECT (SELECT coalesce(sum(n_pages), 0) FROM n)::BIGINT AS total,
       (SELECT name FROM n ORDER BY n_pages DESC, position LIMIT 1) AS largest_name,
       (SELECT n_pages FROM n ORDER BY n_pages DESC, position LIMIT 1) AS largest_count,
       (SELECT name FROM n ORDER BY n_pages, position LIMIT 1) AS smallest_name,
       (SELECT n_pages FROM n ORDER BY n_pages, position LIMIT 1) AS smallest_count,
       round_even((SELECT max(n_pages) FROM n) / (SELECT min(n_pages) FROM n), 2) AS ratio
"""

DUPLICATE_COUNT_SQL = """
SELECT 'train' AS split, count(*) AS n_rows, count(DISTINCT body) + max(CASE WHEN body IS NULL THEN 1 ELSE 0 END) AS n_distinct,
       count(*) - count(DISTINCT body) - max(CASE WHEN body IS NULL THEN 1 ELSE 0 END) AS n_duplicates,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT page_id, body, category FROM court_pages)) AS n_repeated_rows
FROM court_pages
UNION ALL
SELECT 'test', count(*), count(DISTINCT body) + max(CASE WHEN body IS NULL THEN 1 ELSE 0 END),
       count(*) - count(DISTINCT body) - max(CASE WHEN body IS NULL THEN 1 ELSE 0 END),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT page_id, body FROM unlabelled_pages))
FROM unlabelled_pages
"""

NULL_COUNTS_SQL = f"""
SELECT 'train' AS split, 'page_id' AS column_name, count(*) FILTER (WHERE page_id IS NULL) AS n_null, 0 AS n_blank FROM court_pages
UNION ALL SELECT 'train', 'body', count(*) FILTER (WHERE body IS NULL),
       count(*) FILTER (WHERE regexp_full_match(body, '[{_WS}]*')) FROM court_pages
UNION ALL SELECT 'train', 'category', count(*) FILTER (WHERE category IS NULL), 0 FROM court_pages
UNION ALL SELECT 'test', 'page_id', count(*) FILTER (WHERE page_id IS NULL), 0 FROM unlabelled_pages
UNION ALL SELECT 'test', 'body', count(*) FILTER (WHERE body IS NULL),
       count(*) FILTER (WHERE regexp_full_match(body, '[{_WS}]*')) FROM unlabelled_pages
"""

LENGTH_METRICS_SQL = f"""
SELECT DISTINCT page_id, length(body)::BIGINT AS num_chars,
       len(regexp_extract_all(body, '[^{_WS}]+'))::BIGINT AS num_words,
       len(regexp_extract_all(body, '[.!?]+'))::BIGINT AS num_sentences
FROM court_pages
"""

NOISE_METRICS_SQL = f"""
SELECT DISTINCT page_id,
  CASE WHEN coalesce(length(body), 0) = 0 THEN 0.0 ELSE
    len(regexp_extract_all(body, '[^\\p{{L}}\\p{{N}}_{_WS}.,;:!?()''"°%/-]')) / length(body) END AS special_ratio,
  CASE WHEN coalesce(length(body), 0) = 0 THEN 0.0 ELSE
    len(regexp_extract_all(body, '\\p{{Nd}}')) / length(body) END AS digit_ratio,
  CASE WHEN coalesce(length(body), 0) = 0 THEN 0.0 ELSE
    len(regexp_extract_all(body, '[A-ZÁÉÍÓÚÂÊÎÔÛÃÕÀÈÌÒÙÇ]')) / length(body) END AS upper_ratio
FROM court_pages
"""

LENGTH_BY_CLASS_SQL = f"""
WITH v AS (SELECT DISTINCT page_id, category, body FROM court_pages
           WHERE category IN (SELECT category FROM page_categories)),
     m AS (SELECT category, avg(length(body)) AS c, avg(len(regexp_extract_all(body, '[^{_WS}]+'))) AS w,
                  avg(len(regexp_extract_all(body, '[.!?]+'))) AS s FROM v GROUP BY category)
SELECT k.category, k.name, round_even(m.c, 1) AS mean_chars, round_even(m.w, 1) AS mean_words,
       round_even(m.s, 1) AS mean_sentences
FROM page_categories k LEFT JOIN m USING (category) ORDER BY k.position
"""

DESCRIBE_LENGTHS_SQL = f"""
WITH v AS (SELECT DISTINCT page_id, body FROM court_pages
           WHERE category IN (SELECT category FROM page_categories)),
     l AS (SELECT 'num_chars' AS metric, length(body)::DOUBLE AS x FROM v
           UNION ALL SELECT 'num_words', len(regexp_extract_all(body, '[^{_WS}]+'))::DOUBLE FROM v
           UNION ALL SELECT 'num_sentences', len(regexp_extract_all(body, '[.!?]+'))::DOUBLE FROM v)
SELECT metric, count(x) AS n, round_even(avg(x), 1) AS mean, round_even(stddev_samp(x), 1) AS std,
       round_even(min(x), 1) AS min, round_even(quantile_cont(x, 0.25), 1) AS p25,
       round_even(quantile_cont(x, 0.5), 1) AS median, round_even(quantile_cont(x, 0.75), 1) AS p75,
       round_even(max(x), 1) AS max
FROM l WHERE x IS NOT NULL GROUP BY metric
"""

LENGTH_HISTOGRAM_SQL = f"""
WITH v AS (SELECT DISTINCT page_id, body FROM court_pages
           WHERE category IN (SELECT category FROM page_categories)),
     x AS (SELECT len(regexp_extract_all(body, '[^{_WS}]+'))::DOUBLE AS x FROM v WHERE body IS NOT NULL),
     s AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
                  CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi,
                  avg(x) AS mean, quantile_cont(x, 0.5) AS median FROM x),
     b AS (SELECT least(floor((x - lo) / ((hi - lo) / 50)), 49)::INT AS bin, count(*) AS n FROM x, s GROUP BY 1)
SELECT g.bin::INT AS bin, lo + g.bin * (hi - lo) / 50 AS lower, lo + (g.bin + 1) * (hi - lo) / 50 AS upper,
       coalesce(b.n, 0) AS n_pages, mean, median
FROM s, range(50) g(bin) LEFT JOIN b ON b.bin = g.bin
"""

UPPERCASE_WORDS_SQL = """
SELECT DISTINCT page_id,
  len(list_filter(regexp_extract_all(body, '\\p{L}+'), lambda w: regexp_full_match(w, '\\p{Lu}{2,}')))::BIGINT AS upper_words,
  len(regexp_extract_all(body, '\\p{L}+'))::BIGINT AS words
FROM court_pages
"""


def failed_extractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages without text, or with letters in an order that makes no words."""
    pages = X.with_basic_clean(S.labelled_pages(spark, data_dir), "body", "text").select("page_id", "text")
    gain = F.col("order_gain")
    return order_gain(pages, "text").select("page_id", "order_gain", (gain.isNull() | (gain <= 0)).alias("failed"))
