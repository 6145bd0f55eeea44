"""Cleaning jobs, one function per step or level, over whole page tables.

Step jobs on unlabelled pages apply one rule to the raw body; level jobs on
labelled pages run the whole chain. All are narrow projections after the
exact-repeat dedupe, so they scale with the number of tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelens.functions import patterns as P
from pagelens.functions import text as X
from pagelens.functions.stopwords import NEGATION_WORDS, cleaning_stopwords
from pagelens.operators import features as FT
from pagelens.operators.common import fence
from pagelens.plans.inputs import consolidated
from pagelens.sources import tables as S


def _labelled(spark, data_dir) -> DataFrame:
    return S.labelled_pages(spark, data_dir).select("page_id", "body")


def _unlabelled(spark, data_dir) -> DataFrame:
    return S.unlabelled_pages(spark, data_dir).select("page_id", "body")


def unwrap_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled bodies without the pseudo-JSON wrapper and doubled quotes."""
    return X.with_unwrapped(_labelled(spark, data_dir), "body", "text").select("page_id", "text")


def repair_mojibake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled bodies with UTF-8-read-as-Latin-1 undone where it is whole."""
    pages = _labelled(spark, data_dir).withColumn("text", X.repaired("body"))
    changed = F.coalesce(F.col("text") != F.col("body"), F.lit(False))
    return pages.select("page_id", "text", changed.alias("changed"))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled bodies in NFC and lower case."""
    return _unlabelled(spark, data_dir).select("page_id", F.lower(X.nfc("body")).alias("text"))


def strip_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled bodies with web addresses replaced by one space."""
    return _unlabelled(spark, data_dir).select("page_id", X.remove_urls("body").alias("text"))


def strip_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled bodies with e-mail addresses replaced by one space."""
    body = F.col("body")
    text = F.when(body.contains("@"), X.remove_emails(body)).otherwise(body)
    return _unlabelled(spark, data_dir).select("page_id", text.alias("text"))


def strip_folio_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled bodies with folio and page references replaced by one space."""
    return _unlabelled(spark, data_dir).select("page_id", X.remove_folio_refs("body").alias("text"))


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlabelled bodies with white-space runs collapsed and ends trimmed."""
    return _unlabelled(spark, data_dir).select("page_id", X.collapse_ws("body").alias("text"))


def clean_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The basic cleaning level of every labelled page."""
    return X.with_basic_clean(_labelled(spark, data_dir), "body", "text").select("page_id", "text")


def strip_ocr_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic-cleaned labelled text with characters outside the kept alphabet blanked."""
    basic = X.with_basic_clean(_labelled(spark, data_dir), "body", "basic")
    return basic.select("page_id", X.blank_ocr_noise("basic").alias("text"))


def filter_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of the noise-stripped text without all-digit or 1-character ones."""
    basic = X.with_basic_clean(_labelled(spark, data_dir), "body", "basic")
    return basic.select("page_id", X.kept_tokens("basic").alias("tokens"))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filtered tokens without Portuguese and court stopwords."""
    basic = X.with_basic_clean(_labelled(spark, data_dir), "body", "basic")
    return basic.select("page_id", X.full_tokens("basic").alias("tokens"))


def clean_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full cleaning level of every labelled page."""
    return X.with_full_clean(_labelled(spark, data_dir), "body", "text").select("page_id", "text")


def remove_stopwords_keep_negation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full cleaning that spares negation words from stopword removal."""
    words = [w for w in cleaning_stopwords() if w not in NEGATION_WORDS]
    return X.with_full_clean(_labelled(spark, data_dir), "body", "text", stopwords=words).select("page_id", "text")


def consolidate_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, basic and fully cleaned text of each valid page side by side."""
    return consolidated(spark, data_dir)


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiling word tokens of each raw labelled page."""
    return FT.with_profiling_words(_labelled(spark, data_dir)).select("page_id", "tokens")


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace tokens of each unlabelled page's basic-cleaned text, with positions."""
    basic = X.with_basic_clean(_unlabelled(spark, data_dir), "body", "basic")
    tokens = basic.select("page_id", X.whitespace_tokens("basic").alias("tokens"))
    out = FT.explode_tokens(tokens, "tokens", "token", position="position")
    return out.select("page_id", F.col("position").cast("int"), "token")


def truncate_head_tail(spark: SparkSession, data_dir: str, head: int = 128, tail: int = 384) -> DataFrame:
    """Basic-cleaned text cut to its first ``head`` and last ``tail`` tokens."""
    basic = X.with_basic_clean(_labelled(spark, data_dir), "body", "basic")
    return FT.with_head_tail(basic, "basic", head, tail).select("page_id", "n_tokens", "truncated", "text")


def strip_boilerplate(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Unwrapped text without repeated header/stamp lines, case numbers and dates."""
    from pagelens.operators.boilerplate import strip_boilerplate as strip

    pages = X.with_unwrapped(_labelled(spark, data_dir), "body", "text")
    return strip(pages, "text", min_share)


def rejoin_wrapped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text without boilerplate whose sentences run on over wrapped lines."""
    pages = fence(strip_boilerplate(spark, data_dir).select("page_id", X.repaired("text").alias("text")))
    return pages.select(
        "page_id", X.rejoin_lines("text").alias("text"), F.regexp_count("text", F.lit(P.WRAPPED)).cast("int").alias("joined_breaks")
    )
