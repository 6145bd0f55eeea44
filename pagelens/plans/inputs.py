"""The corpus views most jobs start from, each a lazy DataFrame."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelens.functions import text as X
from pagelens.operators import labels as L
from pagelens.operators import models as M
from pagelens.operators.common import fence
from pagelens.operators.duplicates import first_per_text, text_key
from pagelens.session import materialize, run_dir
from pagelens.sources import tables as S


def valid_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled pages (exact repeats once) whose label is declared, -1 kept.

    Rows equal in page_id are copies, so the label filter runs before the
    dedupe: it reaches the Parquet scan as a pushed ``IN`` filter and the
    dedupe shuffles only valid pages.
    """
    raw = S.read_table(spark, data_dir, "court_pages")
    return S.distinct_pages(L.filter_valid_labels(raw, S.label_domain(spark, data_dir)))


def consolidated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw, basic-cleaned and fully cleaned text of every valid labelled page.

    The full level is derived from the basic level in the same pass.
    """
    pages = valid_pages(spark, data_dir)
    staged = X.with_stages(pages, "body", "body_basica", "body_completa")
    return staged.select("page_id", "category", "body", "body_basica", "body_completa")


def training_rows(spark: SparkSession, data_dir: str, min_words: int = 1, text: str = "body_full") -> DataFrame:
    """Model-ready rows: classes 0-4, one page per distinct raw text (lowest
    page_id wins), fully cleaned text with at least ``min_words`` tokens. With
    ``text="basic"`` the rows hold the basic-cleaned text instead."""
    pages = L.keep_classes(S.read_table(spark, data_dir, "court_pages"))
    return prepared_training(S.distinct_pages(pages), min_words, text)


def prepared_training(pages: DataFrame, min_words: int = 1, text: str = "body_full") -> DataFrame:
    """The same for any corpus with one row per page: page_id, body and category."""
    unique = first_per_text(L.keep_classes(pages))
    columns = dict.fromkeys(["page_id", "category", text, "body_full"])
    cleaned = fence(X.with_full_clean(unique, "body", "body_full", basic_out="basic").select(*columns))
    return cleaned.where(F.coalesce(X.count_tokens("body_full"), F.lit(0)) >= min_words).select("page_id", "category", text)


def prepared_pages(pages: DataFrame, text: str = "body", full: str | None = None) -> DataFrame:
    """Pages with the term vector that the baseline classifier reads in place of their text,
    and ``raw``, the key of that text. ``full`` names the fully cleaned text, if there is one."""
    cleaned = pages if full else X.with_full_clean(pages, text, "body_full")
    vectors = M.with_term_vectors(cleaned, full or "body_full", features=[M.FEATURES])
    return vectors.withColumn("raw", text_key(text)).drop(text, full or "body_full", "tokens")


def training_pages(prepared: DataFrame) -> DataFrame:
    """The rows of :func:`prepared_training`, from pages of :func:`prepared_pages`."""
    return first_per_text(L.keep_classes(prepared), "raw").where("n_words > 0")


def stored_training_rows(spark: SparkSession, data_dir: str, job: str,
                         columns: Sequence[str] = ("page_id", "category", "body_full")) -> DataFrame:
    """``columns`` of :func:`training_rows`, written once under the shared folder
    and read back, for jobs that read the training rows several times."""
    rows = training_rows(spark, data_dir).select(*columns)
    return materialize(rows, os.path.join(run_dir(spark, job), "training"))
