"""Comparisons of classifiers, on tables made up for the test."""

import datetime as dt
import time

from pyspark.sql import functions as F

from pagelens.functions import text as X
from pagelens.operators import profiling as PR
from pagelens.plans.pipelines import compare_cleaning_stages


def test_stored_texts_keep_their_meaning(spark):
    """Deriving the full level from stored basic text equals cleaning from scratch."""
    pages = spark.createDataFrame([(1, '{"Não recorreu. fls. 12 do ACÓRDÃO n 5"}'), (2, None)], "page_id bigint, body string")
    staged = X.with_stages(pages, "body", "basic", "full").withColumn("again", X.full_text("basic"))
    assert staged.where(~F.col("full").eqNullSafe(F.col("again"))).isEmpty()


def test_stages_are_compared_with_one_count_of_words(spark, sf001, tmp_path, monkeypatch):
    calls, count = [], PR.stage_vocabulary
    monkeypatch.setattr(PR, "stage_vocabulary", lambda *args: calls.append(1) or count(*args))
    table = {r.stage: r.vocabulary for r in compare_cleaning_stages(spark, sf001, str(tmp_path)).collect()}
    assert len(calls) == 1
    written = {r.stage: r.vocabulary for r in spark.read.parquet(str(tmp_path / "vocabulary")).collect()}
    summary = {r.level: r.vocabulary for r in spark.read.parquet(str(tmp_path / "cleaning_summary")).collect()}
    assert table == written and summary == {"basica": table["Limpeza Basica"], "completa": table["Limpeza Completa"]}


def test_stripping_takes_no_longer_for_wide_gaps(spark):
    gap = " " * 400_000
    start = time.monotonic()
    texts = spark.createDataFrame([(f"\u2003 a{gap}b\x1c\n",)], "text string")
    assert texts.select(X.strip_ws("text")).first()[0] == f"a{gap}b"
    assert time.monotonic() - start < 30
