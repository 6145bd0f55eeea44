"""Jobs that fit and compare classifiers, and their parts on small made-up rows."""

import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pagelens.operators.common import keep_listed
from pagelens.plans import training


def test_answers_for_every_page_of_the_template(spark, sf001, tmp_path):
    rows = training.classify_unlabelled_pages(spark, sf001, out_dir=str(tmp_path)).collect()
    template = pd.read_parquet(os.path.join(sf001, "submission_sample.parquet"))
    assert sorted(r.page_id for r in rows) == sorted(template.page_id)
    assert {r.category for r in rows} <= set(range(5)) and len({r.category for r in rows}) > 1
    files = [p for p in (tmp_path / "answers").glob("part-*") if p.stat().st_size]
    assert files and all(p.read_text().startswith("page_id,category\n") for p in files)


def test_balancing(spark):
    # Two pages of class 0 and seven of class 1, each with a feature of its own.
    rows = [(i, int(i > 1), SparseVector(20, {i: 1.0, 19: 0.0})) for i in range(9)]
    schema = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("category", T.LongType()), T.StructField("tfidf", VectorUDT())])
    pages = spark.createDataFrame(rows, schema)
    sizes = {"none": {0: 2, 1: 7}, "weights": {0: 2, 1: 7}, "undersample": {0: 2, 1: 6}, "oversample": {0: 7, 1: 7}, "smote": {0: 7, 1: 7}}
    for strategy, expected in sizes.items():
        found = training.balanced(pages, strategy).collect()
        assert Counter(r.category for r in found) == expected
        weights = {r.category: r.weight for r in found}
        assert weights == (pytest.approx({0: 9 / 4, 1: 9 / 14}) if strategy == "weights" else {0: 1.0, 1: 1.0})
        if strategy == "smote":
            mixed = [r.tfidf for r in found if r.category == 0]
            assert all(v.size == 20 and v[0] + v[1] == pytest.approx(1) for v in mixed)
            assert any(0 < v[0] < 1 for v in mixed)


def test_listed_values_filter_alike_at_any_number(spark):
    rows = spark.range(100).select("id", (F.col("id") % 10).alias("category"), F.lit(1).alias("more"))
    listed = spark.createDataFrame([(2,), (3,), (3,), (None,), (77,)], "category long")
    inlined, joined = (keep_listed(rows, "category", listed, n) for n in (10, 2))
    assert inlined.columns == joined.columns == rows.columns
    assert sorted(inlined.collect()) == sorted(joined.collect()) == sorted(r for r in rows.collect() if r.category in (2, 3))
