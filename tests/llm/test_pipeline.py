import os

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from pagelens.llm import queries


def test_stages_hand_documents_on(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = queries.table(spark, folder, "documents")
    left = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        assert 0 < docs.count() <= left
    assert docs.where(F.col("n_chars") != F.char_length("text")).isEmpty()


def test_copies_and_repeats_go(spark):
    long = " ".join(f"word{i}" for i in range(300))
    rows = [(1, long), (2, long.upper()), (3, long.replace("word250 ", "word250, ")), (4, f"intro {long[:200]} end"), (5, "short")]
    docs = spark.createDataFrame([(i, t, "en", len(t)) for i, t in rows], "doc_id bigint, text string, lang string, n_chars bigint")
    docs = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert sorted(r.doc_id for r in docs.collect()) == [2, 3, 4, 5]
    docs = corpus_pipeline.cut_repeats(spark, docs.where("doc_id != 2"), "")
    assert {r.doc_id: r.text for r in docs.collect()}[4] == "intro  end"


def _text(seed, words=200):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghij"), rng.integers(2, 9))) for _ in range(words)) + "."


def _write(spark, folder, rows):
    """Documents and labels made up for the test, with columns that stages use themselves."""
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("n_chars", F.char_length("text").cast("bigint"))
    docs = docs.withColumns({c: F.lit("x") for c in ("row", "own", "digest", "kept", "score")})
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.select("doc_id", F.lit(1).alias("quality")).where("doc_id < 5").distinct().write.parquet(f"{folder}/labels.parquet")


def test_no_document_is_lost_for_its_id(spark, tmp_path):
    """Texts without a doc_id or with a shared one go through all stages, packing included."""
    texts = [_text(i) for i in range(12)]
    ids = [1, 2, 7, 7, 7, None, None, None, 8, 9, 10, 11]
    rows = [*zip(ids, texts), (7, texts[2]), (None, texts[5]), (3, texts[0].upper()), (None, None)]
    _write(spark, str(tmp_path), rows)
    folder, docs = str(tmp_path), queries.table(spark, str(tmp_path), "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, folder).cache()
        assert docs.columns == columns
    left = [(r.doc_id, (r.text or "").lower()) for r in docs.collect()]
    assert sorted(left, key=repr) == sorted([(3 if i == 1 else i, t) for i, t in zip(ids, texts)] + [(None, "")], key=repr)
    pieces = corpus_pipeline.run(spark, folder)
    assert pieces.where("start = 0").count() == 13


def test_no_documents(spark, tmp_path):
    _write(spark, str(tmp_path), [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
