"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept, as a written table, so a failed run
loses one stage at most. Documents may lack a doc_id or share one with others: every
text is judged by itself. Null texts count as empty ones, and empty tables stay empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelens.llm import exact_dedup, packing, quality, queries, repeats, simhash
from pagelens.session import materialize, run_dir


def _row() -> Column:
    """Tells rows apart, since a doc_id may be missing or stand for several texts."""
    return F.xxhash64("doc_id", "text")


def _only(docs: DataFrame, row: Column, kept: DataFrame) -> DataFrame:
    """The documents whose ``row`` is in the one column of ``kept``, with a column ``__row``."""
    return docs.withColumn("__row", row).join(kept.toDF("__row"), "__row", "left_semi")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, each by its own text."""
    figures = [c.cast("double").alias(name) for name, c in quality.statistics(F.col("text")).items()]
    measured = docs.select(F.col("doc_id").cast("bigint"), _row().alias("row"), *figures)
    measured = materialize(measured, f"{run_dir(spark, 'quality')}/statistics")
    labels = queries.table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(measured.drop("row").where(~queries.held_out()).join(labels, "doc_id"))
    return _only(docs, _row(), measured.where(model.score() >= queries.LEAST_QUALITY).select("row")).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents with equal texts, that with the largest doc_id."""
    found = exact_dedup.deduplicate(docs).where("kept")
    digest = exact_dedup.sha256(exact_dedup.ascii_lower(F.col("text")))
    left = _only(docs, F.xxhash64(F.col("doc_id").cast("bigint"), digest), found.select(F.xxhash64("doc_id", "digest")))
    return left.withColumn("__digest", digest).dropDuplicates(["__row", "__digest"]).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    groups = simhash.near_duplicates(docs.select(_row().alias("doc_id"), "text"), words=4, max_bits=4)
    return _only(docs, _row(), groups.where("doc_id = component_id").select("doc_id")).select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that came up before.

    Where a cut falls inside a character, U+FFFD stands for the rest. ``n_chars`` is counted anew.
    Texts that share a doc_id or have none stay whole, because they have no place in the order.
    """
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("own")
    ordered = docs.select("doc_id", "text", own)
    shared = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id", F.lit(True).alias("__shared"))
    if not shared.isEmpty():
        place = F.when(F.col("__shared").isNull(), F.col("doc_id")).alias("doc_id")
        ordered = ordered.join(shared, "doc_id", "left").select(place, "text", "own")
    left = repeats.remove_repeats(ordered, length=100, carry=["own"])
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    new = {"text": F.when(F.col("n_removed") > 0, text).otherwise(F.col("carried.own.text"))}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.char_length(new["text"]).cast("bigint")
    return left.select(*[new.get(c, F.col(f"carried.own.`{c}`")).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packing.pack(docs, queries.tokenizer(queries.PACKED_TOKENS), queries.END_ID)


STAGES = [
    ("quality", drop_low_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The pieces of the training sequences made from ``documents``."""
    docs, folder = queries.table(spark, sf_dir, "documents"), run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{name.replace(' ', '_')}")
    return docs
