"""Token counts with a cache: a text is encoded once per tokenizer version."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CACHE = "content binary, tokens bigint, tokenizer string"


def tokenizer_version(path: str) -> str:
    """Digest of the tokenizer file: another version never shares counts."""
    with open(path, "rb") as f:
        return hashlib.file_digest(f, "sha256").hexdigest()


def _encoded(missing: DataFrame, path: str) -> DataFrame:
    """(content, tokens) of (content, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        for batch in batches:
            counts: list[int] = []
            for at in range(0, len(batch), 64):
                counts += map(len, model.encode(batch["text"].slice(at, 64).to_pylist(), num_threads=1))
            yield pa.RecordBatch.from_arrays([batch["content"], pa.array(counts, pa.int64())], ["content", "tokens"])

    return missing.mapInArrow(run, "content binary, tokens bigint")


def count_tokens(docs: DataFrame, path: str, cache: str) -> DataFrame:
    """The number of tokens of every text, from a cache of counts by digest.

    ``path`` is a SentencePiece model and ``cache`` a folder in shared storage,
    made at the first use. Texts whose digest has no count for this version of
    the model are encoded, each distinct text once, and their counts appended.
    Equal copies combine before they are shuffled. If a run fails half-way, the
    next one encodes what is still missing.

    Returns for every row: doc_id, n_bytes and n_tokens. Null counts as empty,
    and both are 0. Repeated rows and rows without a doc_id get results too.
    """
    spark, version = docs.sparkSession, tokenizer_version(path)
    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("content", F.unhex(F.sha2("text", 256)))

    def known() -> DataFrame:
        counts = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version)
        return counts.groupBy("content").agg(F.first("tokens").alias("n_tokens"))

    spark.createDataFrame([], CACHE).write.mode("append").partitionBy("tokenizer").parquet(cache)
    missing = texts.groupBy("content").agg(F.first("text").alias("text")).join(known(), "content", "left_anti")
    _encoded(missing, path).withColumn("tokenizer", F.lit(version)).write.mode("append").partitionBy("tokenizer").parquet(cache)
    sizes = texts.select("doc_id", "content", F.octet_length("text").cast("bigint").alias("n_bytes"))
    return sizes.join(known(), "content").select("doc_id", "n_bytes", "n_tokens")
