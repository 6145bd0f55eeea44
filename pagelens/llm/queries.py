"""The jobs of this package over the tables of a data folder.

``documents`` has doc_id and text, ``labels`` doc_id and quality, ``embeddings``
vec_id and embedding, ``benchmark`` item_id and text. Tokenizer files come from the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelens.llm import (
    bpe,
    exact_dedup,
    lexical,
    licenses,
    lines,
    neighbours,
    packing,
    quality,
    repeats,
    sharding,
    simhash,
    token_counts,
)
from pagelens.session import materialize, run_dir

SHARDS = [f"shard-{i:03d}" for i in range(64)]
# The tokenizer of the packed sequences, and the id that ends a document.
PACKED_TOKENS, END_ID = "word_bpe_49k.json", 2
# Documents that score less are rejected.
LEAST_QUALITY = 0.3


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near copies."""
    found = simhash.near_duplicates(table(spark, sf_dir, "documents"), words=4, max_bits=4)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's byte-level BPE tokens and what they decode to, as digests."""
    path = tokenizer("byte_bpe_50k.json")
    decoded = bpe.decode(bpe.encode(table(spark, sf_dir, "documents"), path), path)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's group of equal texts and which of them stays."""
    found = exact_dedup.deduplicate(table(spark, sf_dir, "documents"), locator=F.input_file_name())
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence notices found in documents."""
    return licenses.scan(table(spark, sf_dir, "documents"))


def held_out() -> F.Column:
    """A fifth of the documents, by checksum of the doc_id; never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def scored_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, score): quality by a model that is fitted on the labelled documents."""
    measured = materialize(quality.measured(docs), f"{run_dir(spark, 'quality')}/statistics")
    labels = table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(measured.where(~held_out()).join(labels, "doc_id"))
    return measured.select("doc_id", model.score().alias("score"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's quality score, learned from four fifths of the labels."""
    scored = scored_documents(spark, table(spark, sf_dir, "documents"), sf_dir)
    good = (F.col("score") >= LEAST_QUALITY).cast("int")
    return scored.select("doc_id", held_out().alias("held_out"), "score", good.alias("predicted"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of each document, with its size in bytes."""
    sizes = table(spark, sf_dir, "documents").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"))
    return sharding.place(sizes, SHARDS)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages that came up before."""
    left = repeats.remove_repeats(table(spark, sf_dir, "documents"), length=100)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4,096 tokens."""
    pieces = packing.pack(table(spark, sf_dir, "documents"), tokenizer(PACKED_TOKENS), END_ID)
    length = (F.octet_length("ids") / 4).cast("bigint")
    return pieces.select(
        "doc_id", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_tokens(spark: SparkSession, sf_dir: str, cache: str | None = None) -> DataFrame:
    """Each document's number of tokens, and whether it exceeds 4,096.

    Texts that were counted before are looked up in the folder ``cache`` (default: a new one).
    """
    cache = cache or f"{run_dir(spark, 'token_counts')}/cache"
    counts = token_counts.count_tokens(table(spark, sf_dir, "documents"), tokenizer("piece_bpe_32k.model"), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest others of every embedding whose id is divisible by 50."""
    return neighbours.nearest(table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def documents_for_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return lexical.search(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without lines that other documents hold too."""
    docs = table(spark, sf_dir, "documents")
    left = lines.without_lines(docs, lines.repeated_lines(docs))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
