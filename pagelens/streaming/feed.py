"""Structured Streaming jobs over the OCR page feed.

The feed is a folder of Parquet files read as a stream with a declared
schema. Every job keeps its progress in a checkpoint folder and writes each
micro-batch to its own ``batch_id=N`` partition with ``overwrite``: when a
batch is replayed after a failure it rewrites the same partition, so a stop
and restart at any point neither loses nor duplicates a delivery.

Repeated deliveries (same ``feed_id``) are dropped however late the repeat comes.
The ids seen are kept for good, in RocksDB on the executors' disks. Only the counts
per scan day forget: their state is bounded by an allowance for late scans.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelens.functions import text as X
from pagelens.operators import feed as FD
from pagelens.operators import models as M
from pagelens.plans.inputs import stored_training_rows
from pagelens.session import disk_backed_state, run_dir
from pagelens.sources.tables import FEED_SCHEMA, as_timestamp, table_path

# Event-time lateness allowance for per-day counts: deliveries are scanned at
# most 20 days before they arrive.
LATENESS = "21 days"


def read_feed_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A feed as a stream of deliveries with the declared schema. ``path`` is one
    Parquet file or a folder of them."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # As a pattern, a path may name a file as well as a folder.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed_stream(spark, table_path(data_dir, "page_feed"))


def unique_deliveries(stream: DataFrame) -> DataFrame:
    """Each feed_id once; copies of a delivery hold the same values."""
    return stream.dropDuplicates(["feed_id"])


def _run(stream_df: DataFrame, checkpoint: str, sink, output_mode: str = "append") -> None:
    with disk_backed_state(stream_df.sparkSession):
        query = (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
            .foreachBatch(sink)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _batch_path(base: str, batch_id: int) -> str:
    return os.path.join(base, f"batch_id={batch_id}")


# ---------------------------------------------------------------------------
# Clean feed
# ---------------------------------------------------------------------------

CLEAN_COLUMNS = ["feed_id", "page_id", "op", "category", "extracted_at", "received_at", "body_basic", "body_full"]


def clean_feed(spark: SparkSession, stream: DataFrame, out_dir: str) -> DataFrame:
    """Validate deliveries, clean valid bodies at both levels and append them
    to ``<out>/clean``; invalid deliveries go to ``<out>/quarantine``.

    Returns the clean table as written.
    """
    tagged = FD.tag_deliveries(unique_deliveries(stream))
    staged = X.with_stages(tagged, "body", "body_basic", "body_full")
    is_delete = F.col("op") == "delete"
    staged = staged.withColumns(
        {
            "body_basic": F.when(is_delete, None).otherwise(F.col("body_basic")),
            "body_full": F.when(is_delete, None).otherwise(F.col("body_full")),
            "extracted_at": as_timestamp("extracted_at"),
            "received_at": as_timestamp("received_at"),
        }
    )
    clean_path, bad_path = os.path.join(out_dir, "clean"), os.path.join(out_dir, "quarantine")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS).write.mode("overwrite").parquet(
                _batch_path(clean_path, batch_id)
            )
            batch.where(F.col("reason").isNotNull()).select("feed_id", "page_id", "op", "reason").write.mode(
                "overwrite"
            ).parquet(_batch_path(bad_path, batch_id))
        finally:
            batch.unpersist()

    # The cleaned columns are computed once per row before the sink splits
    # them; body is dropped before the sink to keep batches small.
    _run(staged.drop("body", "batch_no"), os.path.join(out_dir, "checkpoint"), sink)
    return spark.read.parquet(clean_path).select(*CLEAN_COLUMNS)


def stream_clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page feed cleaned as a stream; one row per valid delivery."""
    return clean_feed(spark, _feed(spark, data_dir), run_dir(spark, "stream_clean_feed"))


# ---------------------------------------------------------------------------
# Page state
# ---------------------------------------------------------------------------


def page_state(spark: SparkSession, stream: DataFrame, out_dir: str) -> DataFrame:
    """Latest valid delivery per page, kept as streaming aggregation state.

    Each micro-batch emits the pages it changed (update mode); the current
    state of a page is its row from the latest batch.
    """
    valid = FD.tag_deliveries(unique_deliveries(stream)).where(F.col("reason").isNull())
    state = valid.groupBy("page_id").agg(
        F.max(F.struct("received_at", "feed_id", "op", "body", "category")).alias("d"),
        F.count("*").cast("bigint").alias("n_deliveries"),
    )
    updates = os.path.join(out_dir, "updates")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(updates, batch_id))

    _run(state, os.path.join(out_dir, "checkpoint"), sink, "update")
    rows = spark.read.parquet(updates)
    latest = rows.groupBy("page_id").agg(F.max_by(F.struct("d", "n_deliveries"), F.col("batch_id")).alias("s"))
    return latest.select(
        "page_id",
        F.col("s.d.op").alias("op"),
        F.col("s.d.body").alias("body"),
        F.col("s.d.category").alias("category"),
        as_timestamp("s.d.received_at").alias("received_at"),
        F.col("s.d.feed_id").alias("feed_id"),
        F.col("s.n_deliveries").alias("n_deliveries"),
    )


def stream_page_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest delivered state of every page in the feed."""
    return page_state(spark, _feed(spark, data_dir), run_dir(spark, "stream_page_state"))


# ---------------------------------------------------------------------------
# Per-day class counts
# ---------------------------------------------------------------------------


def class_counts(spark: SparkSession, stream: DataFrame, out_dir: str) -> DataFrame:
    """Valid upserts per scan day and category, with a 21-day lateness
    allowance on the scan time.

    Windows are emitted once final (append mode) into ``<out>/final``. When
    the input is exhausted, windows still inside the allowance are read from
    the aggregation state and reported with the final ones.
    """
    rows = (
        FD.tag_deliveries(stream)
        .where(F.col("reason").isNull() & (F.col("op") == "upsert") & F.col("extracted_at").isNotNull())
        .withColumn("scanned_at", as_timestamp("extracted_at"))
        .withWatermark("scanned_at", LATENESS)
        .dropDuplicatesWithinWatermark(["feed_id"])
    )
    counts = rows.groupBy(F.window("scanned_at", "1 day").alias("w"), "category").agg(
        F.count("*").cast("bigint").alias("n_deliveries")
    )
    final = os.path.join(out_dir, "final")
    checkpoint = os.path.join(out_dir, "checkpoint")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(final, batch_id))

    _run(counts, checkpoint, sink, "append")
    emitted = spark.read.schema(
        "w struct<start:timestamp,end:timestamp>, category bigint, n_deliveries bigint, batch_id int"
    ).parquet(final).drop("batch_id")
    return emitted.unionByName(open_windows(spark, checkpoint)).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "category", "n_deliveries"
    )


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Windows still held in the aggregation state of a stopped query."""
    operators = spark.read.format("state-metadata").load(checkpoint)
    saved = operators.where(F.col("operatorName") == "stateStoreSave").select("operatorId").first()
    if saved is None:
        raise ValueError(f"no aggregation state under {checkpoint}")
    state = spark.read.format("statestore").option("operatorId", saved.operatorId).load(checkpoint)
    window = next(f for f in state.schema["key"].dataType.names if f != "category")
    return state.select(
        F.col(f"key.`{window}`").alias("w"),
        F.col("key.category").alias("category"),
        F.col("value.count").cast("bigint").alias("n_deliveries"),
    )


def stream_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving labelled pages per scan day and category."""
    return class_counts(spark, _feed(spark, data_dir), run_dir(spark, "stream_class_counts"))


# ---------------------------------------------------------------------------
# Running term counts
# ---------------------------------------------------------------------------


def term_counts(spark: SparkSession, stream: DataFrame, out_dir: str) -> DataFrame:
    """Running (category, term) counts of fully cleaned text of valid upserts
    with a category. Each micro-batch adds its own counts under its batch id;
    the running totals are the sum over batches."""
    from pagelens.operators.terms import term_counts as count_terms

    valid = (
        FD.tag_deliveries(unique_deliveries(stream))
        .where(F.col("reason").isNull() & (F.col("op") == "upsert") & F.col("category").isNotNull())
        .select("feed_id", "category", "body")
    )
    increments = os.path.join(out_dir, "increments")

    def sink(batch: DataFrame, batch_id: int) -> None:
        cleaned = X.with_full_clean(batch, "body", "full")
        tokens = cleaned.select("category", X.whitespace_tokens("full").alias("tokens"))
        count_terms(tokens, "tokens", ["category"]).write.mode("overwrite").parquet(_batch_path(increments, batch_id))

    _run(valid, os.path.join(out_dir, "checkpoint"), sink)
    parts = spark.read.schema("category bigint, term string, freq bigint, n_docs bigint, batch_id int").parquet(increments)
    return parts.groupBy("category", "term").agg(
        F.sum("freq").cast("bigint").alias("freq"), F.sum("n_docs").cast("bigint").alias("n_deliveries")
    )


def stream_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running cleaned-term counts per category over the feed."""
    return term_counts(spark, _feed(spark, data_dir), run_dir(spark, "stream_term_counts"))


# ---------------------------------------------------------------------------
# Classification on arrival
# ---------------------------------------------------------------------------


def classify_feed(spark: SparkSession, stream: DataFrame, model: str, out_dir: str) -> DataFrame:
    """Predict the type of every valid upsert without a category.

    ``model`` is the folder of a fitted classifier, so a restart goes on with the same
    one. Each micro-batch writes its predictions under ``<out>/predictions``. Returns
    all of them: feed_id, page_id, received_at, category and its probability.
    """
    fitted = PipelineModel.load(model)
    rows = (
        FD.tag_deliveries(unique_deliveries(stream))
        .where(F.col("reason").isNull() & (F.col("op") == "upsert") & F.col("category").isNull())
        .select("feed_id", "page_id", as_timestamp("received_at").alias("received_at"), "body")
    )
    predictions = os.path.join(out_dir, "predictions")

    def sink(batch: DataFrame, batch_id: int) -> None:
        scored = M.predict(fitted, X.with_full_clean(batch, "body", "body_full"))
        chance = F.get(vector_to_array("probability"), F.col("predicted").cast("int"))
        scored.select(
            "feed_id", "page_id", "received_at", F.col("predicted").alias("category"), chance.alias("probability")
        ).write.mode("overwrite").parquet(_batch_path(predictions, batch_id))

    _run(rows, os.path.join(out_dir, "checkpoint"), sink)
    schema = "feed_id bigint, page_id bigint, received_at timestamp, category bigint, probability double, batch_id int"
    return spark.read.schema(schema).parquet(predictions).drop("batch_id")


def stream_classify_feed(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Page types of the unlabelled deliveries, by a classifier fitted on the corpus."""
    out = run_dir(spark, "stream_classify_feed")
    model = os.path.join(out, "model")
    M.fit(stored_training_rows(spark, data_dir, "stream_classify_feed"), "logreg", seed).write().save(model)
    return classify_feed(spark, _feed(spark, data_dir), model, out)
