"""Exact deduplication with streaming state: a digest is remembered for ever."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelens.session import disk_backed_state, materialize, run_dir

def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def remember(arrivals: DataFrame, folder: str) -> DataFrame:
    """Feed a stream of (doc_id, digest, locator) into keyed state, and return
    what it holds: (digest, keep_id, locator, group_size).

    ``keep_id`` is the largest doc_id with the digest and ``locator`` where
    its text can be read. The state lies in RocksDB on the executors' disks, is
    saved under ``folder`` after every batch and never expires, so a later call
    with the same ``folder`` goes on where this one ended: an arrival is a
    duplicate however old the first copy is. Copies that arrive together are
    counted before the shuffle. A batch that runs again after a failure
    overwrites its own output.
    """
    held = arrivals.groupBy("digest").agg(
        F.max(F.struct("doc_id", "locator")).alias("kept"), F.count("*").alias("group_size")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("digest", "kept.*", "group_size").write.mode("overwrite").parquet(f"{folder}/changes/batch={batch_id}")

    with disk_backed_state(arrivals.sparkSession):
        query = (
            held.writeStream.outputMode("update")
            .option("checkpointLocation", f"{folder}/state")
            .trigger(availableNow=True)
            .foreachBatch(write)
            .start()
        )
        query.awaitTermination()
    schema = "digest binary, doc_id bigint, locator string, group_size bigint, batch int"
    changes = arrivals.sparkSession.read.schema(schema).parquet(f"{folder}/changes")
    last = F.max(F.struct("group_size", F.col("doc_id").alias("keep_id"), "locator")).alias("last")
    return changes.groupBy("digest").agg(last).select("digest", "last.keep_id", "last.locator", "last.group_size")


def deduplicate(
    docs: DataFrame,
    digest: Callable[[Column], Column] = sha256,
    locator: Column | None = None,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Find texts that are equal after lower-casing A-Z.

    Returns for every row of ``docs``: doc_id, digest, keep_id (the largest
    doc_id of the group; that row stays), group_size and kept. Null counts as an
    empty text. Of rows repeated whole each is ``kept``: they are one document.
    A row without a doc_id stays only if its whole group has none.

    A digest alone decides nothing: the full texts of rows that share one are
    compared, and should they differ, those rows are grouped by text instead.
    ``locator`` says where a row's text can be read later: its file, for rows that
    come straight from files, and its doc_id if nothing is given.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "exact_dedup")
    texts = docs.select(F.col("doc_id").cast("bigint"), ascii_lower(F.col("text")).alias("text"))
    texts = texts.withColumn("digest", digest(F.col("text")))
    place = (F.col("doc_id") if locator is None else locator).cast("string").alias("locator")
    arrivals = materialize(texts.select("doc_id", "digest", place), f"{folder}/arrivals")
    reader = spark.readStream.schema(arrivals.schema).option("maxFilesPerTrigger", files_per_batch)
    state = remember(reader.parquet(f"{folder}/arrivals"), folder)
    found = arrivals.select("doc_id", "digest").join(state.drop("locator"), "digest")

    # Equal copies combine before the shuffle, so a hot group costs one text per task.
    compared = texts.groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high"))
    clashes = materialize(compared.where("low != high").select("digest"), f"{folder}/clashes")
    if not clashes.isEmpty():
        clashing = texts.join(clashes, "digest")
        by_text = clashing.groupBy("digest", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        found = found.join(clashes, "digest", "left_anti").unionByName(clashing.join(by_text, ["digest", "text"]).drop("text"))
    return found.select("doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))
