"""Removal of boilerplate lines (headers, stamps) repeated across many pages.

A line is boilerplate when its white-space-normalized form occurs in at least
``min_share`` of all pages. Lines are exploded with their position, counted
per distinct (page, line), and the boilerplate set is joined back; pages are
then reassembled from their kept lines in order. The exploded lines keep the
page partitioning of the input, so reassembly needs no extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelens.functions import text as X
from pagelens.session import materialize, run_dir

# Case numbers (NNNNNNN-NN.NNNN.N.NN.NNNN) and dates (d/m/yyyy).
CASE_NUMBER = r"\p{Nd}{7}-\p{Nd}{2}\.\p{Nd}{4}\.\p{Nd}\.\p{Nd}{2}\.\p{Nd}{4}"
DATE = r"\p{Nd}{1,2}/\p{Nd}{1,2}/\p{Nd}{4}"


def strip_boilerplate(pages: DataFrame, text: str, min_share: float = 0.01) -> DataFrame:
    """``(page_id, text, removed_lines)``: kept lines joined by '\\n'."""
    n_pages = pages.select("page_id").distinct().count()
    lines = pages.select("page_id", F.posexplode(F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)).alias("pos", "line"))
    lines = lines.withColumn("key", X.collapse_ws("line"))
    per_page = lines.where(F.col("key") != "").select("page_id", "key").distinct()
    threshold = min_share * n_pages
    boiler = (
        per_page.groupBy("key").agg(F.count("*").alias("__df"))
        .where(F.col("__df") >= threshold)
        .select("key", F.lit(True).alias("__boiler"))
    )
    # As a written table its size is known, so Spark broadcasts it only while it is small.
    boiler = materialize(boiler, f"{run_dir(pages.sparkSession, 'boilerplate')}/keys")
    tagged = lines.join(boiler, "key", "left")
    is_boiler = F.coalesce(F.col("__boiler"), F.lit(False))
    cleaned_line = F.regexp_replace(F.regexp_replace("line", CASE_NUMBER, " "), DATE, " ")
    kept = F.when(~is_boiler, F.struct(F.col("pos"), cleaned_line.alias("line")))
    grouped = tagged.groupBy("page_id").agg(
        F.array_sort(F.collect_list(kept)).alias("__kept"),
        F.count_if(is_boiler).cast("int").alias("removed_lines"),
    )
    return grouped.select(
        "page_id",
        F.array_join(F.transform("__kept", lambda s: s["line"]), "\n").alias("text"),
        "removed_lines",
    )
