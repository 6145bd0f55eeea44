"""Class balancing and fold assignment, repeatable across runs and layouts.

Choices are driven by a seeded hash of the page id, never by row order or by
a random generator, so results do not depend on partitioning. Ranking pages
within a class uses the distributed ``rank_within``, which never sorts a whole
class in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelens.operators.common import rank_within, seeded_hash

# Copies of one page generated per task before redistribution in oversample.
COPY_CHUNK = 1_000


def class_sizes(pages: DataFrame, label: str = "category") -> DataFrame:
    return pages.groupBy(label).agg(F.count("*").cast("bigint").alias("n_pages"))


def class_weights(pages: DataFrame, label: str = "category") -> DataFrame:
    """Balanced weights N / (K x n) per class; sum of n x weight equals N."""
    sizes = class_sizes(pages, label)
    stats = sizes.agg(F.sum("n_pages").alias("__N"), F.count("*").alias("__K"))
    return sizes.select(
        label,
        "n_pages",
        (stats.select("__N").scalar() / (stats.select("__K").scalar() * F.col("n_pages"))).alias("weight"),
    )


def with_weights(pages: DataFrame, label: str = "category", out: str = "weight") -> DataFrame:
    """Attach the balanced weight of each page's class (one row per class is
    broadcast)."""
    w = class_weights(pages, label).select(label, F.col("weight").alias(out))
    # One row per class: broadcast without counting, which would re-run the
    # pages' lineage.
    return pages.join(F.broadcast(w), label)


def ranked_by_hash(pages: DataFrame, seed: int, label: str = "category") -> DataFrame:
    """Adds ``h`` (seeded hash) and ``rank`` (1-based within the class by
    ascending h, ties by page id)."""
    hashed = pages.withColumn("h", seeded_hash(seed, "page_id"))
    return rank_within(hashed, [label], ["h", "page_id"], "rank")


def undersample(pages: DataFrame, seed: int = 42, cap: int | None = None, label: str = "category") -> DataFrame:
    """Keep at most ``cap`` pages per class, those with the smallest hash.

    The default cap is 3 x the size of the smallest class.
    """
    sizes = class_sizes(pages, label)
    cap_col = F.lit(cap) if cap is not None else sizes.select(F.min("n_pages") * 3).scalar()
    ranked = ranked_by_hash(pages.select("page_id", label), seed, label)
    return ranked.where(F.col("rank") <= cap_col).select("page_id", label)


def undersample_borderline(pages: DataFrame, rivals: DataFrame, seed: int = 42, cap: int | None = None,
                           label: str = "category") -> DataFrame:
    """Cut large classes to the same size as ``undersample``, but drop pages first whose
    rival is in a smaller class: ``(page_id, label, rival_id, kept)`` for every page.

    ``rivals`` has page_id, rival_id and rival_label, at most once per page.
    """
    sizes = class_sizes(pages, label)
    cap_col = F.lit(cap) if cap is not None else sizes.select(F.min("n_pages") * 3).scalar()
    # One row per class.
    own = F.broadcast(sizes.select(label, F.col("n_pages").alias("__own")))
    other = F.broadcast(sizes.select(F.col(label).alias("rival_label"), F.col("n_pages").alias("__other")))
    marked = pages.select("page_id", label).join(rivals, "page_id", "left").join(own, label).join(other, "rival_label", "left")
    marked = marked.select("page_id", label, "rival_id", F.coalesce(F.col("__other") < F.col("__own"), F.lit(False)).alias("__last"))
    ranked = rank_within(marked.withColumn("h", seeded_hash(seed, "page_id")), [label], ["__last", "h", "page_id"])
    return ranked.select("page_id", label, "rival_id", (F.col("rank") <= cap_col).alias("kept"))


def oversample(pages: DataFrame, seed: int = 42, label: str = "category") -> DataFrame:
    """Copy pages so every class has as many rows as the largest one.

    A class of n pages gets floor(m / n) copies of each page, and one more for
    the (m mod n) pages with the smallest hash. Copies are generated in chunks
    of at most ``COPY_CHUNK`` per row and redistributed before the final
    expansion, so a tiny class facing a huge one does not expand in one task.
    """
    sizes = class_sizes(pages, label)
    m = sizes.select(F.max("n_pages")).scalar()
    ranked = ranked_by_hash(pages.select("page_id", label), seed, label).join(F.broadcast(sizes), label)
    base = F.floor(m / F.col("n_pages"))
    extra = F.when(F.col("rank") <= m % F.col("n_pages"), 1).otherwise(0)
    counted = ranked.withColumn("__copies", (base + extra).cast("bigint")).where(F.col("__copies") > 0)
    chunks = counted.select(
        "page_id",
        label,
        "__copies",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("__copies") - 1) / COPY_CHUNK))).alias("__chunk"),
    ).repartition("page_id", "__chunk")
    start = F.col("__chunk") * COPY_CHUNK
    stop = F.least(start + COPY_CHUNK, F.col("__copies")) - 1
    copies = chunks.select("page_id", label, F.explode(F.sequence(start, stop)).alias("copy"))
    return copies.select("page_id", label, F.col("copy").cast("int"))


def stratified_folds(pages: DataFrame, k: int = 5, seed: int = 42, label: str = "category") -> DataFrame:
    """Fold = (rank within class by seeded hash - 1) mod k, so within each
    class fold sizes differ by at most one."""
    ranked = ranked_by_hash(pages.select("page_id", label), seed, label)
    return ranked.select("page_id", label, ((F.col("rank") - 1) % k).cast("int").alias("fold"))


def grouped_folds(pages: DataFrame, k: int = 5, seed: int = 42, label: str = "category") -> DataFrame:
    """Folds of whole groups: ``(page_id, label, group_id, fold)``.

    A group's type is its most frequent class, ties to the smaller code. The groups of
    each type are dealt out in turn, the largest first, so that the page counts of two
    folds differ by no more than its largest group.
    """
    per_class = pages.groupBy("group_id", label).agg(F.count("*").alias("n"))
    groups = per_class.groupBy("group_id").agg(
        F.max_by(label, F.struct("n", -F.col(label))).alias("type"), (-F.sum("n")).alias("order")
    )
    ranked = rank_within(groups.withColumn("h", seeded_hash(seed, "group_id")), ["type"], ["order", "h", "group_id"])
    folds = ranked.select("group_id", ((F.col("rank") - 1) % k).cast("int").alias("fold"))
    return pages.select("page_id", label, "group_id").join(folds, "group_id").select("page_id", label, "group_id", "fold")
