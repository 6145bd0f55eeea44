"""Building blocks shared by the operators: filters by a list of values, and ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagelens.session import shared_dir

# Most values that are written into a filter; more of them are joined.
MAX_LITERAL_VALUES = 10_000


def keep_listed(df: DataFrame, col: str, listed: DataFrame, literal: int = MAX_LITERAL_VALUES) -> DataFrame:
    """Rows of ``df`` whose ``col`` occurs in the one column of ``listed``.

    Up to ``literal`` values become an ``IN`` list, which reaches the Parquet scan;
    a longer list is joined, with the same result.
    """
    values = listed.distinct().limit(literal + 1).collect()
    if len(values) <= literal:
        return df.where(F.col(col).isin([v[0] for v in values]))
    return df.join(listed.toDF(col), col, "left_semi").select(df.columns)


def round_half_even(col: Column | str, digits: int) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.bround(c, digits)


def seeded_hash(seed: int, key: Column | str) -> Column:
    """First 8 hex digits of md5('<seed>:<key>') read as an unsigned integer.

    Repeatable across engines and independent of partitioning or row order.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def rank_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    out: str = "rank",
) -> DataFrame:
    """Exact 1-based row number within each group, without one task per group.

    ``row_number().over(partitionBy(group))`` sorts a whole group in a single
    task, which fails when one group holds a large share of the rows. Instead
    the rows are range-partitioned and sorted on (group, order), so a big group
    spreads over many partitions. Within a partition the rows of a group are
    contiguous, so ``monotonically_increasing_id`` (partition index in the
    high bits, row position in the low bits) numbers them locally; the offset
    of each (group, partition) is the number of rows of that group in earlier
    partitions, taken from a count table of partitions x groups rows. ``order``
    must make the order total.

    Both the numbering and the counts must see the same partitions, so the ranged
    rows are checkpointed first; pass only the columns that are needed.
    """
    group, order = list(group), list(order)
    keys = group + order
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(df.sparkSession)
    ranged = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    numbered = ranged.withColumn("__pl_id", F.monotonically_increasing_id()).withColumn(
        "__pl_part", F.shiftright("__pl_id", 33)
    ).checkpoint()
    counts = numbered.groupBy(*group, "__pl_part").agg(
        F.count("*").alias("__pl_n"), F.min("__pl_id").alias("__pl_first")
    )
    w = Window.partitionBy(*group).orderBy("__pl_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__pl_off", F.coalesce(F.sum("__pl_n").over(w), F.lit(0))).drop("__pl_n")
    # One row per (group, partition); adaptive execution broadcasts it at run
    # time when it is small.
    joined = numbered.join(offsets, [*group, "__pl_part"], "inner")
    rank = F.col("__pl_off") + (F.col("__pl_id") - F.col("__pl_first")) + 1
    return joined.withColumn(out, rank.cast("bigint")).drop("__pl_id", "__pl_part", "__pl_first", "__pl_off")


def scalar(df: DataFrame) -> Column:
    """A one-row, one-column aggregate as a scalar subquery column."""
    return df.scalar()


def fence(df: DataFrame) -> DataFrame:
    """The same rows and columns, behind a barrier to filter pushdown.

    A filter on a computed column (say, token count of cleaned text) is
    normally pushed below the projection that computes it, with the
    expression copied into the filter: the whole text pipeline then runs
    twice per row. Passing the row through a one-element ``inline`` makes the
    columns generator outputs, which filters cannot be pushed below, at the
    cost of one cheap generated row per input row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
