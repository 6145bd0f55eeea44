"""How far the make-up of arriving rows has moved away from a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def divergence(arrivals: DataFrame, corpus: DataFrame, group: str, key: str) -> DataFrame:
    """(group, shift, unseen_share) from counts ``n`` per key.

    ``shift`` is the Jensen-Shannon divergence, base 2, between the shares of the
    keys in the group and in the corpus: 0 for equal shares, 1 where no key is
    common. ``unseen_share`` is the share of the group whose key the corpus lacks.
    Both are null if the corpus is empty. Keys that only the corpus has add half
    their share each, so they needn't be joined to every group.
    """
    sizes = arrivals.groupBy(group).agg(F.sum("n").alias("__size"))
    whole = corpus.agg(F.sum("n")).scalar()
    shared = arrivals.join(corpus.select(key, F.col("n").alias("__n")), key, "left").join(sizes, group)
    shares = shared.withColumn("__whole", whole).select(
        group, "n", "__n", "__size", "__whole",
        (F.col("n") / F.col("__size")).alias("p"),
        (F.coalesce("__n", F.lit(0)) / F.col("__whole")).alias("q"),
    )
    part = lambda a, b: F.when(F.col(a) > 0, F.col(a) * F.log2(2 * F.col(a) / (F.col(a) + F.col(b)))).otherwise(0.0)
    apart = (F.sum(part("p", "q") + part("q", "p")) + 1 - F.sum("q")) / 2
    unseen = F.sum(F.when(F.col("__n").isNull(), F.col("n")).otherwise(0)) / F.first("__size")
    return shares.groupBy(group).agg(
        F.when(F.first("__whole") > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), apart))).alias("shift"),
        F.when(F.first("__whole") > 0, unseen).alias("unseen_share"),
    )
