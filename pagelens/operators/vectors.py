"""Word vectors from the company that words keep, as a distributed table.

How often two words stand near each other is counted, set against what their
frequencies alone would give, and the resulting table is factorised by alternating
least squares. Neither the vocabulary nor the vectors pass through the driver.
"""

from __future__ import annotations

import math

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelens.operators.common import rank_within
from pagelens.operators.terms import term_counts
from pagelens.session import materialize, run_dir

# Associations that one block of the factorisation holds on average at most: about 100 MB.
BLOCK_ASSOCIATIONS = 5_000_000


def neighbour_counts(pages: DataFrame, tokens: str, window: int) -> DataFrame:
    """``(a, b, n)``: how often b stands within ``window`` tokens after a, nearer ones
    counting more: 1 for the next token, 1/2 for the one after it, and so on."""
    following = F.transform(
        tokens,
        lambda a, i: F.transform(
            F.slice(tokens, i + 2, window), lambda b, distance: F.struct(a.alias("a"), b.alias("b"), (1 / (distance + 1)).alias("n"))
        ),
    )
    pairs = pages.select(F.inline(F.flatten(following)))
    return pairs.groupBy("a", "b").agg(F.sum("n").alias("n"))


def associations(counts: DataFrame, words: DataFrame) -> DataFrame:
    """``(a, b, weight)`` by word number: the logarithm of how much more often two words
    meet than chance would have it, where that is positive. Every word also meets itself
    once, so none is left out."""
    number = lambda name: words.select(F.col("term").alias(name), F.col("number").alias(f"{name}_number"))
    known = counts.join(number("a"), "a").join(number("b"), "b").select(F.col("a_number").alias("a"), F.col("b_number").alias("b"), "n")
    both = known.unionByName(known.select(F.col("b").alias("a"), F.col("a").alias("b"), "n"))
    both = both.unionByName(words.select(F.col("number").alias("a"), F.col("number").alias("b"), F.lit(1.0).alias("n")))
    met = materialize(both.groupBy("a", "b").agg(F.sum("n").alias("n")), f"{run_dir(words.sparkSession, 'word_vectors')}/met")
    totals = materialize(met.groupBy("a").agg(F.sum("n").alias("total")), f"{run_dir(words.sparkSession, 'word_vectors')}/totals")
    everything = totals.agg(F.sum("total")).scalar()
    weighed = met.join(totals, "a").join(totals.select(F.col("a").alias("b"), F.col("total").alias("other")), "b")
    more = F.log(F.col("n") * everything / (F.col("total") * F.col("other")))
    return weighed.select("a", "b", more.cast("float").alias("weight")).where("weight > 0")


def word_vectors(pages: DataFrame, tokens: str, size: int = 100, min_count: int = 5, window: int = 5, seed: int = 42,
                 rounds: int = 8) -> DataFrame:
    """``(word, vector)`` of every token that occurs at least ``min_count`` times.

    ``tokens`` is an array column. Words that are used alike get similar directions,
    among them different readings of one word. The same input gives the same vectors.
    """
    spark = pages.sparkSession
    frequent = term_counts(pages, tokens, doc_counts=False).where(F.col("freq") >= min_count)
    words = rank_within(frequent.select("term", F.lit(0).alias("all")), ["all"], ["term"], "number")
    words = materialize(words.select("term", F.col("number").cast("int")), f"{run_dir(spark, 'word_vectors')}/words")
    if words.isEmpty():
        return spark.createDataFrame([], "word string, vector array<float>")
    near = materialize(associations(neighbour_counts(pages, tokens, window), words), f"{run_dir(spark, 'word_vectors')}/near")
    # Each round sends every vector to every block, so there are no more blocks than keep all
    # cores busy, unless they would outgrow the memory of a task.
    blocks = max(spark.sparkContext.defaultParallelism, math.ceil(near.count() / BLOCK_ASSOCIATIONS))
    als = ALS(rank=size, maxIter=rounds, regParam=0.05, userCol="a", itemCol="b", ratingCol="weight", seed=seed)
    als = als.setNumUserBlocks(blocks).setNumItemBlocks(blocks)
    factors = als.fit(near.repartition(blocks, "a").sortWithinPartitions("a", "b")).userFactors
    return factors.join(words, factors["id"] == words["number"]).select(F.col("term").alias("word"), F.col("features").alias("vector"))
