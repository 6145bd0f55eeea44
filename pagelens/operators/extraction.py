"""Finding pages whose text was not read properly, by the order of their letters.

In words, the two letters before a letter say much about it; in garbage they say
nothing. A model of letter triples is learned from the corpus itself, by counting. No
row per letter leaves a task: triples are counted, and their gains added up, before they travel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagelens.operators.duplicates import text_key
from pagelens.operators.terms import join_terms
from pagelens.session import materialize, run_dir

# Triples whose gains every task holds, about 20 MB.
COMMON_TRIPLES = 200_000


def triple_gains(counts: DataFrame) -> DataFrame:
    """``(term, df, gain)``: how much likelier, in bits, a triple's last letter is after
    the two before it than anywhere.

    ``counts`` has term (the triple), n and df. A letter never seen after a pair would
    still get a small share, so rare triples don't decide.
    """
    pair, last = F.substring("term", 1, 2), F.substring("term", 3, 1)
    letters = counts.select(F.explode(F.split("term", "")).alias("letter")).agg(F.count_distinct("letter")).scalar()
    total = counts.agg(F.sum("n")).scalar()
    after_pair = (F.col("n") + 1) / (F.sum("n").over(Window.partitionBy(pair)) + letters)
    anywhere = F.sum("n").over(Window.partitionBy(last)) / total
    return counts.select("term", "df", F.log2(after_pair / anywhere).alias("gain"))


def order_gain(pages: DataFrame, text: str) -> DataFrame:
    """``(page_id, order_gain)``: the mean gain over a page's letter triples.

    Words score well above 0, letters in random order around it or below. Each distinct
    text teaches the model once. Empty texts get null.
    """
    folder = run_dir(pages.sparkSession, "order_gain")
    keyed = materialize(pages.select("page_id", F.col(text).alias("text"), text_key(text).alias("term")), f"{folder}/pages")
    texts = keyed.where("text != ''").groupBy("term").agg(F.first("text").alias("text"), F.count("*").alias("df"))
    texts = materialize(texts, f"{folder}/texts")
    letters = texts.select(F.col("term").alias("text_key"), F.split(F.concat(F.lit(" "), "text", F.lit(" ")), "").alias("letters"))
    triple = F.transform("letters", lambda a, i: F.concat(a, F.get("letters", i + 1), F.get("letters", i + 2)))
    triples = letters.select("text_key", F.explode(triple).alias("term")).where("term IS NOT NULL")
    counts = triples.groupBy("term").agg(F.count("*").alias("n")).withColumn("df", F.col("n"))
    gains = materialize(triple_gains(materialize(counts, f"{folder}/triples")), f"{folder}/gains")
    scored = _gains_of(triples, gains).groupBy("text_key").agg(F.avg("gain").alias("order_gain"))
    scored = scored.join(texts.select(F.col("term").alias("text_key"), "df"), "text_key").withColumnRenamed("text_key", "term")
    found = join_terms(keyed.select("page_id", "term"), materialize(scored, f"{folder}/scored"), ["page_id"])
    empty = keyed.where("text = ''").select("page_id", F.lit(None).cast("double").alias("order_gain"))
    return found.select("page_id", "order_gain").unionByName(empty)


def _gains_of(triples: DataFrame, gains: DataFrame) -> DataFrame:
    """``(text_key, gain)`` of every triple of the texts.

    The most frequent triples are known to every task, which is nearly always all of
    them. Only the others travel.
    """
    if gains.count() <= COMMON_TRIPLES:
        return triples.join(F.broadcast(gains), "term").select("text_key", "gain")
    common = materialize(gains.orderBy(F.desc("df"), "term").limit(COMMON_TRIPLES), f"{run_dir(gains.sparkSession, 'order_gain')}/common")
    rare = gains.join(F.broadcast(common.select("term")), "term", "left_anti")
    others = join_terms(triples.join(F.broadcast(common.select("term")), "term", "left_anti"), rare, ["text_key"])
    return triples.join(F.broadcast(common), "term").select("text_key", "gain").unionByName(others.select("text_key", "gain"))
