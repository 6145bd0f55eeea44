"""Ranked search against a plain computation over all pairs. The texts are made up."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from pagelens.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def _words(seed, n):
    rng = random.Random(seed)
    return " ".join("abcdefghÄßé漢"[min(rng.randrange(12), rng.randrange(12))] * rng.randint(1, 3) for _ in range(n))


DOCS = [(i, _words(i % 70, 5 + i % 40).replace("a", "A,", i % 3)) for i in range(200)]
DOCS += [(300, None), (301, ""), (302, "-- \x7f"), (303, _words(9, 40_000)), (None, DOCS[3][1]), (4, DOCS[4][1])]
ITEMS = [(i, _words(1000 + i, 8)) for i in range(12)]
ITEMS += [(20, None), (21, "unheard-of"), (3, "漢 more terms"), ITEMS[5], (None, "a b"), (22, "É a a A")]


def _terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def _expected():
    docs = [(d, Counter(_terms(t))) for d, t in DOCS if _terms(t)]
    n_terms = sum(c.total() for _, c in docs)
    holding = Counter(t for _, c in docs for t in c)
    asked = {}
    for item, text in ITEMS:
        asked.setdefault(item, set()).update(_terms(text))
    weight = lambda t: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * holding[t] + 1)))
    for item, terms in asked.items():
        scores = []
        for d, c in docs:
            m = 10 + 90 * c.total() * len(docs) // n_terms
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if t in c)
            scores += [(-score, d is None, d or 0)] if score else []
        for rank, (score, missing, d) in enumerate(sorted(scores)[:10], 1):
            yield item, rank, None if missing else d, -score


def test_search(spark, monkeypatch):
    docs = spark.createDataFrame(DOCS, "doc_id bigint, text string").withColumn("score", F.lit("x")).repartition(5)
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string").withColumn("rank", F.lit("x"))
    expected = sorted(_expected(), key=repr)
    assert sorted(map(tuple, lexical.search(docs, items).collect()), key=repr) == expected
    monkeypatch.setattr(lexical, "BLOCK_BYTES", 60)
    monkeypatch.setattr(lexical, "SCORES", 50)
    assert sorted(map(tuple, lexical.search(docs, items).collect()), key=repr) == expected


def test_nothing_to_search(spark):
    docs = spark.createDataFrame(DOCS[:5], "doc_id bigint, text string")
    items = spark.createDataFrame(ITEMS[:5], "item_id bigint, text string")
    assert lexical.search(docs.limit(0), items).collect() == []
    assert lexical.search(docs, items.limit(0)).collect() == []
