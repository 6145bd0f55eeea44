"""Ranked search the other way round: documents stream past an index of the queries.

The items searched for are few beside the documents, so their terms form an inverted
index that every task holds. Each document's term counts go through it once and
update, per item, a heap of the best documents so far. The heaps of all tasks are
merged at the end. Items are taken in blocks of bounded size.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagelens.llm.columns import text_bytes
from pagelens.session import materialize, run_dir

# Bytes of item texts that are indexed at a time.
BLOCK_BYTES = 8 << 20
# Scores that are added up at a time.
SCORES = 1 << 20
# Tasks' heaps are merged in so many groups first.
MERGE_GROUPS = 64
# In the order of results, a document without an id comes after all others.
NO_ID = 1 << 63

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
# In UTF-8 the latter have bytes from 128 on, so bytes can be mapped one by one.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

MATCHES = "doc_id bigint, n_terms bigint, terms array<int>, counts array<int>"


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in order, A-Z in lower case."""
    return text.translate(TERM_BYTES).split()


class Index:
    """Which items hold a term. Terms and items go by number."""

    def __init__(self, texts: dict[int | None, list[bytes]]):
        self.items = list(texts)
        holders: dict[bytes, list[int]] = {}
        for i, own in enumerate(texts.values()):
            for term in set().union(*map(terms, own)):
                holders.setdefault(term, []).append(i)
        self.number = {term: t for t, term in enumerate(holders)}
        self.count = np.array([len(h) for h in holders.values()], np.int64)
        self.start = np.cumsum(self.count) - self.count
        self.holders = np.array([i for h in holders.values() for i in h], np.int64)


def _matches(docs: DataFrame, index: Index) -> DataFrame:
    """Of every document with terms: how many, and the counts of those in the index."""
    number = docs.sparkSession.sparkContext.broadcast(index.number)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = number.value
        for batch in batches:
            ids, sizes, found, counts, ends = [], [], [], [], [0]
            for doc_id, text in zip(batch["doc_id"].to_pylist(), text_bytes(batch["text"])):
                if words := terms(text):
                    own = [(known[w], n) for w, n in Counter(words).items() if w in known]
                    ids.append(doc_id)
                    sizes.append(len(words))
                    found += [t for t, _ in own]
                    counts += [n for _, n in own]
                    ends.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(c, pa.int32())) for c in (found, counts)]
            columns = [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), *lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, MATCHES)


def _weight(n_docs: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))


class Heaps:
    """The best documents of every item so far."""

    def __init__(self, n_items: int, k: int):
        self.k = k
        self.heaps: list[list[tuple[int, int]]] = [[] for _ in range(n_items)]
        self.least = np.ones(n_items, np.int64)

    def add(self, ids: list[int | None], scores: np.ndarray) -> None:
        """Take in documents with their scores for all items, a row each."""
        for row, item in zip(*(at.tolist() for at in np.nonzero(scores >= self.least))):
            heap, doc_id = self.heaps[item], ids[row]
            entry = (int(scores[row, item]), -(NO_ID if doc_id is None else doc_id))
            if len(heap) < self.k:
                heapq.heappush(heap, entry)
            else:
                heapq.heappushpop(heap, entry)
            if len(heap) == self.k:
                self.least[item] = heap[0][0]

    def rows(self) -> Iterator[tuple[int, int | None, int]]:
        for item, heap in enumerate(self.heaps):
            for score, order in heap:
                yield item, None if order == -NO_ID else -order, score


def _best(matches: DataFrame, index: Index, weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """(item_id, doc_id, score): each task's best documents of each item."""
    shared = matches.sparkSession.sparkContext.broadcast((index.items, index.start, index.count, index.holders, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, start, count, holders, weight = shared.value
        heaps = Heaps(len(items), k)
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            length = [10 + 90 * n * n_docs // n_terms for n in batch["n_terms"].to_pylist()]
            ends = batch["terms"].offsets.to_numpy()
            found, times = (batch[c].values.to_numpy().astype(np.int64) for c in ("terms", "counts"))
            step = max(1, SCORES // len(items))
            for at in range(0, len(ids), step):
                to = min(at + step, len(ids))
                own = slice(ends[at], ends[to])
                row = np.repeat(np.arange(to - at), np.diff(ends[at : to + 1]))
                part = weight[found[own]] * (10**9 * times[own] // (1000 * times[own] + 8 * np.array(length[at:to])[row]))
                scores = np.zeros((to - at, len(items)), np.int64)
                # One entry for each item that holds a term, again in parts.
                ahead = np.cumsum(count[found[own]])
                edges = np.searchsorted(ahead, np.arange(SCORES, ahead[-1] if len(ahead) else 0, SCORES))
                for a, b in zip([0, *edges], [*edges, len(ahead)]):
                    term = found[own][a:b]
                    n = count[term]
                    entry = np.arange(n.sum()) + np.repeat(start[term] - (np.cumsum(n) - n), n)
                    np.add.at(scores.reshape(-1), np.repeat(row[a:b] * len(items), n) + holders[entry], np.repeat(part[a:b], n))
                heaps.add(ids[at:to], scores)
        rows = list(heaps.rows())
        columns = [[items[i] for i, _, _ in rows], [d for _, d, _ in rows], [s for _, _, s in rows]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    return matches.mapInArrow(run, "item_id bigint, doc_id bigint, score bigint")


def _ranked(found: DataFrame, k: int, *groups: str) -> DataFrame:
    order = Window.partitionBy("item_id", *groups).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each item best by the terms they share.

    ``docs`` has doc_id and text, ``items`` item_id and text. A term weighs more the
    fewer documents hold it, and counts for more the more often it occurs in a
    document, with less and less gain and in relation to the document's length
    (BM25 with k1 = 0.8 and b = 0.9, in whole numbers). Returns item_id, rank (from
    1), doc_id and score for scores above 0; equal scores rank by doc_id.

    Null texts have no terms. Items that share an item_id, or have none, are one item
    with the terms of all their texts; an item without terms has no results. Every row
    of ``docs`` is a document of its own, and one without a doc_id ranks after others
    with its score.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "lexical_search")
    items = items.select(F.col("item_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    results = [spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")]
    for block in range(blocks):
        texts: dict[int | None, list[bytes]] = {}
        for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            texts.setdefault(row.item_id, []).append(row.text.encode())
        index = Index(texts)
        matches = materialize(_matches(docs, index), f"{folder}/matches_{block}")
        n_docs, n_terms = matches.agg(F.count("*"), F.sum("n_terms")).first()
        if not index.number or not n_docs:
            continue
        holding = np.zeros(len(index.number), np.int64)
        for term, n in matches.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = n
        weights = np.array([_weight(n_docs, n) for n in holding.tolist()], np.int64)
        found = _best(matches, index, weights, n_docs, n_terms, k)
        merged = _ranked(found.withColumn("group", F.spark_partition_id() % MERGE_GROUPS), k, "group").drop("group", "rank")
        results.append(_ranked(merged, k).select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, results)
