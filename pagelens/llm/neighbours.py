"""Approximate nearest vectors: random projections in kd-trees, with a stopping test.

Gaussian projections are 2-stable: over its squared true distance, the squared
projected distance of two vectors follows a chi-square distribution. Candidates
are verified in the order of projected distance until that distribution says
that a vector nearer than the worst one found would have turned up by now.
"""

from __future__ import annotations

from math import ceil, exp, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Vectors of an index, and queries that are sent to each index together.
INDEX_ROWS, QUERY_ROWS = 25_000, 25_000
PROJECTED, LEAF = 8, 256


def chi_square(x: float, freedom: int) -> float:
    """The share of a chi-square distribution below x, for even degrees of freedom."""
    term = total = 1.0
    for i in range(1, freedom // 2):
        term *= x / 2 / i
        total += term
    return 1 - exp(-x / 2) * total


class ProjectedIndex:
    """A kd-tree over projected vectors, as the boxes around its leaves."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 1):
        self.axes = np.random.default_rng(seed).standard_normal((vectors.shape[1], PROJECTED))
        norms = np.sqrt((vectors * vectors).sum(1))
        points = vectors / norms[:, None] @ self.axes
        leaves, todo = [], [np.arange(len(ids))]
        while todo:
            rows = todo.pop()
            if len(rows) <= LEAF:
                leaves.append(rows)
                continue
            widest = np.ptp(points[rows], axis=0).argmax()
            half = np.argpartition(points[rows, widest], len(rows) // 2)
            todo += [rows[half[: len(rows) // 2]], rows[half[len(rows) // 2 :]]]
        self.low = np.array([points[r].min(0) for r in leaves])
        self.high = np.array([points[r].max(0) for r in leaves])
        self.ends = np.cumsum([0, *map(len, leaves)])  # the rows of a leaf lie side by side
        order = np.concatenate(leaves)
        self.ids, self.vectors, self.norms = ids[order], vectors[order], norms[order]

    def search(self, own_id: int, query: np.ndarray, k: int, certainty: float) -> list[tuple[int, float]]:
        """The k largest cosines found, without the query's own row."""
        norm = np.sqrt((query * query).sum())
        point = query / norm @ self.axes
        gaps = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        gaps = (gaps * gaps).sum(1)
        best: list[tuple[float, int]] = []
        for leaf in np.argsort(gaps, kind="stable"):
            worst = max(0.0, 2 - 2 * -best[-1][0]) if len(best) == k else inf
            if gaps[leaf] and (not worst or chi_square(gaps[leaf] / worst, PROJECTED) >= certainty):
                break
            rows = slice(self.ends[leaf], self.ends[leaf + 1])
            rough = self.vectors[rows] @ query / (self.norms[rows] * norm)
            rows = rows.start + np.flatnonzero(rough >= (-best[-1][0] - 1e-9 if len(best) == k else -inf))
            if not len(rows):
                continue
            # Summed in one fixed order, so that equal vectors tie exactly.
            cosines = (self.vectors[rows] * query).sum(1) / (self.norms[rows] * norm)
            found = zip((-cosines).tolist(), self.ids[rows].tolist())
            best = sorted(best + [x for x in found if x[1] != own_id])[:k]
        return [(i, -c) for c, i in best]


def _usable(vector: Column) -> Column:
    """Not null, not zero, and without null or non-finite parts."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == inf))
    return vector.isNotNull() & ~odd & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, certainty: float = 0.9) -> DataFrame:
    """The ``k`` vectors with the largest cosine to each query, among all others.

    ``vectors`` has vec_id and embedding, of one length; ``is_query`` marks the
    rows to search for. Returns (query_id, rank, vec_id, score), nearest first,
    ties to the smaller vec_id, with scores in double precision; fewer than ``k``
    rows if there are fewer others. ``certainty`` is how sure the stopping test
    must be that nothing nearer is left. Vectors that are null, zero or not
    finite take no part; neither do rows without a vec_id. Rows repeated whole
    count once.

    Every row is in one of the indexes, which hold about 25,000 rows each. The
    queries go to all of them in blocks of about as many, and only the best ``k``
    of each index are compared at the end.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"), is_query.alias("query"))
    rows = rows.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).dropDuplicates(["vec_id"])
    total, asked = rows.agg(F.count("*"), F.count_if("query")).first()
    indexes, blocks = max(1, ceil(total / INDEX_ROWS)), max(1, ceil(asked / QUERY_ROWS))
    spread = lambda n, salt: F.pmod(F.xxhash64(F.lit(salt), "vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = rows.select("vec_id", "embedding", spread(indexes, 1).alias("index"), every(blocks).alias("block"))
    asking = rows.where("query").select("vec_id", "embedding", every(indexes).alias("index"), spread(blocks, 2).alias("block"))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = table["embedding"].combine_chunks().flatten().to_numpy()
        return table["vec_id"].to_numpy(), flat.reshape(len(table), -1)

    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if len(candidates) and len(queries):
            index = ProjectedIndex(*matrix(candidates))
            for query_id, query in zip(*matrix(queries)):
                found += [(int(query_id), i, c) for i, c in index.search(query_id, query, k, certainty)]
        columns = list(zip(*found)) or [[]] * 3
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], ["query_id", "vec_id", "score"])

    cells = held.groupBy("index", "block").cogroup(asking.groupBy("index", "block"))
    found = cells.applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
