"""Near-duplicate texts by SimHash fingerprints, linked through covering anchors.

Two fingerprints are compared only where they meet: at an *anchor*, a word of a
fixed covering code. A fingerprint is at home at its nearest anchor, at most the
covering radius away. Anything within ``max_bits`` of it is then, by the triangle
inequality, within radius + ``max_bits`` of that anchor, so sending every
fingerprint to all anchors that near finds every pair, with no recall to tune.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelens.llm.columns import text_bytes
from pagelens.operators.components import connected_components
from pagelens.session import materialize, run_dir

SEED = 42
# Fingerprints at home at one anchor that are compared in one task.
HOMES_PER_TASK = 20_000


def fingerprint(text: bytes, words: int) -> int:
    """SimHash of the ``words``-word shingles of a text, repeats included.

    A-Z are lower-cased and words are split at ASCII white space. A text with
    fewer words is one shingle; a text without words has fingerprint 0.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths).tolist(), ends[min(words, len(tokens)) - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), 1 << 15):
        pairs = zip(starts[at : at + (1 << 15)], ends[at : at + (1 << 15)])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in pairs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """(doc_id, fingerprint) of every row; the 64 bits are held in a bigint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, words) for t in text_bytes(batch["text"])], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, fingerprint bigint")


@lru_cache(1)
def anchors() -> np.ndarray:
    """The 8,192 words of a 64-bit linear code: the dual of the extended BCH
    code that corrects two errors. Its generators are the constant 1, the six
    bits of x and the six bits of x^3, for x over the field of 64 elements."""
    powers = [1]
    while len(powers) < 63:
        double = powers[-1] << 1
        powers.append(double ^ 0b1000011 if double & 64 else double)
    cubes = [0] + [powers[3 * powers.index(x) % 63] for x in range(1, 64)]
    code = np.array([0, 2**64 - 1], np.uint64)
    for values in (range(64), cubes):
        for bit in range(6):
            row = sum((v >> bit & 1) << x for x, v in enumerate(values))
            code = np.concatenate([code, code ^ np.uint64(row)])
    return code


def _distances(prints: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Bit distances to all anchors, some hundred fingerprints at a time."""
    for at in range(0, len(prints), 512):
        yield at, np.bitwise_count(prints[at : at + 512, None] ^ anchors())


def _with_homes(distinct: DataFrame) -> DataFrame:
    """Each fingerprint's nearest anchor and how far away it is."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch["fingerprint"].to_numpy().view(np.uint64)
            home, far = np.zeros(len(prints), np.int32), np.zeros(len(prints), np.int32)
            for at, d in _distances(prints):
                home[at : at + len(d)], far[at : at + len(d)] = d.argmin(1), d.min(1)
            columns = [batch["fingerprint"], batch["first_id"], pa.array(home), pa.array(far)]
            yield pa.RecordBatch.from_arrays(columns, ["fingerprint", "first_id", "home", "far"])

    return distinct.mapInArrow(run, "fingerprint bigint, first_id bigint, home int, far int")


def _visits(homes: DataFrame, max_bits: int) -> DataFrame:
    """Rows (anchor, part, visitor, prints): the fingerprints at home at an
    anchor, and all within its radius + ``max_bits``, packed by input batch.

    Where many are at home, they are split into parts, each of which all
    visitors see, so that no anchor is left to one task. The table of radii has
    one row per anchor: 8,192 at most.
    """
    reach, parts = np.full(len(anchors()), -1), np.ones(len(anchors()), np.int64)
    for row in homes.groupBy("home").agg(F.max("far").alias("far"), F.count("*").alias("n")).collect():
        reach[row.home], parts[row.home] = row.far + max_bits, -(-row.n // HOMES_PER_TASK)

    def packed(prints: np.ndarray, anchor: np.ndarray, visitor: bool) -> Iterator[pa.RecordBatch]:
        order = np.argsort(anchor, kind="stable")
        prints, anchor = prints[order], anchor[order]
        edges = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1], True]) if len(anchor) else [0]
        rows = []
        for a, b in zip(edges[:-1], edges[1:]):
            own, n = prints[a:b], int(parts[anchor[a]])
            for part in range(n):
                some = own if visitor or n == 1 else own[(own * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(n) == part]
                rows.append((int(anchor[a]), part, visitor, some.tobytes()))
        columns = list(zip(*rows)) or [[]] * 4
        kinds = (pa.int32(), pa.int32(), pa.bool_(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["anchor", "part", "visitor", "prints"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch["fingerprint"].to_numpy().view(np.uint64)
            yield from packed(prints, batch["home"].to_numpy(), False)
            found = [(at + i, c) for at, d in _distances(prints) for i, c in [np.nonzero(d <= reach)]]
            if found:
                rows, at = (np.concatenate(x) for x in zip(*found))
                yield from packed(prints[rows], at, True)

    return homes.select("fingerprint", "home").mapInArrow(run, "anchor int, part int, visitor boolean, prints binary")


def spanning_links(homes: np.ndarray, visitors: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """Links that join whatever is connected by pairs (visitor, home) that differ
    in 1 to ``max_bits`` bits: a few per fingerprint, not every pair."""
    label, out = np.arange(len(homes)), []
    step = max(1, (1 << 22) // max(1, len(homes)))
    for at in range(0, len(visitors), step):
        some = visitors[at : at + step]
        near = np.bitwise_count(some[:, None] ^ homes) - np.uint8(1) < max_bits  # equal ones wrap round to 255
        hit = near.any(1)
        near, some = near[hit], some[hit]
        if not len(some):
            continue
        out.append(np.stack([some, homes[near.argmax(1)]], 1))
        apart = np.where(near, label, len(homes)).min(1) != np.where(near, label, -1).max(1)
        for i in np.flatnonzero(apart):
            own = np.flatnonzero(near[i])
            labels, first = np.unique(label[own], return_index=True)
            if len(labels) > 1:
                joined = homes[own[first]]
                out.append(np.stack([np.full_like(joined, some[i]), joined], 1))
                label[np.isin(label, labels)] = labels[0]
    return out


def near_links(homes: DataFrame, max_bits: int) -> DataFrame:
    """(a, b): links that connect all fingerprints within ``max_bits`` of each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, own = None, np.empty(0, np.uint64)
        for batch in batches:
            links = []
            for anchor, part, visitor, blob in zip(*(c.to_pylist() for c in batch.columns)):
                prints = np.frombuffer(blob, np.uint64)
                if key != (anchor, part):
                    key, own = (anchor, part), np.empty(0, np.uint64)
                if visitor:
                    links += _by_distance(own, prints, anchors()[anchor], max_bits)
                else:
                    own = np.concatenate([own, prints])
            pairs = np.concatenate(links or [np.empty((0, 2), np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    visits = _visits(homes, max_bits)
    return visits.repartition("anchor", "part").sortWithinPartitions("anchor", "part", "visitor").mapInArrow(run, "a bigint, b bigint")


def _by_distance(own: np.ndarray, prints: np.ndarray, anchor: np.uint64, max_bits: int) -> list[np.ndarray]:
    """Spanning links at one anchor. Fingerprints whose distances to the anchor
    differ by more than ``max_bits`` can't be that near; large sets skip them."""
    if len(own) * len(prints) < 1 << 18:
        return spanning_links(own, prints, max_bits)
    near, far, out = np.bitwise_count(own ^ anchor).astype(int), np.bitwise_count(prints ^ anchor).astype(int), []
    for distance in np.unique(near):
        out += spanning_links(own[near == distance], prints[abs(far - distance) <= max_bits], max_bits)
    return out


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group texts whose SimHash fingerprints are linked by small bit distances.

    Returns (doc_id, fingerprint, component_id) for every row of ``docs``:
    ``component_id`` is the smallest doc_id that can be reached over links of at
    most ``max_bits`` differing bits. Null and blank texts have fingerprint 0
    and link like any other; a row without a doc_id gets a result too, but never
    names a group unless no other row does. Repeated rows get equal results.
    Texts with equal fingerprints are one node, however many there are.
    """
    folder = run_dir(docs.sparkSession, "simhash")
    prints = materialize(fingerprints(docs, words), f"{folder}/fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    homes = materialize(_with_homes(distinct), f"{folder}/homes")
    linked = connected_components(near_links(homes, max_bits)).withColumnRenamed("node", "fingerprint")
    members = homes.select("fingerprint", "first_id").join(linked, "fingerprint", "left")
    members = members.withColumn("low", F.coalesce("low", "fingerprint"))
    names = members.groupBy("low").agg(F.min("first_id").alias("component_id"))
    groups = members.join(names, "low").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
