"""Removal of long passages that repeat across a corpus, by sorting suffix ranks.

A position's *rank* at some length stands for the bytes that follow it. Ranks of
neighbouring stretches form a pair that ranks the position at a greater length;
Spark sorts the pairs, positions whose rank is unique drop out, and the rest is
ranked again further on, up to the threshold. Two things keep this affordable:

- Ranks are 64-bit hashes of the bytes, so a pair needs no second lookup.
- The first sort holds only *anchors*: of the positions in each ``length``-byte
  window, the one whose next ``SEED_BYTES`` hash lowest. Equal windows have equal
  anchors, so a window whose anchor is unique is unique too. Windows with one
  anchor in common follow each other and travel as one run.

A passage that very many documents share would bring all its positions to one task.
So each task first settles what its own rows decide, and sends few rows per passage.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagelens.llm.columns import lists, text_bytes
from pagelens.llm.storage import free_shuffles
from pagelens.session import materialize, run_dir

SEED_BYTES = 44
# Bytes hashed at a time; a longer text is taken in overlapping stretches.
STRETCH = 1 << 20
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
# Different runs around one anchor that a buffer sends to be compared with others.
# Two are enough to show that an anchor repeats; the rest is then known to.
SENT_RUNS = 8
# What is known of a row before the shuffle.
UNKNOWN, REPEATS, OPEN = range(3)


@lru_cache(2)
def _powers(base: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2^64, and of its inverse."""
    both = (np.full(STRETCH + 1, b, np.uint64) for b in (base, pow(base, -1, 1 << 64)))
    up, down = ((p.__setitem__(0, 1), np.multiply.accumulate(p))[1] for p in both)
    return up, down


class Hashes:
    """Hashes of any stretches of some bytes, from one running sum."""

    def __init__(self, data: np.ndarray, base: int):
        up, self.down = _powers(base)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.down[start]

    def every(self, size: int) -> np.ndarray:
        return (self.sums[size:] - self.sums[:-size]) * self.down[: len(self.sums) - size]


def _anchors(grams: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` hashes, the place of the least, the first on ties."""
    mixed = (grams ^ grams >> np.uint64(29)) * np.uint64(BASES[1])
    least = mixed & ~np.uint64(STRETCH - 1) | np.arange(len(grams), dtype=np.uint64)
    done = 1
    while done < width:
        step = min(done, width - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    return (least & np.uint64(STRETCH - 1)).astype(np.int64)


def _stretches(ids: list, texts: list[bytes], length: int) -> Iterator[tuple[bytes, list[tuple[int, int, int, int]]]]:
    """Joins texts up to STRETCH bytes and cuts longer ones. With each buffer come
    (place in it, doc_id, start in the document, bytes) of what it holds."""
    buffer, held, parts = [], 0, []
    for doc_id, text in zip(ids, texts):
        if doc_id is None or len(text) < length:
            continue
        for at in range(0, len(text) - length + 1, STRETCH - length + 1):
            part = text[at : at + STRETCH]
            if held + len(part) > STRETCH:
                yield b"".join(buffer), parts
                buffer, held, parts = [], 0, []
            parts.append((held, doc_id, at, len(part)))
            buffer.append(part)
            held += len(part)
    if held:
        yield b"".join(buffer), parts


def _ordered(doc_id: np.ndarray, start: np.ndarray, *rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of rows by rank and position, where in it a new rank begins, and
    which of the ordered rows come later than the first with their rank."""
    order = np.lexsort((start, doc_id, *rank[::-1]))
    new = np.ones(len(order), bool)
    new[1:] = np.any([np.diff(r[order]) != 0 for r in rank], axis=0)
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    return order, new, (doc_id[order] != doc_id[first]) | (start[order] != start[first])


def _known_runs(seed: np.ndarray, whole: np.ndarray, doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
    """What the runs of one buffer tell about each other: REPEATS if the whole run
    comes up earlier in it, OPEN if its anchor repeats beyond SENT_RUNS others."""
    order, new, later = _ordered(doc_id, start, seed, whole)
    kinds = np.cumsum(new)
    change = np.r_[True, np.diff(seed[order]) != 0]
    before = np.maximum.accumulate(np.where(change, kinds, 0))
    known = np.empty(len(order), np.int8)
    known[order] = np.where(later, REPEATS, np.where(kinds - before >= SENT_RUNS, OPEN, UNKNOWN))
    return known


def _runs(texts: DataFrame, length: int) -> DataFrame:
    """(seed, whole, doc_id, start, windows, known): runs of windows with a common
    anchor, with the ranks of the anchor's next bytes and of all bytes in the run.
    Where something is known, a position replaces the seed, which spreads the rows."""
    names = ["seed", "whole", "doc_id", "start", "windows", "known"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for buffer, parts in _stretches(batch["doc_id"].to_pylist(), text_bytes(batch["text"]), length):
                data = np.frombuffer(buffer, np.uint8)
                first, second = (Hashes(data, b) for b in BASES)
                grams = first.every(SEED_BYTES)
                anchor = _anchors(grams, length - SEED_BYTES + 1)
                at, doc_id, shift, size = np.array(parts, np.int64).T
                change = np.r_[True, anchor[1:] != anchor[:-1]]
                change[at] = True
                over = np.minimum(at + size - length + 1, len(anchor) - 1)  # here windows begin to leave the text
                change[over[at + size - length + 1 < len(anchor)]] = True
                start = np.flatnonzero(change)
                end = np.r_[start[1:], len(anchor)]
                part = np.searchsorted(at, start, "right") - 1
                inside = start <= (at + size - length)[part]
                start, end, part = start[inside], end[inside], part[inside]
                seed, whole = grams[anchor[start]].view(np.int64), second.of(start, end - 1 + length).view(np.int64)
                place = start - at[part] + shift[part]
                known = _known_runs(seed, whole, doc_id[part], place)
                columns = [np.where(known, doc_id[part] + place, seed), whole, doc_id[part], place, end - start, known]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return texts.mapInArrow(run, "seed bigint, whole bigint, doc_id bigint, start bigint, windows bigint, known tinyint")


def _windows(texts: DataFrame, length: int) -> DataFrame:
    """(near, next, doc_id, start, known) of the windows listed in ``spans``: the
    ranks of a window's two halves. Where a window is known to repeat, a position
    replaces the first rank."""
    half, names = length // 2, ["near", "next", "doc_id", "start", "known"]

    def settled(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        near, then, doc_id, start = map(np.concatenate, zip(*parts))
        order, _, later = _ordered(doc_id, start, near, then)
        known = np.empty(len(order), np.int8)
        known[order] = np.where(later, REPEATS, UNKNOWN)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (np.where(known, doc_id + start, near), then, doc_id, start, known)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, parts = 0, []
        for batch in batches:
            for doc_id, text, spans in zip(batch["doc_id"].to_pylist(), batch["text"], lists(batch["spans"])):
                if not len(spans):
                    continue
                text = text.cast(pa.binary()).as_py()
                start, count = _unpacked(np.sort(spans))
                starts = np.repeat(start - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
                for at in range(0, len(text), STRETCH - length + 1):
                    own = starts[np.searchsorted(starts, at) : np.searchsorted(starts, at + STRETCH - length + 1)] - at
                    if not len(own):
                        continue
                    data = np.frombuffer(text[at : at + STRETCH], np.uint8)
                    near = Hashes(data, BASES[0]).of(own, own + half).view(np.int64)
                    then = Hashes(data, BASES[1]).of(own + half, own + length).view(np.int64)
                    parts.append((near, then, np.full(len(own), doc_id, np.int64), own + at))
                    held += len(own)
                    if held >= STRETCH // 4:
                        yield settled(parts)
                        held, parts = 0, []
        if parts:
            yield settled(parts)

    return texts.mapInArrow(run, "near bigint, next bigint, doc_id bigint, start bigint, known tinyint")


# A span is a start with a number of windows, which is at most ``length``.
_SPAN_BITS = 16


def _packed(start: str, windows) -> F.Column:
    return F.shiftleft(F.col(start), _SPAN_BITS) + windows


def _unpacked(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return spans >> _SPAN_BITS, spans & ((1 << _SPAN_BITS) - 1)


def _by_document(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Each text with its spans, null if it has none. The texts are dealt out by
    doc_id in the same way each time, so Spark moves them once."""
    lists_ = spans.groupBy("doc_id").agg(F.collect_list("span").alias("spans"))
    return texts.join(lists_.hint("shuffle_hash"), "doc_id", "left")


def _later(*rank: str) -> F.Column:
    """Whether a row's bytes start earlier too, where ``rank`` stands for them. A
    document that is listed twice is no earlier than itself."""
    order = Window.partitionBy("known", *rank).orderBy("doc_id", "start").rowsBetween(Window.unboundedPreceding, 0)
    later = (F.first("doc_id").over(order) != F.col("doc_id")) | (F.first("start").over(order) != F.col("start"))
    return F.when(F.col("known") == UNKNOWN, later).otherwise(F.col("known") == REPEATS)


def _repeated_runs(texts: DataFrame, length: int) -> DataFrame:
    """(doc_id, span, repeats) of the runs whose anchor occurs more than once. With
    ``repeats`` the whole run came up before; without, single windows may have."""
    order = Window.partitionBy("known", "seed").orderBy("whole", "doc_id", "start")
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = _runs(texts, length).select(
        "*",
        _later("seed", "whole").alias("repeats"),
        F.first("whole").over(everything).alias("lowest"),
        F.last("whole").over(everything).alias("highest"),
    )
    # A run may repeat as a whole. The first of its kind may still share single
    # windows with runs of another kind around the same anchor.
    runs = ranked.where(F.col("repeats") | (F.col("known") == OPEN) | (F.col("lowest") != F.col("highest"))).select(
        "doc_id", _packed("start", F.col("windows")).alias("span"), "repeats"
    )
    return materialize(runs, f"{run_dir(texts.sparkSession, 'repeats')}/runs")


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """(doc_id, span): the windows whose bytes also start earlier."""
    runs = _repeated_runs(texts.select("doc_id", "text"), length)
    free_shuffles(texts.sparkSession)
    open_runs = _by_document(runs.where("not repeats"), texts)
    windows = _windows(open_runs, length).withColumn("repeats", _later("near", "next"))
    later = windows.where("repeats").select("doc_id", _packed("start", F.lit(1)).alias("span"))
    return runs.where("repeats").select("doc_id", "span").unionByName(later)


def remove_repeats(docs: DataFrame, length: int = 100, carry: Sequence[str] = ()) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that starts earlier too.

    Earlier is a smaller doc_id, or an earlier start in the same document.
    Returns for every row: doc_id, kept (the bytes left over, joined), n_bytes of
    the whole text, n_removed and n_spans, the number of stretches removed.
    Matches are judged on the input and don't cross documents. Null counts as
    empty. Columns named in ``carry`` come along in a struct ``carried``. Texts shorter than ``length`` stay whole, and so do rows without a
    doc_id, which take no part.
    """
    if not 2 * SEED_BYTES <= length < 1 << _SPAN_BITS:
        raise ValueError(f"length must be from {2 * SEED_BYTES} to {(1 << _SPAN_BITS) - 1}")
    carried = [F.struct(*[F.col(f"`{c}`") for c in carry]).alias("carried")] if carry else []
    texts = docs.select(F.col("doc_id").cast("bigint"), "text", *carried)
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("kept", T.BinaryType())])
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema.add(name, T.LongType())
    schema = T.StructType(schema.fields + texts.schema.fields[2:])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(text_bytes(batch["text"]), lists(batch["spans"])):
                start, count = _unpacked(spans)
                depth = np.zeros(len(text) + 1, np.int64)
                np.add.at(depth, start, 1)
                np.add.at(depth, start + count - 1 + length, -1)
                gone = np.cumsum(depth[:-1]) > 0
                left = np.frombuffer(text, np.uint8)[~gone].tobytes()
                rows.append((left, len(text), len(text) - len(left), int(np.count_nonzero(np.diff(gone, prepend=False) & gone))))
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
            columns = [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 4, kinds)]
            columns += [batch["carried"]] if carry else []
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], schema.names)

    return _by_document(repeated_spans(texts, length), texts).mapInArrow(run, schema)
