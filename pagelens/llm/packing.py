"""Packing of tokenized documents into training sequences of fixed length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from pagelens.llm.tokenizing import slices, word_bpe

# Tokens of a group, which is packed on its own in one task's memory.
GROUP_TOKENS = 1 << 23

SCHEMA = "doc_id bigint, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"

# A piece: document (place in the group), first token, length.
Piece = tuple[int, int, int]


class Bins:
    """Bins of one capacity, with a tournament tree over the room they have left.

    Each inner node holds the most room among the bins below it, so the first
    bin that has room for a piece is found, and updated, in log(bins) steps.
    """

    def __init__(self, count: int, capacity: int):
        self.leaves = 1 << max(0, count - 1).bit_length()
        self.room = [capacity] * (2 * self.leaves)
        self.pieces: list[list[Piece]] = [[] for _ in range(self.leaves)]

    def put(self, piece: Piece) -> None:
        node, room = 1, self.room
        while node < self.leaves:
            node *= 2
            node += room[node] < piece[2]
        self.pieces[node - self.leaves].append(piece)
        room[node] -= piece[2]
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])


def first_fit_decreasing(lengths: list[int], capacity: int) -> list[list[Piece]]:
    """Sequences of pieces that hold every token of the documents once.

    Documents are cut at ``capacity``; the rest go, longest first, into the first
    sequence with room. What room is then left is filled from the emptiest
    sequences, whose pieces may be cut again. At most one sequence stays short;
    it is cut at powers of two, which need no padding.
    """
    full = [[(d, at, capacity)] for d, n in enumerate(lengths) for at in range(0, n - capacity + 1, capacity)]
    rest = sorted(((d, n - n % capacity, n % capacity) for d, n in enumerate(lengths) if n % capacity), key=lambda p: -p[2])
    bins = Bins(len(rest), capacity)
    for piece in rest:
        bins.put(piece)
    left = sorted(((sum(p[2] for p in b), b) for b in bins.pieces if b), key=lambda x: -x[0])
    while len(left) > 1:
        size, target = left.pop(0)
        while size < capacity and left:
            d, at, n = left[-1][1].pop()
            take = min(n, capacity - size)
            target.append((d, at, take))
            size += take
            if take < n:
                left[-1][1].append((d, at + take, n - take))
            if not left[-1][1]:
                left.pop()
        if size < capacity:
            left = [(size, target)]
        else:
            full.append(target)
    for _, pieces in left:
        size = sum(p[2] for p in pieces)
        for power in (1 << b for b in reversed(range(size.bit_length())) if size >> b & 1):
            short: list[Piece] = []
            while power:
                d, at, n = pieces.pop()
                take = min(n, power)
                short.append((d, at, take))
                power -= take
                if take < n:
                    pieces.append((d, at + take, n - take))
            full.append(short)
    return full


def pack(docs: DataFrame, path: str, end_id: int, capacity: int = 4096, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Tokenize texts and pack them into sequences of at most ``capacity`` tokens.

    ``path`` is a tokenizers file that drops white space between words; each
    document ends with ``end_id``. Returns one row per piece: doc_id, start (the
    document's tokens before it), ids (little-endian unsigned 32-bit integers),
    doc_tokens, sequence_id and offset in the sequence. All sequences are full or
    have a power of two as length.

    Documents are dealt out at random and packed in groups of about
    ``group_tokens`` tokens; a group is all that a task holds. The order inside a
    partition follows a hash, so a task that runs again packs alike. Null and
    empty texts are documents of one token. Repeated rows and rows without a
    doc_id are packed like others.
    """

    def packed(rows: list[tuple[int | None, bytes]], base: int) -> pa.RecordBatch:
        lengths, out = [len(ids) // 4 for _, ids in rows], []
        for i, sequence in enumerate(first_fit_decreasing(lengths, capacity)):
            offset = 0
            for d, at, n in sequence:
                out.append((rows[d][0], at, rows[d][1][4 * at : 4 * (at + n)], lengths[d], base + i, offset))
                offset += n
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
        names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        base, held, rows = TaskContext.get().partitionId() << 40, 0, []
        for batch in batches:
            for some in slices(batch):
                flat, ends = word_bpe(path).encode(some["text"])
                for doc_id, a, b in zip(some["doc_id"].to_pylist(), ends[:-1], ends[1:]):
                    rows.append((doc_id, flat[a:b].astype("<u4").tobytes() + end))
                held += len(flat) + len(some)
                if held >= group_tokens:
                    yield packed(rows, base)
                    base, held, rows = base + held, 0, []
        if rows:
            yield packed(rows, base)

    texts = docs.select(F.col("doc_id").cast("bigint"), "text").withColumn("deal", F.xxhash64(F.lit("deal"), "doc_id", "text"))
    dealt = texts.repartition("deal").sortWithinPartitions("deal")
    return dealt.select("doc_id", "text").mapInArrow(run, SCHEMA)
