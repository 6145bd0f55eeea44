"""Byte-level BPE over whole corpora: encoding by forced boundaries, and decoding.

A merge joins two neighbouring tokens into a longer token, so no merge ever
crosses a pair of bytes that occurs inside no token of the vocabulary. Such a pair
marks a certain cut: the fragments on both sides are encoded on their own, and
their ids are joined.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelens.llm.tokenizing import Ids, as_binary, byte_of_symbol, from_pieces, listed, slices

# How texts are first split into words, none of which shares a token with the next.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space beyond ASCII, in UTF-8. (All of U+2000 to U+203F stands for its part of it.)
WIDE_SPACES = (b"\xc2\x85", b"\xc2\xa0", b"\xe1\x9a\x80", b"\xe2\x80", b"\xe2\x81\x9f", b"\xe3\x80\x80")


class ByteBPE:
    """Encoder and decoder for one byte-level BPE file of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte_of = byte_of_symbol()
        ranks = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in added}
        self.bpe = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=added)
        self.table = [b""] * (max([*ranks.values(), *added.values()]) + 1)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in added.items())]:
            self.table[i] = token
        self.added = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))).encode() or b"(?!)")
        self.cuts = self._cuts()
        self.cuts_after_ascii = self.cuts.copy()
        self.cuts_after_ascii[128 << 8 :] = False
        self.sizes = np.array([len(t) for t in self.table])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.joined = np.frombuffer(b"".join(self.table), np.uint8)

    def _cuts(self) -> np.ndarray:
        """For each pair of bytes, whether a text may be cut between them.

        The pair must occur inside no token. The rule that first splits a text
        into words looks at white space before a cut and at apostrophes, so
        those are no places to cut; nor is the inside of a character.
        """
        joined = np.zeros((256, 256), bool)
        for token in self.table:
            if len(token) > 1:
                b = np.frombuffer(token, np.uint8)
                joined[b[:-1], b[1:]] = True
        cuts = ~joined
        cuts[list(b" \t\n\r\x0b\x0c'")] = False
        cuts[:, 0x27] = False
        cuts[:, 0x80:0xC0] = False
        return cuts.ravel()

    def boundaries(self, data: bytes) -> np.ndarray:
        """Places where some text may be cut: forced, and outside added tokens."""
        b = np.frombuffer(data, np.uint8)
        cuts = self.cuts_after_ascii if any(s in data for s in WIDE_SPACES) else self.cuts
        at = np.flatnonzero(cuts[b[:-1].astype(np.uint16) << 8 | b[1:]]) + 1
        for token in self.added.finditer(data):
            at = at[(at <= token.start()) | (at >= token.end())]
        return at

    def encode(self, texts: pa.Array) -> Ids:
        """The ids of whole texts; null counts as empty."""
        texts = pc.fill_null(texts, "").cast(pa.binary())
        ends = _offsets(texts)
        data = texts.buffers()[2].to_pybytes()[ends[0] : ends[-1]] if ends[-1] > ends[0] else b""
        ends = ends - ends[0]
        edges = np.union1d(self.boundaries(data), ends).astype(np.int32)
        fragments = pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)])
        return from_pieces(fragments, np.searchsorted(edges, ends), self._distinct)

    def _distinct(self, fragments: pa.Array) -> Ids:
        return listed([self.bpe.encode(t, allowed_special="all") for t in fragments.cast(pa.string()).to_pylist()])

    def decode(self, ids: pa.Array) -> pa.Array:
        """The texts of ids; bytes that form no character become U+FFFD."""
        out = []
        for own in ids.to_pylist():
            own = np.frombuffer(own or b"", "<u4")
            sizes = self.sizes[own]
            done = np.cumsum(sizes)
            places = np.repeat(self.starts[own] - done + sizes, sizes) + np.arange(done[-1] if len(own) else 0)
            out.append(self.joined[places].tobytes().decode("utf-8", "replace"))
        return pa.array(out, pa.string())


def _offsets(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]


@lru_cache(1)
def byte_bpe(path: str) -> ByteBPE:
    """A worker's encoder, kept between tasks."""
    return ByteBPE(path)


def encode(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, ids): each whole text's token ids, as little-endian unsigned
    32-bit integers. ``path`` is a byte-level BPE file of the tokenizers library.

    Every row gets a result, repeated rows and rows without a doc_id included; a
    null or empty text has no ids. Strings of special tokens become those tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch):
                ids = as_binary(byte_bpe(path).encode(some["text"]))
                yield pa.RecordBatch.from_arrays([some["doc_id"], ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, ids binary")


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """(doc_id, ids, text): the texts of (doc_id, ids) as ``encode`` returns them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                some = batch.slice(at, 256)
                columns = [some["doc_id"], some["ids"], byte_bpe(path).decode(some["ids"])]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids binary, text string")
