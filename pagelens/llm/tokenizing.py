"""Token ids of many texts at once, from pieces that are encoded once per batch.

Natural text repeats its words. A batch of texts is cut into pieces that no token
reaches across, each distinct piece is encoded, and the ids are put together by
array operations. What a task holds is bounded by the size of a slice.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer

SLICE_BYTES = 8 << 20

# Flat ids of several pieces or texts, and where each begins and ends in them.
Ids = tuple[np.ndarray, np.ndarray]


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices of about SLICE_BYTES of text."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(sizes) // SLICE_BYTES
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
    return (batch.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)


def byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write a printable Latin-1 byte as itself and number
    the others from U+0100."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}


def listed(ids: list[list[int]]) -> Ids:
    """Lists of ids as flat ids."""
    ends = np.zeros(len(ids) + 1, np.int64)
    np.cumsum([len(i) for i in ids], out=ends[1:])
    return np.fromiter((i for own in ids for i in own), np.uint32, ends[-1]), ends


def from_pieces(pieces: pa.Array, ends: np.ndarray, encode: Callable[[pa.Array], Ids]) -> Ids:
    """The ids of texts whose pieces follow each other: text i has the pieces
    ``ends[i]`` to ``ends[i + 1]``. ``encode`` gets the distinct pieces."""
    coded = pieces.dictionary_encode()
    flat, at = encode(coded.dictionary)
    index = coded.indices.to_numpy()
    sizes = np.diff(at)[index]
    done = np.zeros(len(index) + 1, np.int64)
    np.cumsum(sizes, out=done[1:])
    return flat[np.repeat(at[index] - done[:-1], sizes) + np.arange(done[-1])], done[ends]


def as_binary(ids: Ids) -> pa.Array:
    """One binary value per text: little-endian unsigned 32-bit integers."""
    flat, ends = ids
    buffers = [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(flat.astype("<u4"))]
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, buffers)


class WordBPE:
    """Encoder for BPE vocabularies whose words end in ``</w>``, in lower case and
    without white space, as a file of the tokenizers library describes them.

    A word's last character and its end are one symbol there. Here a null
    character marks the end; the first merges join it to what precedes it.
    """

    END = "\0"

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.added = [t["content"] for t in spec["added_tokens"]]
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        byte_of = byte_of_symbol()
        ranks = {}
        for token, i in spec["model"]["vocab"].items():
            if token not in self.added:
                word = token.removesuffix("</w>")
                ranks[bytes(byte_of[c] for c in word) + self.END.encode() * (word != token)] = i
        self.line = ranks[b"\n"]
        self.bpe = tiktoken.Encoding("words", pat_str=r"[^\x00\n]+\x00|\n", mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: pa.Array) -> Ids:
        """The ids of whole texts; null counts as empty."""
        texts = pc.fill_null(texts, "")
        codes = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        if ((codes >= 0x1C) & (codes <= 0x1F) | (codes == 0)).any():  # white space to Arrow alone; the mark of an end
            return self._by_library(texts.to_pylist())
        words = pc.utf8_split_whitespace(texts)
        words = pc.list_flatten(words), np.r_[0, np.cumsum(pc.list_value_length(words).to_numpy())]
        return from_pieces(*words, self._distinct)

    def _by_library(self, texts: list[str]) -> Ids:
        return listed([e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    def _distinct(self, words: pa.Array) -> Ids:
        """The ids of words without white space, all in one call."""
        words = words.to_pylist()
        special = [i for i, w in enumerate(words) if "<" in w and any(a in w for a in self.added)]
        if special:
            return self._by_library(words)
        plain = (w.lower() if w.isascii() else "".join(map(str.lower, unicodedata.normalize("NFC", w))) for w in words)
        marked = self.words.sub(lambda m: m[0] + self.END, "\n".join(plain) + "\n")
        ids = np.array(self.bpe.encode_ordinary(marked), np.uint32)
        ends = np.flatnonzero(ids == self.line)
        return np.delete(ids, ends), np.r_[0, ends - np.arange(len(ends))]


@lru_cache(1)
def word_bpe(path: str) -> WordBPE:
    """A worker's encoder, kept between tasks."""
    return WordBPE(path)
