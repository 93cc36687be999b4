"""Byte-level BPE encoding and decoding of texts of any length.

Encoding is a reduction over a tree of text halves. Leaves are encoded on their
own. Two neighbours are joined by encoding a window around their border again,
grown on both sides until it begins and ends where tokens can't depend on what
lies beyond. Such a place is a character that isn't white space followed by a
space or a line feed: no match of the split pattern spans it, so every matcher
starts a new match there, whatever came before. The result equals encoding the
whole text at once, with memory for matches bounded by the leaves and windows.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How a text is cut into pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
LEAF_CHARS = 1 << 15
_LEAF_IDS = 1 << 15
_BORDER = re.compile(r"(?<=\S)[ \n]")
#: White space as the split pattern understands it, in runs too long for its matcher.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


def read_ranks(path: str | None = None) -> bytes:
    """The rank file's content; by default the one in the folder ``TOKENIZER_DIR`` names.

    It is read where the job is planned and travels with the tasks (under 1 MB),
    so executors need no copy of the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "ranks",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
        special_tokens={},
    )


def _last_border(text: str, lo: int, hi: int) -> int:
    """The last place in ``(lo, hi)`` where a match must begin, or ``lo``."""
    width = 64
    while True:
        since = max(lo + 1, hi - width)
        found = [m.start() for m in _BORDER.finditer(text, since, hi)]
        if found or since == lo + 1:
            return found[-1] if found else lo
        width *= 2


def _encode_part(enc: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of ``text``; long white space goes past the matcher, which would run out of memory.

    The split pattern takes such a run as one match, but for its last character if text follows.
    """
    out, at = [], 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        out.append(enc.encode_to_numpy(text[at : run.start()]))
        out.append(np.array(enc._encode_single_piece(text[run.start() : end]), np.uint32))
        at = end
    out.append(enc.encode_to_numpy(text[at:]))
    return np.concatenate(out) if len(out) > 1 else out[0]


def encode_text(enc: tiktoken.Encoding, text: str, leaf: int = LEAF_CHARS) -> np.ndarray:
    """Token ids of ``text``, the same as encoding it in one piece."""

    def tree(lo: int, hi: int) -> np.ndarray:
        if hi - lo <= leaf:
            return _encode_part(enc, text[lo:hi])
        middle = (lo + hi) // 2
        left, right = tree(lo, middle), tree(middle, hi)
        found = _BORDER.search(text, middle, hi)
        end = found.start() if found else hi
        if end == middle:
            return np.concatenate([left, right])
        start = _last_border(text, lo, middle)
        again = len(_encode_part(enc, text[start:middle]))
        return np.concatenate(
            [
                left[: len(left) - again],
                _encode_part(enc, text[start:end]),
                right[len(_encode_part(enc, text[middle:end])) :],
            ]
        )

    return tree(0, len(text))


def decode_ids(enc: tiktoken.Encoding, ids: np.ndarray) -> bytes:
    """The bytes of ``ids``: those of its first half, then those of its second."""
    if len(ids) <= _LEAF_IDS:
        return enc.decode_bytes(ids.tolist())
    middle = len(ids) // 2
    return decode_ids(enc, ids[:middle]) + decode_ids(enc, ids[middle:])


def encode(text: Column, ranks: bytes) -> Column:
    """Token ids of a string column as ``array<int>``; null and empty texts give an empty array."""

    @F.arrow_udf("array<int>")
    def byte_bpe_encode(texts: pa.Array) -> pa.Array:
        enc = encoding(ranks)
        ids = [encode_text(enc, t.as_py() or "") for t in texts]
        offsets = np.zeros(len(ids) + 1, np.int32)
        np.cumsum([len(x) for x in ids], out=offsets[1:])
        values = np.concatenate([*ids, np.zeros(0, np.uint32)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))

    return byte_bpe_encode(text)


def decode(ids: Column, ranks: bytes) -> Column:
    """The bytes that an ``array<int>`` column of token ids stands for; null gives null."""

    @F.arrow_udf("binary")
    def byte_bpe_decode(lists: pa.Array) -> pa.Array:
        enc = encoding(ranks)
        return pa.array([None if not x.is_valid else decode_ids(enc, x.values.to_numpy()) for x in lists], pa.binary())

    return byte_bpe_decode(ids)
