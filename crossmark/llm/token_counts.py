"""Token counts of the sections of documents, from one encoding of each whole document.

Encoding sections one by one gives other tokens than the document has, because
tokens may span a border. Here a document is encoded once, each token gets its
character span, and the spans are joined to the sections' intervals. A token
that crosses a border counts for the section that holds its first character, so
a document's counts always add up to its number of tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossmark.llm.byte_bpe import encode_text, encoding


def token_starts(text: str, ids: np.ndarray, token_bytes: np.ndarray) -> np.ndarray:
    """The character position at which each token begins.

    A token that begins inside a character's bytes begins at that character.
    """
    begins = np.cumsum(token_bytes[ids]) - token_bytes[ids]
    if text.isascii():
        return begins
    raw = np.frombuffer(text.encode(), np.uint8)
    return (np.cumsum((raw & 0xC0) != 0x80) - 1)[begins]


def line_sections(text: str) -> np.ndarray:
    """Start of each line; a line feed belongs to the line that it ends."""
    starts, at = [0], text.find("\n")
    while 0 <= at < len(text) - 1:
        starts.append(at + 1)
        at = text.find("\n", at + 1)
    return np.array(starts)


def section_token_counts(documents: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of every line of every document.

    Returns ``key, section, start_char, end_char, n_tokens, doc_tokens``, one row
    per line, lines counted from 0 and ``end_char`` exclusive. A null or empty
    text is one empty section without tokens. Repeated rows are counted each.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoding(ranks)
        size = np.array([len(b) for b in enc.token_byte_values()], np.int64)
        by_id = np.zeros(enc.n_vocab, np.int64)
        by_id[[enc.encode_single_token(b) for b in enc.token_byte_values()]] = size
        names = ["key", "section", "start_char", "end_char", "n_tokens", "doc_tokens"]
        for batch in batches:
            rows: list[list[np.ndarray]] = []
            for i, value in enumerate(batch.column("text")):
                whole = value.as_py() or ""
                ids = encode_text(enc, whole)
                starts = line_sections(whole)
                held = np.searchsorted(starts, token_starts(whole, ids, by_id), side="right") - 1
                n = len(starts)
                rows.append(
                    [
                        np.full(n, i),
                        np.arange(n),
                        starts,
                        np.append(starts[1:], len(whole)),
                        np.bincount(held, minlength=n),
                        np.full(n, len(ids)),
                    ]
                )
            if rows:
                source, *columns = (np.concatenate(x) for x in zip(*rows))
                keys = batch.column("key").take(pa.array(source))
                yield pa.RecordBatch.from_arrays([keys, *(pa.array(c, pa.int64()) for c in columns)], names)

    kind = documents.schema[key].dataType.simpleString()
    counted = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        count, f"key {kind}, section long, start_char long, end_char long, n_tokens long, doc_tokens long"
    )
    return counted.withColumnRenamed("key", key)
