"""Packing tokenised documents into training sequences of a fixed length.

Documents are cut into pieces of at most one sequence. How to combine pieces is
a cutting-stock problem over the histogram of their lengths: a linear program
chooses how often to use each pattern (a multiset of length classes that fits a
sequence), and new patterns are found by a knapsack over the program's prices
(column generation). The program's size depends on the number of length classes
alone, so it is the same small task for any number of documents. The rounded
patterns are then filled with the pieces by their rank within their class, which
Spark does in parallel.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crossmark.llm.storage import Workspace

VOCABULARY = "word_bpe_49k.json"
CLASSES = 128
#: The program stops when its cost is this close to the proven least one.
GAP = 1e-3
#: Share of the best prices so far in the prices that new patterns are sought for.
CALM = 0.8
#: Words whose ids a worker keeps, about 200 MB.
_KNOWN_WORDS = 1_000_000


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's content; by default the one in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Token ids of texts, word by word, for tokenizers that never join tokens over white space.

    Frequent words are encoded once. Ids are kept as little-endian unsigned
    32-bit values.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        words = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.known) > _KNOWN_WORDS:
            self.known.clear()
        new = list(set().union(*words).difference(self.known))
        for word, got in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[word] = struct.pack(f"<{len(got.ids)}I", *got.ids)
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    return WordEncoder(definition)


def length_classes(histogram: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """For each length, the largest length of its class.

    Classes hold equal shares of the summed square roots of the counts, which
    keeps the tokens lost by rounding up to the class low.
    """
    weight = np.cumsum(np.sqrt(histogram))
    share = np.ceil(weight / max(weight[-1], 1) * classes - 1e-9)
    present = np.flatnonzero(histogram)
    last = {s: n for n, s in zip(present, share[present])}
    out = np.zeros(len(histogram), np.int64)
    out[present] = [last[s] for s in share[present]]
    return out


def best_pattern(widths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The multiset of widths with the greatest total price that fits the capacity."""
    best = np.zeros((len(widths) + 1, capacity + 1))
    for i, (w, price) in enumerate(zip(widths, prices)):
        rows = -(-(capacity + 1) // w)
        table = np.full(rows * w, -np.inf)
        table[: capacity + 1] = best[i]
        steps = np.arange(rows)[:, None] * price
        table = np.maximum.accumulate(table.reshape(rows, w) - steps, axis=0) + steps
        best[i + 1] = table.ravel()[: capacity + 1]
    counts, left = np.zeros(len(widths)), capacity
    for i in range(len(widths) - 1, -1, -1):
        while widths[i] <= left and best[i + 1][left] > best[i][left] + 1e-12:
            counts[i] += 1
            left -= widths[i]
    return best[-1][capacity], counts


def cutting_stock(widths: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per column) and how often to use each, covering the demand.

    Column generation by the revised simplex method, rounded down; what rounding
    leaves open is packed largest first.
    """
    n = len(widths)
    patterns = np.diag((capacity // widths).astype(float))
    inverse = np.diag(1 / np.diag(patterns))
    used = inverse @ demand
    least, centre = 0.0, inverse.sum(axis=0)
    while used.sum() > least * (1 + GAP):
        duals = inverse.sum(axis=0)
        prices = np.maximum(duals, 0)
        for asked in (CALM * centre + (1 - CALM) * prices, prices):  # prices that jump less need fewer rounds
            value, column = best_pattern(widths, asked, capacity)
            bound = asked @ demand / max(value, 1)  # no covering uses fewer sequences
            if bound > least:
                least, centre = bound, asked
            if duals @ column > 1 + 1e-9:
                break
        else:
            break
        step = inverse @ column
        ratio = np.where(step > 1e-9, used / np.maximum(step, 1e-9), np.inf)
        leaves = int(ratio.argmin())
        used = np.maximum(used - ratio[leaves] * step, 0)
        used[leaves] = ratio[leaves]
        pivot = inverse[leaves] / step[leaves]
        inverse = inverse - np.outer(step, pivot)
        inverse[leaves] = pivot
        patterns[:, leaves] = column
    times = np.floor(used + 1e-6).astype(np.int64)
    rest = np.maximum(demand - patterns.astype(np.int64) @ times, 0)
    more, more_times = [], []
    while rest.any():
        pattern, left = np.zeros(n, np.int64), capacity
        for i in np.argsort(-widths):
            pattern[i] = min(rest[i], left // widths[i])
            left -= pattern[i] * widths[i]
        held = pattern > 0
        more.append(pattern)
        more_times.append(int((rest[held] // pattern[held]).min()))
        rest = rest - pattern * more_times[-1]
    columns = np.column_stack([patterns.astype(np.int64), *more]) if n else np.zeros((0, 0), np.int64)
    return columns, np.concatenate([times, np.array(more_times, np.int64)])


@dataclass
class Plan:
    """Where the piece of each length and rank goes.

    Pieces stand in one line, ordered by length. ``first[n]`` is the place of the
    first piece of length ``n``; the places from ``begins[i]`` on fill the
    sequences from ``sequence[i]`` on with ``each[i]`` pieces each.
    """

    first: np.ndarray
    begins: np.ndarray
    each: np.ndarray
    sequence: np.ndarray

    def sequences(self, length: np.ndarray, rank: np.ndarray) -> np.ndarray:
        place = self.first[length] + rank
        i = np.searchsorted(self.begins, place, side="right") - 1
        return self.sequence[i] + (place - self.begins[i]) // self.each[i]


def plan_sequences(histogram: np.ndarray, capacity: int) -> Plan:
    """``histogram[n]``: the number of pieces of length ``n``."""
    top = length_classes(histogram)
    widths = np.unique(top[histogram > 0])
    demand = np.array([histogram[top == w].sum() for w in widths], np.int64)
    patterns, times = cutting_stock(widths, demand, capacity)
    start = np.concatenate([[0], np.cumsum(times)])
    first = np.zeros(len(histogram), np.int64)
    begins, each, sequence, place = [], [], [], 0
    for i, w in enumerate(widths):
        own = np.flatnonzero((top == w) & (histogram > 0))
        first[own] = place + np.cumsum(histogram[own]) - histogram[own]
        for p in np.flatnonzero((patterns[i] > 0) & (times > 0)):
            begins.append(place)
            each.append(patterns[i, p])
            sequence.append(start[p])
            place += patterns[i, p] * times[p]
    return Plan(first, np.array(begins, np.int64), np.array(each, np.int64), np.array(sequence, np.int64))


def _cut(definition: str, end_id: int, capacity: int):
    """The pieces of every document: full sequences, then the rest."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition)
        part, met = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = batch.slice(at, 200)
                out = []
                for i, ids in enumerate(encoder.encode([t or "" for t in rows.column("text").to_pylist()])):
                    ids += end
                    for begin in range(0, len(ids), 4 * capacity):
                        piece = ids[begin : begin + 4 * capacity]
                        length = len(piece) // 4
                        out.append((i, begin // 4, length, zlib.crc32(piece), len(ids) // 4, met[length]))
                        met[length] += 1
                columns = np.array(out, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [rows.column("key").take(pa.array(columns[0])), *map(pa.array, columns[1:]), pa.array(np.full(len(out), part))],
                    ["key", "start", "length", "ids_crc32", "doc_tokens", "nth", "part"],
                )

    return scan


def pack_documents(
    documents: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 4096, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is a definition from :func:`read_tokenizer`; ``end_id`` ends each
    document. Returns one row per piece: ``key, start, length`` (the span of the
    document's ids), ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    values), ``doc_tokens``, ``sequence_id`` and ``offset`` (the piece's place in
    the sequence, without gaps from 0). Null texts count as empty and give the end
    token alone. Repeated rows are packed each.
    """
    work = Workspace(documents.sparkSession, "packing")
    kind = documents.schema[key].dataType.simpleString()
    pieces = work.store(
        documents.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
            _cut(tokenizer, end_id, capacity),
            f"key {kind}, start long, length long, ids_crc32 long, doc_tokens long, nth long, part long",
        )
    )
    by_part = work.store(pieces.groupBy("length", "part").count())
    histogram = np.zeros(capacity + 1, np.int64)
    for row in by_part.groupBy("length").agg(F.sum("count").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    plan = plan_sequences(histogram, capacity)

    @F.arrow_udf("long")
    def sequence_of(length: pa.Array, rank: pa.Array) -> pa.Array:
        return pa.array(plan.sequences(length.to_numpy(), rank.to_numpy()))

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    placed = pieces.join(before, ["length", "part"]).withColumn("sequence_id", sequence_of("length", F.col("before") + F.col("nth")))
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "key", "start", "part", "nth")
    return placed.select(
        F.col("key").alias(key),
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        (F.sum("length").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")).alias("offset"),
    )
