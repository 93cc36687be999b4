"""Groups of documents whose 64-bit SimHash fingerprints differ in few bits.

Fingerprints are compared in blocks that are stored by bit: a plane holds one bit of
64 fingerprints in each machine word. One exclusive-or thus finds the differing bits of
64 pairs, and a counter that is kept by bit as well adds them up with carries. Words
whose pairs all exceed the radius are given up at once, mostly after a third of the planes.

Which blocks meet follows from the pigeonhole principle: cut 64 bits into more parts
than may differ, and two linked fingerprints agree in at least one part. With more
fingerprints the parts get smaller and several must agree, so blocks keep their size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossmark.llm.hashing import small_batches
from crossmark.llm.linking import connected_components
from crossmark.llm.storage import Workspace

_BITS = 64
_SEED = 42
_ONES = np.uint64(0xFFFFFFFFFFFFFFFF)
_BLOCK_ROWS = 8192
_QUERIES = 256
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None, words: int = 4) -> int:
    """The SimHash of a text's runs of ``words`` words; 0 without words.

    Runs are hashed with XXH64 as UTF-8 joined by spaces, repeated ones each time. A bit is
    set if more than half of the hashes have it.
    """
    parts = (text or "").encode().translate(_LOWER).split()
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts])
    run = min(words, len(parts))
    starts, stops = [0, *ends[: len(parts) - run].tolist()], (ends[run - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    set_bits, n = np.zeros(_BITS, np.int64), len(starts)
    for at in range(0, n, 1 << 16):  # bounds the table of bits of a long text
        hashes = np.array([digest(line[a:b], _SEED) for a, b in zip(starts[at : at + (1 << 16)], stops[at : at + (1 << 16)])], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view("<u8")[0])


def _fingerprints(words: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch, "text"):
                prints = np.array([fingerprint(t.as_py(), words) for t in part.column("text")], np.uint64)
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(prints.view(np.int64))], ["key", "print"])

    return scan


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """``planes[b, w]`` holds bit ``b`` of the fingerprints ``64 w`` to ``64 w + 63``; room left over repeats the last one."""
    full = np.concatenate([prints, np.repeat(prints[-1:], -len(prints) % _BITS)])
    bits = np.unpackbits(full.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")


def near_rows(planes: np.ndarray, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Query numbers and row numbers of all pairs that differ in at most ``radius`` bits.

    The counter of a pair starts so high that it overflows at ``radius + 1``.
    """
    digits = int(radius).bit_length()
    start = (1 << digits) - 1 - radius
    query, word = (x.ravel() for x in np.indices((len(queries), planes.shape[1])))
    counter = [np.full(len(query), _ONES if start >> d & 1 else 0, np.uint64) for d in range(digits)]
    far = np.zeros(len(query), np.uint64)
    for b in range(_BITS):
        flipped = np.uint64(0) - (queries >> np.uint64(b) & np.uint64(1))  # the query's bit in all places
        carry = planes[b][word] ^ flipped[query]
        for d in range(digits):
            counter[d], carry = counter[d] ^ carry, counter[d] & carry
        far |= carry
        if b % 4 == 3:
            open_ = far != _ONES
            if not open_.all():
                query, word, far, counter = query[open_], word[open_], far[open_], [c[open_] for c in counter]
                if not len(query):
                    break
    near = np.unpackbits((~far).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    found, place = np.nonzero(near)
    return query[found], word[found] * _BITS + place


def joining(group: np.ndarray, one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the links ``(one, other)`` are enough to join what they join, and the groups after that."""
    used = []
    while True:
        ends = np.sort(np.stack([group[one], group[other]]), axis=0)
        apart = np.flatnonzero(ends[0] != ends[1])
        if not len(apart):
            return np.array(used, np.int64), group
        upper, first = np.unique(ends[1][apart], return_index=True)
        used += apart[first].tolist()
        root = np.arange(len(group))
        root[upper] = ends[0][apart[first]]  # always a smaller number, so there is no circle
        while (root != root[root]).any():
            root = root[root]
        group = root[group]


def _links(radius: int):
    """Links that connect all near fingerprints of one tile; a link between joined ones adds nothing and is left out."""

    def link(tile: pa.Table) -> pa.Table:
        prints, second = tile.column("print").to_numpy(), tile.column("second").to_numpy()
        both_sides = second.any()
        asked, held = (np.flatnonzero(~second), np.flatnonzero(second)) if both_sides else (np.arange(len(prints)),) * 2
        ends = [np.zeros((0, 2), np.int64)]
        if len(asked):
            planes, group = bit_planes(prints[held].view(np.uint64)), np.arange(len(prints))
            for at in range(0, len(asked), _QUERIES):
                some = asked[at : at + _QUERIES]
                query, row = near_rows(planes, prints[some].view(np.uint64), radius)
                one, other = some[query], held[np.minimum(row, len(held) - 1)]
                used, group = joining(group, one, other)
                ends.append(np.stack([prints[one[used]], prints[other[used]]], axis=1))
        found = np.concatenate(ends)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return link


def _keys(rows: int, radius: int) -> list[list[tuple[int, int]]]:
    """For each key, the runs of bits ``(first, count)`` it is made of; linked fingerprints agree in at least one key."""
    if rows <= _BLOCK_ROWS:
        return [[]]
    wanted = (rows // _BLOCK_ROWS).bit_length()
    for agree in range(1, 4):
        parts = radius + agree
        edges = np.linspace(0, _BITS, parts + 1).astype(int).tolist()
        least = agree * (_BITS // parts)
        if least >= wanted or agree == 3:
            break
    each = min(-(-wanted // agree), _BITS // parts)
    return [[(edges[p], each) for p in chosen] for chosen in combinations(range(parts), agree)]


def simhash_groups(
    documents: DataFrame, words: int = 4, radius: int = 4, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key, fingerprint, component_id`` for every document.

    Words end at ASCII white space, and A-Z count as lower case. Two documents are linked if their
    fingerprints differ in at most ``radius`` bits; ``component_id`` is the smallest key that
    links lead to. Null and empty texts have fingerprint 0, which is linked like any other. A
    repeated row is a document of its own. Rows without a key take part in links, and their
    ``component_id`` is null only if no linked row has a key.
    """
    work = Workspace(documents.sparkSession, "simhash-groups")
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    printed = work.store(rows.mapInArrow(_fingerprints(words), "key long, print long"))
    different = work.store(printed.groupBy("print").agg(F.min("key").alias("low")))

    keys = []
    for number, parts in enumerate(_keys(different.count(), radius)):
        value = F.lit(number).cast("long")
        for first, count in parts:
            value = value * (1 << count) + F.shiftrightunsigned("print", first).bitwiseAND((1 << count) - 1)
        keys.append(value)
    listed = different.select("print", F.explode(F.array(*keys)).alias("part"))
    blocks = listed.groupBy("part").agg(F.ceil(F.count("*") / _BLOCK_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    tiles = (
        listed.join(blocks, "part")
        .withColumn("own", own)
        .select("part", "print", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select(
            "part", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "print",
            (F.col("own") > F.col("other")).alias("second"),
        )
    )
    links = work.store(tiles.groupBy("part", "low", "high").applyInArrow(_links(radius), "a long, b long"))
    groups = connected_components(work, links)
    named = different.join(groups.withColumnRenamed("id", "print"), "print", "left").select(
        "print", "low", F.coalesce("component", "print").alias("component")
    )
    lowest = named.groupBy("component").agg(F.min("low").alias("component_id"))
    of_print = named.join(lowest, "component").select("print", "component_id")
    return printed.join(of_print, "print").select(
        F.col("key").alias(key), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )
