"""Groups of documents whose word n-gram sets have a high Jaccard similarity.

A set's members are put in one order for all sets: rare ones first. Two similar
sets then share a member among their first few, so only those enter the inverted
index. The order comes from counts of all documents in a table of hashed members
of fixed size; any order gives the same result, a good one gives short lists.
How lists are skipped by position, and how near copies take over each other's
answers, is told in :mod:`crossmark.llm.linking`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossmark.llm.hashing import mix, shingle_hashes, small_batches, utf8, word_hashes
from crossmark.llm.linking import IdFilter, linked_groups, with_texts
from crossmark.llm.storage import Workspace

_COUNT_BITS = 22
_SKETCH_BITS = 1024
_SLICES = 64


def _sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    return shingle_hashes(*word_hashes(*utf8(texts)), words)


def _set_id(members: np.ndarray) -> int:
    """One value for equal sets, from the sum of their members' remixed hashes."""
    return int(mix(members ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).astype(np.int64)) if len(members) else 0


def _sketch(members: np.ndarray) -> bytes:
    """For each of ``_SKETCH_BITS`` places whether an odd number of members falls there.

    A member that only one of two sets has changes one bit, so the sets differ in at least as
    many members as their sketches differ in bits.
    """
    return np.packbits(np.bincount((members % np.uint64(_SKETCH_BITS)).astype(np.int64), minlength=_SKETCH_BITS) & 1).tobytes()


def _near_enough(percent: int):
    """Those pairs whose sketches don't rule out the similarity."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                bits = [np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u8").reshape(batch.num_rows, -1) for c in ("sketch_a", "sketch_b")]
                apart = np.bitwise_count(bits[0] ^ bits[1]).sum(1, dtype=np.int64)
                members = batch.column("size_a").to_numpy().astype(np.int64) + batch.column("size_b").to_numpy()
                yield batch.select(["a", "b"]).filter(pa.array(apart * (100 + percent) <= members * (100 - percent)))

    return scan


def _facts_and_counts(words: int):
    """Each document's set size, set id and sketch; after them the task's member counts, in slices."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "size", "set_id", "sketch", "slice", "counts"]
        counts, key_type = np.zeros(1 << _COUNT_BITS, np.uint32), None
        for batch in batches:
            key_type = batch.column("key").type
            for part in small_batches(batch, "text"):
                sets = _sets(part.column("text"), words)
                members = np.concatenate([*sets, np.zeros(0, np.uint64)]) >> np.uint64(64 - _COUNT_BITS)
                counts += np.bincount(members.astype(np.int64), minlength=len(counts)).astype(np.uint32)
                n = len(sets)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("key"),
                        pa.array([len(s) for s in sets], pa.int32()),
                        pa.array([_set_id(s) for s in sets], pa.int64()),
                        pa.array([_sketch(s) for s in sets], pa.binary()),
                        pa.nulls(n, pa.int32()),
                        pa.nulls(n, pa.binary()),
                    ],
                    names,
                )
        if key_type is not None:
            slices = [x.tobytes() for x in np.minimum(counts, 255).astype(np.uint8).reshape(_SLICES, -1)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.nulls(_SLICES, key_type),
                    pa.nulls(_SLICES, pa.int32()),
                    pa.nulls(_SLICES, pa.int64()),
                    pa.nulls(_SLICES, pa.binary()),
                    pa.array(range(_SLICES), pa.int32()),
                    pa.array(slices, pa.binary()),
                ],
                names,
            )

    return scan


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, part in zip(batch.column("slice").to_pylist(), batch.column("counts")):
            part = np.frombuffer(part.as_buffer(), np.uint8).astype(np.uint64)
            total[k] = total[k] + part if k in total else part
    classes = [np.minimum(2 * np.log2(1.0 + x), 127).astype(np.uint8).tobytes() for x in total.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(classes, pa.binary())], ["slice", "classes"])


def _index_rows(words: int, percent: int, classes: np.ndarray):
    """The first members of each set, each with the set's size and the members before it."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in small_batches(batch, "text"):
                keys, ids, sizes = [np.zeros(0, np.uint64)], [], []
                for members in _sets(part.column("text"), words):
                    set_id = _set_id(members)
                    if not len(members) or set_id in seen:
                        continue
                    seen.add(set_id)
                    rank = classes[members >> np.uint64(64 - _COUNT_BITS)].astype(np.uint64) << np.uint64(56)
                    first = len(members) - -(-percent * len(members) // 100) + 1
                    keys.append(np.sort(rank | (members >> np.uint64(8)))[:first])
                    ids.append(set_id)
                    sizes.append(len(members))
                lengths = [len(k) for k in keys[1:]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate(keys).view(np.int64)),
                        pa.array(np.repeat(np.array(ids, np.int64), lengths)),
                        pa.array(np.repeat(np.array(sizes, np.int32), lengths)),
                        pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in lengths] or [np.zeros(0, np.int32)])),
                    ],
                    ["key", "id", "size", "pos"],
                )

    return scan


def _similar(words: int, percent: int):
    """Those pairs of texts whose sets reach the similarity."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch, "text_a"):
                keep = []
                for x, y in zip(_sets(part.column("text_a"), words), _sets(part.column("text_b"), words)):
                    both = len(x) + len(y) - len(np.union1d(x, y))
                    keep.append(100 * both >= percent * (len(x) + len(y) - both))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return scan


def ngram_groups(documents: DataFrame, words: int = 3, percent: int = 90, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_shingles, component_id`` for every document.

    A document's set holds its distinct runs of ``words`` words, A-Z in lower case
    and cut at ASCII white space; a shorter text is one run. Two documents are
    linked when ``100 * |both| >= percent * |either|``. ``component_id`` is the
    smallest key that links lead to. A document without words, null texts
    included, is linked with nothing. Repeated rows count as equal documents;
    rows without a key get a component of their own.
    """
    work = Workspace(documents.sparkSession, "ngram-join")
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    scanned = work.store(
        rows.mapInArrow(_facts_and_counts(words), "key long, size int, set_id long, sketch binary, slice int, counts binary")
    )
    sums = scanned.where("slice is not null").select("slice", "counts").repartition(_SLICES, "slice")
    classes = np.zeros((_SLICES, (1 << _COUNT_BITS) // _SLICES), np.uint8)
    for row in sums.mapInArrow(_add_up, "slice int, classes binary").collect():
        classes[row["slice"]] = np.frombuffer(row["classes"], np.uint8)
    classes = classes.ravel()
    facts = scanned.where("slice is null").select("key", "size", "set_id")
    holders = work.store(facts.where("size > 0").groupBy("set_id").agg(F.min("key").alias("key")))
    sketches = scanned.where("size > 0").select("set_id", "size", "sketch").dropDuplicates(["set_id"])
    index = rows.select("text").mapInArrow(_index_rows(words, percent, classes), "key long, id long, size int, pos int")

    def check(pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            of_side = sketches.select(*(F.col(c).alias(n) for c, n in (("set_id", side), ("size", f"size_{side}"), ("sketch", f"sketch_{side}"))))
            pairs = pairs.join(of_side, side)
        pairs = work.store(pairs.mapInArrow(_near_enough(percent), "a long, b long"))
        asked = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        asked = work.store(holders.join(asked, "set_id"))
        near = IdFilter(asked.select(F.xxhash64("key").alias("place")))

        def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                passed = near.passes(batch.column("place").to_numpy())
                yield batch.select(["key", "text"]).filter(pa.array(passed))

        kept = rows.select("key", "text", F.xxhash64("key").alias("place")).mapInArrow(wanted, "key long, text string")
        texts = work.store(kept.join(asked, "key").select(F.col("set_id").alias("id"), "text").dropDuplicates(["id"]))
        return with_texts(pairs, texts).mapInArrow(_similar(words, percent), "a long, b long")

    groups = linked_groups(work, index, percent, check)
    named = holders.join(groups.withColumnRenamed("id", "set_id"), "set_id", "left").select(
        "set_id", "key", F.coalesce("component", "set_id").alias("component")
    )
    lowest = named.groupBy("component").agg(F.min("key").alias("component_id"))
    of_set = named.join(lowest, "component").select("set_id", "component_id")
    return facts.join(of_set, "set_id", "left").select(
        F.col("key").alias(key),
        F.col("size").cast("long").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id"),
    )
