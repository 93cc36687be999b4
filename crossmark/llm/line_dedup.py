"""Fuzzy line deduplication across documents.

Lines are compared in a normal form: lower case, digits as 0, no ASCII
punctuation, single spaces. Equal lines meet by a hash. Similar ones still share
many runs of 12 bytes, whether a few whole words or single letters were changed.
Each line is listed under 6 of its runs, those with the lowest hash in each of 6
classes (MinHash). It is listed with its SimHash of four-byte runs: lines that share a key are compared
only if these differ in few bits, and are links if their edit
similarity is high enough. One occurrence of each connected group of lines stays.

Meeting is a matter of chance: lines with some changed words are missed very
rarely, those with as many typing errors as 90 % similarity allows, spread over
all words, more often.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from crossmark.llm.hashing import mix, small_batches
from crossmark.llm.linking import IdFilter, linked_groups, with_texts
from crossmark.llm.storage import Workspace

#: Bytes of the runs that similar lines share: long enough to be rare in other lines.
RUN = 12
#: Runs under which a line is listed. More find more of the lines with many scattered changes.
KEYS = 6
#: Bits in which the SimHashes of similar lines may differ, of 128. Unlike lines differ in about 64.
PRINT_RADIUS = 36
#: Shares in which lines meet by their keys, and pairs their texts, one after another: only one share is shuffled at a time.
PASSES = 4
_PLACES = 1024
#: Characters from which on a pair of lines is compared by itself, as few others have its length.
_LONG = 2000
#: Most words of 64 characters, times different characters, of the pairs that are compared at once.
_CELLS = 1 << 22
#: Lines with fewer words and fewer letters are common phrases rather than copied passages, and always stay.
#: Letters count because some scripts have no spaces; digits don't, as lines of figures look alike in normal form.
LEAST_WORDS, LEAST_LETTERS = 5, 12
_DIGITS = bytes.maketrans(b"123456789", b"000000000")


def normal_lines(text: str, least_words: int) -> list[tuple[int, bytes]]:
    """Number and normal form of each line with enough words or letters."""
    out = []
    for i, line in enumerate(text.lower().encode().translate(_DIGITS, string.punctuation.encode()).split(b"\n")):
        words = line.split()
        if len(words) >= least_words or len(b"".join(words).replace(b"0", b"").decode()) >= LEAST_LETTERS:
            out.append((i, b" ".join(words)))
    return out


def _line_id(line: bytes) -> int:
    return xxhash.xxh3_64_intdigest(line) - (1 << 63)


def run_keys(lines: list[bytes], share: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of up to ``KEYS`` runs of ``RUN`` bytes of each line, and which of them exist.

    A line's runs are dealt to ``KEYS`` classes by hash, and the lowest hash of each class
    is a key. A line shorter than a run is one run, filled up with zeros. Long lines have
    their keys among the lowest ``1 / share`` of all hashes, so the others are looked at
    only where a class is still empty.
    """
    size = np.array([len(x) for x in lines], np.int64)
    raw = bytes(RUN).join(lines) + bytes(2 * RUN)
    begin = np.cumsum(size + RUN) - size - RUN
    eight = np.ndarray(len(raw) - 7, "<u8", raw, strides=1)
    runs = eight[: 8 - RUN] * np.uint64(0x9E3779B97F4A7C15)
    runs ^= runs >> np.uint64(32)
    runs += eight[RUN - 8 :]
    runs *= np.uint64(0xD6E8FEB86659FD93)
    runs ^= runs >> np.uint64(32)
    runs *= np.uint64(0xD6E8FEB86659FD93)
    place = np.flatnonzero(runs <= np.uint64(((1 << 64) - 1) // share))
    row = np.searchsorted(begin, place, side="right") - 1
    whole = place - begin[row] < np.maximum(size[row] - RUN + 1, 1)
    runs, row = runs[place[whole]], row[whole]
    none = np.uint64((1 << 64) - 1)
    low = np.full(len(lines) * KEYS, none)
    np.minimum.at(low, row * KEYS + (runs % np.uint64(KEYS)).astype(np.int64), runs)
    keys = low.reshape(-1, KEYS)
    rest = np.flatnonzero((keys == none).any(axis=1)) if share > 1 else []
    if len(rest):
        keys[rest] = run_keys([lines[i] for i in rest], 1)[0].view(np.uint64)
    return keys.view(np.int64), keys != none


def line_prints(lines: list[bytes]) -> np.ndarray:
    """A SimHash of 128 bits of each line's different runs of four bytes, as two integers.

    Each run counts for or against its place, so that runs which meet in a place by chance
    don't make long lines look alike.
    """
    sides = np.unpackbits(mix(np.arange(1, 2 * _PLACES + 1, dtype=np.uint64)).view(np.uint8)).reshape(_PLACES, 128)
    raw = b"\0\0\0".join([b"", *lines]) + bytes(3)  # each line has three zeros on either side
    row = np.repeat(np.arange(len(lines)), [len(x) + 3 for x in lines])
    runs = np.ndarray(len(row), "<u4", raw, strides=1) * np.uint32(2654435761)
    found = np.zeros((len(lines), _PLACES), np.float32)
    found[row, runs >> np.uint32(22)] = (runs >> np.uint32(20) & np.uint32(2)).astype(np.float32) - 1
    return np.packbits(found @ (2 * sides.astype(np.float32) - 1) > 0, axis=1).view("<i8")


def within_edits(a: str, b: str, most: int) -> bool:
    """Whether at most ``most`` inserted, deleted or replaced characters turn ``a`` into ``b``.

    Common ends are cut off; the rest is compared one column of the distance
    table at a time, a column being one large integer of bits. A column can lower
    the distance by one at most, so unlike texts are given up after a few columns.
    """
    end = min(len(a), len(b))
    lead = next((i for i in range(end) if a[i] != b[i]), end)
    a, b = a[lead:], b[lead:]
    end = min(len(a), len(b))
    tail = next((i for i in range(end) if a[-1 - i] != b[-1 - i]), end)
    a, b = a[: len(a) - tail], b[: len(b) - tail]
    if not a or not b:
        return len(a) + len(b) <= most
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    full, top = (1 << len(a)) - 1, 1 << len(a) - 1
    up, down, least = full, 0, len(a) - len(b)
    for c in b:
        same = places.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up = down | (full & ~(diagonal | up))
        right_down = up & diagonal
        least += 1 + bool(right_up & top) - bool(right_down & top)
        if least > most:
            return False
        right_up = (right_up << 1 | 1) & full
        right_down = right_down << 1 & full
        up = right_down | (full & ~(diagonal | right_up))
        down = right_up & diagonal
    return True


def edits_within(a: list[str], b: list[str], most: np.ndarray) -> np.ndarray:
    """:func:`within_edits` for many pairs at once, quickest if all texts are of similar length.

    A column of each pair's distance table is held in words of 64 differences between
    neighbouring cells. Cells further from the diagonal than the largest number of edits
    can't be part of a short way, so words that hold only such cells are left out.
    """
    size_a, size_b = (np.array([len(x) for x in side], np.int64) for side in (a, b))
    order = np.argsort(-size_b, kind="stable")  # pairs whose last column is done are at the end
    size_a, size_b = size_a[order], size_b[order]
    chars = [np.frombuffer("".join([side[i] for i in order]).encode("utf-32-le"), np.uint32) for side in (a, b)]
    code = np.zeros(int(max(x.max(initial=0) for x in chars)) + 1, np.int64)
    code[chars[0]] = 1  # 0 is any character that is in no ``a``
    code[code > 0] = np.arange(1, code.sum() + 1)
    pairs, words, codes = len(a), int(size_a.max(initial=1) + 63) // 64, int(code.max(initial=0)) + 1
    if pairs > 1 and pairs * words * codes > _CELLS:  # many different characters
        half = pairs // 2
        return np.concatenate([edits_within(a[:half], b[:half], most[:half]), edits_within(a[half:], b[half:], most[half:])])
    row, at = (np.repeat(np.arange(pairs), size_a), np.arange(len(chars[0])) - np.repeat(np.cumsum(size_a) - size_a, size_a))
    equal = np.zeros((words, codes * pairs), np.uint64)
    np.add.at(equal.reshape(-1), (at >> 6) * codes * pairs + code[chars[0]] * pairs + row, np.uint64(1) << (at & 63).astype(np.uint64))
    columns = int(size_b.max(initial=0))
    text = np.zeros((columns, pairs), np.int64)
    row, at = (np.repeat(np.arange(pairs), size_b), np.arange(len(chars[1])) - np.repeat(np.cumsum(size_b) - size_b, size_b))
    text[at, row] = code[chars[1]] * pairs + row

    one, top = np.uint64(1), np.uint64(63)
    up, down = np.full((words, pairs), ~np.uint64(0)), np.zeros((words, pairs), np.uint64)
    below = np.repeat(64 * np.arange(1, words + 1)[:, None], pairs, axis=1)  # the distance in each word's last row
    distance, reach = size_a + size_b, int(most.max(initial=0))
    left = np.searchsorted(-size_b, -np.arange(columns + 2), side="right")  # pairs with at least so many columns
    last, rest = (np.maximum(size_a, 1) - 1) >> 6, (-size_a & 63).astype(np.uint64)
    entered = min(reach >> 6, words - 1)
    for column in range(1, columns + 1):
        n = left[column]
        if entered < min((column + reach) >> 6, words - 1):
            entered += 1
            below[entered, :n] = below[entered - 1, :n] + 64
        more, less = np.ones(n, np.uint64), np.zeros(n, np.uint64)
        for word in range(min(max(column - reach - 1, 0) >> 6, entered), entered + 1):
            same, u, d = equal[word].take(text[column - 1, :n]), up[word, :n], down[word, :n]
            across = same | d
            same |= less
            diagonal = (((same & u) + u) ^ u) | same
            right_up, right_down = d | ~(diagonal | u), u & diagonal
            more_next, less_next = right_up >> top, right_down >> top
            right_up, right_down = right_up << one | more, right_down << one | less
            up[word, :n], down[word, :n] = right_down | ~(across | right_up), right_up & across
            more, less = more_next, less_next
            below[word, :n] += more.view(np.int64) - less.view(np.int64)
        ended = np.arange(left[column + 1], n)
        if len(ended):
            word = last[ended]
            # the differences below a text's last character, which are the highest bits of its last word
            spare = ~(~np.uint64(0) >> rest[ended])
            beyond = np.bitwise_count(up[word, ended] & spare).astype(np.int64) - np.bitwise_count(down[word, ended] & spare)
            distance[ended] = below[word, ended] - beyond
    distance[size_a == 0] = size_b[size_a == 0]
    result = np.zeros(pairs, bool)
    result[order] = (distance <= most[order]) & (np.abs(size_a - size_b) <= most[order])
    return result


def _scan_lines(least_words: int):
    """Every judged line with its id; the first time a task meets an id, also size, keys and SimHash."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in small_batches(batch, "text", 1 << 21):
                rows, numbers, ids, fresh, where = [], [], [], [], []
                for row, value in enumerate(part.column("text")):
                    for number, line in normal_lines(value.as_py() or "", least_words):
                        ids.append(_line_id(line))
                        rows.append(row)
                        numbers.append(number)
                        if ids[-1] not in seen:
                            seen.add(ids[-1])
                            where.append(len(ids) - 1)
                            fresh.append(line)
                sizes = np.zeros(len(ids), np.int32)
                prints, count = np.zeros((len(ids), 2), np.int64), np.zeros(len(ids), np.int32)
                keys = np.zeros(0, np.int64)
                if fresh:
                    sizes[where] = [len(x.decode()) for x in fresh]
                    keys, exist = run_keys(fresh)
                    keys, count[where] = keys[exist], exist.sum(axis=1)
                    prints[where] = np.concatenate([line_prints(fresh[i : i + 500]) for i in range(0, len(fresh), 500)])
                ends = np.concatenate([np.zeros(1, np.int32), np.cumsum(count, dtype=np.int32)])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("key").take(pa.array(rows, pa.int64())),
                        pa.array(numbers, pa.int32()),
                        pa.array(ids, pa.int64()),
                        pa.array(sizes),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(keys)),
                        pa.StructArray.from_arrays([pa.array(x) for x in prints.T.copy()], ["high", "low"]),
                    ],
                    ["key", "line", "id", "size", "keys", "sketch"],
                )

    return scan


def _forms(least_words: int, asked: IdFilter):
    """The normal forms of those lines whose ids are ``asked`` for, once per task."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in small_batches(batch, "text", 1 << 21):
                lines = [x for value in part.column("text") for _, x in normal_lines(value.as_py(), least_words)]
                ids = np.array([_line_id(x) for x in lines], np.int64)
                chosen = {i: lines[at] for at, i in zip(np.flatnonzero(asked.passes(ids)).tolist(), ids[asked.passes(ids)].tolist())}
                fresh = [i for i in chosen if i not in seen]
                seen.update(fresh)
                forms = pa.array([chosen[i] for i in fresh], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(fresh, pa.int64()), forms], ["id", "text"])

    return scan


def _alike(percent: int):
    """Those pairs of lines with enough edit similarity."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.array(batch.column(side).to_pylist(), object) for side in ("text_a", "text_b"))
            sizes = np.array([[len(x), len(y)] for x, y in zip(a, b)], np.int64).reshape(-1, 2)
            size = sizes.max(axis=1, initial=0)
            edits = (100 - percent) * size // 100
            keep = np.abs(sizes[:, 0] - sizes[:, 1]) <= edits
            order = np.argsort(size, kind="stable")
            order = order[keep[order]]
            short = order[size[order] <= _LONG]
            for i in range(0, len(short), 1000):
                part = short[i : i + 1000]
                keep[part] = edits_within(a[part].tolist(), b[part].tolist(), edits[part])
            for i in order[len(short) :]:
                keep[i] = within_edits(a[i], b[i], int(edits[i]))
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return scan


@F.arrow_udf(StringType())
def _without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """Texts without the lines of the given numbers; null texts stay null."""
    out: list[str | None] = []
    for text, numbers in zip(texts.to_pylist(), dropped.to_pylist()):
        gone = set(numbers or ())
        out.append(None if text is None else "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone))
    return pa.array(out, pa.string())


def repeated_lines(
    documents: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 90, least_words: int = LEAST_WORDS
) -> DataFrame:
    """``key, lines``: the numbers of the lines that each document loses, from 0.

    Of each group of lines with ``percent`` edit similarity the occurrence in the
    document with the smallest key stays, there the first. Documents that lose
    nothing don't appear.
    """
    work = Workspace(documents.sparkSession, "line-dedup")
    rows = documents.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(
        F.col(key).cast("long").alias("key"), F.col(text).alias("text")
    )
    lines = work.store(
        rows.mapInArrow(_scan_lines(least_words), "key long, line int, id long, size int, keys array<long>, sketch struct<high: long, low: long>")
    )
    places = work.store(lines.select("key", "line", "id"))
    different = work.store(lines.where("size > 0").drop("key", "line").dropDuplicates(["id"]))
    work.drop(lines)
    index = different.select(F.explode("keys").alias("key"), "id", "size", F.lit(0).alias("pos"), "sketch")
    checked: list[DataFrame] = []

    def check(pairs: DataFrame) -> DataFrame:
        pairs = work.store(pairs)
        work.drop(*checked)  # the links of the call before are stored by now
        asked = IdFilter(pairs.select(F.explode(F.array("a", "b")).alias("id")))
        forms = rows.select("text").mapInArrow(_forms(least_words, asked), "id long, text string")
        texts = work.store(forms.dropDuplicates(["id"]))
        shares = (pairs.where(F.pmod("a", F.lit(PASSES)) == i) for i in range(PASSES))
        alike = [work.store(with_texts(share, texts).mapInArrow(_alike(percent), "a long, b long")) for share in shares]
        checked[:] = [pairs, texts, *alike]
        return reduce(DataFrame.unionByName, alike)

    def may_link(one: Column, other: Column) -> Column:
        apart = (F.bit_count(one[half].bitwiseXOR(other[half])) for half in ("high", "low"))
        return reduce(Column.__add__, apart) <= PRINT_RADIUS

    groups = linked_groups(work, index, percent, check, may_link, PASSES)
    placed = places.join(groups, "id", "left")
    placed = placed.select(F.struct("key", "line").alias("place"), F.coalesce("component", "id").alias("group"))
    stays = placed.groupBy("group").agg(F.min("place").alias("place"))
    # they meet by place, not by group: a very common line would put all its places in one task
    gone = placed.join(stays, ["place", "group"], "left_anti").select("place.*")
    return gone.groupBy("key").agg(F.array_sort(F.collect_set("line")).alias("lines")).withColumnRenamed("key", key)


def dedup_lines(
    documents: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 90, least_words: int = LEAST_WORDS
) -> DataFrame:
    """``documents`` with repeated lines cut out of ``text``; all rows and columns stay.

    Null texts, and texts in rows without a key, stay as they are. Rows repeated
    with the same key lose the same lines. A document whose lines all occur
    earlier keeps an empty text.
    """
    gone = repeated_lines(documents, key, text, percent, least_words).select(F.col(key).alias("k"), "lines").alias("gone")
    joined = documents.alias("kept").join(gone, F.col(f"kept.`{key}`") == F.col("gone.k"), "left")
    old, loses = F.col(f"kept.`{text}`"), F.col("gone.lines").isNotNull()
    # texts that lose nothing don't travel to Python: null goes in their place
    shorter = F.when(loses, _without_lines(F.when(loses, old), F.col("gone.lines"))).otherwise(old)
    return joined.select(*(shorter.alias(c) if c == text else F.col(f"kept.`{c}`") for c in documents.columns))
