"""How far the word use of each source differs from other sources of its language.

Only terms that occur in several documents of a language count. They are found by
refining prefixes: the first pass over the texts counts the documents of every
short prefix, the next one only extends prefixes that enough documents share, and
the last one counts complete terms below the prefixes that are left. Rare terms,
which make up most of a large vocabulary, are thus never spelled out or shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossmark.llm.hashing import mix, small_batches, utf8
from crossmark.llm.linking import IdFilter
from crossmark.llm.storage import Workspace

#: Shares are whole numbers in parts of this.
UNIT = 1_000_000_000
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_LONG_TERM = 256
_MOST_CELLS = 1 << 20


def _letter_table() -> np.ndarray:
    """Byte values of terms: ASCII letters in lower case and all bytes of other characters; 0 for the rest."""
    table = np.zeros(256, np.uint8)
    table[0x80:] = np.arange(0x80, 0x100)
    table[ord("a") : ord("z") + 1] = table[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
    return table


_LETTERS = _letter_table()


class _Terms:
    """All terms of a batch of texts: their bytes, where each starts and stops, and its row."""

    def __init__(self, texts: pa.Array):
        raw, at = utf8(texts)
        self.letters = np.concatenate([_LETTERS[raw], np.zeros(8, np.uint8)])
        inside = self.letters[: len(raw)] != 0
        fresh = np.zeros(len(raw) + 1, bool)
        fresh[at] = True
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1] | fresh[1:-1]
        ends[:-1] &= ~inside[1:] | fresh[1:-1]
        self.start, self.stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.row = np.repeat(np.arange(len(at) - 1), np.diff(np.searchsorted(self.start, at)))

    def pick(self, chosen: np.ndarray) -> None:
        self.start, self.stop, self.row = self.start[chosen], self.stop[chosen], self.row[chosen]

    def window(self, skip: int, size: int = 8) -> np.ndarray:
        """``size`` (up to 8) bytes of each term after the first ``skip``, as one number; 0 where the term has ended."""
        eight = np.ndarray((len(self.letters) - 7,), "<u8", self.letters.data, strides=(1,))
        left = np.clip(self.stop - self.start - skip, 0, size)
        part = eight[np.where(left > 0, self.start + skip, 0)]
        return np.where(left > 0, part & (_ALL >> (8 * (8 - np.maximum(left, 1))).astype(np.uint64)), np.uint64(0))

    def hashes(self) -> np.ndarray:
        """One value for each whole term."""
        out = mix(self.window(0))
        size = self.stop - self.start
        for skip in range(8, _LONG_TERM, 8):
            more = np.flatnonzero(size > skip)
            if not len(more):
                return out
            rest = _Terms.__new__(_Terms)
            rest.letters, rest.start, rest.stop = self.letters, self.start[more], self.stop[more]
            out[more] = mix(out[more] * np.uint64(3) ^ rest.window(skip))
        for i in np.flatnonzero(size > _LONG_TERM):
            digest = hashlib.blake2b(self.letters[self.start[i] : self.stop[i]].tobytes(), digest_size=8).digest()
            out[i] = int.from_bytes(digest, "little")
        return out

    def strings(self, chosen: np.ndarray) -> pa.Array:
        start, size = self.start[chosen], (self.stop - self.start)[chosen]
        ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(size)])
        places = np.repeat(start - ends[:-1], size) + np.arange(ends[-1])
        data = self.letters[places]
        return pa.Array.from_buffers(pa.large_string(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(data)])


def _codes(column: pa.Array) -> tuple[np.ndarray, list[str]]:
    """A number for each row's value, and the values by number."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    coded = pc.dictionary_encode(column)
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary.to_pylist()


def _salts(values: list[str]) -> np.ndarray:
    return np.array([int.from_bytes(hashlib.blake2b(v.encode(), digest_size=8).digest(), "little") for v in values], np.uint64)


def _runs(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each distinct key: a place that has it, the key, how often it occurs, and in how many rows."""
    order = np.argsort(keys, kind="stable")  # rows ascend, so equal keys keep their rows together
    keys, rows = keys[order], rows[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = keys[1:] != keys[:-1]
    new_row = fresh.copy()
    new_row[1:] |= rows[1:] != rows[:-1]
    first = np.flatnonzero(fresh)
    if not len(first):
        return order, keys, first, first
    return order[first], keys[first], np.diff(first, append=len(keys)), np.add.reduceat(new_row.astype(np.int64), first)


def _prefix_keys(terms: _Terms, langs: np.ndarray, salts: np.ndarray, size: int) -> np.ndarray:
    return mix(terms.window(0, size) ^ salts[langs[terms.row]])


def _count_prefixes(size: int, known: tuple[int, IdFilter] | None):
    """Documents with each prefix of ``size`` bytes that extends a ``known`` one."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch, "text", 8 << 20):
                terms = _Terms(part.column("text"))
                langs, names = _codes(part.column("lang"))
                salts = _salts(names)
                if known:
                    terms.pick(known[1].passes(_prefix_keys(terms, langs, salts, known[0])))
                _, keys, _, docs = _runs(_prefix_keys(terms, langs, salts, size), terms.row)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(docs)], ["prefix", "docs"])

    return scan


def _count_terms(known: tuple[int, IdFilter]):
    """Each source's complete terms below the ``known`` prefixes, with occurrences and documents."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch, "text", 8 << 20):
                terms = _Terms(part.column("text"))
                langs, lang_names = _codes(part.column("lang"))
                sources, _ = _codes(part.column("source"))
                terms.pick(known[1].passes(_prefix_keys(terms, langs, _salts(lang_names), known[0])))
                group = mix((langs << 32 | sources).astype(np.uint64) + np.uint64(1))
                place, _, n, docs = _runs(mix(terms.hashes() ^ group[terms.row]), terms.row)
                rows = pa.array(terms.row[place])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("lang").take(rows),
                        part.column("source").take(rows),
                        terms.strings(place).cast(pa.string()),
                        pa.array(n, pa.int64()),
                        pa.array(docs, pa.int64()),
                    ],
                    ["lang", "source", "term", "n", "docs"],
                )

    return scan


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(UNIT * count / total)``, exact for totals up to 9 * 10^15, by long division."""
    whole, rest = np.divmod(count, total)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digit
    return whole + 1


def _compare(groups: dict[str, tuple[list[str], np.ndarray, int]]):
    """Differences over a batch of terms: between the sources of a language, and between each source and its language.

    ``groups`` has for each language its sources, what their smoothed counts are
    divided by, and the same for the language as a whole.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                sources, totals, lang_total = groups[lang]
                mine = batch.filter(pc.equal(batch.column("lang"), lang))
                absent = share(np.ones(len(sources), np.int64), totals)
                names = pa.array(sources, pa.string())
                sums = np.zeros((len(sources), len(sources)), np.int64)
                step = max(_MOST_CELLS // len(sources), 1)
                for at in range(0, mine.num_rows, step):
                    part = mine.slice(at, step)
                    cells = part.column("cells")
                    row = pc.list_parent_indices(cells).to_numpy()
                    cell = pc.list_flatten(cells)
                    source = pc.index_in(pc.struct_field(cell, "source"), names).to_numpy()
                    p = share(pc.struct_field(cell, "n").to_numpy() + 1, totals[source])
                    table = np.repeat(absent[None], part.num_rows, 0)
                    table[row, source] = p
                    for a in range(len(sources)):
                        apart = table[:, a, None] - table
                        sums[a] += (apart * apart // table).sum(0)
                    q = share(part.column("n").to_numpy() + 1, np.int64(lang_total))[row]
                    more = np.flatnonzero(p > q)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([lang] * len(more), pa.string()),
                            names.take(pa.array(source[more])),
                            pa.array(["term"] * len(more), pa.string()),
                            part.column("term").take(pa.array(row[more])),
                            pa.array((p - q)[more] ** 2 // q[more]),
                        ],
                        ["lang", "source", "part", "item", "value"],
                    )
                one, other = (x.ravel() for x in np.indices(sums.shape))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([lang] * sums.size, pa.string()),
                        names.take(pa.array(one)),
                        pa.array(["pair"] * sums.size, pa.string()),
                        names.take(pa.array(other)),
                        pa.array(sums.ravel()),
                    ],
                    ["lang", "source", "part", "item", "value"],
                )

    return scan


def audit_sources(
    documents: DataFrame, least_docs: int = 3, top: int = 200, prefixes: tuple[int, ...] = (4, 8)
) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source apart.

    Terms are runs of ASCII letters (as lower case) and of all characters beyond
    ASCII. A language keeps the terms that at least ``least_docs`` of its documents
    hold; each row is one document, repeated rows too. A kept term's share ``p`` of a
    source's kept terms is ``1 + floor(UNIT * (count + 1) / (all + number of kept
    terms))``; it differs from another share ``q`` by ``floor((p - q)^2 / q)``.

    Part ``pair`` has, for each source, every other source of its language and the sum of
    all terms' differences from it; part ``term`` the source's ``top`` terms whose
    share is above that in the whole language. Ranks start at 1 with the greatest
    value; ties go to the lesser item by its UTF-8 bytes. Null texts, languages and
    sources count as empty ones. A source without kept terms still has its pairs.

    ``prefixes`` are the lengths in bytes (at most 8) at which rare terms are left out. Memory
    per task grows with the square of a language's number of sources, as the result does.
    """
    work = Workspace(documents.sparkSession, "source-audit")
    rows = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    known = None
    for size in prefixes:
        counted = rows.select("lang", "text").mapInArrow(_count_prefixes(size, known), "prefix long, docs long")
        shared = counted.groupBy("prefix").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
        known = (size, IdFilter(shared.select("prefix")))
    counted = rows.mapInArrow(_count_terms(known), "lang string, source string, term string, n long, docs long")
    kept = work.store(
        counted.groupBy("lang", "source", "term")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("cells"))
        .where(F.col("docs") >= least_docs)
        .drop("docs")
    )
    cell = kept.select("lang", F.explode("cells").alias("cell"))
    sums = cell.groupBy("lang", F.col("cell.source").alias("source")).agg(F.sum("cell.n").alias("n"), F.count("*").alias("terms"))
    sums = sums.unionByName(rows.select("lang", "source").distinct().selectExpr("*", "0L AS n", "0L AS terms"))
    found = sums.groupBy("lang", "source").agg(F.sum("n").alias("n")).orderBy("lang", "source").collect()
    kept_terms = {r["lang"]: r["terms"] for r in kept.groupBy("lang").agg(F.count("*").alias("terms")).collect()}
    groups = {}
    for lang in {r["lang"] for r in found}:
        mine, terms = [r for r in found if r["lang"] == lang], kept_terms.get(lang, 0)
        totals = np.array([r["n"] + terms for r in mine], np.int64)
        groups[lang] = ([r["source"] for r in mine], totals, sum(r["n"] for r in mine) + terms)

    compared = work.store(
        kept.mapInArrow(_compare(groups), "lang string, source string, part string, item string, value long")
    )
    lang_sources = rows.select("lang", "source").distinct()
    none = lang_sources.join(lang_sources.withColumnRenamed("source", "item"), "lang").selectExpr(
        "lang", "source", "'pair' AS part", "item", "0L AS value"
    )
    pairs = (
        compared.where("part = 'pair'")
        .unionByName(none)
        .where("source <> item")
        .groupBy("lang", "source", "part", "item")
        .agg(F.sum("value").alias("value"))
    )
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = compared.where("part = 'term'").withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(ranked)).unionByName(terms)


#: DuckDB statement of what :func:`audit_sources` returns for the stored ``documents``.
SOURCE_AUDIT_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
words AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
),
kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 3),
counts AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
groups AS (SELECT DISTINCT lang, source FROM docs),
shares AS (
    SELECT lang, source, term, coalesce(c.n, 0) AS n, k.n AS lang_n,
           1 + (1000000000::HUGEINT * (coalesce(c.n, 0) + 1))
               // (sum(coalesce(c.n, 0)) OVER (PARTITION BY lang, source) + count(*) OVER (PARTITION BY lang, source))::HUGEINT AS p,
           1 + (1000000000::HUGEINT * (k.n + 1))
               // (sum(k.n) OVER (PARTITION BY lang, source) + count(*) OVER (PARTITION BY lang, source))::HUGEINT AS q
    FROM groups JOIN kept AS k USING (lang) LEFT JOIN counts AS c USING (lang, source, term)
),
differences AS (
    SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares AS a JOIN shares AS b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
),
results AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0)::BIGINT AS value
    FROM groups AS a JOIN groups AS b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN differences AS d ON d.lang = a.lang AND d.source = a.source AND d.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q) // q)::BIGINT FROM shares WHERE n > 0 AND p > q
)
SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM results QUALIFY part = 'pair' OR rank <= 200
"""
