"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed byte trigrams, weighted by TF-IDF and scaled
to length 1. Each language has a few centroids, clustered from labelled texts,
so that prose, lists and short notes of one language each find a close one. The
centroid with the largest cosine gives the language. A text that is further from
it than nearly all labelled texts of that language are is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossmark.llm.hashing import byte_table, small_batches, utf8

DIMENSIONS = 2048
CENTROIDS = 4
#: Distinct trigrams from which a text must come as close as whole documents do.
FULL_EVIDENCE = 100
#: Everything but letters separates words; runs of separators count as one.
_LETTERS = byte_table(bytes(b for b in range(128) if not chr(b).isalpha()))


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """How often each hashed trigram occurs in each text, damped by a logarithm."""
    raw, at = utf8(texts)
    value = _LETTERS[raw].astype(np.uint32)
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))
    keep = np.ones(len(value), bool)
    keep[1:] = (value[1:] != 0) | (value[:-1] != 0) | (row[1:] != row[:-1])
    value, row = value[keep], row[keep]
    code = (value[:-2] << np.uint32(16)) | (value[1:-1] << np.uint32(8)) | value[2:]
    whole = (row[:-2] == row[2:]) & (value[1:-1] != 0)
    slot = (code * np.uint32(2654435761)) >> np.uint32(32 - DIMENSIONS.bit_length() + 1)
    cell = row[:-2][whole] * DIMENSIONS + slot[whole].astype(np.int64)
    counts = np.bincount(cell, minlength=(len(at) - 1) * DIMENSIONS).reshape(-1, DIMENSIONS)
    return np.log1p(counts).astype(np.float32)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


@dataclass
class Centroids:
    """Unit centroids with their language, trigram weights, and the least cosine that is accepted."""

    names: list[str]
    vectors: np.ndarray
    weights: np.ndarray
    least: np.ndarray

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's nearest centroid, the cosine to it, and whether that is near enough.

        A text with few distinct trigrams can't come close to any centroid, so less is asked of it.
        """
        counts = trigram_counts(texts)
        cosine = _unit(counts * self.weights) @ self.vectors.T
        best = cosine.argmax(axis=1)
        near = np.clip(cosine[np.arange(len(best)), best], 0, 1)
        asked = self.least[best] * np.minimum(1, np.sqrt((counts > 0).sum(axis=1) / FULL_EVIDENCE))
        return best, near, near >= asked


def _cluster(x: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means, started from vectors far from each other."""
    centres = [_unit(x.mean(axis=0, keepdims=True))[0]]
    while len(centres) < min(k, len(x)):
        centres.append(x[(x @ np.stack(centres).T).max(axis=1).argmin()])
    found = np.stack(centres)
    for _ in range(20):
        held = (x @ found.T).argmax(axis=1)
        sums = np.stack([x[held == j].sum(axis=0) if (held == j).any() else found[j] for j in range(len(found))])
        found = _unit(sums)
    return found


def fit_centroids(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang", sample: int = 4000) -> Centroids:
    """Learn from about ``sample`` labelled texts in all, as many of each language where it has them.

    Languages with a null name, and null texts, are left out. The number of
    texts that reach the planning process is bounded by ``sample``, whatever the
    size of ``labelled``.
    """
    usable = labelled.where(F.col(label).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(key).alias("key"), F.col(label).alias("label"), F.col(text).alias("text")
    )
    sizes = {r["label"]: r["count"] for r in labelled.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("label")).count().collect()}
    share = sample // max(len(sizes), 1)
    chance = F.create_map(*(F.lit(v) for name, n in sizes.items() for v in (name, min(1.0, share / n)))) if sizes else F.lit(None)
    spread = F.pmod(F.xxhash64("key"), F.lit(1 << 20)) / float(1 << 20)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch, "text"):
                rows = trigram_counts(part.column("text")).astype(np.float16)
                yield pa.RecordBatch.from_arrays(
                    [part.column("label"), pa.array([r.tobytes() for r in rows], pa.binary())], ["label", "vector"]
                )

    got = []
    if sizes:
        chosen = usable.where(spread < F.get(F.array(chance[F.col("label")]), F.lit(0)))
        got = chosen.select("label", "text").mapInArrow(vectors, "label string, vector binary").collect()
    got = sorted((r["label"], bytes(r["vector"])) for r in got)
    names = np.array([name for name, _ in got], object)
    x = np.frombuffer(b"".join(v for _, v in got), np.float16).reshape(-1, DIMENSIONS).astype(np.float32)
    weights = np.log((1 + len(x)) / (1 + (x > 0).sum(axis=0))).astype(np.float32) + 1
    x = _unit(x * weights)
    owners, centres, least = [], [], []
    for name in sorted(set(names), key=lambda n: (-sizes[n], n)):  # ties go to the more common language
        own = x[names == name]
        found = _cluster(own, CENTROIDS)
        usual = np.quantile((own @ found.T).max(axis=1), 0.01)
        owners += [name] * len(found)
        centres.append(found)
        least += [usual / 2] * len(found)
    return Centroids(owners, np.concatenate(centres) if centres else np.zeros((0, DIMENSIONS), np.float32), weights, np.array(least))


def identify_language(documents: DataFrame, model: Centroids, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, lang_pred, score, accepted`` for every document.

    ``score`` is the cosine to the nearest centroid. Texts that are null or have
    no letter get ``und``, score 0 and aren't accepted; so does every text when
    the model has learned no language.
    """
    kind = documents.schema[key].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_batches(batch, "text"):
                known = part.column("lettered").to_numpy(zero_copy_only=False).astype(bool)
                names = np.full(len(known), "und", object)
                score = np.zeros(len(known))
                accepted = np.zeros(len(known), bool)
                if model.names:
                    best, near, enough = model.nearest(part.column("text"))
                    names[known] = np.array(model.names, object)[best][known]
                    score[known] = near[known]
                    accepted = known & enough
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(names, pa.string()), pa.array(score), pa.array(accepted)],
                    ["key", "lang_pred", "score", "accepted"],
                )

    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), lettered.alias("lettered"))
    return rows.mapInArrow(judge, f"key {kind}, lang_pred string, score double, accepted boolean").withColumnRenamed("key", key)
