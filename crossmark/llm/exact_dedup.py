"""Exact deduplication of new documents against everything seen before.

The digests seen before lie in a minimal perfect hash index: every known digest
has a slot of its own, and a slot holds the full digest and the locator of the
document that stays. A lookup computes one slot, compares the bytes there, and
so tells members from strangers without a false hit. Strangers are grouped among
themselves. The index is split into shards by digest, so each shard is built and
read by one task, whatever the number of digests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossmark.llm.hashing import WHITE_SPACE, mix
from crossmark.llm.storage import Workspace

#: Bits per key of each level of the perfect hash; more are faster to build and larger.
GAMMA = 2.0
SHARD_DIGESTS = 200_000


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without ASCII white space; null counts as empty."""
    bare = F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE.decode(), "")
    return F.unhex(F.sha2(bare.cast("binary"), 256))


class PerfectHash:
    """A minimal perfect hash: known keys map to ``0 .. n-1``, each to its own slot.

    Each level is a bit array. A key lands on the first level where no other
    remaining key shares its bit; the slot is the number of bits set before it.
    Unknown keys get any slot or -1, so callers compare the slot's content.
    """

    def __init__(self, keys: np.ndarray):
        """``keys``: distinct rows of four 64-bit values."""
        self.levels: list[np.ndarray] = []
        left = keys
        while len(left):
            size = int(GAMMA * len(left)) + 1
            at = self._bit(left, len(self.levels), size)
            alone = np.bincount(at, minlength=size) == 1
            self.levels.append(alone)
            left = left[~alone[at]]
        self.before = np.concatenate([[0], np.cumsum([x.sum() for x in self.levels])]).astype(np.int64)
        self.ranks = [np.cumsum(x) - 1 for x in self.levels]

    @staticmethod
    def _bit(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        # levels take turns with the four values, so keys that share one still part
        seed = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        return (mix(keys[:, level % 4] + seed) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for k, bits in enumerate(self.levels):
            at = self._bit(keys[open_], k, len(bits))
            hit = bits[at]
            out[open_[hit]] = self.before[k] + self.ranks[k][at[hit]]
            open_ = open_[~hit]
        return out


def _as_rows(digests: pd.Series) -> np.ndarray:
    """Digests as rows of four 64-bit values."""
    return np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 4)


def _shard(digest: Column, shards: int) -> Column:
    return F.pmod(F.xxhash64(digest), F.lit(shards)).cast("int")


def _groups(facts: DataFrame) -> DataFrame:
    """One row per digest: the document that stays, its length and the group's size.

    The longest text stays, of equally long ones that with the smallest key.
    Sums are formed before the shuffle, so a text with very many copies costs one
    row per task.
    """
    best = F.max(F.struct(F.col("n_chars"), (-F.col("key")).alias("low"), F.col("key")))
    return facts.groupBy("digest").agg(best.alias("best"), F.sum("n").alias("n")).select(
        "digest", F.col("best.key").alias("key"), F.col("best.n_chars").alias("n_chars"), "n"
    )


def _look_up(slots: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
    """Which of the asked digests the shard knows, and the locators in their slots."""
    out = asked[["digest", "key", "n_chars", "n"]].assign(known_key=None, known_chars=None, known_n=None)
    if len(slots) and len(asked):
        known = _as_rows(slots["digest"])
        index = PerfectHash(known)
        place = np.empty(len(slots), np.int64)
        place[index.slots(known)] = np.arange(len(slots))
        rows = _as_rows(asked["digest"])
        slot = index.slots(rows)
        at = place[np.maximum(slot, 0)]
        member = (slot >= 0) & (known[at] == rows).all(axis=1)
        for name, source in (("known_key", "key"), ("known_chars", "n_chars"), ("known_n", "n")):
            out[name] = slots[source].astype("Int64").to_numpy()[at]
            out.loc[~member, name] = None
    return out


def exact_dedup(seen: DataFrame, new: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Judge every row of ``seen`` and ``new`` among all rows with equal text.

    Texts are equal when they are identical without ASCII white space. Returns
    ``key, keep_id, group_size, kept, text_sha256``, one row per input row:
    ``keep_id`` is the row that stays for the text (the longest original, then
    the smallest key). Null texts count as empty, and all empty texts are equal.
    Rows repeated with the same key are all kept or all dropped. Other columns
    of the input play no part.
    """
    work = Workspace(seen.sparkSession, "exact-dedup")

    def facts(df: DataFrame, is_new: bool) -> DataFrame:
        return df.select(
            F.col(key).cast("long").alias("key"),
            text_digest(F.col(text)).alias("digest"),
            F.coalesce(F.length(text), F.lit(0)).cast("long").alias("n_chars"),
            F.lit(1).cast("long").alias("n"),
            F.lit(is_new).alias("is_new"),
        )

    rows = work.store(facts(seen, False).unionByName(facts(new, True)))
    index = work.store(_groups(rows.where(~F.col("is_new"))))
    shards = rows.count() // SHARD_DIGESTS + 1  # of old and new rows alike: a shard's task reads both
    asked = _groups(rows.where("is_new"))
    found = work.store(
        index.withColumn("shard", _shard(F.col("digest"), shards))
        .groupBy("shard")
        .cogroup(asked.withColumn("shard", _shard(F.col("digest"), shards)).groupBy("shard"))
        .applyInPandas(
            _look_up, "digest binary, key long, n_chars long, n long, known_key long, known_chars long, known_n long"
        )
    )
    member = F.col("known_key").isNotNull()
    known = found.where(member)
    strangers = found.where(~member).select("digest", "key", "n_chars", "n")
    merged = _groups(
        index.unionByName(known.select("digest", "key", "n_chars", "n"))
    ).unionByName(strangers)
    judged = rows.select("key", "digest").join(
        merged.select("digest", F.col("key").alias("keep_id"), F.col("n").alias("group_size")), "digest"
    )
    return judged.select(
        F.col("key").alias(key),
        "keep_id",
        "group_size",
        F.col("key").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
