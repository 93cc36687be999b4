"""URL filter: all wildcard rules run at once over each canonical URL.

The rules' characters are packed side by side into bit masks of several 64-bit
words, one bit per position in a rule. One step per character of the URL moves
every rule forward together (Shift-And), and a rule's wildcards keep their bit
alive. The steps are done for all URLs of a batch at the same time.

Rules are globs over the canonical form ``.host/path``: ``*`` stands for any
characters but ``/``, ``**`` for any characters. The leading dot lets
``*.example.com/**`` fit the host itself and its subdomains.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossmark.llm.hashing import utf8


@dataclass(frozen=True)
class SiteRule:
    """A host with its subdomains, from a path prefix on."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{self.host}{self.path}**"


#: Site rules of the production filter; the longest that fits wins.
SITE_RULES = (
    SiteRule("com", "/", "allow"),
    SiteRule("example.com", "/en/", "block"),
    SiteRule("www.example.com", "/en/", "allow"),
    SiteRule("net", "/es/", "block"),
    SiteRule("net", "/fr/", "block"),
)
#: Globs that block a URL for which no site rule speaks; other URLs are allowed.
SPAM_GLOBS = (
    "**adult-**",
    "**casino**",
    "**cheap-pills**",
    "**click-here**",
    "**free-money**",
    "**porn**",
    "**spam**",
    "**viagra**",
    "**xxx**",
)


def _one(bit: int) -> np.uint64:
    return np.uint64(1 << bit % 64)


class WildcardAutomaton:
    """Shift-And masks of many globs. Bit 0 of a glob is its start, the last bit a full match."""

    def __init__(self, globs: list[str]):
        bits, starts, ends = 0, [], []
        steps: list[tuple[int, int]] = []
        loops: list[tuple[int, bool]] = []
        for glob in globs:
            starts.append(bits)
            for part in re.findall(rb"\*\*|\*|[^*]", glob.encode(), re.S):
                if part in (b"*", b"**"):
                    loops.append((bits, part == b"**"))
                else:
                    bits += 1
                    steps.append((bits, part[0]))
            ends.append(bits)
            bits += 1
        self.ends = np.array(ends, np.int64)
        words = bits // 64 + 1
        self.step = np.zeros((256, words), np.uint64)
        self.loop = np.zeros((256, words), np.uint64)
        self.start = np.zeros(words, np.uint64)
        for bit in starts:
            self.start[bit // 64] |= _one(bit)
        for bit, byte in steps:
            self.step[byte, bit // 64] |= _one(bit)
        for bit, anything in loops:
            accepts = np.arange(256) if anything else np.flatnonzero(np.arange(256) != ord("/"))
            self.loop[accepts, bit // 64] |= _one(bit)

    def matches(self, raw: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Which globs match each row of a string column's bytes: rows by globs."""
        size = np.diff(at)
        order = np.argsort(-size, kind="stable")
        begin, size = at[:-1][order], size[order]
        state = np.tile(self.start, (len(order), 1))
        active = len(order)
        for i in range(int(size[0]) if len(size) else 0):
            while size[active - 1] <= i:
                active -= 1
            now = state[:active]
            byte = raw[begin[:active] + i]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:active] = (moved & self.step[byte]) | (now & self.loop[byte])
        out = np.empty((len(order), len(self.ends)), bool)
        out[order] = (state[:, self.ends // 64] >> (self.ends % 64).astype(np.uint64)) & np.uint64(1)
        return out


def first_match(text: Column, globs: list[str]) -> Column:
    """Index of the first glob in the list that matches the whole text, or -1."""

    @F.arrow_udf("int")
    def wildcard_match(texts: pa.Array) -> pa.Array:
        hit = WildcardAutomaton(globs).matches(*utf8(texts))
        return pa.array(np.where(hit.any(axis=1), hit.argmax(axis=1), -1).astype(np.int32))

    return wildcard_match(text)


def judge_urls(
    pages: DataFrame,
    key: str = "page_id",
    url: str = "url",
    site_rules: tuple[SiteRule, ...] = SITE_RULES,
    spam_globs: tuple[str, ...] = SPAM_GLOBS,
) -> DataFrame:
    """Allow or block every URL.

    Returns ``key, host, path, rule, verdict``, one row per input row. The host
    is what follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in
    lower case; the path goes on up to ``?`` or ``#``. A null URL, or one without
    ``://``, has an empty host and path and is allowed. ``rule`` is null where no
    site rule fits; the globs decide there.
    """
    rules = sorted(site_rules, key=lambda r: (-len(r.name), r.name))
    globs = [r.glob for r in rules] + list(spam_globs)
    address = F.coalesce(F.col(url), F.lit(""))
    host = F.translate(F.regexp_extract(address, "://([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    parts = pages.select(
        F.col(key).alias(key), host.alias("host"), F.regexp_extract(address, "://[^/?#]*([^?#]*)", 1).alias("path")
    )
    found = parts.withColumn("hit", first_match(F.concat(F.lit("."), "host", "path"), globs))
    named = F.array(*(F.lit(r.name) for r in rules))
    verdicts = F.array(*(F.lit(r.verdict) for r in rules), *(F.lit("block") for _ in spam_globs), F.lit("allow"))
    return found.select(
        key,
        "host",
        "path",
        F.when(F.col("hit").between(0, len(rules) - 1), F.get(named, F.col("hit"))).alias("rule"),
        F.get(verdicts, F.when(F.col("hit") < 0, F.lit(len(globs))).otherwise(F.col("hit"))).alias("verdict"),
    )
