"""Source audit, SimHash groups and conversation repair against plain versions.

All texts, turns and keys are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from functools import lru_cache

import numpy as np
import xxhash

from crossmark.llm import source_audit
from crossmark.llm.conversation_repair import repair_conversations, repair_digests
from crossmark.llm.queries import source_differences
from crossmark.llm.simhash_groups import bit_planes, near_rows, simhash_groups
from tests.compare import assert_same, duck
from tests.conftest import data_root

#: Extra columns have names that the operators use inside.
DOCUMENTS = "doc_id long, text string, lang string, source string, term string, print long, component long"


def documents(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, 2) for r in rows], DOCUMENTS)


def odd_documents() -> list[tuple]:
    rng = random.Random(4)
    stock = ["".join(rng.choice("aBcdéß漢") for _ in range(rng.randrange(1, 12))) for _ in range(60)] + ["y" * 300, "y" * 301]
    rows = [(i, " ".join(rng.choices(stock, k=rng.randrange(40))), rng.choice(["a", "b", None]), rng.choice(["s", "t", None])) for i in range(60)]
    rows += [(60, None, "a", "silent"), (61, "", "", ""), (62, "1 2-3", "mute", "s"), (63, "one two", "mute", "t")]
    return rows + [rows[0]] * 3 + [(None, "y" * 50_000, "a", "s")]


def test_source_audit_matches_its_statement(spark, tmp_path):
    documents(spark, odd_documents()).toPandas().to_parquet(tmp_path / "documents.parquet")
    expected = duck(str(tmp_path), source_audit.SOURCE_AUDIT_SQL)
    assert set(expected["part"]) == {"pair", "term"} and (expected["lang"] == "mute").sum() == 2
    assert_same(source_audit.audit_sources(documents(spark, odd_documents())), expected)
    assert_same(source_audit.audit_sources(documents(spark, odd_documents()), prefixes=(1, 3)), expected)


def test_source_audit_of_stored_documents(spark):
    for folder in ("sf0.001", "odd"):
        base = os.path.join(data_root(), folder)
        assert_same(source_differences(spark, base), duck(base, source_audit.SOURCE_AUDIT_SQL))


def test_shares_are_exact_for_large_counts():
    counts, totals = [1, 7, 10**14, 9 * 10**15 - 1, 5], [1, 9, 3 * 10**14, 9 * 10**15, 9 * 10**15]
    expected = [1 + 10**9 * c // t for c, t in zip(counts, totals)]
    assert source_audit.share(np.array(counts), np.array(totals)).tolist() == expected


def plain_print(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_planes_find_all_near_fingerprints():
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 2**64, 100, np.uint64)
    for i in range(1, 60):  # chains of fingerprints with one to eight flipped bits
        prints[i] = prints[i - 1] ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, 1 + i % 8).astype(np.uint64))
    for radius in (0, 1, 3, 4, 7):
        query, row = near_rows(bit_planes(prints), prints, radius)
        found = {(int(q), int(r)) for q, r in zip(query, row) if r < len(prints)}
        apart = np.bitwise_count(prints[:, None] ^ prints[None])
        assert found == {(int(q), int(r)) for q, r in zip(*np.nonzero(apart <= radius))}


def test_simhash_groups_match_all_pairs(spark, monkeypatch):
    rng = random.Random(5)
    stock = [f"w{i}" for i in range(500)]
    texts = [None, "", " \n", "One", "one", "é 漢字 \x00 x", "long " * 30_000]
    for _ in range(30):
        base = rng.choices(stock, k=rng.randrange(3, 400))
        for _ in range(rng.randrange(1, 9)):
            base[rng.randrange(len(base))] = rng.choice(stock)
            texts.append(" ".join(base))
    rows = [(i + 5, t, None, None) for i, t in enumerate(texts)]
    rows += rows[10:12]
    prints = np.array([plain_print(r[1]) for r in rows], np.uint64)
    root = np.array([r[0] for r in rows])
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 4
    for _ in rows:
        root = np.where(near, root[None], 1 << 60).min(1)
    expected = sorted((r[0], f"{int(p):016x}", int(c)) for r, p, c in zip(rows, prints, root))
    assert sorted(map(tuple, simhash_groups(documents(spark, rows)).collect())) == expected
    monkeypatch.setattr("crossmark.llm.simhash_groups._BLOCK_ROWS", 4)  # many small blocks, several per key
    assert sorted(map(tuple, simhash_groups(documents(spark, rows)).collect())) == expected


def plain_repair(turns: list[tuple[str, str]]) -> tuple:
    """Tries all edits, and takes the least of cost and trail."""
    seen, faults = set(), []
    for role, text in turns:
        body = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    after = {"": "su", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}

    @lru_cache(None)
    def best(i: int, last: str, inserted: int) -> tuple:
        ways = [(0, "", ())] if i == len(turns) and last in ("", "a") else []

        def then(cost: int, edit: str, state: str, lines: tuple, at: int, n: int = 0) -> None:
            rest = best(at, state, n)
            ways.append((cost + rest[0], edit + rest[1], lines + rest[2]))

        other = after[last][-1]
        if inserted < 3:
            then(2, "I", other, (names[other] + ":",), i, inserted + 1)
        if i < len(turns):
            (role, text), cut = turns[i], faults[i] == "truncated"
            then(3, "D", last, (), i + 1)
            if faults[i] not in ("blank", "duplicate"):
                then(2 + cut, "R", other, (f"{names[other]}:{text}",), i + 1)
                if role[:1] and role[:1] in after[last]:
                    then(0 + cut, "K", role[:1], (f"{role}:{text}",), i + 1)
        return min(ways, default=(10**9, "", ()))

    cost, trail, lines = best(0, "", 0)
    roles = [t[0][:1] for t in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    counts = tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
    return *counts, illegal, cost, trail, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_repairs_are_the_cheapest_and_least(spark):
    rng = random.Random(6)
    rows = []
    for conv in [*range(150), None]:
        for turn in range(rng.choice([1, 2, 5, 9, 30])):
            role = rng.choice(["user", "assistant", "system", "user", "assistant", "tool", "", None])
            text = rng.choice(["Yes.", "No!", "Well", "", " \t", "So? ", None, f"Text {turn}.", f"Text {turn}"])
            rows += [(conv, rng.choice([turn, turn, turn + 3, None]), role, text, 7)] * rng.choice([1, 1, 1, 2])
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part long")
    expected = {}
    for conv in {r[0] for r in rows}:
        mine = [(r[1], r[2] if r[2] is not None else " ", r[3] if r[3] is not None else " ") for r in rows if r[0] == conv]
        mine.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        turns = [r[0] for r in mine if r[0] is not None]
        gaps = turns[-1] - turns[0] + 1 - len(set(turns)) if turns else 0
        expected[conv] = (conv, gaps, *plain_repair([r[1:] for r in mine]))
    for size in (1000, 3):  # whole conversations, and parts that several tasks may repair
        got = repair_digests(repair_conversations(table, size)).collect()
        assert {r["conv_id"]: tuple(r) for r in got} == expected and len(got) == len(expected)


def test_empty_tables(spark):
    empty = documents(spark, []).limit(0)
    assert source_audit.audit_sources(empty).count() == simhash_groups(empty).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_digests(repair_conversations(turns)).count() == 0
