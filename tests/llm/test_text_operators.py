"""Each text operator against a plain version, on rows built here, odd ones included.

All texts, keys and labels are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crossmark.llm import ann_search, byte_bpe
from crossmark.llm.ann_search import nearest_vectors
from crossmark.llm.exact_dedup import exact_dedup
from crossmark.llm.hashing import shingle_hashes, utf8, word_hashes
from crossmark.llm.language_id import fit_centroids, identify_language
from crossmark.llm.line_dedup import PRINT_RADIUS, dedup_lines, edits_within, line_prints, run_keys, within_edits
from crossmark.llm.linking import linked_groups
from crossmark.llm.ngram_join import ngram_groups
from crossmark.llm.packing import pack_documents, read_tokenizer, word_encoder
from crossmark.llm.storage import Workspace
from crossmark.llm.token_counts import section_token_counts
from crossmark.llm.toxicity import score_toxicity
from crossmark.llm.url_filter import judge_urls

SCHEMA = "doc_id long, text string, lang string, key string, id long"


def words(seed: int, n: int, stock: int = 400) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(3 + i % 5)) for i in (rng.randrange(stock) for _ in range(n))]


def table(spark, texts: list[str | None]):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, None, "x", None) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd_texts() -> list[str | None]:
    base = words(1, 300)
    near = [*base[:150], "changed", *base[151:]]
    return [
        " ".join(base),
        None,
        "",
        " \n\t ",
        "One",
        "one",
        "two words",
        " ".join(near),
        " ".join(base),
        " ".join(words(2, 300)),
        "É à ü 漢字   don't stop   \n\n" + "x" * 70_000,
        " ".join(words(3, 20_000)),
        " ".join(base).upper(),
    ]


def test_word_hashes_depend_on_the_word_alone():
    texts = pa.array(["b a", None, "a", "", "xa A\ta"])
    hashes, first = word_hashes(*utf8(texts))
    assert first.tolist() == [0, 2, 2, 3, 3, 6]
    assert hashes[1] == hashes[2] == hashes[4] == hashes[5] and len(set(hashes.tolist())) == 3
    assert [len(s) for s in shingle_hashes(hashes, first, 3)] == [1, 0, 1, 0, 1]


def components(texts: list[str | None], n: int, percent: int) -> list[tuple[int, int, int]]:
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + n]) for i in range(len(w) - n + 1)} or ({tuple(w)} if w else set()))
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    return [(i, len(s), r) for i, (s, r) in enumerate(zip(sets, root))]


def test_ngram_groups_match_all_pairs(spark, odd_texts):
    got = sorted(tuple(r) for r in ngram_groups(table(spark, odd_texts)).collect())
    assert got == components(odd_texts, 3, 90)


def test_ngram_groups_follow_chains_of_near_copies(spark):
    chain = [words(5, 120)]
    for i in range(12):  # each differs from the one before in one more word
        chain.append([*chain[-1]])
        chain[-1][9 * i + 4] = f"new{i}"
    texts = [" ".join(c) for c in random.Random(1).sample(chain, len(chain))] * 2 + [" ".join(words(i, 80)) for i in range(20)]
    got = sorted(tuple(r) for r in ngram_groups(table(spark, texts), words=3, percent=90).collect())
    assert got == components(texts, 3, 90)


def test_lists_are_worked_off_in_shares(spark):
    """Numbers that share a key are linked if they are neighbours; no written share holds most of the lists."""
    rng = random.Random(4)
    rows = [(key, i, 10, 0) for key in range(60) for i in sorted(rng.sample(range(200), 12))]
    root = list(range(200))
    for key in range(60):
        members = {i for k, i, *_ in rows if k == key}
        for i in sorted(members):
            if i + 1 in members:
                low, high = sorted((root[i], root[i + 1]))
                root = [low if x == high else x for x in root]
    sizes = []

    class Counted(Workspace):
        def store(self, df):
            stored = super().store(df)
            if "item" in df.columns:
                sizes.append(stored.count())
            return stored

    index = spark.createDataFrame(rows, "key long, id long, size int, pos int")
    groups = linked_groups(Counted(spark, "shares"), index, 90, lambda pairs: pairs.where("b - a = 1"), shares=4)
    assert {r["id"]: r["component"] for r in groups.collect()} == {i: x for i, x in enumerate(root) if root.count(x) > 1}
    assert len(sizes) == 8 and max(sizes) < len(rows) / 2


def test_exact_dedup_keeps_the_longest_of_equal_texts(spark, odd_texts):
    texts = [*odd_texts, "o ne", "on e  "]
    docs = table(spark, texts)
    got = {r["doc_id"]: r for r in exact_dedup(docs.where("doc_id < 6"), docs.where("doc_id >= 6")).collect()}
    bare = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
    for i, b in enumerate(bare):
        group = [j for j, other in enumerate(bare) if other == b]
        keep = min(group, key=lambda j: (-len(texts[j] or ""), j))
        assert tuple(got[i])[1:] == (keep, len(group), i == keep, hashlib.sha256(b.encode()).hexdigest())


def test_edit_limit_matches_the_table():
    rng = random.Random(3)
    for _ in range(200):
        a, b = ("".join(rng.choice("abé") for _ in range(rng.randrange(9))) for _ in "ab")
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        assert [within_edits(a, b, k) for k in range(10)] == [row[-1] <= k for k in range(10)]


def test_repeated_and_similar_lines_stay_once(spark):
    passage = " ".join(words(7, 60))
    similar = passage[:-1] + "#!"
    own = [" ".join(words(20 + i, 30)) for i in range(4)]
    texts = [f"{own[0]}\n{passage}", f"{passage}\n{own[1]}", f"{own[2]}\n{similar.upper()}\nshort one\n{own[2]}", None, "short one", "", own[3]]
    got = {r["doc_id"]: r for r in dedup_lines(table(spark, texts)).collect()}
    assert [got[i]["text"] for i in range(7)] == [texts[0], own[1], f"{own[2]}\nshort one", None, "short one", "", own[3]]
    assert got[0].asDict().keys() == {"doc_id", "text", "lang", "key", "id"}


def test_short_lines_take_part_by_their_letters(spark):
    own = [" ".join(words(40 + i, 30)) for i in range(2)]
    shared = ["All rights reserved.", "这一行文字没有空格但是它很长", "2024-01-02 10:20:30", "Read more"]
    got = {r["doc_id"]: r["text"] for r in dedup_lines(table(spark, ["\n".join([x, *shared]) for x in own])).collect()}
    assert got == {0: "\n".join([own[0], *shared]), 1: "\n".join([own[1], *shared[2:]])}


def test_lines_with_changed_words_are_found(spark):
    rng = random.Random(6)
    texts, similar = [], 0
    for i, n in enumerate([8, 12, 20, 40, 90] * 24):
        line = words(1000 + i, n, 10_000)
        other = [*line]
        for k in rng.sample(range(n), max(1, n // 12)):
            other[k] = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in other[k])
        a, b = " ".join(line), " ".join(other)
        similar += within_edits(a, b, len(a) // 10)
        texts += [a, b]
    got = {r["doc_id"]: r["text"] for r in dedup_lines(table(spark, texts)).collect()}
    gone = [i for i in range(len(texts)) if got[i] == ""]
    assert similar > 80 and all(i % 2 and within_edits(texts[i - 1], texts[i], len(texts[i]) // 10) for i in gone)
    assert len(gone) >= 0.98 * similar


def test_only_similar_lines_have_close_prints():
    rng = random.Random(8)
    lines = [words(i, 120, 200) for i in range(200)]
    changed = [[w if rng.random() > 0.06 else "other" for w in line] for line in lines]
    one, two = (line_prints([" ".join(x).encode() for x in side]).view(np.uint64) for side in (lines, changed))
    assert (np.bitwise_count(one ^ two).sum(axis=1) <= PRINT_RADIUS).all()
    unlike = np.bitwise_count(one[:, None] ^ one[None]).sum(axis=2)[np.triu_indices(len(lines), 1)]
    assert (unlike <= PRINT_RADIUS).mean() < 0.01


def test_keys_and_print_of_a_line_do_not_depend_on_the_lines_beside_it():
    lines = [" ".join(words(i, n)).encode() for i, n in enumerate([1, 3, 9, 40, 400] * 8)]
    keys, exist = run_keys(lines)
    assert exist.any(axis=1).all() and exist[4::5].all()
    prints = line_prints(lines)
    for i, line in enumerate(lines):
        assert (line_prints([line])[0] == prints[i]).all()
        for share in (1, 8):
            assert (run_keys([line], share)[0] == keys[i]).all()


def test_edit_limits_of_many_pairs_match_those_of_single_pairs(monkeypatch):
    rng = random.Random(12)
    a, b, most = [], [], []
    for size in [*range(9), 63, 64, 65, 127, 128, 129, 200, 400] * 12:
        one = [rng.choice("abcé漢𝄞") for _ in range(size)]
        other = [*one]
        most.append(rng.randrange(size // 8 + 3))
        for _ in range(most[-1] + rng.randrange(-1, 4)):
            at = rng.randrange(len(other) + 1)
            other[at : at + rng.randrange(2)] = rng.choice(["", "x", "a"])
        a.append("".join(one))
        b.append("".join(other))
    expected = [within_edits(x, y, k) for x, y, k in zip(a, b, most)]
    assert 0.3 < np.mean(expected) < 0.95
    assert edits_within(a, b, np.array(most)).tolist() == expected
    monkeypatch.setattr("crossmark.llm.line_dedup._CELLS", 100)
    assert edits_within(a, b, np.array(most)).tolist() == expected
    assert edits_within([], [], np.array([], np.int64)).tolist() == []


def test_urls_follow_the_longest_site_rule_and_then_the_globs(spark):
    cases = {
        "http://A.Example.com/en/1?x": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://x.org/a.net/es/": ("x.org", "/a.net/es/", None, "allow"),
        "http://net/es/#a": ("net", "/es/", "net/es/", "block"),
        "http://casino.org/": ("casino.org", "/", None, "block"),
        "no scheme": ("", "", None, "allow"),
        "http://x.org/" + "é/" * 5000: ("x.org", "/" + "é/" * 5000, None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    assert [tuple(r)[1:] for r in sorted(judge_urls(pages).collect())] == list(cases.values())


def test_toxicity_separates_unseen_documents(spark):
    rng = random.Random(2)
    texts: list[str | None] = []
    for i in range(600):
        w = words(100 + i, 40)
        if i % 3 == 0:
            w[rng.randrange(40)] = w[rng.randrange(40)] = rng.choice(["idiot", "scum", "MORON!", "you loser"])
        texts.append(" ".join(w))
    docs = table(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)] + [(9999, 1), (1, None)], "doc_id long, toxic int")
    got = {r["doc_id"]: r["score"] for r in score_toxicity(docs, labels).collect()}
    assert len(got) == 602 and all(0 <= s <= 1 for s in got.values())
    assert all((got[i] >= 0.7) == (i % 3 == 0) for i in range(400, 600)) and max(got[600], got[601]) < 0.7
    assert {r["score"] for r in score_toxicity(docs, labels.limit(0)).collect()} == {0.0}


def test_toxic_words_of_any_language_are_learned(spark):
    rng = random.Random(8)
    # made-up words: "gro..." are insults of a made-up language, and "vile" is a harmless word there
    insults = [f"gro{x}" for x in ("bak", "dul", "fem", "nip", "tos")]
    texts = []
    for i in range(900):
        w = words(3000 + i, 40)
        w[5:8] = rng.sample(insults, 3) if i % 5 == 0 else ["vile"] * 3
        texts.append(" ".join(w))
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int")
    plain = [" ".join(words(5000 + i, 40)) for i in range(50)]
    got = {r["doc_id"]: r["score"] for r in score_toxicity(table(spark, texts + plain), labels).collect()}
    assert all((got[i] >= 0.7) == (i < 900 and i % 5 == 0) for i in range(600, 950))


def test_language_of_unseen_documents(spark):
    stock = {"en": "the and of with that from this have", "de": "der und nicht mit das ist eine auch", "fr": "le les dans pour que est une avec"}
    rows = []
    for i in range(240):
        lang = list(stock)[i % 3]
        rows.append((i, " ".join(random.Random(i).choices(stock[lang].split(), k=30)), lang))
    rows += [(240, None, "en"), (241, "12 34 !?", "de"), (242, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in identify_language(docs, fit_centroids(docs.where("doc_id < 120"))).collect()}
    assert all(got[i]["lang_pred"] == rows[i][2] and got[i]["accepted"] for i in range(240))
    assert all(tuple(got[i])[1:] == ("und", 0.0, False) for i in (240, 241, 242))
    untrained = identify_language(docs, fit_centroids(docs.limit(0)))
    assert {r["lang_pred"] for r in untrained.collect()} == {"und"}


def test_vector_search_finds_the_nearest(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[300:700] = vectors[7]  # many copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, []), (2005, [1.0, 2.0])]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got: dict[int, list] = {}
    for r in nearest_vectors(data, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 20):
        near = np.round(unit @ unit[q], 9)
        near[q] = -2
        hits += len(set(np.lexsort((np.arange(1500), -near))[:5]) & set(got[q]))
    assert set(got) == set(range(0, 1500, 20)) and hits / (5 * len(got)) >= 0.9
    assert got[320] == [7, 300, 301, 302, 303]
    assert nearest_vectors(data.limit(0), F.lit(True)).count() == 0


def test_vector_search_sends_queries_once_per_block(spark, monkeypatch):
    vectors = np.random.default_rng(5).normal(size=(600, 8)).astype(np.float32).astype(float)
    data = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    monkeypatch.setattr(ann_search, "SHARD_ROWS", 100)
    monkeypatch.setattr(ann_search, "MOST_SHARD_ROWS", 100)
    monkeypatch.setattr(ann_search, "QUERY_BYTES", 1500)
    sent, store = [], Workspace.store

    def watched(work, df):
        stored = store(work, df)
        if "queries" in df.columns:
            sent.extend(len(r["queries"]) for r in stored.collect())
        return stored

    monkeypatch.setattr(Workspace, "store", watched)
    got: dict[int, set] = {}
    for r in nearest_vectors(data, F.col("vec_id") % 10 == 0).collect():
        got.setdefault(r["query_id"], set()).add(r["vec_id"])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = {q: set(np.argsort(-(unit @ unit[q]))[1:6].tolist()) for q in range(0, 600, 10)}
    assert set(got) == set(near) and sum(len(near[q] & got[q]) for q in near) >= 0.9 * 5 * len(near)
    assert 1 < len(sent) <= 3 and max(sent) < 3000  # 7 shards, but each query is held once


def test_byte_bpe_tree_equals_one_pass(spark, odd_texts):
    ranks = byte_bpe.read_ranks()
    enc = byte_bpe.encoding(ranks)
    text = "it's  we'll\n\n 12 x漢字 don't  ?!  " * 40 + "y" * 300
    for leaf in (7, 50, 333):
        assert byte_bpe.encode_text(enc, text, leaf).tolist() == enc.encode_ordinary(text)
    ids = byte_bpe.encode(F.col("text"), ranks)
    rows = table(spark, odd_texts).select("doc_id", ids.alias("ids"))
    for r in rows.select("doc_id", "ids", byte_bpe.decode(F.col("ids"), ranks).alias("bytes")).collect():
        text = odd_texts[r["doc_id"]] or ""
        assert r["ids"] == enc.encode_ordinary(text) and bytes(r["bytes"]) == text.encode()


def test_section_counts_add_up(spark, odd_texts):
    ranks = byte_bpe.read_ranks()
    texts = [*odd_texts, "a\n\nb c\n", "\n"]
    got: dict[int, list] = {}
    for r in section_token_counts(table(spark, texts), ranks).orderBy("doc_id", "section").collect():
        got.setdefault(r["doc_id"], []).append(r)
    for i, t in enumerate(texts):
        t = t or ""
        n = len(byte_bpe.encoding(ranks).encode_ordinary(t))
        assert sum(r["n_tokens"] for r in got[i]) == n == got[i][0]["doc_tokens"]
        assert [r["start_char"] for r in got[i]] == [0, *(r["end_char"] for r in got[i][:-1])] and got[i][-1]["end_char"] == len(t)


def test_packing_places_every_token_once(spark, odd_texts):
    rng = random.Random(5)
    texts = [*odd_texts, *(" ".join(words(i, rng.randrange(1, 900))) for i in range(150))]
    definition = read_tokenizer()
    pieces = pack_documents(table(spark, texts), definition).collect()
    ids = [np.frombuffer(x + b"\x02\0\0\0", "<u4") for x in word_encoder(definition).encode([t or "" for t in texts])]
    whole = word_encoder(definition).tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert all(list(a) == [*b.ids, 2] for a, b in zip(ids, whole))
    documents: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        assert p["start"] == documents.get(p["doc_id"], 0) and p["doc_tokens"] == len(ids[p["doc_id"]])
        documents[p["doc_id"]] = p["start"] + p["length"]
        assert p["ids_crc32"] == zlib.crc32(ids[p["doc_id"]][p["start"] : p["start"] + p["length"]].tobytes())
    assert documents == {i: len(x) for i, x in enumerate(ids)}
    filled: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled.get(p["sequence_id"], 0)
        filled[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(filled.values()) <= 4096 and sum(filled.values()) / len(filled) > 0.9 * 4096


def test_empty_tables(spark, odd_texts):
    none = table(spark, odd_texts).limit(0)
    ranks = byte_bpe.read_ranks()
    for result in (
        ngram_groups(none),
        exact_dedup(none, none),
        dedup_lines(none),
        section_token_counts(none, ranks),
        pack_documents(none, read_tokenizer()),
        score_toxicity(none, none.select("doc_id", F.lit(1).alias("toxic"))),
    ):
        assert result.count() == 0


def test_long_white_space_is_encoded_past_the_matcher():
    enc = byte_bpe.encoding(byte_bpe.read_ranks())
    for gap in (" " * 1500, "\n" * 1200 + " " * 900, "  \t" * 700):
        for text in (f"one{gap}two", f"{gap}two", f"one{gap}", f"a{gap}.{gap}b", gap):
            assert byte_bpe.encode_text(enc, text, 400).tolist() == enc.encode_ordinary(text)
    text = "a" + " " * 2_000_000 + "b"
    ids = byte_bpe.encode_text(enc, text)
    assert byte_bpe.decode_ids(enc, ids) == text.encode()


def test_a_zero_character_is_part_of_its_word():
    hashes, first = word_hashes(*utf8(pa.array(["a\0b c", "a b c"])))
    assert first.tolist() == [0, 2, 5] and hashes[1] == hashes[4]
