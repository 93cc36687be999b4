"""URL rules and token positions against plain versions, and what the corpus pipeline's stages keep.

All texts, addresses and labels are made up for the tests.
"""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

import corpus_pipeline
from crossmark.llm import byte_bpe, exact_dedup
from crossmark.llm.hashing import utf8
from crossmark.llm.token_counts import section_token_counts
from crossmark.llm.url_filter import SITE_RULES, SPAM_GLOBS, WildcardAutomaton, judge_urls
from tests.llm.test_text_operators import table, words

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def glob_fits(glob: str, text: str) -> bool:
    parts = {"**": ".*", "*": "[^/]*"}
    return re.fullmatch("".join(parts.get(p) or re.escape(p) for p in re.findall(r"\*\*|\*|[^*]", glob)), text, re.S) is not None


def test_wildcards_match_as_regular_expressions():
    rng = random.Random(3)
    globs = ["".join(rng.choice(["a", "b", ".", "/", "*", "**", "é"]) for _ in range(rng.randrange(1, 9))) for _ in range(60)]
    globs = [re.sub(r"\*{3,}", "**", g) for g in globs]
    texts = ["".join(rng.choice("ab./é") for _ in range(rng.randrange(0, 12))) for _ in range(800)] + ["", "a" * 5000]
    got = WildcardAutomaton(globs).matches(*utf8(pa.array(texts)))
    expected = [[glob_fits(g, t) for g in globs] for t in texts]
    assert got.tolist() == expected and sum(map(sum, expected)) > 1000


def judged(url: str | None) -> tuple:
    """The verdict on one address, rule by rule."""
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [r for r in SITE_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    if fits:
        best = max(fits, key=lambda r: len(r.name))
        return host, path, best.name, best.verdict
    return host, path, None, "block" if any(glob_fits(g, f".{host}{path}") for g in SPAM_GLOBS) else "allow"


def test_verdicts_follow_the_rules_one_by_one(spark):
    rng = random.Random(4)
    hosts = ["Example.com", "www.example.com", "a.www.example.com", "x.net", "net", "casino.org", "spam.net", "xcom", "b.org"]
    paths = ["", "/", "/en", "/en/", "/en/a?b#c", "/es/x", "/fr/", "/xxx", "?/en/", "#/es/"]
    urls = [rng.choice(["http://", "https://", "", "x://y://"]) + rng.choice(hosts) + rng.choice(paths) for _ in range(500)] + [None, "", "://"]
    pages = spark.createDataFrame([(i // 2, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = [tuple(r) for r in judge_urls(pages).collect()]
    assert sorted(got, key=str) == sorted(((i // 2, *judged(u)) for i, u in enumerate(urls)), key=str)
    assert judge_urls(pages.limit(0)).count() == 0


def test_tokens_belong_to_the_line_they_begin_in(spark):
    ranks = byte_bpe.read_ranks()
    enc = byte_bpe.encoding(ranks)
    texts = [None, "", "\n", "one\n\n two  \n  three", "é漢\n字 🙂\n🙂", "  \n\n\n  x", "\n".join(" ".join(words(i, 7)) for i in range(50))]
    expected = set()
    for i, text in enumerate(texts):
        text = text or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+$", text) or [""]
        starts = [sum(map(len, lines[:k])) for k in range(len(lines))]
        counts, at = [0] * len(lines), 0
        ids = enc.encode_ordinary(text)
        for token in ids:
            # a token that begins inside a character belongs to that character
            char = next(c for c in range(len(text)) if len(text[: c + 1].encode()) > at)
            counts[max(k for k, s in enumerate(starts) if s <= char)] += 1
            at += len(enc.decode_single_token_bytes(token))
        expected |= {(i, k, s, s + len(lines[k]), counts[k], len(ids)) for k, s in enumerate(starts)}
    rows = section_token_counts(table(spark, texts), ranks).collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected


def test_shards_of_exact_dedup_follow_all_rows(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "SHARD_DIGESTS", 5)
    old, new = table(spark, ["a", "b"]), table(spark, [None, None, *(f"text {i % 20}" for i in range(40)), " a "]).where("doc_id > 1")
    got = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in exact_dedup.exact_dedup(old, new).collect()}
    assert got == {0: (42, 2), 1: (1, 1), 42: (42, 2)} | {i: (2 + (i - 2) % 20, 2) for i in range(2, 42)}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """400 clean and 100 toxic documents, then odd ones: near copies, a shared line, no text, no language."""
    stock = {"en": "the and of with that from this have", "de": "der und nicht mit das ist eine auch"}
    rows = []
    for i in range(500):
        lang = "en" if i % 2 else "de"
        w = [x for pair in zip(words(9000 + i, 40, 10_000), random.Random(i).choices(stock[lang].split(), k=40)) for x in pair]
        if i % 5 == 0:
            w[10:12] = ["idiot", "scum"]
        rows.append((i, " ".join(w), lang))
    line = " ".join(words(77, 20)) + " the and of with that"
    rows += [(500, rows[1][1], "en"), (501, rows[2][1] + " extra", "de"), (502, f"{rows[3][1]} {rows[4][1]}\n{line}", "en")]
    rows += [(503, f"{line}\n{rows[6][1]} {rows[7][1]}", None), (504, None, "en"), (505, "", None), (506, "12 34 !?", "de")]
    path = str(tmp_path_factory.mktemp("corpus"))
    documents = spark.createDataFrame([(i, t, lang, "web", len(t or "")) for i, t, lang in rows], DOCUMENTS)
    documents.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_takes_out_its_own(spark, corpus):
    docs, gone, texts = spark.read.parquet(f"{corpus}/documents.parquet"), {}, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {r["doc_id"] for r in docs.collect()}
        docs = spark.createDataFrame(stage(spark, docs, corpus).collect(), DOCUMENTS)
        kept = {r["doc_id"]: r for r in docs.collect()}
        assert kept.keys() <= before and all(r["n_chars"] == len(r["text"] or "") for r in kept.values() if r["text"] is not None)
        gone[name], texts[name] = before - kept.keys(), {i: r["text"] for i, r in kept.items()}
    assert gone["toxicity"] == {i for i in range(500) if i % 5 == 0}
    assert gone["language"] == {504, 505, 506}
    assert gone["line_dedup"] == set() and texts["line_dedup"][500] == ""
    assert "\n" in texts["line_dedup"][502] and "\n" not in texts["line_dedup"][503]
    assert gone["near_copies"] <= {500, 501}


def test_pipeline_packs_what_is_left_and_takes_an_empty_table(spark, corpus, tmp_path):
    pieces = corpus_pipeline.run(spark, corpus).collect()
    assert {i for i in range(500) if i % 5} <= {p["doc_id"] for p in pieces} and not any(p["doc_id"] < 500 and p["doc_id"] % 5 == 0 for p in pieces)
    for name in ("documents", "labels"):
        spark.read.parquet(f"{corpus}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
