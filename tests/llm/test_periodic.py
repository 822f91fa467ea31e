"""Periodic runs of made-up texts, against a search of every period at every place."""

import hashlib
import random
import re

from chequer.llm import periodic

COLUMNS = "doc_id long, text string, runs string, doc string"


def plain_runs(words):
    """(start, length, period) of all runs, by comparing every word with the one a period on."""
    found, n = {}, len(words)
    for p in range(1, n // 2 + 1):
        start = 0
        for i in range(n - p + 1):
            if i == n - p or words[i] != words[i + p]:
                length = i - start + p
                if i > start and length >= max(12, 2 * p):
                    found.setdefault((start, length), p)
                start = i + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def plain_collapsed(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    rng = random.Random(5)
    texts = [None, "", " \n ", "a", "la " * 11, "la " * 12, "la\t" * 13 + "é", "  x" * 20, "ab ab ab ab\n" * 3 + "ab", "lost in a loop " * 4000]
    for _ in range(150):
        letters, n = rng.choice(["ab", "abc", "abcdefgh"]), rng.randrange(90)
        words = [rng.choice(letters) for _ in range(n)]
        if n > 5 and rng.random() < 0.6:
            words += words[rng.randrange(n) :] * rng.randrange(6) + words[:3]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    return texts


def test_runs_equal_a_plain_search(spark):
    texts = made_up_texts()
    rows = [(i, t, "own", "own") for i, t in enumerate(texts)]
    got = {r["doc"]["doc_id"]: r for r in periodic.collapse_runs(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert len(got) == len(texts)
    assert all(r["doc"]["runs"] == "own" and r["doc"]["doc"] == "own" for r in got.values())
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 4)]
        assert [tuple(r) for r in got[i]["runs"]] == runs, t
        assert got[i]["collapsed"] == plain_collapsed(words, runs), t


def test_digests_name_the_longest_run(spark):
    words = ("x " * 12 + "y z " * 6 + "q").split()
    docs = spark.createDataFrame([(1, " ".join(words)), (1, "no loop"), (None, None)], "doc_id long, text string")
    looped, plain, empty = sorted(periodic.run_digests(docs).collect(), key=lambda r: -r["n_runs"] * 10 - (r["doc_id"] or 0))
    assert [looped[c] for c in ("n_runs", "start", "length", "period", "exponent_milli")] == [2, 0, 12, 1, 12000]
    assert looped["runs_sha256"] == hashlib.sha256(b"0,12,1\n12,12,2\n").hexdigest()
    assert looped["collapsed_sha256"] == hashlib.sha256(b"x y z q").hexdigest()
    assert plain["start"] is None and plain["collapsed_sha256"] == hashlib.sha256(b"no loop").hexdigest()
    assert empty["n_runs"] == 0 and empty["runs_sha256"] == empty["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()


def test_no_documents(spark):
    assert periodic.run_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0
