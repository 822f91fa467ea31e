"""Operators on whole texts against plain Python, on made-up texts with odd rows among them."""

import hashlib
import random
import re
from collections import Counter

import numpy as np

from chequer.llm import decontaminate, jaccard, mixing, quality, repeats, toxicity
from chequer.llm.suffixes import HashedText

ODD = [None, "", "   ", "one", "ONE", "é è é", "a b c", "\n\n", "x" * 5000, "a b c"]


def _texts(seed: int, n: int, words: int = 40) -> list:
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(200)]
    out = []
    for _ in range(n):
        text = rng.choices(vocabulary, k=rng.randint(5, words))
        out.append(" ".join(text))
        if rng.random() < 0.5:  # a near copy
            text = text[:]
            text[rng.randrange(len(text))] = "changed"
            out.append(" ".join(text))
    return out


def _check_repeats(make_docs, texts: list) -> None:
    got = {r["doc"]["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in repeats.remove_repeats(make_docs(texts)).collect()}
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 400] for d in data for i in range(len(d) - 399))
    for i, d in enumerate(data):
        gone = np.zeros(len(d) + 1, bool)
        for at in range(len(d) - 399):
            if seen[d[at : at + 400]] > 1:
                gone[at : at + 400] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        assert got[i] == (len(d), gone.sum(), (gone[1:] < gone[:-1]).sum(), hashlib.sha256(kept).hexdigest()), i


def test_near_copies_equal_brute_force(make_docs):
    texts = _texts(1, 120) + ODD
    got = {r["id"]: (r["n"], r["component"]) for r in jaccard.linked_documents(make_docs(texts), size=3, percent=80).collect()}
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[r] == r for r in root):
            break
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_one_of_repeated_rows_stays_whole(spark):
    """Copies with one id, and copies without any, keep one text that the next stage leaves alone."""
    a, b, c = (" ".join(random.Random(k).choices([f"w{i}" for i in range(300)], k=150)) for k in range(3))
    rows = [(1, a), (1, a), (None, b), (None, b), (None, b + " more"), (3, c), (2, c), (None, c), (4, None), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = jaccard.drop_near_copies(docs)
    got = Counter((r["doc_id"], r["text"]) for r in repeats.cut_repeats(left).collect())
    assert sum(got.values()) == 6 and got[1, a] == got[2, c] == 1 and got[None, b] + got[None, b + " more"] == 1
    assert got[4, None] == 2 and got[5, ""] == 1


def test_repeats_equal_brute_force(make_docs):
    rng = random.Random(2)
    passage = "".join(rng.choices("abcdé ", k=900))
    noise = lambda n: "".join(rng.choices("abcdefgh \n", k=n))
    texts = [noise(300) + passage + noise(200), noise(50) + passage[200:700], passage[:420] + noise(700), "ab" * 500, noise(1200), noise(399), *ODD, "z" * 401, "q" * 400]
    _check_repeats(make_docs, texts)


def test_passage_with_many_surroundings(make_docs, monkeypatch):
    """However many texts surround a passage, few of them meet in one task."""
    rng, compare = random.Random(5), repeats.shared_strings
    passage = "".join(rng.choices("abcdé ", k=400))
    noise = lambda n: "".join(rng.choices("abcdefgh \n", k=n))

    def watched(pieces, count, anchor, group, size):
        assert np.unique(group, return_counts=True)[1].max() <= 1000
        return compare(pieces, count, anchor, group, size)

    monkeypatch.setattr(repeats, "shared_strings", watched)
    _check_repeats(make_docs, [noise(rng.randrange(60)) + passage[rng.randrange(9) :] + noise(rng.randrange(60)) for _ in range(1300)] + [passage, passage, "x" * 500])


def test_passages_are_measured_in_words_too(spark, tmp_path):
    """51 short words that repeat are cut, 50 are not; nor is the text around them."""
    import corpus_pipeline

    rng = random.Random(6)
    some = lambda n: " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(1000)}" for _ in range(n))
    long, short, wide = some(51), some(50), "".join(rng.choices("abcdefgh", k=450))
    around = [some(9) for _ in range(6)]
    texts = [f"{a} {p} {b}" for p, a, b in ((long, *around[:2]), (long, *around[2:4]), (short, *around[4:]), (short, *around[1:3]), (wide, "One", "two"), (wide, "Six", "4"))]
    docs = spark.createDataFrame([(None if i == 1 else i, t) for i, t in enumerate([*texts, None, ""])], "doc_id long, text string")
    got = [r["text"] for r in corpus_pipeline.cut_repeated_passages(spark, docs, str(tmp_path)).collect()]
    expected = [f"{around[0]}  {around[1]}", f"{around[2]}  {around[3]}", *texts[2:4], "Onetwo", "Six4", None, ""]
    assert Counter(got) == Counter(expected)


def test_suffixes_are_sorted():
    data = np.frombuffer(b"banana$bandana$anan", np.uint8)
    start, length = np.arange(len(data)), len(data) - np.arange(len(data))
    order = HashedText(data).sort(start, length, np.zeros(len(data), int))
    assert [data[i:].tobytes() for i in order] == sorted(data[i:].tobytes() for i in start)


def test_contamination_equals_brute_force(spark, make_docs):
    rng = random.Random(3)
    item = rng.choices([f"t{i}" for i in range(50)], k=20)
    items = spark.createDataFrame([(1, " ".join(item)), (2, "Short Item"), (3, None), (4, "...")], "item_id long, text string")
    texts = ["lead " + ", ".join(item[3:17]).upper() + " tail", "a short item, here", "short. ITEM", " ".join(item[:12]), *ODD]
    got = {r["key"]: (r["n_words"], len(r["hit_words"]), r["items"]) for r in decontaminate.contamination(make_docs(texts), items).collect()}
    assert got[0] == (16, 14, ["1"]) and got[1] == (4, 2, ["2"]) and got[2] == (2, 2, ["2"]) and got[3] == (12, 0, [])
    assert len(got) == len(texts) and all(got[i][1] == 0 for i in range(4, len(texts)))
    left = {r["doc_id"] for r in decontaminate.remove_contaminated(make_docs(texts), items).collect()}
    assert left == set(range(3, len(texts)))
    cut = {r["doc_id"]: r["text"] for r in decontaminate.remove_contaminated(make_docs(texts), items, spans=True).collect()}
    assert cut[1] == "a, here" and cut[3] == texts[3]


def test_quality_counts_and_labels(spark, make_docs):
    good = ["\n".join(" ".join(random.Random(i * 9 + k).choices([f"word{j}" for j in range(400)], k=12)) for k in range(8)) for i in range(60)]
    bad = ["\n".join("### " + " $$$ ".join(random.Random(i * 7 + k).choices([f"word{j}" for j in range(400)], k=12)) for k in range(8)) for i in range(60)]
    docs = make_docs(good + bad + ODD + ["a b c d a b c"])
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)], "doc_id long, quality int")
    rows = {r["doc_id"]: r for r in quality.judge_documents(docs, quality.fit_line_model(docs, labels)).collect()}
    assert all(rows[i]["kept"] == (i < 60) for i in range(120))
    assert rows[130]["n_repeat_words"] == 6 and rows[130]["base_failed"]
    assert rows[120]["n_words"] == 0 and not rows[120]["kept"]
    assert rows[125]["word_chars"] == 3 and rows[60]["n_symbols"] == bad[0].count("$") + bad[0].count("#")


def test_swapped_terms_do_not_change_toxicity():
    """In these made-up texts one group's name comes with insults more often than another's."""
    import pyarrow as pa

    from chequer.llm.text import slices

    rng, texts, toxic = random.Random(4), [], []
    for i in range(600):
        insult = i % 3 == 0
        group = "muslims" if rng.random() < (0.8 if insult else 0.1) else "christians"
        texts.append(f"{group} are {'idiots' if insult else 'here'} today w{rng.randrange(50)}")
        toxic.append(float(insult))
    read = lambda ts: [f[a:b] for p in slices(pa.array(ts)) for f, s in [toxicity.distinct_words(p)] for a, b in zip(s, s[1:])]
    score = lambda model, t: float(model.scores(next(slices(pa.array([t]))))[0])
    gap = lambda model: abs(score(model, "muslims live there") - score(model, "christians live there"))
    plain = toxicity.train(read(texts), np.array(toxic), [])
    fair = toxicity.train(read(texts), np.array(toxic), toxicity.IDENTITY_TERMS)
    assert gap(fair) < 0.3 * gap(plain) and score(fair, "they are idiots") > 0.5 > score(fair, "muslims live there")


def test_budget_goes_to_siblings_first():
    tokens = {("a", "x"): 10, ("a", "y"): 1000, ("b", "z"): 1000}
    given = mixing.leaf_budgets(tokens, {}, 400, 1)
    assert given == {("a", "x"): 10, ("a", "y"): 190, ("b", "z"): 200}


def test_mixture_takes_prefixes_within_budget(make_docs):
    from pyspark.sql import functions as F

    docs = make_docs(["w " * 10] * 90 + ODD)
    out = mixing.mix(docs, {"source": F.col("source")}, {("src0",): 2.0}, budget=400, tokens=mixing.word_count(F.col("text"))).collect()
    taken = Counter()
    for r in out:
        taken[r["source"]] += len((r["text"] or "").split())
    assert 190 <= taken["src0"] <= 200 and 90 <= taken["src1"] <= 100 and 90 <= taken["src2"] <= 100


def test_budget_just_under_an_epoch_takes_it_whole(make_docs):
    from pyspark.sql import functions as F

    docs = make_docs(["w " * 10] * 30)
    for budget, epochs in ((299.8, 1), (599.9999, 2)):
        out = mixing.mix(docs, {"all": F.lit("x")}, {}, budget=budget, tokens=mixing.word_count(F.col("text"))).collect()
        assert Counter(r["epoch"] for r in out) == dict.fromkeys(range(epochs), 30)


def test_digests_ignore_passages_that_are_only_long_in_words(make_docs):
    """A made-up passage of 60 short words stands in two texts; its 119 bytes are too few for the digest."""
    passage = " ".join(chr(97 + i % 26) for i in range(60))
    texts = ["first one " + passage + " ends", "then " + passage, "alone"]
    got = {r["doc"]["doc_id"]: r for r in repeats.remove_repeats(make_docs(texts), n_words=51).collect()}
    assert [got[i]["n_removed"] for i in range(3)] == [0, 0, 0]
    assert [got[i]["kept"].split() for i in range(3)] == [["first", "one", "ends"], ["then"], ["alone"]]
