"""The language model learns from all training texts, here made-up ones, not only from those it starts with."""

import base64
import random

import numpy as np
from pyspark.sql import functions as F

from chequer.llm import language_model


def test_all_texts_train_the_model(make_docs, tmp_path):
    tokens = [bytes([i]) for i in range(256)] + [b" " + bytes([c]) for c in range(97, 123)]
    ranks = tmp_path / "ranks.tiktoken"
    ranks.write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(tokens)))
    rng = random.Random(1)
    texts = [" ".join("".join(rng.choices("wxyz", k=6)) for _ in range(240)) for _ in range(1600)]
    docs = make_docs(texts)
    read = language_model.read_training(docs.select("text"), str(ranks)).cache()
    subwords = language_model.Subwords(str(ranks))
    times = np.zeros(len(subwords.opens), np.int64)
    for code, n in read.where("subword").groupBy("code").agg(F.sum("times")).collect():
        times[code] = n
    assert times.sum() == sum(len(t) - t.count(" ") + 1 for t in texts)
    assert read.where("not subword").agg(F.sum("times")).first()[0] == 241 * len(texts)

    stretched = read.where("stretch is not null")
    learnt = stretched.agg(F.sum(F.size("stretch") - F.col("lead"))).first()[0]
    assert learnt == times.sum()  # every subword is learnt from once
    model = language_model.learn_model(stretched, times, subwords.opens)
    letters = rng.choices(b"wxyz", k=1440)
    ids = np.array([tokens.index(b" %c" % c) if i % 6 == 0 else c for i, c in enumerate(letters)] + [subwords.end])
    # Words have six letters, each one of four: no model can expect better than log(1/4) a letter, -1.386.
    assert model.log_probabilities(ids, np.array([0, len(ids)]))[0].mean() > -1.42

    scored = language_model.score_texts(make_docs([texts[0], None]), docs, str(ranks)).collect()
    assert {r["id"]: (r["n_tokens"], r["n_known"]) for r in scored} == {0: (241, 241), 1: (1, 1)} and all(r["score"] < 0 for r in scored)


def test_chances_add_up_and_gradients_lower_the_loss():
    rng = np.random.default_rng(2)
    opens = np.arange(400) % 3 == 0
    times = rng.integers(0, 1000, 400)
    model = language_model.AttentionModel(times, opens)
    context = rng.integers(0, 400, 40)
    # All subwords that can follow one context, each at the end of its own text.
    texts = np.concatenate([np.append(context, i) for i in range(400)])
    own, of_class, opening = model.log_probabilities(texts, np.arange(401) * 41)[:, 40::41]
    assert abs(np.exp(own).sum() - 1) < 1e-4 and (own <= of_class + 1e-6).all()
    assert np.allclose(np.exp(opening), np.exp(own[opens]).sum(), atol=1e-4)

    ids = np.tile(rng.integers(0, 400, 25), 200)
    first = np.array([0, 3, 3, 2500, 5000])
    score = lambda: model.log_probabilities(ids, first)[0].mean()
    before = score()
    model.fit(ids, first, rounds=300)
    assert score() > before + 3
