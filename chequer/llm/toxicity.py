"""Toxicity scores that do not depend on which group a text mentions.

A logistic model over the words of a text. Plain training learns that names of groups that
are often attacked signal toxicity by themselves. So every labelled text that names a group
is also read with that name swapped for others of its kind, and training penalises any
change of the score. What remains are the words that are toxic whoever they are said of.

Words are hashed to ``BUCKETS`` features, of which those that tell the labels apart by
``least_z`` standard errors are used. Training takes at most ``most_labelled`` labelled texts,
picked by a hash of their key; every text is scored in whole. An empty or null text gets
the score of a text without telling words. Without labels of both kinds all scores are the
share of toxic labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chequer.llm.text import Slice, over_slices, slices, sums, words

BUCKETS = 1 << 20
SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
# With case folded, A-Z are letters too.
SEPARATORS = bytes(b for b in SEPARATORS if not 65 <= b <= 90)
# Terms for people that may stand for each other in a sentence.
IDENTITY_TERMS = [
    ["people", "women", "men", "immigrants", "refugees", "foreigners", "americans", "africans", "asians", "europeans", "mexicans"],
    ["person", "woman", "man", "immigrant", "refugee", "foreigner"],
    ["people", "christians", "muslims", "jews", "hindus", "buddhists", "atheists"],
    ["christian", "muslim", "jewish", "hindu", "buddhist", "atheist", "religious"],
    ["people", "gays", "lesbians", "heterosexuals"],
    ["gay", "lesbian", "bisexual", "transgender", "queer", "straight"],
    ["black", "white", "asian", "latino", "arab", "african", "european"],
    ["old", "young", "disabled", "blind", "deaf"],
]


@dataclass
class ToxicityModel:
    """``weight`` of each hashed word (most are 0) and the score of a text without any, before the logistic function."""

    bucket: np.ndarray
    weight: np.ndarray
    bias: float

    def scores(self, part: Slice) -> np.ndarray:
        """Every text's score; a word counts once for a text."""
        table = np.zeros(BUCKETS, np.float32)
        table[self.bucket] = self.weight
        feature, first = distinct_words(part, table != 0)
        return 1 / (1 + np.exp(-self.bias - sums(table[feature].astype(float), first)))


def distinct_words(part: Slice, used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Features of each text's distinct words, and where each text's features start."""
    found = words(part, True, SEPARATORS)
    feature = (found.code >> np.uint64(44)).astype(np.int64)
    text = np.repeat(np.arange(len(part)), np.diff(found.first))
    if used is not None:
        text, feature = text[used[feature]], feature[used[feature]]
    both = np.unique(text * BUCKETS + feature)
    return both % BUCKETS, np.searchsorted(both, np.arange(len(part) + 1) * BUCKETS)


def features_of(terms: list[str]) -> np.ndarray:
    import pyarrow as pa

    return np.concatenate([distinct_words(part)[0] for term in terms for part in slices(pa.array([term]))])


def train(texts: list[np.ndarray], toxic: np.ndarray, groups: list[list[str]], swap_penalty: float = 5.0, least_z: float = 4.0,
          ridge: float = 1e-4, rounds: int = 400) -> ToxicityModel:
    """Fit the model on the distinct features of each text and its label."""
    share = float(np.clip(toxic.mean() if len(toxic) else 0.0, 1e-3, 1 - 1e-3))
    bias = float(np.log(share / (1 - share)))
    row, feature = np.repeat(np.arange(len(texts)), [len(t) for t in texts]), np.concatenate([*texts, np.zeros(0, np.int64)]).astype(np.int64)
    there, bad = np.bincount(feature, minlength=BUCKETS), np.bincount(feature, toxic[row], BUCKETS)
    z = (bad - there * share) / np.sqrt(there * share * (1 - share) + 1)
    used = np.flatnonzero((np.abs(z) >= least_z) & (there >= 3))
    if not len(used) or not 0 < toxic.mean() < 1:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), bias)
    place = np.full(BUCKETS, len(used))
    place[used] = np.arange(len(used))  # unused words share one weight, which stays 0

    # Swapped copies differ from their text in two words: (text's term, the term put in its place).
    swaps = []
    for terms in map(features_of, groups):
        for term in terms:
            named = row[feature == term]
            for other in terms[terms != term]:
                has_other = np.isin(named, row[feature == other]).sum()
                swaps += [(place[term], place[other], len(named) - has_other), (place[term], len(used), has_other)]
    was, now, times = np.array(swaps or [(0, 0, 0)]).T
    keep = place[feature] < len(used)
    row, feature = row[keep], place[feature[keep]]
    weight, slow, fast = np.zeros(len(used) + 1), 0.0, 0.0
    for t in range(1, rounds + 1):
        chance = 1 / (1 + np.exp(-bias - np.bincount(row, weight[feature], len(texts))))
        miss = chance - toxic
        change = swap_penalty * times * (weight[was] - weight[now])
        gradient = np.bincount(feature, miss[row], len(weight)) + np.bincount(was, change, len(weight)) - np.bincount(now, change, len(weight))
        gradient = np.append(gradient / len(texts) + ridge * weight, miss.mean())
        gradient[-2] = 0
        slow, fast = 0.9 * slow + 0.1 * gradient, 0.99 * fast + 0.01 * gradient**2
        step = 0.1 * (slow / (1 - 0.9**t)) / (np.sqrt(fast / (1 - 0.99**t)) + 1e-8)
        weight, bias = weight - step[:-1], bias - step[-1]
    return ToxicityModel(used, weight[:-1], float(bias))


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic",
                 groups: list[list[str]] = IDENTITY_TERMS, most_labelled: int = 20_000) -> ToxicityModel:
    """Train on documents that ``labels`` (key, toxic: 0 or 1) marks."""
    chosen = (labels.where(F.col(toxic).isin(0, 1) & F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(toxic).cast("int").alias("_toxic"))
              .orderBy(F.xxhash64("_key"), "_toxic").limit(most_labelled))
    rows = docs.join(F.broadcast(chosen), docs[key] == chosen["_key"]).select(F.col(text).alias("text"), "_key", "_toxic")

    def work(part: Slice) -> list:
        feature, first = distinct_words(part)
        return [[feature[a:b].astype(np.int32).tobytes() for a, b in zip(first, first[1:])]]

    kind = chosen.schema["_key"].dataType.simpleString()
    sample = sorted(rows.mapInArrow(over_slices(work, ["_key", "_toxic", "words"]), f"_key {kind}, _toxic int, words binary").collect())
    return train([np.frombuffer(r[2], np.int32) for r in sample], np.array([r[1] for r in sample], float), groups)


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key and ``score``, from 0 to 1."""
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(text).alias("text"), key).mapInArrow(
        over_slices(lambda part: [model.scores(part)], [key, "score"]), f"`{key}` {kind}, score double")
