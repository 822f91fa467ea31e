"""Probability of texts under a small language model trained on the corpus itself.

A causal self-attention model reads subword ids and predicts the class of the next one from
a window of those before it: first the group of classes, then the class in that group, so that a
place costs two short rows of scores instead of one for all classes. From there, a word's
probability is found in two ways, which are combined:

* by counts: the class of its first subword, times the word's share of all words that begin
  with that class, from how often each word occurs in the training texts;
* by spelling: one subword after the other, each with its share of its class. This gives a
  probability to any word. Long texts are read in overlapping
windows, of which each scores only its second half, so every subword is scored once and
sees half a window or more. Windows are computed in batches, with later positions masked.

A text's probability is a mixture of a few ways to weigh both sources (``WEIGHTS``), each
followed through the whole text; so the score is as good as the best of them for that text,
up to a constant. Words are lower-cased (A-Z) and divided by ASCII white space; the end of a
text is a token of its own. Null and empty texts consist of the end alone.

Counts of words and subwords cover every training text. The ``MOST_SENT`` most frequent words go
to all tasks, all others are joined. The attention model starts from a fit to about ``FIRST``
stretches of text. Then every window of the training texts trains it, where it is: in each of
``TURNS`` turns all tasks go on from the same weights, and Spark sums what they arrive at, weighted by
their windows.
"""

from __future__ import annotations

import base64
import copy
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chequer.llm.text import Slice, over_slices, slices, sums, words
from chequer.session import scratch_path

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
HALF, WIDTH, CLASSES, BATCH = 16, 16, 192, 192  # a batch of windows fits a processor's cache
SIDE = 16  # classes of a group
END_WORD = 0x5EED  # stands for the end of a text among word codes
WEIGHTS = [0.5, 0.9, 0.97, 0.995]  # of word counts against the attention model
MOST_SENT = 500_000
STRETCH, FIRST, TURNS = 32 * HALF, 2500, 4  # subwords of a stretch
LEARNT = "subword boolean, code long, times long, stretch array<int>, lead int, draw double"


class Subwords:
    """Subword ids of words, from a file of byte-pair ranks."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as file:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
        self.coder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.end = max(ranks.values()) + 1
        self.opens = np.zeros(self.end + 1, bool)
        self.opens[[i for token, i in ranks.items() if token.startswith(b" ")] + [self.end]] = True

    def read(self, part: Slice) -> tuple[np.ndarray, ...]:
        """Of a slice: codes of its different words and the end, which of them each word or end is, where texts start
        in those, subword ids, and where words start in them."""
        found = words(part)
        code, where, which = np.unique(found.code, return_index=True, return_inverse=True)
        folded = np.where((part.data >= 65) & (part.data <= 90), part.data + 32, part.data).astype(np.uint8).tobytes()
        spelt = [folded[a:b] for a, b in zip(found.start[where], found.end[where])]
        ids = np.array(self.coder.encode_ordinary(b"".join(b" " + w for w in spelt).decode()), np.int32)
        first = np.append(np.flatnonzero(self.opens[ids]), len(ids))
        if len(first) != len(spelt) + 1 or (len(first) > 1 and first[0]):  # a space inside a subword
            parts = [self.coder.encode_ordinary((b" " + w).decode()) for w in spelt]
            ids, first = np.array([i for p in parts for i in p], np.int32), np.concatenate(([0], np.cumsum([len(p) for p in parts], dtype=np.int64)))
        ids, first = np.append(ids, np.int32(self.end)), np.append(first, len(ids) + 1)
        # Put an end after each text's words.
        which = np.insert(which, found.first[1:], len(spelt))
        text = found.first + np.arange(len(found.first))
        length = np.diff(first)[which]
        start = np.concatenate(([0], np.cumsum(length)))
        flat = np.arange(start[-1]) + np.repeat(first[which] - start[:-1], length)
        return np.append(code, np.uint64(END_WORD)).view(np.int64), which, text, ids[flat], start


def windows_of(first: np.ndarray, lead: np.ndarray | int = 0) -> tuple[np.ndarray, np.ndarray]:
    """For texts at ``first[i]:first[i + 1]``: each window's first scored place, and its text.

    The first ``lead`` places of a text are only read.
    """
    n = -(-(np.diff(first) - lead) // HALF)
    text = np.repeat(np.arange(len(n)), n)
    return (first[:-1] + lead)[text] + HALF * (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)), text


def exponentials(x: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Exponentials in place, up to a factor for each row, which is 1 unless a value could leave the range of
    32-bit floats. Places where ``seen`` is 0 become 0."""
    if x.size and max(x.max(), -x.min()) > 60:
        x -= np.where(seen > 0, x, -np.inf).max(-1, keepdims=True)
        np.minimum(x, 0, out=x)
    np.exp(x, out=x)
    x *= seen
    return x


def shares(scores: np.ndarray) -> np.ndarray:
    """Probabilities from scores, in place; each column adds up to 1."""
    scores -= scores.max(0)
    np.exp(scores, out=scores)
    scores /= scores.sum(0)
    return scores


class AttentionModel:
    """One layer of causal self-attention over subword classes, from how often each subword id occurs and which begin words."""

    def __init__(self, times: np.ndarray, opens: np.ndarray, seed: int = 0):
        self.classes, self.share, self.opening = subword_classes(times, opens)
        rng = np.random.default_rng(seed)
        n = len(self.opening)
        shapes = {"e": (n * SIDE + 1, WIDTH), "p": (2 * HALF, WIDTH), "q": (WIDTH, WIDTH), "k": (WIDTH, WIDTH), "v": (WIDTH, WIDTH), "u": (n, WIDTH), "m": (n, SIDE, WIDTH)}
        self.w = {k: (rng.standard_normal(s) * 0.2).astype(np.float32) for k, s in shapes.items()}
        # Constant parts of the scores of groups and of their classes. An unused class has no chance and gets no gradient.
        often = np.bincount(self.classes, times + 0.05, n * SIDE).reshape(n, SIDE)
        self.w["b"] = np.log(np.maximum(often.sum(1, keepdims=True), 1e-30)).astype(np.float32)
        self.w["c"] = np.where(often > 0, np.log(np.maximum(often, 1e-30)) - self.w["b"], -1e4).astype(np.float32)
        self.causal = np.tri(HALF, 2 * HALF, HALF, np.float32)

    def forward(self, classes: np.ndarray, place: np.ndarray, start: np.ndarray) -> dict[str, np.ndarray]:
        """Read windows whose second halves start at ``place``. The input at a place is the subword before it."""
        w, at = self.w, place[:, None] + np.arange(-HALF, HALF)[None, :]
        before = np.where(at > start[:, None], classes.take(at - 1, mode="clip"), len(w["e"]) - 1)
        x = w["e"].take(before, axis=0)
        x += w["p"]
        late = x[:, HALF:]
        q, k, v = late @ w["q"], x @ w["k"], x @ w["v"]
        real = at >= start[:, None]
        seen = self.causal if real.all() else self.causal * real.astype(np.float32)[:, None, :]
        a = exponentials((q * np.float32(WIDTH**-0.5)) @ k.transpose(0, 2, 1), seen)
        a *= 1 / (a.reshape(-1, 2 * HALF) @ np.ones(2 * HALF, np.float32)).reshape(*a.shape[:2], 1)
        return {"before": before, "x": x, "late": late, "q": q, "k": k, "v": v, "a": a, "h": late + a @ v}

    def predict(self, h: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, ...]:
        """For columns of ``h``, sorted by the groups asked for: shares of all groups, shares of the classes in the group
        asked for, and where each group's columns begin."""
        w, edges = self.w, np.searchsorted(group, np.arange(len(self.opening) + 1))
        inside = np.empty((SIDE, h.shape[1]), np.float32)
        for g in np.flatnonzero(np.diff(edges)):
            some = slice(edges[g], edges[g + 1])
            inside[:, some] = w["m"][g] @ h[:, some] + w["c"][g][:, None]
        return shares(w["u"] @ h + w["b"]), shares(inside), edges

    def log_probabilities(self, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Natural logs for each subword after those before it in its text: of its own probability, of its
        class's, and of the chance that a word begins there."""
        classes = self.classes[ids]
        places, text = windows_of(first)
        out = np.empty((2, len(ids)), np.float32)
        for i in range(0, len(places), BATCH):
            some, of = places[i : i + BATCH], text[i : i + BATCH]
            h = self.forward(classes, some, first[of])["h"].reshape(-1, WIDTH)
            at = (some[:, None] + np.arange(HALF)).ravel()
            live = np.flatnonzero(at < np.repeat(first[of + 1], HALF))
            live = live[np.argsort((classes[at[live]] // SIDE).astype(np.uint8), kind="stable")]
            at = at[live]
            group, member = np.divmod(classes[at], SIDE)
            groups, inside, _ = self.predict(np.ascontiguousarray(h[live].T), group)
            n = np.arange(len(at))
            out[0, at], out[1, at] = groups[group, n] * inside[member, n], self.opening @ groups
        of_class, opening = np.log(out + np.float32(1e-30))
        return np.stack((of_class + self.share[ids], of_class, opening))

    def fit(self, ids: np.ndarray, first: np.ndarray, lead: np.ndarray | int = 0, rounds: int | None = None, rate: float = 0.01, seed: int = 0) -> AttentionModel:
        """Train by Adam on the windows of texts at ``first[i]:first[i + 1]`` in random order, on each once or for so many ``rounds``."""
        w, rng, classes = self.w, np.random.default_rng(seed), self.classes[ids]
        places, text = windows_of(first, lead)
        rounds = rounds or -(-len(places) // BATCH)
        order = np.concatenate([rng.permutation(len(places)) for _ in range(-(-rounds * BATCH // max(len(places), 1)))])
        slow, fast = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
        flat = lambda m: m.reshape(-1, WIDTH)
        for t in range(1, rounds + 1):
            pick = order[(t - 1) * BATCH : t * BATCH]
            f = self.forward(classes, places[pick], first[text[pick]])
            at = (places[pick][:, None] + np.arange(HALF)).ravel()
            live = np.flatnonzero(at < np.repeat(first[text[pick] + 1], HALF))
            live = live[np.argsort((classes[at[live]] // SIDE).astype(np.uint8), kind="stable")]
            group, member = np.divmod(classes[at[live]], SIDE)
            h = np.ascontiguousarray(flat(f["h"])[live].T)
            dg, dm, edges = self.predict(h, group)
            n = np.arange(len(live))
            dg[group, n] -= 1
            dm[member, n] -= 1
            dg /= len(live)
            dm /= len(live)
            du, dc, back = np.zeros_like(w["m"]), np.zeros_like(w["c"]), w["u"].T @ dg
            for g in np.flatnonzero(np.diff(edges)):
                some = slice(edges[g], edges[g + 1])
                du[g], dc[g] = dm[:, some] @ h[:, some].T, dm[:, some].sum(1)
                back[:, some] += w["m"][g].T @ dm[:, some]
            dh = np.zeros_like(f["h"])
            flat(dh)[live] = back.T
            da, dv = dh @ f["v"].transpose(0, 2, 1), f["a"].transpose(0, 2, 1) @ dh
            da -= np.einsum("ijk,ijk->ij", da, f["a"])[:, :, None]
            da *= f["a"]
            da *= np.float32(WIDTH**-0.5)
            dq, dk = da @ f["k"], da.transpose(0, 2, 1) @ f["q"]
            dx = dk @ w["k"].T + dv @ w["v"].T
            dx[:, HALF:] += dh + dq @ w["q"].T
            de = np.bincount((f["before"][:, :, None] * WIDTH + np.arange(WIDTH)).ravel(), dx.ravel(), w["e"].size).reshape(w["e"].shape)
            gradient = {"e": de.astype(np.float32), "p": dx.sum(0), "q": flat(f["late"]).T @ flat(dq), "k": flat(f["x"]).T @ flat(dk), "v": flat(f["x"]).T @ flat(dv),
                        "u": dg @ h.T, "b": dg.sum(1, keepdims=True), "m": du, "c": dc}
            step = rate * min(1, 3 * (1 - t / (rounds + 1)))
            for k, g in gradient.items():
                slow[k] = 0.9 * slow[k] + 0.1 * g
                fast[k] = 0.99 * fast[k] + 0.01 * g * g
                w[k] -= (step * slow[k] / (1 - 0.9**t) / (np.sqrt(fast[k] / (1 - 0.99**t)) + 1e-8)).astype(np.float32)
        return self


def subword_classes(times: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """From how often each subword id occurs: its class, the log of its share there, and which groups of classes begin words.

    Frequent ids have classes of their own; those that begin words and those that go on share the rest by frequency.
    Class ``i`` is in group ``i // SIDE``; a group's classes all begin words, or none does.
    """
    times = times + 0.05
    order = np.argsort(-times, kind="stable")
    own, shared, at = CLASSES * 3 // 4, CLASSES // 8, 0
    classes, opening = np.zeros(len(opens), np.int32), []
    for kind in (opens, ~opens):
        single, some = (part[kind[part]] for part in (order[:own], order[own:]))
        classes[single] = at + np.arange(len(single))
        upto = np.cumsum(times[some])
        classes[some] = at + len(single) + np.minimum(upto / upto[-1:] * shared, shared - 1).astype(np.int32)
        groups = -(-(len(single) + shared) // SIDE)
        opening += [kind is opens] * groups
        at += groups * SIDE
    return classes, np.log(times / np.bincount(classes, times)[classes]), np.array(opening, np.float32)


def read_training(texts: DataFrame, ranks: str) -> DataFrame:
    """What all texts (column ``text``) give to learn from, in rows of two kinds.

    Counts have ``code``, of a word or the end, or a subword id where ``subword`` is true, and ``times``, to be summed.
    Stretches have subword ids in ``stretch``, how many of these stand before the first window to learn from in ``lead``,
    and a random number, ``draw``. Together their windows are all windows of the texts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords, rng = Subwords(ranks), np.random.default_rng(0)
        held, pieces = [(np.zeros(0, np.int64), np.zeros(0, np.int64))], np.zeros(len(subwords.opens), np.int64)

        def joined() -> tuple[np.ndarray, np.ndarray]:
            code, which = np.unique(np.concatenate([c for c, _ in held]), return_inverse=True)
            return code, np.bincount(which, np.concatenate([n for _, n in held]), len(code)).astype(np.int64)

        def counts(code: np.ndarray, times: np.ndarray, subword: bool) -> pa.RecordBatch:
            none = [pa.nulls(len(code), t) for t in (pa.list_(pa.int32()), pa.int32(), pa.float64())]
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(code), subword)), pa.array(code), pa.array(times), *none], names)

        names = ["subword", "code", "times", "stretch", "lead", "draw"]
        for batch in batches:
            for part in slices(batch.column(0)):
                code, which, text, ids, start = subwords.read(part)
                held.append((code, np.bincount(which, minlength=len(code))))
                pieces += np.bincount(ids, minlength=len(pieces))
                first = start[text]
                parts = -(-np.diff(first) // STRETCH)
                begin = np.repeat(first[:-1], parts)
                place = begin + STRETCH * (np.arange(len(begin)) - np.repeat(np.cumsum(parts) - parts, parts))
                # One subword more than a window reads tells that its text began earlier.
                low = np.maximum(begin, place - HALF - 1)
                n = np.minimum(place + STRETCH, np.repeat(first[1:], parts)) - low
                at = np.concatenate(([0], np.cumsum(n)))
                stretch = pa.ListArray.from_arrays(at.astype(np.int32), ids[np.arange(at[-1]) + np.repeat(low - at[:-1], n)].astype(np.int32))
                none = [pa.nulls(len(n), t) for t in (pa.bool_(), pa.int64(), pa.int64())]
                yield pa.RecordBatch.from_arrays([*none, stretch, pa.array((place - low).astype(np.int32)), pa.array(rng.random(len(n)))], names)
                if sum(len(c) for c, _ in held) > 4_000_000:  # pass on what a task can't hold
                    held = [joined()]
                    if len(held[0][0]) > 2_000_000:
                        yield counts(*held.pop(), False)
        if held:
            yield counts(*joined(), False)
        yield counts(np.flatnonzero(pieces), pieces[pieces > 0], True)

    return texts.mapInArrow(run, LEARNT)


def stretches(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, ...]:
    """Subword ids, where each stretch starts in them, and its lead."""
    ids, lead = batch["stretch"], batch["lead"].to_numpy()
    ids = ids.combine_chunks() if isinstance(ids, pa.ChunkedArray) else ids
    return ids.flatten().to_numpy(), np.concatenate(([0], np.cumsum(ids.value_lengths().to_numpy(), dtype=np.int64))), lead


def train_everywhere(model: AttentionModel, learnt: DataFrame) -> AttentionModel:
    """Go on training with all windows of the stretches, where they are."""
    for turn in range(TURNS):
        rate = 0.004 * (1 - turn / TURNS)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, n = copy.deepcopy(model), 0
            for batch in batches:
                if batch.num_rows:
                    own.fit(*stretches(batch), rate=rate, seed=turn)
                    n += batch.num_rows
            if n:
                flat = np.concatenate([v.ravel() for v in own.w.values()]).astype(np.float64)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat * n), pa.array(np.full(len(flat), n))], ["place", "value", "n"])

        summed = (learnt.where(F.floor(F.col("draw") * TURNS) == turn).select("stretch", "lead").mapInArrow(run, "place long, value double, n long")
                  .groupBy("place").agg((F.sum("value") / F.sum("n")).alias("value")).toArrow().sort_by("place"))
        if len(summed):
            flat, at = summed["value"].to_numpy().astype(np.float32), 0
            for k, v in model.w.items():
                model.w[k] = flat[at : at + v.size].reshape(v.shape)
                at += v.size
    return model


def learn_model(learnt: DataFrame, times: np.ndarray, opens: np.ndarray) -> AttentionModel:
    """A model of all stretches; ``times`` and ``opens`` tell of each subword id how often it occurs and if it begins words."""
    model, count = AttentionModel(times, opens), learnt.count()
    if count:
        # The turns divide the same numbers, so this draws from all of them alike.
        first = learnt.where(F.col("draw") * TURNS % 1 < FIRST / count).select("stretch", "lead").toArrow()
        if len(first):
            model.fit(*stretches(first), rounds=450)
        train_everywhere(model, learnt)
    return model


def score_texts(docs: DataFrame, training: DataFrame, ranks: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``id``, n_tokens, n_known, train_tokens, and the log10 scores ``base_score`` and ``score``.

    ``training`` has the texts to learn from. ``base_score`` adds one to each word's count and uses nothing else.
    ``ranks`` is a tokenizer's file of byte-pair ranks, which every machine has to have.
    """
    spark, kind = docs.sparkSession, docs.schema[key].dataType.simpleString()
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    read_training(training.select(F.col(text).alias("text")), ranks).write.parquet(path := scratch_path(spark, "training"))
    learnt = spark.read.schema(LEARNT).parquet(path)
    learnt.where("stretch is null").groupBy("subword", "code").agg(F.sum("times").alias("times")).write.parquet(path := scratch_path(spark, "token-counts"))
    counted = spark.read.parquet(path)
    counts = counted.where("not subword").select("code", "times")
    total, distinct = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    sent = counts.orderBy(F.desc("times"), "code").limit(MOST_SENT).toArrow().sort_by("code")
    sent_code, sent_times = sent["code"].to_numpy(), sent["times"].to_numpy()
    least_sent = int(sent_times.min()) if len(sent_times) else 0

    pieces, subwords = counted.where("subword").toArrow(), Subwords(ranks)
    times = np.zeros(len(subwords.opens), np.int64)
    times[pieces["code"].to_numpy()] = pieces["times"].to_numpy()
    model = learn_model(learnt.where("stretch is not null"), times, subwords.opens)
    begins = np.bincount(model.classes, times * subwords.opens, len(model.opening) * SIDE) + 0.5
    begins = begins / begins.sum()  # how often a word begins with each class

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords(ranks)

        def work(part: Slice) -> list:
            different, which, text, ids, start = subwords.read(part)
            code = different[which]
            own, of_class, opening = model.log_probabilities(ids, start[text])
            # A word ends where the next begins; after the end of a text that is certain.
            after = np.where(code == END_WORD, 0.0, np.append(opening, 0.0)[start[1:]])
            chance = np.exp(np.maximum(sums(own, start) - opening[start[:-1]] + after, -600))
            lift = np.exp(of_class[start[:-1]] - opening[start[:-1]]) / begins[model.classes[ids[start[:-1]]]]
            times = np.zeros(len(different), np.int64)
            if len(sent_code):
                place = np.minimum(np.searchsorted(sent_code, different), len(sent_code) - 1)
                times = np.where(sent_code[place] == different, sent_times[place], 0)
            times = times[which]
            known = times > 0
            done = known | (len(sent_code) < MOST_SENT)  # nothing but the sent words was ever counted
            logs = [np.log10((times + 1) / (total + distinct + 1)), *[np.log10(w * lift * times / max(total, 1) + (1 - w) * chance) for w in WEIGHTS]]
            parts = np.stack([sums(np.where(done, x, 0.0), text) for x in logs], axis=1)
            left = np.flatnonzero(~done)
            at = np.searchsorted(left, text)
            lists = lambda v: pa.ListArray.from_arrays(at.astype(np.int32), v)
            return [np.diff(text), sums(known, text), pa.ListArray.from_arrays(np.arange(0, parts.size + 1, parts.shape[1], dtype=np.int32), parts.ravel()), lists(code[left]), lists(chance[left]), lists(lift[left])]

        return over_slices(work, ["id", "n_tokens", "n_known", "logs", "codes", "chances", "lifts"])(batches)

    path = scratch_path(spark, "text-scores")
    (docs.select(F.col(text).alias("text"), key).mapInArrow(run, f"id {kind}, n_tokens long, n_known long, logs array<double>, codes array<long>, chances array<double>, lifts array<double>")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    scored = spark.read.parquet(path)

    rare = (scored.select("row", F.explode(F.arrays_zip("codes", "chances", "lifts")).alias("r"))
            .select("row", F.col("r.codes").alias("code"), F.col("r.chances").alias("chance"), F.col("r.lifts").alias("lift"))
            .join(counts.where(F.col("times") <= least_sent), "code", "left").withColumn("times", F.coalesce("times", F.lit(0))))
    logs = [F.log10((F.col("times") + 1) / F.lit(float(total + distinct + 1))), *[F.log10(w * F.col("lift") * F.col("times") / max(total, 1) + (1 - w) * F.col("chance")) for w in WEIGHTS]]
    rare = rare.groupBy("row").agg(F.count(F.when(F.col("times") > 0, 1)).alias("_known"), *[F.sum(x).alias(f"_l{i}") for i, x in enumerate(logs)])
    whole = [F.col("logs")[i] + F.coalesce(f"_l{i}", F.lit(0.0)) for i in range(len(logs))]
    best = F.greatest(*whole[1:])
    mixed = best + F.log10(sum((F.pow(F.lit(10.0), x - best) for x in whole[1:]), F.lit(0.0)) / len(WEIGHTS))
    return scored.join(rare, "row", "left").select("id", "n_tokens", (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
                                                    F.lit(total).cast("long").alias("train_tokens"), whole[0].alias("base_score"), mixed.alias("score"))
