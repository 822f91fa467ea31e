"""Quality rules for whole documents, and line labelling by a conditional random field.

Each line that holds a word is content or boilerplate. A linear-chain conditional random
field weighs what the line looks like and what its neighbours are; Viterbi decoding picks
the best labelling of all lines together. A document is kept if enough of its words stand
in content lines and two plain rules do not reject it: too few words, or too many words in
repeated three-word windows.

The field is trained here on labelled documents, all lines of which take the document's
label. Training takes at most ``most_labelled`` documents of at most ``most_lines`` lines,
picked by a hash of their id; every document is judged, in whole.

A null or empty text has no words and fails. Without labels of both kinds every line is
content, and the plain rules decide alone.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chequer.llm.text import Slice, byte_codes, over_slices, powers, sums, words

SYMBOLS = b"#*$%&|<>"
N_FEATURES = 11


def _flags(values: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(values)] = True
    return out


def _repeated(code: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags of values found twice or more within their group, and of those found earlier in it."""
    again, earlier = np.zeros(len(code), bool), np.zeros(len(code), bool)
    order = np.lexsort((np.arange(len(code)), code ^ (group.astype(np.uint64) << np.uint64(44))))
    same = (code[order][1:] == code[order][:-1]) & (group[order][1:] == group[order][:-1])
    again[order[1:][same]] = again[order[:-1][same]] = earlier[order[1:][same]] = True
    return again, earlier


def read_lines(part: Slice) -> dict[str, np.ndarray]:
    """Counts for each document of a slice, and features of its lines (``first_line[i]:first_line[i + 1]``)."""
    data, found = part.data, words(part, fold_case=False)
    n, docs = len(data), len(part)
    doc_of_word = np.repeat(np.arange(docs), np.diff(found.first))
    inside = np.zeros(n + 1, np.int8)
    np.add.at(inside, found.start, 1)
    np.add.at(inside, found.end, -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    chars = (data & 0xC0) != 0x80

    # Three-word windows found again in their document.
    three = np.flatnonzero(doc_of_word[2:] == doc_of_word[:-2]) if len(found.code) > 2 else np.zeros(0, int)
    window = sum(found.code[three + k] * f for k, f in enumerate(powers(3))) if len(three) else np.zeros(0, np.uint64)
    at = three[_repeated(window, doc_of_word[three])[0]]
    repeated = np.zeros(len(found.code), bool)
    for k in range(3):
        repeated[at + k] = True

    # Lines with a word; equal lines are told by a hash of their bytes and their length.
    edges = np.union1d(part.offsets, np.flatnonzero(data == 10) + 1)
    start, end = edges[:-1], edges[1:]
    end = end - ((end > start) & (data[np.maximum(end, 1) - 1] == 10)) if n else end
    in_line = np.searchsorted(found.start, np.stack((start, end)))
    full = in_line[1] > in_line[0]
    start, end, in_line = start[full], end[full], in_line[:, full]
    doc = np.searchsorted(part.offsets, start, side="right") - 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(byte_codes(False)[data] * powers(n), out=total[1:])
    inverse = np.uint64(pow(int(powers(2)[1]) if n else 1, -1, 1 << 64))
    line_code = (total[end] - total[start]) * powers(n + 1, inverse)[start] + (end - start).astype(np.uint64)
    earlier = _repeated(line_code, doc)[1]

    def per_line(flags: np.ndarray) -> np.ndarray:
        c = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return (c[end] - c[start]).astype(float)

    n_words = (in_line[1] - in_line[0]).astype(float)
    length = np.maximum(per_line(chars), 1)
    symbol = _flags(SYMBOLS)[data]
    again = np.concatenate(([0], np.cumsum(repeated)))
    upper, digit, mark = ((data >= 65) & (data <= 90)), ((data >= 48) & (data <= 57)), _flags(b"!?")[data]
    features = np.stack([
        np.ones(len(start)), np.minimum(per_line(symbol) / length * 10, 2), np.minimum(per_line(upper) / length * 3, 2), np.minimum(per_line(digit) / length * 5, 2),
        np.minimum(per_line(mark) / n_words * 2, 2), np.minimum(per_line(data == 124) / n_words * 2, 2), earlier.astype(float),
        (again[in_line[1]] - again[in_line[0]]) / n_words, (n_words <= 3).astype(float), np.log1p(n_words) / 4, (length / n_words > 15).astype(float)], axis=1)
    return {
        "n_words": np.diff(found.first).astype(np.int64), "word_chars": sums(inside & chars, part.offsets), "n_symbols": sums(symbol, part.offsets),
        "n_dup_lines": np.bincount(doc[earlier], minlength=docs).astype(np.int64), "n_repeat_words": sums(repeated, found.first),
        "features": features, "line_words": n_words, "first_line": np.searchsorted(doc, np.arange(docs + 1))}


def steps(first: np.ndarray):
    """Line positions to read together: the k-th lines of all documents that have one, longest documents first."""
    count = np.diff(first)
    order = np.argsort(-count, kind="stable")
    at, n = first[:-1][order], np.sort(count)[::-1]
    live = np.searchsorted(-n, -np.arange(n[0] if len(n) else 0), side="left")
    return [at[:m] + k for k, m in enumerate(live)]


def viterbi(emission: np.ndarray, change: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The likeliest label (0 or 1) of every line. ``change[i, j]`` scores label j after label i."""
    columns, back, score = steps(first), [], None
    for rows in columns:
        if score is None:
            score = emission[rows]
            continue
        by_last = score[: len(rows), :, None] + change
        back.append(by_last.argmax(1))
        score[: len(rows)] = by_last.max(1) + emission[rows]
    label = np.zeros(len(emission), np.int8)
    if columns:
        state = score.argmax(1)
        for k in range(len(columns) - 1, -1, -1):
            rows = columns[k]
            label[rows] = state[: len(rows)]
            if k:
                state[: len(rows)] = back[k - 1][np.arange(len(rows)), state[: len(rows)]]
    return label


def train_field(features: np.ndarray, label: np.ndarray, first: np.ndarray, rounds: int = 120, ridge: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the features (for label 1 against 0) and scores of label changes, by gradient ascent
    on the conditional likelihood; expectations come from the forward-backward algorithm."""
    columns, n = steps(first), max(len(features), 1)
    theta = np.zeros(features.shape[1] + 4)
    seen = np.zeros((2, 2))
    for a, b in zip(columns, columns[1:]):
        np.add.at(seen, (label[a[: len(b)]], label[b]), 1)
    slow, fast = np.zeros_like(theta), np.zeros_like(theta)
    for t in range(1, rounds + 1):
        weights, change = theta[:-4], theta[-4:].reshape(2, 2)
        pull = np.stack((np.zeros(len(features)), features @ weights), axis=1)
        ahead, norm = np.zeros((len(features), 2)), np.ones(len(features))
        local = np.exp(pull - pull.max(1, keepdims=True))
        move = np.exp(change)
        for k, rows in enumerate(columns):
            a = local[rows] * (ahead[columns[k - 1][: len(rows)]] @ move if k else 1)
            norm[rows] = a.sum(1)
            ahead[rows] = a / norm[rows, None]
        behind, pairs = np.ones((len(features), 2)), np.zeros((2, 2))
        for a, b in zip(columns[-2::-1], columns[:0:-1]):
            a = a[: len(b)]
            later = local[b] * behind[b] / norm[b, None]
            pairs += move * (ahead[a].T @ later)
            behind[a] = later @ move.T
        chance = ahead[:, 1] * behind[:, 1]
        gradient = np.concatenate((features.T @ (label - chance), (seen - pairs).ravel())) / n - ridge * theta
        slow, fast = 0.9 * slow + 0.1 * gradient, 0.99 * fast + 0.01 * gradient**2
        theta = theta + 0.2 * (slow / (1 - 0.9**t)) / (np.sqrt(fast / (1 - 0.99**t)) + 1e-8)
    return theta[:-4], theta[-4:].reshape(2, 2)


def fit_line_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", good: str = "quality",
                   most_labelled: int = 3000, most_lines: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Train the field on documents that ``labels`` (key, good: 0 or 1) marks."""
    chosen = (labels.where(F.col(good).isin(0, 1) & F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(good).cast("int").alias("_good"))
              .orderBy(F.xxhash64("_key"), "_good").limit(most_labelled))
    rows = docs.join(F.broadcast(chosen), docs[key] == chosen["_key"]).select(F.col(text).alias("text"), "_good")

    def work(part: Slice) -> list:
        read = read_lines(part)
        ends = read["first_line"]
        return [[read["features"][a:b].astype(np.float32).tobytes() if b - a <= most_lines else b"" for a, b in zip(ends, ends[1:])]]

    sample = [(r[0], np.frombuffer(r[1], np.float32).reshape(-1, N_FEATURES)) for r in
              rows.mapInArrow(over_slices(work, ["_good", "lines"]), "_good int, lines binary").collect() if r[1]]
    if len({y for y, _ in sample}) < 2:
        return np.eye(N_FEATURES)[0] * 10, np.zeros((2, 2))
    sample.sort(key=lambda s: (s[0], s[1].tobytes()))  # whatever order the tasks ended in
    first = np.concatenate(([0], np.cumsum([len(x) for _, x in sample])))
    return train_field(np.concatenate([x for _, x in sample]).astype(float), np.repeat([y for y, _ in sample], np.diff(first)), first)


def judge_documents(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], key: str = "doc_id", text: str = "text", least_words: int = 50,
                    most_repeated: int = 50, least_content: float = 0.5) -> DataFrame:
    """One row per document: its key, counts, ``content_share``, ``base_failed`` and ``kept``.

    ``base_failed`` is true with fewer than ``least_words`` words, or more than ``most_repeated``
    percent of them in repeated windows; ``kept`` needs a content share of ``least_content`` besides.
    """
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(text).alias("text"), key).mapInArrow(
        over_slices(_judge(model, least_words, most_repeated, least_content), [key, *COUNTS, "content_share", "base_failed", "kept"]),
        f"`{key}` {kind}, {', '.join(f'{c} long' for c in COUNTS)}, content_share double, base_failed boolean, kept boolean")


def keep_documents(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], text: str = "text", least_words: int = 50,
                   most_repeated: int = 50, least_content: float = 0.5) -> DataFrame:
    """The documents, with all their columns, that :func:`judge_documents` keeps."""
    rows = docs.select(F.col(text).alias("text"), F.struct("*").alias("doc"))
    judge = _judge(model, least_words, most_repeated, least_content)
    return (rows.mapInArrow(over_slices(lambda part: judge(part)[-1:], ["doc", "kept"]), f"doc {rows.schema['doc'].dataType.simpleString()}, kept boolean")
            .where("kept").select("doc.*"))


def _judge(model: tuple[np.ndarray, np.ndarray], least_words: int, most_repeated: int, least_content: float) -> Callable[[Slice], list]:
    weights, change = model

    def work(part: Slice) -> list:
        r = read_lines(part)
        pull = np.stack((np.zeros(len(r["features"])), r["features"] @ weights), axis=1)
        content = sums(r["line_words"] * viterbi(pull, change, r["first_line"]), r["first_line"]) / np.maximum(r["n_words"], 1)
        failed = (r["n_words"] < least_words) | (100 * r["n_repeat_words"] > most_repeated * r["n_words"])
        return [*[r[c] for c in COUNTS], content, failed, ~failed & (content >= least_content)]

    return work


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
