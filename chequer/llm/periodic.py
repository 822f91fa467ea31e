"""Find stretches of a text in which the same words come round again and again.

A run is a stretch of words with a smallest period q (words q apart are equal) of at least
two periods and ``SHORTEST`` words, which neither neighbouring word extends. Generated and
scraped texts that got stuck in a loop are full of them.

For every period p, each run with that period covers a place i on the grid 0, p, 2p, ... whose
word equals the word p further on. A few direct comparisons leave few such places. From each,
the run reaches as far as the texts from i and from i + p read alike, onwards and backwards
(:mod:`chequer.llm.extensions`). The grids of a text of n words have about n log n places.

Texts of a batch are searched together, a few megabytes at a time; a longer text goes alone.
A null text has no words. Rows with equal keys or texts are searched on their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chequer.llm.extensions import CommonExtensions
from chequer.llm.text import Slice, Words, slices, words

SHORTEST = 12
GRID_PLACES = 1 << 21  # looked at together


def word_numbers(part: Slice, found: Words) -> np.ndarray:
    """A number for each word, equal for equal words."""
    if not len(found.start):
        return np.zeros(0, np.int64)
    edges = np.column_stack((found.start, found.end)).reshape(-1).astype(np.int64)
    pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(part.data))])
    return pieces.take(pa.array(np.arange(0, len(pieces), 2))).dictionary_encode().indices.to_numpy().astype(np.int64)


def grid_matches(symbols: np.ndarray, first: np.ndarray, count: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods where runs may be: equal symbols a period apart, with equal ones around them.

    ``first`` and ``count`` tell where each text starts in ``symbols`` and its length.
    """
    periods = count // 2
    text = np.repeat(np.arange(len(count)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    places = (count[text] - 1) // period
    ends = np.cumsum(places)
    start = 0
    while start < len(text):
        done = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, done + GRID_PLACES, side="right")))
        n = places[start:end]
        p = np.repeat(period[start:end], n)
        at = (np.arange(len(p)) - np.repeat(ends[start:end] - n - done, n)) * p + np.repeat(first[text[start:end]], n)
        near = np.flatnonzero(symbols[at] == symbols[at + p])
        at, p = at[near], p[near]
        # A run has max(period, SHORTEST - period) equal pairs in a row, SHORTEST / 2 at least.
        alike, need = np.ones(len(at), np.int64), SHORTEST // 2
        for way in (1, -1):
            left = np.arange(len(at))
            for k in range(1, need):
                left = left[symbols[at[left] + way * k] == symbols[at[left] + p[left] + way * k]]
                alike[left] += 1
        yield at[alike >= need], p[alike >= need]
        start = end


def find_runs(numbers: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows of (text, start, length, period), sorted so; text i has the words ``first[i]:first[i + 1]``."""
    count = np.diff(first)
    texts = len(count)
    # Each text between two symbols of its own: no comparison leaves it.
    symbols = np.zeros(len(numbers) + texts + 1, np.int64)
    begin = first[:-1] + np.arange(texts) + 1
    text = np.repeat(np.arange(texts), count)
    symbols[np.arange(len(numbers)) + text + 1] = numbers
    symbols[np.append(0, begin + count)] = np.arange(texts + 1) + (numbers.max(initial=-1) + 1)
    margin = np.full(SHORTEST, -1)
    found = [np.column_stack(pair) for pair in grid_matches(np.concatenate((symbols, margin)), begin, count)]
    at, period = np.concatenate(found).T if found else np.zeros((2, 0), np.int64)
    if not len(at):
        return np.zeros((0, 4), np.int64)
    # Only texts with such places are sorted.
    owner = np.searchsorted(begin, at, side="right") - 1
    searched = np.unique(owner)
    spans = [np.arange(begin[i] - 1, begin[i] + count[i] + 1) for i in searched]
    size = np.array([len(s) for s in spans])
    moved = np.cumsum(size) - size - begin[searched] + 1
    chosen = symbols[np.concatenate(spans)]
    edge = np.concatenate((np.cumsum(size) - size, np.cumsum(size) - 1))
    chosen = np.unique(chosen, return_inverse=True)[1]
    chosen[edge] = chosen.max() + 1 + np.arange(len(edge))
    place = at + moved[np.searchsorted(searched, owner)]
    onwards = CommonExtensions(chosen).common(place, place + period)
    last = len(chosen) - 1
    backwards = CommonExtensions(chosen[::-1]).common(last - place, last - place - period) - 1
    runs = np.column_stack((owner, at - backwards - begin[owner], onwards + backwards + period, period))
    runs = runs[runs[:, 2] >= np.maximum(SHORTEST, 2 * runs[:, 3])]
    runs = np.unique(runs, axis=0)
    # The same stretch with a multiple of its period comes right after it.
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :3] != runs[:-1, :3]).any(1)
    return runs[new]


def without_rounds(part: Slice, found: Words, runs: np.ndarray) -> pa.Array:
    """Each text's words joined by one space, without what a run holds after its first period."""
    n = len(found.start)
    edges = np.zeros(n + 1, np.int64)
    start = found.first[runs[:, 0]] + runs[:, 1]
    np.add.at(edges, start + runs[:, 3], 1)
    np.add.at(edges, start + runs[:, 2], -1)
    kept = np.flatnonzero(np.cumsum(edges)[:n] == 0)
    bounds = np.searchsorted(kept, found.first)
    data = np.append(part.data, np.uint8(0))
    inside = np.zeros(len(data) + 1, np.int8)
    inside[found.start[kept]] += 1
    inside[found.end[kept]] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    followed = np.ones(len(kept), bool)
    followed[bounds[1:][np.diff(bounds) > 0] - 1] = False
    spaces = found.end[kept[followed]]
    data[spaces], inside[spaces] = 32, True
    offsets = np.concatenate(([0], np.cumsum(inside)))[part.offsets]
    return pa.LargeStringArray.from_buffers(len(part), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[inside])).cast(pa.string())


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each row as ``doc``, its ``runs`` by start and period, and ``collapsed``, the text with one round of each.

    Places count words from 0. Rows keep all their columns inside ``doc``, whatever their names.
    """
    run_type = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                found = words(part)
                runs = find_runs(word_numbers(part, found), found.first)
                bounds = np.searchsorted(runs[:, 0], np.arange(len(part) + 1)).astype(np.int32)
                each = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], fields=list(run_type))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(part.first, len(part)), pa.ListArray.from_arrays(pa.array(bounds), each), without_rounds(part, found, runs)],
                    ["doc", "runs", "collapsed"])

    rows = docs.select(F.col(f"`{text}`").alias("text"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    return rows.mapInArrow(search, f"doc {rows.schema['doc'].dataType.simpleString()}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: number of runs, the longest one, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("rounds"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n"))), "")
    best = found.select("*", longest.alias("longest")).select(
        "*", (-F.col("longest.before")).alias("start"), F.col("longest.length").alias("length"), (-F.col("longest.rounds")).alias("period"))
    return best.select(F.col("doc.key").alias(key), F.size("runs").cast("long").alias("n_runs"), "start", "length", "period",
                       F.expr("1000 * length div period").alias("exponent_milli"),
                       F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
