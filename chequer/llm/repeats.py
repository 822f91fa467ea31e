"""Remove passages that occur more than once in a corpus, byte for byte.

A byte goes if some string of ``size`` bytes covers it that also starts anywhere else, in
another document or the same. All such strings are found, in three steps:

1. Each string is filed under its anchor, the piece of ``PIECE`` bytes in it with the smallest
   hash. Equal strings have equal anchors, and neighbouring strings mostly share one, so a
   document gives a row for about every hundred bytes. Rows with a common anchor and equal
   surroundings are repeats as a whole.
2. Where surroundings differ, as at the ends of a passage, the suffixes before and after the
   anchor are sorted (see :mod:`chequer.llm.suffixes`). Neighbours in that order tell how far
   a repeat can reach to either side.
3. Strings within that reach are compared by hash and confirmed byte by byte.

A passage that stands in a large part of the corpus gives one anchor any number of surroundings.
Beyond ``MOST_PIECES`` they are not gathered: their strings are divided into blocks by distance
from the anchor. Blocks, and the strings of those that are only partly alike, are told apart by
two 64-bit hashes and counted by Spark, which adds up equal ones before it moves them.

Null and empty texts have nothing to remove. Rows with equal ids and texts are two places
like any others. Passages can also be asked for by their number of words; then the same search runs
on texts with a code of fixed length for each word. Cuts may fall inside a character of several bytes; the text operator then
moves them to its end, the digests do not.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chequer.llm.suffixes import HashedText
from chequer.llm.text import Slice, mix, over_slices, slices, words
from chequer.session import scratch_path

PIECE, CHUNK_BYTES = 160, 1 << 21
MOST_PIECES, BLOCK = 1000, 16
WORD_BYTES = 6  # of a word's code, 6 bits each
RUN = ["id", "text_hash", "at", "n", "anchor", "g", "code", "times"]


def anchored_runs(part: Slice, size: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: row, start, number of strings, anchor's place from there, its hash, hash of the run's bytes."""
    n, span = len(part.data), size - PIECE + 1
    if n < size:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    text = HashedText(part.data)
    value = mix(text.code(np.arange(n - PIECE + 1), PIECE))
    least, place, width = value, np.arange(len(value), dtype=np.int32), 1
    while width < span:  # the smallest of each ``span`` values, from windows of doubling width
        step = min(width, span - width)
        later = least[step:] < least[: len(least) - step]
        least = np.where(later, least[step:], least[: len(least) - step])
        place = np.where(later, place[step:], place[: len(place) - step])
        width += step
    length = np.diff(part.offsets)
    row = np.repeat(np.arange(len(part)), length)[: len(place)]
    inside = np.arange(len(place)) + size <= part.offsets[1:][row]
    new = np.concatenate(([True], (place[1:] != place[:-1]) | (row[1:] != row[:-1]))) & inside
    start = np.flatnonzero(new)
    count = np.diff(np.append(start, len(place)))
    count = np.minimum(count, part.offsets[1:][row[start]] - size + 1 - start)
    code = mix(text.code(start, count + size - 1) + count.astype(np.uint64))
    return row[start], start - part.offsets[row[start]], count, place[start] - start, least[start].view(np.int64), code.view(np.int64)


def shared_strings(pieces: list[bytes], count: np.ndarray, anchor: np.ndarray, group: np.ndarray, size: int) -> list[np.ndarray]:
    """For each piece, which of its strings (by start) also stand in another piece of its group."""
    length = np.array([len(p) for p in pieces])
    first = np.concatenate(([0], np.cumsum(length)))[:-1]
    data = np.frombuffer(b"".join(pieces), np.uint8)
    text, mirror = HashedText(data), HashedText(data[::-1].copy())
    after = text.longest_common(first + anchor, length - anchor, group)
    before = mirror.longest_common(len(data) - first - anchor, anchor, group)
    # A string that starts ``a`` bytes before the anchor needs that much before it and the rest after it.
    low, high = np.maximum(anchor - before, 0), np.minimum(np.minimum(anchor - size + after, anchor), count - 1)
    times = np.maximum(high - low + 1, 0)
    piece = np.repeat(np.arange(len(pieces)), times)
    at = np.arange(len(piece)) - np.repeat(np.cumsum(times) - times, times) + low[piece]
    start = first[piece] + at
    code = mix(text.code(start, size) ^ mix(group[piece].astype(np.uint64)))
    order = np.argsort(code, kind="stable")
    same = np.flatnonzero(code[order][1:] == code[order][:-1])
    found = np.zeros(len(piece), bool)
    for block in np.array_split(same, len(same) * size // (4 * CHUNK_BYTES) + 1):
        a, b = order[block], order[block + 1]
        equal = (data[start[a][:, None] + np.arange(size)] == data[start[b][:, None] + np.arange(size)]).all(1)
        found[a[equal]] = found[b[equal]] = True
    return np.split(at[found], np.searchsorted(piece[found], np.arange(1, len(pieces))))


def blocks_of_strings(data: np.ndarray, at: np.ndarray, count: np.ndarray, anchor: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Divide runs of strings, each with its anchor's place from its start, into blocks of up to ``BLOCK`` strings.

    Of each block: its run, start, hash of the bytes common to all strings that may be in it, and hash of its own
    bytes; where its strings start in the last array, which has a hash of each string. Equal strings are in blocks
    with equal common bytes.
    """
    text = HashedText(data)
    run = np.repeat(np.arange(len(at)), count)
    start = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count) + at[run]
    block = ((at + anchor)[run] - start) // BLOCK
    first = np.flatnonzero(np.concatenate(([True], (run[1:] != run[:-1]) | (block[1:] != block[:-1]))))
    n = np.diff(np.append(first, len(run)))
    common = mix(text.code((at + anchor)[run[first]] - BLOCK * block[first], size - BLOCK + 1) + block[first].astype(np.uint64))
    own = mix(text.code(start[first], n + size - 1) + n.astype(np.uint64))
    return run[first], start[first], common.view(np.int64), own.view(np.int64), np.append(first, len(run)), mix(text.code(start, size)).view(np.int64)


def count_blocks(blocks: DataFrame, size: int) -> DataFrame:
    """Spans of strings that occur more than once, from blocks with ``g`` (common bytes), ``code`` (own bytes) and ``strings``."""
    spark = blocks.sparkSession
    (blocks.groupBy("g", "code", "strings").agg(F.count("*").alias("copies"), *[F.first(c).alias(c) for c in ("id", "text_hash", "at", "times")])
     .write.parquet(path := scratch_path(spark, "repeat-blocks")))
    different = spark.read.parquet(path)
    span = lambda start, n: F.struct(start.alias("at"), (start + n + size - 1).alias("end")).alias("span")
    whole = (blocks.select("id", "text_hash", "at", "n", "g", "code").join(different.where("copies > 1").select("g", "code"), ["g", "code"], "left_semi")
             .select("id", "text_hash", span(F.col("at"), F.col("n"))))
    unlike = different.groupBy("g").count().where("count > 1").select("g")
    strings = different.join(unlike, "g", "left_semi").select("id", "text_hash", "at", "g", F.expr("copies = 1 and times = 1").alias("open"), F.posexplode("strings").alias("place", "string"))
    again = strings.groupBy("g", "string").count().where("count > 1").select("g", "string")
    partly = strings.where("open").join(again, ["g", "string"], "left_semi").select("id", "text_hash", span(F.col("at") + F.col("place"), F.lit(1)))
    return whole.union(partly)


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 400) -> DataFrame:
    """One row per document with repeats: ``id``, ``text_hash`` and ``spans``, an array of (start, end) in bytes, perhaps overlapping."""
    spark, kind = docs.sparkSession, docs.schema[key].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                row, at, n, anchor, g, code = anchored_runs(part, size)
                own = [c.take(pa.array(row + part.first)) for c in batch.columns[1:]]
                # Equal runs of one slice are known as repeats; one of them goes on for all, the others anywhere.
                _, first, which, times = np.unique(code, return_index=True, return_inverse=True, return_counts=True)
                known = np.minimum(times, 2)[which]
                known[np.setdiff1d(np.arange(len(code)), first)] = 3
                g = np.where(known == 3, mix((code + at + row).astype(np.uint64)).view(np.int64), g)
                yield pa.RecordBatch.from_arrays([*own, *map(pa.array, (at.astype(np.int64), n.astype(np.int64), anchor.astype(np.int64), g, code, known.astype(np.int64)))], RUN)

    source = docs.select(F.col(text).alias("text"), F.col(key).alias("id"), F.xxhash64(text).alias("text_hash"))
    runs = source.mapInArrow(find, f"id {kind}, text_hash long, " + ", ".join(f"{c} long" for c in RUN[2:]))
    of_anchor, by_code = Window.partitionBy("g"), Window.partitionBy("g").orderBy("code")
    again = F.coalesce(F.lag("code").over(by_code) == F.col("code"), F.lit(False))
    more = F.coalesce(F.lead("code").over(by_code) == F.col("code"), F.lit(False))
    runs = (runs.withColumns({"_again": again, "_more": more, "_unlike": F.min("code").over(of_anchor) != F.max("code").over(of_anchor),
                              "crowded": F.count("*").over(of_anchor) > MOST_PIECES})
            .withColumn("times", F.greatest("times", F.when(F.col("_again") | F.col("_more"), 2).otherwise(1)))
            .withColumn("asked", F.col("_unlike") & ~F.col("_again")).where("times > 1 or asked").drop("_again", "_more", "_unlike", "code"))
    runs.write.parquet(runs_path := scratch_path(spark, "repeat-runs"))
    runs = spark.read.parquet(runs_path)
    whole = runs.where("times > 1").select("id", "text_hash", F.struct("at", (F.col("at") + F.col("n") + size - 1).alias("end")).alias("span"))
    asked = (runs.where("asked").groupBy("id", "text_hash").agg(F.collect_list(F.struct("g", "times", "at", "n", "anchor", "crowded")).alias("runs")))

    piece_type = f"id {kind}, text_hash long, g long, times long, at long, n long, anchor long, piece binary, code long, strings array<long>"
    names = ["id", "text_hash", "g", "times", "at", "n", "anchor", "piece", "code", "strings"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data, runs = memoryview(batch.column(0)[i].as_buffer()), batch.column(3).slice(i, 1).flatten()
                own = lambda n: [batch.column(c).take(pa.array(np.full(n, i))) for c in (1, 2)]
                crowded = runs.field(5)
                if few := runs.filter(pc.invert(crowded)):
                    g, times, at, n, anchor = (few.field(k) for k in range(5))
                    pieces = [bytes(data[a : a + m + size - 1]) for a, m in zip(at.to_pylist(), n.to_pylist())]
                    yield pa.RecordBatch.from_arrays([*own(len(few)), g, times, at, n, anchor, pa.array(pieces, pa.binary()), pa.nulls(len(few), pa.int64()), pa.nulls(len(few), pa.list_(pa.int64()))], names)
                if many := runs.filter(crowded):
                    times, at, n, anchor = (many.field(k).to_numpy() for k in range(1, 5))
                    run, start, common, code, first, strings = blocks_of_strings(np.frombuffer(data, np.uint8), at, n, anchor, size)
                    columns = [common, times[run], start, np.diff(first), (at + anchor)[run] - start]
                    yield pa.RecordBatch.from_arrays([*own(len(run)), *map(pa.array, columns), pa.nulls(len(run), pa.binary()), pa.array(code), pa.ListArray.from_arrays(first.astype(np.int32), strings)], names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "g", "piece"):
            g, times, at, n, anchor = (rows.column(c).to_numpy() for c in ("g", "times", "at", "n", "anchor"))
            found = shared_strings(rows.column("piece").to_pylist(), n, anchor, g, size)
            which, start, end = [], [], []
            for i in np.flatnonzero(times == 1):
                if len(s := found[i]):
                    breaks = np.flatnonzero(np.diff(s) > 1)
                    which += [i] * (len(breaks) + 1)
                    start += (at[i] + s[np.append(0, breaks + 1)]).tolist()
                    end += (at[i] + s[np.append(breaks, len(s) - 1)] + size).tolist()
            own = [rows.column(c).take(pa.array(which, pa.int64())) for c in ("id", "text_hash")]
            yield pa.RecordBatch.from_arrays([*own, pa.array(start, pa.int64()), pa.array(end, pa.int64())], ["id", "text_hash", "at", "end"])

    same = lambda a, b: [a["id"].eqNullSafe(b["id"]), a["text_hash"] == b["text_hash"]]
    pieces = source.join(asked, same(source, asked)).select(source["text"], source["id"], source["text_hash"], "runs").mapInArrow(cut, piece_type)
    pieces.write.parquet(pieces_path := scratch_path(spark, "repeat-pieces"))
    pieces = spark.read.schema(pieces.schema).parquet(pieces_path)
    partly = (pieces.where("piece is not null").drop("code", "strings").repartition("g").sortWithinPartitions("g").mapInArrow(compare, f"id {kind}, text_hash long, at long, end long")
              .select("id", "text_hash", F.struct("at", "end").alias("span")))
    counted = count_blocks(pieces.where("piece is null"), size)
    return whole.union(partly).union(counted).groupBy("id", "text_hash").agg(F.collect_set("span").alias("spans"))


def word_codes(part: Slice) -> list[pa.Array]:
    """Each text as ASCII characters, ``WORD_BYTES`` for each word."""
    found = words(part, fold_case=False)
    codes = np.ascontiguousarray(found.code.view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES]) & 0x3F | 0x40
    return [pa.LargeStringArray.from_buffers(len(part), pa.py_buffer(found.first.astype(np.int64) * WORD_BYTES), pa.py_buffer(codes)).cast(pa.string())]


def repeated_word_spans(docs: DataFrame, key: str, text: str, n_words: int) -> DataFrame:
    """Like :func:`repeated_spans` for passages of ``n_words`` words or more; ``word_spans`` are places in the texts' word codes."""
    kind = docs.schema[key].dataType.simpleString()
    place = F.struct(F.col(key).alias("id"), F.xxhash64(text).alias("text_hash")).alias("place")
    coded = docs.select(F.col(text).alias("text"), place).mapInArrow(over_slices(word_codes, ["place", "codes"]), f"place struct<id: {kind}, text_hash: long>, codes string")
    return repeated_spans(coded, "place", "codes", n_words * WORD_BYTES).select("id.id", "id.text_hash", F.col("spans").alias("word_spans"))


def whole_groups(batches: Iterator[pa.RecordBatch], group: str, weight: str) -> Iterator[pa.RecordBatch]:
    """Gather rows sorted by ``group`` into batches of some megabytes that never divide a group."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        start, codes = 0, batch.column(group).to_numpy()
        ends = np.append(np.flatnonzero(codes[1:] != codes[:-1]) + 1, len(codes))
        heavy = np.cumsum(np.array([len(x.as_buffer()) for x in batch.column(weight)], np.int64))
        if held and len(codes) and codes[0] != held[-1].column(group)[-1].as_py() and size >= CHUNK_BYTES:
            yield pa.concat_batches(held)
            held, size = [], 0
        for end in ends[:-1]:
            if size + heavy[end - 1] - (heavy[start - 1] if start else 0) >= CHUNK_BYTES:
                yield pa.concat_batches([*held, batch.slice(start, end - start)])
                held, size, start = [], 0, end
        if start < len(codes):
            held.append(batch.slice(start))
            size += int(heavy[-1] - (heavy[start - 1] if start else 0))
    if held:
        yield pa.concat_batches(held)


def _merged(spans: list[tuple[int, int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(end, out[-1][1])
        else:
            out.append([start, end])
    return out


def _outside(data: bytes, runs: list[list[int]]) -> bytes:
    edges = [0, *[x for run in runs for x in run], len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 400, n_words: int | None = None) -> DataFrame:
    """All columns of the documents as ``doc``, with counts and a digest of the bytes left without passages of ``size`` bytes.

    ``kept`` is the text without them and, if ``n_words`` is given, without passages of that many words.
    """
    spans = repeated_spans(docs, key, text, size)
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(text).alias("_hash"))
    joined = rows.join(spans, [F.col(f"doc.`{key}`").eqNullSafe(spans["id"]), F.col("_hash") == spans["text_hash"]], "left").drop("id", "text_hash")
    if n_words:
        of_words = repeated_word_spans(docs, key, text, n_words)
        joined = joined.join(of_words, [F.col(f"doc.`{key}`").eqNullSafe(of_words["id"]), F.col("_hash") == of_words["text_hash"]], "left")
    else:
        joined = joined.withColumn("word_spans", F.lit(None).cast("array<struct<at: long, end: long>>"))

    def cut(part: Slice, spans: list, word_spans: list) -> list:
        rows = []
        found_words = words(part) if any(word_spans) else None
        for i, found in enumerate(spans):
            data = part.data[part.offsets[i] : part.offsets[i + 1]].tobytes()
            places = [(s["at"], s["end"]) for s in found or ()]
            for s in word_spans[i] or ():
                first, last = found_words.first[i] - (-s["at"] // WORD_BYTES), found_words.first[i] + s["end"] // WORD_BYTES
                if last - first >= n_words:  # else it is shared only with parts of a code
                    places.append((int(found_words.start[first] - part.offsets[i]), int(found_words.end[last - 1] - part.offsets[i])))
            runs = _merged([(s["at"], s["end"]) for s in found or ()])
            left = _outside(data, runs)
            kept = _outside(data, _merged(places)) if word_spans[i] else left
            rows.append((len(data), sum(b - a for a, b in runs), len(runs), hashlib.sha256(left).hexdigest(), kept.decode("utf-8", "ignore")))
        return list(zip(*rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        for batch in batches:
            for part in slices(batch.column(0)):
                found = [batch.column(c).slice(part.first, len(part)).to_pylist() for c in (2, 3)]
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(part.first, len(part)), *map(pa.array, cut(part, *found))], names)

    return joined.select(F.col(f"doc.`{text}`").alias("text"), "doc", "spans", "word_spans").mapInArrow(
        run, f"doc {rows.schema['doc'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string")


def cut_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 400, n_words: int | None = None) -> DataFrame:
    """The documents with all their columns, their texts without repeats. A null text stays null."""
    out = remove_repeats(docs, key, text, size, n_words)
    left = F.when(F.col(f"doc.`{text}`").isNotNull(), F.col("kept"))
    return out.select(*[left.alias(c) if c == text else F.col(f"doc.`{c}`") for c in docs.columns])
