"""Join documents whose sets of word n-grams are alike, and group what is linked.

The join is a sparse product of the document by n-gram incidence matrix with its transpose,
of which only entries that can reach the wanted similarity are computed:

* Documents with equal sets become one row of the matrix.
* N-grams are ordered from rare to frequent. Two sets that are similar enough share one of
  their first few n-grams in that order (how many follows from the set's size), so only those
  columns are multiplied.
* Sizes, places in the order and bit signatures bound the overlap of a pair from above; pairs
  that cannot reach the overlap their sizes ask for are dropped. The rest is counted exactly.

Groups need links, not all pairs. So the product runs in two blocks: first each column joins
its rows with one of them; what that links counts as one. Then the columns are multiplied in
full, but only between rows not linked yet. No link between different groups is lost.

A document without words has an empty set and is linked with nothing. Documents with a null
id are judged by their text; equal ids stand for one document. ``n-gram`` frequencies only
choose the order, so they are estimated; the result does not depend on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chequer.llm.components import connected_components
from chequer.llm.text import MULTIPLIER, Slice, mix, over_slices, slices, whole_row, windows, words
from chequer.session import scratch_path

BUCKET_BITS, FILTER_BITS = 20, 1 << 22


def ngram_sets(part: Slice, size: int) -> list[np.ndarray]:
    """The sorted distinct n-gram codes of each text."""
    code, first = windows(words(part), size)
    return [np.unique(code[a:b]) for a, b in zip(first, first[1:])]


def frequent_buckets(docs: DataFrame, text: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of n-gram codes that hold far more than their share, with their counts over all documents.

    A task reports only buckets well above its mean, so little is shuffled. At most 2**20 counts come back.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                codes = np.concatenate(ngram_sets(part, size))
                total += np.bincount((codes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), minlength=len(total))
        high = np.flatnonzero(total > 8 + total.mean() + 4 * np.sqrt(total.mean()))
        yield pa.RecordBatch.from_arrays([pa.array(high), pa.array(total[high])], ["bucket", "n"])

    rows = docs.select(F.col(text).alias("text")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    found = np.array(sorted(map(tuple, rows)), np.int64).reshape(-1, 2)
    return found[:, 0], found[:, 1]


def read_documents(docs: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """For each document: set size ``n``, set codes ``k`` and ``k2``, bit signature and first n-grams (``head``).

    A task gives the head of equal sets once.
    """
    bucket, times = frequent_buckets(docs, text, size)
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = np.zeros(1 << BUCKET_BITS, np.int64)
        rank[bucket] = times
        seen: set[int] = set()

        def work(part: Slice) -> list:
            rows = []
            for codes in ngram_sets(part, size):
                n = len(codes)
                k, k2 = int(mix(codes).sum(dtype=np.uint64)), int(mix(codes ^ MULTIPLIER).sum(dtype=np.uint64))
                bits = 1 << max(8, n.bit_length())  # more than n-grams, so that signatures tell sets of any size apart
                odd = np.bincount((codes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
                head = codes[:0]
                if n and k not in seen:
                    seen.add(k)
                    order = np.argsort(rank[codes >> np.uint64(64 - BUCKET_BITS)], kind="stable")
                    head = codes[order[: n - -(-percent * n // 100) + 1]]
                rows.append((n, k, k2, np.packbits(odd.astype(np.uint8)).view(np.int64), head.view(np.int64)))
            n, k, k2, signature, head = zip(*rows)
            lists = lambda parts: pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int32), np.concatenate(parts))
            signed = lambda values: np.array(values, np.uint64).view(np.int64)
            return [np.array(n, np.int32), signed(k), signed(k2), lists(signature), lists(head)]

        return over_slices(work, ["id", "n", "k", "k2", "signature", "head"])(batches)

    return docs.select(F.col(text).alias("text"), F.col(key)).mapInArrow(run, f"id {kind}, n int, k long, k2 long, signature array<long>, head array<long>")


def with_column_heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From matrix entries sorted by n-gram (``g``): those of columns with two rows or more, beside the column's first row."""
    last = None
    names = ["g", "at", "n", "k"]
    for batch in batches:
        rows = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in names])
        if last is not None:
            rows = np.concatenate((last, rows), axis=1)
        if not rows.shape[1]:
            continue
        new = np.concatenate(([True], rows[0, 1:] != rows[0, :-1]))
        head = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        other = rows[3] != rows[3, head]  # rows with the same set as the first are no news
        # The last column's first row waits for what the next batch brings.
        last = rows[:, head[-1:]].copy()
        out = np.concatenate((rows[:, other], rows[1:, head[other]]))
        yield pa.RecordBatch.from_arrays(list(map(pa.array, out)), [*names, "at0", "n0", "k0"])


def similar_enough(n: Column, other: Column, percent: int) -> Column:
    return 100 * F.least(n, other) >= percent * F.greatest(n, other)


def can_overlap(n: Column, at: Column, n0: Column, at0: Column, percent: int) -> Column:
    """Whether sets whose first common n-gram stands at these places can share as much as their sizes ask for."""
    return (100 + percent) * F.least(n - at, n0 - at0) >= percent * (n + n0)


def few_differences(a: Column, b: Column, n: Column, n0: Column, percent: int) -> Column:
    """Whether the signatures differ in no more bits than the sets may differ in n-grams.

    A signature has the parity of each bucket of n-grams. One of double length is folded to the other's.
    """
    size = F.least(F.size(a), F.size(b))
    folded = lambda s, i: F.get(s, i).bitwiseXOR(F.coalesce(F.get(s, i + size), F.lit(0).cast("long")))
    bits = F.aggregate(F.sequence(F.lit(0), size - 1), F.lit(0), lambda total, i: total + F.bit_count(folded(a, i).bitwiseXOR(folded(b, i))))
    return (100 + percent) * bits <= (100 - percent) * (n + n0)


def count_overlaps(pairs: DataFrame, docs: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """Those (a, b) pairs of ids whose sets are similar, by exact counts.

    Only documents of some pair are read in full; a bit map of fixed size tells which.
    """
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(FILTER_BITS))
    bits = (pairs.select(F.explode(F.array("a", "b")).alias("id")).select(place("id").alias("p")).groupBy(F.shiftright("p", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(p & 63 as int))")).alias("bits")).collect())
    table = np.zeros(FILTER_BITS // 64, np.int64)
    for word, value in bits:
        table[word] = value
    kind = docs.schema[key].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = over_slices(lambda part: [[s.tobytes() for s in ngram_sets(part, size)]], ["id", "codes"])
        for batch in batches:
            p = batch.column(2).to_numpy()
            wanted = (table[p >> 6] >> (p & 63)) & 1
            yield from sets([pa.RecordBatch.from_arrays(batch.columns[:2], ["text", "id"]).filter(pa.array(wanted.astype(bool)))])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = ([np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(c)] for c in ("codes_a", "codes_b"))
            both = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(a, b)], np.int64)
            size = np.array([len(x) + len(y) for x, y in zip(a, b)], np.int64) - both
            yield batch.select(["a", "b"]).filter(pa.array(100 * both >= percent * size))

    codes = docs.select(F.col(text).alias("text"), F.col(key).alias("id"), place(key).alias("p")).mapInArrow(read, f"id {kind}, codes binary")
    side = lambda name: codes.select(F.col("id").alias(name), F.col("codes").alias(f"codes_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(compare, f"a {kind}, b {kind}")


def linked_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``id``, ``n`` (distinct n-grams) and ``component``, the smallest id reachable by links.

    Two documents are linked when their sets of ``size``-word n-grams share at least ``percent`` percent of their union.
    """
    spark = docs.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(path := scratch_path(spark, name))
        return spark.read.parquet(path)

    read = written(read_documents(docs, key, text, size, percent), "ngram-heads")
    same_set = ["k", "k2", "n"]
    rows = written(read.where("n > 0").groupBy(*same_set).agg(F.min("id").alias("row"), F.any_value("signature").alias("signature")), "ngram-rows")

    entries = read.select("k", "n", F.posexplode("head").alias("at", "g")).select("g", "at", "n", "k")
    columns = written(entries.repartition("g").sortWithinPartitions("g", "at", "n", "k")
                      .mapInArrow(with_column_heads, "g long, at long, n long, k long, at0 long, n0 long, k0 long"), "ngram-columns")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Pairs (k, k0) of rows as links between their documents."""
        side = lambda k, name: rows.select(F.col("k").alias(k), F.col("n").alias(f"n_{name}"), F.col("row").alias(name), F.col("signature").alias(f"s_{name}"))
        near = (pairs.join(side("k", "a"), "k").join(side("k0", "b"), "k0")
                .where(few_differences(F.col("s_a"), F.col("s_b"), F.col("n_a"), F.col("n_b"), percent)).select("a", "b").distinct())
        return written(count_overlaps(written(near, "ngram-pairs"), docs, key, text, size, percent), "ngram-links")

    fits = lambda x, y: similar_enough(F.col(f"n{x}"), F.col(f"n{y}"), percent) & can_overlap(*[F.col(c) for c in (f"n{x}", f"at{x}", f"n{y}", f"at{y}")], percent)
    links = confirmed(columns.where(fits("", "0")).select("k", "k0").distinct())
    part = connected_components(links, "a", "b")

    # The remaining block: rows that share a column but no component yet.
    fold = lambda i: F.aggregate(F.filter("signature", lambda x, at: at % 4 == i), F.lit(0).cast("long"), lambda s, x: s.bitwiseXOR(x)).alias(f"f{i}")
    marked = (rows.join(part, rows["row"] == part["node"], "left")
              .select("k", F.coalesce("root", "row").alias("part"), *[fold(i) for i in range(4)]))
    heads = columns.select("g", F.col("at0").alias("at"), F.col("n0").alias("n"), F.col("k0").alias("k")).distinct()
    entries = columns.select("g", "at", "n", "k").unionByName(heads).distinct().join(marked, "k")
    open_ = entries.groupBy("g").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low <> high").select("g")
    entries = written(entries.join(open_, "g"), "ngram-open")
    one, two = (entries.select("g", *[F.col(c).alias(f"{c}{x}") for c in entries.columns if c != "g"]) for x in ("_x", "_y"))
    bits = sum((F.bit_count(F.col(f"f{i}_x").bitwiseXOR(F.col(f"f{i}_y"))) for i in range(4)), F.lit(0))
    block = one.join(two, [one["g"] == two["g"], F.col("part_x") < F.col("part_y"), fits("_x", "_y"),
                           (100 + percent) * bits <= (100 - percent) * (F.col("n_x") + F.col("n_y"))])
    more = confirmed(block.select(F.col("k_x").alias("k"), F.col("k_y").alias("k0")).distinct())
    part = connected_components(links.union(more), "a", "b")

    named = rows.join(part, rows["row"] == part["node"], "left").select(*same_set, F.coalesce("root", "row").alias("_root"))
    return read.select("id", *same_set).join(named, same_set, "left").select("id", "n", F.coalesce("_root", "id").alias("component"))


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each linked group: that with the smallest id, a null id last.

    Rows are told apart by a number written with them, so of rows with equal or null ids one stays too.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "numbered-rows")
    docs.select(whole_row(docs).alias("doc"), F.monotonically_increasing_id().alias("row")).write.parquet(path)
    rows = spark.read.parquet(path)
    linked = linked_documents(rows.select("row", F.col(f"doc.`{text}`").alias("text")), "row", "text", size, percent)
    ids = rows.select(F.col(f"doc.`{key}`").alias("id"), "row")
    order = F.struct(F.col("id").isNull(), "id", "row")
    first = ids.join(linked.select(F.col("id").alias("row"), "component"), "row").groupBy("component").agg(F.min_by("row", order).alias("row"))
    return rows.join(first, "row", "left_semi").select("doc.*")
