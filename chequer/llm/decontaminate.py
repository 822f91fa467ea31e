"""Find and remove benchmark passages in training documents.

Every window of ``size`` consecutive words of a benchmark item is looked up in the
documents; an item of fewer words is one window of its own length. Windows are compared
by two 64-bit hashes that combine the same words differently: the first finds candidates
in a broadcast hash table, the second confirms them.

A window's hash is put together from hashes of 1, 2, 4 and 8 words, so each word is read
once and all work is done by Spark's own expressions. Each document gives its window
hashes as rows, of which only hits leave the task.

Nulls and odd input: a null or empty text has no words and is never hit; repeated rows
are judged alike and all returned; an empty benchmark hits nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chequer.llm.text import whole_row

# Anything but ASCII letters and digits and non-ASCII characters divides words.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A benchmark with more windows than this is joined by a shuffle, not broadcast (24 bytes each).
MOST_BROADCAST = 2_000_000
BLOCKS = [1, 2, 4, 8]


def words_of(text: Column) -> Column:
    """Words of a text, A-Z lower-cased; none for null."""
    return F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN), lambda w: w != "")


def with_blocks(df: DataFrame, words: str) -> DataFrame:
    """Add ``_b1``, ``_b2``, ``_b4``, ``_b8``: at each word, a hash of so many words from there on."""
    df = df.withColumn("_b1", F.transform(words, lambda w: F.xxhash64(w)))
    for half in BLOCKS[:-1]:
        df = df.withColumn(f"_b{2 * half}", _doubled(f"_b{half}", half))
    return df


def _doubled(hashes: str, half: int) -> Column:
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + half)))


def _parts(size: int, largest_first: bool) -> list[tuple[int, int]]:
    """Blocks (length, offset) that make up a window of ``size`` words."""
    out, at = [], 0
    for block in sorted((b for b in BLOCKS if size & b), reverse=largest_first):
        out.append((block, at))
        at += block
    return out


def window_hashes(size: int, n_words: Column) -> Column:
    """Array of (at, size, hash, proof) for the windows of ``size`` words, from the columns of :func:`with_blocks`."""
    def combined(i: Column, largest_first: bool) -> Column:
        return F.xxhash64(F.lit(size), *[F.get(f"_b{b}", i + at) for b, at in _parts(size, largest_first)])

    starts = F.when(n_words >= size, F.sequence(F.lit(0), n_words - size)).otherwise(F.array().cast("array<int>"))
    proof = lambda i: combined(i, False) if len(_parts(size, True)) > 1 else F.xxhash64(combined(i, True))
    return F.transform(starts, lambda i: F.struct(i.alias("at"), F.lit(size).alias("size"), combined(i, True).alias("hash"), proof(i).alias("proof")))


def benchmark_windows(items: DataFrame, item: str = "item_id", text: str = "text", size: int = 13) -> DataFrame:
    """Distinct windows of all items: size, hash, proof and the ids of the items that hold them."""
    read = with_blocks(items.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), words_of(F.col(text)).alias("_words")), "_words")
    n = F.size("_words")
    own = F.coalesce(*[F.when(n == k, window_hashes(k, n)) for k in range(1, size)], window_hashes(size, n))
    return (read.select("item", F.explode(own).alias("w")).groupBy("w.size", "w.hash", "w.proof")
            .agg(F.collect_set("item").alias("items")))


def contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", size: int = 13,
                  one_in: int = 20) -> DataFrame:
    """One row per document: key, text_hash, n_words, hit_words, items and contaminated.

    ``hit_words`` are the positions of words inside hit windows, ``items`` the benchmark items
    these windows belong to. A document is contaminated when it has hits and at least one in
    ``one_in`` of its words is hit. ``text_hash`` tells documents with equal keys apart.
    """
    known = benchmark_windows(items, size=size)
    sizes = {r[0]: r[1] for r in known.groupBy("size").count().collect()}
    read = with_blocks(docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), words_of(F.col(text)).alias("_words")), "_words")
    read = read.withColumn("n_words", F.size("_words"))
    # A row without a window stands for the document itself, so that documents without hits stay.
    itself = F.struct(F.lit(0).alias("at"), F.lit(0).alias("size"), F.lit(0).cast("long").alias("hash"), F.lit(0).cast("long").alias("proof"))
    rows = read.select("key", "text_hash", "n_words", F.explode(F.concat(F.array(itself), *[window_hashes(k, F.col("n_words")) for k in sorted(sizes)])).alias("w"))
    known = known.unionByName(docs.sparkSession.range(1).select(itself.alias("w"), F.array().cast("array<string>").alias("items")).select("w.size", "w.hash", "w.proof", "items"))
    hits = rows.select("key", "text_hash", "n_words", "w.*").join(F.broadcast(known) if sum(sizes.values()) <= MOST_BROADCAST else known, ["size", "hash", "proof"])
    inside = F.when(F.col("size") > 0, F.struct("at", "size"))
    return (hits.groupBy("key", "text_hash", "n_words")
            .agg(F.count(F.when(F.col("size") == 0, 1)).cast("int").alias("_copies"), F.collect_set(inside).alias("_hits"), F.collect_set("items").alias("items"))
            .select("key", "text_hash", F.col("n_words").cast("long").alias("n_words"), "_copies",
                    F.array_distinct(F.flatten(F.transform("_hits", lambda h: F.sequence(h["at"], h["at"] + h["size"] - 1)))).alias("hit_words"),
                    F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
            .withColumn("contaminated", (F.size("hit_words") > 0) & (one_in * F.size("hit_words").cast("long") >= F.col("n_words")))
            .withColumn("_copies", F.explode(F.sequence(F.lit(1), "_copies"))).drop("_copies"))


def remove_contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", size: int = 13, one_in: int = 20,
                        spans: bool = False) -> DataFrame:
    """Documents without those that are contaminated; or, with ``spans``, all documents without their hit words.

    All columns stay, whatever their names.
    """
    judged = contamination(docs, items, key, text, size, one_in)
    judged = judged.where(F.size("hit_words") > 0 if spans else "contaminated").select(F.col("key").alias("_key"), F.col("text_hash").alias("_hash"), "hit_words").dropDuplicates(["_key", "_hash"])
    same = [docs[key].eqNullSafe(judged["_key"]), F.xxhash64(docs[text]) == judged["_hash"]]
    if not spans:
        return docs.join(judged, same, "left_anti")
    pieces = F.regexp_extract_all("text", F.lit(f"(?:{BETWEEN})?[^{BETWEEN[1:-2]}]+"), F.lit(0))  # a word with what stands before it
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size("_pieces") - 1), "hit_words"), lambda i: F.get("_pieces", i))
    rows = docs.select(whole_row(docs).alias("doc"), F.col(f"`{text}`").alias("text"), F.col(f"`{key}`").alias("key"))
    same = [rows["key"].eqNullSafe(judged["_key"]), F.xxhash64(rows["text"]) == judged["_hash"]]
    out = rows.join(judged, same, "left").withColumn("_pieces", F.when(F.col("hit_words").isNotNull(), pieces))
    left = F.when(F.col("hit_words").isNotNull(), F.array_join(kept, "")).otherwise(F.col("text"))
    return out.select(*[left.alias(c) if c == text else F.col(f"doc.`{c}`") for c in docs.columns])


def contamination_digests(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The judgement of every document, with the found items as a digest of their sorted ids."""
    return contamination(docs, items).select(
        F.col("key").alias("doc_id"), "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
