"""Deal rows to shards by a consistent-hash ring on which no shard takes more than its share.

Every shard has many points on a ring of hashes, and a row goes to the first point clockwise
from its key's own hash. A shard that is full passes its last rows on clockwise, to the next
shard with room. Shards hold equal numbers of rows, at most one apart, and a change in the
rows or in the number of shards moves few of them.

Rows are sorted by their place on the ring once, over ranges that split any key, however
frequent. The ring is then settled from the number of rows at each point alone: a table of
``shards * points`` numbers, whatever the size of the data. It says which stretches of the
sorted rows each shard takes, and so gives every row its shard and its slot there.

Rows with equal keys start from one place and are told apart by their other columns' hash; a
null key is a key like others. Rows keep all their columns inside one struct.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chequer.llm.text import mix
from chequer.session import scratch_path

PARTITION_BITS = 33  # monotonically_increasing_id has a row's number in its partition below them


def ring_points(shards: int, points: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all points in ring order, and the shard of each. More shards add points and move none."""
    number = np.arange(shards * points, dtype=np.uint64)
    place = mix(mix(number // np.uint64(points) + np.uint64(1)) + number % np.uint64(points)).view(np.int64)
    order = np.argsort(place, kind="stable")
    return place[order], (number // np.uint64(points)).astype(np.int64)[order]


def settle(rows_at: np.ndarray, shard_of: np.ndarray, shards: int) -> np.ndarray:
    """Stretches of the ring-sorted rows as lines (first row, shard, first slot), by first row.

    ``rows_at`` has the number of rows that start at each point, ``shard_of`` the point's shard.
    """
    total = int(rows_at.sum())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    slot, out, waiting = [0] * shards, [], deque()

    def take(first: int, n: int, shard: int) -> int:
        n = min(n, room[shard])
        if n:
            out.append((first, shard, slot[shard]))
            slot[shard] += n
            room[shard] -= n
        return n

    starts = (np.cumsum(rows_at) - rows_at).tolist()
    left = []
    for first, n, shard in zip(starts, rows_at.tolist(), shard_of.tolist()):
        taken = take(first, n, shard)
        left.append((first + taken, n - taken))
    for turn in range(2):  # what no point takes in the first turn finds room in the second
        for point, shard in enumerate(shard_of.tolist()):
            if turn == 0 and left[point][1]:
                waiting.append(left[point])
            while waiting and room[shard]:
                first, n = waiting.popleft()
                if (taken := take(first, n, shard)) < n:
                    waiting.appendleft((first + taken, n - taken))
    return np.array(sorted(out), np.int64).reshape(-1, 3)


def deal(rows: DataFrame, key: str, shards: int, points: int = 256) -> DataFrame:
    """Each row as ``row``, its ``shard`` from 0 and its ``slot`` there, without gaps from 0."""
    spark = rows.sparkSession
    place, shard_of = ring_points(shards, points)

    @F.pandas_udf("int")
    def point_of(hashes: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(place, hashes.to_numpy()) % len(place), dtype="int32")

    columns = [F.col(f"`{c}`") for c in rows.columns]
    keyed = rows.select(F.struct(*columns).alias("row"), F.xxhash64(f"`{key}`").alias("place"), F.xxhash64(*columns).alias("among_equal"))
    keyed = keyed.withColumns({"point": point_of("place"), "number": F.monotonically_increasing_id()})
    keyed.write.parquet(path := scratch_path(spark, "ring-rows"))  # numbers stay as they are from here on
    by_ring = spark.read.parquet(path).orderBy("point", "place", "among_equal", "number")
    by_ring.select("row", "point", F.monotonically_increasing_id().alias("at")).write.parquet(path := scratch_path(spark, "ring-order"))
    ordered = spark.read.parquet(path)

    part = F.shiftrightunsigned("at", PARTITION_BITS)
    counts = ordered.groupBy(part.alias("part"), "point").count().toPandas()  # a partition holds few points, a point few partitions
    rows_at = np.zeros(len(place), np.int64)
    np.add.at(rows_at, counts["point"].to_numpy(np.int64), counts["count"].to_numpy(np.int64))
    in_part = counts.groupby("part")["count"].sum().sort_index()
    parts, before = in_part.index.to_numpy(np.int64), (in_part.cumsum() - in_part).to_numpy(np.int64)
    first, shard, slot = settle(rows_at, shard_of, shards).T

    def number(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for at in batches:
            at = at.to_numpy()
            rank = before[np.searchsorted(parts, at >> PARTITION_BITS)] + (at & ((1 << PARTITION_BITS) - 1))
            stretch = np.searchsorted(first, rank, side="right") - 1
            yield pd.DataFrame({"shard": shard[stretch], "slot": slot[stretch] + rank - first[stretch]})

    dealt = F.pandas_udf(number, "shard int, slot long")
    return ordered.select("row", dealt("at").alias("dealt")).select("row", "dealt.shard", "dealt.slot")


def write_shards(dealt: DataFrame, path: str) -> None:
    """Write each shard to a folder ``shard=...`` of its own: ``row`` with all its columns, in the order of ``slot``."""
    dealt.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_digests(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", overhead: int = 16) -> DataFrame:
    """Shard and slot of every document, with its size in bytes and a checksum of its text."""
    content = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    sized = docs.select(key, (F.octet_length(content) + overhead).cast("long").alias("size"), F.crc32(content).alias("text_crc32"))
    return deal(sized, key, shards).select(f"row.{key}", "row.size", "row.text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                           F.lit(None).cast("int").alias("grown_shard"))
