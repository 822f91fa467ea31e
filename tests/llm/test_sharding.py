"""Shards of made-up rows: equal, without gaps, and stable when rows or shards are added."""

import tempfile
from collections import Counter

from chequer.llm import sharding


def placed(spark, ids, shards):
    rows = sharding.deal(spark.createDataFrame([(i, "own") for i in ids], "doc_id long, shard string"), "doc_id", shards)
    return rows.select("row.doc_id", "row.shard", rows["shard"].alias("to"), "slot").collect()


def check(rows, n, shards):
    count = Counter(r["to"] for r in rows)
    assert len(rows) == n and sum(count.values()) == n
    assert max(count.values(), default=0) - min((count[s] for s in range(shards)), default=0) <= 1
    assert {(r["to"], r["slot"]) for r in rows} == {(s, i) for s in count for i in range(count[s])}
    assert all(r["shard"] == "own" for r in rows)


def test_shards_are_equal_and_stable(spark):
    ids = list(range(3001))
    few = placed(spark, ids, 10)
    check(few, 3001, 10)
    again, grown, wider = placed(spark, ids, 10), placed(spark, [*ids, *range(9000, 9100)], 10), placed(spark, ids, 11)
    check(wider, 3001, 11)
    place = {r["doc_id"]: r["to"] for r in few}
    moved = lambda rows: sum(r["to"] != place.get(r["doc_id"], r["to"]) for r in rows) / len(ids)
    assert sorted(few) == sorted(again)
    assert moved(grown) < 0.05 and moved(wider) < 0.25  # by remainders it would be 0.9


def test_frequent_and_null_keys_are_spread(spark):
    ids = [7] * 500 + [None] * 300 + list(range(100, 300))
    check(placed(spark, ids, 4), 1000, 4)


def test_few_or_no_rows(spark):
    check(placed(spark, [1, 2, 3], 40), 3, 40)
    assert placed(spark, [], 40) == []


def test_written_shards_hold_their_rows_in_order(spark):
    docs = spark.createDataFrame([(i, None if i % 7 == 0 else "é" * i) for i in range(200)], "doc_id long, text string")
    digests = {r["doc_id"]: r for r in sharding.shard_digests(docs, 5).collect()}
    assert digests[1]["size"] == 18 and digests[0]["size"] == 16 and digests[0]["text_crc32"] == 0
    path = tempfile.mkdtemp(prefix="shards-") + "/out"
    sharding.write_shards(sharding.deal(docs, "doc_id", 5), path)
    read = spark.read.parquet(path).select("row.*", "shard", "slot").collect()
    assert {r["doc_id"]: (r["shard"], r["slot"]) for r in read} == {i: (d["shard"], d["slot"]) for i, d in digests.items()}
    assert all(r["text"] == (None if r["doc_id"] % 7 == 0 else "é" * r["doc_id"]) for r in read)
