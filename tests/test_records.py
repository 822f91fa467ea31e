"""Corrections, quarantine of pages, snapshots and exports; all rows are made up."""

import datetime as dt
import tempfile
from chequer.plans import load
from chequer.sources import pages
from chequer.sources.landed import SCHEMAS


def landed(spark, table, rows):
    return spark.createDataFrame([{f.name: r.get(f.name) for f in SCHEMAS[table]} for r in rows], SCHEMAS[table])


def test_unusable_pages_are_quarantined_with_their_reason(spark):
    when = dt.datetime(2026, 1, 1)
    log = landed(spark, "fetch_log", [
        dict(fetch_id=1, path="/a", fetched_at=when, status_code=200, total="5", row_count=5),
        dict(fetch_id=2, path="/a", fetched_at=when, status_code=503), dict(fetch_id=3, path="/b", fetched_at=when, status_code=200)])
    target = tempfile.mkdtemp(prefix="pages-") + "/q"
    assert [r["fetch_id"] for r in pages.latest_pages(log, quarantine_dir=target).collect()] == [1]
    assert {r["fetch_id"]: r["reason"] for r in spark.read.parquet(target).collect()} == {2: "status 503", 3: "payload without total"}


def test_export_reads_back(spark):
    rows = spark.createDataFrame([(1, "a, b"), (2, None), (3, 'say "x"')], "n int, text string")
    path = tempfile.mkdtemp(prefix="export-") + "/csv"
    load.export_csv(rows, path)
    back = spark.read.option("header", True).schema("n int, text string").csv(path)
    assert back.columns == ["n", "text"] and sorted(map(tuple, back.collect()))[0] == (1, "a, b") and back.count() == 3
