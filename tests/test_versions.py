"""Versioned tables: writes that stop halfway, upserts, kept ids, streams in any order. All rows are made up."""

import tempfile

import pytest

from pyspark.sql import functions as F

from chequer.operators import upsert as up
from chequer.operators import versions as vt
from chequer.operators.facts import LAP_COLUMNS
from chequer.sources.landed import SCHEMAS
from chequer.streaming import ingest

SCHEMA = "season int, ref string, points int, stops int"


@pytest.fixture
def path():
    return tempfile.mkdtemp(prefix="table-") + "/t"


def rows(spark, *values):
    return spark.createDataFrame(list(values), SCHEMA)


def stored(spark, path):
    return sorted(tuple(r) for r in vt.read_table(spark, path).select("season", "ref", "points", "stops").collect())


def test_upsert_writes_only_seasons_that_differ(spark, path):
    assert up.upsert(spark, path, rows(spark, (1, "a", 5, 0), (2, "a", 6, 0), (2, "b", 7, 0)), ["season", "ref"]) == (3, {"1", "2"})
    up.update_column(spark, path, spark.createDataFrame([(2, "b", 3)], "season int, ref string, stops int"), ["season", "ref"], "stops", 0)
    before = vt.current_version(spark, path)
    assert up.upsert(spark, path, rows(spark, (1, "a", 5, 0), (2, "b", 7, 0)), ["season", "ref"], keep_existing=["stops"]) == (2, set())
    assert vt.current_version(spark, path) == before
    changes = rows(spark, (1, "a", 5, 0), (2, "b", 9, 0), (3, "c", None, 0))
    assert up.upsert(spark, path, changes, ["season", "ref"], keep_existing=["stops"]) == (3, {"2", "3"})
    assert stored(spark, path) == [(1, "a", 5, 0), (2, "a", 6, 0), (2, "b", 9, 3), (3, "c", None, 0)]
    assert {p for p in vt.current_version(spark, path).parts if p[0] == "1"} == {p for p in before.parts if p[0] == "1"}


def test_stopped_write_loses_nothing(spark, path, monkeypatch):
    up.upsert(spark, path, rows(spark, (1, "a", 5, 0), (1, "b", 6, 0)), ["season", "ref"])
    early = vt.read_table(spark, path)

    def stop(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(vt, "commit", stop)  # the data is written, the version is not
        up.upsert(spark, path, rows(spark, (1, "b", 8, 0)), ["season", "ref"])
    assert stored(spark, path) == [(1, "a", 5, 0), (1, "b", 6, 0)]
    up.upsert(spark, path, rows(spark, (1, "b", 8, 0)), ["season", "ref"])
    assert stored(spark, path) == [(1, "a", 5, 0), (1, "b", 8, 0)]
    assert early.filter("points = 6").count() == 1  # a reader keeps its version


def test_column_update_touches_named_seasons_only(spark, path):
    up.upsert(spark, path, rows(spark, (1, "a", 5, 4), (2, "a", 6, 4)), ["season", "ref"])
    none = spark.createDataFrame([], "season int, ref string, stops int")
    assert up.update_column(spark, path, none, ["season", "ref"], "stops", 0, among={"2"}) == {"2"}
    assert stored(spark, path) == [(1, "a", 5, 4), (2, "a", 6, 0)]


def test_members_keep_their_ids(spark, path):
    members = lambda *refs: spark.createDataFrame([(r, r.upper()) for r in refs], "ref string, name string")
    ids = lambda: {r["ref"]: r["id"] for r in vt.read_table(spark, path).collect()}
    assert up.store_members(spark, path, members("d", "b", "c"), ["ref"], "id") == 3
    assert ids() == {"b": 1, "c": 2, "d": 3}
    assert up.store_members(spark, path, members("a", "b", "e"), ["ref"], "id") == 2
    assert ids() == {"b": 1, "c": 2, "d": 3, "a": 4, "e": 5}
    renamed = members("a", "b").withColumn("name", F.lit("new"))
    assert up.store_members(spark, path, renamed, ["ref"], "id") == 0
    assert vt.read_table(spark, path).filter("name = 'new'").count() == 0
    assert up.store_members(spark, path, renamed, ["ref"], "id", refresh=True) == 0
    assert ids() == {"b": 1, "c": 2, "d": 3, "a": 4, "e": 5} and vt.read_table(spark, path).filter("name = 'new'").count() == 2


def test_empty_table_and_null_partition(spark, path):
    assert up.upsert(spark, path, rows(spark), ["season", "ref"]) == (0, set())
    assert stored(spark, path) == []
    assert up.upsert(spark, path, rows(spark, (None, "a", 1, 0)), ["season", "ref"]) == (1, {None})
    assert up.upsert(spark, path, rows(spark, (None, "a", 2, 0)), ["season", "ref"]) == (1, {None})
    assert stored(spark, path) == [(None, "a", 2, 0)]


def test_laps_wait_for_their_results(spark, monkeypatch):
    """Laps land before their race's results, out of order and over many small batches."""
    monkeypatch.setattr(ingest, "MOST_PIECES", 3)
    landing, target = (tempfile.mkdtemp(prefix="laps-") for _ in range(2))
    import datetime as dt
    for i in range(6):
        when = dt.datetime(2026, 1, 10 - i)
        laps = [dict(fetch_id=10 - i, fetched_at=when, season=2024, round=1, lap_number="1", driver_ref="ham", lap_time=f"1:2{i}.000", position="1"),
                dict(fetch_id=10 - i, fetched_at=when, season=2024, round=2, lap_number=str(i), driver_ref="ham", lap_time="1:30.000", position="1")]
        frame = spark.createDataFrame([{f.name: r.get(f.name) for f in SCHEMAS["lap_timings"]} for r in laps], SCHEMAS["lap_timings"])
        frame.coalesce(1).write.parquet(f"{landing}/lap_timings{i}.parquet")
    stream = spark.readStream.schema(SCHEMAS["lap_timings"]).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
    ingest.start_ingest(stream, ingest.laps_batch_writer(target), f"{target}/_checkpoint").awaitTermination()
    results = lambda *rounds: spark.createDataFrame([(2024, r, "ham", "merc") for r in rounds], "season int, round int, driver_ref string, constructor_ref string")
    held = ingest.streamed_laps(spark, target, results(1))
    assert [(r["lap"], r["lap_milliseconds"]) for r in held.rows.collect()] == [(1, 80000)]
    assert {r["reason"] for r in held.rejects.collect()} == {"unknown driver"}
    later = ingest.streamed_laps(spark, target, results(1, 2))
    assert later.rows.count() == 6 and later.rows.columns == list(LAP_COLUMNS)
    assert [r["reason"] for r in later.rejects.collect()] == ["invalid lap"]
    version = vt.current_version(spark, f"{target}/rows")
    assert len(version.parts) <= 4 and set(version.marks.values()) == {5}
    # A batch that is repeated after a stop changes nothing.
    again = vt.append_rows(spark, f"{target}/rows", vt.read_table(spark, f"{target}/rows"), "season", (next(iter(version.marks)), 5))
    assert not again and vt.current_version(spark, f"{target}/rows") == version
