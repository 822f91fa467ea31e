"""Literal cases of the cleaning rules and fact builders."""

import datetime as dt

from pyspark.sql import functions as F

from chequer.functions import clean as C
from chequer.operators import facts
from chequer.session import cleaning_settings, scratch_path
from chequer.sources.landed import SCHEMAS


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_text(spark):
    got = _one(spark, C.clean_text, ["  Lewis   Hamilton ", "", "N/A", "-", None, " null ",
                                     "\\N", "\\n", "none", " NULL "])
    assert got == ["Lewis Hamilton", None, None, None, None, None, None, None, "none", None]
    assert _one(spark, lambda c: C.clean_text(c, 3), ["abcdef"]) == ["abc"]


def test_numbers(spark):
    assert _one(spark, C.int_of, ["42", "3.9", "x", " 3 ", "-3.9", "", "999"]) == [
        42, 3, None, 3, -3, None, 999]
    assert _one(spark, C.number_of, ["3.5", "bad", "25.0", "+1.5"]) == [3.5, None, 25.0, 1.5]


def test_dates(spark):
    d = dt.date(2024, 3, 2)
    assert _one(spark, C.date_of, ["2024-03-02", "02/03/2024", "2024/03/02", "not a date",
                                   "TBC", None]) == [d, d, d, None, None, None]


def test_lap_and_duration(spark):
    assert _one(spark, lambda c: C.lap_time_ms(C.clean_text(c)),
                ["1:27.066", "27.066", "1:02.5", "", "DNF"]) == [87066, 27066, 62500, None, None]
    assert _one(spark, lambda c: C.duration_seconds(C.clean_text(c)),
                ["23.345", "24.0 (2.0)", "", "1:22.345", "\\N"]) == [
        23.345, 24.0, None, 82.345, None]


def test_race_time(spark):
    got = _one(spark, lambda c: C.race_time_ms(C.clean_text(c)),
               ['{"millis": "5000123", "time": "1:23:20.123"}', "1:12:20.908", "66:11.620",
                "+22.140", None])
    assert got == [5000123, 4340908, 3971620, 22140, None]


def test_embedded_times_are_parsed_few_times(spark, capsys):
    """Every rule applied to a value inside a JSON text parses that text again."""
    spark.createDataFrame([('{"millis": " 5000123 "}',)], "v string").select(C.race_time_ms("v").alias("ms")).explain()
    assert 1 <= capsys.readouterr().out.count("get_json_object(") <= 3
    assert _one(spark, C.race_time_ms, ['{"millis": " 5000123 "}', '{"millis": "N/A"}', '{"time": "1"}']) == [5000123, None, None]
    assert _one(spark, C.fastest_lap_seconds, ['{"time": "1:35.707", "milliseconds": "95707"}', '{"time": "1:35.7", "milliseconds": "0"}', "0"]) == [95.707, 95.7, 0.0]


def test_cleaned_pages_come_in_parts_that_follow_their_number(spark, capsys):
    """Cleaned rows take far more memory than landed ones, so the usual number of parts is too small for a large landing."""
    landed = facts.by_race(_landed(spark, "lap_timings", []))
    with cleaning_settings(spark):
        landed.explain()
    assert ", 2000)" in capsys.readouterr().out


def test_name_gain_ref(spark):
    df = spark.createDataFrame([("Lewis", "Hamilton", 5, 2), (None, "Hamilton", 2, 5),
                                ("A", None, 0, 2), ("B", "C", 3, None)],
                               "f string, s string, g int, p int")
    rows = df.select(C.full_name("f", "s"), C.position_gain("g", "p"),
                     C.title_from_ref(F.lit("max_verstappen")),
                     C.race_ref(F.lit(2024), F.lit(5))).collect()
    assert [r[0] for r in rows] == ["Lewis Hamilton", "Hamilton", "A", "B C"]
    assert [r[1] for r in rows] == [3, -3, None, None]
    assert rows[0][2] == "Max Verstappen" and rows[0][3] == "2024-05"


def _landed(spark, table, rows):
    names = SCHEMAS[table].fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, SCHEMAS[table])


T0 = dt.datetime(2026, 1, 1, 12, 0)
T1 = dt.datetime(2026, 1, 2, 12, 0)


def test_results_rules(spark):
    rows = [
        dict(fetch_id=1, fetched_at=T0, season=2024, round=1, driver_ref="ham",
             constructor_ref="merc", grid="3", position="1", position_text="1", points="25",
             laps="57", status="Finished", race_time='{"millis": "5000123"}',
             fastest_lap={"rank": "2", "lap": "40", "time": "1:27.066", "avg_speed": "200"}),
        dict(fetch_id=1, fetched_at=T0, season=2024, round=1, driver_ref="ver",
             constructor_ref="rbr", grid="1", position="18", position_text="R", points="0",
             laps="10", status=None),
        dict(fetch_id=1, fetched_at=T0, season=2024, round=1, driver_ref=None,
             constructor_ref="x", grid="1"),
        # An older copy of ham's row: the newer fetch above must win.
        dict(fetch_id=0, fetched_at=dt.datetime(2025, 1, 1), season=2024, round=1,
             driver_ref=" ham ", constructor_ref="merc", grid="5", position="5",
             position_text="5", points="10"),
        dict(fetch_id=2, fetched_at=T1, season=2024, round=2, driver_ref="ham",
             constructor_ref="merc", grid="x", position="999", position_text="7",
             points="", laps=None),
    ]
    b = facts.clean_race_results(_landed(spark, "race_results", rows))
    got = {(r["round"], r["driver_ref"]): r.asDict() for r in b.rows.collect()}
    ham = got[(1, "ham")]
    assert (ham["grid"], ham["position"], ham["points"], ham["position_gain"]) == (3, 1, 25.0, 2)
    assert ham["fastest_lap_seconds"] == 87.066 and ham["time_milliseconds"] == 5000123
    ver = got[(1, "ver")]
    assert ver["position"] is None and ver["position_gain"] is None
    assert ver["status"] == "Retired"
    r2 = got[(2, "ham")]
    assert (r2["grid"], r2["position"], r2["points"], r2["laps"], r2["status"]) == (
        0, None, 0.0, 0, "Unknown")
    assert len(got) == 3
    once, counters = b.judged_once(scratch_path(spark, "judged"))
    assert counters["errors"] == once.rejects.count() == 1
    assert counters["records_transformed"] - once.rows.count() == 1


def test_qualifying_lap_pit_rules(spark):
    q = facts.clean_qualifying(_landed(spark, "qualifying_rows", [
        dict(fetch_id=1, fetched_at=T0, season=2024, round=1, driver_ref="ham", position="2",
             q3="1:19.000", q1="DNF"),
        dict(fetch_id=1, fetched_at=T0, season=2024, round=1, driver_ref="ver", position="0"),
        dict(fetch_id=1, fetched_at=T0, season=2024, round=1, driver_ref="lec", position="x"),
    ]))
    rows = {r["driver_ref"]: r for r in q.rows.collect()}
    assert rows["ham"]["q3_seconds"] == 79.0 and rows["ham"]["q1_seconds"] is None
    assert rows["ver"]["position"] == 0 and "lec" not in rows
    results = spark.createDataFrame([(2024, 1, "ham", "merc")],
                                    "season int, round int, driver_ref string, "
                                    "constructor_ref string")
    laps = facts.clean_laps(_landed(spark, "lap_timings", [
        dict(fetch_id=1, fetched_at=T0, season=2024, round=1, lap_number="0", driver_ref="ham"),
        dict(fetch_id=1, fetched_at=T0, season=2024, round=1, lap_number="5", driver_ref="ham",
             lap_time="1:25.500", position="3"),
        dict(fetch_id=2, fetched_at=T1, season=2024, round=1, lap_number="5", driver_ref="ham",
             lap_time="1:25.500", position="3"),
        dict(fetch_id=1, fetched_at=T0, season=2024, round=1, lap_number="5", driver_ref="ver",
             lap_time="1:25.500"),
    ]), results)
    lr = laps.rows.collect()
    assert [(r["lap"], r["lap_milliseconds"], r["constructor_ref"]) for r in lr] == [
        (5, 85500, "merc")]
    once, counters = laps.judged_once(scratch_path(spark, "judged"))
    assert counters["errors"] == 2 and counters["records_transformed"] - once.rows.count() == 1
    pits = facts.clean_pit_stops(_landed(spark, "pit_rows", [
        dict(fetch_id=1, fetched_at=T0, season=2024, round=1, driver_ref="ham", stop="1",
             lap="20", duration=""),
    ]), results)
    p = pits.rows.collect()
    assert len(p) == 1 and p[0]["duration"] is None and pits.judged_once(scratch_path(spark, "judged"))[1]["missing_values_fixed"] == 1


def test_cleaning_moves_landed_rows_once(spark, capsys):
    """Joining the constructor and finding the newest copy leave a race's laps where they are; stored facts drop the landed values."""
    results = spark.createDataFrame([(2024, 1, "ham", "merc")], "season int, round int, driver_ref string, constructor_ref string")
    landed = _landed(spark, "lap_timings", [dict(fetch_id=1, fetched_at=T0, season=2024, round=1, lap_number=n, driver_ref="ham") for n in ("0", "1")])
    laps = facts.clean_laps(facts.by_race(landed), results)
    with cleaning_settings(spark):
        laps.rows.explain()
    assert capsys.readouterr().out.count("Exchange") == 2  # the laps and the results
    once, _ = laps.judged_once(scratch_path(spark, "judged"))
    assert {r["lap"]: r[facts.LANDED_ROW] is None for r in once.judged.collect()} == {0: False, 1: True}


def test_standings_round_and_team(spark):
    b = facts.clean_driver_standings(_landed(spark, "driver_standings_rows", [
        dict(fetch_id=1, fetched_at=T0, season=2024, requested_round=None, list_round="0",
             position="1", points="25.0", wins=None, driver_ref="ham",
             constructors=[{"constructor_ref": "mcl", "name": "M"},
                           {"constructor_ref": "merc", "name": "Mercedes"}]),
        dict(fetch_id=1, fetched_at=T0, season=2024, requested_round=3, list_round=None,
             position="-", points="1", wins="0", driver_ref="ver", constructors=[]),
    ]))
    rows = b.rows.collect()
    assert [(r["round"], r["constructor_ref"], r["points"], r["wins"]) for r in rows] == [
        (0, "merc", 25.0, 0)]
