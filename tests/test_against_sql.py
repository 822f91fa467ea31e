"""Spark jobs against independent DuckDB SQL over the same landed tables."""

import duckdb
import pandas as pd
import pytest

from chequer import catalog
from chequer.operators import dimensions_sql, facts_sql
from chequer.plans import analytics_sql, records_sql

LANDED = ("fetch_log", "race_results", "qualifying_rows", "pit_rows", "lap_timings",
          "race_calendar",
          "driver_records", "team_records", "driver_standings_rows", "team_standings_rows")

# job -> (SQL, key columns)
CASES = {
    "load_race_results": (facts_sql.LOAD_RACE_RESULTS_SQL, ["season", "round", "driver_ref"]),
    "load_qualifying": (facts_sql.LOAD_QUALIFYING_SQL, ["season", "round", "driver_ref"]),
    "load_pit_stops": (facts_sql.LOAD_PIT_STOPS_SQL,
                       ["season", "round", "driver_ref", "stop_number"]),
    "load_laps": (facts_sql.LOAD_LAPS_SQL, ["season", "round", "driver_ref", "lap"]),
    "load_driver_standings": (facts_sql.LOAD_DRIVER_STANDINGS_SQL,
                              ["season", "round", "driver_ref"]),
    "load_constructor_standings": (facts_sql.LOAD_CONSTRUCTOR_STANDINGS_SQL,
                                   ["season", "round", "constructor_ref"]),
    "build_dim_race": (dimensions_sql.BUILD_DIM_RACE_SQL, ["season", "round"]),
    "build_dim_date": (dimensions_sql.BUILD_DIM_DATE_SQL, ["date_id"]),
    "build_dim_circuit": (dimensions_sql.BUILD_DIM_CIRCUIT_SQL, ["circuit_ref"]),
    "build_dim_constructor": (dimensions_sql.BUILD_DIM_CONSTRUCTOR_SQL, ["constructor_ref"]),
    "build_dim_driver": (dimensions_sql.BUILD_DIM_DRIVER_SQL, ["driver_ref"]),
    "olap_drill_season": (facts_sql.OLAP_DRILL_SEASON_SQL, ["season"]),
    "winner_check": (facts_sql.WINNER_CHECK_SQL, ["season", "round"]),
    "insight_pole_conversion": (facts_sql.INSIGHT_POLE_CONVERSION_SQL, ["poles"]),
    "races_by_season": (analytics_sql.RACES_BY_SEASON_SQL, ["season"]),
    "seasons_overview": (analytics_sql.SEASONS_OVERVIEW_SQL, ["season"]),
    "decade_trends": (analytics_sql.DECADE_TRENDS_SQL, ["decade"]),
    "top_drivers": (analytics_sql.TOP_DRIVERS_SQL, ["driver_ref"]),
    "olap_rollup": (analytics_sql.OLAP_ROLLUP_SQL, ["driver_ref", "constructor_ref", "season"]),
    "performance_scores": (analytics_sql.PERFORMANCE_SCORES_SQL,
                           ["season", "round", "driver_ref"]),
    "quali_correlation": (analytics_sql.QUALI_CORRELATION_SQL, ["sample"]),
    "quali_buckets": (analytics_sql.QUALI_BUCKETS_SQL, ["bucket"]),
    "pit_summary": (analytics_sql.PIT_SUMMARY_SQL, ["stops"]),
    "pit_histogram": (analytics_sql.PIT_HISTOGRAM_SQL, ["bucket"]),
    "lap_time_profile": (analytics_sql.LAP_TIME_PROFILE_SQL, ["season", "round", "driver_ref"]),
    "gain_consistency": (analytics_sql.GAIN_CONSISTENCY_SQL, ["season", "round", "driver_ref"]),
    "insight_midfield_gain": (analytics_sql.INSIGHT_MIDFIELD_GAIN_SQL, ["n"]),
    "circuit_list": (analytics_sql.CIRCUIT_LIST_SQL, ["circuit_ref"]),
    "champions": (analytics_sql.CHAMPIONS_SQL, ["season"]),
    "driver_list": (analytics_sql.DRIVER_LIST_SQL, ["driver_ref"]),
    "constructor_list": (analytics_sql.CONSTRUCTOR_LIST_SQL, ["constructor_ref"]),
    "race_list": (analytics_sql.RACE_LIST_SQL, ["season", "round"]),
    "recent_races": (analytics_sql.RECENT_RACES_SQL, ["season", "round", "driver_ref"]),
    "position_changes": (analytics_sql.POSITION_CHANGES_SQL,
                         ["direction", "season", "round", "driver_ref"]),
    "pit_fastest": (analytics_sql.PIT_FASTEST_SQL,
                    ["season", "round", "driver_ref", "stop_number"]),
    "pit_by_race": (analytics_sql.PIT_BY_RACE_SQL, ["season", "round"]),
    "pit_by_constructor": (analytics_sql.PIT_BY_CONSTRUCTOR_SQL, ["constructor_ref"]),
    "pit_duration_correlation": (analytics_sql.PIT_DURATION_CORRELATION_SQL, ["sample"]),
    "insight_pit_correlation": (analytics_sql.INSIGHT_PIT_CORRELATION_SQL, ["n"]),
    "insight_best_gainer": (analytics_sql.INSIGHT_BEST_GAINER_SQL, ["driver_ref"]),
    "insight_venue_dominance": (analytics_sql.INSIGHT_VENUE_DOMINANCE_SQL, ["constructor_ref"]),
    "insight_reliability_trend": (analytics_sql.INSIGHT_RELIABILITY_TREND_SQL, ["decade"]),
    "insight_stops_trend": (analytics_sql.INSIGHT_STOPS_TREND_SQL, ["season"]),
    "olap_drill_race": (analytics_sql.OLAP_DRILL_RACE_SQL, ["season", "round"]),
    "olap_drill_driver": (analytics_sql.OLAP_DRILL_DRIVER_SQL, ["driver_ref", "constructor"]),
    "top_qualifiers": (analytics_sql.TOP_QUALIFIERS_SQL, ["driver_ref"]),
    "constructor_points_by_season": (analytics_sql.CONSTRUCTOR_POINTS_BY_SEASON_SQL,
                                     ["season", "constructor_ref"]),
    "olap_dice": (analytics_sql.OLAP_DICE_SQL,
                  ["season", "constructor_ref"]),
    "olap_hierarchy_time": (analytics_sql.OLAP_HIERARCHY_TIME_SQL,
                            ["level", "year", "quarter", "month", "day"]),
    "olap_hierarchy_geo": (analytics_sql.OLAP_HIERARCHY_GEO_SQL,
                           ["level", "country", "location", "circuit_ref"]),
    "column_completeness": (analytics_sql.COLUMN_COMPLETENESS_SQL,
                            ["column_name"]),
    "orphan_facts": (analytics_sql.ORPHAN_FACTS_SQL,
                     ["fact_table", "dimension"]),
    "latest_pages": (analytics_sql.LATEST_PAGES_SQL,
                     ["path", "page_offset"]),
    "insight_closest_title": (analytics_sql.INSIGHT_CLOSEST_TITLE_SQL,
                              ["season"]),
    "score_distribution": (analytics_sql.SCORE_DISTRIBUTION_SQL,
                           ["season", "label"]),
    "driver_score_career": (analytics_sql.DRIVER_SCORE_CAREER_SQL,
                            ["driver_ref"]),
    "insight_quali_correlation": (analytics_sql.INSIGHT_QUALI_CORRELATION_SQL,
                                  ["n"]),
    "driver_career": (analytics_sql.DRIVER_CAREER_SQL,
                      ["driver_ref"]),
    "constructor_seasons": (analytics_sql.CONSTRUCTOR_SEASONS_SQL,
                            ["season"]),
    "circuit_leaders": (analytics_sql.CIRCUIT_LEADERS_SQL,
                        ["kind", "ref"]),
    "race_classification": (analytics_sql.RACE_CLASSIFICATION_SQL,
                            ["driver_ref"]),
    "race_summary": (analytics_sql.RACE_SUMMARY_SQL,
                     ["entries"]),
    "race_baskets": (analytics_sql.RACE_BASKETS_SQL,
                     ["season", "round", "driver_ref"]),
    "item_frequency": (analytics_sql.ITEM_FREQUENCY_SQL,
                       ["item"]),
    "driver_seasons": (analytics_sql.DRIVER_SEASONS_SQL,
                       ["season"]),
    "constructor_contribution": (analytics_sql.CONSTRUCTOR_CONTRIBUTION_SQL,
                                 ["season", "driver_ref"]),
    "wins_by_circuit": (analytics_sql.WINS_BY_CIRCUIT_SQL,
                        ["circuit_ref"]),
    "compare_drivers": (analytics_sql.COMPARE_DRIVERS_SQL,
                        ["driver_ref"]),
    "quali_vs_finish": (analytics_sql.QUALI_VS_FINISH_SQL,
                        ["season", "round"]),
    "driver_recent_results": (analytics_sql.DRIVER_RECENT_RESULTS_SQL,
                              ["season", "round"]),
    "race_qualifying_sheet": (analytics_sql.RACE_QUALIFYING_SHEET_SQL,
                              ["driver_ref"]),
    "race_pit_stop_sheet": (analytics_sql.RACE_PIT_STOP_SHEET_SQL,
                            ["driver_ref", "stop_number"]),
    "circuit_lap_pit_stats": (analytics_sql.CIRCUIT_LAP_PIT_STATS_SQL,
                              ["laps"]),
    "olap_slice": (analytics_sql.OLAP_SLICE_SQL,
                   ["group_ref"]),
    "insight_records": (analytics_sql.INSIGHT_RECORDS_SQL,
                        ["record"]),
    "points_progression": (analytics_sql.POINTS_PROGRESSION_SQL,
                           ["kind", "ref", "round"]),
    "olap_pivot": (analytics_sql.OLAP_PIVOT_SQL,
                   ["row_ref", "col_ref"]),
    "olap_pivot_totals": (analytics_sql.OLAP_PIVOT_TOTALS_SQL,
                          ["axis", "ref"]),
    "missing_rounds": (analytics_sql.MISSING_ROUNDS_SQL,
                       ["season", "round"]),
    "table_inventory": (analytics_sql.TABLE_INVENTORY_SQL,
                        ["table_name"]),
    "page_gaps": (analytics_sql.PAGE_GAPS_SQL,
                  ["path", "page_offset"]),
    "duplicate_keys": (analytics_sql.DUPLICATE_KEYS_SQL,
                       ["table_name", "natural_key"]),
    "driver_cluster_features": (analytics_sql.DRIVER_CLUSTER_FEATURES_SQL,
                                ["driver_ref"]),
    "olap_drill_lap": (analytics_sql.OLAP_DRILL_LAP_SQL,
                       ["driver_ref", "lap"]),
    "refresh_pit_stop_count": (analytics_sql.REFRESH_PIT_STOP_COUNT_SQL,
                               ["season", "round", "driver_ref"]),
    "circuit_winners": (analytics_sql.CIRCUIT_WINNERS_SQL, ["season", "round", "driver_ref"]),
    "quali_by_round": (analytics_sql.QUALI_BY_ROUND_SQL, ["season", "round", "driver_ref"]),
    "race_fastest_laps": (analytics_sql.RACE_FASTEST_LAPS_SQL, ["season", "round", "driver_ref"]),
    "quarantine_summary": (analytics_sql.QUARANTINE_SUMMARY_SQL, ["stage", "reason"]),
    "driver_kpis": (records_sql.DRIVER_KPIS_SQL, ["driver_ref"]),
    "driver_streaks": (records_sql.DRIVER_STREAKS_SQL, ["driver_ref", "streak"]),
    "standings_check": (records_sql.STANDINGS_CHECK_SQL, ["kind", "season", "round", "ref"]),
    "race_gaps": (records_sql.RACE_GAPS_SQL, ["season", "round", "driver_ref", "lap"]),
    "undercuts": (records_sql.UNDERCUTS_SQL, ["season", "round", "driver_ref", "stop_lap", "rival_ref"]),
}

# Rounded means can differ in the last digit where the exact mean ends in 5: Spark
# rounds the decimal value half up, DuckDB the nearest binary double. Means are
# rounded to 2 or 3 decimals, so one unit of the second decimal bounds the gap.
MEAN_TOLERANCE = 0.0100001


def _text(s: pd.Series) -> pd.Series:
    def one(v):
        if v is None:
            return None
        if hasattr(v, "__len__") and not isinstance(v, str):
            return ",".join(str(x) for x in v)
        if pd.isna(v):
            return None
        return str(v)[:10] if hasattr(v, "year") else str(v)
    return s.map(one)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", sorted(CASES))
def test_job_matches_sql(spark, data_dir, sample, job):
    landed = f"{data_dir}/{sample}"
    con = duckdb.connect()
    for t in LANDED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{landed}/{t}.parquet'")
    sql, key = CASES[job]
    expected = con.execute(sql).fetchdf()
    got = getattr(catalog, job)(spark, landed).toPandas()
    assert sorted(expected.columns) == sorted(got.columns)
    assert len(expected) == len(got)
    m = expected.merge(got, on=key, how="outer", suffixes=("_e", "_g"), indicator=True)
    assert (m["_merge"] == "both").all(), m[m["_merge"] != "both"].head()
    for c in got.columns:
        if c in key:
            continue
        a, b = m[f"{c}_e"], m[f"{c}_g"]
        na, nb = pd.to_numeric(a, errors="coerce"), pd.to_numeric(b, errors="coerce")
        both_num = na.notna() & nb.notna()
        same = (a.isna() & b.isna()) | (_text(a) == _text(b))
        tol = MEAN_TOLERANCE if c.startswith("avg_") else 1e-6
        same = same | (both_num & ((na.astype(float) - nb.astype(float)).abs() <= tol))
        assert same.all(), f"{job}.{c}:\n{m.loc[~same, key + [f'{c}_e', f'{c}_g']].head()}"


def test_wide_pivot_has_the_cells_of_the_long_one(spark, data_dir):
    landed = f"{data_dir}/odd"
    con = duckdb.connect()
    for t in LANDED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{landed}/{t}.parquet'")
    cells = con.execute(analytics_sql.OLAP_PIVOT_SQL).fetchall()
    wide = catalog.olap_pivot_wide(spark, landed)
    shown = {(r["row_ref"], c): r[c] for r in wide.collect() for c in wide.columns[2:]}
    assert shown == {(row, col): pytest.approx(value) for row, _, col, _, value in cells}
