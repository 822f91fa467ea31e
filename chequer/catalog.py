"""Ready-to-run jobs: every function takes ``(spark, landed_dir)`` and returns a DataFrame.

``landed_dir`` is a folder of landed page tables (one parquet table per record
type, see :mod:`chequer.sources.landed`). Each job builds the warehouse plan
over the whole landed tables and applies one analytic with its default
parameters. Jobs that need an entity (a driver, a team, a circuit, a race)
pick the one with the most result rows (ties by ref), or the newest race, so
the job always runs over real data. Jobs that write (loads, streams, snapshots)
write under the session's shared working folder (``spark.checkpoint.dir``).

Within one session the cleaned tables of a landing folder are written once under
that folder and shared by all jobs (see ``Warehouse(keep_dir=...)``); a landing
folder that changes during a session needs a new session or ``forget``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chequer.mining import basket, cluster, predict, score
from chequer.operators import quality
from chequer.operators.facts import LAP_COLUMNS, RESULT_COLUMNS
from chequer.plans import analytics as an
from chequer.plans import careers, olap, racecraft, records
from chequer.plans import insights as ins
from chequer.plans import load as ld
from chequer.plans.warehouse import Warehouse
from chequer.session import scratch_path
from chequer.sources import pages
from chequer.sources.landed import LandedTables
from chequer.streaming import ingest


# One warehouse per (session, landing folder): its cleaned tables are written once
# under the shared folder and reused by every later job of the session.
_WAREHOUSES: dict[tuple[str, str], Warehouse] = {}


def _w(spark: SparkSession, landed_dir: str) -> Warehouse:
    key = (spark.sparkContext.applicationId, landed_dir.rstrip("/"))
    if key not in _WAREHOUSES:
        _WAREHOUSES[key] = Warehouse.from_landed(
            spark, landed_dir, keep_dir=scratch_path(spark, "warehouse-keep"))
    return _WAREHOUSES[key]


# Fitted mining results per (session, landing folder), shared by their report jobs.
_MODELS: dict[tuple[str, str, str], object] = {}


def _model(spark: SparkSession, landed_dir: str, name: str, fit):
    key = (spark.sparkContext.applicationId, landed_dir.rstrip("/"), name)
    if key not in _MODELS:
        _MODELS[key] = fit(_w(spark, landed_dir))
    return _MODELS[key]


def _busiest(df: DataFrame, col: str) -> str | None:
    row = (df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col(col).asc()).select(col).first())
    return row[0] if row else None


def forget(spark: SparkSession, landed_dir: str) -> None:
    """Drop what the session keeps of ``landed_dir``, models included (after new pages land)."""
    key = (spark.sparkContext.applicationId, landed_dir.rstrip("/"))
    _WAREHOUSES.pop(key, None)
    _LOADED.pop(key, None)
    for model in [m for m in _MODELS if m[:2] == key]:
        del _MODELS[model]


def busiest_driver(w: Warehouse) -> str | None:
    return _busiest(w.results, "driver_ref")


def busiest_constructor(w: Warehouse) -> str | None:
    return _busiest(w.results, "constructor_ref")


def busiest_circuit(w: Warehouse) -> str | None:
    return _busiest(w.results.join(w.dim_race.select("season", "round", "circuit_ref"),
                                   ["season", "round"]), "circuit_ref")


def newest_race(w: Warehouse, facts: DataFrame | None = None) -> tuple[int, int] | None:
    row = ((facts if facts is not None else w.results).select("season", "round")
           .orderBy(F.col("season").desc(), F.col("round").desc()).first())
    return (row[0], row[1]) if row else None


# ---- dimensions and facts ------------------------------------------------------------
def build_dim_driver(spark, landed_dir):
    return _w(spark, landed_dir).dim_driver


def build_dim_constructor(spark, landed_dir):
    return _w(spark, landed_dir).dim_constructor


def build_dim_circuit(spark, landed_dir):
    return _w(spark, landed_dir).dim_circuit


def build_dim_race(spark, landed_dir):
    return _w(spark, landed_dir).dim_race


def build_dim_date(spark, landed_dir):
    return _w(spark, landed_dir).dim_date


def load_race_results(spark, landed_dir):
    return _w(spark, landed_dir).results_base


def load_qualifying(spark, landed_dir):
    return _w(spark, landed_dir).qualifying


def load_laps(spark, landed_dir):
    return _w(spark, landed_dir).laps


def load_pit_stops(spark, landed_dir):
    return _w(spark, landed_dir).pit_stops


def load_driver_standings(spark, landed_dir):
    return _w(spark, landed_dir).driver_standings


def load_constructor_standings(spark, landed_dir):
    return _w(spark, landed_dir).constructor_standings


def refresh_pit_stop_count(spark, landed_dir):
    return _w(spark, landed_dir).results.select("season", "round", "driver_ref",
                                                "pit_stop_count")


# ---- landed pages and quality ------------------------------------------------------------
def latest_pages(spark, landed_dir):
    return pages.latest_pages(LandedTables(spark, landed_dir).fetch_log, quarantine_dir=scratch_path(spark, "page-quarantine"))


def page_gaps(spark, landed_dir):
    return pages.page_gaps(LandedTables(spark, landed_dir).fetch_log)


def orphan_facts(spark, landed_dir):
    return quality.orphan_facts(_w(spark, landed_dir))


def gain_consistency(spark, landed_dir):
    return quality.gain_consistency(_w(spark, landed_dir))


def winner_check(spark, landed_dir):
    return quality.winner_check(_w(spark, landed_dir))


def duplicate_keys(spark, landed_dir):
    return quality.duplicate_keys(LandedTables(spark, landed_dir))


def column_completeness(spark, landed_dir):
    return quality.column_completeness(_w(spark, landed_dir))


def table_inventory(spark, landed_dir):
    return quality.table_inventory(_w(spark, landed_dir))


def missing_rounds(spark, landed_dir):
    return quality.missing_rounds(_w(spark, landed_dir))


# ---- loads, streams, snapshots -------------------------------------------------------------
def run_warehouse_load(spark, landed_dir):
    return ld.run_warehouse_load(spark, landed_dir, scratch_path(spark, "warehouse"))


# Folder of the warehouse loaded per (session, landing folder), shared by the reports on its log.
_LOADED: dict[tuple[str, str], str] = {}


def _loaded(spark: SparkSession, landed_dir: str) -> str:
    key = (spark.sparkContext.applicationId, landed_dir.rstrip("/"))
    if key not in _LOADED:
        target = scratch_path(spark, "warehouse")
        ld.run_warehouse_load(spark, landed_dir, target)
        _LOADED[key] = target
    return _LOADED[key]


def etl_audit_log(spark, landed_dir):
    return ld.audit_log(spark, _loaded(spark, landed_dir))


def last_load_status(spark, landed_dir):
    return ld.last_load_status(spark, _loaded(spark, landed_dir))


def quarantine_summary(spark, landed_dir):
    return ld.quarantine_summary(ld.write_quarantine(_w(spark, landed_dir), scratch_path(spark, "quarantine")))


def warehouse_snapshot(spark, landed_dir):
    return ld.warehouse_snapshot(_w(spark, landed_dir), scratch_path(spark, "snapshot"))


def stream_results_ingest(spark, landed_dir):
    target = scratch_path(spark, "stream-results")
    return ingest.ingest_results(spark, landed_dir, target).select(*RESULT_COLUMNS)


def stream_laps_ingest(spark, landed_dir):
    w = _w(spark, landed_dir)
    target = scratch_path(spark, "stream-laps")
    return ingest.ingest_laps(spark, landed_dir, target, w.results_base).select(*LAP_COLUMNS)


# ---- overview and entities -------------------------------------------------------------
def races_by_season(spark, landed_dir):
    return an.races_by_season(_w(spark, landed_dir))


def champions(spark, landed_dir):
    return an.champions(_w(spark, landed_dir))


def top_drivers(spark, landed_dir):
    return an.top_drivers(_w(spark, landed_dir))


def constructor_points_by_season(spark, landed_dir):
    return an.constructor_points_by_season(_w(spark, landed_dir))


def points_progression(spark, landed_dir):
    return an.points_progression(_w(spark, landed_dir))


def recent_races(spark, landed_dir):
    return an.recent_races(_w(spark, landed_dir))


def driver_list(spark, landed_dir):
    return an.driver_list(_w(spark, landed_dir))


def driver_career(spark, landed_dir):
    w = _w(spark, landed_dir)
    return an.driver_career(w, busiest_driver(w))


def driver_seasons(spark, landed_dir):
    w = _w(spark, landed_dir)
    return an.driver_seasons(w, busiest_driver(w))


def quali_vs_finish(spark, landed_dir):
    w = _w(spark, landed_dir)
    return an.quali_vs_finish(w, busiest_driver(w))


def wins_by_circuit(spark, landed_dir):
    w = _w(spark, landed_dir)
    return an.wins_by_circuit(w, "driver", busiest_driver(w))


def compare_drivers(spark, landed_dir):
    w = _w(spark, landed_dir)
    refs = [r[0] for r in an.top_drivers(w, limit=6).select("driver_ref").collect()]
    return an.compare_drivers(w, refs)


def constructor_list(spark, landed_dir):
    return an.constructor_list(_w(spark, landed_dir))


def constructor_seasons(spark, landed_dir):
    w = _w(spark, landed_dir)
    return an.constructor_seasons(w, busiest_constructor(w))


def constructor_contribution(spark, landed_dir):
    w = _w(spark, landed_dir)
    return an.constructor_contribution(w, busiest_constructor(w))


def circuit_list(spark, landed_dir):
    return an.circuit_list(_w(spark, landed_dir))


def circuit_leaders(spark, landed_dir):
    w = _w(spark, landed_dir)
    return an.circuit_leaders(w, busiest_circuit(w))


def circuit_winners(spark, landed_dir):
    """Winners at the busiest circuit, newest first."""
    w = _w(spark, landed_dir)
    return an.circuit_winners(w, busiest_circuit(w))


def circuit_lap_pit_stats(spark, landed_dir):
    w = _w(spark, landed_dir)
    return an.circuit_lap_pit_stats(w, busiest_circuit(w))


def race_list(spark, landed_dir):
    return an.race_list(_w(spark, landed_dir))


def race_classification(spark, landed_dir):
    w = _w(spark, landed_dir)
    return an.race_classification(w, newest_race(w))


def race_summary(spark, landed_dir):
    w = _w(spark, landed_dir)
    return an.race_summary(w, newest_race(w))


def race_qualifying_sheet(spark, landed_dir):
    w = _w(spark, landed_dir)
    return an.race_qualifying_sheet(w, newest_race(w, w.qualifying))


def race_pit_stop_sheet(spark, landed_dir):
    w = _w(spark, landed_dir)
    return an.race_pit_stop_sheet(w, newest_race(w, w.pit_stops))


def driver_recent_results(spark, landed_dir):
    w = _w(spark, landed_dir)
    return an.driver_recent_results(w, busiest_driver(w))


def position_changes(spark, landed_dir):
    return an.position_changes(_w(spark, landed_dir))


def seasons_overview(spark, landed_dir):
    return an.seasons_overview(_w(spark, landed_dir))


def decade_trends(spark, landed_dir):
    return an.decade_trends(_w(spark, landed_dir))


def quali_correlation(spark, landed_dir):
    return an.quali_correlation(_w(spark, landed_dir))


def quali_buckets(spark, landed_dir):
    return an.quali_buckets(_w(spark, landed_dir))


def top_qualifiers(spark, landed_dir):
    return an.top_qualifiers(_w(spark, landed_dir))


def pit_summary(spark, landed_dir):
    return an.pit_summary(_w(spark, landed_dir))


def pit_fastest(spark, landed_dir):
    return an.pit_fastest(_w(spark, landed_dir))


def pit_by_race(spark, landed_dir):
    return an.pit_by_race(_w(spark, landed_dir))


def pit_by_constructor(spark, landed_dir):
    return an.pit_by_constructor(_w(spark, landed_dir))


def pit_duration_correlation(spark, landed_dir):
    return an.pit_duration_correlation(_w(spark, landed_dir))


def pit_histogram(spark, landed_dir):
    return an.pit_histogram(_w(spark, landed_dir))


def lap_time_profile(spark, landed_dir):
    return an.lap_time_profile(_w(spark, landed_dir))


# ---- insights ------------------------------------------------------------------------------
def insight_quali_correlation(spark, landed_dir):
    return ins.quali_correlation_insight(_w(spark, landed_dir))


def insight_midfield_gain(spark, landed_dir):
    return ins.midfield_gain(_w(spark, landed_dir))


def insight_best_gainer(spark, landed_dir):
    return ins.best_gainer(_w(spark, landed_dir))


def insight_venue_dominance(spark, landed_dir):
    return ins.venue_dominance(_w(spark, landed_dir))


def insight_pit_correlation(spark, landed_dir):
    return ins.pit_correlation_insight(_w(spark, landed_dir))


def insight_pole_conversion(spark, landed_dir):
    return ins.pole_conversion(_w(spark, landed_dir))


def insight_closest_title(spark, landed_dir):
    return ins.closest_title(_w(spark, landed_dir))


def insight_reliability_trend(spark, landed_dir):
    return ins.reliability_trend(_w(spark, landed_dir))


def insight_records(spark, landed_dir):
    return ins.records(_w(spark, landed_dir))


def insight_stops_trend(spark, landed_dir):
    return ins.stops_trend(_w(spark, landed_dir))


def insights_feed(spark, landed_dir):
    return ins.insights_feed(_w(spark, landed_dir))


# ---- OLAP ----------------------------------------------------------------------------------
def olap_rollup(spark, landed_dir):
    return olap.rollup(_w(spark, landed_dir))


def olap_drill_season(spark, landed_dir):
    return olap.drill_season(_w(spark, landed_dir))


def olap_drill_race(spark, landed_dir):
    return olap.drill_race(_w(spark, landed_dir))


def olap_drill_driver(spark, landed_dir):
    return olap.drill_driver(_w(spark, landed_dir))


def olap_drill_lap(spark, landed_dir):
    w = _w(spark, landed_dir)
    race = (newest_race(w, w.laps)
            or newest_race(w, w.with_floors(laps_min_season=olap.LAP_DRILL_MIN_SEASON).laps))
    return olap.drill_lap(w, race)


def olap_slice(spark, landed_dir):
    w = _w(spark, landed_dir)
    return olap.slice_cube(w, "driver", busiest_driver(w))


def olap_dice(spark, landed_dir):
    return olap.dice(_w(spark, landed_dir))


def olap_pivot(spark, landed_dir):
    return olap.pivot_long(_w(spark, landed_dir))


def olap_pivot_wide(spark, landed_dir):
    return olap.pivot_wide(_w(spark, landed_dir))


def olap_pivot_totals(spark, landed_dir):
    return olap.pivot_totals(_w(spark, landed_dir))


def olap_hierarchy_time(spark, landed_dir):
    return olap.hierarchy_time(_w(spark, landed_dir))


def olap_hierarchy_geo(spark, landed_dir):
    return olap.hierarchy_geo(_w(spark, landed_dir))


# ---- mining --------------------------------------------------------------------------------
def performance_scores(spark, landed_dir):
    return score.performance_scores(_w(spark, landed_dir))


def score_distribution(spark, landed_dir):
    return score.score_distribution(_w(spark, landed_dir))


def driver_score_career(spark, landed_dir):
    return score.driver_score_career(_w(spark, landed_dir))


def race_baskets(spark, landed_dir):
    return basket.race_baskets(_w(spark, landed_dir))


def item_frequency(spark, landed_dir):
    return basket.item_frequency(_w(spark, landed_dir))


def association_rules(spark, landed_dir):
    return basket.association_rules(_w(spark, landed_dir))


def driver_cluster_features(spark, landed_dir):
    return cluster.driver_cluster_features(_w(spark, landed_dir))


def _clustering(spark, landed_dir) -> cluster.ClusteringResult:
    return _model(spark, landed_dir, "clustering", cluster.driver_clustering)


def driver_clustering(spark, landed_dir):
    return _clustering(spark, landed_dir).assignments


def driver_clustering_scores(spark, landed_dir):
    """Inertia and silhouette of every k tried."""
    return _clustering(spark, landed_dir).scores


def driver_clustering_centroids(spark, landed_dir):
    """Size, mean starts and centroid in original units of every cluster."""
    return _clustering(spark, landed_dir).clusters


def driver_clustering_profile(spark, landed_dir):
    """Each cluster's three features furthest from the overall mean."""
    return _clustering(spark, landed_dir).profile


def winner_prediction_features(spark, landed_dir):
    return predict.winner_prediction_features(_w(spark, landed_dir))


def _prediction(spark, landed_dir) -> predict.PredictionResult:
    return _model(spark, landed_dir, "prediction", predict.winner_prediction)


def winner_prediction(spark, landed_dir):
    return _prediction(spark, landed_dir).picks


def winner_prediction_metrics(spark, landed_dir):
    """Accuracy, precision, recall, F1, macro F1, ROC-AUC and confusion counts per model."""
    return _prediction(spark, landed_dir).metrics


def winner_prediction_importances(spark, landed_dir):
    """Feature importances of the trees and sorted coefficients of the regression."""
    return _prediction(spark, landed_dir).importances


def winner_prediction_hit_rate(spark, landed_dir):
    """How often the forest's pick won, per test season and overall, beside picking the smallest grid."""
    return predict.hit_rates(_prediction(spark, landed_dir))


def winner_prediction_recent_picks(spark, landed_dir):
    """The last 25 picks of the forest, oldest first."""
    return predict.last_picks(_prediction(spark, landed_dir))


# ---- profiles and racecraft ------------------------------------------------------------
def constructor_career(spark, landed_dir):
    return careers.constructor_career(_w(spark, landed_dir))


def circuit_summary(spark, landed_dir):
    return careers.circuit_summary(_w(spark, landed_dir))


def race_fastest_laps(spark, landed_dir):
    return careers.race_fastest_laps(_w(spark, landed_dir))


def contribution_pivot(spark, landed_dir):
    return careers.contribution_pivot(_w(spark, landed_dir))


def quali_by_round(spark, landed_dir):
    return careers.quali_by_round(_w(spark, landed_dir))


def race_overtaking(spark, landed_dir):
    return racecraft.race_overtaking(_w(spark, landed_dir))


def race_stints(spark, landed_dir):
    return racecraft.race_stints(_w(spark, landed_dir))


def teammate_comparison(spark, landed_dir):
    return racecraft.teammate_comparison(_w(spark, landed_dir))


def race_gaps(spark, landed_dir):
    return racecraft.race_gaps(_w(spark, landed_dir))


def undercuts(spark, landed_dir):
    return racecraft.undercuts(_w(spark, landed_dir))


# ---- records and reconciliation ---------------------------------------------------------
def driver_kpis(spark, landed_dir):
    return records.driver_kpis(_w(spark, landed_dir))


def driver_streaks(spark, landed_dir):
    return records.driver_streaks(_w(spark, landed_dir))


def result_corrections(spark, landed_dir):
    return records.result_corrections(_w(spark, landed_dir).results_build)


def standings_check(spark, landed_dir):
    return records.standings_check(_w(spark, landed_dir))
