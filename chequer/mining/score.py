"""Composite performance score of each race result and its label.

score = 0.60 * finishing-position share of the classified field
      + 0.40 * points share of the race's best score,
NULL for a non-classified result (labelled POOR). Per-race field size and best
points are window aggregates over one race (bounded partitions).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chequer.plans.warehouse import Warehouse

# Weights of the finishing-position and points components of the score.
POSITION_WEIGHT = 0.60
POINTS_WEIGHT = 0.40
# Label thresholds, checked from the top: EXCELLENT, STRONG, AVERAGE, else POOR.
LABELS = (("EXCELLENT", 0.75), ("STRONG", 0.50), ("AVERAGE", 0.25))
FALLBACK_LABEL = "POOR"


def score_label(score: Column) -> Column:
    out = F.when(score.isNull(), F.lit(FALLBACK_LABEL))
    for name, threshold in LABELS:
        out = out.when(score >= threshold, F.lit(name))
    return out.otherwise(F.lit(FALLBACK_LABEL))


def performance_scores(w: Warehouse) -> DataFrame:
    race = Window.partitionBy("season", "round")
    r = w.results.select("season", "round", "driver_ref", "position", "points") \
        .withColumn("_field", F.count("position").over(race)) \
        .withColumn("_max_points", F.max("points").over(race))
    pos_share = 1 - (F.col("position") - 1) / (F.greatest(F.col("_field"), F.lit(2)) - 1)
    pts_share = F.when(F.col("_max_points") == 0, F.lit(0.0)).otherwise(
        F.col("points") / F.col("_max_points"))
    score = F.when(F.col("position").isNotNull(),
                   F.round(POSITION_WEIGHT * pos_share + POINTS_WEIGHT * pts_share, 4))
    return r.select("season", "round", "driver_ref", score.cast("double").alias("score")) \
            .withColumn("label", score_label(F.col("score")))


def score_distribution(w: Warehouse, last_seasons: int = 15) -> DataFrame:
    s = performance_scores(w)
    overall = s.groupBy("label").agg(F.count(F.lit(1)).alias("results"))
    total = s.select(F.count(F.lit(1))).scalar()
    overall = overall.select(F.lit(None).cast("int").alias("season"), "label", "results",
                             F.round(F.col("results") * 100.0 / total, 1).alias("pct"))
    seasons = (s.select("season").distinct().orderBy(F.col("season").desc())
               .limit(last_seasons))
    recent = s.join(seasons, "season", "left_semi")
    per = recent.groupBy("season", "label").agg(F.count(F.lit(1)).alias("results"))
    season_total = recent.groupBy("season").agg(F.count(F.lit(1)).alias("_n"))
    per = per.join(season_total, "season").select(
        "season", "label", "results", F.round(F.col("results") * 100.0 / F.col("_n"), 1)
        .alias("pct"))
    return overall.unionByName(per)


def driver_score_career(w: Warehouse, min_scored: int = 10) -> DataFrame:
    s = performance_scores(w).filter(F.col("score").isNotNull())
    per = (s.groupBy("driver_ref").agg(
        F.count(F.lit(1)).alias("scored"), F.round(F.avg("score"), 4).alias("avg_score"),
        F.round(F.count_if(F.col("label") == "EXCELLENT") * 100.0 / F.count(F.lit(1)), 1)
        .alias("excellent_pct"))
        .filter(F.col("scored") >= min_scored))
    names = w.dim_driver.select("driver_ref", F.col("full_name").alias("driver"))
    return per.join(names, "driver_ref", "left").select(
        "driver_ref", "driver", "scored", "avg_score", score_label(F.col("avg_score")).alias(
            "label"), "excellent_pct")
