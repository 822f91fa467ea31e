"""Association mining over race baskets.

Every result row becomes a basket of categorical items (qualifying band, grid
band, team tier, pit-stop count, outcome, gain sign, classification, fastest-
lap band). Frequent itemsets come from Spark ML's distributed FP-growth; rules
with multi-item antecedents *and* consequents are then derived from the
itemsets: every frequent set S of two or more items yields, for each non-empty
proper subset A, the rule A -> S \\ A. Both sides are subsets of a frequent set,
hence frequent themselves, so their supports are joined from the itemsets.
A basket has at most one item per category (eight), which bounds the subsets
enumerated per itemset.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chequer.plans.warehouse import Warehouse

MIN_SUPPORT = 0.03
MIN_CONFIDENCE = 0.4
MIN_LIFT = 1.05
TOP_RULES = 60
MIN_TRANSACTIONS = 30


def _band(c: Column, bands: list[tuple[str, Column]], default: str | None) -> Column:
    out = None
    for name, cond in bands:
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    if default is not None:
        out = out.otherwise(F.lit(default))
    return out


def race_baskets(w: Warehouse) -> DataFrame:
    """One basket of items per result row."""
    r = w.results
    q = w.qualifying.select("season", "round", "driver_ref", F.col("position").alias("_q"))
    team_points = r.groupBy("season", "constructor_ref").agg(F.sum("points").alias("_tp"))
    tier_rank = Window.partitionBy("season").orderBy(F.col("_tp").desc(), "constructor_ref")
    tiers = team_points.withColumn("_rank", F.row_number().over(tier_rank)).select(
        "season", "constructor_ref", "_rank")
    b = r.join(q, ["season", "round", "driver_ref"], "left").join(
        tiers, ["season", "constructor_ref"], "left")
    qpos, grid, pos = F.col("_q"), F.col("grid"), F.col("position")
    gain, rank, stops = F.col("position_gain"), F.col("_rank"), F.col("pit_stop_count")
    items = [
        F.when(qpos.isNotNull(), _band(qpos, [("Q_TOP3", qpos <= 3), ("Q_4_10", qpos <= 10),
                                              ("Q_11_20", qpos <= 20)], "Q_21P")),
        F.when(grid > 0, _band(grid, [("GRID_POLE", grid == 1), ("GRID_TOP3", grid <= 3),
                                      ("GRID_4_10", grid <= 10), ("GRID_11_20", grid <= 20)],
                               "GRID_21P")),
        F.when(rank.isNotNull(), _band(rank, [("CTOR_TIER1", rank <= 3),
                                              ("CTOR_TIER2", rank <= 10)], "CTOR_TIER3")),
        _band(stops, [("PIT_NONE", stops == 0), ("PIT_ONE", stops == 1)], "PIT_TWO_PLUS"),
        _band(pos, [("OUT_WIN", pos == 1), ("OUT_PODIUM", pos <= 3),
                    ("OUT_POINTS", F.col("points") > 0)], "OUT_NO_SCORE"),
        _band(gain, [("GAINED", gain > 0), ("LOST", gain < 0), ("NO_CHANGE", gain == 0)], None),
        F.when(pos.isNull(), F.lit("DNF")).otherwise(F.lit("CLASSIFIED")),
        F.when(F.col("fastest_lap_rank").isNotNull(),
               F.when(F.col("fastest_lap_rank") <= 5, F.lit("FL_FAST")).otherwise(
                   F.lit("FL_SLOW"))),
    ]
    basket = F.array_sort(F.array_distinct(F.array_compact(F.array(*items))))
    return b.select("season", "round", "driver_ref", basket.alias("items"))


def item_frequency(w: Warehouse, top: int = 25) -> DataFrame:
    baskets = race_baskets(w)
    n = baskets.select(F.count(F.lit(1))).scalar()
    per = (baskets.select(F.explode("items").alias("item")).groupBy("item")
           .agg(F.count(F.lit(1)).alias("transactions")))
    return (per.withColumn("support", F.round(F.col("transactions") / n, 4))
            .orderBy(F.col("transactions").desc(), "item").limit(top))


def _set_key(c: Column) -> Column:
    return F.array_join(F.array_sort(c), ",")


def frequent_itemsets(baskets: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """(items, freq) of every itemset with support >= min_support (FP-growth)."""
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(baskets)
    return model.freqItemsets


def association_rules(w: Warehouse, min_support: float = MIN_SUPPORT,
                      min_confidence: float = MIN_CONFIDENCE, min_lift: float = MIN_LIFT,
                      top: int = TOP_RULES) -> DataFrame:
    """Top rules by lift over the race baskets of the warehouse."""
    return mine_rules(race_baskets(w), min_support, min_confidence, min_lift, top)


def mine_rules(baskets: DataFrame, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE, min_lift: float = MIN_LIFT,
               top: int = TOP_RULES) -> DataFrame:
    """Rules A -> C (both sides any size, disjoint) over an ``items`` array column."""
    spark = baskets.sparkSession
    baskets = baskets.select("items")
    n = baskets.count()
    distinct_items = baskets.select(F.explode("items").alias("i")).distinct().count()
    schema = ("antecedent string, consequent string, support double, confidence double, "
              "lift double, leverage double, conviction double, count bigint")
    if n < MIN_TRANSACTIONS or distinct_items < 2:
        return spark.createDataFrame([], schema)
    sets = frequent_itemsets(baskets, min_support).select(
        F.array_sort("items").alias("items"), (F.col("freq") / F.lit(n)).alias("support"))
    supports = sets.select(_set_key(F.col("items")).alias("key"), "support")
    big = sets.filter(F.size("items") >= 2).withColumn("_k", F.size("items"))
    # Each non-empty proper subset of an itemset as a bit mask over its (sorted) items.
    top_mask = F.pow(F.lit(2), F.col("_k")).cast("int") - 2
    masks = big.withColumn("mask", F.explode(F.sequence(F.lit(1), top_mask)))

    def side(bit: int):
        return F.filter("items", lambda x, i: (F.col("mask") / F.pow(F.lit(2), i))
                        .cast("long") % 2 == bit)

    rules = masks.select(F.col("support").alias("s_all"), side(1).alias("a"),
                         side(0).alias("c"))
    ra = supports.select(F.col("key").alias("a_key"), F.col("support").alias("s_a"))
    rc = supports.select(F.col("key").alias("c_key"), F.col("support").alias("s_c"))
    scored = (rules.withColumn("a_key", _set_key(F.col("a"))).withColumn("c_key", _set_key(
        F.col("c"))).join(ra, "a_key").join(rc, "c_key")
        .withColumn("confidence", F.col("s_all") / F.col("s_a"))
        .withColumn("lift", F.col("confidence") / F.col("s_c"))
        .filter((F.col("confidence") >= min_confidence) & (F.col("lift") >= min_lift)))
    out = scored.select(
        F.col("a_key").alias("antecedent"), F.col("c_key").alias("consequent"),
        F.col("s_all").alias("support"), "confidence", "lift",
        (F.col("s_all") - F.col("s_a") * F.col("s_c")).alias("leverage"),
        F.when(F.col("confidence") < 1, (1 - F.col("s_c")) / (1 - F.col("confidence")))
         .alias("conviction"),
        F.round(F.col("s_all") * n).cast("bigint").alias("count"))
    return out.orderBy(F.col("lift").desc(), F.col("confidence").desc(), "antecedent",
                       "consequent").limit(top)
