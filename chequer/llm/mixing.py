"""Mix sources to target weights under a token budget.

The budget flows down a tree of levels (say domain, language, source). At each node it is
divided by the children's weights; a child that cannot use its share, even when repeated
up to ``max_epochs`` times, gets all it can use and its siblings take up the rest. Only
what a whole family cannot use goes back to its parent's siblings.

A leaf then reads its documents in a seeded order, epoch after epoch, and takes the longest
run of whole documents within its budget. The order comes from a hash, and its cut is found
from sums over hash ranges, so a leaf that holds a third of all rows is never sorted as one.

The tree has a leaf for each combination of level values that has documents. Values without
a stated weight weigh 1; a null value is a value like any other. Documents without tokens
cost nothing and come with the epoch that reaches them; a leaf with no tokens at all gives
none. Repeated rows count each, and are taken or left together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chequer.llm.text import whole_row
from chequer.session import scratch_path


def share_out(budget: float, wants: Mapping, weights: Mapping) -> dict:
    """Divide a budget by weight among children that can use at most ``wants`` each."""
    given, left, open_ = dict.fromkeys(wants, 0.0), budget, {k for k, w in wants.items() if w > 0 and weights[k] > 0}
    while open_ and left > 1e-9 * max(budget, 1):
        total = sum(weights[k] for k in open_)
        full = {k for k in open_ if wants[k] <= left * weights[k] / total}
        if not full:
            return given | {k: left * weights[k] / total for k in open_}
        for k in full:
            given[k] = wants[k]
        left -= sum(wants[k] for k in full)
        open_ -= full
    return given


def leaf_budgets(tokens: Mapping[tuple, int], weights: Mapping[tuple, float], budget: float, max_epochs: float) -> dict[tuple, float]:
    """Tokens to take from each leaf. ``tokens`` and the result are keyed by paths, ``weights`` by paths of any depth."""
    def down(prefix: tuple, amount: float, leaves: Mapping[tuple, int]) -> dict[tuple, float]:
        if prefix in leaves:
            return {prefix: amount}
        families: dict[tuple, dict] = {}
        for path, n in leaves.items():
            families.setdefault(path[: len(prefix) + 1], {})[path] = n
        parts = share_out(amount, {k: max_epochs * sum(v.values()) for k, v in families.items()}, {k: weights.get(k, 1.0) for k in families})
        return {path: x for k, v in families.items() for path, x in down(k, parts[k], v).items()}

    return down((), budget, tokens) if tokens else {}


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[tuple, float], budget: float, tokens: Column,
        keys: Sequence[str] = ("doc_id",), max_epochs: float = 4, seed: int = 0) -> DataFrame:
    """Return the chosen documents with their columns and ``epoch`` (from 0), once for each epoch that takes them.

    A column named epoch is replaced; all others stay, whatever their names.

    ``levels`` names the tree's levels from the top, ``weights`` maps paths such as ``("web",)`` or
    ``("web", "en")`` to weights. A ``budget`` of at most 1 is a share of all tokens there are.
    The number of leaves is bounded by the sources that a mixture names; their totals meet on the driver.
    """
    names = [f"_level{i}" for i in range(len(levels))]
    leaf = dict(zip(names, [c.cast("string") for c in levels.values()], strict=True))
    place = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "mixing")
    docs.select(*[c.alias(n) for n, c in leaf.items()], place.alias("_place"), F.coalesce(tokens, F.lit(0)).cast("long").alias("_tokens")).write.parquet(path)
    counted = spark.read.parquet(path)

    totals = {tuple(r[:-1]): r[-1] for r in counted.groupBy(*names).agg(F.sum("_tokens")).collect()}
    given = leaf_budgets(totals, weights, budget * sum(totals.values()) if budget <= 1 else budget, max_epochs)
    plan = [(*path, *divmod(round(x), n)) for path, x in given.items() if (n := totals[path])]  # whole tokens, so that a full epoch is one
    leaves = spark.createDataFrame(plan, ", ".join(f"{n} string" for n in names) + ", _full int, _rest long")

    # The last epoch of a leaf is partial. Sums by range of its order tell in which range the budget ends ...
    at = F.xxhash64("_place", "_full")
    ranged = _join(counted, leaves, names).where("_rest > 0").withColumn("_at", at).withColumn("_range", F.shiftright("_at", 52))
    sums = ranged.groupBy(*names, "_range").agg(F.sum("_tokens").alias("_sum"))
    upto = F.sum("_sum").over(Window.partitionBy(*names).orderBy("_range").rowsBetween(Window.unboundedPreceding, 0))
    first_over = sums.withColumn("_upto", upto).join(F.broadcast(leaves.drop("_full")), [F.col("_upto") > leaves["_rest"], *[sums[n].eqNullSafe(leaves[n]) for n in names]])
    cuts = first_over.groupBy(*[sums[n] for n in names]).agg(F.min(F.struct("_range", (F.col("_upto") - F.col("_sum")).alias("_before"))).alias("_cut"))
    # ... and running totals inside that range where exactly.
    near = _join(ranged, cuts, names).where(F.col("_range") == F.col("_cut._range"))
    running = F.col("_cut._before") + F.sum("_tokens").over(Window.partitionBy(*names).orderBy("_at").rangeBetween(Window.unboundedPreceding, 0))
    last = near.withColumn("_upto", running).where("_upto <= _rest").groupBy(*names).agg(F.max("_at").alias("_last"))
    before_range = F.shiftleft(F.col("_cut._range").cast("long"), 52)  # the range's lowest place
    ends = _join(_join(leaves, cuts, names, "left"), last, names, "left").select(
        *names, "_full", F.coalesce("_last", before_range - 1).alias("_last"), (F.col("_rest") > 0).alias("_partial"))

    ready = _join(docs.select(whole_row(docs).alias("_doc"), *[c.alias(n) for n, c in leaf.items()], place.alias("_place")), ends, names)
    reached = F.col("_partial") & (at <= F.col("_last"))
    epochs = F.filter(F.sequence(F.lit(0), F.col("_full")), lambda e: (e < F.col("_full")) | reached)
    return ready.select("_doc", F.explode(epochs).alias("epoch")).select(*[F.col(f"_doc.`{c}`") for c in docs.columns if c != "epoch"], "epoch")


def _join(rows: DataFrame, by_leaf: DataFrame, names: Sequence[str], how: str = "inner") -> DataFrame:
    """Add the columns of a table with a row per leaf. Leaves are few, as a mixture names them; null matches null."""
    other = by_leaf.select(*[F.col(c).alias(f"{c}_of" if c in names else c) for c in by_leaf.columns])
    return rows.join(F.broadcast(other), [rows[n].eqNullSafe(other[f"{n}_of"]) for n in names], how).drop(*[f"{n}_of" for n in names])
