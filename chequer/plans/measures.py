"""The standard measure set of the results cube and shared statistics.

Measures are ``Column`` aggregates, so a caller adds them to any ``groupBy``,
``rollup`` or global ``agg`` and Spark splits them into partial and final
aggregation. Counting rules follow the warehouse semantics:

* ``wins``/``podiums`` sum a boolean cast to int: NULL when every position in
  the group is NULL (a group of retirements has no known win count);
* ``avg_grid`` ignores pit-lane starts (grid 0);
* averages are computed in double and rounded half up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MEASURE_NAMES = ("races", "wins", "podiums", "points", "avg_finish", "avg_grid", "dnfs",
                 "dnf_rate", "avg_position_gain", "avg_pit_stops")


def wins() -> Column:
    return F.sum((F.col("position") == 1).cast("int"))


def podiums() -> Column:
    return F.sum((F.col("position") <= 3).cast("int"))


def dnfs() -> Column:
    return F.count_if(F.col("position").isNull())


def points() -> Column:
    return F.round(F.coalesce(F.sum("points"), F.lit(0.0)), 2)


def avg_finish() -> Column:
    return F.round(F.avg("position"), 2)


def standard_measures(with_pit_stops: bool = True,
                      only: tuple[str, ...] | None = None) -> list[Column]:
    """races, wins, podiums, points, avg_finish, avg_grid, dnfs, dnf_rate, gain, stops.

    ``only`` keeps the named measures, in the standard order.
    """
    out = [
        F.count(F.lit(1)).alias("races"),
        wins().alias("wins"),
        podiums().alias("podiums"),
        points().alias("points"),
        avg_finish().alias("avg_finish"),
        F.round(F.avg(F.when(F.col("grid") != 0, F.col("grid"))), 2).alias("avg_grid"),
        dnfs().alias("dnfs"),
        F.round(dnfs() / F.count(F.lit(1)), 3).alias("dnf_rate"),
        F.round(F.avg("position_gain"), 2).alias("avg_position_gain"),
    ]
    names = list(MEASURE_NAMES[:-1])
    if with_pit_stops:
        out.append(F.round(F.avg("pit_stop_count"), 2).alias("avg_pit_stops"))
        names.append("avg_pit_stops")
    if only is not None:
        out = [c for c, n in zip(out, names) if n in only]
    return out


def pearson(x: str, y: str, digits: int = 4) -> Column:
    """Pearson r of two columns; NULL with fewer than 3 pairs or a constant side."""
    pair = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs, ys = F.when(pair, F.col(x)), F.when(pair, F.col(y))
    r = F.try_divide(F.covar_pop(xs, ys), F.stddev_pop(xs) * F.stddev_pop(ys))
    return F.when(F.count(xs) >= 3, F.round(r, digits))


def pct(part: Column, whole: Column, digits: int) -> Column:
    """100 * part / whole rounded, NULL when whole is 0."""
    return F.round(F.try_divide(part * 100.0, whole), digits)
