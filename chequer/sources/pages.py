"""Landed page bookkeeping: newest usable page per path and offset, and page gaps.

The fetch log has one row per fetch attempt. A usable page answered 200 and
carries the API total; failed attempts and payloads without a total are
quarantined. Gaps are page offsets a path should have (0, limit, 2*limit, ...
below the total) with no usable page: those pages must be fetched again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chequer.functions.clean import clean_text, to_int
from chequer.operators.dedupe import latest_per_key


def _usable(fetch_log: DataFrame) -> DataFrame:
    return (fetch_log.filter((F.col("status_code") == 200) & F.col("total").isNotNull())
            .withColumn("_offset", F.coalesce(to_int(clean_text("page_offset")), F.lit(0))))


def quarantined_pages(fetch_log: DataFrame) -> DataFrame:
    """Failed attempts and payloads without a total, with the reason."""
    reason = (F.when(F.col("status_code").isNull() | (F.col("status_code") != 200),
                     F.format_string("status %s", F.col("status_code").cast("string")))
               .when(F.col("total").isNull(), F.lit("payload without total")))
    return fetch_log.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def latest_pages(fetch_log: DataFrame, max_age_seconds: int | None = None,
                 now=None, quarantine_dir: str | None = None) -> DataFrame:
    """Newest usable page per (path, page_offset), optionally no older than max_age.

    With ``quarantine_dir``, attempts that gave no usable page are written there with the reason.
    """
    if quarantine_dir:
        quarantined_pages(fetch_log).write.mode("append").parquet(quarantine_dir)
    pages = _usable(fetch_log)
    if max_age_seconds is not None:
        ref = F.lit(now) if now is not None else F.current_timestamp()
        cutoff = ref.cast("timestamp_ntz") - F.make_dt_interval(secs=F.lit(max_age_seconds))
        pages = pages.filter(F.col("fetched_at") >= cutoff)
    pages = pages.withColumnRenamed("_offset", "page_offset_int").select(
        "path", "page_offset_int", "fetch_id", "fetched_at", "total", "row_count")
    newest = latest_per_key(pages, ["path", "page_offset_int"], tiebreak=[])
    return newest.select("path", F.col("page_offset_int").alias("page_offset"), "fetch_id",
                         "fetched_at", to_int(clean_text("total")).alias("total"), "row_count")


def page_gaps(fetch_log: DataFrame) -> DataFrame:
    """Expected page offsets of each path with no usable page."""
    pages = _usable(fetch_log).withColumn("_total", to_int(clean_text("total"))) \
                              .withColumn("_limit", to_int(clean_text("page_limit")))
    per_path = (pages.groupBy("path")
                .agg(F.max("_total").alias("total"), F.max("_limit").alias("page_limit"))
                .filter((F.col("page_limit") > 0) & (F.col("total") > 0)))
    # The expected offsets of a path grow with its total / limit, one row each.
    expected = per_path.select(
        "path", "total", "page_limit",
        F.explode(F.sequence(F.lit(0), F.col("total") - 1, F.col("page_limit"))).alias(
            "page_offset"))
    landed = pages.select("path", F.col("_offset").alias("page_offset")).distinct()
    return (expected.join(landed, ["path", "page_offset"], "left_anti")
            .select("path", F.col("page_offset").cast("int").alias("page_offset"),
                    F.col("total").cast("int").alias("total"),
                    F.col("page_limit").cast("int").alias("page_limit")))
