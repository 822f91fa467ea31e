"""Incremental ingest of newly landed rows with Structured Streaming.

The file source tracks which landed files were taken in its checkpoint, so a
restarted query never takes a file twice. Each micro-batch is cleaned with the
same plan as the batch load and appended to a table of its rows so far; no stored
row is read or rewritten for it. The table remembers the last batch of each
stream, so a batch that is repeated after a stop changes nothing.

Reading picks the newest row per natural key, so a page fetched earlier but
landing later never replaces a newer row. Laps are tied to the results fact on
reading, too: those that land before their race's results wait in the table and
appear once the results do. :func:`compact` puts the pieces of a season together,
without outdated rows; the streams do so after every few batches.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chequer.operators import facts as fb
from chequer.operators.dedupe import latest_per_key
from chequer.operators.upsert import PARTITION_COLUMN, in_partitions
from chequer.operators.versions import append_rows, current_version, read_table, read_version, replace_partitions
from chequer.session import cleaning_settings
from chequer.sources.landed import SCHEMAS

MOST_PIECES = 12  # writes that may hold one season's rows before they are put together


def landed_stream(spark: SparkSession, landing_dir: str, table: str,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed rows of ``table``: parquet files named ``<table>*.parquet``, or the files in folders of that name."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{landing_dir.rstrip('/')}/{table}*.parquet")


def compact(spark: SparkSession, path: str, key: Sequence[str], accepted: Column, most_pieces: int = 1) -> int:
    """Rewrite the seasons held in over ``most_pieces`` writes; return their number.

    Of the ``accepted`` rows the newest per key stays, of others all.
    """
    version = current_version(spark, path)
    pieces = Counter(season for season, _ in version.parts) if version else {}
    crowded = {season for season, n in pieces.items() if n > most_pieces}
    if crowded:
        rows = in_partitions(read_version(spark, path, version), PARTITION_COLUMN, crowded)
        usable = F.coalesce(accepted, F.lit(False))
        newest = latest_per_key(rows.filter(usable), key)
        replace_partitions(spark, path, newest.unionByName(rows.filter(~usable)).select(*rows.columns), PARTITION_COLUMN, version, crowded)
    return len(crowded)


def batch_writer(path: str, clean: Callable[[DataFrame], DataFrame], key: Sequence[str], accepted: Column) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that appends each cleaned batch to the table at ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "stream"  # kept over restarts
        with cleaning_settings(spark):
            new = append_rows(spark, path, clean(batch), PARTITION_COLUMN, mark=(stream, batch_id))
        if new:
            compact(spark, path, key, accepted, MOST_PIECES)
    return write


def results_batch_writer(target: str) -> Callable[[DataFrame, int], None]:
    return batch_writer(f"{target}/rows", lambda batch: fb.clean_race_results(batch).judged, fb.RESULT_KEY, F.col("reason").isNull())


def laps_batch_writer(target: str, min_season: int = fb.LAPS_MIN_SEASON) -> Callable[[DataFrame, int], None]:
    return batch_writer(f"{target}/rows", lambda batch: fb.lap_values(batch, min_season), fb.LAP_KEY,
                        F.col("driver_ref").isNotNull() & (F.col("lap") >= 1))


def start_ingest(stream: DataFrame, writer, checkpoint_dir: str,
                 available_now: bool = True) -> StreamingQuery:
    q = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint_dir)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="1 minute")
    return q.start()


def streamed_results(spark: SparkSession, target: str) -> fb.FactBuild:
    """The results fact and its quarantine, of all batches so far."""
    return fb.FactBuild("fact_race_result", fb.RESULT_KEY, fb.RESULT_COLUMNS, read_table(spark, f"{target}/rows"))


def streamed_laps(spark: SparkSession, target: str, results: DataFrame) -> fb.FactBuild:
    """The lap fact of all batches so far, as far as ``results`` holds the drivers; other laps wait in its quarantine."""
    return fb.judge_laps(read_table(spark, f"{target}/rows"), results)


def ingest_results(spark: SparkSession, landing_dir: str, target: str,
                   files_per_trigger: int | None = None) -> DataFrame:
    """Run the results stream until the landed files are taken; return the fact."""
    stream = landed_stream(spark, landing_dir, "race_results", files_per_trigger)
    start_ingest(stream, results_batch_writer(target), f"{target}/_checkpoint").awaitTermination()
    return streamed_results(spark, target).rows


def ingest_laps(spark: SparkSession, landing_dir: str, target: str, results: DataFrame,
                files_per_trigger: int | None = None, min_season: int = fb.LAPS_MIN_SEASON) -> DataFrame:
    """Run the lap stream until the landed files are taken; return the laps of drivers in ``results``."""
    stream = landed_stream(spark, landing_dir, "lap_timings", files_per_trigger)
    start_ingest(stream, laps_batch_writer(target, min_season), f"{target}/_checkpoint").awaitTermination()
    return streamed_laps(spark, target, results).rows
