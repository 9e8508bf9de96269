"""Running a file-fed streaming query to completion of what has landed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def file_stream(spark: SparkSession, source_glob: str, schema, max_files_per_trigger: int = 1) -> DataFrame:
    """Parquet files landing under ``source_glob`` (e.g. ``landing/arrival-*``)."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source_glob))


def run_available(frame: DataFrame, batch: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "update", name: str | None = None) -> None:
    """Process every file that has landed, in micro-batches, then stop.

    ``availableNow`` takes what is there at start and ends; the next call with
    the same ``checkpoint`` resumes after the last committed batch.  On a
    long-running deployment the same query runs with a processing-time
    trigger instead.
    """
    writer = (frame.writeStream.outputMode(output_mode).foreachBatch(batch)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
