"""Streaming record validation: set aside unsearchable pages as files arrive.

Failing ``conversion`` records (no URL, body shorter or longer than declared)
are de-duplicated on ``record_id`` with streaming state, so a re-delivered
record in a later trigger adds nothing, and appended to a quarantine table
with their bodies. Only failing records enter the de-duplication state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagetally.sources.records import incomplete_records
from pagetally.streaming.ingest import FILES_PER_TRIGGER, record_stream, run_available


def stream_quarantine(spark: SparkSession, source: str, schema: StructType, table: str,
                      checkpoint: str, files_per_trigger: int | None = FILES_PER_TRIGGER) -> None:
    """Append each trigger's new failing records to ``table`` (partitioned by trigger)."""
    failing = incomplete_records(record_stream(spark, source, schema, files_per_trigger)).dropDuplicates(
        ["record_id"]
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch", F.lit(f"{batch_id:08d}"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(table)
        )

    run_available(failing, append, checkpoint)
