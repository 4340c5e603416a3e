"""Alerts: the first time that a URL names a watched person, while WET files stream in.

The written alert table is the memory of the job. A run reads it once, at its
first trigger, and then adds what its own triggers find. So a URL and name that
were reported once are never reported again, also not by a run with a new
checkpoint, and a trigger costs no more because many came before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagetally.functions.dictionary import NameList
from pagetally.functions.sizing import run_folder
from pagetally.operators.mentions import with_mentions
from pagetally.plans.crawl import complete_pages
from pagetally.sinks.writers import stored, write_table
from pagetally.streaming.ingest import FILES_PER_TRIGGER, load_prefix, record_stream, run_available

ALERTS = "full_name string, url string, landed_at timestamp, file_path string"
KEY = ["full_name", "url"]
# What is known lies in at most this many folders before they are merged.
FOLDERS = 16


def first_mentions(records: DataFrame, listed: DataFrame, names: NameList) -> DataFrame:
    """The first file, by arrival and then path, in which each URL names each person.

    ``listed`` has the ``file_path`` of every listed file. A file arrives at the
    earliest ``landed_at`` of its records.
    """
    arrivals = records.groupBy("file_path").agg(F.min("landed_at").alias("landed_at"))
    found = with_mentions(complete_pages(records), names).select("file_path", "url", "mask")
    # Copies of a page within one file, such as those of a much crawled front page, become one row.
    pages = found.groupBy("file_path", "url").agg(F.bit_or("mask").alias("mask"))
    each = F.explode(F.array_compact(F.array(*[
        F.when(F.col("mask").bitwiseAND(F.lit(n.bit)) != 0, F.lit(n.full_name)) for n in names.names])))
    return (
        pages.join(listed, "file_path", "left_semi").join(arrivals, "file_path")
        .select(each.alias("full_name"), "url", "landed_at", "file_path")
        .groupBy(*KEY).agg(F.min(F.struct("landed_at", "file_path")).alias("first"))
        .select(*KEY, "first.*")
    )


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """All alerts written so far, with the trigger that wrote them."""
    return spark.read.schema(f"{ALERTS}, trigger string").parquet(path)


def stream_alerts(spark: SparkSession, source: str, schema: StructType, listings: DataFrame, names: NameList,
                  path: str, checkpoint: str, files_per_trigger: int | None = FILES_PER_TRIGGER) -> None:
    """Append an alert for each URL and person not reported before to the table at ``path``.

    Files must be streamed in order of arrival. Each trigger writes its own
    partition, which a repeated trigger replaces.
    """
    names.validate()
    write_table(spark.createDataFrame([], f"{ALERTS}, trigger string"), path, ["trigger"])
    listed = stored(listings.select(F.col("uri").alias("file_path")).distinct(),
                    f"{run_folder(spark, 'alert-files')}/listed")

    folders: list[str] = []

    def reported(work: str, trigger: str) -> DataFrame:
        """The mentions reported before this trigger."""
        if not folders:
            # A trigger that is repeated after a stop replaces its alerts, so these don't count.
            old = read_alerts(spark, path).where(F.col("trigger") != trigger)
        elif len(folders) < FOLDERS:
            return spark.read.schema(ALERTS).parquet(*folders).select(*KEY)
        else:
            old = spark.read.schema(ALERTS).parquet(*folders)
        known = stored(old.select(*KEY).distinct(), f"{work}/known")
        folders[:] = [f"{work}/known"]
        return known

    def report(batch: DataFrame, batch_id: int) -> None:
        trigger = f"{load_prefix(checkpoint)}-{batch_id:08d}"
        work = run_folder(spark, "alert-trigger")
        found = stored(first_mentions(batch, listed, names), f"{work}/found")
        # The old alerts are only scanned: what this trigger found is small and goes to them.
        known = reported(work, trigger).join(found.select(*KEY), KEY, "left_semi")
        write_table(found.join(known, KEY, "left_anti").withColumn("trigger", F.lit(trigger)), path, ["trigger"])
        folders.append(f"{work}/found")

    run_available(record_stream(spark, source, schema, files_per_trigger), report, checkpoint)
