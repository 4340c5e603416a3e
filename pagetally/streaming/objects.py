"""Finish a stopped ingest from the stored files themselves, a few whole files per trigger.

A crawl's run log says which manifest lines committed loads cover. The stored
WET files of all other lines are streamed in. Each trigger writes its rows
first and then logs its loads as committed, so a stop at any point loses and
repeats nothing: lines already in the log are left out at the next start, and
a trigger that stopped before logging writes the same loads again.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.functions.dictionary import NameList
from pagetally.functions.sizing import run_folder
from pagetally.operators.index import merge_index
from pagetally.plans.ingest import log_committed, run_log, with_done
from pagetally.plans.objects import object_mentions
from pagetally.sinks.writers import read_loads, stored, write_loads, write_table
from pagetally.streaming.ingest import run_available


def resume_from_objects(objects: DataFrame, listings: DataFrame, loads: DataFrame, names: NameList,
                        store: str, log_path: str, quarantine: str, checkpoint: str) -> None:
    """Load the files of all manifest lines that no committed load covers.

    ``objects`` is a stream ``path, content`` of stored files, such as
    ``stream_objects`` gives. ``listings`` has ``period, file_seq, path``;
    ``loads`` is the run log so far, to which the loads written here are added
    at ``log_path``. Files that don't unpack to their end are listed in
    ``quarantine``; their lines stay open, so a run with a new checkpoint tries
    them again. Each line becomes one load, as the run log states loads as line
    ranges and the lines of a trigger needn't follow each other.
    """
    names.validate()
    spark = objects.sparkSession
    pending = with_done(listings, run_log(loads, log_path)).where("not done").select(
        "period", "file_seq", "path", F.format_string("%08d-%08d", "file_seq", "file_seq").alias("load_id"))
    # Stored, because the log that decides what is pending grows with each trigger.
    pending = stored(pending, f"{run_folder(spark, 'pending-lines')}/lines")

    def load_files(batch: DataFrame, batch_id: int) -> None:
        started = datetime.now(timezone.utc)
        work = run_folder(spark, "resumed-trigger")
        # Files without a pending line are left out before they are unpacked.
        wanted = batch.join(pending, "path", "left_semi")
        mentions = stored(object_mentions(wanted, names), f"{work}/mentions")
        lines = pending.join(batch, "path", "left_semi")
        broken = mentions.where("not is_whole").select("path")
        # Most triggers have no broken file, and each job adds to the fixed time of a trigger.
        if not broken.isEmpty():
            write_table(broken.distinct().withColumn("trigger", F.lit(f"{batch_id:08d}")), quarantine, ["trigger"])
            lines = lines.join(broken, "path", "left_anti")

        copies = mentions.where("is_whole").join(lines, "path")
        write_loads(merge_index(copies, keys=("period", "load_id", "url")), store, lines, by_range=False)
        log_committed(lines, log_path, started)

    run_available(objects.select("path", "content"), load_files, checkpoint)


def resumed_index(spark: SparkSession, kept: DataFrame, store: str) -> DataFrame:
    """One row per period and URL over ``kept`` entries and the loads in ``store``, by the index rule."""
    columns = ["period", "url", "codes", "mask", "file_seq"]
    return merge_index(kept.select(columns).unionByName(read_loads(spark, store).select(columns))).select(columns)
