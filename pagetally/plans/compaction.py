"""Compaction of an index that many loads wrote: one row per URL, and an account of every row.

An interrupted or failed load leaves rows behind, and later loads replace pages
of earlier ones. The compacted index has neither. It is written to a new folder,
so readers of the loads are not disturbed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.functions.sizing import run_folder
from pagetally.sources.tables import load


def compact_loads(rows: DataFrame, log: DataFrame, path: str) -> DataFrame:
    """Write the live rows of ``rows`` to the new folder ``path``, by crawl and in URL order.

    ``rows`` has ``crawl, url, codes, file_seq, load_id``; ``log`` has
    ``load_id, status``. Rows of committed loads are live. Per crawl and URL the
    highest ``(file_seq, codes, load_id)`` stays. Compacting the result with the
    same log gives the same rows.
    """
    live = rows.join(log.where("status = 'committed'"), "load_id", "left_semi")
    # A maximum combines copies within each task, however often a URL was loaded.
    kept = live.groupBy("crawl", "url").agg(F.max(F.struct("file_seq", "codes", "load_id")).alias("row"))
    kept = kept.select("url", "row.codes", "row.file_seq", "row.load_id", "crawl")
    (
        kept.repartitionByRange("crawl", "url").sortWithinPartitions("crawl", "url")
        .write.mode("errorifexists").partitionBy("crawl").parquet(path)
    )
    return rows.sparkSession.read.schema(kept.schema).parquet(path)


def account_for_loads(rows: DataFrame, log: DataFrame, compacted: DataFrame) -> DataFrame:
    """What became of each load's rows: ``kept``, ``replaced`` by another row, or ``leftover``.

    Loads without rows and rows of unknown loads are listed too. Only the load
    columns of both indexes are read.
    """
    none = F.lit(0).cast("long")
    keys, one = ["crawl", "load_id"], F.count(F.lit(1))
    counts = (
        rows.groupBy(*keys).agg(one.alias("written"), none.alias("kept"))
        .unionByName(compacted.groupBy(*keys).agg(none.alias("written"), one.alias("kept")))
        .unionByName(log.select(*keys, none.alias("written"), none.alias("kept")))
        .groupBy(*keys).agg(F.sum("written").alias("written"), F.sum("kept").alias("kept"))
    )
    live = F.coalesce(F.col("status") == "committed", F.lit(False))
    return counts.join(log.select("load_id", "status").distinct(), "load_id", "left").select(
        *keys, "status", "written", "kept",
        F.when(live, F.col("written") - F.col("kept")).otherwise(none).alias("replaced"),
        F.when(live, none).otherwise(F.col("written")).alias("leftover"))


def index_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the loads of ``crawl_index`` and account for every row of each load."""
    rows, log = load(spark, folder, "crawl_index"), load(spark, folder, "crawl_loads")
    compacted = compact_loads(rows, log, f"{run_folder(spark, 'index_compaction')}/index")
    return account_for_loads(rows, log, compacted)
