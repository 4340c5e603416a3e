"""Jobs over raw WET files: record framing and the summary over raw framing.

``warc`` framing parses each record's header and body; ``raw`` framing keys
each chunk between ``WARC-Target-URI: `` markers by its first line and
searches the whole chunk, headers and the next record's start included. Raw
framing reproduces indexes built by splitting files on that marker alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.functions.dictionary import NameList
from pagetally.operators.index import merge_index
from pagetally.operators.mentions import with_mentions
from pagetally.operators.summary import summary_report
from pagetally.sources.records import FRAMINGS, frame_pages, read_wet_files


def framed_records(spark: SparkSession, paths, mode: str = "warc") -> DataFrame:
    """Pages of raw WET files in one framing: ``file_path, url, text, body_bytes, is_complete``."""
    return frame_pages(read_wet_files(spark, paths, mode), mode)


def both_framings(spark: SparkSession, paths) -> DataFrame:
    """Pages of raw WET files in every framing, with a ``mode`` column."""
    frames = [framed_records(spark, paths, mode).withColumn("mode", F.lit(mode)) for mode in FRAMINGS]
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def mention_summary_of_pages(pages: DataFrame, names: NameList, periods: DataFrame) -> DataFrame:
    """Per-period combination counts over framed pages matched to listings.

    ``pages`` needs ``period, file_seq, url, text, is_complete``. Complete
    pages that mention a name are merged per (period, url) by the index
    rule, then counted.
    """
    complete = pages.where(F.col("is_complete") & F.col("url").isNotNull())
    tagged = with_mentions(complete, names, "text").drop("text")
    index = merge_index(tagged.select("period", "url", "codes", "mask", "file_seq"))
    return summary_report(index, names, ["period"], periods)
