"""Shared building blocks of the crawl jobs: listings, pages and the index.

Inputs are the tables ``wet_paths`` (manifest lines), ``wet_records`` (WET
records) and ``watch_names`` (name lists) of a data folder. Records are
matched to manifest listings on their file location; the manifest is tiny
next to the records (one row per crawl file), so Spark broadcasts it as long
as its size in bytes allows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.functions.dictionary import NameList
from pagetally.functions.text import utf8_length
from pagetally.operators.index import merge_index
from pagetally.operators.mentions import with_mentions
from pagetally.sources import manifest as mf
from pagetally.sources.records import match_listings
from pagetally.sources.tables import load

# Object-store prefix that manifest paths are relative to.
CRAWL_BASE = "s3a://open-crawl.example/"
DEFAULT_LIST = "default"


@dataclass
class Crawl:
    """The input tables of one data folder.

    Each table is read once per ``Crawl`` (one schema read), and every plan
    built from it starts from the same relation.
    """

    spark: SparkSession
    folder: str
    base: str = CRAWL_BASE

    @cached_property
    def wet_paths(self) -> DataFrame:
        return load(self.spark, self.folder, "wet_paths")

    @cached_property
    def wet_records(self) -> DataFrame:
        return load(self.spark, self.folder, "wet_records")

    @cached_property
    def watch_names(self) -> DataFrame:
        return load(self.spark, self.folder, "watch_names")

    def names(self, list_name: str = DEFAULT_LIST) -> NameList:
        return NameList.from_table(self.watch_names, list_name)

    def manifest(self) -> DataFrame:
        return mf.manifest(self.wet_paths, self.base)

    def listings(self, start: int = 0, end: int | None = None, period: str | None = None) -> DataFrame:
        return mf.listings(self.wet_paths, self.base, start, end, period)

    def periods(self) -> DataFrame:
        """Periods with at least one valid listing (the report groups)."""
        return self.listings().select("period").distinct()


def listed_records(records: DataFrame, listed: DataFrame, columns=None,
                   small: bool = False) -> DataFrame:
    """Records matched to every listing of their file, with period and position.

    ``listed`` needs ``uri, period, file_seq``; extra listing columns pass
    through. Only ``columns`` of the records are read. ``small`` marks a
    listing set already known to be tiny (one batch), which is broadcast
    whatever Spark estimates.
    """
    if columns is not None:
        records = records.select("file_path", *[c for c in columns if c != "file_path"])
    side = F.broadcast(listed) if small else listed
    return match_listings(records, side)


def complete_pages(records: DataFrame, extra=()) -> DataFrame:
    """``conversion`` records with a URL whose body has its declared byte length.

    ``extra`` names record columns kept next to the page (such as ``warc_date``).
    """
    return records.where(
        (F.col("warc_type") == "conversion")
        & F.col("target_uri").isNotNull()
        & (utf8_length(F.col("body")) == F.col("content_length"))
    ).select("record_id", "file_path", F.col("target_uri").alias("url"), F.col("body").alias("text"), *extra)


def tagged_copies(records: DataFrame, listed: DataFrame, names: NameList,
                  keep_unmentioned: bool = False, small: bool = False, extra=()) -> DataFrame:
    """Complete pages of the listed files, tagged with ``codes`` and ``mask``.

    Names are searched before the join, so the text never leaves the scan
    stage; only mentioning copies continue unless ``keep_unmentioned``.
    """
    pages = complete_pages(records, extra)
    tagged = with_mentions(pages, names, "text", keep_unmentioned).drop("text")
    listing_cols = [c for c in listed.columns if c not in ("path", "segment", "file_id")]
    return listed_records(tagged, listed.select(*listing_cols), small=small)


def mention_index(crawl: Crawl, names: NameList, listed: DataFrame | None = None) -> DataFrame:
    """The merged index ``(period, url, codes, mask, file_seq)`` computed in one plan."""
    if listed is None:
        listed = crawl.listings()
    copies = tagged_copies(crawl.wet_records, listed, names)
    return merge_index(copies.select("period", "url", "codes", "mask", "file_seq"))
