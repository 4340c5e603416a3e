"""Record-level jobs: manifests, scans, pages, mentions, quality reports and postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.functions.dictionary import NameList
from pagetally.functions.sizing import run_folder
from pagetally.functions.text import strip_trailing_blanks, utf8_length
from pagetally.operators.index import lookup_urls as lookup, to_postings as explode_postings
from pagetally.operators.inversions import overtaken_by
from pagetally.operators.mentions import tag_mentions as tag, with_mentions
from pagetally.operators.redelivery import drop_redelivered
from pagetally.plans.crawl import Crawl, listed_records, mention_index, tagged_copies
from pagetally.plans.ingest import quarantine_manifest
from pagetally.sinks.writers import stored, write_postings, write_table
from pagetally.sources import manifest as mf
from pagetally.sources import records as rec

# ---- manifests ---------------------------------------------------------------


def manifest_read(spark: SparkSession, folder: str) -> DataFrame:
    """Every manifest line as a listing with position, location, segment and file id."""
    return Crawl(spark, folder).manifest().select(
        "period", "file_seq", "path", "uri", "segment", "file_id", "valid"
    )


def manifest_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine manifest lines that cannot be read, and repeated paths."""
    crawl = Crawl(spark, folder)
    target = f"{run_folder(spark, 'manifest_validation')}/quarantine"
    write_table(mf.manifest_problems(crawl.wet_paths, crawl.base), target)
    return spark.read.parquet(target).select("crawl", "line_no", "line", "reason")


def select_manifest_range(spark: SparkSession, folder: str, crawl_id: str | None = None,
                          start: int = 0, end: int | None = None) -> DataFrame:
    """Valid listings with ``start <= line_no < end`` (optionally of one crawl)."""
    listed = Crawl(spark, folder).listings(start, end, crawl_id)
    return listed.select(F.col("period").alias("crawl"), F.col("file_seq").alias("line_no"), "uri")


def crawl_scan_union(spark: SparkSession, folder: str, start: int = 0, end: int | None = None) -> DataFrame:
    """All records of the selected files as one bag, tagged with their listing."""
    crawl = Crawl(spark, folder)
    quarantine_manifest(crawl, f"{run_folder(spark, 'crawl_scan_union')}/quarantine")
    listed = crawl.listings(start, end).select("uri", "period", "file_seq", "file_id")
    scanned = listed_records(crawl.wet_records, listed, ["record_id", "record_no"])
    return scanned.select("period", "file_seq", "file_id", "record_id", "record_no")


# ---- records and pages -------------------------------------------------------


def parse_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages of every ``conversion`` record, copies included."""
    return rec.parse_pages(Crawl(spark, folder).wet_records)


def dedupe_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record id; re-delivered copies are identical, so any copy serves.

    Surplus copies are found from record ids and row positions alone and
    removed in the scan, so page text is not shuffled (see ``drop_redelivered``).
    """
    return drop_redelivered(Crawl(spark, folder).wet_records, "record_id")


def incomplete_record_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write records that cannot be searched whole (body kept) to a quarantine table.

    Re-delivered copies are dropped first by their row positions, so the
    bodies are written without being shuffled, however many records fail.
    """
    target = f"{run_folder(spark, 'incomplete_record_quarantine')}/quarantine"
    records = drop_redelivered(Crawl(spark, folder).wet_records, "record_id")
    write_table(rec.incomplete_records(records), target)
    return spark.read.parquet(target).select(
        "record_id", "file_path", "url", "content_length", "body_bytes", "reason"
    )


def _conversion_pages(crawl: Crawl) -> DataFrame:
    return crawl.wet_records.where(F.col("warc_type") == "conversion").select(
        "record_id", F.col("target_uri").alias("url"), F.col("body").alias("text")
    )


def filter_mentions(spark: SparkSession, folder: str, list_name: str = "default") -> DataFrame:
    """Record ids and URLs of records mentioning at least one name."""
    crawl = Crawl(spark, folder)
    names = crawl.names(list_name)
    hits = with_mentions(_conversion_pages(crawl), names).select("record_id", "url")
    return hits.dropDuplicates(["record_id"])


def tag_mentions(spark: SparkSession, folder: str, list_name: str = "default") -> DataFrame:
    """Records mentioning names, with their codes and mask; text dropped before the shuffle."""
    crawl = Crawl(spark, folder)
    names = crawl.names(list_name)
    tagged = tag(_conversion_pages(crawl), names).select("record_id", "url", "codes", "mask")
    return tagged.dropDuplicates(["record_id"])


def record_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: rows, records, conversions, incomplete and empty bodies, missing dates, listed."""
    crawl = Crawl(spark, folder)
    records = crawl.wet_records
    is_conv = F.col("warc_type") == "conversion"
    flags = records.select(
        "file_path",
        "record_id",
        is_conv.alias("conv"),
        (is_conv & (utf8_length(F.col("body")) != F.col("content_length"))).alias("incomplete"),
        (F.col("body") == "").alias("empty"),
        F.col("warc_date").isNull().alias("no_date"),
    )
    # Copies of a record are identical, so any copy's flags serve.
    per_record = flags.groupBy("file_path", "record_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("conv").alias("conv"),
        F.max("incomplete").alias("incomplete"),
        F.max("empty").alias("empty"),
        F.max("no_date").alias("no_date"),
    )
    per_file = per_record.groupBy("file_path").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("conv"), 1)).alias("conversions"),
        F.count(F.when(F.col("incomplete"), 1)).alias("incomplete"),
        F.count(F.when(F.col("empty"), 1)).alias("empty_bodies"),
        F.count(F.when(F.col("no_date"), 1)).alias("null_dates"),
    )
    listed_uris = crawl.wet_paths.select(
        F.concat(F.lit(crawl.base), strip_trailing_blanks(F.col("path"))).alias("file_path")
    ).distinct().withColumn("listed", F.lit(True))
    report = per_file.join(listed_uris, "file_path", "left")
    return report.select(
        "file_path", "rows", "records", "conversions", "incomplete", "empty_bodies", "null_dates",
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
    )


# ---- postings and lookups ----------------------------------------------------


POSTINGS = "url string, period string, entity string"


def build_postings(crawl: Crawl, names: NameList, path: str) -> None:
    """Write the postings of all names to ``path``, by period and name and in URL order."""
    postings = explode_postings(mention_index(crawl, names), names)
    periods = [r["period"] for r in crawl.periods().collect()]
    write_postings(postings, path, "period", periods, f"{run_folder(crawl.spark, 'postings')}/staged")


def to_postings(spark: SparkSession, folder: str, list_name: str = "default") -> DataFrame:
    """Explode the index into postings and write them, each period rebuilt whole."""
    crawl = Crawl(spark, folder)
    target = f"{run_folder(spark, 'to_postings')}/postings"
    build_postings(crawl, crawl.names(list_name), target)
    return spark.read.schema(POSTINGS).parquet(target).select("period", "url", "entity")


def lookup_urls(spark: SparkSession, folder: str, full_name: str | None = None,
                period: str | None = None, limit: int | None = None,
                list_name: str = "default", postings: str | None = None) -> DataFrame:
    """URLs filed under one name (the list's first name by default), in key order.

    ``postings`` names a folder written by ``build_postings``. A lookup reads
    only the name's own part of it, never page text. Without it, the postings
    are built first.
    """
    crawl = Crawl(spark, folder)
    names = crawl.names(list_name)
    if postings is None:
        postings = f"{run_folder(spark, 'lookup_urls')}/postings"
        build_postings(crawl, names, postings)
    return lookup(spark.read.schema(POSTINGS).parquet(postings), full_name or names.ordered[0].full_name, period, limit)


def period_url_churn(spark: SparkSession, folder: str, earlier: str = "CC-MAIN-2014-49",
                     later: str = "CC-MAIN-2015-48", list_name: str = "default") -> DataFrame:
    """Per name, indexed URLs in both periods, only the earlier, only the later."""
    crawl = Crawl(spark, folder)
    names = crawl.names(list_name)
    postings = explode_postings(mention_index(crawl, names), names).where(
        F.col("period").isin(earlier, later)
    )
    per_url = postings.groupBy("entity", "url").agg(
        F.max(F.col("period") == F.lit(earlier)).alias("e"),
        F.max(F.col("period") == F.lit(later)).alias("f"),
    )
    per_name = per_url.groupBy(F.col("entity").alias("full_name")).agg(
        F.count(F.when(F.col("e") & F.col("f"), 1)).alias("in_both"),
        F.count(F.when(F.col("e") & ~F.col("f"), 1)).alias("only_earlier"),
        F.count(F.when(~F.col("e") & F.col("f"), 1)).alias("only_later"),
    )
    zeros = spark.createDataFrame(
        [(n.full_name, 0, 0, 0) for n in names.names],
        "full_name string, in_both bigint, only_earlier bigint, only_later bigint",
    )
    return zeros.unionByName(per_name).groupBy("full_name").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("in_both", "only_earlier", "only_later")]
    )


# ---- duplicates and arrival order ------------------------------------------


def duplicate_capture_report(spark: SparkSession, folder: str, list_name: str = "default") -> DataFrame:
    """URLs captured more than once in a period, and whether the captures disagree.

    One scan of the text and one aggregation per (period, url): Spark plans
    the distinct counts as a de-duplication on (key, value) followed by
    map-side-combined counts, so a URL captured millions of times is split
    over many tasks. The winning codes use the index rule (highest
    ``(file_seq, codes)`` among mentioning copies) over the same copies.
    """
    crawl = Crawl(spark, folder)
    names = crawl.names(list_name)
    listed = crawl.listings().select("uri", "period", "file_seq")
    copies = tagged_copies(crawl.wet_records, listed, names, keep_unmentioned=True)
    mentioning = F.col("mask") != 0
    per_url = copies.groupBy("period", "url").agg(
        F.count_distinct("record_id").alias("copies"),
        F.count_distinct(F.coalesce(F.col("codes"), F.lit(""))).alias("code_sets"),
        F.count_distinct("file_path").alias("files"),
        F.max(F.when(mentioning, F.struct("file_seq", "codes"))).alias("winner"),
    )
    return per_url.where(F.col("copies") >= 2).select(
        "period", "url", "copies", "code_sets", "files", F.col("winner.codes").alias("winning_codes")
    )


def late_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Listings whose file arrived after the file of a later listing of the same crawl.

    Arrival per file is one aggregate over the records; the pairs out of order
    are then counted over one row per listed file.
    """
    crawl = Crawl(spark, folder)
    arrivals = crawl.wet_records.groupBy("file_path").agg(F.min("landed_at").alias("landed_at"))
    listed = crawl.listings().select(F.col("uri").alias("file_path"), F.col("period").alias("crawl"),
                                     F.col("file_seq").alias("line_no"))
    timed = stored(listed.join(arrivals, "file_path").select("crawl", "line_no", "landed_at"),
                   f"{run_folder(spark, 'late_file_report')}/arrivals")
    return overtaken_by(timed, "crawl", "line_no", "landed_at")


# ---- approximate sizes -------------------------------------------------------

# Relative standard deviation of the HyperLogLog++ sketches: 1%, so a 5%
# error is five standard deviations away.
APPROX_RSD = 0.01


def approx_distinct_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct page URLs per period, from fixed-size sketches."""
    crawl = Crawl(spark, folder)
    listed = crawl.listings().select("uri", "period")
    pages = crawl.wet_records.where(F.col("warc_type") == "conversion").select(
        "file_path", F.col("target_uri").alias("url")
    )
    matched = listed_records(pages, listed)
    estimate = matched.groupBy("period").agg(
        F.approx_count_distinct("url", APPROX_RSD).cast("double").alias("approx_urls")
    )
    return crawl.periods().join(estimate, "period", "left").select(
        "period", F.coalesce("approx_urls", F.lit(0.0)).alias("approx_urls")
    )


def approx_mentioning_urls(spark: SparkSession, folder: str, list_name: str = "default") -> DataFrame:
    """Estimated distinct URLs per period and name among complete mentioning pages."""
    crawl = Crawl(spark, folder)
    names = crawl.names(list_name)
    copies = tagged_copies(crawl.wet_records, crawl.listings().select("uri", "period", "file_seq"), names)
    postings = explode_postings(copies.select("period", "url", "mask"), names).withColumnRenamed(
        "entity", "full_name"
    )
    grid = crawl.periods().select(
        "period", F.explode(F.array(*[F.lit(n.full_name) for n in names.names])).alias("full_name"),
        F.lit(None).cast("string").alias("url"),
    )
    return grid.unionByName(postings).groupBy("period", "full_name").agg(
        F.approx_count_distinct("url", APPROX_RSD).cast("double").alias("approx_urls")
    )
