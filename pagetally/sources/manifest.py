"""Crawl manifests: the ordered list of WET files that make up a crawl.

A manifest line is a path relative to the crawl's object store. Its position
(``file_seq``) decides which copy of a page wins, and its segment and stamp
form the ``file_id`` that names the file (base names repeat across
segments, so the base name alone does not identify a file).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetally.functions.text import strip_trailing_blanks

# The segment sits between the last "/segments/" and the last following
# "/wet/"; the stamp between the last "wet/CC-MAIN-" and the last following
# "-ip".
SEGMENT_PATTERN = r"(?s)^.*/segments/(.+)/wet/.*\z"
STAMP_PATTERN = r"(?s)^.*wet/CC-MAIN-(.+)-ip.*\z"


def file_lineage(df: DataFrame, path_col: str = "path") -> DataFrame:
    """Add ``segment``, ``file_id`` and ``valid`` parsed from a manifest path.

    Both parts must parse; otherwise segment and file_id are NULL.
    """
    path = F.col(path_col)
    segment = F.nullif(F.regexp_extract(path, SEGMENT_PATTERN, 1), F.lit(""))
    stamp = F.nullif(F.regexp_extract(path, STAMP_PATTERN, 1), F.lit(""))
    both = segment.isNotNull() & stamp.isNotNull()
    return (
        df.withColumn("segment", F.when(both, segment))
        .withColumn("file_id", F.when(both, F.concat(segment, stamp)))
        .withColumn("valid", F.col("file_id").isNotNull())
    )


def read_manifest_lines(spark: SparkSession, path: str, period: str) -> DataFrame:
    """Read a (possibly gzipped) ``wet.paths`` text file with line positions.

    The whole file is one value, split into lines with ``posexplode``, so
    positions follow the file order exactly. A manifest holds one line per
    crawl file (tens of thousands), so a single value is small.
    """
    text = spark.read.text(path, wholetext=True)
    pieces = F.split(F.col("value"), "\n")
    # A final newline leaves one empty piece that is not a line.
    pieces = F.when(
        F.col("value").endswith("\n"), F.slice(pieces, 1, F.size(pieces) - 1)
    ).otherwise(pieces)
    lines = text.select(F.posexplode(pieces).alias("line_no", "line"))
    return lines.select(
        F.lit(period).alias("crawl"), F.col("line_no").cast("long").alias("line_no"), F.col("line").alias("path")
    )


def manifest(wet_paths: DataFrame, base: str) -> DataFrame:
    """Manifest rows as listings: period, position, stripped path, URI, ids.

    ``wet_paths`` has ``crawl``, ``line_no`` and ``path`` (the raw line).
    """
    rows = wet_paths.select(
        F.col("crawl").alias("period"),
        F.col("line_no").cast("long").alias("file_seq"),
        F.col("path").alias("line"),
        strip_trailing_blanks(F.col("path")).alias("path"),
    )
    rows = rows.withColumn("uri", F.concat(F.lit(base), F.col("path")))
    return file_lineage(rows, "path")


def listings(wet_paths: DataFrame, base: str, start: int = 0, end: int | None = None,
             period: str | None = None) -> DataFrame:
    """Valid manifest rows in the half-open range ``start <= file_seq < end``.

    Positions count from 0 and a path listed twice gives two listings; a
    run resuming after line ``n`` passes ``start = n + 1``.
    """
    rows = manifest(wet_paths, base).where(F.col("valid"))
    if start:
        rows = rows.where(F.col("file_seq") >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col("file_seq") < F.lit(end))
    if period is not None:
        rows = rows.where(F.col("period") == F.lit(period))
    return rows.select("period", "file_seq", "path", "uri", "segment", "file_id")


def manifest_problems(wet_paths: DataFrame, base: str) -> DataFrame:
    """Lines that cannot be read as crawl files, or repeat an earlier path.

    Reasons, first that applies: ``empty``, ``unparsed``, ``repeated`` (a
    valid path already listed on a lower line of the same crawl).
    """
    rows = manifest(wet_paths, base)
    first = (
        rows.where(F.col("valid"))
        .groupBy("period", "path")
        .agg(F.min("file_seq").alias("first_seq"))
    )
    joined = rows.join(first, ["period", "path"], "left")
    reason = (
        F.when(F.col("path") == "", F.lit("empty"))
        .when(~F.col("valid"), F.lit("unparsed"))
        .when(F.col("file_seq") > F.col("first_seq"), F.lit("repeated"))
    )
    return joined.select(
        F.col("period").alias("crawl"),
        F.col("file_seq").alias("line_no"),
        F.col("line"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def batch_listings(rows: DataFrame, files_per_batch: int = 3) -> DataFrame:
    """Group each period's listings, in position order, into batches.

    Batches hold ``files_per_batch`` consecutive listings; the last one of a
    period holds the remainder. ``batch_no`` counts from 1 per period.
    The window runs per period over the manifest only (one row per file).
    """
    order = Window.partitionBy("period").orderBy("file_seq")
    return rows.withColumn(
        "batch_no",
        (F.floor((F.row_number().over(order) - 1) / F.lit(files_per_batch)) + 1).cast("long"),
    )
