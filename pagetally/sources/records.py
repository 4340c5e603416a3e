"""WET records: reading raw WARC text files and turning records into pages.

Two inputs are supported:

* a table of already-split records (``record_id, file_path, record_no,
  warc_type, target_uri, warc_date, content_length, body, landed_at``), and
* raw WET files.

Raw files are split in one of two framings. ``warc`` splits on the record
boundary ``\\r\\n\\r\\nWARC/1.0\\r\\n``, parses the header, and takes exactly
``Content-Length`` bytes of body, flagging bodies that end early. ``raw``
splits on ``WARC-Target-URI: `` only, for compatibility with indexes built
that way: a record's key is its first line (trailing ``\\r`` kept) and the searched text includes the
headers and the start of the next record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.functions.text import utf8_length
from pagetally.sources.objects import file_records

RAW_DELIMITER = "WARC-Target-URI: "
FRAMINGS = ("warc", "raw")


def read_wet_files(spark: SparkSession, paths, mode: str = "warc") -> DataFrame:
    """Split WET files (gzip or plain) into multi-line records.

    Returns ``value`` (the record text, bytes kept as read) and ``file_path``.
    Gzip files are unsplittable, so each file is one task; many files spread
    over all cores. In ``warc`` mode the separator at the file's end is taken
    off too, which Spark's text source can't tell from the end of a body.
    """
    if mode not in FRAMINGS:
        raise ValueError(f"mode must be one of {FRAMINGS}")
    if isinstance(paths, str):
        paths = [paths]
    path = F.col("_metadata.file_path").alias("file_path")
    if mode == "raw":
        return spark.read.option("lineSep", RAW_DELIMITER).text(list(paths)).select("value", path)
    files = spark.read.format("binaryFile").load(list(paths)).select(path, "content")
    records = files.mapInArrow(file_records, "file_path string, value binary")
    return records.select(F.col("value").cast("string").alias("value"), "file_path")


def _header_field(header, name: str):
    return F.nullif(F.regexp_extract(header, rf"(?m)^{name}: (.*)$", 1), F.lit(""))


def frame_pages(raw: DataFrame, mode: str = "warc") -> DataFrame:
    """Turn split records into pages: ``url, text, body_bytes, is_complete``.

    ``warc``: only ``conversion`` records are pages; the body is cut to its
    declared byte length, and a record whose text is shorter or longer than that is
    kept with ``is_complete = false``. Fragments without a header are
    dropped. ``raw``: every record is a page keyed by its first line, the
    whole record text is searched, and completeness is not known (true).
    """
    value = F.col("value")
    if mode == "raw":
        return raw.select(
            "file_path",
            F.substring_index(value, "\n", 1).alias("url"),
            value.alias("text"),
            utf8_length(value).alias("body_bytes"),
            F.lit(True).alias("is_complete"),
        )
    if mode != "warc":
        raise ValueError(f"mode must be one of {FRAMINGS}")
    split_at = F.instr(value, "\r\n\r\n")
    framed = raw.where(split_at > 0).select(
        "file_path",
        F.expr("substring(value, 1, instr(value, '\\r\\n\\r\\n') - 1)").alias("header"),
        value.cast("binary").alias("bytes"),
    )
    # The body starts after the header's bytes and the blank line (4 bytes).
    framed = framed.select(
        "file_path", "header", F.expr("substring(bytes, octet_length(header) + 5)").alias("rest")
    )
    length = _header_field(F.col("header"), "Content-Length").cast("long")
    framed = framed.select(
        "file_path",
        _header_field(F.col("header"), "WARC-Type").alias("warc_type"),
        _header_field(F.col("header"), "WARC-Target-URI").alias("url"),
        length.alias("content_length"),
        "rest",
    ).where(F.col("warc_type").isNotNull())
    body = F.expr("substring(rest, 1, cast(content_length as int))")
    return framed.where(F.col("warc_type") == "conversion").select(
        "file_path",
        "url",
        F.make_valid_utf8(body.cast("string")).alias("text"),
        F.octet_length(body).cast("long").alias("body_bytes"),
        F.coalesce(F.octet_length("rest") == F.col("content_length"), F.lit(False)).alias("is_complete"),
    )


def parse_pages(records: DataFrame) -> DataFrame:
    """Pages of a record table: one row per ``conversion`` record, copies kept.

    ``url`` is the target URI unchanged (NULL kept); a page is complete when
    the body's UTF-8 byte length equals the declared content length.
    """
    body_bytes = utf8_length(F.col("body"))
    return records.where(F.col("warc_type") == "conversion").select(
        "record_id",
        "file_path",
        F.col("target_uri").alias("url"),
        F.col("body").alias("text"),
        body_bytes.alias("body_bytes"),
        (body_bytes == F.col("content_length")).alias("is_complete"),
    )


def match_listings(records: DataFrame, listed: DataFrame) -> DataFrame:
    """Attach each record to every listing of its file (bag semantics).

    ``listed`` has ``uri, period, file_seq`` and possibly more columns; a
    path listed twice yields the file's records twice. The join is an
    equi-join on the file location; the caller decides on broadcast.
    """
    return records.join(listed.withColumnRenamed("uri", "file_path"), "file_path")


def incomplete_records(records: DataFrame) -> DataFrame:
    """``conversion`` records that cannot be searched as whole pages.

    Reasons, first that applies: ``no_uri``, ``short_body``, ``long_body``.
    The body is kept so the rows can be written to a quarantine table.
    Pass records with one row per ``record_id`` (``drop_redelivered``
    removes re-delivered copies without shuffling bodies); a row is kept
    per input row.
    """
    body_bytes = utf8_length(F.col("body"))
    reason = (
        F.when(F.col("target_uri").isNull(), F.lit("no_uri"))
        .when(body_bytes < F.col("content_length"), F.lit("short_body"))
        .when(body_bytes > F.col("content_length"), F.lit("long_body"))
    )
    failing = records.where(F.col("warc_type") == "conversion").select(
        "record_id",
        "file_path",
        F.col("target_uri").alias("url"),
        "content_length",
        body_bytes.alias("body_bytes"),
        reason.alias("reason"),
        "body",
    ).where(F.col("reason").isNotNull())
    return failing
