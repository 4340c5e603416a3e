"""Crawl objects as bytes: gzipped manifests and WET files, unpacked into lines and records.

An object is a row ``path, content``. The objects of a bucket or folder are read
with ``read_objects``. Unpacking needs Python, as Spark has no function for it;
everything after it is built-in functions.
"""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.functions.text import strip_trailing_blanks

MANIFEST_NAME = "wet.paths.gz"
START = b"WARC/1.0\r\n"
END = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
RECORD_SCHEMA = "path string, is_whole boolean, header string, body binary"
# Records are handed to Spark in portions of about this many bytes.
PORTION_BYTES = 16_000_000
# Objects are unpacked in pieces of this many bytes.
PIECE_BYTES = 1_000_000
# What unpacking raises for an object that is cut off or damaged.
BROKEN = (EOFError, OSError, zlib.error)


def read_objects(spark: SparkSession, base: str) -> DataFrame:
    """All objects under ``base``, with paths relative to it."""
    return _relative(spark.read.format("binaryFile").option("recursiveFileLookup", True).load(base), base)


def stream_objects(spark: SparkSession, base: str, files_per_trigger: int | None = None) -> DataFrame:
    """The objects under ``base`` as a stream of whole files, oldest first, as ``read_objects`` gives them."""
    reader = spark.readStream.format("binaryFile").option("recursiveFileLookup", True).schema(FILE_SCHEMA)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return _relative(reader.load(base), base)


def _relative(files: DataFrame, base: str) -> DataFrame:
    name = base.rstrip("/").split("://")[-1].strip("/") + "/"
    return files.select(
        F.substring_index("path", name, -1).alias("path"), F.col("modificationTime").alias("landed_at"), "content")


def pieces(content: pa.Buffer) -> Iterator[bytes]:
    """Unpack all gzip members piece by piece. Raises one of ``BROKEN`` unless they unpack to their end."""
    if not content.size:
        raise EOFError("an empty object has no gzip member")
    with gzip.GzipFile(fileobj=pa.BufferReader(content)) as file:
        while piece := file.read(PIECE_BYTES):
            yield piece


def unpacks(content: pa.Buffer) -> bool:
    """Whether all members unpack to their end; only one piece is held at a time."""
    try:
        return all(map(bool, pieces(content)))
    except BROKEN:
        return False


def split_records(parts: Iterable[bytes]) -> Iterator[bytes]:
    """The records of an unpacked WET file that comes in pieces, without the separators around them.

    Only the record being read is held. A separator may lie across two
    pieces, so the last bytes of each piece are searched again with the next.
    """
    separator = END + START
    held, rest, start = [], b"", START
    for part in parts:
        first, *others = (rest + part).split(separator)
        for other in others:
            yield b"".join([*held, first]).removeprefix(start)
            held, first, start = [], other, b""
        cut = max(len(first) - len(separator) + 1, 0)
        held.append(first[:cut])
        rest = first[cut:]
    yield b"".join([*held, rest]).removeprefix(start).removesuffix(END)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Objects are unpacked twice: first to see that they are whole, so that no page of a broken one gets out."""
    for batch in batches:
        for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            buffer = content.as_buffer() or pa.py_buffer(b"")
            if not unpacks(buffer):
                yield pa.RecordBatch.from_pylist([{"path": path, "is_whole": False}], schema=ARROW_SCHEMA)
                continue
            rows, held = [], 0
            for record in split_records(pieces(buffer)):
                header, _, body = record.partition(END)
                rows.append({"path": path, "is_whole": True, "header": header.decode("utf-8", "replace"), "body": body})
                held += len(record)
                if held > PORTION_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema=ARROW_SCHEMA)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=ARROW_SCHEMA)


ARROW_SCHEMA = pa.schema(
    [("path", pa.string()), ("is_whole", pa.bool_()), ("header", pa.string()), ("body", pa.binary())])


def file_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every record of WET files ``file_path, content``, gzipped or plain; a damaged file fails the read."""
    for batch in batches:
        for path, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            parts = pieces(pa.py_buffer(content)) if content.startswith(GZIP_MAGIC) else [content]
            rows, held = [], 0
            for record in chain(split_records(parts), [None]):
                if record is not None:
                    rows.append(record)
                    held += len(record)
                if record is None or held > PORTION_BYTES:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([path] * len(rows), pa.string()), pa.array(rows, pa.binary())],
                        ["file_path", "value"])
                    rows, held = [], 0


def is_manifest(path: str = "path"):
    return F.col(path).endswith(f"/{MANIFEST_NAME}")


def object_pages(objects: DataFrame) -> DataFrame:
    """Pages of the WET objects: ``path, is_whole, url, text``.

    A page is a ``conversion`` record with a URL whose body has exactly its
    declared length. An object that doesn't unpack to its end gives one row
    with ``is_whole = false`` and no page. Invalid UTF-8 is replaced.
    """
    records = objects.where(~is_manifest()).select("path", "content").mapInArrow(_records, RECORD_SCHEMA)
    header = F.col("header")
    length = F.regexp_extract(header, r"(?:^|\r\n)Content-Length: ([0-9]+)(?:\r\n|\z)", 1).try_cast("long")
    is_page = (
        header.rlike(r"(?:^|\r\n)WARC-Type: conversion(?:\r\n|\z)")
        & header.rlike(r"(?:^|\r\n)WARC-Target-URI: ")
        & (F.octet_length("body") == length)
    )
    return records.where(~F.col("is_whole") | is_page).select(
        "path", "is_whole",
        F.regexp_extract(header, r"(?:^|\r\n)WARC-Target-URI: ([^\r\n]*)", 1).alias("url"),
        F.make_valid_utf8(F.col("body").cast("string")).alias("text"),
    )


def manifest_texts(objects: DataFrame) -> DataFrame:
    """The manifest objects, unpacked: ``path, value``; the value is NULL where one doesn't unpack to its end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffers = [content.as_buffer() or pa.py_buffer(b"") for content in batch.column(1)]
            texts = [b"".join(pieces(b)).decode("utf-8", "replace") if unpacks(b) else None for b in buffers]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["path", "value"])

    return objects.where(is_manifest()).select("path", "content").mapInArrow(run, "path string, value string")


def object_listings(manifests: DataFrame, objects: DataFrame) -> DataFrame:
    """Lines of the manifests (``manifest_texts``): ``period, file_seq, path, is_stored``.

    The period is the manifest's folder, ``file_seq`` the line from 0. A line
    that names no WET object of ``objects`` has ``is_stored = false``.
    """
    lines = manifests.where("value is not null").select(
        F.element_at(F.split("path", "/"), -2).alias("period"),
        F.posexplode(F.split(F.regexp_replace("value", r"\n\z", ""), "\n")).alias("file_seq", "line"),
    ).select("period", F.col("file_seq").cast("long"), strip_trailing_blanks(F.col("line")).alias("path"))
    stored = objects.where(~is_manifest()).select("path", F.lit(True).alias("is_stored")).distinct()
    return lines.join(stored, "path", "left").select(
        "period", "file_seq", "path", F.coalesce("is_stored", F.lit(False)).alias("is_stored"))
