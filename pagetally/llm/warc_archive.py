"""Web archives: write pages as WARC records, read them back by verified boundaries.

Payloads may hold text that looks like a record. So a reader can't trust the
magic line alone: tasks note each place that could start a record and where
its declared length says the next one starts. Pointer jumping from the start
of each file then keeps only the places that the chain of lengths reaches.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from pagetally.functions.sizing import run_folder
from pagetally.llm.batches import add_columns

MAGIC = "WARC/1.1\r\n"
GAP = "\r\n\r\n"
LEAST_REPEATED = 1000  # bytes; smaller payloads are always stored
RECORDS_PER_FILE = 5_000


def _size(text: Column) -> Column:
    return F.octet_length(text).cast("long")


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html") -> None:
    """Write one record per page to WARC files in ``path``, a new folder.

    A NULL payload counts as empty. Of equal payloads of at least
    ``LEAST_REPEATED`` bytes, the page with the largest id stores it as a
    ``response``; the others are ``revisit`` records that refer to it.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = pages.select(
        F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("key"),
        F.regexp_replace(F.coalesce(url_col, F.lit("")), r"[\r\n]", "").alias("url"),
        payload.alias("payload"), F.sha1(payload.cast("binary")).alias("sha1"),
        _size(payload).alias("bytes"),
    )
    # Only payloads that really occur twice; the join with them needs no copy of the others.
    repeated = (
        rows.where(F.col("bytes") >= LEAST_REPEATED).groupBy("sha1")
        .agg(F.max("key").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    folder = f"{path}-repeated"
    repeated.write.parquet(folder)
    joined = rows.join(pages.sparkSession.read.parquet(folder), "sha1", "left")
    revisit = (F.col("first") != F.col("key")) & (F.col("bytes") >= LEAST_REPEATED)
    revisit = F.coalesce(revisit, F.lit(False))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("bytes").cast("string"), F.lit(GAP),
    )
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    head = F.concat(
        F.lit(MAGIC + "WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce("id", F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.col("url"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("sha1"),
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                  "\r\nWARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(">"),
        )).otherwise(F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        _size(block).cast("string"), F.lit(GAP),
    )
    # The writer puts the gap that ends a record after each row.
    joined.select(F.concat(head, block)).write.option("lineSep", GAP).option(
        "maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_record(record: bytes) -> tuple:
    """Header fields, declared length of the record with its gap, and size and digest of its payload.

    ``record`` starts after the magic line. Without a header that declares a
    length, all values are None.
    """
    head, gap, rest = record.partition(GAP.encode())
    fields = {}
    for line in head.split(b"\r\n"):
        name, _, value = line.partition(b":")
        fields[name.strip().lower()] = value.strip().decode("utf-8", "replace")
    size = fields.get(b"content-length", "")
    if not gap or not (size.isascii() and size.isdigit()) or len(size) > 15:
        return (None,) * len(RECORD_FIELDS)
    http, _, payload = rest[: int(size)].partition(GAP.encode())
    kind = fields.get(b"warc-type")
    if kind == "revisit":  # its own block has no payload; both facts stand in the headers
        found = re.search(rb"(?i)\nContent-Length: *([0-9]{1,15})", http)
        count = int(found[1]) if found else None
        digest = fields.get(b"warc-payload-digest", "").removeprefix("sha1:")
    else:
        count, digest = len(payload), hashlib.sha1(payload).hexdigest()
    return (len(MAGIC) + len(head) + len(GAP) + int(size) + len(GAP), kind,
            fields.get(b"warc-record-id"), fields.get(b"warc-refers-to"), count, digest)


RECORD_FIELDS = T.StructType([
    T.StructField("length", T.LongType()), T.StructField("record_type", T.StringType()),
    T.StructField("record_id", T.StringType()), T.StructField("refers_to", T.StringType()),
    T.StructField("payload_bytes", T.LongType()), T.StructField("payload_digest", T.StringType()),
])


def parse_records(rows: DataFrame) -> DataFrame:
    """Replace the column ``value`` by the parsed fields."""
    def start():
        def compute(values: list) -> list:
            columns = list(zip(*map(parse_record, values))) or [[]] * len(RECORD_FIELDS)
            kinds = [to_arrow_type(f.dataType) for f in RECORD_FIELDS]
            return [pa.array(c, k) for c, k in zip(columns, kinds)]

        return compute

    return add_columns(rows, "value", RECORD_FIELDS, start, drop=["value"])


def read_candidates(spark: SparkSession, path: str) -> DataFrame:
    """Every place in the archives of ``path`` where the magic line occurs, in any split of a file.

    ``place`` gives the order in a file and ``bytes`` the distance to the next
    place. The text before a file's first magic line counts as a place too.
    """
    rows = spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        (F.octet_length("value") + len(MAGIC)).cast("long").alias("bytes"),
        F.col("value").cast("binary").alias("value"),
    )
    return parse_records(rows)


def reachable(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Which places the chain of lengths reaches from the first one, by pointer jumping.

    In each round every place learns the place twice as many records ahead,
    and the marks spread that far.
    """
    count = len(starts)
    ends = starts + np.where(np.isnan(lengths), -1, lengths).astype(np.int64)
    ahead = np.minimum(np.searchsorted(starts, ends), count)
    sound = (ahead < count) & (ends > starts)
    ahead = np.where(sound & (starts[np.minimum(ahead, count - 1)] == ends), ahead, count)
    ahead = np.append(ahead, count)  # the last entry stands for the end of the file
    marked = np.zeros(count + 1, bool)
    marked[0] = True
    while not (ahead == count).all():
        marked[ahead[marked]] = True
        ahead = ahead[ahead]
    return marked[:-1]


def verify_chain(places: pd.DataFrame) -> pd.DataFrame:
    """The records of one file: the reachable places that declare a length."""
    places = places.sort_values(["split", "place"], ignore_index=True)
    # A row of text starts after its magic line, so its record starts one magic line earlier.
    places["offset"] = places["bytes"].cumsum() - places["bytes"] - len(MAGIC)
    places = places[places["offset"] >= 0]
    if not len(places):
        return places
    starts = places["offset"].to_numpy()
    kept = reachable(starts, places["length"].to_numpy(float)) & places["length"].notna().to_numpy()
    whole = places["length"] <= places["bytes"]
    return places.assign(whole=whole)[kept]


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The true records of all archives in ``path``, with size and digest of their payloads.

    Records whose payload holds the magic line were cut there by the first
    reading; they are read again from their place in the file.
    """
    places = read_candidates(spark, path)
    fields = places.drop("split", "place", "bytes").schema
    schema = T.StructType([*places.schema, T.StructField("offset", T.LongType()),
                           T.StructField("whole", T.BooleanType())])
    folder = f"{path}-records"
    places.groupBy("file").applyInPandas(verify_chain, schema).write.parquet(folder)
    records = spark.read.parquet(folder)
    cut = records.where(~F.col("whole")).select("file", "offset", "length")
    files = [r[0] for r in cut.select("file").distinct().collect()]  # names of files only
    result = records.where("whole").select(*fields.names)
    if files:
        contents = spark.read.format("binaryFile").load(files).select(
            F.col("_metadata.file_path").alias("file"), "content")
        skip = len(MAGIC)
        pieces = contents.join(cut, "file").select("file", F.expr(
            f"substring(content, cast(offset + {skip + 1} as int), cast(length - {skip} as int))"
        ).alias("value"))
        result = result.unionByName(parse_records(pieces).select(*fields.names))
    return result


def page_archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives and return what the archives say of each."""
    path = run_folder(spark, "warc")
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    write_archive(pages, path)

    def page(uri: str) -> Column:
        return F.regexp_extract(uri, "<urn:page:(-?[0-9]+)>", 1).try_cast("long")

    return read_archive(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"),
    )
