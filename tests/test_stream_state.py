"""Streams keep their state in few parts and add few files per trigger, with the same results."""

from __future__ import annotations

import os
from urllib.parse import urlparse

import pytest

from pagetally.functions.dictionary import NameList
from pagetally.functions.sizing import run_folder
from pagetally.streaming import alerts
from pagetally.streaming.quarantine import stream_quarantine

RECORD = ("record_id long, file_path string, warc_type string, target_uri string, content_length long, body string,"
          " landed_at timestamp")
NAMES = NameList.of(["Ann Lee", "Bo Roe"])


@pytest.fixture
def crawl(spark):
    """Made-up pages of two files: 'u0' loses a name in the second one, and one body is cut short."""
    rows = [(i, "f0", "conversion", f"u{i}", 7, "Ann Lee", None) for i in range(60)]
    rows += [(90, "f1", "conversion", "u0", 6, "Bo Roe", None), (91, "f1", "conversion", "u1", 9, "Bo Roe", None)]
    run = run_folder(spark, "state-test")
    frame = spark.createDataFrame(rows, RECORD)
    frame.repartition("file_path").write.parquet(f"{run}/records")
    listings = spark.createDataFrame([("f0", "C1", 0), ("f1", "C1", 1)], "uri string, period string, file_seq long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    yield run, frame.schema, listings
    assert spark.conf.get("spark.sql.shuffle.partitions") == "60"
    spark.conf.set("spark.sql.shuffle.partitions", before)


def _parts(spark, run) -> int:
    state = urlparse(f"{run}/checkpoint/state/0").path
    found = sum(part.isdigit() for part in os.listdir(state))
    assert 0 < found <= spark.sparkContext.defaultParallelism
    return found


def test_quarantine(spark, crawl):
    run, schema, _ = crawl
    stream_quarantine(spark, f"{run}/records", schema, f"{run}/out", f"{run}/checkpoint", 1)
    assert [r["record_id"] for r in spark.read.parquet(f"{run}/out").collect()] == [91]
    _parts(spark, run)


@pytest.mark.parametrize("folders", [1, 16])
def test_alerts_are_read_once_in_a_run(spark, crawl, monkeypatch, folders):
    run, schema, listings = crawl
    reads, read = [], alerts.read_alerts
    monkeypatch.setattr(alerts, "FOLDERS", folders)
    monkeypatch.setattr(alerts, "read_alerts", lambda *args: reads.append(args) or read(*args))
    args = (spark, f"{run}/records", schema, listings, NAMES, f"{run}/out")
    alerts.stream_alerts(*args, f"{run}/checkpoint", 1)
    assert len(reads) == 1
    alerts.stream_alerts(*args, f"{run}/new", 1)
    found = [(r["url"], r["full_name"]) for r in read(spark, f"{run}/out").collect()]
    assert len(found) == 61 and set(found) == {("u0", "Bo Roe"), *((f"u{i}", "Ann Lee") for i in range(60))}
