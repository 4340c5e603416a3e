"""Index loads: replacing one load, URL order in files, and resuming a stopped run."""

from __future__ import annotations

import os
import shutil
import tempfile
from datetime import datetime

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pagetally.functions.sizing import run_folder
from pagetally.sinks.writers import read_loads, read_text_lines, write_loads, write_summary_csv


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rerun_without_pages_clears_its_load_only(spark):
    store = f"{run_folder(spark, 'clear-test')}/index"
    rows = spark.createDataFrame(
        [("http://a.example/", "A", 1, 0, "p", "one"), ("http://b.example/", "A", 1, 1, "p", "two")],
        "url string, codes string, mask long, file_seq long, period string, load_id string")
    write_loads(rows, store)
    write_loads(rows.limit(0), store, rows.where("load_id = 'one'"))
    assert [r["url"] for r in read_loads(spark, store).collect()] == ["http://b.example/"]


def test_load_written_without_ranges_is_sorted_and_replaced_as_a_whole(spark):
    store = f"{run_folder(spark, 'direct-test')}/index"
    rows = spark.createDataFrame([(f"u{i * 7 % 50:02}", "A", 1, i, "p", "one") for i in range(50)],
                                 "url string, codes string, mask long, file_seq long, period string, load_id string")
    write_loads(rows.repartition(3), store, by_range=False)
    files = read_loads(spark, store).groupBy(F.input_file_name()).agg(F.collect_list("url").alias("urls")).collect()
    assert sum(len(f["urls"]) for f in files) == 50 and all(f["urls"] == sorted(f["urls"]) for f in files)
    write_loads(rows.where("file_seq < 3"), store, by_range=False)
    assert {r["url"] for r in read_loads(spark, store).collect()} == {"u00", "u07", "u14"}


def test_summary_lines_hold_labels_as_they_are(spark):
    target = f"{run_folder(spark, 'csv-test')}/summary"
    counts = spark.createDataFrame([("p", 1, 'Ann "Q" Lee', 3), ("p", 2, " Bo ", 0), ("p", 3, '"Cy"', 1)],
                                   "period string, ordinal int, label string, count long")
    write_summary_csv(counts, target)
    lines = [r["line"] for r in read_text_lines(spark, target).orderBy("line_no").collect()]
    assert lines == ["Candidate,count", 'Ann "Q" Lee,3', " Bo ,0", '"Cy",1']
