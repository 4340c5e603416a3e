"""Indexes and postings that are written once and read by key, and files that arrive out of order."""

from __future__ import annotations

import contextlib
import io
import random
from collections import Counter

from pagetally.functions.sizing import run_folder
from pagetally.operators.inversions import overtaken_by
from pagetally.plans.crawl import Crawl
from pagetally.plans.records import build_postings, lookup_urls, to_postings

INDEX = "period string, url string, codes string, mask long, file_seq long"


def test_lookups_read_written_postings_alone(spark, sf001):
    crawl = Crawl(spark, sf001)
    path = f"{run_folder(spark, 'lookup-test')}/postings"
    build_postings(crawl, crawl.names(), path)
    name = crawl.names().ordered[1].full_name
    found = lookup_urls(spark, sf001, name, "CC-MAIN-2015-48", 20, postings=path)
    expected = sorted({r["url"].encode() for r in to_postings(spark, sf001).collect()
                       if (r["entity"], r["period"]) == (name, "CC-MAIN-2015-48")})[:20]
    assert [r["url"].encode() for r in found.orderBy("rank").collect()] == expected
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        found.explain("formatted")
    filters = next(line for line in plan.getvalue().splitlines() if "PartitionFilters" in line)
    assert name in filters and "CC-MAIN-2015-48" in filters and "wet_records" not in plan.getvalue()


def test_pairs_out_of_order_are_counted(spark):
    draw = random.Random(2)
    rows = list({(draw.choice("ab"), draw.randrange(200)): draw.randrange(60) for _ in range(250)}.items())
    rows = [(group, line, time) for (group, line), time in rows]
    frame = spark.createDataFrame(rows, "crawl string, line_no long, landed_at long")
    late = Counter((g, i, t) for g, i, t in rows for h, j, u in rows if g == h and j > i and u < t)
    found = {tuple(r)[:3]: r["overtaken_by"] for r in overtaken_by(frame, "crawl", "line_no", "landed_at").collect()}
    assert found == late
    assert overtaken_by(frame.limit(0), "crawl", "line_no", "landed_at").collect() == []
