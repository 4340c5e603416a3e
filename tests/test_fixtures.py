"""Operator behaviour on small inputs built here, with hand-checked expectations.

All names, URLs and page texts below are made up for the tests.
"""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pagetally.functions.dictionary import NameList
from pagetally.functions.sizing import run_folder
from pagetally.operators.index import lookup_urls, merge_index, rank_within, ranked_urls, to_postings
from pagetally.operators.mentions import decode_codes, with_mentions
from pagetally.operators.summary import combination_counts, mention_counts, pair_counts, summary_report
from pagetally.plans.framing import framed_records, mention_summary_of_pages
from pagetally.plans.crawl import Crawl
from pagetally.plans.reports import period_summary, with_ratio
from pagetally.sinks.writers import write_summary_csv
from pagetally.sources import manifest as mf
from pagetally.sources import sheets as sh

CANDIDATES = NameList.of(
    ["Donald Trump", "Hillary Clinton", "Ted Cruz", "Bernie Sanders"],
    short_names=["Trump", "Clinton", "Cruz", "Sanders"],
)
POWER_SET_COUNTS = [64, 68, 76, 92, 36, 40, 48, 42, 50, 54, 22, 26, 28, 29, 15]


@pytest.fixture(scope="module")
def power_set(spark):
    """m pages naming the names of mask m, for m in 1..15, plus five empty pages."""
    rows = []
    for m in range(1, 16):
        text = " and ".join(n.full_name for n in CANDIDATES.names if m & n.bit)
        rows += [(f"http://p.example/{m:02d}/{j:02d}", text) for j in range(m)]
    rows += [(f"http://p.example/00/{j:02d}", "") for j in range(5)]
    return spark.createDataFrame(rows, "url string, text string")


def test_power_set_report(power_set):
    tagged = power_set.select("url", CANDIDATES.mask_of_text(F.col("text")).alias("mask"))
    report = summary_report(tagged, CANDIDATES).orderBy("ordinal").collect()
    assert [r["count"] for r in report] == POWER_SET_COUNTS
    assert [r["label"] for r in report][:5] == [
        "Donald Trump", "Hillary Clinton", "Ted Cruz", "Bernie Sanders", "Trump-Clinton",
    ]
    assert report[-1]["label"] == "Trump-Clinton-Cruz-Sanders"


def test_empty_index_gives_all_zero_rows(spark):
    empty = spark.createDataFrame([], "url string, mask bigint")
    report = summary_report(empty, CANDIDATES).collect()
    assert len(report) == 15 and all(r["count"] == 0 for r in report)


def test_singles_pairs_and_sizes(power_set):
    tagged = power_set.select(
        F.lit("2015").alias("period"), "url", CANDIDATES.mask_of_text(F.col("text")).alias("mask")
    )
    singles = mention_counts(tagged, CANDIDATES, ["period"]).orderBy("position").collect()
    assert [r["pages"] for r in singles] == POWER_SET_COUNTS[:4]
    pairs = pair_counts(tagged, CANDIDATES, ["period"]).orderBy("ordinal").collect()
    assert [r["ordinal"] for r in pairs] == [1, 2, 3, 4, 5, 6]
    assert [r["count"] for r in pairs] == POWER_SET_COUNTS[4:10]
    big = combination_counts(tagged, CANDIDATES, ["period"], {3, 4}).orderBy("ordinal").collect()
    assert [r["ordinal"] for r in big] == [11, 12, 13, 14, 15]


def test_postings_and_lookup(power_set):
    index = with_mentions(power_set, CANDIDATES).select(F.lit("2015").alias("period"), "url", "mask")
    postings = to_postings(index, CANDIDATES)
    assert postings.count() == 300
    cruz = lookup_urls(postings, "Ted Cruz")
    assert cruz.count() == 76
    top = [r["url"][-5:] for r in lookup_urls(postings, "Ted Cruz", limit=5).orderBy("rank").collect()]
    assert top == ["04/00", "04/01", "04/02", "04/03", "05/00"]
    assert lookup_urls(postings, "Nobody Known").count() == 0


def test_decode_codes(spark):
    df = spark.createDataFrame([("DHB",), ("BD",), ("DD",), ("X",), (None,)], "codes string")
    decoded = {r["codes"]: r["mask"] for r in decode_codes(df, CANDIDATES).collect()}
    assert decoded == {"DHB": 11, "BD": 9, "DD": 1, "X": 0, None: 0}


def test_keys_sort_by_utf8_bytes(spark):
    keys = ["\U0001F600", "a/2", "\uFF5E", "B", "a/10", "\u00e9", "a"]
    df = spark.createDataFrame([(k,) for k in keys], "url string")
    ranked = [r["url"] for r in ranked_urls(df).orderBy("rank").collect()]
    assert ranked == ["B", "a", "a/10", "a/2", "\u00e9", "\uFF5E", "\U0001F600"]


def test_rank_within_groups(spark):
    rows = [("p1", f"u{i:03d}") for i in range(50)] + [("p2", f"v{i:03d}") for i in range(7)]
    df = spark.createDataFrame(rows, "period string, url string").repartition(5)
    ranked = {(r["period"], r["url"]): r["rank"] for r in rank_within(df, ["period"], "url").collect()}
    assert ranked[("p1", "u000")] == 1 and ranked[("p1", "u049")] == 50
    assert ranked[("p2", "v006")] == 7
    assert sorted(v for (p, _), v in ranked.items() if p == "p1") == list(range(1, 51))


def test_merge_replaces_and_ignores_unmentioned(spark):
    copies = [
        ("2015", "a", 1, "DH", 3), ("2015", "a", 2, "T", 4),
        ("2015", "b", 1, "B", 8),
        ("2015", "c", 2, "D", 1), ("2015", "c", 2, "H", 2),
        ("2015", "a#top", 1, "D", 1),
        ("2014", "a", 9, "B", 8),
    ]
    schema = "period string, url string, file_seq bigint, codes string, mask bigint"
    expected = {("2015", "a"): "T", ("2015", "b"): "B", ("2015", "c"): "H", ("2015", "a#top"): "D", ("2014", "a"): "B"}
    for order in (copies, list(reversed(copies)), copies + copies):
        merged = merge_index(spark.createDataFrame(order, schema))
        assert {(r["period"], r["url"]): r["codes"] for r in merged.collect()} == expected


def test_manifest_lineage(spark):
    lines = [
        (f"crawl/CC-MAIN-2015-48/segments/100{i // 4}.5/wet/CC-MAIN-20151124000000-{i % 4:05d}-ip-host.warc.wet.gz",)
        for i in range(8)
    ] + [("junk",)]
    paths = spark.createDataFrame(
        [("CC-MAIN-2015-48", i, p) for i, (p,) in enumerate(lines)], "crawl string, line_no bigint, path string"
    )
    rows = {r["file_seq"]: r for r in mf.manifest(paths, "s3a://bucket/").collect()}
    assert rows[0]["file_id"] == "1000.520151124000000-00000"
    assert rows[7]["file_id"] == "1001.520151124000000-00003"
    assert rows[8]["file_id"] is None and not rows[8]["valid"]
    assert [r["file_seq"] for r in mf.listings(paths, "s3a://bucket/", 2, 5).orderBy("file_seq").collect()] == [2, 3, 4]
    assert mf.listings(paths, "s3a://bucket/", 1).count() == 7
    batches = mf.batch_listings(mf.listings(paths, "s3a://bucket/", 1)).groupBy("batch_no").count()
    assert sorted(r["count"] for r in batches.collect()) == [1, 3, 3]


def _warc_record(uri, body: bytes, warc_type="conversion") -> bytes:
    header = "WARC/1.0\r\n" f"WARC-Type: {warc_type}\r\n"
    if uri:
        header += f"WARC-Target-URI: {uri}\r\n"
    header += "WARC-Date: 2015-11-25T00:00:00Z\r\nContent-Type: text/plain\r\n"
    header += f"Content-Length: {len(body)}\r\n\r\n"
    return header.encode() + body + b"\r\n\r\n"


EDGE_BODIES = {
    "01": b"Donald Trump and Donald Trump",
    "02": b"Bernie Sanders met Ted Cruz",
    "03": b"donald trump, DONALD TRUMP, Trump",
    "04": "Hillary\nClinton, Hillary  Clinton, Hillary\u00a0Clinton".encode(),
    "05": b"McDonald Trumpet",
    "06": b"",
    "07": "one\r\n\r\ncaf\u00e9 Hillary Clinton".encode(),
    "08": b"see WARC-Target-URI: http://ghost.example/\nTed Cruz",
    "09": b"quote\r\nWARC/1.0\r\nBernie Sanders",
    "10": b"\xff\xfe Ted Cruz",
    "11": b"Bernie Sanders, Ted Cruz, Hillary Clinton, Donald Trump",
}
WARC_CODES = {"01": "D", "02": "TB", "05": "D", "07": "H", "08": "T", "09": "B", "10": "T", "11": "DHTB"}


@pytest.fixture(scope="module")
def wet_file():
    """A made-up WET file: a preamble and eleven records, each its own gzip member."""
    folder = tempfile.mkdtemp(prefix="pagetally-wet-")
    path = os.path.join(folder, "edge.warc.wet.gz")
    with open(path, "wb") as out:
        out.write(gzip.compress(_warc_record(None, b"description: Ted Cruz", "warcinfo")))
        for nn, body in EDGE_BODIES.items():
            out.write(gzip.compress(_warc_record(f"http://e.example/{nn}", body)))
    return path


def test_warc_framing(spark, wet_file):
    pages = framed_records(spark, wet_file, "warc")
    found = {
        r["url"]: r["codes"]
        for r in with_mentions(pages, CANDIDATES).select("url", "codes").collect()
    }
    assert found == {f"http://e.example/{k}": v for k, v in WARC_CODES.items()}
    report = mention_summary_of_pages(
        pages.withColumn("period", F.lit("2015")).withColumn("file_seq", F.lit(0).cast("long")),
        CANDIDATES,
        pages.sparkSession.createDataFrame([("2015",)], "period string"),
    ).orderBy("ordinal").collect()
    assert [r["count"] for r in report] == [3, 2, 4, 3, 1, 1, 1, 1, 1, 2, 1, 1, 1, 1, 1]


def test_a_last_record_cut_by_four_bytes_is_incomplete(spark):
    folder = tempfile.mkdtemp(prefix="pagetally-wet-")
    whole = _warc_record("http://e.example/1", b"Ted Cruz spoke") + _warc_record("http://e.example/2", b"Ted Cruz left")
    cut = whole.removesuffix(b"left\r\n\r\n") + b"\r\n\r\n"
    for name, data in {"whole": whole, "cut": cut, "gzipped": gzip.compress(cut)}.items():
        with open(os.path.join(folder, name), "wb") as out:
            out.write(data)
    found = {(r["file_path"].split("/")[-1], r["url"][-1]): r["is_complete"]
             for r in framed_records(spark, folder, "warc").collect()}
    assert found == {("whole", "1"): True, ("whole", "2"): True, ("cut", "1"): True, ("cut", "2"): False,
                     ("gzipped", "1"): True, ("gzipped", "2"): False}


def test_raw_framing_keys_by_first_line(spark, wet_file):
    pages = framed_records(spark, wet_file, "raw")
    tagged = {r["url"]: r["codes"] for r in with_mentions(pages, CANDIDATES).select("url", "codes").collect()}
    assert tagged["WARC/1.0\r"] == "T"
    assert tagged["http://e.example/01\r"] == "D"
    assert tagged["http://ghost.example/"] == "T"
    report = mention_summary_of_pages(
        pages.withColumn("period", F.lit("2015")).withColumn("file_seq", F.lit(0).cast("long")),
        CANDIDATES,
        spark.createDataFrame([("2015",)], "period string"),
    ).orderBy("ordinal").collect()
    assert [r["count"] for r in report] == [3, 2, 5, 3, 1, 1, 1, 1, 1, 2, 1, 1, 1, 1, 1]


def test_wide_sheet_unpivot_and_ratio(spark):
    lines = spark.createDataFrame(
        [("s.csv", 0, "Candidate,2014,2015,value"), ("s.csv", 1, "A,10,40,7"), ("s.csv", 2, "B,,20,x"),
         ("s.csv", 3, "A-B,n/a,5,1"), ("s.csv", 4, "")],
        "sheet string, line_no int, line string",
    )
    rows = with_ratio(sh.unpivot_sheets(lines), ["sheet"]).collect()
    got = {(r["label"], r["series"]): (r["count"], r["ratio"]) for r in rows}
    assert got == {
        ("A", "2014"): (10, 0.25), ("A", "2015"): (40, 1.0), ("B", "2014"): (0, 0.0),
        ("B", "2015"): (20, 0.5), ("A-B", "2014"): (0, 0.0), ("A-B", "2015"): (5, 0.125),
    }


def test_period_sheet_counts(spark):
    lines = spark.createDataFrame(
        [("nov.csv", 0, "Candidate,count\r"), ("nov.csv", 1, '"A",12\r'), ("nov.csv", 2, "B, 3 \r"),
         ("nov.csv", 3, "C,n/a\r"), ("nov.csv", 4, "D,\r"), ("nov.csv", 5, "\r")],
        "sheet string, line_no int, line string",
    )
    got = {r["label"]: r["count"] for r in sh.period_sheets(lines).collect()}
    assert got == {"A": 12, "B": 3, "C": None, "D": 0}


def test_name_list_validation():
    clash = NameList.of(["Lena Farrow", "Lars Fenwick"])
    assert "two names share a code" in clash.problems()
    with pytest.raises(ValueError):
        clash.validate()
    assert NameList.of(["Lena Farrow", "Lars Fenwick"], codes=[None, "K"]).validate()
    assert NameList.of(["", "x"]).problems()


def test_summary_csv_round_trip(spark, sf001):
    """Reports written as CSV read back through the sheet reader with the same counts."""
    counts = period_summary(Crawl(spark, sf001))
    target = f"{run_folder(spark, 'csv-round-trip')}/summary"
    write_summary_csv(counts, target)
    for period in [r["period"] for r in counts.select("period").distinct().collect()]:
        lines = sh.read_sheet_file(spark, f"{target}/period={period}")
        back = {(r["line_no"], r["label"], r["count"]) for r in sh.period_sheets(lines).collect()}
        want = {
            (r["ordinal"], r["label"], r["count"])
            for r in counts.where(F.col("period") == period).collect()
        }
        assert back == want


def test_gzipped_manifest_file(spark):
    """A made-up gzipped path list keeps its line order and strips trailing blanks."""
    folder = tempfile.mkdtemp(prefix="pagetally-manifest-")
    path = os.path.join(folder, "wet.paths.gz")
    lines = [
        f"crawl-data/CC-MAIN-2015-48/segments/1.{i}/wet/CC-MAIN-2015-{i:05d}-ip-h.warc.wet.gz" for i in range(5)
    ]
    lines[3] += "  \r"
    with gzip.open(path, "wt") as out:
        out.write("\n".join(lines) + "\n")
    read = mf.read_manifest_lines(spark, path, "CC-MAIN-2015-48")
    listed = mf.listings(read, "s3a://bucket/").orderBy("file_seq").collect()
    assert [r["file_seq"] for r in listed] == [0, 1, 2, 3, 4]
    assert listed[3]["path"] == lines[3].rstrip(" \r")
    assert listed[4]["uri"] == "s3a://bucket/" + lines[4]
