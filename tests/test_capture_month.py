"""Pages per capture month: the winning copy's date, UTC months, zeros per month."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from pagetally.functions.dictionary import NameList
from pagetally.functions.text import utc_month
from pagetally.operators.index import merge_index
from pagetally.operators.summary import mention_counts

PAIR = NameList.of(["Donald Trump", "Hillary Clinton"], short_names=["Trump", "Clinton"])
UTC = datetime.timezone.utc


def _at(*parts):
    return datetime.datetime(*parts, tzinfo=UTC)


def _copies(spark):
    rows = [
        # a: the later file wins, and its copy has no capture time.
        ("2015", "http://a.example/", 1, "D", 1, _at(2015, 1, 31, 23, 30)),
        ("2015", "http://a.example/", 2, "D", 1, None),
        # b: two copies tie on the index rule; the later capture dates the page.
        ("2015", "http://b.example/", 1, "H", 2, _at(2015, 1, 15)),
        ("2015", "http://b.example/", 1, "H", 2, _at(2015, 2, 1)),
        # c: one second before a month boundary in UTC.
        ("2015", "http://c.example/", 1, "DH", 3, _at(2015, 1, 31, 23, 59, 59)),
    ]
    schema = "period string, url string, file_seq bigint, codes string, mask bigint, warc_date timestamp"
    return spark.createDataFrame(rows, schema)


def test_merge_carries_the_winning_copys_columns(spark):
    for copies in (_copies(spark), _copies(spark).union(_copies(spark)).repartition(3)):
        merged = merge_index(copies, carry=("warc_date",))
        got = {r["url"]: (r["file_seq"], r["warc_date"]) for r in merged.collect()}
        assert got == {
            "http://a.example/": (2, None),
            # Collected timestamps are naive, in the session zone (UTC in tests).
            "http://b.example/": (1, datetime.datetime(2015, 2, 1)),
            "http://c.example/": (1, datetime.datetime(2015, 1, 31, 23, 59, 59)),
        }


def test_month_is_utc_whatever_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Pacific/Kiritimati", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            months = _copies(spark).select(utc_month(F.col("warc_date")).alias("m")).collect()
            assert [r["m"] for r in months] == ["2015-01", None, "2015-01", "2015-02", "2015-01"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_counts_per_month_keep_zeros_and_null_month(spark):
    merged = merge_index(_copies(spark), carry=("warc_date",))
    dated = merged.select("period", utc_month(F.col("warc_date")).alias("month"), "mask")
    got = {
        (r["month"], r["full_name"]): r["pages"]
        for r in mention_counts(dated, PAIR, ["period", "month"]).collect()
    }
    assert got == {
        (None, "Donald Trump"): 1, (None, "Hillary Clinton"): 0,
        ("2015-01", "Donald Trump"): 1, ("2015-01", "Hillary Clinton"): 1,
        ("2015-02", "Donald Trump"): 0, ("2015-02", "Hillary Clinton"): 1,
    }
