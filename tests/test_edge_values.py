"""Values at the edge of what the readers and reports accept."""

from __future__ import annotations

from pyspark.sql import functions as F

from pagetally.functions.dictionary import NameList
from pagetally.functions.text import parse_int
from pagetally.operators.summary import mention_counts


def test_counts_of_any_length_are_read(spark):
    texts = ["1000000000000000000", "9223372036854775807", "9223372036854775808", "0" * 30 + "7", "-5", "x", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(parse_int(F.col("text")))
    assert [r[0] for r in rows.collect()] == [10**18, 2**63 - 1, None, 7, -5, None, None]


def test_names_with_equal_text_keep_their_positions(spark):
    names = NameList.of(["Ann Lee", "Ann Lee", "Bo"], codes=["a", "b", "c"])
    index = spark.createDataFrame([("p", 1), ("p", 3), ("p", 4)], "period string, mask long")
    found = {r["position"]: r["pages"] for r in mention_counts(index, names, ["period"]).collect()}
    assert found == {0: 2, 1: 1, 2: 1}
