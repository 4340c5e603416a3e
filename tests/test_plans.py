"""Plan shape checks and properties of the counting operators."""

from __future__ import annotations

import itertools

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagetally.functions.dictionary import NameList
from pagetally.operators.index import merge_index
from pagetally.operators.summary import combination_counts, mention_counts, pair_counts
from pagetally.plans.crawl import Crawl, mention_index
from pagetally.plans.records import duplicate_capture_report
from pagetally.plans.reports import (
    compare_periods_from_records,
    crawl_volume_report,
    mention_counts_by_capture_month,
    mention_rate_per_period,
    name_pair_lift,
    relative_counts,
    summary_by_host,
    summary_report,
)
from pagetally.plans.store import name_url_lookup, posting_counts_store

from helpers import exchange_inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_index_plan_searches_each_name_once_without_python(spark, sf001):
    crawl = Crawl(spark, sf001)
    plan = _plan(mention_index(crawl, crawl.names()))
    assert "Python" not in plan and "ArrowEval" not in plan
    # Four names, each searched once: the mention filter is not pushed
    # below the projection that searches them.
    assert plan.count("Contains(") == 4


def test_text_never_reaches_a_shuffle(spark, sf001):
    crawl = Crawl(spark, sf001)
    shuffled = "".join(exchange_inputs(mention_index(crawl, crawl.names())))
    assert "url#" in shuffled
    assert "body#" not in shuffled and "text#" not in shuffled


def test_reports_search_each_name_once(spark, sf001):
    assert _plan(summary_report(spark, sf001)).count("Contains(") == 4


def test_scan_reads_only_needed_columns(spark, sf001):
    crawl = Crawl(spark, sf001)
    plan = _plan(mention_index(crawl, crawl.names()))
    schema_lines = [line for line in plan.splitlines() if "ReadSchema" in line and "wet_records" in line]
    for line in schema_lines:
        assert "landed_at" not in line and "warc_date" not in line and "record_no" not in line


def test_lookup_with_limit_is_a_top_k(spark, sf001):
    plan = _plan(name_url_lookup(spark, sf001, "Marta Quell", None, 100))
    assert "TakeOrderedAndProject" in plan
    assert "PushedFilters" in plan and "qualifier" in plan


WIDE = NameList.of([f"n{i}" for i in range(5)])


@settings(max_examples=4, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=31), min_size=0, max_size=40))
def test_counts_equal_brute_force(spark, masks):
    df = spark.createDataFrame([(m,) for m in masks], "mask bigint")
    got = {r["label"]: r["count"] for r in combination_counts(df, WIDE).collect()}
    for size in range(1, 6):
        for combo in itertools.combinations(WIDE.names, size):
            bits = sum(n.bit for n in combo)
            label = combo[0].full_name if size == 1 else "-".join(n.short_name for n in combo)
            assert got[label] == sum(1 for m in masks if m & bits == bits)


def test_a_full_list_counts_singles_and_pairs(spark):
    """63 names, two of them with the same text; the page holds the first, the second and the last."""
    names = NameList.of([f"n{max(i, 1)}" for i in range(63)], codes=[chr(256 + i) for i in range(63)])
    df = spark.createDataFrame([(1 | 2 | 1 << 62,), (2**63 - 1,)], "mask bigint")
    singles = {r["position"]: (r["full_name"], r["pages"]) for r in mention_counts(df, names).collect()}
    assert singles == {i: (f"n{max(i, 1)}", 2 if i in (0, 1, 62) else 1) for i in range(63)}
    pairs = {r["ordinal"]: (r["label"], r["count"]) for r in pair_counts(df, names).collect()}
    expected = {i: (f"{a.short_name}-{b.short_name}", 2 if {a.position, b.position} <= {0, 1, 62} else 1)
                for i, (a, b) in enumerate(itertools.combinations(names.names, 2), 1)}
    assert pairs == expected


def test_all_sizes_of_a_long_list(spark):
    names = NameList.of([f"n{i}" for i in range(17)], codes=[chr(256 + i) for i in range(17)])
    df = spark.createDataFrame([(1 << 16,)], "mask bigint")
    counts = combination_counts(df, names)
    row = counts.agg(F.count("*"), F.count_distinct("ordinal"), F.max("ordinal"), F.sum("count")).first()
    assert tuple(row) == (2**17 - 1, 2**17 - 1, 2**17 - 1, 1)


def test_counts_do_not_depend_on_partitioning(spark, sf001):
    crawl = Crawl(spark, sf001)
    names = crawl.names()
    index = mention_index(crawl, names)
    base = sorted(tuple(r) for r in combination_counts(index, names, ["period"]).collect())
    spread = sorted(
        tuple(r) for r in combination_counts(index.repartition(13), names, ["period"]).collect()
    )
    assert base == spread
    for row in base:
        assert row[-1] >= 0


def test_combination_never_exceeds_subset(spark, sf001):
    crawl = Crawl(spark, sf001)
    names = crawl.names()
    index = mention_index(crawl, names)
    counts = {
        (r["period"], r["ordinal"]): r["count"]
        for r in combination_counts(index, names, ["period"]).collect()
    }
    subsets = [c for size in range(1, len(names.names) + 1) for c in itertools.combinations(names.ordered, size)]
    combos = {i: sum(n.bit for n in c) for i, c in enumerate(subsets, 1)}
    for (period, ordinal), count in counts.items():
        for other, mask in combos.items():
            if mask & combos[ordinal] == mask:
                assert count <= counts[(period, other)]


def _scans_of(df, table: str) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum(1 for line in plan.splitlines() if "Scan parquet" in line and table in line) or plan.count(
        f"{table}.parquet"
    )


def test_reports_scan_the_text_once(spark, sf001):
    for job in (duplicate_capture_report, crawl_volume_report, summary_report, relative_counts,
                compare_periods_from_records):
        assert _scans_of(job(spark, sf001), "wet_records") == 1, job.__name__
    # These write their small histogram in the one job that scans the text;
    # what they return reads only that histogram.
    for job in (name_pair_lift, mention_rate_per_period, summary_by_host, mention_counts_by_capture_month):
        assert _scans_of(job(spark, sf001), "wet_records") == 0, job.__name__
    assert _scans_of(posting_counts_store(spark, sf001), "index_cells") == 1


@settings(max_examples=3, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.integers(0, 5), st.sampled_from(["M", "O", "MO", "L"])),
        min_size=1, max_size=30,
    ),
    st.integers(min_value=1, max_value=4),
)
def test_merging_loads_equals_merging_everything(spark, copies, batch):
    rows = [("p", url, seq, codes, len(codes), seq // batch) for url, seq, codes in copies]
    df = spark.createDataFrame(rows, "period string, url string, file_seq bigint, codes string, mask bigint, load bigint")
    whole = merge_index(df)
    per_load = merge_index(df, keys=("period", "load", "url"))
    again = merge_index(per_load)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, again.collect()))
