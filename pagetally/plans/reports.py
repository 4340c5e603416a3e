"""Count reports over the mention index: names, pairs, combinations, histograms.

Reports group by period; every period with a valid listing gets its rows,
zeros included. The index is computed in the same plan unless the report is
defined over the written store.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetally.functions.sizing import run_folder
from pagetally.functions.text import url_host, utc_month
from pagetally.operators import summary as sm
from pagetally.operators.compare import compare_periods
from pagetally.operators.index import merge_index, rank_within, to_postings
from pagetally.plans.crawl import Crawl, mention_index, tagged_copies
from pagetally.plans.ingest import ingest_loads, quarantine_manifest, visible_index
from pagetally.sinks.writers import read_text_lines, stored, write_comparison_csv, write_summary_csv


def mention_counts(spark: SparkSession, folder: str, list_name: str = "default") -> DataFrame:
    """Pages per period mentioning each single name."""
    crawl = Crawl(spark, folder)
    names = crawl.names(list_name)
    return sm.mention_counts(mention_index(crawl, names), names, ["period"], crawl.periods())


def mention_counts_by_capture_month(spark: SparkSession, folder: str, list_name: str = "default") -> DataFrame:
    """Pages per period, capture month (UTC, ``yyyy-MM``) and name, for trends inside one crawl.

    A page is dated by the capture of its winning copy, the same copy the
    index keeps; among copies that tie on the index rule the latest capture
    wins. Months where some page is indexed list every name, zeros
    included; pages without a capture time fall in a NULL month. Counts come
    from the per-(period, month, mask) histogram, so the page rows are
    aggregated once on the map side.
    """
    crawl = Crawl(spark, folder)
    names = crawl.names(list_name)
    copies = tagged_copies(crawl.wet_records, crawl.listings(), names, extra=("warc_date",))
    index = merge_index(
        copies.select("period", "url", "codes", "mask", "file_seq", "warc_date"), carry=("warc_date",)
    )
    dated = index.select("period", utc_month(F.col("warc_date")).alias("month"), "mask")
    # The histogram gives both the reported months and the counts; it is
    # written once so the text is scanned once.
    hist = stored(
        sm.mask_histogram(dated, ["period", "month"]),
        f"{run_folder(spark, 'mention_counts_by_capture_month')}/histogram",
    )
    return sm.mention_counts(hist, names, ["period", "month"], weight_col="pages")


def mention_rate_per_period(spark: SparkSession, folder: str, list_name: str = "default") -> DataFrame:
    """Per period and name: indexed pages naming it per million distinct complete page URLs.

    Crawls differ in size, so raw counts grow with the crawl; the rate puts
    periods on one scale. The denominator counts distinct URLs among the
    complete pages of the period's listed files (the pages the index could
    hold). One scan of the text and one aggregation per (period, url) over
    all complete copies: each URL keeps its winning mentioning copy by the
    index rule, or none, so the counts equal the index's and the denominator
    comes from the same shuffle, which carries URLs but never text. The
    per-(period, mask) histogram is written once and read by both branches.
    Periods without complete pages have a NULL rate.
    """
    crawl = Crawl(spark, folder)
    names = crawl.names(list_name)
    copies = tagged_copies(crawl.wet_records, crawl.listings(), names, keep_unmentioned=True)
    mentioning = F.col("mask") != 0
    per_url = copies.groupBy("period", "url").agg(
        F.max(F.when(mentioning, F.struct("file_seq", "codes", "mask"))).alias("w")
    )
    hist = stored(
        sm.mask_histogram(
            per_url.select("period", F.coalesce(F.col("w.mask"), F.lit(0).cast("long")).alias("mask")), ["period"]
        ),
        f"{run_folder(spark, 'mention_rate_per_period')}/histogram",
    )
    periods = crawl.periods()
    counts = sm.mention_counts(hist, names, ["period"], periods, weight_col="pages")
    totals = hist.groupBy("period").agg(F.sum("pages").alias("complete_urls"))
    complete = F.coalesce(F.col("complete_urls"), F.lit(0)).cast("long")
    rate = F.when(complete > 0, (F.col("pages") * F.lit(1_000_000)).cast("double") / complete.cast("double"))
    return counts.join(totals, "period", "left").select(
        "period", "position", "full_name", "pages", complete.alias("complete_urls"), rate.alias("per_million")
    )


def pair_counts(spark: SparkSession, folder: str, list_name: str = "default") -> DataFrame:
    """Pages per period mentioning both names of each pair."""
    crawl = Crawl(spark, folder)
    names = crawl.names(list_name)
    return sm.pair_counts(mention_index(crawl, names), names, ["period"], crawl.periods())


def combination_counts(spark: SparkSession, folder: str, list_name: str = "default",
                       sizes=(3, 4)) -> DataFrame:
    """Pages per period mentioning every name of each combination of the given sizes."""
    crawl = Crawl(spark, folder)
    names = crawl.names(list_name)
    return sm.combination_counts(mention_index(crawl, names), names, ["period"], set(sizes), crawl.periods())


def summary_report(spark: SparkSession, folder: str, list_name: str = "default") -> DataFrame:
    """The whole index, all periods together: one row per combination."""
    crawl = Crawl(spark, folder)
    names = crawl.names(list_name)
    return sm.summary_report(mention_index(crawl, names), names)


def period_summary(crawl: Crawl, list_name: str = "default") -> DataFrame:
    """Per period, every combination's count over the in-plan index."""
    names = crawl.names(list_name)
    return sm.summary_report(mention_index(crawl, names), names, ["period"], crawl.periods())


def crawl_mention_summary(spark: SparkSession, folder: str, list_name: str = "default") -> DataFrame:
    """Write the index, count every combination per period, write one CSV per period.

    The counts are read from the written index, so they describe exactly
    what was stored.
    """
    crawl = Crawl(spark, folder)
    names = crawl.names(list_name)
    run = run_folder(spark, "crawl_mention_summary")
    quarantine_manifest(crawl, f"{run}/quarantine/manifest")
    ingest_loads(crawl, names, f"{run}/index", crawl.listings())
    index = visible_index(spark, f"{run}/index")
    counts = stored(sm.summary_report(index, names, ["period"], crawl.periods()), f"{run}/counts")
    write_summary_csv(counts, f"{run}/summary")
    return counts


def wide_dictionary_summary(spark: SparkSession, folder: str, list_name: str = "wide") -> DataFrame:
    """Every combination count per period for a twelve-name list, in one pass over the text."""
    return period_summary(Crawl(spark, folder), list_name)


def mention_histogram(spark: SparkSession, folder: str, list_name: str = "default") -> DataFrame:
    """Pages per period and exact set of names found."""
    crawl = Crawl(spark, folder)
    names = crawl.names(list_name)
    hist = sm.mask_histogram(mention_index(crawl, names), ["period"])
    return hist.select("period", "mask", names.codes_of_mask(F.col("mask")).alias("codes"), "pages")


def summary_by_file(spark: SparkSession, folder: str, list_name: str = "default") -> DataFrame:
    """Counts of each crawl file on its own: copies merged only within one listing."""
    crawl = Crawl(spark, folder)
    names = crawl.names(list_name)
    listed = crawl.listings()
    copies = tagged_copies(crawl.wet_records, listed, names)
    per_file = (
        copies.groupBy("period", "file_seq", "url")
        .agg(F.max(F.struct("codes", "mask")).alias("w"))
        .select("period", "file_seq", "url", "w.mask")
    )
    groups = listed.select("period", "file_seq")
    return sm.summary_report(per_file, names, ["period", "file_seq"], groups)


def summary_by_host(spark: SparkSession, folder: str, list_name: str = "default") -> DataFrame:
    """Counts per period and web host (host taken from the URL as written)."""
    crawl = Crawl(spark, folder)
    names = crawl.names(list_name)
    index = mention_index(crawl, names).withColumn("host", url_host(F.col("url")))
    # The per-(period, host, mask) histogram gives both the reported hosts
    # and the counts; it is written once so the text is scanned once.
    hist = stored(
        sm.mask_histogram(index, ["period", "host"]), f"{run_folder(spark, 'summary_by_host')}/histogram"
    )
    return sm.summary_report(hist, names, ["period", "host"], weight_col="pages")


def with_ratio(counts: DataFrame, by=()) -> DataFrame:
    """Add ``ratio = count / largest count`` within ``by`` (all rows when empty).

    NULL when that largest count is 0. The largest count is a window
    maximum, so the counts are computed once. A counts table holds one row
    per label and group (a few dozen per period), so even the single
    window of an empty ``by`` stays small.
    """
    by = list(by)
    window = Window.partitionBy(*by) if by else Window.partitionBy()
    largest = F.max("count").over(window)
    ratio = F.when(largest != 0, F.col("count") / largest)
    return counts.withColumn("ratio", ratio.cast("double"))


def relative_counts(spark: SparkSession, folder: str, list_name: str = "default") -> DataFrame:
    """Each period's counts scaled by that period's largest count."""
    counts = period_summary(Crawl(spark, folder), list_name)
    return with_ratio(counts, ["period"]).select("period", "ordinal", "label", "count", "ratio")


def compare_periods_from_records(spark: SparkSession, folder: str, list_name: str = "default") -> DataFrame:
    """Counts of all periods scaled by the largest count over all periods."""
    counts = period_summary(Crawl(spark, folder), list_name)
    return with_ratio(counts).select("period", "ordinal", "label", "count", "ratio")


def compare_periods_wide(spark: SparkSession, folder: str, list_name: str = "default",
                         periods=None) -> DataFrame:
    """Every combination's count per period side by side, written as the wide comparison CSV.

    The file has header ``Candidate,<period>,...`` and one line per
    combination in report order; the returned rows are the pivoted counts.
    Without ``periods``, every crawl of the manifests has a column.
    """
    crawl = Crawl(spark, folder)
    periods = list(periods or sorted(r["period"] for r in crawl.periods().collect()))
    run = run_folder(spark, "compare_periods_wide")
    # Stored once: the CSV and the returned rows come from one text scan.
    wide = stored(compare_periods(period_summary(crawl, list_name), periods), f"{run}/wide")
    write_comparison_csv(wide, periods, f"{run}/compare")
    return wide


def write_summary(spark: SparkSession, folder: str, list_name: str = "default") -> DataFrame:
    """Write each period's report as a ``Candidate,count`` CSV; return its lines as read back."""
    crawl = Crawl(spark, folder)
    counts = period_summary(crawl, list_name)
    target = f"{run_folder(spark, 'write_summary')}/summary"
    write_summary_csv(counts, target)
    lines = read_text_lines(spark, target)
    # The period comes back from the folder name written by partitionBy.
    period = F.url_decode(F.regexp_extract(F.col("file_path"), r"period=([^/]+)/[^/]*\z", 1))
    return lines.select(
        period.alias("period"),
        F.col("line_no").cast("int").alias("line_no"),
        F.regexp_replace(F.col("line"), r"\r\z", "").alias("line"),
    )


def sort_index(spark: SparkSession, folder: str, list_name: str = "default") -> DataFrame:
    """Rank each period's index rows by URL in UTF-8 byte order."""
    crawl = Crawl(spark, folder)
    run = run_folder(spark, "sort_index")
    # The index is written once; ranking reads it twice (sampling, numbering).
    mention_index(crawl, crawl.names(list_name)).select("period", "url").write.parquet(f"{run}/index")
    index = spark.read.parquet(f"{run}/index")
    return rank_within(index, ["period"], "url", work=f"{run}/ranked").select("period", "rank", "url")


def crawl_volume_report(spark: SparkSession, folder: str, list_name: str = "default") -> DataFrame:
    """Per period: listings, matched records, pages, body bytes, mentioning pages, indexed URLs."""
    crawl = Crawl(spark, folder)
    names = crawl.names(list_name)
    listed = crawl.listings()
    records = crawl.wet_records.select("file_path", "warc_type", "target_uri", "body", "content_length")
    is_page = F.col("warc_type") == "conversion"
    body_bytes = F.octet_length(F.col("body"))
    # Completeness is the byte-length check alone; a page without a URL
    # still counts as a mentioning page before merging.
    complete = is_page & (body_bytes == F.col("content_length"))
    measured = records.select(
        "file_path",
        is_page.alias("is_page"),
        F.when(is_page, body_bytes).alias("bytes"),
        F.when(complete, names.mask_of_text(F.col("body"))).alias("mask"),
        F.col("target_uri").alias("url"),
    )
    matched = measured.join(
        listed.select(F.col("uri").alias("file_path"), "period"), "file_path"
    )
    volumes = matched.groupBy("period").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("is_page"), 1)).alias("pages"),
        F.sum("bytes").alias("body_bytes"),
        F.count(F.when(F.col("mask") != 0, 1)).alias("mentioning"),
        # The index holds one row per distinct URL among complete mentioning
        # pages, so its size comes from the same scan.
        F.count_distinct(F.when(F.col("mask") != 0, F.col("url"))).alias("indexed_urls"),
    )
    listing_counts = listed.groupBy("period").agg(F.count(F.lit(1)).alias("listings"))
    zero = F.lit(0).cast("long")
    report = listing_counts.join(volumes, "period", "left")
    return report.select(
        "period",
        F.col("listings").cast("long").alias("listings"),
        F.coalesce("records", zero).alias("records"),
        F.coalesce("pages", zero).alias("pages"),
        F.coalesce(F.col("body_bytes").cast("long"), zero).alias("body_bytes"),
        F.coalesce("mentioning", zero).alias("mentioning"),
        F.coalesce("indexed_urls", zero).alias("indexed_urls"),
    )


def top_hosts_per_name(spark: SparkSession, folder: str, list_name: str = "default",
                       top: int = 10) -> DataFrame:
    """Per period and name, the ``top`` hosts with the most indexed pages naming it.

    Ties are broken by host in byte order. The rank filter lets Spark keep
    only the first ``top`` rows per group in every task before the shuffle,
    so a name found on millions of hosts still sends a bounded number of
    rows per task to the final ranking.
    """
    crawl = Crawl(spark, folder)
    names = crawl.names(list_name)
    postings = to_postings(mention_index(crawl, names), names).withColumn("host", url_host(F.col("url")))
    per_host = postings.groupBy("period", "entity", "host").agg(F.count(F.lit(1)).alias("pages"))
    order = Window.partitionBy("period", "entity").orderBy(F.desc("pages"), F.asc_nulls_last("host"))
    ranked = per_host.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.select("period", F.col("entity").alias("full_name"), "rank", "host", "pages")


def name_pair_lift(spark: SparkSession, folder: str, list_name: str = "default") -> DataFrame:
    """Per period and pair of names: pages naming both, each, all, and the lift.

    ``lift = both * pages / (first * second)``: above 1 when the two names
    share pages more often than their single counts predict; NULL when
    either name has no page. Counts and totals come from one per-mask
    histogram of the index.
    """
    crawl = Crawl(spark, folder)
    names = crawl.names(list_name)
    # The histogram is written once, so the counts and the totals read it
    # without scanning the text twice.
    hist = stored(
        sm.mask_histogram(mention_index(crawl, names), ["period"]),
        f"{run_folder(spark, 'name_pair_lift')}/histogram",
    )
    totals = hist.groupBy("period").agg(F.sum("pages").alias("pages"))
    singles = sm.mention_counts(hist, names, ["period"], crawl.periods(), weight_col="pages")
    # One entry per name: bounded by the list size.
    by_position = singles.groupBy("period").agg(
        F.map_from_entries(F.collect_list(F.struct("position", "pages"))).alias("single"))
    pairs = sm.pair_counts(hist, names, ["period"], crawl.periods(), weight_col="pages")
    places = list(combinations([n.position for n in names.ordered], 2))
    if not places:
        places = [(None, None)]
    first, second = (F.array(*[F.lit(p[side]).cast("int") for p in places]) for side in (0, 1))
    joined = pairs.join(by_position, "period").join(totals, "period", "left").select(
        "period", "ordinal", "label", F.col("count").alias("both"),
        F.col("single")[F.element_at(first, F.col("ordinal"))].alias("first"),
        F.col("single")[F.element_at(second, F.col("ordinal"))].alias("second"),
        F.coalesce("pages", F.lit(0)).alias("pages"),
    )
    denominator = F.col("first") * F.col("second")
    lift = F.when(denominator != 0, F.col("both") * F.col("pages") / denominator)
    return joined.select(
        "period", "ordinal", "label", "both", "first", "second",
        F.col("pages").cast("long").alias("pages"), lift.cast("double").alias("lift"),
    )
