"""The mention index: one row per (period, url), merged from any number of loads.

Merging takes, per key, the copy with the highest ``(file_seq, codes)``. The
maximum is associative, so partial aggregation combines copies on the map
side (a URL that holds a tenth of the crawl still sends one row per task
through the shuffle), and merging per load then across loads equals merging
everything at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetally.functions.dictionary import NameList
from pagetally.functions.sizing import run_folder


def merge_index(tagged: DataFrame, keys=("period", "url"), carry=()) -> DataFrame:
    """Keep the winning copy per key: highest ``file_seq``, then ``codes`` by bytes.

    Rows with a NULL url are skipped. Only rows that mention a name should be
    passed in, so a later copy without mentions never erases an entry.
    ``carry`` names columns taken from the winning copy; they come after the
    winning fields, so they only separate copies that tie on those (the
    highest non-NULL value wins).
    """
    keys, carry = list(keys), list(carry)
    winner = F.max(F.struct("file_seq", "codes", "mask", *carry)).alias("w")
    return (
        tagged.where(F.col("url").isNotNull())
        .groupBy(*keys)
        .agg(winner)
        .select(*keys, "w.codes", "w.mask", "w.file_seq", *[f"w.{c}" for c in carry])
    )


def to_postings(index: DataFrame, names: NameList, keys=("period", "url")) -> DataFrame:
    """One posting per (key, name found); ``entity`` is the full name."""
    return index.select(
        *keys, F.explode(names.names_of_mask(F.col("mask"))).alias("entity")
    )


def rank_within(df: DataFrame, by, order: str, rank_col: str = "rank",
                work: str | None = None) -> DataFrame:
    """Number rows from 1 in ascending ``order`` within each ``by`` group.

    Distributed: rows are range-partitioned on ``(by, order)`` and sorted in
    each partition; a small table of per-partition counts gives each
    partition's offset, so no group has to fit in one task. The numbered
    rows are written once to ``work`` (a fresh folder under the shared
    folder by default) and read back, so the counts and the rows see the
    same partitioning even if tasks are retried. ``order`` must be unique
    within a group. Pass a materialised input: the range sampling reads it
    once more.
    """
    by = list(by)
    spark = df.sparkSession
    work = work or run_folder(spark, "rank")
    keys = [*by, order]
    (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row"))
        .write.mode("errorifexists")
        .parquet(work)
    )
    numbered = spark.read.parquet(work)
    spans = numbered.groupBy(*by, "_part").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    # The spans table has one row per (group, partition), so this window is
    # bounded by the partition count whatever the data size.
    earlier = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    earlier = earlier.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    n, s = numbered.alias("n"), spans.alias("s")
    cond = [F.col("n._part") == F.col("s._part")] + [
        F.col(f"n.{c}").eqNullSafe(F.col(f"s.{c}")) for c in by
    ]
    # One row per (group, partition): bounded by the partition count.
    joined = n.join(s, cond)
    rank = (F.col("s._before") + F.col("n._row") - F.col("s._first") + 1).cast("long")
    return joined.select(*[F.col(f"n.{c}") for c in df.columns], rank.alias(rank_col))


def ranked_urls(urls: DataFrame, limit: int | None = None, url_col: str = "url") -> DataFrame:
    """Distinct URLs ranked by UTF-8 byte order, keeping ranks up to ``limit``.

    With a limit the plan is a per-partition top-k (bounded by ``limit``);
    without one, a distributed rank over all URLs.
    """
    distinct = urls.select(url_col).distinct()
    if limit is None:
        return rank_within(distinct, [], url_col).select("rank", url_col)
    top = distinct.orderBy(url_col).limit(int(limit))
    # At most `limit` rows here, so a single ordered window is bounded.
    return top.select(
        F.row_number().over(Window.orderBy(url_col)).cast("long").alias("rank"), url_col
    )


def lookup_urls(postings: DataFrame, entity: str, period: str | None = None,
                limit: int | None = None) -> DataFrame:
    """URLs with a posting for ``entity`` (in ``period`` when given), in key order."""
    hits = postings.where(F.col("entity") == F.lit(entity))
    if period is not None:
        hits = hits.where(F.col("period") == F.lit(period))
    return ranked_urls(hits.select("url"), limit)
