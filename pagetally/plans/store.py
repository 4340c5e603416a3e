"""Jobs over the exported index store (table ``index_cells``).

They resolve visible versions, decode code strings, summarise and validate
the store, build the posting layout the name lookup reads, and merge newly
ingested rows into it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.functions.dictionary import NameList
from pagetally.functions.sizing import run_folder
from pagetally.operators import summary as sm
from pagetally.operators.history import name_spans
from pagetally.operators.index import ranked_urls, to_postings
from pagetally.operators.mentions import decode_codes
from pagetally.plans.crawl import Crawl, mention_index
from pagetally.sinks.writers import stored, write_postings, write_summary_csv, write_table
from pagetally.sources.index_store import CODE_FAMILY, code_cells, visible_codes
from pagetally.sources.tables import load


def _cells(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "index_cells")


def _names(spark: SparkSession, folder: str, list_name: str) -> NameList:
    return NameList.from_table(load(spark, folder, "watch_names"), list_name)


def resolve_index_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The visible code cell of every (crawl, row_key)."""
    return visible_codes(_cells(spark, folder))


def decode_mentions(spark: SparkSession, folder: str, list_name: str = "default") -> DataFrame:
    """Distinct code cells decoded into a mask and the names they stand for."""
    names = _names(spark, folder, list_name)
    cells = code_cells(_cells(spark, folder)).select("crawl", "row_key", "written_at", "value").distinct()
    return decode_codes(cells, names, "value")


def visible_masks(cells: DataFrame, names: NameList) -> DataFrame:
    """Visible code cells with the mask of the names present."""
    return visible_codes(cells).withColumn("mask", names.mask_of_codes(F.col("value")))


def index_summary_report(spark: SparkSession, folder: str, list_name: str = "default") -> DataFrame:
    """Per crawl, visible keys whose codes include each name and combination; CSV per crawl."""
    names = _names(spark, folder, list_name)
    cells = _cells(spark, folder)
    keys = visible_masks(cells, names)
    crawls = code_cells(cells).select("crawl").distinct()
    run = run_folder(spark, "index_summary_report")
    counts = stored(sm.summary_report(keys, names, ["crawl"], crawls), f"{run}/counts")
    write_summary_csv(counts, f"{run}/summary", "crawl")
    return counts


def name_url_lookup(spark: SparkSession, folder: str, full_name: str | None = None,
                    crawl: str | None = None, limit: int | None = None,
                    list_name: str = "default") -> DataFrame:
    """Row keys that posting cells file under ``full_name`` exactly, in key order.

    The name defaults to the first name of ``list_name``.
    """
    if full_name is None:
        full_name = sorted(_names(spark, folder, list_name).names, key=lambda n: n.position)[0].full_name
    cells = _cells(spark, folder).where(
        (F.col("family") == F.lit(CODE_FAMILY)) & (F.col("qualifier") == F.lit(full_name))
    )
    if crawl is not None:
        cells = cells.where(F.col("crawl") == F.lit(crawl))
    return ranked_urls(cells.select(F.col("row_key").alias("url")), limit)


def posting_counts_store(spark: SparkSession, folder: str, list_name: str = "default") -> DataFrame:
    """Per crawl and name, distinct row keys with a posting cell for that exact name."""
    names = _names(spark, folder, list_name)
    cells = _cells(spark, folder)
    # A full name listed twice (under two codes) still gives one row.
    wanted = list(dict.fromkeys(n.full_name for n in names.names))
    # One pass over the store: a posting cell keeps its name and key, every
    # other cell becomes a name-less marker of its crawl (so crawls without
    # postings still get zero rows). After removing repeats, one row per
    # crawl holds a count per name.
    posting = (F.col("family") == F.lit(CODE_FAMILY)) & F.col("qualifier").isin(wanted)
    keyed = cells.select(
        "crawl",
        F.when(posting, F.col("qualifier")).alias("full_name"),
        F.when(posting, F.col("row_key")).alias("row_key"),
    ).distinct()
    per_crawl = keyed.groupBy("crawl").agg(
        *[F.count(F.when(F.col("full_name") == F.lit(w), F.lit(1))).alias(f"_n{i}") for i, w in enumerate(wanted)]
    )
    rows = F.array(
        *[F.struct(F.lit(w).alias("full_name"), F.col(f"_n{i}").cast("long").alias("pages")) for i, w in enumerate(wanted)]
    )
    return per_crawl.select("crawl", F.inline(rows))


def index_layout_reconcile(spark: SparkSession, folder: str, list_name: str = "default") -> DataFrame:
    """Keys where the visible code cell and the posting cells disagree about a name."""
    names = _names(spark, folder, list_name)
    cells = _cells(spark, folder).where(F.col("family") == F.lit(CODE_FAMILY))
    is_code = F.col("qualifier") == F.lit("candidate")
    posting_bit = reduce(
        lambda acc, n: acc.when(F.col("qualifier") == F.lit(n.full_name), F.lit(n.bit)),
        names.names[1:],
        F.when(F.col("qualifier") == F.lit(names.names[0].full_name), F.lit(names.names[0].bit)),
    ).otherwise(F.lit(0)).cast("long")
    keys = cells.groupBy("crawl", "row_key").agg(
        F.max(F.when(is_code, F.struct("written_at", "value"))).alias("v"),
        F.bit_or(posting_bit).alias("posted"),
    )
    keys = keys.select(
        "crawl", "row_key", names.mask_of_codes(F.col("v.value")).alias("coded"), "posted"
    )
    differing = keys.where(F.col("coded") != F.col("posted"))
    name_rows = F.array(
        *[F.struct(F.lit(n.full_name).alias("full_name"), F.lit(n.bit).cast("long").alias("bit")) for n in names.names]
    )
    exploded = differing.select("crawl", "row_key", "coded", "posted", F.inline(name_rows))
    in_codes = F.col("coded").bitwiseAND(F.col("bit")) != 0
    in_postings = F.col("posted").bitwiseAND(F.col("bit")) != 0
    return exploded.where(in_codes != in_postings).select(
        "crawl", "row_key", "full_name", in_codes.alias("in_codes"), in_postings.alias("in_postings")
    )


def cell_problems(cells: DataFrame, names: NameList) -> DataFrame:
    """Distinct cells the summary and lookup cannot read cleanly, with the first reason."""
    codes = [n.code for n in names.names]
    full_names = [n.full_name for n in names.names]
    escaped = "".join("\\" + c if not c.isalnum() else c for c in codes)
    unknown = F.col("value").rlike(f"[^{escaped}]") if codes else F.lit(False)
    repeated = reduce(
        lambda acc, c: acc
        | ((F.char_length(F.col("value")) - F.char_length(F.replace(F.col("value"), F.lit(c), F.lit("")))) >= 2),
        codes,
        F.lit(False),
    )
    is_code = F.col("qualifier") == F.lit("candidate")
    reason = (
        F.when(F.col("family") != F.lit(CODE_FAMILY), F.lit("family"))
        .when(~is_code & ~F.col("qualifier").isin(full_names), F.lit("qualifier"))
        .when(is_code & F.col("value").isNull(), F.lit("null_codes"))
        .when(is_code & (unknown | repeated), F.lit("bad_codes"))
        .when(F.col("row_key").rlike(r"[ \t\r\n]\z"), F.lit("key"))
    )
    return (
        cells.select("crawl", "row_key", "family", "qualifier", "value", "written_at")
        .distinct()
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
    )


def index_cells_validation(spark: SparkSession, folder: str, list_name: str = "default") -> DataFrame:
    """Quarantine store cells that cannot be read cleanly; returns the quarantined rows."""
    names = _names(spark, folder, list_name)
    target = f"{run_folder(spark, 'index_cells_validation')}/quarantine"
    write_table(cell_problems(_cells(spark, folder), names), target)
    return spark.read.parquet(target)


def store_postings(cells: DataFrame, names: NameList) -> DataFrame:
    """Postings ``(crawl, row_key, entity)`` from the visible code cells."""
    return to_postings(visible_masks(cells, names), names, keys=("crawl", "row_key"))


def store_postings_build(spark: SparkSession, folder: str, list_name: str = "default") -> DataFrame:
    """Build and write the per-name posting layout from the visible code cells.

    Each crawl's postings are rebuilt whole, partitioned by entity.
    """
    names = _names(spark, folder, list_name)
    cells = _cells(spark, folder)
    postings = store_postings(cells, names)
    crawls = [r["crawl"] for r in code_cells(cells).select("crawl").distinct().collect()]
    run = run_folder(spark, "store_postings_build")
    target = f"{run}/postings"
    write_postings(postings, target, "crawl", crawls, f"{run}/staged")
    return spark.read.schema(postings.schema).parquet(target).select("crawl", "row_key", "entity")


def name_history(spark: SparkSession, folder: str, list_name: str = "default") -> DataFrame:
    """When each page gained and lost each name, from all stored versions of its code cell.

    The rows with ``valid_from <= t`` and ``valid_to`` NULL or later than ``t``
    are what the store showed at time ``t``.
    """
    return name_spans(code_cells(_cells(spark, folder)), _names(spark, folder, list_name))


def upsert_index_store(spark: SparkSession, folder: str, list_name: str = "default",
                       store: str | None = None) -> DataFrame:
    """Merge newly ingested rows into the store: new rows replace a page's codes wholly.

    A union and one aggregation per key (new before existing), so every key
    is one small group. The merged store is written as a new version next
    to, never over, what was read.
    """
    crawl = Crawl(spark, folder)
    names = crawl.names(list_name)
    existing = visible_masks(_cells(spark, folder), names).where(F.col("mask") != 0).select(
        F.col("crawl").alias("period"), F.col("row_key").alias("url"), "mask",
        F.lit(0).alias("rank"), F.lit("existing").alias("source"),
    )
    new = mention_index(crawl, names).select(
        "period", "url", "mask", F.lit(1).alias("rank"), F.lit("new").alias("source")
    )
    merged = (
        existing.unionByName(new)
        .groupBy("period", "url")
        .agg(F.max(F.struct("rank", "mask", "source")).alias("w"))
        .select("period", "url", names.codes_of_mask(F.col("w.mask")).alias("codes"), "w.mask", "w.source")
    )
    target = store or f"{run_folder(spark, 'upsert_index_store')}/store"
    version = f"{target}/version={run_folder(spark, 'v').rsplit('/', 1)[-1]}"
    merged.write.mode("errorifexists").partitionBy("period").parquet(version)
    return spark.read.schema(merged.schema).parquet(version).select("period", "url", "codes", "mask", "source")
