"""What a website shows about the crawls, made from the written index alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetally.functions.dictionary import NameList
from pagetally.functions.masks import ordinal_of_mask, with_submasks
from pagetally.functions.sizing import run_folder
from pagetally.operators.compare import compare_periods
from pagetally.operators.index import merge_index, to_postings
from pagetally.operators.summary import summary_report
from pagetally.plans.reports import with_ratio
from pagetally.sinks.writers import stored, write_comparison_csv, write_summary_csv
from pagetally.sources.tables import load


def committed_index(index: DataFrame, loads: DataFrame, names: NameList) -> DataFrame:
    """The entries that committed loads wrote, merged to one per period and URL."""
    committed = loads.where("status = 'committed'").select("load_id")
    kept = index.join(committed, "load_id", "left_semi").withColumnRenamed("crawl", "period")
    return merge_index(kept.withColumn("mask", names.mask_of_codes(F.col("codes"))))


def first_urls(index: DataFrame, names: NameList, limit: int) -> DataFrame:
    """The first URLs of each period and combination, by bytes: ``period, ordinal, urls``.

    A combination's first URLs are among the first ones of the exact sets of
    names that include it. So only ``limit`` rows of each set are expanded.
    """

    def first(df: DataFrame, key: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("period", key).orderBy("url"))
        return df.withColumn("_rank", rank).where(F.col("_rank") <= limit).drop("_rank")

    per_set = first(index.where("mask != 0").select("period", "mask", "url"), "mask")
    urls = first(with_submasks(per_set, "mask", names), "combo").groupBy("period", "combo").agg(
        F.sort_array(F.collect_list("url")).alias("urls"))
    return urls.select("period", ordinal_of_mask("combo", names).cast("int").alias("ordinal"), "urls")


def website_data_publish(spark: SparkSession, folder: str, list_name: str = "default",
                         url_limit: int = 100) -> DataFrame:
    """Write count CSVs, the comparison CSV and all postings; return every count with its first URLs."""
    names = NameList.from_table(load(spark, folder, "watch_names"), list_name)
    loads = load(spark, folder, "crawl_loads")
    run = run_folder(spark, "website_data_publish")
    index = stored(committed_index(load(spark, folder, "crawl_index"), loads, names), f"{run}/index")
    periods = loads.where("status = 'committed'").select(F.col("crawl").alias("period")).distinct()
    counts = stored(summary_report(index, names, ["period"], periods), f"{run}/counts")

    write_summary_csv(counts, f"{run}/summary")
    columns = sorted(r["period"] for r in periods.collect())
    write_comparison_csv(compare_periods(counts, columns), columns, f"{run}/compare")
    (
        to_postings(index, names).repartitionByRange("period", "entity", "url")
        .sortWithinPartitions("period", "entity", "url")
        .write.partitionBy("period", "entity").parquet(f"{run}/postings")
    )
    return with_ratio(counts).join(first_urls(index, names, url_limit), ["period", "ordinal"], "left").select(
        "period", "ordinal", "label", "count", "ratio",
        F.coalesce("urls", F.array().cast("array<string>")).alias("urls"))
