"""What the pages that name each watched person are about."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.functions.dictionary import NameList
from pagetally.functions.sizing import run_folder
from pagetally.functions.words import words
from pagetally.operators.mentions import with_mentions
from pagetally.operators.topics import marking_words, with_topics
from pagetally.plans.crawl import Crawl, complete_pages, listed_records
from pagetally.sinks.writers import stored


def name_topics(pages: DataFrame, names: NameList, path: str, topics: int, most_words: int) -> DataFrame:
    """Group ``pages`` (``url, mask, words``) by topic: ``full_name, topic, pages, share, words``.

    Topics are shared by all names, so the same number means the same topic. The
    empty word stands for the page itself and gives the totals. Intermediate
    tables are stored below the new folder ``path``.
    """
    grouped = with_topics(pages, topics)
    each = grouped.select("topic", "mask", F.explode(F.array_append("words", F.lit(""))).alias("word"))
    # Spark adds up equal words within a task first, so the commonest words send one row per task and topic.
    per_name = [F.count_if(F.col("mask").bitwiseAND(F.lit(n.bit)) != 0).alias(f"pages_{n.position}")
                for n in names.names]
    counts = stored(each.groupBy("topic", "word").agg(F.count(F.lit(1)).alias("total"), *per_name), f"{path}/counts")
    by_name = counts.select("topic", "word", F.inline(F.array(*[
        F.struct(F.lit(n.full_name).alias("full_name"), F.col(f"pages_{n.position}").alias("word_pages"))
        for n in names.names]))).where("word_pages > 0")
    group = ["full_name", "topic"]
    sizes = by_name.where("word = ''").select(*group, F.col("word_pages").alias("pages"))
    overall = counts.groupBy("word").agg(F.sum("total").alias("all_word_pages"))
    everything = overall.where("word = ''").select(F.col("all_word_pages").alias("all_pages"))
    compared = (
        by_name.where("word != ''").join(overall, "word").join(F.broadcast(sizes), group)
        .join(F.broadcast(everything), F.lit(True))
    )
    shares = sizes.join(sizes.groupBy("full_name").agg(F.sum("pages").alias("named")), "full_name")
    return shares.join(marking_words(compared, group, most_words), group, "left").select(
        *group, "pages", (F.col("pages") / F.col("named")).alias("share"),
        F.coalesce("words", F.array().cast("array<string>")).alias("words"))


def mention_topics(spark: SparkSession, folder: str, list_name: str = "default", topics: int = 8,
                   most_words: int = 10) -> DataFrame:
    """Group the pages that name each watched person by what they are about, with the words that mark each group.

    Each URL counts once, by its copy in the latest crawl that names somebody.
    Words of the watched names themselves are left out.
    """
    crawl = Crawl(spark, folder)
    names = crawl.names(list_name)
    own = F.array_distinct(F.flatten(F.array(*[words(F.lit(n.full_name)) for n in names.names])))
    pages = with_mentions(complete_pages(crawl.wet_records), names).select(
        "record_id", "file_path", "url", "mask", F.array_except(words(F.col("text")), own).alias("words"))
    copies = listed_records(pages, crawl.listings().select("uri", "period", "file_seq"))
    latest = copies.groupBy("url").agg(
        F.max(F.struct("period", "file_seq", "record_id", "mask", "words")).alias("page"))
    run = run_folder(spark, "mention_topics")
    return name_topics(stored(latest.select("url", "page.mask", "page.words"), f"{run}/pages"), names, run,
                       topics, most_words)
