"""From a crawl's stored objects to its mention index: manifests and WET files as they lie in storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.functions.dictionary import NameList
from pagetally.functions.sizing import run_folder
from pagetally.operators.index import merge_index
from pagetally.plans.ingest import range_load_ids, visible_index
from pagetally.sinks.writers import stored, write_loads, write_table
from pagetally.sources.objects import manifest_texts, object_listings, object_pages
from pagetally.sources.tables import load


def object_mentions(objects: DataFrame, names: NameList) -> DataFrame:
    """Pages of the WET objects that mention a name: ``path, is_whole, url, mask, codes``.

    An object that doesn't unpack to its end gives one row with ``is_whole = false``.
    """
    # A generator keeps the search for names in one place: a filter would repeat it.
    found = F.filter(F.array(names.mask_of_text(F.col("text"))), lambda m: (m != 0) | ~F.col("is_whole"))
    pages = object_pages(objects).select("path", "is_whole", "url", F.explode(found).alias("mask"))
    return pages.withColumn("codes", names.codes_of_mask(F.col("mask")))


def ingest_objects(objects: DataFrame, names: NameList, store: str, work: str) -> None:
    """Write the loads of all listed WET objects to ``store``, up to three listings each.

    ``objects`` has ``path, content``, as ``read_objects`` gives them. Each is
    unpacked once: mentions are stored in the new folder ``work`` before they
    meet the listings. ``work/quarantine`` receives the manifest lines that
    name no stored object, and the objects that don't unpack to their end.
    Running a load again replaces only that load, even when it has no page.
    """
    names.validate()
    manifests = stored(manifest_texts(objects), f"{work}/manifests")
    listings = stored(object_listings(manifests, objects), f"{work}/listings")
    mentions = stored(object_mentions(objects, names), f"{work}/mentions")

    write_table(listings.where("not is_stored").drop("is_stored"), f"{work}/quarantine/lines")
    broken = mentions.where("not is_whole").select("path").union(manifests.where("value is null").select("path"))
    write_table(broken, f"{work}/quarantine/objects")

    loads = range_load_ids(listings.where("is_stored"))
    copies = mentions.where("is_whole").join(loads, "path")
    write_loads(merge_index(copies, keys=("period", "load_id", "url")), store, loads)


def raw_crawl_build(spark: SparkSession, folder: str, list_name: str = "default") -> DataFrame:
    """Build the mention index from ``crawl_objects`` and return it merged over all loads."""
    run = run_folder(spark, "raw_crawl_build")
    names = NameList.from_table(load(spark, folder, "watch_names"), list_name)
    ingest_objects(load(spark, folder, "crawl_objects"), names, f"{run}/index", run)
    return visible_index(spark, f"{run}/index").select("period", "url", "codes", "mask", "file_seq")
