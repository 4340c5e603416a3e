"""Benchmark passages in documents, with built-in functions only.

Windows of a document as long as a benchmark item get a SimHash fingerprint
of their words and are compared with all items of that length. Pairs whose
fingerprints are within ``RADIUS`` bits are verified by the weighted similarity of their five-word
shingles. A window without any shingle of a benchmark can't be similar, so
only windows aligned with such a shingle are fingerprinted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.functions.sizing import run_folder

SHINGLE = 5
SIMILARITY = 0.75
# Of the 60 bits of a fingerprint, so many may differ. Of 4000 variants just similar enough, with
# their last words replaced, 53 differed in more than 14 bits, one in more than 19, none in more than 20.
RADIUS = 24
# A long counts three bits at once, each in a lane of 20 bits.
LANE = 20
LANES = 1 | 1 << LANE | 1 << 2 * LANE
# Benchmarks are sent to the tasks in portions of at most this many shingles.
PORTION = 500_000
# Lanes count fewer words than this. Longer windows are verified without a look at their fingerprints.
MOST_WORDS = 1 << LANE - 1


def words_of(text: Column) -> Column:
    """Lower-case words between ASCII white space; an empty array for NULL and empty texts."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+")
    return F.filter(words, lambda w: w != "")


def shingles_of(words: str) -> Column:
    """The hash of each run of five words; an empty array for fewer words.

    The one-element transform names the words' hashes, so that each is made once.
    """
    run = ", ".join(f"get(hashes, i + {k})" for k in range(SHINGLE))
    return F.expr(
        f"transform(array(transform({words}, w -> xxhash64(w))), hashes -> if(size(hashes) < {SHINGLE},"
        f" array(), transform(sequence(0, size(hashes) - {SHINGLE}), i -> xxhash64({run}))))[0]")


def fingerprint(words: str) -> Column:
    """SimHash: a bit is set if more than half of the words' hashes have it."""
    hashes = f"transform({words}, w -> xxhash64(w))"
    bits = []
    for k in range(LANE):
        counts = f"aggregate(hashes, 0L, (n, h) -> n + (shiftrightunsigned(h, {k}) & {LANES}L))"
        # Adding this makes the top bit of a lane tell whether its count is over half.
        over = f"({counts} + ({(1 << LANE - 1) - 1}L - size(hashes) div 2) * {LANES}L)"
        bits.append(f"shiftleft(shiftrightunsigned({over}, {LANE - 1}) & {LANES}L, {k})")
    # The one-element transform names the hashes, so that they are made once.
    return F.expr(f"transform(array({hashes}), hashes -> {' | '.join(bits)})[0]")


def similarity(a: str, b: str) -> Column:
    """Jaccard similarity of two sorted arrays of shingles, each weighted by how often it occurs.

    Most shingles occur once. Only the further occurrences of the others are counted one by one.
    """
    more_a, more_b = (f"filter({s}, (v, i) -> i > 0 and v = get({s}, i - 1))" for s in (a, b))
    common = F.expr(
        f"size(array_intersect({a}, {b})) + transform(array(struct({more_a} as a, {more_b} as b)), more ->"
        " aggregate(array_intersect(more.a, more.b), 0, (n, s) -> n + least("
        "size(more.a) - size(array_remove(more.a, s)), size(more.b) - size(array_remove(more.b, s)))))[0]")
    return common / (F.size(a) + F.size(b) - common)


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", item_id_col: str = "item_id",
                  item_text_col: str = "text") -> DataFrame:
    """Documents with a passage at least ``SIMILARITY`` similar to a benchmark item.

    Columns: the document's id, ``item_id`` and the highest ``similarity``.
    Documents are searched whole, and an item counts as a whole, however long.
    Documents and items that are NULL, empty or shorter than a shingle match nothing.
    """
    words = benchmark.select(F.col(item_id_col).alias("item"), words_of(F.col(item_text_col)).alias("words"))
    items = words.where(F.size("words") >= SHINGLE).select(
        "item", F.size("words").alias("length"), fingerprint("words").alias("print"),
        shingles_of("words").alias("shingles"))
    total = items.agg(F.sum(F.size("shingles"))).first()[0] or 0
    portions = -(-total // PORTION) or 1
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    found = [
        _find(texts, items.where(F.pmod(F.hash("item"), F.lit(portions)) == p))
        for p in range(portions)
    ]
    return reduce(DataFrame.unionByName, found).groupBy("doc", "item").agg(
        F.max("similarity").alias("similarity")
    ).select(F.col("doc").alias(id_col), F.col("item").alias("item_id"), "similarity")


def _find(texts: DataFrame, items: DataFrame) -> DataFrame:
    # Outer explodes, because for inner ones Spark evaluates the array once more to drop empty ones.
    anchors = items.select("length", F.posexplode("shingles").alias("at", "shingle")).distinct()
    places = texts.select("doc", words_of(F.col("text")).alias("words")).select(
        "doc", F.posexplode_outer(shingles_of("words")).alias("place", "shingle"))
    spans = places.join(F.broadcast(anchors), "shingle").select(
        "doc", F.greatest(F.col("place") - F.col("at"), F.lit(0)).alias("start"), "length"
    ).distinct().groupBy("doc").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    # Only documents that share a shingle with the benchmark are cut into windows.
    folder = run_folder(texts.sparkSession, "benchmark-spans")
    spans.write.parquet(folder)
    spans = texts.sparkSession.read.parquet(folder)
    windows = texts.join(spans, "doc").select(
        "doc", "spans", words_of(F.col("text")).alias("words")
    ).select("doc", F.explode_outer(F.expr(
        "transform(spans, s -> struct(s.length, slice(words, s.start + 1, s.length) as window))"
    )).alias("span")).select("doc", "span.length", "span.window")
    prints = windows.where(F.size("window") >= SHINGLE).select(
        "doc", "length", fingerprint("window").alias("print"), F.array_sort(shingles_of("window")).alias("own"))
    targets = items.select("item", "length", F.col("print").alias("target"), F.array_sort("shingles").alias("shingles"))
    near = (prints["length"] == targets["length"]) & (
        (F.bit_count(F.col("print").bitwiseXOR(F.col("target"))) <= RADIUS) | (prints["length"] >= MOST_WORDS))
    return prints.join(F.broadcast(targets), near).select(
        "doc", "item", similarity("own", "shingles").alias("similarity")
    ).where(F.col("similarity") >= SIMILARITY)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold an item of the benchmark, and which."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return find_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
