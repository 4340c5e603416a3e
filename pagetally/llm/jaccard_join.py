"""Groups of documents linked by the Jaccard similarity of their five-word shingles.

Equal sets are one node. Nodes meet in buckets, and a signature tree finds the
links in each bucket. A first pass puts every node in one bucket, which joins
most copies. The second looks again at all buckets that still hold several
groups, so that no link is lost.

Bucket keys are pairs of least hashes. Two nodes at the lowest similarity that
counts, 0.75, share none of ``KEYS`` keys with a chance below 2e-11.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetally.functions.sizing import run_folder
from pagetally.llm.batches import add_columns, list_array, portions
from pagetally.llm.shingles import mix, shingle_sets
from pagetally.llm.signature_tree import linked_groups

PERCENT = 75
KEYS = 30
BLOCK = 1500  # sets that one task compares at once

_random = np.random.default_rng(5)
FACTORS = _random.integers(1, 2**63, 2 * KEYS, np.uint64) | np.uint64(1)
MARKS = _random.integers(1, 2**63, KEYS, np.uint64)


def raw(texts: list) -> list[bytes]:
    return [(t or "").encode("utf-8", "surrogatepass") for t in texts]


def signatures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text by ``n_shingles``, ``node`` (a hash of the set) and ``keys``."""
    def start():
        def compute(texts: list) -> list:
            sizes, nodes, keys = [], [], []
            for part in portions(raw(texts)):
                for s in shingle_sets(part):
                    sizes.append(len(s))
                    if len(s):
                        nodes.append(int(mix(np.bitwise_xor.reduce(mix(s + MARKS[0]))[None])
                                         .view(np.int64)[0]))
                        least = np.array([(s * f).min() for f in FACTORS])
                        keys.append(mix(mix(least[:KEYS]) + least[KEYS:] * MARKS + MARKS)
                                    .view(np.int64))
                    else:
                        nodes.append(None)
                        keys.append(np.zeros(0, np.int64))
            return [pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                    list_array(keys, pa.int64())]

        return compute

    added = T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("node", T.LongType()),
                          T.StructField("keys", T.ArrayType(T.LongType()))])
    return add_columns(docs, text_col, added, start, drop=[text_col])


def with_sets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text by ``shingles``, its set as packed 64-bit integers."""
    def start():
        return lambda texts: [pa.array(
            [s.tobytes() for part in portions(raw(texts)) for s in shingle_sets(part)], pa.binary())]

    added = T.StructType([T.StructField("shingles", T.BinaryType())])
    return add_columns(docs, text_col, added, start, drop=[text_col])


def join_bucket(rows: pd.DataFrame) -> pd.DataFrame:
    """The groups that one block's links join: per group, the least one it now belongs to."""
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
    old = rows["component"].to_numpy()
    new = linked_groups(sets, old.copy(), PERCENT)
    return pd.DataFrame({"component": old, "joined": new}).drop_duplicates()


def connected(spark: SparkSession, edges: DataFrame, folder: str) -> DataFrame:
    """The least ``joined`` value that each ``component`` reaches over the edges.

    Every round takes the least label among neighbours, then the label's own
    label, so the number of rounds grows with the logarithm of the longest path.
    """
    both = edges.where("component != joined")
    both = both.union(both.select("joined", "component")).distinct()
    both.write.parquet(f"{folder}-edges")
    both = spark.read.parquet(f"{folder}-edges")
    both.groupBy("component").agg(F.least("component", F.min("joined")).alias("label")).write.parquet(
        f"{folder}-labels0")
    turn = 0
    while True:
        labels = spark.read.parquet(f"{folder}-labels{turn}")
        near = both.join(labels.select(F.col("component").alias("joined"), "label"), "joined")
        least = near.groupBy("component").agg(F.min("label").alias("near"))
        better = labels.join(least, "component").select(
            "component", "label", F.least("label", "near").alias("next"))
        ahead = labels.select(F.col("component").alias("next"), F.col("label").alias("further"))
        better.join(ahead, "next", "left").select(
            "component", F.least("next", "further").alias("label"),
            (F.least("next", "further") != F.col("label")).alias("changed"),
        ).write.parquet(f"{folder}-labels{turn + 1}")
        turn += 1
        labels = spark.read.parquet(f"{folder}-labels{turn}")
        if not labels.where("changed").take(1):
            return labels.select("component", F.col("label").alias("joined"))


def link_documents(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``n_shingles`` and ``component_id`` of every document.

    The component is the least id that links reach. A document without words
    has no shingles and is linked with nothing, not even with another such.
    Each input row gives one row: rows that share an id are linked by their own
    texts, and so are rows with a NULL id, whose id never names a component.
    """
    folder = run_folder(spark, "jaccard")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # Ids may repeat or be NULL, so a row is known by the hash of its id and text.
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).withColumn(
        "row", F.xxhash64("doc", "text"))
    signed = stored(signatures(texts), "signatures")
    places = signed.where("node is not null").select("node", F.explode("keys").alias("key"))

    # Keys of at least two nodes; their least node gives a bucket its name.
    shared = places.groupBy("key").agg(F.min("node").alias("pivot"), F.max("node").alias("last"))
    shared = shared.where("pivot != last").select("key", "pivot")
    members = stored(places.join(shared, "key").select("key", "node", "pivot").distinct(), "members")
    bucket = members.groupBy("node").agg(F.min("pivot").alias("bucket"))

    # One row stands for all with an equal set.
    first = signed.join(bucket, "node").groupBy("node", "bucket").agg(F.min("row").alias("row"))
    sets = stored(with_sets(texts.drop("doc").join(first, "row")).select("node", "bucket", "shingles"), "sets")
    if sets.groupBy("node").count().where("count > 1").take(1):  # rows repeated with id and text
        sets = stored(sets.dropDuplicates(["node"]), "single-sets")

    components = sets.select("node", "bucket", F.col("node").alias("component"))
    for level in range(2):  # all nodes first, then one of each group found
        heads = components.where("node = component").select("node", "component")
        found = _join_blocks(sets.join(heads, "node"), "bucket", level)
        components = stored(
            components.join(found, "component", "left").select(
                "node", "bucket", F.coalesce("joined", "component").alias("component")),
            f"components{level}")

    # Buckets that still hold several groups; of those with equal members, one is enough.
    open_keys = members.join(components, "node").groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.bit_xor(F.xxhash64("node")).alias("who"), F.count("*").alias("n"),
    ).where("low != high").groupBy("who", "n", "low", "high").agg(F.min("key").alias("key"))
    rest = members.join(open_keys.select("key", "n"), "key").join(
        components.select("node", "component"), "node").join(sets.select("node", "shingles"), "node")
    joined = connected(spark, stored(_join_all_blocks(rest), "joined"), f"{folder}/connected")

    groups = components.join(joined, "component", "left").select(
        "node", F.coalesce("joined", "component").alias("component"))
    named = signed.select("doc", "n_shingles", "node").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least = named.where("component is not null").groupBy("component").agg(F.min("doc").alias("least"))
    return named.join(least, "component", "left").select(
        F.col("doc").alias(id_col), "n_shingles", F.coalesce("least", "doc").alias("component_id"))


def _join_blocks(rows: DataFrame, bucket: str, level: int) -> DataFrame:
    """Join groups within blocks of a bucket; each node lies in one block."""
    sizes = rows.groupBy(bucket).agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.pmod(F.xxhash64("node", F.lit(level)), F.ceil(F.col("n") / BLOCK))
    return rows.join(sizes, bucket).withColumn("block", blocks).groupBy(bucket, "block").applyInPandas(
        join_bucket, "component long, joined long")


def _join_all_blocks(rows: DataFrame) -> DataFrame:
    """Join groups within whole buckets: every pair of a bucket's blocks meets in one task."""
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), parts).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), parts - 1), lambda i: F.struct(
        F.least(i, own).alias("a"), F.greatest(i, own).alias("b")))
    return rows.withColumn("pair", F.explode(pairs)).groupBy("key", "pair").applyInPandas(
        join_bucket, "component long, joined long").distinct()


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return link_documents(spark, spark.read.parquet(f"{folder}/documents.parquet"))
