"""From raw documents to token ids: filter, deduplicate, decontaminate, redact, encode.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, folder)``,
where ``folder`` holds the benchmark and the labels, and returns the documents that go
on, with the columns of ``documents``; the last returns their token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.functions.sizing import run_folder
from pagetally.llm import byte_bpe, decontaminate, fertility, jaccard_join, personal_data


def without(spark: SparkSession, docs: DataFrame, dropped: DataFrame, stage: str) -> DataFrame:
    """The documents whose id isn't in ``dropped``.

    The ids are stored first: Spark then knows their size when it chooses the
    join, and moves the texts only if the ids are many.
    """
    path = run_folder(spark, f"dropped-{stage}")
    dropped.select("doc_id").distinct().write.parquet(path)
    return docs.join(spark.read.parquet(path), "doc_id", "left_anti").select(*docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop short, repetitive and garbled documents."""
    texts = docs.select("doc_id", "lang", "text")
    good = fertility.good_documents(spark, folder)
    judged = fertility.filter_documents(spark, texts, good, fertility.read_piece_model(), drop=["text"])
    return without(spark, docs, judged.where(~F.col("kept")), "quality")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that links of near equality connect, keep the one with the least id."""
    groups = jaccard_join.link_documents(spark, docs)
    return without(spark, docs, groups.where("component_id != doc_id"), "copies")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return without(spark, docs, decontaminate.find_passages(docs, benchmark), "benchmark")


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind, and bring the number of characters up to date."""
    redacted = personal_data.remove_personal_data(docs)
    return redacted.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    texts = docs.select("doc_id", "text")
    return byte_bpe.encode(texts, byte_bpe.Vocabulary.read(path), drop=["text"])


STAGES = [
    ("quality rules", keep_good_text),
    ("near copies", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored for the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    path = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
