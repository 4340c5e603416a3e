"""Name list jobs: resolve codes and judge whether each list can drive a mention job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.functions.dictionary import MAX_NAMES
from pagetally.sources.tables import load


def resolved_names(watch_names: DataFrame) -> DataFrame:
    """Every name row with its resolved code (given, else the first character) and bit."""
    code = F.coalesce(F.col("code"), F.substring(F.col("full_name"), 1, 1))
    return watch_names.select(
        "list_name", "position", "full_name", code.alias("code"), "short_name",
        F.col("position").alias("bit"),
    )


def list_verdicts(names: DataFrame) -> DataFrame:
    """Per list: valid when codes are single characters and distinct (case-sensitive),
    names non-empty, positions distinct, and at most 63 names."""
    return names.groupBy("list_name").agg(
        (
            (F.count(F.lit(1)) <= F.lit(MAX_NAMES))
            & (F.count_distinct("position") == F.count(F.lit(1)))
            & (F.count_distinct("code") == F.count(F.lit(1)))
            & F.bool_and(F.col("code").isNotNull() & (F.char_length("code") == 1))
            & F.bool_and(F.char_length("full_name") > 0)
        ).alias("valid")
    )


def dictionary_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Each name row with its resolved code and its list's verdict."""
    names = resolved_names(load(spark, folder, "watch_names"))
    verdicts = list_verdicts(names)
    return names.join(verdicts, "list_name").select(
        "list_name", F.col("position").cast("int").alias("position"), "full_name", "code", "short_name",
        F.coalesce("valid", F.lit(False)).alias("valid"),
    )
