"""Writers for the index store, postings, summary CSVs and quarantine tables.

Every writer takes its destination as an argument. Replacing data relies on
Spark's overwrite modes: dynamic partition overwrite replaces only the
partitions present in the new rows, so rerunning one load or one period
leaves the others untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

INDEX_SCHEMA = StructType(
    [
        StructField("url", StringType()),
        StructField("codes", StringType()),
        StructField("mask", LongType()),
        StructField("file_seq", LongType()),
        StructField("period", StringType()),
        StructField("load_id", StringType()),
    ]
)


# Labels go out as they are: no quotes around them, no blanks trimmed.
PLAIN_CSV = {"header": True, "quote": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_loads(index_rows: DataFrame, path: str, loads: DataFrame | None = None, by_range: bool = True) -> None:
    """Write index rows, one partition per (period, load_id), URL-sorted in files.

    Rows are range-partitioned on (period, load_id, url): a task holds a
    contiguous key range, so a load lands in one file or, when it is large,
    in several balanced, URL-ordered files, and the file count stays near
    the number of loads. Only the loads present in ``index_rows`` or listed
    in ``loads`` (``period, load_id``) are replaced. A listed load gets one
    row without a URL, which readers skip: a rerun that finds no page then
    still clears the load's old rows.

    Without ``by_range`` rows stay in the tasks that hold them, and only each
    file is URL-ordered. That saves small, frequent loads a sampling job and a
    shuffle.
    """
    rows = index_rows.select("url", "codes", "mask", "file_seq", "period", "load_id")
    if loads is not None:
        marks = loads.select("period", "load_id").distinct()
        rows = rows.unionByName(marks, allowMissingColumns=True)
    if by_range:
        rows = rows.repartitionByRange("period", "load_id", "url")
    (
        rows.sortWithinPartitions("period", "load_id", "url")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("period", "load_id")
        .parquet(path)
    )


def read_loads(spark: SparkSession, path: str) -> DataFrame:
    """Read every load of an index store; partition values stay strings."""
    return spark.read.schema(INDEX_SCHEMA).parquet(path).where(F.col("url").isNotNull())


def write_summary_csv(summary: DataFrame, path: str, group_col: str = "period") -> None:
    """One CSV per group with header ``Candidate,count`` in ordinal order.

    The rows of a group (at most ``2**n - 1``) are gathered into one task,
    giving a single file in the folder ``<group_col>=<value>``. Rewriting a
    group replaces its file.
    """
    (
        summary.repartition(group_col)
        .sortWithinPartitions(group_col, "ordinal")
        .select(group_col, F.col("label").alias("Candidate"), F.col("count").alias("count"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**PLAIN_CSV)
        .partitionBy(group_col)
        .csv(path)
    )


def write_comparison_csv(wide: DataFrame, periods: list[str], path: str) -> None:
    """One CSV with header ``Candidate,<period>,...`` and a line per combination in report order."""
    (
        wide.coalesce(1).sortWithinPartitions("ordinal")
        .select(F.col("label").alias("Candidate"), *periods)
        .write.options(**PLAIN_CSV).csv(path)
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every file under ``path`` with their positions: ``file_path, line_no, line``.

    Each file is read whole, which suits the small report files written here.
    """
    whole = spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_path"), "value"
    )
    pieces = F.split(F.col("value"), "\n")
    pieces = F.when(
        F.col("value").endswith("\n"), F.slice(pieces, 1, F.size(pieces) - 1)
    ).otherwise(pieces)
    return whole.select("file_path", F.posexplode(pieces).alias("line_no", "line"))


def write_table(df: DataFrame, path: str, partition_by=()) -> None:
    """Write a quarantine or report table as Parquet, replacing its partitions."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_postings(postings: DataFrame, path: str, group_col: str, groups, work: str) -> None:
    """Rebuild whole groups (periods or crawls) of postings partitioned by entity.

    The postings are first written once to ``work``, partitioned by the
    group, so their input (the text scan behind the index) is computed a
    single time. Each group's folder under ``path`` is then replaced as a
    unit from its own ``work`` partition, so an entity that lost its last
    page leaves no stale partition behind. ``groups`` lists the group values
    to rebuild: a handful of crawls. Range partitioning on (entity, key)
    keeps files balanced however many pages one name has, and key-ordered
    for lookups.
    """
    postings.write.mode("errorifexists").partitionBy(group_col).parquet(work)
    staged = postings.sparkSession.read.schema(postings.schema).parquet(work)
    keys = [c for c in postings.columns if c not in (group_col, "entity")]
    for value in groups:
        (
            staged.where(F.col(group_col) == F.lit(value))
            .drop(group_col)
            .repartitionByRange("entity", *keys)
            .sortWithinPartitions("entity", *keys)
            .write.mode("overwrite")
            .partitionBy("entity")
            .parquet(f"{path}/{group_col}={value}")
        )


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` (a fresh folder) and return it read back.

    Used for small intermediate tables that several branches of a report
    read: the work behind them (such as a text scan) runs in one job, and
    retries of later stages read the same rows.
    """
    df.write.mode("errorifexists").parquet(path)
    # With the schema given, Spark needs no job to find it in the files.
    return df.sparkSession.read.schema(df.schema).parquet(path)
