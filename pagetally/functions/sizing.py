"""The shared folder for intermediate tables, and the partitions of small jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

PARTITIONS = "spark.sql.shuffle.partitions"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    It is also made the context's checkpoint folder when the context has
    none yet, so ``DataFrame.checkpoint`` writes to shared storage.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder")
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/pagetally/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def one_wave(spark: SparkSession) -> Iterator[None]:
    """Shuffle into as many partitions as the cluster works on at once, at most.

    For jobs that run many small steps one after another, where each further
    partition only adds a nearly empty task to every step.
    """
    before = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(PARTITIONS, before)
