"""When each key held each name, from the successive versions of its codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetally.functions.dictionary import NameList


def name_spans(versions: DataFrame, names: NameList, keys=("crawl", "row_key")) -> DataFrame:
    """One row per key, name and unbroken run of versions that hold the name.

    ``versions`` has the keys, ``written_at`` and ``value`` (a code string).
    ``valid_from`` is the run's first ``written_at``, ``valid_to`` that of the
    first version after it (NULL when none follows), ``versions`` its length. Of
    versions written at one time the greatest value counts, NULL lowest.

    Rows move once, by key. Both windows only look at neighbouring rows, so a key
    with very many versions is sorted on disk if need be, never held whole.
    """
    keys = list(keys)
    single = versions.repartition(*keys).groupBy(*keys, "written_at").agg(F.max("value").alias("value"))
    masks = single.select(*keys, "written_at", names.mask_of_codes(F.col("value")).alias("mask"))
    in_time = Window.partitionBy(*keys).orderBy("written_at")
    steps = masks.select(
        "*",
        F.row_number().over(in_time).alias("number"),
        F.lag("mask", 1, 0).over(in_time).alias("before"),
        F.lead("mask", 1, 0).over(in_time).alias("after"),
        F.lead("written_at").over(in_time).alias("next_at"),
    )
    # Only a run's first and last version go on; they are the same one in a run of one.
    opened, closed = F.expr("mask & ~before"), F.expr("mask & ~after")
    ends = F.filter(
        F.array(*[
            F.struct(F.lit(n.full_name).alias("full_name"), (opened.bitwiseAND(F.lit(n.bit)) != 0).alias("opens"),
                     (closed.bitwiseAND(F.lit(n.bit)) != 0).alias("closes"))
            for n in names.ordered
        ]),
        lambda end: end["opens"] | end["closes"],
    )
    runs = steps.where("mask != before or mask != after").select(
        *keys, "written_at", "next_at", "number", F.inline(ends))
    in_run = Window.partitionBy(*keys, "full_name").orderBy("written_at")

    def at_end(column: str):
        return F.when(F.col("closes"), F.col(column)).otherwise(F.lead(column).over(in_run))

    return runs.select(
        *keys, "full_name", F.col("written_at").alias("valid_from"), at_end("next_at").alias("valid_to"),
        (at_end("number") - F.col("number") + 1).cast("long").alias("versions"), "opens",
    ).where("opens").drop("opens")
