"""Period comparison: counts of several periods side by side, as the comparison chart reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_periods(counts: DataFrame, periods: list[str]) -> DataFrame:
    """Pivot ``(period, ordinal, label, count)`` rows into one column per period.

    The period list is given, so the pivot needs no extra pass to find its
    values and the column order is fixed. Missing counts become 0. No
    difference or growth rate is derived.
    """
    wide = (
        counts.where(F.col("period").isin(periods))
        .groupBy("ordinal", "label")
        .pivot("period", periods)
        .agg(F.sum("count"))
    )
    return wide.select(
        "ordinal", "label", *[F.coalesce(F.col(f"`{p}`"), F.lit(0)).cast("long").alias(p) for p in periods]
    )
