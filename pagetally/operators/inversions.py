"""Counting pairs that are out of order, without sorting or holding a whole group.

Two numbers first differ at one bit: the larger one has it set. So the pairs
of two rows are told apart by the highest bits at which their positions and
their times differ. Every row sends its bits to a few counters, and looks up
the counters of the rows that lie behind it in position but before it in time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetally.operators.index import rank_within


def _prefixes(number: str, bits: int, value: int) -> Column:
    """The places where ``number`` has the bit ``value``, each with the bits above it."""
    return F.expr(
        f"transform(filter(sequence(0, {bits - 1}), b -> (shiftright({number}, b) & 1L) = {value}L),"
        f" b -> named_struct('bit', b, 'above', shiftright({number}, b + 1)))")


def overtaken_by(rows: DataFrame, group: str, position: str, time: str) -> DataFrame:
    """Add ``overtaken_by``: how many rows of the group have a higher position and an earlier time.

    Rows without any are left out. ``position`` is not negative. Each row
    makes about ``log(positions) * log(times) / 4`` small rows, whose counts
    combine within each task.
    """
    times = rank_within(rows.select(group, time).distinct(), [group], time, "_time")
    placed = rows.join(times, [group, time])
    top = placed.agg(F.max(position).alias("position"), F.max("_time").alias("time")).first()
    if top["time"] is None:
        return rows.withColumn("overtaken_by", F.lit(0).cast("long")).limit(0)
    sizes = max(int(top["position"]).bit_length(), 1), int(top["time"]).bit_length()

    def cells(position_bit: int, time_bit: int) -> DataFrame:
        each = placed.withColumn("_position", F.explode(_prefixes(position, sizes[0], position_bit)))
        return each.withColumn("_moment", F.explode(_prefixes("_time", sizes[1], time_bit)))

    key = [group, "_position", "_moment"]
    # Behind in position: the bit is set where the other's isn't. Earlier: the other way round.
    behind = cells(1, 0).groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"))
    return cells(0, 1).join(behind, key).groupBy(*rows.columns).agg(F.sum("_rows").alias("overtaken_by"))
