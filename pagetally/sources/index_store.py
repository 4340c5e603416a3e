"""The exported index store: one row per stored cell version.

Cells are ``(row_key, family, qualifier, value, written_at, crawl)``. The
code cell has qualifier ``candidate`` and holds the codes of the names found;
posting cells have a full name as qualifier. Per ``(crawl, row_key)`` the
code cell version with the latest ``written_at`` is visible, ties going to
the greatest value in byte order with NULL lowest. Row keys are compared
exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CODE_FAMILY = "cc"
CODE_QUALIFIER = "candidate"


def code_cells(cells: DataFrame) -> DataFrame:
    """Cells of family ``cc`` and qualifier ``candidate``."""
    return cells.where(
        (F.col("family") == F.lit(CODE_FAMILY)) & (F.col("qualifier") == F.lit(CODE_QUALIFIER))
    )


def visible_codes(cells: DataFrame) -> DataFrame:
    """The visible code cell per ``(crawl, row_key)``: ``crawl, row_key, value, written_at``.

    A maximum over ``(written_at, value)`` structs: partial aggregation
    folds the hundreds of versions of a popular key on the map side.
    """
    latest = F.max(F.struct("written_at", "value")).alias("v")
    return (
        code_cells(cells)
        .groupBy("crawl", "row_key")
        .agg(latest)
        .select("crawl", "row_key", "v.value", "v.written_at")
    )
