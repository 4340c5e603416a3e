"""Chart jobs over count sheets: parse, unpivot and scale counts for drawing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.plans.reports import with_ratio
from pagetally.sources import sheets as sh
from pagetally.sources.tables import load


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "count_sheets")


def read_summary_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Labels and numeric counts of every two-column period sheet."""
    return sh.period_sheets(_lines(spark, folder))


def period_summary_chart(spark: SparkSession, folder: str, year: str = "2015") -> DataFrame:
    """One period's sheet (``nov<year>.csv``) with counts scaled by its largest count."""
    lines = _lines(spark, folder).where(F.col("sheet") == F.lit(f"nov{year}.csv"))
    rows = sh.period_sheet_rows(lines)
    scaled = with_ratio(rows, ["sheet"])
    ratio = F.when(F.col("count").isNotNull(), F.col("ratio"))
    return scaled.select("line_no", "label", "count", ratio.alias("ratio"))


def unpivot_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Every wide sheet as one count per label and series."""
    return sh.unpivot_sheets(_lines(spark, folder))


def compare_periods_chart(spark: SparkSession, folder: str, sheet: str = "compare.csv") -> DataFrame:
    """One wide sheet unpivoted, each count scaled by the sheet's largest count."""
    lines = _lines(spark, folder).where(F.col("sheet") == F.lit(sheet))
    rows = sh.unpivot_sheets(lines, least_fields=2)
    return with_ratio(rows, ["sheet"]).select("line_no", "label", "series", "count", "ratio")
