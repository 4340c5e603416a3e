"""Count sheets: the CSV files the period and comparison charts read.

Sheets arrive as text lines ``(sheet, line_no, line)``. Each line loses one
trailing carriage return and empty lines are skipped; line 0 is the header.
Two layouts exist: two-column period sheets (``Candidate,count``) and wide
comparison sheets (``Candidate`` plus one column per series).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.functions.text import drop_one_trailing_cr, parse_int, unquote

PERIOD_HEADER = "Candidate,count"
LABEL_FIELD = "Candidate"
IGNORED_FIELD = "value"


def clean_lines(lines: DataFrame) -> DataFrame:
    """Lines with one trailing CR removed; empty lines dropped."""
    cleaned = lines.select("sheet", "line_no", drop_one_trailing_cr(F.col("line")).alias("line"))
    return cleaned.where(F.col("line") != "")


def read_sheet_file(spark, path: str) -> DataFrame:
    """Read CSV files as sheet lines: ``sheet`` is the file name, ``line_no`` the position."""
    whole = spark.read.text(path, wholetext=True).select(
        F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)\z", 1).alias("sheet"), "value"
    )
    pieces = F.split(F.col("value"), "\n")
    return whole.select("sheet", F.posexplode(pieces).alias("line_no", "line")).select(
        "sheet", F.col("line_no").cast("int").alias("line_no"), "line"
    )


def period_sheet_rows(lines: DataFrame) -> DataFrame:
    """Data rows of two-column sheets: ``sheet, line_no, label, count``.

    A line splits at its first comma; the label loses enclosing quotes; the
    count is the trimmed text as an integer, 0 when empty, NULL otherwise.
    """
    cleaned = clean_lines(lines)
    data = cleaned.where(F.col("line_no") != 0)
    label = unquote(F.substring_index(F.col("line"), ",", 1))
    has_comma = F.instr(F.col("line"), ",") > 0
    count_text = F.when(has_comma, F.expr("substring(line, instr(line, ',') + 1)")).otherwise(F.lit(""))
    trimmed = F.btrim(count_text, F.lit(" "))
    count = F.when(trimmed == "", F.lit(0).cast("long")).otherwise(parse_int(count_text))
    return data.select("sheet", F.col("line_no").cast("int").alias("line_no"),
                       label.alias("label"), count.alias("count"))


def period_sheets(lines: DataFrame) -> DataFrame:
    """Rows of sheets whose header is exactly ``Candidate,count``."""
    headers = clean_lines(lines).where(
        (F.col("line_no") == 0) & (F.col("line") == F.lit(PERIOD_HEADER))
    ).select("sheet")
    rows = period_sheet_rows(lines)
    return rows.join(headers, "sheet", "left_semi")


def unpivot_sheets(lines: DataFrame, least_fields: int = 3) -> DataFrame:
    """Wide sheets as ``sheet, line_no, label, series, count`` (non-numbers read as 0).

    A wide sheet's header has a ``Candidate`` field and at least
    ``least_fields`` fields; every header field but ``Candidate`` and ``value`` is a series.
    Headers (one row per sheet) are joined to the data lines on the sheet.
    """
    cleaned = clean_lines(lines)
    fields = F.transform(F.split(F.col("line"), ","), lambda f: unquote(f))
    headers = cleaned.where(F.col("line_no") == 0).select("sheet", fields.alias("header"))
    headers = headers.where(
        F.array_contains("header", LABEL_FIELD) & (F.size("header") >= least_fields)
    ).select(
        "sheet",
        "header",
        (F.array_position("header", LABEL_FIELD) - 1).cast("int").alias("label_at"),
    )
    data = cleaned.where(F.col("line_no") != 0).select("sheet", "line_no", fields.alias("fields"))
    joined = data.join(headers, "sheet")
    series = joined.select(
        "sheet",
        "line_no",
        F.get(F.col("fields"), F.col("label_at")).alias("label"),
        "fields",
        F.posexplode("header").alias("at", "series"),
    ).where(~F.col("series").isin(LABEL_FIELD, IGNORED_FIELD))
    value = F.get(F.col("fields"), F.col("at"))
    count = F.coalesce(parse_int(value), F.lit(0).cast("long"))
    return series.select(
        "sheet", F.col("line_no").cast("int").alias("line_no"), "label", "series", count.alias("count")
    )
