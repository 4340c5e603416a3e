"""Count sheets that tests write themselves."""

from __future__ import annotations

from pagetally.functions.sizing import run_folder
from pagetally.plans.sheets import compare_periods_chart, unpivot_periods


def test_sheet_with_one_series_is_charted_but_not_wide(spark):
    folder = run_folder(spark, "one-series")
    lines = [("one.csv", 0, "Candidate,2015"), ("one.csv", 1, "A,10"), ("one.csv", 2, "B,40")]
    spark.createDataFrame(lines, "sheet string, line_no int, line string").write.parquet(
        f"{folder}/count_sheets.parquet")
    rows = sorted(tuple(r) for r in compare_periods_chart(spark, folder, "one.csv").collect())
    assert rows == [(1, "A", "2015", 10, 0.25), (2, "B", "2015", 40, 1.0)]
    assert unpivot_periods(spark, folder).count() == 0
