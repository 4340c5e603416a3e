"""Term combination counts over plain text collections.

The smallest end-to-end use of the library: search a text column for a few
terms and count the rows mentioning each term and each combination of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.functions.dictionary import COMMON_TERMS, NameList
from pagetally.operators.summary import summary_report
from pagetally.sources.tables import load


def term_summary(rows: DataFrame, text_col: str, names: NameList = COMMON_TERMS) -> DataFrame:
    """Rows ``(ordinal, label, count)`` for every non-empty set of terms.

    Each row counts once per term however often it occurs; NULL text
    mentions nothing. Rows are not merged by key: each input row is a page.
    """
    tagged = rows.select(names.mask_of_text(F.col(text_col)).alias("mask"))
    return summary_report(tagged, names)


def document_term_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Documents mentioning each of the common terms and each combination."""
    return term_summary(load(spark, folder, "documents"), "text")


def web_page_term_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The same counts over raw HTML, markup searched as it is."""
    return term_summary(load(spark, folder, "pages"), "html")
