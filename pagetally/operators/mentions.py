"""Finding names in text and decoding stored code strings.

A mention is a case-sensitive literal substring: no trimming, no case,
white-space or Unicode folding, no word boundaries. Each name is searched
once per row, inside one projection, so the whole step stays in generated
code with no Python evaluation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.functions.dictionary import NameList


def with_mentions(pages: DataFrame, names: NameList, text_col: str = "text",
                  keep_unmentioned: bool = False) -> DataFrame:
    """Add ``mask`` (sum of 2**position of the names found) and ``codes``.

    Without ``keep_unmentioned`` only rows mentioning a name are kept. The
    mask is produced by a generator over a one-element array, so the filter
    ``mask <> 0`` cannot be pushed below the search and repeat it.
    """
    mask = names.mask_of_text(F.col(text_col))
    if keep_unmentioned:
        tagged = pages.withColumn("mask", mask)
    else:
        tagged = pages.select(
            "*", F.explode(F.filter(F.array(mask), lambda m: m != 0)).alias("mask")
        )
    return tagged.withColumn("codes", names.codes_of_mask(F.col("mask")))


def filter_mentions(pages: DataFrame, names: NameList, text_col: str = "text") -> DataFrame:
    """Rows whose text mentions at least one name (text kept)."""
    return with_mentions(pages, names, text_col).drop("mask", "codes")


def tag_mentions(pages: DataFrame, names: NameList, text_col: str = "text") -> DataFrame:
    """Rows that mention names, with ``codes`` and ``mask``; the text is dropped."""
    return with_mentions(pages, names, text_col).drop(text_col)


def decode_codes(df: DataFrame, names: NameList, codes_col: str = "codes") -> DataFrame:
    """Add ``mask`` and ``names`` decoded from a stored code string.

    Unknown characters, repeats and order are ignored; NULL or empty codes
    hold no names.
    """
    mask = names.mask_of_codes(F.col(codes_col))
    return df.withColumn("mask", mask).withColumn("names", names.names_of_mask(F.col("mask")))
