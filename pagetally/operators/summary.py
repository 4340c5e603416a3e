"""Inclusive name and combination counts.

Every count derives from one histogram, ``index.groupBy(by, mask).count()``,
computed with map-side partial aggregation. Each histogram row is expanded
into the subsets of its mask that have a wanted size, and their counts are
summed. One more row per group, with every name and no page, keeps
combinations that no page has. Labels and ordinals are computed from the
combination's mask, so no join is needed and the page data is never expanded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.functions.dictionary import NameList
from pagetally.functions.masks import label_of_mask, ordinal_of_mask, with_submasks


def mask_histogram(index: DataFrame, by=(), mask_col: str = "mask",
                   weight_col: str | None = None) -> DataFrame:
    """Pages per exact mask within each group (rows counted, or ``weight_col`` summed).

    Mask 0 is not filtered here: it expands to no combination, and a filter
    would be pushed below the projection that computes the mask and repeat
    the text search.
    """
    by = list(by)
    return (
        index.groupBy(*by, F.col(mask_col).alias("mask"))
        .agg(
            (F.count(F.lit(1)) if weight_col is None else F.sum(weight_col)).cast("long").alias("pages")
        )
    )


def combination_counts(index: DataFrame, names: NameList, by=(), sizes=None,
                       groups: DataFrame | None = None, mask_col: str = "mask",
                       weight_col: str | None = None) -> DataFrame:
    """Rows ``(*by, ordinal, label, count)``: pages whose mask holds each combination.

    ``groups`` lists the groups to report (zeros included); by default they
    are the groups present in ``index``. Without ``by`` there is exactly one
    group, so an empty index still yields every combination with count 0.
    """
    by = list(by)
    hist = mask_histogram(index, by, mask_col, weight_col)
    if by:
        if groups is None:
            groups = hist
        base = groups.select(*by).distinct()
    else:
        base = index.sparkSession.range(1)
    every_name = base.select(*by, F.lit(names.full_mask).cast("long").alias("mask"),
                             F.lit(0).cast("long").alias("pages"))
    summed = (
        with_submasks(every_name.unionByName(hist), "mask", names, sizes)
        .groupBy(*by, "combo")
        .agg(F.sum("pages").alias("count"))
    )
    return summed.select(
        *by,
        ordinal_of_mask("combo", names).cast("int").alias("ordinal"),
        label_of_mask(F.col("combo"), names).alias("label"),
        F.col("count").cast("long").alias("count"),
    )


def summary_report(index: DataFrame, names: NameList, by=(), groups: DataFrame | None = None,
                   mask_col: str = "mask", weight_col: str | None = None) -> DataFrame:
    """All ``2**n - 1`` counts in report order: names, pairs, triples, ...

    With ``weight_col`` the input is already a histogram and its weights
    are summed instead of rows counted.
    """
    return combination_counts(index, names, by, None, groups, mask_col, weight_col)


def mention_counts(index: DataFrame, names: NameList, by=(), groups: DataFrame | None = None,
                   weight_col: str | None = None) -> DataFrame:
    """Pages per single name: ``(*by, position, full_name, pages)``.

    With ``weight_col`` the input is a histogram whose weights are summed.
    """
    by = list(by)
    singles = combination_counts(index, names, by, {1}, groups, weight_col=weight_col)
    # Single names come first in the report, so the ordinal tells names with equal text apart.
    positions = F.array(*[F.lit(p) for p in sorted(n.position for n in names.names)])
    position = F.element_at(positions, F.col("ordinal").cast("int"))
    return singles.select(
        *by, position.cast("int").alias("position"), F.col("label").alias("full_name"),
        F.col("count").alias("pages"),
    )


def pair_counts(index: DataFrame, names: NameList, by=(), groups: DataFrame | None = None,
                weight_col: str | None = None) -> DataFrame:
    """Pages mentioning both names of each pair; ordinals count among pairs."""
    by = list(by)
    pairs = combination_counts(index, names, by, {2}, groups, weight_col=weight_col)
    return pairs.select(
        *by, (F.col("ordinal") - F.lit(len(names.names))).cast("int").alias("ordinal"), "label", "count"
    )
