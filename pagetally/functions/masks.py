"""Bit-mask expressions: the subsets of a mask, and each subset's place in the report.

A page's mask has one bit per name found. Combination counts are inclusive,
so a mask contributes to every non-empty subset of its bits. The expansion
runs on the per-mask histogram, never on the pages themselves. Subsets of one
size are numbered, so only the wanted sizes are ever produced.
"""

from __future__ import annotations

from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetally.functions.dictionary import NameList


def _long_array(values) -> str:
    """SQL for a constant array; Spark folds it into one literal."""
    return f"cast(split('{','.join(map(str, values))}', ',') as array<bigint>)"


def _choose(count: int) -> tuple[str, int]:
    """A constant table of binomials up to ``count``, and its row width: ``n`` over ``k`` is at ``n * width + k``."""
    width = count + 1
    return _long_array(comb(n, k) for n in range(width) for k in range(width)), width


def with_submasks(df: DataFrame, mask_col: str, names: NameList, sizes=None,
                  out_col: str = "combo") -> DataFrame:
    """Explode each row into the non-empty submasks of ``mask_col`` that have one of ``sizes``.

    A mask of ``b`` bits has ``b over k`` submasks of size ``k``. Each number
    below that stands for one of them (the combinatorial number system), so
    other sizes cost nothing. Mask 0 yields no row. The mask column is dropped.
    """
    positions = [n.position for n in names.ordered]
    wanted = sorted(set(range(1, len(positions) + 1) if sizes is None else sizes))
    choose, width = _choose(len(positions))
    others = [c for c in df.columns if c != mask_col]
    numbered = (
        df.withColumn("_bits", F.expr(
            f"filter(array({', '.join(map(str, positions))}), p -> (shiftright({mask_col}, p) & 1L) = 1L)"))
        .withColumn("_size", F.explode(F.expr(
            f"filter(array({', '.join(map(str, wanted))}), k -> k between 1 and size(_bits))")))
        .withColumn("_number", F.explode(F.expr(
            f"sequence(0L, {choose}[size(_bits) * {width} + _size] - 1L)")))
    )
    submask = F.expr(f"""
        aggregate(
            sequence(size(_bits) - 1, 0, -1),
            named_struct('number', _number, 'open', _size, 'mask', 0L),
            (s, i) -> if(
                s.open > 0 and s.number >= {choose}[i * {width} + s.open],
                named_struct('number', s.number - {choose}[i * {width} + s.open], 'open', s.open - 1,
                             'mask', s.mask | shiftleft(1L, _bits[i])),
                s),
            s -> s.mask)""")
    return numbered.select(*others, submask.alias(out_col))


def ordinal_of_mask(mask_col: str, names: NameList) -> Column:
    """A combination's place among all: by size, then lexicographically by positions, from 1."""
    positions = [n.position for n in names.ordered]
    count = len(positions)
    choose, width = _choose(count)
    up_to_size = _long_array(sum(comb(count, k) for k in range(1, size + 1)) for size in range(width))
    held = (f"filter(sequence(0, {count - 1}), i -> "
            f"(shiftright({mask_col}, array({', '.join(map(str, positions))})[i]) & 1L) = 1L)")
    return F.expr(f"""
        aggregate(
            {held},
            named_struct('open', cast(bit_count({mask_col}) as int),
                         'place', {up_to_size}[cast(bit_count({mask_col}) as int)]),
            (s, i) -> named_struct('open', s.open - 1,
                                   'place', s.place - {choose}[({count - 1} - i) * {width} + s.open]),
            s -> s.place)""")


def label_of_mask(mask: Column, names: NameList) -> Column:
    """A single name's full name, or the short names in position order joined by ``-``."""

    def held(values) -> list[Column]:
        return [F.when(mask.bitwiseAND(F.lit(n.bit)) != 0, F.lit(v)) for n, v in zip(names.ordered, values)]

    full = F.coalesce(*held([n.full_name for n in names.ordered]))
    short = F.concat_ws("-", *held([n.short_name for n in names.ordered]))
    return F.when(F.bit_count(mask) == 1, full).otherwise(short)
