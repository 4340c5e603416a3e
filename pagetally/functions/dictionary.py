"""Name lists: the literals searched for, their one-character codes and labels.

A name list is tiny by construction (at most 63 names, one bit each in a
``long`` mask), so it is resolved once on the driver and turned into Column
expressions and literal tables; it never scales with the crawl.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_NAMES = 63


@dataclass(frozen=True)
class Name:
    position: int
    full_name: str
    code: str
    short_name: str

    @property
    def bit(self) -> int:
        return 1 << self.position


@dataclass(frozen=True)
class NameList:
    """An ordered list of names; codes default to a name's first character."""

    names: tuple[Name, ...]
    list_name: str = ""

    @classmethod
    def of(cls, full_names, codes=None, short_names=None, list_name: str = "") -> "NameList":
        full_names = list(full_names)
        codes = list(codes) if codes is not None else [None] * len(full_names)
        shorts = list(short_names) if short_names is not None else list(full_names)
        names = tuple(
            Name(i, n, c if c is not None else n[:1], s)
            for i, (n, c, s) in enumerate(zip(full_names, codes, shorts))
        )
        return cls(names, list_name)

    @classmethod
    def from_table(cls, watch_names: DataFrame, list_name: str = "default") -> "NameList":
        """Collect one list from a ``watch_names``-shaped table and validate it.

        The collect is bounded: at most ``MAX_NAMES + 1`` rows ever reach the
        driver, and a longer list is rejected.
        """
        rows = (
            watch_names.where(F.col("list_name") == F.lit(list_name))
            .select("position", "full_name", "code", "short_name")
            .distinct()
            .orderBy("position")
            .limit(MAX_NAMES + 1)
            .collect()
        )
        if not rows:
            raise ValueError(f"name list {list_name!r} is empty or missing")
        names = tuple(
            Name(
                int(r["position"]),
                r["full_name"],
                r["code"] if r["code"] is not None else (r["full_name"] or "")[:1],
                r["short_name"],
            )
            for r in rows
        )
        result = cls(names, list_name)
        result.validate()
        return result

    def problems(self) -> list[str]:
        found = []
        if len(self.names) > MAX_NAMES:
            found.append(f"more than {MAX_NAMES} names")
        positions = [n.position for n in self.names]
        if len(set(positions)) != len(positions):
            found.append("repeated positions")
        if any(p < 0 or p >= MAX_NAMES for p in positions):
            found.append("position outside 0..62")
        if any(not n.full_name for n in self.names):
            found.append("empty name")
        if any(n.code is None or len(n.code) != 1 for n in self.names):
            found.append("code is not exactly one character")
        codes = [n.code for n in self.names]
        if len(set(codes)) != len(codes):
            found.append("two names share a code")
        return found

    def validate(self) -> "NameList":
        """Refuse a list whose names would be ambiguous or unusable."""
        found = self.problems()
        if found:
            raise ValueError(f"invalid name list {self.list_name!r}: {', '.join(found)}")
        return self

    # ---- derived tables -------------------------------------------------

    @property
    def full_mask(self) -> int:
        return sum(n.bit for n in self.names)

    @property
    def ordered(self) -> list[Name]:
        return sorted(self.names, key=lambda n: n.position)

    # ---- column expressions ---------------------------------------------

    def mask_of_text(self, text: Column) -> Column:
        """Bit mask of the names occurring in ``text`` as literal substrings.

        Case-sensitive, no folding or word boundaries; NULL text holds nothing.
        """
        terms = [
            F.when(text.contains(F.lit(n.full_name)), F.lit(n.bit)).otherwise(F.lit(0))
            for n in self.names
        ]
        total = terms[0]
        for term in terms[1:]:
            total = total + term
        return total.cast("long")

    def mask_of_codes(self, codes: Column) -> Column:
        """Bit mask of the names whose code occurs in a stored code string.

        Unknown characters, repeats and order are ignored; NULL holds nothing.
        """
        terms = [
            F.when(F.coalesce(codes.contains(F.lit(n.code)), F.lit(False)), F.lit(n.bit)).otherwise(
                F.lit(0)
            )
            for n in self.names
        ]
        total = terms[0]
        for term in terms[1:]:
            total = total + term
        return total.cast("long")

    def codes_of_mask(self, mask: Column) -> Column:
        """The codes of the names in ``mask``, in position order."""
        return F.concat(
            *[
                F.when((mask.bitwiseAND(F.lit(n.bit))) != 0, F.lit(n.code)).otherwise(F.lit(""))
                for n in self.ordered
            ]
        )

    def names_of_mask(self, mask: Column) -> Column:
        """The full names in ``mask``, in position order (empty array when none)."""
        return F.filter(
            F.array(
                *[
                    F.when((mask.bitwiseAND(F.lit(n.bit))) != 0, F.lit(n.full_name))
                    for n in self.ordered
                ]
            ),
            lambda x: x.isNotNull(),
        )

    def name_rows(self) -> list[tuple[int, str, str, str, int]]:
        return [(n.position, n.full_name, n.code, n.short_name, n.bit) for n in self.names]


# The four terms of the end-to-end slice over plain documents and web pages,
# in position order; each is its own label and its first letter its code.
COMMON_TERMS = NameList.of(["that", "with", "from", "of the"], list_name="common terms")
