"""Personal data in texts, also where it is disguised, with spans in the source.

Plain identifiers are found in the text as it is. Then a transducer rewrites
look-alike letters, spelled digits and disguised ``@`` and ``.`` and remembers
which source characters each piece came from. Identifiers that only the
rewritten text shows are mapped back to source characters.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetally.llm.batches import add_columns
from pagetally.llm.spans import Span, joined, overlaps

KINDS = ["email", "ip", "card", "phone"]

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")  # no part is mandatory, so long runs are read once
DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Letters of other scripts that look like ASCII letters.
LOOKALIKES = dict(zip(
    "АВЕЗКМНОРСТУХаеорсухіјѕԁΑΒΕΖΗΙΚΜΝΟΡΤΥΧοαν",
    "ABE3KMHOPCTYXaeopcyxijsdABEZHIKMNOPTYXoav",
))
INVISIBLE = "­​‌‍⁠﻿"
SPELLED = {w: str(i) for i, w in enumerate(
    "zero one two three four five six seven eight nine".split())}
_WORD = rf"\b(?:{'|'.join(SPELLED)})\b"
# Ends of host names that make a bare "dot" part of an address; so do numbers.
_LAST = r"(?:com|org|net|edu|gov|info|io|co|eu|uk|de|fr|es|it)\b"
_BARE_DOT = rf"\x20dot\x20(?=(?:[\w-]{{1,63}}\x20dot\x20){{0,5}}{_LAST}|[0-9]|{_WORD})"
DISGUISES = re.compile(
    rf"""(?P<at>\x20?[(\[{{<]\x20?at\x20?[)\]}}>]\x20?|(?<=\w)\x20at\x20(?=[\w-]{{1,63}}{_BARE_DOT}))
    |(?P<dot>\x20?[(\[{{<]\x20?dot\x20?[)\]}}>]\x20?|(?<=\w){_BARE_DOT})
    |(?P<plus>\bplus\x20(?={_WORD}|[0-9]))
    |(?P<digit>{_WORD}(?:\x20(?={_WORD}))?)
    |(?P<nothing>[{INVISIBLE}]+)""",
    re.VERBOSE | re.IGNORECASE,
)
STANDS_FOR = {"at": "@", "dot": ".", "plus": "+", "nothing": ""}
# A quick search for what any disguise needs, so that most texts are not rewritten. Spelled digits
# only matter beside other digits, with what may stand between the digits of an identifier.
HINTS = [f"{bracket}{space}{word}" for bracket in "([{<" for space in ("", " ") for word in ("at", "dot")]
HINTS += [" dot ", *INVISIBLE]
_BETWEEN = r"[\x20().+-]*"
SPOKEN = re.compile(
    rf"(?:\bplus\x20|{_WORD}{_BETWEEN})(?:{_WORD}|[0-9])|[0-9]{_BETWEEN}{_WORD}", re.IGNORECASE)


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def emails(text: str) -> list[Span]:
    """An address is what surrounds an ``@``: the widest local part that is still free, a dotted domain."""
    found: list[Span] = []
    free, at = 0, text.find("@")
    while at >= 0:
        low, step = at, 64
        while low > free:  # look back in growing steps, so that no long run is read again and again
            part = text[max(free, low - step) : low]
            rest = len(part.rstrip(LOCAL))
            low -= len(part) - rest
            if rest:
                break
            step *= 2
        domain = DOMAIN.match(text, at + 1) if low < at else None
        if domain:
            free = domain.end()
            found.append((low, free, "email"))
        at = text.find("@", max(at + 1, free))
    return found


def addresses(text: str) -> list[Span]:
    """Every four numbers of a dotted row, from its start, are an address if none is over 255."""
    found = []
    for row in DOTTED.finditer(text):
        if row.end() - row.start() < 7:
            continue
        parts, start = row[0].split("."), row.start()
        for i in range(0, len(parts) - 3, 4):
            end = start + sum(map(len, parts[i : i + 4])) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255
                   for p in parts[i : i + 4]):
                found.append((start, end, "ip"))
            start = end + 1
    return found


def numbers(text: str) -> list[Span]:
    """Card and phone numbers by their count of digits; cards must pass the Luhn check."""
    found = []
    for m in DIGITS.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((*m.span(), "card"))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((*m.span(), "phone"))
    return found


def identifiers(text: str) -> list[Span]:
    return (emails(text) if "@" in text else []) + addresses(text) + numbers(text)


class Plain(dict):
    """Character table for ``str.translate``: ASCII for look-alikes and digits of any script."""

    def __missing__(self, code: int) -> int:
        char = chr(code)
        plain = LOOKALIKES.get(char, char)
        if 0xFF01 <= code <= 0xFF5E:  # full-width forms of ASCII
            plain = chr(code - 0xFEE0)
        elif code > 127 and char.isdecimal():
            plain = str(unicodedata.decimal(char))
        self[code] = ord(plain)
        return self[code]


PLAIN = Plain()


def rewrite(text: str) -> tuple[str, list[tuple[int, int, int, int]]] | None:
    """The text without disguises and its changed pieces, or None if there are none.

    A piece is (start, end, source start, source end). Look-alikes keep their
    place, so each of them is a piece of one character.
    """
    plain = text if text.isascii() else text.translate(PLAIN)
    lower = plain.lower()
    hidden = any(h in lower for h in HINTS)
    spoken = any(w in lower for w in ("plus ", *SPELLED)) and SPOKEN.search(plain)
    if plain == text and not hidden and not spoken:
        return None
    changes = [(i, i + 1, b) for i, (a, b) in enumerate(zip(text, plain)) if a != b] \
        if plain != text else []
    if hidden or spoken:
        words = [
            (*m.span(), SPELLED[m[0].strip().lower()] if m.lastgroup == "digit"
             else STANDS_FOR[m.lastgroup])
            for m in DISGUISES.finditer(plain)
        ]
        changes = sorted([c for c in changes if not _inside(c, words)] + words)
    out, pieces, done, size = [], [], 0, 0
    for low, high, new in changes:
        out += [text[done:low], new]
        size += low - done
        pieces.append((size, size + len(new), low, high))
        size += len(new)
        done = high
    return "".join([*out, text[done:]]), pieces


def _inside(change: tuple[int, int, str], words: list[tuple[int, int, str]]) -> bool:
    i = bisect_right(words, change[0], key=lambda w: w[0]) - 1
    return i >= 0 and change[0] < words[i][1]


def disguised(text: str) -> list[Span]:
    """Identifiers that the rewritten text shows and that hold a changed piece, in source characters."""
    rewritten = rewrite(text)
    if rewritten is None:
        return []
    plain, pieces = rewritten
    starts = [p[0] for p in pieces]

    def source(at: int, is_end: bool) -> int:
        i = bisect_right(starts, at - is_end) - 1
        if i < 0:
            return at
        _, end, low, high = pieces[i]
        if at - is_end < end:
            return high if is_end else low
        return high + at - end

    found = []
    for low, high, kind in identifiers(plain):
        i = bisect_right(starts, high - 1) - 1
        if i >= 0 and pieces[i][1] > low:
            found.append((source(low, False), source(high, True), kind))
    return found


def find(text: str | None) -> tuple[list[Span], list[Span]]:
    """Plain identifiers, and the disguised ones that overlap none of them."""
    base = identifiers(text or "")
    return base, [s for s in disguised(text or "") if not overlaps(s, base)]


def redact(text: str, spans: list[Span]) -> str:
    """Put ``[kind]`` in the place of each span; overlapping spans are one, named by the first."""
    out, done = [], 0
    for low, high, kind in sorted(spans):
        if low >= done:
            out += [text[done:low], f"[{kind}]"]
        done = max(done, high)
    return "".join([*out, text[done:]])


def find_personal_data(docs: DataFrame, text_col: str = "text", drop=()) -> DataFrame:
    """Add ``base_spans`` and ``spans`` of every whole text; both are empty where nothing is found."""
    def start():
        def compute(texts: list) -> list:
            found = [find(t) for t in texts]
            return [[joined(b, KINDS) for b, _ in found], [joined(b + m, KINDS) for b, m in found]]

        return compute

    added = T.StructType([T.StructField(c, T.StringType()) for c in ("base_spans", "spans")])
    return add_columns(docs, text_col, added, start, drop)


def remove_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace what is found by its kind in brackets; NULL texts stay NULL."""
    def start():
        return lambda texts: [[None if t is None else redact(t, sum(find(t), [])) for t in texts]]

    columns = docs.columns
    added = T.StructType([T.StructField(text_col, T.StringType())])
    return add_columns(docs, text_col, added, start).select(*columns)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of plain identifiers, their digest, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return find_personal_data(docs, drop=["text"]).select(
        "doc_id",
        *[F.regexp_count("base_spans", F.lit(f"{k}:")).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2("base_spans", 256).alias("base_sha256"),
        "spans",
    )
