"""Scalar string expressions shared by the readers and reports.

Patterns anchor with ``\\z`` (end of input) rather than ``$``, because Java's
``$`` also matches before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_length(text: Column) -> Column:
    """Byte length of ``text`` encoded as UTF-8 (NULL stays NULL)."""
    return F.octet_length(text).cast("long")


def strip_trailing_blanks(text: Column) -> Column:
    """Remove trailing spaces and carriage returns (not tabs or newlines)."""
    return F.regexp_replace(text, r"[ \r]+\z", "")


def drop_one_trailing_cr(text: Column) -> Column:
    """Remove one trailing carriage return, as a CSV line reader would."""
    return F.regexp_replace(text, r"\r\z", "")


def unquote(field: Column) -> Column:
    """A field wholly enclosed in double quotes loses them."""
    return F.regexp_replace(field, r'(?s)^"(.*)"\z', "$1")


def parse_int(text: Column) -> Column:
    """Base-10 integer after trimming spaces; NULL when not a number or beyond 64 bits."""
    trimmed = F.btrim(text, F.lit(" "))
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+\z"), trimmed.try_cast("long"))


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to the next ``/``, ``?`` or ``#``.

    Kept as is (no case folding, port kept); NULL when there is no ``://``.
    """
    return F.when(url.contains("://"), F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1))


def url_address(url: Column) -> Column:
    """The URL without fragment, ``http(s)://``, ``www.`` and closing slashes, its host in lower case."""
    bare = F.regexp_replace(F.regexp_replace(url, "(?s)#.*", ""), r"\A(?i:https?://)?(?i:www\.)?", "")
    host = F.regexp_extract(bare, r"\A[^/?]*", 0)
    return F.regexp_replace(F.concat(F.lower(host), F.substring(bare, F.char_length(host) + 1, F.char_length(bare))),
                            r"/+\z", "")


def utc_month(ts: Column) -> Column:
    """``yyyy-MM`` of a timestamp in UTC, whatever the session time zone; NULL stays NULL."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
    return F.date_format(day, "yyyy-MM")
