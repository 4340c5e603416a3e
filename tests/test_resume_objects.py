"""A stopped ingest finished from stored files; names, pages and files are made up for the test."""

from __future__ import annotations

import pytest

from pagetally.functions.dictionary import NameList
from pagetally.sources.objects import split_records

NAMES = NameList.of(["Ann", "Bo"])
LOG = "load_id long, crawl string, first_line long, end_line long, status string, started_at timestamp, finished_at timestamp"
# Line 0 is done; "a" is listed on an open line as well.
LINES = [(0, "a"), (1, "b"), (2, "c"), (3, "d"), (4, "a"), (5, "e")]
KEPT = [("C1", "u1", "B", 2, 0), ("C1", "u9", "A", 1, 0)]
EXPECTED = {("C1", "u1", "AB", 3, 5), ("C1", "u2", "AB", 3, 1), ("C1", "u4", "A", 1, 3), ("C1", "u9", "A", 1, 0)}


def test_records_are_split_alike_in_pieces_of_any_size():
    data = b"WARC/1.0\r\na\r\n\r\nx\r\n\r\nWARC/1.0\r\nb\r\n\r\n\r\n\r\n\r\nWARC/1.0\r\n\r\n\r\nWARC/1.0\r\nc\r\n\r\nWARC\r\n\r\n"
    whole = list(split_records([data]))
    assert whole == data[10:-4].split(b"\r\n\r\nWARC/1.0\r\n") and len(whole) == 4
    for size in range(1, len(data)):
        assert list(split_records(data[i : i + size] for i in range(0, len(data), size))) == whole
