"""Spelling variants against plain comparison of all words; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from pagetally.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(rows):
    counts = Counter()
    for key, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{key}:{run}".encode())
            if h % 199 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] += 1
    counts = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    near = {w: sorted((-counts[v], v) for v in counts if one_edit(w, v)) for w in counts}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 5 * n else None for w, n in counts.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return sorted((w, form[w] or "", root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items())


@pytest.mark.parametrize("small", [False, True])
def test_forms_match_plain_comparison(spark, monkeypatch, small):
    if small:  # many cells, deep trees and early handovers
        for name, value in {"CELL_WORDS": 8, "SAMPLE_PER_CELL": 4, "LEAF_WORDS": 2, "COUNTED_WORDS": 50}.items():
            monkeypatch.setattr(spelling, name, value)
    draw = random.Random(11)
    words = ["".join(draw.choices("abnorsté×", k=draw.randint(6, 9))) for _ in range(25)]
    weights = [5 ** draw.randint(0, 3) for _ in words]
    for _ in range(200):  # variants of variants, each rarer
        i = draw.randrange(len(words))
        at, letter = draw.randrange(len(words[i])), draw.choice(["", "a", "n", "é", "ab"])
        words.append(words[i][:at] + letter + words[i][at + len(letter[:1]) :])
        weights.append(max(weights[i] / 6, 0.5))
    rows = [(i, " ".join(w.capitalize() if draw.random() < 0.1 else w for w in draw.choices(words, weights, k=80)))
            for i in range(400)]
    rows += [(900, None), (901, ""), (902, ("x" * 30_000 + " ") * 6), (903, "1234567 " * 9), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, n int").repartition(3)
    found = [tuple(r) for r in spelling.spelling_variants(docs).collect()]
    assert sorted((w, form or "", *rest) for w, form, *rest in found) == expected(rows)
    assert any(form and root != form for _, form, root, *_ in found)


def test_an_empty_table_has_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "doc_id long, text string")).collect() == []
