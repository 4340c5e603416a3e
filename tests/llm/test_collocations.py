"""Phrase mining against plain counting; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from pagetally.llm import collocations


def expected(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, around in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * around >= 80 * f[p[i:j]]}
        ranked = []
        for p, a in often.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if p not in inside:
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("small", [False, True])
def test_phrases_match_plain_counting(spark, monkeypatch, small):
    if small:  # every limit is met: cut texts, burst containers, spilled subtrees, forgotten words
        for name, value in {"SLICE": 50, "TRIE_PHRASES": 60, "CONTAINER_PHRASES": 4, "KNOWN_WORDS": 12,
                            "WORD_COUNTS": 40}.items():
            monkeypatch.setattr(collocations, name, value)
    draw = random.Random(3)
    words = ["New", "york", "of", "the", "é x", "THE", "a\x1cb", "ÉTÉ", "été", "#", "rare"]
    marks = [" ", " ", " ", "\t ", ", ", ".", "\n", "\r\n"]

    def text():
        return "".join(draw.choices(words, [9, 9, 9, 9, 2, 2, 2, 1, 1, 1, 1])[0] + draw.choice(marks)
                       for _ in range(draw.randint(0, 60)))

    rows = [(text(), draw.choice(["en", "fr", None])) for _ in range(150)]
    rows += [(None, "en"), ("", None), ("the " * 200, "en"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "text string, lang string, n int").repartition(3)
    assert sorted(tuple(r) for r in collocations.collocations(docs, 8, 20).collect()) == expected(rows, 8, 20)


def test_an_empty_table_has_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
