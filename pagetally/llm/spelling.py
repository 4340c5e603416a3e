"""Spelling variants: words of a corpus that differ by one letter from a much more frequent word.

One edit changes a word's letter counts by two at most, in the sum of the
differences. So each word's near words lie in a small box around its vector of
letter counts. K-d trees find them: an upper tree, cut on a sample of words,
deals the words to cells; each cell also receives the words of the same length
and of one letter more or less that lie near its box. Within a cell, a tree of
tight boxes prunes the search, and the order of the letters decides.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.functions.sizing import run_folder
from pagetally.sinks.writers import stored

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {code: code + 32 for code in range(65, 91)}
# One run in so many has a letter missing, chosen by the document and the run.
TYPO = 199
SHORTEST = 6
LEAST = 5
# A form is at least so many times as frequent as its variant.
DOMINANCE = 5
# A cell holds about so many words, and the search goes pair by pair within so few.
CELL_WORDS = 5000
LEAF_WORDS = 48
# The upper tree is cut on about this many words for each cell.
SAMPLE_PER_CELL = 50
# Letters are counted in so many classes, which never makes a distance larger.
CLASSES = 32
# No letter counts more often than this.
MOST = 255
# A task hands over its counts beyond this many words.
COUNTED_WORDS = 1_000_000


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word of the texts, typos included."""
    counts: Counter = Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            start = zlib.crc32(f"{'' if key is None else key}:".encode())
            for run, n in Counter(RUN.findall((text or "").translate(LOWER))).items():
                draw = zlib.crc32(run.encode(), start)
                if draw % TYPO == 0:
                    at = draw % len(run)
                    run = run[:at] + run[at + 1 :]
                if len(run) >= SHORTEST:
                    counts[run] += n
            if len(counts) > COUNTED_WORDS:
                yield rows()
                counts.clear()
    yield rows()


# ---- letter counts and boxes -------------------------------------------------


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each class of letters occurs in each word, one row per word."""
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8) % CLASSES
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    flat = np.bincount(owner * CLASSES + letters, minlength=len(words) * CLASSES)
    return np.minimum(flat, MOST).astype(np.int16).reshape(-1, CLASSES)


def near_box(vectors: np.ndarray, low: np.ndarray, high: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """Places of the vectors no further from the box than their reach."""
    outside = np.maximum(low - vectors, 0) + np.maximum(vectors - high, 0)
    return np.flatnonzero(outside.sum(axis=1) <= reach)


def widest_cut(vectors: np.ndarray) -> tuple[int, int] | None:
    """The letter class that parts the vectors best, and the highest count on its lower side; None if all are equal."""
    best = None
    for letter in np.argsort(-vectors.std(axis=0))[:4]:
        if (column := vectors[:, letter]).min() == column.max():
            continue
        cut = min(int(np.median(column)), int(column.max()) - 1)
        uneven = abs(np.count_nonzero(column <= cut) * 2 - len(column))
        if best is None or uneven < best[0]:
            best = uneven, int(letter), cut
    return best and best[1:]


class Box:
    """A node of the upper tree: the range of letter counts it covers, and its two parts or, for a leaf, its cell."""

    def __init__(self, low: np.ndarray, high: np.ndarray) -> None:
        self.low, self.high = low, high
        self.cell: int | None = None
        self.parts: list[Box] = []

    def cut(self, vectors: np.ndarray, cells: Iterator[int]) -> Box:
        """Halve the box until each part covers few enough of the sampled vectors."""
        found = widest_cut(vectors) if len(vectors) > SAMPLE_PER_CELL else None
        if not found:
            self.cell = next(cells)
            return self
        letter, value = found
        below = vectors[:, letter] <= value
        high, low = self.high.copy(), self.low.copy()
        high[letter], low[letter] = value, value + 1
        self.parts = [Box(self.low, high).cut(vectors[below], cells), Box(low, self.high).cut(vectors[~below], cells)]
        return self

    def visits(self, vectors: np.ndarray, rows: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each cell within reach of some vectors, with their rows and whether they lie inside."""
        outside = (np.maximum(self.low - vectors, 0) + np.maximum(vectors - self.high, 0)).sum(axis=1)
        near = outside <= reach
        if not near.any():
            return
        if self.cell is not None:
            yield self.cell, rows[near], outside[near] == 0
        for part in self.parts:
            yield from part.visits(vectors[near], rows[near], reach)


def upper_tree(sample: list[str]) -> dict[int, Box]:
    """A tree of cells for the words of each length that the sample has."""
    by_length: dict[int, list[str]] = {}
    for word in sorted(sample):
        by_length.setdefault(len(word), []).append(word)
    cells = count()
    return {
        length: Box(np.zeros(CLASSES, np.int16), np.full(CLASSES, MOST, np.int16)).cut(letter_counts(words), cells)
        for length, words in sorted(by_length.items())
    }


def deal(words: DataFrame, trees: dict[int, Box]) -> DataFrame:
    """Send each word to its own cell and to all cells where it may be near a word: ``cell, word, n, own``.

    A length that the sample lacks is one cell, numbered below zero.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            vectors, lengths = letter_counts(texts), np.array([len(t) for t in texts])
            for length in np.unique(lengths).tolist():
                here = np.flatnonzero(lengths == length)
                for other in range(max(length - 1, SHORTEST), length + 2):
                    every = [(-other, here, np.ones(len(here), bool))]
                    reach = 2 if other == length else 1
                    visits = trees[other].visits(vectors[here], here, reach) if other in trees else every
                    for cell, rows, inside in visits:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(rows), cell)), *batch.take(pa.array(rows)).columns,
                             pa.array(inside & (other == length))], ["cell", "word", "n", "own"])

    return words.select("word", "n").mapInArrow(run, "cell long, word string, n long, own boolean")


# ---- near words within a cell ------------------------------------------------


def letter_rows(words: list[str]) -> np.ndarray:
    """The letters of each word as one row, filled up with zeros; the last column is always zero."""
    width = max(map(len, words), default=0) + 1
    return np.frombuffer(b"".join(w.encode("latin-1").ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)


def packed(vectors: np.ndarray) -> np.ndarray:
    """Counts up to four as set bits, so that differing bits never exceed the distance."""
    steps = vectors[:, :, None] > np.arange(4)
    return np.packbits(steps.reshape(len(vectors), -1), axis=1).view(np.uint64)


def near_pairs(homes: np.ndarray, others: np.ndarray, reach: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of homes and others whose letter counts lie within the other's reach."""
    if not len(homes):  # a cell may only have received words of others
        return
    home_bits, other_bits = packed(homes), packed(others)

    def search(own: np.ndarray, near: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        vectors = homes[own]
        near = near[near_box(others[near], vectors.min(axis=0), vectors.max(axis=0), reach[near])]
        found = widest_cut(vectors) if len(own) > LEAF_WORDS else None
        if found:
            below = vectors[:, found[0]] <= found[1]
            yield from search(own[below], near)
            yield from search(own[~below], near)
            return
        for at in range(0, len(own), LEAF_WORDS):  # equal vectors can't be cut any further
            block = own[at : at + LEAF_WORDS]
            differ = np.bitwise_count(home_bits[block][:, None] ^ other_bits[near][None]).sum(axis=2, dtype=np.uint8)
            home, other = np.nonzero(differ <= reach[near])
            yield block[home], near[other]

    yield from search(np.arange(len(homes)), np.arange(len(others)))


def cell_forms(table: pa.Table) -> pa.Table:
    """Each own word of a cell with the number of its near words and the most frequent one."""
    words, counts = table["word"].to_pylist(), table["n"].to_numpy()
    order = sorted(range(len(words)), key=lambda i: (-counts[i], words[i]))
    # From here on, words stand by frequency, so that the best of several has the lowest place.
    words, counts = [words[i] for i in order], counts[order]
    own = np.flatnonzero(table["own"].to_numpy()[order])
    vectors, lengths = letter_counts(words), np.array([len(w) for w in words])
    forward, backward = letter_rows(words), letter_rows([w[::-1] for w in words])
    reach = np.where(lengths == lengths[own].max(initial=0), 2, 1)
    near, best = np.zeros(len(own), np.int64), np.full(len(own), len(words))
    for homes, others in near_pairs(vectors[own], vectors, reach):
        # One edit leaves all letters before and after it in place. Equal words differ nowhere, which gives 0.
        home = own[homes]
        alike = (forward[home] != forward[others]).argmax(axis=1) + (backward[home] != backward[others]).argmax(axis=1)
        edit = alike >= np.maximum(lengths[home], lengths[others]) - 1
        np.add.at(near, homes[edit], 1)
        np.minimum.at(best, homes[edit], others[edit])
    best_n = np.append(counts, 0)[best]
    form = [words[b] if n >= DOMINANCE * own_n else None
            for b, n, own_n in zip(best.tolist(), best_n.tolist(), counts[own].tolist())]
    return pa.table({
        "word": pa.array([words[i] for i in own.tolist()], pa.string()),
        "form": pa.array(form, pa.string()),
        "n": pa.array(counts[own], pa.int64()),
        "n_near": pa.array(near, pa.int64()),
        "form_n": pa.array([int(n) if f else None for f, n in zip(form, best_n)], pa.int64()),
    })


# ---- roots -------------------------------------------------------------------


def with_roots(forms: DataFrame, folder: str) -> DataFrame:
    """Add ``root``: the last word that the forms lead to, or the word itself.

    Each round doubles the steps taken. Counts grow at each step, so there is
    no circle, and a few rounds reach the end of every chain.
    """
    links = stored(forms.where("form is not null").select("word", F.col("form").alias("root")), f"{folder}/links-0")
    step = 0
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = links.join(onward, "root", "left")
        step += 1
        moved = stored(moved.select("word", F.coalesce("next", "root").alias("root"),
                                    F.col("next").isNotNull().alias("moved")), f"{folder}/links-{step}")
        links = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return forms.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, key: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All words of ``SHORTEST`` letters or more that occur ``LEAST`` times, each with its form and root.

    A NULL text has no words and a NULL key counts as empty; repeated rows
    count each time. An empty table gives no rows.
    """
    spark = docs.sparkSession
    run = run_folder(spark, "spelling")
    counted = docs.select(key, text_col).mapInArrow(count_words, "word string, n long")
    words = stored(counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST), f"{run}/words")
    # A hundredth of the words shapes the upper tree.
    part = F.pmod(F.xxhash64("word"), F.lit(CELL_WORDS)) < SAMPLE_PER_CELL
    trees = upper_tree(words.where(part).select("word").toArrow()["word"].to_pylist())
    found = deal(words, trees).groupBy("cell").applyInArrow(
        cell_forms, "word string, form string, n long, n_near long, form_n long")
    return with_roots(stored(found, f"{run}/forms"), run)


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """The spelling variants among the words of all documents."""
    return spelling_variants(spark.read.parquet(f"{folder}/documents.parquet"))
