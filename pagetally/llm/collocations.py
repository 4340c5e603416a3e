"""Phrase collocations: word sequences that occur more often than their parts suggest.

Phrases are counted exactly, in three passes over the texts: words, pairs of
frequent words, then phrases of three and four words whose pairs are all
frequent. A rarer part rules out the whole, so no frequent phrase is lost.

Each task counts in a trie of word numbers. Its upper levels are shallow; below
them, containers hold the phrases as sorted arrays. A container that grows
large bursts into one for each next digit of the word numbers. When the trie
holds too many phrases, whole containers leave it as sorted runs, which Spark
merges by phrase.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetally.functions.sizing import run_folder
from pagetally.llm.batches import portions
from pagetally.sinks.writers import stored

LEAST = 30
LONGEST = 4
TOP = 2000
# A candidate goes when a longer one around it has this share of its count, in percent.
ABSORBED = 80
SCALE = 2_000_000

# Upper case to lower, tab to space, and every mark that ends a piece to a line break.
CHARACTERS = bytes.maketrans(
    bytes(range(65, 91)) + b"\t.,;:!?\x0b\x0c\r", bytes(range(97, 123)) + b" " + b"\n" * 9)
# Stands for the end of a piece; UTF-8 text never holds this byte.
BREAK = b"\xff"

# Word numbers take this many bits, so that two of them fit one key.
WORD_BITS = 21
# Each level of a trie tells this many bits of a word number apart.
DIGIT_BITS = 7
# A trie holds at most about this many phrases, and a container this many before it bursts.
TRIE_PHRASES = 1_000_000
CONTAINER_PHRASES = 50_000
# A task forgets its frequent words beyond this many.
KNOWN_WORDS = 200_000
# While words are counted, a task holds this many counts before they leave.
WORD_COUNTS = 1_000_000
# The bitmap of frequent words or pairs takes an eighth of this many bytes (8 MB), however many there are.
FILTER_BITS = 1 << 26

# Texts are read in slices of about this many characters.
SLICE = 500_000
ROWS = 2000

COUNTED = "lang string, phrase string, n long"


def slices(texts: list[str]) -> Iterator[tuple[list[str], bool]]:
    """Texts in portions of bounded size; a long one is cut at spaces.

    The flag says that a portion goes on where the last one ended.
    """
    for part in portions(texts, SLICE):
        *short, last = part
        if short:
            yield short, False
        at = 0
        while at < len(last):
            end = last.find(" ", at + SLICE)
            end = end if end > 0 else len(last)
            yield [last[at:end]], at > 0
            at = end


def tokens(texts: list[str]) -> pa.DictionaryArray:
    """All words in order, lower-cased, with ``BREAK`` after each piece."""
    data = "\n".join(texts).encode("utf-8", "replace").translate(CHARACTERS)
    # Other white space belongs to words, so words are split at single spaces.
    data = data.replace(b"\n", b" " + BREAK + b" ") + b" " + BREAK
    found = pc.split_pattern(pa.array([data], pa.large_binary()), b" ").flatten()
    return found.filter(pc.greater(pc.binary_length(found), 0)).dictionary_encode()


def _rows(lang: str, phrases: pa.Array, counts: pa.Array | np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.repeat(pa.scalar(lang, pa.string()), len(phrases)), phrases.cast(pa.string()), pa.array(counts, pa.int64())],
        ["lang", "phrase", "n"])


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str], bool]]:
    # Only a few rows at a time become Python strings, which take memory beside the batch itself.
    for rows in (batch.slice(at, ROWS) for batch in batches for at in range(0, batch.num_rows, ROWS)):
        langs, texts = rows.column(0).to_pylist(), rows.column(1).to_pylist()
        for lang in sorted(set(langs)):
            for part, goes_on in slices([t for t, own in zip(texts, langs) if own == lang and t]):
                yield lang, part, goes_on


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word; the empty word has those of all words of the language."""
    counts: dict[str, list[pa.Table]] = {}

    def leave() -> Iterator[pa.RecordBatch]:
        for lang, parts in counts.items():
            seen = pa.concat_tables(parts).group_by("word", use_threads=False).aggregate([("n", "sum")])
            seen = seen.filter(pc.not_equal(seen["word"], pa.scalar(BREAK, pa.large_binary()))).combine_chunks()
            yield _rows(lang, pa.array([""]), [pc.sum(seen["n_sum"]).as_py() or 0])
            for part in seen.to_batches(max_chunksize=CONTAINER_PHRASES):
                yield _rows(lang, part["word"], part["n_sum"])
        counts.clear()

    for lang, texts, _ in _by_language(batches):
        found = tokens(texts)
        counts.setdefault(lang, []).append(
            pa.table({"word": found.dictionary, "n": np.bincount(found.indices.to_numpy())}))
        if sum(len(part) for parts in counts.values() for part in parts) > WORD_COUNTS:
            yield from leave()
    yield from leave()


# Keys of the first two words, keys of the other ones, and counts.
Run = tuple[np.ndarray, np.ndarray, np.ndarray]


def merged(runs: list[Run]) -> Run:
    """All phrases in order, each once with the sum of its counts."""
    high, low, counts = map(np.concatenate, zip(*runs))
    order = np.lexsort((low, high)) if low.any() else np.argsort(high)
    high, low = high[order], low[order]
    first = np.ones(len(high), bool)
    first[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    starts = np.flatnonzero(first)
    return high[starts], low[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts


class PhraseTrie:
    """Counts phrases, each given as a key of its first two words' numbers and one of the others'.

    A node maps the next digit of the first key to a container or, once that
    has burst, to another node. A container is a list of sorted runs, which
    are merged whenever they have doubled.
    """

    def __init__(self) -> None:
        self.root: dict[int, list[Run] | dict] = {}
        self.size = 0

    def add(self, high: np.ndarray, low: np.ndarray) -> None:
        self._add(self.root, merged([(high, low, np.ones(len(high), np.int64))]), 2 * WORD_BITS - DIGIT_BITS)

    def _add(self, node: dict, run: Run, shift: int) -> None:
        digits = run[0] >> shift & (1 << DIGIT_BITS) - 1
        starts = np.flatnonzero(np.diff(digits, prepend=-1))
        for digit, start, end in zip(digits[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(digits)]):
            below = node.setdefault(digit, [])
            # Copies, because a slice would keep the whole run in memory.
            part = tuple(column[start:end].copy() for column in run)
            if type(below) is dict:
                self._add(below, part, shift - DIGIT_BITS)
                continue
            below.append(part)
            self.size += end - start
            held = self._size(below)
            if len(below) > 1 and held > 2 * len(below[0][0]):
                below[:] = [merged(below)]
                self.size -= held - self._size(below)
            if self._size(below[:1]) > CONTAINER_PHRASES and shift:
                self.size -= self._size(below)
                node[digit] = {}
                self._add(node[digit], merged(below), shift - DIGIT_BITS)

    @staticmethod
    def _size(container: list[Run]) -> int:
        return sum(len(high) for high, _, _ in container)

    def _containers(self, node: dict) -> Iterator[tuple[dict, int]]:
        for digit, below in node.items():
            if type(below) is dict:
                yield from self._containers(below)
            else:
                yield node, digit

    def spill(self, keep: int) -> Iterator[Run]:
        """Take out whole containers, the largest first, until at most ``keep`` phrases are left; each is a sorted run."""
        places = sorted(self._containers(self.root), key=lambda place: -self._size(place[0][place[1]]))
        for node, digit in places:
            if self.size <= keep:
                break
            container = node.pop(digit)
            self.size -= self._size(container)
            yield merged(container)


class FrequentWords(dict):
    """Numbers frequent words from 1 as they come; 0 stands for the end of a piece and for all other words."""

    def __init__(self, frequent: bytes) -> None:
        super().__init__({BREAK: 0})
        self.frequent = frequent
        self.names: list[str | None] = [None]
        self.hashes = array("Q", [0])

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word, 42)
        slot = value % FILTER_BITS
        if not self.frequent[slot >> 3] >> (slot & 7) & 1:
            return 0
        self[word] = number = len(self.names)
        self.names.append(word.decode())
        self.hashes.append(value)
        return number

    def numbers(self, words: pa.DictionaryArray) -> np.ndarray:
        # Faster than a list from Arrow, which makes an object for each word's scalar first.
        different = words.dictionary.to_numpy(zero_copy_only=False)
        known = np.fromiter(map(self.__getitem__, different), np.int64, len(different))
        return known[words.indices.to_numpy()]

    def phrases(self, high: np.ndarray, low: np.ndarray) -> pa.Array:
        names = pa.array(self.names, pa.string())
        parts = [names.take(pa.array(key >> shift & (1 << WORD_BITS) - 1)) for key in (high, low) for shift in (WORD_BITS, 0)]
        return pc.binary_join_element_wise(*parts, " ", null_handling="skip")


def long_phrases(ids: np.ndarray, words: FrequentWords, pairs: bytes | None, lead: int) -> Iterator[tuple]:
    """Keys of all pairs or, with a bitmap of frequent ``pairs``, of all phrases of three and four words made of them.

    Phrases that end within the first ``lead`` words have been counted before.
    """
    held = linked = (ids[:-1] > 0) & (ids[1:] > 0)
    size = 2
    if pairs:
        hashes = np.array(words.hashes)[ids]
        slots = (hashes[:-1] ^ hashes[1:] << np.uint64(1)) % np.uint64(FILTER_BITS)
        bits = np.frombuffer(pairs, np.uint8)[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1
        held = linked = linked & (bits > 0)
    while True:
        if size > 2 or not pairs:
            starts = np.flatnonzero(held)
            starts = starts[starts + size > lead]
            words_at = [ids[starts + place] if place < size else np.zeros_like(starts) for place in range(LONGEST)]
            yield words_at[0] << WORD_BITS | words_at[1], words_at[2] << WORD_BITS | words_at[3]
        if size == LONGEST or not pairs:
            return
        size += 1
        held = held[:-1] & linked[size - 2 :]


def count_phrases(texts: DataFrame, frequent: bytes, pairs: bytes | None = None) -> DataFrame:
    """Count pairs of frequent words or, with the frequent ``pairs``, phrases of three and four words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[FrequentWords, PhraseTrie]] = {}
        tail = np.zeros(0, np.int64)

        def leave(lang: str, keep: int) -> Iterator[pa.RecordBatch]:
            words, trie = known[lang]
            runs = [*trie.spill(keep)]
            if not runs:
                return
            high, low, counts = map(np.concatenate, zip(*runs))
            for at in range(0, len(high), CONTAINER_PHRASES):
                part = slice(at, at + CONTAINER_PHRASES)
                yield _rows(lang, words.phrases(high[part], low[part]), counts[part])

        for lang, part, goes_on in _by_language(batches):
            words, trie = known.setdefault(lang, (FrequentWords(frequent), PhraseTrie()))
            ids = words.numbers(tokens(part))
            # A cut text goes on with the last words of the portion before, less the break at its end.
            ids = np.concatenate([tail, ids]) if goes_on else ids
            for high, low in long_phrases(ids, words, pairs, len(tail) if goes_on else 0):
                trie.add(high, low)
            tail = ids[-LONGEST:-1]
            if sum(t.size for _, t in known.values()) > TRIE_PHRASES:
                for other in known:
                    yield from leave(other, TRIE_PHRASES // 2 // len(known))
            if len(words) > KNOWN_WORDS:
                yield from leave(lang, 0)
                last = [words.names[i].encode() if i else BREAK for i in tail.tolist()]
                words, trie = known[lang] = FrequentWords(frequent), PhraseTrie()
                # The text may go on, and its last words have new numbers now.
                tail = np.array([words[w] for w in last], np.int64)
        for lang in known:
            yield from leave(lang, 0)

    return texts.mapInArrow(run, COUNTED)


def frequent_phrases(counted: DataFrame, least: int, path: str) -> DataFrame:
    """Merge the runs of all tasks by phrase and keep what occurs often enough."""
    return stored(counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least), path)


def bitmap_of(phrases: DataFrame, slot: Column) -> bytes:
    """A bitmap of fixed size with the bit of each phrase set, for use in tasks."""
    place = F.pmod(slot, F.lit(FILTER_BITS)) + 1
    rows = phrases.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect()
    held = np.zeros((-(-FILTER_BITS // 32768), 4096), np.uint8)
    for row in rows:
        held[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return held.tobytes()


def scored(counts: DataFrame) -> DataFrame:
    """Candidates with the score of their weakest cut: ``lang, phrase, a, l, r, score``.

    A candidate inside a longer one that is nearly as frequent is left out.
    """
    words = F.split("phrase", " ")
    phrases = counts.select("lang", "phrase", F.col("n").alias("a"), words.alias("w")).where(F.size("w") > 1)

    def joined(start, length) -> Column:
        return F.array_join(F.slice("w", start, length), " ")

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"),
        joined(F.col("k") + 1, F.size("w") - F.col("k")).alias("right"))
    lefts = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    rights = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    # Decimals, because the product may pass 64 bits.
    score = F.expr(f"({SCALE} * cast(a as decimal(25, 0))) div (cast(l as decimal(25, 0)) + r)").alias("score")
    weakest = cuts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"]).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score, "k", "l", "r")).alias("cut"))

    inner = phrases.where(F.size("w") > 2).select(
        "lang", "a", "w", F.explode(F.sequence(F.lit(2), F.size("w") - 1)).alias("length"))
    inner = inner.select("lang", "a", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("w") - F.col("length") + 1), lambda start: joined(start, F.col("length"))
    )).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    absorbed = F.expr(f"100 * cast(around as decimal(25, 0)) >= {ABSORBED} * cast(a as decimal(25, 0))")
    return weakest.join(inner, ["lang", "phrase"], "left").where(~F.coalesce(absorbed, F.lit(False))).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is the phrase's count, ``l`` and ``r`` those of the two parts of its
    weakest cut, ``n`` that of all words of the language. A NULL language
    counts as ``und``, a NULL text as empty; repeated rows count each time.
    """
    run = run_folder(docs.sparkSession, "collocations")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = frequent_phrases(texts.mapInArrow(count_words, COUNTED), least, f"{run}/words")
    frequent = bitmap_of(words, F.xxhash64("phrase"))
    pairs = frequent_phrases(count_phrases(texts, frequent), least, f"{run}/pairs")
    first, second = (F.xxhash64(F.substring_index("phrase", " ", side)) for side in (1, -1))
    linked = bitmap_of(pairs, first.bitwiseXOR(F.shiftleft(second, 1)))
    longer = frequent_phrases(count_phrases(texts, frequent, linked), least, f"{run}/longer")

    found = scored(words.where("phrase != ''").union(pairs).union(longer))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = words.where("phrase = ''").select("lang", "n")
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of each language over all documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
