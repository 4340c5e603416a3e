"""Byte-level BPE: texts to token ids and back.

A rank file lists byte strings with their ids; a lower id merges first. Texts
are split into pre-tokens, and each pre-token is encoded by itself in two
tiers: a minimal perfect hash finds pre-tokens that are whole vocabulary
entries, and the others are merged with a heap over a linked list of bytes.
"""

from __future__ import annotations

import base64
import os
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetally.llm.batches import add_columns, flat_map, int_lists

# The split pattern that belongs to the rank files.
SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# A task forgets its encoded words beyond this many, which bounds its memory.
MEMO_WORDS = 400_000


class PerfectHash:
    """Minimal perfect hash from byte strings to their ids (hash and displace).

    Keys fall into small buckets; each bucket stores the displacement that
    sends its keys to free slots, so ``n`` keys fill exactly ``n`` slots. A
    lookup compares the stored key, because any other string has a slot too.
    """

    def __init__(self, ids: dict[bytes, int]):
        size = self.size = len(ids)
        self.keys: list[bytes | None] = [None] * size
        self.ids = [0] * size
        self.shift = [0] * (size // 2 + 1)
        buckets: list[list[tuple[int, int, bytes]]] = [[] for _ in self.shift]
        for key in ids:
            h = xxhash.xxh3_64_intdigest(key)
            buckets[h % len(buckets)].append((h >> 32, h & 0xFFFFFFFF | 1, key))
        free = size - 1
        for b in sorted(range(len(buckets)), key=lambda b: -len(buckets[b])):
            bucket = buckets[b]
            if len(bucket) > 1:
                d = 0
                while True:
                    slots = [(a + d * step) % size for a, step, _ in bucket]
                    if len(set(slots)) == len(slots) and not any(
                        self.keys[s] is not None for s in slots
                    ):
                        break
                    d += 1
                self.shift[b] = d
            elif bucket:
                while self.keys[free] is not None:
                    free -= 1
                slots = [free]
                self.shift[b] = ~free  # a single key names its slot directly
            else:
                continue
            for s, (_, _, key) in zip(slots, bucket):
                self.keys[s], self.ids[s] = key, ids[key]

    def get(self, key: bytes) -> int | None:
        if not self.size:
            return None
        h = xxhash.xxh3_64_intdigest(key)
        d = self.shift[h % len(self.shift)]
        slot = ~d if d < 0 else ((h >> 32) + d * (h & 0xFFFFFFFF | 1)) % self.size
        return self.ids[slot] if self.keys[slot] == key else None


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge neighbours by lowest rank, leftmost first, until no pair has a rank."""
    size = len(word)
    after = list(range(1, size + 1))  # start of the next piece; -1 once merged away
    before = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := ranks.get(word[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, left, end = heappop(heap)
        right = after[left]
        if right < 0 or right >= size or after[right] != end:
            continue  # one of the two pieces has changed since
        after[left], after[right] = end, -1
        before[end] = left
        if end < size and (rank := ranks.get(word[left : after[end]])) is not None:
            heappush(heap, (rank, left, after[end]))
        start = before[left]
        if start >= 0 and (rank := ranks.get(word[start:end])) is not None:
            heappush(heap, (rank, start, end))
    ids, i = [], 0
    while i < size:
        ids.append(ranks[word[i : after[i]]])
        i = after[i]
    return ids


class Uneven(Exception):
    """White space meets a single space, so the text can't be cut at its spaces."""


class Vocabulary:
    """A rank file's byte strings and ids, read on the driver and sent to tasks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        self.ranks, self.pattern = ranks, pattern
        self.whole = PerfectHash(ranks)

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT) -> "Vocabulary":
        with open(path, "rb") as lines:
            pairs = (line.split() for line in lines if line.strip())
            return cls({base64.b64decode(t): int(i) for t, i in pairs}, pattern)

    def encoder(self):
        """A function from text to an iterable of ids, with a memo of words.

        A space between two characters that aren't white space always starts
        a pre-token, so such texts are cut there and each distinct word is
        split and encoded once. Other texts are split as a whole.
        """
        split = regex.compile(self.pattern).findall
        whole, ranks = self.whole.get, self.ranks

        def encode(text: str) -> tuple[int, ...]:
            ids: list[int] = []
            for part in split(text):
                token = part.encode("utf-8", "surrogatepass")
                found = whole(token)
                if found is None:
                    ids += merge_bytes(token, ranks)
                else:
                    ids.append(found)
            return tuple(ids)

        class Words(dict):
            def __missing__(self, word: str) -> tuple[int, ...]:
                if not word or word[0].isspace() or word[-1].isspace():
                    raise Uneven
                if len(self) >= MEMO_WORDS:
                    self.clear()
                self[word] = ids = encode(" " + word)
                return ids

        words = Words()

        def run(text: str | None):
            if not text:
                return ()
            first, *rest = text.split(" ")
            if self.pattern != SPLIT or first[-1:].isspace():
                return encode(text)
            try:
                return [*encode(first), *flat_map(words, rest)]
            except Uneven:
                return encode(text)

        return run

    def strings(self) -> pa.Array:
        """The byte string of each id, with NULL for ids that aren't in use."""
        table: list[bytes | None] = [None] * (max(self.ranks.values(), default=-1) + 1)
        for token, i in self.ranks.items():
            table[i] = token
        return pa.array(table, pa.binary())


def encode(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text",
           ids_col: str = "token_ids", drop=()) -> DataFrame:
    """Add the token ids of every whole text; NULL and empty texts have none."""
    def start():
        run = vocabulary.encoder()
        return lambda texts: [int_lists(map(run, texts))]

    added = T.StructType([T.StructField(ids_col, T.ArrayType(T.IntegerType()))])
    return add_columns(docs, text_col, added, start, drop)


def decode(tokens: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids",
           bytes_col: str = "decoded") -> DataFrame:
    """Add the bytes that the ids stand for; NULL ids give NULL, no ids give none."""
    added = T.StructType([T.StructField(bytes_col, T.BinaryType())])
    kept = [c for c in tokens.columns if c != bytes_col]
    schema = T.StructType([tokens.schema[c] for c in kept] + list(added.fields))

    def run(batches):
        table = vocabulary.strings()
        for batch in batches:
            ids = batch.column(kept.index(ids_col))
            pieces = pa.ListArray.from_arrays(
                ids.offsets, table.take(ids.values), mask=ids.is_null() if ids.null_count else None
            )
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pc.binary_join(pieces, b"")], [*kept, bytes_col]
            )

    return tokens.select(*kept).mapInArrow(run, schema)


def document_token_round_trip(spark: SparkSession, folder: str,
                              tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids, and return a digest of both.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids
    joined by commas) and ``decoded_sha256`` (of the decoded bytes).
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    vocabulary = Vocabulary.read(path)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return decode(encode(docs, vocabulary, drop=["text"]), vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
