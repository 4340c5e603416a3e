"""Token ids in compressed shards that give up single documents.

A shard is a valid zstandard stream. Every document is a frame of its own,
compressed with a dictionary that all documents share, and follows a skippable
frame with its id, its number of tokens, its frame's length and a hash of the
dictionary. Another, empty skippable frame ends it. Shards follow each other
in ascending order of document id. The index, built from the shards, names
each document's shard and byte offset. The dictionary lies beside the shards.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from array import array
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import xxhash
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from pagetally.functions.sizing import run_folder
from pagetally.llm.batches import add_columns, portions

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
# An empty skippable frame. All its bytes are ASCII, so a text writer can put it between documents.
END_FRAME = b"\x50\x2a\x4d\x18\0\0\0\0"
HEADER = "<4sIqqIQ"  # magic, size, doc id, tokens, frame length, dictionary hash
HEADER_SIZE = struct.calcsize(HEADER)
HEADER_MAGIC = b"\x51\x2a\x4d\x18"
# A worker forgets its encoded words beyond about this many bytes; each word costs some besides its letters.
MEMO_BYTES = 150_000_000
WORD_COST = 400
# What words of Latin letters, digits and ASCII signs don't hold.
NOT_PLAIN = re.compile("[^!-~\x80-\u024f]")
# Beyond these letters, the lower case of a letter may depend on those around it.
FAR_LETTER = re.compile("[^\0-\u024f]")
# Shards hold about this many bytes, because they are read whole when the index is built.
SHARD_BYTES = 64_000_000
# The dictionary is trained on this many documents at most, and on their first tokens.
DICTIONARY_DOCUMENTS = 2000
DICTIONARY_TOKENS = 2000
DICTIONARY_BYTES = 64_000


def byte_letters() -> dict[int, str]:
    """The letter by which byte-level models write each byte: itself if printable, else one from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder:
    """Ids of whole texts by a tokenizer that drops white space and case.

    Words don't influence each other, so each distinct one is encoded once.
    Words of Latin letters, digits and ASCII signs need no normalisation but
    lower case: their parts go straight to the tokenizer's model, several
    times as fast. All others pass through the whole tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        settings = json.loads(tokenizer_json)
        pattern = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]
        # The tokenizer looks for its added tokens in the text as it is, before anything else.
        # Python also splits at the separators U+001C to U+001F, which the tokenizer keeps.
        self.unsplit = [*"\x1c\x1d\x1e\x1f", *(token["content"] for token in settings["added_tokens"])]
        self.held = 0
        self.split = regex.compile(pattern["Regex"] + "| ").findall
        self.letters = byte_letters()
        # Ids as 32-bit integers: bytes are small, and joining them is the fastest way to put texts together.
        self.parts: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode_part(self, part: str) -> bytes:
        written = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(written)]).tobytes()

    def learn(self, texts: list[list[str]], whole: set[str]) -> None:
        words = set(chain.from_iterable(texts))
        new = words.difference(self.words)
        self.held += sum(map(len, new)) + WORD_COST * len(new)
        if self.held > MEMO_BYTES:
            self.words.clear()
            self.parts.clear()
            new = words
            self.held = sum(map(len, new)) + WORD_COST * len(new)
        others = []
        if whole or NOT_PLAIN.search("".join(new)):
            others = [w for w in new if w in whole or NOT_PLAIN.search(w)]
        self.words.update((w, array("I", self.encode(w)).tobytes()) for w in others)
        plain = list(new.difference(others))
        # One search splits all words; a space follows the parts of each.
        found = self.split(" ".join([*plain, ""]).lower())
        parts = self.parts
        parts.update((p, self.encode_part(p)) for p in set(found).difference(parts, " "))
        word, ids = iter(plain), []
        for part in found:
            if part == " ":
                self.words[next(word)] = b"".join(ids)
                ids.clear()
            else:
                ids.append(parts[part])

    def __call__(self, texts: list[str | None]):
        """The ids of each text, as numpy arrays."""
        for part in portions([t or "" for t in texts], 1_000_000):
            whole = {t for t in part if any(mark in t for mark in self.unsplit)}
            # Words that differ by case only are learnt once.
            words = [[t] if t in whole else (t if FAR_LETTER.search(t) else t.lower()).split() for t in part]
            self.learn(words, whole)
            for row in words:
                yield np.frombuffer(b"".join(map(self.words.__getitem__, row)), "<u4")


@cache
def shared_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks of a worker process, which keeps the words it has learnt."""
    return WordEncoder(tokenizer_json)


def encode_documents(docs: DataFrame, tokenizer_json: str, end_id: int | None = END_ID,
                     text_col: str = "text", drop=()) -> DataFrame:
    """Add ``n_tokens`` and ``id_bytes``, the ids as little-endian 32-bit integers.

    Each text ends with ``end_id``; a NULL or empty one is that id alone.
    """
    tail = np.array([] if end_id is None else [end_id], "<u4")

    def start():
        encoder = shared_encoder(tokenizer_json)

        def compute(texts: list) -> list:
            rows = [np.concatenate([ids, tail]).tobytes() for ids in encoder(texts)]
            return [pa.array([len(r) // 4 for r in rows], pa.int64()), pa.array(rows, pa.binary())]

        return compute

    added = T.StructType([T.StructField("n_tokens", T.LongType()),
                          T.StructField("id_bytes", T.BinaryType())])
    return add_columns(docs, text_col, added, start, drop)


def train_dictionary(docs: DataFrame, tokenizer_json: str, text_col: str = "text") -> bytes:
    """A compression dictionary from the id arrays of a bounded number of documents.

    It only changes how small the shards are. Too few documents give an empty
    dictionary, with which frames are compressed by themselves.
    """
    some = docs.where(F.length(text_col) > 0).select(
        F.substring(text_col, 1, 8 * DICTIONARY_TOKENS).alias(text_col)
    ).limit(DICTIONARY_DOCUMENTS)
    rows = encode_documents(some, tokenizer_json, text_col=text_col).select(
        F.substring("id_bytes", 1, 4 * DICTIONARY_TOKENS)).collect()
    samples = [bytes(r[0]) for r in rows]
    if len(samples) < 100 or sum(map(len, samples)) < 10 * DICTIONARY_BYTES:
        return b""
    return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()


def write_shards(docs: DataFrame, path: str, tokenizer_json: str, dictionary: bytes,
                 id_col: str = "doc_id", text_col: str = "text", end_id: int | None = END_ID) -> None:
    """Encode every document and write the shards to ``path``, a new folder, with the dictionary beside them.

    Documents with a NULL id have no place in the order and are left out.
    """
    name = xxhash.xxh3_64_intdigest(dictionary)
    tail = b"" if end_id is None else struct.pack("<I", end_id)

    def run(batches):
        encoder = shared_encoder(tokenizer_json)
        compress = zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        ).compress
        for batch in batches:
            keys, records = batch.column(0), []
            for key, ids in zip(keys.to_pylist(), encoder(batch.column(1).to_pylist())):
                data = ids.tobytes() + tail
                frame = compress(data)
                records.append(struct.pack(
                    HEADER, HEADER_MAGIC, HEADER_SIZE - 8, key, len(data) // 4, len(frame), name) + frame)
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(map(len, records), pa.int64()), pa.array(records, pa.binary())],
                ["key", "size", "record"])

    spark = docs.sparkSession
    spark.createDataFrame([(bytearray(dictionary),)], "dictionary binary").coalesce(1).write.parquet(
        f"{path}-dictionary")
    source = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("key"), text_col)
    # Finding the ranges reads all records once more, so they are stored rather than encoded twice.
    source.mapInArrow(run, "key long, size long, record binary").write.parquet(f"{path}-records")
    records = spark.read.parquet(f"{path}-records")
    shards = 1 + (records.agg(F.sum("size")).first()[0] or 0) // SHARD_BYTES
    shards = max(shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = records.repartitionByRange(shards, "key").sortWithinPartitions("key")
    ordered.select(F.col("record").cast("string")).write.option(
        "lineSep", END_FRAME.decode("ascii")).text(path)


def read_dictionary(spark: SparkSession, path: str) -> bytes:
    """The dictionary that the shards at ``path`` were written with."""
    return bytes(spark.read.parquet(f"{path}-dictionary").first()[0])


def read_document(shard: str, offset: int, dictionary: bytes) -> np.ndarray:
    """The ids of the one document at ``offset`` of a shard file; nothing else of the file is read."""
    system, name = FileSystem.from_uri(re.sub("^file:/+", "file:///", shard))
    with system.open_input_file(name) as file:
        *_, length, used = struct.unpack(HEADER, file.read_at(HEADER_SIZE, offset))
        if used != xxhash.xxh3_64_intdigest(dictionary):
            raise ValueError(f"{shard} was written with another dictionary")
        frame = file.read_at(length, offset + HEADER_SIZE)
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return np.frombuffer(zstandard.ZstdDecompressor(dict_data=shared).decompress(frame), "<u4")


def _documents(shard: bytes):
    """Offset, header and frame of each document in a shard."""
    at = 0
    while at < len(shard):
        _, _, key, tokens, length, name = struct.unpack_from(HEADER, shard, at)
        start = at + HEADER_SIZE
        yield at, key, tokens, name, shard[start : start + length]
        at = start + length + len(END_FRAME)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the shards back: one row per document with its place and the checksum of its ids.

    ``shard`` and ``offset`` say where its header lies, ``start`` how many ids
    all documents before it have. ``read_document`` takes both.
    """
    dictionary = read_dictionary(spark, path)
    name = xxhash.xxh3_64_intdigest(dictionary)

    def run(batches):
        expand = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        ).decompress
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                rows, before = [], 0
                for offset, key, tokens, used, frame in _documents(content.as_buffer().to_pybytes()):
                    if used != name:
                        raise ValueError(f"{file} was written with another dictionary")
                    rows.append((key, offset, before, tokens, zlib.crc32(expand(frame))))
                    before += tokens
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                if columns:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([file.as_py()] * len(rows)), *columns],
                        ["shard", "doc_id", "offset", "before", "n_tokens", "ids_crc32"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    rows = files.select("path", "content").mapInArrow(
        run, "shard string, doc_id long, offset long, before long, n_tokens long, ids_crc32 long")
    index = f"{path}-index"
    rows.write.parquet(index)
    rows = spark.read.parquet(index)
    # One row per shard: its ids, and the sum over the shards before it.
    sizes = rows.groupBy("shard").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("n"))
    before = Window.orderBy("first", "shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return rows.join(bases, "shard").select(
        "doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids_crc32",
        "shard", "offset")


def document_token_archive(spark: SparkSession, folder: str,
                           tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's ids to shards and return what the shards hold."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    dictionary = train_dictionary(docs, tokenizer_json)
    shards = run_folder(spark, "token-shards")
    write_shards(docs, shards, tokenizer_json, dictionary)
    return read_shards(spark, shards)
