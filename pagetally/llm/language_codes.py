"""Language identification by error-correcting output codes.

Each language has a codeword of bits. For each bit, a linear classifier over
byte n-grams tells the languages that have it set from the others. A text gets
the language whose codeword lies nearest to the predicted bits, where a bit
counts by how sure its classifier is and how well it knows that language. So
one or two wrong bits don't change the answer.

Learning reads a bounded sample of labelled rows, ``ROWS_PER_LANGUAGE`` whole
texts or so of each language. Predictions read the text alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetally.functions.sizing import run_folder
from pagetally.llm.batches import add_columns
from pagetally.sinks.writers import stored

UNKNOWN = "und"
ROWS_PER_LANGUAGE = 2000
# N-grams of these many bytes share one table of weights.
SIZES = (2, 3, 4)
FEATURES = 1 << 16
# Windows are looked up this many at a time, which bounds the memory for texts of any length.
PORTION = 200_000
# Up to this many languages get all possible bits; more get bits drawn at random.
ALL_BITS_UP_TO = 5
# A runner-up with this share of the winner's score makes an answer ambiguous.
AMBIGUOUS = 0.5
# Everything but letters counts as a space.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))

FIELDS = T.StructType([
    T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
    T.StructField("ambiguous", T.BooleanType()),
])


def codewords(count: int) -> np.ndarray:
    """One row of bits (1 or -1) per language, any two of them as far apart as can be had."""
    if count <= ALL_BITS_UP_TO:
        splits = range(1, 1 << max(count - 1, 0))
        return np.array([[1 if s >> i & 1 else -1 for s in splits] for i in range(count)], np.int64).reshape(count, -1)
    draw = np.random.default_rng(count)
    bits = 10 * int(np.ceil(np.log2(count)))

    def nearest(codes: np.ndarray) -> int:
        agree = codes @ codes.T
        return -int(agree[~np.eye(count, dtype=bool)].max())

    tries = (np.where(np.argsort(draw.random((count, bits)), axis=0) < count / 2, 1, -1) for _ in range(50))
    return max(tries, key=nearest)


def _pieces(texts: list[str | None]) -> Iterator[tuple[int, bytes]]:
    """Each text as padded bytes, in pieces that share three bytes so that no window is lost."""
    for row, text in enumerate(texts):
        data = b" " + (text or "").lower().encode("utf-8", "replace").translate(LETTERS) + b"   "
        for at in range(0, len(data) - 3, PORTION):
            yield row, data[at : at + PORTION + 3]


def windows(texts: list[str | None]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """N-gram numbers, one row per size, in portions: text numbers, where each one's windows start, numbers."""
    held, size = [], 0

    def portion():
        data = np.frombuffer(b"".join(part for _, part in held), np.uint8).astype(np.uint32)
        lengths = np.array([len(part) for _, part in held])
        ends = np.cumsum(lengths)
        inside = np.ones(len(data), bool)
        for back in range(1, 4):  # the last three bytes of a piece start no window
            inside[ends - back] = False
        gram, rows = data.copy(), []
        for n in range(1, max(SIZES)):
            gram[:-n] |= data[n:] << np.uint32(8 * n)
            if n + 1 in SIZES:
                rows.append(((gram + np.uint32(n)) * np.uint32(0x9E3779B1) >> np.uint32(16))[inside])
        starts = np.concatenate([[0], np.cumsum(lengths - 3)[:-1]])
        return [row for row, _ in held], starts, np.array(rows)

    for row, part in _pieces(texts):
        held.append((row, part))
        size += len(part)
        if size >= PORTION:
            yield portion()
            held, size = [], 0
    if held:
        yield portion()


@dataclass(frozen=True)
class Model:
    """``weights``: for each n-gram and bit, how much it speaks for the bit; ``trust``: by language and bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    typical: np.ndarray
    trust: np.ndarray

    def margins(self, texts: list[str | None]) -> np.ndarray:
        """How clearly each text has each bit: 1 or -1 is as clear as usual."""
        total = np.zeros((len(texts), self.codes.shape[1]))
        count = np.zeros(len(texts))
        for rows, starts, grams in windows(texts):
            found = self.weights[grams[0]]
            for more in grams[1:]:
                found += self.weights[more]
            np.add.at(total, rows, np.add.reduceat(found, starts, axis=0))
            np.add.at(count, rows, np.diff(starts, append=grams.shape[1]))
        return total / count[:, None] / self.typical

    def shares(self, margins: np.ndarray) -> np.ndarray:
        """Each language's score, by the distance of its codeword; the scores of a text sum to 1."""
        signed = self.codes[None] * margins[:, None]
        distance = (self.trust * np.logaddexp(0, -2 * signed)).sum(axis=2)
        nearness = np.exp(distance.min(axis=1, keepdims=True) - distance)
        return nearness / nearness.sum(axis=1, keepdims=True)

    def predict(self, texts: list[str | None]) -> tuple[list, list, list]:
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts), [True] * len(texts)
        shares = self.shares(self.margins(texts))
        best = shares.argmax(axis=1)
        ranked = np.sort(np.pad(shares, ((0, 0), (1, 0))), axis=1)
        legible = [any(map(str.isalpha, text or "")) for text in texts]
        return (
            [self.languages[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), legible)],
            np.where(legible, ranked[:, -1], 0.0).tolist(),
            (~np.array(legible, bool) | (ranked[:, -2] >= AMBIGUOUS * ranked[:, -1])).tolist(),
        )


def labelled_sample(labelled: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of each language, or all it has, chosen by the hash of ``key``."""
    place = F.pmod(F.xxhash64(key), F.lit(1 << 30))
    counts = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("_rows"))
    wanted = labelled.join(F.broadcast(counts), "lang").where(place * F.col("_rows") < F.lit(rows * (1 << 30)))
    return wanted.select("lang", "text")


def gram_counts(sample: DataFrame) -> DataFrame:
    """How often each n-gram number occurs in each language's texts: ``lang, gram, n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(0).to_pylist()
            texts = batch.column(1).to_pylist()
            for lang in set(langs):
                seen = counts.setdefault(lang, np.zeros(FEATURES, np.int64))
                for _, _, grams in windows([t for t, own in zip(texts, langs) if own == lang]):
                    seen += np.bincount(grams.ravel(), minlength=FEATURES)
        for lang, seen in counts.items():
            grams = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(seen[grams])],
                ["lang", "gram", "n"])

    found = sample.select("lang", "text").mapInArrow(run, "lang string, gram long, n long")
    return found.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def fit(labelled: DataFrame, key: str, rows: int = ROWS_PER_LANGUAGE) -> Model:
    """Learn from the columns ``text, lang`` of labelled rows; rows without a language are skipped.

    The driver receives one number per language and n-gram number, however
    many rows there are.
    """
    spark = labelled.sparkSession
    known = labelled.where("lang is not null and text is not null").select(key, "lang", "text")
    sample = stored(labelled_sample(known, key, rows), f"{run_folder(spark, 'language-sample')}/rows")
    counts = gram_counts(sample).toArrow()
    languages = sorted(set(counts["lang"].to_pylist()))
    number = {lang: i for i, lang in enumerate(languages)}
    codes = codewords(len(languages))
    table = np.full((len(languages), FEATURES), 0.5)
    table[[number[lang] for lang in counts["lang"].to_pylist()], counts["gram"].to_numpy()] += counts["n"].to_numpy()
    table /= table.sum(axis=1, keepdims=True)
    # A bit's languages count alike, whatever their number of rows.
    ones = (codes > 0).astype(float)
    for_bit = ones.T @ table / np.maximum(ones.sum(axis=0), 1)[:, None]
    against = (1 - ones).T @ table / np.maximum((1 - ones).sum(axis=0), 1)[:, None]
    # Whole numbers add up alike in any order.
    weights = np.rint(1000 * np.log(for_bit / against)).T.copy() if codes.size else np.zeros((FEATURES, 0))
    plain = Model(languages, codes, weights, np.ones(codes.shape[1]), np.ones(codes.shape))
    return calibrated(plain, sample) if codes.size else plain


def calibrated(model: Model, sample: DataFrame) -> Model:
    """Set each bit's typical margin, and trust bits by how often they are right for each language."""
    bits = model.codes.shape[1]
    margins = T.StructType([T.StructField("margins", T.ArrayType(T.DoubleType()))])
    scored = add_columns(sample, "text", margins, lambda: lambda texts: [model.margins(texts).tolist()])
    signs = F.col("margins")
    stats = scored.groupBy("lang").agg(
        F.array(*[F.avg(F.abs(signs[b])) for b in range(bits)]).alias("size"),
        F.array(*[F.avg((signs[b] > 0).cast("double")) for b in range(bits)]).alias("positive"),
    ).orderBy("lang").collect()
    positive = np.array([r["positive"] for r in stats])
    right = np.where(model.codes > 0, positive, 1 - positive)
    typical = np.maximum(np.mean([r["size"] for r in stats], axis=0), 1e-9)
    trust = np.maximum(right, 1e-9) / np.maximum(right, 1e-9).mean(axis=1, keepdims=True)
    return Model(model.languages, model.codes, model.weights, typical, trust)


def identify(df: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and ``ambiguous``.

    A text without a letter gets ``und`` and the score 0. An answer is
    ambiguous when the next language comes near it. Repeated rows stay.
    """
    return add_columns(df, text_col, FIELDS, lambda: model.predict, drop=[text_col])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language; a quarter of the ids is held out from learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit(docs.where(~held_out), "doc_id")
    found = identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")
