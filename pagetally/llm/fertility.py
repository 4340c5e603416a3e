"""Quality rules: line and word repetition, and how well a public tokeniser fits a text.

Fluent text of a language costs a tokeniser a typical number of characters per
token. Shouting, symbol noise and lists of fragments have fewer, need more byte
fallbacks, or spend their tokens on a few that come again and again. What is
usual is measured on documents known to be good, so that it stays the same
however many of the judged ones are garbled.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetally.functions.sizing import run_folder
from pagetally.llm.batches import add_columns, portions

PIECE_MODEL = "piece_bpe_32k.model"
SYMBOLS = b"#*$%&|<>"
# A task forgets its encoded words beyond this many, which bounds its memory.
MEMO_WORDS = 400_000
MEASURES = ["chars_per_token", "fallback_share", "token_entropy"]
# How far a measure may lie from what is usual, in distances between quartiles.
ROOM = {"chars_per_token": 4.0, "fallback_share": 6.0, "token_entropy": 3.5}
# A language with fewer good documents is compared with all languages of its script.
LEAST_KNOWN = 20

# The script that the first byte of a UTF-8 character belongs to; 0 is none.
SCRIPTS = np.zeros(256, np.uint8)
for number, (first, last) in enumerate(
    [(0x41, 0x5A), (0x61, 0x7A), (0xC3, 0xCA), (0xCD, 0xCF), (0xD0, 0xD4), (0xD5, 0xD5), (0xD6, 0xD7),
     (0xD8, 0xDD), (0xE0, 0xE0), (0xE1, 0xE1), (0xE3, 0xE9), (0xEA, 0xED)]
):
    SCRIPTS[first : last + 1] = max(number - 1, 1)  # the first three are Latin
SCRIPT_TABLE = SCRIPTS.tobytes()

FIELDS = T.StructType(
    [T.StructField(name, T.LongType()) for name in
     ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "script")]
    + [T.StructField(name, T.DoubleType()) for name in MEASURES]
)


def repeated_words(words: np.ndarray) -> int:
    """Words that lie in a three-word window found at least twice.

    Three word numbers below 2**21 fit one integer; where a text has more
    different words, pairs of words are numbered first.
    """
    if len(words) < 4:
        return 0
    if words.max() >> 21:
        pairs = np.unique((words[:-1] << 32) | words[1:], return_inverse=True)[1]
        return _in_repeats((pairs[:-1] << 32) | words[2:])
    return _in_repeats((words[:-2] << 42) | (words[1:-1] << 21) | words[2:])


def _in_repeats(windows: np.ndarray) -> int:
    """Words covered by the windows whose value isn't unique."""
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    hit = np.zeros(len(windows) + 2, bool)
    for shift in range(3):
        hit[order[1:][same] + shift] = True
        hit[order[:-1][same] + shift] = True
    return int(hit.sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def main_script(text: bytes) -> int:
    """The number of the script that most letters belong to; 0 for texts without letters."""
    counts = np.bincount(np.frombuffer(text.translate(SCRIPT_TABLE), np.uint8), minlength=2)
    return int(counts[1:].argmax()) + 1 if counts[1:].any() else 0


class WordPieces:
    """Numbers words and keeps the pieces of each.

    It starts anew when the next texts would take it over ``MEMO_WORDS``.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.encode = processor.encode
        self.is_byte = np.array([processor.is_byte(i) for i in range(processor.get_piece_size())])
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.starts = np.zeros(1, np.int64)
        self.pieces = np.zeros(0, np.int32)

    def learn(self, texts: list[list[bytes]]) -> None:
        words = set().union(*texts)
        new = list(words.difference(self.numbers))
        if not new:
            return
        if len(self.numbers) + len(new) > MEMO_WORDS:
            self.clear()
            new = list(words)
        self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
        ids = self.encode([w.decode("utf-8", "replace") for w in new], num_threads=1)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.int32, sizes.sum())
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        self.pieces = np.concatenate([self.pieces, flat])

    def of(self, words: np.ndarray) -> np.ndarray:
        """The pieces of all words, in order."""
        starts = self.starts[words]
        sizes = self.starts[words + 1] - starts
        ends = np.cumsum(sizes)
        return self.pieces[np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)]


def measure(docs: DataFrame, model: bytes, text_col: str = "text", drop=()) -> DataFrame:
    """Add word, symbol and repetition counts, the script and the tokeniser measures.

    ``chars_per_token`` is word characters per piece, ``fallback_share`` the
    share of pieces that stand for single bytes, ``token_entropy`` the entropy
    of the pieces in bits, divided by what as many pieces can reach. All three
    are NULL for texts without words.
    """
    def start():
        memo = WordPieces(model)

        def one(raw: bytes, words: list[bytes]) -> tuple:
            symbols = len(raw) - len(raw.translate(None, SYMBOLS))
            if not words:
                return 0, 0, symbols, 0, 0, 0, None, None, None
            numbers = np.fromiter(map(memo.numbers.__getitem__, words), np.int64, len(words))
            pieces = memo.of(numbers)
            chars = sum(map(len, words)) - np.count_nonzero(
                (np.frombuffer(raw, np.uint8) & 0xC0) == 0x80
            )
            counts = np.bincount(pieces)
            counts = counts[counts > 0]
            total = len(pieces)
            bits = np.log2(total) - (counts * np.log2(counts)).sum() / total
            most = np.log2(min(total, len(memo.is_byte))) or 1.0
            return (
                len(words), int(chars), symbols, repeated_lines(raw), repeated_words(numbers),
                main_script(raw),
                float(chars / total), float(memo.is_byte[pieces].mean()), float(bits / most),
            )

        def compute(texts: list) -> list[pa.Array]:
            rows = []
            for raws in portions([(t or "").encode("utf-8", "surrogatepass") for t in texts]):
                cut = [raw.split() for raw in raws]  # of bytes: at ASCII white space only
                memo.learn(cut)
                rows += map(one, raws, cut)
            columns = list(zip(*rows)) or [[]] * len(FIELDS)
            kinds = [pa.int64()] * 6 + [pa.float64()] * 3
            return [pa.array(c, k) for c, k in zip(columns, kinds)]

        return compute

    return add_columns(docs, text_col, FIELDS, start, drop)


def failed_base_rules() -> F.Column:
    """Under 50 words, or more than half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def log_words() -> F.Column:
    return F.log2(F.greatest("n_words", F.lit(1)))


def scatter(measure: str) -> F.Column:
    """How far the measure strays by chance: characters per token are a mean over the words."""
    return 1 / F.sqrt("n_words") if measure == "chars_per_token" else F.lit(1.0)


def usual_values(good: DataFrame, group: str) -> DataFrame:
    """What is usual in good documents, per language (``_level`` 0) and per script (1).

    Entropy falls with length, so its usual value is a line over the logarithm
    of the number of words; the other measures have a median. ``_spread`` is the
    distance between the quartiles around that, larger where few documents are
    known. There are a few rows per language.
    """
    known = good.where(~failed_base_rules()).select(
        F.explode(F.array(
            F.struct(F.lit(0).alias("_level"), F.col(group).cast("string").alias("_group")),
            F.struct(F.lit(1).alias("_level"), F.col("script").cast("string").alias("_group")),
        )).alias("_of"), "n_words", *MEASURES)
    line = known.groupBy("_of").agg(
        F.count("*").alias("_n"),
        *[F.percentile_approx(m, 0.5, 10_000).alias(f"_base_{m}") for m in MEASURES[:2]],
        F.coalesce(F.regr_slope("token_entropy", log_words()), F.lit(0.0)).alias("_slope"),
        F.avg("token_entropy").alias("_mean"), F.avg(log_words()).alias("_at"),
    ).withColumn("_base_token_entropy", F.expr("_mean - _slope * _at")).drop("_mean", "_at")
    # Equal by parts, because a language can be NULL.
    rest = known.join(F.broadcast(line.withColumnRenamed("_of", "_key")), F.expr("_of <=> _key"))
    spreads = rest.groupBy("_of", *[c for c in line.columns if c != "_of"]).agg(*[
        F.percentile_approx((F.col(m) - usual_value(m)) / scatter(m), [0.25, 0.75], 10_000).alias(m)
        for m in MEASURES])
    return spreads.select(
        "_of.*", "_n", "_slope", *[f"_base_{m}" for m in MEASURES],
        *[(F.greatest(F.col(m)[1] - F.col(m)[0], F.lit(0.002)) * (1 + 10 / F.col("_n")))
          .alias(f"_spread_{m}") for m in MEASURES])


def usual_value(measure: str) -> F.Column:
    base = F.col(f"_base_{measure}")
    return base + F.col("_slope") * log_words() if measure == "token_entropy" else base


def judge(measured: DataFrame, usual: DataFrame, group: str, room: dict[str, float] = ROOM) -> DataFrame:
    """Add ``base_failed`` and ``kept``.

    A document is kept if it passes the base rules, has no fewer characters
    per token and no lower entropy than is usual for its language and length,
    and no more byte fallbacks. Languages of which fewer than ``LEAST_KNOWN``
    good documents are known are compared with their script. Where no good
    document of the script is known either, only the base rules decide.
    """
    columns = [measured[c] for c in measured.columns if c not in ("base_failed", "kept")]
    values = F.struct(*[c for c in usual.columns if c not in ("_level", "_group")])
    by_group = usual.where((F.col("_level") == 0) & (F.col("_n") >= LEAST_KNOWN)).select(
        F.col("_group").alias("_language"), values.alias("_own"))
    by_script = usual.where("_level = 1").select(
        F.col("_group").alias("_script"), values.alias("_wider"))
    found = measured.join(
        F.broadcast(by_group), measured[group].cast("string").eqNullSafe(F.col("_language")), "left"
    ).join(F.broadcast(by_script), measured["script"].cast("string") == F.col("_script"), "left")
    found = found.select(*columns, F.coalesce("_own", "_wider").alias("_usual")).select("*", "_usual.*")
    fits = F.lit(True)
    for m in MEASURES:
        above = (F.col(m) - usual_value(m)) / scatter(m) / F.col(f"_spread_{m}")
        within = above <= room[m] if m == "fallback_share" else above >= -room[m]
        fits = fits & F.coalesce(within, F.lit(True))
    return found.select(
        *[c for c in measured.columns if c not in ("base_failed", "kept")],
        failed_base_rules().alias("base_failed"),
        (~failed_base_rules() & fits).alias("kept"),
    )


def filter_documents(spark: SparkSession, docs: DataFrame, good: DataFrame, model: bytes,
                     group: str = "lang", text_col: str = "text", id_col: str = "doc_id",
                     room: dict[str, float] = ROOM, drop=()) -> DataFrame:
    """Measure every document and judge it by those whose ids are in ``good``.

    The measures go once to the shared folder, because both the usual values
    and the verdicts read them.
    """
    folder = run_folder(spark, "fertility")
    measure(docs, model, text_col, drop).write.parquet(folder)
    measured = spark.read.parquet(folder)
    known = measured.join(good.select(id_col), id_col, "left_semi")
    return judge(measured, usual_values(known, group), group, room)


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ids of the documents that people labelled as good."""
    return spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").select("doc_id")


def read_piece_model(tokenizer_dir: str | None = None) -> bytes:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as f:
        return f.read()


def document_quality(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Counts, tokeniser measures and verdict of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text")
    judged = filter_documents(spark, docs, good_documents(spark, folder),
                              read_piece_model(tokenizer_dir), drop=["text"])
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", *MEASURES,
    )
