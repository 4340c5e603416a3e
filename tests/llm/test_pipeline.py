"""The whole pipeline on a small corpus; its texts, copies and personal data are made up for the test."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from pagetally.functions.sizing import run_folder
from pagetally.llm import byte_bpe


def test_each_stage_takes_out_its_own_documents(spark):
    draw = random.Random(8)
    words = ["".join(draw.choices(["the", "ing", "er", "on", "an", "st", "re"], k=draw.randint(1, 3)))
             for _ in range(400)]

    def prose(count):
        return " ".join(draw.choices(words, k=count))

    texts = [prose(draw.randint(120, 300)) for _ in range(40)]
    item = prose(60)
    texts += [
        texts[0] + " end",  # a near copy
        f"{prose(80)} {item} {prose(80)}",  # holds a benchmark item
        f"{prose(80)} jane@mail.example {prose(80)}",
        None,
        "",
        " ".join(w + "#%&*$"[len(w) % 5] * 3 for w in prose(150).split()),
    ]
    folder = run_folder(spark, "pipeline-test")
    docs = spark.createDataFrame(
        [(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)],
        "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    vocabulary = byte_bpe.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    found = {r["doc_id"]: bytes(r["decoded"]).decode()
             for r in byte_bpe.decode(corpus_pipeline.run(spark, folder), vocabulary).collect()}
    assert sorted(found) == [*range(40), 42]
    assert all(found[i] == texts[i] for i in range(40))
    assert "jane@mail.example" not in found[42] and found[42].startswith(texts[42][:200])
