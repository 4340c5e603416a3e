"""Each operator against a plain version, on small rows that hold odd cases.

All texts, credentials and personal data here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import textwrap
import zlib
from collections import Counter
from importlib.resources import files

import pytest

from pagetally.functions.sizing import run_folder
from pagetally.llm import (
    byte_bpe, decontaminate, fertility, html_paths, jaccard_join, licenses, personal_data,
    secret_index, token_archive, warc_archive,
)

WORDS = [f"word{i}" for i in range(400)]
TEXT = " ".join(WORDS[:120])
NEAR = " ".join(["other", *WORDS[1:120]])
ODD = [None, "", " \n\t", "é漢 \x1c😀  a\r\n b", TEXT, TEXT, NEAR, "x" * 30_000, "one two"]


@pytest.fixture
def docs(spark):
    """Odd texts, with an extra column that bears the name of one that operators add."""
    rows = [(i, t, "en", "extra") for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, spans string")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_byte_bpe_matches_the_library_and_decodes(docs):
    import tiktoken

    vocabulary = byte_bpe.Vocabulary.read(tokenizer(byte_bpe.RANK_FILE))
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=vocabulary.ranks,
                                special_tokens={})
    found = by_id(byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary))
    for i, text in enumerate(ODD):
        assert found[i]["token_ids"] == library.encode_ordinary(text or "")
        assert bytes(found[i]["decoded"]).decode() == (text or "")
    assert byte_bpe.encode(docs.limit(0), vocabulary).count() == 0


def test_quality_counts_and_verdicts(spark, docs):
    found = by_id(fertility.filter_documents(spark, docs, docs, fertility.read_piece_model()))
    assert [found[i]["n_words"] for i in range(len(ODD))] == [len((t or "").encode().split()) for t in ODD]
    assert found[4]["kept"] and not found[4]["base_failed"]
    assert found[0]["base_failed"] and not found[0]["kept"]
    rows = [(1, "a b c d a b c\nx\nx\n\n\n", "en")]
    one = fertility.measure(spark.createDataFrame(rows, "doc_id long, text string, lang string"),
                            fertility.read_piece_model()).first()
    assert (one["n_words"], one["n_repeat_words"], one["n_dup_lines"]) == (9, 6, 1)


def test_many_garbled_documents_do_not_become_usual(spark):
    # Invented prose; a third of all rows is the same kind of text with symbols at each word.
    draw = random.Random(5)
    words = ["".join(draw.choices(["the", "ing", "er", "on", "an", "st", "re"], k=draw.randint(1, 3)))
             for _ in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.randint(80, 400))) for _ in range(90)]
    rows = [(i, " ".join(w + "#%&*$"[len(w) % 5] * 3 for w in t.split()) if i >= 60 else t,
             "rare" if i == 89 else "en") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = by_id(fertility.filter_documents(
        spark, docs, docs.where("doc_id < 40"), fertility.read_piece_model()))
    assert [i for i in range(90) if found[i]["kept"]] == list(range(60))


def test_secrets_with_and_without_mandatory_trigrams(spark):
    texts = [None, "", 'Api_Key = "abc123xyz"', "AKIA" + "Q" * 16, "0af" * 10, "token: abc",
             "ghp_" + "g1" * 18]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(secret_index.find_secrets(docs, secret_index.BASE_RULES, secret_index.MORE_RULES))
    assert [found[i]["spans"] for i in range(7)] == [
        "", "", "assign:0:20", "access:0:20", "hex:0:30", "", "github:0:40"]
    assert secret_index.trigram_query("[0-9a-f]+") == []


def test_personal_data_spans_lie_in_the_source():
    text = "to jane (at) example (dot) com or joe@example.com"
    base, more = personal_data.find(text)
    assert [text[a:b] for a, b, _ in base] == ["joe@example.com"]
    assert [text[a:b] for a, b, _ in more] == ["jane (at) example (dot) com"]
    assert personal_data.redact(text, base + more) == "to [email] or [email]"
    assert personal_data.find(None) == ([], [])
    assert personal_data.find("look at the dot there") == ([], [])


@pytest.mark.parametrize("hidden", [
    # Made-up addresses and numbers, each with one disguise.
    *[f"jane {a}{s}at{s}{b} example.com" for a, b in ("()", "[]", "{}", "<>") for s in ("", " ")],
    *[f"jane@example {a}{s}dot{s}{b} com" for a, b in ("()", "[]", "{}", "<>") for s in ("", " ")],
    "jane at example dot com", "plus 49 151 23456789", "+49 one five one 23456789", "+49 151 2345 nine",
    "192.168.one.20", "jane@exam\u200bple.com",
])
def test_each_disguise_alone_is_found(hidden):
    base, more = personal_data.find(f"write: {hidden}, please")
    assert personal_data.redact(f"write: {hidden}, please", base + more) in (
        "write: [email], please", "write: [phone], please", "write: [ip], please")


def test_main_text_leaves_out_what_surrounds_the_article():
    page = ("<body><nav><a>Home</a></nav><article><h1>Title</h1><p>First, a &amp; b.<p>Second  one."
            "</article><div class='comments'><p>I agree, fully.</p></div><footer>Bye</footer>")
    assert html_paths.main_text(page) == "Title\nFirst, a & b.\nSecond one."
    assert html_paths.main_text(None) == html_paths.main_text("") == ""


def test_main_text_is_the_whole_article_and_every_article():
    long = "<p>" + "A long sentence, with a comma. " * 20 + "</p>"
    text = " ".join(["A long sentence, with a comma."] * 20)
    nested = f"<article><h1>Title</h1><p>Lead.</p><div class='body'>{long * 3}</div></article>"
    assert html_paths.main_text(f"<body><p>Out.</p>{nested}") == "\n".join(["Title", "Lead.", *[text] * 3])
    several = f"<main><article><h2>One</h2>{long}</article><article><h2>Two</h2>{long}</article></main>"
    assert html_paths.main_text(several) == "\n".join(["One", text, "Two", text])
    outside = f"<div><h1>Title</h1><div>{long * 2}</div></div>"
    assert html_paths.main_text(outside) == "\n".join(["Title", text, text])
    sections = f"<div><h1>Title</h1><section>{long * 3}</section><section><p>The end.</p></section></div>"
    assert html_paths.main_text(f"<body><div>Menu</div>{sections}") == "\n".join(["Title", *[text] * 3, "The end."])


@pytest.mark.parametrize("start", [
    "<head><title>T</title><body>", "<head><title>T</title>", "<head></head><body><form>",
    "<body><div class='content has-sidebar'>", "<body><div class='no-sidebar'>", "<body><div id='widget'>",
    "<body><div class='post has-comments'>",
])
def test_main_text_in_elements_that_look_like_none(start):
    article = "<h1>Title</h1><p>First, a long sentence.</p><p>Second, a longer sentence.</p>"
    aside = "<div class='site-footer'>Bye.</div><div class='comments'><p>" + "I agree, fully. " * 50 + "</p></div>"
    text = "Title\nFirst, a long sentence.\nSecond, a longer sentence."
    assert html_paths.main_text(start + article + aside) == text
    assert html_paths.main_text(f"{start}<article>{article}</article>{aside}") == text


def test_archives_reject_records_inside_payloads(spark):
    inner = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    payloads = [None, "", inner, "z" * 1500, "z" * 1500, "é" * 600]
    pages = spark.createDataFrame([(i, None, p) for i, p in enumerate(payloads)],
                                  "page_id long, url string, html string")
    path = run_folder(spark, "test-warc")
    warc_archive.write_archive(pages, path)
    found = by_id(warc_archive.read_archive(spark, path), "record_id")
    assert len(found) == len(payloads)
    for i, payload in enumerate(payloads):
        record = found[f"<urn:page:{i}>"]
        assert record["payload_digest"] == hashlib.sha1((payload or "").encode()).hexdigest()
        assert record["record_type"] == ("revisit" if i == 3 else "response")
    assert found["<urn:page:3>"]["refers_to"] == "<urn:page:4>"


def test_words_that_differ_by_case_are_encoded_once():
    from tokenizers import Tokenizer

    with open(tokenizer(token_archive.TOKENIZER_FILE), encoding="utf-8") as f:
        settings = f.read()
    library, encoder = Tokenizer.from_str(settings), token_archive.WordEncoder(settings)
    texts = ["Word word WORD", "\u00c9t\u00e9 \u00c9T\u00c9", "\u0130a \u023aB i\u0307a", "\u039f\u03a3 \u03a3A Word"]
    found = [ids.tolist() for ids in encoder(texts[:2])]
    assert len(encoder.words) == 2
    found += [ids.tolist() for ids in encoder(texts[2:])]
    assert found == [library.encode(text, add_special_tokens=False).ids for text in texts]


def test_token_archive_round_trip(spark):
    from tokenizers import Tokenizer

    with open(tokenizer(token_archive.TOKENIZER_FILE), encoding="utf-8") as f:
        text = f.read()
    library = Tokenizer.from_str(text)
    special = "<|endoftext|>"
    texts = [*ODD, special, f"a{special}b {special} C", f"word {TEXT}{special}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    path = run_folder(spark, "test-shards")
    token_archive.write_shards(docs, path, text, b"")
    start, dictionary = 0, token_archive.read_dictionary(spark, path)
    rows = token_archive.read_shards(spark, path).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = [*library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, token_archive.END_ID]
        raw = b"".join(i.to_bytes(4, "little") for i in ids)
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(raw))
        assert token_archive.read_document(row["shard"], row["offset"], dictionary).tolist() == ids
        start += len(ids)


def test_licences_by_canonical_text(spark):
    texts = [None, "", "text\nreleased under the  MIT LICENCE!\nmore", licenses.KNOWN[3][1],
             "Copyright 2020 A. Body\n" + licenses.KNOWN[3][1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(licenses.find_licenses(docs, licenses.known_licenses(spark)))
    assert {i: (r["license_id"], r["whole_text"], r["n_lines"]) for i, r in found.items()} == {
        2: ("MIT", False, 1), 3: ("MIT", True, 0), 4: ("MIT", True, 0)}


def test_complete_licence_files(spark):
    # The names in the copyright lines are made up.
    texts = {name: files("pagetally.llm").joinpath(f"license_texts/{name}.txt").read_text("utf-8")
             for name in ("Apache-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "CC0-1.0", "BSD-3-Clause")}
    bsd = " ".join(texts["BSD-3-Clause"].split()).replace("the copyright holder nor", "Body Inc. nor")
    bsd = textwrap.fill(re.sub(r" [123]\. ", " * ", bsd), 60)
    texts |= {
        "MIT": "MIT License\n\nCopyright (c) 2020 A. Body\n\n" + textwrap.fill(licenses.KNOWN[3][1], 78),
        "ISC": "ISC License\n\nCopyright 2020 A. Body\n\n" + textwrap.fill(licenses.KNOWN[4][1], 50),
        "BSD-3-Clause": "BSD 3-Clause License\n\nCopyright (c) 2020, Body Inc.\nAll rights reserved.\n\n" + bsd,
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    found = licenses.find_licenses(docs, licenses.known_licenses(spark)).where("whole_text").collect()
    assert {r["doc_id"]: r["license_id"] for r in found} == {name: name for name in texts}


def test_benchmark_passages_exact_and_near(spark):
    item = " ".join(WORDS[200:260])
    near = item.replace("word230", "changed")
    texts = [None, "", TEXT, f"{TEXT} {item} {TEXT}", f"{TEXT}\n{near.upper()}", " ".join(WORDS[200:225])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = by_id(decontaminate.find_passages(docs, benchmark))
    assert {i: r["item_id"] for i, r in found.items()} == {3: 7, 4: 7}
    assert found[3]["similarity"] == 1.0 and 0.75 <= found[4]["similarity"] < 1


def test_passages_just_similar_enough_are_found(spark):
    # Made-up items, each in a document with as many last words replaced as the similarity allows.
    draw = random.Random(1)
    items = [draw.choices(WORDS, k=draw.randint(18, 40)) for _ in range(400)]
    changed = [(len(item) - 4) // 7 for item in items]
    texts = [" ".join([*item[:-k], *(f"new{draw.random()}" for _ in range(k))]) for item, k in zip(items, changed)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(
        [(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = decontaminate.find_passages(docs, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(i, i) for i in range(400)]


def test_long_items_count_as_a_whole(spark):
    # A made-up item of 3010 words in which phrases repeat.
    draw = random.Random(3)
    item = [w for _ in range(301) for w in draw.choice([WORDS[:10], draw.choices(WORDS, k=10)])]
    near = [*item[:1500], *(["other"] * 5), *item[1505:]]
    texts = [" ".join(item[-10:]), " ".join(item[:1000]), " ".join(["start", *near, "end"]), " ".join(item)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = by_id(decontaminate.find_passages(docs, benchmark))

    def shingles(words):
        return Counter(zip(*(words[i:] for i in range(5))))

    a, b = shingles(item), shingles(near)
    assert {i: r["similarity"] for i, r in found.items()} == {
        2: pytest.approx((a & b).total() / (a | b).total()), 3: 1.0}


def test_components_equal_brute_force_with_repeated_and_missing_ids(spark):
    # Made-up texts: variants of a few, some rows repeated, some ids shared by different texts or NULL.
    draw = random.Random(7)
    bases = [draw.choices(WORDS, k=draw.randint(3, 90)) for _ in range(12)]
    rows = []
    for i in range(150):
        words = list(draw.choice(bases))
        for _ in range(draw.randint(0, 3)):
            words[draw.randrange(len(words))] = draw.choice(WORDS)
        rows.append((None if i % 29 == 0 else i - i % 3 if i % 5 == 0 else i, " ".join(words)))
    rows += rows[:40:3]
    sets = [{tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} for w in (t.split() for _, t in rows)]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    ids = {g: [rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None] for g in group}
    expected = Counter((rows[i][0], len(sets[i]), min(ids[g], default=None)) for i, g in enumerate(group))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert Counter(map(tuple, jaccard_join.link_documents(spark, docs).collect())) == expected


def test_near_copies_share_a_component(spark, docs):
    found = by_id(jaccard_join.link_documents(spark, docs))
    assert [found[i]["component_id"] for i in range(len(ODD))] == [0, 1, 2, 3, 4, 4, 4, 7, 8]
    assert [found[i]["n_shingles"] for i in (0, 2, 3, 4, 8)] == [0, 0, 1, 116, 1]
    assert jaccard_join.link_documents(spark, docs.limit(0)).count() == 0
