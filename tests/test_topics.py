"""Topics of the pages that name watched people."""

from __future__ import annotations

from collections import defaultdict

from pagetally.functions.dictionary import NameList
from pagetally.functions.sizing import run_folder
from pagetally.plans.crawl import Crawl
from pagetally.plans.topics import mention_topics, name_topics

# Vocabularies made up for the test.
SUBJECTS = {
    "sailing": "mast keel harbour tide anchor rigging".split(),
    "baking": "flour oven yeast crust dough butter".split(),
}
PAGES = "url string, mask long, words array<string>"


def test_subjects_are_told_apart_and_marked_by_their_words(spark):
    names = NameList.of(["Ann Lee", "Bo Roe"])
    rows = []
    for subject, terms in SUBJECTS.items():
        for i in range(24):
            own = [t for k, t in enumerate(terms) if k != i % len(terms)]
            # Ann Lee is on every page, Bo Roe on a third of those about sailing.
            rows.append((f"{subject}{i}", 3 if subject == "sailing" and i % 3 == 0 else 1, ["the", "and", *own]))
    found = name_topics(spark.createDataFrame(rows, PAGES), names, run_folder(spark, "test-topics"), 2, 6).collect()
    assert sorted((r["full_name"], r["pages"], r["share"]) for r in found) == [
        ("Ann Lee", 24, 0.5), ("Ann Lee", 24, 0.5), ("Bo Roe", 8, 1.0)]
    marked = {(r["full_name"], frozenset(r["words"])) for r in found}
    sailing, baking = map(frozenset, SUBJECTS.values())
    assert marked == {("Ann Lee", sailing), ("Ann Lee", baking), ("Bo Roe", sailing)}


def test_pages_without_words_and_no_pages(spark):
    names = NameList.of(["Ann Lee"])
    bare = spark.createDataFrame([("a", 1, []), ("b", 1, [])], PAGES)
    rows = name_topics(bare, names, run_folder(spark, "test-topics"), 3, 5).collect()
    assert sum(r["pages"] for r in rows) == 2 and all(r["words"] == [] for r in rows)
    assert name_topics(bare.where("false"), names, run_folder(spark, "test-topics"), 3, 5).count() == 0


def test_every_url_is_in_one_group_of_each_name(spark, sf001):
    crawl = Crawl(spark, sf001)
    names = [n.full_name for n in crawl.names().names]
    listed = defaultdict(list)
    for r in crawl.listings().collect():
        listed[r["uri"]].append((r["period"], r["file_seq"]))
    latest = {}
    for r in crawl.wet_records.where("warc_type = 'conversion' and target_uri is not null").collect():
        held = [n for n in names if n in r["body"]]
        if held and len(r["body"].encode()) == r["content_length"]:
            for place in listed[r["file_path"]]:
                copy = (*place, r["record_id"], held)
                latest[r["target_uri"]] = max(latest.get(r["target_uri"], ("",)), copy)
    expected = defaultdict(int)
    for copy in latest.values():
        for name in copy[-1]:
            expected[name] += 1
    rows = mention_topics(spark, sf001).collect()
    pages = defaultdict(int)
    for r in rows:
        pages[r["full_name"]] += r["pages"]
        assert len(r["words"]) <= 10
    assert pages == expected and len(rows) == len({(r["full_name"], r["topic"]) for r in rows})
    own = {part.lower() for name in names for part in name.split()}
    assert not own & {word for r in rows for word in r["words"]}
