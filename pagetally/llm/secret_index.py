"""Secret scans through an inverted index of trigrams.

Each rule is a regular expression. From its parse tree follows a Boolean query
over trigrams that every match must contain. A task indexes the texts of an
Arrow batch by the trigrams that occur in some query, intersects and unites
the postings, and runs a rule's expression only on the texts left. Rules
without mandatory trigrams run on all texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser as parser

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetally.llm.batches import add_columns, portions
from pagetally.llm.spans import Span, joined, overlaps


@dataclass(frozen=True)
class Rule:
    """A kind of secret: the expression, the group that holds the value, its least length."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


BASE_RULES = [
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
        2, 6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
]
# Published formats of tokens that carry their issuer's prefix, and of private keys.
MORE_RULES = [
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{24,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("pem", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
]

# A query is a list of alternatives for each of several conditions, all of
# which must hold; an alternative is a set of trigrams that occur together.
Query = list[list[frozenset[str]]]
MOST_STRINGS = 64


def trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i : i + 3] for i in range(len(text) - 2))


def trigram_query(pattern: str) -> Query:
    """What trigrams, in lower case, any match of ``pattern`` contains.

    The walk keeps all strings that may have been matched without a gap so
    far. Where they become too many or unbounded, their trigrams go into the
    query and the walk starts anew. An empty query says nothing is mandatory.
    """
    query: Query = []

    def flush(strings: set[str]) -> None:
        options = [trigrams(s) for s in strings]
        if options and all(options):
            query.append(options)

    def walk(items, strings: set[str]) -> set[str]:
        for code, value in items:
            exact = alternatives(code, value)
            if exact is not None and len(exact) * len(strings) <= MOST_STRINGS:
                strings = {a + b for a, b in product(strings, exact)}
                continue
            flush(strings)
            strings = {""}
            if code is op.SUBPATTERN:
                strings = walk(value[3], strings)
            elif code in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT) and value[0] > 0:
                flush(walk(value[2], strings))
                strings = {""}
        return strings

    def alternatives(code, value) -> set[str] | None:
        """All strings that an item can match, in lower case, or None for too many."""
        if code is op.LITERAL:
            return {chr(value).lower()}
        if code is op.AT:
            return {""}
        if code is op.IN:
            if all(kind is op.LITERAL for kind, _ in value):
                return {chr(c).lower() for _, c in value}
            return None
        if code is op.SUBPATTERN:
            return sequence(value[3])
        if code is op.BRANCH:
            found = [sequence(branch) for branch in value[1]]
            return None if None in found else set().union(*found)
        if code in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
            least, most, inner = value
            one = sequence(inner)
            if one is None or most is op.MAXREPEAT or len(one) ** most > MOST_STRINGS:
                return None
            return {"".join(s) for n in range(least, most + 1) for s in product(one, repeat=n)}
        return None

    def sequence(items) -> set[str] | None:
        strings = {""}
        for code, value in items:
            exact = alternatives(code, value)
            if exact is None or len(exact) * len(strings) > MOST_STRINGS:
                return None
            strings = {a + b for a, b in product(strings, exact)}
        return strings

    flush(walk(parser.parse(pattern), {""}))
    return query


def _code(gram: str) -> int | None:
    """A trigram's three bytes as a number; only ASCII trigrams are indexed."""
    raw = gram.encode()
    return raw[0] << 16 | raw[1] << 8 | raw[2] if len(raw) == 3 else None


class TrigramIndex:
    """Postings, for one block of texts, of the trigrams that the queries name."""

    def __init__(self, queries: list[Query]):
        grams = {g for q in queries for options in q for option in options for g in option}
        self.numbers = {g: i for i, g in enumerate(sorted(grams)) if _code(g) is not None}
        self.slot = np.zeros(1 << 24, np.uint16)  # by trigram: 0, or its number + 1
        for gram, i in self.numbers.items():
            self.slot[_code(gram)] = i + 1

    def fill(self, texts: list[str]) -> None:
        raws = [t.encode("utf-8", "surrogatepass") for t in texts]
        self.size = len(texts)
        ends = np.cumsum([len(r) + 1 for r in raws])
        data = np.frombuffer(b"\0".join(raws).lower() + b"\0\0\0", np.uint8).astype(np.int32)
        found = self.slot[(data[:-2] << 16) | (data[1:-1] << 8) | data[2:]]
        at = np.flatnonzero(found)
        pairs = np.unique(found[at].astype(np.int64) * self.size
                          + np.searchsorted(ends, at, side="right"))
        grams, rows = np.divmod(pairs, self.size)
        cuts = np.searchsorted(grams, np.arange(1, len(self.numbers) + 2))
        self.postings = [rows[a:b] for a, b in zip(cuts[:-1], cuts[1:])]

    def rows(self, query: Query) -> np.ndarray:
        """The texts that satisfy the query; all of them where it asks for nothing."""
        left = np.arange(self.size)
        for options in query:
            either = [self.together(option) for option in options]
            left = np.intersect1d(left, np.concatenate(either))
        return left

    def together(self, grams: frozenset[str]) -> np.ndarray:
        lists = sorted((self.postings[self.numbers[g]] for g in grams if g in self.numbers),
                       key=len)
        rows = lists[0] if lists else np.arange(self.size)
        for other in lists[1:]:
            rows = np.intersect1d(rows, other, assume_unique=True)
        return rows


def find_secrets(docs: DataFrame, rules: list[Rule], more: list[Rule] = (),
                 text_col: str = "text", drop=()) -> DataFrame:
    """Add ``base_spans`` and ``spans``: what the rules find in every whole text.

    A rule's matches don't overlap each other, and those whose value is
    shorter than the rule asks are dropped. Spans of ``more`` are added only
    where they overlap none of the base spans. Texts without secrets, NULL
    texts among them, have empty strings.
    """
    every = [*rules, *more]
    kinds = [r.kind for r in every]
    queries = [trigram_query(r.pattern) for r in every]

    def start():
        index = TrigramIndex(queries)
        compiled = [re.compile(r.pattern, re.ASCII) for r in every]

        def scan(texts: list[str]) -> list[tuple[str, str]]:
            index.fill(texts)
            base: dict[int, list[Span]] = {}
            added: dict[int, list[Span]] = {}
            for i, (rule, query, pattern) in enumerate(zip(every, queries, compiled)):
                for row in index.rows(query).tolist():
                    for m in pattern.finditer(texts[row]):
                        low, high = m.span(rule.group)
                        if high - low < rule.shortest:
                            continue
                        span = (*m.span(), rule.kind)
                        if i < len(rules):
                            base.setdefault(row, []).append(span)
                        elif not overlaps(span, base.get(row, ())):
                            added.setdefault(row, []).append(span)
            return [
                (joined(base.get(r, ()), kinds), joined(base.get(r, []) + added.get(r, []), kinds))
                for r in range(len(texts))
            ]

        def compute(texts: list) -> list:
            found = [x for part in portions([t or "" for t in texts]) for x in scan(part)]
            return [[a for a, _ in found], [b for _, b in found]]

        return compute

    added = T.StructType([T.StructField(c, T.StringType()) for c in ("base_spans", "spans")])
    return add_columns(docs, text_col, added, start, drop)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, their digest, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, BASE_RULES, MORE_RULES, drop=["text"])
    return found.select(
        "doc_id",
        *[
            F.regexp_count("base_spans", F.lit(f"{r.kind}:")).cast("long").alias(f"n_{r.kind}")
            for r in BASE_RULES
        ],
        F.sha2("base_spans", 256).alias("base_sha256"),
        "spans",
    )
