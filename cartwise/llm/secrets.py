"""Credentials in texts, found by patterns behind a trigram index."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.staging import slices
from cartwise.llm.trigrams import TrigramIndex, mandatory_trigrams, trigrams_of
from cartwise.sources.tables import read_table


class Rule(NamedTuple):
    """A kind of secret: its pattern, and how long which group must at least be."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Assigned credentials, access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)
#: What may stand between two lines of a key: white space, and the quotes, signs and escapes of
#: source code. The first form has a line break, as such or escaped.
LINE_BREAK = r"""[\x20\t"',+]*+(?:\r?\n|\\+[nr])(?:[\s"',+]|\\+[nr]?)*+"""
GAP = r"""(?:[\s"',+]|\\+[nr]?)*+"""
HEADER = r"[A-Za-z]+-[A-Za-z]+:\x20*[A-Za-z0-9,-]++"
KEY_END = r"-----END [A-Z ]*PRIVATE KEY-----"
#: A private key: header lines and base64, each on a line of its own up to the END line, or else
#: long runs of base64 and a last short one. Other words between or after the marker lines stay.
PRIVATE_KEY = (
    rf"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:{LINE_BREAK}(?:{HEADER}|[A-Za-z0-9+/=]++))++{LINE_BREAK}{KEY_END}"
    rf"|(?:{GAP}{HEADER})*+(?:{GAP}[A-Za-z0-9+/=]{{40,}}+)++(?:{GAP}[A-Za-z0-9+/]++=*+(?!\x20*\w))?+(?:{GAP}{KEY_END})?+)"
)
#: Secrets with a form of their own: private keys, and tokens of code hosts and chat services.
RULES = (
    *BASE_RULES,
    Rule("private_key", PRIVATE_KEY),
    Rule("code_host", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
#: Bytes of text that one trigram index covers; it takes about 20 times as much memory.
BLOCK_BYTES = 1 << 20
SPANS = "array<struct<kind:string,start:long,end:long>>"


class Scanner:
    """Applies rules to blocks of texts; a rule's pattern only runs where its trigrams occur."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(order, rule, re.compile(rule.pattern), mandatory_trigrams(rule.pattern)) for order, rule in enumerate(rules)]
        self.index = TrigramIndex(set().union(*(trigrams_of(condition) for *_, condition in self.rules)))

    def scan(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """The spans (kind, start, end) of each text, by start, then by the order of the rules."""
        self.index.load(texts)
        found: list[list] = [[] for _ in range(len(texts))]
        values = texts.to_pylist()
        for order, rule, pattern, condition in self.rules:
            for row in self.index.rows(condition).tolist():
                for match in pattern.finditer(values[row] or ""):
                    if match.end(rule.group) - match.start(rule.group) >= rule.least:
                        found[row].append((match.start(), order, rule.kind, match.end()))
        return [[(kind, start, end) for start, _, kind, end in sorted(spans)] for spans in found]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All secrets of every whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and repeated rows are
    scanned each. Returns ``doc_id`` and ``spans``: kind, start and end (exclusive) in
    characters. Matches of one rule don't overlap; those of different rules may. A null or
    empty text has none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for part in slices(batch, "text", BLOCK_BYTES):
                spans = [[dict(zip(("kind", "start", "end"), s)) for s in row] for row in scanner.scan(part.column("text"))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, f"doc_id long, spans {SPANS}")


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in square brackets.

    All rows and columns stay. Spans that overlap are replaced together, under the kind of
    the first.
    """
    at = docs.columns.index("text")

    def clean(text: str, spans: list[tuple[str, int, int]]) -> str:
        parts, done = [], 0
        for kind, start, end in spans:
            if start >= done:
                parts += [text[done:start], f"[{kind}]"]
            done = max(done, end)
        return "".join([*parts, text[done:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for batch in batches:
            for part in slices(batch, "text", BLOCK_BYTES):
                texts = part.column(at)
                new = [clean(t.as_py(), spans) if spans else t.as_py() for t, spans in zip(texts, scanner.scan(texts))]
                yield part.set_column(at, "text", pa.array(new, texts.type))

    return docs.mapInArrow(run, docs.schema)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of secrets in all documents."""
    spans = F.col("spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter(spans, lambda s: s["kind"].isin([r.kind for r in BASE_RULES]))
    found = find_secrets(read_table(spark, root, "documents"))
    return found.select("doc_id", *(count(r.kind) for r in BASE_RULES), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans"))
