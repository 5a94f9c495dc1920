"""Which trigrams a text must hold for a pattern to match, and blocks of texts indexed by them.

A condition is a nested tuple: ``("all", parts)``, ``("any", parts)`` or a trigram as bytes.
``("all", ())`` is always met. A-Z count as a-z on both sides.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ALWAYS = ("all", ())
#: A part of a pattern that matches more strings than this counts as open.
MOST_STRINGS = 64


def _strings(found: set[str]):
    """The condition that one of these strings occurs."""
    options = []
    for text in sorted(found):
        folded = text.encode("utf-8").lower()
        if len(folded) < 3:
            return ALWAYS
        options.append(("all", tuple(sorted({folded[i : i + 3] for i in range(len(folded) - 2)}))))
    return options[0] if len(options) == 1 else ("any", tuple(options))


def _alternatives(op: str, value) -> set[str] | None:
    """All strings that one pattern element matches, or None if there are too many."""
    if op == "LITERAL":
        return {chr(value)}
    if op == "IN":
        kinds = [str(kind) for kind, _ in value]
        if set(kinds) <= {"LITERAL", "RANGE"}:
            ranges = [(v, v) if kind == "LITERAL" else v for kind, (_, v) in zip(kinds, value)]
            if sum(b - a + 1 for a, b in ranges) <= MOST_STRINGS:
                return {chr(c) for a, b in ranges for c in range(a, b + 1)}
    if op == "AT":
        return {""}
    return None


def _sequence(elements) -> tuple[set[str] | None, list]:
    """The strings a sequence matches (None if open) and the conditions of its parts."""
    texts, closed, conditions = {""}, True, []
    for op, value in elements:
        name, inner = str(op), []
        if name == "SUBPATTERN":
            found, inner = _sequence(value[-1])
        elif name == "BRANCH":
            branches = [_sequence(branch) for branch in value[1]]
            found = None if any(f is None for f, _ in branches) else set().union(*(f for f, _ in branches))
            if found is None:
                inner = [("any", tuple(_condition(branch) for branch in branches))]
        elif name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
            least, most, body = value
            once, parts = _sequence(body)
            found = once | {""} if once is not None and (least, most) == (0, 1) else None
            if once is not None and 1 <= least <= 8 and len(once) ** least <= MOST_STRINGS:
                found = {"".join(p) for p in product(once, repeat=least)} if least == most else None
                inner = [] if found else [_strings({"".join(p) for p in product(once, repeat=least)})]
            elif least:
                inner = parts
        else:
            found = _alternatives(name, value)
        conditions += inner
        if found is not None and len(texts) * len(found) <= MOST_STRINGS:
            texts = {a + b for a in texts for b in found}
        else:
            conditions.append(_strings(texts))
            closed, texts = False, found if found is not None and len(found) <= MOST_STRINGS else {""}
    return (texts, conditions) if closed else (None, [*conditions, _strings(texts)])


def _condition(read: tuple[set[str] | None, list]):
    found, parts = read
    parts = [p for p in (parts if found is None else [*parts, _strings(found)]) if p != ALWAYS]
    if any(p[0] == "any" and ALWAYS in p[1] for p in parts):
        parts = [p for p in parts if not (p[0] == "any" and ALWAYS in p[1])]
    return ("all", tuple(dict.fromkeys(parts)))


def mandatory_trigrams(pattern: str):
    """The condition on trigrams that every match of a pattern meets."""
    return _condition(_sequence(re._parser.parse(pattern)))


def trigrams_of(condition) -> set[bytes]:
    """All trigrams that a condition names."""
    return {condition} if isinstance(condition, bytes) else set().union(*map(trigrams_of, condition[1]))


class TrigramIndex:
    """Posting lists of a block of texts for the trigrams that some conditions name."""

    def __init__(self, trigrams: set[bytes]):
        self.numbers = {t: n for n, t in enumerate(sorted(trigrams))}
        self.table = np.full(1 << 24, -1, np.int16)
        for trigram, n in self.numbers.items():
            self.table[int.from_bytes(trigram)] = n
        self.postings: list[np.ndarray] = []
        self.everything = np.zeros(0, np.int64)

    def load(self, texts: pa.Array) -> None:
        """Index another block in place of the last one."""
        texts = pc.ascii_lower(pc.fill_null(texts, "")).cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]].astype(np.int32)
        found = self.table[data[:-2] << 16 | data[1:-1] << 8 | data[2:]] if len(data) > 2 else np.zeros(0, np.int16)
        at = np.flatnonzero(found >= 0)
        rows = np.searchsorted(offsets - offsets[0], at, side="right") - 1
        whole = at + 3 <= (offsets - offsets[0])[rows + 1]
        pairs = np.unique(found[at[whole]].astype(np.int64) * len(texts) + rows[whole])
        cuts = np.searchsorted(pairs, np.arange(len(self.numbers) + 1) * len(texts))
        self.postings = [pairs[a:b] % max(len(texts), 1) for a, b in zip(cuts[:-1], cuts[1:])]
        self.everything = np.arange(len(texts))

    def rows(self, condition) -> np.ndarray:
        """The rows of the block that meet a condition, in order."""
        if isinstance(condition, bytes):
            return self.postings[self.numbers[condition]]
        kind, parts = condition
        found = [self.rows(part) for part in parts]
        if kind == "any":
            return reduce(np.union1d, found, self.everything[:0])
        return reduce(lambda a, b: np.intersect1d(a, b, assume_unique=True), found, self.everything)
