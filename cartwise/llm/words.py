"""Columnar word handling shared by the text operators: splitting, hashing and n-gram hashes."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Odd 64-bit multipliers that mix word hashes into order-dependent n-gram hashes.
MIX = np.uint64(0x9E3779B97F4A7C15)
FINISH = np.uint64(0xD6E8FEB86659FD93)


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Split texts at ASCII white space.

    Returns one code per word (its place in the dictionary), the dictionary of distinct
    words, and for every text the index of its first word (one more entry than texts).
    Null and blank texts have no words.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    words = lists.flatten()
    starts = np.asarray(lists.offsets, dtype=np.int64)
    starts = starts - starts[0]
    filled = np.asarray(pc.greater(pc.binary_length(words), 0))
    if not filled.all():
        words = words.filter(pa.array(filled))
        starts = np.concatenate([[0], np.cumsum(filled)])[starts]
    coded = words.dictionary_encode()
    return np.asarray(coded.indices), coded.dictionary, starts


def hash_words(distinct: pa.Array) -> np.ndarray:
    """A 64-bit hash of each distinct word; the same on every machine."""
    words = distinct.to_numpy(zero_copy_only=False)
    return pd.util.hash_array(words.astype(object), categorize=False) if len(words) else np.zeros(0, np.uint64)


def finish(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    h = (h ^ (h >> np.uint64(32))) * FINISH
    h = (h ^ (h >> np.uint64(29))) * FINISH
    return h ^ (h >> np.uint64(32))


def ngram_hashes(hashes: np.ndarray, offsets: tuple[int, ...]) -> np.ndarray:
    """Hash the words at the given offsets from every position where all of them exist."""
    n = len(hashes) - offsets[-1]
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in offsets:
        total = (total + hashes[k : k + n]) * MIX
    return finish(total)
