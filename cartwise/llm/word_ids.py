"""Token ids of whole text columns for vocabularies that drop white space."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer

from cartwise.llm.bpe import byte_symbols
from cartwise.llm.words import split_words

#: What one merge never crosses: contractions, words, single digits, signs.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Words of Latin-1 characters need no Unicode normalisation.
PLAIN = "^[!-~¡-ÿ]+$"
END = "\0"


class WordIds:
    """Encode each distinct word of a batch once and put the ids together per text.

    White space only separates words in these vocabularies, so the ids of a text are those
    of its words in order. Latin-1 words are merged by a byte-pair coder over the same merge
    list, in which a NUL stands for the end of a word; all others go through the
    vocabulary's own library.
    """

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        with open(path, encoding="utf-8") as file:
            saved = json.load(file)
        vocabulary, suffix, symbols = saved["model"]["vocab"], saved["model"]["end_of_word_suffix"], byte_symbols()
        self.marks = [t["content"] for t in saved["added_tokens"]]
        ends, inner, merged = {}, {}, {}
        for token, i in sorted(vocabulary.items(), key=lambda item: item[1]):
            letters = token.removesuffix(suffix)
            coded = bytes(symbols[c] for c in letters) + END.encode() * (letters != token)
            (merged if len(letters) > 1 else ends if letters != token else inner)[coded] = i
        inner.setdefault(b"\n", -1)
        ordered = {**ends, **merged, **inner}  # the end mark joins its letter before all other merges
        ordered.pop(END.encode() * 2, None)
        self.ids = np.array(list(ordered.values()), np.int64)
        self.line = list(ordered).index(b"\n")
        self.merger = tiktoken.Encoding(
            "words", pat_str=r"[^\x00\n]+\x00|\n", mergeable_ranks={token: rank for rank, token in enumerate(ordered)}, special_tokens={})

    def words(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after another, and where each word's ids start."""
        plain = pc.match_substring_regex(distinct, PLAIN)
        for mark in self.marks:
            plain = pc.and_not(plain, pc.match_substring(distinct, mark))
        easy = distinct.filter(plain).cast(pa.string())
        lines = pc.binary_join(pa.ListArray.from_arrays([0, len(easy)], easy), "\n")[0].as_py().lower() + "\n" * (len(easy) > 0)
        ranks = np.asarray(self.merger.encode_to_numpy(PIECES.sub(r"\g<0>" + END, lines)), np.int64)
        stops = np.flatnonzero(ranks == self.line)
        easy = np.diff(stops, prepend=-1) - 1
        rest = [e.ids for e in self.library.encode_batch(distinct.filter(pc.invert(plain)).to_pylist(), add_special_tokens=False)]
        plain = np.asarray(plain)
        counts = np.zeros(len(distinct), np.int64)
        counts[plain], counts[~plain] = easy, [len(ids) for ids in rest]
        starts = np.concatenate([[0], np.cumsum(counts)])
        ids = np.empty(starts[-1], np.int64)
        from_plain = np.repeat(plain, counts)
        ids[from_plain] = self.ids[ranks[ranks != self.line]]
        ids[~from_plain] = [i for word in rest for i in word]
        return ids, starts

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and where each text's ids start."""
        codes, distinct, firsts = split_words(texts)
        ids, starts = self.words(distinct)
        counts = np.diff(starts)[codes]
        ends = np.concatenate([[0], np.cumsum(counts)])
        return ids[np.repeat(starts[codes] - ends[:-1], counts) + np.arange(ends[-1])], ends[firsts]


@lru_cache(maxsize=2)
def load_word_ids(path: str) -> WordIds:
    """One encoder per Python process and file."""
    return WordIds(path)
