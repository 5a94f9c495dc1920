"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model over the letters of single words. A text
belongs to the language under which its letters cost the fewest bits; if they cost far more
than that language's own texts do, it is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.staging import slices, stage
from cartwise.llm.words import split_words
from cartwise.sources.tables import read_table

#: Letters in the longest n-gram. A gram is one 64-bit number with 16 bits of each letter.
ORDER = 4
#: Texts per language that the models learn from, about; it bounds the tables they hold.
SAMPLE = 3000
#: What short texts are taken to have cost already, in letters at the usual price.
USUAL_LETTERS = 100
#: A text is rejected beyond so many standard deviations above the usual cost.
DEVIATIONS = 12
UNKNOWN = "und"
LETTERS = np.array([chr(c).isalpha() for c in range(1 << 16)])


def _word_grams(distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each letter and at each word's end, and the word it is in."""
    points = np.frombuffer("\0".join([*distinct.to_pylist(), ""]).lower().encode("utf-32-le"), np.uint32)
    ends = points == 0
    high = {int(c): chr(c).isalpha() for c in np.unique(points[points > 0xFFFF])}
    letter = LETTERS[np.minimum(points, 0xFFFF)]
    letter[points > 0xFFFF] = [high[int(c)] for c in points[points > 0xFFFF]]
    word = np.cumsum(ends) - ends
    spelled = np.bincount(word[letter], minlength=len(distinct)) > 0
    keep = letter | ends & spelled[np.minimum(word, len(distinct) - 1)] if len(distinct) else letter
    points, word = (points[keep] & 0xFFFF).astype(np.uint64), word[keep]
    grams = points.copy()
    for back in range(1, ORDER):
        same = word[back:] == word[:-back]
        grams[back:] |= np.where(same, points[:-back], 0).astype(np.uint64) << np.uint64(16 * back)
    return grams, word


def _gram_counts(sample: DataFrame) -> pd.DataFrame:
    """How often each n-gram occurs in each language (``lang``, ``gram``, ``n``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                langs = part.column("lang").dictionary_encode()
                codes, distinct, starts = split_words(part.column("text"))
                grams, word = _word_grams(distinct)
                of_word = np.repeat(np.asarray(langs.indices), np.diff(starts))
                for number, lang in enumerate(langs.dictionary.to_pylist()):
                    times = np.bincount(codes[of_word == number], minlength=len(distinct))[word]
                    seen, at = np.unique(grams[times > 0], return_inverse=True)
                    n = np.bincount(at, times[times > 0], len(seen)).astype(np.int64)
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(seen), pa.string()), "gram": seen.view(np.int64), "n": n})

    counts = sample.select("lang", "text").mapInArrow(run, "lang string, gram long, n long")
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()


class Level(NamedTuple):
    """One n-gram length: sorted grams with their discounted shares, sorted contexts with what they leave."""

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    left: np.ndarray


class LanguageModels:
    """Kneser-Ney models of all languages over common sorted tables."""

    def __init__(self, counts: pd.DataFrame):
        self.langs = sorted(counts["lang"].unique())
        column = counts["lang"].map({lang: i for i, lang in enumerate(self.langs)}).to_numpy(np.int64)
        grams, n = counts["gram"].to_numpy(np.int64).view(np.uint64), counts["n"].to_numpy(np.float64)
        self.levels: list[Level] = []
        for size in range(ORDER, 0, -1):
            self.levels.insert(0, self._level(column, grams, n))
            # Shorter grams count by how many different letters stand before them.
            shorter = pd.DataFrame({"lang": column, "gram": grams & np.uint64((1 << 16 * (size - 1)) - 1)})
            shorter = shorter.groupby(["lang", "gram"]).size().reset_index(name="n")
            column, grams, n = shorter["lang"].to_numpy(), shorter["gram"].to_numpy(np.uint64), shorter["n"].to_numpy(np.float64)
        self.letters = max(2, len(self.levels[0].grams)) if self.langs else 2

    def _level(self, column: np.ndarray, grams: np.ndarray, n: np.ndarray) -> Level:
        width = len(self.langs)
        once, twice = (np.bincount(column[n == k], minlength=width) for k in (1, 2))
        discount = np.clip((once + 0.5) / (once + 2 * twice + 1), 0.1, 0.9)[column]
        known, row = np.unique(grams, return_inverse=True)
        contexts, of = np.unique(grams >> np.uint64(16), return_inverse=True)
        total, kept = np.zeros((len(contexts), width)), np.zeros((len(contexts), width))
        np.add.at(total, (of, column), n)
        np.add.at(kept, (of, column), discount)
        shares = np.zeros((len(known), width))
        shares[row, column] = (n - discount) / total[of, column]
        return Level(known, shares, contexts, np.where(total > 0, kept / np.maximum(total, 1), 1.0))

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """What the last letter of each gram costs under each language."""
        chance = np.full((len(grams), len(self.langs)), 1 / self.letters)
        for size, level in enumerate(self.levels if self.langs else [], 1):
            own = grams & np.uint64((1 << 16 * size) - 1)
            for keys, values, sought, add in ((level.contexts, level.left, own >> np.uint64(16), False), (level.grams, level.shares, own, True)):
                at = np.minimum(np.searchsorted(keys, sought), len(keys) - 1)
                hit = keys[at] == sought
                if add:
                    chance[hit] += values[at[hit]]
                else:
                    chance[hit] *= values[at[hit]]
        return -np.log2(chance)

    def costs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits of each text under each language, and its letters (word ends included)."""
        codes, distinct, starts = split_words(texts)
        by_word, letters = np.zeros((len(distinct), len(self.langs))), np.zeros(len(distinct))
        for first in range(0, len(distinct), 50000):
            grams, word = _word_grams(distinct.slice(first, 50000))
            bits = self.bits(grams)
            size = min(50000, len(distinct) - first)
            letters[first : first + size] = np.bincount(word, minlength=size)
            for lang in range(len(self.langs)):
                by_word[first : first + size, lang] = np.bincount(word, bits[:, lang], size)
        text = np.repeat(np.arange(len(texts)), np.diff(starts))
        sums = np.zeros((len(texts), len(self.langs)))
        for lang in range(len(self.langs)):
            sums[:, lang] = np.bincount(text, by_word[codes, lang], len(texts))
        return sums, np.bincount(text, letters[codes], len(texts))


class LanguageIdentifier(NamedTuple):
    """Models with the usual cost per letter of each language and its standard deviation."""

    models: LanguageModels
    usual: np.ndarray
    spread: np.ndarray


def learn_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageIdentifier:
    """Learn models from ``text`` and ``lang``, and calibrate what they reject.

    Rows without a language or text teach nothing, and copies of a text count as one. Of
    languages with more than ``sample`` different texts about that many are used, chosen by a
    hash of the text.
    """
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text", F.xxhash64("text").alias("hash"))
    sizes = stage(known.groupBy("lang").agg(F.count_distinct("hash").alias("count")), "language-sizes")
    chosen = known.join(F.broadcast(sizes) if sizes.count() <= 10000 else sizes, "lang")
    chosen = chosen.where(F.pmod("hash", "count") < sample).dropDuplicates(["lang", "hash"])
    chosen = stage(chosen.select("lang", "text"), "language-sample")
    models = LanguageModels(_gram_counts(chosen))
    own = {lang: i for i, lang in enumerate(models.langs)}
    if not own:
        return LanguageIdentifier(models, np.zeros(0), np.zeros(0))
    shared = labelled.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                bits, letters = shared.value.costs(part.column("text"))
                lang = np.array([own.get(x, 0) for x in part.column("lang").to_pylist()])
                some = letters > 0
                cost = bits[np.arange(len(lang)), lang][some] / letters[some]
                yield pa.RecordBatch.from_arrays([pa.array(lang[some]), pa.array(cost)], ["lang", "cost"])

    rows = chosen.mapInArrow(run, "lang long, cost double").groupBy("lang").agg(F.percentile("cost", F.lit(0.5)), F.stddev_pop("cost")).collect()
    usual, spread = np.full(len(own), 5.0), np.full(len(own), 0.5)
    for lang, middle, deviation in rows:
        usual[lang], spread[lang] = middle, max(deviation, 0.05)
    return LanguageIdentifier(models, usual, spread)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """``docs`` with the language of every whole ``text``.

    Adds ``lang_pred``, ``lang_score`` (0 to 1, how far it leads the others) and
    ``lang_rejected``. A null text or one without letters is ``und``, with score 0, and
    rejected. All rows and columns stay, but for columns that already have these names,
    which are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score", "lang_rejected")
    shared = docs.sparkSession.sparkContext.broadcast(identifier)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models, usual, spread = shared.value
        names = np.array([*models.langs, UNKNOWN], object)
        for batch in batches:
            for part in slices(batch, "text"):
                bits, letters = models.costs(part.column("text"))
                known = (letters > 0) & bool(models.langs)
                best, score, rejected = np.full(len(letters), len(models.langs)), np.zeros(len(letters)), np.ones(len(letters), bool)
                if known.any():
                    bits, n = bits[known], letters[known]
                    cost = bits / n[:, None]
                    own = cost.argmin(axis=1)
                    lead = (cost - cost.min(axis=1, keepdims=True)) * np.minimum(n, 50)[:, None]
                    damped = (bits.min(axis=1) + USUAL_LETTERS * usual[own]) / (n + USUAL_LETTERS)
                    best[known], score[known] = own, 1 / np.exp2(-lead).sum(axis=1)
                    rejected[known] = damped > usual[own] + DEVIATIONS * spread[own]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names[best], pa.string()), pa.array(score), pa.array(rejected)], [*part.schema.names, "lang_pred", "lang_score", "lang_rejected"])

    fields = docs.schema.fields
    schema = type(docs.schema)(list(fields)).add("lang_pred", "string").add("lang_score", "double").add("lang_rejected", "boolean")
    return docs.mapInArrow(run, schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    identifier = learn_languages(docs.where("NOT held_out"))
    found = identify_languages(docs.select("doc_id", "held_out", "text"), identifier)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), F.col("lang_rejected").alias("rejected"))
