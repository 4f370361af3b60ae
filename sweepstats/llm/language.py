"""Language identification with a bit-sliced Bloom filter of character n-grams.

Each cell of the filter is a bitmask with one bit per language. An n-gram sets
the bits of the languages in which it is typical, in several cells; the AND of
these cells returns all languages that contain it in one lookup. Per language,
the share of a text's n-grams with its bit set, corrected for the filter's known
rate of false positives, decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sweepstats.llm.codepoints import codes as code_points
from sweepstats.llm.codepoints import in_categories

SAMPLE_DOCS = 500
NGRAMS = 20_000
SIZES = (3, 5)
CELLS = 1 << 20
PROBES = 2
WINDOW = 1 << 20  # characters looked up at once, so that memory does not follow a text's length
UNKNOWN = "und"


def _ngrams(text: str) -> Iterator[np.ndarray]:
    """Hashes of the n-grams of every window of a text; none without letters.

    Lower case; whatever is not a letter separates words, as one blank.
    """
    codes = code_points(text.lower())
    if not in_categories("L")[codes].any():
        return
    blank = ~in_categories("LM")[codes]
    codes = np.where(blank, 32, codes)
    codes = codes[~(blank & np.roll(blank, 1))] if len(codes) > 1 else codes[~blank]
    codes = np.concatenate(([32], codes, [32])).astype(np.uint64)
    for start in range(0, len(codes), WINDOW):
        part = codes[start:start + WINDOW + max(SIZES) - 1]
        found, rolling = [], np.zeros(len(part), dtype=np.uint64)
        for size in range(1, max(SIZES) + 1):
            if len(part) < size:
                break
            rolling = rolling[:len(part) - size + 1] * np.uint64(0x100000001B3) + part[size - 1:]
            if size in SIZES:
                mixed = (rolling + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15)
                found.append(mixed ^ (mixed >> np.uint64(32)))
        yield np.concatenate(found) if found else np.zeros(0, np.uint64)


def _probe(hashes: np.ndarray, probe: int) -> np.ndarray:
    return (hashes >> np.uint64(20 * probe)) & np.uint64(CELLS - 1)


@dataclass(frozen=True)
class LanguageFilter:
    """Languages in alphabetical order, the cells (one slice per eight), and the rates."""

    languages: tuple[str, ...]
    slices: np.ndarray
    false_rates: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and the corrected share of n-grams it contains."""
        counts, total = np.zeros((len(self.slices), 256), dtype=np.int64), 0
        for hashes in _ngrams(text or ""):
            total += len(hashes)
            for number, cells in enumerate(self.slices):
                masks = cells[_probe(hashes, 0)]
                for probe in range(1, PROBES):
                    masks = masks & cells[_probe(hashes, probe)]
                counts[number] += np.bincount(masks, minlength=256)
        if not total or not self.languages:
            return UNKNOWN, 0.0
        bits = (np.arange(256)[:, None] >> np.arange(8)) & 1
        shares = (counts @ bits).ravel()[:len(self.languages)] / total
        corrected = np.clip((shares - self.false_rates) / (1 - self.false_rates), 0, 1)
        best = int(corrected.argmax())
        return self.languages[best], float(corrected[best])


def fit(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS, ngrams: int = NGRAMS) -> LanguageFilter:
    """Learn from (text, lang) rows; rows with a null in either are ignored.

    Uses about ``sample_docs`` documents of each language, chosen by a hash of
    the text, and the ``ngrams`` n-grams that occur in most of them. The driver
    receives ``ngrams`` numbers per language. Without labelled rows the filter
    knows no language.
    """
    known = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    shares = known.groupBy("lang").count().select("lang", (F.lit(sample_docs) / F.col("count")).alias("share"))
    sample = known.join(F.broadcast(shares), "lang").where(  # one row per language
        F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.col("share") * (1 << 30)).select("text", "lang")

    def grams(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                once = [np.unique(np.concatenate(parts)) for t in texts if (parts := list(_ngrams(t)))]
                if once:
                    gram, docs = np.unique(np.concatenate(once), return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": gram.view(np.int64), "docs": docs})

    counts = sample.mapInPandas(grams, "lang string, gram long, docs long").groupBy("lang", "gram").agg(
        F.sum("docs").alias("docs"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("docs"), "gram"))
    typical = counts.withColumn("place", place).where(F.col("place") <= ngrams).select("lang", "gram").toPandas()
    languages = tuple(sorted(typical["lang"].unique()))
    slices = np.zeros((-(-len(languages) // 8), CELLS), dtype=np.uint8)
    rates = np.zeros(len(languages))
    for number, lang in enumerate(languages):
        known_grams = typical.loc[typical["lang"] == lang, "gram"].to_numpy(np.int64).view(np.uint64)
        bit = np.uint8(1 << number % 8)
        for probe in range(PROBES):
            slices[number // 8][_probe(known_grams, probe)] |= bit
        rates[number] = ((slices[number // 8] & bit) > 0).mean() ** PROBES
    return LanguageFilter(languages, slices, rates)


def identify(docs: DataFrame, languages: LanguageFilter) -> DataFrame:
    """``docs`` with lang_pred and lang_score (0 to 1), from the whole text alone.

    A null text or one without letters is ``und`` with score 0. Of languages
    with equal scores the first in alphabetical order is taken. Columns that
    ``docs`` has under the new names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(languages)  # a few MB, whatever the corpus

    @F.pandas_udf("lang_pred string, lang_score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "lang_score"])

    docs = docs.drop("lang_pred", "lang_score")
    found = docs.withColumn("_lang", predict("text"))
    return found.select(*docs.columns, "_lang.lang_pred", "_lang.lang_score")
