"""Groups spelling variants: words one edit apart, the rare ones led back to the frequent ones.

Letters are hashed to a few symbols, which shortens the list of all strings one
edit away from a word. Words whose reduced forms are equal or one such edit apart
are candidates, verified on the words themselves.

One edit leaves the first or the last half of a word as it was, so words meet by
the halves of their reduced forms. The neighbourhood of the other half is generated
and looked up where they meet, and never has to be shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sweepstats.llm.storage import stored

LETTERS = "[A-Za-zÀ-ÿ]+"
SYMBOLS = 8
LEAST_LETTERS = 7
LEAST_USES = 2
FREQUENCY_RATIO = 10
ROWS_AT_ONCE = 20_000
BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that it has an inverse
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): the runs of letters in ``docs`` (text), with A-Z in lower case, and how often each occurs."""
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return runs.groupBy(F.translate("word", upper, upper.lower()).alias("word")).agg(F.count("*").alias("n"))


def reduced(word: Column) -> Column:
    """The word with each letter replaced by a digit, its code point modulo ``SYMBOLS``."""
    letters = [chr(c) for c in (*range(65, 91), *range(97, 123), *range(0xC0, 0x100))]
    return F.translate(word, "".join(letters), "".join(str(ord(c) % SYMBOLS) for c in letters))


def _halves(form: Column) -> Column:
    """Where a word meets those one edit away: (at_end, half, text), the first or last ``half`` symbols.

    The shorter of two such words has 2 * half or 2 * half + 1 letters.
    """
    size = F.length(form)
    places = [F.struct(F.lit(at_end).alias("at_end"), half.alias("half"),
                       (F.right(form, half) if at_end else F.left(form, half)).alias("text"))
              for at_end in (False, True) for half in (F.floor(size / 2).cast("int"), F.floor((size - 1) / 2).cast("int"))]
    return F.array_distinct(F.array(*places))


def whole_groups(frames: Iterator[pd.DataFrame], key: str, rows: int) -> Iterator[pd.DataFrame]:
    """Frames of about ``rows`` rows from rows sorted by ``key``, cut only where the key changes."""
    kept: list[pd.DataFrame] = []
    for frame in frames:
        kept.append(frame)
        if sum(map(len, kept)) >= rows:
            whole = pd.concat(kept, ignore_index=True)
            cut = int(whole[key].searchsorted(whole[key].iat[-1]))
            if cut:
                yield whole.iloc[:cut]
            kept = [whole.iloc[cut:]]
    if kept:
        yield pd.concat(kept, ignore_index=True)


def _one_edit(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that share a key and whose reduced forms are equal or one edit apart, each once.

    Forms are compared by polynomial hashes: position i of a form counts its
    symbol times BASE ** i, so the hash of an edited form follows from those of
    the parts before and after the edit.
    """
    size = rows["form"].str.len().to_numpy()
    half, at_end = rows["half"].to_numpy(), rows["at_end"].to_numpy()
    symbols = np.frombuffer("".join(rows["form"]).encode(), dtype=np.uint8).astype(np.uint64) - np.uint64(47)
    start = np.cumsum(size) - size
    powers = np.concatenate([np.ones(1, np.uint64), np.multiply.accumulate(np.full(size.max() + 1, BASE))])
    summed = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
        symbols * powers[np.arange(len(symbols)) - np.repeat(start, size)], dtype=np.uint64)])
    whole = summed[start + size] - summed[start]
    salt = rows["key"].to_numpy().astype(np.uint64) * BASE
    order = np.argsort(whole + salt)
    known = (whole + salt)[order]

    spots = size - half + 1  # places outside the shared half; the last one only takes an insertion
    row = np.repeat(np.arange(len(rows)), spots)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(spots) - spots, spots)
    place = nth + np.where(at_end, 0, half)[row]
    before = summed[start[row] + place] - summed[start[row]]
    after = whole[row] - before
    inside = nth < (spots - 1)[row]
    padded = np.concatenate([symbols, np.zeros(1, np.uint64)])
    symbol, last = padded[start[row] + place], padded[start[row] + place - 1]
    first = nth == 0
    power = powers[place]

    pairs = []

    def look_up(of: np.ndarray, edited: np.ndarray) -> None:
        wanted = edited + salt[of]
        low = np.searchsorted(known, wanted)
        hit = np.flatnonzero(known[np.minimum(low, len(known) - 1)] == wanted)
        number = np.searchsorted(known, wanted[hit], "right") - low[hit]
        nth_match = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
        pairs.append((np.repeat(of[hit], number), order[np.repeat(low[hit], number) + nth_match]))

    look_up(np.arange(len(rows)), whole)
    gone = inside & (first | (symbol != last))  # of a run of equal symbols only one needs to go
    look_up(row[gone], (before + (after - symbol * power) * INVERSE)[gone])
    for other in np.arange(1, SYMBOLS + 1, dtype=np.uint64):
        changed = inside & (symbol != other)
        look_up(row[changed], (whole[row] + (other - symbol) * power)[changed])
        added = first | (last != other)
        look_up(row[added], (before + other * power + after * BASE)[added])

    one, two = (np.concatenate(side) for side in zip(*pairs, strict=True))
    # Each pair counts at the halves of its shorter word, and at the last half only if the first ones differ.
    opening = summed[start + half] - summed[start]
    here = (np.minimum(size[one], size[two]) // 2 == half[one]) & ~(at_end[one] & (opening[one] == opening[two]))
    here &= one != two
    return one[here], two[here]


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for every two of ``words`` (word, n) that differ by one
    inserted, deleted or replaced letter, in both directions."""
    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(frames, "key", ROWS_AT_ONCE):
            if len(rows):
                one, two = _one_edit(rows)
                word, n = rows["word"].to_numpy(), rows["n"].to_numpy()
                for at in range(0, len(one), ROWS_AT_ONCE):
                    a, b = one[at:at + ROWS_AT_ONCE], two[at:at + ROWS_AT_ONCE]
                    yield pd.DataFrame({"word": word[a], "near": word[b], "near_n": n[b]})

    met = words.withColumn("form", reduced(F.col("word"))).withColumn("place", F.explode(_halves(F.col("form")))).select(
        F.xxhash64("place").alias("key"), "place.at_end", "place.half", "form", "word", "n")
    return (met.repartition("key").sortWithinPartitions("key")
            .mapInPandas(compare, "word string, near string, near_n long")
            .where(F.levenshtein("word", "near", 1) == 1))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the links of ``forms`` (word, form) end. They have no cycles."""
    found = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        later = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(found.join(later, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        found = longer.drop("next")
        if longer.where("next IS NOT NULL").isEmpty():
            return found


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_uses: int = LEAST_USES,
                      ratio: int = FREQUENCY_RATIO) -> DataFrame:
    """One row per word of ``docs`` (text) with at least so many letters and uses.

    Words are runs of letters (A-Z, a-z, U+00C0 to U+00FF), with A-Z in lower
    case. Returns word; n, its uses; n_near, the number of words one inserted,
    deleted or replaced letter away; form, the one of those used most (of equal
    ones the first in code-point order) if it is used at least ``ratio`` times as
    often, else null; form_n, its uses; and root, where following forms ends: the
    word itself if it has none.

    Null and empty texts have no words; repeated rows count again. Tables without
    words give no rows; other columns are ignored.
    """
    words = stored(count_words(docs).where((F.length("word") >= least_letters) & (F.col("n") >= least_uses)))
    best = F.min(F.struct((-F.col("near_n")).alias("uses"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left").withColumn("chosen", -F.col("best.uses") >= ratio * F.col("n"))
    found = stored(found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("chosen"), F.col("best.near")).alias("form"),
        F.when(F.col("chosen"), -F.col("best.uses")).alias("form_n")))
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
