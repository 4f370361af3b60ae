"""Spelling variants against comparing all words with each other."""

import random
import re
from collections import Counter

from sweepstats.llm.spelling import near_words, spelling_variants


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_all_words_one_edit_apart(spark):
    rng = random.Random(3)
    words = sorted({"".join(rng.choice("abiéÿ") for _ in range(rng.randint(1, 7))) for _ in range(900)})
    found = near_words(spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")).collect()
    assert sorted((r["word"], r["near"]) for r in found) == sorted((a, b) for a in words for b in words if _one_edit(a, b))
    assert all(words[r["near_n"]] == r["near"] for r in found)


def test_variants_lead_to_the_frequent_form(spark):
    rng = random.Random(8)
    words = ["performance", "performanze", "perfOrmanc", "Éclairage", "éclairage", "eclairage", "striche", "short", "strich"]
    uses = [300, 20, 2, 40, 3, 1, 60, 900, 600]
    texts = [" ".join([w] * n) for w, n in zip(words, uses, strict=True)] * 2 + [None, "", "123 ?!", "performance,performance×x"]
    texts += ["".join(rng.choice("abcdefgh") for _ in range(20_000))] * 2
    rows = [(t, i, "x", 1) for i, t in enumerate(texts)]
    found = {r["word"]: r for r in spelling_variants(spark.createDataFrame(rows, "text string, n int, form string, word int")).collect()}

    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(str.maketrans(upper, upper.lower()))))
    known = {w: n for w, n in runs.items() if len(w) >= 7 and n >= 2}
    assert {w: r["n"] for w, r in found.items()} == known
    for word, row in found.items():
        near = sorted((-known[o], o) for o in known if len(word) < 100 > len(o) and _one_edit(word, o))
        form = near[0][1] if near and -near[0][0] >= 10 * known[word] else None
        assert (row["n_near"], row["form"], row["form_n"]) == (len(near), form, form and known[form])
        while form:
            word, form = form, found[form]["form"]
        assert row["root"] == word
    assert found["perfor" + "manc"]["root"] == "performance"


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([("a b c",), (None,)], "text string")).collect() == []
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []
