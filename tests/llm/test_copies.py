"""Exact and near copies, and near-duplicate embeddings, against brute force."""

import hashlib
import itertools
import random

import numpy as np
import pandas as pd
import pytest

from sweepstats.llm import links
from sweepstats.llm.block_names import duplicate_groups
from sweepstats.llm.components import components
from sweepstats.llm.embeddings import near_vectors
from sweepstats.llm.near_copies import band_hashes, choose_bands, differences, near_copies, payload, shingles, similar_sets

DOCS = "doc_id long, text string, source string"


def test_equal_texts_by_block_names(spark):
    texts = ["", None, "abc", "ABC", "abcd", "É", "é", "x" * 95, "X" * 95, "x" * 94 + "y", "x" * 40, "abcabcabc" * 9]
    rows = [(i, t, "s") for i, t in enumerate(texts)] + [(3, "ABC", "t"), (None, "abcd", None)]
    found = duplicate_groups(spark.createDataFrame(rows, DOCS), block_bytes=10).collect()
    groups = {}
    for doc_id, text, _ in rows:
        plain = (text or "").encode().lower()
        groups.setdefault(hashlib.sha256(plain).hexdigest(), []).append(doc_id)
    assert len(found) == len(rows)
    for row in found:
        members = groups[row["text_sha256"]]
        assert row["group_size"] == len(members)
        assert row["keep_id"] == max(m for m in members if m is not None)
    assert sum(r["kept"] for r in found) == len(groups)


@pytest.mark.parametrize("operator", [duplicate_groups, near_copies])
def test_no_documents(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).collect() == []


def _variants(seed, count):
    """Made-up documents: copies of a few texts with some words changed."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    bases = [[rng.choice(words) for _ in range(rng.randint(6, 120))] for _ in range(6)]
    texts = []
    for _ in range(count):
        text = list(rng.choice(bases))
        for _ in range(rng.choice((0, 0, 1, 1, 2, 8))):
            text[rng.randrange(len(text))] = rng.choice(words)
        texts.append(" ".join(text))
    return texts


def _brute_links(texts):
    sets = [set(shingles(t).tolist()) for t in texts]
    return {(i, j) for i, j in itertools.combinations(range(len(texts)), 2)
            if sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}


@pytest.mark.parametrize("part_rows", [1024, 7])
def test_near_copies_equal_brute_force(spark, monkeypatch, part_rows):
    monkeypatch.setattr(links.link_items, "__defaults__", (part_rows,))
    texts = [*_variants(3, 120), None, "", "!!! ...", "two words", "Two, words!", "lone"]
    pairs = _brute_links(texts)
    rows = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS)
    found = {r["doc_id"]: r for r in near_copies(rows).collect()}
    assert len(found) == len(texts)
    for i in range(len(texts)):
        assert found[i]["n_links"] == sum(i in p for p in pairs)
    root = list(range(len(texts)))
    for _ in texts:
        for i, j in pairs:
            root[i] = root[j] = min(root[i], root[j])
    assert [found[i]["group_id"] for i in range(len(texts))] == root
    assert [i for i in found if found[i]["kept"]] and all(found[i]["kept"] == (root[i] == i) for i in found)


def test_bands_reach_the_recall():
    assert (1 - 0.8 ** 5) ** choose_bands(0.8, 0.999) <= 0.001
    text = " ".join(map(str, range(300)))
    assert (band_hashes(shingles(text), 4) == band_hashes(shingles(text.replace(" ", "\n")), 4)).all()


def test_long_text_is_hashed_in_segments(monkeypatch):
    text = " ".join(map(str, range(5000)))
    whole = shingles(text)
    monkeypatch.setattr("sweepstats.llm.near_copies.SEGMENT", 100)
    assert (shingles(text) == whole).all()


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(200)]
    star = [(1000, i) for i in range(1001, 1100)]
    found = components(spark.createDataFrame(chain + star + [(7, 7)], "a long, b long")).collect()
    groups = {}
    for row in found:
        groups.setdefault(row["component"], set()).add(row["item"])
    assert sorted(map(len, groups.values())) == [100, 201]
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 16))
    vectors = [c + rng.normal(size=16) * s for c in centres for s in (0, 0, 0.05, 0.1, 0.3)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [], [float("inf")] * 16, [1.0, 2.0]]
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], 0)
            for i, v in enumerate([*vectors, *odd])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r["vec_id"]: r for r in near_vectors(df, leaf_rows=40).collect()}
    unit = np.float32(vectors).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    alike = unit @ unit.T >= 0.95
    expected = alike.sum(axis=1) - 1
    got = np.array([found[i]["n_links"] for i in range(len(vectors))])
    assert (got <= expected).all() and got.sum() >= 0.99 * expected.sum()
    for i in range(len(vectors), len(rows)):
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True)
    assert near_vectors(df.limit(0)).count() == 0


def test_parts_are_bounded_by_bytes(spark, monkeypatch):
    texts = _variants(9, 60)
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], DOCS)
    whole = sorted(near_copies(docs).select("doc_id", "group_id", "n_links", "kept").collect())
    monkeypatch.setattr(links, "PART_BYTES", 2000)
    assert sorted(near_copies(docs).select("doc_id", "group_id", "n_links", "kept").collect()) == whole
    assert any(r["n_links"] for r in whole)


def test_differences_from_a_common_set_give_the_same_pairs():
    sets = [shingles(t) for t in _variants(4, 80)]
    whole = [payload(s) for s in sets]
    pairs = {(i, j) for i, j in zip(*similar_sets(whole, whole[:]), strict=True) if i < j}
    assert pairs == _brute_links(_variants(4, 80))
    for common in (whole[0], payload(np.zeros(0, np.uint64))):
        short = [differences(p, common) for p in whole]
        for others in (short, short[:]):
            assert {(i, j) for i, j in zip(*similar_sets(short, others), strict=True) if i < j} == pairs
    copies = [payload(shingles(" ".join([*map(str, range(3000)), f"end{i}"]))) for i in range(20)]
    assert sum(len(differences(p, copies[0])) for p in copies) < sum(map(len, copies)) / 100


@pytest.mark.parametrize("parts", [1, 2])
def test_members_are_compared_in_tiles(monkeypatch, parts):
    monkeypatch.setattr(links, "TILE", 7)
    texts = _variants(5, 50)
    rows = pd.DataFrame({"group": 3, "low": 0, "high": parts - 1, "part": [i % parts for i in range(50)], "item": range(50),
                         "weight": 1, "groups": [np.array([3, 9])] * 50, "payload": [payload(shingles(t)) for t in texts]})
    pairs = [(i, j) for i, j in _brute_links(texts) if parts == 1 or i % 2 != j % 2]
    found = pd.concat(links._compare(similar_sets)(iter([rows]))).set_index("item")["links"].to_dict()
    assert found == {i: n for i in range(50) if (n := sum(i in p for p in pairs))}
