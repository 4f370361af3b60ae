"""Every stage of the corpus pipeline on small made-up rows."""

import random

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES

# Further columns have names that operators give to their own.
DOCS = ("doc_id long, text string, lang string, source string, n_chars int, lang_pred string, text_key string, "
        "mix_size string, mix_copies string, copy string, item string, aside string, _text_key string")
ENGLISH = "the cat sat on the mat while it was raining and nobody in the house would open the door to let her in"
GERMAN = "die Katze sitzt auf der Matte und niemand im Haus will ihr heute die Tür öffnen weil es draußen regnet"


def row(doc_id, text, lang="en", source="a"):
    return (doc_id, text, lang, source, None, *(f"{name} {doc_id}" for name in "pksmcixt"))


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(6)
    words = {"en": ENGLISH.split(), "de": GERMAN.split()}
    rows = [row(i, " ".join(draw.choices(words[lang], k=40)), lang, draw.choice("ab"))
            for i in range(40) for lang in [draw.choice(["en", "de"])]]
    rows += [row(100, None, None, None), row(101, ""), row(102, "12 34 !?"), row(103, "́ ̂"), row(None, ENGLISH, None),
             row(104, ENGLISH.upper()), row(105, ENGLISH + " again"), row(105, ENGLISH + " again"),
             row(106, f"{GERMAN} " * 12_000, "de", None)]
    return spark.createDataFrame(rows, DOCS)


def by_id(df):
    return sorted((r["doc_id"] for r in df.collect()), key=lambda i: (i is None, i))


@pytest.mark.parametrize("name, stage", STAGES[:-1])
def test_stages_return_whole_documents(spark, docs, name, stage):
    given = {repr(r) for r in docs.collect()}
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    assert all(repr(r) in given for r in found.collect())
    assert stage(spark, docs.limit(0), "").count() == 0


def test_decisions_of_the_stages(spark, docs):
    stages = dict(STAGES)
    clean = list(range(40))
    assert by_id(stages["known_language"](spark, docs, "")) == [*clean, 104, 105, 105, 106, None]
    # Null and empty texts are equal; so are texts that differ in the case of A-Z.
    assert by_id(stages["without_exact_copies"](spark, docs, "")) == [*clean, 101, 102, 103, 104, 105, 106]
    # Of near copies the first is kept; texts without words are not compared.
    near = by_id(stages["without_near_copies"](spark, docs, ""))
    assert near[:40] == clean and {100, 101, 102, 106} <= set(near)
    assert len([i for i in near if i in (None, 104, 105)]) == 1


def test_all_stages_in_order(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert 106 in set(packed["doc_id"]) and not {100, 101, 102, 103} & set(packed["doc_id"])
    assert (packed.groupby("sequence_id")["length"].sum() <= 1024).all()
