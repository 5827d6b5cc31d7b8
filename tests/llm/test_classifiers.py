"""Toxicity and language models on made-up texts: held-out accuracy and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from statwerk.llm import language_id, toxicity
from statwerk.llm.sampling import LONGEST, draw_labelled

SYLLABLES = {"aa": "the and er ing on tion an re", "bb": "der die und ung ein sch lich keit", "cc": "le que eau oi ment ç é vi"}
#: Made-up insults; toxic texts hold one in about thirty words.
INSULTS = ["grobnik", "vlemsucker", "dratzhead", "plonkwit"]


def _text(rng, lang, words):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words))


def _toxic(rng, lang, words):
    out = _text(rng, lang, words).split()
    for k in range(0, words, 30):
        out[min(words - 1, k + rng.randrange(30))] = rng.choice(INSULTS)
    return " ".join(out)


@pytest.fixture(scope="module")
def toxic_model():
    rng = random.Random(1)
    texts = [_toxic(rng, "aa", rng.randint(30, 200)) for _ in range(150)]
    clean = [_text(rng, rng.choice(["aa", "bb"]), rng.randint(5, 300)) for _ in range(450)]
    return toxicity.fit(texts + clean, [1] * 150 + [0] * 450)


def test_unseen_toxic_texts_are_found_and_clean_ones_left_alone(toxic_model):
    rng = random.Random(2)
    toxic = [toxicity.score_text(_toxic(rng, "aa", 120), toxic_model) for _ in range(100)]
    clean = [toxicity.score_text(_text(rng, "aa", 120), toxic_model) for _ in range(100)]
    assert np.mean(np.array(toxic) >= 0.5) >= 0.95 and np.mean(np.array(clean) < 0.5) >= 0.95


def test_an_insult_at_the_end_of_a_long_text_counts(toxic_model):
    text = _text(random.Random(3), "aa", 30_000)
    assert toxicity.score_text(text + " grobnik plonkwit", toxic_model) > toxicity.score_text(text, toxic_model)


def test_empty_texts_and_missing_classes(spark, toxic_model):
    rows = spark.createDataFrame([(None,), ("",), (" \n",)], "text string")
    scores = [r.s for r in rows.select(toxicity.toxicity("text", toxic_model).alias("s")).collect()]
    assert scores == [toxicity.score_text("", toxic_model)] * 3 and scores[0] < 0.5
    assert toxicity.score_text("grobnik", toxicity.fit(["a"], [0])) == 0.0
    assert toxicity.score_text(None, toxicity.fit([], [])) == 0.0


@pytest.fixture(scope="module")
def network():
    rng = random.Random(4)
    pairs = [(_text(rng, lang, rng.randint(5, 80)), lang) for lang in SYLLABLES for _ in range(150)]
    return language_id.train(*map(list, zip(*pairs)))


def test_unseen_texts_get_their_language(network):
    rng = random.Random(5)
    pairs = [(_text(rng, lang, 60), lang) for lang in SYLLABLES for _ in range(60)]
    found, scores = language_id.classify([t for t, _ in pairs], network)
    assert np.mean([a == b for a, (_, b) in zip(found, pairs)]) >= 0.97
    assert ((scores >= 0) & (scores <= 1)).all()


def test_windows_cover_every_byte():
    texts = [b"", b"ab", bytes(range(1, 129)), b"x" * 129, b"y" * 5000]
    windows, owner, held = language_id.cut_windows(texts)
    step = language_id.WINDOW - language_id.OVERLAP
    for k, text in enumerate(texts):
        own = windows[owner == k]
        joined = own[0].tobytes() + b"".join(w[language_id.OVERLAP:].tobytes() for w in own[1:])
        assert joined.rstrip(b"\0") == text and len(own) == max(1, -(-(len(text) - language_id.OVERLAP) // step))


def test_texts_without_letters_have_no_language(spark, network):
    texts = [None, "", "12 34 !", "the and", "ß"]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "id int, text string")
    for model, want in ((network, [True, True, True, False, False]), (language_id.train([], []), [True] * 5)):
        found = rows.select("id", language_id.language("text", model).alias("l")).orderBy("id").collect()
        assert [r.l.lang_pred == "und" for r in found] == want


def test_samples_are_bounded_and_leave_out_odd_rows(spark):
    docs = spark.createDataFrame([(k, f"text {k}") for k in range(600)] + [(900, None), (901, "x" * (LONGEST + 1)), (None, "n")],
                                 "doc_id long, text string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 3 == 0, "a").otherwise("b").alias("label"))
    texts, names = draw_labelled(docs, labels.unionByName(labels), "label", 50)
    assert len(texts) == len(set(texts)) and 90 <= len(texts) <= 100 and names.count("a") <= 50
    assert draw_labelled(docs.limit(0), labels, "label", 50) == ([], [])


def test_an_id_with_many_rows_gives_one_text_and_long_texts_a_part(spark):
    docs = spark.createDataFrame([(1, f"text {k:03}") for k in range(500)] + [(2, "x" * (LONGEST + 9))], "doc_id long, text string")
    texts, names = draw_labelled(docs, docs.select("doc_id", F.lit(1).alias("label")), "label", 50)
    assert texts == ["text 000", "x" * LONGEST] and names == [1, 1]
