"""Raked weights and calibrated probabilities."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from statwerk.llm import mixing


def test_raking_meets_every_target():
    rng = np.random.default_rng(1)
    tokens = rng.integers(1, 1000, 60).astype(float)
    values = [np.arange(60) % 5, np.arange(60) // 5 % 3, np.arange(60) % 4]
    targets = [np.array([.5, .2, .1, .1, .1]), np.array([.2, .3, .5]), np.full(4, .25)]
    weights = mixing.rake(tokens, values, targets)
    for value, target in zip(values, targets):
        assert np.allclose(np.bincount(value, weights), target, atol=1e-9)


def test_probabilities_keep_the_wanted_tokens():
    tokens = np.array([1000., 10., 500., 0.])
    chance = mixing.calibrate(tokens, np.array([.4, .2, .4, 0.]), 0.6)
    assert (chance <= 1).all() and (chance * tokens).sum() == pytest.approx(0.6 * tokens.sum())
    assert (mixing.calibrate(np.zeros(3), np.zeros(3), 0.5) == 0.5).all()


def test_a_hot_source_weighs_less_in_the_sample(spark):
    rows = [(k, "hot" if k % 3 else f"s{k % 7}", None if k % 11 == 0 else "en", "w " * 20, 0.5) for k in range(6000)]
    docs = spark.createDataFrame(rows + [(None, None, None, None, None)],
                                 "doc_id long, source string, lang string, text string, probability double")
    mixed = mixing.add_probabilities(docs, {"source": 0.0, "lang": 1.0}, mixing.count_words("text"), 0.3)
    found = mixed.withColumn("sampled", mixing.is_sampled(F.col("row.doc_id"), F.col("probability"))).collect()
    assert len(found) == 6001 and all(r.row.probability == 0.5 for r in found if r.row.doc_id is not None)
    kept = [r for r in found if r.sampled]
    assert 0.27 < len(kept) / 6001 < 0.33
    assert sum(r.row.source == "hot" for r in kept) / len(kept) < 0.25


def test_the_expected_sample_meets_the_targets_of_every_dimension(spark):
    rng = np.random.default_rng(2)
    rows = [(k, "hot" if rng.random() < 0.3 else f"s{rng.integers(20)}", str(rng.choice(["en", "de", "es"], p=[.65, .26, .09])),
             str(rng.choice(["prose", "table", "note"], p=[.95, .04, .01])), int(rng.integers(50, 500))) for k in range(5000)]
    rows.append((5000, "rare", "en", "prose", 1))  # doesn't shrink the sample
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, topic string, n long")
    powers = {"source": 0.7, "lang": 0.8, "topic": 0.9}
    found = mixing.add_probabilities(docs, powers, F.col("n"), 0.8).collect()
    kept = sum(r.n_tokens * r.probability for r in found)
    assert 0.5 < kept / sum(r.n_tokens for r in found) <= 0.8 and all(r.probability <= 1 for r in found)
    for name, power in powers.items():
        tokens, sampled = Counter(), Counter()
        for r in found:
            tokens[r.row[name]] += r.n_tokens
            sampled[r.row[name]] += r.n_tokens * r.probability / kept
        for value, target in mixing.temper(tokens, power).items():
            assert sampled[value] == pytest.approx(target, abs=0.002), (name, value)


def test_topics(spark):
    texts = [None, "a b", "x | y | z | " * 30, "NO!! WAY!! " * 40, "a### b%%% " * 40, "some plain words " * 40]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "id int, text string")
    assert [r.t for r in docs.select("id", mixing.text_topic("text").alias("t")).orderBy("id").collect()] == [
        "note", "note", "table", "shouting", "noise", "prose"]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mixing.add_probabilities(docs, {"source": 0.5}, mixing.count_words("text"), 0.5).count() == 0
