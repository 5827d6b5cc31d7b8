"""Counts against plain Python, limits against exact quantiles, and verdicts on made-up corpora."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from statwerk.llm import quality_rules as rules
from statwerk.llm.terms import Codes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _counts(text):
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    again = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)),
            len(again))


PIECE = st.sampled_from(["a", "b", "c ", " ", "\n", "\r\n", "\x1c", "\x85", "\xa0", "é#", "日本", "|", "<>", "a b c ", "b\n"])


@settings(max_examples=400, deadline=None)
@given(st.lists(PIECE, max_size=40).map("".join))
def test_counts_equal_plain_ones(text):
    assert rules.count_text(text.encode(), Codes()) == _counts(text)


def _prose(rng, n, words):
    return "\n".join(" ".join(rng.choices(words, k=10)) + "." for _ in range(n // 10))


def _corpus(rng):
    words = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(900)]
    prose = [("en", "news", _prose(rng, rng.randrange(80, 300), words)) for _ in range(300)]
    # Tables: every second word is a bar, which is usual for this source alone.
    tables = [("en", "tables", " | ".join(rng.choices(words, k=rng.randrange(60, 200)))) for _ in range(300)]
    return words, prose + tables


def test_limits_follow_the_source(spark):
    rng = random.Random(3)
    words, good = _corpus(rng)
    noisy = ("en", "news", "### ".join(rng.choices(words, k=200)))
    table = ("en", "news", " | ".join(rng.choices(words, k=200)))
    lines = ("en", "news", "\n".join([" ".join(words[100:130])] + [" ".join(words[k:k + 9]) for k in range(0, 90, 9)] + ["menu"] * 12))
    odd = [("en", "news", None), ("en", "news", ""), (None, None, _prose(rng, 100, words)), ("en", "new source", _prose(rng, 90, words)),
           ("en", "news", "same " * 400)]
    docs = [(k, *d) for k, d in enumerate([noisy, table, lines, *odd, *good])] + [(None, *good[0]), (8, *good[0])]
    rows = spark.createDataFrame(docs, "doc_id long, lang string, source string, text string").selectExpr("*", "1 id", "2 n_words")
    found = rules.judge_documents(rows).collect()
    assert len(found) == len(docs)
    by_id = {r.doc_id: r for r in found}
    for k, measure in enumerate(["symbols", "symbols", "repeated_lines"]):
        assert measure in by_id[k].unusual
    assert not any(by_id[k].kept for k in (0, 1, 2, 3, 4, 7)) and by_id[5].kept and by_id[6].kept
    assert all(by_id[k].base_failed for k in (3, 4, 7))
    assert sum(r.kept for r in found) >= len(good)


def test_merged_sketches_are_near_exact_quantiles(spark):
    rng = np.random.default_rng(5)
    n = 60_000
    features = spark.createDataFrame(
        [(f"s{k % 9}", int(c)) for k, c in enumerate(rng.lognormal(7, 1, n))], "source string, word_chars long").selectExpr(
        "'en' lang", "source", "word_chars", "100L n_words", "0L n_symbols", "1L n_lines", "0L n_dup_lines",
        "0L n_repeat_words", "false base_failed")
    exact = np.sort([r.word_chars / 100 for r in features.collect()])
    merged = rules.merge_sketches(rules.merge_sketches(rules.sketch_measures(features), "lang", "source"))
    for q in (0.05, 0.25, 0.5, 0.75, 0.95):
        value = merged.selectExpr(f"kll_sketch_get_quantile_double(word_length, {q}D)").first()[0]
        assert abs(np.searchsorted(exact, value) / n - q) < 0.015


def test_no_documents(spark):
    assert rules.judge_documents(spark.createDataFrame([], "doc_id long, lang string, source string, text string")).count() == 0
