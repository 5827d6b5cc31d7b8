"""Search with misspelt words against comparing every pair of words."""

from __future__ import annotations

import random

from statwerk.plans import search


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _near(a, b):
    d = _distance(a, b)
    return d if d <= (2 if len(b) >= 8 else 1 if len(b) >= 5 else 0) else None


def _damage(rng, word):
    word = list(word)
    for _ in range(rng.randrange(4)):
        at = rng.randrange(len(word) + 1)
        word[at:at + rng.randrange(2)] = rng.choice(["", "a", "ß", "ü"])
    return "".join(word)


def test_all_near_words_are_found(spark):
    rng = random.Random(8)
    names = sorted({"".join(rng.choices("abü", k=rng.randrange(1, 14))) for _ in range(150)})
    words = sorted({_damage(rng, rng.choice(names)) for _ in range(500)} - {""})
    got = search.near_words(spark.createDataFrame([(w,) for w in words], "word string"),
                            spark.createDataFrame([(n,) for n in names], "name_word string")).collect()
    want = {(w, n, _near(w, n)) for w in words for n in names if _near(w, n) is not None}
    assert len(got) == len(want) > 300 and set(map(tuple, got)) == want


def test_names_in_questions(spark):
    regions = [(1, "Bad Möwald", True), (2, "Ostingen, Stadt", True), (3, "Ostingen", False), (4, "Ob-Au", True), (5, "123", True)]
    topics = [(7, "Population by age group", True), (8, "Hospital beds", True), (9, "Hospitals", False)]
    questions = [(1, "POPULATOIN of Ostignen?"), (2, "möwalt Bad bad hospitl"), (3, "Möwald au"), (4, None), (5, "ob au, age beds"),
                 (6, "x" * 50_000), (7, "groups")]
    names = search.searchable_names(
        spark.createDataFrame(regions, "geo_id long, region_name string, is_active boolean"),
        spark.createDataFrame(topics, "indicator_id long, indicator_name string, is_active boolean"))
    got = {tuple(r) for r in search.search_names(spark.createDataFrame(questions, "question_id long, text string"), names).collect()}
    assert got == {(1, "indicator", 7, 1, 2), (1, "region", 2, 1, 2), (2, "region", 1, 2, 1), (2, "indicator", 8, 1, 1),
                   (5, "region", 4, 2, 0), (7, "indicator", 7, 1, 1)}
