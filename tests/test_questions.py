"""Questions are tagged, matched and answered as expected; questions and facts are made up."""

from __future__ import annotations

from decimal import Decimal

import pytest

from statwerk.plans.questions import answer_questions, asked_series, match_indicators, tag_questions

QUESTIONS = [
    (1, "Wie hat sich die Bevölkerung in Neustadt bis 2021 seit 2019 entwickelt?"),
    (2, "GDP of Altdorf am See and Neustadt?"),
    (3, "Altdorf 12019, 1850 und 2031"),
    (4, "Roads in Neustadter Land 2020"),
    (5, ""),
]
GEOGRAPHY = [("05001", "Neustadt, Stadt", "district", True), ("05002", "Altdorf am See ", "district", True),
             ("05003", "Altdorf", "municipality", False), ("05", "Land", "state", True)]
INDICATORS = [(1, "POP_AGE", "Population by age", "people", "sum", True), (29, "GDP", "Gross product", None, "sum", True),
              (62, "ROADS", "Length of roads", "roads", "sum", True), (63, "ROADS_OLD", "Length of roads", "roads", "sum", False)]


@pytest.fixture(scope="module")
def steps(spark):
    questions = spark.createDataFrame(QUESTIONS, "question_id long, text string")
    geography = spark.createDataFrame(GEOGRAPHY, "region_code string, region_name string, region_type string, is_active boolean")
    indicators = spark.createDataFrame(INDICATORS, "indicator_id long, indicator_code string, indicator_name string, "
                                                   "indicator_subcategory string, aggregation_method string, is_active boolean")
    tags = tag_questions(questions, geography)
    return tags, match_indicators(tags, questions, indicators), indicators


def test_tags(steps):
    got = {r.question_id: (r.years, r.regions, r.terms) for r in steps[0].collect()}
    assert got == {
        1: ([2019, 2021], ["05001"], ["bevölkerung", "entwickelt"]),
        2: ([], ["05001", "05002"], ["gdp"]),
        3: ([], [], ["altdorf"]),
        4: ([2020], [], ["land", "neustadter", "roads"]),
        5: ([], [], []),
    }


def test_matches(steps):
    got = {r.question_id: (r.indicator_code, r.by_alias, r.score) for r in steps[1].collect()}
    # The code, the name and the subcategory all hold the term "roads"; without any hit a preferred indicator wins.
    assert got == {1: ("POP_AGE", True, None), 2: ("GDP", True, None), 3: ("GDP", False, 3), 4: ("ROADS", False, 10), 5: ("GDP", False, 3)}


def test_answers(spark, steps):
    tags, matches, indicators = steps
    facts = [(i, region, year, Decimal(year + i), total) for i in (1, 29) for region in ("05001", "05002")
             for year in range(1980, 2025) for total in (True, False)]
    facts = spark.createDataFrame(facts, "indicator_id long, region_code string, year int, value decimal(20,4), is_total boolean")
    rows = answer_questions(facts, asked_series(tags, matches, indicators)).where("question_id < 3").collect()
    first, second = ([tuple(r)[1:] for r in sorted(rows) if r.question_id == q] for q in (1, 2))
    assert first == [(k + 1, "POP_AGE", "05001", 2021 - k, Decimal(2022 - k)) for k in range(3)]
    # Two regions from 2000 to 2024 are 50 rows, newest first and regions in order.
    assert [r[:4] for r in second] == [(k + 1, "GDP", f"0500{1 + k % 2}", 2024 - k // 2) for k in range(50)]
