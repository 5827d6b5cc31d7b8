"""URL verdicts by explicit rules and by mined patterns, on made-up URLs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from pyspark.sql import functions as F

from statwerk.llm.url_rules import ALLOW, BLOCK, Rule, implied_verdict, judge_urls, mine_patterns

RULES = [Rule("com", "/", ALLOW), Rule("shop.com", "/en/", BLOCK), Rule("www.shop.com", "/en/", ALLOW),
         Rule("net", "/bad/", BLOCK)]


@pytest.fixture(scope="module")
def judged(spark):
    odd = [None, "", "no scheme", "http://WWW.Shop.COM/en/1?x=/y#z", "http://m.shop.com/en/1", "https://notshop.com/en/1",
           "http://shop.com/EN/1", "http://a.net/bad/1", "http://a.net/bad", "http://x.org?u=http://a.net/bad/",
           "x://a.com/b://c/d", "http://y.org/casino/7"]
    many = [f"http://s{k % 9}.net/bad/casino/{k}" for k in range(60)] + [f"http://s{k}.org/ok/{k}" for k in range(60)]
    pages = spark.createDataFrame([(k, u, "old") for k, u in enumerate(odd + many)], "page_id long, url string, host string")
    rows = judge_urls(pages, RULES).collect()
    assert len(rows) == len(odd + many)
    return {r.page_id: r for r in rows}


@pytest.mark.parametrize(("page", "host", "path", "rule", "verdict"), [
    (0, "", "", None, ALLOW), (1, "", "", None, ALLOW), (2, "", "", None, ALLOW),
    (3, "www.shop.com", "/en/1", "www.shop.com/en/", ALLOW), (4, "m.shop.com", "/en/1", "shop.com/en/", BLOCK),
    (5, "notshop.com", "/en/1", "com/", ALLOW), (6, "shop.com", "/EN/1", "com/", ALLOW),
    (7, "a.net", "/bad/1", "net/bad/", BLOCK), (8, "a.net", "/bad", None, BLOCK), (9, "x.org", "", None, ALLOW),
    (10, "a.com", "/b://c/d", "com/", ALLOW), (11, "y.org", "/casino/7", None, BLOCK),
])
def test_verdicts(judged, page, host, path, rule, verdict):
    r = judged[page]
    assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict)


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "url string"), RULES).count() == 0


def _labelled(rng, count):
    """Made-up URL tokens; the label depends on a section, or on a host and a section together."""
    rows = []
    for _ in range(count):
        host, section = rng.choice(["h:a", "h:b", "h:c"]), rng.choice(["p:casino", "p:news", "p:forum", "p:shop"])
        bad = section == "p:casino" or (host, section) == ("h:a", "p:forum")
        rows.append(([host, section, rng.choice(["p:x", "p:y"])], BLOCK if bad else ALLOW))
    return rows


def test_patterns_predict_labels_held_back(spark):
    rng = random.Random(4)
    schema = "tokens array<string>, label string"
    patterns = mine_patterns(spark.createDataFrame(_labelled(rng, 400) + [(["h:a", "p:new"], None)] * 50, schema))
    held_back = spark.createDataFrame(_labelled(rng, 200), schema)
    assert held_back.where(implied_verdict("tokens", patterns) == F.col("label")).count() == 200


def test_patterns_equal_a_count_of_all_combinations(spark):
    rng = random.Random(8)
    rows = [([t for t in ("h:a", "h:b", "p:c", "p:d", "p:e") if rng.random() < 0.6], rng.choice([ALLOW, BLOCK, BLOCK, BLOCK]))
            for _ in range(150)]
    got = {(p.tokens, p.verdict): p.confidence for p in
           mine_patterns(spark.createDataFrame(rows, "tokens array<string>, label string"), confidence=0.75)}
    expected = {}
    for size in range(1, 6):
        for tokens in combinations(("h:a", "h:b", "p:c", "p:d", "p:e"), size):
            labels = [label for held, label in rows if set(tokens) <= set(held)]
            share = labels.count(BLOCK) / max(len(labels), 1)
            if labels.count(BLOCK) >= 5 and share >= 0.75 and not any(
                    set(t) < set(tokens) and c >= share for (t, _), c in expected.items()):
                expected[tokens, BLOCK] = share
    assert expected and got == pytest.approx(expected)


def test_deep_paths_take_part(spark):
    """Forty nested segments, as a crawler trap makes them, have 2 ** 40 combinations."""
    urls = [(f"http://t.net/bad/{'/'.join(f'd{k}' for k in range(1 + n % 40))}",) for n in range(200)]
    urls += [("http://u.org/x/d0/d1/d2",), ("http://u.org/x",)]
    rows = judge_urls(spark.createDataFrame(urls, "url string"), RULES).collect()
    assert [r.verdict for r in rows[-2:]] == [BLOCK, ALLOW] and all(r.verdict == BLOCK for r in rows[:200])
