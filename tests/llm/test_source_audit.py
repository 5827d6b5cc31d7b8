"""The audit of sources against plain Python over whole vocabularies."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from statwerk.llm import source_audit

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _audit(docs, least=3, top=200):
    df, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        found = TERM.findall(re.sub("[A-Z]", lambda c: c.group().lower(), text or ""))
        df[lang or ""].update(set(found))
        counts[lang or "", source or ""].update(found)
    out = set()
    for lang in df:
        kept = [t for t, d in df[lang].items() if d >= least]
        groups = {s: [c[t] for t in kept] for (g, s), c in counts.items() if g == lang}
        usual = [sum(c) for c in zip(*groups.values())]

        def shares(held):
            return [1 + 10 ** 9 * (c + 1) // (sum(held) + len(kept)) for c in held]

        p_of = {s: shares(c) for s, c in groups.items()}
        for s, p in p_of.items():
            pairs = [(o, sum((a - b) ** 2 // b for a, b in zip(p, q))) for o, q in p_of.items() if o != s]
            terms = [(t, (a - b) ** 2 // b) for t, a, b, c in zip(kept, p, shares(usual), groups[s]) if c and a > b]
            for part, items, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:most]
                out |= {(lang, s, part, i, v, k + 1) for k, (i, v) in enumerate(ranked)}
    return out


def _found(spark, docs, **options):
    rows = spark.createDataFrame(docs, "lang string, source string, text string").selectExpr("*", "1 term", "2 docs", "3 level")
    found = source_audit.audit_sources(rows, **options).select("lang", "source", "part", "item", "value", "rank").collect()
    assert len(found) == len(set(found))
    return set(map(tuple, found))


def _corpus():
    rng = random.Random(7)
    words = [f"{a}{b}{c}" for a in ("un", "inter", "überaus", "a", "Z") for b in ("", "national", "abc", "abcdefgh")
             for c in ("", "ly", "isierung", "é", "日本語")]
    docs = [(rng.choice(["de", "en"]), f"s{rng.randrange(7)}", " ".join(rng.choices(words, k=rng.randrange(1, 12))))
            for _ in range(130)]
    return docs + [("de", "only digits", "1 2 3"), ("de", "s0", None), (None, None, "alone"), (None, "x", ""), (None, "y", "alone"),
                   ("fr", "one", "un un un"), ("en", "long", "abc " * 50_000), ("en", "s1", "A-b_c a"), ("en", "s1", "A-b_c a")]


def test_values_and_ranks_equal_those_of_plain_counting(spark):
    assert _found(spark, _corpus()) == _audit(_corpus())
    assert _found(spark, _corpus(), least_docs=1, top_terms=4) == _audit(_corpus(), 1, 4)


def test_blocks_and_tiles_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "BLOCK_TERMS", 7)
    monkeypatch.setattr(source_audit, "TILE_SOURCES", 3)
    monkeypatch.setattr(source_audit, "PART_TERMS", 50)
    assert _found(spark, _corpus()) == _audit(_corpus())


def test_whole_terms_remain_after_all_prefixes(spark):
    docs = [("en", 1, f"common un{ending}") for ending in ("usual", "usual", "usually", "usually", "usually", "seen")]
    counts = source_audit.count_terms(spark.createDataFrame(docs, "lang string, number long, text string"), 3)
    assert {r.term.decode(): r.times for r in source_audit.frequent_terms(counts, 3).collect()} == {"common": 6, "unusually": 3}


def test_no_documents(spark):
    assert not _found(spark, [])
