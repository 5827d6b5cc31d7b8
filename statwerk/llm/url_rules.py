"""URL filtering by explicit rules and by association rules mined from them.

An explicit rule names a host and the beginning of a path; it holds for the host and
its subdomains, and of several that fit the longest wins. The URLs that such a rule
judges are labelled examples. FP-growth finds the combinations of host and path tokens
that go with one label in nearly all labelled URLs that contain them. URLs without an
explicit rule get the verdict of the best combination they contain.

Everything is a column expression: rules and mined combinations are small and become
literals, indexed by host and by token, so that judging needs no shuffle.

Defined results: a null URL or one without ``://`` has an empty host and path and fits no
rule. A URL that no rule and no mined combination fits is allowed.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import combinations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: A combination's verdict must hold for this share of all labelled URLs and at least so many of them ...
SUPPORT, LEAST = 0.002, 5
#: ... and for this share of the labelled URLs that have the combination.
CONFIDENCE = 0.9
#: Neighbouring tokens among which combinations are looked for.
WINDOW = 5


@dataclass(frozen=True)
class Rule:
    host: str
    path: str
    verdict: str


@dataclass(frozen=True)
class Pattern:
    """Tokens that together imply a verdict."""

    tokens: tuple[str, ...]
    verdict: str
    confidence: float
    support: float


def split_url(url: str) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL column."""
    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))

    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def _literal(value: object, schema: str) -> Column:
    """A nested constant, parsed once when Spark plans the query."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def _fitting_rule(host: str, path: str, rules: list[Rule]) -> Column:
    """The longest rule for a URL as a struct of ``rule`` and ``verdict``, or null."""
    index: dict[str, list] = {}
    for r in rules:
        index.setdefault(r.host, []).append({"path": r.path, "verdict": r.verdict, "rule": r.host + r.path})
    known = _literal(index, "map<string, array<struct<path: string, verdict: string, rule: string>>>")
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    found = F.flatten(F.transform(domains, lambda d: F.coalesce(known[d], F.array())))
    found = F.filter(found, lambda r: F.startswith(F.col(path), r["path"]))
    ranked = F.transform(found, lambda r: F.struct(F.length(r["rule"]).alias("size"), r["rule"].alias("rule"),
                                                   r["verdict"].alias("verdict")))
    return F.array_max(ranked)


def url_tokens(host: str, path: str) -> Column:
    """Distinct host labels and path segments, marked as ``h:`` and ``p:``.

    Page numbers (``104``, ``104.html``) say nothing about other pages and are left out.
    """
    marked = F.concat(F.transform(F.split(host, r"\."), lambda t: F.concat(F.lit("h:"), t)),
                      F.transform(F.split(path, "/"), lambda t: F.concat(F.lit("p:"), t)))
    return F.array_distinct(F.filter(marked, lambda t: ~F.rlike(t, F.lit(r"^.:([0-9]+(\.[a-z]+)?)?$"))))


def mine_patterns(urls: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE,
                  least: int = LEAST) -> list[Pattern]:
    """Patterns of the labelled ``urls``, which has ``tokens`` and a ``label`` that may be null.

    FP-growth looks for combinations among :data:`WINDOW` neighbouring tokens, so that its work
    grows with the length of a URL and not with the number of its subsets. Windows overlap and
    count some URLs more than once, so the combinations found are then counted over whole URLs.
    Of two patterns for one verdict, the longer is dropped unless it is more confident. There are
    at most ``2 ** WINDOW / support`` combinations, however many URLs there are.
    """
    labelled = urls.where(F.col("label").isNotNull() & (F.size("tokens") > 0))
    windows = F.greatest(F.size("tokens") - WINDOW + 1, F.lit(1))
    total, baskets = labelled.agg(F.count("*"), F.sum(windows)).first()
    if total < least:
        return []
    needed = max(least, support * total)
    parts = labelled.select("label", F.explode(F.transform(F.sequence(F.lit(1), windows),
                                                           lambda k: F.slice("tokens", k, WINDOW))).alias("part"))
    items = parts.select(F.array_append("part", F.concat(F.lit("="), "label")).alias("items"))
    found = FPGrowth(itemsCol="items", minSupport=(needed - 0.5) / baskets).fit(items).freqItemsets
    names = F.array_sort(F.filter("items", lambda t: ~F.startswith(t, F.lit("="))))
    candidates = [tuple(r.tokens) for r in found.where((F.size(names) > 0) & (F.size(names) < F.size("items")))
                  .select(names.alias("tokens")).distinct().collect()]
    if not candidates:
        return []
    held = _held("tokens", [{"tokens": c} for c in candidates], "tokens: array<string>")
    counts = (labelled.select("label", F.explode(held["tokens"]).alias("tokens"))
              .groupBy("tokens").pivot("label", [ALLOW, BLOCK]).count().na.fill(0).collect())
    kept: dict[tuple, Pattern] = {}
    for r in sorted(counts, key=lambda r: (len(r.tokens), r.tokens)):
        verdict, hits, rows = (BLOCK if r[BLOCK] > r[ALLOW] else ALLOW), max(r[BLOCK], r[ALLOW]), r[BLOCK] + r[ALLOW]
        shorter = [kept.get((verdict, s)) for n in range(1, len(r.tokens)) for s in combinations(r.tokens, n)]
        if (hits >= needed and hits >= confidence * rows
                and not any(k and k.confidence >= hits / rows for k in shorter)):
            kept[verdict, tuple(r.tokens)] = Pattern(tuple(r.tokens), verdict, hits / rows, hits / total)
    return list(kept.values())


def _held(tokens: str, patterns: list[dict], fields: str) -> Column:
    """Those of ``patterns`` whose tokens a URL has, looked up by their first token and then compared whole."""
    index: dict[str, list] = {}
    for p in patterns:
        index.setdefault(p["tokens"][0], []).append(p)
    known = _literal(index, f"map<string, array<struct<{fields}>>>")
    found = F.flatten(F.transform(tokens, lambda t: F.coalesce(known[t], F.array())))
    return F.filter(found, lambda p: F.size(F.array_except(p["tokens"], F.col(tokens))) == 0)


def implied_verdict(tokens: str, patterns: list[Pattern]) -> Column:
    """Verdict of the most confident pattern whose tokens a URL has, or null."""
    if not patterns:
        return F.lit(None).cast("string")
    found = _held(tokens, [{"confidence": p.confidence, "support": p.support, "verdict": p.verdict, "tokens": p.tokens}
                           for p in patterns], "confidence: double, support: double, verdict: string, tokens: array<string>")
    return F.array_max(found)["verdict"]


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.

    Columns of these names are replaced.
    """
    host, path = split_url(url)
    parts = pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
    parts = parts.withColumn("fit", _fitting_rule("host", "path", rules)).withColumn("tokens", url_tokens("host", "path"))
    patterns = mine_patterns(parts.select("tokens", F.col("fit.verdict").alias("label")))
    verdict = F.coalesce("fit.verdict", implied_verdict("tokens", patterns), F.lit(ALLOW))
    added = {"host": F.col("host"), "path": F.col("path"), "rule": F.col("fit.rule"), "verdict": verdict}
    kept = [F.col("row")[c].alias(c) for c in pages.columns if c not in added]
    return parts.select(*kept, *(c.alias(name) for name, c in added.items()))
