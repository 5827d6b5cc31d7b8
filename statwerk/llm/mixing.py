"""Mixing a corpus to target weights by iterative proportional fitting.

A corpus has too much of some sources, languages or topics. Targets say what share of
all tokens each of their values should have. Raking scales the token weights of all
combinations of values, one dimension after another, until every dimension meets its
targets. A document's probability follows from its combination's weight; a document is
sampled if a hash of its id falls below that probability.

No text is sampled twice, so a value can't have more tokens in the sample than in the
corpus. The more tokens the sample keeps, the less its shares can change. It keeps the
largest share of all tokens, up to the wanted one, at which the targets are met.

The corpus is reduced to one row for each combination before the driver rakes them, and
these rows are joined back to the documents. Their number is checked.

Defined results: null values form a value of their own. A target for a value that does
not occur is spread over the others. A document without tokens weighs nothing in the
balance and is sampled like the rest of its combination. Rows with one id share their
fate.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Combinations of values that the driver rakes and Spark broadcasts, at most.
MOST_CELLS = 500_000
ROUNDS = 200
#: Share of the sample's tokens that may lie with other values than the targets say, so that
#: a few very rare values don't shrink the sample.
MISPLACED = 0.001


def count_words(text: str) -> Column:
    """Words of a text, as a measure of its tokens."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def text_topic(text: str) -> Column:
    """What kind of text a document mostly is: a table, shouting, marked-up noise, a short note or prose."""
    t = F.coalesce(F.col(text), F.lit(""))
    words = F.greatest(count_words(text), F.lit(1))

    def share(pattern: str) -> Column:
        return F.regexp_count(t, F.lit(pattern)) / words

    return (F.when(share(r" \| ") > 0.25, "table").when(share(r"!!") > 0.25, "shouting")
            .when(share(r"[#%&$*]{3}") > 0.25, "noise").when(words < 60, "note").otherwise("prose"))


def temper(tokens: dict, power: float) -> dict:
    """Target shares between the present ones (power 1) and equal ones (power 0)."""
    raised = {k: n ** power for k, n in tokens.items() if n > 0}
    return {k: v / sum(raised.values()) for k, v in raised.items()}


def rake(tokens: np.ndarray, values: list[np.ndarray], targets: list[np.ndarray],
         most: np.ndarray | float = np.inf) -> np.ndarray:
    """Token weights of all cells, up to ``most``, that meet the targets of every dimension.

    ``values`` holds each cell's value in each dimension as a number, ``targets`` the
    share that each value should have. If ``most`` is too low for them, they are missed.
    """
    weights = tokens / max(tokens.sum(), 1)
    for _ in range(ROUNDS):
        before = weights
        for value, target in zip(values, targets):
            now = np.bincount(value, weights, minlength=len(target))
            goal = np.where(now > 0, target, 0)
            weights = weights * (goal / max(goal.sum(), 1e-300) / np.where(now > 0, now, 1))[value]
        weights = np.minimum(weights, most)
        if np.abs(weights - before).max(initial=0) < 1e-12:
            break
    return weights


def calibrate(tokens: np.ndarray, weights: np.ndarray, keep: float) -> np.ndarray:
    """Probabilities in proportion to weight per token, at most 1, that keep the share ``keep`` of all tokens."""
    rate = np.divide(weights, tokens, out=np.zeros(len(tokens)), where=tokens > 0)
    low, high = 0.0, 1 / max(rate[rate > 0].min(initial=np.inf), 1e-300) if (rate > 0).any() else 0.0
    for _ in range(200):
        middle = (low + high) / 2
        if (np.minimum(rate * middle, 1) * tokens).sum() < keep * tokens.sum():
            low = middle
        else:
            high = middle
    return np.where(tokens > 0, np.minimum(rate * high, 1), keep)


def balance(tokens: np.ndarray, values: list[np.ndarray], targets: list[np.ndarray], keep: float) -> np.ndarray:
    """Probabilities of all cells whose sample meets the targets and has at most the share ``keep`` of all tokens."""
    total = tokens.sum()
    if not total:
        return np.full(len(tokens), keep)

    def attempt(kept: float) -> np.ndarray | None:
        goals = []
        for value, target in zip(values, targets):
            most = np.bincount(value, tokens, minlength=len(target)) / total / kept
            goal = np.minimum(target, most)
            missing = target.sum() - goal.sum()
            if missing > MISPLACED:
                return None
            goals.append(goal + (most - goal) * missing / max((most - goal).sum(), 1e-300))
        weights = rake(tokens, values, goals, tokens / total / kept)
        misplaced = max(np.abs(np.bincount(v, weights, minlength=len(t)) - t).sum() / 2 for v, t in zip(values, targets))
        return weights if misplaced <= 1.5 * MISPLACED else None

    if (best := attempt(keep)) is not None:
        return calibrate(tokens, best, keep)
    best = rake(tokens, values, targets)
    low, high = min(keep, 1 / (best[tokens > 0] / tokens[tokens > 0]).max() / total), keep
    for _ in range(12):
        middle = (low + high) / 2
        if (found := attempt(middle)) is None:
            high = middle
        else:
            low, best = middle, found
    return calibrate(tokens, best, low)


def add_probabilities(docs: DataFrame, powers: dict[str, float], tokens: Column, keep: float) -> DataFrame:
    """``docs`` as ``row`` with ``n_tokens`` and ``probability``.

    ``powers`` maps each dimension, a column of ``docs``, to the power that tempers its
    present shares into targets. The sample has the share ``keep`` of all tokens, or less
    if the targets ask for it.
    """
    names = list(powers)
    keys = [F.col(c).cast("string").alias(f"_{k}") for k, c in enumerate(names)]
    rows = docs.select(F.struct("*").alias("row"), tokens.cast("long").alias("n_tokens"), *keys)
    cells = (rows.groupBy(*[f"_{k}" for k in range(len(names))]).agg(F.sum("n_tokens").alias("n"))
             .limit(MOST_CELLS + 1).collect())
    if len(cells) > MOST_CELLS:
        raise ValueError(f"more than {MOST_CELLS} combinations of {names}; use coarser values")
    size = np.array([c.n for c in cells], dtype=float)
    values, targets = [], []
    for k, name in enumerate(names):
        found = sorted({c[k] for c in cells}, key=lambda v: (v is None, v))
        number = {v: i for i, v in enumerate(found)}
        value = np.array([number[c[k]] for c in cells], dtype=int)
        goal = temper(dict(enumerate(np.bincount(value, size, minlength=len(found)))), powers[name])
        values.append(value)
        targets.append(np.array([goal.get(i, 0.0) for i in range(len(found))]))
    chance = balance(size, values, targets, keep)
    schema = ", ".join([*(f"c{k} string" for k in range(len(names))), "probability double"])
    table = docs.sparkSession.createDataFrame([(*c[:-1], float(p)) for c, p in zip(cells, chance)], schema)
    same = [rows[f"_{k}"].eqNullSafe(table[f"c{k}"]) for k in range(len(names))]
    return rows.join(F.broadcast(table), same).select("row", "n_tokens", "probability")


def is_sampled(id: Column, probability: Column) -> Column:
    """Whether a document is in the sample; the same id always gets the same draw."""
    return F.pmod(F.xxhash64(id, F.lit("mix")), F.lit(1 << 40)) / float(1 << 40) < probability
