"""Toxicity by compression distance.

Text compresses better with a dictionary that has seen text like it. Two zstandard
dictionaries are trained: one on ordinary documents, the other on the words that set
toxic documents apart, followed by the same ordinary part, so that both fit ordinary
text equally well. Each word of a text is a window of its own; what the second
dictionary saves on it tells how toxic it reads. A small logistic model, fitted on
labelled documents that neither dictionary has seen, turns the savings of a text into
a score, with 0.5 as the threshold between the classes.

A word is too short for zstandard to gain anything on it, so each of its bytes is
written as ``WIDTH`` bytes before it is compressed, in dictionaries and windows alike.

Fitting uses a bounded sample of labelled documents; scoring covers every word of
every text.

Defined results: a null text, an empty one and one of white space score like a text
without savings. Without labelled documents of both classes every score is 0.
"""

from __future__ import annotations

import functools
import zlib
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Labelled documents of each class that are enough to fit the model on.
FIT_TEXTS = 3000
#: Words of ordinary text that its dictionary is trained on, and the sizes of both dictionaries.
ORDINARY_WORDS, ORDINARY_BYTES, TOXIC_BYTES = 200_000, 32_768, 4096
#: Bytes that stand for each byte of a word, and the longest part of a word that is one window.
WIDTH, WINDOW = 2, 64
#: Bytes at a word's beginning that stand for its inflected forms.
STEM = 5
#: Savings in bytes that count as evidence of different strength.
LEVELS = (2, 4, 6, 8)


@dataclass(frozen=True)
class Model:
    """Dictionaries and logistic weights; small enough to travel with each task."""

    ordinary: bytes = b""
    toxic: bytes = b""
    weights: tuple[float, ...] = ()


@functools.lru_cache(maxsize=8)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=16, chain_log=17, search_log=4, min_match=3, target_length=64,
        strategy=zstandard.STRATEGY_BTLAZY2, write_content_size=False, write_checksum=False, write_dict_id=False)
    data = zstandard.ZstdCompressionDict(dictionary + ANCHOR, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(compression_params=params, dict_data=data)


def _words(text: str | None) -> list[bytes]:
    """Words in lower case; ASCII punctuation separates them like white space."""
    return (text or "").lower().encode().translate(_SPACED).split()


def _widen(word: bytes) -> bytes:
    wide = bytearray(WIDTH * len(word))
    for k, table in enumerate(_TABLES):
        wide[k::WIDTH] = word.translate(table)
    return bytes(wide)


_SPACED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: One permutation of all bytes for each of the bytes that stand for one.
_TABLES = [bytes((b * m + m) % 256 for b in range(256)) for m in range(1, 2 * WIDTH, 2)]

#: Opens each window and closes both dictionaries. Without a part that is always found,
#: zstandard would store some words as they are and the savings would jump.
ANCHOR = bytes(range(0, 256, 3))


@functools.lru_cache(maxsize=150_000)
def _saving(word: bytes, ordinary: bytes, toxic: bytes) -> int:
    """Bytes that the toxic dictionary saves on a word, at most on one of its windows."""
    a, b = _compressor(ordinary).compress, _compressor(toxic + ordinary).compress
    windows = [ANCHOR + _widen(b" " + word[i:i + WINDOW]) for i in range(0, len(word), WINDOW)]
    return max(len(a(w)) - len(b(w)) for w in windows)


def savings(text: str | None, ordinary: bytes, toxic: bytes) -> np.ndarray:
    """Features of a text: a one, the largest saving, and for each level whether any word
    reaches it and how large a share of the words does."""
    saved = np.array([_saving(w, ordinary, toxic) for w in _words(text)] or [0])
    shares = [(saved >= k).mean() for k in LEVELS]
    return np.array([1, min(saved.max(), 12) / 4, *(s > 0 for s in shares), *(min(20 * s, 1) for s in shares)])


def telling_words(toxic: list[str], ordinary: list[str]) -> list[bytes]:
    """Occurrences in ``toxic`` of the words that are far more common there than in ``ordinary``.

    A word also tells if its first ``STEM`` bytes do, which covers inflected forms. It
    counts once for each word it follows, so that copied passages don't make their words telling.
    """
    def pairs(texts: list[str], among: Container[bytes] | None = None) -> set[tuple[bytes, bytes]]:
        words = map(_words, texts)
        return {(a, w) for ws in words for a, w in zip([b"", *ws], ws)
                if among is None or w in among or w[:STEM] + b"*" in among}

    def count(found: set[tuple[bytes, bytes]]) -> Counter:
        return Counter(w for _, w in found) + Counter(w[:STEM] + b"*" for _, w in found if len(w) > STEM)

    found = pairs(toxic)
    least = max(3, len(toxic) // 200)
    bad = {w: n for w, n in count(found).items() if n >= least}
    good = count(pairs(ordinary, {w for w, n in bad.items() if n / len(toxic) > 0.01}))
    telling = {w for w, n in bad.items() if n / len(toxic) > max(0.01, 20 * good[w] / len(ordinary))}
    mixed = sorted((p for p in found if p[1] in telling or p[1][:STEM] + b"*" in telling),
                   key=lambda p: zlib.crc32(b" ".join(p)))
    return [b" " + w for _, w in mixed]


def _train(size: int, words: list[bytes]) -> bytes:
    """A dictionary of ``size`` bytes; of too few words the last bytes serve as they are."""
    samples = [_widen(b"".join(words[i:i + 8])) for i in range(0, len(words), 8)]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def fit(texts: list[str], toxic: list[int]) -> Model:
    """Train on two thirds of the texts and calibrate on the rest."""
    bad = [t for t, y in zip(texts, toxic) if y]
    good = [t for t, y in zip(texts, toxic) if not y]
    if len(bad) < 2 or len(good) < 2:
        return Model()
    seen = [t for k, t in enumerate(good) if k % 3], [t for k, t in enumerate(bad) if k % 3]
    step = sum(map(len, seen[0])) // (6 * ORDINARY_WORDS) + 1
    ordinary = _train(ORDINARY_BYTES, [b" " + w for t in seen[0] for w in _words(t)[::step]]) or b" "
    special = _train(TOXIC_BYTES, telling_words(seen[1], seen[0]))
    x = np.array([savings(t, ordinary, special) for t in bad[::3] + good[::3]])
    y = np.repeat([1.0, 0.0], [len(bad[::3]), len(good[::3])])
    weights = np.zeros(x.shape[1])
    for _ in range(50):  # Newton steps of a lightly regularised logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + 0.01 * weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(x.shape[1]), slope)
    return Model(ordinary, special, tuple(weights.tolist()))


def score_text(text: str | None, model: Model) -> float:
    if not model.weights:
        return 0.0
    margin = float(savings(text, model.ordinary, model.toxic) @ np.array(model.weights))
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def toxicity(text: Column | str, model: Model) -> Column:
    """Score of a text column between 0 and 1; from 0.5 on a text counts as toxic."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([score_text(t.as_py(), model) for t in texts], pa.float64())

    return score(text)
