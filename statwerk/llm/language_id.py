"""Language identification by a convolutional network over bytes.

A text is cut into windows of fixed length that cover all of it. In each window,
filters of several widths slide over the embedded bytes, each filter keeps its largest
response, and a softmax layer turns those into language probabilities. A text's
probabilities are the mean over its windows, weighted by how full they are.

The network is small and trained with numpy on a bounded sample of labelled texts.

Defined results: a text that is null or holds no letter is ``und`` with score 0, and so
is every text if nothing was there to learn from. A text shorter than a window is padded.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Labelled texts of each language that are enough to train the network on.
FIT_TEXTS = 1500
#: Bytes of a window; its last ``OVERLAP`` bytes also open the next one.
WINDOW, OVERLAP = 128, 4
#: Size of a byte's embedding, and how many filters of each width there are.
EMBEDDING, FILTERS = 6, {2: 16, 3: 16, 5: 16}
#: Windows that go through the network at a time.
BATCH = 1024


@dataclass(frozen=True)
class Network:
    """Trained weights; about 10,000 numbers, which travel with each task."""

    languages: tuple[str, ...] = ()
    weights: dict[str, np.ndarray] = field(default_factory=dict)


def cut_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of all texts (zero-padded), the text each belongs to, and how many bytes it holds."""
    step = WINDOW - OVERLAP
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    counts = np.maximum(1, -(-(sizes - OVERLAP) // step))
    padded = b"".join(t.ljust((n - 1) * step + WINDOW, b"\0") for t, n in zip(texts, counts.tolist()))
    lengths = (counts - 1) * step + WINDOW
    owner = np.repeat(np.arange(len(texts)), counts)
    rank = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = (np.cumsum(lengths) - lengths)[owner] + rank * step
    windows = np.frombuffer(padded, np.uint8)[starts[:, None] + np.arange(WINDOW)]
    return windows, owner, np.clip(sizes[owner] - rank * step, 1, WINDOW)


def _responses(windows: np.ndarray, w: dict[str, np.ndarray]) -> tuple[dict[int, np.ndarray], np.ndarray, np.ndarray]:
    """For each width the unrolled input, then each filter's largest response and where it lies."""
    embedded = w["embedding"][windows]
    unrolled, best, where = {}, [], []
    for width in FILTERS:
        spans = np.lib.stride_tricks.sliding_window_view(embedded, width, axis=1).transpose(0, 1, 3, 2)
        unrolled[width] = spans = spans.reshape(len(windows), -1, width * EMBEDDING)
        out = spans @ w[f"filters{width}"]
        where.append(out.argmax(axis=1))
        best.append(np.take_along_axis(out, where[-1][:, None], axis=1)[:, 0])
    return unrolled, np.concatenate(best, axis=1), np.concatenate(where, axis=1)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[str], languages: list[str], passes: int = 4, seed: int = 7) -> Network:
    """Train with Adam on the windows of labelled texts, at most eight of each text."""
    names = tuple(sorted(set(languages)))
    if not names:
        return Network()
    rng = np.random.default_rng(seed)
    windows, owner, _ = cut_windows([t.encode() for t in texts])
    mixed = rng.permutation(len(owner))
    mixed = mixed[np.argsort(owner[mixed], kind="stable")]  # by text, and at random within it
    chosen = mixed[np.arange(len(owner)) - np.searchsorted(owner[mixed], owner[mixed]) < 8]
    target = np.array([names.index(x) for x in languages])[owner]
    total = sum(FILTERS.values())
    w = {"embedding": rng.normal(0, 0.5, (256, EMBEDDING)), "out": rng.normal(0, 0.1, (total, len(names))),
         "shift": np.zeros(total), "bias": np.zeros(len(names))}
    w |= {f"filters{k}": rng.normal(0, (k * EMBEDDING) ** -0.5, (k * EMBEDDING, n)) for k, n in FILTERS.items()}
    w = {k: v.astype(np.float32) for k, v in w.items()}
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    steps = 0
    for _ in range(passes):
        for batch in np.array_split(rng.permutation(chosen), max(1, len(chosen) // 128)):
            steps += 1
            for k, g in _gradients(windows[batch], target[batch], w).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                w[k] -= 0.004 * (first[k] / (1 - 0.9 ** steps)) / (np.sqrt(second[k] / (1 - 0.999 ** steps)) + 1e-7)
    return Network(names, w)


def _gradients(windows: np.ndarray, target: np.ndarray, w: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    unrolled, best, where = _responses(windows, w)
    active = np.maximum(best + w["shift"], 0)
    error = _softmax(active @ w["out"] + w["bias"])
    error[np.arange(len(target)), target] -= 1
    error /= len(target)
    back = (error @ w["out"].T) * (active > 0)
    grads = {"out": active.T @ error, "bias": error.sum(axis=0), "shift": back.sum(axis=0),
             "embedding": np.zeros_like(w["embedding"])}
    at, rows = 0, np.arange(len(windows))[:, None]
    for width, n in FILTERS.items():
        place, slope = where[:, at:at + n], back[:, at:at + n]
        grads[f"filters{width}"] = np.einsum("bfi,bf->if", unrolled[width][rows, place], slope)
        to_input = np.einsum("bf,if->bfi", slope, w[f"filters{width}"]).reshape(*slope.shape, width, EMBEDDING)
        np.add.at(grads["embedding"], windows[rows[..., None], place[..., None] + np.arange(width)], to_input)
        at += n
    return grads


def classify(texts: list[str], network: Network) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its probability."""
    if not network.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    chances = np.zeros((len(texts), len(network.languages)))
    full = np.zeros(len(texts))
    start = 0
    while start < len(texts):  # texts of about 1 MB at a time; a longer one stands alone
        stop, size = start, 0
        while stop < len(texts) and (stop == start or size < 1 << 20):
            size += len(texts[stop])
            stop += 1
        windows, owner, held = cut_windows([t.encode() for t in texts[start:stop]])
        for k in range(0, len(windows), BATCH):
            best = _responses(windows[k:k + BATCH], network.weights)[1]
            active = np.maximum(best + network.weights["shift"], 0)
            p = _softmax(active @ network.weights["out"] + network.weights["bias"])
            np.add.at(chances, start + owner[k:k + BATCH], p * held[k:k + BATCH, None])
        full[start:stop] = np.bincount(owner, held, minlength=stop - start)
        start = stop
    chances /= full[:, None]
    return [network.languages[k] for k in chances.argmax(axis=1)], np.minimum(chances.max(axis=1), 1)


def language(text: Column | str, network: Network) -> Column:
    """A struct of ``lang_pred`` and ``score`` for a text column."""
    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
        names = np.full(len(texts), UNKNOWN, dtype=object)
        scores = np.zeros(len(texts))
        at = np.flatnonzero(letters)
        names[at], scores[at] = classify(texts.take(pa.array(at)).to_pylist(), network)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    return predict(text)
