"""Byte-level BPE by forced-boundary splitting.

A merge always joins two neighbouring tokens into a vocabulary token. Where two
neighbouring bytes occur inside no token of the vocabulary, no merge can cross, so
the text can be cut there and the pieces encoded on their own: the ids, put together
again, are those of the whole text. Most pieces are single words, and each worker
remembers the ids of those it has met.

The tokenizer also splits a text by a pattern before it merges. A cut is taken only
where that split comes out the same for the pieces: never inside a character, before
an apostrophe (which may start a contraction) or after white space (whose runs are
split by what follows).

Token ids travel as bytes, four for each id, lowest byte first.

Defined results: a null text counts as empty and has no ids. Ids outside the
vocabulary raise an error on decoding.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pieces whose ids a worker remembers, about 60 MB.
REMEMBERED = 400_000
#: Bytes of text that are split and put together at a time.
SLICE_BYTES = 2 << 20
#: White-space characters beyond ASCII.
WIDE_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
WIDE_SPACE_BEGINS = (b"\xc2\x85", b"\xc2\xa0", b"\xe1\x9a", b"\xe2\x80", b"\xe2\x81", b"\xe3\x80")


def default_tokenizer() -> str:
    """Path of the 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class ForcedBoundaryCodec:
    """Encodes and decodes texts with the vocabulary of a byte-level tokenizer file."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one worker for each core
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        added = spec["added_tokens"]
        if spec["pre_tokenizer"]["type"] != "ByteLevel" or spec.get("normalizer") or any(
                t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError(f"{path} is no plain byte-level tokenizer")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        letters = _byte_letters()
        tokens = {i: bytes(letters[c] for c in t) for t, i in spec["model"]["vocab"].items()}
        self.added = {t["content"].encode(): t["id"] for t in added}
        self.find_added = re.compile(b"|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or b"(?!)")
        tokens |= {i: t for t, i in self.added.items()}
        self.token_sizes = np.zeros(max(tokens) + 1, np.int64)
        self.token_sizes[list(tokens)] = [len(t) for t in tokens.values()]
        self.token_bytes = np.frombuffer(b"".join(tokens[i] for i in sorted(tokens)), np.uint8)
        self.cuts = self._certain_cuts(t for t in tokens.values() if t not in self.added)
        self.known = {t: np.array([i], "<u4").tobytes() for t, i in self.added.items()}

    @staticmethod
    def _certain_cuts(tokens) -> np.ndarray:
        """For each pair of bytes (first * 256 + second): whether a text may be cut between them."""
        cut = np.ones((256, 256), dtype=bool)
        for t in tokens:
            b = np.frombuffer(t, np.uint8)
            cut[b[:-1], b[1:]] = False
        cut[:, 0x80:0xC0] = False
        cut[:, ord("'")] = False
        cut[[9, 10, 11, 12, 13, 32], :] = False
        return cut.ravel()

    def boundaries(self, data: bytes, ends: np.ndarray) -> np.ndarray:
        """Where to cut ``data``, the bytes of texts that end at ``ends``; 0 and the end included."""
        b = np.frombuffer(data, np.uint8)
        cut = np.ones(len(b) + 1, dtype=bool)
        cut[1:-1] = self.cuts[(b[:-1].astype(np.uint16) << 8) | b[1:]]
        if any(s in data for s in WIDE_SPACE_BEGINS):
            for m in re.finditer(rb"[\xc2\xe1-\xe3][\x80-\xbf]{1,2}", data):
                if WIDE_SPACE.match(m[0].decode("utf-8", "ignore")):
                    cut[m.end()] = False
        for m in self.find_added.finditer(data):
            cut[m.start():m.end()] = False
            cut[[m.start(), m.end()]] = True
        cut[ends] = True
        return np.flatnonzero(cut)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Token ids of each text; a null has none."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        out, k = [], 0
        while k < len(texts):  # a slice holds one text at least
            before = ends[k - 1] if k else 0
            stop = max(k + 1, int(np.searchsorted(ends, before + SLICE_BYTES)))
            data = b"".join(texts[k:stop].to_pylist())
            out += self._encode_joined(data, ends[k:stop] - before) if data else [b""] * (stop - k)
            k = stop
        return out

    def _encode_joined(self, data: bytes, ends: np.ndarray) -> list[bytes]:
        cuts = self.boundaries(data, ends)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)])
        pieces = pieces.dictionary_encode()
        ids = self._ids_of(pieces.dictionary.to_pylist())
        which = pieces.indices.to_numpy()
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        joined = _take_runs(np.frombuffer(b"".join(ids), "<u4"), (np.cumsum(sizes) - sizes)[which], sizes[which]).tobytes()
        at = 4 * np.concatenate([[0], np.cumsum(sizes[which])])[np.searchsorted(cuts, ends)]
        return [joined[i:j] for i, j in zip([0, *at[:-1].tolist()], at.tolist())]

    def _ids_of(self, pieces: list[bytes]) -> list[bytes]:
        known = self.known
        new = [p for p in pieces if p not in known]
        if len(known) + len(new) > REMEMBERED:
            self.known = known = {t: known[t] for t in self.added}
            new = [p for p in pieces if p not in known]
        for p, e in zip(new, self.tokenizer.encode_batch_fast([p.decode() for p in new], add_special_tokens=False)):
            known[p] = array("I", e.ids).tobytes()
        return [known[p] for p in pieces]

    def decode(self, ids: bytes) -> str:
        """The text of token ids, special tokens included."""
        which = np.frombuffer(ids, "<u4")
        ends = np.cumsum(self.token_sizes)
        if len(which) and (which.max() >= len(ends) or not self.token_sizes[which].all()):
            raise ValueError("an id is not in the vocabulary")
        out = []
        for k in range(0, len(which), SLICE_BYTES // 4):
            part = which[k:k + SLICE_BYTES // 4]
            out.append(_take_runs(self.token_bytes, (ends - self.token_sizes)[part], self.token_sizes[part]).tobytes())
        return b"".join(out).decode("utf-8", "replace")


def _take_runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + size]``, one after another."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(total)]


@functools.lru_cache(maxsize=2)
def codec(path: str) -> ForcedBoundaryCodec:
    """The codec of a tokenizer file, loaded once in each Python process."""
    return ForcedBoundaryCodec(path)


def encode_text(text: Column | str, tokenizer: str) -> Column:
    """Token ids of a text column. The file ``tokenizer`` must exist on every executor."""
    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(codec(tokenizer).encode(texts), pa.binary())

    return encode(text)


def decode_ids(ids: Column | str, tokenizer: str) -> Column:
    """The text that token ids stand for, special tokens included."""
    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return pa.array([codec(tokenizer).decode(r.as_py() or b"") for r in rows], pa.string())

    return decode(ids)


def encode_documents(docs: DataFrame, tokenizer: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` in the column ``into``, which is replaced if it exists."""
    return docs.withColumn(into, encode_text(F.col(text).cast("string"), tokenizer))
