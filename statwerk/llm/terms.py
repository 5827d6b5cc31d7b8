"""Splitting UTF-8 texts into terms, as bytes in Python tasks and as a Spark column."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def _table(kept: str) -> bytes:
    """A translation of bytes: A-Z to a-z, ``kept`` and all bytes outside ASCII as they are, the rest to spaces."""
    table = bytearray(b" " * 128 + bytes(range(128, 256)))
    for c in kept.encode():
        table[c] = c
    for c in string.ascii_uppercase.encode():
        table[c] = c + 32
    return bytes(table)


#: Terms of letters and digits, and of letters only; characters outside ASCII belong to terms.
WORD_BYTES = _table(string.ascii_lowercase + string.digits)
LETTER_BYTES = _table(string.ascii_lowercase)


class Codes(dict):
    """Numbers terms in the order in which they are first looked up."""

    def __missing__(self, term: bytes) -> int:
        self[term] = code = len(self)
        return code

    def of(self, terms: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, terms), np.int32, len(terms))


def split_terms(text: bytes, table: bytes) -> list[bytes]:
    """The terms of a text in order, repeats included."""
    return text.translate(table).split()


def terms_of(text: str) -> Column:
    """The terms that ``split_terms`` finds with ``WORD_BYTES``, as a column of binary arrays."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    parts = F.split(lower, r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    return F.transform(F.filter(parts, lambda t: t != ""), lambda t: t.cast("binary"))


def utf8(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null counts as empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
