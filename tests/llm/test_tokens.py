"""Token ids against the tokenizers library, and exact round trips through the token files."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from statwerk.llm import bpe, token_files

PIECES = st.sampled_from(["a", " the", "  ", "\n", "\n\n", "'s", "'", "re", "1", "é", " ", " ", "日本", "😀",
                          "!", "<|endoftext|>", "<|endof", "\t", "\x1c", "İ", "́", "ß"])


WHOLE = Tokenizer.from_file(bpe.default_tokenizer())


@settings(max_examples=600, deadline=None)
@given(st.lists(st.lists(PIECES, max_size=12).map("".join) | st.text(max_size=20), min_size=1, max_size=5))
def test_pieces_give_the_ids_of_the_whole_text(texts):
    codec, whole = bpe.codec(bpe.default_tokenizer()), WHOLE
    texts = [t.encode("utf-8", "ignore").decode() for t in texts]
    for text, ids in zip(texts, codec.encode(pa.array(texts, pa.string()))):
        want = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert codec.decode(ids) == whole.decode(want, skip_special_tokens=False) == text


def test_unknown_ids_are_refused():
    with pytest.raises(ValueError):
        bpe.codec(bpe.default_tokenizer()).decode(np.array([60_000], "<u4").tobytes())


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 2 ** 64 - 1) | st.integers(0, 60_000) | st.integers(0, 3), max_size=3000))
def test_packed_ids_come_back(ids):
    ids = np.array(ids, dtype=np.uint64)
    words, blocks = token_files.pack(ids)
    assert (token_files.unpack(words, blocks, len(ids)) == ids).all()


def test_small_ids_share_words():
    assert len(token_files.pack(np.ones(1020, np.uint64))[0]) == 17


@pytest.mark.parametrize("pairs", [[], [(3, "b c"), (1, None), (2, ""), (2, "a <|endoftext|>"), (None, "x"), (9, "long word " * 60_000)]])
def test_files_hold_all_documents_in_order(spark, documents, tmp_path, pairs):
    path = f"file://{tmp_path}/tokens"
    token_files.write_token_files(documents(pairs), path, bpe.default_tokenizer(), 2)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((i for i, _ in pairs), key=lambda i: (i is not None, i))
    at = 0
    for r in rows:
        assert (r.start, r.n_tokens) == (at, len(r.token_ids) // 4)
        at += r.n_tokens
    got = sorted((str(r.doc_id), np.frombuffer(r.token_ids, "<u4").tolist()) for r in rows)
    assert got == sorted((str(i), [*WHOLE.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in pairs)
