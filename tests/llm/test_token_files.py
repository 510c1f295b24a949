"""Token ids equal the tokenizer's own, and files give back every id, whole or one at a time."""

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hazardgrid.llm import token_files
from hazardgrid.llm.tokens import TOKENIZER_FILE, document_encoder

own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def plain(text):
    return np.array(own.encode(text, add_special_tokens=False).ids + [1], "<u4").tobytes()


@settings(deadline=None, max_examples=500)
@given(st.one_of(
    st.text(), st.text("aZéßİıǅſ'’.,-!?)\" \n\t  \x1c\x85<|>_0９ﬁ́‍Σσ東"),
    st.lists(st.sampled_from(["don't", "U.S.", "<|endoftext|>", "it's,", "(see)", "a--b", "'s", "x'", "I'm.", "ÀÉ", "</s>", "[PAD]", "3.14"])).map(" ".join)))
def test_ids_equal_the_tokenizer(text):
    assert document_encoder().encode(text.encode()) == plain(text)


@settings(deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=1500))
def test_levels_round_trip(values):
    levels = token_files.encode_levels(np.array(values, np.uint32))
    assert token_files.decode_levels(*levels[:2]).tolist() == values
    for at in range(0, len(values), 37):
        assert token_files.token_at(*levels, at) == values[at]


def test_files(spark, make_docs, odd_rows, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 50)
    path = token_files.new_token_folder(spark)
    token_files.write_token_files(make_docs(*odd_rows), path)
    rows = token_files.read_token_files(spark, path).collect()
    at = 0
    order = sorted(odd_rows, key=lambda r: (r[0] is not None, r[0] or 0, (r[1] or "").encode()))
    for row, (doc_id, text) in zip(sorted(rows, key=lambda r: r.start), order, strict=True):
        assert (row.doc_id, row.start, bytes(row.ids)) == (doc_id, at, plain(text or ""))
        at += len(row.ids) // 4


def test_empty_table(spark, make_docs):
    path = token_files.new_token_folder(spark)
    token_files.write_token_files(make_docs((1, "x")).limit(0), path)
    assert token_files.read_token_files(spark, path).count() == 0
