"""Packed pieces cover every document once, without gaps, in nearly full windows."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from hazardgrid.llm.packing import OpenWindows, best_fit, pack_documents, packed_sequences
from hazardgrid.llm.tokens import document_encoder


@given(st.lists(st.integers(1, 16), max_size=60))
def test_tightest_window_is_taken(lengths):
    windows = best_fit([(k, 0, range(n), n) for k, n in enumerate(lengths)], 16)
    rooms = []
    for n in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= n]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else 16) - n)
    assert sorted(room for _, room in windows) == sorted(rooms)


def test_open_windows():
    tree = OpenWindows(8)
    for name, room in (("a", 3), ("b", 7), ("c", 3)):
        tree.put(name, room)
    assert [tree.take(n) for n in (4, 4, 3, 1, 1)] == [("b", 7), None, ("c", 3), ("a", 3), None]


@settings(deadline=None)
@given(st.lists(st.integers(1, 100), max_size=80))
def test_pieces_cover_documents(lengths):
    docs = [(k, np.arange(n) + 1000 * k) for k, n in enumerate(lengths)]
    windows = [w for w in pack_documents(iter(docs), size=32, block=3) if w]
    back = {k: [] for k, _ in docs}
    for window in windows:
        assert sum(len(p[2]) for p in window) <= 32
        for doc_id, start, ids, total in window:
            assert total == lengths[doc_id]
            back[doc_id].append((start, *ids))
    for k, ids in docs:
        assert [x for _, *part in sorted(back[k]) for x in part] == list(ids)
    assert len(windows) * 32 - sum(lengths) < 32 + len(windows)


def test_table(make_docs, odd_rows):
    encode = document_encoder().encode
    pieces = packed_sequences(make_docs(*odd_rows).coalesce(2)).collect()
    texts = {}
    for k, text in odd_rows:
        texts.setdefault(k, []).append(encode((text or "").encode()))
    for doc_id, want in texts.items():
        own = sorted((p.start, bytes(p.ids)) for p in pieces if p.doc_id == doc_id)
        assert sum(len(ids) for _, ids in own) == sum(map(len, want))
        if len(want) == 1:
            assert b"".join(ids for _, ids in own) == want[0]
    windows = {}
    for p in pieces:
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
        assert p.length == len(p.ids) // 4
    for window in windows.values():
        at = 0
        for offset, length in sorted(window):
            assert offset == at
            at += length
        assert at <= 2048
    assert packed_sequences(make_docs(*odd_rows).limit(0)).count() == 0
