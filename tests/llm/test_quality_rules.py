"""Counts against a plain count, and host verdicts on small and large hosts."""

import re

from hypothesis import given
from hypothesis import strategies as st

from hazardgrid.llm.quality_rules import quality_verdicts, text_counts


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(line in lines[:k] for k, line in enumerate(lines)), len(repeated))


@given(st.text("ab é#<\n\t\r\x1c\x85 \U0001f600", max_size=80))
def test_counts(text):
    assert text_counts(text.encode()) == plain_counts(text)


def test_hosts(make_docs, odd_rows):
    good, bad = " ".join(f"w{k}" for k in range(60)), "spam " * 60
    rows = [(100 + k, bad if k % 10 else good, "bad.example") for k in range(200)]
    rows += [(1000 + k, good if k % 10 else bad, "good.example") for k in range(200)]
    rows += [(2000, bad, "new.example"), (2001, good, "new.example"), (3000, good, None)]
    found = {r.doc_id: r for r in quality_verdicts(make_docs(*rows)).collect()}
    assert len(found) == len(rows)
    for doc_id, text, host in rows:
        assert found[doc_id].base_failed == (text == bad)
        assert found[doc_id].kept == (text == good and host != "bad.example")
    assert found[100].failure_rate > 0.8 and found[1000].failure_rate < 0.2 and found[3000].failure_rate is None
    odd = quality_verdicts(make_docs(*odd_rows))
    want = sorted((str(k), *plain_counts(t or "")) for k, t in odd_rows if not t or len(t) < 10_000)
    assert sorted((str(r.doc_id), *r[1:6]) for r in odd.where("n_words < 10000").collect()) == want
    assert odd.count() == len(odd_rows) and quality_verdicts(make_docs(*odd_rows).limit(0)).count() == 0
