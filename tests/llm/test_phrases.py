import re
from collections import Counter, defaultdict

import pytest

from hazardgrid.llm import phrases as p

# Made up for the tests: odd characters, which must neither end nor join words and pieces.
WORDS = ["a", "b", "a\x00", "a\x01b", "é", "東京", "B", "a-b", "\x7f", "%20", "\x1c", " "]


def brute_force(docs, least, percent, top):
    counts = defaultdict(Counter)
    for lang, text in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i:i + size])] += 1
    rows = []
    for lang, f in counts.items():
        total, kept = sum(n for words, n in f.items() if len(words) == 1), []
        for words, a in f.items():
            if len(words) < 2 or a < least:
                continue
            score, k = min((2_000_000 * a // (f[words[:k]] + f[words[k:]]), k) for k in range(1, len(words)))
            within = [n for longer, n in f.items() if len(longer) > len(words) and any(longer[i:i + len(words)] == words for i in range(len(longer)))]
            if not any(100 * n >= percent * a for n in within):
                kept.append((-score, -a, " ".join(words).encode(), f[words[:k]], f[words[k:]]))
        rows += [(lang, i, w.decode(), -a, l, r, total, -s) for i, (s, a, w, l, r) in enumerate(sorted(kept)[:top], 1)]
    return sorted(rows)


def made_texts():
    state, texts = 7, []
    for i in range(60):
        words = []
        for _ in range(90):
            state = state * 1103515245 + 12345 & 0x7FFFFFFF
            words.append(WORDS[(state >> 16) % len(WORDS) * (state >> 8) % 7 % len(WORDS)] + [" ", " ", " \t", ", ", "\n", " "][state >> 12 & 3])
        texts.append((["en", "de", None, "und", "x y\x00\t"][i % 5], "".join(words)))
    return texts + [("en", None), ("en", ""), ("fr", " \t."), ("en", "hot hot " * 3000), ("en", "same words here. " * 50)]


@pytest.mark.parametrize("sizes", [{}, {"merged_bytes": 500, "task_suffixes": 100}])
def test_collocations_equal_brute_force(spark, sizes):
    docs = made_texts()
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "lang string, text string, n long, phrase string").repartition(4)
    found = p.collocations(table, least=10, top=40, **sizes).collect()
    assert sorted(map(tuple, found)) == brute_force(docs, 10, 80, 40)


def test_scores_of_huge_counts_are_exact(spark, monkeypatch):
    a, l, r = 3 * 10**15 + 1, 4 * 10**15 + 3, 5 * 10**15 + 7
    counts = spark.createDataFrame([("en", "x y", a), ("en", "x", l), ("en", "y", r), ("en", "", 10**16)], "lang string, phrase string, n long")
    monkeypatch.setattr(p, "phrase_counts", lambda *_: counts)
    assert [tuple(row) for row in p.collocations(counts).collect()] == [("en", 1, "x y", a, l, r, 10**16, 2_000_000 * a // (l + r))]


def test_no_texts_have_no_phrases(spark):
    assert p.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
    assert p.collocations(spark.createDataFrame([(None, None)], "lang string, text string")).collect() == []
