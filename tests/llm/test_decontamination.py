"""Overlaps with a benchmark against a comparison of every alignment."""

import random
import re
from itertools import combinations

from hazardgrid.llm.decontamination import MASKS, benchmark_overlaps


def overlaps(text, item):
    doc, item = ([w for w in re.split(r"[\W_]+", t.lower()) if w] for t in (text or "", item or ""))
    width = min(15, len(item))
    if width < 12:
        return False
    for shift in range(-len(item), len(doc) + 1):
        equal = [0 <= k + shift < len(doc) and doc[k + shift] == w for k, w in enumerate(item)]
        if max(sum(equal[k:k + width]) for k in range(len(item) - width + 1)) >= 12:
            return True
    return False


def test_substitutions(spark, make_docs, odd_rows):
    random.seed(3)
    word = lambda: f"w{random.randrange(10**6)}"
    items = [(k, " ".join(word() for _ in range(n))) for k, n in enumerate((12, 15, 16, 40, 57))] + [(5, None), (6, ""), (7, "too short to tell"), (0, None)]
    rows = list(odd_rows)
    for k in range(150):
        # Made up: a passage of an item with up to four words replaced, upper-cased, inside other text.
        passage = (random.choice(items[:5])[1]).split()
        start = random.randrange(max(1, len(passage) - 15))
        passage = passage[start:start + random.randrange(10, 40)]
        for _ in range(random.randrange(5)):
            passage[random.randrange(len(passage))] = word()
        rows.append((100 + k, " ".join([*(word() for _ in range(k % 7)), *passage, word()]).upper() + "."))
    found = benchmark_overlaps(make_docs(*rows), spark.createDataFrame(items, "item_id int, text string"))
    got = {(r.doc_id, r.item_id) for r in found.collect()}
    must = {(k, i) for k, text in rows for i, item in items if overlaps(text, item)}
    assert must and must <= got
    assert all(r.equal_words >= 12 for r in found.collect())
    assert {k for k, _ in got} <= {k for k, _ in rows if k is not None and k >= 100}
    assert benchmark_overlaps(make_docs(*rows).limit(0), spark.createDataFrame(items, "item_id int, text string")).count() == 0
    assert benchmark_overlaps(make_docs(*rows), spark.createDataFrame(items, "item_id int, text string").limit(0)).count() == 0


def test_any_three_of_fifteen_words_replaced():
    for replaced in combinations(range(15), 3):
        assert any(all(mask[k - at] == "0" for k in replaced if at <= k < at + len(mask)) for mask in MASKS for at in range(16 - len(mask)))


def test_short_items_are_found_whole(spark, make_docs):
    items = spark.createDataFrame([(1, "What is the capital of France?"), (2, "Name it")], "item_id int, text string")
    docs = make_docs((1, "Quiz: what is the capital of france"), (2, "What is the capital of Spain?"), (3, "name it"), (4, "name"))
    assert sorted(tuple(r) for r in benchmark_overlaps(docs, items).collect()) == [(1, 1, 1, 7, 6), (3, 2, 0, 2, 2)]


def test_place(spark, make_docs):
    item = " ".join(f"q{k}" for k in range(20))
    rows = benchmark_overlaps(make_docs((1, f"a b c {item} d e"), (1, f"a b c {item} d e")), spark.createDataFrame([(9, item)], "item_id int, text string")).collect()
    assert [tuple(r) for r in rows] == [(1, 9, 3, 23, 15)]


def test_a_text_full_of_hits(spark, make_docs):
    # Made up: each of 30,000 words is a hit; a copy of the text for each would take gigabytes.
    found = benchmark_overlaps(make_docs((1, "yes " * 30_000)), spark.createDataFrame([(1, "yes")], "item_id int, text string"))
    assert [tuple(r) for r in found.collect()] == [(1, 1, 0, 30_000, 1)]
