"""Fingerprints, Golay keys and classes against comparisons of every pair."""

from itertools import combinations

import numpy as np
import xxhash

from hazardgrid.llm.components import components
from hazardgrid.llm.simhash import GolayKeys, fingerprint, fingerprint_links, fuzzy_keys, near_duplicate_classes, one_of_each_class


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint(odd_rows):
    for _, text in odd_rows + [(0, "A b\x1cc \x85 d a B c"), (0, "x " * 1021)]:
        assert fingerprint((text or "").encode()) == plain_fingerprint(text or "")


def test_three_bits_always_share_a_key():
    golay, random = GolayKeys(), np.random.default_rng(5)
    for value in random.integers(0, 2**63, 3).tolist():
        masks = [sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(64), n)]
        near = np.array([value ^ m for m in masks], np.uint64)
        first = fuzzy_keys(np.array([value], np.uint64), golay)[0, :, 0]
        for part in np.array_split(near, 20):
            assert (fuzzy_keys(part, golay) == first[None, :, None]).any(axis=(1, 2)).all()


def test_links_equal_all_pairs(spark):
    random = np.random.default_rng(7)
    values = {0, *random.integers(-(2**63), 2**63, 40).tolist()}
    for value in [*values]:
        for _ in range(6):
            bits = random.choice(64, random.integers(1, 5), replace=False)
            values.add(int(np.int64(value) ^ np.bitwise_or.reduce(np.left_shift(np.uint64(1), bits.astype(np.uint64))).astype(np.int64)))
    for limit in (0, 1, 3):
        want = {(a, b) for a, b in combinations(sorted(values), 2) if ((a ^ b) & 2**64 - 1).bit_count() <= limit}
        links = fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), limit)
        assert sorted(map(tuple, links.collect())) == sorted(want)


def classes_by_pairs(rows):
    prints = [fingerprint((t or "").encode()) for _, t in rows]
    root = list(range(len(rows)))
    for _ in rows:
        for a, b in combinations(range(len(rows)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                root[a] = root[b] = min(root[a], root[b])
    ids = lambda r: [rows[k][0] for k in range(len(rows)) if root[k] == r and rows[k][0] is not None]
    return [(rows[k][0], f"{prints[k]:016x}", min(ids(root[k]), default=None)) for k in range(len(rows))]


def test_classes_and_survivors(make_docs, odd_rows):
    base = " ".join(f"w{k}" for k in range(400))
    # Made up: a chain of copies, each with one more word changed than the one before.
    chain = [(30 + k, " ".join(f"v{j}" if j < 3 * k else f"w{j}" for j in range(400))) for k in range(12)]
    rows = [*odd_rows, (29, base), *chain]
    docs = make_docs(*rows)
    key = lambda r: tuple(map(str, r))
    want = classes_by_pairs(rows)
    assert sorted(map(tuple, near_duplicate_classes(docs).collect()), key=key) == sorted(want, key=key)
    kept = one_of_each_class(docs)
    assert kept.schema == docs.schema
    survivors = {c for d, _, c in want if d is not None}
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(survivors)
    assert near_duplicate_classes(docs.limit(0)).count() == one_of_each_class(docs.limit(0)).count() == 0


def test_many_documents_are_not_sent_to_every_task(spark, make_docs, monkeypatch):
    monkeypatch.setattr("hazardgrid.llm.simhash.BROADCAST_CLASSES", 3)
    docs = make_docs(*[(k, f"text {k % 5} of several, some of them copies") for k in range(40)])
    classes = near_duplicate_classes(docs)
    assert "Broadcast" not in classes._jdf.queryExecution().executedPlan().toString()
    assert len({r.component_id for r in classes.collect()}) == len({r.fingerprint for r in classes.collect()}) == 5


def test_components_of_few_and_many_links(spark, monkeypatch):
    links = spark.createDataFrame([(k, k + 1) for k in range(20)] + [(30, k) for k in range(31, 50)], "a long, b long")
    for most in (100, 3):
        monkeypatch.setattr("hazardgrid.llm.components.BROADCAST_LINKS", most)
        assert {tuple(r) for r in components(links).collect()} == {(k, 0) for k in range(21)} | {(k, 30) for k in range(30, 50)}
