from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from hazardgrid.llm import manifest as m


def digest(*nodes: str) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def leaf_digest(*values) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def brute_root(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root and the siblings of each node, level by level."""
    siblings, members, level = [[] for _ in nodes], [[i] for i in range(len(nodes))], list(nodes)
    while len(level) > 1:
        for k, group in enumerate(members):
            if k ^ 1 < len(level):
                for i in group:
                    siblings[i].append(level[k ^ 1])
        level = [digest(*level[k:k + 2]) for k in range(0, len(level), 2)]
        members = [sum(members[k:k + 2], []) for k in range(0, len(members), 2)]
    return level[0], siblings


@pytest.mark.parametrize("size", [1, 2, 3, 5, 8, 9, 31])
def test_appended_leaves_have_the_root_and_siblings_of_a_tree_built_at_once(size):
    nodes = [digest(str(i)) for i in range(size)]
    levels = (size - 1).bit_length()
    appender = m.Appender(size, levels)
    for node in nodes:
        appender.append(node.encode())
    root, siblings = brute_root(nodes)
    assert appender.finish().decode() == root
    found = [[s.decode() for k in range(levels) for s in (appender.left[k, i], appender.right[k, i]) if s] for i in range(size)]
    assert found == siblings


def rows_of(docs, block_levels):
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    leaves = docs.withColumns({"leaf": m.row_digest(*map(F.col, columns)), "root": F.lit(1), "witness": F.lit("mine")})
    found = m.manifest(leaves, "lang", "doc_id", block_levels)
    return found.select("*", m.folded(F.col("leaf"), F.col("witness")).alias("again"), m.witness_digest(F.col("witness")).alias("proof")).collect()


def expected(docs):
    trees = {}
    for row in docs:
        trees.setdefault(row[2], []).append((-1 if row[0] is None else row[0], leaf_digest(row[0], row[1], row[2], row[3], row[4])))
    order = sorted(trees, key=lambda lang: b"" if lang is None else b"=" + lang.encode())
    built = {lang: brute_root([leaf for _, leaf in sorted(trees[lang])]) for lang in order}
    root, above = brute_root([built[lang][0] for lang in order])
    proofs = {}
    for lang, tops in zip(order, above):
        for (_, leaf), siblings in zip(sorted(trees[lang]), built[lang][1]):
            proofs.setdefault(leaf, set()).add(digest(*siblings, *tops))
    return root, {lang: built[lang][0] for lang in order}, proofs


@pytest.mark.parametrize("block_levels", [1, 2, 10])
def test_manifest_equals_a_tree_built_at_once(spark, block_levels):
    docs = [(i, "a", ["en", "de", None, "é"][i % 7 % 4], i, f"text {i}") for i in range(45)]
    docs += [(50, None, "one", None, None), (51, "", "", 0, ""), (7, "a", "en", 1, "again"), (7, "a", "en", 1, "again"), (None, "a", "en", 1, "x" * 300_000)]
    table = spark.createDataFrame(docs, "doc_id long, source string, lang string, n_chars int, text string").repartition(5)
    found = rows_of(table, block_levels)
    root, subroots, proofs = expected(docs)
    assert len(found) == len(docs)
    for row in found:
        assert (row["root"], row["again"], row["subroot"]) == (root, root, subroots[row["lang"]])
        assert row["proof"] in proofs[row["leaf"]]


def test_a_changed_row_leads_to_another_root(spark):
    table = spark.range(20).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), m.row_digest(F.col("id")).alias("leaf"))
    found = m.manifest(table, "lang", "doc_id").select(
        "doc_id", (m.folded(m.row_digest(F.col("doc_id") + (F.col("doc_id") == 3).cast("int")), F.col("witness")) == F.col("root")).alias("same"))
    assert {r["doc_id"] for r in found.collect() if not r["same"]} == {3}


def test_an_empty_table_has_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert m.manifest(empty, "lang", "doc_id").collect() == []
